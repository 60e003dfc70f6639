"""Quality counts and rules, line removal and licence scans against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from formgrid.llm import licences, line_dedup, quality

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
LINE = "A line that several documents share"
# Made-up texts: nulls, blanks, repeats, ties and one long text.
TEXTS = [None, "", " \n\t\n", "one", "a b c d e a b c d e", "Éa\x85b c É", "x\n" * 70 + "y",
         f"{LINE}\nfirst", f"  {LINE.upper()}\t\nsecond\n{LINE}", f"third\n{LINE}",
         f"{LINE}\n{LINE}\nfourth", "word " * 3000 + "#$%", "É" * 25, "é" * 25, "É" * 25, "É" * 25,
         "\n".join(f"line {i} of a long list of lines" for i in range(200))]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[8], rows[4], (None, LINE, None, None, None), (3, f"{LINE}\nagain", "de", "s", 1)]
    return spark.createDataFrame(rows, DOCUMENT)


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1
               for j in range(i, i + 5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated,
            len(covered))


def test_counts_match_plain_python(spark):
    given = documents(spark)
    names = quality.COUNTS[:5]
    found = quality.measure(given.withColumn("n_words", F.lit("taken"))).select(
        "document.text", *names).collect()
    assert len(found) == given.count()
    for text, *rest in found:
        assert tuple(rest) == counts(text or "")


def test_rules_keep_good_documents_and_reject_marked_ones(spark):
    good = [f"the quiet river number {i} runs past fields and mills to the sea {i}" for i in range(900)]
    bad = [" ".join(f"w{i}{j}$$$" for j in range(12)) for i in range(300)]
    given = documents(spark, good + bad)
    labels = spark.range(1200).select(F.col("id").alias("doc_id"),
                                      (F.col("id") < 900).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.keep_good(given, labels).collect()}
    assert kept >= set(range(900)) and not kept & set(range(900, 1200))
    dotted = given.withColumn("meta.lang", F.lit("x"))
    kept = quality.keep_good(dotted, labels)
    assert kept.columns == dotted.columns and kept.count() >= 900
    few = quality.judge_documents(given, labels.where("doc_id % 100 = 0"))
    assert few.where("kept = base_failed").count() == 0
    assert quality.judge_documents(given.limit(0), labels.limit(0)).count() == 0


def test_exact_binomial_tail():
    assert abs(quality.at_most(0, 100, 0.02) - 0.98 ** 100) < 1e-12
    assert abs(quality.at_most(1, 3, 0.5) - 0.5) < 1e-12


def expected_lines(rows):
    lower = str.maketrans(line_dedup.UPPER, line_dedup.UPPER.lower())
    key = lambda line: line.strip(line_dedup.BLANKS).translate(lower)
    order = lambda doc_id: -1 if doc_id is None else doc_id
    holders = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(order(row.doc_id))
    for row in rows:
        lines = (row.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or order(row.doc_id) == max(holders[key(x)])]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        yield order(row.doc_id), len(lines), len(lines) - len(kept), digest


def test_shared_lines_stay_in_the_newest_document(spark, monkeypatch):
    given = documents(spark).withColumn("kept", F.lit(1))
    for share in (line_dedup.FREQUENT, 0.9):  # with and without frequent keys
        monkeypatch.setattr(line_dedup, "FREQUENT", share)
        found = line_dedup.deduplicate_lines(given).select(
            F.coalesce("document.doc_id", F.lit(-1)), "lines", "dropped", F.sha2("kept", 256))
        assert sorted(map(tuple, found.collect())) == sorted(expected_lines(given.collect()))
    cleaned = line_dedup.without_repeated_lines(documents(spark))
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert cleaned.where("doc_id = 7").first().text == "first"
    assert line_dedup.deduplicate_lines(given.limit(0)).count() == 0


def test_licences_are_found_in_lines_and_paragraphs(spark):
    wrapped = licences.TEMPLATES["ISC"][1].replace("purpose\n", "purpose\r\n")
    given = documents(spark, ["text\nReleased under the MIT License!\nmore", f"code\n\n{wrapped}\n\nend",
                              "A licence to kill, released under pressure", None, ""] + TEXTS)
    found = {(r.doc_id, r.licence) for r in licences.scan_licences(given).collect()}
    assert found == {(0, "MIT"), (1, "ISC")}


def test_licences_are_found_within_longer_lines(spark):
    filler = " ".join(f"word{i}" for i in range(500))
    permission = " ".join(licences.TEMPLATES["ISC"][1].split())
    given = documents(spark, ["(c) 2020 Foo. Released under the MIT License. Contact us.",
                              f"{filler} {permission} {filler}",
                              f"{filler} SPDX-License-Identifier: Unknown {filler}",
                              f"{filler} SPDX-License-Identifier", *TEXTS])
    found = {(r.doc_id, r.licence, r.similarity) for r in licences.scan_licences(given).collect()}
    assert found == {(0, "MIT", 1.0), (1, "ISC", 1.0)}


def test_related_licences_are_told_apart(spark):
    notice = """This {} is free software; you can redistribute it and/or modify it under the terms
    of the GNU {} Public License as published by the Free Software Foundation; either version {} of
    the License, or (at your option) any later version."""
    commons = "This work is licensed under a Creative Commons {} International License."
    expected = {
        "GPL-2.0": notice.format("program", "General", "2"),
        "GPL-3.0": notice.format("program", "General", "3"),
        "LGPL-2.1": notice.format("library", "Lesser General", "2.1"),
        "AGPL-3.0": notice.format("program", "Affero General", "3"),
        "CC-BY-4.0": commons.format("Attribution 4.0"),
        "CC-BY-NC-4.0": commons.format("Attribution-NonCommercial 4.0"),
        "CC-BY-NC-ND-4.0": commons.format("Attribution-NonCommercial-NoDerivatives 4.0"),
        "CC-BY-SA-3.0": "Text. Licensed under CC BY-SA 3.0. More text.",
    }
    both = "Licensed under CC BY 4.0.\nReleased under the MIT License."
    given = documents(spark, [*expected.values(), both, *TEXTS])
    found = {(r.doc_id, r.licence) for r in licences.scan_licences(given).collect()}
    assert found == {*enumerate(expected), (8, "CC-BY-4.0"), (8, "MIT")}
