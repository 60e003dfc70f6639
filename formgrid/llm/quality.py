"""Quality rules whose thresholds are certified on labelled documents.

Every document gets a few signals (share of symbols, capitals, repeated words and lines,
word length). A rule set rejects a document when any signal lies beyond its cutoff.
Candidate rule sets, from lenient to strict, take their cutoffs from the good documents
of the training half of the labels. On the other half, an exact binomial test checks for
every language that the set rejects at most ``risk`` of the good documents. The tests of
one language run in order and stop at the first failure, so they need no correction
among themselves; the confidence is divided over the languages. Of the certified sets,
the most lenient one that rejects nearly as many bad documents as any is used. A language
with too few labels to certify anything keeps all documents that pass the fixed base
rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formgrid.llm.rows import settle
from formgrid.llm.words import SPACE, UPPER, Texts, hashes, repeats, slices, spans, windows, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = np.isin(np.arange(256), list(b"!?"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_capitals", "n_marks", "n_lines")
SIGNALS = ("symbols", "capitals", "marks", "repeats", "dup_lines", "long_words")
# Share of the good training documents beyond each cutoff, from lenient to strict.
TAILS = (0.0, 0.001, 0.0025, 0.005, 0.01)
# A stricter set must catch more than this share allows to be worth its false rejections.
ENOUGH = 0.98


def measure_texts(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of every text."""
    data, found = texts.data, words(texts)
    keys = hashes(texts, found)
    lines = spans(texts, data == 10)
    gaps = np.concatenate(([0], np.cumsum(~SPACE[data])))
    lines = type(lines)(*(x[gaps[lines.ends] > gaps[lines.starts]] for x in lines))
    _, later = repeats(hashes(texts, lines), lines.text)
    first, runs = windows(keys, found.text, 5)
    several, _ = repeats(runs, found.text[first])
    steps = np.zeros(len(keys) + 5, np.int64)
    np.add.at(steps, first[several], 1)
    np.add.at(steps, first[several] + 5, -1)
    covered = np.cumsum(steps)[:len(keys)] > 0
    size = len(texts)
    return {
        "n_words": found.counts(texts),
        "word_chars": texts.total(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.total(SYMBOLS[data]),
        "n_dup_lines": np.bincount(lines.text[later], minlength=size),
        "n_repeat_words": np.bincount(found.text[covered], minlength=size),
        "n_capitals": texts.total(UPPER[data]),
        "n_marks": texts.total(MARKS[data]),
        "n_lines": lines.counts(texts),
    }


def measure(documents: DataFrame) -> DataFrame:
    """Count words, symbols and repetitions of every whole text.

    Returns ``document`` (a struct of all input columns) and the counts, so no input
    column can clash with them. A null text counts as empty.
    """
    at = documents.columns.index("text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [measure_texts(x) for x in slices(part.column(0).field(at))]
            counts = [np.concatenate([x[c] for x in found] or [np.zeros(0)]) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c.astype(np.int64)) for c in counts)],
                names=["document", *COUNTS])

    whole = documents.select(F.struct("*").alias("document"))
    fields = [T.StructField(c, T.LongType()) for c in COUNTS]
    return whole.mapInArrow(batches, T.StructType([*whole.schema.fields, *fields]))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def signals() -> dict[str, Column]:
    """The signals that rules cut; larger is worse."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbols": share("n_symbols", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "marks": share("n_marks", "n_words"),
        "repeats": share("n_repeat_words", "n_words"),
        "dup_lines": share("n_dup_lines", "n_lines"),
        "long_words": share("word_chars", "n_words"),
    }


def at_most(failures: int, trials: int, risk: float) -> float:
    """Exact chance of at most ``failures`` in ``trials`` that fail with chance ``risk``."""
    log = lambda k: (math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                     + k * math.log(risk) + (trials - k) * math.log1p(-risk))
    return min(1.0, math.fsum(math.exp(log(k)) for k in range(failures + 1)))


def fit_rules(measured: DataFrame, labels: DataFrame, risk: float = 0.02,
              confidence: float = 0.95) -> list[tuple[str | None, dict[str, float]]]:
    """Choose the cutoffs of every language.

    ``measured`` holds doc_id, lang and the counts; ``labels`` holds doc_id and quality
    (1 good, 0 bad; null rows are ignored). Labels of a document that disagree make it
    bad. Returns (language, cutoff per signal) for the languages with a certified set.
    """
    labels = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    known = settle(measured.where(~base_failed()).join(labels, "doc_id").select(
        "lang", (F.col("quality") > 0).alias("good"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("training"),
        *(c.alias(s) for s, c in signals().items())))
    levels = [1 - t for t in TAILS]
    cut = (known.where("good and training").groupBy("lang")
           .agg(*(F.percentile(s, F.array(*map(F.lit, levels))).alias(f"cut_{s}")
                  for s in SIGNALS)))
    beyond = [F.greatest(*(F.col(s) > 1.05 * F.col(f"cut_{s}")[i] + 0.005 for s in SIGNALS))
              for i in range(len(TAILS))]
    same_lang = F.col("known.lang").eqNullSafe(F.col("cut.lang"))
    with_cutoffs = known.alias("known").join(cut.alias("cut"), same_lang)
    tallies = with_cutoffs.groupBy("cut.lang", *(f"cut_{s}" for s in SIGNALS)).agg(
        F.count_if(F.col("good") & ~F.col("training")).alias("trials"),
        *(F.count_if(b & F.col("good") & ~F.col("training")).alias(f"lost_{i}")
          for i, b in enumerate(beyond)),
        *(F.count_if(b & ~F.col("good")).alias(f"caught_{i}") for i, b in enumerate(beyond)))
    rows = tallies.collect()
    chosen = []
    for row in rows:
        caught = []
        for i in range(len(TAILS)):
            if at_most(row[f"lost_{i}"], row["trials"], risk) > (1 - confidence) / len(rows):
                break
            caught.append(row[f"caught_{i}"])
        if any(caught):
            best = next(i for i, n in enumerate(caught) if n >= ENOUGH * max(caught))
            chosen.append((row["lang"],
                           {s: 1.05 * row[f"cut_{s}"][best] + 0.005 for s in SIGNALS}))
    return chosen


def rejected(rules: list[tuple[str | None, dict[str, float]]], lang: Column) -> Column:
    """Whether any signal lies beyond its language's cutoff."""
    found, values = F.lit(False), signals()
    for name, cutoffs in rules:
        over = F.greatest(*(values[s] > cutoff for s, cutoff in cutoffs.items()))
        found = found | (lang.eqNullSafe(F.lit(name)) & over)
    return found


def judge_documents(documents: DataFrame, labels: DataFrame, risk: float = 0.02) -> DataFrame:
    """The verdict on every document: its counts, ``base_failed`` and ``kept``.

    Every input row gives one row, repeated rows and null ids included; other columns
    are ignored.
    """
    measured = settle(measure(documents.select("doc_id", "lang", "text"))
                      .select("document.doc_id", "document.lang", *COUNTS))
    rules = fit_rules(measured, labels, risk)
    return measured.select(
        "doc_id", "lang", *COUNTS, base_failed().alias("base_failed"),
        (~base_failed() & ~rejected(rules, F.col("lang"))).alias("kept"))


def keep_good(documents: DataFrame, labels: DataFrame, risk: float = 0.02) -> DataFrame:
    """The documents that pass, with their own columns.

    The texts are measured again instead of being joined to verdicts, so they are not
    shuffled.
    """
    narrow = measure(documents.select("doc_id", "lang", "text"))
    rules = fit_rules(narrow.select("document.doc_id", "document.lang", *COUNTS), labels, risk)
    return (measure(documents).where(~base_failed() & ~rejected(rules, F.col("document.lang")))
            .select("document.*"))
