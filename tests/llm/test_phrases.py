"""Phrase mining against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from formgrid.llm import phrases

DOCUMENT = "text string, lang string, words int, language string"


def plain_phrases(rows, most, smallest):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[i:i + size])] += 1
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= smallest}
        within = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * known[p[i:j]]}
        found = []
        for phrase, a in known.items():
            if phrase not in within:
                score, _, l, r = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k,
                                      count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        n = sum(c for p, c in count.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def texts(count):
    """Made-up texts of few words, so that phrases repeat."""
    draw = random.Random(3)
    some = ["a", "B", "the", "größe", "É", "x\x1fy", "of", "tea", "-", "1"]
    return [("".join(draw.choice(some[:draw.choice((3, 10))]) + draw.choice(["  ", " ", " ", "\t", ", ", ".", "\n"])
                     for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, ""]))
            for _ in range(count)] + [(None, "en"), ("", "fr"), ("a " * 5000, "en"), ("a b of tea " * 400, "en")]


@pytest.mark.parametrize("budget", [phrases.GROUP_SUFFIXES, 40])
def test_phrases_of_every_language(spark, budget):
    rows = texts(300)
    frame = spark.createDataFrame([(*row, 1, "other") for row in rows], DOCUMENT).repartition(5)
    found = phrases.mine_phrases(frame, most=25, smallest=4, budget=budget)
    assert sorted(map(tuple, found.collect())) == sorted(plain_phrases(rows, 25, 4))


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCUMENT)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None, None, 1, "")], DOCUMENT)).count() == 0


def test_groups_keep_to_the_budget():
    sizes = np.random.default_rng(1).integers(0, 130, 500)
    group, groups, shared = phrases.group_prefixes(sizes, 100)
    held = np.bincount(group[groups == 1], sizes[groups == 1])
    assert held.max() <= 100 and (group[groups == 1] >= shared).all()
    assert (sizes <= 100 * groups).all()


def test_counts_survive_packing():
    at = np.array([0, 3, 254, 255, 511, 5000, 65535])
    counts = np.array([1, 2, 255, 256, 65535, 70000, 3])
    places, found = phrases.unpack_counts(phrases.pack_counts(at, counts))
    assert (np.bincount(places, found, 1 << 16)[at] == np.minimum(counts, 65535)).all()
    assert found.sum() == np.minimum(counts, 65535).sum()


def test_suffixes_survive_packing():
    draw = np.random.default_rng(2)
    words = np.unique(draw.integers(1, 1 << 63, 300).astype(np.uint64))
    common = np.concatenate((np.zeros(1, np.uint64), words[::2]))
    suffixes = draw.choice(np.append(words, np.uint64(0)), (500, phrases.DEPTH))
    for some in (common, common[:1]):
        numbers = phrases.number_words(suffixes, some)
        packed = phrases.pack_suffixes(suffixes, numbers)
        assert (phrases.unpack_suffixes(packed, 500, some) == suffixes).all()


def test_suffixes_take_little_more_space_than_texts(spark):
    """Even if no word pair is too rare to be dealt out."""
    draw = random.Random(5)
    # Made-up words of five letters.
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    rows = [(1, " ".join(draw.choices(words, k=500))) for _ in range(400)]
    texts = spark.createDataFrame(rows, "language long, text string").coalesce(1)
    plan = phrases.plan_groups(texts, 1, phrases.GROUP_SUFFIXES)
    batch = pa.RecordBatch.from_pylist([{"language": a, "text": b} for a, b in rows])
    dealt = pa.Table.from_batches(phrases.deal_suffixes(iter([batch]), plan))
    size = sum(len(pa.compress(b.as_py(), "lz4", asbytes=True))
               for name in ("suffixes", "counts") for b in dealt[name] if b.is_valid)
    assert size < 1.5 * sum(len(text) for _, text in rows)
