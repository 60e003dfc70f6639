"""Interpolated modified Kneser-Ney model of any order from two, counted in Spark.

Training takes two passes over the texts. The first counts words and numbers them, frequent
ones lowest. The second counts runs of ``order`` words, as these numbers, which compress
well. Runs are dealt out by their hash, so even a word that begins a third of them is spread
over all parts. Each part merges its counts, writes them as a table of sorted hashes and
passes on what they say about runs that are a word shorter, down to single words. Workers
that score texts memory-map these tables, so they hold in memory only the pages they touch.

A worker keeps one number per word of the texts at hand. Whole runs, which take several, are
put together for a few of them at a time, just before they are packed.

The tables lie in a shared folder that is mounted at the same path on all machines. Each is
written under a temporary name and renamed; a repeated task writes the same bytes again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.hash_tables import (
    fold,
    look_up,
    pack,
    part_of,
    row_codes,
    unpack,
    write_table,
)
from formgrid.llm.words import Texts, hashes, mix, slices, words

ORDER = 3
# Hash of the end of a text, which counts as a word.
END = np.uint64(2)
# Numbers of words that training did not see, and of what lies before a text.
UNKNOWN, START, FIRST_WORD = 0, 1, 2
TRAINED_AT_ONCE, SCORED_AT_ONCE = 3_000_000, 1_000_000
BYTES_PER_PART = 8 << 20
MOST_PART_BITS = 24
# Runs are hashed so many at a time, and merged in 2**TURN_BITS turns.
HASHED_AT_ONCE, TURN_BITS = 1 << 18, 3
# What is known about a run: the number of different words before it (how often it occurs, for
# the longest runs and those that begin a text), the same added up over the runs that are a
# word longer and begin with it, and how many of those have one, two and more.
SEEN, TOTAL, ONCE, TWICE, MORE = range(5)
DEALT = "part long, packed binary, sums binary"


class Tokens(NamedTuple):
    """Hashes of words, with an end after each text; the text of each; other columns."""

    word: np.ndarray
    text: np.ndarray
    texts: int
    others: list[list[pa.Array]]


def tokens(parts: Iterator[pa.RecordBatch], most: int) -> Iterator[Tokens]:
    """The tokens of the texts in the first column, about ``most`` at a time."""
    held, size, count = [], 0, 0

    def gathered() -> Tokens:
        word, text, others = zip(*held, strict=True)
        held.clear()
        return Tokens(np.concatenate(word), np.concatenate(text), count, list(others))

    for part in parts:
        for texts in slices(part.column(0)):
            word, text = text_tokens(texts)
            held.append((word, text + count,
                         [c.slice(texts.first, len(texts)) for c in part.columns[1:]]))
            size += len(word)
            count += len(texts)
            if size >= most:
                yield gathered()
                size, count = 0, 0
    if held:
        yield gathered()


def text_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts)
    ends = np.cumsum(found.counts(texts))
    return (np.insert(hashes(texts, found, fold=True), ends, END),
            np.insert(found.text, ends, np.arange(len(texts))))


def merge(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted; an order that sorts all; and where each key begins in it."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[first], order, first


def add_up(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of a sorted column's values per key."""
    return np.add.reduceat(values, first) if len(first) else values


def dealt(part: np.ndarray, rows: Callable[[slice], np.ndarray]) -> pa.RecordBatch:
    """Rows (as columns of numbers) packed for every part; ``part`` is sorted.

    ``rows`` makes those of one part when they are needed.
    """
    parts, first = np.unique(part, return_index=True)
    packed = [pack(rows(slice(a, b))) for a, b in zip(first, [*first[1:], len(part)], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int64()), pa.array(packed, pa.binary()),
         pa.array([b""] * len(parts), pa.binary())], names=["part", "packed", "sums"])


def count_words(parts: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for some in tokens(parts, TRAINED_AT_ONCE):
        keys, counts = np.unique(some.word, return_counts=True)
        rows = np.stack((keys, counts.astype(np.uint64)))
        yield dealt(part_of(keys, bits), lambda part, rows=rows: rows[:, part])


def number_words(group: pa.Table, folder: str, bits: int) -> pa.Table:
    """Write the words of one part with their counts; a word's code is its rank by count."""
    rows = np.concatenate([unpack(x.as_py(), 2) for x in group["packed"]], axis=1)
    keys, order, first = merge(rows[0])
    counts = add_up(rows[1, order], first)
    by_count = np.argsort(~counts, kind="stable")
    rank = np.empty(len(keys), np.int64)
    rank[by_count] = np.arange(len(keys))
    write_table(f"{folder}/words-{group['part'][0]}", bits, keys, counts[by_count, None], rank,
                exact=True)
    return pa.table({"words": [len(keys)], "tokens": [int(counts.sum())]})


def find_words(folder: str, bits: int, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and count of every word. Parts take turns, so frequent words have low numbers."""
    distinct = pa.array(word).dictionary_encode()
    word, which = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
    rank, counts = look_up(f"{folder}/words-", bits, word, 1)
    numbers = (rank << bits) + part_of(word, bits) + FIRST_WORD
    return np.where(rank < 0, UNKNOWN, numbers).astype(np.uint64)[which], counts[which, 0]


def runs_of(numbers: np.ndarray, text: np.ndarray, order: int, at: np.ndarray | None = None
            ) -> np.ndarray:
    """Every word, or those ``at`` some places (last row), with the words before it in its text."""
    at = np.arange(len(numbers)) if at is None else at
    runs = np.full((order, len(at)), START, np.uint64)
    runs[-1] = numbers[at]
    for back in range(1, order):
        same = np.flatnonzero((at >= back) & (text[np.maximum(at - back, 0)] == text[at]))
        runs[-1 - back, same] = numbers[at[same] - back]
    return runs


def run_keys(runs: np.ndarray) -> np.ndarray:
    """Hashes of runs of words."""
    return mix(fold(runs))


def deal_runs(keys: np.ndarray, rows: Callable[[slice], np.ndarray], bits: int) -> pa.RecordBatch:
    """Runs and their values for every part, sorted by their first words so that they compress.

    ``keys`` are the sorted hashes of the runs, and ``rows`` makes the rows of a slice of them.
    """
    def compressible(some: slice) -> np.ndarray:
        own = rows(some)
        first, second = (int(row.max(initial=0)).bit_length() for row in own[:2])
        room = 64 - max(first, 1)
        return own[:, np.argsort(own[0] << np.uint64(room)
                                 | own[1] >> np.uint64(max(0, second - room)))]

    return dealt(part_of(keys, bits), compressible)


def count_runs(parts: Iterator[pa.RecordBatch], folder: str, bits: int, order: int
               ) -> Iterator[pa.RecordBatch]:
    for some in tokens(parts, TRAINED_AT_ONCE):
        numbers, text = find_words(folder, bits, some.word)[0], some.text
        del some
        keys = np.empty(len(numbers), np.uint64)
        for start in range(0, len(keys), HASHED_AT_ONCE):
            at = np.arange(start, min(start + HASHED_AT_ONCE, len(keys)))
            keys[at] = run_keys(runs_of(numbers, text, order, at))
        # A turn takes whole parts.
        turn_bits = min(bits, TURN_BITS)
        turns = part_of(keys, turn_bits).astype(np.uint8)
        for turn in range(1 << turn_bits):
            at = np.flatnonzero(turns == turn)
            if len(at):
                yield count_some(numbers, text, keys[at], at, bits, order)


def count_some(numbers: np.ndarray, text: np.ndarray, keys: np.ndarray, at: np.ndarray, bits: int,
               order: int) -> pa.RecordBatch:
    """Count the runs that end ``at`` some places and have these hashes."""
    keys, by_key, first = merge(keys)
    counts = np.diff(first, append=len(by_key)).astype(np.uint64)
    at = at[by_key[first]]
    return deal_runs(keys, lambda some: np.stack(
        (*runs_of(numbers, text, order, at[some]), counts[some])), bits)


def merge_part(group: pa.Table, folder: str, bits: int, size: int, order: int) -> pa.Table:
    """Write the runs of one part; return what they say about shorter ones, or the totals."""
    width = 1 if size == order else 5
    rows = np.concatenate([unpack(x.as_py(), size + width) for x in group["packed"]], axis=1)
    keys, by_key, first = merge(run_keys(rows[:size]))
    values = np.stack([add_up(column[by_key], first) for column in rows[size:]])
    runs, seen = rows[:size, by_key[first]], values[SEEN]
    del rows
    part = group["part"][0].as_py()
    write_table(f"{folder}/{size}-{part}", bits, keys, *row_codes(values.T))

    sums = np.zeros((order, 4), np.int64)
    for passed in group["sums"]:
        if len(passed.as_py()):
            sums += np.frombuffer(passed.as_py(), "<i8").reshape(order, 4)
    sums[size - 1] += [(seen == n).sum() for n in (1, 2, 3, 4)]
    if size == 1:
        totals = [seen.sum(), *sums.ravel()]
        return pa.table({n: [int(x)] for n, x in zip(sum_names(order), totals, strict=True)})

    runs, seen = runs[:, seen > 0], seen[seen > 0]
    keys, by_key, first = merge(run_keys(runs[:-1]))
    at, counts = by_key[first], seen[by_key]
    after = np.zeros((5, len(keys)), np.uint64)
    for row, column in ((TOTAL, counts), (ONCE, counts == 1), (TWICE, counts == 2), (MORE, counts > 2)):
        after[row] = add_up(column.astype(np.uint64), first)
    batches = [deal_runs(keys, lambda some: np.concatenate((runs[:-1, at[some]], after[:, some])),
                         bits)]
    del after

    keys, by_key, first = merge(run_keys(runs[1:]))
    ends = by_key[first]
    # Nothing comes before the beginning of a text, so runs there keep their counts.
    before = np.where(runs[1, ends] == START, add_up(seen[by_key], first),
                      np.diff(first, append=len(by_key))).astype(np.uint64)
    batches.append(deal_runs(keys, lambda some: np.concatenate(
        (runs[1:, ends[some]], before[None, some], np.zeros((4, len(before[some])), np.uint64))),
        bits))
    own = pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int64()), pa.array([pack(np.zeros((size + 4, 0), np.uint64))]),
         pa.array([sums.tobytes()])], names=["part", "packed", "sums"])
    return pa.Table.from_batches([*batches, own])


def sum_names(order: int) -> list[str]:
    """Totals of a model; ``2_1`` is the number of word pairs with a count of one."""
    return ["pairs", *(f"{size}_{n}" for size in range(1, order + 1) for n in (1, 2, 3, 4))]


class Model(NamedTuple):
    """Where the tables lie, how many top bits name a part, the corpus totals and the order."""

    folder: str
    bits: int
    sums: dict[str, int]
    order: int

    def discounts(self, size: int) -> np.ndarray:
        """What counts of 0, 1, 2 and more lose; 0.75 each where counts are too few."""
        one, two, three, four = (self.sums[f"{size}_{n}"] for n in (1, 2, 3, 4))
        if not (one and two and three):
            return np.array([0, 0.75, 0.75, 0.75])
        share = one / (one + 2 * two)
        found = (1 - 2 * share * two / one, 2 - 3 * share * three / two,
                 3 - 4 * share * four / three)
        return np.array([0, *(min(max(d, 0.01), n) for n, d in enumerate(found, 1))])


def train(texts: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count the runs of ``order`` words of all whole texts; write the model to ``folder``.

    Null texts count as empty ones; repeated rows count each time.
    """
    if order < 2:
        raise ValueError(f"the order must be two or more, not {order}")
    folder = folder.removeprefix("file://")
    if "://" in folder:
        raise ValueError(f"a mounted folder is needed to map the model's files, not {folder}")
    os.makedirs(folder, exist_ok=True)
    texts = texts.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_PART_BITS, max(0, int(size // BYTES_PER_PART)).bit_length())

    counted = texts.mapInArrow(lambda parts: count_words(parts, bits), DEALT).groupBy(
        "part").applyInArrow(lambda group: number_words(group, folder, bits),
                             "words long, tokens long")
    sums = total(counted)

    level = texts.mapInArrow(lambda parts: count_runs(parts, folder, bits, order), DEALT)
    for size in range(order, 0, -1):
        level = level.groupBy("part").applyInArrow(
            lambda group, *, size=size: merge_part(group, folder, bits, size, order),
            DEALT if size > 1 else ", ".join(f"`{s}` long" for s in sum_names(order)))
    model = Model(folder, bits, sums | total(level), order)
    with open(f"{folder}/model.json", "w", encoding="utf-8") as file:
        json.dump(model._asdict(), file)
    return model


def total(rows: DataFrame) -> dict[str, int]:
    """The sum of every column."""
    return rows.agg(*(F.coalesce(F.sum(f"`{c}`"), F.lit(0)).alias(c) for c in rows.columns)
                    ).first().asDict()


def chances(model: Model, numbers: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The chance of each word, given by number, after the words before it in its text."""
    sums = model.sums
    runs = runs_of(np.append(numbers, START), np.append(text, -1), model.order)
    begins = np.diff(text, prepend=-1) != 0

    def known(size: int) -> list[np.ndarray]:
        """The lessened count of the run that ends at each word. Unless it is the longest, also
        how often words follow the run just before it, and the share left for unseen ones."""
        width = 1 if size == model.order else 5
        # The last one is the run before any text.
        values = look_up(f"{model.folder}/{size}-", model.bits, run_keys(runs[-size:]), width)[1].T
        seen = values[SEEN, :-1]
        seen = seen - model.discounts(size)[np.minimum(seen, 3).astype(np.int64)]
        if size == model.order:
            return [seen]
        whole = values[TOTAL].astype(float)
        left = model.discounts(size + 1)[1:] @ values[ONCE:] / np.maximum(whole, 1)
        left[whole == 0] = 1
        return [seen, *(np.where(begins, x[-1], np.roll(x, 1)[:-1]) for x in (whole, left))]

    seen, *context = known(1)
    kinds = np.array([0, sums["1_1"], sums["1_2"], sums["words"] - sums["1_1"] - sums["1_2"]])
    pairs = max(sums["pairs"], 1)
    spare = float(model.discounts(1) @ kinds) / pairs if sums["pairs"] else 1.0
    chance = seen / pairs + spare / (sums["words"] + 1)
    for size in range(2, model.order + 1):
        whole, left = context
        seen, *context = known(size)
        chance = seen / np.maximum(whole, 1) + left * chance
    return chance


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every whole text.

    Scores are base-10 logarithms of the text's probability, its end included; the base
    score uses single words with 0.1 added to every count. A null text is empty.
    """
    sums = model.sums

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in tokens(parts, SCORED_AT_ONCE):
            numbers, counts = find_words(model.folder, model.bits, some.word)
            base = (counts + 0.1) / (sums["tokens"] + 0.1 * (sums["words"] + 1))
            chance = chances(model, numbers, some.text)
            columns = [np.bincount(some.text, minlength=some.texts),
                       np.bincount(some.text[counts > 0], minlength=some.texts),
                       np.bincount(some.text, np.log10(base), some.texts),
                       np.bincount(some.text, np.log10(chance), some.texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([ids for ids, in some.others]), *map(pa.array, columns)],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("text", "doc_id").mapInArrow(
        batches, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """One fold of the documents by the CRC-32 of their id; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == 0
