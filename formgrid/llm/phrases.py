"""Phrases whose words belong together, mined from depth-truncated suffix trees.

The words that follow each position of a text form a suffix. A tree of all suffixes, cut
off after a few words, holds the count of every short phrase, but not in the memory of one
machine. It is therefore built in parts, none of which needs another:

1. A first pass counts words and word pairs in a table of hashed counters. Phrases below the
   smallest count cannot begin or continue where a counter is too low, so the second pass
   ends suffixes there. The table has a fixed size; where words share a counter, suffixes
   are longer than need be, but no count changes.
2. The first two words of suffixes, their prefix, are put into groups by the counters, each
   within a budget of memory. A prefix above the budget is extended by the words after it.
3. A second pass deals suffixes out to these groups, equal ones of a task as one. Each group
   sorts its suffixes into a tree, and the leaves below a node add up to its phrase's count.

Every word of a text begins a suffix, so suffixes take several times the space of the texts if
their words are written as hashes. The first pass therefore also finds the commonest words. They
are written as numbers of two bytes, and only the others as hashes.

The counts then decide how well the words of a phrase hold together, with plain joins.
Words are told apart by 64-bit hashes, which differ between languages.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.rows import settle
from formgrid.llm.words import MULTIPLIER, UPPER, hashes, mix, slices, spans

DEPTH = 4
SMALLEST_COUNT = 30
# A phrase within a longer one is left out if the longer one makes up this percentage of it.
COVERED_PERCENT = 80
# Suffixes that one group may hold, about 50 bytes each while it is built.
GROUP_SUFFIXES = 1_000_000
WORDS_AT_ONCE = 300_000
# Counted words, and the bytes of their texts, that a task may hold before it deals them out.
HELD_WORDS, HELD_BYTES = 300_000, 1 << 25

COUNTER_BITS = 26
PART_BITS, CLASS_BITS = 10, 16
PER_PART, PER_CLASS = 1 << (COUNTER_BITS - PART_BITS), 1 << (COUNTER_BITS - CLASS_BITS)
# Words count in half of the parts. Each numbers so many words that all numbers fit two bytes.
COMMON_PER_PART = 127
NO_NUMBER = 0xFFFF

PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
LOWER = np.where(UPPER, np.arange(256) + 32, np.arange(256)).astype(np.uint8)
NO_LANGUAGE = "und"


class Chunk(NamedTuple):
    """Consecutive words of some texts: hash, piece and place in ``data``, and the
    hashed language of every piece's text."""

    words: np.ndarray
    piece: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    language: np.ndarray
    data: np.ndarray


def chunks(parts: Iterator[pa.RecordBatch], size: int = WORDS_AT_ONCE) -> Iterator[Chunk]:
    """The words of all (language hash, text) rows, some hundred thousand at a time."""
    held, count, pieces, place = [], 0, 0, 0
    for part in parts:
        languages = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for texts in slices(part.column(1)):
            found = spans(texts, GAPS[texts.data])
            language = languages[texts.first + found.text]
            cut = np.concatenate(([0], np.cumsum(PIECE_ENDS[texts.data], dtype=np.int64)))
            held.append(Chunk(mix(hashes(texts, found, fold=True) ^ language),
                              cut[found.starts] + found.text + pieces,
                              found.starts + place, found.ends + place, language, texts.data))
            count += len(found.starts)
            pieces += int(cut[-1]) + len(texts)
            place += len(texts.data)
            if count >= size:
                yield Chunk(*map(np.concatenate, zip(*held, strict=True)))
                held, count, pieces, place = [], 0, 0, 0
    if held:
        yield Chunk(*map(np.concatenate, zip(*held, strict=True)))


def word_counters(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(65 - COUNTER_BITS)).astype(np.int64)


def pair_counters(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The positions that begin a pair of words, and each pair's counter."""
    first = np.flatnonzero(chunk.piece[1:] == chunk.piece[:-1])
    pairs = mix(chunk.words[first] * np.uint64(MULTIPLIER) + chunk.words[first + 1])
    return first, word_counters(pairs) + (1 << (COUNTER_BITS - 1))


def pack_counts(at: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted counter numbers as gaps of one byte, with two bytes of each count.

    A longer gap takes further entries, whose counts are zero.
    """
    gaps = np.diff(at, prepend=0)
    ends = np.cumsum(gaps // 255 + 1) - 1
    steps = np.full(int(ends[-1]) + 1 if len(ends) else 0, 255, np.uint8)
    steps[ends] = gaps % 255
    known = np.zeros(len(steps), np.uint16)
    known[ends] = np.minimum(counts, 0xFFFF)
    return steps.tobytes() + (known & 0xFF).astype(np.uint8).tobytes() + (
        known >> 8).astype(np.uint8).tobytes()


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, low, high = np.frombuffer(packed, np.uint8).reshape(3, -1)
    return np.cumsum(steps, dtype=np.int64), low + high.astype(np.int64) * 256


def count_prefixes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs by counter, and words found several times, one row per part of
    the table."""
    words, pairs = [], []
    for chunk in chunks(parts):
        words.append(chunk.words)
        pairs.append(pair_counters(chunk)[1].astype(np.uint32))
        if sum(map(len, words)) >= 3 * WORDS_AT_ONCE:
            yield packed_parts(np.concatenate(words), np.concatenate(pairs))
            words, pairs = [], []
    if words:
        yield packed_parts(np.concatenate(words), np.concatenate(pairs))


def packed_parts(words: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    at, counts = np.unique(np.concatenate((word_counters(words).astype(np.uint32), pairs)),
                           return_counts=True)
    at = at.astype(np.int64)
    words, times = np.unique(words, return_counts=True)
    words = words[times > 2]
    limits = np.arange(0, (1 << COUNTER_BITS) + 1, PER_PART)
    edges, word_edges = np.searchsorted(at, limits), np.searchsorted(word_counters(words), limits)
    rows = [(p, pack_counts(at[a:b] - p * PER_PART, counts[a:b]),
             words[word_edges[p]:word_edges[p + 1]].tobytes())
            for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
         pa.array([r[2] for r in rows], pa.binary())], names=["part", "counts", "words"])


def merge_counts(groups: Iterator[pa.RecordBatch], smallest: int) -> tuple[bytes, bytes, bytes]:
    """Which counters of a part reach ``smallest``, as bits, how much its classes hold, and its
    commonest words."""
    totals, words = np.zeros(PER_PART, np.int64), np.zeros(0, np.uint64)
    for batch in groups:
        for packed in batch.column("counts"):
            at, counts = unpack_counts(packed.as_py())
            totals += np.bincount(at, counts, PER_PART).astype(np.int64)
        words = np.unique(np.concatenate(
            [words, *(np.frombuffer(w.as_py(), np.uint64) for w in batch.column("words"))]))
    frequent = totals >= smallest
    sizes = np.where(frequent, totals, 0).reshape(-1, PER_CLASS).sum(axis=1)
    order = np.argsort(-totals[word_counters(words) % PER_PART], kind="stable")
    return (np.packbits(frequent).tobytes(), sizes.astype("<i8").tobytes(),
            words[order[:COMMON_PER_PART]].tobytes())


class Plan(NamedTuple):
    """Counters that reach the smallest count, and the first group and number of groups of
    every class of prefixes; groups below ``shared`` hold parts of extended prefixes. The
    place of a word in ``common``, which is sorted and begins with 0, is its number."""

    common: np.ndarray
    frequent: np.ndarray
    group: np.ndarray
    groups: np.ndarray
    shared: int

    def is_frequent(self, counter: np.ndarray) -> np.ndarray:
        return (self.frequent[counter >> 3] >> (7 - (counter & 7)).astype(np.uint8) & 1).astype(bool)

    def group_of(self, counter: np.ndarray, rest: np.ndarray) -> np.ndarray:
        kind = counter // PER_CLASS
        return self.group[kind] + (rest % self.groups[kind].astype(np.uint64)).astype(np.int64)


def group_prefixes(sizes: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Put classes of prefixes into groups within the budget, the largest first.

    A class above the budget gets several groups of its own, by the words after the prefix.
    """
    groups = np.maximum(-(-sizes // budget), 1)
    group, used = np.zeros(len(sizes), np.int64), 0
    for kind in np.flatnonzero(groups > 1):
        group[kind] = used
        used += int(groups[kind])
    room: list[tuple[int, int]] = []
    for kind in sorted(np.flatnonzero(groups == 1), key=lambda k: -sizes[k]):
        size = int(sizes[kind])
        if room and -room[0][0] >= size:
            left, fits = room[0]
            heapq.heapreplace(room, (left + size, fits))
        else:
            fits = len(room)
            heapq.heappush(room, (size - budget, fits))
        group[kind] = used + fits
    return group, groups, used


def plan_groups(texts: DataFrame, smallest: int, budget: int) -> Plan:
    """Count prefixes and group them."""

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
              ) -> Iterator[pa.RecordBatch]:
        bits, sizes, common = merge_counts(batches, smallest)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int64()), pa.array([bits]), pa.array([sizes]),
             pa.array([common])], names=["part", "frequent", "sizes", "common"])

    counted = texts.mapInArrow(count_prefixes, "part long, counts binary, words binary")
    merged = counted.groupBy("part").applyInArrow(
        merge, "part long, frequent binary, sizes binary, common binary")
    common = [np.zeros(1, np.uint64)]
    frequent = np.zeros((1 << PART_BITS, PER_PART // 8), np.uint8)
    sizes = np.zeros((1 << PART_BITS, PER_PART // PER_CLASS), np.int64)
    for row in merged.collect():
        frequent[row["part"]] = np.frombuffer(row["frequent"], np.uint8)
        sizes[row["part"]] = np.frombuffer(row["sizes"], "<i8")
        common.append(np.frombuffer(row["common"], np.uint64))
    return Plan(np.unique(np.concatenate(common)), frequent.ravel(), *group_prefixes(sizes.ravel(), budget))


def distinct_suffixes(chunk: Chunk, plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, words (0 after the end) and count of every distinct suffix of two words or more."""
    first, pairs = pair_counters(chunk)
    frequent = plan.is_frequent(word_counters(chunk.words))
    known = plan.is_frequent(pairs) & frequent[first] & frequent[first + 1]
    goes_on = np.zeros(len(chunk.words) + DEPTH, bool)
    goes_on[first[known]] = True
    first, pairs = first[known], pairs[known]
    suffixes = np.zeros((len(first), DEPTH), np.uint64)
    suffixes[:, 0] = chunk.words[first]
    alive = np.ones(len(first), bool)
    rest = np.zeros(len(first), np.uint64)
    for step in range(1, DEPTH):
        alive = alive & goes_on[first + step - 1]
        suffixes[alive, step] = chunk.words[first[alive] + step]
        if step > 1:
            rest = mix(rest * np.uint64(MULTIPLIER) + suffixes[:, step])
    key = mix(suffixes[:, 0] * np.uint64(MULTIPLIER) + mix(suffixes[:, 1] + rest))
    _, kept, counts = np.unique(key, return_index=True, return_counts=True)
    return plan.group_of(pairs[kept], rest[kept]), suffixes[kept], counts


def number_words(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The number of every common word; others get ``NO_NUMBER``."""
    numbers = np.minimum(np.searchsorted(common, words), len(common) - 1)
    return np.where(common[numbers] == words, numbers, NO_NUMBER).astype(np.uint16)


def pack_suffixes(suffixes: np.ndarray, numbers: np.ndarray) -> bytes:
    """Numbers of all first words, then of all second ones and so on, low bytes before high
    bytes, and after them the words without a number.

    First words are written as steps, which are small if suffixes are sorted by number.
    """
    steps = numbers.T.astype("<u2", order="C")
    steps[0, 1:] -= numbers[:-1, 0]
    planes = steps.view(np.uint8).reshape(DEPTH, len(numbers), 2).transpose(0, 2, 1)
    return planes.tobytes() + suffixes.T[numbers.T == NO_NUMBER].tobytes()


def unpack_suffixes(packed: bytes, count: int, common: np.ndarray) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, 2 * DEPTH * count).reshape(DEPTH, 2, count)
    numbers = planes[:, 0] + planes[:, 1].astype(np.uint16) * np.uint16(256)
    numbers[0] = np.cumsum(numbers[0], dtype=np.uint16)
    suffixes = common[np.minimum(numbers, len(common) - 1)]
    suffixes[numbers == NO_NUMBER] = np.frombuffer(packed, np.uint64, offset=2 * DEPTH * count)
    return suffixes.T


class Words(NamedTuple):
    """Distinct words in the order of their hashes. The number of words in a language is held
    as the count of a word without text."""

    words: np.ndarray
    counts: np.ndarray
    languages: np.ndarray
    texts: pa.Array


NO_WORDS = Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64),
                 pa.array([], pa.binary()))


def add_words(held: Words, chunk: Chunk, plan: Plan) -> Words:
    """Count the frequent words of a chunk together with those held."""
    some = np.flatnonzero(plan.is_frequent(word_counters(chunk.words)))
    words, first, counts = np.unique(chunk.words[some], return_index=True, return_counts=True)
    languages, totals = np.unique(chunk.language, return_counts=True)
    first, nowhere = some[first], np.zeros(len(languages), np.int64)
    words, counts = np.concatenate((words, languages)), np.concatenate((counts, totals))
    new = np.flatnonzero(~np.isin(words, held.words))
    starts, ends = (np.concatenate((x[first], nowhere))[new] for x in (chunk.starts, chunk.ends))
    data = LOWER[chunk.data]
    texts = pa.array([data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())

    every = np.concatenate((held.words, words[new]))
    order = np.argsort(every)
    every = every[order]
    sums = np.concatenate((held.counts, np.zeros(len(new), np.int64)))[order]
    sums[np.searchsorted(every, words)] += counts
    language = np.concatenate((held.languages, np.concatenate((chunk.language[first], languages))[new]))
    return Words(every, sums, language[order], pa.concat_arrays([held.texts, texts]).take(pa.array(order)))


def deal(columns: dict[str, pa.Array], size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns.get(name, pa.nulls(size, kind)) for name, kind in DEALT_TYPES.items()],
        names=list(DEALT_TYPES))


def deal_words(held: Words, plan: Plan) -> pa.RecordBatch:
    """The words of every group, one row per group."""
    group = plan.group_of(word_counters(held.words), held.words)
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)), pa.int32())
    columns = {"words": held.words.view(np.int64), "word_counts": held.counts,
               "languages": held.languages.view(np.int64), "texts": held.texts}
    return deal({"group": pa.array(groups, pa.int64())} | {
        name: pa.ListArray.from_arrays(offsets, pa.array(column).take(pa.array(order)))
        for name, column in columns.items()}, len(groups))


def deal_suffixes(parts: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    """Suffixes and words for every group, sorted so that equal beginnings compress."""
    held = NO_WORDS
    for chunk in chunks(parts):
        group, suffixes, counts = distinct_suffixes(chunk, plan)
        numbers = number_words(suffixes, plan.common)
        order = np.lexsort((numbers[:, 1], numbers[:, 0], group))
        group, suffixes, numbers = group[order], suffixes[order], numbers[order]
        counts = counts[order].astype("<i8")
        groups, first = np.unique(group, return_index=True)
        edges = list(zip(first, np.append(first[1:], len(group))))
        yield deal({
            "group": pa.array(groups, pa.int64()),
            "suffixes": pa.array([pack_suffixes(suffixes[a:b], numbers[a:b]) for a, b in edges], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in edges], pa.binary())}, len(groups))
        held = add_words(held, chunk, plan)
        if len(held.words) >= HELD_WORDS or held.texts.nbytes >= HELD_BYTES:
            yield deal_words(held, plan)
            held = NO_WORDS
    yield deal_words(held, plan)


LONGS = pa.list_(pa.int64())
DEALT_TYPES = {"group": pa.int64(), "suffixes": pa.binary(), "counts": pa.binary(), "words": LONGS,
               "word_counts": LONGS, "languages": LONGS, "texts": pa.list_(pa.binary())}
DEALT = ("group long, suffixes binary, counts binary, words array<long>, word_counts array<long>, "
         "languages array<long>, texts array<binary>")
COUNTED = "words array<long>, count long, language long, text binary"


def tree_counts(suffixes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The phrases of two words and more at the nodes of a group's tree, with their counts.

    Sorted suffixes are the leaves of the tree from left to right; those that begin with a
    phrase lie together.
    """
    order = np.lexsort(suffixes.T[::-1])
    suffixes, counts = suffixes[order], counts[order]
    new = np.ones(len(suffixes), bool)
    new[1:] = suffixes[1:, 0] != suffixes[:-1, 0]
    for depth in range(2, DEPTH + 1):
        new[1:] |= suffixes[1:, depth - 1] != suffixes[:-1, depth - 1]
        nodes = np.flatnonzero(new)
        totals = np.add.reduceat(counts, nodes) if len(nodes) else counts
        deep = suffixes[nodes, depth - 1] != 0
        yield suffixes[nodes[deep], :depth], totals[deep]


def build_group(table: pa.Table, smallest: int, shared: int, common: np.ndarray) -> pa.Table:
    """Counts of all phrases and words of one group.

    A phrase of an extended prefix can have leaves in other groups, unless it has full
    depth, so it stays in however rare it is here.
    """
    leaves, counts = [np.zeros((0, DEPTH), np.uint64)], [np.zeros(0, np.int64)]
    dealt = table.filter(pc.is_valid(table["suffixes"]))
    for packed, count in zip(dealt["suffixes"], dealt["counts"]):
        counts.append(np.frombuffer(count.as_py(), "<i8"))
        leaves.append(unpack_suffixes(packed.as_py(), len(counts[-1]), common))
    columns = [[], [], [], []]
    is_shared = len(table) and table["group"][0].as_py() < shared
    for phrases, totals in tree_counts(np.concatenate(leaves), np.concatenate(counts)):
        some = totals >= (1 if is_shared and phrases.shape[1] < DEPTH else smallest)
        found, size = phrases[some].view(np.int64), int(some.sum())
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        columns[0].append(pa.ListArray.from_arrays(offsets, found.ravel()))
        columns[1].append(pa.array(totals[some]))
        columns[2].append(pa.nulls(size, pa.int64()))
        columns[3].append(pa.nulls(size, pa.binary()))
    words, count, language = (pc.list_flatten(table[c]).to_numpy()
                              for c in ("words", "word_counts", "languages"))
    texts = pc.list_flatten(table["texts"]).combine_chunks()
    words, first, which = np.unique(words, return_index=True, return_inverse=True)
    columns[0].append(pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32), words))
    columns[1].append(pa.array(np.bincount(which, count, len(words)).astype(np.int64)))
    columns[2].append(pa.array(language[first]))
    columns[3].append(texts.take(pa.array(first)))
    return pa.table([pa.chunked_array(c) for c in columns],
                    names=["words", "count", "language", "text"])


def phrase_counts(documents: DataFrame, smallest: int = SMALLEST_COUNT,
                  budget: int = GROUP_SUFFIXES) -> DataFrame:
    """Every word and every phrase of up to four words found ``smallest`` times or more.

    Columns: words (array of hashes), count, and for single words language (hashed) and text
    (lower case, UTF-8). Rows without text hold the number of words of a language.
    """
    texts = documents.select(language_key(F.col("lang")).alias("language"), "text")
    plan = plan_groups(texts, smallest, budget)
    shared, common = plan.shared, plan.common
    dealt = texts.mapInArrow(lambda parts: deal_suffixes(parts, plan), DEALT)
    counted = dealt.groupBy("group").applyInArrow(
        lambda table: build_group(table, smallest, shared, common), COUNTED)
    return counted.groupBy("words").agg(
        F.sum("count").alias("count"), F.max("language").alias("language"),
        F.max("text").alias("text")
    ).where((F.col("count") >= smallest) | (F.length("text") == 0))


def language_key(lang: Column) -> Column:
    return F.xxhash64(F.coalesce(lang, F.lit(NO_LANGUAGE)))


def mine_phrases(documents: DataFrame, most: int = 2000, smallest: int = SMALLEST_COUNT,
                 covered: int = COVERED_PERCENT, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``most`` phrases of each language whose words hold together best.

    ``documents`` has lang and text; null texts are empty and rows without a language count
    as ``und``. Letters A-Z are lower-cased, and no phrase crosses a punctuation mark or line
    break. A phrase of count ``a`` that is cut into parts with counts ``l`` and ``r`` scores
    ``floor(2000000 * a / (l + r))``, at the cut where that is lowest. A phrase is left out
    if one longer phrase around it makes up ``covered`` percent of its occurrences or more.

    Returns lang, rank (from 1, by score, count and phrase), phrase, a, l, r, n (words in
    the language) and score. Without any text, the result is empty.
    """
    known = settle(phrase_counts(documents, smallest, budget))
    word = known.where(F.length("text") > 0)
    phrases = known.where(F.size("words") > 1).select("words", F.col("count").alias("a"))

    parts = known.where(F.col("text").isNull() | (F.length("text") > 0))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.join(parts.select(F.col("words").alias("head"), F.col("count").alias("l")),
                   F.slice("words", F.lit(1), F.col("k")) == F.col("head"))
    cut = cut.join(parts.select(F.col("words").alias("tail"), F.col("count").alias("r")),
                   F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")) == F.col("tail"))
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    scored = cut.groupBy("words", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans_within = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.size("words") - size + 1),
                                 lambda start: F.slice("words", start, size)))))
    around = (phrases.where(F.size("words") > 2).select(spans_within.alias("words"), "a")
              .groupBy("words").agg(F.max("a").alias("longer")))
    kept = scored.join(around, "words", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    named = kept.select("words", "a", "cut", F.posexplode("words").alias("place", "word")).join(
        word.select(F.col("words")[0].alias("word"), "language", "text"), "word")
    spelled = named.groupBy("words", "a", "cut", "language").agg(
        F.array_sort(F.collect_list(F.struct("place", "text"))).alias("spelling"))
    phrase = F.array_join(F.transform("spelling", lambda s: s["text"].cast("string")), " ")
    best = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("phrase", phrase).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= most)

    lang = F.coalesce("lang", F.lit(NO_LANGUAGE))
    languages = documents.select(lang.alias("lang")).distinct().withColumn(
        "language", language_key(F.col("lang")))
    sizes = known.where(F.length("text") == 0).select("language", F.col("count").alias("n"))
    return ranked.join(sizes, "language").join(languages, "language").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        "cut.score")
