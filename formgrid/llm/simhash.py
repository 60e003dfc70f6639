"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when more than half of the text's word shingles have it set in
their XXH64 hash. Documents link when their fingerprints differ in at most three bits,
and a group is everything that links reach.

Two fingerprints that differ in three bits agree on at least one of any four disjoint
sets of bits. Each distinct fingerprint is therefore sent to four buckets, one for its
bits in every such set; buckets that grow too large are divided again by the bits still
free. In a bucket, the fingerprints are sorted by Gray rank, which brings similar ones
together, and indexed by a tree whose nodes keep the bits that all fingerprints below
share. The search compares nodes from the top, adds up the differences in shared bits
and drops a pair of nodes, with all fingerprints below, once they exceed three. Pairs
of nodes already known to be in one group are dropped as well, so a bucket full of near
copies is not compared pair by pair. A bucket reports one link per fingerprint at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.graph import components
from formgrid.llm.rows import settle, text_key
from formgrid.llm.words import SPACE, UPPER, Texts, slices, words

SEED = 42
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 14
BUCKET_LIMIT = 100_000
ALL_BITS = (1 << 64) - 1


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """The fingerprint of every text; zero for a text without words."""
    found = words(texts)
    if not len(found.starts):
        return np.zeros(len(texts), np.uint64)
    lengths = found.ends - found.starts
    solid = texts.data[~SPACE[texts.data]]
    line = np.full(len(solid) + len(lengths), 32, np.uint8)
    line[np.arange(len(solid)) + np.repeat(np.arange(len(lengths)), lengths)] = np.where(
        UPPER[solid], solid + 32, solid)
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths

    counts = found.counts(texts)
    firsts = np.cumsum(counts) - counts
    runs = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    begins = np.cumsum(runs) - runs
    owner = np.repeat(np.arange(len(texts)), runs)
    word = firsts[owner] + np.arange(len(owner)) - begins[owner]
    last = word + np.minimum(counts[owner], shingle) - 1
    text, digest = line.tobytes(), xxhash.xxh64_intdigest
    hashed = np.fromiter((digest(text[a:b], SEED) for a, b in
                          zip(starts[word].tolist(), ends[last].tolist(), strict=True)),
                         np.uint64, len(word))
    bits = np.unpackbits(hashed.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")
    full = np.flatnonzero(runs)
    votes = np.add.reduceat(bits, begins[full], axis=0, dtype=np.int64)
    result = np.zeros(len(texts), np.uint64)
    result[full] = np.packbits(2 * votes > runs[full, None], axis=1,
                               bitorder="little").view("<u8")[:, 0]
    return result


def fingerprint_documents(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, row (text key) and fingerprint (as a signed long) of every document."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            marks = [fingerprints(x, shingle) for x in slices(part.column(2))]
            marks = np.concatenate(marks or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(marks)],
                                             names=["doc_id", "row", "fingerprint"])

    return documents.select("doc_id", text_key(F.col("text")).alias("row"), "text").mapInArrow(
        batches, "doc_id long, row long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of every code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def group(size: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Merge the groups in ``labels`` (each named by its smallest member) along links."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def link_buckets(buckets: np.ndarray, codes: np.ndarray, distance: int) -> np.ndarray:
    """Group the codes of each bucket that links of at most ``distance`` bits connect.

    Both arrays are sorted by bucket and Gray rank. Returns for every code the index of
    the first one in its group.
    """
    size = len(codes)
    labels = np.arange(size)
    near = np.flatnonzero((buckets[1:] == buckets[:-1])
                          & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance))
    labels = group(size, near, near + 1, labels)

    # Level 0 holds the codes; a node above covers up to FAN_OUT nodes of its bucket.
    levels = [(np.arange(size + 1), codes, ~codes, buckets)]
    while len(np.unique(levels[-1][3])) < len(levels[-1][3]):
        _, ones, zeros, owner = levels[-1]
        begins = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        place = np.arange(len(owner)) - np.repeat(begins, np.diff([*begins, len(owner)]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        levels.append((np.append(first, len(owner)), np.bitwise_and.reduceat(ones, first),
                       np.bitwise_and.reduceat(zeros, first), owner[first]))
    if len(levels) == 1:
        return labels

    def spans_of(labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lowest and highest label below every node."""
        found = [(labels, labels)]
        for first, *_ in levels[1:]:
            found.append((np.minimum.reduceat(found[-1][0], first[:-1]),
                          np.maximum.reduceat(found[-1][1], first[:-1])))
        return found

    known, pending = spans_of(labels), 0
    roots = np.arange(len(levels[-1][3]))
    stack = [(len(levels) - 1, roots, roots)]
    left, right = (x.ravel() for x in np.meshgrid(*[np.arange(FAN_OUT)] * 2, indexing="ij"))
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            stack.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        first = levels[level][0]
        x, y = first[a][:, None] + left, first[b][:, None] + right
        fits = (x < first[a + 1][:, None]) & (y < first[b + 1][:, None])
        fits &= (x < y) if level == 1 else (x <= y)
        x, y = x[fits], y[fits]
        _, ones, zeros, _ = levels[level - 1]
        low, high = known[level - 1]
        apart = (low[x] != high[x]) | (low[y] != high[y]) | (low[x] != low[y])
        x, y = x[apart], y[apart]
        differ = np.bitwise_count((ones[x] & zeros[y]) | (zeros[x] & ones[y]))
        x, y = x[differ <= distance], y[differ <= distance]
        if level > 1:
            if len(x):
                stack.append((level - 1, x, y))
        elif len(x):
            labels = group(size, x, y, labels)
            pending += len(x)
            if pending > size // 8:
                known, pending = spans_of(labels), 0
    return labels


def bit_sets(fixed: int, parts: int) -> list[int]:
    """Divide the bits not yet fixed into disjoint sets; returns each with the fixed bits."""
    free = [i for i in range(64) if not fixed >> i & 1]
    return [fixed | sum(1 << i for i in free[len(free) * k // parts:len(free) * (k + 1) // parts])
            for k in range(parts)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_fingerprints(codes: DataFrame, distance: int = 3,
                      bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart."""
    parts = distance + 1
    masks = bit_sets(0, parts)
    placed = codes.select("fingerprint", F.explode(F.array(*(F.lit(signed(m)) for m in masks)))
                          .alias("mask"))
    share = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("share")
    total = codes.count() * parts
    limit = max(bucket_limit, total // 1000)
    # At most a thousand buckets hold more than a thousandth of the rows.
    while masks and total > bucket_limit:
        masks = [m for m in masks if m != ALL_BITS]
        crowded = (placed.groupBy("mask", share).count().where(F.col("count") > limit)
                   .select("mask", "share").collect())
        if not crowded or not masks:
            break
        below = {m: [signed(x) for x in bit_sets(m, parts)] for m in masks}
        finer = F.create_map(*(x for m, found in below.items() for x in
                               (F.lit(signed(m)), F.array(*map(F.lit, found)))))
        full = F.concat_ws(":", "mask", share).isin([f"{m}:{s}" for m, s in crowded])
        placed = settle(placed.select("fingerprint", F.explode(
            F.when(full, finer[F.col("mask")]).otherwise(F.array("mask"))).alias("mask")))
        masks = [x for found in below.values() for x in map(lambda v: v % (1 << 64), found)]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(found)
        if not found:
            return
        bucket, code = (np.concatenate([p.column(i).to_numpy() for p in found]) for i in (0, 1))
        code = code.view(np.uint64)
        order = np.lexsort((gray_rank(code), bucket))
        bucket, code = bucket[order], code[order]
        first = link_buckets(bucket, code, distance)
        linked = np.flatnonzero(first != np.arange(len(first)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(code[x].view(np.int64)) for x in (linked, first[linked])], names=["a", "b"])

    # The bucket is a hash; a clash only puts more fingerprints into one search.
    return (placed.select(F.xxhash64("mask", share).alias("bucket"), "fingerprint")
            .repartition("bucket").mapInArrow(batches, "a long, b long"))


def group_documents(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, row, fingerprint and component_id of every document.

    component_id is the smallest doc_id that links reach. Null and empty texts have
    fingerprint zero and link like any other; null ids never name a component unless it
    holds nothing else. Repeated rows are all returned.
    """
    marked = settle(fingerprint_documents(documents, shingle))
    codes = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")))
    roots = components(link_fingerprints(codes, distance))
    member = codes.join(roots, codes.fingerprint == roots.node, "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    member = settle(member)
    names = settle(member.groupBy("root").agg(F.min("lowest").alias("component_id")))
    named = settle(member.join(names, "root").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "row", "fingerprint",
                                                    "component_id")


def keep_one_per_group(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Of every group, the document whose doc_id names it; columns stay as they are.

    Of repeated rows of that doc_id, one stays.
    """
    grouped = group_documents(documents, shingle, distance)
    chosen = settle(grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                    .groupBy("doc_id", "component_id").agg(F.min("row").alias("row")))
    rows = documents.select(F.struct("*").alias("document"), "doc_id",
                            text_key(F.col("text")).alias("row"))
    same_row = reduce(lambda x, y: x & y, (rows[c].eqNullSafe(chosen[c])
                                           for c in ("doc_id", "row")))
    one = Window.partitionBy(rows["doc_id"], rows["row"]).orderBy(F.lit(0))
    return (rows.join(chosen, same_row, "left_semi").withColumn("copy", F.row_number().over(one))
            .where("copy = 1").select("document.*"))
