"""Text quality by a vote of the most similar labelled texts.

A text is described by its words, by their shapes (``Aa,`` or ``A!``) and by how often a word
follows itself. Square roots of these counts, reduced to a few latent dimensions that labelled
texts span, place texts so that those alike in wording and form lie in one direction. Every
text is compared exactly, in blocks, with all labelled ones, and its nearest neighbours vote
with a weight that grows with their similarity.

The labelled texts are a sample of bounded size, with as many good as bad ones where
possible; votes are weighted back to the true shares. Only these vectors are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formgrid.llm.words import Texts, hashes, mix, slices, words

EXAMPLES_PER_LABEL = 4000
NEIGHBOURS = 25
# Votes weigh as much as this power of the similarity, so that few close ones beat many others.
SHARPNESS = 16
DIMENSIONS = 64
TERM_BITS = 12
TERMS = 1 << TERM_BITS
TEXTS_AT_ONCE = 512

# Bytes as the kinds that make up a word's shape; other marks stand for themselves.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
SHAPES[ord("A"):ord("Z") + 1] = ord("A")
SHAPES[ord("0"):ord("9") + 1] = ord("0")
SHAPE_SEED, REPEATED, TEXT = np.uint64(77), np.uint64(1), np.uint64(2)


def shapes(texts: Texts) -> Texts:
    """The texts with every run of bytes of one kind as a single byte."""
    kinds = SHAPES[texts.data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[texts.offsets[texts.offsets < len(kinds)]] = True
    return Texts(texts.first, kinds[new], np.concatenate(([0], np.cumsum(new)))[texts.offsets])


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hashed term of every word, shape and repetition; every text has one term."""
    found = words(texts)
    word = hashes(texts, found, fold=True)
    reduced = shapes(texts)
    shape = mix(hashes(reduced, words(reduced)) + SHAPE_SEED)
    again = np.flatnonzero((word[1:] == word[:-1]) & (found.text[1:] == found.text[:-1])) + 1
    text = np.concatenate((found.text, found.text, found.text[again], np.arange(len(texts))))
    term = np.concatenate((word, shape, np.full(len(again), mix(REPEATED[None])[0]),
                           np.full(len(texts), mix(TEXT[None])[0])))
    order = np.argsort(text, kind="stable")
    return text[order], (term >> np.uint64(64 - TERM_BITS)).astype(np.int64)[order]


def term_vectors(texts: Texts) -> Iterator[np.ndarray]:
    """Unit vectors of the roots of term counts, some hundred texts at a time."""
    text, term = terms(texts)
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        last = min(first + TEXTS_AT_ONCE, len(texts))
        a, b = np.searchsorted(text, [first, last])
        counts = np.bincount((text[a:b] - first) * TERMS + term[a:b], minlength=(last - first) * TERMS)
        yield unit(np.sqrt(counts.reshape(-1, TERMS).astype(np.float32)))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class Model(NamedTuple):
    """Latent dimensions (a column each), and the labelled vectors with label and weight."""

    dimensions: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    weight: np.ndarray

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Weighted share of good ones among the nearest labelled vectors."""
        if not len(self.vectors):
            return np.full(len(vectors), 0.5)
        alike = unit(vectors @ self.dimensions) @ self.vectors.T
        count = min(NEIGHBOURS, alike.shape[1])
        nearest = np.argpartition(-alike, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(alike, nearest, 1), 0.1) ** SHARPNESS * self.weight[nearest]
        return np.clip((votes * self.good[nearest]).sum(axis=1) / votes.sum(axis=1), 0, 1)


def latent_dimensions(vectors: np.ndarray, count: int = DIMENSIONS, rounds: int = 4) -> np.ndarray:
    """The first right singular vectors, by iteration on a random subspace with a fixed seed."""
    count = min(count, len(vectors))
    basis = np.random.default_rng(0).standard_normal((vectors.shape[1], count + 16), np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(vectors.T @ (vectors @ basis))
    _, _, turn = np.linalg.svd(vectors @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :count]


def train(documents: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> Model:
    """Take up to ``per_label`` documents of either label as examples.

    ``labels`` holds doc_id and quality (1 good, 0 bad). Rows with a null are ignored; labels of
    one document that disagree make it bad, and of rows with one doc_id a single one counts.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg((F.min("quality") > 0).alias("good")))
    totals = {row["good"]: row["count"] for row in known.groupBy("good").count().collect()}
    # About as many as are needed are taken by their hash, so that few rows are ranked.
    share = [min(1.0, (1.2 * per_label + 100) / max(totals.get(g, 0), 1)) for g in (False, True)]
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) / (1 << 32)
    by_hash = Window.partitionBy("good").orderBy(chance, "doc_id")
    chosen = (known.where(chance < F.when(F.col("good"), share[1]).otherwise(share[0]))
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_label))

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for texts in slices(part.column(1)):
                rows = [np.flatnonzero(v).astype("<u2").tobytes() + v[v > 0].astype("<f4").tobytes()
                        for block in term_vectors(texts) for v in block]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(texts.first, len(texts)), pa.array(rows, pa.binary())],
                    names=["good", "terms"])

    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = examples.select("good", "text").mapInArrow(describe, "good boolean, terms binary").collect()
    vectors = np.zeros((len(rows), TERMS), np.float32)
    for vector, row in zip(vectors, rows, strict=True):
        size = len(row["terms"]) // 6
        vector[np.frombuffer(row["terms"], "<u2", size)] = np.frombuffer(row["terms"], "<f4", size, 2 * size)
    good = np.array([row["good"] for row in rows], bool)
    weight = np.array([totals[bool(g)] / max((good == g).sum(), 1) for g in good], np.float32)
    if not len(rows):
        return Model(np.zeros((TERMS, 0), np.float32), np.zeros((0, 0), np.float32), good, weight)
    dimensions = latent_dimensions(vectors)
    return Model(dimensions, unit(vectors @ dimensions), good, weight)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` from 0 to 1 of every row; higher means likelier good.

    Only the text counts. A null text is scored as an empty one, and everything scores 0.5 if
    no document was labelled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for texts in slices(part.column(1)):
                scores = np.concatenate([shared.value.score(v) for v in term_vectors(texts)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(texts.first, len(texts)), pa.array(scores.astype(np.float64))],
                    names=["doc_id", "score"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return documents.select("doc_id", "text").mapInArrow(batches, schema)
