"""Votes of labelled neighbours: exactness, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from formgrid.llm import neighbours
from formgrid.llm.words import slices

DOCUMENT, LABEL = "doc_id long, text string, score string", "doc_id long, quality int, text string"


def texts(count):
    """Made-up texts: every third one is a list of repeated or shouted words."""
    draw = random.Random(4)
    some = ["tea", "garden", "Autumn", "of", "the", "and", "rain.", "walks,", "slowly", "größe"]
    for i in range(count):
        words = [draw.choice(some) for _ in range(draw.randrange(5, 80))]
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words] if i % 2 else [words[0]] * len(words)
        yield i, " ".join(words), i % 3 != 0


def test_held_out_accuracy(spark):
    rows = list(texts(600))
    documents = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], DOCUMENT)
    labels = spark.createDataFrame([(i, int(good), "y") for i, _, good in rows if i % 4], LABEL)
    model = neighbours.train(documents, labels, per_label=100)
    assert len(model.vectors) == 200
    found = {r.doc_id: r.score for r in neighbours.score(documents, model).collect()}
    held_out = [(found[i] >= 0.7) == good for i, _, good in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.97


def test_scores_are_exact_votes(spark):
    column = pa.array([text for _, text, _ in texts(90)])
    vectors = np.concatenate([v for part in slices(column) for v in neighbours.term_vectors(part)])
    dimensions = neighbours.latent_dimensions(vectors[:60], 20)
    good, weight = np.arange(60) % 3 != 0, np.where(np.arange(60) % 3, 2.0, 1.0)
    model = neighbours.Model(dimensions, neighbours.unit(vectors[:60] @ dimensions), good, weight)
    for vector, score in zip(vectors[60:], model.score(vectors[60:]), strict=True):
        latent = vector @ dimensions
        alike = [float(latent @ other / np.linalg.norm(latent)) for other in model.vectors]
        nearest = sorted(range(60), key=lambda i: -alike[i])[:neighbours.NEIGHBOURS]
        votes = [max(alike[i], 0.1) ** neighbours.SHARPNESS * weight[i] for i in nearest]
        assert abs(sum(v for v, i in zip(votes, nearest) if good[i]) / sum(votes) - score) < 1e-3


def test_odd_rows(spark):
    rows = [(1, None, ""), (1, "", ""), (None, "one", ""), (2, "word " * 50_000, ""), (2, " \n", ""), (3, "É", "")]
    documents = spark.createDataFrame(rows, DOCUMENT)
    labels = spark.createDataFrame([(1, 1, ""), (1, 0, ""), (2, 1, ""), (3, None, ""), (None, 1, ""), (8, 0, "")], LABEL)
    model = neighbours.train(documents, labels)
    assert sorted(model.good.tolist()) == [False, True]
    found = neighbours.score(documents, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id == 1}) == 1
    unlabelled = neighbours.train(documents, labels.limit(0))
    assert {r.score for r in neighbours.score(documents, unlabelled).collect()} == {0.5}
    assert neighbours.score(documents.limit(0), model).count() == 0
