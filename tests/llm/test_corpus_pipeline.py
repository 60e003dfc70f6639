"""The stages from raw documents to packed sequences, on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

SHARED = "This footer stands below many articles of one site"
ITEM = "A farmer named Ruth sells 14 baskets of plums at 3 dollars each, how much money does Ruth earn?"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def clean_text(seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghijklmnoprstu", k=6)) for _ in range(60))


@pytest.fixture()
def tables(spark, tmp_path):
    texts = {i: clean_text(i) for i in range(20)}
    texts |= {i: f"{clean_text(i)}\n{SHARED}" for i in range(20, 25)}
    texts |= {30: clean_text(1), 31: clean_text(2).upper(), 32: f"{clean_text(32)} {ITEM}",
              33: "too short", 34: "", 35: None, 36: "again and again " * 50}
    rows = [(i, t, "en", "site", len(t or "")) for i, t in texts.items()]
    rows += [rows[3], (None, clean_text(99), None, None, None)]
    # Columns named like those that the stages use themselves stay untouched.
    (spark.createDataFrame(rows, COLUMNS).withColumn("document", F.lit("own"))
     .withColumn("copy", F.lit(1)).withColumn("keep", F.lit(2)).withColumn("window", F.lit(3))
     .write.parquet(str(tmp_path / "documents.parquet")))
    spark.createDataFrame([(0, 1), (33, 0), (None, 1), (1, None)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_every_stage_takes_effect_and_spares_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns
        kept.append(sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect()))
    good = [-1, *range(4), 3, *range(4, 25), 30, 31, 32]
    assert kept[0] == kept[1] == good
    alone = [-1, *range(25), 32]
    assert kept[2] == alone and kept[3] == alone[:-1]
    shared = docs.where(F.contains("text", F.lit(SHARED))).select("doc_id", "document", "keep")
    assert [tuple(r) for r in shared.collect()] == [(24, "own", 2)]


def test_the_whole_run_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {p.doc_id for p in packed} == {None, *range(25)}
    ends: dict[int, int] = {}
    for p in sorted(packed, key=lambda p: p.offset):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
