"""Copy removal without content shuffles, parallel ids, size-checked joins, sorting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formgrid.operators.ids import assign_ids, next_id
from formgrid.operators.joins import filter_by_keys
from formgrid.operators.tabular import sort_rows
from formgrid.sources.bucket import distinct_uploads, upload_index

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    return spark.createDataFrame(
        [(k, None, T0 + dt.timedelta(minutes=m), len(c), c) for k, m, c in rows],
        "object_key string, uploaded_by string, uploaded_at timestamp, size_bytes long, content binary",
    )


def test_distinct_uploads_removes_copies_only(spark):
    rows = [("a", 0, b"x"), ("a", 0, b"x"), ("a", 5, b"y"), ("b", 0, b"x"), ("b", 0, b"x"),
            ("b", 0, b"x"), ("c", 1, b"")]
    got = sorted((r.object_key, r.uploaded_at, bytes(r.content))
                 for r in distinct_uploads(events(spark, rows)).collect())
    assert [g[0] for g in got] == ["a", "a", "b", "c"]


def test_distinct_uploads_fallback_beyond_the_broadcast_limit(spark):
    rows = [("a", 0, b"x")] * 4 + [("b", 1, b"z")] * 3
    got = distinct_uploads(events(spark, rows), max_broadcast_copies=1).collect()
    assert sorted(r.object_key for r in got) == ["a", "b"]


def test_distinct_uploads_on_odd_tables_match_plain_deduplication(spark, tables_odd):
    raw = spark.read.parquet(f"{tables_odd}/bucket_objects.parquet")
    keys = ["object_key", "uploaded_at"]
    mine = distinct_uploads(raw).select(*keys, F.sha2("content", 256).alias("h"))
    plain = raw.dropDuplicates(keys).select(*keys, F.sha2("content", 256).alias("h"))
    assert sorted(mine.collect()) == sorted(plain.collect())
    assert raw.count() > mine.count()


def test_copy_removal_does_not_shuffle_content(spark, tables_small):
    raw = spark.read.parquet(f"{tables_small}/bucket_objects.parquet")
    plan = upload_index(raw)._jdf.queryExecution().executedPlan().toString()
    for line in plan.split("\n"):
        if "Exchange hashpartitioning" in line:
            assert "content" not in line


def test_assign_ids_are_consecutive_in_order_and_stable(spark):
    df = spark.createDataFrame([(f"k{i:03d}", (i * 7919) % 1000) for i in range(500)], "k string, t int")
    first = {r.k: r.id for r in assign_ids(df, ["t", "k"], 1001, partitions=7).collect()}
    again = {r.k: r.id for r in assign_ids(df.repartition(5), ["t", "k"], 1001, partitions=3).collect()}
    assert first == again
    assert sorted(first.values()) == list(range(1001, 1501))
    order = sorted(first, key=lambda k: ((int(k[1:]) * 7919) % 1000, k))
    assert [first[k] for k in order] == list(range(1001, 1501))
    assert next_id(df.withColumn("id", F.lit(None).cast("long")), "id") == 1


def test_filter_by_keys_both_ways(spark):
    rows = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "k int, v string")
    keys = spark.createDataFrame([(i,) for i in range(0, 20, 3)], "k int")
    small = {r.k for r in filter_by_keys(rows, keys, ["k"]).collect()}
    large = {r.k for r in filter_by_keys(rows, keys, ["k"], max_broadcast=2).collect()}
    anti = {r.k for r in filter_by_keys(rows, keys, ["k"], how="left_anti").collect()}
    assert small == large == set(range(0, 20, 3)) and anti == set(range(20)) - small


def test_sort_rows_code_points_nulls_last(spark):
    decomposed, composed = "E\u0301mile", "\u00c9mile"
    names = ["Marie", " Marie", "marie", decomposed, composed, None, "Zo\u00eb", "Marie"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "first_name string, line_no int")
    got = [r.first_name for r in sort_rows(df, "first_name", ["line_no"]).collect()]
    assert got == [" Marie", decomposed, "Marie", "Marie", "Zo\u00eb", "marie", composed, None]


def test_distinct_uploads_after_a_shuffle_falls_back(spark):
    rows = [("a", 0, b"x"), ("a", 0, b"x"), ("b", 1, b"z")]
    shuffled = events(spark, rows).repartition(3, "object_key")
    assert sorted(r.object_key for r in distinct_uploads(shuffled).collect()) == ["a", "b"]
