"""Market reports and removable uploads on small, made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from formgrid.operators import market, reports

DOCUMENT = "staging_id long, file_id long, sheet_name string, json_data string"
FACT = "staging_id long, file_data_id long, family string, key_data string, monat string, value_data double"


def covers(spark, rows, files=range(1, 20)):
    documents = [(n, file_id, "Deckblatt", json.dumps({"B4": operator, "B5": date}))
                 for n, (file_id, operator, date) in enumerate(rows)]
    return market.cover_reports(spark.createDataFrame(documents, DOCUMENT),
                                spark.createDataFrame([(i,) for i in files], "file_id long"))


def test_gaps_lie_between_reports_and_reach_the_latest_month(spark):
    rows = [(1, "A", "2023-11-01T00:00:00"), (2, "A", "2024-02-01"), (3, "A", "2024-02-29"),
            (4, "B", "2024-05-01"), (5, "C", "2024-04-01"), (6, 7, "2020-01-01"),
            (7, "D", "soon"), (8, "D", None), (30, "E", "2019-01-01"), (9, "D", "2024-13-01")]
    found = market.reporting_gaps(covers(spark, rows)).collect()
    assert {tuple(r) for r in found} == {
        ("A", "2023-12", "2024-01", 2, False), ("A", "2024-03", "2024-05", 3, True),
        ("C", "2024-05", "2024-05", 1, True)}
    assert market.reporting_gaps(covers(spark, rows[-4:])).count() == 0


def test_each_operator_counts_once_with_its_latest_report(spark):
    cover = covers(spark, [(1, "A", "2024-01-01"), (2, "A", "2024-02-01"), (3, "B", "2024-01-01"),
                           (4, "A", "2023-12-01"), (5, "A", "2024-02-01")])
    facts = [(11, 1, "Gas", "k", "1", 1.0), (12, 2, "Gas", "k", "1", 2.0), (13, 3, "Gas", "k", "1", 10.0),
             (14, 4, "Gas", "k", "1", 5.0), (15, 5, "Gas", "k", "1", None), (16, 5, "Gas", "k", "2", 3.0),
             (17, 2, "Gas", "k", "2", 4.0), (18, 9, "Gas", "k", "1", 100.0),
             (19, 5, "Gas", "k", "1", float("nan")), (20, 5, "Gas", "k", "1", float("-inf"))]
    frame = spark.createDataFrame(facts, FACT)
    found = market.market_totals(cover, frame.limit(0), frame).collect()
    assert {tuple(r) for r in found} == {
        (2024, "Gas", "k", "1", 2, 12.0), (2024, "Gas", "k", "2", 1, 3.0), (2023, "Gas", "k", "1", 1, 5.0)}


def test_only_archived_contents_are_removable(spark):
    def day(n):
        return dt.datetime(2024, 12, n, tzinfo=dt.timezone.utc)

    uploads = [("in/a", day(1), "h1", "a", None), ("in/b", day(1), "h2", "b", None),
               ("in/b", day(20), "h3", "b", None), ("in/c", day(1), "h4", "c", "damaged"),
               ("old/b", day(2), "h3", "b", None), ("in/d", day(20), "h1", "d", None),
               ("in/e", day(10), "h5", "e", None)]
    status = spark.createDataFrame(
        uploads, "object_key string, uploaded_at timestamp, hash string, file_name string, reason string")
    found = reports.removable_uploads(status.drop("reason"), status, "2024-12-10 00:00:00+00:00")
    assert {r.object_key: r.removable for r in found.collect()} == {
        "in/a": True, "in/b": True, "in/c": False, "old/b": True, "in/d": False, "in/e": False}
