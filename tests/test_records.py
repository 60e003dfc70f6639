"""Delimited files read by many tasks against a sequential reader."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from formgrid.sources.delimited import read_delimited
from formgrid.sources.records import fields, read_records


def made_up_text(draw, records):
    """Made-up records with quotes, separators and line breaks in odd places."""
    def field():
        text = "".join(draw.choice(["a", "b", '"', ";", "\n", "\r\n", "é", '""', " "]) for _ in range(draw.randrange(6)))
        if draw.random() < 0.5:
            return '"' + text.replace('"', '""') + '"'
        plain = "".join(c for c in text if c not in ";\r\n").lstrip('"')
        return draw.choice([plain, plain, '"ab"c"d', 'a"b'])

    return "".join(";".join(field() for _ in range(draw.randrange(1, 5))) + draw.choice(["\n", "\r\n", "\n\n"])
                   for _ in range(records))


@pytest.fixture
def split_size(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = {name: spark.conf.get(name) for name in names}

    def set_size(size):
        spark.conf.set(names[0], size)
        spark.conf.set(names[1], 0)

    yield set_size
    for name, value in old.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", [150, 1 << 24])
def test_many_tasks_agree_with_a_sequential_reader(spark, tmp_path, split_size, size):
    draw = random.Random(size)
    texts = {f"{name}.csv": made_up_text(draw, 300) for name in ("a", "b")}
    texts |= {"long.csv": 'x;"' + "line\n" * 500 + '";y\nz', "open.csv": 'a;b\nc;"never closed\nd;e', "empty.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    split_size(size)
    found = read_records(spark, str(tmp_path), ";").collect()
    if size == 150:
        assert len({(r.file, r.block) for r in found}) > 20
    for name, text in texts.items():
        records = sorted((r for r in found if r.file.endswith(f"/{name}")), key=lambda r: (r.block, r.line))
        assert [r.fields for r in records] == [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if r]
        assert [r.first for r in records] == [i == 0 for i in range(len(records))]


def test_delimited_file_split_within_quotes(spark, tmp_path, split_size):
    rows = [(str(i), "" if i % 7 else "NA", f'note {i}\n"quoted"; more') for i in range(200)]
    text = io.StringIO()
    csv.writer(text, delimiter=";", lineterminator="\n").writerows([("id", "gap", "a note"), *rows])
    (tmp_path / "notes.csv").write_text("﻿" + text.getvalue(), encoding="utf-8")
    split_size(100)
    found = read_delimited(spark, str(tmp_path))
    assert dict(found.dtypes) == {"id": "bigint", "gap": "string", "a note": "string"}
    assert sorted(map(tuple, found.collect())) == [(i, None, rows[i][2]) for i in range(200)]


def test_fields_of_a_long_record(spark):
    record = ",".join(['"a ""b"""', "x"] * 5000)
    frame = spark.createDataFrame([(record,), ("",)], "text string")
    found = frame.select(fields(F.col("text"), ",").alias("f")).collect()
    assert found[0].f == ['a "b"', "x"] * 5000 and found[1].f == [""]
