"""CSV uploads as one row per file with its header and records.

Each CSV upload brings its own header, so files cannot be read by one
``spark.read.csv`` (it would bind columns by position across files). A small decoder
runs per file inside ``mapInArrow`` and returns the header and the records as arrays
of text; exploding them into one row per record and field is a Spark expression.

Reading rules follow the usual CSV conventions: UTF-8, comma separated, double-quoted
fields may hold commas, doubled quotes and line breaks, blank lines are skipped, a
repeated header name gets '.1', '.2' in order of appearance, a blank one is called
'Unnamed: <position>', short lines are padded with nulls and missing-value tokens
become null. A line with more fields than the header makes the file unreadable.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formgrid.functions import MISSING_TEXT_TOKENS

_MISSING = frozenset(MISSING_TEXT_TOKENS) - {"null"}


class UnreadableCsv(Exception):
    """The bytes cannot be read as a CSV file."""


def unique_header(names: list[str]) -> list[str]:
    """Blank names become 'Unnamed: i'; repeats get '.1', '.2', ... in order."""
    named = [n if n != "" else f"Unnamed: {i}" for i, n in enumerate(names)]
    counts: dict[str, int] = {}
    out = []
    for name in named:
        seen = counts.get(name, 0)
        while seen > 0:
            counts[name] = seen + 1
            name = f"{name}.{seen}"
            seen = counts.get(name, 0)
        counts[name] = seen + 1 if name in counts else 1
        out.append(name)
    return out


_LAST_LINE = "\x00end"


def read_csv_bytes(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and records of one CSV file; empty content gives no header."""
    if not content:
        return [], []
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise UnreadableCsv(f"not UTF-8: {exc}") from exc
    text = text.removeprefix("﻿")
    csv.field_size_limit(max(len(text) + 1, csv.field_size_limit()))
    # A last line of its own shows that no quote is still open before it.
    text = f"{text}\n{_LAST_LINE}"
    try:
        lines = [row for row in csv.reader(io.StringIO(text, newline=""), strict=False) if row]
    except csv.Error as exc:
        raise UnreadableCsv(str(exc)) from exc
    if lines.pop() != [_LAST_LINE]:
        raise UnreadableCsv("a quoted field does not end")
    if not lines:
        return [], []
    header = unique_header(lines[0])
    width = len(header)
    records = []
    for row in lines[1:]:
        if len(row) > width:
            raise UnreadableCsv(f"line with {len(row)} fields under a header of {width}")
        values = [None if v in _MISSING else v for v in row]
        values.extend([None] * (width - len(values)))
        records.append(values)
    return header, records


_RECORDS_TYPE = pa.list_(pa.list_(pa.string()))

# Emit an Arrow batch once this many fields are buffered.
_FIELDS_PER_BATCH = 200_000


def _decoder(carry: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            start, problems, headers, records, buffered = 0, [], [], [], 0
            for i in range(batch.num_rows):
                try:
                    header, rows = read_csv_bytes(contents[i].as_py() or b"")
                    problem = None
                except UnreadableCsv as exc:
                    header, rows, problem = [], [], str(exc) or "unreadable"
                problems.append(problem)
                headers.append(header)
                # Columns are compact; only one file at a time is held as Python objects.
                records.append(pa.array([rows], _RECORDS_TYPE))
                buffered += len(header) * (len(rows) + 1) + 1
                rows = None
                if buffered >= _FIELDS_PER_BATCH or i == batch.num_rows - 1:
                    part = batch.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c) for c in carry]
                        + [pa.array(problems, pa.string()), pa.array(headers, pa.list_(pa.string())),
                           pa.concat_arrays(records)],
                        names=carry + ["problem", "header", "records"],
                    )
                    start, problems, headers, records, buffered = i + 1, [], [], [], 0
    return decode


def decode_csv(uploads: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per CSV upload: the ``carry`` columns, problem, header and records."""
    carry = carry or ["object_key", "uploaded_at"]
    fields = [uploads.schema[c] for c in carry]
    parsed = StructType.fromDDL("problem string, header array<string>, records array<array<string>>")
    schema = StructType(fields + list(parsed.fields))
    return uploads.select(*carry, "content").mapInArrow(_decoder(carry), schema)


def csv_records(decoded: DataFrame) -> DataFrame:
    """One row per record and header field: record_no from 0, field, value."""
    records = decoded.where(F.col("problem").isNull()).select(
        "object_key", "uploaded_at", "header",
        F.posexplode("records").alias("record_no", "values"),
    )
    return records.select(
        "object_key", "uploaded_at",
        F.col("record_no").cast("long").alias("record_no"),
        F.explode(F.arrays_zip(F.col("header").alias("field"), F.col("values").alias("value"))).alias("f"),
    ).select("object_key", "uploaded_at", "record_no", "f.field", "f.value")


def csv_json(header: str = "header", records: str = "records") -> F.Column:
    """A CSV's records as one JSON array of objects from header field to text (null kept)."""
    return F.to_json(F.transform(F.col(records), lambda r: F.map_from_arrays(F.col(header), r)))


# Tasks carry this module's decoder by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
