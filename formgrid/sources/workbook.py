"""Workbook uploads as one row per file with its sheets and cells.

Office Open XML workbooks (.xlsx) are zip packages of XML parts. Decoding them is the
one step that runs Python on the executors: ``mapInArrow`` hands each task a batch of
uploads and gets back one row per file holding its sheets and raw cells. Everything
after that (which cells are kept, addresses, ISO dates, manifests, staging documents)
is done with Spark expressions on that nested row, so no shuffle is needed to look at
a workbook as a whole.

Raw cells carry ``value_type`` ``string``, ``number``, ``boolean``, ``datetime`` (a
number shown with a date format, kept as its 1900-system serial) or ``error``. A file
that does not open as a workbook gets ``problem`` set and no sheets.
"""

from __future__ import annotations

import gc
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import lru_cache
from math import isfinite
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formgrid.functions import cell_address, excel_serial_iso, is_missing_text

CELL_STRUCT = (
    "struct<row:int, col:int, value_type:string, text:string, number:double>"
)
SHEET_STRUCT = f"struct<sheet_index:int, sheet_name:string, cells:array<{CELL_STRUCT}>>"

# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = frozenset(range(14, 23)) | frozenset((45, 46, 47))

# Rows and columns are 32-bit numbers.
MAX_POSITION = (1 << 31) - 1

# An XML part of this size takes some 40 MB once it is parsed.
_WHOLE_PART_BYTES = 4 << 20

_OFFICE_DOCUMENT = "/officeDocument"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_FORMAT_NOISE = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_BOOLEANS = {"1": "true", "true": "true", "0": "false", "false": "false"}
_DATE_TOKENS = re.compile(r"[dmyhsDMYHS]")


class UnreadableWorkbook(Exception):
    """The bytes are not a readable Office Open XML workbook."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


# Forms use the same addresses again and again.
@lru_cache(maxsize=1 << 16)
def _place(ref: str) -> tuple[int, int] | None:
    """Row and column of an address, or None if it is none."""
    match = _CELL_REF.match(ref)
    return (int(match.group(2)), _column_number(match.group(1))) if match else None


def _inside(el: ElementTree.Element) -> Iterator[ElementTree.Element]:
    for child in el:
        if len(child):
            yield from _inside(child)
        yield child


def _elements(package: zipfile.ZipFile, part: str, wanted: str) -> Iterable[ElementTree.Element]:
    """The elements of an XML part, each after those inside it.

    Parts up to ``_WHOLE_PART_BYTES`` are parsed at once, which is faster; larger ones as they
    are read, so that they need not fit in memory. If all ``wanted`` elements of a small part
    have an address, nothing depends on what is around them, and they come alone.
    """
    if package.getinfo(part).file_size > _WHOLE_PART_BYTES:
        return _read_elements(package, part)
    root = ElementTree.fromstring(package.read(part))
    local = _LocalNames()
    found = [el for el in root.iter() if local[el.tag] == wanted]
    return found if all(_place(el.get("r", "")) for el in found) else _inside(root)


def _read_elements(package: zipfile.ZipFile, part: str) -> Iterator[ElementTree.Element]:
    with package.open(part) as stream:
        for _, el in ElementTree.iterparse(stream):
            yield el


def _rels(package: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    folder, name = posixpath.split(part)
    rels_part = posixpath.join(folder, "_rels", name + ".rels")
    if rels_part not in package.namelist():
        return {}
    out = {}
    for el in ElementTree.fromstring(package.read(rels_part)).iter():
        if _local(el.tag) == "Relationship":
            target = el.get("Target", "")
            if target.startswith("/"):
                resolved = target.lstrip("/")
            else:
                resolved = posixpath.normpath(posixpath.join(folder, target))
            out[el.get("Id", "")] = (el.get("Type", ""), resolved)
    return out


def _text_of(el: ElementTree.Element) -> str:
    """Text of a string item: its plain text or its rich-text runs, without phonetic hints."""
    parts = []
    for child in el:
        tag = _local(child.tag)
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child if _local(t.tag) == "t")
    return "".join(parts)


def _is_date_format(code: str) -> bool:
    cleaned = _FORMAT_NOISE.sub("", code)
    return bool(_DATE_TOKENS.search(cleaned)) and "General" not in cleaned


def _iso_serial(text: str) -> float:
    """1900-system serial of an ISO date or time stamp, in UTC where it names an offset."""
    stamp = datetime.fromisoformat(text)
    if stamp.tzinfo:
        stamp = stamp.astimezone(UTC).replace(tzinfo=None)
    number = (stamp - datetime(1899, 12, 30)).total_seconds() / 86400.0
    return number - 1 if 2 <= number < 61 else number


class _Workbook:
    def __init__(self, content: bytes):
        try:
            self.package = zipfile.ZipFile(io.BytesIO(content))
            root_rels = _rels(self.package, "")
        except (zipfile.BadZipFile, ValueError, KeyError, OSError) as exc:
            raise UnreadableWorkbook(str(exc)) from exc
        main = next(
            (t for kind, t in root_rels.values() if kind.endswith(_OFFICE_DOCUMENT)),
            "xl/workbook.xml",
        )
        self.main = main
        self.rels = _rels(self.package, main)
        workbook = ElementTree.fromstring(self.package.read(main))
        self.date1904 = False
        self.sheets: list[tuple[str, str]] = []
        for el in workbook.iter():
            tag = _local(el.tag)
            if tag == "workbookPr":
                self.date1904 = el.get("date1904", "0").lower() in ("1", "true")
            elif tag == "sheet":
                rid = next((v for k, v in el.attrib.items() if _local(k) == "id"), None)
                kind, target = self.rels.get(rid, ("", ""))
                self.sheets.append((el.get("name", ""), target))
        self.shared = self._shared_strings()
        self.date_styles = self._date_styles()

    def _part(self, suffix: str) -> str | None:
        for kind, target in self.rels.values():
            if kind.endswith(suffix):
                return target
        return None

    def _shared_strings(self) -> list[str]:
        part = self._part("/sharedStrings")
        if part is None or part not in self.package.namelist():
            return []
        strings = []
        local = _LocalNames()
        for el in _elements(self.package, part, "si"):
            if local[el.tag] == "si":
                strings.append(_text_of(el))
                el.clear()
        return strings

    def _date_styles(self) -> set[int]:
        part = self._part("/styles")
        if part is None or part not in self.package.namelist():
            return set()
        root = ElementTree.fromstring(self.package.read(part))
        custom = {}
        dated = set()
        for el in root.iter():
            if _local(el.tag) == "numFmt":
                custom[int(el.get("numFmtId", "-1"))] = el.get("formatCode", "")
        for block in root.iter():
            if _local(block.tag) != "cellXfs":
                continue
            for index, xf in enumerate(c for c in block if _local(c.tag) == "xf"):
                fmt = int(xf.get("numFmtId", "0"))
                if fmt in DATE_FORMAT_IDS or (fmt in custom and _is_date_format(custom[fmt])):
                    dated.add(index)
        return dated

    def _serial(self, number: float) -> float:
        return number + 1462 if self.date1904 else number

    def cells(self, target: str) -> tuple[list, list, list, list, list]:
        """Rows, columns, types, texts and numbers of a sheet's cells."""
        rows, cols, kinds, texts, numbers = [], [], [], [], []
        if target not in self.package.namelist():
            raise UnreadableWorkbook(f"missing sheet part {target}")
        last_row = 0
        col_no = 0
        unplaced: list[int] = []
        local = _LocalNames()
        for el in _elements(self.package, target, "c"):
            tag = local[el.tag]
            if tag == "row":
                last_row = int(el.get("r") or last_row + 1)
                for index in unplaced:
                    rows[index] = last_row
                unplaced.clear()
                col_no = 0
                el.clear()
                continue
            if tag != "c":
                continue
            ref = el.get("r")
            place = _place(ref) if ref else None
            if place:
                row_no, col_no = place
            else:
                col_no += 1
                row_no = None
            kind = el.get("t", "n")
            style = int(el.get("s", "0") or 0)
            value = None
            inline = None
            for child in el:
                ctag = local[child.tag]
                if ctag == "v":
                    value = child.text
                elif ctag == "is":
                    inline = _text_of(child)
            el.clear()
            text = None
            number = None
            if kind == "s":
                if value is None:
                    continue
                place = int(value)
                if place < 0:
                    raise ValueError(f"no shared text {place}")
                text, vtype = self.shared[place], "string"
            elif kind == "inlineStr":
                if inline is None:
                    continue
                text, vtype = inline, "string"
            elif kind == "str":
                text, vtype = value or "", "string"
            elif kind == "b":
                if value is None:
                    continue
                text, vtype = _BOOLEANS[value.strip()], "boolean"
            elif kind == "e":
                text, vtype = value or "", "error"
            elif kind == "d":
                if not value:
                    continue
                number = _iso_serial(value)
                vtype = "datetime"
            else:
                if value is None or value == "":
                    continue
                number = float(value)
                if not isfinite(number) or "_" in value:
                    raise ValueError(f"no number: {value[:50]}")
                if style in self.date_styles:
                    number, vtype = self._serial(number), "datetime"
                else:
                    vtype = "number"
            if row_no is None:
                unplaced.append(len(rows))
            rows.append(row_no)
            cols.append(col_no)
            kinds.append(vtype)
            texts.append(text)
            numbers.append(number)
        if max((x for x in (*rows, *cols) if x is not None), default=0) > MAX_POSITION:
            raise UnreadableWorkbook("a cell lies outside any sheet")
        places = {place: i for i, place in enumerate(zip(rows, cols, strict=True))}
        if len(places) < len(rows):
            # Of cells with one address, the last counts.
            kept = [i for i, place in enumerate(zip(rows, cols, strict=True))
                    if None in place or places[place] == i]
            return tuple([values[i] for i in kept]
                         for values in (rows, cols, kinds, texts, numbers))
        return rows, cols, kinds, texts, numbers


class _LocalNames(dict):
    """Local names of namespaced XML tags, computed once per distinct tag."""

    def __missing__(self, tag: str) -> str:
        name = tag.rsplit("}", 1)[-1]
        self[tag] = name
        return name


_MALFORMED = (UnreadableWorkbook, zipfile.BadZipFile, zlib.error, ElementTree.ParseError,
              KeyError, ValueError, TypeError, IndexError, OSError, EOFError, RuntimeError, OverflowError)


def read_sheets(content: bytes
                ) -> tuple[list[tuple[int, str, tuple]], list[tuple[int, str, str]]]:
    """Decode one workbook into ``[(sheet_index, sheet_name, cell columns)]`` and the
    malformed sheets it had to skip, ``[(sheet_index, sheet_name, problem)]``.

    Raises ``UnreadableWorkbook`` when the bytes are not a workbook.
    """
    # The many small objects of a parsed part hold no cycles that a collector would find.
    collecting = gc.isenabled()
    gc.disable()
    try:
        return _read_sheets(content)
    finally:
        if collecting:
            gc.enable()


def _read_sheets(content: bytes
                 ) -> tuple[list[tuple[int, str, tuple]], list[tuple[int, str, str]]]:
    try:
        book = _Workbook(content)
    except _MALFORMED as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc
    sheets, skipped = [], []
    for index, (name, target) in enumerate(book.sheets):
        try:
            sheets.append((index, name, book.cells(target)))
        except _MALFORMED as exc:
            skipped.append((index, name, f"{type(exc).__name__}: {exc}"))
    return sheets, skipped


def read_workbook(content: bytes) -> list[tuple[int, str, tuple]]:
    """The readable sheets of one workbook; raises ``UnreadableWorkbook`` if it has none
    but malformed ones."""
    sheets, skipped = read_sheets(content)
    if skipped and not sheets:
        raise UnreadableWorkbook(skipped[0][2])
    return sheets


_CELL_TYPE = pa.struct([
    ("row", pa.int32()), ("col", pa.int32()), ("value_type", pa.string()),
    ("text", pa.string()), ("number", pa.float64()),
])
_SHEET_TYPE = pa.struct([
    ("sheet_index", pa.int32()), ("sheet_name", pa.string()), ("cells", pa.list_(_CELL_TYPE)),
])

_SKIPPED_TYPE = pa.list_(pa.struct([
    ("sheet_index", pa.int32()), ("sheet_name", pa.string()), ("reason", pa.string())]))

# Emit an Arrow batch once this many cells are buffered.
_CELLS_PER_BATCH = 200_000


def _sheets_array(files) -> pa.Array:
    sheet_offsets, sheet_idx, sheet_names, cell_offsets = [0], [], [], [0]
    rows, cols, kinds, texts, numbers = [], [], [], [], []
    for sheets in files:
        for index, name, (r, c, k, t, n) in sheets:
            sheet_idx.append(index)
            sheet_names.append(name)
            rows.extend(r)
            cols.extend(c)
            kinds.extend(k)
            texts.extend(t)
            numbers.extend(n)
            cell_offsets.append(len(rows))
        sheet_offsets.append(len(sheet_idx))
    cells = pa.StructArray.from_arrays(
        [pa.array(rows, pa.int32()), pa.array(cols, pa.int32()), pa.array(kinds, pa.string()),
         pa.array(texts, pa.string()), pa.array(numbers, pa.float64())],
        fields=list(_CELL_TYPE),
    )
    sheets_arr = pa.StructArray.from_arrays(
        [pa.array(sheet_idx, pa.int32()), pa.array(sheet_names, pa.string()),
         pa.ListArray.from_arrays(pa.array(cell_offsets, pa.int32()), cells)],
        fields=list(_SHEET_TYPE),
    )
    return pa.ListArray.from_arrays(pa.array(sheet_offsets, pa.int32()), sheets_arr)


def _decoder(carry: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content")
            start, problems, missed, files, buffered = 0, [], [], [], 0
            for i in range(batch.num_rows):
                try:
                    sheets, skipped = read_sheets(contents[i].as_py() or b"")
                    problem = None
                except UnreadableWorkbook as exc:
                    sheets, skipped, problem = [], [], str(exc) or "unreadable"
                problems.append(problem)
                missed.append([dict(zip(("sheet_index", "sheet_name", "reason"), s)) for s in skipped])
                # Columns are compact; only one workbook at a time is held as Python objects.
                files.append(_sheets_array([sheets]))
                buffered += sum(len(sheet[2][0]) for sheet in sheets) + 1
                sheets = None
                if buffered >= _CELLS_PER_BATCH or i == batch.num_rows - 1:
                    part = batch.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c) for c in carry]
                        + [pa.array(problems, pa.string()), pa.array(missed, _SKIPPED_TYPE),
                           pa.concat_arrays(files)],
                        names=carry + ["problem", "skipped", "sheets"],
                    )
                    start, problems, missed, files, buffered = i + 1, [], [], [], 0
    return decode


def decode_workbooks(uploads: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per workbook upload: the ``carry`` columns, problem, skipped and sheets.

    ``uploads`` needs the carried columns (object_key and uploaded_at by default) and
    content; route it first so that only workbook uploads are decoded.
    """
    carry = carry or ["object_key", "uploaded_at"]
    fields = [uploads.schema[c] for c in carry]
    schema = StructType(fields + list(StructType.fromDDL(
        "problem string, skipped array<struct<sheet_index:int, sheet_name:string, "
        "reason:string>>, "
        f"sheets array<{SHEET_STRUCT}>").fields))
    return uploads.select(*carry, "content").mapInArrow(_decoder(carry), schema)


# ---------------------------------------------------------------------------
# Spark expressions over decoded workbooks

def kept_cell(cell: Column) -> Column:
    """A cell the reader keeps: below the header row, not an error, not missing text."""
    text_missing = (cell["value_type"] == "string") & is_missing_text(cell["text"])
    return (cell["row"] > 1) & (cell["value_type"] != "error") & ~text_missing


def cell_text(cell: Column) -> Column:
    """Text of a cell: strings as they are, 'true'/'false', ISO text for dates."""
    return (
        F.when(cell["value_type"] == "datetime", excel_serial_iso(cell["number"]))
        .when(cell["value_type"] == "number", F.lit(None).cast("string"))
        .otherwise(cell["text"])
    )


def cell_number(cell: Column) -> Column:
    """Numeric value of a number cell, else null."""
    return F.when(cell["value_type"] == "number", cell["number"])


def with_kept_cells(workbooks: DataFrame) -> DataFrame:
    """Replace each sheet's raw cells by its kept cells and drop sheets left empty."""
    kept_sheets = F.filter(
        F.transform(
            "sheets",
            lambda s: F.struct(
                s["sheet_index"].alias("sheet_index"),
                s["sheet_name"].alias("sheet_name"),
                F.filter(s["cells"], kept_cell).alias("cells"),
            ),
        ),
        lambda s: F.size(s["cells"]) > 0,
    )
    return workbooks.withColumn("sheets", kept_sheets)


def workbook_cells(workbooks: DataFrame, keys: Sequence[str] = ("object_key", "uploaded_at")
                   ) -> DataFrame:
    """One row per kept cell of readable workbooks: ``keys``, position, type and value."""
    sheets = workbooks.where(F.col("problem").isNull()).select(
        *keys, F.explode("sheets").alias("s")
    )
    cells = sheets.select(
        *keys,
        F.col("s.sheet_index").alias("sheet_index"),
        F.col("s.sheet_name").alias("sheet_name"),
        F.explode("s.cells").alias("c"),
    ).where(kept_cell(F.col("c")))
    return cells.select(
        *keys, "sheet_index", "sheet_name",
        F.col("c.row").alias("row"),
        F.col("c.col").alias("col"),
        cell_address(F.col("c.row"), F.col("c.col")).alias("cell"),
        F.col("c.value_type").alias("value_type"),
        cell_text(F.col("c")).alias("text"),
        cell_number(F.col("c")).alias("number"),
    )


def sheet_json(cells: Column) -> Column:
    """A sheet's kept cells as one JSON object from address to value.

    Strings and dates become JSON strings, numbers JSON numbers and booleans JSON
    booleans, so the document can be read back with its types. Values are carried as
    variants in one map per sheet, which is written with a single ``to_json``.
    """
    def entry(c: Column) -> Column:
        value = (
            F.when(c["value_type"] == "number", c["number"].cast("variant"))
            .when(c["value_type"] == "boolean", (c["text"] == "true").cast("variant"))
            .otherwise(cell_text(c).cast("variant"))
        )
        return F.struct(cell_address(c["row"], c["col"]).alias("k"), value.alias("v"))

    return F.to_json(F.map_from_entries(F.transform(cells, entry)))


# Tasks carry this module's decoder by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
