"""Documents that contain benchmark questions, word for word or with other values.

Texts become templates: numbers, names and units of measure turn into typed
placeholders, other words stay. Windows of eight tokens are matched by hash. Matches of
one document and one benchmark item that lie on one diagonal (the same distance between
their positions) form a passage. Windows with the item's own values always count. Those
with exchanged values count only if the exchange is consistent: each value of the item
gives way to one other value throughout the passage. So "Ann buys 3 pears, Ann eats 3" is
caught as "Bob buys 5 pears, Bob eats 5", but not as "Bob buys 5 pears, Tim eats 7".

An item that is too short for windows, or has hardly a window with enough plain words, is
also matched as a whole, with its own values.

The only thing sent to all tasks is a bit table of fixed size (2 MB) that marks the
hashes of benchmark windows; document windows outside it are dropped where they arise,
and the rest are joined exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.rows import settle, text_key
from formgrid.llm.words import (
    BYTES,
    UPPER,
    Spans,
    Texts,
    hashes,
    mix,
    powers,
    slices,
    spans,
    windows,
)

WINDOW = 8
# Fewer plain words than this make a window too common to mean anything.
PLAIN_WORDS = 4
# Share of an item's windows that must match,
COVERED = 0.4
# or so many words in a row: a question may be copied without its long reading passage.
RUN_WORDS = 20
TABLE_BITS = 1 << 24

NUMBER_WORDS = """one two three four five six seven eight nine ten eleven twelve twenty
thirty forty fifty hundred thousand million""".split()
UNITS = """mm cm m km g kg mg t ml l s min h ms hour hours minute minutes second seconds day
days week weeks month months year years metre metres meter meters kilometre kilometres
kilometer kilometers mile miles foot feet inch inches yard yards gram grams kilogram
kilograms pound pounds ounce ounces litre litres liter liters gallon gallons dollar
dollars euro euros cent cents usd eur percent degree degrees kwh kw mw watt watts volt
volts""".split()

DIGITS = (BYTES >= 48) & (BYTES <= 57)
TOKEN = DIGITS | UPPER | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)
SENTENCE_END = np.isin(BYTES, list(b".!?:;\n"))
NUMBER, UNIT, NAME = (np.uint64(x) for x in (1, 2, 3))


def _keys(listed: list[str]) -> np.ndarray:
    """Sorted hashes of listed words."""
    text = "".join(listed).encode()
    offsets = np.cumsum([0, *map(len, listed)])
    texts = Texts(0, np.frombuffer(text, np.uint8), offsets)
    found = Spans(offsets[:-1], offsets[1:], np.arange(len(listed)))
    return np.sort(hashes(texts, found, fold=True))


NUMBER_KEYS, UNIT_KEYS = _keys(NUMBER_WORDS), _keys(UNITS)


def template(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: its text, its template key and its own value.

    Names are words with a capital first letter that do not begin a sentence.
    """
    data = texts.data
    found = spans(texts, ~TOKEN[data])
    values = hashes(texts, found, fold=True)
    keys = values.copy()
    if not len(keys):
        return found.text, keys, values
    stops = np.concatenate(([0], np.cumsum(SENTENCE_END[data])))
    inside = np.zeros(len(keys), bool)
    inside[1:] = ((found.text[1:] == found.text[:-1])
                  & (stops[found.starts[1:]] == stops[found.ends[:-1]]))
    keys[UPPER[data[found.starts]] & inside] = NAME
    keys[np.isin(values, UNIT_KEYS)] = UNIT
    keys[np.isin(values, NUMBER_KEYS) | DIGITS[data[found.starts]]] = NUMBER
    return found.text, keys, values


def marked(table: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which hashes the bit table marks."""
    bit = (runs % np.uint64(TABLE_BITS)).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7)) & 1 == 1


def template_windows(tokens: tuple[np.ndarray, np.ndarray, np.ndarray], size: int,
                     table: np.ndarray | None = None) -> list[np.ndarray]:
    """Text, position, hash and placeholder values (``size`` columns, 0 for plain words) of
    every window with enough plain words, if ``table`` marks its hash."""
    text, keys, values = tokens
    first, runs = windows(mix(keys), text, size)
    plain = np.concatenate(([0], np.cumsum(keys > NAME)))
    good = plain[first + size] - plain[first] >= min(PLAIN_WORDS, size)
    if table is not None:
        good &= marked(table, runs)
    first, runs = first[good], runs[good]
    begins = np.searchsorted(text, text[first]) if len(first) else first
    slots = np.where(keys <= NAME, values | np.uint64(1), np.uint64(0))
    return [text[first], first - begins, runs.view(np.int64),
            slots[first[:, None] + np.arange(size)].view(np.int64)]


def whole_items(tokens: tuple[np.ndarray, np.ndarray, np.ndarray],
                usable: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Text, position, hash and length of every text with fewer than two usable windows.

    The first token may be a name in one place and begin a sentence in another, so a single
    window is not sure to be found. The whole text then takes that window's position.
    """
    text, _, values = tokens
    lengths = np.bincount(text)
    at = np.zeros(len(lengths), np.int64)
    at[usable[0]] = usable[1]
    few = np.bincount(usable[0], minlength=len(lengths)) < 2
    chosen = np.flatnonzero(few & (lengths > 0))
    begins = np.searchsorted(text, chosen)
    return [chosen, at[chosen], sequences(values, begins, lengths[chosen]).view(np.int64),
            lengths[chosen]]


def sequences(values: np.ndarray, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of runs of any length, from sums over all tokens."""
    up, down = powers(len(values) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum(values * up[:len(values)], dtype=np.uint64)))
    return mix((sums[first + length] - sums[first]) * down[first] + np.uint64(1))


def whole_matches(tokens: tuple[np.ndarray, np.ndarray, np.ndarray], lengths: list[int],
                  table: np.ndarray) -> list[np.ndarray]:
    """Text, position and hash of marked runs of the given lengths, once per text and hash."""
    text, _, values = tokens
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length in lengths:
        count = max(len(text) - length + 1, 0)
        first = np.flatnonzero(text[:count] == text[length - 1:])
        runs = sequences(values, first, length)
        good = marked(table, runs)
        places.append(first[good])
        found.append(runs[good])
    first, runs = np.concatenate(places), np.concatenate(found)
    _, once = np.unique(runs ^ mix(text[first].astype(np.uint64)), return_index=True)
    first, runs = first[once], runs[once]
    return [text[first], first - np.searchsorted(text, text[first]), runs.view(np.int64)]


def window_rows(rows: DataFrame, names: list[str], size: int, table: bytes | None = None,
                lengths: list[int] | None = None) -> DataFrame:
    """One row per template window of the last column, with the columns before it.

    Without ``table``, texts with hardly a window also give a row for the whole, which has
    their ``length``. With it, runs of such ``lengths`` are looked for.
    """
    names = [*names, "at", "window", "length", "slots"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if table is None else np.frombuffer(table, np.uint8)
        for part in parts:
            for texts in slices(part.columns[-1]):
                tokens = template(texts)
                text, at, runs, slots = template_windows(tokens, size, bits)
                if bits is None:
                    *whole, length = whole_items(tokens, (text, at))
                else:
                    whole = whole_matches(tokens, lengths or [], bits)
                    length = np.zeros(len(whole[0]), np.int64)
                ends = np.arange(0, slots.size + 1, size)
                ends = np.concatenate((ends, np.full(len(length), slots.size)))
                length = np.concatenate((np.zeros(len(text), np.int64), length))
                text, at, runs = map(np.concatenate, zip((text, at, runs), whole, strict=True))
                row = pa.array(text + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(row) for c in part.columns[:-1]), pa.array(at), pa.array(runs),
                     pa.array(length),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(slots.ravel()))],
                    names=names)

    kinds = [f"`{n}` long" for n in names[:-1]]
    return rows.mapInArrow(batches, ", ".join([*kinds, "slots array<long>"]))


def bit_table(hashed: DataFrame) -> bytes:
    """A bit for every hash, modulo the size of the table; built by partial aggregation."""
    bit = F.pmod(F.col("window"), F.lit(TABLE_BITS))
    parts = hashed.groupBy(F.bitmap_bucket_number(bit + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")).collect()
    table = bytearray(TABLE_BITS // 8)
    for part, bits in parts:
        table[(part - 1) * len(bits):part * len(bits)] = bits
    return bytes(table)


def longest_run(places: Column, size: int) -> Column:
    """Most words in a row that are all covered by windows at the given places."""
    state = lambda first, last, most: F.struct(first.alias("first"), last.alias("last"),
                                               most.alias("most"))
    none = F.lit(None).cast("long")

    def extend(run: Column, at: Column) -> Column:
        first = F.when(at - run["last"] <= size, run["first"]).otherwise(at)
        return state(first, at, F.greatest(run["most"], at - first + size))

    return F.aggregate(F.array_sort(places), state(none, none, F.lit(0).cast("long")), extend,
                       lambda run: run["most"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Benchmark items found in documents: doc_id, row, item_id, windows and same_values.

    ``same_values`` is false where numbers, names or units were exchanged. Null texts
    hold nothing. An item of a few common words is found wherever they follow each other.
    Repeated rows give one result.
    """
    items = settle(window_rows(benchmark.select("item_id", "text"), ["item_id"], size))
    rows = documents.select("doc_id", text_key(F.col("text")).alias("row"), "text")
    whole = [r.length for r in items.where("length > 0").select("length").distinct().collect()]
    found = window_rows(rows, ["doc_id", "row"], size, bit_table(items), whole).drop("length")
    lengths = items.groupBy("item_id").agg(F.count_distinct("at").alias("length"))
    items = items.select("item_id", F.col("at").alias("item_at"), "window",
                         F.col("slots").alias("item_slots"))
    exchanged = F.filter(F.arrays_zip("item_slots", "slots"),
                         lambda x: x["slots"] != x["item_slots"])
    passages = (found.join(items, "window").withColumn("shift", F.col("at") - F.col("item_at"))
                .withColumn("exchanged", exchanged)
                .groupBy("doc_id", "row", "item_id", "shift")
                .agg(F.collect_set(F.when(F.size("exchanged") == 0, F.col("item_at")))
                     .alias("unchanged"),
                     F.collect_set("item_at").alias("places"),
                     F.array_distinct(F.flatten(F.collect_set("exchanged"))).alias("values")))
    consistent = F.size(F.array_distinct("values.item_slots")) == F.size("values")
    places = F.when(consistent, F.col("places")).otherwise(F.col("unchanged"))
    return (passages.withColumn("places", places).where(F.size("places") > 0)
            .groupBy("doc_id", "row", "item_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                 F.max(longest_run(F.col("places"), size)).alias("run"),
                 F.max(F.size("values") == 0).alias("same_values"))
            .join(lengths, "item_id")
            .where((F.size("places") >= COVERED * F.col("length")) | (F.col("run") >= RUN_WORDS))
            .select("doc_id", "row", "item_id", F.size("places").cast("long").alias("windows"),
                    "same_values", "length"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, as they are."""
    leaks = settle(find_leaks(documents, benchmark).select("doc_id", "row").distinct())
    same_row = (documents["doc_id"].eqNullSafe(leaks["doc_id"])
                & (text_key(documents["text"]) == leaks["row"]))
    return documents.join(leaks, same_row, "left_anti")
