"""Near duplicates, components and benchmark leaks against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from formgrid.llm import decontaminate, graph, simhash

DOCUMENT = "doc_id long, text string"


def fingerprint(text):
    words = text.lower().split()
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    found = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_groups_of_copies(spark):
    long = " ".join(f"word{i}" for i in range(4000))
    texts = ["a b c d", "A  b\nc d", "", None, long, long + " end", "one", "two words", " \n"]
    rows = [(i + 5, t) for i, t in enumerate(texts)] + [(5, "a b c d"), (None, "a b c d")]
    found = simhash.group_documents(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert len(found) == len(rows)
    names = {r.doc_id: r.component_id for r in found if r.doc_id}
    assert names == {5: 5, 6: 5, 7: 7, 8: 7, 9: 9, 10: 9, 11: 11, 12: 12, 13: 7}
    texts = dict(rows)
    assert all(r.fingerprint % (1 << 64) == fingerprint(texts[r.doc_id] or "") for r in found)
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, DOCUMENT))
    assert sorted(r.doc_id for r in kept.collect()) == [5, 7, 9, 11, 12]
    assert simhash.group_documents(spark.createDataFrame([], DOCUMENT)).count() == 0


@pytest.mark.parametrize("bucket_limit", [100_000, 300])
def test_links_reach_all_near_fingerprints(spark, bucket_limit):
    random = np.random.default_rng(5)
    centre = 0x123456789ABCDEF0
    near = [centre ^ sum(1 << b for b in set(random.integers(0, 64, n % 6).tolist()))
            for n in range(1500)]
    codes = np.unique(np.array(near + random.integers(0, 1 << 63, 500).tolist(), np.uint64))
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    place = {int(c): i for i, c in enumerate(codes.view(np.int64))}
    links = simhash.link_fingerprints(frame, 3, bucket_limit).collect()
    a, b = (np.array([place[x] for x in side]) for side in zip(*links, strict=True))
    found = simhash.group(len(codes), a, b, np.arange(len(codes)))
    a, b = np.nonzero(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 3, 1))
    assert (found == simhash.group(len(codes), a, b, np.arange(len(codes)))).all()


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    roots = {r.node: r.root for r in
             graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_leaks_with_the_same_and_with_other_values(spark):
    # Made-up questions.
    item = "Last week Anna bought 12 apples for 3 dollars, and later Anna gave 12 apples to her old teacher."
    other = item.replace("Anna", "Omar").replace("12", "95").replace("dollars", "euros")
    mixed = other.replace("gave 95", "gave 41")
    rows = [(1, f"Intro text. {item} More text."), (2, f"So. {other}"), (3, mixed), (4, None),
            (5, "Nothing to see here, only 12 apples and 3 pears in a basket on the table."),
            (1, f"Intro text. {item} More text.")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")],
                                  "item_id long, text string")
    given = spark.createDataFrame(rows, DOCUMENT)
    found = decontaminate.find_leaks(given, items).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in found} == {(1, 7, True), (2, 7, False)}
    assert [r.doc_id for r in decontaminate.without_leaks(given, items).orderBy("doc_id").collect()
            ] == [3, 4, 5]
    assert decontaminate.without_leaks(given, items.limit(0)).count() == 6


def test_leaks_with_one_value_changed_or_two_made_equal(spark):
    # Made-up questions.
    item = "In the shop Anna pays for 3 apples and 3 pears, then walks home with all of her fruit."
    trip = "The slow train needs 3 hours and the fast train needs 1 hour less, so how long is 5 times that?"
    rows = [(1, item.replace("3 pears", "4 pears")),
            (2, trip.replace("3", "4").replace("5", "4")), (3, trip.replace("hour ", "hours "))]
    items = spark.createDataFrame([(7, item), (8, trip)], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCUMENT), items).collect()
    assert {(r.doc_id, r.item_id, r.same_values) for r in found} == {
        (1, 7, False), (2, 8, False), (3, 8, False)}


def test_leaks_of_short_items_and_of_items_without_plain_words(spark):
    # Made-up questions.
    numbers = "Add 4 8 15 16 23 42 and 108 to 7 9 11"
    short = "What is the capital of France?"
    eight = "What is the name of the longest river?"
    rows = [(1, f"Quiz. {short} Paris."), (2, short.replace("France", "Spain")), (3, f"Now: {numbers}."),
            (4, numbers.replace("108", "109")), (5, f"Question {eight} {short} {short}"),
            (6, "What is the capital"), (7, "of France")]
    items = spark.createDataFrame([(1, short), (2, numbers), (3, eight), (4, "?"), (5, "")],
                                  "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCUMENT), items).collect()
    assert sorted((r.doc_id, r.item_id, r.windows, r.same_values) for r in found) == [
        (1, 1, 1, True), (3, 2, 1, True), (5, 1, 1, True), (5, 3, 1, True)]


def test_leaks_of_a_long_run_from_a_much_longer_item(spark):
    # Made-up words.
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnprstvxz"]
    broken = [*words[40:59], "other", *words[60:79]]
    rows = [(1, " ".join(["so", *words[100:160], "end"])), (2, " ".join(words[100:119])),
            (3, " ".join(broken)), (4, " ".join(words[230:]))]
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, DOCUMENT), items).collect()
    assert sorted((r.doc_id, r.windows) for r in found) == [(1, 53), (4, 13)]
