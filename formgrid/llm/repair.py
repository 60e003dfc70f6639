"""Repair of conversations whose turns are missing, repeated, empty or out of role.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. ``repair`` finds the cheapest edits that make a conversation sound: keep a
turn, give it another role, delete it, or insert an empty one. Of equally cheap repairs, the
one whose audit (the initials of its edits, in order) comes first in ASCII order wins.

The search is a depth-first branch and bound. Its stack holds prefixes of repairs; a prefix
is dropped when the least that the remaining turns can cost takes it beyond the best repair
found so far, or when another prefix reached the same turn and role at less cost.

Only roles, positions and digests take part in the search. Turns are sorted across all tasks
and searched in blocks of bounded length, for every role that can precede and follow a block,
so a conversation of any length is shared among tasks. Texts move once, to the turns that
stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.rows import same, settle

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# What came last: nothing, a system, a user or an assistant turn; and what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT},
           ASSISTANT: {"u": USER}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEXT = {last: ASSISTANT if last == USER else USER for last in FOLLOWS}
ENDINGS = (NOTHING, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")

BLOCK_BITS = 8
COPIES_AT_ONCE = 4096


def edits(last: int, role: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Ways to use up one turn: the edit's initial, its cost and what then came last.

    ``fault`` is D for a turn that must go, T for a truncated one, else a dot.
    """
    yield DELETE, DELETE_COST, last
    if fault != "D":
        extra = TRUNCATED_COST if fault == "T" else 0
        if role in FOLLOWS[last]:
            yield KEEP, extra, FOLLOWS[last][role]
        yield REROLE, REROLE_COST + extra, NEXT[last]


def least_costs(roles: str, faults: str) -> list[list[int]]:
    """Lower bounds of what the turns from each position on cost, by what came last.

    They let a conversation end after any turn, so they can lie below the true cost.
    """
    bounds = [[0] * len(FOLLOWS)]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        after = bounds[-1]
        here = [min(cost + after[then] for _, cost, then in edits(last, role, fault))
                for last in FOLLOWS]
        for _ in range(2):
            here = [min(cost, INSERT_COST + here[NEXT[last]]) for last, cost in enumerate(here)]
        bounds.append(here)
    return bounds[::-1]


def cheapest_edits(roles: str, faults: str, start: int = NOTHING,
                   endings: tuple[int, ...] = ENDINGS) -> tuple[int, str]:
    """Cost and audit of the best repair that begins after ``start`` and ends in ``endings``."""
    bounds = least_costs(roles, faults)
    best = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        place, last, cost, audit = stack.pop()
        if (cost + bounds[place][last], audit) > best:
            continue
        known = reached.get((place, last))
        if known and known <= (cost, audit):
            continue
        reached[place, last] = (cost, audit)
        if place == len(roles) and last in endings:
            best = min(best, (cost, audit))
            continue
        steps = [(INSERT, INSERT_COST, NEXT[last], place)]
        if place < len(roles):
            steps += [(*edit, place + 1) for edit in edits(last, roles[place], faults[place])]
        steps = [(cost + paid + bounds[then_at][then], edit, cost + paid, then, then_at)
                 for edit, paid, then, then_at in steps]
        for _, edit, total, then, then_at in sorted(steps, reverse=True):
            stack.append((then_at, then, total, audit + edit))
    return best


def join_blocks(blocks: list[dict[tuple[int, int], tuple[int, str]]]) -> list[tuple[int, int, str]]:
    """Join the blocks of one conversation, given each one's cost and audit by what comes
    before it and last in it; returns what comes before every block, its cost and its audit."""
    ways: dict[int, tuple[int, list]] = {NOTHING: (0, [])}
    for repairs in blocks:
        reached: dict[int, tuple[int, list]] = {}
        for (before, last), (cost, audit) in repairs.items():
            if before in ways:
                total, path = ways[before]
                way = (total + cost, [*path, (before, cost, audit)])
                rival = reached.get(last)
                if not rival or order_of(way, rival[0]) < order_of(rival, way[0]):
                    reached[last] = way
        ways = reached
    return min((ways[last] for last in ENDINGS if last in ways), key=order_of)[1]


def order_of(way: tuple[int, list], rival: int | None = None) -> tuple[int, str]:
    """Cost, then audit; the audit is left out where a rival's cost decides already."""
    cost, path = way
    return cost, "" if rival not in (None, cost) else "".join(audit for _, _, audit in path)


def illegal_pairs(roles: str) -> int:
    return sum(roles[i:i + 2] not in LEGAL_PAIRS for i in range(len(roles) - 1))


def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations given as lists of blocks; returns one row per block.

    The blocks of a longer conversation bring a repair for everything before and after them.
    """
    for batch in batches:
        at, rows = [], []
        for i, blocks in enumerate(batch.column("blocks").to_pylist()):
            if len(blocks) == 1:
                paths = [(NOTHING, *cheapest_edits(blocks[0]["roles"], blocks[0]["faults"]))]
            else:
                paths = join_blocks([{(r["before"], r["last"]): (r["cost"], r["audit"])
                                      for r in b["repairs"]} for b in blocks])
            ahead = ""
            for block, (before, cost, audit) in zip(blocks, paths, strict=True):
                pairs = illegal_pairs(ahead + block["roles"])
                ahead = block["roles"][-1]
                at.append(i)
                rows.append((block["first"], block["roles"], before, cost, pairs, audit))
        columns = zip(*rows) if rows else [()] * len(SOLVED)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(at, pa.int64())),
             *(pa.array(c, k) for c, k in zip(columns, SOLVED.values(), strict=True))],
            names=["conv_id", *SOLVED])


SOLVED = {"first": pa.int64(), "roles": pa.string(), "before": pa.int32(), "cost": pa.int64(),
          "illegal": pa.int64(), "audit": pa.string()}
REPAIR = pa.struct([("before", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()),
                    ("audit", pa.string())])


def try_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a block's best repair for everything that can come before it and last in it.

    A conversation of one block needs none of these.
    """
    for batch in batches:
        repairs = []
        for roles, faults, blocks in zip(*(batch.column(c).to_pylist()
                                           for c in ("roles", "faults", "blocks")), strict=True):
            found = [(before, last, *cheapest_edits(roles, faults, before, (last,)))
                     for before in FOLLOWS for last in FOLLOWS] if blocks > 1 else []
            repairs.append([dict(zip(("before", "last", "cost", "audit"), r, strict=True))
                            for r in found if r[2] < float("inf")])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(repairs, pa.list_(REPAIR))],
                                         names=[*batch.schema.names, "repairs"])


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the audits of blocks leave: block and place in it, the row that a turn
    came from (null if inserted) and its new role (null if kept)."""
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.string())
    for batch in batches:
        at, turns = [], []
        for i, (first, roles, last, audit) in enumerate(zip(
                *(batch.column(c).to_pylist() for c in ("first", "roles", "before", "audit")),
                strict=True)):
            row = 0
            for place, edit in enumerate(audit):
                if edit != DELETE:
                    last = FOLLOWS[last][roles[row]] if edit == KEEP else NEXT[last]
                    at.append(i)
                    turns.append((first, place, None if edit == INSERT else first + row,
                                  None if edit == KEEP else NAMES[last]))
                row += edit != INSERT
        columns = zip(*turns) if turns else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(at, pa.int64())),
             *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            names=["conv_id", "block", "place", "row", "new_role"])


class Repaired(NamedTuple):
    """``reports``, a row per conversation, and ``turns``, the conversations as repaired."""

    reports: DataFrame
    turns: DataFrame


def narrow_turns(turns: DataFrame) -> DataFrame:
    """Turns without their texts, in order over all tasks, with a number that grows.

    Equal turns are counted before they move and told apart again afterwards.
    """
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(bare == "", "blank").when(~F.substring(bare, -1, 1).isin(*SENTENCE_ENDS), "truncated")
             .otherwise(""))
    key = ["conv_id", "turn", "role", "opening", "digest", "fault"]
    distinct = turns.select("conv_id", "turn", "role", F.substring("text", 1, 40).alias("opening"),
                            F.md5("text").alias("digest"), fault.alias("fault")).groupBy(key).count()
    order = F.struct(F.col("turn").isNotNull(), "turn", "opening")
    seen = distinct.groupBy(F.col("conv_id").alias("in_conv"), F.col("role").alias("as_role"),
                            F.col("digest").alias("as_digest")).agg(F.min(order).alias("seen"))
    first = distinct.join(seen, same(F.col("conv_id"), F.col("in_conv")) & (F.col("role") == F.col("as_role"))
                          & (F.col("digest") == F.col("as_digest")))
    runs = first.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / COPIES_AT_ONCE))).alias("run"))
    copies = runs.select("*", F.explode(F.sequence(
        F.col("run") * COPIES_AT_ONCE,
        F.least("count", (F.col("run") + 1) * COPIES_AT_ONCE) - 1)).alias("copy"))
    repeated = (F.col("copy") > 0) | (order != F.col("seen"))
    fault = F.when(F.col("fault") == "blank", "blank").when(repeated, "duplicate").otherwise(F.col("fault"))
    ordered = copies.select("conv_id", "turn", "role", "opening", "digest", "copy", fault.alias("fault"))
    by = ["conv_id", "turn", "role", "opening", "digest", "copy"]
    return (ordered.repartitionByRange(*by).sortWithinPartitions(*by)
            .withColumn("row", F.monotonically_increasing_id()).drop("opening", "copy"))


def repair(conversations: DataFrame) -> Repaired:
    """Find and apply the cheapest repair of every conversation.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored, a null role
    or text counts as one space, and rows without conv_id are one conversation. Turns are taken
    by number, those without one first, and by role and text where numbers are equal. The first
    fault that fits a turn counts: blank, duplicate (role and text seen earlier) or truncated
    (no sentence end). Blank and duplicate turns have to go.

    ``reports`` holds conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles cannot follow each other), cost and audit. ``turns`` holds conv_id,
    position (sorts the turns of a conversation), role and text. Without rows, both are empty.
    """
    space = lambda c: F.coalesce(c, F.lit(" "))
    given = conversations.select("conv_id", "turn", space("role").alias("role"), space("text").alias("text"))
    rows = settle(narrow_turns(given))

    initial = F.substring("role", 1, 1)
    marks = F.array_sort(F.collect_list(F.struct(
        "row", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(F.col("fault") == "truncated", "T").when(F.col("fault") == "", ".").otherwise("D").alias("fault"))))
    joined = lambda part: F.array_join(F.transform("marks", lambda m: m[part]), "")
    blocks = rows.groupBy("conv_id", F.shiftright("row", BLOCK_BITS).alias("block")).agg(marks.alias("marks"))
    blocks = blocks.select(
        "conv_id", F.col("marks")[0]["row"].alias("first"), joined("role").alias("roles"),
        joined("fault").alias("faults"), F.count("*").over(Window.partitionBy("conv_id")).alias("blocks"))
    tried = blocks.repartition("conv_id", "first").mapInArrow(
        try_neighbours, blocks.schema.simpleString()[7:-1] + ", repairs array<struct<before:int, last:int, "
        "cost:bigint, audit:string>>")
    whole = tried.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("first", "roles", "faults", "repairs"))).alias("blocks"))
    conv_id = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}"
    solved = settle(whole.mapInArrow(solve, f"{conv_id}, first long, roles string, before int, cost long, "
                                            "illegal long, audit string"))

    found = solved.groupBy(F.col("conv_id").alias("of")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "audit"))),
                                 lambda b: b["audit"]), "").alias("audit"))
    counted = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    reports = counted.join(found, same(F.col("conv_id"), F.col("of"))).drop("of")

    edited = solved.mapInArrow(apply_edits, f"{conv_id}, block long, place int, row long, new_role string")
    kept = edited.join(rows.select("row", F.col("role").alias("old_role"), "digest"), "row", "left")
    texts = given.select(F.col("conv_id").alias("of"), F.md5("text").alias("text_digest"), "text").dropDuplicates(
        ["of", "text_digest"])
    spoken = kept.join(texts, same(F.col("conv_id"), F.col("of")) & (F.col("digest") == F.col("text_digest")), "left")
    return Repaired(reports, spoken.select(
        "conv_id", F.struct("block", "place").alias("position"),
        F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def digest_turns(turns: DataFrame) -> DataFrame:
    """conv_id and ``sha256``, the hexadecimal digest of all ``role:text`` lines in order.

    The turns of a conversation stream by, so its length does not matter.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for i, (conv, role, text) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                    state.update(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            yield table(done, batch.schema.field("conv_id").type)
        if state is not None:
            yield table([(current, state.hexdigest())], batch.schema.field("conv_id").type)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind),
                                           pa.array([r[1] for r in rows], pa.string())],
                                          names=["conv_id", "sha256"])

    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "role", "text").mapInArrow(digest, f"{conv_id}, sha256 string"))
