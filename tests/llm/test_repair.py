"""Cheapest repairs against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random

from formgrid.llm import repair

TURN = "conv_id long, turn long, role string, text string, row string, of long"


def plain_repair(roles, faults):
    """Cheapest (cost, audit), extending every repair of the turns so far."""
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    def insert(ways):
        for _ in range(4):
            for last, (cost, audit) in list(ways.items()):
                then = "a" if last == "u" else "u"
                ways[then] = min(ways.get(then, (999, "")), (cost + 3, audit + "I"))
        return ways

    ways = insert({"": (0, "")})
    for role, fault in zip(roles, faults, strict=True):
        found = []
        for last, (cost, audit) in ways.items():
            found.append((last, (cost + 4, audit + "D")))
            if fault != "D":
                extra = 3 * (fault == "T")
                found.append(("a" if last == "u" else "u", (cost + 3 + extra, audit + "R")))
                if role in follows[last]:
                    found.append((role, (cost + extra, audit + "K")))
        ways = insert({last: min(way for then, way in found if then == last) for last, _ in found})
    return min(ways[last] for last in ("", "a") if last in ways)


def damaged(draw, longest):
    size = draw.randrange(longest)
    return ("".join(draw.choice("suuaa-") for _ in range(size)),
            "".join(draw.choice("...DT") for _ in range(size)))


def test_cheapest_edits():
    draw = random.Random(1)
    for _ in range(1500):
        roles, faults = damaged(draw, 14)
        assert repair.cheapest_edits(roles, faults) == plain_repair(roles, faults)


def test_blocks_join_to_the_same_repair():
    draw = random.Random(2)
    for _ in range(60):
        roles, faults = damaged(draw, 40)
        cuts = sorted({0, len(roles), *(draw.randrange(len(roles) + 1) for _ in range(4))})
        blocks = [{(before, last): way for before in repair.FOLLOWS for last in repair.FOLLOWS
                   if (way := repair.cheapest_edits(roles[a:b], faults[a:b], before, (last,)))[0] < 1e9}
                  for a, b in zip(cuts, cuts[1:])]
        path = repair.join_blocks(blocks)
        assert (sum(p[1] for p in path), "".join(p[2] for p in path)) == plain_repair(roles, faults)


def test_repair_of_odd_conversations(spark):
    # Made-up turns.
    long = [(9, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(700) if n != 300]
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello!"),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "assistant", "Because"),
        (3, None, "assistant", None), (3, 1, None, "What."),
        (None, 1, "user", "No id."),
        *long,
    ]
    frame = spark.createDataFrame([(*row, "x", 7) for row in rows], TURN)
    repaired = repair.repair(frame)
    reports = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
               for r in repaired.reports.collect()}
    assert reports == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 1, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
        9: (1, 0, 0, 0, 1, 3, reports[9][-1]),
    }
    assert (3, reports[9][-1]) == plain_repair("".join("ua"[n % 2] for n in range(700) if n != 300), "." * 699)
    digests = {r.conv_id: r.sha256 for r in repair.digest_turns(repaired.turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert digests[1] == digest("system:Be brief.", "user:Hi.", "assistant:Hello!")
    assert digests[2] == digest("user:Why?", "assistant:Because")
    assert digests[None] == digest("user:No id.", "assistant:")
    assert 3 not in digests
    turns = repaired.turns.where("conv_id = 9").orderBy("position").collect()
    assert [t.role for t in turns] == ["user", "assistant"] * (len(turns) // 2)
    assert {t.text for t in turns} - {""} <= {text for *_, text in long}


def test_no_conversations(spark):
    repaired = repair.repair(spark.createDataFrame([], TURN))
    assert repaired.reports.count() == repaired.turns.count() == 0
    assert repair.digest_turns(repaired.turns).count() == 0
