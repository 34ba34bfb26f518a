"""Conversation repair against a plain table of cheapest beginnings; all turns are made up for these tests."""

import random

from strata.llm import conversation_repair as repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain(roles, faults):
    """Least (cost, edits) by trying every edit of every beginning, one row after the other."""
    def with_inserts(found):
        for _ in range(3):
            for last, (cost, edits) in list(found.items()):
                for new in FOLLOWS[last].replace("s", ""):
                    found[new] = min(found.get(new, (999, "")), (cost + 5, edits + "I"))
        return found

    found = with_inserts({"": (0, "")})
    for role, fault in zip(roles, faults):
        ways = {last: (cost + 2, edits + "D") for last, (cost, edits) in found.items()}
        for last, (cost, edits) in found.items() if fault != "x" else []:
            for new in FOLLOWS[last]:
                if new == role or new != "s":
                    way = (cost + (new != role) + 5 * (fault == "t"), edits + ("K" if new == role else "R"))
                    ways[new] = min(ways.get(new, (10**6, "")), way)
        found = with_inserts(ways)
    return min(found[last] for last in ("", "a") if last in found)


def test_edits_equal_a_plain_table():
    draw = random.Random(4)
    for _ in range(3000):
        size = draw.randrange(12)
        roles, faults = "".join(draw.choices("uuuaaas?", k=size)), "".join(draw.choices("....tx", k=size))
        cost, edits = repair.cheapest_edits(roles, faults)
        assert (cost, "".join(repair.EDIT[e] for e in edits)) == plain(roles, faults), (roles, faults)


def test_report_and_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 3, "user", "So?"), (1, 3, "user", "So?"), (1, 4, "assistant", "Fine"),
            (2, None, None, None), (3, 5, "user", "Well."), (None, 1, "tool", "Both."), (None, 2, "assistant", "Ok.")]
    df = spark.createDataFrame([(*r, "mine") for r in rows], "id int, turn int, role string, text string, place string")
    report, repaired = repair.repair(df, "id")
    found = {r["id"]: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (1, 0, 1, 1, 1, 6, "KKDDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "RK")}
    turns = {r["id"]: [tuple(t) for t in r["turns"]] for r in repaired.collect()}
    assert turns == {1: [("user", "Hi."), ("assistant", "Yes?")], 2: [], 3: [], None: [("user", "Both."), ("assistant", "Ok.")]}
    nothing, none = repair.repair(df.where("id > 9"), "id")
    assert nothing.count() == none.count() == 0


def test_long_conversation_spans_blocks(spark):
    size = 5 * repair.BLOCK_ROWS // 2
    roles = ["user" if i % 2 == 0 else "assistant" for i in range(size)]
    roles[-1] = "user"
    df = spark.createDataFrame([(7, i, role, f"{i}.") for i, role in enumerate(roles)], "conv_id int, turn int, role string, text string")
    report, repaired = repair.repair(df)
    row = report.first()
    assert (row["cost"], row["audit"], row["illegal"]) == (1, "K" * (size - 1) + "R", 1)
    blocks = sorted(repaired.collect(), key=lambda r: r["block"])
    turns = [tuple(t) for b in blocks for t in b["turns"]]
    assert len(blocks) >= 3 and turns == [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(size)]


def test_inserted_turns(spark, monkeypatch):
    monkeypatch.setattr(repair, "DELETE", 20)
    assert repair.cheapest_edits.__wrapped__("uau", "...") == (5, "KKKA")
    rows = "rows array<struct<place:int,role:string,text:string,fault:string>>"
    blocks = spark.createDataFrame([(1, 0, [(0, "user", "a", None)]), (1, 1, [(1, "user", "b", None), (2, "user", "c", None)])],
                                   f"conversation int, block int, {rows}")
    plans = spark.createDataFrame([(1, [0, 1], [1, 2], "KAKDUA")], "conversation int, block array<int>, sizes array<int>, edits string")
    found = {r["block"]: [tuple(t) for t in r["turns"]] for r in repair._rewritten(blocks, plans).collect()}
    assert found == {0: [("user", "a")], 1: [("assistant", ""), ("user", "b"), ("user", ""), ("assistant", "")]}
