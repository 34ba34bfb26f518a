"""Cheapest repair of conversations whose turns are damaged.

A sound conversation alternates user and assistant, perhaps after one system turn,
and ends with the assistant. Rows without text, and rows that say again what was
said, must go; others may be kept, given another role or deleted, and empty turns may
be inserted. All ways to do so form a lattice of (rows used, last role). A search
from both ends finds the cheapest way: it goes on until every equally cheap crossing
is settled, then takes the one whose edits come first in ASCII order.

The search needs one letter a row, so texts stay in blocks of bounded size, whatever
a conversation's length. A conversation's letters do meet in one task, as its edits
are one value.

Defined cases: null roles and texts are one space, null turns come first, and rows of
one turn are ordered by role, then text. A conversation left without rows has an empty
repair. Null conversation ids are one conversation.
"""

from __future__ import annotations

import functools
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import global_positions
from strata.session import materialize, stored

BLOCK_ROWS = 1024
DELETE, INSERT, RENAME, CUT_SHORT = 2, 5, 1, 5
EDIT = {"D": "D", "U": "I", "A": "I", "K": "K", "u": "R", "a": "R"}  # search letters to edits; u and a name the role
START, SYSTEM, USER, ASSISTANT = range(4)  # the last role of a repaired beginning
BEFORE = {SYSTEM: [START], USER: [START, SYSTEM, ASSISTANT], ASSISTANT: [USER], START: []}
ROLE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FINAL = (START, ASSISTANT)


class Lattice:
    """Edits of one conversation; node 4 * i + q stands for i rows used and last role q.

    ``roles`` has each row's initial, ``faults`` an x for a row that must go and a t
    for one that is cut short.
    """

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults, self.rows = roles, faults, len(roles)

    def _row(self, i: int, last: int, now: int) -> list[tuple[int, str]]:
        """(cost, letter) of the ways in which row ``i`` becomes a turn of role ``now`` after ``last``."""
        if self.faults[i] == "x" or last not in BEFORE[now]:
            return []
        extra = CUT_SHORT * (self.faults[i] == "t")
        if ROLE.get(self.roles[i]) == now:
            return [(extra, "K")]
        return [(RENAME + extra, "ua"[now - USER])] if now != SYSTEM else []

    def after(self, node: int) -> list[tuple[str, int, int]]:
        """(letter, node, cost) of every edit from ``node`` on, by the order of its name."""
        i, last = divmod(node, 4)
        new = ASSISTANT if last == USER else USER
        found = [("D", node + 4, DELETE)] if i < self.rows else []
        found.append(("UA"[new - USER], 4 * i + new, INSERT))
        if i < self.rows:
            rows = [(letter, 4 * i + 4 + now, cost) for now in (SYSTEM, USER, ASSISTANT) for cost, letter in self._row(i, last, now)]
            found += sorted(rows, key=lambda edge: EDIT[edge[0]])
        return found

    def before(self, node: int) -> list[tuple[int, int]]:
        """(node, cost) of every edit that leads to ``node``."""
        i, now = divmod(node, 4)
        found = [(4 * i + last, INSERT) for last in BEFORE[now]] if now in (USER, ASSISTANT) else []
        if i:
            found.append((node - 4, DELETE))
            found += [(4 * i - 4 + last, cost) for last in BEFORE[now] for cost, _ in self._row(i - 1, last, now)]
        return found


def _settle(heap: list[tuple[int, int]], settled: dict[int, int], edges, other: dict[int, int]) -> int | None:
    """Settle the nearest open node; the cost of the best way over it into ``other``, the nodes settled from the far end."""
    cost, node = heappop(heap)
    if node in settled:
        return None
    settled[node] = cost
    ways = [cost + other[node]] if node in other else []
    for near, more in edges(node):
        if near in other:
            ways.append(cost + more + other[near])
        if near not in settled:
            heappush(heap, (cost + more, near))
    return min(ways, default=None)


@functools.lru_cache(1 << 16)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Least cost, and the letters of the edits that reach it, first in the order of their names."""
    lattice = Lattice(roles, faults)
    ahead, back = [(0, START)], [(0, 4 * lattice.rows + last) for last in FINAL]
    begun, ended, best = {}, {}, float("inf")
    while ahead and back and ahead[0][0] + back[0][0] <= best:
        if ahead[0] <= back[0]:
            way = _settle(ahead, begun, lambda n: [(near, cost) for _, near, cost in lattice.after(n)], ended)
        else:
            way = _settle(back, ended, lattice.before, begun)
        best = best if way is None else min(best, way)
    leads: set[int] = set()  # nodes on a cheapest way that the search from the start settled

    def cheapest(node: int, spent: int) -> bool:
        return (node in ended and spent + ended[node] == best) or (node in leads and begun[node] == spent)

    for node in sorted(begun, key=lambda n: (begun[n], n // 4), reverse=True):
        if cheapest(node, begun[node]) or any(cheapest(near, begun[node] + cost) for _, near, cost in lattice.after(node)):
            leads.add(node)
    node, spent, letters = START, 0, []
    while not (spent == best and node // 4 == lattice.rows and node % 4 in FINAL):
        letter, node, cost = next(edge for edge in lattice.after(node) if cheapest(edge[1], spent + edge[2]))
        spent += cost
        letters.append(letter)
    return best, "".join(letters)


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conversation, turn, role, text) with each row's ``place`` in the order of all, and its first ``fault``."""
    said = turns.withColumn("said", F.sha2(F.concat("role", F.lit("\0"), "text"), 256)).withColumn("row", F.monotonically_increasing_id())
    placed = global_positions(said, ["conversation", F.col("turn").asc_nulls_first(), "role", "text", "row"], "place").drop("row")
    again = (placed.groupBy("conversation", "said").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select(F.col("conversation").alias("c"), F.col("said").alias("s"), "first"))
    joined = placed.join(materialize(again), F.col("conversation").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")), "left")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return joined.select("conversation", "turn", "role", "text", "place", fault.alias("fault"))


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired conversations.

    The report has one row a conversation: missing turn numbers (``gaps``), rows by
    first fault (``blank``, ``duplicate``, ``truncated``), neighbouring rows whose roles
    may not follow each other (``illegal``), and the ``cost`` and initials of the edits
    (``audit``). The repair has one row for each ``block`` of a conversation, with its
    ``turns`` in order.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"))
    known = with_faults(rows).withColumn("block", F.floor(F.col("place") / BLOCK_ROWS))
    counts = [F.count(F.when(F.col("fault") == kind, 1)).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    report = known.groupBy("conversation").agg(F.coalesce(span, F.lit(0)).alias("gaps"), *counts)

    blocks = stored(known.groupBy("conversation", "block").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text", "fault"))).alias("rows")))
    initial = F.transform("rows", lambda r: F.when(F.substring(r["role"], 1, 1).isin(*ROLE), F.substring(r["role"], 1, 1)).otherwise("?"))
    mark = F.transform("rows", lambda r: F.when(r["fault"] == "truncated", "t").when(r["fault"].isNotNull(), "x").otherwise("."))
    letters = blocks.select("conversation", F.struct("block", F.array_join(initial, "").alias("roles"), F.array_join(mark, "").alias("faults")).alias("part"))
    parts = letters.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts"))

    @F.pandas_udf("illegal long, cost long, edits string")
    def search(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        illegal = [sum(a + b not in ("su", "ua", "au") for a, b in zip(r, r[1:])) for r in roles]
        found = [cheapest_edits(r, f) for r, f in zip(roles, faults)]
        return pd.DataFrame({"illegal": illegal, "cost": [c for c, _ in found], "edits": [e for _, e in found]})

    whole = [F.array_join(F.transform("parts", lambda p: p[name]), "") for name in ("roles", "faults")]
    plans = materialize(parts.select("conversation", "parts.block", F.transform("parts", lambda p: F.length(p["roles"])).alias("sizes"),
                                     search(*whole).alias("found")).select("conversation", "block", "sizes", "found.*"))
    report = report.join(plans.select(F.col("conversation").alias("c"), "illegal", "cost", F.translate("edits", "UAua", "IIRR").alias("audit")),
                         F.col("conversation").eqNullSafe(F.col("c"))).drop("c")
    return report.withColumnRenamed("conversation", conversation), _rewritten(blocks, plans).withColumnRenamed("conversation", conversation)


def _rewritten(blocks: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every block after its part of the edits."""
    steps = F.regexp_extract_all("edits", F.lit("[UA]*(?:[KDua]|$)"), F.lit(0))  # one a row, then what is inserted at the end
    cut = plans.select(F.col("conversation").alias("c"), F.col("block").alias("blocks"), "sizes", steps.alias("steps"))
    before = F.aggregate(F.slice("sizes", F.lit(1), F.col("i")), F.lit(0), lambda total, size: total + size)
    each = cut.select("c", "blocks", "sizes", "steps", F.explode(F.sequence(F.lit(0), F.size("blocks") - 1)).alias("i")).select(
        "c", F.get("blocks", F.col("i")).alias("b"),
        F.slice("steps", before + 1, F.get("sizes", F.col("i")) + (F.col("i") == F.size("blocks") - 1).cast("int")).alias("steps"))
    joined = blocks.join(each, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    def rewrite(row: Column, step: Column) -> Column:
        names = F.transform(F.split(F.regexp_replace(step, "[KDua]", ""), ""), lambda s: F.when(s == "U", "user").when(s == "A", "assistant"))
        new = F.transform(F.filter(names, lambda n: n.isNotNull()), lambda n: turn(n, F.lit("")))
        last = F.right(step, F.lit(1))
        role = F.when(last == "K", row["role"]).when(last == "u", "user").when(last == "a", "assistant")
        return F.concat(new, F.filter(F.array(turn(role, row["text"])), lambda t: t["role"].isNotNull()))

    return joined.select("conversation", "block", F.flatten(F.zip_with("rows", "steps", rewrite)).alias("turns"))
