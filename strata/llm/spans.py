"""Regular-expression matches with their positions, as Column expressions.

Positions count code points from 0, ends are exclusive. Everything here stays in
the JVM: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
PAGE = 4096
SPAN = "struct<start:int,rank:int,end:int,kind:string,hit:string>"


@dataclass(frozen=True)
class Rule:
    """One kind of match.

    ``marker`` is a literal that every match holds; texts without it are not searched.
    ``valid`` drops matches after the search, so a dropped match still uses up its text.
    ``version`` changes whenever the rule finds something else than before.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    marker: str | None = None
    version: int = 1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it for the elements of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values`` (whole numbers, 0 or more), what ``step`` makes of 0 and all values before it.

    Whole blocks are reduced first, so that no value is read more than about
    BLOCK times and nothing that grows is copied.
    """
    def reduced(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), step)

    def places(count: Column) -> Column:
        return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def before(all_values: Column) -> Column:
        count = F.ceil(F.size(all_values) / BLOCK).cast("int")
        blocks = F.transform(places(count), lambda b: reduced(F.slice(all_values, b * BLOCK + 1, F.lit(BLOCK))))
        starts = bound(blocks, lambda known: F.transform(places(count), lambda b: reduced(F.slice(known, F.lit(1), b))))
        return bound(starts, lambda known: F.transform(places(F.size(all_values)), lambda i: step(
            F.get(known, F.floor(i / BLOCK).cast("int")),
            reduced(F.slice(all_values, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK)))))

    return bound(values, before)


def located(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order, as an array of SPAN.

    The pieces between the matches and the matches themselves add up to the text,
    so their lengths give every position.
    """
    def spans(hits: Column) -> Column:
        sizes = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
        return bound(sizes, lambda known: F.zip_with(hits, F.zip_with(running(known, lambda a, b: a + b), known, lambda at, size: at + size), _span))

    def _span(hit: Column, end: Column) -> Column:
        return F.struct((end - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), hit.alias("hit"))

    return F.when(F.regexp_like(text, pattern), bound(F.regexp_extract_all(text, pattern, F.lit(0)), spans))


def pages(text: Column) -> Column:
    """``text`` in pieces of PAGE characters, from which ``cut`` reads without walking over the whole text."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def cut(pieces: Column, start: Column, length: Column) -> Column:
    """``length`` characters of a text from ``start`` on (0 or more), given its ``pages``."""
    first, last = F.floor(start / PAGE).cast("int"), F.floor((start + length) / PAGE).cast("int")
    return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start % PAGE + 1, length)


def spans_of(text: Column, rules: list[Rule], due: Column | None = None) -> Column:
    """All valid matches of ``rules`` in a non-null ``text``, ordered by start, then by rule.

    ``due`` optionally names, per row, the kinds to search for.
    """
    found = []
    for rank, rule in enumerate(rules):
        spans = located(text, F.lit(rule.pattern), rule.kind, rank)
        if rule.valid is not None:
            spans = F.filter(spans, lambda s: rule.valid(s["hit"]))
        wanted = F.lit(True) if rule.marker is None else F.contains(text, F.lit(rule.marker))
        if due is not None:
            wanted = wanted & F.array_contains(due, rule.kind)
        found.append(F.coalesce(F.when(wanted, spans), F.expr(f"cast(array() as array<{SPAN}>)")))
    return F.array_sort(F.concat(*found))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column, kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of each span, joined by commas; optionally of some kinds only."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
