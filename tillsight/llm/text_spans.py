"""Where regular expressions match inside a text, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
SPAN = "array<struct<start:int,stop:int,match:string,before:string>>"
_STEP = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _running_total(sizes: Column) -> Column:
    """Sums of the first 1, 2, ... numbers of an array, in blocks so that long arrays stay cheap."""
    add = lambda total, size: total + size
    some = lambda values, begin, count: F.aggregate(F.slice(values, begin, count), F.lit(0), add)
    blocks = lambda values: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _STEP).cast("int")),
        lambda block: some(values, block * _STEP + 1, F.lit(_STEP)),
    )
    before = lambda totals: F.transform(totals, lambda _, block: some(totals, F.lit(1), block))
    block_of = lambda place: F.floor(place / _STEP).cast("int")
    return let(sizes, lambda values: let(let(blocks(values), before), lambda done: F.transform(
        values, lambda _, place: done[block_of(place)] + some(values, block_of(place) * _STEP + 1, place % _STEP + 1),
    )))


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a Java regular expression.

    Each has its ``start`` and exclusive ``stop`` in code points, the ``match``
    and up to ``CONTEXT`` characters between it and the match ``before``. The
    pattern must not match an empty string. Positions follow from the lengths of
    the matches and of the pieces between them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        matches, F.split(text, pattern, -1),
        lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("before")),
    )
    found = let(F.filter(pieces, lambda p: p["match"].isNotNull()), lambda parts: F.zip_with(
        parts, _running_total(F.transform(parts, lambda p: p["gap"] + F.length(p["match"]))),
        lambda p, stop: F.struct(
            (stop - F.length(p["match"])).alias("start"), stop.alias("stop"), p["match"].alias("match"), p["before"].alias("before")
        ),
    ))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of structs with ``start``, ``order``, ``stop`` and ``kind``, sorted and joined by commas."""
    return F.array_join(F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    ), ",")
