"""Positions of pattern matches in texts, with built-in functions only.

Spark's functions return what a pattern matched but not where.  Splitting the
text at the same matches gives the parts between them; the running sum of the
lengths of parts and matches gives every position, in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
CONTEXT = 24


def match_spans(text: Column, pattern: str, kind: str, hint: str | None = None) -> Column:
    """All leftmost non-overlapping matches as an array of ``SPAN``.

    ``before`` has up to 24 characters that precede the match.  Texts without
    the string ``hint``, which every match must contain, are skipped.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def positions(parts: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["part"])
            end = begin + F.length(pair["value"])
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"), F.right(pair["part"], F.lit(CONTEXT)).alias("before"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = let(F.regexp_extract_all(text, F.lit(pattern), 0),
                    lambda found: F.zip_with(F.slice(parts, 1, F.size(found)), found, lambda part, value: F.struct(part.alias("part"), value.alias("value"))))
        return F.when(F.size(parts) > 1, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])).otherwise(none)

    found = let(F.split(text, pattern, -1), positions)
    return F.when(F.contains(text, F.lit(hint)), found).otherwise(none) if hint else found


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def ordered(spans: Column, kinds: list[str], by_kind: bool) -> Column:
    """Spans by start and then kind as listed, or the other way round."""
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"])
    key = (lambda s: [rank(s).alias("a"), s["start"].alias("b")]) if by_kind else (lambda s: [s["start"].alias("a"), rank(s).alias("b")])
    return F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(*key(s), s["end"].alias("c"), s.alias("span")))), lambda x: x["span"])
