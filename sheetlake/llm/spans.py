"""Finding pattern matches with their places, in DataFrame functions only.

Spark can list a pattern's matches and split a text around them, but has no
function that gives places. Both together do: a match starts after all pieces
and matches before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"
BLOCK = 256


def find(text: Column, pattern: str, kind: str) -> Column:
    """Every leftmost, non-overlapping match as {kind, start, end, value}.

    ``start`` and ``end`` count code points, ``end`` exclusive. A null or empty
    text has no matches. The running list is kept in blocks, so a text with very
    many matches does not copy all of them for each one.
    """
    pieces = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(
        F.lit(0).alias("at"),
        F.expr(f"cast(array() as array<array<{SPAN}>>)").alias("full"),
        F.expr(NO_SPANS).alias("open"),
    )

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["piece"])
        end = first + F.length(pair["hit"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        is_full = F.size(state["open"]) >= BLOCK
        return F.struct(
            end.alias("at"),
            F.when(is_full, F.concat(state["full"], F.array(state["open"]))).otherwise(state["full"]).alias("full"),
            F.when(is_full, F.array(span)).otherwise(F.concat(state["open"], F.array(span))).alias("open"),
        )

    pairs = F.zip_with(F.slice(pieces, F.lit(1), F.size(hits)), hits, lambda p, h: F.struct(p.alias("piece"), h.alias("hit")))
    found = F.aggregate(pairs, start, step, lambda s: F.flatten(F.concat(s["full"], F.array(s["open"]))))
    return F.when(text.rlike(pattern), found).otherwise(F.expr(NO_SPANS))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        free = s["start"] >= state["at"]
        part = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(free, F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"),
        )

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)
