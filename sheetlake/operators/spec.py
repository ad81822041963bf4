"""Saved visual query specs run as DataFrame calls.

A spec is a plain dict; it is turned into DataFrame calls, never into SQL
text, and every column name is checked against the tables it reads:

``from``
    table name.
``join``
    list of ``{"table": name, "on": [[left_col, right_col], ...], "how": "inner"|"left"}``.
``where``
    list of ``[column, op, value]`` with op one of ``= != < <= > >= in not_in
    is_null not_null contains``; a null never passes a comparison.
``group``
    list of column names (null is one group).
``agg``
    list of ``{"fn": count|count_distinct|sum|avg|min|max, "col": name,
    "as": output}``; ``col`` may be ``"*"`` for count, or ``[a, "*", b]`` for
    a product of two columns (null when either is null).
``having``
    conditions like ``where`` over the grouped output.
``order``
    list of ``[column, "asc"|"desc"]``; ``limit`` an integer; ``rank`` the
    name of a 1-based rank column added in that order.
``select``
    output columns (default: all).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SpecError(ValueError):
    """A spec names an unknown table, column, operator or function."""


_OPS = {
    "=": lambda c, v: c == F.lit(v),
    "!=": lambda c, v: c != F.lit(v),
    "<": lambda c, v: c < F.lit(v),
    "<=": lambda c, v: c <= F.lit(v),
    ">": lambda c, v: c > F.lit(v),
    ">=": lambda c, v: c >= F.lit(v),
    "in": lambda c, v: c.isin(list(v)),
    "not_in": lambda c, v: ~c.isin(list(v)),
    "is_null": lambda c, v: c.isNull(),
    "not_null": lambda c, v: c.isNotNull(),
    "contains": lambda c, v: c.contains(F.lit(v)),
}

_AGGS = {
    "count": F.count,
    "count_distinct": F.count_distinct,
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


def _check(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise SpecError(f"unknown column {name!r}; known: {sorted(df.columns)}")
    return F.col(f"`{name}`")


def _conditions(df: DataFrame, conds) -> Column | None:
    out = None
    for cond in conds or []:
        name, op = cond[0], cond[1]
        value = cond[2] if len(cond) > 2 else None
        if op not in _OPS:
            raise SpecError(f"unknown operator {op!r}")
        c = F.coalesce(_OPS[op](_check(df, name), value), F.lit(False))
        out = c if out is None else out & c
    return out


def _agg_input(df: DataFrame, col) -> Column:
    if col == "*":
        return F.lit(1)
    if isinstance(col, (list, tuple)):
        a, op, b = col
        if op != "*":
            raise SpecError(f"unknown arithmetic {op!r}")
        return _check(df, a).cast("double") * _check(df, b).cast("double")
    return _check(df, col)


def run_spec(tables: dict[str, DataFrame], spec: dict) -> DataFrame:
    """The DataFrame a spec describes, over named input tables."""
    if spec.get("from") not in tables:
        raise SpecError(f"unknown table {spec.get('from')!r}")
    df = tables[spec["from"]]
    for j in spec.get("join", []):
        if j["table"] not in tables:
            raise SpecError(f"unknown table {j['table']!r}")
        right = tables[j["table"]]
        how = j.get("how", "inner")
        if how not in ("inner", "left"):
            raise SpecError(f"unsupported join {how!r}")
        on = j["on"]
        for lcol, rcol in on:
            _check(df, lcol)
            _check(right, rcol)
        if all(lcol == rcol for lcol, rcol in on):
            df = df.join(right, [lcol for lcol, _ in on], how)
        else:
            cond = None
            for lcol, rcol in on:
                c = df[lcol] == right[rcol]
                cond = c if cond is None else cond & c
            df = df.join(right, cond, how)
    where = _conditions(df, spec.get("where"))
    if where is not None:
        df = df.where(where)
    if "group" in spec or "agg" in spec:
        keys = [_check(df, g) for g in spec.get("group", [])]
        aggs = []
        for a in spec.get("agg", []):
            fn = a["fn"]
            if fn not in _AGGS:
                raise SpecError(f"unknown aggregate {fn!r}")
            aggs.append(_AGGS[fn](_agg_input(df, a.get("col", "*"))).alias(a["as"]))
        df = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
        having = _conditions(df, spec.get("having"))
        if having is not None:
            df = df.where(having)
    order = [(_check(df, c).desc() if d == "desc" else _check(df, c).asc())
             for c, d in spec.get("order", [])]
    if order:
        df = df.orderBy(*order)
    if spec.get("limit") is not None:
        df = df.limit(int(spec["limit"]))
    if spec.get("rank"):
        if not order:
            raise SpecError("rank needs an order")
        df = df.withColumn(spec["rank"], F.row_number().over(Window.orderBy(*order)).cast("int"))
    if spec.get("select"):
        df = df.select(*[_check(df, c) for c in spec["select"]])
    return df
