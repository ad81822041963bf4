"""Custom tables composed from a typed list of column names.

A request is a comma-separated list of names as a user typed it. Names are
trimmed and blanks dropped. When one table holds every name, the result is a
projection of it. Otherwise the base is the table holding most of the names
(ties: first by name) and the other names come from tables reached along
detected foreign-key -> key edges by left joins, so the base's row count never
changes (the key side of an edge is unique).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SPACES = " \t"


class ColumnRequestError(ValueError):
    """A requested name is unknown, ambiguous or cannot be reached by a join."""


def parse_columns(spec: str, strip: str = " ") -> list[str]:
    """Names of a typed column list: split on ',', trimmed, blanks dropped."""
    return [t.strip(strip) for t in (spec or "").split(",") if t.strip(strip) != ""]


def spec_tokens(spec: Column) -> Column:
    """Array of the kept tokens of a column list (trimmed of spaces and tabs)."""
    parts = F.transform(F.split(spec, ","), lambda t: F.btrim(t, F.lit(TOKEN_SPACES)))
    return F.filter(parts, lambda t: t != "")


def _route(edges: list[tuple[str, str, str, str]], base: str, target: str):
    """Shortest directed chain of edges from ``base`` to ``target``; between two tables, the first edge given."""
    frontier = [(base, [])]
    seen = {base}
    while frontier:
        nxt = []
        for node, path in frontier:
            for src, dst, lc, rc in edges:
                if src == node and dst not in seen:
                    p = path + [(src, dst, lc, rc)]
                    if dst == target:
                        return p
                    seen.add(dst)
                    nxt.append((dst, p))
        frontier = nxt
    return None


def custom_table(tables: dict[str, DataFrame], spec: str,
                 edges: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """The table asked for by ``spec`` from named DataFrames.

    ``edges`` are ``(src_table, dst_table, src_column, dst_column)`` detected
    keys, best first. Raises :class:`ColumnRequestError` for unknown or repeated names or
    names no edge reaches. ``table.column`` picks a column of one table.
    """
    names = parse_columns(spec)
    if not names:
        raise ColumnRequestError("no column names given")
    if len(set(names)) != len(names):
        raise ColumnRequestError(f"repeated names in {names}")
    wanted = [(n, _candidates(tables, n)) for n in names]
    counts: dict[str, int] = {}
    for _, cands in wanted:
        for t, _ in cands:
            counts[t] = counts.get(t, 0) + 1
    best = max(counts.values())
    base = sorted(t for t, c in counts.items() if c == best)[0]
    out = tables[base].alias(base)
    joined = {base}
    picks = []
    for n, cands in wanted:
        own = [c for t, c in cands if t == base]
        if own:
            picks.append(F.col(f"`{base}`.`{own[0]}`").alias(n))
            continue
        routes = [(len(r), t, c, r) for t, c in cands for r in [_route(edges or [], base, t)] if r is not None]
        if not routes:
            raise ColumnRequestError(f"no detected key leads from {base} to a table holding {n!r}")
        _, holder, col, route = min(routes, key=lambda x: (x[0], x[1]))
        for src, dst, lc, rc in route:
            if dst not in joined:
                out = out.join(tables[dst].alias(dst), F.col(f"`{src}`.`{lc}`") == F.col(f"`{dst}`.`{rc}`"), "left")
                joined.add(dst)
        picks.append(F.col(f"`{holder}`.`{col}`").alias(n))
    return out.select(*picks)


def _candidates(tables: dict[str, DataFrame], name: str) -> list[tuple[str, str]]:
    """``(table, column)`` pairs a requested name may mean: every table holding
    it, else the ``table.column`` it spells."""
    direct = [(t, name) for t in sorted(tables) if name in tables[t].columns]
    if direct:
        return direct
    if "." in name:
        t, c = name.rsplit(".", 1)
        if t in tables and c in tables[t].columns:
            return [(t, c)]
    raise ColumnRequestError(f"unknown column {name!r}")


def resolve_requests(requests: DataFrame, columns: DataFrame, with_column: bool = False) -> DataFrame:
    """Mark each token of each request found, ambiguous, unknown or duplicate.

    ``requests`` has ``request_id`` and ``column_spec``; ``columns`` is the
    exploded catalogue ``(table_name, column_name)``. Names compare exactly.
    Returns ``(request_id, position, token, status, table_name)``, and with
    ``with_column`` also ``column_name``: the column a found token names.
    """
    toks = (requests.select("request_id", spec_tokens(F.col("column_spec")).alias("toks"))
            .select("request_id", "toks", F.posexplode("toks").alias("i", "token"))
            .select("request_id", (F.col("i") + 1).cast("int").alias("position"), "token",
                    (F.array_position("toks", F.col("token")) < F.col("i") + 1).alias("dup")))
    by_name = (columns.select("table_name", "column_name").distinct()
               .groupBy("column_name")
               .agg(F.count(F.lit(1)).alias("n_holders"), F.min("table_name").alias("holder")))
    pairs = columns.select(F.col("table_name").alias("q_table"),
                           F.col("column_name").alias("q_column"),
                           F.lit(True).alias("q_found")).distinct()
    q_table = F.regexp_extract("token", r"(?s)^(.*)\.[^.]*$", 1)
    q_column = F.regexp_extract("token", r"(?s)^.*\.([^.]*)$", 1)
    # Only names with a dot can be of the form table.column; the others, the most, skip that join.
    dotted = (toks.where(F.col("token").contains(".")).select("token").distinct()
              .withColumns({"q_table": q_table, "q_column": q_column}).join(pairs, ["q_table", "q_column"]))
    j = (toks.join(by_name, toks["token"] == by_name["column_name"], "left")
         .join(dotted, "token", "left"))
    status = (F.when(F.col("dup"), F.lit("duplicate"))
              .when(F.col("n_holders") == 1, F.lit("found"))
              .when(F.col("n_holders") > 1, F.lit("ambiguous"))
              .when(F.coalesce("q_found", F.lit(False)), F.lit("found"))
              .otherwise(F.lit("unknown")))
    table = (F.when(F.col("dup"), F.lit(None))
             .when(F.col("n_holders") == 1, F.col("holder"))
             .when(F.col("n_holders") > 1, F.lit(None))
             .when(F.coalesce("q_found", F.lit(False)), F.col("q_table")))
    column = (F.when(F.col("dup"), F.lit(None))
              .when(F.col("n_holders") == 1, F.col("token"))
              .when(F.col("n_holders") > 1, F.lit(None))
              .when(F.coalesce("q_found", F.lit(False)), F.col("q_column")))
    extra = [column.cast("string").alias("column_name")] if with_column else []
    return j.select("request_id", "position", "token", status.alias("status"),
                    table.cast("string").alias("table_name"), *extra)


def summarize_requests(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per request: tokens, found tokens, tables, buildable, label."""
    per = (resolved.groupBy("request_id")
           .agg(F.count(F.lit(1)).alias("n_tokens"),
                F.count_if(F.col("status") == "found").alias("n_found"),
                F.count_distinct(F.when(F.col("status") == "found", F.col("table_name"))).alias("n_tables"),
                F.count_if(~F.col("status").isin("found", "duplicate")).alias("n_bad")))
    label = F.trim("table_label")
    return (requests.select("request_id", F.when(label != "", label).alias("label"))
            .join(per, "request_id", "left")
            .select("request_id",
                    F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
                    F.coalesce("n_found", F.lit(0)).cast("long").alias("n_found"),
                    F.coalesce("n_tables", F.lit(0)).cast("long").alias("n_tables"),
                    ((F.coalesce("n_tokens", F.lit(0)) > 0)
                     & (F.coalesce("n_bad", F.lit(0)) == 0)).alias("buildable"),
                    "label"))
