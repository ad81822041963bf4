"""Join-key discovery between tables from their values (unary inclusion dependencies).

The method follows SINDY (Kruse, Papenbrock, Naumann, "Scaling Out the
Discovery of Inclusion Dependencies", BTW 2015), written as DataFrame jobs:

1. every candidate cell becomes ``(family, value, table, column)``; equal cells
   are combined inside each task before the shuffle, so a hot value costs one
   row per task;
2. per column: distinct values and whether any value repeats (uniqueness);
3. per value: the sorted set of columns holding it (an inverted index); a set
   is at most as wide as the schema;
4. equal sets are counted once, then expanded into ordered column pairs and
   summed: the overlap of the pair. Pair expansion works on column sets, whose
   size is bounded by the number of columns, never by rows.

Values are tagged by type family so that ``1`` and ``'1'`` never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StringType

from ..functions import names
from ..session import materialize
from .column_links import column_links

CANDIDATE_COLUMNS = ["left_table", "left_column", "right_table", "right_column",
                     "distinct_left", "overlap", "containment", "name_match"]


def _family(dt) -> str | None:
    if isinstance(dt, (LongType, IntegerType, ShortType)):
        return "integer"
    if isinstance(dt, StringType):
        return "string"
    return None


def cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null candidate cells ``(family, value, table, column)`` of all tables."""
    parts = []
    for tname, df in sorted(tables.items()):
        items = []
        for f in df.schema.fields:
            fam = _family(f.dataType)
            if fam is None:
                continue
            items.append(F.struct(F.lit(fam).alias("family"),
                                  F.col(f"`{f.name}`").cast("string").alias("value"),
                                  F.lit(tname).alias("table"), F.lit(f.name).alias("column")))
        if items:
            parts.append(df.select(F.explode(F.array(*items)).alias("c")).select("c.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def long_cells(rows: DataFrame) -> DataFrame:
    """Cells from a long table ``(table, column, value)``, all of the text family."""
    return (rows.where(F.col("value").isNotNull())
            .select(F.lit("string").alias("family"), "value", "table", "column"))


def inclusion_candidates(cell_rows: DataFrame) -> DataFrame:
    """Column pairs of different tables and one family sharing values.

    Returns :data:`CANDIDATE_COLUMNS` for every pair with overlap > 0 whose
    right column is unique. ``cell_rows`` is ``(family, value, table, column)``.
    """
    per_value = (cell_rows.groupBy("family", "value", "table", "column")
                 .agg(F.count(F.lit(1)).alias("mult")))
    per_value = materialize(per_value, "value-sets")
    stats = (per_value.groupBy("family", "table", "column")
             .agg(F.count(F.lit(1)).alias("ndv"), F.max("mult").alias("max_mult")))
    index = (per_value.groupBy("family", "value")
             .agg(F.array_sort(F.collect_set(F.struct("table", "column"))).alias("attrs"))
             .where(F.size("attrs") > 1))
    sets = index.groupBy("family", "attrs").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("family", "n", F.explode("attrs").alias("l"), "attrs")
             .select("family", "n", "l", F.explode("attrs").alias("r"))
             .where(F.col("l.table") != F.col("r.table")))
    overlap = (pairs.groupBy("family", F.col("l.table").alias("left_table"),
                             F.col("l.column").alias("left_column"),
                             F.col("r.table").alias("right_table"),
                             F.col("r.column").alias("right_column"))
               .agg(F.sum("n").alias("overlap")))
    left = stats.select("family", F.col("table").alias("left_table"),
                        F.col("column").alias("left_column"), F.col("ndv").alias("distinct_left"))
    right = (stats.where(F.col("max_mult") == 1)
             .select("family", F.col("table").alias("right_table"), F.col("column").alias("right_column")))
    out = (overlap.join(right, ["family", "right_table", "right_column"])
           .join(left, ["family", "left_table", "left_column"]))
    return out.select("left_table", "left_column", "right_table", "right_column",
                      "distinct_left", "overlap",
                      (F.col("overlap") / F.col("distinct_left")).alias("containment"),
                      name_match(F.col("left_column"), F.col("right_column")).alias("name_match"))


def column_candidates(cell_rows: DataFrame) -> DataFrame:
    """The pairs of :func:`inclusion_candidates` summed up per left column, for too many tables to list all pairs.

    Every column with values has a row: its number of candidates (``n_links``),
    how many of them hold all its values (``n_whole``), the best candidate with
    its :data:`CANDIDATE_COLUMNS` (null without one), and the first column with
    the same values (``same_table``, ``same_column``).
    """
    values = (cell_rows.groupBy("table", "column", F.struct("family", "value").alias("value"))
              .agg(F.count(F.lit(1)).alias("mult")).withColumn("asked", F.lit(True)))
    values = materialize(values, "value-sets")
    size = F.count(F.lit(1))
    columns = values.groupBy("table", "column").agg(size.alias("size"), size.alias("n_asked"), (F.max("mult") == 1).alias("linkable"))
    return column_links(values, columns).select(
        "left_table", "left_column", "right_table", "right_column", F.col("size").alias("distinct_left"), F.col("n_found").alias("overlap"),
        (F.col("n_found") / F.col("size")).alias("containment"), "name_match", "n_links", "n_whole", "same_table", "same_column")


def name_match(left, right) -> F.Column:
    """Equal names, or equal after dropping a leading one-letter prefix and '_'."""
    return names.bare_name(left) == names.bare_name(right)


def key_edges(candidates: DataFrame, min_containment: float = 0.5) -> DataFrame:
    """Name-matched candidates with enough containment: foreign key -> key."""
    return (candidates.where(F.col("name_match") & (F.col("containment") >= min_containment))
            .select(F.col("left_table").alias("src"), F.col("right_table").alias("dst"),
                    "left_column", "right_column"))


def components(tables: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of tables under undirected edges ``(src, dst)``.

    Label propagation: each table takes the smallest label among itself and
    its neighbours until nothing changes; at most as many rounds as tables.
    Returns ``(table_name, component, n_tables)``.
    """
    und = materialize(edges.select("src", "dst")
                      .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                      .distinct(), "graph-edges")
    labels = tables.select("table_name", F.col("table_name").alias("component"))
    n = labels.count()
    for _ in range(max(n, 1)):
        spread = (und.join(labels.withColumnRenamed("table_name", "src"), "src")
                  .select(F.col("dst").alias("table_name"), "component"))
        new = (labels.unionByName(spread).groupBy("table_name")
               .agg(F.min("component").alias("component")))
        new = materialize(new, "components")
        changed = new.join(labels.withColumnRenamed("component", "old"), "table_name") \
            .where(F.col("component") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_tables"))
    return labels.join(sizes, "component").select("table_name", "component", "n_tables")


def shortest_paths(tables: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest directed hops between every ordered pair of distinct tables.

    Breadth-first expansion with joins, one round per hop length, at most as
    many rounds as tables. Returns ``(from_table, to_table, hops)``.
    """
    e = materialize(edges.select("src", "dst").distinct().where(F.col("src") != F.col("dst")), "graph-edges")
    known = e.select(F.col("src").alias("from_table"), F.col("dst").alias("to_table"),
                     F.lit(1).alias("hops"))
    known = materialize(known, "paths")
    frontier = known
    n = tables.count()
    for hop in range(2, n + 1):
        step = (frontier.join(e, frontier["to_table"] == e["src"])
                .select("from_table", F.col("dst").alias("to_table"))
                .where(F.col("from_table") != F.col("to_table")).distinct())
        new = step.join(known, ["from_table", "to_table"], "left_anti") \
            .withColumn("hops", F.lit(hop))
        new = materialize(new, "paths")
        if new.limit(1).count() == 0:
            break
        known = materialize(known.unionByName(new), "paths")
        frontier = new
    return known.select("from_table", "to_table", F.col("hops").cast("int").alias("hops"))
