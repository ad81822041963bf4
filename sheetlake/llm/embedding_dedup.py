"""Near-duplicate embeddings by counting collisions of random projections.

Close vectors have close projections on any direction. In each of several
tables, vectors are dealt to cells by the signs of some projections, and two of
a cell collide if they are also close on one further projection, in a window
centred on either. Pairs with enough collisions over all tables are compared by
cosine. The number of tables follows from the share of close pairs to be found.

Cells keep the cost near the number of vectors: windows on single projections
alone would let a fixed share of all pairs collide. Large cells are split into
blocks, and each pair of blocks is one group, so no task holds a whole cell.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.llm.components import components
from sheetlake.session import materialize, ship_package

LEAST_COSINE = 0.95
#: The share of pairs right at the least cosine that have enough collisions; closer pairs have more.
RECALL = 0.98
LEAST_COLLISIONS = 2
#: Half the window, in standard deviations of the difference at the least cosine.
WINDOW = 2.5
CELL = 48
BLOCK = 1500


def plan(n: int, cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """Signs per cell and number of tables for ``n`` vectors."""
    signs = max(1, round(math.log2(max(2, n / CELL))))
    p = (1 - math.acos(cosine) / math.pi) ** signs * (2 * NormalDist().cdf(WINDOW) - 1)
    tables = LEAST_COLLISIONS
    while sum(math.comb(tables, i) * p**i * (1 - p) ** (tables - i) for i in range(LEAST_COLLISIONS)) > 1 - RECALL:
        tables += 1
    return signs, tables


@lru_cache(8)
def _directions(size: int, signs: int, tables: int) -> np.ndarray:
    return np.random.default_rng(10).standard_normal((size, tables * (signs + 1)))


def _projected(unit: np.ndarray, signs: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and window position of each vector in each table."""
    p = (unit @ _directions(unit.shape[1], signs, tables)).reshape(len(unit), tables, signs + 1)
    return (p[:, :, :signs] > 0) @ (1 << np.arange(signs, dtype=np.int64)), p[:, :, signs]


def _unit(vectors: list[list[float]]) -> np.ndarray:
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(unit: np.ndarray, side: np.ndarray, table: int, signs: int, tables: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links counted in this table, per vector, and the smallest place that links lead to.

    ``side`` tells two blocks apart: with both present, only pairs across them
    are compared. A pair counts in the first table where it collides.
    """
    cells, places = _projected(unit, signs, tables)
    width = WINDOW * math.sqrt(2 - 2 * cosine)
    n = len(unit)
    across = side.min() != side.max()
    counted, pairs = np.zeros(n, np.int64), []
    for start in range(0, n, 128):
        close = unit[start : start + 128] @ unit.T >= cosine
        a, b = np.nonzero(close)
        a += start
        keep = (a < b) & ((side[a] != side[b]) if across else True)
        a, b = a[keep], b[keep]
        collide = (cells[a] == cells[b]) & (np.abs(places[a] - places[b]) <= width)
        keep = collide.sum(axis=1) >= LEAST_COLLISIONS
        a, b, first = a[keep], b[keep], collide[keep].argmax(axis=1) == table
        counted += np.bincount(a[first], minlength=n) + np.bincount(b[first], minlength=n)
        pairs.append((a[first], b[first]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    lowest, before = np.arange(n), None
    while before is None or (lowest != before).any():
        before = lowest.copy()
        np.minimum.at(lowest, a, before[b])
        np.minimum.at(lowest, b, before[a])
        lowest = lowest[lowest]
    return counted, lowest


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(key, n_links, component_id) for each row of ``vectors``.

    Rows are linked if their cosine in double precision is at least
    ``least_cosine`` and they collide often enough. Vectors that are null, empty
    or zero, or hold null or non-finite numbers, are linked with nothing, as are
    vectors of different lengths with each other. Repeated rows count as rows
    of their own. ``component_id`` is the smallest key that links lead to.
    Other columns are left out.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.when(sound, F.col(vector)).alias("vector"))
    rows = materialize(rows, "vectors")
    usable = rows.where("vector is not null").select("row", "vector")
    signs, tables = plan(usable.count(), least_cosine)

    @F.arrow_udf("array<bigint>")
    def cells(column: pa.Array) -> pa.Array:
        lists = column.to_pylist()
        out: list = [None] * len(lists)
        for size in {len(x) for x in lists}:
            same = [i for i, x in enumerate(lists) if len(x) == size]
            found = _projected(_unit([lists[i] for i in same]), signs, tables)[0] + (size << signs)
            for i, c in zip(same, found.tolist()):
                out[i] = c
        return pa.array(out, pa.list_(pa.int64()))

    placed = usable.select("row", F.posexplode(cells("vector")).alias("table", "cell"))
    large = placed.groupBy("table", "cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    placed = placed.join(large, ["table", "cell"], "left").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    dealt = placed.select("row", "table", "cell", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.join(usable, "row").select("row", "table", "cell", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "vector")

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        row, side = group["row"].to_numpy(), group["own"].to_numpy()
        across = group["one"][0].as_py() != group["two"][0].as_py()
        if len(row) < 2 or (across and side.min() == side.max()):
            counted, lowest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            unit = _unit(group["vector"].to_pylist())
            counted, lowest = _links(unit, side, group["table"][0].as_py(), signs, tables, least_cosine)
        linked = np.flatnonzero(counted)
        return pa.table({"row": row[linked], "n_links": counted[linked], "low": row[lowest[linked]]})

    found = dealt.groupBy("table", "cell", "one", "two").applyInArrow(compare, "row bigint, n_links bigint, low bigint")
    found = materialize(found, "vector-links")
    counts = found.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("row").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "row")
    named = rows.select("row", "key").join(groups, "row", "left").withColumn("component", F.coalesce("component", "row")).join(counts, "row", "left")
    lowest_key = named.groupBy("component").agg(F.min("key").alias("component_id"))
    return named.join(lowest_key, "component").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id")
