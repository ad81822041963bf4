"""Links between the columns of many tables: two columns are linked by the values they share.

All pairs of columns are compared, but never listed: among many tables their
number grows with the square of the columns. Columns are dealt into blocks, a
task compares two blocks and keeps one row per column, with the number of its
links and its best partner. So what is shuffled and written stays near the size
of the values, and a task's memory depends on the size of a block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import bare_name
from ..session import materialize

# Shared values in one block of columns, and the fewest blocks (tasks are pairs of blocks).
BLOCK_VALUES = 2_000_000
MIN_BLOCKS = 4
# Shared values that a task compares in one step.
STEP = 1_000_000

FOUND = "id long, n_links long, n_whole long, score long, best long, same_as long"


def column_links(values: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per column: how many columns of other tables it is linked with, and the best of them.

    ``values`` has the distinct values of every column, ``(table, column, value,
    asked)``; only values with ``asked`` are looked up in other columns.
    ``columns`` is ``(table, column, size, n_asked, linkable)``: its number of
    values, how many of them are asked, and whether others may link to it.

    Returns ``left_table, left_column, size, n_asked``, then ``n_links``,
    ``n_whole`` (links that hold all asked values), ``right_table,
    right_column, n_found, name_match`` (the partner with most asked values, then
    one of matching name, then the first by name; null without links) and
    ``same_table, same_column`` (the first column with the same values, which may
    be the column itself).
    """
    columns = materialize(columns.orderBy("table", "column").select(F.monotonically_increasing_id().alias("id"), "*"), "columns")
    shared = (values.join(columns.select("table", "column", "id"), ["table", "column"])
              .groupBy("value").agg(F.collect_list(F.struct("id", "asked")).alias("holders")).where(F.size("holders") > 1))
    shared = materialize(shared.select(F.monotonically_increasing_id().alias("value_id"), "holders"), "shared-values")
    lists = (shared.select("value_id", F.explode("holders").alias("h")).groupBy(F.col("h.id").alias("id"))
             .agg(F.collect_list("value_id").alias("held"), F.collect_list(F.when(F.col("h.asked"), F.col("value_id"))).alias("asked")))
    known = columns.select("id", F.min("id").over(Window.partitionBy("table")).alias("table_id"),
                           F.xxhash64(bare_name("column")).alias("name_id"), "size", "n_asked", "linkable")
    known = materialize(known.join(lists, "id"), "column-values")
    n_blocks = max(MIN_BLOCKS, math.ceil((known.agg(F.sum(F.size("held"))).first()[0] or 0) / BLOCK_VALUES))
    own, each = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    left = known.drop("held", "linkable").withColumn("i", own).withColumn("j", each)
    right = known.drop("asked", "n_asked").withColumn("j", own).withColumn("i", each)
    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(_compare, FOUND)
    found = found.groupBy("id").agg(F.sum("n_links").alias("n_links"), F.sum("n_whole").alias("n_whole"), F.min("same_as").alias("same_as"),
                                    F.max(F.struct("score", (-F.col("best")).alias("before"))).alias("b"))
    found = found.select("id", "n_links", "n_whole", "same_as", F.when(F.col("n_links") > 0, -F.col("b.before")).alias("best"),
                         F.shiftright("b.score", 1).alias("n_found"))
    named = lambda key, side: columns.select(F.col("id").alias(key), F.col("table").alias(f"{side}_table"), F.col("column").alias(f"{side}_column"))
    none = F.lit(0).cast("long")
    return (columns.select("id", F.col("table").alias("left_table"), F.col("column").alias("left_column"), "size", "n_asked")
            .join(found, "id", "left").withColumn("same_as", F.coalesce("same_as", "id"))
            .join(named("best", "right"), "best", "left").join(named("same_as", "same"), "same_as")
            .select("left_table", "left_column", "size", "n_asked", F.coalesce("n_links", none).alias("n_links"),
                    F.coalesce("n_whole", none).alias("n_whole"), "right_table", "right_column", F.coalesce("n_found", none).alias("n_found"),
                    (bare_name("left_column") == bare_name("right_column")).alias("name_match"), "same_table", "same_column"))


def _starts(ordered):
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def _pairs(row, first, n, holder, width):
    """Yield (rows, partners, shared values) for all pairs, ordered, in steps of whole rows."""
    def partners(a, b):
        before = np.cumsum(n[a:b]) - n[a:b]
        return holder[np.repeat(first[a:b] - before, n[a:b]) + np.arange(n[a:b].sum())]

    ends, at = np.cumsum(n), 0
    while at < len(row):
        stop = np.searchsorted(ends, ends[at] - n[at] + STEP, "right")
        if stop < len(row):
            stop = np.searchsorted(row, row[stop])
        if stop > at:
            rows = row[at:stop] - row[at]
            small = "int32" if (rows[-1] + 1) * width < 2**31 else "int64"  # sorts in half the time
            pair = np.repeat((rows * width).astype(small), n[at:stop]) + partners(at, stop).astype(small)
            pair.sort()
            start = _starts(pair)
            r, c = np.divmod(pair[start], pair.dtype.type(width))
            yield r + row[at], c, np.diff(start, append=len(pair))
        else:  # one row with more than a step holds
            stop, some = np.searchsorted(row, row[at], "right"), max(1, STEP // width)
            shared = np.zeros(width, "int64")
            for a in range(at, stop, some):
                shared += np.bincount(partners(a, min(a + some, stop)), minlength=width)
            partner = np.flatnonzero(shared)
            yield np.full(len(partner), row[at]), partner, shared[partner]
        at = stop


def _compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Links from the columns of one block to those of another, summed up per column."""
    out = [np.empty((0, 6), "int64")]
    if len(left) and len(right):
        right = right.sort_values("id")
        a, b = ({c: df[c].to_numpy() for c in df.columns} for df in (left, right))
        held, holder = np.concatenate(b["held"]), np.repeat(np.arange(len(right)), [len(v) for v in b["held"]])
        order = np.argsort(held, kind="stable")
        held, holder = held[order], holder[order].astype("int32")
        asked, row = np.concatenate(a["asked"]).astype("int64"), np.repeat(np.arange(len(left)), [len(v) for v in a["asked"]])
        first = np.searchsorted(held, asked)
        for r, c, shared in _pairs(row, first, np.searchsorted(held, asked, "right") - first, holder, len(right)):
            whole = shared == a["n_asked"][r]
            same = np.flatnonzero(whole)
            same = same[a["size"][r[same]] == b["size"][c[same]]]
            same = same[_starts(r[same])]
            zero = np.zeros(len(same), "int64")
            out.append(np.stack([a["id"][r[same]], zero, zero, zero, zero, b["id"][c[same]]], 1))
            link = (a["table_id"][r] != b["table_id"][c]) & b["linkable"][c]
            if link.any():
                r, c, shared, whole = r[link], c[link], shared[link], whole[link]
                start = _starts(r)
                rows, n = r[start], np.diff(start, append=len(r))
                score = 2 * shared + (a["name_id"][r] == b["name_id"][c])
                top = np.maximum.reduceat(score, start)
                best = np.flatnonzero(score == np.repeat(top, n))
                best = best[_starts(r[best])]
                out.append(np.stack([a["id"][rows], n, np.add.reduceat(whole.astype("int64"), start), top, b["id"][c[best]], a["id"][rows]], 1))
    return pd.DataFrame(np.concatenate(out), columns=["id", "n_links", "n_whole", "score", "best", "same_as"])
