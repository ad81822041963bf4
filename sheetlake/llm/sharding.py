"""Shards of equal size from a consistent-hash ring.

Every shard stands at many places of a ring, as virtual nodes, and a row
belongs to the first shard clockwise from the hash of its key. A full shard
takes no more rows; they continue clockwise to the next one with room. So
shards are as equal as asked for, and most rows stay where they are when a
shard is added.

The ring is cut into a fixed number of cells. Only the number of rows in each
cell, a small table whatever the input's size, is needed to place them all:
a cell's rows go to one shard, or in order of their hash to several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.llm.hashing import mix

CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 128


def _routes(shards: int) -> np.ndarray:
    """For each cell, all shards in the order in which they follow clockwise."""
    names = np.repeat(np.arange(shards), VIRTUAL_NODES)
    copies = np.tile(np.arange(VIRTUAL_NODES), shards)
    places = mix(mix(names.astype(np.uint64) + np.uint64(1)) + copies.astype(np.uint64)) >> np.uint64(64 - CELL_BITS)
    order = np.lexsort((names, places))
    places, names = places[order], names[order]
    after = np.empty((len(names), shards), np.int64)
    following = list(dict.fromkeys(names.tolist()))
    for i in range(len(names) - 1, -1, -1):
        following.remove(names[i])
        following.insert(0, names[i])
        after[i] = following
    return after[np.searchsorted(places, np.arange(CELLS, dtype=np.uint64)) % len(names)]


def _capacities(rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(rows * (1 + slack) / shards)] * shards
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def place_cells(rows_in_cell: dict[int, int], shards: int, slack: float = 0) -> Iterator[tuple[int, int, int, int, int]]:
    """(cell, first, last, shard, slot): rows ``first`` to ``last`` of a cell go to a shard, from this slot on."""
    room = _capacities(sum(rows_in_cell.values()), shards, slack)
    filled = [0] * shards
    routes = _routes(shards)
    in_turn = mix(np.arange(CELLS, dtype=np.uint64) + np.uint64(CELLS))
    for cell in sorted(rows_in_cell, key=in_turn.__getitem__):
        first, left = 0, rows_in_cell[cell]
        for shard in routes[cell].tolist():
            if taken := min(left, room[shard] - filled[shard]):
                yield cell, first, first + taken - 1, shard, filled[shard]
                filled[shard] += taken
                first, left = first + taken, left - taken
            if not left:
                break


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slack: float = 0) -> DataFrame:
    """``docs`` with ``shard``, from 0, and ``slot``, the row's place in its shard, without gaps from 0.

    Without ``slack`` the shards' row counts differ by one at most; with it, a
    shard may hold that share more than the average, and fewer rows move when the
    number of shards changes. Rows with a null or repeated key are spread by
    their text. Equal rows get slots of their own. An empty table gives no rows.
    All columns stay; columns already named ``shard`` or ``slot`` are replaced.
    """
    hashed = F.xxhash64(F.col(key), F.col(text))
    placed = docs.drop("shard", "slot").withColumn("__point", hashed)
    placed = placed.withColumn("__cell", F.shiftrightunsigned("__point", 64 - CELL_BITS).cast("int"))
    rows_in_cell = {cell: n for cell, n in placed.groupBy("__cell").count().collect()}
    columns = ["__cell", "__first", "__last", "shard", "__slot"]
    pieces = pd.DataFrame(list(place_cells(rows_in_cell, shards, slack)), columns=columns, dtype="int64")
    pieces = docs.sparkSession.createDataFrame(pieces, "__cell int, __first long, __last long, shard int, __slot long")
    ordered = placed.withColumn("__rank", F.row_number().over(Window.partitionBy("__cell").orderBy("__point")) - 1)
    found = ordered.join(F.broadcast(pieces), ["__cell"]).where("__rank between __first and __last")
    return found.withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first")).select(*placed.columns[:-2], "shard", "slot")
