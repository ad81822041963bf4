"""Files that hold nearly the same data rows.

An exact set-similarity join. Two files of which four fifths are the same must
share one of their rarest rows, so only a file's rarest fifth is indexed, and a row
that many files have pairs none of them. Files with the same set of rows are
compared as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def near_copies(rows: DataFrame, least_percent: int = 80) -> DataFrame:
    """``(file_a, file_b, n_shared, similarity)`` of files that share at least this part of all their distinct rows.

    ``rows`` is ``(filename, row)``, the row as any value that tells rows apart. Null rows and
    repeated rows of a file don't count.
    """
    rows = materialize(rows.where("row is not null").distinct(), "distinct-rows")
    both = F.struct(F.bit_xor(F.xxhash64("row")), F.bit_xor(F.xxhash64("row", F.lit(1))))
    files = rows.groupBy("filename").agg(F.count("*").alias("n"), both.alias("content"))
    leading = files.groupBy("n", "content").agg(F.min("filename").alias("set"))
    files = materialize(files.join(leading, ["n", "content"]).select("filename", "set", "n"), "row-sets")

    sets = rows.join(files.where("filename = set").select("filename", "n"), "filename").withColumnRenamed("filename", "set")
    rarity = sets.groupBy("row").agg(F.count("*").alias("n_sets"))
    place = F.row_number().over(Window.partitionBy("set").orderBy("n_sets", "row"))
    indexed = sets.join(rarity.where("n_sets > 1"), "row", "left").withColumn("n_sets", F.coalesce("n_sets", F.lit(1))).withColumn("place", place)
    needed = F.ceil(F.col("n") * least_percent / 100)
    indexed = materialize(indexed.where((F.col("place") <= F.col("n") - needed + 1) & (F.col("n_sets") > 1)).select("set", "row", "n"), "rare-rows")

    a, b = indexed.alias("a"), indexed.alias("b")
    near_size = (100 * F.least("a.n", "b.n")) >= (least_percent * F.greatest("a.n", "b.n"))
    pairs = a.join(b, (F.col("a.row") == F.col("b.row")) & (F.col("a.set") < F.col("b.set")) & near_size)
    pairs = pairs.select(F.col("a.set").alias("a"), F.col("b.set").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")).distinct()
    of = lambda name: sets.select(F.col("set").alias(name), "row")
    shared = pairs.join(of("a"), "a").join(of("b"), ["b", "row"]).groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("n_shared"))
    union = F.col("n_a") + F.col("n_b") - F.col("n_shared")
    near = shared.where(100 * F.col("n_shared") >= least_percent * union).select("a", "b", "n_shared", (F.col("n_shared") / union).alias("similarity"))

    same = files.where("filename = set").select(F.col("set").alias("a"), F.col("set").alias("b"), F.col("n").alias("n_shared"), F.lit(1.0).alias("similarity"))
    member = lambda name: files.select(F.col("set").alias(name), F.col("filename").alias(f"file_{name}"))
    found = near.unionByName(same).join(member("a"), "a").join(member("b"), "b").where("a < b or file_a < file_b")
    return found.select(F.least("file_a", "file_b").alias("file_a"), F.greatest("file_a", "file_b").alias("file_b"), "n_shared", "similarity")
