"""Closest existing names for mistyped ones.

Two texts that are at most two edits apart become equal when at most two
characters are deleted from each. So both sides list what deletions leave of
them, and a join on these variants finds all near pairs, without comparing every
name with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_EDITS = 2


def _shorter(text: Column) -> Column:
    """The text without each of its characters in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _variants(text: Column) -> Column:
    found = last = F.array(text)
    for _ in range(MOST_EDITS):
        last = F.array_distinct(F.flatten(F.transform(last, _shorter)))
        found = F.concat(found, last)
    return F.explode(F.transform(F.array_distinct(found), lambda v: F.xxhash64(v)))


def closest_names(tokens: DataFrame, names: DataFrame) -> DataFrame:
    """``(token, suggestion, distance)``: the names nearest to each token, ties included, at most MOST_EDITS edits away.

    An edit adds, drops or replaces one character; case doesn't count. ``tokens`` is ``(token)`` and
    ``names`` is ``(name)``. Tokens without such a name are left out.
    """
    typed = tokens.select("token", F.lower("token").alias("typed")).distinct()
    known = names.select(F.col("name").alias("suggestion"), F.lower("name").alias("known")).distinct()
    # names of a length that no token comes near to need no variants
    lengths = typed.select(F.explode(F.sequence(F.length("typed") - MOST_EDITS, F.length("typed") + MOST_EDITS)).alias("n")).distinct()
    near_length = known.select("known", F.length("known").alias("n")).distinct().join(lengths, "n", "left_semi")
    # names take little room, but each gives hundreds of variants: without a fixed number of parts a few tasks would make them all
    near_length = near_length.repartition(4 * names.sparkSession.sparkContext.defaultParallelism)
    left = typed.select("typed").distinct().select("typed", _variants(F.col("typed")).alias("variant"))
    right = near_length.select("known", _variants(F.col("known")).alias("variant"))
    pairs = left.join(right, "variant").select("typed", "known").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("typed", "known")).where(F.col("distance") <= MOST_EDITS)
    nearest = pairs.withColumn("least", F.min("distance").over(Window.partitionBy("typed"))).where("distance = least").drop("least")
    return typed.join(nearest, "typed").join(known, "known").select("token", "suggestion", "distance")
