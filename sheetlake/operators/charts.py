"""Chart-ready summaries: equal-width histograms, top values, time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts of non-null values of ``column`` in ``bins`` equal-width bins.

    The range comes from one global min/max aggregate (a single row brought to
    the driver); the counts are one grouped aggregate. Every bin appears, empty
    ones with n = 0. The largest value falls in the last bin; when all values
    are equal they all fall in bin 0.
    """
    spark = df.sparkSession
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("v"))
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return frame.select("bin", F.lit(None).cast("double").alias("bin_start"),
                            F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("long").alias("n"))
    w = (hi - lo) / bins
    if w == 0:
        b = F.lit(0)
    else:
        b = F.when(F.col("v") >= F.lit(hi), F.lit(bins - 1)).otherwise(
            F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(bins - 1)))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    start = F.lit(lo) + F.col("bin").cast("double") * F.lit(w)
    return (frame.join(counts, "bin", "left")
            .select("bin", start.alias("bin_start"), (start + F.lit(w)).alias("bin_end"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def top_values(df: DataFrame, column: str, k: int = 10, name: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values, ties by value; rank from 1.

    Counting is a grouped aggregate; the top ``k`` is taken per partition and
    merged, so only ``k`` rows per partition reach the last step.
    """
    name = name or column
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col(name).asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col(name).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), name, "n")


def time_buckets(df: DataFrame, date_col, unit: str = "month") -> DataFrame:
    """Adds ``bucket``: the start of the ``unit`` holding each row's date, as a date."""
    return df.withColumn("bucket", F.trunc(date_col, unit))
