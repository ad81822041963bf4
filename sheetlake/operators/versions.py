"""What changed between one upload of a file and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

ORDER = ["event_ts", "seq", "event_id"]


def with_previous(versions: DataFrame) -> DataFrame:
    """``versions`` with ``previous``: event and submission of the version of the same file before, or null.

    A file's versions are looked through day by day, and the first of a day is given the
    last of the days before, so a file with a large share of all versions is no single task.
    """
    versions = versions.withColumn("day", F.to_date("event_ts"))
    this = F.struct("event_id", "submission_id")
    last = versions.groupBy("filename", "day").agg(F.max_by(this, F.struct(*ORDER)).alias("last"))
    last = last.select("filename", "day", F.lag("last").over(Window.partitionBy("filename").orderBy("day")).alias("day_before"))
    in_day = F.lag(this).over(Window.partitionBy("filename", "day").orderBy(*ORDER))
    return versions.withColumn("in_day", in_day).join(last, ["filename", "day"]).withColumn("previous", F.coalesce("in_day", "day_before")).drop("in_day", "day", "day_before")


def row_changes(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """``(event_id, filename, previous_event_id, n_rows, n_added, n_removed)`` of each version that has a previous one.

    ``versions`` is ``(event_id, filename, submission_id, event_ts, seq)`` and ``rows`` is
    ``(filename, submission_id, row)``. Equal rows match one to one. Each version's
    rows are used twice, for itself and for the next one, and never compared
    pair by pair. Equal rows are only counted once they are with their version; to count
    them before would shuffle all rows once more.
    """
    linked = materialize(with_previous(materialize(versions, "readable-versions")).where("previous is not null"), "linked-versions")
    now = linked.select("event_id", "filename", "submission_id", F.lit(1).alias("sign"))
    before = linked.select("event_id", "filename", F.col("previous.submission_id").alias("submission_id"), F.lit(-1).alias("sign"))
    used = now.unionByName(before).join(rows.select("filename", "submission_id", "row"), ["filename", "submission_id"])
    per_row = used.groupBy("event_id", "row").agg(F.count_if(F.col("sign") > 0).alias("n_rows"), F.sum("sign").alias("more"))
    total = per_row.groupBy("event_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.greatest("more", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_removed"))
    none = F.lit(0).cast("long")
    return linked.join(total, "event_id", "left").select(
        "event_id", "filename", F.col("previous.event_id").alias("previous_event_id"), *(F.coalesce(c, none).alias(c) for c in ("n_rows", "n_added", "n_removed")))
