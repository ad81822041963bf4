"""The storage folder's state, rebuilt from its event log.

The log holds ``put`` and ``delete`` events per file name; events can arrive
late and some are delivered twice. The state of a name is decided by its last
event in event order ``(event_ts, seq)`` (event id breaks exact ties), never by
arrival order. The last event per name is a max-by aggregate: Spark combines
it inside each task before the shuffle, so a name with a third of all events
still sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import names

EVENT_FIELDS = ["event_id", "op", "event_ts", "seq", "submission_id", "size_bytes"]
CATALOG_COLUMNS = ["filename", "table_name", "size", "modified", "submission_id",
                   "columns", "n_columns"]


def epoch_micros(ts: F.Column) -> F.Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def hour_start(ts: F.Column) -> F.Column:
    """A wall-clock time cut to its hour, as a wall-clock time (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def event_order() -> F.Column:
    return F.struct("event_ts", "seq", "event_id")


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once: repeated deliveries of an event id are identical rows."""
    return events.dropDuplicates(["event_id"])


def last_events(events: DataFrame) -> DataFrame:
    """The last event per file name by (event_ts, seq).

    Repeated deliveries need no removal here: an identical copy never changes
    a maximum.
    """
    return (events.groupBy("filename")
            .agg(F.max_by(F.struct(*EVENT_FIELDS), event_order()).alias("e"))
            .select("filename", *[F.col(f"e.{c}").alias(c) for c in EVENT_FIELDS]))


def present_files(last: DataFrame) -> DataFrame:
    """Names whose last event is a put, whatever their extension."""
    return last.where(F.col("op") == "put")


def catalog(last: DataFrame, headers: DataFrame) -> DataFrame:
    """Catalogue rows from last events and a header index.

    A file is listed when its last event is a put and its name has an
    accepted extension. ``headers`` is ``(submission_id, readable, columns)``;
    a put whose submission has no header row gets [].
    """
    present = present_files(last).where(names.accepted(F.col("filename")))
    joined = present.join(headers.select("submission_id", "columns"), "submission_id", "left")
    cols = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return joined.select(
        "filename", names.table_name(F.col("filename")).alias("table_name"),
        F.col("size_bytes").alias("size"), F.col("event_ts").alias("modified"),
        "submission_id", cols.alias("columns"), F.size(cols).alias("n_columns"))


def catalog_columns(cat: DataFrame) -> DataFrame:
    """One row per column of each catalogue file, with its 1-based position."""
    return (cat.select("filename", "table_name", F.posexplode("columns").alias("p", "column_name"))
            .select("filename", "table_name", (F.col("p") + 1).cast("int").alias("position"),
                    "column_name"))


def file_stats(last: DataFrame) -> DataFrame:
    """Size and modification time of every present file, any extension."""
    return (present_files(last)
            .select("filename", F.col("size_bytes").alias("size"),
                    F.col("event_ts").alias("modified"),
                    (epoch_micros(F.col("event_ts")) / 1e6).alias("modified_epoch")))


def delete_outcomes(events: DataFrame) -> DataFrame:
    """Whether each delete found a file: the event before it, per name, is a put.

    The previous event is looked up within (name, hour) groups, and for the
    first event of a group in a one-row-per-hour summary of that name, so a
    name holding a large share of all events is spread over its hours
    instead of one task; the summary of one name has at most one row per
    hour of the log.
    """
    ev = unique_events(events).withColumn("bucket", hour_start(F.col("event_ts")))
    in_bucket = Window.partitionBy("filename", "bucket").orderBy("event_ts", "seq", "event_id")
    buckets = (ev.groupBy("filename", "bucket")
               .agg(F.max_by(F.col("op"), event_order()).alias("bucket_last_op")))
    by_bucket = Window.partitionBy("filename").orderBy("bucket")
    buckets = buckets.select("filename", "bucket",
                             F.lag("bucket_last_op").over(by_bucket).alias("before_bucket_op"))
    prev = (ev.withColumn("prev_op", F.lag("op").over(in_bucket))
            .where(F.col("op") == "delete")
            .join(buckets, ["filename", "bucket"], "left"))
    before = F.coalesce(F.col("prev_op"), F.col("before_bucket_op"))
    return prev.select("event_id", "filename", "event_ts",
                       F.coalesce(before == "put", F.lit(False)).alias("existed"))


def version_history(events: DataFrame) -> DataFrame:
    """Per file name: puts, deletes, first put, last event time, presence."""
    last = F.max_by(F.col("op"), event_order())
    return (unique_events(events).groupBy("filename")
            .agg(F.count_if(F.col("op") == "put").alias("n_puts"),
                 F.count_if(F.col("op") == "delete").alias("n_deletes"),
                 F.min(F.when(F.col("op") == "put", F.col("event_ts"))).alias("first_put"),
                 F.max("event_ts").alias("last_event"),
                 (last == "put").alias("present")))


def as_of(events: DataFrame, moment) -> DataFrame:
    """The log cut at an event time: events with ``event_ts <= moment``."""
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    return events.where(F.col("event_ts") <= F.lit(text).cast("timestamp_ntz"))
