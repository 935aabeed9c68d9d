"""Exact per-record lateness of meter readings, with no grace period.

Within each feed partition, in offset order, *stream time* is the greatest
timestamp among the readings before a reading. A reading is late when its
window ends at or before that stream time; an out-of-order reading whose window
is still open is kept. This is the record-at-a-time rule a stream processor
applies; a Spark stream approximates it with its per-micro-batch watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.sequences import OFFSET_BUCKET, offset_bucket, running_max_before
from hearth.operators.windows import DEFAULT_MINUTES, with_window


def with_lateness(readings: DataFrame, minutes: int = DEFAULT_MINUTES, grace_seconds: int = 0,
                  bucket_width: int = OFFSET_BUCKET, earlier: DataFrame | None = None) -> DataFrame:
    """Add window bounds, ``stream_time`` and ``late`` to distinct readings.

    ``earlier(topic, partition, last_ts)`` is the stream time that each feed partition had
    reached before these readings, where they are only a part of the feed.
    """
    timed = running_max_before(with_window(readings, minutes), ["topic", "partition"], ["offset"], "ts",
                               offset_bucket(F.col("offset"), bucket_width), "stream_time")
    if earlier is not None:
        reached = earlier.select("topic", "partition", "last_ts")
        timed = timed.join(reached, ["topic", "partition"], "left").withColumn(
            "stream_time", F.greatest("stream_time", "last_ts")).drop("last_ts")
    closes = F.col("window_end") + F.make_dt_interval(secs=F.lit(int(grace_seconds)))
    late = F.coalesce(closes <= F.col("stream_time"), F.lit(False))
    return timed.withColumn("late", late)


def drop_late(readings: DataFrame, minutes: int = DEFAULT_MINUTES, grace_seconds: int = 0) -> DataFrame:
    """Readings that are not late, with window bounds."""
    return with_lateness(readings, minutes, grace_seconds).filter(~F.col("late"))
