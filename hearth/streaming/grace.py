"""Power windows with a grace period, judged reading by reading.

Spark's own watermark moves only between micro-batches, so which readings it drops
depends on how the stream is cut. Here every reading is judged by the stream time its
feed partition had reached before it. Each micro-batch adds one narrow row for each
window it touches, and passes on how far every feed partition has come. Late readings
are counted even after their window was reported.

Below the output folder, ``parts`` holds the rows of each micro-batch and ``reached`` the
partitions' progress after the last two. A micro-batch that is run again after a failure
starts from the same progress and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.operators.lateness import with_lateness
from hearth.operators.windows import DEFAULT_MINUTES
from hearth.schemas import MESSAGE_ID

_REACHED = "topic STRING, partition INT, last_ts TIMESTAMP, last_offset BIGINT"


def _window_parts(readings: DataFrame, reached: DataFrame, minutes: int, grace_minutes: int) -> DataFrame:
    """One row for each feed partition and window of a micro-batch; readings at or below the offset reached are copies."""
    known = reached.select("topic", "partition", "last_offset")
    new = readings.join(known, ["topic", "partition"], "left").filter(
        "last_offset IS NULL OR offset > last_offset").drop("last_offset").dropDuplicates(MESSAGE_ID)
    timed = with_lateness(new, minutes, 60 * grace_minutes, earlier=reached)
    in_time = lambda name: F.when(~F.col("late"), F.col(name))
    return timed.groupBy("topic", "partition", "window_start", "window_end").agg(
        F.count_if(~F.col("late")).alias("readings"), F.count_if("late").alias("late_readings"),
        F.max(in_time("ts")).alias("observed_at"), F.max(in_time("wh")).alias("highest"), F.min(in_time("wh")).alias("lowest"),
        F.sum(in_time("apparent_power")).alias("total_power"), F.max("ts").alias("last_ts"), F.max("offset").alias("last_offset"),
    ).withColumn("closes_at", F.col("window_end") + F.make_dt_interval(mins=F.lit(int(grace_minutes))))


def start_graced_power(readings: DataFrame, folder: str, checkpoint: str, grace_minutes: int = 30,
                       minutes: int = DEFAULT_MINUTES) -> StreamingQuery:
    """Roll up a stream of meter readings that delivers each feed partition in offset order, then stop.

    Start it again from the same checkpoint to take in what has arrived since.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        reached = spark.read.schema(_REACHED).parquet(f"{folder}/reached/{(epoch - 1) % 2}") if epoch else spark.createDataFrame([], _REACHED)
        path = f"{folder}/parts/batch={epoch}"
        _window_parts(batch, reached, minutes, grace_minutes).write.mode("overwrite").parquet(path)
        progress = spark.read.parquet(path).select("topic", "partition", "last_ts", "last_offset").unionByName(reached)
        progress.groupBy("topic", "partition").agg(F.max("last_ts").alias("last_ts"), F.max("last_offset").alias("last_offset")).write.mode(
            "overwrite").parquet(f"{folder}/reached/{epoch % 2}")

    narrow = readings.select(*MESSAGE_ID, "ts", "wh", "apparent_power")
    return narrow.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def graced_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each window whose grace period is over: its power over the readings in time, and how many were not."""
    parts = spark.read.parquet(f"{folder}/parts")
    latest = parts.agg(F.max("last_ts")).scalar()
    return parts.filter(F.col("closes_at") <= latest).groupBy("window_start").agg(
        F.max("observed_at").alias("observed_at"), F.max("highest").alias("current_summ_delivered"),
        F.try_subtract(F.max("highest"), F.min("lowest")).alias("power_consumed"),
        F.try_divide(F.sum("total_power"), F.sum("readings")).alias("apparent_power"),
        F.sum("readings").alias("readings"), F.sum("late_readings").alias("late_readings"))
