"""Checks of stored data: lost messages, published results that are wrong, and unusual power use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import utc_hour
from hearth.operators.sequences import OFFSET_BUCKET, offset_bucket
from hearth.plans import tables
from hearth.plans.maintenance import closed_meter_windows, latest_per_key, power_updates
from hearth.plans.power import power_per_meter
from hearth.plans.topics import published_messages


def completeness(messages: DataFrame, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic and partition: the offsets and times it spans, repeated rows, and offsets that are missing.

    Offsets are looked at in ranges of ``bucket_width``, each reduced to one summary with its
    ends and its longest gap; only the summaries of a partition are put in order.
    """
    spread = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "bucket", offset_bucket(F.col("offset"), bucket_width)).repartition("topic", "partition", "bucket")
    found = spread.groupBy("topic", "partition", "bucket", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    place = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    summaries = found.withColumn("gap", F.col("offset") - F.lag("offset").over(place) - 1).groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"),
        F.sum("rows").alias("rows"), F.max("gap").alias("gap"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    between = F.col("first_offset") - F.lag("last_offset").over(Window.partitionBy("topic", "partition").orderBy("bucket")) - 1
    totals = summaries.withColumn("gap", F.greatest("gap", between)).groupBy("topic", "partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("messages").alias("messages"),
        F.sum("rows").alias("rows"), F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return totals.select(
        "topic", "partition", "first_offset", "last_offset", "messages", (F.col("rows") - F.col("messages")).alias("repeated_rows"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"), "longest_gap", "first_ts", "last_ts")


def topic_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages lost between broker and storage, over the raw feed and all republished topics."""
    return completeness(published_messages(
        spark, data_dir, tables.DEVICE_FEED, tables.METER_MESSAGES, tables.TEMPERATURE_MESSAGES, tables.POWER_MESSAGES, tables.MIXED_MESSAGES))


def compare_power(published: DataFrame, recomputed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Meter windows that only one side has, or on which the sides differ.

    Energy, index and time must be equal; the mean power may differ by the relative
    ``tolerance``, since sums of fractions depend on their order.
    """
    p, r = F.col("p"), F.col("r")
    key = ["meter", "window_start"]
    row = lambda df, name: df.select(*key, F.struct("observed_at", "current_summ_delivered", "power_consumed", "apparent_power").alias(name))
    largest = F.greatest(F.abs(p.apparent_power), F.abs(r.apparent_power))
    same = (p.observed_at.eqNullSafe(r.observed_at) & p.current_summ_delivered.eqNullSafe(r.current_summ_delivered)
            & p.power_consumed.eqNullSafe(r.power_consumed)
            & (p.apparent_power.eqNullSafe(r.apparent_power) | (F.abs(p.apparent_power - r.apparent_power) <= tolerance * largest)))
    status = F.when(p.isNull(), "missing").when(r.isNull(), "extra").when(~F.coalesce(same, F.lit(False)), "different")
    return row(published, "p").join(row(recomputed, "r"), key, "full").withColumn("status", status).filter("status IS NOT NULL").select(
        *key, "status", p.power_consumed.alias("published_wh"), r.power_consumed.alias("recomputed_wh"),
        p.apparent_power.alias("published_va"), r.apparent_power.alias("recomputed_va"))


def published_power_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published power windows that are missing, extra or different from those of the raw feed."""
    published = latest_per_key(power_updates(tables.power_messages(spark, data_dir)))
    return compare_power(published, closed_meter_windows(tables.device_feed(spark, data_dir)))


def above_usual(windows: DataFrame, factor: float = 2.0) -> DataFrame:
    """Meter windows with more than ``factor`` times the meter's median power at that hour of the day.

    Windows, not readings, are grouped, so a meter's hour holds six rows for each day.
    """
    hours = Window.partitionBy("meter", F.hour(utc_hour(F.col("window_start"))))
    usual = windows.filter("meter IS NOT NULL").withColumn("usual_power", F.median("apparent_power").over(hours))
    return usual.filter(F.col("apparent_power") > factor * F.col("usual_power")).select(
        "meter", "window_start", "apparent_power", "usual_power", "power_consumed")


def unusual_power_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute windows in which a meter draws far more power than usual at that hour."""
    return above_usual(power_per_meter(spark, data_dir))
