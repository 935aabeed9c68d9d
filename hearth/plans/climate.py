"""Room climate over time: a gapless series for charts and models, and sudden temperature drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import floor_to_minutes, seconds_between
from hearth.operators.readings import temperature_readings
from hearth.plans import tables
from hearth.plans.ingest import QUARANTINE


def room_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and humidity of every valid room reading, with its place in the feed."""
    return temperature_readings(tables.device_feed(spark, data_dir), QUARANTINE).select(
        "partition", "offset", "room", F.col("ts").alias("observed_at"), "temperature", "humidity")


def climate_series(readings: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per room and step of ``minutes``, from its first reading to its last, each with the latest known climate.

    Readings are first reduced to the last one of each step that has any. Such a step then
    also writes the empty ones up to the next, so no grid is joined and no gap is left.
    """
    latest = F.max_by(F.struct("observed_at", "temperature", "humidity"), F.struct("observed_at", "partition", "offset"))
    steps = readings.groupBy("room", floor_to_minutes(F.col("observed_at"), minutes).alias("first_step")).agg(
        latest.alias("last"), F.count(F.lit(1)).alias("count"))
    width = F.make_dt_interval(mins=F.lit(int(minutes)))
    following = F.lead("first_step").over(Window.partitionBy("room").orderBy("first_step"))
    until = F.coalesce(following - width, F.col("first_step"))
    filled = steps.withColumn("until", until).withColumn("step_start", F.explode(F.sequence("first_step", "until", width)))
    return filled.select(
        "room", "step_start", "last.temperature", "last.humidity",
        seconds_between(F.col("step_start") + width, F.col("last.observed_at")).alias("age_seconds"),
        F.when(F.col("step_start") == F.col("first_step"), F.col("count")).otherwise(F.lit(0)).cast("bigint").alias("readings"))


def room_climate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every room's climate in gapless 10-minute steps."""
    return climate_series(room_readings(spark, data_dir))


def temperature_drops(readings: DataFrame, minutes: int = 30, least: float = 1.0) -> DataFrame:
    """Readings at least ``least`` degrees below the room's highest temperature of the ``minutes`` before them.

    A temperature of 0 is a missing value and counts for nothing. Rooms are cut into spans of
    time, and each span also sees the ``minutes`` before it, so a busy room is spread over many tasks.
    """
    span_minutes = max(60, 2 * minutes)
    span = lambda ts: floor_to_minutes(ts, span_minutes)
    own, ahead = span(F.col("observed_at")), span(F.col("observed_at") + F.make_dt_interval(mins=F.lit(int(minutes))))
    measured = readings.filter((F.col("temperature") != 0) & ~F.isnan("temperature")).withColumn("__own", own)
    seen = measured.withColumn("__span", F.explode(F.array_distinct(F.array(own, ahead))))
    before = Window.partitionBy("room", "__span").orderBy(F.unix_micros("observed_at")).rangeBetween(-minutes * 60_000_000, -1)
    compared = seen.withColumn("highest_before", F.max("temperature").over(before)).filter(F.col("__span") == F.col("__own"))
    drop = F.round(F.col("highest_before") - F.col("temperature"), 2)
    return compared.withColumn("drop", drop).filter(F.col("drop") >= least).select(
        "partition", "offset", "room", "observed_at", "temperature", "highest_before", "drop")


def room_temperature_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sudden temperature drops in rooms, as from a window left open."""
    return temperature_drops(room_readings(spark, data_dir))
