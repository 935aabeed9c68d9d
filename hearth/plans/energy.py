"""Energy analytics per meter: daily use, tariff periods, resets, gaps, warnings and peaks.

All jobs start from the valid decoded meter readings of the raw feed, once per
message, keyed by the meter serial number. Time-ordered steps per meter use the
bucketed sequence operators, so one busy meter never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.scalars import floor_to_minutes, utc_day, utc_hour
from hearth.operators.sequences import previous_values, time_bucket
from hearth.operators.windows import DEFAULT_MINUTES, with_window
from hearth.plans.power import feed_meter_readings, power_per_meter

ORDER = ["ts", "partition", "offset"]


def keyed_readings(spark: SparkSession, data_dir: str, drop_zero_index: bool = True) -> DataFrame:
    """Meter readings with ``meter`` = serial number; null meters and, by default, zero indexes removed.

    A zero index comes from a message without one and would make any difference huge.
    """
    readings = feed_meter_readings(spark, data_dir).withColumn("meter", F.col("meter_serial_number"))
    readings = readings.filter(F.col("meter").isNotNull())
    if drop_zero_index:
        readings = readings.filter(F.col("wh") != 0)
    return readings


def _with_previous_wh(readings: DataFrame) -> DataFrame:
    narrow = readings.select("meter", *ORDER, "wh", "active_register_tier_delivered")
    return previous_values(narrow, ["meter"], ORDER, ["wh"], time_bucket(F.col("ts")))


def meter_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and UTC day: readings, first and last index, and the index rise."""
    readings = keyed_readings(spark, data_dir)
    earliest = F.struct(F.col("ts"), -F.col("partition"), -F.col("offset"))
    latest = F.struct(*[F.col(c) for c in ORDER])
    return readings.groupBy("meter", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min_by("wh", earliest).alias("first_wh"),
        F.max_by("wh", latest).alias("last_wh"),
        (F.max("wh") - F.min("wh")).alias("energy_wh"))


def load_curve(readings: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Energy per meter and window without gaps, from readings ``(meter, ts, wh)``.

    Each rise of the index is spread evenly over the time since the reading before it, so the
    windows of a meter add up to all its rises. A falling index adds nothing.
    """
    moments = readings.groupBy("meter", "ts").agg(F.max("wh").alias("wh"))
    steps = previous_values(moments, ["meter"], ["ts"], ["ts", "wh"], time_bucket(F.col("ts")))
    width, own = F.make_dt_interval(mins=F.lit(int(minutes))), floor_to_minutes(F.col("ts"), minutes)
    first = floor_to_minutes(F.coalesce("previous_ts", "ts"), minutes)
    spread = steps.withColumn("own", own).withColumn("window_start", F.explode(F.sequence(first, "own", width)))
    begin = F.greatest(F.unix_micros("window_start"), F.unix_micros("previous_ts"))
    end = F.least(F.unix_micros(F.col("window_start") + width), F.unix_micros("ts"))
    share = (end - begin) / (F.unix_micros("ts") - F.unix_micros("previous_ts"))
    rise = F.greatest(F.col("wh") - F.col("previous_wh"), F.lit(0))
    energy = F.when(F.col("previous_ts").isNull(), F.lit(0.0)).otherwise(rise * share)
    return spread.withColumn("energy", energy).groupBy("meter", "window_start").agg(
        F.sum("energy").alias("energy_wh"), F.count(F.when(F.col("window_start") == F.col("own"), F.lit(1))).alias("readings"))


def meter_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless load curve of every meter, with the energy that falls between windows or into a silence."""
    return load_curve(keyed_readings(spark, data_dir).select("meter", "ts", "wh"))


def meter_energy_between_windows(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per meter and day: the day's index rise, the sum of window deltas, and what the windows miss."""
    readings = with_window(keyed_readings(spark, data_dir), minutes)
    per_window = readings.groupBy("meter", utc_day(F.col("ts")).alias("day"), "window_start").agg(
        F.max("wh").alias("hi"), F.min("wh").alias("lo"))
    per_day = per_window.groupBy("meter", "day").agg(
        (F.max("hi") - F.min("lo")).alias("day_rise_wh"),
        F.sum(F.col("hi") - F.col("lo")).cast("bigint").alias("window_sum_wh"))
    return per_day.withColumn("missed_wh", F.col("day_rise_wh") - F.col("window_sum_wh"))


def meter_index_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose index is below the meter's previous reading in time order, such as a meter swap."""
    with_prev = _with_previous_wh(keyed_readings(spark, data_dir))
    return with_prev.filter(F.col("wh") < F.col("previous_wh")).select(
        "meter", "ts", "partition", "offset", "previous_wh", "wh")


def energy_by_tariff_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per meter, day and tariff period; each index rise counts for the reading showing it."""
    with_prev = _with_previous_wh(keyed_readings(spark, data_dir)).filter(F.col("previous_wh").isNotNull())
    rise = F.greatest(F.col("wh") - F.col("previous_wh"), F.lit(0))
    return with_prev.groupBy("meter", utc_day(F.col("ts")).alias("day"),
                             F.col("active_register_tier_delivered").alias("tier")).agg(
        F.sum(rise).cast("bigint").alias("energy_wh"), F.count(F.lit(1)).alias("readings"))


def meter_readings_without_index(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Meter-routed messages whose index reads as zero, per device topic, with affected windows."""
    readings = with_window(feed_meter_readings(spark, data_dir), minutes)
    zero = readings.filter(F.col("current_summ_delivered") == 0)
    return zero.groupBy("device_topic").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("window_start").alias("affected_windows"))


def meter_window_gaps(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Windows without any reading of a meter, between its first and last reading.

    Only the occupied windows are ordered (at most one row per meter and window),
    and each run of missing windows is generated from the two occupied windows
    around it, so the work follows the output size.
    """
    readings = keyed_readings(spark, data_dir, drop_zero_index=False)
    occupied = with_window(readings, minutes).select("meter", "window_start").distinct()
    step = F.make_dt_interval(mins=F.lit(int(minutes)))
    w = Window.partitionBy("meter").orderBy("window_start")
    prev = occupied.withColumn("previous_start", F.lag("window_start").over(w))
    gaps = prev.filter(F.col("window_start") > F.col("previous_start") + step)
    return gaps.select(
        "meter",
        F.explode(F.sequence(F.col("previous_start") + step, F.col("window_start") - step, step)).alias(
            "window_start"))


def power_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day: readings flagging a subscribed-power overrun, with peak power."""
    readings = keyed_readings(spark, data_dir, drop_zero_index=False).filter(F.col("warn_d_p_s") > 0)
    return readings.groupBy("meter", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("warnings"), F.max("apparent_power").alias("max_apparent_power"),
        F.max("available_power").alias("available_power"), F.min("ts").alias("first_ts"))


def peak_power_windows(spark: SparkSession, data_dir: str, places: int = 3, spread: int = 64) -> DataFrame:
    """The ``places`` windows with the highest mean apparent power on each day, across all meters.

    Ranking is done in two steps: first within ``spread`` hash groups of meters
    per day, then over the few survivors of each group, so no day is ranked in
    one task. Ties go to the lower meter, then the earlier window.
    """
    rows = power_per_meter(spark, data_dir).filter(F.col("meter").isNotNull()).withColumn(
        "day", utc_day(F.col("window_start")))
    order = [F.col("apparent_power").desc(), F.col("meter").asc(), F.col("window_start").asc()]
    group = F.pmod(F.xxhash64("meter"), F.lit(int(spread)))
    first = rows.withColumn("__g", group).withColumn(
        "__r", F.row_number().over(Window.partitionBy("day", "__g").orderBy(*order))).filter(
        F.col("__r") <= places)
    ranked = first.withColumn("place", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.filter(F.col("place") <= places).select(
        "day", F.col("place").cast("int").alias("place"), "meter", "window_start", "apparent_power",
        "power_consumed")


def apparent_power_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of apparent power per meter and day.

    ``percentile_approx`` keeps a mergeable sketch per group; with the default
    accuracy the rank error is at most readings / 10,000.
    """
    readings = feed_meter_readings(spark, data_dir).filter(F.col("meter_serial_number").isNotNull())
    q = F.percentile_approx("apparent_power", [0.5, 0.95], accuracy)
    return readings.groupBy(F.col("meter_serial_number").alias("meter"), utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("__q")).select(
        "meter", "day", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


def meter_firmware_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest firmware update record of each meter module, with the number of reports."""
    readings = feed_meter_readings(spark, data_dir).filter(
        F.col("update").isNotNull() & F.col("meter_serial_number").isNotNull())
    latest = F.struct(*[F.col(c) for c in ORDER])
    report = F.struct(F.col("ts"), F.col("update.state").alias("state"),
                      F.col("update.installed_version").alias("installed_version"),
                      F.col("update.latest_version").alias("latest_version"), F.col("update_available"))
    return readings.groupBy("meter_serial_number").agg(
        F.max_by(report, latest).alias("__r"), F.count(F.lit(1)).alias("reports")).select(
        "meter_serial_number", F.col("__r.ts").alias("last_report"), F.col("__r.state").alias("state"),
        F.col("__r.installed_version").alias("installed_version"),
        F.col("__r.latest_version").alias("latest_version"),
        F.col("__r.update_available").alias("update_available"), "reports")


def hourly_energy_and_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly energy of all meters next to the hourly mean indoor temperature.

    Both sides are reduced to one row per hour before the full outer join.
    """
    from hearth.plans.ingest import temperature_ingest

    energy = power_per_meter(spark, data_dir).filter(F.col("meter").isNotNull()).groupBy(
        utc_hour(F.col("window_start")).alias("hour")).agg(F.sum("power_consumed").cast("bigint").alias("energy_wh"))
    climate = temperature_ingest(spark, data_dir).groupBy(utc_hour(F.col("observed_at")).alias("hour")).agg(
        F.avg("temperature").alias("mean_temperature"), F.count(F.lit(1)).alias("readings"))
    return energy.join(climate, "hour", "full_outer").select(
        "hour", "energy_wh", "mean_temperature", F.coalesce(F.col("readings"), F.lit(0)).alias("readings"))
