"""Jobs whose result depends on arrival order: exact lateness and consecutive de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.scalars import seconds_between, utc_hour
from hearth.operators.dedup import keep_changed
from hearth.operators.lateness import drop_late, with_lateness
from hearth.operators.windows import DEFAULT_MINUTES, aggregate_windows, closed_only
from hearth.plans.power import appended_power, feed_meter_readings, rollup

# Columns the order-dependent jobs use; sequence steps materialize only these.
SEQUENCE_COLUMNS = ["topic", "partition", "offset", "ts", "wh", "current_summ_delivered", "apparent_power"]


def sequence_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_meter_readings(spark, data_dir).select(*SEQUENCE_COLUMNS)


def drop_late_readings(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Meter readings that arrived before their window closed (no grace period)."""
    return drop_late(sequence_readings(spark, data_dir), minutes).select("partition", "offset", "ts", "wh")


def late_reading_report(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per feed partition and hour: readings, late readings and the largest delay of a late one."""
    timed = with_lateness(sequence_readings(spark, data_dir), minutes)
    delay = F.when(F.col("late"), seconds_between(F.col("stream_time"), F.col("ts")))
    return timed.groupBy("partition", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_readings"),
        F.max(delay).alias("max_delay_seconds"))


def power_rollup_no_grace(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """The power table filled record for record as by a no-grace stream processor.

    Late readings are dropped, windows aggregated, and only windows ending at or
    before the latest reading time (late readings included) are emitted.
    """
    readings = sequence_readings(spark, data_dir)
    kept = drop_late(readings, minutes).drop("window_start", "window_end")
    # The latest reading is never late (its window ends after it), so the greatest
    # observed_at of the kept windows is the latest time of all readings.
    return appended_power(spark, closed_only(aggregate_windows(kept, minutes=minutes)))


def dedup_consecutive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings kept by consecutive de-duplication of the kWh index (one constant key)."""
    return keep_changed(sequence_readings(spark, data_dir)).select(
        "partition", "offset", "ts", "current_summ_delivered")


def power_rollup_deduplicated(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Power rows computed from the readings that consecutive de-duplication keeps."""
    return rollup(keep_changed(sequence_readings(spark, data_dir)), minutes)


# Grace periods, in minutes, compared by the grace-period report.
GRACE_MINUTES = [0, 1, 5, 10, 15, 30, 60]


def grace_period_tradeoff(spark: SparkSession, data_dir: str, grace_minutes: list[int] | None = None,
                          minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """For each grace period: readings the exact rule drops as late, and windows they belong to.

    A window closes ``grace`` after its end instead of at its end; a longer grace
    keeps more late readings but holds every window open longer. Stream time is
    computed once and every grace period is counted in the same aggregation.
    """
    graces = list(grace_minutes or GRACE_MINUTES)
    timed = with_lateness(sequence_readings(spark, data_dir), minutes)
    counts = []
    for g in graces:
        late = F.col("window_end") + F.make_dt_interval(mins=F.lit(int(g))) <= F.col("stream_time")
        counts += [F.count(F.when(late, F.lit(1))).alias(f"late_{g}"),
                   F.count_distinct(F.when(late, F.col("window_start"))).alias(f"windows_{g}")]
    totals = timed.agg(F.count(F.lit(1)).alias("readings"), *counts)
    rows = F.array(*[F.struct(F.lit(int(g)).alias("grace_minutes"), F.col(f"late_{g}").alias("late_readings"),
                              F.col(f"windows_{g}").alias("affected_windows")) for g in graces])
    return totals.select("readings", F.inline(rows)).select(
        "grace_minutes", "readings", "late_readings", "affected_windows",
        (F.col("late_readings") / F.col("readings")).alias("late_share"))
