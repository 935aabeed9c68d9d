"""Tumbling event-time windows over meter readings and their power aggregates.

Windows are half-open ``[start, start + M minutes)`` and aligned to the Unix epoch
in UTC, so a reading exactly on a boundary opens the later window. The aggregate is
a plain grouped aggregation: Spark computes it as a partial aggregate per task
and a final one after a shuffle of one row per task and window, so a window that
holds a large share of all readings costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MINUTES = 10


def window_of(ts: Column, minutes: int = DEFAULT_MINUTES) -> Column:
    if int(minutes) != minutes or minutes <= 0:
        raise ValueError("window length must be a positive whole number of minutes")
    return F.window(ts, f"{int(minutes)} minutes")


def with_window(readings: DataFrame, minutes: int = DEFAULT_MINUTES, ts: str = "ts") -> DataFrame:
    """Add window_start and window_end of the tumbling window holding ``ts``."""
    w = window_of(F.col(ts), minutes)
    return readings.withColumn("__w", w).withColumn("window_start", F.col("__w.start")).withColumn(
        "window_end", F.col("__w.end")).drop("__w")


def power_aggregates() -> list[Column]:
    """The window's reading count, latest time, highest index, index rise and mean apparent power."""
    return [
        F.count(F.lit(1)).alias("readings"),
        F.max("ts").alias("observed_at"),
        F.max("wh").alias("current_summ_delivered"),
        F.try_subtract(F.max("wh"), F.min("wh")).alias("power_consumed"),
        F.avg("apparent_power").alias("apparent_power"),
    ]


def aggregate_windows(readings: DataFrame, keys: list[str] | None = None,
                      minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """One row per key and window holding a reading: bounds, count and power aggregates.

    The power fields follow the window accumulator: the highest Wh index (not
    the latest), highest minus lowest index inside the window, and the unweighted
    mean apparent power. ``observed_at`` is the latest reading time in the window.
    """
    keys = list(keys or [])
    grouped = readings.groupBy(*keys, window_of(F.col("ts"), minutes).alias("window"))
    return grouped.agg(*power_aggregates()).select(
        *keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "readings", "observed_at", "current_summ_delivered", "power_consumed", "apparent_power",
    )


POWER_COLUMNS = ["observed_at", "current_summ_delivered", "power_consumed", "apparent_power"]


def power_rows(windows: DataFrame) -> DataFrame:
    """Project window aggregates to rows of the power table; the bounds are discarded."""
    return windows.select(*POWER_COLUMNS)


def closed_only(windows: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """Keep windows that end at or before the latest reading time.

    The newest window is still open and is never emitted. The latest reading
    time is the greatest ``ts`` of ``readings`` when given, else the greatest
    ``observed_at`` of the windows. In that case the window table (one row per
    window) is checkpointed first, so the scalar is read from the written copy
    and the readings are not decoded a second time.
    """
    if readings is not None:
        return windows.filter(F.col("window_end") <= readings.agg(F.max("ts")).scalar())
    from hearth.session import checkpointed

    windows = checkpointed(windows)
    return windows.filter(F.col("window_end") <= windows.agg(F.max("observed_at")).scalar())


def value_lists(readings: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Every reading's wh and apparent_power per window, in arrival order (partition, offset).

    The output holds each window's full lists, so its row size grows with the
    window; this is a diagnostic of the accumulator, not part of the roll-up.
    """
    entry = F.struct(F.col("partition"), F.col("offset"), F.col("wh"), F.col("apparent_power"))
    grouped = readings.groupBy(window_of(F.col("ts"), minutes).alias("window")).agg(
        F.sort_array(F.collect_list(entry)).alias("__entries"))
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("__entries.wh").alias("wh_values"),
        F.col("__entries.apparent_power").alias("apparent_power_values"),
    )
