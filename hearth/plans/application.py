"""The whole application as batch jobs: one feed into the temperatures and power tables.

Replaces per-row log lines with observed metrics: Spark collects them while the
job runs, as part of the same pass, without changing its output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import schemas
from hearth.operators.classified import classified_narrow, meter_power_readings, quarantine_rows, temperature_table
from hearth.operators.readings import meter_readings
from hearth.operators.windows import aggregate_windows, closed_only, power_rows
from hearth.plans import tables
from hearth.plans.power import append_power_windows
from hearth.session import checkpointed, run_folder
from hearth.sources import feed as feed_source
from hearth.sources.sinks import append_new

METRICS = T.StructType([
    T.StructField("readings", T.LongType()),
    T.StructField("windows", T.LongType()),
    T.StructField("total_power_consumed", T.LongType()),
    T.StructField("max_apparent_power", T.DoubleType()),
])


def observed_rollup(readings: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """The power windows of ``readings``, with observations on the readings and the windows."""
    seen = Observation("power_readings")
    made = Observation("power_windows")
    observed = readings.observe(seen, F.count(F.lit(1)).alias("readings"),
                                F.max("apparent_power").alias("max_apparent_power"))
    rows = aggregate_windows(observed).observe(made, F.count(F.lit(1)).alias("windows"),
                                    F.sum("power_consumed").alias("total_power_consumed"))
    return rows, seen, made


def power_observed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the power roll-up and return its run metrics as one row."""
    raw = tables.device_feed(spark, data_dir)
    rows, seen, made = observed_rollup(meter_readings(raw, "quarantine"))
    power_rows(rows).write.mode("overwrite").parquet(os.path.join(run_folder(spark, "power-observed"), "power"))
    a, b = seen.get, made.get
    metric = (int(a.get("readings") or 0), int(b.get("windows") or 0), int(b.get("total_power_consumed") or 0),
              float(a["max_apparent_power"]) if a.get("max_apparent_power") is not None else None)
    return spark.createDataFrame([metric], METRICS)


def run_application(spark: SparkSession, feed_path: str, out_dir: str, on_error: str = "fail") -> dict[str, str]:
    """Write the temperatures and power tables (and quarantine) from one raw feed.

    The feed is decoded once into a narrow checkpointed table from which all
    outputs are written. Returns the paths written. In fail mode a rejected
    message stops the job before anything is committed. A power window is written once,
    when a later reading has closed it. A rerun adds no row twice.
    """
    raw = feed_source.read_topic(spark, feed_path)
    paths = {name: os.path.join(out_dir, name) for name in ("temperatures", "power", "quarantine")}
    narrow = checkpointed(classified_narrow(raw, on_error))
    append_new(temperature_table(narrow), paths["temperatures"], schemas.MESSAGE_ID, "day")
    rows, _, _ = observed_rollup(meter_power_readings(narrow))
    append_power_windows(closed_only(rows), paths["power"])
    if on_error == "quarantine":
        append_new(quarantine_rows(narrow), paths["quarantine"], schemas.MESSAGE_ID)
    return paths


def telemetry_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application over the feed into fresh tables; one row per table with its row count."""
    out = run_folder(spark, "application")
    paths = run_application(spark, feed_source.table_path(spark, data_dir, tables.DEVICE_FEED), out, "quarantine")
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, p in paths.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
