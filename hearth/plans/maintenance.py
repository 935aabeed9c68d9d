"""Table maintenance: key-based merge of power results, day backfills and the raw-feed archive.

Tables are Parquet folders partitioned by UTC day. A merge or backfill rewrites
only the day partitions it touches: the new content of those days is first
written to a staging folder (so the job never reads a partition it is
replacing), then each touched day is overwritten from the staging copy with
dynamic partition overwrite. Reruns over the same input leave the table unchanged.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.scalars import floor_to_minutes, utc_day
from hearth.plans import tables
from hearth.operators.readings import meter_readings
from hearth.operators.windows import DEFAULT_MINUTES, aggregate_windows, closed_only
from hearth.plans.power import per_meter
from hearth.plans.topics import QUARANTINE, decoded_topic
from hearth.session import checkpointed, run_folder
from hearth.sources import feed as feed_source
from hearth.sources.feed import path_exists
from hearth.sources.sinks import append_new

POWER_KEY = ["meter", "window_start"]
POWER_VALUES = ["observed_at", "current_summ_delivered", "power_consumed", "apparent_power"]
# The merged table keeps the winning message's position to decide later merges; rows recomputed
# from the raw feed have none. A removed row stays as a mark, so that merging its message, or an
# older one, again does not bring it back.
SOURCE = ["source_partition", "source_offset", "removed"]


def power_updates(power_topic: DataFrame, on_error: str = QUARANTINE, minutes: int = 10) -> DataFrame:
    """Published power results keyed by meter (the key text) and window start (timestamp floored)."""
    r = F.col("reading")
    return decoded_topic(power_topic, schemas.POWER_MEASUREMENT, on_error).select(
        F.col("key").cast("string").alias("meter"),
        floor_to_minutes(F.col("timestamp"), minutes).alias("window_start"),
        F.col("timestamp").alias("observed_at"),
        r.currentSummDeliveredWh.alias("current_summ_delivered"), r.powerConsumedWh.alias("power_consumed"),
        r.apparentPower.alias("apparent_power"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), F.lit(False).alias("removed"))


def recomputed_rows(windows: DataFrame) -> DataFrame:
    """Meter windows computed from the raw feed as rows to merge; readings without a meter have no row."""
    return windows.filter("meter IS NOT NULL").select(
        *POWER_KEY, *POWER_VALUES, F.lit(None).cast("int").alias("source_partition"),
        F.lit(None).cast("bigint").alias("source_offset"), F.lit(False).alias("removed"))


def latest_per_key(rows: DataFrame, turn: str | None = None) -> DataFrame:
    """One row per (meter, window_start): one from the feed, else that of the greatest (partition, offset).

    Where that leaves two, the one with the greater ``turn`` counts.
    """
    record = F.struct(*POWER_VALUES, *SOURCE)
    winner = F.max_by(record, F.struct(F.col("source_offset").isNull(), *SOURCE, *([turn] if turn else [])))
    return rows.groupBy(*POWER_KEY).agg(winner.alias("__w")).select(
        *POWER_KEY, *[F.col("__w")[c].alias(c) for c in POWER_VALUES + SOURCE])


def _overwrite_days(staged_path: str, table_path: str, spark: SparkSession) -> None:
    staged = spark.read.parquet(staged_path)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path))


def merge_power_table(spark: SparkSession, updates: DataFrame, table_path: str) -> None:
    """Merge power results into the table at ``table_path``, keyed by meter and window start.

    Where several results share a key, the one from the greatest broker (partition, offset)
    wins, whether it is already in the table or new. Windows recomputed from the raw feed
    stay as they are until they are recomputed again.
    """
    candidates = checkpointed(latest_per_key(updates).withColumn("day", utc_day(F.col("window_start"))))
    if not path_exists(spark, table_path):
        # A new table has no partition to read while it is written: no staging needed.
        candidates.write.mode("overwrite").partitionBy("day").parquet(table_path)
        return
    existing = spark.read.parquet(table_path)
    touched = [r.day for r in candidates.select("day").distinct().toLocalIterator()]
    current = existing.filter(F.col("day").isin(touched))  # literals prune the partitions that are read
    both = current.drop("day").withColumn("turn", F.lit(0)).unionByName(candidates.drop("day").withColumn("turn", F.lit(1)))
    merged = latest_per_key(both, "turn").withColumn("day", utc_day(F.col("window_start")))
    staging = os.path.join(run_folder(spark, "power-merge"), "staged")
    merged.write.mode("overwrite").partitionBy("day").parquet(staging)
    _overwrite_days(staging, table_path, spark)


def read_power_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).filter("NOT removed").select(*POWER_KEY, *POWER_VALUES)


def power_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the published power results into a fresh table, twice, and return the table.

    The second merge of the same input shows that a rerun changes nothing.
    """
    table = os.path.join(run_folder(spark, "power-table"), "power")
    updates = power_updates(tables.power_messages(spark, data_dir))
    merge_power_table(spark, updates, table)
    merge_power_table(spark, updates, table)
    return read_power_table(spark, table)


def daily_energy_from_power_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy per meter from the published power results, re-published windows removed."""
    rows = latest_per_key(power_updates(tables.power_messages(spark, data_dir)))
    return rows.groupBy("meter", utc_day(F.col("window_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("windows"), F.sum("power_consumed").cast("bigint").alias("energy_wh"),
        F.avg("apparent_power").alias("mean_apparent_power"), F.max("power_consumed").alias("max_window_wh"))


def backfill_power_day(spark: SparkSession, recomputed: DataFrame, table_path: str, day: str) -> None:
    """Replace day ``day`` of the power table with ``recomputed`` rows; other days stay untouched.

    Published rows of the day that were not recomputed are marked as removed. The new
    content is staged, then the day's partition folder is overwritten from the staged copy,
    which also clears it when the recomputation yields no rows for that day.
    """
    day_rows = checkpointed(recomputed_rows(recomputed.filter(utc_day(F.col("window_start")) == F.lit(day).cast("date"))))
    path = os.path.join(table_path, f"day={day}")
    if path_exists(spark, path):
        published = spark.read.parquet(path).filter("source_offset IS NOT NULL")
        gone = published.join(day_rows.select(*POWER_KEY), POWER_KEY, "left_anti").withColumn("removed", F.lit(True))
        day_rows = day_rows.unionByName(gone)
    staging = os.path.join(run_folder(spark, "power-backfill"), "staged")
    day_rows.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)


# Day recomputed by the registered backfill job.
BACKFILL_DAY = "2025-02-03"


def feed_day(raw: DataFrame, day: str) -> DataFrame:
    """Messages of the raw feed whose event time falls on UTC day ``day``.

    Windows never cross midnight and stored copies of a message are equal, so a
    day's windows are built from exactly these messages. The bounds are literals,
    so the filter reaches the Parquet scan and a backfill reads one day, not the
    whole history.
    """
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return raw.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def power_backfill_day(spark: SparkSession, data_dir: str, day: str = BACKFILL_DAY) -> DataFrame:
    """Build the power table from the published results, then recompute one day from the raw feed."""
    table = os.path.join(run_folder(spark, "power-table"), "power")
    merge_power_table(spark, power_updates(tables.power_messages(spark, data_dir)), table)
    recomputed = per_meter(meter_readings(feed_day(tables.device_feed(spark, data_dir), day), QUARANTINE))
    backfill_power_day(spark, recomputed, table, day)
    backfill_power_day(spark, recomputed, table, day)
    return read_power_table(spark, table)


def closed_meter_windows(raw: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per-meter power windows of the raw feed that no later reading can be part of, by the latest of all readings."""
    keyed = meter_readings(raw, QUARANTINE).withColumn("meter", F.col("meter_serial_number"))
    return closed_only(aggregate_windows(keyed, ["meter"], minutes)).filter("meter IS NOT NULL")


def power_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power table repaired from the raw feed, and how it stands after the published results are merged again.

    ``source`` tells whether a row was recomputed from the feed or is still the published one.
    """
    table = os.path.join(run_folder(spark, "power-table"), "power")
    published = power_updates(tables.power_messages(spark, data_dir))
    merge_power_table(spark, published, table)
    merge_power_table(spark, recomputed_rows(closed_meter_windows(tables.device_feed(spark, data_dir))), table)
    merge_power_table(spark, published, table)
    source = F.when(F.col("source_offset").isNull(), "feed").otherwise("published")
    return spark.read.parquet(table).filter("NOT removed").select(*POWER_KEY, *POWER_VALUES, source.alias("source"))


def archive_feed(spark: SparkSession, raw: DataFrame, archive_path: str) -> None:
    """Append the raw feed as text columns to a day-partitioned archive, each message once."""
    rows = feed_source.feed_scan(raw).withColumn("day", utc_day(F.col("timestamp")))
    append_new(rows, archive_path, schemas.MESSAGE_ID, partition_col="day")


def feed_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw feed by UTC day twice into a fresh folder and return the archive."""
    archive = os.path.join(run_folder(spark, "feed-archive"), "archive")
    raw = tables.device_feed(spark, data_dir)
    archive_feed(spark, raw, archive)
    archive_feed(spark, raw, archive)
    return spark.read.parquet(archive).select(
        "topic", "partition", "offset", "timestamp", "key_text", "value_text", "day")


# DuckDB SQL stating the merged power table: per meter (key text) and 10-minute window start,
# the message with the greatest (partition, offset) wins.
POWER_TABLE_UPSERT_SQL = """
WITH msgs AS (SELECT DISTINCT "topic", "partition", "offset", "timestamp", decode("key") AS meter,
                     decode("value") AS v FROM power_messages),
keyed AS (
  SELECT meter,
    make_timestamp((epoch_ms("timestamp") // 600000) * 600000 * 1000) AS window_start,
    timezone('UTC', "timestamp") AS observed_at,
    coalesce(CAST(json_extract(v, '$.currentSummDeliveredWh') AS BIGINT), 0) AS current_summ_delivered,
    coalesce(CAST(json_extract(v, '$.powerConsumedWh') AS BIGINT), 0) AS power_consumed,
    coalesce(CAST(json_extract(v, '$.apparentPower') AS DOUBLE), 0) AS apparent_power,
    row_number() OVER (PARTITION BY meter, (epoch_ms("timestamp") // 600000)
                       ORDER BY "partition" DESC, "offset" DESC) AS rank
  FROM msgs
)
SELECT meter, window_start, observed_at, current_summ_delivered, power_consumed, apparent_power
FROM keyed WHERE rank = 1
"""

DAILY_ENERGY_FROM_POWER_TABLE_SQL = f"""
SELECT meter, CAST(window_start AS DATE) AS day, count(*) AS windows, sum(power_consumed) AS energy_wh,
  avg(apparent_power) AS mean_apparent_power, max(power_consumed) AS max_window_wh
FROM ({POWER_TABLE_UPSERT_SQL}) GROUP BY ALL
"""
