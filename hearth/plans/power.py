"""Power roll-up of meter readings from the raw feed.

All jobs here read the raw device feed, keep the valid meter-routed messages once
per (topic, partition, offset) and aggregate them into 10-minute windows. The
application keys every meter by one constant, so by default all meters form one
series; :func:`power_per_meter` keys by serial number instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.scalars import utc_day
from hearth.operators.readings import meter_readings
from hearth.operators.windows import (
    DEFAULT_MINUTES,
    POWER_COLUMNS,
    aggregate_windows,
    closed_only,
    power_rows,
    value_lists,
    with_window,
)
from hearth.plans import tables
from hearth.session import run_folder
from hearth.sources.sinks import append_new

# Registered jobs read the whole feed and keep rejected messages aside rather than stop.
QUARANTINE = "quarantine"


def feed_meter_readings(spark: SparkSession, data_dir: str, on_error: str = QUARANTINE) -> DataFrame:
    return meter_readings(tables.device_feed(spark, data_dir), on_error)


def kwh_to_wh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid meter reading's kWh index and its whole-Wh value."""
    return feed_meter_readings(spark, data_dir).select("partition", "offset", "current_summ_delivered", "wh")


def tumbling_windows(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Each valid meter reading with the bounds of its epoch-aligned window of ``minutes``."""
    readings = feed_meter_readings(spark, data_dir)
    return with_window(readings, minutes).select("partition", "offset", "ts", "window_start", "window_end")


def window_aggregate(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per window: bounds, reading count and the power aggregates, all meters as one series."""
    return aggregate_windows(feed_meter_readings(spark, data_dir), minutes=minutes)


def window_value_lists(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per window: every reading's wh and apparent power in arrival order."""
    return value_lists(feed_meter_readings(spark, data_dir), minutes)


def rollup(readings: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Power rows of one constant-key series: observed_at, index, energy, mean apparent power."""
    return power_rows(aggregate_windows(readings, minutes=minutes))


def append_power_windows(windows: DataFrame, table_path: str) -> None:
    """Add windows to the power table at ``table_path``; one that it already holds is left as it is."""
    rows = windows.select("window_start", *POWER_COLUMNS, utc_day(F.col("window_start")).alias("day"))
    append_new(rows, table_path, ["window_start"], "day")


def appended_power(spark: SparkSession, windows: DataFrame) -> DataFrame:
    """The rows of ``windows`` as a new power table holds them."""
    table = f"{run_folder(spark, 'power-rollup')}/power"
    append_power_windows(windows, table)
    return power_rows(spark.read.parquet(table))


def power_rollup(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """The flagship: every 10-minute window of meter readings of the raw feed as a power row."""
    return rollup(feed_meter_readings(spark, data_dir), minutes)


def per_meter(readings: DataFrame, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Power rows keyed by meter serial number; readings without a serial form one null group."""
    keyed = readings.withColumn("meter", F.col("meter_serial_number"))
    return aggregate_windows(keyed, ["meter"], minutes).select(
        "meter", "window_start", "observed_at", "current_summ_delivered", "power_consumed", "apparent_power")


def power_per_meter(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per-meter 10-minute power rows, so that meters are not subtracted from each other."""
    return per_meter(feed_meter_readings(spark, data_dir), minutes)


def closed_windows(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Power rows of windows that have closed: the window holding the latest reading is left out."""
    readings = feed_meter_readings(spark, data_dir)
    return power_rows(closed_only(aggregate_windows(readings, minutes=minutes)))


def publish_power_measurements(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Closed power windows as broker records: key 'linky', JSON measurement, timestamp = observed_at."""
    from hearth.sources.sinks import power_records

    return power_records(closed_windows(spark, data_dir, minutes), minutes).select("key", "value", "timestamp")


def _number_ok_sql(path: str, integer: bool = False) -> str:
    """SQL test that a JSON value reads as a number: null, missing, empty text, numeric text or a number."""
    text = f"json_extract_string(p, '{path}')"
    fits = f" AND TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER) IS NOT NULL" if integer else ""
    return (f"(CASE coalesce(json_type(p, '{path}'), 'NULL') WHEN 'NULL' THEN true "
            f"WHEN 'VARCHAR' THEN {text} = '' OR (TRY_CAST({text} AS DOUBLE) IS NOT NULL{fits}) "
            f"WHEN 'BOOLEAN' THEN false WHEN 'OBJECT' THEN false WHEN 'ARRAY' THEN false "
            f"ELSE true{fits} END)")


def _record_ok_sql(path: str, numbers: list[str], integers: list[str] = ()) -> str:
    checks = " AND ".join([_number_ok_sql(f"{path}.{n}") for n in numbers]
                          + [_number_ok_sql(f"{path}.{n}", True) for n in integers])
    return (f"(coalesce(json_type(p, '{path}'), 'NULL') = 'NULL' OR "
            f"(json_type(p, '{path}') = 'OBJECT' AND {checks}))")


def _number_sql(path: str) -> str:
    text = f"json_extract_string(p, '{path}')"
    return f"(CASE WHEN {text} IS NULL OR {text} = '' THEN 0.0 ELSE CAST({text} AS DOUBLE) END)"


# Numeric fields of a meter reading and of its nested records, by JSON name.
_METER_NUMBERS = ["apparent_power", "rms_current_max", "linkquality", "current_summ_delivered",
                  "available_power", "warn_d_p_s"]
_DEVICE_NUMBERS = ["applicationVersion", "manufacturerID", "networkAddress", "stackVersion", "zclVersion",
                   "hardwareVersion"]
_UPDATE_NUMBERS = ["latest_version", "installed_version"]

_METER_OK = " AND ".join(
    [_number_ok_sql(f"$.{n}") for n in _METER_NUMBERS] + [_number_ok_sql("$.rms_current", True)]
    + [_record_ok_sql("$.device", _DEVICE_NUMBERS), _record_ok_sql("$.update", _UPDATE_NUMBERS)])

# DuckDB SQL of the valid meter readings of device_feed: each message once, meter route, payload a
# JSON object whose numbers all read as numbers; wh rounds kWh * 1000 half up.
METER_READINGS_SQL = f"""
WITH msgs AS (
  SELECT DISTINCT "topic", "partition", "offset", "timestamp", decode("key") AS k, decode("value") AS v
  FROM device_feed
), env AS (
  SELECT "partition", "offset", "timestamp" AS ts,
    CASE WHEN k IS NOT NULL AND json_valid(k) THEN
      CASE WHEN json_type(k) = 'OBJECT' AND json_type(k, '$.payload') = 'VARCHAR'
           THEN json_extract_string(k, '$.payload') END END AS device_topic,
    CASE WHEN v IS NOT NULL AND json_valid(v) THEN
      json_type(v) = 'OBJECT' AND coalesce(json_type(v, '$.payload'), 'NULL') IN ('VARCHAR', 'NULL')
      ELSE false END AS value_valid,
    CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
         THEN json_extract_string(v, '$.payload') END AS p
  FROM msgs
), routed AS (
  SELECT * FROM env
  WHERE device_topic IS NOT NULL AND value_valid AND NOT starts_with(device_topic, 'zigbee2mqtt/temp')
    AND starts_with(device_topic, 'zigbee2mqtt/linky')
    AND p IS NOT NULL AND json_valid(p)
), valid AS (
  SELECT * FROM routed WHERE json_type(p) = 'OBJECT' AND {_METER_OK}
), decoded AS (
  SELECT "partition", "offset", ts, device_topic, json_extract_string(p, '$.meter_serial_number') AS meter,
    {_number_sql("$.current_summ_delivered")} AS kwh, {_number_sql("$.apparent_power")} AS apparent_power
  FROM valid
)
SELECT *, CASE WHEN isfinite(kwh * 1000.0) THEN
    CAST(floor(kwh * 1000.0) + CASE WHEN kwh * 1000.0 - floor(kwh * 1000.0) >= 0.5 THEN 1 ELSE 0 END AS BIGINT)
  END AS wh
FROM decoded
"""

POWER_ROLLUP_SQL = f"""
SELECT timezone('UTC', max(ts)) AS observed_at, max(wh) AS current_summ_delivered,
  max(wh) - min(wh) AS power_consumed, avg(apparent_power) AS apparent_power
FROM ({METER_READINGS_SQL}) GROUP BY epoch_ms(ts) // 600000
"""

POWER_PER_METER_SQL = f"""
SELECT meter, make_timestamp((epoch_ms(ts) // 600000) * 600000 * 1000) AS window_start,
  timezone('UTC', max(ts)) AS observed_at, max(wh) AS current_summ_delivered,
  max(wh) - min(wh) AS power_consumed, avg(apparent_power) AS apparent_power
FROM ({METER_READINGS_SQL}) GROUP BY meter, epoch_ms(ts) // 600000
"""

KWH_TO_WH_SQL = f"""
SELECT "partition", "offset", kwh AS current_summ_delivered, wh FROM ({METER_READINGS_SQL})
"""

WINDOW_AGGREGATE_SQL = f"""
SELECT make_timestamp((epoch_ms(ts) // 600000) * 600000 * 1000) AS window_start,
  make_timestamp((epoch_ms(ts) // 600000 + 1) * 600000 * 1000) AS window_end, count(*) AS readings,
  timezone('UTC', max(ts)) AS observed_at, max(wh) AS current_summ_delivered,
  max(wh) - min(wh) AS power_consumed, avg(apparent_power) AS apparent_power
FROM ({METER_READINGS_SQL}) GROUP BY epoch_ms(ts) // 600000
"""

CLOSED_WINDOWS_SQL = f"""
WITH r AS ({METER_READINGS_SQL})
SELECT timezone('UTC', max(ts)) AS observed_at, max(wh) AS current_summ_delivered,
  max(wh) - min(wh) AS power_consumed, avg(apparent_power) AS apparent_power
FROM r GROUP BY epoch_ms(ts) // 600000
HAVING (epoch_ms(ts) // 600000 + 1) * 600000 <= (SELECT epoch_ms(max(ts)) FROM r)
"""
