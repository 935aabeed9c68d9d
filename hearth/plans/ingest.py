"""Ingestion of the raw device feed: unwrap, route, validate, decode and publish.

The raw feed carries every device of a home automation bridge. Temperature
sensors become rows of the ``temperatures`` table; meter messages are decoded
and republished for the power roll-up; everything else is dropped. Messages
that cannot be read are rejected with a reason and, by default, stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.json_codec import encode_json
from hearth.functions.scalars import METER_KEY, utc_hour
from hearth.operators.classified import (
    classified_narrow, meter_power_readings, meter_topic_records, quarantine_rows, temperature_table,
    temperature_topic_records)
from hearth.operators.envelopes import unwrap_envelopes
from hearth.operators.readings import METER_FIELDS, meter_readings, temperature_readings
from hearth.operators.routing import with_room, with_route
from hearth.operators.validation import rejected
from hearth.operators.windows import DEFAULT_MINUTES, aggregate_windows, closed_only, power_rows
from hearth.plans import tables
from hearth.session import checkpointed, run_folder
from hearth.sources import feed as feed_source
from hearth.sources.sinks import append_new, power_records, write_records

QUARANTINE = "quarantine"


def _distinct(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(schemas.MESSAGE_ID)


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed with key and value as UTF-8 text, one row per message."""
    return feed_source.feed_scan(tables.device_feed(spark, data_dir))


def envelopes(raw: DataFrame) -> DataFrame:
    return _distinct(unwrap_envelopes(raw).select(
        "topic", "partition", "offset", "device_topic", "key_valid", "inner_payload", "value_valid"))


def unwrap_envelopes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device topic and inner payload text of every message, with envelope validity."""
    return envelopes(tables.device_feed(spark, data_dir)).drop("topic")


def routes(raw: DataFrame) -> DataFrame:
    return _distinct(with_route(unwrap_envelopes(raw)).select(
        "topic", "partition", "offset", "timestamp", "device_topic", "route"))


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every message: temperature, meter, dropped, or error for a bad envelope."""
    return routes(tables.device_feed(spark, data_dir)).select("partition", "offset", "device_topic", "route")


def room_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room of every temperature-routed message, with has_room false where the topic holds none."""
    routed = with_room(with_route(unwrap_envelopes(tables.device_feed(spark, data_dir))))
    return _distinct(routed.filter(F.col("route") == "temperature").select(
        "topic", "partition", "offset", "device_topic", "room", "has_room")).drop("topic")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that would stop the application, with the first reason that applies."""
    return rejected(tables.device_feed(spark, data_dir)).select("partition", "offset", "device_topic", "reason")


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages counted per reason and device topic, with first and last times."""
    return rejected(tables.device_feed(spark, data_dir)).groupBy("reason", "device_topic").agg(
        F.count(F.lit(1)).alias("rejected"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def route_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour and route, to watch the traffic mix."""
    return routes(tables.device_feed(spark, data_dir)).groupBy(
        utc_hour(F.col("timestamp")).alias("hour"), "route").agg(F.count(F.lit(1)).alias("messages"))


def unrouted_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device topics that no route takes, with message counts and time span."""
    return routes(tables.device_feed(spark, data_dir)).filter(F.col("route") == "dropped").groupBy(
        "device_topic").agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"),
                            F.max("timestamp").alias("last_ts"))


def temperature_rows(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Rows of the temperatures table: one per valid room-sensor message, event time = broker time."""
    return temperature_readings(raw, on_error).select(
        F.col("ts").alias("observed_at"), "room", "battery", "humidity", "temperature",
        F.col("linkquality").alias("link_quality"), "voltage")


def temperature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures table from the raw feed, rejected messages kept aside."""
    return temperature_rows(tables.device_feed(spark, data_dir), QUARANTINE)


def run_temperature_ingest(spark: SparkSession, feed_path: str, table_path: str, quarantine_path: str,
                           on_error: str = "fail") -> None:
    """Append the feed's temperature rows to ``table_path`` and its rejected messages to quarantine.

    The feed is classified and decoded once into a checkpointed narrow table
    from which both outputs are written. In fail mode the first rejected message
    stops the job before anything is committed.
    """
    narrow = checkpointed(classified_narrow(feed_source.read_topic(spark, feed_path), on_error))
    append_new(temperature_table(narrow), table_path, schemas.MESSAGE_ID, "day")
    if on_error == QUARANTINE:
        append_new(quarantine_rows(narrow), quarantine_path, schemas.MESSAGE_ID)


def meter_records(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decoded meter readings as broker records: key 'linky', the whole reading as JSON, event time kept."""
    readings = meter_readings(raw, on_error)
    reading = F.struct(*[F.col(f) for f in METER_FIELDS])
    return readings.select(F.lit(METER_KEY).alias("key"), encode_json(reading).alias("value"),
                           F.col("ts").alias("timestamp"))


def meter_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid meter message of the raw feed republished as JSON under the constant key."""
    return meter_records(tables.device_feed(spark, data_dir), QUARANTINE)


def run_meter_normalise(spark: SparkSession, feed_path: str, topic_path: str, quarantine_path: str,
                        on_error: str = "fail") -> None:
    """Write the decoded meter topic as a folder in the broker layout, keeping event time.

    The feed is classified and decoded once; the records and the quarantine are
    written from the same checkpointed table.
    """
    narrow = checkpointed(classified_narrow(feed_source.read_topic(spark, feed_path), on_error, records=True))
    write_records(meter_topic_records(narrow, METER_KEY), topic_path)
    if on_error == QUARANTINE:
        append_new(quarantine_rows(narrow), quarantine_path, schemas.MESSAGE_ID)


def run_feed_to_topics(raw: DataFrame, folder: str, on_error: str = "fail", minutes: int = DEFAULT_MINUTES) -> None:
    """Republish the raw feed as three topics below ``folder``: room readings, meter readings and closed power windows.

    The feed is classified and decoded once. Rejected messages stop the job before
    anything is written, or go to ``folder``/quarantine. A rerun adds no record twice.
    """
    narrow = checkpointed(classified_narrow(raw, on_error, records=True))
    write_records(temperature_topic_records(narrow), f"{folder}/{feed_source.TEMPERATURE_TOPIC}")
    write_records(meter_topic_records(narrow, METER_KEY), f"{folder}/{feed_source.METER_TOPIC}")
    windows = power_rows(closed_only(aggregate_windows(meter_power_readings(narrow), minutes=minutes)))
    write_records(power_records(windows, minutes), f"{folder}/{feed_source.POWER_TOPIC}")
    if on_error == QUARANTINE:
        append_new(quarantine_rows(narrow), f"{folder}/{QUARANTINE}", schemas.MESSAGE_ID)


def feed_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed republished as three topics in a fresh folder, as read back from there."""
    folder = run_folder(spark, "topics")
    run_feed_to_topics(tables.device_feed(spark, data_dir), folder, QUARANTINE)
    names = (feed_source.TEMPERATURE_TOPIC, feed_source.METER_TOPIC, feed_source.POWER_TOPIC)
    topics = [feed_source.read_topic(spark, f"{folder}/{name}") for name in names]
    return topics[0].unionByName(topics[1]).unionByName(topics[2]).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp")


def temperature_records(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decoded room readings as broker records keyed by room, with the source event time."""
    readings = temperature_readings(raw, on_error)
    value = F.struct("battery", "device", "humidity", "last_seen", "linkquality", "temperature", "voltage")
    return readings.select(F.col("room").alias("key"), encode_json(value).alias("value"),
                           F.col("ts").alias("timestamp"))


def publish_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded temperature readings as JSON records keyed by room, as the temperature topic holds them."""
    return temperature_records(tables.device_feed(spark, data_dir), QUARANTINE)


# DuckDB SQL over the same tables stating what the routing queries return, used as test oracles.
# Each message once; envelopes valid only as strict JSON objects with a string (key) or string/null
# (value) payload; prefixes tested case-sensitively, temperature first.
MESSAGE_ROUTES_SQL = """
WITH msgs AS (
  SELECT DISTINCT "topic", "partition", "offset", "timestamp", decode("key") AS k, decode("value") AS v
  FROM device_feed
), env AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts,
    CASE WHEN k IS NOT NULL AND json_valid(k) THEN
      CASE WHEN json_type(k) = 'OBJECT' AND json_type(k, '$.payload') = 'VARCHAR'
           THEN json_extract_string(k, '$.payload') END END AS device_topic,
    CASE WHEN v IS NOT NULL AND json_valid(v) THEN
      json_type(v) = 'OBJECT' AND coalesce(json_type(v, '$.payload'), 'NULL') IN ('VARCHAR', 'NULL')
      ELSE false END AS value_valid
  FROM msgs
)
SELECT "partition", "offset", ts, device_topic,
  CASE WHEN device_topic IS NULL OR NOT value_valid THEN 'error'
       WHEN starts_with(device_topic, 'zigbee2mqtt/temp') THEN 'temperature'
       WHEN starts_with(device_topic, 'zigbee2mqtt/linky') THEN 'meter'
       ELSE 'dropped' END AS route
FROM env
"""

ROUTE_RECORDS_SQL = f"""
SELECT "partition", "offset", device_topic, route FROM ({MESSAGE_ROUTES_SQL})
"""

ROUTE_VOLUME_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, route, count(*) AS messages
FROM ({MESSAGE_ROUTES_SQL}) GROUP BY ALL
"""

UNROUTED_DEVICES_SQL = f"""
SELECT device_topic, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({MESSAGE_ROUTES_SQL}) WHERE route = 'dropped' GROUP BY device_topic
"""

FEED_SCAN_SQL = """
SELECT DISTINCT "topic", "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
  decode("key") AS key_text, decode("value") AS value_text
FROM device_feed
"""
