"""Consumers of the republished topics: temperature readings, meter readings, power results.

These read topics that the ingestion stage (or another producer) wrote, in the
broker column layout. Each message counts once per (topic, partition, offset);
a resend under a new offset is a new message, as a plain insert would count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.scalars import kwh_to_wh, utc_day
from hearth.operators.decode import decode_topic_values
from hearth.operators.readings import METER_FIELDS
from hearth.operators.windows import DEFAULT_MINUTES, aggregate_windows
from hearth.plans import tables
from hearth.plans.power import appended_power, per_meter
from hearth.session import checkpointed, run_folder
from hearth.sources.feed import METER_TOPIC, POWER_TOPIC, TEMPERATURE_TOPIC
from hearth.sources.sinks import append_new

QUARANTINE = "quarantine"


def decoded_topic(topic: DataFrame, typed, on_error: str = "fail") -> DataFrame:
    """Distinct messages of a topic with their value decoded into ``reading``.

    A value that is not a valid record stops the job in fail mode; in quarantine
    mode it is left out here and returned by :func:`rejected_messages`.
    """
    decoded = decode_topic_values(topic.dropDuplicates(schemas.MESSAGE_ID), typed)
    if on_error == "fail":
        message = F.concat(F.lit("undecodable topic message partition="), F.col("partition").cast("string"),
                           F.lit(" offset="), F.col("offset").cast("string"))
        keep = F.when(~F.col("reading_error"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
        return decoded.filter(keep)
    if on_error != QUARANTINE:
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    return decoded.filter(~F.col("reading_error"))


# How the value of each republished topic is read.
TOPIC_RECORDS = {
    TEMPERATURE_TOPIC: schemas.TEMPERATURE_READING,
    METER_TOPIC: schemas.METER_READING,
    POWER_TOPIC: schemas.POWER_MEASUREMENT,
}


def checked_topic(messages: DataFrame, name: str) -> DataFrame:
    """Distinct messages of the topic ``name`` with ``reading`` and, where they cannot be loaded, ``reason``.

    Reasons, the first that applies: null_value, bad_json (not exactly one strict JSON
    object), bad_field (a field is not of its type) and, for room readings, null_key.
    """
    own = messages.filter(F.col("topic") == name).dropDuplicates(schemas.MESSAGE_ID)
    parsed = decode_topic_values(own, TOPIC_RECORDS[name])
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("reading_object"), "bad_json")
        .when(F.col("reading_error"), "bad_field")
    )
    if name == TEMPERATURE_TOPIC:
        reason = reason.when(F.col("key").isNull(), "null_key")
    return parsed.withColumn("reason", reason).drop("reading_object", "reading_error")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages of the three republished topics that cannot be loaded, with a reason and their text."""
    text = [F.col(c).cast("string").alias(f"{c}_text") for c in ("key", "value")]
    parts = [checked_topic(messages, name).filter("reason is not null").select(
        *schemas.MESSAGE_ID, "timestamp", "reason", *text) for name in TOPIC_RECORDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def published_messages(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Messages of several tables of republished topics as one."""
    out = tables.open_table(spark, data_dir, names[0])
    for name in names[1:]:
        out = out.unionByName(tables.open_table(spark, data_dir, name))
    return out


def rejected_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the three republished topics: written to a fresh folder and read back."""
    path = f"{run_folder(spark, 'rejected')}/quarantine"
    append_new(rejected_messages(published_messages(
        spark, data_dir, tables.METER_MESSAGES, tables.TEMPERATURE_MESSAGES, tables.POWER_MESSAGES,
        tables.MIXED_MESSAGES)), path, schemas.MESSAGE_ID)
    return spark.read.parquet(path)


def load_topic(messages: DataFrame, name: str, folder: str) -> None:
    """Add the messages of the topic ``name`` to its table below ``folder``.

    Messages that cannot be loaded go to ``folder``/quarantine with their reason. Each
    (topic, partition, offset) is added once, however often the same input is loaded.
    """
    r = F.col("reading")
    table, fields = {
        TEMPERATURE_TOPIC: ("temperatures", [
            F.col("key").cast("string").alias("room"), r.battery.alias("battery"), r.humidity.alias("humidity"),
            r.temperature.alias("temperature"), r.linkquality.alias("link_quality"), r.voltage.alias("voltage")]),
        POWER_TOPIC: ("power", [
            r.currentSummDeliveredWh.alias("current_summ_delivered"), r.powerConsumedWh.alias("power_consumed"),
            r.apparentPower.alias("apparent_power")]),
    }[name]
    checked = checkpointed(checked_topic(messages, name))
    day = utc_day(F.col("timestamp")).alias("day")
    rows = checked.filter("reason is null").select(*schemas.MESSAGE_ID, F.col("timestamp").alias("observed_at"), *fields, day)
    append_new(rows, f"{folder}/{table}", schemas.MESSAGE_ID, "day")
    bad = checked.filter("reason is not null").select(*schemas.MESSAGE_ID, "timestamp", "reason", "key", "value", day)
    append_new(bad, f"{folder}/{QUARANTINE}", schemas.MESSAGE_ID, "day")


def load_topics(messages: DataFrame, folder: str) -> None:
    """Load the temperature and power topics among ``messages`` into their tables, as :func:`load_topic` does."""
    for name in (TEMPERATURE_TOPIC, POWER_TOPIC):
        load_topic(messages, name, folder)


def topics_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature and power topics loaded into fresh tables, as read back from there."""
    folder = run_folder(spark, "tables")
    load_topics(published_messages(spark, data_dir, tables.TEMPERATURE_MESSAGES, tables.POWER_MESSAGES, tables.MIXED_MESSAGES), folder)
    loaded = [spark.read.parquet(f"{folder}/{name}").withColumn("target", F.lit(name)) for name in ("temperatures", "power")]
    return loaded[0].unionByName(loaded[1], allowMissingColumns=True).select(
        "target", "partition", "offset", "observed_at", "room", "battery", "humidity", "temperature", "link_quality",
        "voltage", "current_summ_delivered", "power_consumed", "apparent_power")


def temperature_table_rows(topic: DataFrame, on_error: str = "fail") -> DataFrame:
    """Rows of the temperatures table from the temperature topic: room = key text."""
    r = F.col("reading")
    return decoded_topic(topic, schemas.TEMPERATURE_READING, on_error).select(
        F.col("timestamp").alias("observed_at"), F.col("key").cast("string").alias("room"),
        r.battery.alias("battery"), r.humidity.alias("humidity"), r.temperature.alias("temperature"),
        r.linkquality.alias("link_quality"), r.voltage.alias("voltage"))


def temperature_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures table loaded from the republished temperature topic."""
    return temperature_table_rows(tables.temperature_messages(spark, data_dir), QUARANTINE)


def power_table_rows(topic: DataFrame, on_error: str = "fail") -> DataFrame:
    """Rows of the power table from the power topic; the key (meter) is dropped."""
    r = F.col("reading")
    return decoded_topic(topic, schemas.POWER_MEASUREMENT, on_error).select(
        F.col("timestamp").alias("observed_at"), r.currentSummDeliveredWh.alias("current_summ_delivered"),
        r.powerConsumedWh.alias("power_consumed"), r.apparentPower.alias("apparent_power"))


def power_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The power table loaded from the published power topic, one row per message."""
    return power_table_rows(tables.power_messages(spark, data_dir), QUARANTINE)


def topic_meter_readings(topic: DataFrame, on_error: str = "fail") -> DataFrame:
    """Meter readings of the decoded meter topic: identity, ts, wh and every reading field."""
    r = F.col("reading")
    return decoded_topic(topic, schemas.METER_READING, on_error).select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        *[r[f].alias(f) for f in METER_FIELDS]).withColumn("wh", kwh_to_wh(F.col("current_summ_delivered")))


def power_rollup_from_topic(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """The power table filled from the decoded meter topic, all meters as one series (the key is ignored)."""
    readings = topic_meter_readings(tables.meter_messages(spark, data_dir), QUARANTINE)
    return appended_power(spark, aggregate_windows(readings, minutes=minutes))


def power_per_meter_from_topic(spark: SparkSession, data_dir: str, minutes: int = DEFAULT_MINUTES) -> DataFrame:
    """Per-meter power rows from the meter topic, telling meters apart by serial number."""
    return per_meter(topic_meter_readings(tables.meter_messages(spark, data_dir), QUARANTINE), minutes)


def room_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature and humidity statistics per room from the temperature topic."""
    rows = temperature_consumer(spark, data_dir)
    return rows.groupBy("room", utc_day(F.col("observed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("mean_temperature"),
        F.avg("humidity").alias("mean_humidity"))


def meter_topic_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter readings whose count differs between the raw feed and the republished meter topic.

    Both sides are tagged and unioned, then counted per reading tuple in one
    aggregation, so no join is needed and null fields group together.
    """
    from hearth.operators.readings import meter_readings

    match = ["meter_serial_number", "current_summ_delivered", "apparent_power", "ts"]
    feed = meter_readings(tables.device_feed(spark, data_dir), QUARANTINE).select(
        *match, F.lit(1).alias("in_feed"), F.lit(0).alias("in_topic"))
    topic = topic_meter_readings(tables.meter_messages(spark, data_dir), QUARANTINE).select(
        *match, F.lit(0).alias("in_feed"), F.lit(1).alias("in_topic"))
    counts = feed.unionByName(topic).groupBy(*match).agg(
        F.sum("in_feed").cast("bigint").alias("feed_count"), F.sum("in_topic").cast("bigint").alias("topic_count"))
    return counts.filter(F.col("feed_count") != F.col("topic_count"))


# DuckDB SQL stating what the power consumer returns (missing or null numbers read as 0).
POWER_CONSUMER_SQL = """
WITH msgs AS (SELECT DISTINCT "topic", "partition", "offset", "timestamp", decode("value") AS v FROM power_messages)
SELECT timezone('UTC', "timestamp") AS observed_at,
  coalesce(CAST(json_extract(v, '$.currentSummDeliveredWh') AS BIGINT), 0) AS current_summ_delivered,
  coalesce(CAST(json_extract(v, '$.powerConsumedWh') AS BIGINT), 0) AS power_consumed,
  coalesce(CAST(json_extract(v, '$.apparentPower') AS DOUBLE), 0) AS apparent_power
FROM msgs
"""
