"""One narrow, classified row per feed message, from which every output of a run is taken.

Jobs that write several outputs from one feed (table rows, the quarantine, the
republished meter topic) classify and decode the feed once into this table,
checkpoint it, and write each output from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.json_codec import encode_json
from hearth.functions.scalars import kwh_to_wh, utc_day
from hearth.operators.readings import METER_FIELDS, TEMPERATURE_FIELDS
from hearth.operators.validation import classify, enforce
from hearth.sources.feed import METER_TOPIC, TEMPERATURE_TOPIC

TEMPERATURE_COLUMNS = ("battery", "humidity", "temperature", "linkquality", "voltage")


def classified_narrow(raw: DataFrame, on_error: str = "fail", records: bool = False) -> DataFrame:
    """One row per message with its route, reason and the decoded fields the outputs need.

    Raw key and value bytes are kept only for rejected messages (for the
    quarantine). With ``records`` the whole decoded readings are kept as
    JSON text, for republishing. In fail mode a rejected message raises while
    this table is computed, before any output is written.
    """
    t, m = F.col("temperature_reading"), F.col("meter_reading")
    valid = F.col("reason").isNull()
    is_t = valid & (F.col("route") == "temperature")
    is_m = valid & (F.col("route") == "meter")
    extra = []
    if records:
        meter = F.struct(*[m[f].alias(f) for f in METER_FIELDS])
        room = F.struct(*[t[f].alias(f) for f in TEMPERATURE_FIELDS])
        extra.append(F.when(is_m, encode_json(meter)).when(is_t, encode_json(room)).alias("record"))
    return enforce(classify(raw), on_error).select(
        "topic", "partition", "offset", "timestamp", "device_topic", "route", "reason",
        F.when(is_t, F.col("room")).alias("room"),
        *[F.when(is_t, t[f]).alias(f"t_{f}") for f in TEMPERATURE_COLUMNS],
        F.when(is_m, kwh_to_wh(m.current_summ_delivered)).alias("wh"),
        F.when(is_m, m.apparent_power).alias("apparent_power"),
        *extra,
        F.when(~valid, F.col("key")).alias("key"), F.when(~valid, F.col("value")).alias("value"),
    ).dropDuplicates(schemas.MESSAGE_ID)


def temperature_table(narrow: DataFrame) -> DataFrame:
    """Rows of the temperatures table from the classified table, with message identity and day."""
    return narrow.filter(F.col("reason").isNull() & (F.col("route") == "temperature")).select(
        *schemas.MESSAGE_ID, utc_day(F.col("timestamp")).alias("day"),
        F.col("timestamp").alias("observed_at"), "room", F.col("t_battery").alias("battery"),
        F.col("t_humidity").alias("humidity"), F.col("t_temperature").alias("temperature"),
        F.col("t_linkquality").alias("link_quality"), F.col("t_voltage").alias("voltage"))


def meter_power_readings(narrow: DataFrame) -> DataFrame:
    """Meter readings (event time, wh, apparent power) from the classified table."""
    return narrow.filter(F.col("reason").isNull() & (F.col("route") == "meter")).select(
        F.col("timestamp").alias("ts"), "wh", "apparent_power")


def meter_topic_records(narrow: DataFrame, key: str) -> DataFrame:
    """Republished meter records from a table kept with ``records``; they keep the source's partition and offset."""
    return narrow.filter(F.col("reason").isNull() & (F.col("route") == "meter")).select(
        F.lit(METER_TOPIC).alias("topic"), "partition", "offset", F.lit(key).alias("key"),
        F.col("record").alias("value"), "timestamp")


def temperature_topic_records(narrow: DataFrame) -> DataFrame:
    """Republished room readings, keyed by room, from a table kept with ``records``."""
    return narrow.filter(F.col("reason").isNull() & (F.col("route") == "temperature")).select(
        F.lit(TEMPERATURE_TOPIC).alias("topic"), "partition", "offset", F.col("room").alias("key"),
        F.col("record").alias("value"), "timestamp")


def quarantine_rows(narrow: DataFrame) -> DataFrame:
    """Rejected messages with their reason and raw bytes."""
    return narrow.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "device_topic", "reason", "key", "value")
