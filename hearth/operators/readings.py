"""Flat reading tables from the raw feed: one row per valid message, copies removed.

Copies of a message (same topic, partition, offset) are removed after decoding and
projection, so the de-duplicating shuffle carries only the narrow reading columns,
never the raw JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.scalars import kwh_to_wh
from hearth.operators.validation import routed_readings

METER_FIELDS = [f.name for f in schemas.METER_READING.fields]
TEMPERATURE_FIELDS = [f.name for f in schemas.TEMPERATURE_READING.fields]


def meter_readings(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decoded meter readings: identity, ts (the broker timestamp), device_topic, wh and every field.

    ``wh`` is the kWh index converted to whole Wh; a missing index reads as 0.
    """
    rows = routed_readings(raw, "meter", on_error)
    reading = F.col("meter_reading")
    return (
        rows.select(
            "topic", "partition", "offset", F.col("timestamp").alias("ts"), "device_topic",
            *[reading[f].alias(f) for f in METER_FIELDS],
        )
        .withColumn("wh", kwh_to_wh(F.col("current_summ_delivered")))
        .dropDuplicates(schemas.MESSAGE_ID)
    )


def temperature_readings(raw: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decoded room readings: identity, ts (the broker timestamp, never last_seen), room and fields."""
    rows = routed_readings(raw, "temperature", on_error)
    reading = F.col("temperature_reading")
    return rows.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "device_topic", "room",
        *[reading[f].alias(f) for f in TEMPERATURE_FIELDS],
    ).dropDuplicates(schemas.MESSAGE_ID)
