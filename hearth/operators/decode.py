"""Decode routed payloads into typed temperature and meter readings.

Decoding uses the lenient rules of :mod:`hearth.functions.json_codec`; a payload
that is not a JSON object, or holds a value that cannot be coerced, is marked as
an error rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.json_codec import decode_json


def decode_temperature_payloads(routed: DataFrame) -> DataFrame:
    """Add ``temperature_reading`` and ``temperature_error`` for temperature-routed rows."""
    text = F.when(F.col("route") == "temperature", F.col("inner_payload"))
    out = decode_json(routed.withColumn("__temperature_text", text), "__temperature_text",
                      schemas.TEMPERATURE_READING, "temperature_reading")
    return out.drop("__temperature_text", "temperature_reading_object").withColumnRenamed("temperature_reading_error", "temperature_error")


def decode_meter_payloads(routed: DataFrame) -> DataFrame:
    """Add ``meter_reading`` and ``meter_error`` for meter-routed rows."""
    text = F.when(F.col("route") == "meter", F.col("inner_payload"))
    out = decode_json(routed.withColumn("__meter_text", text), "__meter_text",
                      schemas.METER_READING, "meter_reading")
    return out.drop("__meter_text", "meter_reading_object").withColumnRenamed("meter_reading_error", "meter_error")


def decode_topic_values(topic: DataFrame, typed, out: str = "reading") -> DataFrame:
    """Decode the value of every row of a republished topic (temperature, meter or power), as ``decode_json`` does."""
    return decode_json(topic.withColumn("__text", F.col("value").cast("string")), "__text", typed, out).drop("__text")
