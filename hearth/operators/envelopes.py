"""Unwrap the JSON envelopes around the key and value of raw device messages.

Key and value are both ``{"schema": ..., "payload": ...}``. The key's payload is
the device topic; the value's payload is the device document, written as a JSON
string. An envelope is valid when its text is exactly one strict JSON object whose
payload is a string, number or boolean; a value's payload may also be null or
missing. Numbers and booleans count as their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.json_codec import holds_one_object, one_object, with_parsed


def _payload(parsed: Column) -> tuple[Column, Column]:
    """Payload text of a parsed envelope, and whether the payload is no object or array."""
    payload = F.try_variant_get(parsed, "$[0].payload", "variant")
    nested = F.coalesce(F.schema_of_variant(payload).rlike("^(OBJECT|ARRAY)<"), F.lit(False))
    return F.try_variant_get(parsed, "$[0].payload", "string"), holds_one_object(parsed) & ~nested


def unwrap_envelopes(raw: DataFrame) -> DataFrame:
    """Add device_topic, key_valid, inner_payload and value_valid to broker rows.

    device_topic and inner_payload are the payload strings, unchanged, or null.
    """
    return unwrap_value(unwrap_key(raw))


def device_topics(raw: DataFrame) -> DataFrame:
    """Add ``device_topic`` from the key envelope alone, for reports that never read the value."""
    return unwrap_key(raw).drop("key_valid")


def unwrap_key(raw: DataFrame) -> DataFrame:
    """Add ``key_valid`` and ``device_topic`` from the key envelope only."""
    text, plain = _payload(F.col("__key_env"))
    return (
        with_parsed(raw, {"__key_env": one_object(F.col("key").cast("string"))})
        .withColumn("key_valid", plain & text.isNotNull())
        .withColumn("device_topic", F.when(F.col("key_valid"), text))
        .drop("__key_env")
    )


def unwrap_value(keyed: DataFrame) -> DataFrame:
    """Add ``value_valid`` and ``inner_payload`` from the value envelope, for rows already keyed."""
    text, plain = _payload(F.col("__value_env"))
    return (
        with_parsed(keyed, {"__value_env": one_object(F.col("value").cast("string"))})
        .withColumn("value_valid", plain)
        .withColumn("inner_payload", F.when(F.col("value_valid"), text))
        .drop("__value_env")
    )
