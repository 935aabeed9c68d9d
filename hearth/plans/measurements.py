"""Values of every device without a decoder per device kind, and what fields devices send.

Devices that have no route of their own (plugs, motion sensors, the bridge) still send
JSON objects. Here any such object becomes rows of one long table, one per value.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.json_codec import holds_one_object, one_object, with_parsed
from hearth.functions.scalars import utc_day
from hearth.operators.envelopes import unwrap_envelopes
from hearth.operators.routing import with_route
from hearth.plans import tables
from hearth.session import run_folder
from hearth.sources.sinks import append_new

MEASUREMENT = ["partition", "offset", "device_topic", "observed_at", "field", "number", "text"]

# Values of an object by their path. Each step opens the objects found by the one before; a text
# has no more levels than opening braces, and steps without an open object cost nothing.
_VALUES = "ARRAY<STRUCT<field: STRING, value: VARIANT>>"
_IS_OBJECT = "schema_of_variant(x.value) LIKE 'OBJECT<%'"
_FLAT = f"""
aggregate(
  sequence(1, length(inner_payload) - length(replace(inner_payload, '{{', ''))),
  named_struct('found', CAST(array() AS {_VALUES}), 'open', array(named_struct('field', '', 'value', document))),
  (a, step) -> if(size(a.open) = 0, a, transform(
    array(flatten(transform(a.open, o -> transform(
      map_entries(try_variant_get(o.value, '$', 'map<string,variant>')),
      x -> named_struct('field', o.field || x.key, 'value', x.value))))),
    inner -> named_struct(
      'found', a.found || filter(inner, x -> NOT {_IS_OBJECT}),
      'open', transform(filter(inner, x -> {_IS_OBJECT}), x -> named_struct('field', x.field || '.', 'value', x.value)))
  )[0]),
  a -> a.found)
"""
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"

_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _documents(messages: DataFrame) -> DataFrame:
    """Unwrapped messages whose payload is one JSON object, with that object as the variant ``document``."""
    parsed = with_parsed(messages, {"__parsed": one_object(F.col("inner_payload"))})
    return parsed.filter(holds_one_object(F.col("__parsed"))).withColumn(
        "document", F.try_variant_get("__parsed", "$[0]", "variant")).drop("__parsed")


def _typed(v: Column) -> Column:
    """A value's field with its number and text, from the pair of field and variant."""
    kind, held = F.schema_of_variant(v["value"]), F.try_variant_get(v["value"], "$", "string")
    trimmed = F.trim(held)
    number = F.when(kind == "STRING", F.when(trimmed.rlike(_JSON_NUMBER), trimmed.try_cast("double"))).when(
        kind != "BOOLEAN", F.try_variant_get(v["value"], "$", "double"))
    return F.struct(v["field"].alias("field"), number.alias("number"), F.when(kind.isin("STRING", "BOOLEAN"), held).alias("text"))


def message_values(raw: DataFrame) -> DataFrame:
    """One row per message that holds an object, with every text, number and boolean in it as the array ``found``."""
    valid = _documents(unwrap_envelopes(raw).filter("key_valid AND value_valid"))
    plain = F.filter(F.expr(_FLAT), lambda v: (F.schema_of_variant(v["value"]) != "VOID") & ~F.schema_of_variant(v["value"]).like("ARRAY<%"))
    return valid.select(*schemas.MESSAGE_ID, "device_topic", F.col("timestamp").alias("observed_at"),
                        F.transform(plain, _typed).alias("found"))


def _opened(messages: DataFrame) -> DataFrame:
    others = [c for c in messages.columns if c != "found"]
    return messages.select(*others, F.posexplode("found").alias("place", "v")).select(*others, "place", "v.*")


def measurements(raw: DataFrame) -> DataFrame:
    """One row per text, number or boolean in a message's object, at any depth of nested objects.

    Beside the table's columns, ``topic`` and ``place`` (the value's number within its message)
    identify a row. Copies of a message give copies of its rows.
    """
    return _opened(message_values(raw)).select("topic", "place", *MEASUREMENT)


def append_measurements(raw: DataFrame, path: str) -> None:
    """Add the feed's values to the measurements table; those of messages already there are left out.

    Messages are compared and moved whole, and opened into one row per value where these are written.
    """
    rows = message_values(raw).withColumn("day", utc_day(F.col("observed_at")))
    append_new(rows, path, schemas.MESSAGE_ID, "day", _opened)


def device_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's values, written to a measurements table and read from there."""
    path = os.path.join(run_folder(spark, "measurements"), "measurements")
    append_measurements(tables.device_feed(spark, data_dir), path)
    return spark.read.parquet(path).select(*MEASUREMENT)


def field_profile(raw: DataFrame) -> DataFrame:
    """Per UTC day, route, top-level field and JSON type: messages, and the device topics that sent them.

    A field that the route's decoder reads but a message lacks counts under the type 'missing'.
    Copies are removed while a message is one row; counts per device come before those per field.
    """
    routed = with_route(unwrap_envelopes(raw)).filter(F.col("route").isin("temperature", "meter"))
    read = {"temperature": schemas.TEMPERATURE_READING, "meter": schemas.METER_READING}
    names = F.when(F.col("route") == "meter", F.array(*map(F.lit, read["meter"].names))).otherwise(
        F.array(*map(F.lit, read["temperature"].names)))
    kinds = F.transform_values(F.try_variant_get("document", "$", "map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    messages = _documents(routed).select(
        *schemas.MESSAGE_ID, utc_day(F.col("timestamp")).alias("day"), "route", "device_topic",
        F.map_entries(kinds).alias("held"), names.alias("names")).dropDuplicates(schemas.MESSAGE_ID)
    missing = F.transform(F.array_except("names", "held.key"), lambda n: F.struct(n.alias("key"), F.lit("MISSING").alias("value")))
    fields = messages.select("day", "route", "device_topic", "names", F.explode(F.concat("held", missing)).alias("f"))
    kind = F.col("f.value")
    json_type = F.when(kind == "MISSING", "missing").when(kind.startswith("OBJECT<"), "object").when(kind.startswith("ARRAY<"), "array")
    for name, plain in _JSON_TYPES.items():
        json_type = json_type.when(kind == name, plain)
    key = ["day", "route", "field", "json_type", "decoded"]
    per_device = fields.select(
        "day", "route", F.col("f.key").alias("field"), json_type.otherwise("number").alias("json_type"),
        F.array_contains("names", F.col("f.key")).alias("decoded"), "device_topic",
    ).groupBy(*key, "device_topic").agg(F.count(F.lit(1)).alias("messages"))
    return per_device.groupBy(*key).agg(F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("devices"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that sensors and meters send, to notice what an update renamed or dropped."""
    return field_profile(tables.device_feed(spark, data_dir))
