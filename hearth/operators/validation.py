"""Classify every feed message as a valid reading, dropped, or rejected with a reason.

A message is rejected for the first reason that applies:

* ``null_key``: the key is null;
* ``bad_key``: the key is not a valid envelope with a string payload;
* ``bad_envelope``: the value envelope is invalid, on any topic, routed or not;
* ``no_room``: routed to temperature, but the topic holds no room;
* ``bad_payload``: routed to temperature or meter and the payload does not decode.

With ``on_error="fail"`` (the default, as a record-at-a-time consumer stops on
its first bad message) the route of a rejected message raises, so any job that
routes the feed stops before it commits output. With ``"quarantine"`` rejected
messages are kept out of the readings and returned by :func:`rejected`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.scalars import route_of_topic
from hearth.operators.decode import decode_meter_payloads, decode_temperature_payloads
from hearth.operators.envelopes import unwrap_envelopes, unwrap_key, unwrap_value
from hearth.operators.routing import with_room, with_route

# Rejection reasons, in the order they are tested.
REASONS = ("null_key", "bad_key", "bad_envelope", "no_room", "bad_payload")
ON_ERROR = ("fail", "quarantine")


def _check_policy(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def classify(raw: DataFrame) -> DataFrame:
    """Unwrap, route and decode every message; add ``reason`` (null for messages not rejected)."""
    routed = decode_meter_payloads(decode_temperature_payloads(with_room(with_route(unwrap_envelopes(raw)))))
    route = F.col("route")
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~F.col("key_valid"), F.lit("bad_key"))
        .when(~F.col("value_valid"), F.lit("bad_envelope"))
        .when((route == "temperature") & ~F.col("has_room"), F.lit("no_room"))
        .when((route == "temperature") & F.col("temperature_error"), F.lit("bad_payload"))
        .when((route == "meter") & F.col("meter_error"), F.lit("bad_payload"))
    )
    return routed.withColumn("reason", reason)


def enforce(classified: DataFrame, on_error: str = "fail") -> DataFrame:
    """Apply the error policy to the ``route`` column.

    In fail mode the route of a rejected message is an error raised at run time,
    so every filter on the route, which every reading extraction applies, stops
    the job. The check lives inside the routing expression itself, so no filter
    reordering can skip it.
    """
    _check_policy(on_error)
    if on_error == "quarantine":
        return classified
    message = F.concat(
        F.lit("rejected feed message partition="), F.col("partition").cast("string"),
        F.lit(" offset="), F.col("offset").cast("string"), F.lit(" reason="), F.col("reason"),
    )
    checked = F.when(F.col("reason").isNull(), F.col("route")).otherwise(F.raise_error(message).cast("string"))
    return classified.withColumn("route", checked)


def routed_readings(raw: DataFrame, route: str, on_error: str = "fail") -> DataFrame:
    """Valid messages of one route, decoded, with every rejection handled by ``on_error``."""
    _check_policy(on_error)
    if on_error == "fail":
        classified = enforce(classify(raw), on_error)
    else:
        # Only messages whose device topic has the route's prefix can be its readings, so the
        # value envelope is parsed for those alone.
        keyed = unwrap_key(raw)
        candidates = keyed.filter(route_of_topic(F.col("device_topic")) == route)
        routed = with_route(unwrap_value(candidates)).filter(F.col("route") == route)
        classified = classify_routed(routed, route)
    return classified.filter((F.col("route") == route) & F.col("reason").isNull())


def classify_routed(routed: DataFrame, route: str) -> DataFrame:
    """Room and payload checks for rows already restricted to one route."""
    routed = with_room(routed)
    if route == "temperature":
        routed = decode_temperature_payloads(routed)
        reason = F.when(~F.col("has_room"), F.lit("no_room")).when(F.col("temperature_error"), F.lit("bad_payload"))
    else:
        routed = decode_meter_payloads(routed)
        reason = F.when(F.col("meter_error"), F.lit("bad_payload"))
    return routed.withColumn("reason", reason)


def rejected(raw: DataFrame) -> DataFrame:
    """Every rejected message, once per (topic, partition, offset), with its reason and raw bytes."""
    return (
        classify(raw)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "device_topic", "reason", "key", "value")
        .dropDuplicates(["topic", "partition", "offset"])
    )
