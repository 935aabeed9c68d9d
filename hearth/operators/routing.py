"""Route messages by device-topic prefix and take the room from temperature topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.scalars import ROOM_PATTERN, room_of_topic, route_of_topic

ROUTES = ("temperature", "meter", "dropped", "error")


def with_route(unwrapped: DataFrame) -> DataFrame:
    """Add ``route``: 'error' for an invalid key or value envelope on any topic, else by prefix.

    Prefix tests are case-sensitive and see the topic untrimmed; the first match
    wins, so 'zigbee2mqtt/temperature_x' goes to temperature. Payloads play no part.
    """
    valid = F.col("key_valid") & F.col("value_valid")
    return unwrapped.withColumn(
        "route", F.when(valid, route_of_topic(F.col("device_topic"))).otherwise(F.lit("error"))
    )


def with_room(routed: DataFrame, pattern: str = ROOM_PATTERN) -> DataFrame:
    """Add ``room`` (null when the topic holds none) and ``has_room`` for temperature routes."""
    room = F.when(F.col("route") == "temperature", room_of_topic(F.col("device_topic"), pattern))
    return routed.withColumn("room", room).withColumn("has_room", F.col("room").isNotNull())
