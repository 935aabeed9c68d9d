"""Per-row column expressions: routing tests, room extraction, unit conversion, time buckets.

All are built-in Catalyst expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device-topic prefixes of the two routes, tested in this order; the first match wins.
TEMPERATURE_PREFIX = "zigbee2mqtt/temp"
METER_PREFIX = "zigbee2mqtt/linky"

# Room of a temperature topic: the text after "zigbee2mqtt/temp_" up to the next dot,
# found anywhere in the topic (unanchored); a dot must follow.
ROOM_PATTERN = r"zigbee2mqtt/temp_([^.]+)\."

# Key under which all meters are published by default: one constant series.
METER_KEY = "linky"

MINUTE_MS = 60_000


def has_prefix(text: Column, prefix: str) -> Column:
    """Case-sensitive prefix test; no trimming."""
    return text.startswith(prefix)


def route_of_topic(device_topic: Column) -> Column:
    """'temperature', 'meter' or 'dropped' from the device topic alone."""
    return (
        F.when(has_prefix(device_topic, TEMPERATURE_PREFIX), F.lit("temperature"))
        .when(has_prefix(device_topic, METER_PREFIX), F.lit("meter"))
        .otherwise(F.lit("dropped"))
    )


def room_of_topic(device_topic: Column, pattern: str = ROOM_PATTERN) -> Column:
    """Room from the device topic, or null when the pattern does not match."""
    room = F.regexp_extract(device_topic, pattern, 1)
    return F.when(room != F.lit(""), room)


def kwh_to_wh(kwh: Column) -> Column:
    """Whole Wh from a kWh index, halves rounded towards +infinity.

    x = kwh * 1000 in double precision; wh = floor(x) + 1 when x - floor(x) >= 0.5.
    Unlike ``floor(x + 0.5)`` this is exact at 0.49999999999999994. NaN, infinite
    values and those beyond a whole number of 64 bits give null.
    """
    x = kwh * F.lit(1000.0)
    x = F.when(F.abs(x) < F.lit(2.0**63), x)  # NaN is above every number
    whole = F.floor(x)
    rounded = whole + F.when(x - whole >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    return rounded.cast("bigint")


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """``ts`` rounded down to a multiple of ``minutes`` since the epoch (UTC)."""
    width = F.lit(int(minutes) * MINUTE_MS)
    return F.timestamp_millis(F.floor(F.unix_millis(ts) / width).cast("bigint") * width)


def utc_day(ts: Column) -> Column:
    """Calendar day of ``ts`` in UTC; the session time zone is pinned to UTC."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference in seconds, with millisecond precision kept as a fraction."""
    return (F.unix_millis(later) - F.unix_millis(earlier)) / F.lit(1000.0)
