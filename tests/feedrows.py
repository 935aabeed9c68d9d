"""Build small broker-layout feeds for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from hearth import schemas

BASE = dt.datetime(2025, 2, 3, 0, 0, 0)


def at(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


def key_envelope(device_topic: str | None) -> bytes:
    return json.dumps({"schema": None, "payload": device_topic}).encode()


def value_envelope(payload) -> bytes:
    text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    return json.dumps({"schema": None, "payload": text}).encode()


def message(device_topic, payload, offset, minutes=0.0, partition=0, raw_key=None, raw_value=None):
    key = raw_key if raw_key is not None else (None if device_topic is None else key_envelope(device_topic))
    value = raw_value if raw_value is not None else value_envelope(payload)
    return (key, value, "zigbee2mqtt", partition, offset, at(minutes))


def feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED)


def meter(kwh=None, power=None, serial="M1", **extra):
    doc = dict(extra)
    if kwh is not None:
        doc["current_summ_delivered"] = kwh
    if power is not None:
        doc["apparent_power"] = power
    if serial is not None:
        doc["meter_serial_number"] = serial
    return doc
