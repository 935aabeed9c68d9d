"""Record-at-a-time model of the feed rules, in plain Python, used as a test oracle.

It decodes each message with the standard ``json`` module and applies the lenient
coercion rules field by field, independently of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

TEMP_DEVICE = {
    "applicationVersion": "int", "dateCode": "str", "friendlyName": "str", "hardwareVersion": "int",
    "ieeeAddr": "str", "manufacturerID": "int", "manufacturerName": "str", "model": "str",
    "networkAddress": "int", "powerSource": "str", "stackVersion": "int", "type": "str", "zclVersion": "int",
}
TEMPERATURE = {
    "battery": "int", "device": TEMP_DEVICE, "humidity": "float", "last_seen": "date",
    "linkquality": "int", "temperature": "float", "voltage": "int",
}
METER_DEVICE = {
    "applicationVersion": "float", "manufacturerName": "str", "dateCode": "str", "manufacturerID": "float",
    "powerSource": "str", "type": "str", "networkAddress": "float", "stackVersion": "float", "ieeeAddr": "str",
    "zclVersion": "float", "hardwareVersion": "float", "model": "str", "softwareBuildID": "str",
    "friendlyName": "str",
}
METER = {
    "apparent_power": "float", "last_seen": "str", "rms_current": "int", "MOTDETAT": "str",
    "update": {"latest_version": "float", "installed_version": "float", "state": "str"},
    "active_register_tier_delivered": "str", "rms_current_max": "float", "mot_d_etat": "str",
    "current_tarif": "str", "linkquality": "float", "current_summ_delivered": "float", "device": METER_DEVICE,
    "available_power": "float", "update_available": "str", "meter_serial_number": "str", "warn_d_p_s": "float",
}
POWER = {"currentSummDeliveredWh": "long", "powerConsumedWh": "long", "apparentPower": "float"}


class Bad(Exception):
    pass


BLANKS = "".join(map(chr, range(33)))
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?(INF|Infinity)")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)? ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?")


def coerce(v, kind):
    if isinstance(kind, dict):
        if v is None:
            return None
        if not isinstance(v, dict):
            raise Bad()
        return decode_obj(v, kind)
    if isinstance(v, (dict, list)):
        raise Bad()
    if kind == "str":
        return {True: "true", False: "false"}[v] if isinstance(v, bool) else None if v is None else str(v)
    if isinstance(v, bool):
        raise Bad()
    text = v.strip(BLANKS) if isinstance(v, str) else v
    if text is None or text == "":
        return {"float": 0.0, "date": None}.get(kind, 0)
    if kind == "float":
        if isinstance(text, str) and not NUMBER.fullmatch(text):
            raise Bad()
        return float(text.replace("INF", "inf") if isinstance(text, str) else text)
    if kind == "date":
        if isinstance(text, int) or isinstance(text, str) and re.fullmatch(r"[+-]?[0-9]+", text):
            millis = int(text)
            return EPOCH + dt.timedelta(milliseconds=millis) if -62_135_596_800_000 <= millis < 253_402_300_800_000 else None
        if isinstance(text, float) or not ISO_DATE.fullmatch(text):
            raise Bad()
        try:
            t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            raise Bad()
        return (t if t.tzinfo else t.replace(tzinfo=UTC)).astimezone(UTC)
    if isinstance(text, str) and not re.fullmatch(r"[+-]?[0-9]+", text) or isinstance(text, float) and not math.isfinite(text):
        raise Bad()
    limit = 2**31 if kind == "int" else 2**63
    if not -limit <= int(text) < limit:
        raise Bad()
    return int(text)


def decode_obj(o, spec):
    return {name: coerce(o.get(name), kind) for name, kind in spec.items()}


def decode_text(text, spec):
    """Decoded record, or raise Bad when the text is not a valid record."""
    if text is None:
        raise Bad()
    try:
        o = json.loads(text)
    except ValueError:
        raise Bad()
    if not isinstance(o, dict):
        raise Bad()
    return decode_obj(o, spec)


def envelope(b):
    """(valid, payload) of an envelope's bytes."""
    if b is None:
        return False, None
    try:
        o = json.loads(b.decode("utf-8"))
    except ValueError:
        return False, None
    if not isinstance(o, dict):
        return False, None
    p = o.get("payload")
    if p is not None and not isinstance(p, str):
        return False, None
    return True, p


def kwh_to_wh(kwh):
    x = kwh * 1000.0
    if math.isnan(x) or math.isinf(x):
        return None
    f = math.floor(x)
    return int(f + (1 if x - f >= 0.5 else 0))


def room_of(topic):
    m = re.search(r"zigbee2mqtt/temp_([^.]+)\.", topic)
    return m.group(1) if m else None


def load(path):
    """Rows of a broker-layout Parquet table as dicts, copies of a message removed."""
    con = duckdb.connect()
    rows = con.execute(
        f"""select key, value, topic, "partition", "offset", "timestamp" from read_parquet('{path}')"""
    ).fetchall()
    seen, out = set(), []
    for k, v, topic, part, off, ts in rows:
        ident = (topic, part, off)
        if ident in seen:
            continue
        seen.add(ident)
        out.append({"key": k, "value": v, "topic": topic, "partition": part, "offset": off,
                    "timestamp": ts.astimezone(UTC)})
    return out


def classify(msg):
    """(route, reason, device_topic, room, decoded record) of one feed message."""
    kv, topic = envelope(msg["key"])
    if msg["key"] is None:
        return "error", "null_key", None, None, None
    if not kv or topic is None:
        return "error", "bad_key", None, None, None
    vv, inner = envelope(msg["value"])
    if not vv:
        return "error", "bad_envelope", topic, None, None
    if topic.startswith("zigbee2mqtt/temp"):
        room = room_of(topic)
        if room is None:
            return "temperature", "no_room", topic, None, None
        try:
            return "temperature", None, topic, room, decode_text(inner, TEMPERATURE)
        except Bad:
            return "temperature", "bad_payload", topic, room, None
    if topic.startswith("zigbee2mqtt/linky"):
        try:
            return "meter", None, topic, None, decode_text(inner, METER)
        except Bad:
            return "meter", "bad_payload", topic, None, None
    return "dropped", None, topic, None, None


def meter_readings(messages):
    out = []
    for m in messages:
        route, reason, topic, _, rec = classify(m)
        if route == "meter" and reason is None:
            out.append(dict(rec, partition=m["partition"], offset=m["offset"], ts=m["timestamp"],
                            device_topic=topic, wh=kwh_to_wh(rec["current_summ_delivered"])))
    return out


def temperature_readings(messages):
    out = []
    for m in messages:
        route, reason, topic, room, rec = classify(m)
        if route == "temperature" and reason is None:
            out.append(dict(rec, partition=m["partition"], offset=m["offset"], ts=m["timestamp"],
                            device_topic=topic, room=room))
    return out


def window_start(ts, minutes=10):
    ms = int((ts - EPOCH) / dt.timedelta(milliseconds=1))
    width = minutes * 60_000
    return EPOCH + dt.timedelta(milliseconds=(ms // width) * width)


def power_windows(readings, key=lambda r: None, minutes=10):
    groups = {}
    for r in readings:
        groups.setdefault((key(r), window_start(r["ts"], minutes)), []).append(r)
    out = {}
    for (k, w), rs in groups.items():
        whs = [r["wh"] for r in rs]
        out[(k, w)] = {
            "readings": len(rs),
            "observed_at": max(r["ts"] for r in rs),
            "current_summ_delivered": max(whs),
            "power_consumed": max(whs) - min(whs),
            "apparent_power": sum(r["apparent_power"] for r in rs) / len(rs),
        }
    return out
