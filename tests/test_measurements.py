"""Device values, field profile, device history and load curve against plain Python. All rows are made up."""

import datetime as dt
import itertools
import json
import random
import re
from collections import Counter, defaultdict

import pytest

from hearth import schemas
from hearth.plans import energy, measurements
from hearth.streaming import device_state
from tests.conftest import data_dir
from tests.feedrows import at, feed, message, meter

NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)


def document(text):
    def fail(_):
        raise ValueError

    try:
        found = json.loads(text, parse_constant=fail) if text else None
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def leaves(value, path=""):
    for name, v in value.items():
        if isinstance(v, dict):
            yield from leaves(v, f"{path}{name}.")
        elif isinstance(v, str):
            held = v.strip(" ")
            yield path + name, float(held) if NUMBER.fullmatch(held) else None, v
        elif isinstance(v, bool):
            yield path + name, None, str(v).lower()
        elif isinstance(v, (int, float)):
            yield path + name, float(v), None


ODD = [
    {"a": 1, "b": {"c": " 97 ", "d": {"e": True, "f": None, "g": [{"h": 1}], "i": {}}}, "é.x": "021", "big": 12345678901234567890123},
    {"a": "1e3", "b": "", "c": -0.5, "d": "\t7"}, {}, "online", [1], "", None, '{"a":1,"a":2}', '{"a":1} x', "{'a':1}",
    json.dumps({"deep": 1}).replace("1", '{"x":' * 40 + "1" + "}" * 40),
]


def odd_messages():
    rows = [message(f"zigbee2mqtt/plug{i % 3}", payload, i, minutes=i % 4) for i, payload in enumerate(ODD)]
    return rows + rows[:3] + [message(None, {"a": 1}, 90), message("zigbee2mqtt/x", None, 91, raw_value=b"{")]


def expected_values(rows):
    want = []
    for (_, partition, offset), (key, value, when) in {(r[2], r[3], r[4]): (r[0], r[1], r[5]) for r in rows}.items():
        topic, inner = (document(x.decode()) if x else None for x in (key, value))
        found = document(inner["payload"]) if topic and inner else None
        want += [(partition, offset, topic["payload"], when, *leaf) for leaf in leaves(found or {})]
    return want


def test_values_at_any_depth_and_reruns(spark, tmp_path):
    rows, path = odd_messages(), str(tmp_path / "table")
    for part in (rows[:6], rows, rows[4:]):
        measurements.append_measurements(feed(spark, part), path)
    got = spark.read.parquet(path).select(measurements.MEASUREMENT).collect()
    assert Counter(map(tuple, got)) == Counter(expected_values(rows))
    assert any(r.field.count(".") == 40 for r in got)


@pytest.mark.parametrize("merge_every", [2, 32])
def test_state_is_the_same_for_any_order_and_batching(spark, tmp_path, merge_every):
    rnd = random.Random(3)
    rows = odd_messages() + [
        message(f"zigbee2mqtt/plug{rnd.randrange(3)}", {rnd.choice("abc"): rnd.choice([rnd.randrange(9), "x", None])}, 100 + i, rnd.randrange(40), i % 2)
        for i in range(80)
    ]
    want = {}
    for partition, offset, topic, when, field, number, text in expected_values(rows):
        want[topic, field] = max(want.get((topic, field), ((dt.datetime.min,),)), ((when, partition, offset), number, text), key=lambda v: v[0])
    rnd.shuffle(rows)
    source, path, checkpoint = (str(tmp_path / x) for x in ("feed", "state", "checkpoint"))
    for k in range(0, len(rows), 20):
        feed(spark, rows[k : k + 20]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.FEED).option("maxFilesPerTrigger", 1).parquet(source)
        device_state.start_device_state(stream, path, checkpoint, merge_every).awaitTermination()
    got = {(r.device_topic, r.field): tuple(r)[2:] for r in device_state.read_device_state(spark, path, merge_every).collect()}
    assert got == {k: (place[0], number, text) for k, (place, number, text) in want.items()}


def json_type(value):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return kinds.get(type(value), "number")


def test_field_profile(spark, data_root):
    folder = data_dir(data_root, "sf0.001")
    read = {"temp": ("temperature", schemas.TEMPERATURE_READING.names), "linky": ("meter", schemas.METER_READING.names)}
    messages, devices, inputs = Counter(), defaultdict(set), Counter()
    extra = [message("zigbee2mqtt/temp_a", {"battery": [1], "x": {}, "voltage": False}, 10**9), message("zigbee2mqtt/linky", {"x": 1.5}, 10**9 + 1)]
    raw = measurements.tables.device_feed(spark, folder)
    for r in {(r[2], r[3], r[4]): r for r in [*map(tuple, raw.collect()), *extra]}.values():
        key, value = (document(x.decode()) if x else None for x in r[:2])
        topic = key.get("payload") if key else None
        route = next((v for k, v in read.items() if isinstance(topic, str) and topic.startswith(f"zigbee2mqtt/{k}")), None)
        found = document(value.get("payload")) if route and value else None
        if found is None:
            continue
        inputs[r[5].date(), route[0]] += 1
        kinds = {name: "missing" for name in route[1]} | {k: json_type(v) for k, v in found.items()}
        for name, kind in kinds.items():
            at_key = (r[5].date(), route[0], name, kind, name in route[1])
            messages[at_key] += 1
            devices[at_key].add(topic)
    got = measurements.field_profile(raw.unionByName(feed(spark, extra))).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {k: (n, len(devices[k])) for k, n in messages.items()}
    sums = Counter()
    for r in got:
        if r.decoded:
            sums[r.day, r.route, r.field] += r.messages
    assert all(n == inputs[day, route] for (day, route, _), n in sums.items())


def test_load_curve_holds_all_energy(spark):
    rnd = random.Random(5)
    rows = [("x", at(5), 1000), ("x", at(20), 1030), ("one", at(10), 7)]
    for m in ("a", "b"):
        wh = 0
        for _ in range(60):
            wh = 5 if rnd.random() < 0.05 else wh + rnd.randrange(50)
            rows.append((m, at(rnd.choice([rnd.randrange(2000), 10 * rnd.randrange(200)])), wh))
    got = defaultdict(dict)
    for r in energy.load_curve(spark.createDataFrame(rows, "meter string, ts timestamp, wh long")).collect():
        got[r.meter][r.window_start] = (r.energy_wh, r.readings)
    assert [got["x"][at(t)] for t in (0, 10, 20)] == [(pytest.approx(10), 1), (pytest.approx(20), 0), (0, 1)] and got["one"] == {at(10): (0, 1)}
    for m, curve in got.items():
        own = {}
        for name, ts, wh in rows:
            if name == m:
                own[ts] = max(wh, own.get(ts, 0))
        own = sorted(own.items())
        assert sum(e for e, _ in curve.values()) == pytest.approx(sum(max(0, b[1] - a[1]) for a, b in zip(own, own[1:])))
        assert sum(n for _, n in curve.values()) == len(own)
        assert len(curve) == (max(curve) - min(curve)) / dt.timedelta(minutes=10) + 1


def test_messages_are_moved_whole(spark, tmp_path, monkeypatch):
    moved, append_new = [], measurements.append_new
    monkeypatch.setattr(measurements, "append_new", lambda rows, *rest: moved.append(rows.count()) or append_new(rows, *rest))
    rows = [message("zigbee2mqtt/plug", json.dumps({"a": 1, "b": {"c": "x", "d": [1]}, "e": True}), i % 5) for i in range(10)]
    for _ in range(2):
        measurements.append_measurements(feed(spark, rows), str(tmp_path / "values"))
    assert moved == [10, 10]
    assert spark.read.parquet(str(tmp_path / "values")).count() == 5 * 3
