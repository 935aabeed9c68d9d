"""Random payloads decoded by Spark agree with the record-at-a-time model, field by field."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from hearth.operators.validation import classify
from tests import model
from tests.feedrows import feed, message

numbers = st.one_of(
    st.integers(-5000, 5000), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
    st.integers(-5000, 5000).map(str), st.floats(-1e4, 1e4, allow_nan=False).map(lambda f: f"{f:.3f}"),
    st.sampled_from(["", "abc", None, True, False, [1], 3_000_000_000]),
)
texts = st.one_of(st.none(), st.text(max_size=8), st.integers(0, 99), st.booleans())
device = st.one_of(st.none(), st.sampled_from(["x", 5]),
                   st.fixed_dictionaries({}, optional={"ieeeAddr": texts, "networkAddress": numbers,
                                                       "applicationVersion": numbers, "model": texts}))
last_seen = st.one_of(st.none(), st.sampled_from(["", "soon", "2025-02-03T01:02:03.456Z",
                                                  "2024-01-01T01:00:00+01:00"]),
                      st.integers(1_600_000_000_000, 1_800_000_000_000))
temperature_payload = st.fixed_dictionaries({}, optional={
    "battery": numbers, "humidity": numbers, "temperature": numbers, "linkquality": numbers,
    "voltage": numbers, "device": device, "last_seen": last_seen, "extra": texts})
meter_payload = st.fixed_dictionaries({}, optional={
    "apparent_power": numbers, "current_summ_delivered": numbers, "rms_current": numbers,
    "meter_serial_number": texts, "current_tarif": texts, "update_available": texts,
    "update": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"state": texts, "latest_version": numbers})),
    "device": device, "warn_d_p_s": numbers})


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, dict) or isinstance(b, dict):
        return a is not None and b is not None and all(same(a[k], b.get(k)) for k in a)
    return a == b


def check(spark, topic, payloads, reading_col, spec):
    rows = [message(topic, json.dumps(p), i, i) for i, p in enumerate(payloads)]
    got = {r.offset: r for r in classify(feed(spark, rows)).collect()}
    for i, p in enumerate(payloads):
        try:
            expected = model.decode_text(json.dumps(p), spec)
        except model.Bad:
            expected = None
        r = got[i]
        if expected is None:
            assert r.reason == "bad_payload", p
            continue
        assert r.reason is None, p
        decoded = r[reading_col].asDict(recursive=True)
        for k, v in expected.items():
            g = decoded[k]
            if hasattr(v, "tzinfo") and v is not None:
                v = v.astimezone(model.UTC).replace(tzinfo=None)
            assert same(v, g) if not isinstance(v, dict) else same(v, g), (p, k, v, g)


@settings(max_examples=12, deadline=None)
@given(st.lists(temperature_payload, min_size=1, max_size=25))
def test_temperature_payloads(spark, payloads):
    check(spark, "zigbee2mqtt/temp_hall.state", payloads, "temperature_reading", model.TEMPERATURE)


@settings(max_examples=12, deadline=None)
@given(st.lists(meter_payload, min_size=1, max_size=25))
def test_meter_payloads(spark, payloads):
    check(spark, "zigbee2mqtt/linky", payloads, "meter_reading", model.METER)
