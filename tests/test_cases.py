"""Hand-worked cases for routing, decoding, rounding, windows, lateness and de-duplication."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hearth.functions.scalars import kwh_to_wh
from hearth.operators.dedup import keep_changed
from hearth.operators.lateness import with_lateness
from hearth.operators.readings import meter_readings, temperature_readings
from hearth.operators.validation import classify, rejected
from hearth.operators.windows import aggregate_windows, closed_only, power_rows
from tests.feedrows import at, feed, message, meter

TEMP = "zigbee2mqtt/temp_kitchen.state"
LINKY = "zigbee2mqtt/linky"


def by_offset(df, *cols):
    return {r["offset"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_routes_rooms_and_reasons(spark):
    good = {"battery": 97, "humidity": 48.5, "temperature": 21.25, "linkquality": 120, "voltage": 2995}
    rows = [
        message("zigbee2mqtt/temp_kitchen.state", good, 0),
        message("zigbee2mqtt/temp_a/b.c.d", good, 1),
        message("zigbee2mqtt/temp_kitchen", good, 2),
        message("zigbee2mqtt/temperature.x", good, 3),
        message("zigbee2mqtt/temp_.x", good, 4),
        message("zigbee2mqtt/linky", meter(100.0, 400), 5),
        message("zigbee2mqtt/linky/availability", {"state": "online"}, 6),
        message("zigbee2mqtt/Temp_kitchen.state", "not json at all", 7),
        message("zigbee2mqtt/bridge/state", "online", 8),
        message(None, good, 9),
        message("zigbee2mqtt/bridge/state", None, 10, raw_value=b"{'schema':null,'payload':'x'}"),
        message(None, good, 11, raw_key=b'{"schema":null,"payload":null}'),
        message("zigbee2mqtt/temp_x.y", None, 12, raw_value=b'{"schema":null,"payload":"{\\"battery'),
        message("zigbee2mqtt/linky_2", "online", 13),
        message(" zigbee2mqtt/temp_kitchen.state", good, 14),
    ]
    got = by_offset(classify(feed(spark, rows)), "route", "room", "reason")
    assert got[0] == ("temperature", "kitchen", None)
    assert got[1] == ("temperature", "a/b", None)
    assert got[2] == ("temperature", None, "no_room")
    assert got[3] == ("temperature", None, "no_room")
    assert got[4] == ("temperature", None, "no_room")
    assert got[5] == ("meter", None, None)
    assert got[6] == ("meter", None, None)  # an availability object decodes to zeros
    assert got[7] == ("dropped", None, None)
    assert got[8] == ("dropped", None, None)
    assert got[9][2] == "null_key"
    assert got[10] == ("error", None, "bad_envelope")
    assert got[11][2] == "bad_key"
    assert got[12] == ("error", None, "bad_envelope")
    assert got[13] == ("meter", None, "bad_payload")
    assert got[14] == ("dropped", None, None)


@pytest.mark.parametrize("payload,expected", [
    ({}, (0, 0.0, 0.0, 0, 0, None)),
    ({"battery": 97.9}, (97, 0.0, 0.0, 0, 0, None)),
    ({"battery": "97"}, (97, 0.0, 0.0, 0, 0, None)),
    ({"battery": None}, (0, 0.0, 0.0, 0, 0, None)),
    ({"battery": ""}, (0, 0.0, 0.0, 0, 0, None)),
    ({"Battery": 5}, (0, 0.0, 0.0, 0, 0, None)),
    ({"temperature": "21.5", "humidity": 40}, (0, 40.0, 21.5, 0, 0, None)),
    ({"last_seen": 1704067200000}, (0, 0.0, 0.0, 0, 0, dt.datetime(2024, 1, 1))),
    ({"last_seen": "2024-01-01T01:00:00+01:00"}, (0, 0.0, 0.0, 0, 0, dt.datetime(2024, 1, 1))),
])
def test_temperature_decoding(spark, payload, expected):
    readings = temperature_readings(feed(spark, [message(TEMP, payload, 0)]), "quarantine").collect()
    assert len(readings) == 1
    r = readings[0]
    assert (r.battery, r.humidity, r.temperature, r.linkquality, r.voltage, r.last_seen) == expected
    assert r.device is None


@pytest.mark.parametrize("payload", [
    {"battery": "abc"}, {"battery": True}, {"battery": 3000000000}, {"device": "x"}, {"last_seen": "soon"},
    "online", "[1]", "", None, {"device": {"applicationVersion": "v2"}},
])
def test_temperature_payload_errors(spark, payload):
    df = classify(feed(spark, [message(TEMP, payload, 0)]))
    assert [r.reason for r in df.collect()] == ["bad_payload"]


def test_nested_device_is_decoded(spark):
    payload = {"device": {"ieeeAddr": "0x01", "networkAddress": "17", "applicationVersion": 2.9}}
    r = temperature_readings(feed(spark, [message(TEMP, payload, 0)]), "quarantine").collect()[0]
    assert r.device.ieeeAddr == "0x01" and r.device.networkAddress == 17 and r.device.applicationVersion == 2
    assert r.device.model is None and r.device.zclVersion == 0


def test_meter_text_fields_keep_numbers_and_booleans_as_text(spark):
    payload = meter(1.5, 10, serial=None, update_available=False, last_seen=17, meter_serial_number=123)
    r = meter_readings(feed(spark, [message(LINKY, payload, 0)]), "quarantine").collect()[0]
    assert r.update_available == "false" and r.meter_serial_number == "123" and r.last_seen == "17"


def test_kwh_to_wh_rounds_half_up(spark):
    xs = [0.5, 2.5, -0.5, -2.5, 0.49999999999999994, 1000.5, 1.0004 * 1000, 1.0006 * 1000]
    df = spark.createDataFrame([(x / 1000.0,) for x in xs] + [(float("nan"),), (float("inf"),)], "kwh double")
    got = [r.wh for r in df.select(kwh_to_wh(F.col("kwh")).alias("wh")).collect()]
    # Values of x are divided by 1000 first, so compare with x computed the same way.
    expected = []
    for x in xs:
        y = (x / 1000.0) * 1000.0
        expected.append(math.floor(y) + (1 if y - math.floor(y) >= 0.5 else 0))
    assert got[:len(xs)] == expected
    assert got[len(xs):] == [None, None]
    exact = spark.createDataFrame([(0.5,), (2.5,), (-0.5,), (-2.5,), (0.49999999999999994,), (1000.5,)], "x double")
    got = [r.wh for r in exact.select((kwh_to_wh(F.col("x") / 1000.0)).alias("wh")).collect()]
    assert got[:2] == [1, 3] and got[3] == -2


# Arrival order, time (minutes), kWh and apparent power of the lateness example.
LATE_CASE = [(0, 1, 100.00, 400), (1, 5, 100.05, 600), (2, 3, 100.02, 800), (3, 10, 100.10, 1000),
             (4, 9, 100.09, 200), (5, 31, 100.30, 300), (6, 35, 100.34, 500)]


def late_feed(spark):
    return feed(spark, [message(LINKY, meter(k, p), o, m) for o, m, k, p in LATE_CASE])


def as_rows(df):
    return sorted((r.observed_at, r.current_summ_delivered, r.power_consumed, r.apparent_power) for r in df.collect())


def test_windows_all_and_closed(spark):
    readings = meter_readings(late_feed(spark), "quarantine")
    windows = aggregate_windows(readings)
    assert as_rows(power_rows(windows)) == [(at(9), 100090, 90, 500.0), (at(10), 100100, 0, 1000.0),
                                            (at(35), 100340, 40, 400.0)]
    assert as_rows(power_rows(closed_only(windows, readings))) == [(at(9), 100090, 90, 500.0),
                                                                 (at(10), 100100, 0, 1000.0)]


def test_exact_lateness_and_no_grace_output(spark):
    readings = meter_readings(late_feed(spark), "quarantine")
    timed = with_lateness(readings)
    assert sorted(r.offset for r in timed.filter("late").collect()) == [4]
    kept = timed.filter("not late").drop("window_start", "window_end", "stream_time", "late")
    out = power_rows(closed_only(aggregate_windows(kept), readings))
    assert as_rows(out) == [(at(5), 100050, 50, 600.0), (at(10), 100100, 0, 1000.0)]


def test_lateness_with_tiny_buckets_matches(spark):
    readings = meter_readings(late_feed(spark), "quarantine")
    small = with_lateness(readings, bucket_width=2)
    assert sorted(r.offset for r in small.filter("late").collect()) == [4]


@pytest.mark.parametrize("kwhs,expected", [
    ([100.0], (100000, 0)),
    ([100.0, 100.5, 0.2], (100500, 100300)),
    ([100.0, None], (100000, 100000)),
    ([1.0004, 1.0006], (1001, 1)),
])
def test_counter_edge_cases(spark, kwhs, expected):
    rows = [message(LINKY, meter(k, 1), i, i) for i, k in enumerate(kwhs)]
    out = power_rows(aggregate_windows(meter_readings(feed(spark, rows), "quarantine"))).collect()
    assert [(r.current_summ_delivered, r.power_consumed) for r in out] == [expected]


@pytest.mark.parametrize("kwhs,kept", [
    ([1, 1, 2, 2, 1], [0, 2, 4]),
    ([1.0001, 1.0002], [0, 1]),
    ([float("nan"), float("nan")], [0]),
    ([0.0, -0.0, 0.0], [0]),
])
def test_consecutive_dedup(spark, kwhs, kept):
    # NaN is not a JSON number; it arrives as the text "NaN".
    docs = [message(LINKY, '{"current_summ_delivered": %s}' % ('"NaN"' if math.isnan(k) else repr(float(k))), i, i)
            for i, k in enumerate(kwhs)]
    readings = meter_readings(feed(spark, docs), "quarantine")
    assert sorted(r.offset for r in keep_changed(readings).collect()) == kept
    assert sorted(r.offset for r in keep_changed(readings, bucket_width=1).collect()) == kept


def test_dedup_is_per_partition_and_idempotent(spark):
    rows = [message(LINKY, meter(k), o, o, partition=p) for o, (p, k) in enumerate([(0, 1), (1, 1), (0, 1), (1, 2)])]
    readings = meter_readings(feed(spark, rows), "quarantine")
    once = keep_changed(readings)
    assert sorted(r.offset for r in once.collect()) == [0, 1, 3]
    assert sorted(r.offset for r in keep_changed(once).collect()) == [0, 1, 3]


def test_copies_count_once_and_resends_count_again(spark):
    one = message(LINKY, meter(1.0, 100), 0, 1)
    resend = message(LINKY, meter(1.0, 100), 1, 1)
    other = message(LINKY, meter(1.0, 400), 2, 2)
    out = power_rows(aggregate_windows(meter_readings(feed(spark, [one, one, resend, other]), "quarantine"))).collect()
    assert [r.apparent_power for r in out] == [200.0]


def test_fail_mode_stops_on_any_rejected_message(spark):
    rows = [message(LINKY, meter(1.0, 1), 0), message("zigbee2mqtt/bridge/state", None, 1, raw_value=b"")]
    df = meter_readings(feed(spark, rows), "fail")
    with pytest.raises(Exception, match="rejected feed message"):
        df.collect()
    assert meter_readings(feed(spark, rows), "quarantine").count() == 1
    assert [r.reason for r in rejected(feed(spark, rows)).collect()] == ["bad_envelope"]


def test_fail_mode_passes_clean_feeds(spark):
    rows = [message(LINKY, meter(1.0, 1), 0), message("zigbee2mqtt/plug", "online", 1)]
    assert meter_readings(feed(spark, rows), "fail").count() == 1
