"""Which payloads and envelopes count as readable. All payloads are made up for the test."""

import datetime as dt

import pytest

from hearth.operators.validation import classify
from tests.feedrows import feed, key_envelope, message, value_envelope

ROOM, METER = "zigbee2mqtt/temp_hall.state", "zigbee2mqtt/linky"

INVALID = [
    (ROOM, '{"battery":97} and more'),
    (ROOM, '{"battery":97}{"battery":98}'),
    (ROOM, '{"battery":97},{"battery":98}'),
    (ROOM, '{"battery":97}],[{"battery":98}'),
    (ROOM, '[{"battery":97}]'),
    (ROOM, '{"battery":"97.9"}'),
    (ROOM, '{"battery":3000000000}'),
    (ROOM, '{"battery":true}'),
    (ROOM, '{"temperature":"21.5d"}'),
    (ROOM, '{"temperature":"0x1p3"}'),
    (ROOM, '{"temperature":{"value":21.5}}'),
    (ROOM, '{"device":"plug"}'),
    (ROOM, '{"device":[1]}'),
    (ROOM, '{"device":{"model":["a"]}}'),
    (ROOM, '{"device":{"model":{"a":1}}}'),
    (ROOM, '{"last_seen":"12:30"}'),
    (ROOM, '{"last_seen":"soon"}'),
    (ROOM, '{"last_seen":true}'),
    (ROOM, '{"temperature":NaN}'),
    (ROOM, ""),
    (METER, '{"current_tarif":{"a":1}}'),
    (METER, '{"meter_serial_number":[1]}'),
    (METER, '{"rms_current":"1.5"}'),
    (METER, "online"),
]

VALID = [
    (ROOM, '{"battery":97.9}', "battery", 97),
    (ROOM, '{"battery":" 97 "}', "battery", 97),
    (ROOM, '{"battery":" "}', "battery", 0),
    (ROOM, '{"battery":1,"battery":2}', "battery", 2),
    (ROOM, '\r\n {"temperature":"21.5"}\t\n', "temperature", 21.5),
    (ROOM, '{"temperature":"-1e1"}', "temperature", -10.0),
    (ROOM, '{"last_seen":"1738540800000"}', "last_seen", dt.datetime(2025, 2, 3)),
    (ROOM, '{"last_seen":"2025-02-03T01:00:00+0100"}', "last_seen", dt.datetime(2025, 2, 3)),
    (ROOM, '{"last_seen":99999999999999999999}', "last_seen", None),
    (ROOM, '{"last_seen":""}', "last_seen", None),
    (METER, '{"current_tarif":"{not an object"}', "current_tarif", "{not an object"),
    (METER, '{"current_tarif":"[1]","update":null}', "current_tarif", "[1]"),
    (METER, '{"update_available":true}', "update_available", "true"),
    (METER, '{"meter_serial_number":123456789012}', "meter_serial_number", "123456789012"),
    (METER, '{"last_seen":"12:30"}', "last_seen", "12:30"),
    (METER, '{"state":"online"}', "current_summ_delivered", 0.0),
    (METER, '{"rms_current_max":"INF"}', "rms_current_max", float("inf")),
]


def test_invalid_payloads(spark):
    rows = [message(topic, payload, i) for i, (topic, payload) in enumerate(INVALID)]
    reasons = {r.offset: r.reason for r in classify(feed(spark, rows)).collect()}
    assert [p for i, (_, p) in enumerate(INVALID) if reasons[i] != "bad_payload"] == []


def test_valid_payloads(spark):
    rows = [message(topic, payload, i) for i, (topic, payload, _, _) in enumerate(VALID)]
    got = {r.offset: r for r in classify(feed(spark, rows)).collect()}
    for i, (topic, payload, field, value) in enumerate(VALID):
        reading = got[i]["temperature_reading" if topic == ROOM else "meter_reading"]
        assert got[i].reason is None and reading[field] == value, payload


@pytest.mark.parametrize("end", [b"\n", b"\r\n", b" \t\n"])
def test_white_space_around_envelopes(spark, end):
    row = message(ROOM, None, 0, raw_key=end + key_envelope(ROOM) + end, raw_value=value_envelope({"battery": 1}) + end)
    assert classify(feed(spark, [row])).first().reason is None
