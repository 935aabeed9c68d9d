"""Published topics read back by the consumers give the rows they were published from."""

import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from hearth.functions.scalars import kwh_to_wh
from hearth.operators.envelopes import unwrap_envelopes
from hearth.plans import ingest, power, tables, topics
from hearth.sources.feed import read_topic
from tests.conftest import data_dir


def bag(df, cols):
    def norm(v):
        if isinstance(v, float):
            return float(f"{v:.10g}")
        return v
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_written_topics_give_the_rows_they_came_from(spark, data_root, tmp_path):
    d = data_dir(data_root, "sf0.01")
    feed = tables.device_feed(spark, d)
    for _ in range(2):  # the second run adds nothing
        ingest.run_feed_to_topics(feed, str(tmp_path), "quarantine")
    read = lambda name: read_topic(spark, str(tmp_path / name))
    for back, direct in (
        (topics.temperature_table_rows(read("sensors-temperatures")), ingest.temperature_ingest(spark, d)),
        (power.rollup(topics.topic_meter_readings(read("sensors-linky"))), power.power_rollup(spark, d)),
        (topics.power_table_rows(read("sensors-power")), power.closed_windows(spark, d)),
    ):
        assert bag(back, back.columns) == bag(direct, back.columns)


def test_loading_topics_twice_changes_nothing(spark, tmp_path):
    # Made-up messages, some of them deliberately broken.
    at = dt.datetime(2025, 2, 3, 12)
    good, power_value = '{"battery":"9","temperature":1.5}', '{"currentSummDeliveredWh":5}'
    rows = [("sensors-temperatures", 0, k, key, value, at + dt.timedelta(days=k)) for k, (key, value) in enumerate(
        [("a", good), ("a", None), (None, good), ("a", good + " x"), ("a", '{"battery":{}}'), (None, "")])]
    rows += [("sensors-power", 0, 0, None, power_value, at), ("sensors-power", 0, 0, None, power_value, at), ("other", 0, 0, "k", "v", at)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    messages = messages.withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
    for _ in range(2):
        topics.load_topics(messages, str(tmp_path))
    assert [r.offset for r in spark.read.parquet(str(tmp_path / "temperatures")).collect()] == [0]
    assert [r.current_summ_delivered for r in spark.read.parquet(str(tmp_path / "power")).collect()] == [5]
    bad = {r.offset: r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert bad == {1: "null_value", 2: "null_key", 3: "bad_json", 4: "bad_field", 5: "bad_json"}


def test_envelopes_and_extreme_numbers(spark):
    # Made-up envelopes: payload types, text behind the object, and numbers beyond 64 bits.
    cases = ['{"payload":5}', '{"payload":true}', '{"payload":{"a":1}}', '{"payload":"t"} x', '{"payload":"t"}', '{"payload":null}']
    raw = spark.createDataFrame([(k, c, c) for k, c in enumerate(cases)], "offset int, key string, value string")
    rows = unwrap_envelopes(raw).orderBy("offset").collect()
    assert [(r.key_valid, r.device_topic, r.value_valid) for r in rows] == [
        (True, "5", True), (True, "true", True), (False, None, False), (False, None, False), (True, "t", True), (False, None, True)]
    wh = spark.range(1).select(*[kwh_to_wh(F.lit(x)) for x in (9.3e15, -9.3e15, float("nan"), 1.0005)]).first()
    assert list(wh) == [None, None, None, 1001]


def test_published_temperature_json_shape(spark, data_root):
    import json

    d = data_dir(data_root, "sf0.01")
    rows = ingest.publish_temperature_readings(spark, d).limit(200).collect()
    for r in rows:
        v = json.loads(r.value)
        assert set(v) == {"battery", "device", "humidity", "last_seen", "linkquality", "temperature", "voltage"}
        if v["last_seen"] is not None:
            assert v["last_seen"].endswith("+00:00") and len(v["last_seen"]) == 29
            dt.datetime.fromisoformat(v["last_seen"])
        assert not (isinstance(v["temperature"], float) and math.isnan(v["temperature"]))
