"""Streaming queries: restarts, exactly-once output and equality with the batch jobs."""

import os
import tempfile

import pytest

from hearth.operators.dedup import keep_changed
from hearth.operators.readings import meter_readings, temperature_readings
from hearth.operators.windows import aggregate_windows, closed_only, power_rows
from hearth.streaming import queries as q
from tests.feedrows import at, feed, message, meter

LINKY = "zigbee2mqtt/linky"


def flat_parts(spark, rows_per_part, folder):
    """Put each list of rows in its own Parquet file of ``folder``, named in order, one file per batch."""
    for i, rows in enumerate(rows_per_part):
        path = os.path.join(folder, f"batch-{i:03d}")
        feed(spark, rows).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(folder, f"{i:03d}-{name}"))


def run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None
    return query


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="hearth-stream-test-")


def meter_rows(n, start=0, partition=0):
    # Made-up meter readings: a rising index with repeats, one minute apart.
    return [message(LINKY, meter(100 + (i // 3) * 0.01, 100 + i), start + i, start + i, partition) for i in range(n)]


def test_power_stream_matches_batch_closed_windows_across_restart(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    parts = [meter_rows(15, 0), meter_rows(15, 15), meter_rows(12, 30)]
    flat_parts(spark, parts[:2], src)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    start = lambda: q.start_power_stream(q.stream_meter_readings(
        q.read_topic_stream(spark, src, max_files_per_trigger=1)), out, ck)
    run(start)
    # Add the last part after the stop, then restart from the checkpoint.
    path = os.path.join(workdir, "late-part")
    feed(spark, parts[2]).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), os.path.join(src, f"zz-{name}"))
    run(start)
    run(start)
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "observed_at", "current_summ_delivered", "power_consumed", "apparent_power").collect())
    readings = meter_readings(feed(spark, [r for p in parts for r in p]), "quarantine")
    batch = sorted(tuple(r) for r in power_rows(closed_only(aggregate_windows(readings), readings)).collect())
    assert streamed == batch
    assert len(streamed) == len(set(streamed))


def test_temperature_stream_is_exactly_once_with_copies(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    good = {"battery": 90, "temperature": 20.5}
    rows = [message("zigbee2mqtt/temp_hall.state", good, i, i) for i in range(6)]
    bad = [message("zigbee2mqtt/temp_hall.state", "broken", 10, 10)]
    flat_parts(spark, [rows[:4], rows[2:] + bad, rows[:1]], src)
    out, quarantine, ck = (os.path.join(workdir, d) for d in ("t", "qr", "ck"))
    start = lambda: q.start_temperature_ingest(spark, src, out, quarantine, ck, max_files_per_trigger=1)
    run(start)
    run(start)
    got = spark.read.parquet(out)
    assert got.count() == 6
    assert got.select("offset").distinct().count() == 6
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["bad_payload"]
    expected = temperature_readings(feed(spark, rows + bad), "quarantine").count()
    assert expected == 6


def test_dedup_stream_keeps_state_across_restart_and_sorts_each_batch(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    kwh = [1, 1, 2, 2, 1]
    rows = [message(LINKY, meter(k), i, i) for i, k in enumerate(kwh)]
    # First batch holds offsets 0..2 out of order; the restart brings 3 and 4.
    flat_parts(spark, [[rows[2], rows[0], rows[1]]], src)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    start = lambda: q.start_dedup_stream(q.stream_meter_readings(q.read_topic_stream(spark, src, 1)), out, ck)
    run(start)
    path = os.path.join(workdir, "more")
    feed(spark, rows[3:]).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), os.path.join(src, f"zz-{name}"))
    run(start)
    kept = sorted(r.offset for r in q.kept_readings(spark.read.parquet(out)).collect())
    assert kept == [0, 2, 4]
    batch = sorted(r.offset for r in keep_changed(meter_readings(feed(spark, rows), "quarantine")).collect())
    assert kept == batch


def test_dedup_stream_corrects_decisions_for_readings_out_of_order(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    kwh = [1, 1, 1, 2, 2, 1, 1, 3, 3, 3, 2, 2]
    rows = [message(LINKY, meter(k), i, i) for i, k in enumerate(kwh)]
    order = [[2, 3], [0, 1], [9, 11], [4, 6, 7], [5], [8, 10, 2]]  # the last batch brings a copy, too
    flat_parts(spark, [[rows[i] for i in part] for part in order], src)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    run(lambda: q.start_dedup_stream(q.stream_meter_readings(q.read_topic_stream(spark, src, 1)), out, ck))
    kept = sorted((r.offset, r.ts, r.current_summ_delivered) for r in q.kept_readings(spark.read.parquet(out)).collect())
    batch = keep_changed(meter_readings(feed(spark, rows), "quarantine")).collect()
    assert kept == sorted((r.offset, r.ts, r.current_summ_delivered) for r in batch)
    assert [k[0] for k in kept] == [0, 3, 5, 7, 10]


def test_totals_count_late_readings_of_every_micro_batch(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    # Late input is filtered with the watermark of the batch before, so late readings come
    # two batches after the one that closed their window. Only two reports are remembered.
    first = [message(LINKY, meter(100.0, 400), 0, 1), message(LINKY, meter(100.1, 1000), 1, 10)]
    later = [message(LINKY, meter(100.3, 300), 2, 31)]
    late = [[message(LINKY, meter(100.09, 200), 3 + i, 9)] for i in range(5)]
    flat_parts(spark, [first, later, *late], src)
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        with q.stream_totals(spark) as totals:
            query = run(lambda: q.start_power_stream(q.stream_meter_readings(q.read_topic_stream(spark, src, 1)), out, ck))
            batches, rows, dropped = totals.of(query)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert len(query.recentProgress) <= 2 < batches
    assert (rows, dropped) == (8, 5)
    windows = {r.observed_at.minute: r.power_consumed for r in spark.read.parquet(out).collect()}
    assert windows[1] == 0


def test_topic_stream_quarantines_unreadable_messages(spark, workdir):
    from hearth.sources.feed import POWER_TOPIC

    src = os.path.join(workdir, "src")
    os.makedirs(src)
    values = [b'{"powerConsumedWh":5}', b"broken", b'{"powerConsumedWh":"much"}', b'{"powerConsumedWh":7}']
    rows = [(b"m", v, POWER_TOPIC, 0, i, at(i)) for i, v in enumerate(values)]
    flat_parts(spark, [rows[:3], rows[1:]], src)
    start = lambda: q.start_topic_consumer(spark, src, POWER_TOPIC, workdir, os.path.join(workdir, "ck"), max_files_per_trigger=1)
    run(start)
    run(start)
    assert sorted(r.power_consumed for r in spark.read.parquet(os.path.join(workdir, "power")).collect()) == [5, 7]
    bad = spark.read.parquet(os.path.join(workdir, "quarantine")).collect()
    assert sorted((r.offset, r.reason) for r in bad) == [(1, "bad_json"), (2, "bad_field")]


def test_chained_application_streams_match_batch(spark, data_root):
    from hearth.plans.ingest import rejected_records, temperature_ingest
    from hearth.plans.power import closed_windows
    from hearth.streaming import jobs
    from tests.conftest import data_dir

    d = data_dir(data_root, "sf0.001")
    counts = {r.table: r.rows for r in jobs.telemetry_application_stream(spark, d).collect()}
    assert counts == {"temperatures": temperature_ingest(spark, d).count(),
                      "power": closed_windows(spark, d).count(),
                      "quarantine": rejected_records(spark, d).count()}


def _bag(df, cols):
    import collections

    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_registered_streams_equal_batch(spark, data_root):
    import json as _json

    from hearth.plans import ingest, power, topics
    from hearth.streaming import jobs
    from tests.conftest import data_dir

    d = data_dir(data_root, "sf0.001")
    pairs = [
        (jobs.temperature_ingest_stream, ingest.temperature_ingest),
        (jobs.temperature_consumer_stream, topics.temperature_consumer),
        (jobs.power_consumer_stream, topics.power_consumer),
        (jobs.power_rollup_stream, power.closed_windows),
    ]
    for stream_job, batch_job in pairs:
        streamed = stream_job(spark, d)
        assert _bag(streamed, streamed.columns) == _bag(batch_job(spark, d), streamed.columns), stream_job.__name__
    streamed = jobs.meter_normalise_stream(spark, d)
    as_json = lambda df: _bag(df.selectExpr("key", "timestamp", "value"), ["key", "timestamp", "value"])
    norm = lambda bag: {(k, t, _json.dumps(_json.loads(v), sort_keys=True)): n for (k, t, v), n in bag.items()}
    assert norm(as_json(streamed)) == norm(as_json(ingest.meter_normalise(spark, d)))


def test_batches_keep_raw_bytes_of_rejected_messages_only(spark):
    rows = [message(LINKY, meter(100, 7), 0), message(LINKY, "no reading", 1), message("zigbee2mqtt/plug", {"state": "ON"}, 2)]
    kept = q.classified_batch(feed(spark, rows), meter_fields=q.POWER_FIELDS)
    got = {r.offset: r for r in kept.collect()}
    kept.unpersist()
    assert {k: r.value for k, r in got.items()} == {0: None, 1: rows[1][1], 2: None}
    assert got[0].meter_reading.asDict() == {"meter_serial_number": "M1", "current_summ_delivered": 100, "apparent_power": 7}
    assert got[1].meter_reading is None and got[2].meter_reading is None
