"""Climate series, temperature drops, data checks and table repairs against plain Python. All rows are made up."""

import datetime as dt
import os
import random
import statistics
from collections import defaultdict

import pytest

from hearth.plans import checks, climate, maintenance
from hearth.plans.application import run_application
from tests.conftest import data_dir
from tests.feedrows import BASE, at, feed, message, meter

READING = "partition int, offset long, room string, observed_at timestamp, temperature double, humidity double"


def readings(seed=5):
    rnd = random.Random(seed)
    rows = []
    for offset in range(400):
        room, minute = rnd.choice(["hall", "hall", "a/b", "Hall"]), rnd.choice([rnd.randrange(900), 10 * rnd.randrange(90)])
        rows.append((offset % 2, offset, room, at(minute), rnd.choice([0.0, 19.5, 20.0, 20.99, 21.0, 22.25]), float(offset)))
    rows.append((0, 1000, "attic", at(5), 18.0, 1.0))
    return rows


def test_climate_series_has_no_gaps(spark):
    rows, step = readings(), dt.timedelta(minutes=10)
    want = []
    for room in {r[2] for r in rows}:
        own = sorted((r[3], r[0], r[1], r[4], r[5]) for r in rows if r[2] == room)
        start = BASE + (own[0][0] - BASE) // step * step
        while start <= own[-1][0]:
            last = max(r for r in own if r[0] < start + step)
            want.append((room, start, last[3], last[4], (start + step - last[0]).total_seconds(), sum(start <= r[0] < start + step for r in own)))
            start += step
    got = climate.climate_series(spark.createDataFrame(rows, READING)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_temperature_drops(spark):
    rows, want = readings(), []
    for p, o, room, when, value, _ in rows:
        before = [r[4] for r in rows if r[2] == room and r[4] and dt.timedelta(0) < when - r[3] <= dt.timedelta(minutes=30)]
        if value and before and round(max(before) - value, 2) >= 1:
            want.append((p, o, room, when, value, max(before), round(max(before) - value, 2)))
    got = climate.temperature_drops(spark.createDataFrame(rows, READING)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_completeness(spark, width):
    rnd = random.Random(6)
    rows = [("t", p, o, at(o)) for p in (0, 1) for o in rnd.sample(range(50, 200), 60)] + [("u", 0, 9, at(9))]
    stored = rows + rnd.sample(rows, 20)
    got = {(r.topic, r.partition): tuple(r)[2:] for r in checks.completeness(
        spark.createDataFrame(stored, "topic string, partition int, offset long, timestamp timestamp"), width).collect()}
    for (topic, partition), found in got.items():
        own = sorted(o for t, p, o, _ in rows if (t, p) == (topic, partition))
        copies = sum((t, p) == (topic, partition) for t, p, _, _ in stored) - len(own)
        gaps = [b - a - 1 for a, b in zip(own, own[1:])]
        assert found == (own[0], own[-1], len(own), copies, sum(gaps), max(gaps, default=0), at(own[0]), at(own[-1]))
    assert len(got) == 3


WINDOW = "meter string, window_start timestamp, observed_at timestamp, current_summ_delivered long, power_consumed long, apparent_power double"


def test_published_windows_are_compared(spark):
    row = lambda n, wh=5, va=100.0: ("m", at(10 * n), at(10 * n + 9), 1000, wh, va)
    published = [row(0), row(1), row(2, 6), row(3, va=100.00000001), row(4, va=101.0)]
    recomputed = [row(0), row(2), row(3), row(4), row(5)]
    got = checks.compare_power(*[spark.createDataFrame(x, WINDOW) for x in (published, recomputed)]).collect()
    assert sorted((r.window_start, *tuple(r)[2:]) for r in got) == [
        (at(10), "extra", 5, None, 100.0, None), (at(20), "different", 6, 5, 100.0, 100.0),
        (at(40), "different", 5, 5, 101.0, 100.0), (at(50), "missing", None, 5, None, 100.0)]


def test_unusual_windows_use_the_median_of_their_hour(spark):
    rnd = random.Random(7)
    rows = [(m, at(10 * n), at(10 * n), 0, n, float(rnd.choice([0, 90, 100, 210, 500]))) for m in ("a", "b", None) for n in range(0, 700, 1 + (m == "b"))]
    groups = defaultdict(list)
    for m, start, *_, va in rows:
        groups[m, start.hour].append(va)
    want = [(m, s, va, statistics.median(groups[m, s.hour]), wh) for m, s, _, _, wh, va in rows if m and va > 2 * statistics.median(groups[m, s.hour])]
    assert {len(g) % 2 for g in groups.values()} == {0, 1}
    assert sorted(map(tuple, checks.above_usual(spark.createDataFrame(rows, WINDOW)).collect())) == sorted(want)


def table_rows(spark, path):
    return sorted(map(tuple, maintenance.read_power_table(spark, path).collect()))


def test_merging_again_undoes_neither_backfill_nor_repair(spark, data_root, tmp_path):
    folder = data_dir(data_root, "sf0.001")
    published = maintenance.power_updates(maintenance.tables.power_messages(spark, folder))
    recomputed = maintenance.closed_meter_windows(maintenance.tables.device_feed(spark, folder))
    filled, repaired = str(tmp_path / "filled"), str(tmp_path / "repaired")
    maintenance.merge_power_table(spark, published, filled)
    before = table_rows(spark, filled)
    maintenance.backfill_power_day(spark, recomputed, filled, maintenance.BACKFILL_DAY)
    once = table_rows(spark, filled)
    maintenance.merge_power_table(spark, published, filled)
    assert table_rows(spark, filled) == once != before
    maintenance.merge_power_table(spark, published, repaired)
    for _ in range(2):
        maintenance.merge_power_table(spark, maintenance.recomputed_rows(recomputed), repaired)
    once = table_rows(spark, repaired)
    maintenance.merge_power_table(spark, published, repaired)
    assert table_rows(spark, repaired) == once
    want = {r[:2]: r for r in before} | {r[:2]: r for r in map(tuple, recomputed.select(*maintenance.POWER_KEY, *maintenance.POWER_VALUES).collect())}
    assert once == sorted(want.values())
    # A result published anew does return to a backfilled day.
    again = published.filter("window_start < '2025-02-04'").withColumn("source_offset", published.source_offset + 10**9)
    gone = again.join(recomputed, maintenance.POWER_KEY, "left_anti")
    maintenance.merge_power_table(spark, gone, filled)
    assert {r[:2] for r in table_rows(spark, filled)} >= {(r.meter, r.window_start) for r in gone.collect()}


def test_application_writes_a_window_once(spark, tmp_path):
    linky = "zigbee2mqtt/linky"
    rows = [message(linky, meter(100 + m / 100, 100), m, m) for m in (1, 2, 5, 11, 14, 25)]
    out = str(tmp_path / "out")
    for part, count in (("a", 2), ("b", 4), ("c", 6), ("c", 6)):
        source = str(tmp_path / part)
        if not os.path.exists(source):
            feed(spark, rows[:count]).write.parquet(source)
        paths = run_application(spark, source, out)
    assert sorted(r.observed_at for r in spark.read.parquet(paths["power"]).collect()) == [at(5), at(14)]
