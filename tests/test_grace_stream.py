"""Power windows with a grace period against a reading-by-reading model, for any cut of the stream."""

import os
import random
import tempfile
from collections import defaultdict

import pytest

from hearth.plans import order
from hearth.streaming import grace, jobs
from hearth.streaming import queries as q
from tests.conftest import data_dir
from tests.feedrows import at, message, meter
from tests.test_streaming import LINKY, flat_parts, run


def expected(rows, minutes_of_grace):
    """``rows``: (partition, offset, minute, kwh, power), distinct."""
    reached, windows = defaultdict(lambda: -1.0), defaultdict(lambda: [[], 0])
    for partition, _, minute, kwh, power in sorted(rows):
        start = minute // 10 * 10
        if start + 10 + minutes_of_grace <= reached[partition]:
            windows[start][1] += 1
        else:
            windows[start][0].append((minute, round(kwh * 1000), power))
        reached[partition] = max(reached[partition], minute)
    out = []
    for start, (found, late) in windows.items():
        if start + 10 + minutes_of_grace <= max(r[2] for r in rows):
            times, wh, power = zip(*found) if found else ((), (), ())
            out.append((at(start), at(max(times)) if found else None, max(wh, default=None), max(wh) - min(wh) if found else None,
                        pytest.approx(sum(power) / len(power)) if found else None, len(found), late))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_any_cut_of_the_stream_gives_the_same_windows(spark, parts):
    rnd = random.Random(8)
    rows = []
    for partition in (0, 1):
        for offset in range(90):
            minute = offset * (1 + partition) - (rnd.choice([15, 40, 80]) if rnd.random() < 0.25 else 0)
            rows.append((partition, offset, max(minute, 0), 100 + offset / 100, rnd.randint(100, 900)))
    work = tempfile.mkdtemp(prefix="hearth-grace-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    cuts = sorted(rnd.sample(range(1, 90), parts - 1))
    batches = []
    for first, last in zip([0, *cuts], [*cuts, 90]):
        # A copy of an earlier message in each batch, and no order within it.
        own = [r for r in rows if first <= r[1] < last or r[1] == first // 2]
        rnd.shuffle(own)
        batches.append([message(LINKY, meter(k, w), o, m, p) for p, o, m, k, w in own])
    flat_parts(spark, batches, src)
    start = lambda: grace.start_graced_power(q.stream_meter_readings(q.read_topic_stream(spark, src, 1)), work, os.path.join(work, "ck"), 20)
    run(start)
    run(start)
    got = sorted(map(tuple, grace.graced_windows(spark, work).collect()))
    assert got == expected(rows, 20)
    assert any(r[-1] for r in got)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_without_grace_it_equals_the_batch_rule(spark, data_root, name):
    folder = data_dir(data_root, name)
    columns = ["observed_at", "current_summ_delivered", "power_consumed", "apparent_power"]
    rows = lambda df: sorted((*r[:3], round(r[3], 6)) for r in df.select(*columns).collect())
    assert rows(jobs.power_rollup_with_grace(spark, folder, 0).filter("readings > 0")) == rows(order.power_rollup_no_grace(spark, folder))
