"""Approximate queries against exact brute force: distinct devices per day and percentiles."""

import collections
import math

import pytest

from tests import model
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def case(request, data_root):
    d = data_dir(data_root, request.param)
    return d, model.load(f"{d}/device_feed.parquet")


def within_rank(values, got, q):
    """True when ``got`` is one of the values and its rank is within 1% of n (exact for n <= 100)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = 0 if n <= 100 else math.ceil(0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(positions) and min(abs(p - target) for p in positions) <= slack


def test_apparent_power_percentiles(spark, case):
    from hearth.plans.energy import apparent_power_percentiles

    d, msgs = case
    power = collections.defaultdict(list)
    for r in model.meter_readings(msgs):
        if r["meter_serial_number"] is not None:
            power[(r["meter_serial_number"], r["ts"].date())].append(r["apparent_power"])
    got = {(r.meter, r.day): r for r in apparent_power_percentiles(spark, d).collect()}
    assert set(got) == set(power)
    for k, values in power.items():
        assert got[k].readings == len(values)
        assert within_rank(values, got[k].p50, 0.5) and within_rank(values, got[k].p95, 0.95)
