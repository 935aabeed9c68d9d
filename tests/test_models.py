"""Load-profile clustering and next-window forecasts on made-up meters with known behaviour."""

import math

from pyspark.sql import functions as F

from hearth.operators.readings import meter_readings
from hearth.plans.models import energy_forecast, load_profiles, rises_of
from tests.feedrows import feed, message, meter

LINKY = "zigbee2mqtt/linky_x"


def readings_of(spark, rows):
    r = meter_readings(feed(spark, rows), "quarantine").withColumn("meter", F.col("meter_serial_number"))
    return r.filter(F.col("meter").isNotNull() & (F.col("wh") != 0))


def made_up_meters(active_hours_by_meter, days=2, step_minutes=10):
    """Made-up meters whose index rises 10 Wh per reading during their active hours only."""
    rows, offset = [], 0
    for serial, hours in active_hours_by_meter.items():
        index_wh = 1_000_000
        for i in range(days * 24 * 60 // step_minutes):
            minute = i * step_minutes
            if (minute // 60) % 24 in hours:
                index_wh += 10
            rows.append(message(LINKY, meter(index_wh / 1000.0, 100, serial=serial), offset, minute))
            offset += 1
    return rows


def test_load_profiles_separate_day_and_night_meters(spark):
    day, night = set(range(8, 18)), set(range(0, 6))
    meters = {"D1": day, "D2": day, "D3": day, "N1": night, "N2": night, "N3": night}
    rises = rises_of(readings_of(spark, made_up_meters(meters)))
    out = {r.meter: r for r in load_profiles(rises, clusters=2).collect()}
    assert {out[m].cluster for m in ("D1", "D2", "D3")} != {out[m].cluster for m in ("N1", "N2", "N3")}
    assert len({out[m].cluster for m in ("D1", "D2", "D3")}) == 1
    assert out["D1"].peak_hour in day and out["N1"].peak_hour in night
    assert math.isclose(sum(out["D1"].hourly_shares), 1.0)


def test_forecast_follows_a_steady_load(spark):
    # Made-up meters with a constant 10 Wh per 10-minute window: the next window is about 10 Wh.
    meters = {"A": set(range(24)), "B": set(range(24))}
    rises = rises_of(readings_of(spark, made_up_meters(meters, days=1)))
    out = energy_forecast(rises).collect()
    assert {r.meter for r in out} == {"A", "B"}
    for r in out:
        assert abs(r.forecast_wh - 10.0) < 1.0
        assert r.last_window_wh == 10.0
