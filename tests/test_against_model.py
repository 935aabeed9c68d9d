"""Registered jobs against the record-at-a-time model, on the shipped tables and their odd copy."""

import collections
import datetime as dt
import json
import math

import pytest

from tests import model
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def naive(t):
    return t.astimezone(model.UTC).replace(tzinfo=None) if t is not None and t.tzinfo else t


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return naive(v)
    return v


def rows(df, cols=None):
    cols = cols or df.columns
    return collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def counter(items):
    return collections.Counter(tuple(norm(v) for v in item) for item in items)


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    d = data_dir(data_root, request.param)
    return d, model.load(f"{d}/device_feed.parquet")


def test_route_records(spark, case):
    from hearth.plans.ingest import route_records

    d, msgs = case
    exp = counter((m["partition"], m["offset"], model.classify(m)[2], model.classify(m)[0]) for m in msgs)
    assert rows(route_records(spark, d)) == exp


def test_rejected_records(spark, case):
    from hearth.plans.ingest import rejected_records

    d, msgs = case
    exp = counter((m["partition"], m["offset"], c[2], c[1]) for m in msgs for c in [model.classify(m)] if c[1])
    assert rows(rejected_records(spark, d)) == exp


def test_temperature_ingest(spark, case):
    from hearth.plans.ingest import temperature_ingest

    d, msgs = case
    exp = counter((r["ts"], r["room"], r["battery"], r["humidity"], r["temperature"], r["linkquality"], r["voltage"])
                  for r in model.temperature_readings(msgs))
    assert rows(temperature_ingest(spark, d)) == exp


def test_kwh_to_wh(spark, case):
    from hearth.plans.power import kwh_to_wh

    d, msgs = case
    exp = counter((r["partition"], r["offset"], r["current_summ_delivered"], r["wh"]) for r in model.meter_readings(msgs))
    assert rows(kwh_to_wh(spark, d)) == exp


def test_power_rollup(spark, case):
    from hearth.plans.power import power_rollup

    d, msgs = case
    w = model.power_windows(model.meter_readings(msgs))
    exp = counter((v["observed_at"], v["current_summ_delivered"], v["power_consumed"], v["apparent_power"])
                  for v in w.values())
    assert rows(power_rollup(spark, d)) == exp


def test_power_per_meter(spark, case):
    from hearth.plans.power import power_per_meter

    d, msgs = case
    w = model.power_windows(model.meter_readings(msgs), key=lambda r: r["meter_serial_number"])
    exp = counter((k, ws, v["observed_at"], v["current_summ_delivered"], v["power_consumed"], v["apparent_power"])
                  for (k, ws), v in w.items())
    assert rows(power_per_meter(spark, d)) == exp


def _late_model(readings, minutes=10):
    out = []
    by_part = collections.defaultdict(list)
    for r in readings:
        by_part[r["partition"]].append(r)
    for part, rs in by_part.items():
        stream_time = None
        for r in sorted(rs, key=lambda r: r["offset"]):
            end = model.window_start(r["ts"], minutes) + dt.timedelta(minutes=minutes)
            late = stream_time is not None and end <= stream_time
            out.append((r, late, stream_time))
            stream_time = r["ts"] if stream_time is None else max(stream_time, r["ts"])
    return out


def test_drop_late_readings(spark, case):
    from hearth.plans.order import drop_late_readings

    d, msgs = case
    exp = counter((r["partition"], r["offset"], r["ts"], r["wh"])
                  for r, late, _ in _late_model(model.meter_readings(msgs)) if not late)
    assert rows(drop_late_readings(spark, d)) == exp


def test_power_rollup_no_grace(spark, case):
    from hearth.plans.order import power_rollup_no_grace

    d, msgs = case
    readings = model.meter_readings(msgs)
    kept = [r for r, late, _ in _late_model(readings) if not late]
    latest = max(r["ts"] for r in readings)
    w = model.power_windows(kept)
    exp = counter((v["observed_at"], v["current_summ_delivered"], v["power_consumed"], v["apparent_power"])
                  for (_, ws), v in w.items() if ws + dt.timedelta(minutes=10) <= latest)
    assert rows(power_rollup_no_grace(spark, d)) == exp


def test_dedup_consecutive_readings(spark, case):
    from hearth.plans.order import dedup_consecutive_readings

    d, msgs = case
    by_part = collections.defaultdict(list)
    for r in model.meter_readings(msgs):
        by_part[r["partition"]].append(r)
    exp = []
    for rs in by_part.values():
        prev = None
        for r in sorted(rs, key=lambda r: r["offset"]):
            v = r["current_summ_delivered"]
            same = prev is not None and (prev == v or (math.isnan(prev) and math.isnan(v)))
            if not same:
                exp.append((r["partition"], r["offset"], r["ts"], v))
            prev = v
    assert rows(dedup_consecutive_readings(spark, d)) == counter(exp)


def _meter_sequences(msgs):
    seqs = collections.defaultdict(list)
    for r in model.meter_readings(msgs):
        if r["meter_serial_number"] is not None and r["wh"] != 0:
            seqs[r["meter_serial_number"]].append(r)
    for rs in seqs.values():
        rs.sort(key=lambda r: (r["ts"], r["partition"], r["offset"]))
    return seqs


def test_meter_index_resets(spark, case):
    from hearth.plans.energy import meter_index_resets

    d, msgs = case
    exp = [(m, b["ts"], b["partition"], b["offset"], a["wh"], b["wh"])
           for m, rs in _meter_sequences(msgs).items() for a, b in zip(rs, rs[1:]) if b["wh"] < a["wh"]]
    assert rows(meter_index_resets(spark, d)) == counter(exp)


def test_energy_by_tariff_period(spark, case):
    from hearth.plans.energy import energy_by_tariff_period

    d, msgs = case
    acc = collections.defaultdict(lambda: [0, 0])
    for m, rs in _meter_sequences(msgs).items():
        for a, b in zip(rs, rs[1:]):
            k = (m, b["ts"].date(), b["active_register_tier_delivered"])
            acc[k][0] += max(0, b["wh"] - a["wh"])
            acc[k][1] += 1
    exp = [(m, day, tier, e, n) for (m, day, tier), (e, n) in acc.items()]
    assert rows(energy_by_tariff_period(spark, d)) == counter(exp)


def test_meter_daily_energy(spark, case):
    from hearth.plans.energy import meter_daily_energy

    d, msgs = case
    days = collections.defaultdict(list)
    for m, rs in _meter_sequences(msgs).items():
        for r in rs:
            days[(m, r["ts"].date())].append(r)
    exp = []
    for (m, day), rs in days.items():
        first = min(rs, key=lambda r: (r["ts"], -r["partition"], -r["offset"]))
        last = max(rs, key=lambda r: (r["ts"], r["partition"], r["offset"]))
        whs = [r["wh"] for r in rs]
        exp.append((m, day, len(rs), first["wh"], last["wh"], max(whs) - min(whs)))
    assert rows(meter_daily_energy(spark, d)) == counter(exp)


def test_meter_normalise_values(spark, case):
    from hearth.plans.ingest import meter_normalise

    d, msgs = case
    got = collections.Counter()
    for r in meter_normalise(spark, d).collect():
        v = json.loads(r["value"])
        got[(r["key"], naive(r["timestamp"]), norm(v["current_summ_delivered"]), v["meter_serial_number"],
             norm(v["apparent_power"]), len(v))] += 1
    exp = counter(("linky", r["ts"], r["current_summ_delivered"], r["meter_serial_number"], r["apparent_power"], 16)
                  for r in model.meter_readings(msgs))
    assert got == exp


def test_temperature_consumer(spark, data_root):
    from hearth.plans.topics import temperature_consumer

    d = data_dir(data_root, "sf0.01")
    exp = []
    for m in model.load(f"{d}/temperature_messages.parquet"):
        rec = model.decode_text(m["value"].decode(), model.TEMPERATURE)
        exp.append((m["timestamp"], m["key"].decode(), rec["battery"], rec["humidity"], rec["temperature"],
                    rec["linkquality"], rec["voltage"]))
    assert rows(temperature_consumer(spark, d)) == counter(exp)


def test_power_rollup_from_topic(spark, data_root):
    from hearth.plans.topics import power_rollup_from_topic

    d = data_dir(data_root, "sf0.01")
    readings = []
    for m in model.load(f"{d}/meter_messages.parquet"):
        rec = model.decode_text(m["value"].decode(), model.METER)
        readings.append(dict(rec, ts=m["timestamp"], wh=model.kwh_to_wh(rec["current_summ_delivered"])))
    w = model.power_windows(readings)
    exp = counter((v["observed_at"], v["current_summ_delivered"], v["power_consumed"], v["apparent_power"])
                  for v in w.values())
    assert rows(power_rollup_from_topic(spark, d)) == exp


def test_application_tables(spark, case, tmp_path_factory):
    from hearth.plans.application import run_application
    from hearth.plans.ingest import temperature_ingest
    from hearth.plans.power import closed_windows
    from hearth.plans.ingest import rejected_records

    d, _ = case
    out = str(tmp_path_factory.mktemp("application"))
    paths = run_application(spark, f"{d}/device_feed.parquet", out, "quarantine")
    temps = spark.read.parquet(paths["temperatures"])
    direct = temperature_ingest(spark, d)
    assert rows(temps, direct.columns) == rows(direct)
    power = spark.read.parquet(paths["power"])
    direct = closed_windows(spark, d)
    assert rows(power, direct.columns) == rows(direct)
    quarantine = spark.read.parquet(paths["quarantine"]).select("partition", "offset", "device_topic", "reason")
    assert rows(quarantine) == rows(rejected_records(spark, d))


def test_ingest_writers(spark, case, tmp_path_factory):
    import json as _json

    from hearth.plans.ingest import (meter_normalise, rejected_records, run_meter_normalise,
                                     run_temperature_ingest, temperature_ingest)

    d, _ = case
    out = tmp_path_factory.mktemp("writers")
    run_temperature_ingest(spark, f"{d}/device_feed.parquet", str(out / "t"), str(out / "q1"), "quarantine")
    temps = spark.read.parquet(str(out / "t"))
    direct = temperature_ingest(spark, d)
    assert rows(temps, direct.columns) == rows(direct)
    run_meter_normalise(spark, f"{d}/device_feed.parquet", str(out / "m"), str(out / "q2"), "quarantine")
    written = spark.read.parquet(str(out / "m"))
    got = collections.Counter((r.key.decode(), naive(r.timestamp), _json.dumps(_json.loads(r.value), sort_keys=True))
                              for r in written.collect())
    exp = collections.Counter((r.key, naive(r.timestamp), _json.dumps(_json.loads(r.value), sort_keys=True))
                              for r in meter_normalise(spark, d).collect())
    assert got == exp
    for q in ("q1", "q2"):
        quarantine = spark.read.parquet(str(out / q)).select("partition", "offset", "device_topic", "reason")
        assert rows(quarantine) == rows(rejected_records(spark, d))
