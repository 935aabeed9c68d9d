"""Plan shape and partitioning-independence of the operators."""

import datetime as dt
from hypothesis import strategies as st
from hearth.plans import  power, tables
from hearth.plans.maintenance import feed_day
from tests.conftest import data_dir

BASE = dt.datetime(2025, 2, 3)


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_roll_up_shuffles_once_per_grouping(spark, data_root):
    plan = executed_plan(power.power_rollup(spark, data_dir(data_root, "sf0.001")))
    # One exchange removes copies by message identity,
    # one groups the partial window aggregates.
    assert plan.count("Exchange hashpartitioning") == 2


def test_backfill_day_filter_reaches_the_scan(spark, data_root):
    df = feed_day(tables.device_feed(spark, data_dir(data_root, "sf0.001")), "2025-02-03")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan


def test_each_payload_is_parsed_once(spark, data_root):
    df = power.power_rollup(spark, data_dir(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(") == 3  # key envelope, value envelope and payload


sequences = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 5), st.integers(-3, 3)), min_size=1, max_size=40)
