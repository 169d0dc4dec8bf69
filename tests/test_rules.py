"""Numeric rules checked on small hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillwise.config import PricingPolicy
from tillwise.operators import pricing, ranking, segments, timeseries
from tillwise.plans import jobs


def _series(spark, values):
    start = dt.date(2024, 5, 1)
    rows = [(start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "sale_date date, observed long")


def test_decomposition_head_of_trend(spark):
    values = [12847, 10287, 11840, 15693, 17953, 8481, 3254, 10277, 6748, 15062, 27144, 20450, 7101, 7224]
    out = timeseries.decompose(_series(spark, values), []).orderBy("sale_date").collect()
    assert [round(r.trend, 4) for r in out[:3]] == [9668.5306, 10030.6633, 10392.7959]
    for r in out:
        assert r.trend + r.seasonal + r.residual == pytest.approx(r.observed, abs=1e-6)
    assert sum(r.seasonal for r in out[:7]) == pytest.approx(0.0, abs=1e-6)


def test_decomposition_tail_of_trend(spark):
    values = [15570, 11473, 12603, 20991, 11856, 1936, 16325, 15434, 19602, 13238, 27618, 4063, 7809, 3682]
    out = timeseries.decompose(_series(spark, values), []).orderBy("sale_date").collect()
    assert [round(r.trend, 4) for r in out[-3:]] == [15630.4847, 15949.1735, 16267.8622]


def test_series_with_gap_is_left_out(spark):
    df = _series(spark, list(range(20))).filter(F.col("sale_date") != dt.date(2024, 5, 5))
    assert timeseries.decompose(df, []).count() == 0


@pytest.mark.parametrize(
    "qty, e, cls, cv, boost, clear, peak",
    [
        ((27, 2, 0, 7), 180.0, "Highly Elastic", 1.3729, False, 0.7778, "Dry Day"),
        ((2, 4, 5, 10), 2.0, "Highly Elastic", 0.6483, True, 1.9048, "Clear After Rain"),
        ((7, 28, 16, 17), 1.875, "Moderately Elastic", 0.506, True, 1.0, "Light Drizzle"),
        ((2, 3, 2, 3), 0.0, "Fixed Demand", 0.2309, False, 1.2, "Light Drizzle"),
    ],
)
def test_condition_profile(spark, qty, e, cls, cv, boost, clear, peak):
    df = spark.createDataFrame([("x",) + qty], "item_name string, qty_dry long, qty_drizzle long, qty_heavy long, qty_clear long")
    r = segments.condition_profile(df).collect()[0]
    assert (r.elasticity, r.elasticity_class, r.demand_cv, r.rain_boost, r.clear_rain_multiplier, r.peak_weather) == (
        e, cls, cv, boost, clear, peak
    )


@pytest.mark.parametrize(
    "base, verdict, e, price, direction",
    [
        (120, "HIGH", 1.875, 130, "INCREASE"),
        (160, "LOW", 86.6667, 140, "DECREASE"),
        (150, "HIGH", 180.0, 170, "INCREASE"),
        (200, "HIGH", 120.0, 225, "INCREASE"),
        (250, "HIGH", 0.0, 250, "HOLD"),
        (399, "NORMAL", 73.3333, 400, "HOLD"),
        (359, "LOW", 0.0, 360, "DECREASE"),
        (48, "LOW", 10.0, 45, "DECREASE_FLOORED"),
        (30, "LOW", 10.0, 30, "HOLD"),
    ],
)
def test_price_rule(spark, base, verdict, e, price, direction):
    df = spark.createDataFrame([(base, verdict, e, "Budget")], "base_price long, verdict string, elasticity double, price_tier string")
    r = pricing.adjust_price(df, PricingPolicy()).collect()[0]
    assert (r.recommended_price, r.direction) == (price, direction)
    assert r.price_change_pct == round((price - base) / base * 100, 2)


def test_premium_rows_need_review(spark):
    df = spark.createDataFrame([(500, "NORMAL", 1.0, "Premium")], "base_price long, verdict string, elasticity double, price_tier string")
    assert pricing.adjust_price(df).collect()[0].review_flag == "REVIEW_REQUIRED"


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [-10, -5, 0, 0, 3, 7.5, 15]], "price_change_pct double")
    rows = pricing.histogram(df, bins=30).collect()
    assert len(rows) == 30
    assert sum(r.row_count for r in rows) == 7
    assert rows[-1].row_count == 1 and rows[0].row_count == 1
    assert rows[0].lo == -10 and rows[-1].hi == pytest.approx(15)


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "price_change_pct double")
    rows = pricing.histogram(df, bins=30).collect()
    assert rows[0].row_count == 2 and sum(r.row_count for r in rows) == 2


@pytest.mark.parametrize("days", [[i for i in range(29) if i != 9], range(13), []])
def test_decomposition_fails_on_a_gap_or_a_short_series(spark, days):
    rows = [(dt.date(2024, 5, 1) + dt.timedelta(i), 100 + i % 7) for i in days]
    lines = spark.createDataFrame(rows, "sale_date date, revenue long")
    with pytest.raises(Exception, match="gap or fewer than 14 days"):
        timeseries.chain_decomposition(lines).collect()


def test_reports_leave_unused_columns_unread(spark):
    plan = jobs.daily_metrics(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "order_note" not in plan


def test_items_of_equal_demand_are_ranked_in_many_parts(spark):
    # Made-up items for the test: nearly all sell 2 units a day, and some have the same revenue.
    rows = [(f"item {i:04d}", 2.0 if i % 50 else 3.5, 100 + i * i % 90_000) for i in range(2000)]
    profile = spark.createDataFrame(rows, "item_name string, median_daily_qty double, total_revenue long")
    ranked = segments.demand_class(profile)
    want = [r[0] for r in sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))]
    got = sorted(ranked.collect(), key=lambda r: r.demand_rank)
    assert [(r.item_name, r.demand_rank) for r in got] == [(name, i + 1) for i, name in enumerate(want)]
    assert [r.demand_class for r in got] == ["High Demand"] * 1000 + ["Low Demand"] * 1000
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as the rows are dealt to the tasks
    try:
        parts = segments.demand_class(profile).groupBy(F.spark_partition_id()).agg(F.count("demand_rank"), F.max("demand_rank")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r[1] for r in parts) < 1000
