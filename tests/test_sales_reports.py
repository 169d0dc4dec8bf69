"""Bundles, stock-outs, settling revenue, uplift and expected ranges against plain versions on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from itertools import permutations

import pytest

from tests.conftest import data_root
from tillwise.operators import backtest, baskets, expectations, settling, stockouts
from tillwise.operators.cleaning import valid_lines
from tillwise.sources import read_raw


def test_bundles_match_plain_counts(spark):
    rng = random.Random(5)
    day = dt.date(2024, 5, 1)
    rows = [(1, day, rng.randrange(30), rng.choice("aaabcdefG")) for _ in range(120)] + [(1, day, 3, None)]
    lines = spark.createDataFrame(rows, "outlet_id long, sale_date date, table_no long, item_name string")
    held = defaultdict(set)
    for _, _, table, item in rows:
        if item:
            held[item].add(table)
    total = len(set().union(*held.values()))
    ranked = defaultdict(list)
    for a, b in permutations(held, 2):
        both = len(held[a] & held[b])
        gain = both * total - len(held[a]) * len(held[b])
        if both and gain > 0:
            ranked[a].append((-gain, b, both, both / len(held[a]), both * total / (len(held[a]) * len(held[b]))))
    want = {(a, i + 1): row[1:] for a, found in ranked.items() for i, row in enumerate(sorted(found)[:3])}
    got = {(r[0], r[1]): tuple(r[2:]) for r in baskets.bundle_suggestions(lines).collect()}
    assert got.keys() == want.keys() and want
    for key, row in want.items():
        assert got[key][:2] == row[:2] and got[key][2:] == pytest.approx(row[2:])


def test_lost_sales_compare_with_the_same_weekday(spark):
    mondays = [dt.date(2024, 5, 6) + dt.timedelta(weeks=i) for i in range(4)]
    lines = spark.createDataFrame(
        [(1, mondays[0], "Wraps", 4, 400), (1, mondays[1], "Wraps", 1, 100), (1, mondays[2], "Tea", 1, 20)],
        "outlet_id long, sale_date date, category string, quantity long, revenue long",
    )
    # The last Monday has no line, so it is neither listed nor comparable.
    sheets = spark.createDataFrame(
        [(1, mondays[0], ""), (1, mondays[1], " Wraps |Wraps||Soup"), (1, mondays[2], "Tea"), (1, mondays[3], "Wraps")],
        "outlet_id long, sale_date date, out_of_stock_items string",
    )
    got = {(r.sale_date, r.category): tuple(r[3:]) for r in stockouts.lost_sales(lines, sheets).collect()}
    assert got == {
        (mondays[1], "Wraps"): (1, 100, 2, 2.0, 200.0, 1.0, 100.0),
        (mondays[1], "Soup"): (0, 0, 2, 0.0, 0.0, 0.0, 0.0),
        (mondays[2], "Tea"): (1, 20, 2, 0.0, 0.0, -1.0, -20.0),
    }


def test_lost_sales_without_a_comparable_day_are_null(spark):
    day = dt.date(2024, 5, 6)
    lines = spark.createDataFrame([(1, day, "Tea", 1, 20)], "outlet_id long, sale_date date, category string, quantity long, revenue long")
    sheets = spark.createDataFrame([(1, day, "Tea")], "outlet_id long, sale_date date, out_of_stock_items string")
    assert tuple(stockouts.lost_sales(lines, sheets).first()[3:]) == (1, 20, 0, None, None, None, None)


def test_known_revenue_equals_cleaning_what_had_arrived(spark):
    raw = read_raw(spark, data_root("sf0.001"), "order_lines")
    known = {(r.as_of_date, r.month): r for r in settling.revenue_as_known(raw).collect()}
    last = max(day for day, _ in known)
    for day in (dt.date(2024, 6, 10), dt.date(2024, 7, 2), last):
        arrived = raw.filter(f"loaded_at < timestamp '{day + dt.timedelta(days=1)} 00:00:00 UTC'")
        sums = {r[0]: (r[1], r[2]) for r in valid_lines(arrived).groupBy("month").agg({"*": "count", "revenue": "sum"}).collect()}
        for month in ("May", "June", "July"):
            row = known[day, month]
            assert sorted((row.known_lines, row.known_revenue)) == sorted(sums.get(month, (0, 0)))
            assert row.final_revenue == known[last, month].known_revenue


def test_uplift_per_keeps_null_keys_and_zero_revenue(spark):
    rows = [("Tea", 100, 110), ("Tea", 100, 100), (None, 50, 40), ("Water", 0, 0)]
    priced = spark.createDataFrame(rows, "category string, static_revenue long, dynamic_revenue long")
    got = {r[0]: tuple(r[1:]) for r in backtest.uplift_per(priced, ["category"]).collect()}
    assert got == {"Tea": (2, 200, 210, 10, 5.0), None: (1, 50, 40, -10, -20.0), "Water": (1, 0, 0, 0, 0.0)}


def test_range_warnings(spark):
    summary = spark.createDataFrame([("A", 42, 66.0), ("B", 51, 19.9)], "abc_class string, item_count long, revenue_pct double")
    pairs = spark.createDataFrame(
        [("temperature", "cold_quantity", 0.9, 0.001), ("footfall", "total_revenue", 0.8, 0.2),
         ("footfall", "premium_revenue", 0.1, 0.01), ("temperature", "hot_quantity", None, None)],
        "variable_x string, variable_y string, r double, p_value double",
    )
    got = {(r.subject, r.measure): r.status for r in expectations.range_warnings(summary, pairs).collect()}
    assert got == {
        ("A", "item_count"): "ok", ("A", "revenue_pct"): "ok",
        ("B", "item_count"): "out_of_range", ("B", "revenue_pct"): "out_of_range",
        ("temperature|cold_quantity", "r"): "out_of_range", ("footfall|total_revenue", "r"): "not_significant",
        ("footfall|premium_revenue", "r"): "ok", ("temperature|hot_quantity", "r"): "not_significant",
    }
