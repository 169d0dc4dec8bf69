"""What plans shuffle and broadcast: item tables are small in compressed files but have many rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tillwise.operators import backtest, cleaning, pricing, quality
from tillwise.plans import jobs, runs
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendations_are_never_broadcast(spark):
    st = jobs.Stages(spark, data_root())
    priced = backtest.price_lines(backtest.test_lines(st.lines), st.recs)
    assert "BroadcastHashJoin" not in _plan(priced) and "SortMergeJoin" in _plan(priced)
    found = pricing.lookup_prices(st.recs, jobs.read_raw(spark, data_root(), "price_requests"))
    assert "SortMergeJoin [item_name" in _plan(found)


def test_recommendations_are_ordered_without_shuffling_them(spark, tmp_path, monkeypatch):
    st = jobs.Stages(spark, data_root())
    monkeypatch.setattr(pricing, "ITEMS_PER_TASK", 50)
    ordered = pricing.order_recommendations(pricing.recommend_prices(pricing.deal_in_order(st.segments), st.footfall, st.slot_day))
    shuffled = re.findall(r"Exchange rangepartitioning\((.*)", _plan(ordered))
    assert len(shuffled) == 1 and "time_slot" not in shuffled[0]
    assert ordered.rdd.getNumPartitions() > 2
    assert ordered.collect() == pricing.order_recommendations(st.recs).collect()


def test_only_lines_that_may_be_repeated_are_compared(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [(i, start, i) for i in range(1000)] + [(7, start + dt.timedelta(1), -7), (None, start, 1), (None, start, 1)]
    raw = spark.createDataFrame(rows, "transaction_id long, loaded_at timestamp, quantity long")
    once, others = cleaning.part_repeated(raw)
    assert once.count() == 999 and once.filter("transaction_id = 7 or transaction_id is null").count() == 0
    latest = once.unionByName(cleaning.latest_versions(others))
    assert latest.count() == 1001 and latest.filter(F.col("transaction_id") == 7).first().quantity == -7


def test_whole_rows_are_compared_only_where_an_id_may_be_repeated(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [(i, start, "a") for i in range(1000)] + [(7, start, "a"), (8, start + dt.timedelta(1), None), (None, start, None), (None, start, None)]
    raw = spark.createDataFrame(rows, "transaction_id long, loaded_at timestamp, item_name string")
    found = quality.duplicate_ids(raw)
    assert {tuple(r) for r in found.collect()} == {(7, 2, 1, True), (8, 2, 2, False), (None, 2, 1, True)}
    assert "getbit" in _plan(found).split("partial_min(struct(")[-1]


def test_day_attributes_are_picked_without_sorting_all_lines(spark):
    day = dt.date(2024, 5, 1)
    columns = ["transaction_id", "outlet_id", "sale_date", *quality.DAY_ATTRIBUTES]
    rows = [
        (3, 1, day, "May", "Wednesday", False, "Dry Day", 30.5, "Term", 9),
        (2, 1, day, "May", None, True, "Dry Day", None, "Term", 8),
        (None, 1, day, "May", None, True, "Dry Day", -0.0, "Term", 7),
        (4, 1, day, "May", None, True, "Dry Day", 31.0, "Term", 7),
        (5, 2, day, None, None, None, None, -0.0, None, None),
        (None, 3, day, "May", "Wednesday", False, "Dry Day", 30.5, "Term", 9),
    ]
    types = "transaction_id long, outlet_id long, sale_date date, month string, day_of_week string, is_weekend boolean, weather string, temperature double, academic_period string, footfall long"
    found = quality.line_day_attributes(spark.createDataFrame(rows, types).select(*columns))
    assert {r.outlet_id: str(tuple(r)[2:]) for r in found.collect()} == {
        1: str(rows[1][3:]),
        2: str(rows[4][3:]),
        3: str((None,) * 7),
    }
    assert re.findall(r"\w+Aggregate", _plan(found))[-1] == "HashAggregate"


def test_valid_and_rejected_lines_are_written_without_a_sort(spark, tmp_path):
    runs.clean_lines_run(spark, data_root(), str(tmp_path))
    assert list(tmp_path.glob("order_lines/*.parquet")) and not list(tmp_path.glob("order_lines/rejected=*"))


def test_features_and_priced_lines_are_written_once(spark, tmp_path):
    ms = jobs.ModelStages(spark, data_root())
    runs.features_run(ms, str(tmp_path))
    runs.priced_lines_run(ms.st, str(tmp_path))
    assert all(f"{tmp_path}/" in f for f in ms.features.inputFiles() + ms.st.priced.inputFiles())
