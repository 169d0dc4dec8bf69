"""The KPI row against the single reports, and its wording by hand-worked figures."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise import config
from tillwise.plans import jobs, runs


def test_row_agrees_with_the_single_reports(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(config, "PRIMARY_FOREST", config.ForestParams(num_trees=4, max_depth=4))
    monkeypatch.setattr(jobs.models.fit_forest, "__defaults__", (config.PRIMARY_FOREST, config.FEATURES, 1))
    root = data_root()
    row = runs.evaluation_run(spark, root, str(tmp_path)).first()
    abc = jobs.abc_classification(spark, root)
    first = abc.filter(F.col("cumulative_pct") >= 80).orderBy("rank").first()
    assert (row.total_revenue, row.class_a_items, row.pareto_items) == (abc.agg(F.sum("total_revenue")).first()[0], abc.filter("abc_class = 'A'").count(), first["rank"])
    assert row.uplift == jobs.total_uplift(spark, root).first().uplift
    pairs = {(r.variable_x, r.variable_y): r.r for r in jobs.selected_correlations(spark, root).collect()}
    assert row.temperature_cold_r == pytest.approx(pairs["temperature", "cold_quantity"]) and row.footfall_revenue_r == pytest.approx(pairs["footfall", "total_revenue"])
    assert None not in row and len(row) == 33
    (report,) = glob.glob(str(tmp_path / "kpi_report" / "part-*.csv"))
    assert len(open(report, encoding="utf-8").read().splitlines()) == 24
