"""Side tables of the jobs: what is left out is written and counted."""

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise.operators import cleaning, quality
from tillwise.plans import jobs, runs
from tillwise.sources import read_raw, write_table


def test_every_line_is_valid_rejected_void_or_replaced(spark, tmp_path):
    raw = read_raw(spark, data_root(), "order_lines")
    valid, rejected = runs.clean_lines_run(spark, data_root(), str(tmp_path))
    counts = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert counts == {r.reason: r.row_count for r in cleaning.reject_reason_counts(raw).collect() if r.row_count} and len(counts) > 3
    voids = cleaning.latest_versions(raw.select("transaction_id", "quantity", "loaded_at")).filter("quantity = 0").count()
    assert valid.count() + rejected.count() + voids == raw.select("transaction_id").distinct().count()
    assert rejected.columns == [*raw.columns, "reason"] and valid.columns == list(cleaning.LINE_COLUMNS)


def test_no_lines_at_all(spark, tmp_path):
    write_table(read_raw(spark, data_root(), "order_lines").limit(0), str(tmp_path / "order_lines.parquet"))
    valid, rejected = runs.clean_lines_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert valid.count() == rejected.count() == 0


def test_removed_sheets_and_conflicting_menu_rows_are_written(spark, tmp_path):
    sheets = runs.clean_sheets_run(spark, data_root(), str(tmp_path))
    removed = spark.read.parquet(str(tmp_path / "sheet_removed_counts"))
    assert sheets.count() > 0 and removed.groupBy().sum().first()[0] > 0
    menu = runs.clean_menu_run(spark, data_root(), str(tmp_path))
    rejected = spark.read.parquet(str(tmp_path / "menu_quarantine"))
    assert menu.join(rejected.select("item_name"), "item_name", "left_semi").count() == 0 < menu.count()


def test_lines_without_segment_or_price_are_counted(spark, tmp_path):
    ms = jobs.ModelStages(spark, data_root())
    runs.features_run(ms, str(tmp_path))
    left_out = ms.st.lines.join(ms.st.segments.select("item_name"), "item_name", "left_anti").count()
    assert spark.read.parquet(str(tmp_path / "unsegmented_lines")).first()[0] == left_out
    priced = runs.priced_lines_run(ms.st, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "unmatched_lines")).first()[0] == priced.filter(~F.col("matched")).count()


def test_validation_counts_what_each_check_finds(spark, tmp_path):
    found = {r.check_name: (r.violations, r.passed) for r in runs.validation_run(spark, data_root(), str(tmp_path)).collect()}
    assert len(found) == 17 and all(passed == (n == 0) for n, passed in found.values())
    for name in ("duplicate_transaction_ids", "missing_days", "orphan_items"):
        rows = getattr(jobs, name)(spark, data_root())
        assert found[name][0] == rows.count() == spark.read.parquet(str(tmp_path / "violations" / name)).count()
    assert found["first_date"] == found["last_date"] == found["unknown_outlets"] == (0, True)
    assert found["blank_values"][0] == jobs.blank_value_counts(spark, data_root()).agg(F.sum("blank_count")).first()[0]


def test_profile_differences_name_both_values(spark):
    profile = spark.createDataFrame([(91, None)], "day_count long, first_date date")
    got = quality.check_profile(profile, {"day_count": 92, "first_date": "2024-05-01"}).collect()
    assert [tuple(r) for r in got] == [("day_count", "91", "92"), ("first_date", None, "2024-05-01")]
