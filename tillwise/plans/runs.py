"""Whole jobs that clean, check, compute and write a set of tables.

Each job takes the folder of raw tables and an output folder, writes its
tables there as Parquet, and returns the main table read back from disk.
Checks that must stop a job run before anything is written; they return
only counts to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import config
from tillwise.operators import backtest, baskets, cleaning, cubes, features, kpis, models, pricing, quality, ranking, stats, visits
from tillwise.plans import jobs
from tillwise.sources import read_raw, write_table
from tillwise.sources.sinks import materialize


class JobFailed(RuntimeError):
    """A gating check of a job found violations."""


def _write(df: DataFrame, out: str, name: str, **kw) -> str:
    path = os.path.join(out, name)
    write_table(df, path, **kw)
    return path


def clean_lines_run(spark: SparkSession, root: str, out: str) -> cleaning.Cleaned:
    """Write the valid lines and the rejected ones (``order_lines``, told apart by ``rejected``) in one pass.

    One folder for both spares the sort that a write by ``rejected`` needs.
    """
    settled = cleaning.settled_lines(read_raw(spark, root, "order_lines"))
    path = _write(settled, out, "order_lines")
    return cleaning.stored_lines(spark.read.schema(settled.schema).parquet(path))


def clean_menu_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the clean menu and the rows of items whose rows conflict."""
    menu = cleaning.clean_menu_items(read_raw(spark, root, "menu_items"))
    _write(menu.quarantine, out, "menu_quarantine")
    return spark.read.parquet(_write(menu.valid, out, "menu"))


def clean_sheets_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the clean daily sheets, the rejected rows and the number of removed rows of each kind."""
    sheets = cleaning.clean_outlet_days(read_raw(spark, root, "outlet_days"))
    _write(sheets.quarantine, out, "sheet_quarantine")
    _write(cleaning.removed_sheet_counts(sheets.removed), out, "sheet_removed_counts")
    return spark.read.parquet(_write(sheets.valid, out, "sheets"))


def ingestion(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean the three inputs with quarantines, run checks, and write the daily table.

    Writes the clean tables and their rejects, the removed sheet rows, the
    price-tier and line-identity check results, the outlet-days found on one
    side only, and ``daily_table``.
    """
    valid = clean_lines_run(spark, root, out).valid
    m = clean_menu_run(spark, root, out)
    sh = clean_sheets_run(spark, root, out)
    _write(quality.price_tier_violations(m), out, "price_tier_violations")
    _write(quality.revenue_mismatches(valid), out, "revenue_mismatches")
    recon = quality.day_sheet_reconciliation(valid, sh)
    _write(recon.filter(F.col("attribute") == "presence"), out, "one_sided_days")
    _write(recon.filter(F.col("attribute") != "presence"), out, "day_attribute_disagreements")
    daily = jobs.daily_table(valid, sh)
    path = _write(daily, out, "daily_table")
    return spark.read.parquet(path)


def visits_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each valid line with its visit, the visits, and the item pairs with the number of visits that hold both."""
    path = _write(visits.with_visits(jobs.lines(spark, root)), out, "lines_with_visits")
    lines = spark.read.parquet(path)
    _write(baskets.co_occurrence(lines, visits.VISIT), out, "visit_item_pairs")
    return spark.read.parquet(_write(visits.table_visits(lines), out, "visits"))


def variety_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write one summary of items per outlet and day, answer all periods from them, and write the errors of the answers."""
    lines = materialize(jobs.lines(spark, root).select("outlet_id", "sale_date", "item_name"), "sold-items")
    summaries = spark.read.parquet(_write(cubes.variety_summaries(lines), out, "daily_item_summaries"))
    variety = spark.read.parquet(_write(cubes.item_variety(summaries), out, "item_variety"))
    _write(cubes.variety_errors(variety, lines), out, "item_variety_errors")
    return variety


def pricing_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rank, measure elasticity, segment, and recommend a price for every item and condition.

    Fails before writing anything if the segment and elasticity
    tables disagree on items or copied attributes, or any guardrail count is
    non-zero. Recommendations are written ordered by ABC class, segment and
    base price descending.
    """
    st = jobs.Stages(spark, root)
    keys = quality.check_same_keys(st.segments.select("item_name"), st.elasticity.select("item_name"), ["item_name"])
    seg_attrs = st.segments.select("item_name", "category", "price_tier", "base_price", "abc_class", "elasticity")
    el_attrs = st.elasticity.select("item_name", "category", "price_tier", "base_price", "abc_class", "elasticity")
    mism = quality.attribute_mismatches(
        seg_attrs.withColumn("transaction_id", F.lit(None).cast("long")),
        el_attrs,
        ["category", "price_tier", "base_price", "abc_class", "elasticity"],
    )
    signals = st.footfall, st.slot_day, st.policy
    guard = pricing.guardrail_counts(pricing.recommend_prices(st.segments, *signals)).collect()[0]
    bad_keys, bad_attrs = keys.count(), mism.count()
    if bad_keys or bad_attrs or guard.below_floor or guard.over_cap or guard.premium_unflagged:
        raise JobFailed(
            f"pricing checks failed: {bad_keys} item-set differences, {bad_attrs} attribute mismatches, "
            f"guardrails {guard.asDict()}"
        )
    _write(st.abc, out, "abc")
    _write(st.elasticity, out, "elasticity")
    _write(st.segments, out, "segments")
    recs = pricing.recommend_prices(pricing.deal_in_order(st.segments), *signals)
    path = _write(pricing.order_recommendations(recs), out, "recommendations")
    return spark.read.parquet(path).select(
        "item_name", "time_slot", "day_type", "weather", "verdict", "recommended_price", "price_change_pct",
        "direction", "review_flag",
    )


def priced_lines_run(st: jobs.Stages, out: str) -> DataFrame:
    """Write the priced test lines and the number of lines without a recommendation."""
    st.priced = st.spark.read.parquet(_write(st.price_test_lines(), out, "priced_test_lines"))
    _write(backtest.unmatched_count(st.priced), out, "unmatched_lines")
    return st.priced


def features_run(ms: jobs.ModelStages, out: str) -> DataFrame:
    """Write the feature table and the number of valid lines whose item has no segment."""
    _write(features.unsegmented_line_count(ms.st.lines, ms.st.segments), out, "unsegmented_lines")
    ms.features = ms.spark.read.parquet(_write(ms.feature_rows(), out, "features"))
    return ms.features


def backtest_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Price the test-period lines and write static versus dynamic revenue overall and by dimension."""
    st = jobs.Stages(spark, root)
    priced = priced_lines_run(st, out)
    breakdown = backtest.uplift_by(priced, st.segments)
    total = backtest.total_uplift(priced).select(
        F.lit("total").alias("dimension"), F.lit("all").alias("label"), "line_count", "static_revenue",
        "dynamic_revenue", "uplift", "uplift_pct",
    )
    path = _write(breakdown.unionByName(total), out, "uplift")
    return spark.read.parquet(path)


def modelling_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build features, split by date, fit and select the demand models, save and reload them.

    Writes the feature table, both models with all that they need to score new
    lines, the predictions with residuals and the per-model metrics. The saved
    models are reloaded and must reproduce the predictions from raw features.
    """
    ms = jobs.ModelStages(spark, root)
    features_run(ms, out)
    model_dir = os.path.join(out, "models")
    forest, forest_scored = ms.kept_forest
    models.SavedModels(ms.st.segments, ms.encoder, ms.linear, forest).save(model_dir)
    again = models.SavedModels.load(spark, model_dir).score(ms.st.lines).withColumnRenamed("transaction_id", "_id")
    both = forest_scored.select("transaction_id", "prediction").join(ms.linear_scored.select("transaction_id", F.col("prediction").alias("_linear")), "transaction_id")
    both = both.join(again, F.col("transaction_id") == F.col("_id"), "full")
    drift = both.filter(~(F.col("prediction").eqNullSafe(F.col("forest")) & F.col("_linear").eqNullSafe(F.col("linear")))).count()
    if drift:
        raise JobFailed(f"the saved models don't reproduce the predictions of {drift} lines")
    preds = ms.linear_scored.withColumn("model", F.lit("linear")).unionByName(forest_scored.withColumn("model", F.lit("forest")))
    _write(preds, out, "predictions")
    path = _write(ms.summary(), out, "model_results")
    return spark.read.parquet(path)


def evaluation_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Join the headline figures of all reports, and write them as one row (``kpis``) and as text (``kpi_report``)."""
    ms = jobs.ModelStages(spark, root)
    st = ms.st
    row = kpis.kpi_row(
        ms.features,
        st.abc,
        ranking.pareto_crossover(ranking.pareto_curve(st.abc)),
        ms.summary(ms.forest_scored, config.PRIMARY_FOREST),
        stats.select_pairs(materialize(stats.pairwise_correlation(jobs.daily_table(st.lines, jobs.sheets(spark, root))), "correlations")),
        st.segments,
        backtest.total_uplift(st.priced),
        backtest.best_conditions(st.breakdown, st.priced, pricing.mean_price_change(st.recs, ["time_slot", "weather"])),
    )
    found = spark.read.parquet(_write(row, out, "kpis"))
    report = spark.createDataFrame(kpis.kpi_lines(found.first().asDict()), "Metric string, Value string")
    _write(report.coalesce(1), out, "kpi_report", fmt="csv")
    return found


#: What the delivered tables are declared to cover.
DECLARED_PROFILE = {"first_date": config.PERIOD_START, "last_date": config.PERIOD_END, "day_count": 92}
DECLARED_CATEGORIES = 24


def validation_run(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run all checks of the delivered tables at once: one row per check with its number of violations.

    The offending rows of each check that fails are written to
    ``violations/<check>``; a failed check never stops the others.
    """
    raw, outlets = read_raw(spark, root, "order_lines"), read_raw(spark, root, "outlets")
    lines, menu, sheets = clean_lines_run(spark, root, out).valid, clean_menu_run(spark, root, out), clean_sheets_run(spark, root, out)
    checks = {
        "duplicate_transaction_ids": quality.duplicate_ids(raw),
        "domain_violations": quality.domain_violations(raw),
        "revenue_mismatches": quality.revenue_mismatches(lines),
        "price_tier_violations": quality.price_tier_violations(menu),
        "orphan_items": quality.orphan_items(lines, menu),
        "attribute_mismatches": quality.attribute_mismatches(lines, menu),
        "slot_availability_violations": quality.slot_availability_violations(lines, menu),
        "item_attribute_conflicts": quality.item_attribute_conflicts(lines),
        "missing_days": quality.missing_days(lines),
        "day_sheet_reconciliation": quality.day_sheet_reconciliation(lines, sheets),
        "unknown_outlets": quality.unknown_outlets(lines, outlets),
        "sheet_days": quality.incomplete_sheets(outlets, sheets, DECLARED_PROFILE["day_count"]),
    }
    profile = materialize(quality.check_profile(quality.line_profile(lines), DECLARED_PROFILE), "profile-differences")
    checks |= {name: profile.filter(F.col("metric") == name) for name in DECLARED_PROFILE}
    categories = menu.agg(F.count_distinct("category").alias("menu_categories"))
    checks["menu_categories"] = quality.check_profile(categories, {"menu_categories": DECLARED_CATEGORIES})

    def write_and_count(check: str) -> tuple[str, int]:
        rows = spark.read.parquet(_write(checks[check], out, f"violations/{check}"))
        return check, rows.count()

    found = models.run_concurrently(write_and_count, list(checks), 4)
    blanks = spark.read.parquet(_write(quality.blank_value_counts(raw).filter("blank_count > 0"), out, "violations/blank_values"))
    found.append(("blank_values", blanks.agg(F.coalesce(F.sum("blank_count"), F.lit(0))).first()[0]))
    report = spark.createDataFrame(found, "check_name string, violations long").withColumn("passed", F.col("violations") == 0)
    return spark.read.parquet(_write(report.coalesce(1), out, "validation"))
