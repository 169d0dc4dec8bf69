"""Named reports: ``fn(spark, root) -> DataFrame`` over the raw tables in ``root``.

Every report reads the raw till exports (``order_lines``, ``menu_items``,
``outlet_days``, ``price_requests``), cleans them with the same cleaners and
runs its operators, so its work grows with the tables. Nothing is collected
to the driver; one-row aggregates enter other plans as scalar subqueries.
"""

from __future__ import annotations

import warnings
from functools import cached_property

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import config
from tillwise.operators import (
    aggregates,
    backtest,
    baskets,
    cleaning,
    cubes,
    expectations,
    features,
    forests,
    models,
    pricing,
    quality,
    ranking,
    readings,
    segments,
    settling,
    spells,
    stats,
    stockouts,
    timeseries,
)
from tillwise.sources import materialize, read_raw
from tillwise.sources.sinks import scratch_path


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "order_lines")


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales lines: latest version per id, voids removed, checks passed."""
    return cleaning.valid_lines(raw_lines(spark, root))


def menu(spark: SparkSession, root: str) -> DataFrame:
    """Clean menu, one row per item name."""
    return cleaning.clean_menu_items(read_raw(spark, root, "menu_items")).valid


def sheets(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily sheets, one row per outlet-day."""
    return cleaning.clean_outlet_days(read_raw(spark, root, "outlet_days")).valid


# ---------------------------------------------------------------- cleaning


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines, written with the rejected ones beside them."""
    from tillwise.plans import runs

    return runs.clean_lines_run(spark, root, scratch_path(spark, "cleaning")).valid


def clean_menu_items(spark: SparkSession, root: str) -> DataFrame:
    """Clean menu, written with its conflicting rows beside it."""
    from tillwise.plans import runs

    return runs.clean_menu_run(spark, root, scratch_path(spark, "cleaning"))


def clean_outlet_days(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily sheets, written with rejects and removed rows beside them."""
    from tillwise.plans import runs

    return runs.clean_sheets_run(spark, root, scratch_path(spark, "cleaning"))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.reject_reason_counts(raw_lines(spark, root))


# -------------------------------------------------------------- aggregates


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.daily_metrics(lines(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.dataset_overview(lines(spark, root), menu(spark, root), sheets(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.describe(lines(spark, root))


def category_revenue_stats(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.group_stats(lines(spark, root), "category", "revenue")


def revenue_slot_day_pivot(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.revenue_pivot(lines(spark, root))


def order_value_slot_day_pivot(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.order_value_pivot(lines(spark, root))


def category_weather_quantity(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.category_weather_quantity(lines(spark, root))


def category_revenue_top_tier(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.category_top_tier(lines(spark, root))


def median_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.median_daily_demand(lines(spark, root))


def approx_median_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.approx_median_daily_demand(lines(spark, root))


def approx_category_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.approx_group_quantiles(lines(spark, root), "category", "revenue")


def footfall_baseline(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.footfall_baseline(lines(spark, root))


def slot_day_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.slot_day_thresholds(aggregates.revenue_pivot(lines(spark, root)))


def sales_share_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.sales_share(lines(spark, root))


def weather_lift(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.weather_lift(aggregates.daily_metrics(lines(spark, root)))


# ----------------------------------------------------------------- ranking


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    return ranking.abc_classify(lines(spark, root))


def abc_summary(spark: SparkSession, root: str) -> DataFrame:
    return ranking.abc_summary(abc_classification(spark, root))


def abc_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return ranking.abc_boundaries(abc_classification(spark, root))


def pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    return ranking.pareto_curve(abc_classification(spark, root))


def pareto_crossover(spark: SparkSession, root: str) -> DataFrame:
    return ranking.pareto_crossover(pareto_curve(spark, root))


def outlet_abc_classification(spark: SparkSession, root: str) -> DataFrame:
    return ranking.outlet_abc_classify(lines(spark, root))


def lines_with_abc_class(spark: SparkSession, root: str) -> DataFrame:
    st = Stages(spark, root)
    abc = st.abc.select("item_name", "abc_class")
    return st.lines.select("transaction_id", "item_name", "revenue").join(abc, "item_name", "left").select(
        "transaction_id", "item_name", "revenue", "abc_class"
    )


def peak_slot(spark: SparkSession, root: str) -> DataFrame:
    return ranking.peak_slot(lines(spark, root))


# ------------------------------------------------------------------ stages


class Stages:
    """The chain of intermediate tables behind the segment, pricing and back-test reports.

    Each stage is built on first use. Tables that several later stages
    reuse (the valid lines and the item-level tables) are written once to the
    shared checkpoint folder and read back, which keeps every later plan
    small and avoids re-running the cleaning shuffle once per branch.
    """

    def __init__(self, spark: SparkSession, root: str, policy: config.PricingPolicy = config.PricingPolicy()):
        self.spark = spark
        self.root = root
        self.policy = policy

    @cached_property
    def lines(self) -> DataFrame:
        return materialize(lines(self.spark, self.root), "lines")

    @cached_property
    def menu(self) -> DataFrame:
        return materialize(menu(self.spark, self.root), "menu")

    @cached_property
    def abc(self) -> DataFrame:
        return materialize(ranking.abc_classify(self.lines), "abc")

    @cached_property
    def elasticity(self) -> DataFrame:
        return materialize(segments.weather_elasticity(self.lines, self.menu, self.abc), "elasticity")

    @cached_property
    def demand(self) -> DataFrame:
        return aggregates.median_daily_demand(self.lines)

    @cached_property
    def peak(self) -> DataFrame:
        return ranking.peak_slot(self.lines)

    @cached_property
    def profile(self) -> DataFrame:
        return materialize(segments.item_profile(self.elasticity, self.demand, self.peak, self.abc), "profile")

    @cached_property
    def classes(self) -> DataFrame:
        return materialize(segments.demand_class(self.profile), "classes")

    @cached_property
    def segments(self) -> DataFrame:
        return materialize(segments.segment_items(self.profile, self.classes, self.elasticity), "segments")

    @cached_property
    def baseline(self) -> DataFrame:
        return materialize(aggregates.footfall_baseline(self.lines), "baseline")

    @cached_property
    def pivot(self) -> DataFrame:
        return materialize(aggregates.revenue_pivot(self.lines), "pivot")

    @cached_property
    def thresholds(self) -> DataFrame:
        return aggregates.slot_day_thresholds(self.pivot)

    @cached_property
    def footfall(self) -> DataFrame:
        return pricing.footfall_signal(self.baseline, self.policy)

    @cached_property
    def slot_day(self) -> DataFrame:
        return pricing.slot_day_signal(self.pivot, self.thresholds)

    @cached_property
    def recs(self) -> DataFrame:
        recs = pricing.recommend_prices(self.segments, self.footfall, self.slot_day, self.policy)
        return materialize(recs, "recommendations")

    def price_test_lines(self) -> DataFrame:
        """The priced test lines, not yet written."""
        return backtest.price_lines(backtest.test_lines(self.lines), self.recs)

    @cached_property
    def priced(self) -> DataFrame:
        return materialize(self.price_test_lines(), "priced_lines")

    @cached_property
    def breakdown(self) -> DataFrame:
        return materialize(backtest.uplift_by(self.priced, self.segments), "uplift")


# ------------------------------------------------------------ segmentation


def weather_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).elasticity


def elasticity_class_counts(spark: SparkSession, root: str) -> DataFrame:
    el = Stages(spark, root).elasticity
    return (
        aggregates.frequency(el, "elasticity_class", config.ELASTICITY_CLASSES)
        .orderBy("_ord")
        .select(F.col("label").alias("elasticity_class"), F.col("row_count").alias("item_count"))
    )


def top_elastic_items(spark: SparkSession, root: str) -> DataFrame:
    el = Stages(spark, root).elasticity
    return ranking.top_k(el, "elasticity", 30, ["item_name"], ["item_name", "elasticity", "elasticity_class"])


def item_profile(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).profile


def demand_class(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).classes


def item_segments(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).segments


def segment_abc_matrix(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_abc_matrix(Stages(spark, root).segments)


# ----------------------------------------------------------------- pricing


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    return pricing.scenario_grid(Stages(spark, root).segments)


def footfall_signal(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).footfall


def slot_day_signal(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).slot_day


def weather_signal(spark: SparkSession, root: str) -> DataFrame:
    return pricing.weather_signal(Stages(spark, root).segments)


def price_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).recs


def guardrail_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = pricing.guardrail_counts(Stages(spark, root).recs)
    breached = F.col("below_floor") + F.col("over_cap") + F.col("premium_unflagged") > 0
    return counts.withColumn("below_floor", F.when(breached, F.raise_error(F.lit("price guardrails breached"))).otherwise(F.col("below_floor")))


def mean_price_change_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return pricing.mean_price_change(Stages(spark, root).recs, ["segment"])


def mean_price_change_by_condition(spark: SparkSession, root: str) -> DataFrame:
    return pricing.mean_price_change(Stages(spark, root).recs, ["time_slot", "weather"]).drop("row_count")


def price_change_histogram(spark: SparkSession, root: str) -> DataFrame:
    return pricing.histogram(Stages(spark, root).recs, "price_change_pct", 30)


def label_frequencies(spark: SparkSession, root: str) -> DataFrame:
    st = Stages(spark, root)
    seg, recs = st.segments, st.recs
    parts = [
        aggregates.frequency(seg, "rain_boost", ["true", "false"]),
        aggregates.frequency(seg, "segment", config.PRICING_SEGMENTS),
        aggregates.frequency(recs, "direction", config.DIRECTIONS),
        aggregates.frequency(recs, "verdict", config.VERDICTS),
        aggregates.frequency(recs, "day_type", config.DAY_TYPES),
    ]
    out = parts[0].withColumn("_d", F.lit(0))
    for i, p in enumerate(parts[1:], start=1):
        out = out.unionByName(p.withColumn("_d", F.lit(i)))
    return out.orderBy("_d", "_ord").drop("_d", "_ord")


# ---------------------------------------------------------------- backtest


def priced_test_lines(spark: SparkSession, root: str) -> DataFrame:
    """Test-period lines at recommended prices, written with the number of lines without one beside them."""
    from tillwise.plans import runs

    return runs.priced_lines_run(Stages(spark, root), scratch_path(spark, "priced-lines"))


def total_uplift(spark: SparkSession, root: str) -> DataFrame:
    return backtest.total_uplift(Stages(spark, root).priced)


def uplift_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Stages(spark, root).breakdown


def category_slot_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Where dynamic pricing gains within a category: uplift by category and time slot."""
    return backtest.uplift_per(Stages(spark, root).priced, ["category", "time_slot"])


def outlet_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Uplift of every outlet at the chain-wide recommended prices."""
    st = Stages(spark, root)
    priced = backtest.price_lines(backtest.test_lines(st.lines), st.recs, keep=["outlet_id"])
    return backtest.uplift_per(priced, ["outlet_id"])


def top_categories_by_uplift(spark: SparkSession, root: str) -> DataFrame:
    return backtest.top_categories(Stages(spark, root).breakdown, 5)


def top_bottom_categories_by_uplift(spark: SparkSession, root: str) -> DataFrame:
    return backtest.top_and_bottom(Stages(spark, root).breakdown, 8, 2)


def best_conditions(spark: SparkSession, root: str) -> DataFrame:
    st = Stages(spark, root)
    by_cond = pricing.mean_price_change(st.recs, ["time_slot", "weather"])
    return backtest.best_conditions(st.breakdown, st.priced, by_cond)


# ------------------------------------------------- visits, spells and periods


def table_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every table, so that bills and baskets belong to one party."""
    from tillwise.plans import runs

    return runs.visits_run(spark, root, scratch_path(spark, "visits"))


def item_variety(spark: SparkSession, root: str) -> DataFrame:
    """Different items that each outlet and the chain sold by month, answered from stored daily summaries."""
    from tillwise.plans import runs

    return runs.variety_run(spark, root, scratch_path(spark, "variety"))


def recovered_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """What the outlet's latest earlier reading would win back of the lines without a temperature."""
    return readings.recovered_temperatures(raw_lines(spark, root))


def stockout_rain_spells(spark: SparkSession, root: str) -> DataFrame:
    """Whether rain and stock-outs go together: each stock-out spell with the rain spells that it overlaps."""
    return spells.stockout_rain_spells(sheets(spark, root))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by category, time slot and weather with all subtotals, to drill down from the chain's total."""
    return cubes.revenue_cube(lines(spark, root))


def trailing_item_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each item's daily units against its usual level in the four weeks before."""
    return cubes.trailing_demand(lines(spark, root))


# ----------------------------------------------------------------- quality


def blank_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.blank_value_counts(raw_lines(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.domain_violations(raw_lines(spark, root))


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_ids(raw_lines(spark, root))


def revenue_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.revenue_mismatches(lines(spark, root))


def price_tier_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_tier_violations(menu(spark, root))


def line_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.line_profile(lines(spark, root))


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_items(lines(spark, root), menu(spark, root))


def attribute_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.attribute_mismatches(lines(spark, root), menu(spark, root))


def slot_availability_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.slot_availability_violations(lines(spark, root), menu(spark, root))


def item_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.item_attribute_conflicts(lines(spark, root))


def menu_line_key_diff(spark: SparkSession, root: str) -> DataFrame:
    m = menu(spark, root).select("item_name")
    sold = lines(spark, root).select("item_name")
    return quality.key_diff(m, sold, "item_name", "menu_only", "lines_only")


def day_sheet_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.day_sheet_reconciliation(lines(spark, root), sheets(spark, root))


def missing_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_days(lines(spark, root))


# ------------------------------------------------------- daily table, stats


def daily_table(valid: DataFrame, sheet: DataFrame) -> DataFrame:
    """Sheets inner-joined to daily metrics per outlet-day, with the out-of-stock flag."""
    metrics = aggregates.daily_metrics(valid).drop(*aggregates.DAY_ATTRIBUTES)
    joined = sheet.join(metrics, ["outlet_id", "sale_date"], "inner")
    return joined.withColumn(
        "out_of_stock_flag", F.when(F.col("out_of_stock_items") != "", F.lit(1)).otherwise(F.lit(0)).cast("long")
    )


def pairwise_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.pairwise_correlation(daily_table(lines(spark, root), sheets(spark, root)))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    pairs = materialize(pairwise_correlations(spark, root), "correlations")
    return stats.correlation_matrix(pairs)


def selected_correlations(spark: SparkSession, root: str) -> DataFrame:
    pairs = materialize(pairwise_correlations(spark, root), "correlations")
    return stats.select_pairs(pairs)


def expectation_warnings(spark: SparkSession, root: str) -> DataFrame:
    """ABC classes and priority correlations that leave their expected ranges."""
    return expectations.range_warnings(abc_summary(spark, root), selected_correlations(spark, root))


# -------------------------------------------------------------- time series


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.chain_decomposition(lines(spark, root))


def outlet_seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.outlet_decomposition(lines(spark, root))[0]


def outlets_without_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Outlets whose daily revenue has a gap or is too short to decompose, with the reason."""
    return timeseries.outlet_decomposition(lines(spark, root))[1]


def _decomposed(spark: SparkSession, root: str) -> DataFrame:
    return materialize(seasonal_decomposition(spark, root), "decomposition")


def weekly_seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.weekly_profile(_decomposed(spark, root))


def monthly_trend_direction(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.trend_direction(_decomposed(spark, root))


def decomposition_summary(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.decomposition_summary(_decomposed(spark, root))


def price_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    return pricing.lookup_prices(Stages(spark, root).recs, read_raw(spark, root, "price_requests"))


def item_pair_co_occurrence(spark: SparkSession, root: str) -> DataFrame:
    return baskets.co_occurrence(lines(spark, root))


def item_bundle_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Up to three items to suggest with each item."""
    return baskets.bundle_suggestions(materialize(lines(spark, root).select(*baskets.BASKET, "item_name"), "basket-lines"))


def stockout_lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue lost on days when a category was out of stock."""
    return stockouts.lost_sales(Stages(spark, root).lines, materialize(sheets(spark, root), "sheets"))


def revenue_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as known on every past day, to see when it has settled."""
    return settling.revenue_as_known(raw_lines(spark, root))


# ------------------------------------------------------------- whole jobs


def daily_table_build(spark: SparkSession, root: str) -> DataFrame:
    from tillwise.plans import runs

    return runs.ingestion(spark, root, scratch_path(spark, "ingestion"))


def price_recommendation_run(spark: SparkSession, root: str) -> DataFrame:
    from tillwise.plans import runs

    return runs.pricing_run(spark, root, scratch_path(spark, "pricing"))


def revenue_backtest_run(spark: SparkSession, root: str) -> DataFrame:
    from tillwise.plans import runs

    return runs.backtest_run(spark, root, scratch_path(spark, "backtest"))


# --------------------------------------------------------------- modelling


class ModelStages:
    """Feature table, date split, folds and fitted demand models, built on first use."""

    FOLDS = 5

    def __init__(self, spark: SparkSession, root: str, stages: Stages | None = None):
        self.spark = spark
        self.root = root
        self.st = stages or Stages(spark, root)

    def feature_rows(self) -> DataFrame:
        """The feature table, not yet written."""
        return features.feature_matrix(self.st.lines, self.st.segments, encoder=self.encoder)

    @cached_property
    def features(self) -> DataFrame:
        return materialize(self.feature_rows(), "features")

    @cached_property
    def encoder(self):
        return features.category_encoder(self.st.lines.join(self.st.segments.select("item_name"), "item_name", "left_semi"))

    @cached_property
    def train(self) -> DataFrame:
        return models.spread(self.features.filter(F.col("split") == "train")).cache()

    @cached_property
    def linear(self) -> "models.LinearModel":
        return models.fit_linear(self.features.filter(F.col("split") == "train"))

    @cached_property
    def forest(self):
        return models.fit_forest(self.train, config.PRIMARY_FOREST)

    @cached_property
    def linear_scored(self) -> DataFrame:
        return materialize(models.score(self.features, self.linear.prediction()), "linear_scored")

    @cached_property
    def forest_scored(self) -> DataFrame:
        return materialize(models.score_forest(self.forest, self.features), "forest_scored")

    def test_rmse(self, scored: DataFrame) -> float:
        m = models.regression_metrics(scored.filter(F.col("split") == "test"))
        rows = m.collect()
        return rows[0].rmse if rows else float("nan")

    @cached_property
    def selection(self) -> tuple[str, float, float | None]:
        """('primary' or 'fallback', primary test RMSE, fallback test RMSE or None)."""
        primary = self.test_rmse(self.forest_scored)
        linear = self.test_rmse(self.linear_scored)
        if not primary >= linear:
            return "primary", primary, None
        fb = models.fit_forest(self.train, config.FALLBACK_FOREST)
        fb_scored = materialize(models.score_forest(fb, self.features), "fallback_scored")
        fb_rmse = self.test_rmse(fb_scored)
        self._fallback = (fb, fb_scored)
        return ("fallback" if fb_rmse <= primary else "primary"), primary, fb_rmse

    @cached_property
    def kept_forest(self):
        kept = self.selection[0]
        return self._fallback if kept == "fallback" else (self.forest, self.forest_scored)

    @cached_property
    def kept_params(self) -> config.ForestParams:
        return config.FALLBACK_FOREST if self.selection[0] == "fallback" else config.PRIMARY_FOREST

    @cached_property
    def folds(self) -> DataFrame:
        """Training rows with a 0-based contiguous ``fold`` in (sale_date, transaction_id) order."""
        ranked = ranking.banded_rank(
            self.features.filter(F.col("split") == "train"),
            [F.col("sale_date"), F.floor(F.col("transaction_id") / F.lit(1 << 20))],
            [F.col("transaction_id")],
        )
        n = ranked.agg(F.count(F.lit(1))).scalar()
        with_fold = ranked.withColumn("fold", models.fold_expr(F.col("rank"), n, self.FOLDS))
        return models.spread(materialize(with_fold, "folds")).cache()

    def _fold_rmses(self, fit_score) -> list[float]:
        """RMSE of ``fit_score`` on each fold, the five fits running concurrently."""
        folds = self.folds

        def one(k: int) -> float:
            scored = fit_score(k, folds.filter(F.col("fold") != k), folds.filter(F.col("fold") == k))
            return models.regression_metrics(scored, by=[]).collect()[0].rmse

        return models.run_concurrently(one, list(range(self.FOLDS)), self.FOLDS)

    @cached_property
    def cv_linear(self) -> list[float]:
        fits = models.fit_linear_folds(self.folds, "fold", self.FOLDS)
        pred = F.lit(None).cast("double")
        for k, m in enumerate(fits):
            pred = F.when(F.col("fold") == k, m.prediction()).otherwise(pred)
        scored = models.score(self.folds, pred, keep=("transaction_id", "fold"))
        per = models.regression_metrics(scored, by=["fold"]).collect()
        by_fold = {r.fold: r.rmse for r in per}
        return [by_fold[k] for k in range(self.FOLDS)]

    @cached_property
    def fold_sizes(self) -> dict[int, int]:
        sizes = {r.fold: r.n for r in self.folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {k: sizes.get(k, 0) for k in range(self.FOLDS)}

    def cv_forest(self, params: config.ForestParams) -> list[float]:
        total = sum(self.fold_sizes.values())
        if total <= forests.MAX_ROWS:
            fits = [(total - n, k) for k, n in self.fold_sizes.items()]
            errors = forests.fold_errors(self.folds, fits, params)
            return [errors[fit][1] for fit in fits]

        def fit_score(k, rest, held):
            return models.score_forest(models.fit_forest(rest, params, concurrent=self.FOLDS), held, keep=("transaction_id",))

        return self._fold_rmses(fit_score)

    def learning_curve(self, params: config.ForestParams = config.PRIMARY_FOREST, steps: int = 10) -> DataFrame:
        """Forest train and validation RMSE at 10% … 100% of each fold's training rows."""
        folds, fold_n = self.folds, self.fold_sizes
        total = sum(fold_n.values())

        def train_rows(pct: int, k: int) -> int:
            return max(1, ((total - fold_n[k]) * pct) // 100)

        def one(task: tuple[int, int]) -> tuple[float, float]:
            pct, k = task
            start = sum(fold_n[j] for j in range(k))
            pos = F.when(F.col("rank") <= start, F.col("rank")).otherwise(F.col("rank") - fold_n[k])
            held = F.col("fold") == k
            used = folds.filter(held | (pos <= train_rows(pct, k))).withColumn("side", F.when(held, "held").otherwise("train"))
            part = used.filter(~held).repartition(models.partitions_for(train_rows(pct, k)))
            fit = models.fit_forest(part, params, concurrent=self.FOLDS)
            scored = models.regression_metrics(models.score_forest(fit, used, keep=("side",)), by=["side"])
            rmse = {r.side: r.rmse for r in scored.collect()}
            return rmse["train"], rmse["held"]

        # All fits are worked on together, largest first.
        sizes_pct = [step * 100 // steps for step in range(1, steps + 1)]
        tasks = [(pct, k) for pct in reversed(sizes_pct) for k in range(self.FOLDS)]
        if total <= forests.MAX_ROWS:
            found = forests.fold_errors(folds, [(train_rows(*task), task[1]) for task in tasks], params)
            errors = {task: found[train_rows(*task), task[1]] for task in tasks}
        else:
            width = max(self.FOLDS, self.spark.sparkContext.defaultParallelism // models.partitions_for(total))
            errors = dict(zip(tasks, models.run_concurrently(one, tasks, width)))
        rows = []
        for pct in sizes_pct:
            train, held = zip(*[errors[pct, k] for k in range(self.FOLDS)])
            rows.append((pct, train_rows(pct, 0), float(np.mean(train)), float(np.std(train)), float(np.mean(held)), float(np.std(held))))
        return self.spark.createDataFrame(
            rows,
            "size_pct long, train_rows long, train_rmse_mean double, train_rmse_std double, val_rmse_mean double, val_rmse_std double",
        )

    def metrics(self, forest_scored: DataFrame | None = None) -> DataFrame:
        """Errors of the linear model and of ``forest_scored`` (the kept forest's rows unless given)."""
        lin = models.regression_metrics(self.linear_scored).withColumn("model", F.lit("linear"))
        fst = models.regression_metrics(forest_scored or self.kept_forest[1]).withColumn("model", F.lit("forest"))
        return lin.unionByName(fst).select("model", "split", "mae", "rmse", "r2")

    def cv_table(self, params: config.ForestParams | None = None) -> DataFrame:
        rows = []
        forest = self.cv_forest(params or self.kept_params)
        for name, vals in (("linear", self.cv_linear), ("forest", forest)):
            rows.append((name, float(np.mean(vals)), float(np.std(vals))))
        return self.spark.createDataFrame(rows, "model string, cv_rmse double, cv_std double")

    def summary(self, forest_scored: DataFrame | None = None, params: config.ForestParams | None = None) -> DataFrame:
        """Errors and cross-validated errors per model; the kept forest's unless another is given."""
        m = self.metrics(forest_scored)
        wide = m.groupBy("model").agg(
            *[
                F.max(F.when(F.col("split") == s, F.col(c))).alias(f"{s}_{c}")
                for s in ("train", "test")
                for c in ("mae", "rmse", "r2")
            ]
        )
        return wide.join(self.cv_table(params), "model").select(
            "model", "train_mae", "train_rmse", "train_r2", "test_mae", "test_rmse", "test_r2", "cv_rmse", "cv_std",
            F.when(F.col("model") == "linear", 0).otherwise(1).alias("_o"),
        ).orderBy("_o").drop("_o")


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The model's feature table, written with the number of lines without a segment beside it."""
    from tillwise.plans import runs

    return runs.features_run(ModelStages(spark, root), scratch_path(spark, "feature-matrix"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return features.split_summary(ModelStages(spark, root).features)


def target_summary(spark: SparkSession, root: str) -> DataFrame:
    return features.target_summary(ModelStages(spark, root).features)


def decode_features(spark: SparkSession, root: str) -> DataFrame:
    fm = ModelStages(spark, root).features
    if fm.filter(F.col("split") == "test").limit(1).count() == 0:
        raise ValueError("the feature table has no test rows")
    return features.decode_features(fm)


def linear_demand_model(spark: SparkSession, root: str) -> DataFrame:
    return ModelStages(spark, root).linear_scored


def forest_demand_model(spark: SparkSession, root: str) -> DataFrame:
    return ModelStages(spark, root).forest_scored


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    ms = ModelStages(spark, root)
    return ms.metrics(ms.forest_scored)


def cross_validated_rmse(spark: SparkSession, root: str) -> DataFrame:
    return ModelStages(spark, root).cv_table(config.PRIMARY_FOREST)


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    return ModelStages(spark, root).learning_curve(config.PRIMARY_FOREST)


def demand_model_run(spark: SparkSession, root: str) -> DataFrame:
    from tillwise.plans import runs

    return runs.modelling_run(spark, root, scratch_path(spark, "modelling"))


def forest_selection(spark: SparkSession, root: str) -> DataFrame:
    kept, primary, fallback = ModelStages(spark, root).selection
    return spark.createDataFrame([(kept, primary, fallback)], "kept string, primary_test_rmse double, fallback_test_rmse double")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    ms = ModelStages(spark, root)
    importances = models.feature_importance(ms.kept_forest[0])
    if models.leading_feature(importances) == "base_price":
        warnings.warn("base_price is the most important feature: the model may predict demand from price alone", stacklevel=2)
    return models.importance_table(importances, spark)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The figures of ``regression_metrics`` and ``cross_validated_rmse`` side by side."""
    ms = ModelStages(spark, root)
    s = ms.summary(ms.forest_scored, config.PRIMARY_FOREST)
    lin_test = s.filter(F.col("model") == "linear").select("test_rmse").scalar()
    return s.select(
        "*",
        ((lin_test - F.col("test_rmse")) / lin_test * 100.0).alias("rmse_gain_pct"),
        (F.col("train_rmse") / F.col("test_rmse")).alias("overfit_ratio"),
        (F.col("test_rmse") > F.col("train_rmse") * 1.5).alias("overfit_warning"),
    )


def kpi_report(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures of sales, segments, models and back-test in one row."""
    from tillwise.plans import runs

    return runs.evaluation_run(spark, root, scratch_path(spark, "evaluation"))


def input_validation_run(spark: SparkSession, root: str) -> DataFrame:
    """Every check of the delivered tables at once, before anything is priced."""
    from tillwise.plans import runs

    return runs.validation_run(spark, root, scratch_path(spark, "validation"))
