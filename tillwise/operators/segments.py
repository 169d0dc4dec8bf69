"""Weather elasticity, item profiles, demand classes and pricing segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import config
from tillwise.functions import round_half_even
from tillwise.operators.aggregates import weather_quantities
from tillwise.operators.ranking import demand_class as _demand_class

QTY_COLUMNS = ("qty_dry", "qty_drizzle", "qty_heavy", "qty_clear")


def elasticity_class(e: Column) -> Column:
    """Class of a (rounded) elasticity: ≥ 2, ≥ 1 and ≥ 0.3 cuts."""
    hi, mid, lo = config.ELASTICITY_CUTS
    return (
        F.when(e >= hi, config.ELASTICITY_CLASSES[0])
        .when(e >= mid, config.ELASTICITY_CLASSES[1])
        .when(e >= lo, config.ELASTICITY_CLASSES[2])
        .otherwise(config.ELASTICITY_CLASSES[3])
    )


def condition_profile(df: DataFrame) -> DataFrame:
    """Elasticity and variation columns from the four weather unit totals.

    E = |dry − heavy| / d / 0.30 with d = heavy, or 0.5 when heavy is 0, to
    4 places; the class uses the rounded E. Across the four totals: sample
    CV and clear-after-rain / mean (a 0 mean counts as 0.001), rain boost
    (heavy > dry) and the peak state, ties in domain order.
    """
    dry, drizzle, heavy, clear = (F.col(c).cast("double") for c in QTY_COLUMNS)
    divisor = F.when(heavy == 0, F.lit(config.ELASTICITY_ZERO_DIVISOR)).otherwise(heavy)
    e = round_half_even(F.abs(dry - heavy) / divisor / F.lit(config.ELASTICITY_SWING), 4)
    mean = (dry + drizzle + heavy + clear) / F.lit(4.0)
    var = (
        (dry - mean) * (dry - mean)
        + (drizzle - mean) * (drizzle - mean)
        + (heavy - mean) * (heavy - mean)
        + (clear - mean) * (clear - mean)
    ) / F.lit(3.0)
    safe_mean = F.when(mean == 0, F.lit(0.001)).otherwise(mean)
    qty = F.array(*[F.col(c) for c in QTY_COLUMNS])
    peak = F.element_at(
        F.array(*[F.lit(w) for w in config.WEATHER]), F.array_position(qty, F.array_max(qty)).cast("int")
    )
    return df.select(
        "*",
        e.alias("elasticity"),
        elasticity_class(e).alias("elasticity_class"),
        round_half_even(F.sqrt(var) / safe_mean, 4).alias("demand_cv"),
        (F.col("qty_heavy") > F.col("qty_dry")).alias("rain_boost"),
        round_half_even(clear / safe_mean, 4).alias("clear_rain_multiplier"),
        peak.alias("peak_weather"),
    )


def weather_elasticity(lines: DataFrame, menu: DataFrame, abc: DataFrame) -> DataFrame:
    """Per sold menu item: units per weather state, elasticity, class, CV, rain boost, peak.

    Items need a menu row and an ABC row (inner joins); category, tier and
    base price come from the menu. Ordered by elasticity descending, name.
    """
    wide = weather_quantities(lines, "item_name").select(
        "item_name", *[F.col(f"qty_{i}").alias(c) for i, c in enumerate(QTY_COLUMNS)]
    )
    joined = (
        wide.join(menu.select("item_name", "category", "price_tier", "base_price"), "item_name")
        .join(abc.select("item_name", "abc_class"), "item_name")
        .select("item_name", "category", "price_tier", "base_price", "abc_class", *QTY_COLUMNS)
    )
    return condition_profile(joined).orderBy(F.desc("elasticity"), "item_name")


def _require(cols: list[str], message: str) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return F.when(ok, F.col("item_name")).otherwise(F.raise_error(F.concat(F.lit(message), F.col("item_name"))))


def item_profile(elasticity: DataFrame, demand: DataFrame, peak: DataFrame, abc: DataFrame) -> DataFrame:
    """One row per elastic item with demand, peak slot and ABC revenue; a gap fails the job."""
    joined = (
        elasticity.select("item_name", "abc_class", "elasticity", "elasticity_class", "rain_boost")
        .join(demand.select("item_name", "median_daily_qty"), "item_name", "left")
        .join(peak.select("item_name", "peak_slot"), "item_name", "left")
        .join(abc.select("item_name", "total_revenue", "transaction_count"), "item_name", "left")
    )
    cols = [
        "abc_class",
        "total_revenue",
        "transaction_count",
        "median_daily_qty",
        "elasticity",
        "elasticity_class",
        "peak_slot",
        "rain_boost",
    ]
    return joined.select(_require(cols, "item profile has a gap for item ").alias("item_name"), *cols)


def demand_class(profile: DataFrame) -> DataFrame:
    """High and Low Demand halves of the profiled items (see ``ranking.demand_class``)."""
    return _demand_class(profile)


def segment_items(
    profile: DataFrame, classes: DataFrame, elasticity: DataFrame, threshold: float = config.HIGH_ELASTICITY
) -> DataFrame:
    """Pricing segment per item from its demand class and elasticity group."""
    high_e = F.col("elasticity") >= threshold
    high_d = F.col("demand_class") == "High Demand"
    seg = (
        F.when(high_d & high_e, config.PRICING_SEGMENTS[0])
        .when(high_d, config.PRICING_SEGMENTS[1])
        .when(high_e, config.PRICING_SEGMENTS[2])
        .otherwise(config.PRICING_SEGMENTS[3])
    )
    joined = profile.join(classes.select("item_name", "demand_class"), "item_name").join(
        elasticity.select("item_name", "category", "price_tier", "base_price"), "item_name"
    )
    return joined.select(
        "item_name",
        "category",
        "price_tier",
        "base_price",
        "abc_class",
        "total_revenue",
        "transaction_count",
        "median_daily_qty",
        "demand_class",
        "elasticity",
        "elasticity_class",
        F.when(high_e, "High Elasticity").otherwise("Low Elasticity").alias("elasticity_group"),
        seg.alias("segment"),
        "peak_slot",
        "rain_boost",
    )


def segment_abc_matrix(segments: DataFrame) -> DataFrame:
    """Item counts by pricing segment × ABC class over the full 4 × 3 grid."""
    from tillwise.operators.aggregates import grid_frame

    grid = grid_frame(segments.sparkSession, ["segment", "abc_class"], [config.PRICING_SEGMENTS, config.ABC_CLASSES])
    counts = segments.groupBy("segment", "abc_class").agg(F.count(F.lit(1)).alias("item_count"))
    return (
        F.broadcast(grid)
        .join(counts, ["segment", "abc_class"], "left")
        .select("segment", "abc_class", F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )
