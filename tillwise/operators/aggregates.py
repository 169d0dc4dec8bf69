"""Grouped aggregates and pivots over valid sales lines.

Every aggregate is one ``groupBy().agg`` with conditional sums, so each needs
a single shuffle and map-side partial aggregation; skewed keys (a house item
holding a large share of lines) collapse to one partial row per map task.
Fixed domains are always passed in, so no pivot needs a value-discovery job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import config
from tillwise.functions import domain_position, round_half_even


def domain_frame(spark, name: str, values: Sequence[str]) -> DataFrame:
    """A small literal table of an ordered domain: ``name`` and ``_ord``."""
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], f"{name} string, _ord int")


def grid_frame(spark, names: Sequence[str], domains: Sequence[Sequence[str]]) -> DataFrame:
    """The full product of small ordered domains as a literal table with ``_ord``."""
    rows: list[tuple] = [()]
    for values in domains:
        rows = [r + (v,) for r in rows for v in values]
    schema = ", ".join(f"{n} string" for n in names) + ", _ord int"
    return spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], schema)


DAY_ATTRIBUTES = ("month", "day_of_week", "is_weekend", "weather", "temperature", "academic_period", "footfall")


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0))).cast("long")


def daily_metrics(lines: DataFrame) -> DataFrame:
    """Per outlet and sale day: day attributes and line, unit and revenue totals.

    Day attributes come from the line with the smallest transaction id. Cold
    and hot units, Premium and vegetarian revenue and order-type counts are
    conditional sums of the same pass; empty subsets give 0.
    """
    attrs = F.min_by(F.struct(*[F.col(c) for c in DAY_ATTRIBUTES]), F.col("transaction_id"))
    agg = lines.groupBy("outlet_id", "sale_date").agg(
        attrs.alias("_day"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("revenue").cast("long").alias("total_revenue"),
        _sum_if(F.col("category").isin(*config.COLD_CATEGORIES), F.col("quantity")).alias("cold_quantity"),
        _sum_if(F.col("category").isin(*config.HOT_CATEGORIES), F.col("quantity")).alias("hot_quantity"),
        _sum_if(F.col("price_tier") == "Premium", F.col("revenue")).alias("premium_revenue"),
        _sum_if(F.col("is_vegetarian"), F.col("revenue")).alias("vegetarian_revenue"),
        F.count_if(F.col("order_type") == "Takeaway").cast("long").alias("takeaway_count"),
        F.count_if(F.col("order_type") == "Dine-in").cast("long").alias("dine_in_count"),
        F.count_distinct("item_name").alias("unique_items"),
        F.count_distinct("category").alias("unique_categories"),
    )
    return agg.select(
        "outlet_id",
        "sale_date",
        *[F.col("_day." + c).alias(c) for c in DAY_ATTRIBUTES],
        "total_transactions",
        "total_quantity",
        "total_revenue",
        round_half_even(F.col("total_revenue") / F.col("total_transactions"), 2).alias("mean_line_revenue"),
        "cold_quantity",
        "hot_quantity",
        "premium_revenue",
        "vegetarian_revenue",
        "takeaway_count",
        "dine_in_count",
        "unique_items",
        "unique_categories",
        F.when(F.col("_day.is_weekend"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("weekend_flag"),
    )


def dataset_overview(lines: DataFrame, menu: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row: line, menu and sheet counts, distinct items, dates, revenue, out-of-stock days."""
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("item_name").alias("item_count"),
        F.count_distinct("category").alias("category_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.sum("revenue").cast("long").alias("total_revenue"),
    )
    menu_rows = menu.agg(F.count(F.lit(1)).alias("menu_rows"))
    sheet_stats = sheets.agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.count_if(F.col("out_of_stock_items") != "").cast("long").alias("out_of_stock_days"),
    )
    return line_stats.select(
        "*",
        menu_rows.scalar().alias("menu_rows"),
        sheet_stats.select("sheet_rows").scalar().alias("sheet_rows"),
        sheet_stats.select("out_of_stock_days").scalar().alias("out_of_stock_days"),
    )


DESCRIBE_COLUMNS = ("temperature", "base_price", "quantity", "footfall", "revenue")


def _long_form(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "v") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(F.inline(pairs)).filter(F.col(value).isNotNull())


def describe(df: DataFrame, cols: Sequence[str] = DESCRIBE_COLUMNS, key: str | None = "column_name") -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max, to 2 places.

    Quartiles use linear interpolation at position p × (n − 1). Spark's exact
    ``percentile`` keeps a value-to-count map per group with partial merges,
    so its memory grows with distinct values, not rows.
    """
    long = _long_form(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("v").alias("max"),
    )
    order = domain_position("column_name", list(cols))
    out = stats.select(
        "column_name",
        round_half_even("count", 2).alias("count"),
        round_half_even("mean", 2).alias("mean"),
        round_half_even("std", 2).alias("std"),
        round_half_even("min", 2).alias("min"),
        round_half_even(F.col("_q")[0], 2).alias("p25"),
        round_half_even(F.col("_q")[1], 2).alias("p50"),
        round_half_even(F.col("_q")[2], 2).alias("p75"),
        round_half_even("max", 2).alias("max"),
        order.alias("_ord"),
    ).orderBy("_ord")
    out = out.drop("_ord")
    return out if key else out.drop("column_name")


def corrected_moments(n: Column, g1: Column, g2: Column) -> tuple[Column, Column]:
    """Bias-corrected skewness G1 and excess kurtosis G2 from Spark's population forms."""
    nd = n.cast("double")
    skew = F.when(nd >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    kurt = F.when(nd >= 4, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    return skew, kurt


def group_stats(lines: DataFrame, by: str = "category", value: str = "revenue") -> DataFrame:
    """Per group: count, sum; mean, median, sample std (2 places); G1 and G2 (3 places)."""
    agg = lines.groupBy(by).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(value).cast("long").alias(value),
        F.avg(value).alias("_mean"),
        F.median(value).alias("_median"),
        F.stddev_samp(value).alias("_std"),
        F.skewness(value).alias("_g1"),
        F.kurtosis(value).alias("_g2"),
        (F.min(value) == F.max(value)).alias("_const"),
    )
    skew, kurt = corrected_moments(F.col("line_count"), F.col("_g1"), F.col("_g2"))
    const = F.col("_const")
    return agg.select(
        by,
        "line_count",
        value,
        round_half_even("_mean", 2).alias("mean"),
        round_half_even("_median", 2).alias("median"),
        F.when(~const, round_half_even("_std", 2)).alias("std"),
        F.when(~const, round_half_even(skew, 3)).alias("skewness"),
        F.when(~const, round_half_even(kurt, 3)).alias("kurtosis"),
    ).orderBy(F.desc(value), by)


def slot_day_cells(lines: DataFrame) -> DataFrame:
    """Revenue sum and line count per (time_slot, day_of_week) over the full 4 × 7 grid."""
    spark = lines.sparkSession
    cells = lines.groupBy("time_slot", "day_of_week").agg(
        F.sum("revenue").cast("long").alias("_rev"), F.count(F.lit(1)).alias("_n")
    )
    grid = grid_frame(spark, ["time_slot", "day_of_week"], [config.SLOTS, config.DAYS])
    return F.broadcast(grid).join(cells, ["time_slot", "day_of_week"], "left")


def revenue_pivot(lines: DataFrame) -> DataFrame:
    """Revenue by time slot and weekday for all 28 cells, empty cells 0 (long form)."""
    return (
        slot_day_cells(lines)
        .select("time_slot", "day_of_week", F.coalesce("_rev", F.lit(0)).cast("long").alias("revenue"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def order_value_pivot(lines: DataFrame) -> DataFrame:
    """Mean revenue per line by slot and weekday, rounded half to even; empty cells 0."""
    mean = F.rint(F.col("_rev").cast("double") / F.col("_n")).cast("long")
    return (
        slot_day_cells(lines)
        .select("time_slot", "day_of_week", F.coalesce(mean, F.lit(0)).cast("long").alias("mean_line_value"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


def wide_to_long(df: DataFrame, keys: Sequence[str], columns: dict[str, str], name: str, value: str) -> DataFrame:
    """Stack named columns into ``(name, value)`` rows, one per column, in the given order."""
    pairs = F.array(*[F.struct(F.lit(label).alias(name), F.col(col).alias(value)) for label, col in columns.items()])
    return df.select(*keys, F.inline(pairs))


def weather_quantities(lines: DataFrame, by: str) -> DataFrame:
    """Units per ``by`` in each weather state (columns ``qty_0`` … ``qty_3``), zero-filled."""
    return lines.groupBy(by).agg(
        *[_sum_if(F.col("weather") == w, F.col("quantity")).alias(f"qty_{i}") for i, w in enumerate(config.WEATHER)]
    )


def category_weather_quantity(lines: DataFrame) -> DataFrame:
    """Units by category × weather state over the full grid, with the category total."""
    wide = weather_quantities(lines, "category")
    total = sum((F.col(f"qty_{i}") for i in range(len(config.WEATHER))), F.lit(0))
    long = wide.select(
        "category",
        total.cast("long").alias("category_total"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(w).alias("weather"), F.col(f"qty_{i}").alias("quantity"), F.lit(i).alias("_w"))
                    for i, w in enumerate(config.WEATHER)
                ]
            )
        ),
    )
    return long.select("category", "weather", "quantity", "category_total", "_w").orderBy(
        F.desc("category_total"), "category", "_w"
    ).drop("_w")


def category_top_tier(lines: DataFrame) -> DataFrame:
    """Revenue per category and its highest-revenue tier (ties: alphabetically first tier)."""
    per_tier = lines.groupBy("category", "price_tier").agg(F.sum("revenue").cast("long").alias("_rev"))
    return (
        per_tier.groupBy("category")
        .agg(
            F.sum("_rev").cast("long").alias("revenue"),
            F.min_by("price_tier", F.struct(-F.col("_rev"), F.col("price_tier"))).alias("top_tier"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def daily_item_units(lines: DataFrame) -> DataFrame:
    """Units per (item_name, sale_date), summed over all outlets; zero days absent."""
    return lines.groupBy("item_name", "sale_date").agg(F.sum("quantity").cast("long").alias("daily_qty"))


def median_daily_demand(lines: DataFrame) -> DataFrame:
    """Per item, the median of its chain-wide daily units over its sale days."""
    return (
        daily_item_units(lines)
        .groupBy("item_name")
        .agg(F.median("daily_qty").cast("double").alias("median_daily_qty"), F.count(F.lit(1)).alias("sale_days"))
    )


def approx_median_daily_demand(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per item, an approximate median of daily units (a real daily sum within 1/accuracy of rank)."""
    return (
        daily_item_units(lines)
        .groupBy("item_name")
        .agg(
            F.percentile_approx("daily_qty", 0.5, accuracy).cast("double").alias("median_daily_qty"),
            F.count(F.lit(1)).alias("sale_days"),
        )
    )


def approx_group_quantiles(lines: DataFrame, by: str = "category", value: str = "revenue", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of ``value`` per group; each is an actual value of the group."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        lines.groupBy(by)
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
        .select(
            by,
            "line_count",
            F.col("_q")[0].cast("long").alias("p25"),
            F.col("_q")[1].cast("long").alias("p50"),
            F.col("_q")[2].cast("long").alias("p75"),
        )
    )


def outlet_day_footfall(lines: DataFrame) -> DataFrame:
    """Footfall and weekday per (outlet_id, sale_date) from the smallest transaction id."""
    day = F.min_by(F.struct("footfall", "day_of_week"), F.col("transaction_id"))
    return lines.groupBy("outlet_id", "sale_date").agg(day.alias("_d")).select(
        "outlet_id", "sale_date", "_d.footfall", "_d.day_of_week"
    )


def footfall_baseline(lines: DataFrame) -> DataFrame:
    """Median footfall per weekday over outlet-days, and per day type the median of weekday medians."""
    spark = lines.sparkSession
    per_day = (
        outlet_day_footfall(lines)
        .groupBy("day_of_week")
        .agg(F.median("footfall").cast("double").alias("median_footfall"))
    )
    types = spark.createDataFrame(
        [(d, t) for t in config.DAY_TYPES for d in config.DAY_TYPE_DAYS[t]], "day_of_week string, label string"
    )
    per_type = (
        per_day.join(F.broadcast(types), "day_of_week")
        .groupBy("label")
        .agg(F.median("median_footfall").cast("double").alias("median_footfall"))
    )
    weekday = per_day.select(
        F.lit("weekday").alias("kind"),
        F.col("day_of_week").alias("label"),
        "median_footfall",
        domain_position("day_of_week", config.DAYS).alias("_ord"),
    )
    day_type = per_type.select(
        F.lit("day_type").alias("kind"),
        "label",
        "median_footfall",
        (domain_position("label", config.DAY_TYPES) + 10).alias("_ord"),
    )
    return weekday.unionByName(day_type).orderBy("_ord").drop("_ord")


def slot_day_thresholds(pivot: DataFrame) -> DataFrame:
    """25th and 75th percentiles of the 28 slot × weekday cell revenues, zero cells included."""
    q = F.percentile(F.col("revenue").cast("double"), F.array(F.lit(0.25), F.lit(0.75)))
    return pivot.agg(q.alias("_q")).select(F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p75"))


def frequency(df: DataFrame, col: str, domain: Sequence, dimension: str | None = None) -> DataFrame:
    """Row count per label of ``col`` with every domain label listed (0 when absent)."""
    spark = df.sparkSession
    labels = spark.createDataFrame([(str(v), i) for i, v in enumerate(domain)], "label string, _ord int")
    counts = df.groupBy(F.col(col).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    out = F.broadcast(labels).join(counts, "label", "left").select(
        F.lit(dimension or col).alias("dimension"),
        "label",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "_ord",
    )
    return out


def sales_share(lines: DataFrame) -> DataFrame:
    """Lines, revenue and revenue share by category, month, hour, table, order type, vegetarian flag."""
    hour = F.substring("order_time", 1, 2).cast("int").cast("string")
    dims = {
        "category": F.col("category"),
        "month": F.col("month"),
        "hour": hour,
        "table_no": F.col("table_no").cast("string"),
        "order_type": F.col("order_type"),
        "is_vegetarian": F.when(F.col("is_vegetarian"), "true").when(~F.col("is_vegetarian"), "false"),
    }
    exploded = lines.select(
        "revenue",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), v.alias("label")) for d, v in dims.items()])),
    )
    agg = exploded.groupBy("dimension", "label").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("revenue").cast("long").alias("revenue")
    )
    total = lines.agg(F.sum("revenue")).scalar()
    return agg.select(
        "dimension",
        "label",
        "line_count",
        "revenue",
        F.when(total == 0, F.lit(0.0))
        .otherwise(round_half_even(F.col("revenue") / total.cast("double") * 100.0, 2))
        .alias("revenue_pct"),
    ).orderBy("dimension", F.desc("revenue"), "label")


def weather_lift(daily: DataFrame, baseline: str = "Dry Day") -> DataFrame:
    """Mean daily footfall and units per weather state, relative to the baseline state."""
    per = daily.groupBy("weather").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.avg("footfall").alias("mean_footfall"),
        F.avg("total_quantity").alias("mean_units"),
    )
    base = per.filter(F.col("weather") == baseline)
    base_foot = base.select(F.max("mean_footfall")).scalar()
    base_units = base.select(F.max("mean_units")).scalar()
    return per.select(
        "weather",
        "day_count",
        "mean_footfall",
        "mean_units",
        F.when(base_foot != 0, F.col("mean_footfall") / base_foot).alias("footfall_lift"),
        F.when(base_units != 0, F.col("mean_units") / base_units).alias("units_lift"),
    ).orderBy(domain_position("weather", config.WEATHER))
