"""Static versus dynamic revenue back-test of the recommended prices.

Test-period lines are joined to the recommendations on item, slot, day type
and weather. The four-part key splits a hot item's lines over 32 keys, and
AQE's skew-join handling splits what remains; quantities are held fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import config
from tillwise.functions import domain_position, round_half_even


def test_lines(lines: DataFrame, start=config.TEST_START) -> DataFrame:
    """Valid lines on or after the first test day, with the pricing day type (Fri-Sun weekend)."""
    weekend = config.DAY_TYPE_DAYS["Weekend"]
    return lines.filter(F.col("sale_date") >= F.lit(start)).withColumn(
        "day_type", F.when(F.col("day_of_week").isin(*weekend), "Weekend").otherwise("Weekday")
    )


PRICED_COLUMNS = (
    "transaction_id",
    "sale_date",
    "item_name",
    "category",
    "time_slot",
    "day_type",
    "weather",
    "base_price",
    "recommended_price",
    "quantity",
    "static_revenue",
    "dynamic_revenue",
    "revenue_difference",
    "direction",
    "verdict",
    "review_flag",
    "matched",
)


def price_lines(tests: DataFrame, recs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each test line priced at its recommendation; unmatched lines keep the base price.

    ``keep`` names columns of the lines to carry besides the priced ones. Both
    sides are sorted for the join: the recommendations are small in a
    compressed file but far too many rows to broadcast.
    """
    keys = ["item_name", "time_slot", "day_type", "weather"]
    r = recs.select(*keys, "recommended_price", "direction", "verdict", "review_flag", F.lit(True).alias("_m"))
    joined = tests.join(r.hint("merge"), keys, "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    price = F.when(matched, F.col("recommended_price")).otherwise(F.col("base_price"))
    out = joined.withColumns(
        {
            "matched": matched,
            "recommended_price": price.cast("long"),
            "direction": F.when(matched, F.col("direction")).otherwise("HOLD"),
            "verdict": F.when(matched, F.col("verdict")).otherwise("NORMAL"),
            "review_flag": F.when(matched, F.col("review_flag")).otherwise("OK"),
            "static_revenue": (F.col("base_price") * F.col("quantity")).cast("long"),
            "dynamic_revenue": (price * F.col("quantity")).cast("long"),
        }
    ).withColumn("revenue_difference", F.col("dynamic_revenue") - F.col("static_revenue"))
    return out.select(*PRICED_COLUMNS, *keep)


def unmatched_count(priced: DataFrame) -> DataFrame:
    """Number of test lines without a recommendation."""
    return priced.agg(F.count_if(~F.col("matched")).cast("long").alias("unmatched_lines"))


def _uplift_cols(static, dynamic):
    uplift = dynamic - static
    pct = F.when(static == 0, F.lit(0.0)).otherwise(round_half_even(uplift / static.cast("double") * 100.0, 2))
    return uplift, pct


def total_uplift(priced: DataFrame) -> DataFrame:
    """One row: line count, static and dynamic totals, uplift and uplift %."""
    agg = priced.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("static_revenue"), F.lit(0)).cast("long").alias("static_revenue"),
        F.coalesce(F.sum("dynamic_revenue"), F.lit(0)).cast("long").alias("dynamic_revenue"),
    )
    uplift, pct = _uplift_cols(F.col("static_revenue"), F.col("dynamic_revenue"))
    return agg.select("*", uplift.cast("long").alias("uplift"), pct.alias("uplift_pct"))


def uplift_per(priced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Line count, static and dynamic revenue and uplift per combination of ``keys``; nulls form their own rows."""
    agg = priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("static_revenue").cast("long").alias("static_revenue"),
        F.sum("dynamic_revenue").cast("long").alias("dynamic_revenue"),
    )
    uplift, pct = _uplift_cols(F.col("static_revenue"), F.col("dynamic_revenue"))
    return agg.select("*", uplift.cast("long").alias("uplift"), pct.alias("uplift_pct"))


DIMENSIONS = ("category", "time_slot", "weather", "segment", "day_type")
LISTED = {
    "time_slot": config.SLOTS,
    "weather": config.WEATHER,
    "segment": config.PRICING_SEGMENTS,
    "day_type": config.DAY_TYPES,
}


def uplift_by(priced: DataFrame, segments: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Static, dynamic, uplift and uplift % per (dimension, label) in one aggregation pass.

    Lines are added up per item and condition before they meet the segments,
    so a hot item is a few rows there. Each sum is then expanded into one row
    per dimension, so all breakdowns share one scan. Slot,
    weather, segment and day type list every domain label (null sums when
    absent); null labels form their own row.
    """
    spark = priced.sparkSession
    sums = priced.groupBy("item_name", *[d for d in dims if d != "segment"]).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("static_revenue").alias("static_revenue"), F.sum("dynamic_revenue").alias("dynamic_revenue")
    )
    with_seg = sums.join(segments.select("item_name", "segment").hint("merge"), "item_name", "left")
    exploded = with_seg.select(
        "line_count",
        "static_revenue",
        "dynamic_revenue",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in dims])),
    )
    agg = exploded.groupBy("dimension", "label").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("static_revenue").cast("long").alias("static_revenue"),
        F.sum("dynamic_revenue").cast("long").alias("dynamic_revenue"),
    )
    listed = spark.createDataFrame(
        [(d, v, i) for d in dims if d in LISTED for i, v in enumerate(LISTED[d])],
        "dimension string, label string, _pos int",
    )
    full = agg.join(F.broadcast(listed), ["dimension", "label"], "full")
    uplift, pct = _uplift_cols(F.col("static_revenue"), F.col("dynamic_revenue"))
    pct = F.when(F.col("static_revenue").isNull(), F.lit(None).cast("double")).otherwise(pct)
    dim_ord = domain_position("dimension", list(dims))
    return full.select(
        "dimension",
        "label",
        "line_count",
        "static_revenue",
        "dynamic_revenue",
        uplift.cast("long").alias("uplift"),
        pct.alias("uplift_pct"),
        dim_ord.alias("_d"),
        "_pos",
    ).orderBy("_d", "_pos", F.desc("uplift"), "label").drop("_d", "_pos")


def category_rows(breakdown: DataFrame) -> DataFrame:
    return breakdown.filter(F.col("dimension") == "category").select(
        F.col("label").alias("category"), "uplift", "uplift_pct"
    )


def top_categories(breakdown: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the largest uplift (ties by name), ranked."""
    cats = category_rows(breakdown)
    top = cats.orderBy(F.desc("uplift"), "category").limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("uplift"), "category")
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "category", "uplift", "uplift_pct").orderBy("rank")


def top_and_bottom(breakdown: DataFrame, top: int = 8, bottom: int = 2) -> DataFrame:
    """Union of the best ``top`` and worst ``bottom`` categories, no repeats, ascending by uplift."""
    cats = category_rows(breakdown)
    best = cats.orderBy(F.desc("uplift"), "category").limit(top)
    worst = cats.orderBy("uplift", "category").limit(bottom)
    both = best.unionByName(worst).dropDuplicates(["category"])
    # At most top + bottom rows remain.
    w = Window.partitionBy(F.lit(1)).orderBy("uplift", "category")
    return both.select(F.row_number().over(w).cast("long").alias("rank"), "category", "uplift", "uplift_pct").orderBy("rank")


def best_conditions(breakdown: DataFrame, priced: DataFrame, by_condition: DataFrame) -> DataFrame:
    """Best slot and weather by uplift %, and the best slot × weather by line gain and by grid change."""

    def best_of(dim: str, domain) -> DataFrame:
        rows = breakdown.filter((F.col("dimension") == dim) & F.col("uplift_pct").isNotNull())
        rank = domain_position("label", domain)
        return rows.agg(F.max_by("label", F.struct(F.col("uplift_pct"), -rank)).alias("label"),
                        F.max("uplift_pct").alias("value")).select(F.lit(f"best_{dim.split('_')[-1]}").alias("kind"), "label", "value")

    slot = best_of("time_slot", config.SLOTS).withColumn("kind", F.lit("best_slot"))
    weather = best_of("weather", config.WEATHER).withColumn("kind", F.lit("best_weather"))
    cells = priced.groupBy("time_slot", "weather").agg(
        F.avg("revenue_difference").alias("_gain"),
        F.sum("static_revenue").alias("_s"),
        F.sum("dynamic_revenue").alias("_d"),
    )
    label = F.concat_ws("|", "time_slot", "weather")
    cell_pct = F.when(F.col("_s") == 0, F.lit(0.0)).otherwise((F.col("_d") - F.col("_s")) / F.col("_s").cast("double") * 100.0)
    sales = cells.select(label.alias("label"), "_gain", cell_pct.alias("_pct")).agg(
        F.min_by(F.struct("label", "_pct"), F.struct(-F.col("_gain"), F.col("label"))).alias("_b")
    ).select(F.lit("best_cell_sales").alias("kind"), F.col("_b.label").alias("label"), round_half_even(F.col("_b._pct"), 2).alias("value"))
    grid = by_condition.select(label.alias("label"), "mean_price_change_pct").agg(
        F.min_by(F.struct("label", "mean_price_change_pct"), F.struct(-F.col("mean_price_change_pct"), F.col("label"))).alias("_b")
    ).select(F.lit("best_cell_grid").alias("kind"), F.col("_b.label").alias("label"), round_half_even(F.col("_b.mean_price_change_pct"), 2).alias("value"))
    return slot.unionByName(weather).unionByName(sales).unionByName(grid)
