"""Totals on every level, trailing demand and stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import config

DIMENSIONS = ("category", "time_slot", "weather")
#: Registers of a summary as a power of two: an error of about 1.3 % (standard deviation) at 4 KB.
SUMMARY_BITS = 13


def revenue_cube(lines: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Lines, units, revenue and different items for every subset of ``dimensions``, from one read.

    ``level`` names the subset's columns, 'total' for none, and tells a null
    label from a subtotal. Rows are first reduced to one for each combination
    and item, so the subsets repeat those instead of lines.
    """
    n = len(dimensions)
    items = lines.groupBy(*dimensions, "item_name").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    cube = items.cube(*dimensions).agg(
        F.grouping_id().alias("_id"),
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("long").alias("revenue"),
        F.countDistinct("item_name").alias("item_count"),
    )
    left_out = F.col("_id")  # a bit for each column that isn't in the subset, the first one highest
    names = [F.when(left_out.bitwiseAND(F.lit(1 << (n - 1 - i))) == 0, F.lit(c)) for i, c in enumerate(dimensions)]
    level = F.when(left_out == (1 << n) - 1, "total").otherwise(F.concat_ws("|", *names))
    return cube.select(level.alias("level"), *dimensions, "line_count", "units", "revenue", "item_count")


def trailing_demand(lines: DataFrame, days: int = 28, start=config.PERIOD_START) -> DataFrame:
    """Units of each item and sale day beside those of the ``days`` calendar days before.

    The window frame goes by date, so days without a sale need no rows. Days
    before ``start`` don't count towards the usual level.
    """
    daily = lines.filter(F.col("item_name").isNotNull()).groupBy("item_name", "sale_date").agg(F.sum("quantity").cast("long").alias("units"))
    earlier = Window.partitionBy("item_name").orderBy(F.unix_date("sale_date")).rangeBetween(-days, -1)
    prior_days = F.least(F.lit(days), F.greatest(F.lit(0), F.datediff("sale_date", F.lit(start)))).cast("long")
    rows = daily.withColumns({"prior_units": F.coalesce(F.sum("units").over(earlier), F.lit(0)).cast("long"), "prior_days": prior_days})
    return rows.withColumn("usual_units", F.when(F.col("prior_days") > 0, F.col("prior_units") / F.col("prior_days")))


def variety_summaries(lines: DataFrame) -> DataFrame:
    """One mergeable summary of the items sold for each outlet and day: (outlet_id, sale_date, items)."""
    named = lines.filter(F.col("item_name").isNotNull())
    return named.groupBy("outlet_id", "sale_date").agg(F.hll_sketch_agg("item_name", F.lit(SUMMARY_BITS)).alias("items"))


def _by_period(rows: DataFrame) -> DataFrame:
    """Rows once for their month and once for 'all', each for their outlet and for the whole chain (null)."""
    rest = [c for c in rows.columns if c != "outlet_id"]
    rows = rows.select(F.explode(F.array("outlet_id", F.lit(None).cast("long"))).alias("outlet_id"), *rest)
    return rows.withColumn("period", F.explode(F.array(F.date_format("sale_date", "MMMM"), F.lit("all"))))


def item_variety(summaries: DataFrame) -> DataFrame:
    """Different items of each outlet and of the chain (null outlet) by month and for all months, from daily summaries alone."""
    merged = _by_period(summaries).groupBy("outlet_id", "period").agg(F.hll_union_agg("items").alias("items"))
    return merged.select("outlet_id", "period", F.hll_sketch_estimate("items").cast("double").alias("item_count"))


def variety_errors(variety: DataFrame, lines: DataFrame) -> DataFrame:
    """The result of ``item_variety`` with the exact numbers and the relative error."""
    named = lines.filter(F.col("item_name").isNotNull()).select("outlet_id", "sale_date", "item_name").distinct()
    exact = _by_period(named).groupBy(F.col("outlet_id").alias("_outlet"), F.col("period").alias("_period")).agg(F.countDistinct("item_name").alias("exact_count"))
    both = variety.join(exact, (F.col("period") == F.col("_period")) & F.col("outlet_id").eqNullSafe(F.col("_outlet"))).drop("_outlet", "_period")
    return both.withColumn("relative_error", F.col("item_count") / F.col("exact_count") - 1)
