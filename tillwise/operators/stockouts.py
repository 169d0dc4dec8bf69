"""Sales that outlets lost while a category was out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = ["outlet_id", "sale_date"]


def lost_sales(lines: DataFrame, sheets: DataFrame) -> DataFrame:
    """Units and revenue of each out-of-stock category and day against comparable days.

    Comparable days are the outlet's other trading days on the same weekday
    that don't list the category. Their sums are the weekday's totals less
    those of the listed days, so days are never paired with each other.
    Without a comparable day the usual and lost figures are null.
    """
    sold = lines.groupBy(*DAY, "category").agg(
        F.sum("quantity").cast("long").alias("units"), F.sum("revenue").cast("long").alias("revenue")
    )
    trading = sheets.join(lines.select(*DAY).distinct(), DAY).select(
        *DAY, F.weekday("sale_date").alias("_weekday"), "out_of_stock_items"
    )
    names = F.transform(F.split("out_of_stock_items", r"\|"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    listed = trading.select(*DAY, "_weekday", F.explode(F.array_distinct(F.filter(names, lambda s: s != ""))).alias("category"))
    short = listed.join(sold, [*DAY, "category"], "left").fillna(0, ["units", "revenue"])

    group = ["outlet_id", "_weekday"]
    days = trading.groupBy(*group).agg(F.count(F.lit(1)).alias("_days"))
    every = trading.select(*DAY, "_weekday").join(sold, DAY).groupBy(*group, "category").agg(
        F.sum("units").alias("_units"), F.sum("revenue").alias("_revenue")
    )
    missing = short.groupBy(*group, "category").agg(
        F.count(F.lit(1)).alias("_short_days"), F.sum("units").alias("_short_units"), F.sum("revenue").alias("_short_revenue")
    )
    rows = short.join(days, group).join(missing, [*group, "category"]).join(every, [*group, "category"], "left")
    comparable = F.col("_days") - F.col("_short_days")

    def usual(measure: str):
        return F.when(comparable > 0, (F.coalesce(F.col(f"_{measure}"), F.lit(0)) - F.col(f"_short_{measure}")) / comparable)

    return rows.select(
        *DAY,
        "category",
        "units",
        "revenue",
        comparable.alias("comparable_days"),
        usual("units").alias("usual_units"),
        usual("revenue").alias("usual_revenue"),
        (usual("units") - F.col("units")).alias("lost_units"),
        (usual("revenue") - F.col("revenue")).alias("lost_revenue"),
    )
