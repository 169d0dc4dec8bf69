"""How monthly revenue settles while late lines and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import config
from tillwise.functions import round_half_even
from tillwise.operators.cleaning import type_lines


def revenue_as_known(raw: DataFrame) -> DataFrame:
    """Lines and revenue of each sale month as they were known at the end of every UTC day.

    Each line's last version of a day replaces the one known before, which
    gives signed changes per day and month; their running sum is what was known.
    Only these sums, one row per day and month, go through a running window.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    counts = F.col("reason").isNull() & (F.col("quantity") != 0)
    version = F.struct(F.when(counts, F.date_format("sale_date_p", "MMMM")).alias("month"), F.col("revenue"))
    versions = type_lines(raw).select("transaction_id", "loaded_at", day.alias("as_of_date"), version.alias("_new"))
    latest = versions.groupBy("transaction_id", "as_of_date").agg(F.max_by("_new", "loaded_at").alias("_new"))
    before = F.lag("_new").over(Window.partitionBy("transaction_id").orderBy("as_of_date"))
    one = F.lit(1).cast("long")
    changes = latest.withColumn("_old", before).select(
        "as_of_date",
        F.inline(
            F.array(
                F.struct(F.col("_new.month").alias("month"), one.alias("_lines"), F.col("_new.revenue").alias("_revenue")),
                F.struct(F.col("_old.month").alias("month"), (-one).alias("_lines"), (-F.col("_old.revenue")).alias("_revenue")),
            )
        ),
    )
    daily = changes.filter("month is not null").groupBy("as_of_date", "month").agg(
        F.sum("_lines").alias("_lines"), F.sum("_revenue").alias("_revenue")
    )
    span = raw.agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    grid = span.select(F.explode(F.sequence("_first", "_last")).alias("as_of_date")).select(
        "as_of_date", F.explode(F.array(*[F.lit(m) for m in config.MONTHS])).alias("month")
    )
    month = Window.partitionBy("month")
    so_far = month.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = grid.join(daily, ["as_of_date", "month"], "left").fillna(0, ["_lines", "_revenue"]).select(
        "as_of_date",
        "month",
        F.sum("_lines").over(so_far).cast("long").alias("known_lines"),
        F.sum("_revenue").over(so_far).cast("long").alias("known_revenue"),
        F.sum("_revenue").over(month).cast("long").alias("final_revenue"),
    )
    share = F.col("known_revenue") / F.col("final_revenue").cast("double") * 100.0
    return known.withColumn("known_pct", F.when(F.col("final_revenue") != 0, round_half_even(share, 2)))
