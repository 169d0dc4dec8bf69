"""Spells: runs of consecutive days, and which of them overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import clean_text

RAIN = ("Light Drizzle", "Heavy Rain")


def spells(days: DataFrame, by: Sequence[str], date: str = "sale_date") -> DataFrame:
    """First and last date of each longest run of consecutive dates per ``by``: (*by, first_date, last_date)."""
    order = Window.partitionBy(*by).orderBy(date)
    run = F.unix_date(date) - F.row_number().over(order)  # the same all through a run
    return days.select(*by, date).distinct().withColumn("_run", run).groupBy(*by, "_run").agg(F.min(date).alias("first_date"), F.max(date).alias("last_date")).drop("_run")


def overlapping(left: DataFrame, right: DataFrame, by: str, days_a_bin: int = 14) -> DataFrame:
    """Every ``left`` spell with each ``right`` spell of the same ``by`` that shares a date, or with none.

    Adds ``other_first``, ``other_last`` and ``shared_days``. Spells only meet
    in the bins of days that both touch, so not all pairs are compared, and a
    pair is taken from the first bin that it shares.
    """

    def binned(df: DataFrame) -> DataFrame:
        first, last = (F.floor(F.unix_date(c) / days_a_bin) for c in ("first_date", "last_date"))
        return df.withColumn("_bin", F.explode(F.sequence(first, last)))

    other = binned(right.select(by, "first_date", "last_date")).select(F.col(by).alias("_by"), F.col("first_date").alias("other_first"), F.col("last_date").alias("other_last"), F.col("_bin").alias("_other_bin"))
    first, last = F.greatest("first_date", "other_first"), F.least("last_date", "other_last")
    same = (F.col(by) == F.col("_by")) & (F.col("_bin") == F.col("_other_bin"))
    met = binned(left).join(other, same).filter((first <= last) & (F.col("_bin") == F.floor(F.unix_date(first) / days_a_bin)))
    met = met.select(*left.columns, "other_first", "other_last", (F.datediff(last, first) + 1).cast("long").alias("shared_days"))
    alone = left.join(met.select(*left.columns).distinct(), left.columns, "left_anti")
    nothing = F.lit(None).cast("date")
    return met.unionByName(alone.withColumns({"other_first": nothing, "other_last": nothing, "shared_days": F.lit(0).cast("long")}))


def stockout_rain_spells(sheets: DataFrame) -> DataFrame:
    """Stock-out spells of each outlet and category with the rain spells that they overlap."""
    sheets = sheets.filter(F.col("outlet_id").isNotNull())
    names = F.filter(F.transform(F.split("out_of_stock_items", r"\|"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")), lambda s: s != "")
    listed = sheets.select("outlet_id", "sale_date", F.explode(names).alias("category"))
    rainy = sheets.filter(clean_text("weather").isin(*RAIN))
    found = overlapping(spells(listed, ["outlet_id", "category"]), spells(rainy, ["outlet_id"]), "outlet_id")
    return found.select(
        "outlet_id", "category",
        F.col("first_date").alias("stockout_start"), F.col("last_date").alias("stockout_end"),
        F.col("other_first").alias("rain_start"), F.col("other_last").alias("rain_end"), "shared_days",
    )
