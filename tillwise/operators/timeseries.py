"""Additive weekly decomposition of daily series, many series at once.

For day index i = 0 … n − 1 of a gap-free series the trend is the centred
7-day mean where the window is full (i = 3 … n − 4). The first three values
come from the least-squares line through the trend at i = 3 … 9 and the last
three from the line through i = n − 11 … n − 5 (the last full-window point is
left out, as the classical extrapolation does). The seasonal effect is the
mean of observed − trend per i mod 7, centred to mean zero; the residual is
what remains. All steps are windows partitioned by the series key and
grouped aggregates, so each series is handled by one task and series run in
parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise import config

PERIOD = 7
HALF = PERIOD // 2


def series_shape(series: DataFrame, by: Sequence[str], date: str = "sale_date") -> DataFrame:
    """Per series: first date, day count, span and whether it qualifies (no gap, ≥ 2 periods)."""
    keys = list(by)
    shape = series.groupBy(*keys).agg(
        F.min(date).alias("_first"), F.max(date).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    span = F.datediff(F.col("_last"), F.col("_first")) + 1
    return shape.select(
        *keys, "_first", "_n", (span == F.col("_n")).alias("_no_gap"), (F.col("_n") >= 2 * PERIOD).alias("_long")
    )


def decompose(series: DataFrame, by: Sequence[str], date: str = "sale_date", value: str = "observed") -> DataFrame:
    """Trend, seasonal and residual of each gap-free series of at least two periods.

    ``series`` holds one row per (by…, date) with ``value``. Series with a gap
    or fewer than 14 days are dropped here; ``series_shape`` reports them.
    """
    keys = list(by) or ["_series"]
    if not by:
        series = series.withColumn("_series", F.lit(0))
    shape = series_shape(series, keys, date).filter(F.col("_no_gap") & F.col("_long"))
    s = series.join(shape.select(*keys, "_first", "_n"), keys)
    s = s.withColumn("_i", F.datediff(F.col(date), F.col("_first")))
    win = Window.partitionBy(*keys).orderBy("_i").rowsBetween(-HALF, HALF)
    i, n = F.col("_i"), F.col("_n")
    s = s.withColumn("_ma", F.when((i >= HALF) & (i <= n - 1 - HALF), F.avg(F.col(value).cast("double")).over(win)))
    head = (i >= HALF) & (i <= HALF + PERIOD - 1)
    tail = (i >= n - 1 - HALF - PERIOD) & (i <= n - 2 - HALF)
    x = i.cast("double")
    lines = s.groupBy(*keys).agg(
        F.regr_slope(F.when(head, F.col("_ma")), F.when(head, x)).alias("_hs"),
        F.regr_intercept(F.when(head, F.col("_ma")), F.when(head, x)).alias("_hi"),
        F.regr_slope(F.when(tail, F.col("_ma")), F.when(tail, x)).alias("_ts"),
        F.regr_intercept(F.when(tail, F.col("_ma")), F.when(tail, x)).alias("_ti"),
    )
    s = s.join(lines, keys)
    trend = (
        F.when(i < HALF, F.col("_hi") + F.col("_hs") * x)
        .when(i > n - 1 - HALF, F.col("_ti") + F.col("_ts") * x)
        .otherwise(F.col("_ma"))
    )
    s = s.withColumn("trend", trend).withColumn("_phase", F.pmod(i, F.lit(PERIOD)))
    s = s.withColumn("_detr", F.col(value).cast("double") - F.col("trend"))
    phases = s.groupBy(*keys, "_phase").agg(F.avg("_detr").alias("_pm"))
    centre = phases.groupBy(*keys).agg(F.avg("_pm").alias("_grand"))
    effect = phases.join(centre, keys).select(*keys, "_phase", (F.col("_pm") - F.col("_grand")).alias("seasonal"))
    s = s.join(effect, [*keys, "_phase"])
    s = s.withColumn("residual", F.col(value).cast("double") - F.col("trend") - F.col("seasonal"))
    return s.select(*by, date, value, "trend", "seasonal", "residual")


def daily_series(lines: DataFrame, by: Sequence[str] = (), value: str = "revenue") -> DataFrame:
    """Sum of ``value`` per (by…, sale_date) as ``observed``."""
    return lines.groupBy(*by, "sale_date").agg(F.sum(value).cast("long").alias("observed"))


def chain_decomposition(lines: DataFrame) -> DataFrame:
    """Decomposition of chain-wide daily revenue, with month and weekday names.

    The job fails when the series has a gap or fewer than 14 days.
    """
    series = daily_series(lines)
    shape = series_shape(series, [])
    # the one row of the shape exists for any series, so a series that decompose drops is still tested
    whole = F.coalesce(F.col("_no_gap") & F.col("_long"), F.lit(False))
    tested = shape.select(F.when(whole, F.lit(True)).otherwise(F.raise_error(F.lit("daily series has a gap or fewer than 14 days"))).alias("_whole"))
    out = tested.where("_whole").join(decompose(series, []), F.lit(True), "left")
    return out.select(
        "sale_date",
        "observed",
        "trend",
        "seasonal",
        "residual",
        F.date_format("sale_date", "MMMM").alias("month"),
        F.date_format("sale_date", "EEEE").alias("day_of_week"),
    ).orderBy("sale_date")


def outlet_decomposition(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-outlet decompositions, and the outlets left out (gap or too short)."""
    series = daily_series(lines, ["outlet_id"])
    out = decompose(series, ["outlet_id"]).orderBy("outlet_id", "sale_date")
    left_out = series_shape(series, ["outlet_id"]).filter(~(F.col("_no_gap") & F.col("_long"))).select(
        "outlet_id", F.col("_n").alias("day_count"), F.when(~F.col("_no_gap"), "gap").otherwise("too_short").alias("reason")
    )
    return out, left_out


def weekly_profile(decomposed: DataFrame) -> DataFrame:
    """Mean seasonal effect per weekday; strongest and weakest day (ties to the earlier weekday)."""
    per = decomposed.groupBy("day_of_week").agg(F.avg("seasonal").alias("mean_seasonal"))
    rank = F.array_position(F.array(*[F.lit(d) for d in config.DAYS]), F.col("day_of_week"))
    best = per.agg(
        F.max_by("day_of_week", F.struct(F.col("mean_seasonal"), -rank)).alias("hi"),
        F.min_by("day_of_week", F.struct(F.col("mean_seasonal"), rank)).alias("lo"),
    )
    hi = best.select("hi").scalar()
    lo = best.select("lo").scalar()
    return per.select(
        "day_of_week", "mean_seasonal", (F.col("day_of_week") == hi).alias("is_strongest"), (F.col("day_of_week") == lo).alias("is_weakest")
    ).orderBy(rank)


def trend_direction(decomposed: DataFrame) -> DataFrame:
    """Mean trend per calendar month; UP, DOWN or FLAT against the previous month."""
    per = decomposed.groupBy(F.trunc("sale_date", "month").alias("month_start")).agg(F.avg("trend").alias("mean_trend"))
    # One row per month of the series, so the single-partition lag is small.
    prev = F.lag("mean_trend").over(Window.partitionBy(F.lit(1)).orderBy("month_start"))
    return per.select(
        "month_start",
        "mean_trend",
        F.when(prev.isNull(), F.lit(None).cast("string"))
        .when(F.col("mean_trend") > prev, "UP")
        .when(F.col("mean_trend") < prev, "DOWN")
        .otherwise("FLAT")
        .alias("direction"),
    ).orderBy("month_start")


def decomposition_summary(decomposed: DataFrame) -> DataFrame:
    """Trend range, residual sample std and the dates of the lowest and highest residual."""
    return decomposed.agg(
        F.min("trend").alias("trend_min"),
        F.max("trend").alias("trend_max"),
        F.stddev_samp("residual").alias("residual_std"),
        F.min_by("sale_date", F.struct(F.col("residual"), F.col("sale_date"))).alias("min_residual_date"),
        F.min_by("sale_date", F.struct(-F.col("residual"), F.col("sale_date"))).alias("max_residual_date"),
    )
