"""Warnings for figures that leave the ranges they are expected to fall in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import config


def range_warnings(summary: DataFrame, correlations: DataFrame, alpha: float = 0.05) -> DataFrame:
    """ABC class sizes, their revenue shares and the priority correlations against their expected ranges.

    ``summary`` comes from ``abc_summary`` and ``correlations`` from
    ``select_pairs``. A correlation that isn't significant is reported as such,
    whatever its range; a figure without a range is ok.
    """
    ranges = [(label, measure, *bounds) for measure, per in config.CLASS_RANGES.items() for label, bounds in per.items()]
    ranges += [(f"{w.x}|{w.y}", "r", w.low, w.high) for w in config.PRIORITY_PAIRS]
    expected = summary.sparkSession.createDataFrame(ranges, "subject string, measure string, low double, high double")
    figures = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in config.CLASS_RANGES]
    classes = summary.select(F.col("abc_class").alias("subject"), F.inline(F.array(*figures))).withColumn("_tested", F.lit(True))
    pairs = correlations.select(
        F.concat_ws("|", "variable_x", "variable_y").alias("subject"),
        F.lit("r").alias("measure"),
        F.col("r").alias("value"),
        F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("_tested"),
    )
    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    status = F.when(~F.col("_tested"), "not_significant").when(outside, "out_of_range").otherwise("ok")
    return classes.unionByName(pairs).join(F.broadcast(expected), ["subject", "measure"], "left").select(
        "subject", "measure", "value", "low", "high", status.alias("status")
    )
