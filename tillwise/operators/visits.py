"""Visits: lines of one table that belong to one party."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import hour_minute

TABLE_DAY = ["outlet_id", "sale_date", "table_no"]
VISIT = [*TABLE_DAY, "visit_start"]


def with_visits(lines: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Lines with the ``visit_start`` and ``visit_end`` (HH:MM) of their visit.

    A visit of a table ends where ``gap_minutes`` or more pass without a line,
    and at midnight. Windows cover one table on one day, so a busy outlet is
    spread over its tables and days.
    """
    hour, minute = hour_minute("order_time")
    moment = hour * 60 + minute
    day = Window.partitionBy(*TABLE_DAY).orderBy("order_time")
    starts = F.coalesce(moment - F.lag(moment).over(day) >= gap_minutes, F.lit(True))
    # a visit's start is the latest moment so far at which one started; equal times share it
    started = lines.withColumn("_start", F.when(starts, F.col("order_time")))
    started = started.withColumn("visit_start", F.max("_start").over(day)).drop("_start")
    return started.withColumn("visit_end", F.max("order_time").over(Window.partitionBy(*TABLE_DAY, "visit_start")))


def table_visits(lines: DataFrame) -> DataFrame:
    """One row for each visit of a table from ``with_visits``, with its lines, different items, units and revenue.

    Lines are dealt by table and day, so that items are told apart and visits
    added up after a single shuffle.
    """
    dealt = lines.select(*VISIT, "visit_end", "item_name", "quantity", "revenue").repartition(*TABLE_DAY)
    return dealt.groupBy(*VISIT).agg(
        F.first("visit_end").alias("visit_end"),
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("item_name").alias("item_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("revenue").cast("long").alias("revenue"),
    ).select(*VISIT, "visit_end", "line_count", "item_count", "units", "revenue")
