"""The latest earlier reading for lines that lack their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import hour_minute
from tillwise.operators.cleaning import valid_lines


def minute_of(date: str = "sale_date", time: str = "order_time") -> Column:
    """Minutes since 1970 of a date and a time of day (HH:MM), every day having 24 hours."""
    hour, minute = hour_minute(time)
    return F.unix_date(date).cast("long") * 1440 + hour * 60 + minute


def latest_readings(missing: DataFrame, readings: DataFrame, value: str = "temperature", by: str = "outlet_id") -> DataFrame:
    """Rows of ``missing`` with ``value`` from the same ``by`` at or before their moment, and ``reading_age`` in minutes.

    Of readings at one moment the one with the highest transaction id counts.
    Both columns are null without an earlier reading. This is an as-of join.
    Readings are first reduced to one for each moment, and both sides are dealt
    out by day, so that a busy outlet is worked on by as many tasks as it has
    days; a day's first rows look back to the last reading of earlier days,
    of which there is one row a day.
    """
    day, none = F.col("_minute") - F.col("_minute") % 1440, F.lit(None)
    read = readings.filter(F.col(value).isNotNull()).select(by, minute_of().alias("_minute"), "transaction_id", value)
    read = read.groupBy(by, "_minute").agg(F.max_by(value, "transaction_id").alias("_value"))
    closing = read.groupBy(by, day.alias("_day")).agg(F.max(F.struct("_minute", "_value")).alias("_last"))

    wanted = missing.drop(value).withColumn("_minute", minute_of())
    rest = [c for c in wanted.columns if c not in (by, "_minute")]
    kept = F.struct(*rest)
    rows = wanted.select(by, "_minute", kept.alias("_row"), none.cast(read.schema["_value"].dataType).alias("_value"))
    rows = rows.unionByName(read.withColumn("_row", none.cast(rows.schema["_row"].dataType)))
    # at one moment readings come first; the row itself ends up behind them
    within = Window.partitionBy(by, "_day").orderBy("_minute", F.col("_row").isNotNull())
    found = F.when(F.col("_row").isNull(), F.struct("_minute", "_value"))
    rows = rows.withColumn("_day", day).withColumn("_found", F.last(found, ignorenulls=True).over(within)).filter(F.col("_row").isNotNull())

    days = closing.select(by, "_day", "_last").unionByName(rows.select(by, "_day").distinct().withColumn("_last", none.cast(closing.schema["_last"].dataType)))
    days = days.groupBy(by, "_day").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    days = days.select(F.col(by).alias("_by"), F.col("_day").alias("_on"), F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    rows = rows.join(days, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_day") == F.col("_on")), "left")
    reading = F.coalesce("_found", "_earlier")
    return rows.select(by, "_row.*", reading["_value"].alias(value), (F.col("_minute") - reading["_minute"]).alias("reading_age"))


#: Stands for a missing temperature while all other checks are made.
_MISSING = -1e9


def recovered_temperatures(raw: DataFrame) -> DataFrame:
    """Lines that cleaning rejects for nothing but their missing temperature, with the outlet's latest earlier reading."""
    known = F.col("temperature").isNotNull() & ~F.isnan("temperature")
    lines = valid_lines(raw.withColumn("temperature", F.when(known, F.col("temperature")).otherwise(F.lit(_MISSING))))
    missing = F.col("temperature") == _MISSING
    wanted = lines.filter(missing).select("transaction_id", "outlet_id", "sale_date", "order_time", "revenue", "temperature")
    found = latest_readings(wanted, lines.filter(~missing))
    return found.select("transaction_id", "outlet_id", "sale_date", "order_time", "revenue", "temperature", "reading_age")
