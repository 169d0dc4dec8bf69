"""Streaming outlet-day totals that stay correct under late rows and corrections.

Arriving lines are typed and validated with the batch cleaners. Each
micro-batch is compared with the lines counted before: when a newer version of
a line arrives, its old contribution is taken off and the new one added (a void
or rejected version contributes nothing). The totals of every outlet-day that
changes are written again. A row arriving weeks after its sale still counts.

The counted lines are kept in the checkpoint folder, one folder for each
micro-batch. A batch reads only those before it and overwrites its own, so a
restart never counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import part_marked, type_lines

DAY = ["outlet_id", "sale_date"]
CONTRIBUTION = "loaded_us long, valid boolean, outlet_id long, sale_date date, quantity long, revenue long"
COUNTED_SCHEMA = f"transaction_id long, now struct<{CONTRIBUTION}>, before struct<{CONTRIBUTION}>, batch_id long"
TOTALS_SCHEMA = "outlet_id long, sale_date date, lines long, units long, revenue long, batch_id long"


def contributions(lines: DataFrame) -> DataFrame:
    """What each raw line adds to its outlet-day (``now``); only lines that aren't void and pass every check are ``valid``."""
    typed = type_lines(lines)
    valid = F.col("reason").isNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0)
    return typed.select(
        "transaction_id",
        F.struct(
            F.coalesce(F.unix_micros("loaded_at"), F.lit(-(1 << 63))).alias("loaded_us"),
            F.coalesce(valid, F.lit(False)).alias("valid"),
            "outlet_id",
            F.col("sale_date_p").alias("sale_date"),
            "quantity",
            "revenue",
        ).alias("now"),
    )


def changed_lines(arrived: DataFrame, counted: DataFrame) -> DataFrame:
    """Latest contribution (``now``) of each arrived line newer than the one counted (``before``, null for a new line).

    Counted lines are shuffled only if their id may be among those that arrived.
    """
    again = part_marked(counted.select("transaction_id", "now"), arrived.select("transaction_id"))[1]
    rows = arrived.withColumn("new", F.lit(True)).unionByName(again.withColumn("new", F.lit(False)))

    def latest(side: Column) -> Column:
        return F.max_by("now", F.when(side, F.col("now.loaded_us")))

    both = rows.groupBy("transaction_id").agg(latest(F.col("new")).alias("now"), latest(~F.col("new")).alias("before"))
    newer = F.col("before").isNull() | (F.col("now.loaded_us") > F.col("before.loaded_us"))
    return both.filter(F.col("now").isNotNull() & newer)


def updated_totals(changed: DataFrame, totals: DataFrame) -> DataFrame:
    """Lines, units and revenue of every outlet-day that ``changed`` lines touch, from the ``totals`` emitted before."""
    sides = F.array(*[F.struct(F.lit(sign).alias("lines"), F.col(side).alias("line")) for sign, side in ((-1, "before"), (1, "now"))])
    steps = changed.select(F.inline(sides)).filter("line.valid").select(
        "line.outlet_id",
        "line.sale_date",
        F.col("lines").cast("long"),
        (F.col("lines") * F.col("line.quantity")).alias("units"),
        (F.col("lines") * F.col("line.revenue")).alias("revenue"),
        F.lit(True).alias("touched"),
    )
    last = totals.groupBy(*DAY).agg(F.max_by(F.struct("lines", "units", "revenue"), "batch_id").alias("_t"))
    rows = steps.unionByName(last.select(*DAY, "_t.*", F.lit(False).alias("touched")))
    sums = [F.sum(c).cast("long").alias(c) for c in ("lines", "units", "revenue")]
    return rows.groupBy(*DAY).agg(*sums, F.max("touched").alias("touched")).filter("touched").drop("touched")


def start_totals(stream: DataFrame, updates_path: str, checkpoint: str, trigger_once: bool = False):
    """Start the totals query; each micro-batch's updated rows land in ``updates_path/batch_id=N``."""
    lines_path = f"{checkpoint}/counted-lines"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(path: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < batch_id) if batch_id else spark.createDataFrame([], schema)

        own = f"{lines_path}/batch_id={batch_id}"
        changed_lines(contributions(batch), earlier(lines_path, COUNTED_SCHEMA)).write.mode("overwrite").parquet(own)
        totals = updated_totals(spark.read.parquet(own), earlier(updates_path, TOTALS_SCHEMA))
        totals.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def latest_totals(updates: DataFrame) -> DataFrame:
    """Current totals from the update log: the last emitted row per outlet-day, empty days removed."""
    last = updates.groupBy("outlet_id", "sale_date").agg(
        F.max_by(F.struct("lines", "units", "revenue"), F.col("batch_id")).alias("_t")
    )
    return last.select("outlet_id", "sale_date", "_t.lines", "_t.units", "_t.revenue").filter(F.col("lines") > 0)
