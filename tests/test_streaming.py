"""Live hourly revenue over batches that arrive in any order equals that of the whole table."""

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise.operators.cleaning import valid_lines
from tillwise.sources import read_raw
from tillwise.streaming import  revenue


def test_outlet_day_totals_follow_corrections_after_a_restart(spark, tmp_path):
    raw = read_raw(spark, data_root(), "order_lines")
    first = valid_lines(raw).limit(40).select("transaction_id")
    lines = raw.join(first, "transaction_id", "left_semi").select(*raw.columns)
    later = F.col("loaded_at") + F.expr("interval 30 days")
    changed = lines.withColumns({"loaded_at": later, "quantity": F.when(F.col("transaction_id") % 2 == 0, 0).otherwise(F.col("quantity") + 1).cast("long")})
    feed, updates = str(tmp_path / "feed"), str(tmp_path / "updates")
    for rows in (lines, changed, lines):  # the last delivery repeats old versions
        rows.coalesce(1).write.mode("append").parquet(feed)
        query = revenue.start_totals(spark.readStream.schema(raw.schema).parquet(feed), updates, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        assert not query.lastProgress.stateOperators  # lines are compared in joins, not by a Python call for each
        query.stop()
    want = valid_lines(lines.unionByName(changed)).groupBy("outlet_id", "sale_date").agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    got = revenue.latest_totals(spark.read.parquet(updates))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 and want.count()
