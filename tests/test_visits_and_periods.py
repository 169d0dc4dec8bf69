"""Visits, earlier readings, spells, daily summaries and null load times against plain versions on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise.operators import baskets, cleaning, cubes, readings, spells, visits
from tillwise.operators.cleaning import clean_order_lines
from tillwise.plans import jobs, runs
from tillwise.sources import read_raw

DAY = dt.date(2024, 5, 1)


def test_a_visit_ends_with_an_hour_without_lines(spark):
    times = ["09:00", "09:00", "09:59", "10:58", "11:58", "12:57", "23:50"]
    rows = [(1, DAY, 4, t, f"i{k % 2}", 1, 10) for k, t in enumerate(times)] + [(1, DAY + dt.timedelta(1), 4, "00:10", None, 2, 5)]
    lines = spark.createDataFrame(rows, "outlet_id long, sale_date date, table_no long, order_time string, item_name string, quantity long, revenue long")
    got = sorted(tuple(r)[1:] for r in visits.table_visits(visits.with_visits(lines)).collect())
    day, after = DAY, DAY + dt.timedelta(1)
    assert got == [(day, 4, "09:00", "10:58", 4, 2, 4, 40), (day, 4, "11:58", "12:57", 2, 2, 2, 20), (day, 4, "23:50", "23:50", 1, 1, 1, 10), (after, 4, "00:10", "00:10", 1, 0, 2, 5)]


def test_visit_pairs_and_lines_are_written(spark, tmp_path):
    found = runs.visits_run(spark, data_root(), str(tmp_path))
    lines = spark.read.parquet(str(tmp_path / "lines_with_visits"))
    assert lines.count() == jobs.lines(spark, data_root()).count() == found.agg(F.sum("line_count")).first()[0]
    pairs = spark.read.parquet(str(tmp_path / "visit_item_pairs"))
    held = found.agg(F.sum(F.expr("item_count * (item_count - 1) div 2"))).first()[0]
    assert pairs.agg(F.sum("basket_count")).first()[0] == held > 0


def test_latest_readings_look_back_over_days_and_settle_ties(spark):
    rnd = random.Random(3)

    def moment():
        return DAY + dt.timedelta(rnd.randrange(6)), f"{rnd.randrange(8, 20):02d}:{rnd.choice((0, 30)):02d}"

    # one busy outlet, and one without any reading
    read = [(k, 1 if k % 5 else 2, *moment(), float(k)) for k in range(60)]
    want = [(1000 + k, k % 4 or None, *moment(), None) for k in range(80)]
    schema = "transaction_id long, outlet_id long, sale_date date, order_time string, temperature double"
    got = {r.transaction_id: (r.temperature, r.reading_age) for r in readings.latest_readings(spark.createDataFrame(want, schema), spark.createDataFrame(read, schema)).collect()}

    def minute(row):
        return (row[2] - DAY).days * 1440 + int(row[3][:2]) * 60 + int(row[3][3:])

    for row in want:
        earlier = [(minute(r), r[0], r[4]) for r in read if r[1] == row[1] and minute(r) <= minute(row)]
        best = max(earlier, default=None)
        assert got[row[0]] == ((best[2], minute(row) - best[0]) if best else (None, None))


def test_spells_meet_where_they_share_days(spark):
    rnd = random.Random(4)

    def days(n):
        return [DAY + dt.timedelta(k) for k in range(90) if rnd.random() < n]

    def runs_of(dates):
        out = []
        for d in dates:
            if out and d - out[-1][1] == dt.timedelta(1):
                out[-1][1] = d
            else:
                out.append([d, d])
        return out

    left, right = days(0.8), days(0.7)
    frame = [spells.spells(spark.createDataFrame([(1, d) for d in x + x[:5]], "outlet_id long, sale_date date"), ["outlet_id"]) for x in (left, right)]
    want = set()
    for a, b in runs_of(left):
        met = [(a, b, c, d, (min(b, d) - max(a, c)).days + 1) for c, d in runs_of(right) if c <= b and a <= d]
        want.update(met or [(a, b, None, None, 0)])
    for size in (1, 5, 14, 400):
        found = [tuple(r)[1:] for r in spells.overlapping(*frame, "outlet_id", days_a_bin=size).collect()]
        assert len(found) == len(want) and set(found) == want


def test_stored_summaries_answer_periods_within_five_percent(spark, tmp_path):
    runs.variety_run(spark, data_root("sf0.01"), str(tmp_path))
    errors = spark.read.parquet(str(tmp_path / "item_variety_errors"))
    assert errors.filter("outlet_id is null").count() == 4
    assert errors.filter("abs(relative_error) > 0.05 or relative_error is null").count() == 0


def test_null_labels_stay_apart_from_subtotals(spark):
    lines = spark.createDataFrame([(None, "a", 1, 5), ("x", "a", 2, 7), ("x", None, 1, 1)], "category string, item_name string, quantity long, revenue long")
    got = {(r.level, r.category): (r.line_count, r.units, r.revenue, r.item_count) for r in cubes.revenue_cube(lines, ["category"]).collect()}
    assert got == {("total", None): (3, 4, 13, 1), ("category", None): (1, 1, 5, 1), ("category", "x"): (2, 3, 8, 1)}


def test_a_line_without_a_load_time_keeps_its_values(spark):
    raw = read_raw(spark, data_root(), "order_lines")
    line = clean_order_lines(raw).valid.limit(1).select("transaction_id")
    alone = raw.join(line, "transaction_id").limit(1)
    got = clean_order_lines(alone.withColumn("loaded_at", F.lit(None).cast("timestamp"))).valid.collect()
    assert len(got) == 1 and got[0].item_name and got[0].sale_date and got[0].loaded_at is None
    # any other version of the line is later
    both = alone.withColumn("loaded_at", F.lit(None).cast("timestamp")).unionAll(alone.withColumn("quantity", F.lit(9).cast("long")))
    assert [r.quantity for r in clean_order_lines(both).valid.collect()] == [9]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_baskets_are_dealt_once_for_their_pairs(spark):
    lines = spark.createDataFrame([(1, DAY, 4, f"i{k}") for k in range(3)], "outlet_id long, sale_date date, table_no long, item_name string")
    # one for either side of the pairs, and one to add them up
    assert shuffles(baskets.co_occurrence(lines)) == 3


def test_visits_are_added_up_after_one_shuffle(spark):
    rows = [(1, DAY, 4, "09:00", "09:30", f"i{k}", 1, 10) for k in range(3)]
    schema = "outlet_id long, sale_date date, table_no long, visit_start string, visit_end string, item_name string, quantity long, revenue long"
    assert shuffles(visits.table_visits(spark.createDataFrame(rows, schema))) == 1


def test_few_other_ids_share_a_mark(spark):
    ids = spark.range(3_200_000).withColumnRenamed("id", "transaction_id")
    repeated = ids.filter("transaction_id < 3000000")
    once, maybe = cleaning.part_marked(ids, repeated)
    assert once.filter("transaction_id < 3000000").isEmpty()
    others = maybe.filter("transaction_id >= 3000000").count()
    assert others + once.count() == 200_000
    assert others < 4_000
