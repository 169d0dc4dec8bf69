"""Data-quality checks that return violation rows instead of raising.

Each check is a lazy DataFrame of offending rows (empty when the data is
clean); ``require_empty`` turns any of them into a failing job. Checks over
many columns expand each row into (column, value) pairs before one grouped
aggregate, so a wide check still costs one scan and one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise import config
from tillwise.functions import clean_text
from tillwise.operators.cleaning import part_repeated


def require_empty(check: DataFrame, message: str) -> DataFrame:
    """A one-row frame whose evaluation fails when ``check`` has any row."""
    n = check.agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.when(F.col("n") == 0, F.col("n")).otherwise(F.raise_error(F.concat(F.lit(message + ": "), F.col("n").cast("string"), F.lit(" rows")))).alias("violations")
    )


def blank_value_counts(raw: DataFrame, exclude: Sequence[str] = ("order_note",)) -> DataFrame:
    """Per column, rows whose value is null or (text) empty or ``nan`` after trimming."""
    cols = [f for f in raw.schema.fields if f.name not in exclude]
    exprs = []
    for f in cols:
        if isinstance(f.dataType, T.StringType):
            blank = clean_text(F.col(f.name)).isNull()
        else:
            blank = F.col(f.name).isNull()
        exprs.append(F.count_if(blank).cast("long").alias(f.name))
    wide = raw.agg(*exprs)
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("blank_count"), F.lit(i).alias("_o")) for i, f in enumerate(cols)]
    )
    return wide.select(F.inline(pairs)).orderBy("_o").drop("_o")


def _domain_table(spark, domains: dict) -> DataFrame:
    rows = [(c, v, i) for c, vals in domains.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "column_name string, value string, _pos int")


def domain_violations(raw: DataFrame, domains: dict = config.LINE_DOMAINS) -> DataFrame:
    """Trimmed values outside each closed domain ('unknown'), and domain values never seen ('absent')."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.regexp_replace(F.col(c), r"^[ \t]+|[ \t]+$", "").alias("value")) for c in domains])
    observed = (
        raw.select(F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    dom = F.broadcast(_domain_table(raw.sparkSession, domains))
    unknown = observed.join(dom, ["column_name", "value"], "left_anti").select(
        "column_name", "value", F.lit("unknown").alias("kind"), "row_count"
    )
    absent = dom.join(observed, ["column_name", "value"], "left_anti").select(
        "column_name", "value", F.lit("absent").alias("kind"), F.lit(0).cast("long").alias("row_count")
    )
    return unknown.unionByName(absent).orderBy("column_name", "kind", "value")


def duplicate_ids(raw: DataFrame, key: str = "transaction_id", version: str = "loaded_at") -> DataFrame:
    """Keys on two or more rows, with their row count, distinct versions and whether all rows are equal.

    Whole rows are only shuffled and compared where their key may be repeated.
    """
    row = F.struct(*[F.col(c) for c in raw.columns])
    per = part_repeated(raw, key)[1].groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.collect_set(version)).cast("long").alias("version_count"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return per.filter(F.col("row_count") >= 2).select(
        key, "row_count", "version_count", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical_copies")
    )


def revenue_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose revenue is not base price × quantity, or is negative."""
    expected = F.col("base_price") * F.col("quantity")
    bad = ~F.coalesce(F.col("revenue") == expected, F.lit(False)) | (F.col("revenue") < 0)
    return lines.filter(bad).select("transaction_id", "base_price", "quantity", "revenue", expected.alias("expected_revenue"))


def expected_tier(price: Column, bounds=config.TIER_BOUNDS) -> Column:
    lo, hi = bounds
    return F.when(price < lo, "Budget").when(price <= hi, "Mid-range").when(price > hi, "Premium")


def price_tier_violations(menu: DataFrame, bounds=config.TIER_BOUNDS) -> DataFrame:
    """Menu items whose stated tier differs from the tier implied by the price bounds."""
    exp = expected_tier(F.col("base_price"), bounds)
    return menu.filter(~F.col("price_tier").eqNullSafe(exp) | F.col("price_tier").isNull()).select(
        "item_name", "base_price", "price_tier", exp.alias("expected_tier")
    )


def line_profile(lines: DataFrame) -> DataFrame:
    """One-row profile: lines, distinct items, categories, outlets, date range and days."""
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("item_name").alias("item_count"),
        F.count_distinct("category").alias("category_count"),
        F.count_distinct("outlet_id").alias("outlet_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct("sale_date").alias("day_count"),
    )


def check_profile(profile: DataFrame, expected: dict) -> DataFrame:
    """Rows (metric, actual, expected) where the profile differs from the declared values."""
    pairs = F.array(
        *[
            F.struct(F.lit(k).alias("metric"), F.col(k).cast("string").alias("actual"), F.lit(str(v)).alias("expected"))
            for k, v in expected.items()
        ]
    )
    return profile.select(F.inline(pairs)).filter(~F.col("actual").eqNullSafe(F.col("expected")))


def orphan_items(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Item names on lines with no menu row, with their line counts."""
    per = lines.groupBy("item_name").agg(F.count(F.lit(1)).alias("line_count"))
    return per.join(menu.select("item_name"), "item_name", "left_anti")


ATTRIBUTES = ("category", "base_price", "price_tier", "is_vegetarian")


def _text(c: Column) -> Column:
    return c.cast("string")


def attribute_mismatches(lines: DataFrame, menu: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """(line, attribute) pairs whose copied value differs from the menu's, values as text."""
    m = menu.select("item_name", *[F.col(a).alias("m_" + a) for a in attributes])
    joined = lines.select("transaction_id", "item_name", *attributes).join(m, "item_name")
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                _text(F.col(a)).alias("line_value"),
                _text(F.col("m_" + a)).alias("menu_value"),
                F.col(a).eqNullSafe(F.col("m_" + a)).alias("_same"),
            )
            for a in attributes
        ]
    )
    return joined.select("transaction_id", F.inline(pairs)).filter(~F.col("_same")).drop("_same")


def slot_availability_violations(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines sold in a slot their item's menu row does not list."""
    joined = lines.select("transaction_id", "item_name", "time_slot").join(menu.select("item_name", "available_slots"), "item_name")
    ok = F.coalesce(F.array_contains(F.col("available_slots"), F.col("time_slot")), F.lit(False))
    return joined.filter(~ok).select("transaction_id", "item_name", "time_slot")


def item_attribute_conflicts(lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """(item, attribute) pairs whose lines carry more than one distinct non-null value."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), _text(F.col(a)).alias("value")) for a in attributes])
    distinct = (
        lines.select("item_name", F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .groupBy("item_name", "attribute", "value")
        .agg(F.lit(1).alias("_one"))
    )
    return (
        distinct.groupBy("item_name", "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
    )


def key_diff(a: DataFrame, b: DataFrame, key: str, a_side: str, b_side: str) -> DataFrame:
    """Keys present in exactly one of two tables, with the side that holds them."""
    ka = a.select(key).distinct().withColumn("_a", F.lit(True))
    kb = b.select(key).distinct().withColumn("_b", F.lit(True))
    both = ka.join(kb, key, "full")
    return both.filter(F.col("_a").isNull() | F.col("_b").isNull()).select(
        key, F.when(F.col("_a").isNull(), b_side).otherwise(a_side).alias("side")
    )


def check_same_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``a`` missing from ``b`` and of ``b`` missing from ``a``."""
    ka, kb = a.select(*keys), b.select(*keys)
    return ka.subtract(kb).withColumn("missing_from", F.lit("second")).unionByName(
        kb.subtract(ka).withColumn("missing_from", F.lit("first"))
    )


DAY_ATTRIBUTES = ("month", "day_of_week", "is_weekend", "weather", "temperature", "academic_period", "footfall")


def line_day_attributes(lines: DataFrame) -> DataFrame:
    """Day attributes per outlet-day from the line with the smallest transaction id.

    Lines of a day with the same texts are merged first: a text can't be picked
    by an aggregate without sorting its input, and few rows are left to sort.
    """
    texts = [f.name for f in lines.select(*DAY_ATTRIBUTES).schema if isinstance(f.dataType, T.StringType)]
    numbers = [F.min_by(c, "transaction_id").alias(c) for c in DAY_ATTRIBUTES if c not in texts]
    alike = lines.groupBy("outlet_id", "sale_date", *texts).agg(*numbers, F.min("transaction_id").alias("_id"))
    first = F.min_by(F.struct(*DAY_ATTRIBUTES), "_id")
    return alike.groupBy("outlet_id", "sale_date").agg(first.alias("_d")).select("outlet_id", "sale_date", "_d.*")


def day_sheet_reconciliation(lines: DataFrame, sheets: DataFrame) -> DataFrame:
    """Outlet-days where sheet and lines disagree on a day attribute, or exist on one side only."""
    keys = ["outlet_id", "sale_date"]
    ln = line_day_attributes(lines).select(*keys, *[F.col(c).alias("l_" + c) for c in DAY_ATTRIBUTES], F.lit(True).alias("_l"))
    sh = sheets.select(*keys, *[F.col(c).alias("s_" + c) for c in DAY_ATTRIBUTES], F.lit(True).alias("_s"))
    both = sh.join(ln, keys, "full")
    present = F.struct(
        F.lit("presence").alias("attribute"),
        F.when(F.col("_s"), F.lit("present")).alias("sheet_value"),
        F.when(F.col("_l"), F.lit("present")).alias("line_value"),
        (F.col("_s").isNotNull() & F.col("_l").isNotNull()).alias("_same"),
    )
    attrs = [
        F.struct(
            F.lit(c).alias("attribute"),
            _text(F.col("s_" + c)).alias("sheet_value"),
            _text(F.col("l_" + c)).alias("line_value"),
            (F.col("_s").isNull() | F.col("_l").isNull() | F.col("s_" + c).eqNullSafe(F.col("l_" + c))).alias("_same"),
        )
        for c in DAY_ATTRIBUTES
    ]
    return both.select(*keys, F.inline(F.array(present, *attrs))).filter(~F.col("_same")).drop("_same")


def missing_days(lines: DataFrame, by: str = "outlet_id", date: str = "sale_date") -> DataFrame:
    """Calendar days strictly between each group's first and last date with no row."""
    days = lines.select(by, date).distinct()
    span = days.groupBy(by).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    calendar = span.select(by, F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias(date))
    inner = calendar.join(span, by).filter((F.col(date) > F.col("_lo")) & (F.col(date) < F.col("_hi"))).select(by, date)
    return inner.join(days, [by, date], "left_anti").withColumnRenamed(date, "missing_date")


def unknown_outlets(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Outlets on valid lines that the outlet table lacks."""
    return lines.select("outlet_id").filter(F.col("outlet_id").isNotNull()).distinct().join(outlets.select("outlet_id"), "outlet_id", "left_anti")


def incomplete_sheets(outlets: DataFrame, sheets: DataFrame, days: int) -> DataFrame:
    """Outlets that don't have exactly ``days`` daily sheets, with their number."""
    counts = sheets.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("_days"))
    found = outlets.select("outlet_id").join(counts, "outlet_id", "left").select("outlet_id", F.coalesce("_days", F.lit(0)).alias("sheet_days"))
    return found.filter(F.col("sheet_days") != days)
