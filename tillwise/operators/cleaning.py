"""Cleaning of the raw till exports into typed, validated tables.

Each cleaner returns the valid rows and a quarantine of rejected rows with a
reason, so nothing is dropped silently. Repeats are resolved with grouped
aggregates (partial aggregation on the map side), not row-number windows, so
the shuffle carries at most one row per key and map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import config
from tillwise.functions import clean_text, in_domain, parse_bool, parse_date, parse_time, round_half_even

# Rejection reasons of sales lines, in the order in which they are tested.
LINE_REJECT_REASONS = ("bad_date", "bad_time", "bad_quantity", "bad_temperature", "bad_boolean", "bad_domain")

LINE_TEXT_COLUMNS = (
    "month",
    "day_of_week",
    "time_slot",
    "weather",
    "academic_period",
    "customer_segment",
    "order_type",
    "item_name",
    "category",
    "price_tier",
    "order_note",
)

LINE_COLUMNS = (
    "transaction_id",
    "outlet_id",
    "sale_date",
    "month",
    "day_of_week",
    "is_weekend",
    "order_time",
    "time_slot",
    "weather",
    "temperature",
    "academic_period",
    "customer_segment",
    "table_no",
    "order_type",
    "item_name",
    "category",
    "is_vegetarian",
    "price_tier",
    "base_price",
    "quantity",
    "footfall",
    "revenue",
    "order_note",
    "loaded_at",
)


class Cleaned(NamedTuple):
    """Valid rows and rejected rows (with a ``reason`` column) of one cleaner."""

    valid: DataFrame
    quarantine: DataFrame


def latest_versions(raw: DataFrame, key: str = "transaction_id", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the latest ``version``, where null comes before all others.

    Exact repeats share key and version, so any of them may win. Every column
    is an aggregate of its own, so columns that a report doesn't use are
    neither read nor shuffled, and each map task forwards at most one
    candidate per key.
    """
    rest = [c for c in raw.columns if c != key]
    order = F.coalesce(F.unix_micros(version), F.lit(-(1 << 63)))  # max_by leaves out rows without an order
    return raw.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in rest]).select(*raw.columns)


#: Bits that mark ids: 32 MB at most, in rows of 64 words of 64 bits. Tens of millions of ids leave most bits free.
MARK_BITS = 1 << 28


def _mark(key: str) -> tuple[Column, Column, Column]:
    """Row, word and bit of a key's hash."""
    place = F.pmod(F.xxhash64(key), F.lit(MARK_BITS))
    return F.shiftright(place, 12), F.shiftright(place, 6).bitwiseAND(F.lit(63)).cast("int"), place.bitwiseAND(F.lit(63)).cast("int")


def part_marked(rows: DataFrame, keys: DataFrame, key: str = "transaction_id") -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` surely isn't one of ``keys``, and all others.

    Each of ``keys`` sets a bit at its hash, and the bits are broadcast, so their
    size doesn't grow with the table and the rows aren't shuffled. A key that
    shares the bit of one of ``keys`` is among the others; so is null.
    """
    row, word, bit = _mark(key)
    words = keys.select(row.alias("_row"), word.alias("_word"), bit.alias("_bit")).groupBy("_row", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_set"))
    words = words.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_set"))).alias("_words"))
    bits = words.select("_row", F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("_words", i), F.lit(0).cast("long"))).alias("_bits"))
    marked = rows.withColumn("_row", row).join(F.broadcast(bits), "_row", "left")
    found = F.col(key).isNull() | F.coalesce(F.getbit(F.get("_bits", word), bit) == 1, F.lit(False))
    return marked.filter(~found).select(*rows.columns), marked.filter(found).select(*rows.columns)


def part_repeated(raw: DataFrame, key: str = "transaction_id") -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` surely occurs once, and all others. Only the keys are shuffled to find the repeated ones."""
    return part_marked(raw, raw.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1), key)


def one_version(raw: DataFrame) -> DataFrame:
    """The rows of ``latest_versions``; rows that came once aren't shuffled."""
    once, repeated = part_repeated(raw)
    return once.unionByName(latest_versions(repeated))


def _line_reason(df: DataFrame) -> Column:
    bool_bad = df["is_weekend_p"].isNull() | df["is_vegetarian_p"].isNull()
    domain_ok = F.lit(True)
    for col, values in config.LINE_DOMAINS.items():
        domain_ok = domain_ok & F.coalesce(in_domain(df[col + "_t"], values), F.lit(False))
    date_ok = df["sale_date_p"].between(F.lit(config.PERIOD_START), F.lit(config.PERIOD_END))
    return (
        F.when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date"))
        .when(df["order_time_p"].isNull(), F.lit("bad_time"))
        .when(df["quantity"].isNull(), F.lit("bad_quantity"))
        .when(df["temperature"].isNull() | F.isnan(df["temperature"]), F.lit("bad_temperature"))
        .when(bool_bad, F.lit("bad_boolean"))
        .when(~domain_ok, F.lit("bad_domain"))
    )


def type_lines(raw: DataFrame) -> DataFrame:
    """Parsed columns (suffix ``_p``), trimmed text (suffix ``_t``) and ``reason``, row by row.

    ``reason`` comes out of a one-element array, so that a filter on it reads the
    finished value: merged into the filter, all parsing would run once more there.
    """
    parsed = raw.select(
        "*",
        parse_date("sale_date").alias("sale_date_p"),
        parse_time("order_time").alias("order_time_p"),
        parse_bool("is_weekend").alias("is_weekend_p"),
        parse_bool("is_vegetarian").alias("is_vegetarian_p"),
        *[clean_text(c).alias(c + "_t") for c in LINE_TEXT_COLUMNS],
    )
    return parsed.select("*", F.explode(F.array(_line_reason(parsed))).alias("reason"))


def resolve_lines(raw: DataFrame) -> DataFrame:
    """Latest version of every typed line with voids (quantity 0) removed.

    Whether a line is valid depends on that line alone, so it is settled
    before versions are compared, and only its reason crosses the shuffle.
    Lines that came once have no versions to compare and aren't shuffled.
    """
    once, repeated = part_repeated(raw)
    return without_voids(type_lines(once).unionByName(latest_versions(type_lines(repeated))))


def without_voids(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("quantity").isNull() | (F.col("quantity") != 0))


def _typed_line_columns() -> list[Column]:
    out = []
    for c in LINE_COLUMNS:
        if c in ("sale_date", "order_time", "is_weekend", "is_vegetarian"):
            out.append(F.col(c + "_p").alias(c))
        elif c in LINE_TEXT_COLUMNS:
            out.append(F.col(c + "_t").alias(c))
        else:
            out.append(F.col(c))
    return out


def clean_order_lines(raw: DataFrame) -> Cleaned:
    """One typed, validated line per transaction id, and the rejected lines.

    The latest arrival of each id wins and voids are removed before any
    check. A row is rejected for the first failing check among date (parse
    and sales period), time, quantity, temperature, booleans and the closed
    text domains. Orphan items, wrong revenue and disagreeing copied
    attributes stay valid; the quality checks report them.
    """
    return split_lines(resolve_lines(raw), raw.columns)


def split_lines(resolved: DataFrame, raw_columns: Sequence[str]) -> Cleaned:
    """Valid lines and the quarantine of a table from ``resolve_lines``."""
    valid = resolved.filter(F.col("reason").isNull()).select(*_typed_line_columns())
    quarantine = resolved.filter(F.col("reason").isNotNull()).select(*raw_columns, "reason")
    return Cleaned(valid, quarantine)


def settled_lines(raw: DataFrame) -> DataFrame:
    """All lines in one table: typed values, ``rejected``, ``reason``, and for rejects the ``raw`` row.

    Written by ``rejected`` it holds the valid lines and the quarantine after
    one pass; ``stored_lines`` parts them again.
    """
    resolved = resolve_lines(raw)
    bad = F.col("reason").isNotNull()
    return resolved.select(*_typed_line_columns(), "reason", F.when(bad, F.struct(*raw.columns)).alias("raw"), bad.alias("rejected"))


def stored_lines(settled: DataFrame) -> Cleaned:
    """Valid lines and quarantine of a stored table from ``settled_lines``."""
    return Cleaned(settled.filter(~F.col("rejected")).select(*LINE_COLUMNS), settled.filter("rejected").select("raw.*", "reason"))


def valid_lines(raw: DataFrame) -> DataFrame:
    """The valid lines of ``clean_order_lines``."""
    return clean_order_lines(raw).valid


def reject_reason_counts(raw: DataFrame) -> DataFrame:
    """Rows rejected by line cleaning per reason, every reason listed."""
    typed = resolve_lines(raw)
    counts = typed.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("row_count"))
    spark = raw.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(LINE_REJECT_REASONS)], "reason string, _ord int")
    return (
        F.broadcast(reasons)
        .join(counts, "reason", "left")
        .select("reason", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "_ord")
        .orderBy("_ord")
        .drop("_ord")
    )


MENU_COLUMNS = (
    "item_name",
    "category",
    "base_price",
    "price_tier",
    "is_vegetarian",
    "available_slots",
    "primary_segments",
    "weather_sensitive",
)


def _slot_list(col: str) -> Column:
    parts = F.split(F.coalesce(clean_text(col), F.lit("")), r"\|")
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, r"^[ \t]+|[ \t]+$", ""))
    return F.when(clean_text(col).isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.filter(trimmed, lambda s: s != "")
    )


def type_menu(raw: DataFrame) -> DataFrame:
    """Trimmed, typed menu rows (not yet de-duplicated)."""
    return raw.select(
        clean_text("item_name").alias("item_name"),
        clean_text("category").alias("category"),
        F.col("base_price").cast("long").alias("base_price"),
        clean_text("price_tier").alias("price_tier"),
        parse_bool("is_vegetarian").alias("is_vegetarian"),
        _slot_list("available_slots").alias("available_slots"),
        clean_text("primary_segments").alias("primary_segments"),
        clean_text("weather_sensitive").alias("weather_sensitive"),
    )


def clean_menu_items(raw: DataFrame) -> Cleaned:
    """One typed menu row per trimmed item name, and the conflicting rows.

    Repeats that are equal after trimming and parsing count once; a name
    that still carries differing rows is quarantined whole. The tier is kept
    as given (``price_tier_violations`` reports disagreements).
    """
    typed = type_menu(raw)
    row = F.struct(*[F.col(c) for c in MENU_COLUMNS[1:]])
    grouped = typed.groupBy("item_name").agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    valid = grouped.filter(same & F.col("item_name").isNotNull()).select("item_name", "_lo.*")
    bad_names = grouped.filter(~same | F.col("item_name").isNull()).select(
        "item_name", F.when(F.col("item_name").isNull(), "missing_name").otherwise("conflicting_rows").alias("reason")
    )
    quarantine = typed.join(bad_names, typed["item_name"].eqNullSafe(bad_names["item_name"]), "inner").select(
        typed["*"], bad_names["reason"]
    )
    return Cleaned(valid, quarantine)


SHEET_COLUMNS = (
    "outlet_id",
    "sale_date",
    "month",
    "day_of_week",
    "is_weekend",
    "weather",
    "temperature",
    "academic_period",
    "footfall",
    "avg_order_value",
    "avg_items_per_customer",
    "pct_vegetarian",
    "pct_premium",
    "top_category",
    "out_of_stock_items",
)


class CleanedSheets(NamedTuple):
    """Kept sheet rows, rejected rows, and the removed (unparseable date) rows."""

    valid: DataFrame
    quarantine: DataFrame
    removed: DataFrame


def clean_outlet_days(raw: DataFrame) -> CleanedSheets:
    """Typed daily sheets, one row per (outlet_id, sale_date).

    Rows whose trimmed date does not parse (subtotals, blank rows) are
    removed before any other check and counted in ``removed``. Kept rows get
    a boolean weekend flag, the four till figures rounded to 2 places and an
    empty string for no out-of-stock items. Out-of-domain weather, month,
    weekday or period rejects the row; a key that still has differing rows
    after exact repeats are merged is rejected whole.
    """
    parsed = raw.withColumn("_date", parse_date("sale_date"))
    removed = parsed.filter(F.col("_date").isNull()).select(
        *[F.col(c) for c in raw.columns],
        F.when(clean_text("sale_date").isNull() & F.col("outlet_id").isNull(), "blank")
        .when(F.lower(clean_text("sale_date")).startswith("subtotal"), "subtotal")
        .otherwise("bad_date")
        .alias("kind"),
    )
    kept = parsed.filter(F.col("_date").isNotNull())
    typed = kept.select(
        F.col("outlet_id"),
        F.col("_date").alias("sale_date"),
        clean_text("month").alias("month"),
        clean_text("day_of_week").alias("day_of_week"),
        parse_bool("is_weekend").alias("is_weekend"),
        clean_text("weather").alias("weather"),
        F.col("temperature"),
        clean_text("academic_period").alias("academic_period"),
        F.col("footfall"),
        round_half_even("avg_order_value", 2).alias("avg_order_value"),
        round_half_even("avg_items_per_customer", 2).alias("avg_items_per_customer"),
        round_half_even("pct_vegetarian", 2).alias("pct_vegetarian"),
        round_half_even("pct_premium", 2).alias("pct_premium"),
        clean_text("top_category").alias("top_category"),
        F.coalesce(clean_text("out_of_stock_items"), F.lit("")).alias("out_of_stock_items"),
    )
    domain_ok = (
        F.coalesce(in_domain("weather", config.WEATHER), F.lit(False))
        & F.coalesce(in_domain("month", config.MONTHS), F.lit(False))
        & F.coalesce(in_domain("day_of_week", config.DAYS), F.lit(False))
        & F.coalesce(in_domain("academic_period", config.ACADEMIC_PERIODS), F.lit(False))
    )
    checked = typed.withColumn(
        "reason",
        F.when(F.col("outlet_id").isNull(), "bad_outlet").when(~domain_ok, "bad_domain"),
    )
    ok_rows = checked.filter(F.col("reason").isNull()).drop("reason")
    row = F.struct(*[F.col(c) for c in SHEET_COLUMNS[2:]])
    grouped = ok_rows.groupBy("outlet_id", "sale_date").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    valid = grouped.filter(same).select("outlet_id", "sale_date", "_lo.*")
    conflicts = grouped.filter(~same).select("outlet_id", "sale_date", F.lit("conflicting_rows").alias("_why"))
    conflict_rows = ok_rows.join(conflicts, ["outlet_id", "sale_date"], "inner").withColumnRenamed("_why", "reason")
    quarantine = checked.filter(F.col("reason").isNotNull()).unionByName(conflict_rows)
    return CleanedSheets(valid, quarantine, removed)


def removed_sheet_counts(removed: DataFrame) -> DataFrame:
    """Number of removed sheet rows per kind (subtotal, blank, bad_date)."""
    return removed.groupBy("kind").agg(F.count(F.lit(1)).alias("row_count"))
