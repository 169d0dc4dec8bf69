"""Declared schemas of the raw till exports and a contract-checked reader.

Raw tables are read by name from a root folder holding one Parquet (or CSV)
table per name. A missing required column fails the read instead of being
filled with nulls, and columns come back cast to the declared types.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_LINES = _schema(
    ("transaction_id", L),
    ("outlet_id", L),
    ("sale_date", S),
    ("month", S),
    ("day_of_week", S),
    ("is_weekend", S),
    ("order_time", S),
    ("time_slot", S),
    ("weather", S),
    ("temperature", D),
    ("academic_period", S),
    ("customer_segment", S),
    ("table_no", L),
    ("order_type", S),
    ("item_name", S),
    ("category", S),
    ("is_vegetarian", S),
    ("price_tier", S),
    ("base_price", L),
    ("quantity", L),
    ("footfall", L),
    ("revenue", L),
    ("order_note", S),
    ("loaded_at", TS),
)

MENU_ITEMS = _schema(
    ("item_name", S),
    ("category", S),
    ("base_price", L),
    ("price_tier", S),
    ("is_vegetarian", S),
    ("available_slots", S),
    ("primary_segments", S),
    ("weather_sensitive", S),
)

OUTLETS = _schema(
    ("outlet_id", L),
    ("outlet_name", S),
    ("city", S),
    ("seats", L),
    ("opened_on", T.DateType()),
)

OUTLET_DAYS = _schema(
    ("sale_date", S),
    ("outlet_id", L),
    ("month", S),
    ("day_of_week", S),
    ("is_weekend", S),
    ("weather", S),
    ("temperature", D),
    ("academic_period", S),
    ("footfall", L),
    ("avg_order_value", D),
    ("avg_items_per_customer", D),
    ("pct_vegetarian", D),
    ("pct_premium", D),
    ("top_category", S),
    ("out_of_stock_items", S),
)

PRICE_REQUESTS = _schema(
    ("request_id", L),
    ("patterns", T.ArrayType(S)),
    ("time_slot", S),
    ("day_type", S),
    ("weather", S),
    ("requested_at", TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "menu_items": MENU_ITEMS,
    "outlets": OUTLETS,
    "outlet_days": OUTLET_DAYS,
    "price_requests": PRICE_REQUESTS,
}


class SchemaError(ValueError):
    """A table does not meet its column contract."""


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    exact: bool = False,
    columns: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table under a column contract.

    Missing columns always fail; extra columns fail in ``exact`` mode. The
    result holds the declared columns (or ``columns``, a subset) cast to the
    declared types. CSV input is read as text and cast, so malformed numbers
    become null rather than failing the scan.
    """
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    present = set(df.columns)
    wanted = [f.name for f in schema.fields]
    missing = [c for c in wanted if c not in present]
    if missing:
        raise SchemaError(f"{path}: missing columns {missing}")
    extra = sorted(present - set(wanted))
    if exact and extra:
        raise SchemaError(f"{path}: unexpected columns {extra}")
    keep = list(columns) if columns is not None else wanted
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in keep:
        if fmt == "csv" and isinstance(types[c], (T.LongType, T.IntegerType)):
            # Integers written as 3.0 go through double and truncate.
            out.append(F.col(c).try_cast("double").try_cast(types[c]).alias(c))
        elif fmt == "csv" and isinstance(types[c], T.ArrayType):
            out.append(F.split(F.col(c), r"\|").alias(c))
        else:
            out.append(F.col(c).cast(types[c]).alias(c))
    return df.select(*out)


def read_raw(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read raw table ``name`` from the folder ``root`` under its declared schema."""
    base = os.path.join(root, name)
    if os.path.exists(base + ".parquet") or not os.path.exists(base + ".csv"):
        return read_table(spark, base + ".parquet", RAW_SCHEMAS[name], columns=columns)
    return read_table(spark, base + ".csv", RAW_SCHEMAS[name], columns=columns, fmt="csv")


def load_dataset(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw sales lines, menu and daily sheets of ``root``; fails if one is absent."""
    return {n: read_raw(spark, root, n) for n in ("order_lines", "menu_items", "outlet_days")}
