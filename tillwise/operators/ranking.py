"""Global rankings and running shares: ABC classes, Pareto curve, demand halves.

A window over the whole table with no partition key runs in one task. Global
ranks and running sums here are computed in two phases instead: rows are
bucketed by a monotone function of the leading sort key (a geometric band of
the value, derived from the value itself so every plan branch agrees), each
bucket is ranked in its own window partition, and per-bucket offsets come from
a bucket table whose size is bounded by the number of bands (a few hundred),
which makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise import config
from tillwise.functions import round_half_even

# Bands per unit of natural log: neighbouring bands differ by about 5% of value.
BANDS_PER_LOG = 20.0


def value_band(value: Column) -> Column:
    """Monotone, non-decreasing band number of a numeric value (signed geometric bands)."""
    v = value.cast("double")
    return (F.signum(v) * F.floor(F.log1p(F.abs(v)) * F.lit(BANDS_PER_LOG))).cast("long")


def global_rank(
    df: DataFrame,
    lead: str,
    tie_keys: Sequence[Column],
    running: str | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based, by ``lead`` descending then ``tie_keys``) and ``running_total``.

    ``running_total`` is the sum of ``running`` over all rows up to and
    including the row in that order; ``grand_total`` is its total.
    """
    band = value_band(F.col(lead))
    banded = df.withColumn("_band", band)
    amount = F.col(running) if running else F.lit(0)
    per_band = banded.groupBy("_band").agg(
        F.count(F.lit(1)).alias("_band_rows"), F.sum(amount).cast("long").alias("_band_sum")
    )
    # The band table holds at most a few hundred rows, so a single-partition window is cheap.
    order = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = per_band.select(
        "_band",
        F.coalesce(F.sum("_band_rows").over(order), F.lit(0)).cast("long").alias("_rows_before"),
        F.coalesce(F.sum("_band_sum").over(order), F.lit(0)).cast("long").alias("_sum_before"),
        F.sum("_band_sum").over(everything).cast("long").alias("grand_total"),
    )
    within = Window.partitionBy("_band").orderBy(F.desc(lead), *tie_keys)
    within_running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = banded.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.sum(amount).over(within_running).cast("long").alias("_run"),
    )
    out = ranked.join(F.broadcast(offsets), "_band").select(
        *[F.col(c) for c in df.columns],
        (F.col("_rows_before") + F.col("_rn")).cast("long").alias("rank"),
        (F.col("_sum_before") + F.col("_run")).cast("long").alias("running_total"),
        "grand_total",
    )
    return out


def item_revenue(lines: DataFrame) -> DataFrame:
    """Per item: revenue, line count, and category and tier from the smallest transaction id."""
    first = F.min_by(F.struct("category", "price_tier"), F.col("transaction_id"))
    return lines.groupBy("item_name").agg(
        F.sum("revenue").cast("long").alias("total_revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
        first.alias("_first"),
    ).select("item_name", "_first.category", "_first.price_tier", "total_revenue", "transaction_count")


def abc_class(share: Column, a_cut: float = config.ABC_A_CUT, b_cut: float = config.ABC_B_CUT) -> Column:
    """A up to ``a_cut`` percent, B up to ``b_cut``, else C, on the unrounded share."""
    return F.when(share <= a_cut, "A").when(share <= b_cut, "B").otherwise("C")


def abc_classify(
    lines: DataFrame, a_cut: float = config.ABC_A_CUT, b_cut: float = config.ABC_B_CUT
) -> DataFrame:
    """Classify every sold item A, B or C by its cumulative revenue share.

    Items are ordered by revenue descending, then name; the share up to and
    including an item is tested unrounded, so the item that crosses the A
    cut is B. The share is stored to 2 places.
    """
    ranked = global_rank(item_revenue(lines), "total_revenue", [F.col("item_name")], running="total_revenue")
    share = F.col("running_total").cast("double") / F.col("grand_total").cast("double") * F.lit(100.0)
    return ranked.select(
        "item_name",
        "category",
        "price_tier",
        "total_revenue",
        "transaction_count",
        "rank",
        round_half_even(share, 2).alias("cumulative_pct"),
        abc_class(share, a_cut, b_cut).alias("abc_class"),
    )


def outlet_abc_classify(
    lines: DataFrame, a_cut: float = config.ABC_A_CUT, b_cut: float = config.ABC_B_CUT
) -> DataFrame:
    """ABC classes of items within each outlet by the outlet's own revenue share.

    The window is partitioned by outlet, and an outlet ranks at most its
    menu, so no task holds more than one outlet's item table.
    """
    per = lines.groupBy("outlet_id", "item_name").agg(F.sum("revenue").cast("long").alias("total_revenue"))
    order = Window.partitionBy("outlet_id").orderBy(F.desc("total_revenue"), "item_name")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("outlet_id")
    ranked = per.select(
        "*",
        F.row_number().over(order).cast("long").alias("rank"),
        F.sum("total_revenue").over(run).alias("_run"),
        F.sum("total_revenue").over(whole).alias("_total"),
    )
    share = F.col("_run").cast("double") / F.col("_total").cast("double") * F.lit(100.0)
    return ranked.select(
        "outlet_id",
        "item_name",
        "total_revenue",
        "rank",
        round_half_even(share, 2).alias("cumulative_pct"),
        abc_class(share, a_cut, b_cut).alias("abc_class"),
    )


def abc_summary(abc: DataFrame) -> DataFrame:
    """Per non-empty class: item count and share, revenue and share (2 places), A, B, C order."""
    per = abc.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("total_revenue").cast("long").alias("revenue")
    )
    totals = abc.agg(F.count(F.lit(1)).alias("n"), F.sum("total_revenue").alias("r"))
    n = totals.select("n").scalar()
    r = totals.select("r").scalar()
    return per.select(
        "abc_class",
        "item_count",
        round_half_even(F.col("item_count") / n.cast("double") * 100.0, 2).alias("item_pct"),
        "revenue",
        F.when(r == 0, F.lit(0.0))
        .otherwise(round_half_even(F.col("revenue") / r.cast("double") * 100.0, 2))
        .alias("revenue_pct"),
    ).orderBy("abc_class")


def abc_boundaries(abc: DataFrame) -> DataFrame:
    """Per non-empty class: first and last rank, start and end cumulative share."""
    per = abc.groupBy("abc_class").agg(
        F.min("rank").alias("first_rank"),
        F.max("rank").alias("last_rank"),
        F.max_by("cumulative_pct", "rank").alias("end_pct"),
    )
    # At most three rows, so the unpartitioned lag is trivial.
    prev = Window.partitionBy(F.lit(1)).orderBy("abc_class")
    return per.select(
        "abc_class",
        "first_rank",
        "last_rank",
        F.lag("end_pct", 1, 0.0).over(prev).alias("start_pct"),
        "end_pct",
    ).orderBy("abc_class")


def pareto_curve(abc: DataFrame) -> DataFrame:
    """Each item's rank share of all items beside its cumulative revenue share."""
    n = abc.agg(F.count(F.lit(1))).scalar()
    return abc.select(
        "item_name",
        "rank",
        round_half_even(F.col("rank") / n.cast("double") * 100.0, 2).alias("item_pct"),
        "cumulative_pct",
    )


def pareto_crossover(
    curve: DataFrame, share: float = config.PARETO_SHARE, item_pct: float = config.PARETO_ITEM_PCT
) -> DataFrame:
    """The first item whose rounded cumulative share reaches ``share``; fails when none does."""
    first = curve.filter(F.col("cumulative_pct") >= share).agg(
        F.min_by(F.struct("item_name", "rank", "item_pct", "cumulative_pct"), F.col("rank")).alias("_f")
    )
    found = F.col("_f").isNotNull()
    return first.select(
        F.when(found, F.col("_f.item_name"))
        .otherwise(F.raise_error(F.lit(f"no item reaches {share}% of revenue")))
        .alias("item_name"),
        F.col("_f.rank").alias("rank"),
        F.col("_f.item_pct").alias("item_pct"),
        F.col("_f.cumulative_pct").alias("cumulative_pct"),
        (F.col("_f.item_pct") <= item_pct).alias("rule_holds"),
    )


def peak_slot(lines: DataFrame) -> DataFrame:
    """Per item, the slot with the most units; ties go to the earlier slot."""
    per = lines.groupBy("item_name", "time_slot").agg(F.sum("quantity").cast("long").alias("_q"))
    slot_rank = F.array_position(F.array(*[F.lit(s) for s in config.SLOTS]), F.col("time_slot"))
    unknown_last = F.when(slot_rank == 0, F.lit(len(config.SLOTS) + 1)).otherwise(slot_rank)
    return per.groupBy("item_name").agg(
        F.max_by("time_slot", F.struct(F.col("_q"), -unknown_last)).alias("peak_slot"),
        F.max("_q").alias("peak_quantity"),
    )


def demand_class(profile: DataFrame) -> DataFrame:
    """High Demand for the first floor(n / 2) items by median daily units, the rest Low Demand.

    Most items sell the same few units a day, so each median is a band of its
    own, parted further by revenue.
    """
    by_revenue = F.coalesce(-value_band(F.col("total_revenue")), F.lit((1 << 63) - 1))  # without revenue last
    ranked = banded_rank(
        profile.select("item_name", "median_daily_qty", "total_revenue"),
        [-F.col("median_daily_qty"), by_revenue],
        [F.desc("median_daily_qty"), F.desc("total_revenue"), F.col("item_name")],
    )
    stats = profile.agg(
        F.count(F.lit(1)).alias("n"), F.median("median_daily_qty").cast("double").alias("m")
    )
    n = stats.select("n").scalar()
    overall = stats.select("m").scalar()
    return ranked.select(
        "item_name",
        F.col("rank").alias("demand_rank"),
        F.when(F.col("rank") <= F.floor(n / 2), "High Demand").otherwise("Low Demand").alias("demand_class"),
        overall.alias("overall_median"),
    )


def top_k(df: DataFrame, by: str, k: int, tie_keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (ties by ``tie_keys``), ranked 1..k."""
    top = df.orderBy(F.desc(by), *tie_keys).limit(k)
    # At most k rows remain, so a single-partition window is bounded.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc(by), *tie_keys)
    return top.select(F.row_number().over(w).cast("long").alias("rank"), *cols).orderBy("rank")


def banded_rank(df: DataFrame, bands: Sequence[Column], order: Sequence[Column]) -> DataFrame:
    """Add a 1-based global ``rank`` in ascending ``order`` without a single-task window.

    ``bands`` must be a prefix-monotone coarsening of ``order`` (rows of a
    lower band tuple sort first); each band is ranked in its own window
    partition and offset by the row counts of all lower bands. There must be
    few enough bands to broadcast their counts; a join of both tables would
    bring all rows to the one task that adds the counts up.
    """
    names = [f"_b{i}" for i in range(len(bands))]
    banded = df.select("*", *[b.alias(n) for b, n in zip(bands, names)])
    per = banded.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
    # The band table has one row per band; its running count is a small window.
    before = Window.partitionBy(F.lit(1)).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*names, F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("long").alias("_before"))
    within = Window.partitionBy(*names).orderBy(*order)
    ranked = banded.withColumn("_rn", F.row_number().over(within))
    return ranked.join(F.broadcast(offsets), names).select(
        *[F.col(c) for c in df.columns], (F.col("_before") + F.col("_rn")).cast("long").alias("rank")
    )
