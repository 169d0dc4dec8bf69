"""Item pairs bought together in the same basket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASKET = ("outlet_id", "sale_date", "table_no")


def basket_items(lines: DataFrame, basket: Sequence[str] = BASKET) -> DataFrame:
    """Distinct (basket, item) rows; lines without an item name are left out.

    Rows are dealt by basket, so that later steps on whole baskets need no
    other shuffle. A basket has as many rows as the menu has items at most.
    """
    return lines.select(*basket, "item_name").filter(F.col("item_name").isNotNull()).repartition(*basket).distinct()


def co_occurrence(lines: DataFrame, basket: Sequence[str] = BASKET) -> DataFrame:
    """Number of baskets holding each unordered item pair (item_a < item_b in code-point order).

    Lines are first reduced to distinct (basket, item) rows, so an item
    counts once per basket, then self-joined on the basket key without another
    shuffle. The output is by definition every co-occurring pair, so a basket of
    k distinct items contributes k(k − 1)/2 pairs; the pair counts are combined
    map-side before the final shuffle.
    """
    keys = list(basket)
    items = basket_items(lines, keys)
    a = items.select(*keys, F.col("item_name").alias("item_a"))
    b = items.select(*keys, F.col("item_name").alias("item_b"))
    pairs = a.join(b, keys).filter(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("basket_count"))


def bundle_suggestions(lines: DataFrame, k: int = 3, basket: Sequence[str] = BASKET) -> DataFrame:
    """For every item, the ``k`` items that share its baskets most beyond chance.

    With N baskets, an item pair's gain is shared baskets × N minus the product
    of both items' baskets, in exact decimals; only gains above 0 count. Ties go
    to the name that is first in code-point order. The gain is the same for both
    items of a pair, so a pair is doubled only once it is known to count.
    """
    items = basket_items(lines, basket)
    total = items.select(*basket).distinct().agg(F.count(F.lit(1))).scalar()
    held = items.groupBy("item_name").agg(F.count(F.lit(1)).alias("_own"))
    a, b, shared, in_a, in_b = (F.col(c) for c in ("item_a", "item_b", "basket_count", "_in_a", "_in_b"))
    pairs = co_occurrence(lines, basket)
    for item, baskets in (("item_a", "_in_a"), ("item_b", "_in_b")):
        pairs = pairs.join(held.select(F.col("item_name").alias(item), F.col("_own").alias(baskets)), item)
    whole = "decimal(18,0)"
    gain = shared.cast(whole) * total.cast(whole) - in_a.cast(whole) * in_b.cast(whole)
    candidates = pairs.withColumn("_gain", gain).filter("_gain > 0").select(
        "basket_count",
        "_gain",
        F.inline(
            F.array(
                F.struct(a.alias("item_name"), b.alias("suggested_item"), in_a.alias("_own"), in_b.alias("_other")),
                F.struct(b.alias("item_name"), a.alias("suggested_item"), in_b.alias("_own"), in_a.alias("_other")),
            )
        ),
    )
    best = Window.partitionBy("item_name").orderBy(F.desc("_gain"), "suggested_item")
    return (
        candidates.withColumn("rank", F.row_number().over(best).cast("long"))
        .filter(F.col("rank") <= k)
        .select(
            "item_name",
            "rank",
            "suggested_item",
            "basket_count",
            (shared / F.col("_own")).alias("confidence"),
            (shared.cast("double") * total / (F.col("_own").cast("double") * F.col("_other"))).alias("lift"),
        )
    )
