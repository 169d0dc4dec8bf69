"""Rule-based price recommendations over an item × condition grid.

The condition signals that do not depend on the item (footfall per day type,
slot-day revenue per slot and day type) are computed once on their tiny
tables (2 and 8 rows) and broadcast; the grid itself is generated by a
narrow explode of the 32 fixed conditions per item, so no join multiplies
the item table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import config
from tillwise.config import PricingPolicy
from tillwise.functions import domain_position, round_half_even

CONDITIONS = [
    (slot, day_type, weather, config.REP_DAY[day_type])
    for slot in config.SLOTS
    for day_type in config.DAY_TYPES
    for weather in config.WEATHER
]


def _conditions_array() -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(s).alias("time_slot"),
                F.lit(d).alias("day_type"),
                F.lit(w).alias("weather"),
                F.lit(r).alias("rep_day"),
            )
            for s, d, w, r in CONDITIONS
        ]
    )


def scenario_grid(segments: DataFrame) -> DataFrame:
    """Every segmented item × 4 slots × 2 day types × 4 weather states (32 rows per item)."""
    return segments.select("item_name", F.inline(_conditions_array()))


def footfall_signal(baseline: DataFrame, policy: PricingPolicy = PricingPolicy()) -> DataFrame:
    """Per day type: its footfall median against its representative weekday's median."""
    spark = baseline.sparkSession
    reps = spark.createDataFrame([(t, config.REP_DAY[t], i) for i, t in enumerate(config.DAY_TYPES)],
                                 "day_type string, rep_day string, _ord int")
    kinds = baseline.filter(F.col("kind") == "day_type").select(
        F.col("label").alias("day_type"), F.col("median_footfall").alias("_type_median")
    )
    days = baseline.filter(F.col("kind") == "weekday").select(
        F.col("label").alias("rep_day"), F.col("median_footfall").alias("_day_median")
    )
    default = F.lit(config.DEFAULT_FOOTFALL)
    joined = F.broadcast(reps).join(kinds, "day_type", "left").join(days, "rep_day", "left")
    ratio = F.coalesce("_type_median", default) / F.coalesce("_day_median", default)
    return joined.select(
        "day_type",
        ratio.alias("ratio"),
        F.when(ratio >= policy.high_ratio, "HIGH").when(ratio <= policy.low_ratio, "LOW").otherwise("NORMAL").alias("signal"),
        "_ord",
    ).orderBy("_ord").drop("_ord")


def slot_day_signal(pivot: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per slot and day type: the representative weekday's cell revenue against p25 and p75."""
    spark = pivot.sparkSession
    cells = spark.createDataFrame(
        [(s, t, config.REP_DAY[t], i) for i, (s, t) in enumerate((s, t) for s in config.SLOTS for t in config.DAY_TYPES)],
        "time_slot string, day_type string, day_of_week string, _ord int",
    )
    joined = F.broadcast(cells).join(pivot, ["time_slot", "day_of_week"], "left")
    p25 = thresholds.select("p25").scalar()
    p75 = thresholds.select("p75").scalar()
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast("long")
    return joined.select(
        "time_slot",
        "day_type",
        rev.alias("cell_revenue"),
        F.when(rev >= p75, "HIGH").when(rev <= p25, "LOW").otherwise("NORMAL").alias("signal"),
        "_ord",
    ).orderBy("_ord").drop("_ord")


def weather_signal_expr(weather: Column, rain_boost: Column) -> Column:
    """Clear After Rain HIGH; Heavy Rain HIGH for rain-boost items, else LOW; otherwise NORMAL."""
    return (
        F.when(weather == "Clear After Rain", "HIGH")
        .when((weather == "Heavy Rain") & rain_boost, "HIGH")
        .when(weather == "Heavy Rain", "LOW")
        .otherwise("NORMAL")
    )


def weather_signal(segments: DataFrame) -> DataFrame:
    """Weather signal per item and weather state."""
    states = F.array(*[F.lit(w) for w in config.WEATHER])
    per = segments.select("item_name", "rain_boost", F.explode(states).alias("weather"))
    return per.select("item_name", "weather", weather_signal_expr(F.col("weather"), F.col("rain_boost")).alias("signal"))


def majority_vote(signals: list[Column], quorum: int = 2) -> Column:
    """HIGH when at least ``quorum`` signals are HIGH, LOW likewise, else NORMAL."""
    highs = sum((F.when(s == "HIGH", 1).otherwise(0) for s in signals), F.lit(0))
    lows = sum((F.when(s == "LOW", 1).otherwise(0) for s in signals), F.lit(0))
    return F.when(highs >= quorum, "HIGH").when(lows >= quorum, "LOW").otherwise("NORMAL")


def adjust_price(df: DataFrame, policy: PricingPolicy = PricingPolicy()) -> DataFrame:
    """Price, change %, direction and review flag from ``verdict``, ``base_price`` and ``elasticity``.

    In doubles: floor b × 0.85 and ceiling b × (1 + 0.15); HIGH raises by
    min(E / 25, 0.15), LOW lowers by min(E / 30, 0.12). The raw price is
    clamped to the ceiling then the floor, rounded half to even to a
    multiple of 5, pulled under the ceiling and over the floor on the step
    grid. An unchanged price is HOLD; a LOW move that hit the floor and ends
    below base is DECREASE_FLOORED.
    """
    b = F.col("base_price").cast("double")
    e = F.col("elasticity").cast("double")
    step = float(policy.step)
    floor_ = b * F.lit(policy.floor_pct)
    ceiling = b * (F.lit(1.0) + F.lit(policy.ceiling_pct))
    verdict = F.col("verdict")
    raw = (
        F.when(verdict == "HIGH", b * (F.lit(1.0) + F.least(e / F.lit(policy.high_divisor), F.lit(policy.high_cap))))
        .when(verdict == "LOW", b * (F.lit(1.0) - F.least(e / F.lit(policy.low_divisor), F.lit(policy.low_cap))))
        .otherwise(b)
    )
    base_dir = F.when(verdict == "HIGH", "INCREASE").when(verdict == "LOW", "DECREASE").otherwise("HOLD")
    staged = df.withColumns(
        {
            "_floor": floor_,
            "_ceiling": ceiling,
            "_capped": F.least(raw, ceiling),
        }
    )
    staged = staged.withColumns(
        {
            "_floored": F.col("_capped") < F.col("_floor"),
            "_clamped": F.greatest(F.col("_capped"), F.col("_floor")),
        }
    )
    rounded = F.rint(F.col("_clamped") / F.lit(step)) * F.lit(step)
    if not policy.round_held_prices:
        rounded = F.when(verdict.isin("HIGH", "LOW"), rounded).otherwise(F.col("_clamped"))
    staged = staged.withColumn("_r1", rounded)
    staged = staged.withColumn(
        "_r2",
        F.when(F.col("_r1") > F.col("_ceiling"), F.floor(F.col("_ceiling") / F.lit(step)) * F.lit(step)).otherwise(
            F.col("_r1")
        ),
    )
    below = F.col("_r2") < F.col("_floor")
    staged = staged.withColumns(
        {
            "_price": F.when(below, F.ceil(F.col("_floor") / F.lit(step)) * F.lit(step)).otherwise(F.col("_r2")),
            "_floor_hit": F.col("_floored") | below,
        }
    )
    price = F.col("_price")
    direction = (
        F.when(price == b, "HOLD")
        .when((verdict == "LOW") & F.col("_floor_hit") & (price < b), "DECREASE_FLOORED")
        .otherwise(base_dir)
    )
    out = staged.withColumns(
        {
            "recommended_price": price.cast("long"),
            "price_change_pct": round_half_even((price - b) / b * F.lit(100.0), 2),
            "direction": direction,
            "review_flag": F.when(F.col("price_tier") == "Premium", "REVIEW_REQUIRED").otherwise("OK"),
        }
    )
    return out.drop("_floor", "_ceiling", "_capped", "_floored", "_clamped", "_r1", "_r2", "_price", "_floor_hit")


RECOMMENDATION_COLUMNS = (
    "item_name",
    "abc_class",
    "category",
    "price_tier",
    "segment",
    "base_price",
    "time_slot",
    "day_type",
    "weather",
    "signal_footfall",
    "signal_weather",
    "signal_slot_day",
    "verdict",
    "recommended_price",
    "price_change_pct",
    "direction",
    "review_flag",
    "elasticity",
    "rain_boost",
)


def recommend_prices(
    segments: DataFrame,
    footfall: DataFrame,
    slot_day: DataFrame,
    policy: PricingPolicy = PricingPolicy(),
) -> DataFrame:
    """A price for every item and condition, keeping every signal for traceability."""
    grid = segments.select(
        "item_name", "abc_class", "category", "price_tier", "segment", "base_price", "elasticity", "rain_boost",
        F.inline(_conditions_array()),
    )
    ff = footfall.select("day_type", F.col("signal").alias("signal_footfall"))
    sd = slot_day.select("time_slot", "day_type", F.col("signal").alias("signal_slot_day"))
    joined = grid.join(F.broadcast(ff), "day_type", "left").join(F.broadcast(sd), ["time_slot", "day_type"], "left")
    signals = joined.withColumn("signal_weather", weather_signal_expr(F.col("weather"), F.col("rain_boost")))
    voted = signals.withColumn(
        "verdict",
        majority_vote([F.col("signal_footfall"), F.col("signal_weather"), F.col("signal_slot_day")], policy.quorum),
    )
    return adjust_price(voted, policy).select(*RECOMMENDATION_COLUMNS)


def _item_order() -> list[Column]:
    return [F.asc("abc_class"), F.asc("segment"), F.desc("base_price"), F.asc("item_name")]


#: Items whose prices one task sorts: 64,000 rows.
ITEMS_PER_TASK = 2000


def deal_in_order(segments: DataFrame) -> DataFrame:
    """Items in the order of ``order_recommendations``, which then sorts their prices without a shuffle.

    An item is one row here and 32 rows once it is priced, so tasks go by the
    number of items, not by their few bytes.
    """
    tasks = segments.count() // ITEMS_PER_TASK + 1
    return segments.repartitionByRange(tasks, *_item_order()).sortWithinPartitions(*_item_order())


def order_recommendations(recs: DataFrame) -> DataFrame:
    """Output order: ABC class, segment, base price descending (then the condition)."""
    return recs.orderBy(
        *_item_order(),
        domain_position("time_slot", config.SLOTS),
        domain_position("day_type", config.DAY_TYPES),
        domain_position("weather", config.WEATHER),
    )


def guardrail_counts(recs: DataFrame, policy: PricingPolicy = PricingPolicy()) -> DataFrame:
    """Prices below the floor share of base, changes over the cap, unflagged Premium rows."""
    return recs.agg(
        F.count_if(F.col("recommended_price") < F.col("base_price") * F.lit(policy.guard_floor)).cast("long").alias("below_floor"),
        F.count_if(F.abs("price_change_pct") > F.lit(policy.guard_change_pct)).cast("long").alias("over_cap"),
        F.count_if((F.col("price_tier") == "Premium") & (F.col("review_flag") == "OK")).cast("long").alias("premium_unflagged"),
    )


def mean_price_change(recs: DataFrame, by: list[str]) -> DataFrame:
    """Unweighted mean of the rounded price change per group, and the row count."""
    return recs.groupBy(*by).agg(
        F.avg("price_change_pct").alias("mean_price_change_pct"), F.count(F.lit(1)).alias("row_count")
    )


def histogram(df: DataFrame, col: str = "price_change_pct", bins: int = 30) -> DataFrame:
    """Equal-width bin counts from min to max; bin k holds [lo, hi), the last bin also the max.

    Bin edges are min + k × width, and a value is placed by its computed
    index, corrected against those edges, so floating error cannot move a
    value across an edge. If min equals max, every value lands in bin 1.
    """
    stats = df.agg(F.min(col).alias("mn"), F.max(col).alias("mx"))
    mn = stats.select("mn").scalar()
    mx = stats.select("mx").scalar()
    width = (mx - mn) / F.lit(float(bins))
    v = F.col(col)

    def edge(k: Column) -> Column:
        return mn + k * width

    guess = F.least(F.greatest(F.floor((v - mn) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    idx = F.when(width == 0, F.lit(0)).otherwise(guess)
    idx = F.when((width > 0) & (v < edge(idx)), idx - 1).otherwise(idx)
    idx = F.when((width > 0) & (idx < bins - 1) & (v >= edge(idx + 1)), idx + 1).otherwise(idx)
    counts = df.filter(v.isNotNull()).groupBy((idx + 1).alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    spark = df.sparkSession
    bin_ids = spark.range(1, bins + 1).select(F.col("id").cast("long").alias("bin"))
    return (
        F.broadcast(bin_ids)
        .join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin") - 1).alias("lo"),
            edge(F.col("bin")).alias("hi"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        )
        .orderBy("bin")
    )


def _item_grams(items: DataFrame, width: int) -> DataFrame:
    """Every substring of 1 … ``width`` characters of each lower-cased item name (and '')."""
    name = F.lower(F.col("item_name"))
    n = F.length(name)

    def of_width(k: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), lambda i: F.substring(name, i, k))

    grams = [of_width(k) for k in range(1, width + 1)]
    every = F.array_distinct(F.flatten(F.array(F.array(F.lit("")), *grams)))
    return items.select("item_name", F.explode(every).alias("_gram"))


def resolve_patterns(requests: DataFrame, items: DataFrame, width: int = 3) -> DataFrame:
    """Per request, the item picked by its first matching pattern (first name in code-point order).

    A pattern matches when it occurs, lower-cased and untrimmed, in the
    lower-cased item name. Instead of testing every pattern against every
    name, patterns and names are equi-joined on the pattern's leading
    n-gram (up to ``width`` characters), which every matching name contains,
    and only those candidates are checked with ``contains``. The result is
    exact; a frequent n-gram only widens the candidate set, never drops one.
    A pattern that many requests share is looked for once.
    """
    pats = requests.select("request_id", F.posexplode("patterns").alias("_pos", "_pattern")).filter(
        F.col("_pattern").isNotNull()
    )
    pats = pats.withColumn("_p", F.lower("_pattern"))
    sought = pats.select("_p").distinct().withColumn("_gram", F.substring("_p", 1, width))
    cand = _item_grams(items.select("item_name").distinct(), width).join(sought, "_gram")
    first = cand.filter(F.lower(F.col("item_name")).contains(F.col("_p"))).groupBy("_p").agg(F.min("item_name").alias("item_name"))
    return pats.join(first, "_p").groupBy("request_id").agg(F.min(F.struct("_pos", "item_name")).alias("_m")).select(
        "request_id", F.col("_m.item_name").alias("item_name")
    )


def lookup_prices(recs: DataFrame, requests: DataFrame) -> DataFrame:
    """Recommended price for each request's resolved item and conditions, or the reason there is none."""
    picked = resolve_patterns(requests, recs)
    ok_cond = (
        F.coalesce(F.col("time_slot").isin(*config.SLOTS), F.lit(False))
        & F.coalesce(F.col("day_type").isin(*config.DAY_TYPES), F.lit(False))
        & F.coalesce(F.col("weather").isin(*config.WEATHER), F.lit(False))
    )
    req = requests.select("request_id", "time_slot", "day_type", "weather").join(picked, "request_id", "left")
    req = req.withColumn(
        "reason",
        F.when(F.col("item_name").isNull(), "no_item").when(~ok_cond, "bad_condition"),
    )
    r = recs.select("item_name", "time_slot", "day_type", "weather", "base_price", "recommended_price", "direction")
    # Few bytes in a compressed file, but too many rows to broadcast.
    priced = req.join(r.hint("merge"), ["item_name", "time_slot", "day_type", "weather"], "left")
    good = F.col("reason").isNull()
    return priced.select(
        "request_id",
        F.when(good, F.col("item_name")).alias("item_name"),
        F.when(good, F.col("base_price")).alias("base_price"),
        F.when(good, F.col("recommended_price")).alias("recommended_price"),
        F.when(good, F.col("direction")).alias("direction"),
        "reason",
    ).orderBy("request_id")
