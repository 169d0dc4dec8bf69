"""Domains, thresholds and the pricing policy.

Ordered domains drive tie-breaks, pivots and ordinal encodings, so their
order is part of the result, not a presentation detail.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Weekdays, Monday first.
DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
# Sales months of the period, in calendar order.
MONTHS = ("May", "June", "July")
# Time slots of the day in clock order.
SLOTS = ("Morning", "Afternoon", "Evening", "Dinner")
# Weather states in their reporting order.
WEATHER = ("Dry Day", "Light Drizzle", "Heavy Rain", "Clear After Rain")
# Academic periods in calendar order (May, June, July).
ACADEMIC_PERIODS = ("Summer Vacation", "Pre-Semester", "New Semester")
# Menu price tiers, cheapest first.
PRICE_TIERS = ("Budget", "Mid-range", "Premium")
# Customer segments of a sales line.
CUSTOMER_SEGMENTS = ("College", "Professional", "Couple-Group", "Family")
# Order types of a sales line.
ORDER_TYPES = ("Dine-in", "Takeaway")
# Pricing segments of an item.
PRICING_SEGMENTS = ("Dynamic Pricing Target", "Premium Lock", "Promotional Item", "Review Item")
# ABC classes.
ABC_CLASSES = ("A", "B", "C")
# Weather elasticity classes, most elastic first.
ELASTICITY_CLASSES = ("Highly Elastic", "Moderately Elastic", "Inelastic", "Fixed Demand")
# Pricing day types and the weekday that represents each.
DAY_TYPES = ("Weekday", "Weekend")
REP_DAY = {"Weekday": "Wednesday", "Weekend": "Saturday"}
# Weekdays that make up each pricing day type (the pricing weekend is Fri-Sun).
DAY_TYPE_DAYS = {
    "Weekday": ("Monday", "Tuesday", "Wednesday", "Thursday"),
    "Weekend": ("Friday", "Saturday", "Sunday"),
}
# Price directions and demand verdicts.
DIRECTIONS = ("INCREASE", "DECREASE", "DECREASE_FLOORED", "HOLD")
VERDICTS = ("HIGH", "NORMAL", "LOW")

# Category of cold drinks, and categories of hot drinks, for daily metrics.
COLD_CATEGORIES = ("Cold Brews",)
HOT_CATEGORIES = ("Hot Beverages", "Hot Brews", "Hot Chocolate")

# Text accepted as true and as false by boolean parsing (compared in lower case).
TRUE_TEXT = ("yes", "y", "true", "1")
FALSE_TEXT = ("no", "n", "false", "0")

# Closed domains of the sales-line columns.
LINE_DOMAINS = {
    "month": MONTHS,
    "day_of_week": DAYS,
    "time_slot": SLOTS,
    "weather": WEATHER,
    "academic_period": ACADEMIC_PERIODS,
    "customer_segment": CUSTOMER_SEGMENTS,
    "order_type": ORDER_TYPES,
    "price_tier": PRICE_TIERS,
}

# Sales period and the first day of the back-test (test) period.
PERIOD_START = _dt.date(2024, 5, 1)
PERIOD_END = _dt.date(2024, 7, 31)
TEST_START = _dt.date(2024, 7, 16)

# Date pattern of raw dates, e.g. 01-May-2024.
RAW_DATE_PATTERN = "d-MMM-yyyy"

# ABC cuts on the cumulative revenue share, in percent.
ABC_A_CUT = 70.0
ABC_B_CUT = 90.0
# Expected number of items and share of revenue (in percent) of each ABC class.
CLASS_RANGES = {
    "item_count": {"A": (35.0, 42.0), "B": (40.0, 50.0), "C": (108.0, 125.0)},
    "revenue_pct": {"A": (66.0, 70.0), "B": (20.0, 24.0), "C": (8.0, 12.0)},
}
# Pareto rule: share of revenue and share of items.
PARETO_SHARE = 80.0
PARETO_ITEM_PCT = 20.0
# Price tier bounds: Budget below the first, Premium above the second.
TIER_BOUNDS = (200, 400)
# Elasticity: swing divisor, zero replacement, class cuts and segment threshold.
ELASTICITY_SWING = 0.30
ELASTICITY_ZERO_DIVISOR = 0.5
ELASTICITY_CUTS = (2.0, 1.0, 0.3)
HIGH_ELASTICITY = 2.0
# Footfall used when a weekday has no median.
DEFAULT_FOOTFALL = 70.0


@dataclass(frozen=True)
class PricingPolicy:
    """Bounds and steps of the rule-based price recommender."""

    floor_pct: float = 0.85
    ceiling_pct: float = 0.15
    high_divisor: float = 25.0
    high_cap: float = 0.15
    low_divisor: float = 30.0
    low_cap: float = 0.12
    step: int = 5
    high_ratio: float = 1.15
    low_ratio: float = 0.85
    quorum: int = 2
    round_held_prices: bool = True
    guard_floor: float = 0.85
    guard_change_pct: float = 15.1


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings of the demand model."""

    num_trees: int = 200
    max_depth: int = 12
    min_instances_per_node: int = 3
    feature_subset_strategy: str = "all"
    seed: int = 42
    max_bins: int = 32
    # Memory for split statistics per pass; larger values train more nodes per pass.
    max_memory_mb: int = 2048


PRIMARY_FOREST = ForestParams()
FALLBACK_FOREST = ForestParams(num_trees=100, max_depth=8)

# The 25 model features, in model order.
FEATURES = (
    "month_encoded",
    "day_of_week_encoded",
    "is_weekend_encoded",
    "order_minute",
    "academic_period_encoded",
    "slot_morning",
    "slot_afternoon",
    "slot_evening",
    "slot_dinner",
    "weather_dry_day",
    "weather_light_drizzle",
    "weather_heavy_rain",
    "weather_clear_after_rain",
    "temperature",
    "footfall",
    "seg_college",
    "seg_professional",
    "seg_couple_group",
    "seg_family",
    "category_encoded",
    "price_tier_encoded",
    "base_price",
    "is_vegetarian_encoded",
    "elasticity",
    "pricing_segment_encoded",
)


@dataclass(frozen=True)
class CorrelationSpec:
    """A priority correlation pair with its expected direction and range."""

    x: str
    y: str
    direction: str
    low: float | None = None
    high: float | None = None


# Numeric daily columns whose pairwise correlations are reported, in order.
DAILY_NUMERIC = (
    "temperature",
    "footfall",
    "total_transactions",
    "total_quantity",
    "total_revenue",
    "avg_order_value",
    "avg_items_per_customer",
    "pct_vegetarian",
    "pct_premium",
    "cold_quantity",
    "hot_quantity",
    "premium_revenue",
    "vegetarian_revenue",
    "takeaway_count",
    "dine_in_count",
    "unique_items",
    "unique_categories",
    "weekend_flag",
    "out_of_stock_flag",
)

# Priority correlation pairs and the ranges they are expected to fall in.
PRIORITY_PAIRS = (
    CorrelationSpec("temperature", "cold_quantity", "Strong positive", 0.70, 0.78),
    CorrelationSpec("temperature", "hot_quantity", "Strong negative", -0.70, -0.60),
    CorrelationSpec("footfall", "total_revenue", "Strong positive", 0.78, 0.85),
    CorrelationSpec("weekend_flag", "premium_revenue", "Moderate positive"),
    CorrelationSpec("footfall", "premium_revenue", "Moderate positive"),
)


@dataclass(frozen=True)
class Expectations:
    """Declared profile of a line table, checked by ``check_profile``."""

    values: dict = field(default_factory=dict)
