"""Column-level helpers: parsing, rounding, encodings and formatting.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from tillwise.functions.columns import (
    clean_text,
    domain_position,
    hour_minute,
    in_domain,
    parse_bool,
    parse_date,
    parse_time,
    round_half_even,
    safe_pct,
    slug,
)

__all__ = [
    "clean_text",
    "domain_position",
    "hour_minute",
    "in_domain",
    "parse_bool",
    "parse_date",
    "parse_time",
    "round_half_even",
    "safe_pct",
    "slug",
]
