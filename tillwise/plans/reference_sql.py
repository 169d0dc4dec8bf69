"""DuckDB SQL stating what the named reports return, used to test them.

The raw tables are expected as views named ``order_lines``, ``menu_items``,
``outlet_days`` and ``price_requests``. The statements are assembled from
named common table expressions (``CTES``) so that each report's SQL is
self-contained; ``oracles()`` maps report names to complete statements.
Rounding to d places is half to even on the double value, written as
``round_even(x * 10^d, 0) / 10^d``.
"""

from __future__ import annotations


def _clean(x: str) -> str:
    return f"nullif(nullif(regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g'), ''), 'nan')"


def _bool(x: str) -> str:
    c = f"lower({_clean(x)})"
    return (
        f"(CASE WHEN {c} IN ('yes','y','true','1') THEN true "
        f"WHEN {c} IN ('no','n','false','0') THEN false END)"
    )


def _r(x: str, d: int) -> str:
    s = f"{10 ** d}.0"
    return f"(round_even(CAST({x} AS DOUBLE) * {s}, 0) / {s})"


def _in(x: str, values) -> str:
    return f"coalesce({x} IN ({', '.join(repr(v) for v in values)}), false)"


DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = ("May", "June", "July")
SLOTS = ("Morning", "Afternoon", "Evening", "Dinner")
WEATHER = ("Dry Day", "Light Drizzle", "Heavy Rain", "Clear After Rain")
PERIODS = ("Summer Vacation", "Pre-Semester", "New Semester")
SEGMENTS = ("College", "Professional", "Couple-Group", "Family")
ORDER_TYPES = ("Dine-in", "Takeaway")
TIERS = ("Budget", "Mid-range", "Premium")
PRICING_SEGMENTS = ("Dynamic Pricing Target", "Premium Lock", "Promotional Item", "Review Item")

_TIME_RE = "^[0-9]{1,2}:[0-9]{2}$"
_T = _clean("order_time")
_HOUR = f"try_cast(split_part({_T}, ':', 1) AS INTEGER)"
_MIN = f"try_cast(split_part({_T}, ':', 2) AS INTEGER)"
_TIME_OK = f"(regexp_matches({_T}, '{_TIME_RE}') AND {_HOUR} BETWEEN 0 AND 23 AND {_MIN} BETWEEN 0 AND 59)"

_TEXT = (
    "month", "day_of_week", "time_slot", "weather", "academic_period", "customer_segment",
    "order_type", "item_name", "category", "price_tier", "order_note",
)

_DOMAIN_OK = " AND ".join(
    _in(_clean(c), v)
    for c, v in (
        ("month", MONTHS),
        ("day_of_week", DAYS),
        ("time_slot", SLOTS),
        ("weather", WEATHER),
        ("academic_period", PERIODS),
        ("customer_segment", SEGMENTS),
        ("order_type", ORDER_TYPES),
        ("price_tier", TIERS),
    )
)

_DATE = f"CAST(try_strptime({_clean('sale_date')}, '%d-%b-%Y') AS DATE)"

CTES: dict[str, str] = {}

# Latest version per transaction id, voids removed, then typed and checked.
CTES["ol_typed"] = f"""
SELECT *,
  {_DATE} AS sale_date_p,
  CASE WHEN {_TIME_OK} THEN lpad(CAST({_HOUR} AS VARCHAR), 2, '0') || ':' || lpad(CAST({_MIN} AS VARCHAR), 2, '0') END AS order_time_p,
  {_bool('is_weekend')} AS is_weekend_p,
  {_bool('is_vegetarian')} AS is_vegetarian_p,
  CASE
    WHEN NOT coalesce({_DATE} BETWEEN DATE '2024-05-01' AND DATE '2024-07-31', false) THEN 'bad_date'
    WHEN NOT coalesce({_TIME_OK}, false) THEN 'bad_time'
    WHEN quantity IS NULL THEN 'bad_quantity'
    WHEN temperature IS NULL OR isnan(temperature) THEN 'bad_temperature'
    WHEN {_bool('is_weekend')} IS NULL OR {_bool('is_vegetarian')} IS NULL THEN 'bad_boolean'
    WHEN NOT ({_DOMAIN_OK}) THEN 'bad_domain'
  END AS reason
FROM (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
) latest
WHERE quantity IS NULL OR quantity <> 0
"""

_VALID_COLS = ", ".join(
    (f"{c}_p AS {c}" if c in ("sale_date", "order_time", "is_weekend", "is_vegetarian")
     else (f"{_clean(c)} AS {c}" if c in _TEXT else c))
    for c in (
        "transaction_id", "outlet_id", "sale_date", "month", "day_of_week", "is_weekend", "order_time",
        "time_slot", "weather", "temperature", "academic_period", "customer_segment", "table_no",
        "order_type", "item_name", "category", "is_vegetarian", "price_tier", "base_price", "quantity",
        "footfall", "revenue", "order_note", "loaded_at",
    )
)
CTES["valid"] = f"SELECT {_VALID_COLS} FROM ol_typed WHERE reason IS NULL"

CTES["menu_typed"] = f"""
SELECT {_clean('item_name')} AS item_name, {_clean('category')} AS category, base_price,
  {_clean('price_tier')} AS price_tier, {_bool('is_vegetarian')} AS is_vegetarian,
  CASE WHEN {_clean('available_slots')} IS NULL THEN NULL ELSE
    list_filter(list_transform(string_split({_clean('available_slots')}, '|'),
      lambda s: regexp_replace(s, '^[ \\t]+|[ \\t]+$', '', 'g')), lambda s: s <> '') END AS available_slots,
  {_clean('primary_segments')} AS primary_segments, {_clean('weather_sensitive')} AS weather_sensitive
FROM menu_items
"""
CTES["menu"] = """
SELECT item_name, any_value(category) AS category, any_value(base_price) AS base_price,
  any_value(price_tier) AS price_tier, any_value(is_vegetarian) AS is_vegetarian,
  any_value(available_slots) AS available_slots, any_value(primary_segments) AS primary_segments,
  any_value(weather_sensitive) AS weather_sensitive
FROM (SELECT DISTINCT * FROM menu_typed) d
WHERE item_name IS NOT NULL
GROUP BY item_name HAVING count(*) = 1
"""

CTES["sheets"] = f"""
SELECT outlet_id, sale_date, any_value(month) AS month, any_value(day_of_week) AS day_of_week,
  any_value(is_weekend) AS is_weekend, any_value(weather) AS weather, any_value(temperature) AS temperature,
  any_value(academic_period) AS academic_period, any_value(footfall) AS footfall,
  any_value(avg_order_value) AS avg_order_value, any_value(avg_items_per_customer) AS avg_items_per_customer,
  any_value(pct_vegetarian) AS pct_vegetarian, any_value(pct_premium) AS pct_premium,
  any_value(top_category) AS top_category, any_value(out_of_stock_items) AS out_of_stock_items
FROM (
  SELECT DISTINCT outlet_id, {_DATE} AS sale_date, {_clean('month')} AS month,
    {_clean('day_of_week')} AS day_of_week, {_bool('is_weekend')} AS is_weekend,
    {_clean('weather')} AS weather, temperature, {_clean('academic_period')} AS academic_period, footfall,
    {_r('avg_order_value', 2)} AS avg_order_value, {_r('avg_items_per_customer', 2)} AS avg_items_per_customer,
    {_r('pct_vegetarian', 2)} AS pct_vegetarian, {_r('pct_premium', 2)} AS pct_premium,
    {_clean('top_category')} AS top_category, coalesce({_clean('out_of_stock_items')}, '') AS out_of_stock_items
  FROM outlet_days
  WHERE {_DATE} IS NOT NULL AND outlet_id IS NOT NULL
    AND {_in(_clean('weather'), WEATHER)} AND {_in(_clean('month'), MONTHS)}
    AND {_in(_clean('day_of_week'), DAYS)} AND {_in(_clean('academic_period'), PERIODS)}
) d
GROUP BY outlet_id, sale_date HAVING count(*) = 1
"""

CTES["daily"] = f"""
SELECT outlet_id, sale_date,
  arg_min(month, transaction_id) AS month, arg_min(day_of_week, transaction_id) AS day_of_week,
  arg_min(is_weekend, transaction_id) AS is_weekend, arg_min(weather, transaction_id) AS weather,
  arg_min(temperature, transaction_id) AS temperature, arg_min(academic_period, transaction_id) AS academic_period,
  arg_min(footfall, transaction_id) AS footfall,
  CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(revenue) AS BIGINT) AS total_revenue,
  {_r('sum(revenue) / count(*)', 2)} AS mean_line_revenue,
  CAST(sum(CASE WHEN category = 'Cold Brews' THEN quantity ELSE 0 END) AS BIGINT) AS cold_quantity,
  CAST(sum(CASE WHEN category IN ('Hot Beverages', 'Hot Brews', 'Hot Chocolate') THEN quantity ELSE 0 END) AS BIGINT) AS hot_quantity,
  CAST(sum(CASE WHEN price_tier = 'Premium' THEN revenue ELSE 0 END) AS BIGINT) AS premium_revenue,
  CAST(sum(CASE WHEN is_vegetarian THEN revenue ELSE 0 END) AS BIGINT) AS vegetarian_revenue,
  CAST(count_if(order_type = 'Takeaway') AS BIGINT) AS takeaway_count,
  CAST(count_if(order_type = 'Dine-in') AS BIGINT) AS dine_in_count,
  CAST(count(DISTINCT item_name) AS BIGINT) AS unique_items,
  CAST(count(DISTINCT category) AS BIGINT) AS unique_categories,
  CAST(CASE WHEN arg_min(is_weekend, transaction_id) THEN 1 ELSE 0 END AS BIGINT) AS weekend_flag
FROM valid GROUP BY outlet_id, sale_date
"""

CTES["abc"] = """
SELECT item_name, category, price_tier, total_revenue, transaction_count, rank,
  round_even(share * 100.0, 0) / 100.0 AS cumulative_pct,
  CASE WHEN share <= 70 THEN 'A' WHEN share <= 90 THEN 'B' ELSE 'C' END AS abc_class
FROM (
  SELECT *, CAST(run AS DOUBLE) / CAST(tot AS DOUBLE) * 100.0 AS share FROM (
    SELECT *,
      CAST(row_number() OVER (ORDER BY total_revenue DESC, item_name COLLATE "binary") AS BIGINT) AS rank,
      sum(total_revenue) OVER (ORDER BY total_revenue DESC, item_name COLLATE "binary" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
      sum(total_revenue) OVER () AS tot
    FROM (
      SELECT item_name, arg_min(category, transaction_id) AS category, arg_min(price_tier, transaction_id) AS price_tier,
        CAST(sum(revenue) AS BIGINT) AS total_revenue, CAST(count(*) AS BIGINT) AS transaction_count
      FROM valid GROUP BY item_name
    ) i
  ) r
) s
"""

CTES["cells"] = """
SELECT s.time_slot, d.day_of_week, CAST(coalesce(sum(v.revenue), 0) AS BIGINT) AS revenue,
  CAST(coalesce(round_even(avg(v.revenue), 0), 0) AS BIGINT) AS mean_line_value
FROM (SELECT unnest(['Morning','Afternoon','Evening','Dinner']) AS time_slot) s
CROSS JOIN (SELECT unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']) AS day_of_week) d
LEFT JOIN valid v ON v.time_slot = s.time_slot AND v.day_of_week = d.day_of_week
GROUP BY s.time_slot, d.day_of_week
"""

CTES["wq"] = """
SELECT item_name,
  CAST(sum(CASE WHEN weather = 'Dry Day' THEN quantity ELSE 0 END) AS BIGINT) AS qty_dry,
  CAST(sum(CASE WHEN weather = 'Light Drizzle' THEN quantity ELSE 0 END) AS BIGINT) AS qty_drizzle,
  CAST(sum(CASE WHEN weather = 'Heavy Rain' THEN quantity ELSE 0 END) AS BIGINT) AS qty_heavy,
  CAST(sum(CASE WHEN weather = 'Clear After Rain' THEN quantity ELSE 0 END) AS BIGINT) AS qty_clear
FROM valid GROUP BY item_name
"""

CTES["elasticity"] = """
SELECT item_name, category, price_tier, base_price, abc_class, qty_dry, qty_drizzle, qty_heavy, qty_clear,
  e AS elasticity,
  CASE WHEN e >= 2 THEN 'Highly Elastic' WHEN e >= 1 THEN 'Moderately Elastic'
       WHEN e >= CAST(0.3 AS DOUBLE) THEN 'Inelastic' ELSE 'Fixed Demand' END AS elasticity_class,
  round_even(sqrt(var) / sm * 10000.0, 0) / 10000.0 AS demand_cv,
  qty_heavy > qty_dry AS rain_boost,
  round_even(CAST(qty_clear AS DOUBLE) / sm * 10000.0, 0) / 10000.0 AS clear_rain_multiplier,
  CASE GREATEST(qty_dry, qty_drizzle, qty_heavy, qty_clear)
    WHEN qty_dry THEN 'Dry Day' WHEN qty_drizzle THEN 'Light Drizzle'
    WHEN qty_heavy THEN 'Heavy Rain' ELSE 'Clear After Rain' END AS peak_weather
FROM (
  SELECT *,
    round_even(abs(CAST(qty_dry AS DOUBLE) - qty_heavy) / (CASE WHEN qty_heavy = 0 THEN CAST(0.5 AS DOUBLE) ELSE CAST(qty_heavy AS DOUBLE) END) / CAST(0.3 AS DOUBLE) * 10000.0, 0) / 10000.0 AS e,
    (power(qty_dry - m, 2) + power(qty_drizzle - m, 2) + power(qty_heavy - m, 2) + power(qty_clear - m, 2)) / 3.0 AS var,
    CASE WHEN m = 0 THEN CAST(0.001 AS DOUBLE) ELSE m END AS sm
  FROM (
    SELECT w.*, mn.category, mn.price_tier, mn.base_price, a.abc_class,
      (CAST(qty_dry AS DOUBLE) + qty_drizzle + qty_heavy + qty_clear) / 4.0 AS m
    FROM wq w JOIN menu mn USING (item_name) JOIN abc a USING (item_name)
  ) j
) k
"""

CTES["daily_item"] = "SELECT item_name, sale_date, sum(quantity) AS q FROM valid GROUP BY item_name, sale_date"
CTES["demand"] = """
SELECT item_name, CAST(median(q) AS DOUBLE) AS median_daily_qty, CAST(count(*) AS BIGINT) AS sale_days
FROM daily_item GROUP BY item_name
"""
CTES["peak"] = """
SELECT item_name, arg_max(time_slot, q * 10 - pos) AS peak_slot, CAST(max(q) AS BIGINT) AS peak_quantity FROM (
  SELECT item_name, time_slot, sum(quantity) AS q,
    list_position(['Morning','Afternoon','Evening','Dinner'], time_slot) AS pos
  FROM valid GROUP BY item_name, time_slot
) t GROUP BY item_name
"""
CTES["profile"] = """
SELECT e.item_name, e.abc_class, a.total_revenue, a.transaction_count, d.median_daily_qty, e.elasticity,
  e.elasticity_class, p.peak_slot, e.rain_boost
FROM elasticity e LEFT JOIN demand d USING (item_name) LEFT JOIN peak p USING (item_name)
LEFT JOIN abc a USING (item_name)
"""
CTES["classes"] = """
SELECT item_name, demand_rank,
  CASE WHEN demand_rank <= floor(n / 2) THEN 'High Demand' ELSE 'Low Demand' END AS demand_class,
  overall_median
FROM (
  SELECT item_name,
    CAST(row_number() OVER (ORDER BY median_daily_qty DESC, total_revenue DESC, item_name COLLATE "binary") AS BIGINT) AS demand_rank,
    count(*) OVER () AS n,
    CAST(median(median_daily_qty) OVER () AS DOUBLE) AS overall_median
  FROM profile
) t
"""
CTES["segments"] = """
SELECT p.item_name, e.category, e.price_tier, e.base_price, p.abc_class, p.total_revenue, p.transaction_count,
  p.median_daily_qty, c.demand_class, p.elasticity, p.elasticity_class,
  CASE WHEN p.elasticity >= 2 THEN 'High Elasticity' ELSE 'Low Elasticity' END AS elasticity_group,
  CASE WHEN c.demand_class = 'High Demand' AND p.elasticity >= 2 THEN 'Dynamic Pricing Target'
       WHEN c.demand_class = 'High Demand' THEN 'Premium Lock'
       WHEN p.elasticity >= 2 THEN 'Promotional Item' ELSE 'Review Item' END AS segment,
  p.peak_slot, p.rain_boost
FROM profile p JOIN classes c USING (item_name) JOIN elasticity e USING (item_name)
"""

CTES["od_foot"] = """
SELECT outlet_id, sale_date, arg_min(footfall, transaction_id) AS footfall,
  arg_min(day_of_week, transaction_id) AS day_of_week
FROM valid GROUP BY outlet_id, sale_date
"""
CTES["baseline"] = """
SELECT 'weekday' AS kind, day_of_week AS label, CAST(median(footfall) AS DOUBLE) AS median_footfall
FROM od_foot GROUP BY day_of_week
UNION ALL
SELECT 'day_type', CASE WHEN day_of_week IN ('Friday','Saturday','Sunday') THEN 'Weekend' ELSE 'Weekday' END,
  CAST(median(m) AS DOUBLE)
FROM (SELECT day_of_week, median(footfall) AS m FROM od_foot GROUP BY day_of_week) w
GROUP BY 2
"""
CTES["thresholds"] = """
SELECT quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS p75 FROM cells
"""
CTES["ff_signal"] = """
SELECT day_type, ratio,
  CASE WHEN ratio >= CAST(1.15 AS DOUBLE) THEN 'HIGH' WHEN ratio <= CAST(0.85 AS DOUBLE) THEN 'LOW' ELSE 'NORMAL' END AS signal
FROM (
  SELECT t.day_type,
    coalesce((SELECT median_footfall FROM baseline WHERE kind = 'day_type' AND label = t.day_type), 70.0)
    / coalesce((SELECT median_footfall FROM baseline WHERE kind = 'weekday' AND label = t.rep), 70.0) AS ratio
  FROM (VALUES ('Weekday', 'Wednesday'), ('Weekend', 'Saturday')) t(day_type, rep)
) r
"""
CTES["sd_signal"] = """
SELECT s.time_slot, t.day_type, CAST(coalesce(p.revenue, 0) AS BIGINT) AS cell_revenue,
  CASE WHEN coalesce(p.revenue, 0) >= (SELECT p75 FROM thresholds) THEN 'HIGH'
       WHEN coalesce(p.revenue, 0) <= (SELECT p25 FROM thresholds) THEN 'LOW' ELSE 'NORMAL' END AS signal
FROM (SELECT unnest(['Morning','Afternoon','Evening','Dinner']) AS time_slot) s
CROSS JOIN (VALUES ('Weekday', 'Wednesday'), ('Weekend', 'Saturday')) t(day_type, rep)
LEFT JOIN cells p ON p.time_slot = s.time_slot AND p.day_of_week = t.rep
"""
CTES["recs_raw"] = """
SELECT g.*, f.signal AS signal_footfall, sd.signal AS signal_slot_day,
  CASE WHEN g.weather = 'Clear After Rain' THEN 'HIGH'
       WHEN g.weather = 'Heavy Rain' AND g.rain_boost THEN 'HIGH'
       WHEN g.weather = 'Heavy Rain' THEN 'LOW' ELSE 'NORMAL' END AS signal_weather
FROM (
  SELECT s.item_name, s.abc_class, s.category, s.price_tier, s.segment, s.base_price, s.elasticity, s.rain_boost,
    c.time_slot, c.day_type, c.weather
  FROM segments s
  CROSS JOIN (SELECT unnest(['Morning','Afternoon','Evening','Dinner']) AS time_slot) cs(time_slot)
  CROSS JOIN (SELECT unnest(['Weekday','Weekend']) AS day_type) cd(day_type)
  CROSS JOIN (SELECT unnest(['Dry Day','Light Drizzle','Heavy Rain','Clear After Rain']) AS weather) cw(weather)
  CROSS JOIN LATERAL (SELECT cs.time_slot, cd.day_type, cw.weather) c
) g
JOIN ff_signal f ON f.day_type = g.day_type
JOIN sd_signal sd ON sd.time_slot = g.time_slot AND sd.day_type = g.day_type
"""
CTES["recs_vote"] = """
SELECT *,
  CASE WHEN (signal_footfall = 'HIGH')::INT + (signal_weather = 'HIGH')::INT + (signal_slot_day = 'HIGH')::INT >= 2 THEN 'HIGH'
       WHEN (signal_footfall = 'LOW')::INT + (signal_weather = 'LOW')::INT + (signal_slot_day = 'LOW')::INT >= 2 THEN 'LOW'
       ELSE 'NORMAL' END AS verdict,
  CAST(base_price AS DOUBLE) * CAST(0.85 AS DOUBLE) AS fl,
  CAST(base_price AS DOUBLE) * (1.0 + CAST(0.15 AS DOUBLE)) AS ce
FROM recs_raw
"""
CTES["recs_p1"] = """
SELECT *, least(CASE verdict
    WHEN 'HIGH' THEN CAST(base_price AS DOUBLE) * (1.0 + least(elasticity / 25.0, CAST(0.15 AS DOUBLE)))
    WHEN 'LOW' THEN CAST(base_price AS DOUBLE) * (1.0 - least(elasticity / 30.0, CAST(0.12 AS DOUBLE)))
    ELSE CAST(base_price AS DOUBLE) END, ce) AS capped
FROM recs_vote
"""
CTES["recs_p2"] = """
SELECT *, capped < fl AS floored1,
  CASE WHEN round_even(greatest(capped, fl) / 5.0, 0) * 5.0 > ce THEN floor(ce / 5.0) * 5.0
       ELSE round_even(greatest(capped, fl) / 5.0, 0) * 5.0 END AS r2
FROM recs_p1
"""
CTES["recs"] = """
SELECT item_name, abc_class, category, price_tier, segment, base_price, time_slot, day_type, weather,
  signal_footfall, signal_weather, signal_slot_day, verdict, CAST(price AS BIGINT) AS recommended_price,
  round_even((price - base_price) / CAST(base_price AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS price_change_pct,
  CASE WHEN price = base_price THEN 'HOLD'
       WHEN verdict = 'LOW' AND floor_hit AND price < base_price THEN 'DECREASE_FLOORED'
       WHEN verdict = 'HIGH' THEN 'INCREASE' WHEN verdict = 'LOW' THEN 'DECREASE' ELSE 'HOLD' END AS direction,
  CASE WHEN price_tier = 'Premium' THEN 'REVIEW_REQUIRED' ELSE 'OK' END AS review_flag,
  elasticity, rain_boost
FROM (
  SELECT *, CASE WHEN r2 < fl THEN ceil(fl / 5.0) * 5.0 ELSE r2 END AS price, floored1 OR r2 < fl AS floor_hit
  FROM recs_p2
) x
"""
CTES["priced"] = """
SELECT t.transaction_id, t.sale_date, t.item_name, t.category, t.time_slot, t.day_type, t.weather, t.base_price,
  CAST(coalesce(r.recommended_price, t.base_price) AS BIGINT) AS recommended_price, t.quantity,
  CAST(t.base_price * t.quantity AS BIGINT) AS static_revenue,
  CAST(coalesce(r.recommended_price, t.base_price) * t.quantity AS BIGINT) AS dynamic_revenue,
  CAST(coalesce(r.recommended_price, t.base_price) * t.quantity - t.base_price * t.quantity AS BIGINT) AS revenue_difference,
  coalesce(r.direction, 'HOLD') AS direction, coalesce(r.verdict, 'NORMAL') AS verdict,
  coalesce(r.review_flag, 'OK') AS review_flag, r.item_name IS NOT NULL AS matched
FROM (
  SELECT *, CASE WHEN day_of_week IN ('Friday','Saturday','Sunday') THEN 'Weekend' ELSE 'Weekday' END AS day_type
  FROM valid WHERE sale_date >= DATE '2024-07-16'
) t
LEFT JOIN recs r ON r.item_name = t.item_name AND r.time_slot = t.time_slot AND r.day_type = t.day_type AND r.weather = t.weather
"""
_PCT = "CASE WHEN s = 0 THEN 0.0 ELSE round_even((d - s) / CAST(s AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 END"
CTES["uplift"] = f"""
SELECT dimension, label, line_count, CAST(s AS BIGINT) AS static_revenue, CAST(d AS BIGINT) AS dynamic_revenue,
  CAST(d - s AS BIGINT) AS uplift, {_PCT} AS uplift_pct
FROM (
  SELECT coalesce(a.dimension, l.dimension) AS dimension, coalesce(a.label, l.label) AS label,
    a.line_count, a.s, a.d
  FROM (
    SELECT dimension, label, CAST(count(*) AS BIGINT) AS line_count, sum(static_revenue) AS s, sum(dynamic_revenue) AS d
    FROM (
      SELECT p.*, g.segment FROM priced p LEFT JOIN segments g USING (item_name)
    ) x, LATERAL (VALUES ('category', x.category), ('time_slot', x.time_slot), ('weather', x.weather),
                         ('segment', x.segment), ('day_type', x.day_type)) v(dimension, label)
    GROUP BY dimension, label
  ) a
  FULL JOIN (
    SELECT 'time_slot' AS dimension, unnest(['Morning','Afternoon','Evening','Dinner']) AS label
    UNION ALL SELECT 'weather', unnest(['Dry Day','Light Drizzle','Heavy Rain','Clear After Rain'])
    UNION ALL SELECT 'segment', unnest(['Dynamic Pricing Target','Premium Lock','Promotional Item','Review Item'])
    UNION ALL SELECT 'day_type', unnest(['Weekday','Weekend'])
  ) l ON a.dimension = l.dimension AND a.label = l.label
) z
"""


def _with(*names: str) -> str:
    """A WITH clause holding the named CTEs and everything they depend on, in order."""
    order = list(CTES)
    needed: set[str] = set()

    def visit(n: str) -> None:
        if n in needed:
            return
        needed.add(n)
        body = CTES[n]
        for other in order:
            if other != n and _mentions(body, other):
                visit(other)

    for n in names:
        visit(n)
    parts = [f"{n} AS ({CTES[n]})" for n in order if n in needed]
    return "WITH " + ",\n".join(parts) + "\n"


def _mentions(body: str, name: str) -> bool:
    import re

    return re.search(rf"(FROM|JOIN)\s+{name}\b", body) is not None


CLEAN_ORDER_LINES = _with("valid") + "SELECT * FROM valid"
REJECT_REASON_COUNTS = _with("ol_typed") + """
SELECT r.reason, CAST(count(t.reason) AS BIGINT) AS row_count
FROM (VALUES ('bad_date'), ('bad_time'), ('bad_quantity'), ('bad_temperature'), ('bad_boolean'), ('bad_domain')) r(reason)
LEFT JOIN ol_typed t ON t.reason = r.reason GROUP BY r.reason
"""
CLEAN_MENU_ITEMS = _with("menu") + "SELECT * FROM menu"
CLEAN_OUTLET_DAYS = _with("sheets") + "SELECT * FROM sheets"
DAILY_METRICS = _with("daily") + "SELECT * FROM daily"
DATASET_OVERVIEW = _with("valid", "menu", "sheets") + """
SELECT CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT item_name) AS BIGINT) AS item_count,
  CAST(count(DISTINCT category) AS BIGINT) AS category_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
  CAST(sum(revenue) AS BIGINT) AS total_revenue,
  (SELECT CAST(count(*) AS BIGINT) FROM menu) AS menu_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM sheets) AS sheet_rows,
  (SELECT CAST(count_if(out_of_stock_items <> '') AS BIGINT) FROM sheets) AS out_of_stock_days
FROM valid
"""
DESCRIBE_COLUMNS = _with("valid") + f"""
SELECT column_name, {_r('count(v)', 2)} AS count, {_r('avg(v)', 2)} AS mean, {_r('stddev_samp(v)', 2)} AS std,
  {_r('min(v)', 2)} AS min, {_r('quantile_cont(v, 0.25)', 2)} AS p25, {_r('quantile_cont(v, 0.5)', 2)} AS p50,
  {_r('quantile_cont(v, 0.75)', 2)} AS p75, {_r('max(v)', 2)} AS max
FROM (
  SELECT unnest(['temperature','base_price','quantity','footfall','revenue']) AS column_name,
    unnest([temperature, CAST(base_price AS DOUBLE), CAST(quantity AS DOUBLE), CAST(footfall AS DOUBLE), CAST(revenue AS DOUBLE)]) AS v
  FROM valid
) t WHERE v IS NOT NULL GROUP BY column_name
"""
CATEGORY_REVENUE_STATS = _with("valid") + f"""
SELECT category, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(revenue) AS BIGINT) AS revenue,
  {_r('avg(revenue)', 2)} AS mean, {_r('median(revenue)', 2)} AS median,
  CASE WHEN min(revenue) < max(revenue) THEN {_r('stddev_samp(revenue)', 2)} END AS std,
  CASE WHEN min(revenue) < max(revenue) AND count(*) >= 3 THEN {_r('skewness(revenue)', 3)} END AS skewness,
  CASE WHEN min(revenue) < max(revenue) AND count(*) >= 4 THEN {_r('kurtosis(revenue)', 3)} END AS kurtosis
FROM valid GROUP BY category
"""
REVENUE_SLOT_DAY_PIVOT = _with("cells") + "SELECT time_slot, day_of_week, revenue FROM cells"
ORDER_VALUE_SLOT_DAY_PIVOT = _with("cells") + "SELECT time_slot, day_of_week, mean_line_value FROM cells"
CATEGORY_WEATHER_QUANTITY = _with("valid") + """
SELECT c.category, w.weather, CAST(coalesce(sum(v.quantity), 0) AS BIGINT) AS quantity,
  CAST((SELECT sum(quantity) FROM valid x WHERE x.category = c.category) AS BIGINT) AS category_total
FROM (SELECT DISTINCT category FROM valid) c
CROSS JOIN (SELECT unnest(['Dry Day','Light Drizzle','Heavy Rain','Clear After Rain']) AS weather) w
LEFT JOIN valid v ON v.category = c.category AND v.weather = w.weather
GROUP BY c.category, w.weather
"""
CATEGORY_REVENUE_TOP_TIER = _with("valid") + """
SELECT category, CAST(sum(r) AS BIGINT) AS revenue, arg_min(price_tier, (-r, price_tier)) AS top_tier
FROM (SELECT category, price_tier, sum(revenue) AS r FROM valid GROUP BY 1, 2) t GROUP BY category
"""
MEDIAN_DAILY_DEMAND = _with("demand") + "SELECT * FROM demand"
FOOTFALL_BASELINE = _with("baseline") + "SELECT * FROM baseline"
SLOT_DAY_THRESHOLDS = _with("thresholds") + "SELECT * FROM thresholds"
ABC_CLASSIFICATION = _with("abc") + "SELECT * FROM abc"
ABC_SUMMARY = _with("abc") + """
SELECT abc_class, CAST(count(*) AS BIGINT) AS item_count,
  round_even(count(*) / CAST((SELECT count(*) FROM abc) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS item_pct,
  CAST(sum(total_revenue) AS BIGINT) AS revenue,
  round_even(sum(total_revenue) / CAST((SELECT sum(total_revenue) FROM abc) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS revenue_pct
FROM abc GROUP BY abc_class
"""
ABC_BOUNDARIES = _with("abc") + """
SELECT abc_class, first_rank, last_rank, coalesce(lag(end_pct) OVER (ORDER BY abc_class), 0.0) AS start_pct, end_pct
FROM (SELECT abc_class, min(rank) AS first_rank, max(rank) AS last_rank, arg_max(cumulative_pct, rank) AS end_pct
      FROM abc GROUP BY abc_class) t
"""
PARETO_CURVE = _with("abc") + """
SELECT item_name, rank, round_even(rank / CAST((SELECT count(*) FROM abc) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS item_pct,
  cumulative_pct FROM abc
"""
PARETO_CROSSOVER = _with("abc") + """
SELECT item_name, rank, item_pct, cumulative_pct, item_pct <= 20 AS rule_holds FROM (
  SELECT item_name, rank, round_even(rank / CAST((SELECT count(*) FROM abc) AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS item_pct,
    cumulative_pct FROM abc WHERE cumulative_pct >= 80 ORDER BY rank LIMIT 1
) t
"""
OUTLET_ABC_CLASSIFICATION = _with("valid") + """
SELECT outlet_id, item_name, total_revenue, rank, round_even(share * 100.0, 0) / 100.0 AS cumulative_pct,
  CASE WHEN share <= 70 THEN 'A' WHEN share <= 90 THEN 'B' ELSE 'C' END AS abc_class
FROM (
  SELECT *, CAST(run AS DOUBLE) / CAST(tot AS DOUBLE) * 100.0 AS share FROM (
    SELECT outlet_id, item_name, total_revenue,
      CAST(row_number() OVER w AS BIGINT) AS rank,
      sum(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
      sum(total_revenue) OVER (PARTITION BY outlet_id) AS tot
    FROM (SELECT outlet_id, item_name, CAST(sum(revenue) AS BIGINT) AS total_revenue FROM valid GROUP BY 1, 2) i
    WINDOW w AS (PARTITION BY outlet_id ORDER BY total_revenue DESC, item_name COLLATE "binary")
  ) r
) s
"""
LINES_WITH_ABC_CLASS = _with("valid", "abc") + """
SELECT v.transaction_id, v.item_name, v.revenue, a.abc_class FROM valid v LEFT JOIN abc a USING (item_name)
"""
PEAK_SLOT = _with("peak") + "SELECT * FROM peak"
WEATHER_ELASTICITY = _with("elasticity") + "SELECT * FROM elasticity"
ELASTICITY_CLASS_COUNTS = _with("elasticity") + """
SELECT c.elasticity_class, CAST(count(e.item_name) AS BIGINT) AS item_count
FROM (VALUES ('Highly Elastic'), ('Moderately Elastic'), ('Inelastic'), ('Fixed Demand')) c(elasticity_class)
LEFT JOIN elasticity e USING (elasticity_class) GROUP BY c.elasticity_class
"""
TOP_ELASTIC_ITEMS = _with("elasticity") + """
SELECT CAST(row_number() OVER (ORDER BY elasticity DESC, item_name COLLATE "binary") AS BIGINT) AS rank,
  item_name, elasticity, elasticity_class
FROM elasticity ORDER BY elasticity DESC, item_name COLLATE "binary" LIMIT 30
"""
ITEM_PROFILE = _with("profile") + "SELECT * FROM profile"
DEMAND_CLASS = _with("classes") + "SELECT * FROM classes"
ITEM_SEGMENTS = _with("segments") + "SELECT * FROM segments"
SEGMENT_ABC_MATRIX = _with("segments") + """
SELECT s.segment, a.abc_class, CAST(count(g.item_name) AS BIGINT) AS item_count
FROM (SELECT unnest(['Dynamic Pricing Target','Premium Lock','Promotional Item','Review Item']) AS segment) s
CROSS JOIN (SELECT unnest(['A','B','C']) AS abc_class) a
LEFT JOIN segments g ON g.segment = s.segment AND g.abc_class = a.abc_class
GROUP BY s.segment, a.abc_class
"""
SCENARIO_GRID = _with("segments") + """
SELECT s.item_name, cs.time_slot, cd.day_type, cw.weather,
  CASE cd.day_type WHEN 'Weekday' THEN 'Wednesday' ELSE 'Saturday' END AS rep_day
FROM segments s
CROSS JOIN (SELECT unnest(['Morning','Afternoon','Evening','Dinner']) AS time_slot) cs
CROSS JOIN (SELECT unnest(['Weekday','Weekend']) AS day_type) cd
CROSS JOIN (SELECT unnest(['Dry Day','Light Drizzle','Heavy Rain','Clear After Rain']) AS weather) cw
"""
FOOTFALL_SIGNAL = _with("ff_signal") + "SELECT * FROM ff_signal"
SLOT_DAY_SIGNAL = _with("sd_signal") + "SELECT * FROM sd_signal"
WEATHER_SIGNAL = _with("segments") + """
SELECT s.item_name, w.weather,
  CASE WHEN w.weather = 'Clear After Rain' THEN 'HIGH' WHEN w.weather = 'Heavy Rain' AND s.rain_boost THEN 'HIGH'
       WHEN w.weather = 'Heavy Rain' THEN 'LOW' ELSE 'NORMAL' END AS signal
FROM segments s CROSS JOIN (SELECT unnest(['Dry Day','Light Drizzle','Heavy Rain','Clear After Rain']) AS weather) w
"""
PRICE_RECOMMENDATIONS = _with("recs") + "SELECT * FROM recs"
GUARDRAIL_COUNTS = _with("recs") + """
SELECT CAST(count_if(recommended_price < base_price * CAST(0.85 AS DOUBLE)) AS BIGINT) AS below_floor,
  CAST(count_if(abs(price_change_pct) > CAST(15.1 AS DOUBLE)) AS BIGINT) AS over_cap,
  CAST(count_if(price_tier = 'Premium' AND review_flag = 'OK') AS BIGINT) AS premium_unflagged
FROM recs
"""
MEAN_PRICE_CHANGE_BY_SEGMENT = _with("recs") + """
SELECT segment, avg(price_change_pct) AS mean_price_change_pct, CAST(count(*) AS BIGINT) AS row_count FROM recs GROUP BY segment
"""
MEAN_PRICE_CHANGE_BY_CONDITION = _with("recs") + """
SELECT time_slot, weather, avg(price_change_pct) AS mean_price_change_pct FROM recs GROUP BY time_slot, weather
"""
PRICED_TEST_LINES = _with("priced") + "SELECT * FROM priced"
TOTAL_UPLIFT = _with("priced") + f"""
SELECT line_count, CAST(s AS BIGINT) AS static_revenue, CAST(d AS BIGINT) AS dynamic_revenue,
  CAST(d - s AS BIGINT) AS uplift, {_PCT} AS uplift_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS line_count, coalesce(sum(static_revenue), 0) AS s,
             coalesce(sum(dynamic_revenue), 0) AS d FROM priced) t
"""
UPLIFT_BY_DIMENSION = _with("uplift") + "SELECT * FROM uplift"
TOP_CATEGORIES_BY_UPLIFT = _with("uplift") + """
SELECT CAST(row_number() OVER (ORDER BY uplift DESC, label COLLATE "binary") AS BIGINT) AS rank,
  label AS category, uplift, uplift_pct
FROM uplift WHERE dimension = 'category' ORDER BY uplift DESC, label COLLATE "binary" LIMIT 5
"""
TOP_BOTTOM_CATEGORIES_BY_UPLIFT = _with("uplift") + """
SELECT CAST(row_number() OVER (ORDER BY uplift, category COLLATE "binary") AS BIGINT) AS rank, category, uplift, uplift_pct
FROM (
  (SELECT label AS category, uplift, uplift_pct FROM uplift WHERE dimension = 'category'
   ORDER BY uplift DESC, label COLLATE "binary" LIMIT 8)
  UNION
  (SELECT label AS category, uplift, uplift_pct FROM uplift WHERE dimension = 'category'
   ORDER BY uplift, label COLLATE "binary" LIMIT 2)
) t
"""


_RAW_COLS = (
    ("transaction_id", False), ("outlet_id", False), ("sale_date", True), ("month", True), ("day_of_week", True),
    ("is_weekend", True), ("order_time", True), ("time_slot", True), ("weather", True), ("temperature", False),
    ("academic_period", True), ("customer_segment", True), ("table_no", False), ("order_type", True),
    ("item_name", True), ("category", True), ("is_vegetarian", True), ("price_tier", True), ("base_price", False),
    ("quantity", False), ("footfall", False), ("revenue", False), ("loaded_at", False),
)
BLANK_VALUE_COUNTS = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({(_clean(c) if text else c)} IS NULL) AS BIGINT) AS blank_count FROM order_lines"
    for c, text in _RAW_COLS
) + ") t"

_DOMAINS = {
    "month": MONTHS, "day_of_week": DAYS, "time_slot": SLOTS, "weather": WEATHER, "academic_period": PERIODS,
    "customer_segment": SEGMENTS, "order_type": ORDER_TYPES, "price_tier": TIERS,
}
_DOM_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {v!r} AS value" for c, vals in _DOMAINS.items() for v in vals)
_OBSERVED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g') AS value FROM order_lines" for c in _DOMAINS
)
DOMAIN_VIOLATIONS = f"""
WITH dom AS ({_DOM_VALUES}),
obs AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM ({_OBSERVED}) o
        WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, 'unknown' AS kind, row_count FROM obs
WHERE NOT EXISTS (SELECT 1 FROM dom WHERE dom.column_name = obs.column_name AND dom.value = obs.value)
UNION ALL
SELECT column_name, value, 'absent', CAST(0 AS BIGINT) FROM dom
WHERE NOT EXISTS (SELECT 1 FROM obs WHERE dom.column_name = obs.column_name AND dom.value = obs.value)
"""
DUPLICATE_TRANSACTION_IDS = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT loaded_at) AS BIGINT) AS version_count,
  count(DISTINCT o) = 1 AS identical_copies
FROM (SELECT transaction_id, loaded_at, o FROM order_lines o) t
GROUP BY transaction_id HAVING count(*) >= 2
"""
REVENUE_MISMATCHES = _with("valid") + """
SELECT transaction_id, base_price, quantity, revenue, base_price * quantity AS expected_revenue FROM valid
WHERE NOT coalesce(revenue = base_price * quantity, false) OR revenue < 0
"""
PRICE_TIER_VIOLATIONS = _with("menu") + """
SELECT item_name, base_price, price_tier, e AS expected_tier FROM (
  SELECT *, CASE WHEN base_price < 200 THEN 'Budget' WHEN base_price <= 400 THEN 'Mid-range'
                 WHEN base_price > 400 THEN 'Premium' END AS e FROM menu) t
WHERE price_tier IS DISTINCT FROM e OR price_tier IS NULL
"""
LINE_PROFILE = _with("valid") + """
SELECT CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT item_name) AS BIGINT) AS item_count,
  CAST(count(DISTINCT category) AS BIGINT) AS category_count, CAST(count(DISTINCT outlet_id) AS BIGINT) AS outlet_count,
  min(sale_date) AS first_date, max(sale_date) AS last_date, CAST(count(DISTINCT sale_date) AS BIGINT) AS day_count
FROM valid
"""
ORPHAN_ITEMS = _with("valid", "menu") + """
SELECT item_name, CAST(count(*) AS BIGINT) AS line_count FROM valid
WHERE item_name NOT IN (SELECT item_name FROM menu) GROUP BY item_name
"""
ATTRIBUTE_MISMATCHES = _with("valid", "menu") + """
SELECT transaction_id, attribute, line_value, menu_value FROM (
  SELECT v.transaction_id,
    unnest(['category', 'base_price', 'price_tier', 'is_vegetarian']) AS attribute,
    unnest([v.category, CAST(v.base_price AS VARCHAR), v.price_tier, CAST(v.is_vegetarian AS VARCHAR)]) AS line_value,
    unnest([m.category, CAST(m.base_price AS VARCHAR), m.price_tier, CAST(m.is_vegetarian AS VARCHAR)]) AS menu_value
  FROM valid v JOIN menu m USING (item_name)
) t WHERE line_value IS DISTINCT FROM menu_value
"""
SLOT_AVAILABILITY_VIOLATIONS = _with("valid", "menu") + """
SELECT v.transaction_id, v.item_name, v.time_slot FROM valid v JOIN menu m USING (item_name)
WHERE NOT coalesce(list_contains(m.available_slots, v.time_slot), false)
"""
ITEM_ATTRIBUTE_CONFLICTS = _with("valid") + """
SELECT item_name, attribute, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values FROM (
  SELECT item_name, unnest(['category', 'base_price', 'price_tier', 'is_vegetarian']) AS attribute,
    unnest([category, CAST(base_price AS VARCHAR), price_tier, CAST(is_vegetarian AS VARCHAR)]) AS value
  FROM valid
) t WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
"""
MENU_LINE_KEY_DIFF = _with("valid", "menu") + """
SELECT item_name, 'menu_only' AS side FROM (SELECT item_name FROM menu EXCEPT SELECT item_name FROM valid) a
UNION ALL
SELECT item_name, 'lines_only' FROM (SELECT item_name FROM valid EXCEPT SELECT item_name FROM menu) b
"""
MISSING_DAYS = _with("valid") + """
SELECT s.outlet_id, CAST(d.missing_date AS DATE) AS missing_date
FROM (SELECT outlet_id, min(sale_date) AS lo, max(sale_date) AS hi FROM valid GROUP BY outlet_id) s,
  LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS missing_date) d
WHERE CAST(d.missing_date AS DATE) > s.lo AND CAST(d.missing_date AS DATE) < s.hi
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.outlet_id = s.outlet_id AND v.sale_date = CAST(d.missing_date AS DATE))
"""
DAY_SHEET_RECONCILIATION = _with("daily", "sheets") + """
SELECT outlet_id, sale_date, attribute, sheet_value, line_value FROM (
  SELECT coalesce(s.outlet_id, l.outlet_id) AS outlet_id, coalesce(s.sale_date, l.sale_date) AS sale_date,
    unnest(['presence', 'month', 'day_of_week', 'is_weekend', 'weather', 'temperature', 'academic_period', 'footfall']) AS attribute,
    unnest([CASE WHEN s.outlet_id IS NOT NULL THEN 'present' END, s.month, s.day_of_week, CAST(s.is_weekend AS VARCHAR),
            s.weather, CAST(s.temperature AS VARCHAR), s.academic_period, CAST(s.footfall AS VARCHAR)]) AS sheet_value,
    unnest([CASE WHEN l.outlet_id IS NOT NULL THEN 'present' END, l.month, l.day_of_week, CAST(l.is_weekend AS VARCHAR),
            l.weather, CAST(l.temperature AS VARCHAR), l.academic_period, CAST(l.footfall AS VARCHAR)]) AS line_value,
    s.outlet_id IS NOT NULL AND l.outlet_id IS NOT NULL AS both_sides
  FROM sheets s FULL JOIN daily l ON s.outlet_id = l.outlet_id AND s.sale_date = l.sale_date
) t
WHERE (attribute = 'presence' AND NOT both_sides)
   OR (attribute <> 'presence' AND both_sides AND sheet_value IS DISTINCT FROM line_value)
"""

ITEM_PAIR_CO_OCCURRENCE = _with("valid") + """
SELECT a.item_name AS item_a, b.item_name AS item_b, CAST(count(*) AS BIGINT) AS basket_count
FROM (SELECT DISTINCT outlet_id, sale_date, table_no, item_name FROM valid) a
JOIN (SELECT DISTINCT outlet_id, sale_date, table_no, item_name FROM valid) b
  ON a.outlet_id = b.outlet_id AND a.sale_date = b.sale_date AND a.table_no = b.table_no
 AND a.item_name COLLATE "binary" < b.item_name COLLATE "binary"
GROUP BY 1, 2
"""
PRICE_LOOKUP_REQUESTS = _with("recs") + """
SELECT q.request_id,
  CASE WHEN ok THEN q.item_name END AS item_name, CASE WHEN ok THEN r.base_price END AS base_price,
  CASE WHEN ok THEN r.recommended_price END AS recommended_price, CASE WHEN ok THEN r.direction END AS direction,
  CASE WHEN q.item_name IS NULL THEN 'no_item' WHEN NOT cond THEN 'bad_condition' END AS reason
FROM (
  SELECT p.request_id, p.time_slot, p.day_type, p.weather, m.item_name,
    coalesce(p.time_slot IN ('Morning','Afternoon','Evening','Dinner'), false)
      AND coalesce(p.day_type IN ('Weekday','Weekend'), false)
      AND coalesce(p.weather IN ('Dry Day','Light Drizzle','Heavy Rain','Clear After Rain'), false) AS cond,
    m.item_name IS NOT NULL AND coalesce(p.time_slot IN ('Morning','Afternoon','Evening','Dinner'), false)
      AND coalesce(p.day_type IN ('Weekday','Weekend'), false)
      AND coalesce(p.weather IN ('Dry Day','Light Drizzle','Heavy Rain','Clear After Rain'), false) AS ok
  FROM price_requests p
  LEFT JOIN (
    SELECT request_id, arg_min(item_name, (pos, item_name COLLATE "binary")) AS item_name FROM (
      SELECT x.request_id, x.pos, i.item_name
      FROM (SELECT request_id, unnest(patterns) AS pat, generate_subscripts(patterns, 1) AS pos FROM price_requests) x
      JOIN (SELECT DISTINCT item_name FROM recs) i ON contains(lower(i.item_name), lower(x.pat))
    ) h GROUP BY request_id
  ) m USING (request_id)
) q
LEFT JOIN recs r ON r.item_name = q.item_name AND r.time_slot = q.time_slot AND r.day_type = q.day_type AND r.weather = q.weather
"""


TABLE_VISITS = _with("valid") + """
, timed AS (SELECT *, CAST(order_time[1:2] AS INTEGER) * 60 + CAST(order_time[4:5] AS INTEGER) AS minute FROM valid),
parted AS (
  SELECT *, CASE WHEN minute - lag(minute) OVER w < 60 THEN 0 ELSE 1 END AS starts
  FROM timed WINDOW w AS (PARTITION BY outlet_id, sale_date, table_no ORDER BY minute, transaction_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY outlet_id, sale_date, table_no ORDER BY minute, transaction_id) AS visit FROM parted
)
SELECT outlet_id, sale_date, table_no, min(order_time) AS visit_start, max(order_time) AS visit_end, count(*) AS line_count,
  count(DISTINCT item_name) AS item_count, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue
FROM numbered GROUP BY outlet_id, sale_date, table_no, visit
"""
RECOVERED_TEMPERATURES = _with("ol_typed", "valid") + f"""
, wanted AS (
  SELECT transaction_id, outlet_id, sale_date_p AS sale_date, order_time_p AS order_time, revenue FROM ol_typed
  WHERE reason = 'bad_temperature' AND is_weekend_p IS NOT NULL AND is_vegetarian_p IS NOT NULL AND {_DOMAIN_OK}
),
moments AS (
  SELECT w.*, r.temperature, r.transaction_id AS reading, r.sale_date + CAST(r.order_time AS TIME) AS read_at, w.sale_date + CAST(w.order_time AS TIME) AS moment
  FROM wanted w LEFT JOIN valid r
    ON r.outlet_id = w.outlet_id AND r.sale_date + CAST(r.order_time AS TIME) <= w.sale_date + CAST(w.order_time AS TIME)
)
SELECT transaction_id, outlet_id, sale_date, order_time, revenue, temperature, date_diff('minute', read_at, moment) AS reading_age
FROM moments QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY read_at DESC, reading DESC) = 1
"""
STOCKOUT_RAIN_SPELLS = _with("sheets") + """
, listed AS (
  SELECT DISTINCT outlet_id, sale_date, trim(c) AS category
  FROM (SELECT outlet_id, sale_date, unnest(string_split(out_of_stock_items, '|')) AS c FROM sheets WHERE outlet_id IS NOT NULL) x WHERE trim(c) <> ''
),
out_spells AS (
  SELECT outlet_id, category, min(sale_date) AS a, max(sale_date) AS b
  FROM (SELECT *, sale_date - CAST(row_number() OVER (PARTITION BY outlet_id, category ORDER BY sale_date) AS INTEGER) AS run FROM listed) x GROUP BY outlet_id, category, run
),
rain AS (
  SELECT outlet_id, min(sale_date) AS a, max(sale_date) AS b
  FROM (SELECT *, sale_date - CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY sale_date) AS INTEGER) AS run
        FROM sheets WHERE weather IN ('Light Drizzle', 'Heavy Rain')) x GROUP BY outlet_id, run
)
SELECT o.outlet_id, o.category, o.a AS stockout_start, o.b AS stockout_end, r.a AS rain_start, r.b AS rain_end,
  CASE WHEN r.a IS NULL THEN 0 ELSE date_diff('day', greatest(o.a, r.a), least(o.b, r.b)) + 1 END AS shared_days
FROM out_spells o LEFT JOIN rain r ON r.outlet_id = o.outlet_id AND r.a <= o.b AND o.a <= r.b
"""
REVENUE_CUBE = _with("valid") + """
SELECT CASE WHEN grouping(category, time_slot, weather) = 7 THEN 'total' ELSE concat_ws('|', CASE WHEN grouping(category) = 0 THEN 'category' END,
    CASE WHEN grouping(time_slot) = 0 THEN 'time_slot' END, CASE WHEN grouping(weather) = 0 THEN 'weather' END) END AS level,
  category, time_slot, weather, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS BIGINT) AS revenue,
  count(DISTINCT item_name) AS item_count
FROM valid GROUP BY CUBE (category, time_slot, weather)
"""
TRAILING_ITEM_DEMAND = _with("daily_item") + """
, prior AS (
  SELECT a.item_name, a.sale_date, a.q, coalesce(sum(b.q), 0) AS prior_units, least(28, date_diff('day', DATE '2024-05-01', a.sale_date)) AS prior_days
  FROM daily_item a LEFT JOIN daily_item b ON b.item_name = a.item_name AND b.sale_date BETWEEN a.sale_date - 28 AND a.sale_date - 1
  WHERE a.item_name IS NOT NULL GROUP BY a.item_name, a.sale_date, a.q
)
SELECT item_name, sale_date, CAST(q AS BIGINT) AS units, CAST(prior_units AS BIGINT) AS prior_units, prior_days,
  CASE WHEN prior_days > 0 THEN prior_units / prior_days END AS usual_units FROM prior
"""


def oracles() -> dict[str, str]:
    """Report name to DuckDB statement."""
    return {
        "clean_order_lines": CLEAN_ORDER_LINES,
        "reject_reason_counts": REJECT_REASON_COUNTS,
        "clean_menu_items": CLEAN_MENU_ITEMS,
        "clean_outlet_days": CLEAN_OUTLET_DAYS,
        "daily_metrics": DAILY_METRICS,
        "dataset_overview": DATASET_OVERVIEW,
        "describe_columns": DESCRIBE_COLUMNS,
        "category_revenue_stats": CATEGORY_REVENUE_STATS,
        "revenue_slot_day_pivot": REVENUE_SLOT_DAY_PIVOT,
        "order_value_slot_day_pivot": ORDER_VALUE_SLOT_DAY_PIVOT,
        "category_weather_quantity": CATEGORY_WEATHER_QUANTITY,
        "category_revenue_top_tier": CATEGORY_REVENUE_TOP_TIER,
        "median_daily_demand": MEDIAN_DAILY_DEMAND,
        "footfall_baseline": FOOTFALL_BASELINE,
        "slot_day_thresholds": SLOT_DAY_THRESHOLDS,
        "abc_classification": ABC_CLASSIFICATION,
        "abc_summary": ABC_SUMMARY,
        "abc_boundaries": ABC_BOUNDARIES,
        "pareto_curve": PARETO_CURVE,
        "pareto_crossover": PARETO_CROSSOVER,
        "outlet_abc_classification": OUTLET_ABC_CLASSIFICATION,
        "lines_with_abc_class": LINES_WITH_ABC_CLASS,
        "peak_slot": PEAK_SLOT,
        "weather_elasticity": WEATHER_ELASTICITY,
        "elasticity_class_counts": ELASTICITY_CLASS_COUNTS,
        "top_elastic_items": TOP_ELASTIC_ITEMS,
        "item_profile": ITEM_PROFILE,
        "demand_class": DEMAND_CLASS,
        "item_segments": ITEM_SEGMENTS,
        "segment_abc_matrix": SEGMENT_ABC_MATRIX,
        "scenario_grid": SCENARIO_GRID,
        "footfall_signal": FOOTFALL_SIGNAL,
        "slot_day_signal": SLOT_DAY_SIGNAL,
        "weather_signal": WEATHER_SIGNAL,
        "price_recommendations": PRICE_RECOMMENDATIONS,
        "guardrail_counts": GUARDRAIL_COUNTS,
        "mean_price_change_by_segment": MEAN_PRICE_CHANGE_BY_SEGMENT,
        "mean_price_change_by_condition": MEAN_PRICE_CHANGE_BY_CONDITION,
        "priced_test_lines": PRICED_TEST_LINES,
        "total_uplift": TOTAL_UPLIFT,
        "uplift_by_dimension": UPLIFT_BY_DIMENSION,
        "top_categories_by_uplift": TOP_CATEGORIES_BY_UPLIFT,
        "top_bottom_categories_by_uplift": TOP_BOTTOM_CATEGORIES_BY_UPLIFT,
        "blank_value_counts": BLANK_VALUE_COUNTS,
        "domain_violations": DOMAIN_VIOLATIONS,
        "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS,
        "revenue_mismatches": REVENUE_MISMATCHES,
        "price_tier_violations": PRICE_TIER_VIOLATIONS,
        "line_profile": LINE_PROFILE,
        "orphan_items": ORPHAN_ITEMS,
        "attribute_mismatches": ATTRIBUTE_MISMATCHES,
        "slot_availability_violations": SLOT_AVAILABILITY_VIOLATIONS,
        "item_attribute_conflicts": ITEM_ATTRIBUTE_CONFLICTS,
        "menu_line_key_diff": MENU_LINE_KEY_DIFF,
        "missing_days": MISSING_DAYS,
        "day_sheet_reconciliation": DAY_SHEET_RECONCILIATION,
        "item_pair_co_occurrence": ITEM_PAIR_CO_OCCURRENCE,
        "table_visits": TABLE_VISITS,
        "recovered_temperatures": RECOVERED_TEMPERATURES,
        "stockout_rain_spells": STOCKOUT_RAIN_SPELLS,
        "revenue_cube": REVENUE_CUBE,
        "trailing_item_demand": TRAILING_ITEM_DEMAND,
        "price_lookup_requests": PRICE_LOOKUP_REQUESTS,
    }
