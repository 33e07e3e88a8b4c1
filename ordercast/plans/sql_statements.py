"""The jobs stated in SQL, written for DuckDB over the raw tables.

Each constant states in plain SQL what one job returns, with the tables
registered as views under their own names (``order_item_feed``,
``weekly_category_export``, ``stock_counts``).  The tests run them on small
data and compare with the Spark jobs.  Rounded figures use exact integer
arithmetic here, because DuckDB divides decimals in floating point.
"""

from __future__ import annotations

FEED_TIME = r"'^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$'"


def _parse(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {FEED_TIME}) "
            f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END")


def rint(num: str, den: str, k: int) -> str:
    """num / den rounded half away from zero to k places, as an integer count of 10^-k."""
    p = 10 ** k
    return (f"(CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"sign({num}) * sign({den}) * ((2 * abs(({num})::HUGEINT) * {p} + abs(({den})::HUGEINT))"
            f" // (2 * abs(({den})::HUGEINT))) END)")


def rhalf(num: str, den: str, k: int) -> str:
    """num / den rounded half away from zero to k places, as a double."""
    return f"(({rint(num, den, k)})::DOUBLE / {10 ** k})"


def cents(x: str) -> str:
    """Exact sum of a money column as an integer count of 1e-8."""
    return f"((sum(({x})::DECIMAL(30,8)) * 100000000)::HUGEINT)"


STG_ORDERS_SELECT = f"""
SELECT order_item_id, order_id, customer_id, product_id, category_id, department_id,
       order_ts, shipping_ts, CAST(order_ts AS DATE) AS order_date,
       date_trunc('week', order_ts)::TIMESTAMP AS order_week,
       shipping_mode, shipping_days_actual, shipping_days_scheduled,
       shipping_days_actual - shipping_days_scheduled AS shipping_delay_days,
       delivery_status, late_delivery_risk_flag,
       CASE WHEN delivery_status = 'Late delivery' THEN 1 ELSE 0 END::INTEGER AS is_late_flag,
       CASE WHEN shipping_days_actual <= shipping_days_scheduled THEN 1 ELSE 0 END::INTEGER
           AS is_on_time_flag,
       quantity, unit_price, line_discount, line_discount_rate, gross_sales, net_sales, profit,
       profit_ratio, order_status, region, country, state, city, market, customer_segment
FROM (
  SELECT order_item_id, order_id, order_customer_id AS customer_id,
         product_card_id AS product_id, category_id, department_id,
         {_parse('order_date')} AS order_ts, {_parse('shipping_date')} AS shipping_ts,
         shipping_mode, days_for_shipping_real AS shipping_days_actual,
         days_for_shipment_scheduled AS shipping_days_scheduled, delivery_status,
         late_delivery_risk AS late_delivery_risk_flag, order_item_quantity AS quantity,
         order_item_product_price AS unit_price, order_item_discount AS line_discount,
         order_item_discount_rate AS line_discount_rate, sales AS gross_sales,
         order_item_total AS net_sales, benefit_per_order AS profit,
         order_item_profit_ratio AS profit_ratio, order_status, order_region AS region,
         order_country AS country, order_state AS state, order_city AS city, market,
         customer_segment
  FROM order_item_feed
) s
WHERE order_ts IS NOT NULL
"""

FACT_COLUMNS = """order_item_id, order_id, customer_id, product_id, order_date, order_week,
  shipping_ts, shipping_mode, shipping_days_actual, shipping_days_scheduled, shipping_delay_days,
  delivery_status, is_late_flag, is_on_time_flag, late_delivery_risk_flag, quantity, unit_price,
  line_discount, line_discount_rate, gross_sales, net_sales, profit, profit_ratio, region,
  country, state, market, order_status, customer_segment"""

STG_PRODUCTS_SELECT = """
SELECT DISTINCT product_card_id AS product_id, product_name, product_price AS list_price,
       product_status AS status_flag, category_id, category_name, department_id, department_name
FROM order_item_feed WHERE product_card_id IS NOT NULL
"""

STG_CUSTOMERS_SELECT = """
SELECT DISTINCT customer_id, customer_segment, customer_city, customer_state, customer_country,
       customer_zipcode
FROM order_item_feed WHERE customer_id IS NOT NULL
"""

DIM_PRODUCT_SELECT = f"""
SELECT product_id, product_name, list_price, category_id, category_name, department_id,
       department_name,
       CASE WHEN list_price < 50 THEN 'Low' WHEN list_price < 200 THEN 'Mid' ELSE 'High' END
           AS price_band
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY list_price DESC NULLS FIRST,
         product_name ASC NULLS LAST, category_id ASC NULLS LAST, category_name ASC NULLS LAST,
         department_id ASC NULLS LAST, department_name ASC NULLS LAST,
         status_flag ASC NULLS LAST) AS rn
  FROM ({STG_PRODUCTS_SELECT}) p
) WHERE rn = 1
"""

# Common table expressions every warehouse query starts from.
WAREHOUSE_CTES = f"""
WITH stg AS ({STG_ORDERS_SELECT}),
fct AS (SELECT {FACT_COLUMNS} FROM stg),
dim_product AS ({DIM_PRODUCT_SELECT})
"""

STG_ORDERS = WAREHOUSE_CTES + "SELECT * FROM stg"
STG_PRODUCTS = STG_PRODUCTS_SELECT
STG_CUSTOMERS = STG_CUSTOMERS_SELECT
FCT_ORDERS = WAREHOUSE_CTES + "SELECT * FROM fct"
DIM_PRODUCT = DIM_PRODUCT_SELECT

DIM_DATE = WAREHOUSE_CTES + """
, spine AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM (SELECT CAST(date_trunc('week', min(order_date)) AS DATE) AS s FROM stg) b,
       generate_series(b.s, b.s + INTERVAL 1499 DAY, INTERVAL 1 DAY) g(d)
)
SELECT date_day, year(date_day)::INTEGER AS year, quarter(date_day)::INTEGER AS quarter,
       month(date_day)::INTEGER AS month, strftime(date_day, '%Y-%m') AS year_month,
       weekofyear(date_day)::INTEGER AS week_of_year,
       CAST(date_trunc('week', date_day) AS DATE) AS week_start,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start,
       dayofweek(date_day)::INTEGER AS day_of_week_num, strftime(date_day, '%a') AS day_of_week_name,
       CASE WHEN dayofweek(date_day) IN (0, 6) THEN 1 ELSE 0 END::INTEGER AS is_weekend
FROM spine
"""

DIM_CUSTOMER = WAREHOUSE_CTES + f"""
, one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_segment ASC NULLS LAST,
           customer_city ASC NULLS LAST, customer_state ASC NULLS LAST,
           customer_country ASC NULLS LAST, customer_zipcode ASC NULLS LAST) AS rn
    FROM ({STG_CUSTOMERS_SELECT}) c) WHERE rn = 1
), firsts AS (
  SELECT customer_id, min(order_date) AS first_order_date FROM stg
  WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT one.customer_id, customer_segment, customer_city, customer_state, customer_country,
       first_order_date, CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month,
       CAST(date_trunc('quarter', first_order_date) AS DATE) AS cohort_quarter
FROM one LEFT JOIN firsts ON one.customer_id = firsts.customer_id
"""

AGG_WEEKLY_ORDERS_SELECT = """
SELECT order_week, department_name, category_name, p.category_id,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
       sum(gross_sales::DECIMAL(30,8))::DOUBLE AS gross_sales,
       sum(net_sales::DECIMAL(30,8))::DOUBLE AS net_sales,
       sum(profit::DECIMAL(30,8))::DOUBLE AS profit,
       avg(is_late_flag) * 100 AS pct_late, avg(shipping_delay_days) AS avg_delay_days
FROM fct JOIN dim_product p ON fct.product_id = p.product_id
GROUP BY order_week, department_name, category_name, p.category_id
"""

AGG_WEEKLY_ORDERS = WAREHOUSE_CTES + AGG_WEEKLY_ORDERS_SELECT

AGG_WEEKLY_BY_NAME = WAREHOUSE_CTES + """
SELECT order_week, department_name, category_name,
       count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units_sold,
       sum(net_sales::DECIMAL(30,8))::DOUBLE AS revenue,
       sum(profit::DECIMAL(30,8))::DOUBLE AS profit,
       avg(is_late_flag) * 100 AS pct_late, avg(shipping_delay_days) AS avg_delay_days
FROM fct JOIN dim_product p ON fct.product_id = p.product_id
GROUP BY order_week, department_name, category_name
"""

SCORECARD_SELECT = f"""
SELECT shipping_mode, region, count(*) AS line_items, count(DISTINCT order_id) AS orders,
       sum(net_sales::DECIMAL(30,8))::DOUBLE AS revenue,
       {rhalf('sum(shipping_days_actual)', 'count(shipping_days_actual)', 2)} AS avg_shipping_days,
       {rhalf('sum(shipping_days_scheduled)', 'count(shipping_days_scheduled)', 2)}
           AS avg_scheduled_days,
       {rhalf('sum(shipping_delay_days)', 'count(shipping_delay_days)', 2)} AS avg_delay_days,
       {rhalf('100 * sum(is_late_flag)', 'count(is_late_flag)', 1)} AS pct_late,
       {rhalf('100 * sum(is_on_time_flag)', 'count(is_on_time_flag)', 1)} AS pct_on_time
FROM fct GROUP BY shipping_mode, region HAVING count(*) >= 50
"""

AGG_SHIPPING_SCORECARD = WAREHOUSE_CTES + SCORECARD_SELECT

ON_TIME_TREND = WAREHOUSE_CTES + f"""
, w AS (
  SELECT order_week, count(*) AS orders,
         {rint('100 * sum(is_on_time_flag)', 'count(is_on_time_flag)', 2)} AS h,
         {rhalf('sum(shipping_delay_days)', 'count(shipping_delay_days)', 2)} AS avg_delay
  FROM fct GROUP BY order_week
)
SELECT order_week, orders, h::DOUBLE / 100 AS pct_on_time, avg_delay,
       {rhalf('sum(h) OVER (ORDER BY order_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)',
              'count(h) OVER (ORDER BY order_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) * 100', 2)}
           AS pct_on_time_4w_ma,
       (h - lag(h) OVER (ORDER BY order_week))::DOUBLE / 100 AS wow_delta
FROM w
"""

TOP_CATEGORIES_REVENUE = WAREHOUSE_CTES + f"""
, c AS (
  SELECT category_name, {cents('net_sales')} AS rev, {cents('profit')} AS prof,
         coalesce({cents("CASE WHEN year(order_date) = 2020 THEN net_sales END")}, 0) AS r0,
         coalesce({cents("CASE WHEN year(order_date) = 2021 THEN net_sales END")}, 0) AS r1
  FROM fct JOIN dim_product p ON fct.product_id = p.product_id GROUP BY category_name
), r AS (
  SELECT *, rank() OVER (ORDER BY rev DESC NULLS LAST) AS revenue_rank,
         sum(rev) OVER () AS total FROM c
)
SELECT category_name, rev::DOUBLE / 1e8 AS total_revenue, prof::DOUBLE / 1e8 AS total_profit,
       {rhalf('prof * 100', 'rev', 2)} AS profit_margin_pct, revenue_rank::INTEGER AS revenue_rank,
       {rhalf('rev * 100', 'total', 2)} AS pct_of_total_revenue,
       r0::DOUBLE / 1e8 AS rev_2020, r1::DOUBLE / 1e8 AS rev_2021,
       {rhalf('(r1 - r0) * 100', 'r0', 2)} AS yoy_growth_pct
FROM r ORDER BY rev DESC NULLS LAST, category_name ASC NULLS LAST LIMIT 15
"""

SHIPPING_MODE_PERFORMANCE = WAREHOUSE_CTES + f"""
SELECT shipping_mode, count(*) AS line_items, count(DISTINCT order_id) AS orders,
       round(sum(net_sales::DECIMAL(30,8)), 0)::DOUBLE AS revenue,
       round(sum(profit::DECIMAL(30,8)), 0)::DOUBLE AS profit,
       {rhalf('sum(shipping_days_actual)', 'count(shipping_days_actual)', 2)} AS avg_actual_days,
       {rhalf('sum(shipping_days_scheduled)', 'count(shipping_days_scheduled)', 2)}
           AS avg_scheduled_days,
       {rhalf('sum(shipping_delay_days)', 'count(shipping_delay_days)', 2)} AS avg_delay_days,
       {rhalf('100 * sum(is_late_flag)', 'count(is_late_flag)', 1)} AS pct_late,
       round(sum((CASE WHEN is_late_flag = 1 THEN net_sales ELSE 0 END)::DECIMAL(30,8)), 0)::DOUBLE
           AS revenue_from_late_orders,
       round(sum((CASE WHEN is_late_flag = 1 THEN net_sales ELSE 0 END)::DECIMAL(30,8))
             * 0.05, 0)::DOUBLE AS est_goodwill_cost
FROM fct GROUP BY shipping_mode
ORDER BY revenue DESC NULLS LAST, shipping_mode ASC NULLS LAST
"""

SEGMENT_PROFITABILITY = WAREHOUSE_CTES + f"""
, g AS (
  SELECT customer_segment, count(DISTINCT customer_id) AS customers,
         count(DISTINCT order_id) AS orders, {cents('net_sales')} AS rev,
         {cents('profit')} AS prof, count(net_sales) AS n_sales,
         {cents('profit_ratio')} AS ratio_sum, count(profit_ratio) AS n_ratio,
         sum(is_late_flag) AS late, count(is_late_flag) AS n_late
  FROM fct GROUP BY customer_segment
), t AS (
  SELECT *, sum(prof) OVER () AS total,
         sum(prof) OVER (ORDER BY prof DESC NULLS LAST, customer_segment ASC NULLS LAST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM g
)
SELECT customer_segment, customers, orders, {rhalf('orders', 'customers', 2)} AS orders_per_customer,
       {rhalf('rev', '100000000', 0)} AS revenue, {rhalf('prof', '100000000', 0)} AS profit,
       {rhalf('rev', 'n_sales * 100000000', 2)} AS aov,
       {rhalf('100 * late', 'n_late', 1)} AS pct_late,
       {rhalf('ratio_sum * 100', 'n_ratio * 100000000', 1)} AS profit_margin_pct,
       {rhalf('prof * 100', 'total', 1)} AS pct_of_total_profit,
       {rhalf('running * 100', 'total', 1)} AS cumulative_pct_of_profit
FROM t ORDER BY prof DESC NULLS LAST, customer_segment ASC NULLS LAST
"""

REGIONAL_PERFORMANCE = WAREHOUSE_CTES + f"""
, g AS (
  SELECT region, market, count(DISTINCT order_id) AS orders, {cents('net_sales')} AS rev,
         {cents('profit')} AS prof, count(DISTINCT customer_id) AS customers,
         sum(is_late_flag) AS late, count(is_late_flag) AS n_late,
         {rhalf('sum(shipping_delay_days)', 'count(shipping_delay_days)', 2)} AS avg_delay_days
  FROM fct GROUP BY region, market
), r AS (
  SELECT *, rank() OVER (ORDER BY rev DESC NULLS LAST) AS rank_by_revenue,
         rank() OVER (ORDER BY late::DECIMAL(38,0) * 1000000000000 // n_late DESC NULLS LAST)
             AS rank_by_late_rate
  FROM g
)
SELECT region, market, orders, {rhalf('rev', '100000000', 0)} AS revenue,
       {rhalf('prof', '100000000', 0)} AS profit, customers,
       {rhalf('rev', 'customers * 100000000', 2)} AS revenue_per_customer,
       {rhalf('100 * late', 'n_late', 1)} AS pct_late, avg_delay_days,
       rank_by_revenue::INTEGER AS rank_by_revenue, rank_by_late_rate::INTEGER AS rank_by_late_rate,
       CASE WHEN rank_by_revenue <= 5 AND 100 * late > 50 * n_late
            THEN 'PRIORITY: high revenue + high late rate'
            WHEN 100 * late > 60 * n_late THEN 'WATCH: very high late rate' END AS flag
FROM r ORDER BY rev DESC NULLS LAST, region ASC NULLS LAST, market ASC NULLS LAST
"""

COHORT_RETENTION = WAREHOUSE_CTES + f"""
, a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS q
  FROM fct WHERE customer_id IS NOT NULL
), c AS (
  SELECT customer_id, q, min(q) OVER (PARTITION BY customer_id) AS cohort_quarter FROM a
), o AS (
  SELECT cohort_quarter, customer_id,
         ((year(q) - year(cohort_quarter)) * 4 + quarter(q) - quarter(cohort_quarter))::INTEGER
             AS quarter_offset
  FROM c
), g AS (
  SELECT cohort_quarter, quarter_offset, count(*) AS active_customers FROM o
  WHERE quarter_offset BETWEEN 0 AND 6 GROUP BY cohort_quarter, quarter_offset
), s AS (
  SELECT cohort_quarter, count(*) AS cohort_size FROM c WHERE q = cohort_quarter
  GROUP BY cohort_quarter
)
SELECT g.cohort_quarter, cohort_size, quarter_offset, active_customers,
       {rhalf('active_customers * 100', 'cohort_size', 1)} AS retention_pct
FROM g JOIN s ON g.cohort_quarter = s.cohort_quarter
ORDER BY g.cohort_quarter, quarter_offset
"""

REVENUE_BY_CATEGORY = WAREHOUSE_CTES + """
SELECT category_name, round(sum(net_sales::DECIMAL(30,8)), 0)::DOUBLE AS revenue
FROM fct JOIN dim_product p ON fct.product_id = p.product_id GROUP BY category_name
ORDER BY sum(net_sales::DECIMAL(30,8)) DESC NULLS LAST, category_name ASC NULLS LAST LIMIT 10
"""

LATE_RATE_BY_MODE = WAREHOUSE_CTES + f"""
SELECT shipping_mode, {rhalf('100 * sum(is_late_flag)', 'count(is_late_flag)', 1)} AS pct_late
FROM fct GROUP BY shipping_mode ORDER BY pct_late DESC NULLS LAST, shipping_mode ASC NULLS LAST
"""

WEEKLY_ORDER_VOLUME = WAREHOUSE_CTES + f"""
, agg AS ({AGG_WEEKLY_ORDERS_SELECT})
SELECT order_week, sum(orders)::BIGINT AS orders FROM agg GROUP BY order_week ORDER BY order_week
"""

TOP_REGIONS = WAREHOUSE_CTES + """
SELECT region, round(sum(net_sales::DECIMAL(30,8)), 0)::DOUBLE AS revenue
FROM fct GROUP BY region
ORDER BY sum(net_sales::DECIMAL(30,8)) DESC NULLS LAST, region ASC NULLS LAST LIMIT 10
"""

OPERATIONS_KPIS = WAREHOUSE_CTES + """
SELECT 'Total Orders' AS metric, count(*)::DOUBLE AS value FROM fct
UNION ALL SELECT 'Total Revenue', sum(gross_sales::DECIMAL(30,8))::DOUBLE FROM fct
UNION ALL SELECT 'On-Time %', 100.0 * sum(is_on_time_flag) / count(is_on_time_flag) FROM fct
UNION ALL SELECT 'Avg Delay Days', avg(shipping_delay_days) FROM fct
"""

KPIS_YEAR_OVER_YEAR = WAREHOUSE_CTES + """
, y AS (
  SELECT year(order_date)::INTEGER AS year, count(*) AS orders,
         sum(gross_sales::DECIMAL(30,8))::DOUBLE AS revenue,
         100.0 * sum(is_on_time_flag) / count(is_on_time_flag) AS on_time_pct,
         avg(shipping_delay_days) AS avg_delay_days
  FROM fct GROUP BY 1
)
SELECT year, orders, revenue, on_time_pct, avg_delay_days,
       (orders - lag(orders) OVER w) * 100.0 / nullif(lag(orders) OVER w, 0) AS orders_change_pct,
       (revenue - lag(revenue) OVER w) * 100.0 / nullif(lag(revenue) OVER w, 0) AS revenue_change_pct,
       on_time_pct - lag(on_time_pct) OVER w AS on_time_change_pts,
       avg_delay_days - lag(avg_delay_days) OVER w AS avg_delay_change
FROM y WINDOW w AS (ORDER BY year) ORDER BY year
"""

ON_TIME_VS_TARGET = WAREHOUSE_CTES + """
, c AS (
  SELECT order_week, p.category_id, avg(is_on_time_flag) AS rate
  FROM fct JOIN dim_product p ON fct.product_id = p.product_id GROUP BY order_week, p.category_id
), w AS (SELECT order_week, avg(rate) AS on_time_rate FROM c GROUP BY order_week)
SELECT order_week, on_time_rate,
       avg(on_time_rate) OVER (ORDER BY order_week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
           AS on_time_rate_4w_ma, 0.95::DOUBLE AS target
FROM w ORDER BY order_week
"""

SHIPPING_MODE_STATUS = WAREHOUSE_CTES + f"""
, g AS (
  SELECT shipping_mode, count(*) AS order_count,
         {rhalf('100 * sum(is_on_time_flag)', 'count(is_on_time_flag)', 1)} AS on_time_percent,
         {rhalf('sum(shipping_delay_days)', 'count(shipping_delay_days)', 1)} AS avg_delay_days,
         sum(is_late_flag)::BIGINT AS late_orders
  FROM fct GROUP BY shipping_mode
)
SELECT *, CASE WHEN on_time_percent < 70 THEN 'Late' WHEN on_time_percent >= 90 THEN 'On Track'
               ELSE 'Watch' END AS status
FROM g ORDER BY shipping_mode ASC NULLS LAST
"""

LATE_RATE_BY_REGION = WAREHOUSE_CTES + f"""
, sc AS ({SCORECARD_SELECT})
SELECT region, sum(line_items)::BIGINT AS line_items,
       (sum(line_items * round(pct_late * 10)) / 10.0 / sum(line_items))::DOUBLE AS pct_late
FROM sc GROUP BY region ORDER BY region ASC NULLS LAST
"""

WORST_LANES = WAREHOUSE_CTES + f"""
, sc AS ({SCORECARD_SELECT})
SELECT shipping_mode, region, line_items, pct_late FROM sc
ORDER BY pct_late DESC NULLS LAST, shipping_mode ASC NULLS LAST, region ASC NULLS LAST LIMIT 10
"""

SHIPPING_MODE_SHARE = WAREHOUSE_CTES + """
, g AS (
  SELECT shipping_mode, count(*) AS line_items, count(*) FILTER (WHERE is_late_flag = 1) AS late_items
  FROM fct GROUP BY shipping_mode
)
SELECT shipping_mode, line_items, late_items,
       line_items * 100.0 / sum(line_items) OVER () AS pct_of_lines,
       late_items * 100.0 / nullif(sum(late_items) OVER (), 0) AS pct_of_late
FROM g ORDER BY shipping_mode ASC NULLS LAST
"""

TOP_CATEGORIES_BY_PROFIT = WAREHOUSE_CTES + """
SELECT category_name, sum(profit::DECIMAL(30,8))::DOUBLE AS profit,
       sum(net_sales::DECIMAL(30,8))::DOUBLE AS revenue
FROM fct JOIN dim_product p ON fct.product_id = p.product_id
WHERE year(order_date) = 2021 GROUP BY category_name
ORDER BY sum(profit::DECIMAL(30,8)) DESC NULLS LAST, category_name ASC NULLS LAST LIMIT 5
"""

MONTHLY_LATE_TREND = WAREHOUSE_CTES + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS line_items,
       {rhalf('100 * sum(is_late_flag)', 'count(is_late_flag)', 1)} AS pct_late
FROM fct WHERE shipping_mode = 'Standard Class' GROUP BY 1 ORDER BY 1
"""

SLICE_ORDERS = WAREHOUSE_CTES + """
SELECT * FROM fct
WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
  AND shipping_mode IN ('Standard Class', 'First Class')
"""

_MODELS_CTES = WAREHOUSE_CTES + f"""
, stg_products AS ({STG_PRODUCTS_SELECT}),
stg_customers AS ({STG_CUSTOMERS_SELECT}),
dim_customer AS (SELECT DISTINCT customer_id FROM stg_customers),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM (SELECT CAST(date_trunc('week', min(order_date)) AS DATE) AS s FROM stg) b,
       generate_series(b.s, b.s + INTERVAL 1499 DAY, INTERVAL 1 DAY) g(d)
)
"""

UNIQUE_KEY_VIOLATIONS = _MODELS_CTES + """
SELECT 'order_item_feed' AS model, 'order_item_id' AS column_name,
       order_item_id::VARCHAR AS key_value, count(*) AS occurrences
FROM order_item_feed WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders', 'order_item_id', order_item_id::VARCHAR, count(*)
FROM stg WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_orders', 'order_item_id', order_item_id::VARCHAR, count(*)
FROM fct WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', 'product_id', product_id::VARCHAR, count(*)
FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customer', 'customer_id', customer_id::VARCHAR, count(*)
FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'date_day', strftime(date_day, '%Y-%m-%d'), count(*)
FROM dim_date GROUP BY date_day HAVING count(*) > 1
"""


def _nn(model: str, source: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) = 0 AS passed FROM {source}")


NOT_NULL_VIOLATIONS = _MODELS_CTES + f"""
, scorecard AS ({SCORECARD_SELECT}), agg AS ({AGG_WEEKLY_ORDERS_SELECT})
""" + "\nUNION ALL\n".join([
    _nn("order_item_feed", "order_item_feed", "order_item_id"),
    _nn("order_item_feed", "order_item_feed", "order_customer_id"),
    _nn("order_item_feed", "order_item_feed", "product_card_id"),
    _nn("stg_orders", "stg", "order_item_id"), _nn("stg_orders", "stg", "order_id"),
    _nn("stg_orders", "stg", "customer_id"), _nn("stg_orders", "stg", "product_id"),
    _nn("stg_products", "stg_products", "product_id"),
    _nn("stg_customers", "stg_customers", "customer_id"),
    _nn("dim_date", "dim_date", "date_day"), _nn("dim_product", "dim_product", "product_id"),
    _nn("dim_customer", "dim_customer", "customer_id"),
    _nn("fct_orders", "fct", "order_item_id"), _nn("fct_orders", "fct", "customer_id"),
    _nn("fct_orders", "fct", "product_id"), _nn("fct_orders", "fct", "order_date"),
    _nn("agg_weekly_orders", "agg", "order_week"), _nn("agg_weekly_orders", "agg", "category_id"),
    _nn("agg_shipping_scorecard", "scorecard", "shipping_mode"),
    _nn("agg_shipping_scorecard", "scorecard", "region"),
])

_MODES = "('Standard Class', 'Second Class', 'First Class', 'Same Day')"


def _bad(model: str, source: str, column: str, allowed: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, {column}::VARCHAR AS bad_value, "
            f"count(*) AS occurrences FROM {source} WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN {allowed} GROUP BY {column}")


ACCEPTED_VALUE_VIOLATIONS = _MODELS_CTES + "\nUNION ALL\n".join([
    _bad("order_item_feed", "order_item_feed", "shipping_mode", _MODES),
    _bad("stg_orders", "stg", "shipping_mode", _MODES),
    _bad("stg_orders", "stg", "is_late_flag", "(0, 1)"),
    _bad("stg_orders", "stg", "is_on_time_flag", "(0, 1)"),
    _bad("stg_customers", "stg_customers", "customer_segment",
         "('Consumer', 'Corporate', 'Home Office')"),
    _bad("dim_product", "dim_product", "price_band", "('Low', 'Mid', 'High')"),
    _bad("fct_orders", "fct", "shipping_mode", _MODES),
])

ORPHAN_FACT_KEYS = _MODELS_CTES + """
SELECT 'customer' AS relationship, customer_id::VARCHAR AS key_value, count(*) AS occurrences
FROM fct WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product', product_id::VARCHAR, count(*) FROM fct WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'date', strftime(order_date, '%Y-%m-%d'), count(*) FROM fct WHERE order_date IS NOT NULL
  AND order_date NOT IN (SELECT date_day FROM dim_date) GROUP BY order_date
"""

REVENUE_RECONCILIATION = WAREHOUSE_CTES + f"""
, agg AS ({AGG_WEEKLY_ORDERS_SELECT}),
t AS (
  SELECT round(coalesce((SELECT sum(net_sales::DECIMAL(30,8)) FROM fct), 0), 2) AS a,
         round(coalesce((SELECT sum(net_sales::DECIMAL(30,8)) FROM agg), 0), 2) AS b
)
SELECT a::DOUBLE AS fct_orders_total, b::DOUBLE AS agg_weekly_orders_total,
       abs(a - b)::DOUBLE AS difference FROM t WHERE abs(a - b) > 1
"""

LATE_FLAG_DRIFT = WAREHOUSE_CTES + f"""
, t AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE (is_late_flag = 1 AND is_on_time_flag = 0)
                             OR (is_late_flag = 0 AND is_on_time_flag = 1)) AS agreeing_rows
  FROM fct
)
SELECT total_rows, agreeing_rows, {rhalf('agreeing_rows * 100', 'total_rows', 2)} AS pct_agreement
FROM t WHERE {rint('agreeing_rows * 100', 'total_rows', 2)} < 9500
"""

TABLE_INVENTORY = _MODELS_CTES + f"""
, scorecard AS ({SCORECARD_SELECT}), agg AS ({AGG_WEEKLY_ORDERS_SELECT})
SELECT 'STAGING' AS table_schema, 'stg_orders' AS table_name, 'VIEW' AS table_type,
       NULL::BIGINT AS row_count
UNION ALL SELECT 'STAGING', 'stg_products', 'VIEW', NULL
UNION ALL SELECT 'STAGING', 'stg_customers', 'VIEW', NULL
UNION ALL SELECT 'MARTS', 'dim_date', 'BASE TABLE', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'MARTS', 'dim_product', 'BASE TABLE', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'MARTS', 'dim_customer', 'BASE TABLE', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'MARTS', 'fct_orders', 'BASE TABLE', (SELECT count(*) FROM fct)
UNION ALL SELECT 'MARTS', 'agg_weekly_orders', 'BASE TABLE', (SELECT count(*) FROM agg)
UNION ALL SELECT 'MARTS', 'agg_shipping_scorecard', 'BASE TABLE', (SELECT count(*) FROM scorecard)
"""

WEEKLY_DEMAND_FROM_MARTS = WAREHOUSE_CTES + f"""
, agg AS ({AGG_WEEKLY_ORDERS_SELECT})
SELECT order_week, category_id, units_sold, orders, net_sales FROM agg
"""

WEEKLY_DEMAND_BY_PRODUCT = WAREHOUSE_CTES + """
SELECT order_week, product_id, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       count(DISTINCT order_id) AS orders, sum(net_sales::DECIMAL(30,8))::DOUBLE AS net_sales
FROM fct WHERE product_id IS NOT NULL GROUP BY order_week, product_id
"""

# Latest landed version of each line, staged; lines whose newest row has a bad date drop out.
FACT_INCREMENTAL_MERGE = f"""
WITH staged AS (
  SELECT *, CAST(order_ts AS DATE) AS order_date,
         date_trunc('week', order_ts)::TIMESTAMP AS order_week,
         shipping_days_actual - shipping_days_scheduled AS shipping_delay_days,
         CASE WHEN delivery_status = 'Late delivery' THEN 1 ELSE 0 END::INTEGER AS is_late_flag,
         CASE WHEN shipping_days_actual <= shipping_days_scheduled THEN 1 ELSE 0 END::INTEGER
             AS is_on_time_flag
  FROM (
    SELECT order_item_id, order_id, order_customer_id AS customer_id,
           product_card_id AS product_id, {_parse('order_date')} AS order_ts,
           {_parse('shipping_date')} AS shipping_ts, shipping_mode,
           days_for_shipping_real AS shipping_days_actual,
           days_for_shipment_scheduled AS shipping_days_scheduled, delivery_status,
           late_delivery_risk AS late_delivery_risk_flag, order_item_quantity AS quantity,
           order_item_product_price AS unit_price, order_item_discount AS line_discount,
           order_item_discount_rate AS line_discount_rate, sales AS gross_sales,
           order_item_total AS net_sales, benefit_per_order AS profit,
           order_item_profit_ratio AS profit_ratio, order_region AS region,
           order_country AS country, order_state AS state, market, order_status,
           customer_segment, ingested_at
    FROM order_item_feed WHERE order_item_id IS NOT NULL)
), newest AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC NULLS LAST,
         {", ".join(c.strip() + " ASC NULLS LAST" for c in FACT_COLUMNS.split(","))}) AS rn
  FROM staged
)
SELECT {FACT_COLUMNS}, ingested_at FROM newest WHERE rn = 1 AND order_ts IS NOT NULL
"""

# Weekly demand -------------------------------------------------------------------

LOAD_WEEKLY_DEMAND_SELECT = r"""
SELECT CAST(try_strptime(regexp_extract(order_week, '^\s*(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')
            AS TIMESTAMP) AS order_week,
       category_id,
       CASE WHEN isfinite(TRY_CAST(trim(total_quantity) AS DOUBLE))
            THEN TRY_CAST(trim(total_quantity) AS DOUBLE) ELSE 0 END AS units_sold,
       order_count AS orders, total_net_sales AS net_sales
FROM weekly_category_export WHERE category_id IS NOT NULL
"""

LOAD_WEEKLY_DEMAND = LOAD_WEEKLY_DEMAND_SELECT

FILLED_CTES = f"""
WITH demand AS ({LOAD_WEEKLY_DEMAND_SELECT}),
merged AS (
  SELECT category_id, order_week, coalesce(sum(units_sold), 0) AS units_sold,
         coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(net_sales), 0) AS net_sales
  FROM demand WHERE order_week IS NOT NULL GROUP BY category_id, order_week
), spans AS (
  SELECT category_id, min(order_week) AS f, max(order_week) AS l FROM merged GROUP BY category_id
), grid AS (
  SELECT category_id, unnest(generate_series(f, l, INTERVAL 7 DAY)) AS order_week FROM spans
), filled AS (
  SELECT g.order_week, g.category_id, coalesce(m.units_sold, 0) AS units_sold,
         coalesce(m.orders, 0) AS orders, coalesce(m.net_sales, 0) AS net_sales
  FROM grid g LEFT JOIN merged m ON g.category_id = m.category_id AND g.order_week = m.order_week
)
"""

FILL_WEEKLY_GAPS = FILLED_CTES + "SELECT * FROM filled"

TOP_SERIES = f"""
WITH demand AS ({LOAD_WEEKLY_DEMAND_SELECT}),
top AS (
  SELECT category_id FROM demand GROUP BY category_id
  ORDER BY sum(net_sales::DECIMAL(30,8)) DESC NULLS LAST, category_id LIMIT 5
)
SELECT d.order_week, d.category_id, d.units_sold, d.orders, d.net_sales FROM demand d
WHERE d.category_id IN (SELECT category_id FROM top)
"""

SERIES_STATS = FILLED_CTES + """
SELECT category_id, count(units_sold) AS n_weeks, avg(units_sold) AS mean,
       median(units_sold) AS median, stddev_samp(units_sold) AS std, min(units_sold) AS min,
       max(units_sold) AS max, count(*) FILTER (WHERE units_sold = 0) AS zero_weeks,
       100.0 * count(*) FILTER (WHERE units_sold = 0) / count(units_sold) AS zero_pct
FROM filled GROUP BY category_id
"""

COEFFICIENT_OF_VARIATION = FILLED_CTES + """
SELECT category_id,
       CASE WHEN stddev_samp(units_sold) IS NULL THEN NULL
            WHEN avg(units_sold) = 0 THEN 'infinity'::DOUBLE
            ELSE stddev_samp(units_sold) / avg(units_sold) END AS cv
FROM filled GROUP BY category_id
"""

OUTLIER_COUNTS = FILLED_CTES + """
, s AS (
  SELECT category_id, avg(units_sold) AS m, stddev_pop(units_sold) AS sd,
         quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.75) AS q3
  FROM filled GROUP BY category_id
)
SELECT f.category_id,
       count(*) FILTER (WHERE sd > 0 AND abs((units_sold - m) / sd) > 3) AS z_outliers,
       count(*) FILTER (WHERE units_sold < q1 - 1.5 * (q3 - q1) OR units_sold > q3 + 1.5 * (q3 - q1))
           AS iqr_outliers,
       100.0 * count(*) FILTER (WHERE units_sold < q1 - 1.5 * (q3 - q1)
                                  OR units_sold > q3 + 1.5 * (q3 - q1)) / count(*) AS iqr_outlier_pct
FROM filled f JOIN s ON f.category_id = s.category_id GROUP BY f.category_id
"""

def _positions(key: str = "category_id") -> str:
    return f"""
, pos AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY order_week) AS p,
         count(*) OVER (PARTITION BY {key}) AS n,
         avg(units_sold) OVER (PARTITION BY {key} ORDER BY order_week
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cmean,
         stddev_samp(units_sold) OVER (PARTITION BY {key} ORDER BY order_week
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS csd
  FROM filled
)
"""


_POSITIONS = _positions()

MAKE_FOLDS = FILLED_CTES + _POSITIONS + """
SELECT a.category_id, ((a.p - 104) // 4)::INTEGER AS fold_id, a.order_week AS train_end,
       b.order_week AS test_start, c.order_week AS test_end, a.p::INTEGER AS train_size
FROM pos a JOIN pos b ON a.category_id = b.category_id AND b.p = a.p + 1
           JOIN pos c ON a.category_id = c.category_id AND c.p = a.p + 4
WHERE a.p >= 104 AND (a.p - 104) % 4 = 0 AND a.p + 4 <= a.n AND (a.p - 104) // 4 < 8
"""


def _seasonal_lookup(key: str, anchor: str, week: str) -> str:
    """The latest value at or before one season before ``week``, else the anchor's mean."""
    return (f"coalesce((SELECT s.units_sold FROM pos s WHERE s.{key} = {anchor}.{key} "
            f"AND s.order_week <= {week} - INTERVAL 364 DAY "
            f"ORDER BY s.order_week DESC LIMIT 1), {anchor}.cmean)")


def _forecast(model: str) -> str:
    point = ("a.units_sold" if model == "naive" else
             _seasonal_lookup("category_id", "a", "a.order_week + INTERVAL (7 * k) DAY"))
    return FILLED_CTES + _POSITIONS + f"""
, f AS (
  SELECT a.category_id, k::INTEGER AS step, a.order_week + INTERVAL (7 * k) DAY AS week,
         {point} AS yhat, a.csd AS s
  FROM pos a, range(1, 5) r(k) WHERE a.p = a.n
)
SELECT category_id, step, week, yhat,
       CASE WHEN s IS NOT NULL THEN greatest(0, yhat - 1.282 * s) END AS yhat_lower,
       CASE WHEN s IS NOT NULL THEN yhat + 1.282 * s END AS yhat_upper
FROM f
"""


FORECAST_NAIVE = _forecast("naive")
FORECAST_SEASONAL_NAIVE = _forecast("seasonal_naive")


def _cv(series_ctes: str, key: str) -> str:
    """Baseline backtest CTEs (cv, summary, comparison, best, forecasts) over ``filled``."""
    return series_ctes + _positions(key) + f"""
, folds AS (
  SELECT {key}, ((p - 104) // 4)::INTEGER AS fold_id, p AS train_size, order_week AS train_end,
         units_sold AS last_value, cmean, csd
  FROM pos WHERE p >= 104 AND (p - 104) % 4 = 0 AND p + 4 <= n AND (p - 104) // 4 < 8
), steps AS (
  SELECT f.*, k, t.units_sold AS actual, t.order_week AS week,
         {_seasonal_lookup(key, "f", "f.train_end + INTERVAL (7 * k) DAY")} AS seasonal
  FROM folds f, range(1, 5) r(k), pos t
  WHERE t.{key} = f.{key} AND t.p = f.train_size + k
), scored AS (
  SELECT {key}, 'naive' AS model, fold_id, train_end, train_size, k, week, actual,
         last_value AS yhat FROM steps
  UNION ALL
  SELECT {key}, 'seasonal_naive', fold_id, train_end, train_size, k, week, actual,
         seasonal FROM steps
), cv AS (
  SELECT {key}, model, fold_id, train_end, min(week) AS test_start, max(week) AS test_end,
         train_size::INTEGER AS train_size,
         avg(CASE WHEN actual <> 0 THEN abs((actual - yhat) / actual) END) * 100 AS mape,
         avg(CASE WHEN abs(actual) + abs(yhat) <> 0
                  THEN abs(actual - yhat) / ((abs(actual) + abs(yhat)) / 2) END) * 100 AS smape,
         avg(abs(actual - yhat)) AS mae, sqrt(avg((actual - yhat) * (actual - yhat))) AS rmse,
         NULL::VARCHAR AS error
  FROM scored GROUP BY {key}, model, fold_id, train_end, train_size
), summary AS (
  SELECT {key}, model, avg(mape) AS mean_mape, median(mape) AS median_mape,
         avg(smape) AS mean_smape, avg(mae) AS mean_mae, avg(rmse) AS mean_rmse,
         count(mape) AS n_folds
  FROM cv GROUP BY {key}, model
), comparison AS (
  SELECT {key},
         round_even(max(median_mape) FILTER (WHERE model = 'naive'), 1) AS naive,
         round_even(max(median_mape) FILTER (WHERE model = 'seasonal_naive'), 1) AS seasonal_naive
  FROM summary GROUP BY {key}
), best AS (
  SELECT {key},
         CASE WHEN naive IS NOT NULL AND (seasonal_naive IS NULL OR naive <= seasonal_naive)
              THEN 'naive' ELSE 'seasonal_naive' END AS best_model,
         least(coalesce(naive, seasonal_naive), coalesce(seasonal_naive, naive)) AS score, naive
  FROM comparison WHERE naive IS NOT NULL OR seasonal_naive IS NOT NULL
), forecasts AS (
  SELECT a.{key}, b.best_model, k::INTEGER AS step, a.order_week + INTERVAL (7 * k) DAY AS week,
         CASE WHEN b.best_model = 'naive' THEN a.units_sold
              ELSE {_seasonal_lookup(key, "a", "a.order_week + INTERVAL (7 * k) DAY")} END AS yhat,
         a.csd AS s
  FROM pos a JOIN best b ON a.{key} = b.{key}, range(1, 5) r(k) WHERE a.p = a.n
), bounded AS (
  SELECT {key}, best_model, step, week, yhat,
         CASE WHEN s IS NOT NULL THEN greatest(0, yhat - 1.282 * s) END AS yhat_lower,
         CASE WHEN s IS NOT NULL THEN yhat + 1.282 * s END AS yhat_upper
  FROM forecasts
)
"""


CV_CTES = _cv(FILLED_CTES, "category_id")

CROSS_VALIDATE_BASELINES = CV_CTES + "SELECT * FROM cv"
SUMMARIZE_CV = CV_CTES + "SELECT * FROM summary"
MODEL_COMPARISON = CV_CTES + "SELECT * FROM comparison"
BEST_MODEL = CV_CTES + """
SELECT category_id, best_model, round_even(score, 1) AS best_mape,
       round_even(score - naive, 1) AS vs_naive,
       round_even((score - naive) * 100 / nullif(naive, 0), 1) AS vs_naive_pct
FROM best
"""

BEST_MODEL_FORECAST = CV_CTES + """
SELECT week, category_id, best_model, round_even(yhat, 1) AS forecast_units,
       round_even(yhat_lower, 1) AS lower_80, round_even(yhat_upper, 1) AS upper_80
FROM bounded ORDER BY category_id, week
"""

FORECAST_WHOLE_UNITS = CV_CTES + """
SELECT week, round_even(greatest(0, yhat), 0) AS forecast_units,
       round_even(greatest(0, yhat_lower), 0) AS lower_80,
       round_even(greatest(0, yhat_upper), 0) AS upper_80, category_id
FROM bounded ORDER BY category_id, week
"""

_STOCK = """
, stock AS (
  SELECT category_id, avg(units_sold) * 1.5 AS current_stock FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY order_week DESC) AS b
    FROM filled) WHERE b <= 4 GROUP BY category_id
), health AS (
  SELECT f.category_id, round_even(coalesce(s.current_stock, 0), 0)::BIGINT AS current_stock,
         round_even(f.total, 0)::BIGINT AS forecast_4w,
         CASE WHEN f.total > coalesce(s.current_stock, 0) THEN 'STOCK-OUT RISK'
              WHEN coalesce(s.current_stock, 0) > 3 * f.total THEN 'OVERSTOCK RISK'
              ELSE 'OK' END AS flag
  FROM (SELECT category_id, sum(round_even(greatest(0, yhat), 0)) AS total FROM bounded
        GROUP BY category_id) f
  LEFT JOIN stock s ON f.category_id = s.category_id
)
"""

INVENTORY_HEALTH = CV_CTES + _STOCK + """
SELECT category_id, current_stock, forecast_4w, forecast_4w - current_stock AS gap, flag
FROM health
"""

DAYS_OF_COVER = CV_CTES + _STOCK + """
SELECT category_id, current_stock, forecast_4w,
       current_stock / (nullif(forecast_4w, 0) / 28.0) AS days_of_cover
FROM health ORDER BY days_of_cover ASC NULLS LAST, category_id
"""

SHORTFALL_SUMMARY = CV_CTES + _STOCK + """
SELECT coalesce(sum(forecast_4w), 0)::BIGINT AS total_forecast,
       coalesce(sum(current_stock), 0)::BIGINT AS total_stock,
       coalesce(sum(forecast_4w - current_stock), 0)::BIGINT AS total_gap
FROM health
"""

_PRODUCT_SERIES = WAREHOUSE_CTES + """
, weekly AS (
  SELECT order_week, product_id, coalesce(sum(quantity), 0)::DOUBLE AS units_sold
  FROM fct WHERE product_id IS NOT NULL GROUP BY order_week, product_id
), spans AS (
  SELECT product_id, min(order_week) AS f, max(order_week) AS l FROM weekly GROUP BY product_id
), grid AS (
  SELECT product_id, unnest(generate_series(f, l, INTERVAL 7 DAY)) AS order_week FROM spans
), filled AS (
  SELECT g.order_week, g.product_id, coalesce(w.units_sold, 0) AS units_sold
  FROM grid g LEFT JOIN weekly w ON g.product_id = w.product_id AND g.order_week = w.order_week
)
"""

PRODUCT_BASELINE_BACKTEST = _cv(_PRODUCT_SERIES, "product_id") + "SELECT * FROM cv"

_FEED_CATEGORY_SERIES = WAREHOUSE_CTES + f"""
, agg AS ({AGG_WEEKLY_ORDERS_SELECT}),
weekly AS (
  SELECT category_id, order_week, coalesce(sum(units_sold::DOUBLE), 0) AS units_sold
  FROM agg WHERE category_id IS NOT NULL AND order_week IS NOT NULL
  GROUP BY category_id, order_week
), spans AS (
  SELECT category_id, min(order_week) AS f, max(order_week) AS l FROM weekly GROUP BY category_id
), grid AS (
  SELECT category_id, unnest(generate_series(f, l, INTERVAL 7 DAY)) AS order_week FROM spans
), filled AS (
  SELECT g.order_week, g.category_id, coalesce(w.units_sold, 0) AS units_sold
  FROM grid g LEFT JOIN weekly w ON g.category_id = w.category_id AND g.order_week = w.order_week
)
"""

FEED_CATEGORY_BACKTEST = _cv(_FEED_CATEGORY_SERIES, "category_id") + "SELECT * FROM cv"

HOLDOUT_SPLIT = FILLED_CTES + """
SELECT *, CASE WHEN row_number() OVER (PARTITION BY category_id ORDER BY order_week DESC) <= 8
               THEN 'test' ELSE 'train' END AS split
FROM filled
"""

HOLDOUT_ACCURACY = FILLED_CTES + _POSITIONS + """
, anchor AS (SELECT category_id, units_sold AS yhat, p FROM pos WHERE n > 8 AND p = n - 8)
SELECT a.category_id,
       round_even(avg(CASE WHEN t.units_sold <> 0
                           THEN abs((t.units_sold - a.yhat) / t.units_sold) END) * 100, 1) AS mape,
       round_even(avg(t.units_sold), 0) AS avg_actual, round_even(avg(a.yhat), 0) AS avg_forecast
FROM anchor a JOIN pos t ON t.category_id = a.category_id AND t.p > a.p
GROUP BY a.category_id
"""

ESTIMATE_STOCK = FILLED_CTES + """
SELECT category_id, avg(units_sold) * 1.5 AS current_stock FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY order_week DESC) AS b FROM filled
) WHERE b <= 4 GROUP BY category_id
"""

LATEST_STOCK_COUNTS = """
SELECT category_id, units_on_hand, counted_at, count_id FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id
         ORDER BY counted_at DESC, recorded_at DESC, count_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM stock_counts
        WHERE units_on_hand IS NOT NULL AND counted_at <= TIMESTAMP '2022-01-31 23:59:59')
) WHERE rn = 1
"""

# The streamed fact ends equal to the merged fact; the streamed weekly aggregate is the
# weekly aggregate of that fact.
STREAM_FACT_UPSERT = FACT_INCREMENTAL_MERGE
STREAM_WEEKLY_ORDERS = (f"WITH fct AS ({FACT_INCREMENTAL_MERGE}), "
                        f"dim_product AS ({DIM_PRODUCT_SELECT})" + AGG_WEEKLY_ORDERS_SELECT)

INGEST_RAW_FEED = "SELECT * FROM order_item_feed"

FUTURE_ORDERS = WAREHOUSE_CTES + """
SELECT order_item_id, order_id, order_date FROM fct WHERE order_date > current_date
ORDER BY order_date DESC, order_item_id ASC NULLS LAST LIMIT 10
"""

BUILD_STAR_SCHEMA = _MODELS_CTES + f"""
, scorecard AS ({SCORECARD_SELECT}), agg AS ({AGG_WEEKLY_ORDERS_SELECT})
SELECT 'stg_orders' AS model, 'view' AS kind, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'stg_products', 'view', (SELECT count(*) FROM stg_products)
UNION ALL SELECT 'stg_customers', 'view', (SELECT count(*) FROM stg_customers)
UNION ALL SELECT 'dim_date', 'table', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'dim_product', 'table', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_customer', 'table', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'fct_orders', 'table', (SELECT count(*) FROM fct)
UNION ALL SELECT 'agg_weekly_orders', 'table', (SELECT count(*) FROM agg)
UNION ALL SELECT 'agg_shipping_scorecard', 'table', (SELECT count(*) FROM scorecard)
"""
