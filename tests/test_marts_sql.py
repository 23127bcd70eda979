"""Dimensions and facts against SQL run in DuckDB over the parsed lines and staged feeds."""

from __future__ import annotations

import os

import duckdb
import pytest

from martforge import jobs
from martforge.plans.reference_sql import reference_statements
from martforge.sources.tables import RAW_TABLES
from tests.test_reference_sql import as_rows

STAGE_TRANSACTIONS = """
WITH lines AS (
  SELECT *, 'A' AS client_id FROM xml_lines UNION ALL SELECT *, 'C' FROM json_lines
), keyed AS (
  SELECT * FROM lines WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, transaction_id, customer_id, order_id, sku, quantity, unit_price
                               ORDER BY _loaded_at, _source_file, record_pos, item_pos) AS rn
  FROM keyed
)
SELECT transaction_id, customer_id, email, first_name, last_name, order_id, order_date, payment_method,
       payment_amount, sku, quantity, unit_price, client_id, _source_file, _loaded_at
FROM ranked WHERE rn = 1
"""

DIM_CLIENT = """
SELECT * FROM (VALUES (1, 'A', 'Client A', true), (2, 'B', 'Client B', false), (3, 'C', 'Client C', true))
  t(client_key, client_id, client_name, is_active)
"""

DIM_CUSTOMER = """
SELECT CAST(row_number() OVER (ORDER BY s.client_id, s.customer_id NULLS LAST) AS BIGINT) AS customer_key,
       s.customer_id, CAST(c.client_key AS BIGINT) AS client_key, s.first_name, s.last_name,
       s.first_name || ' ' || s.last_name AS full_name, s.email,
       CASE WHEN s.client_id = 'A' AND s.loyalty_tier NOT IN ('PLATINUM', 'GOLD', 'SILVER', 'BRONZE') THEN 'UNKNOWN'
            ELSE s.loyalty_tier END AS loyalty_tier,
       s.signup_source, s.is_active, s.is_email_valid
FROM stage_customers s JOIN dim_client c USING (client_id)
UNION ALL
SELECT -1, 'UNKNOWN', 1, 'Unknown', 'Customer', 'Unknown Customer', 'unknown@unknown.com', 'UNKNOWN', 'UNMATCHED', false, false
"""

DIM_PRODUCT = """
SELECT CAST(row_number() OVER (ORDER BY s.client_id, s.sku NULLS LAST) AS BIGINT) AS product_key,
       s.sku, CAST(c.client_key AS BIGINT) AS client_key, s.product_name, s.category, s.unit_price, s.currency,
       s.is_active, s.is_price_valid
FROM stage_products s JOIN dim_client c USING (client_id)
UNION ALL
SELECT -1, 'UNKNOWN', 1, 'Unknown Product', 'UNMATCHED', 0.00, 'USD', false, false
"""

FACT_ORDERS = """
WITH base AS (
  SELECT t.*, c.client_key,
         CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(o.order_date AS DATE) END AS odate
  FROM stage_transactions t
  JOIN dim_client c USING (client_id)
  LEFT JOIN stage_orders o ON o.client_id = t.client_id AND o.order_id = t.order_id
)
SELECT b.transaction_id, b.order_id, CAST(b.client_key AS BIGINT) AS client_key,
       coalesce(dc.customer_key, -1) AS customer_key, coalesce(dp.product_key, -1) AS product_key,
       CASE WHEN b.odate BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
            THEN CAST(strftime(b.odate, '%Y%m%d') AS INTEGER) ELSE -1 END AS date_key,
       CAST(CASE b.payment_method WHEN 'BankTransfer' THEN 1 WHEN 'CreditCard' THEN 2 WHEN 'PayPal' THEN 3
            WHEN 'Unknown' THEN 4 ELSE 4 END AS BIGINT) AS payment_type_key,
       abs(b.quantity) AS quantity, abs(b.unit_price) AS unit_price,
       CAST(abs(coalesce(b.quantity * b.unit_price, 0)) AS DECIMAL(38, 2)) AS line_total,
       abs(b.payment_amount) AS payment_amount, coalesce(b.payment_method, 'Unknown') AS payment_method,
       b.sku, b.customer_id, b.first_name, b.last_name, b.email,
       coalesce(dc.customer_key, -1) = -1 AS unmatched_customer,
       coalesce(dp.product_key, -1) = -1 AS unmatched_product,
       NOT coalesce(b.odate BETWEEN DATE '2025-11-01' AND DATE '2025-12-31', false) AS unmatched_date,
       b._source_file, b._loaded_at, b.unit_price AS signed_unit_price
FROM base b
LEFT JOIN dim_customer dc ON dc.client_key = b.client_key AND dc.customer_id = b.customer_id
LEFT JOIN dim_product dp ON dp.client_key = b.client_key AND dp.sku = b.sku
"""

FACT_TRANSACTIONS = """
WITH agg AS (
  SELECT t.transaction_id, t.order_id, t.client_id, t.customer_id, t.payment_method, o.order_status,
         o.order_date, max(o.channel) AS order_channel, count(DISTINCT t.order_id) AS order_count,
         count(*) AS item_count, sum(t.quantity) AS total_quantity,
         CAST(abs(sum(coalesce(t.quantity * t.unit_price, 0))) AS DECIMAL(38, 2)) AS total_line_amount,
         abs(max(t.payment_amount)) AS payment_amount, max(t._source_file) AS source_file,
         max(t._loaded_at) AS loaded_at
  FROM stage_transactions t
  LEFT JOIN stage_orders o ON o.client_id = t.client_id AND o.order_id = t.order_id
  GROUP BY t.transaction_id, t.order_id, t.client_id, t.customer_id, t.payment_method, o.order_status,
           o.order_date, o.channel
), dated AS (
  SELECT a.*, c.client_key,
         CASE WHEN regexp_full_match(a.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(a.order_date AS DATE) END AS odate
  FROM agg a JOIN dim_client c USING (client_id)
)
SELECT d.transaction_id, d.order_id, CAST(d.client_key AS BIGINT) AS client_key,
       coalesce(dc.customer_key, -1) AS customer_key,
       CASE WHEN d.odate BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
            THEN CAST(strftime(d.odate, '%Y%m%d') AS INTEGER) ELSE -1 END AS date_key,
       CAST(CASE d.payment_method WHEN 'BankTransfer' THEN 1 WHEN 'CreditCard' THEN 2 WHEN 'PayPal' THEN 3
            ELSE 4 END AS BIGINT) AS payment_type_key,
       coalesce(d.order_status, 'Unknown') AS order_status, coalesce(d.order_channel, 'Unknown') AS order_channel,
       d.order_count, d.item_count, d.total_quantity, d.total_line_amount, d.payment_amount,
       coalesce(dc.customer_key, -1) = -1 AS unmatched_customer,
       NOT coalesce(d.odate BETWEEN DATE '2025-11-01' AND DATE '2025-12-31', false) AS unmatched_date,
       d.source_file, d.loaded_at
FROM dated d
LEFT JOIN dim_customer dc ON dc.client_key = d.client_key AND dc.customer_id = d.customer_id
"""


@pytest.fixture(scope="module")
def duck(spark, medium_dir):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(medium_dir, name + '.parquet')}')")
    statements = reference_statements()
    for name in ("stage_customers", "stage_orders", "stage_products", "stage_payments"):
        con.execute(f"CREATE TABLE {name} AS {statements[name]}")
    xml = jobs.parse_xml_transactions(spark, medium_dir).drop("description").toPandas()
    js = jobs.parse_json_transactions(spark, medium_dir).toPandas()
    con.register("xml_pd", xml)
    con.register("json_pd", js)
    for table, frame, docs in (("xml_lines", "xml_pd", "a_transaction_docs"), ("json_lines", "json_pd", "c_transaction_docs")):
        con.execute(f"CREATE TABLE {table} AS SELECT f.*, d._loaded_at FROM {frame} f JOIN {docs} d USING (_source_file)")
    for name, sql in (("stage_transactions", STAGE_TRANSACTIONS), ("dim_client", DIM_CLIENT),
                      ("dim_customer", DIM_CUSTOMER), ("dim_product", DIM_PRODUCT)):
        con.execute(f"CREATE TABLE {name} AS {sql}")
    return con


@pytest.mark.parametrize("name,sql", [
    ("stage_transactions", "SELECT * FROM stage_transactions"),
    ("build_dim_customer", "SELECT * FROM dim_customer"),
    ("build_dim_product", "SELECT * FROM dim_product"),
    ("build_fact_orders", f"SELECT * EXCLUDE (signed_unit_price) FROM ({FACT_ORDERS})"),
    ("build_fact_transactions", FACT_TRANSACTIONS),
])
def test_marts_match_sql(spark, duck, medium_dir, name, sql):
    result = duck.execute(sql)
    cols = [d[0] for d in result.description]
    expected = result.fetchall()
    got = getattr(jobs, name)(spark, medium_dir).select(*cols).collect()
    assert as_rows(got) == as_rows(expected)


REPORTS = {
    "revenue_by_month": """
        SELECT year(d) AS year, month(d) AS month, strftime(d, '%B') AS month_name,
               CAST(sum(f.line_total) AS DECIMAL(38, 2)) AS revenue, count(*) AS line_count
        FROM (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d FROM fact_orders WHERE date_key <> -1) f
        WHERE NOT coalesce(f.signed_unit_price < 0, false)
        GROUP BY ALL""",
    "revenue_by_client": """
        SELECT c.client_id, c.client_name, CAST(sum(f.line_total) AS DECIMAL(38, 2)) AS revenue,
               count(*) AS line_count, count(DISTINCT f.product_key) AS product_count
        FROM fact_orders f
        JOIN dim_product p ON p.product_key = f.product_key JOIN dim_client c ON c.client_key = f.client_key
        WHERE f.product_key <> -1 AND p.is_price_valid AND NOT coalesce(f.signed_unit_price < 0, false)
        GROUP BY ALL""",
    "top_customers": """
        WITH g AS (
          SELECT c.full_name, k.client_name, sum(f.line_total) AS revenue, count(DISTINCT f.order_id) AS order_count
          FROM fact_orders f JOIN dim_customer c ON c.customer_key = f.customer_key
          JOIN dim_client k ON k.client_key = c.client_key
          WHERE f.customer_key <> -1 AND NOT coalesce(f.signed_unit_price < 0, false)
          GROUP BY ALL)
        SELECT CAST(row_number() OVER (ORDER BY revenue DESC, full_name NULLS LAST, client_name) AS INTEGER) AS rank_no,
               full_name, client_name, CAST(revenue AS DECIMAL(38, 2)) AS revenue, order_count
        FROM g ORDER BY rank_no LIMIT 10""",
    "monthly_volume": """
        WITH t AS (SELECT year(d) AS year, month(d) AS month, count(DISTINCT (client_key, transaction_id)) AS transaction_count,
                          count(DISTINCT (client_key, order_id)) FILTER (WHERE order_id IS NOT NULL) AS order_count
                   FROM (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d FROM fact_transactions WHERE date_key <> -1)
                   GROUP BY ALL),
             r AS (SELECT year(d) AS year, month(d) AS month, sum(line_total) AS revenue
                   FROM (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d FROM fact_orders WHERE date_key <> -1)
                   GROUP BY ALL)
        SELECT coalesce(t.year, r.year) AS year, coalesce(t.month, r.month) AS month,
               coalesce(transaction_count, 0) AS transaction_count, coalesce(order_count, 0) AS order_count,
               CAST(coalesce(revenue, 0) AS DECIMAL(38, 2)) AS revenue
        FROM t FULL JOIN r ON t.year = r.year AND t.month = r.month""",
    "daily_client_revenue": """
        WITH days AS (SELECT CAST(d AS DATE) AS full_date FROM generate_series(DATE '2025-11-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)),
             grid AS (SELECT CAST(client_key AS BIGINT) AS client_key, full_date FROM dim_client, days WHERE is_active),
             r AS (SELECT client_key, date_key, sum(line_total) AS revenue, count(*) AS line_count
                   FROM fact_orders WHERE date_key <> -1 GROUP BY ALL)
        SELECT g.client_key, g.full_date, CAST(coalesce(r.revenue, 0) AS DECIMAL(38, 2)) AS revenue,
               coalesce(r.line_count, 0) AS line_count
        FROM grid g LEFT JOIN r ON r.client_key = g.client_key
          AND r.date_key = CAST(strftime(g.full_date, '%Y%m%d') AS INTEGER)""",
    "average_order_value": """
        SELECT c.client_name, count(*) AS order_count, CAST(sum(t.total_line_amount) AS DECIMAL(38, 2)) AS revenue,
               CAST(round(sum(t.total_line_amount) / count(*), 2) AS DECIMAL(38, 2)) AS avg_order_value
        FROM fact_transactions t JOIN dim_client c ON c.client_key = t.client_key
        WHERE t.order_status = 'COMPLETED' AND NOT t.unmatched_customer AND NOT t.unmatched_date
        GROUP BY ALL""",
    "unmatched_summary": """
        SELECT client_key, count(*) AS line_count, count(*) FILTER (WHERE unmatched_customer) AS unmatched_customer,
               count(*) FILTER (WHERE unmatched_product) AS unmatched_product,
               count(*) FILTER (WHERE unmatched_date) AS unmatched_date,
               count(*) FILTER (WHERE NOT (unmatched_customer OR unmatched_product OR unmatched_date)) AS fully_matched
        FROM fact_orders GROUP BY client_key""",
    "product_coverage": """
        SELECT count(*) AS total_items, count(*) FILTER (WHERE NOT unmatched_product) AS matched_products,
               count(*) FILTER (WHERE unmatched_product) AS missing_products,
               CAST(round(100.0 * count(*) FILTER (WHERE NOT unmatched_product) / nullif(count(*), 0), 1) AS DECIMAL(5, 1)) AS match_pct
        FROM fact_orders""",
    "reconcile_grains": """
        WITH h AS (SELECT client_key, transaction_id, sum(total_line_amount) AS header_total FROM fact_transactions GROUP BY ALL),
             l AS (SELECT client_key, transaction_id, sum(line_total) AS line_sum FROM fact_orders GROUP BY ALL)
        SELECT coalesce(h.client_key, l.client_key) AS client_key, coalesce(h.transaction_id, l.transaction_id) AS transaction_id,
               CAST(coalesce(header_total, 0) AS DECIMAL(38, 2)) AS header_total,
               CAST(coalesce(line_sum, 0) AS DECIMAL(38, 2)) AS line_sum,
               CAST(coalesce(line_sum, 0) - coalesce(header_total, 0) AS DECIMAL(38, 2)) AS difference
        FROM h FULL JOIN l ON h.client_key = l.client_key AND h.transaction_id = l.transaction_id
        WHERE h.client_key IS NULL OR l.client_key IS NULL OR coalesce(header_total, 0) <> coalesce(line_sum, 0)""",
    "pivot_revenue_by_method": """
        SELECT f.client_key,
               CAST(sum(CASE WHEN p.m = 'BankTransfer' THEN f.line_total ELSE 0 END) AS DECIMAL(38, 2)) AS BankTransfer,
               CAST(sum(CASE WHEN p.m = 'CreditCard' THEN f.line_total ELSE 0 END) AS DECIMAL(38, 2)) AS CreditCard,
               CAST(sum(CASE WHEN p.m = 'PayPal' THEN f.line_total ELSE 0 END) AS DECIMAL(38, 2)) AS PayPal,
               CAST(sum(CASE WHEN p.m = 'Unknown' THEN f.line_total ELSE 0 END) AS DECIMAL(38, 2)) AS Unknown
        FROM fact_orders f JOIN (VALUES (1, 'BankTransfer'), (2, 'CreditCard'), (3, 'PayPal'), (4, 'Unknown')) p(k, m)
          ON p.k = f.payment_type_key
        GROUP BY f.client_key""",
    "average_unit_price": """
        SELECT client_key, product_key, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
               CAST(sum(line_total) AS DECIMAL(38, 2)) AS revenue,
               CASE WHEN coalesce(sum(quantity), 0) = 0 THEN NULL
                    ELSE CAST(sum(line_total) AS DOUBLE) / sum(quantity) END AS avg_price
        FROM fact_orders WHERE product_key <> -1 GROUP BY ALL""",
    "order_value_histogram": """
        SELECT CAST(CASE WHEN total_line_amount < 0 THEN 0 WHEN total_line_amount >= 1000 THEN 11
                         ELSE floor(total_line_amount / 100) + 1 END AS BIGINT) AS bucket, count(*) AS n_headers
        FROM fact_transactions WHERE total_line_amount IS NOT NULL GROUP BY 1""",
    "check_unique": """
        SELECT transaction_id, count(*) AS n_records FROM fact_transactions
        WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1""",
    "check_not_null": "SELECT client_key, transaction_id, customer_key FROM fact_transactions WHERE order_id IS NULL",
    "check_expression_is_true": """
        SELECT client_key, transaction_id, payment_amount, total_line_amount FROM fact_transactions
        WHERE payment_amount <> total_line_amount""",
    "orders_without_transactions": """
        SELECT client_id, order_id, customer_id, order_date, order_status FROM stage_orders o
        WHERE NOT EXISTS (SELECT 1 FROM stage_transactions t WHERE t.client_id = o.client_id AND t.order_id = o.order_id)""",
    "check_not_empty_string": """
        SELECT client_id, transaction_id, order_id, sku, payment_method FROM stage_transactions
        WHERE trim(payment_method) = ''""",
    "check_line_price_matches_catalogue": """
        SELECT f.client_key, f.transaction_id, f.sku, f.unit_price, p.unit_price AS catalogue_price
        FROM fact_orders f JOIN dim_product p ON p.product_key = f.product_key
        WHERE f.product_key <> -1 AND f.unit_price <> p.unit_price""",
    "customer_lifetime_summary": """
        WITH t AS (SELECT customer_key, count(DISTINCT transaction_id) AS transaction_count,
                          min(CASE WHEN date_key <> -1 THEN strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE END) AS first_order_date,
                          max(CASE WHEN date_key <> -1 THEN strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE END) AS last_order_date
                   FROM fact_transactions GROUP BY 1),
             r AS (SELECT customer_key, sum(line_total) AS revenue FROM fact_orders GROUP BY 1)
        SELECT c.customer_key, c.client_key, c.customer_id, coalesce(t.transaction_count, 0) AS transaction_count,
               t.first_order_date, t.last_order_date, CAST(coalesce(r.revenue, 0) AS DECIMAL(38, 2)) AS revenue
        FROM dim_customer c LEFT JOIN t USING (customer_key) LEFT JOIN r USING (customer_key)
        WHERE c.customer_key <> -1""",
    "build_daily_customer_summary": """
        SELECT client_key, customer_key, date_key, CAST(sum(total_line_amount) AS DECIMAL(38, 2)) AS total_spend,
               count(DISTINCT order_id) AS order_count, CAST(sum(item_count) AS BIGINT) AS item_count
        FROM fact_transactions GROUP BY ALL""",
    "build_fact_payments": """
        SELECT p.payment_id, p.order_id, CAST(3 AS BIGINT) AS client_key, coalesce(c.customer_key, -1) AS customer_key,
               CASE WHEN try_cast(o.order_date AS DATE) BETWEEN DATE '2025-11-01' AND DATE '2025-12-31'
                    THEN CAST(replace(o.order_date, '-', '') AS INTEGER) ELSE -1 END AS date_key,
               CAST(CASE p.payment_method WHEN 'BankTransfer' THEN 1 WHEN 'CreditCard' THEN 2 WHEN 'PayPal' THEN 3
                    ELSE 4 END AS BIGINT) AS payment_type_key,
               p.amount, p.currency, p.status, p.has_negative_amt, o.order_id IS NULL AS unmatched_order
        FROM stage_payments p
        LEFT JOIN stage_orders o ON o.client_id = 'C' AND o.order_id = p.order_id
        LEFT JOIN dim_customer c ON c.client_key = 3 AND c.customer_id = o.customer_id""",
    "customer_cohort_retention": """
        WITH bought AS (SELECT DISTINCT client_key, customer_key,
                               CAST(date_trunc('week', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS week
                        FROM fact_transactions WHERE NOT unmatched_customer AND NOT unmatched_date),
             cohort AS (SELECT client_key, customer_key, min(week) AS cohort_week FROM bought GROUP BY ALL),
             sizes AS (SELECT client_key, cohort_week, count(*) AS cohort_size FROM cohort GROUP BY ALL)
        SELECT client_key, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
               count(*) AS active_customers, count(*) / cohort_size AS retention
        FROM bought JOIN cohort USING (client_key, customer_key) JOIN sizes USING (client_key, cohort_week)
        GROUP BY client_key, cohort_week, week, cohort_size""",
    "buyers_by_loyalty_tier": """
        SELECT f.client_key, f.date_key // 10000 AS year, f.date_key // 100 % 100 AS month,
               count(DISTINCT CASE WHEN loyalty_tier = 'PLATINUM' THEN customer_key END) AS platinum,
               count(DISTINCT CASE WHEN loyalty_tier = 'GOLD' THEN customer_key END) AS gold,
               count(DISTINCT CASE WHEN loyalty_tier = 'SILVER' THEN customer_key END) AS silver,
               count(DISTINCT CASE WHEN loyalty_tier = 'BRONZE' THEN customer_key END) AS bronze,
               count(DISTINCT CASE WHEN loyalty_tier = 'UNKNOWN' THEN customer_key END) AS unknown
        FROM fact_transactions f JOIN dim_customer c USING (customer_key)
        WHERE NOT unmatched_customer AND NOT unmatched_date GROUP BY ALL""",
    "products_bought_together": """
        WITH held AS (SELECT DISTINCT client_id, transaction_id, sku FROM stage_transactions WHERE trim(sku) <> ''),
             singles AS (SELECT client_id, sku, count(*) AS n FROM held GROUP BY ALL),
             totals AS (SELECT client_id, count(DISTINCT transaction_id) AS n FROM held GROUP BY ALL),
             pairs AS (SELECT a.client_id, a.sku AS sku_a, b.sku AS sku_b, count(*) AS n
                       FROM held a JOIN held b USING (client_id, transaction_id) WHERE a.sku < b.sku GROUP BY ALL)
        SELECT client_id, sku_a, sku_b, p.n AS baskets_both, a.n AS baskets_a, b.n AS baskets_b,
               p.n::DOUBLE * t.n / (a.n::DOUBLE * b.n) AS lift
        FROM pairs p JOIN totals t USING (client_id) JOIN singles a ON a.client_id = p.client_id AND a.sku = sku_a
        JOIN singles b ON b.client_id = p.client_id AND b.sku = sku_b""",
}


@pytest.fixture(scope="module")
def duck_marts(duck):
    duck.execute(f"CREATE TABLE fact_orders AS {FACT_ORDERS}")
    duck.execute(f"CREATE TABLE fact_transactions AS {FACT_TRANSACTIONS}")
    return duck


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, duck_marts, medium_dir, name):
    result = duck_marts.execute(REPORTS[name])
    cols = [d[0] for d in result.description]
    expected = result.fetchall()
    got = getattr(jobs, name)(spark, medium_dir)
    assert got.columns == cols
    assert as_rows(got.collect()) == as_rows(expected)
