"""The core queries restated in DuckDB SQL, over the raw tables registered as
views under their own names. They restate cleaning, the rules, the Silver fold and Gold in a
different engine and are used to test the Spark jobs (DuckDB has no initcap and reads dates
differently, so both are spelled out)."""

from __future__ import annotations


def _title(x: str) -> str:
    return f"array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def _date(x: str) -> str:
    lead = r"^\s*"
    return (f"CASE WHEN regexp_matches({x}, '{lead}\\d{{4}}(-\\d{{1,2}}(-\\d{{1,2}}([ T].*)?)?)?\\s*$') THEN "
            f"try(make_date(CAST(regexp_extract({x}, '{lead}(\\d{{4}})', 1) AS INTEGER), "
            f"COALESCE(CAST(NULLIF(regexp_extract({x}, '{lead}\\d{{4}}-(\\d{{1,2}})', 1), '') AS INTEGER), 1), "
            f"COALESCE(CAST(NULLIF(regexp_extract({x}, '{lead}\\d{{4}}-\\d{{1,2}}-(\\d{{1,2}})', 1), '') AS INTEGER), 1))) END")


# The e-mail rule; '$' also matches before one final line terminator, as in Java.
EMAIL_RULE = r"regexp_matches(email, '^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\n?$')"

CUSTOMER_COLS = "customer_id, customer_name, email, city, state, signup_date, segment"
PRODUCT_COLS = "product_id, product_name, category, brand, cost_price, list_price"
ORDER_COLS = "order_id, customer_id, order_date, order_status, sales_channel"
ITEM_COLS = "order_item_id, order_id, product_id, quantity, unit_price, discount_pct"
LINEAGE_COLS = "batch_seq, ingested_at, source_file, batch_id"


def _tie(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


def _newest(src: str, key: str, cols: str, part: str = "") -> str:
    keys = f"{key}{', ' + part if part else ''}"
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY batch_seq DESC, "
            f"ingested_at DESC, {_tie(cols)}, source_file ASC NULLS FIRST, batch_id ASC NULLS FIRST) AS rn "
            f"FROM {src}) WHERE rn = 1")


# Cleaned and validated rows of every entity, then the set-based fold, as common table expressions.
SILVER_CTES = f"""
ids AS (SELECT batch_seq, batch_id FROM deliveries),
c_clean AS (
  SELECT r.customer_id, trim(r.customer_name) AS customer_name, lower(trim(r.email)) AS email,
         trim(r.city) AS city, trim(r.state) AS state, {_date('r.signup_date')} AS signup_date,
         {_title('trim(r.segment)')} AS segment, r.batch_seq, CAST(r.landed_at AS TIMESTAMP) AS ingested_at,
         r.source_file, ids.batch_id, r.signup_date AS signup_date_raw
  FROM raw_customers r LEFT JOIN ids USING (batch_seq)),
c_valid AS (SELECT * FROM c_clean WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL
            AND {EMAIL_RULE} AND signup_date_raw IS NOT NULL AND signup_date IS NOT NULL),
p_clean AS (
  SELECT r.product_id, trim(r.product_name) AS product_name, trim(r.category) AS category, trim(r.brand) AS brand,
         r.cost_price, r.list_price, r.batch_seq, CAST(r.landed_at AS TIMESTAMP) AS ingested_at, r.source_file, ids.batch_id
  FROM raw_products r LEFT JOIN ids USING (batch_seq)),
p_valid AS (SELECT * FROM p_clean WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
            AND cost_price IS NOT NULL AND list_price IS NOT NULL AND cost_price > 0 AND list_price > 0),
o_clean AS (
  SELECT r.order_id, r.customer_id, {_date('r.order_date')} AS order_date,
         CASE WHEN lower(trim(r.order_status)) = 'complete' THEN 'Completed' ELSE {_title('trim(r.order_status)')} END AS order_status,
         {_title('trim(r.sales_channel)')} AS sales_channel, r.batch_seq, CAST(r.landed_at AS TIMESTAMP) AS ingested_at,
         r.source_file, ids.batch_id, r.order_date AS order_date_raw
  FROM raw_orders r LEFT JOIN ids USING (batch_seq)),
o_valid AS (SELECT * FROM o_clean WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
            AND sales_channel IS NOT NULL AND order_date_raw IS NOT NULL AND order_date IS NOT NULL),
i_clean AS (
  SELECT r.order_item_id, r.order_id, r.product_id, r.quantity, r.unit_price, r.discount_pct, r.batch_seq,
         CAST(r.landed_at AS TIMESTAMP) AS ingested_at, r.source_file, ids.batch_id
  FROM raw_order_items r LEFT JOIN ids USING (batch_seq)),
i_valid AS (SELECT * FROM i_clean WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
            AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_pct IS NOT NULL AND quantity > 0
            AND discount_pct >= 0 AND discount_pct <= 100 AND unit_price > 0),
silver_customers AS (SELECT {CUSTOMER_COLS}, {LINEAGE_COLS} FROM ({_newest('c_valid', 'customer_id', CUSTOMER_COLS)})),
silver_products AS (SELECT {PRODUCT_COLS}, {LINEAGE_COLS} FROM ({_newest('p_valid', 'product_id', PRODUCT_COLS)})),
c_from AS (SELECT customer_id, min(batch_seq) AS customer_from FROM c_valid GROUP BY customer_id),
p_from AS (SELECT product_id, min(batch_seq) AS product_from FROM p_valid GROUP BY product_id),
o_ver AS (SELECT *, lead(batch_seq) OVER (PARTITION BY order_id ORDER BY batch_seq) - 1 AS until_seq
          FROM ({_newest('o_valid', 'order_id', ORDER_COLS, 'batch_seq')})),
o_fold AS (SELECT v.*, CASE WHEN f.customer_from IS NOT NULL
                              AND greatest(v.batch_seq, f.customer_from) <= coalesce(v.until_seq, 2147483647)
                            THEN greatest(v.batch_seq, f.customer_from) END AS accepted_seq,
                  (v.until_seq IS NULL AND f.customer_from IS NOT NULL) AS accepted_now
           FROM o_ver v LEFT JOIN c_from f USING (customer_id)),
silver_orders AS (SELECT {ORDER_COLS}, {LINEAGE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_seq DESC) AS rn FROM o_fold
    WHERE accepted_seq IS NOT NULL) WHERE rn = 1),
i_ver AS (SELECT *, lead(batch_seq) OVER (PARTITION BY order_item_id ORDER BY batch_seq) - 1 AS until_seq
          FROM ({_newest('i_valid', 'order_item_id', ITEM_COLS, 'batch_seq')})),
o_windows AS (SELECT order_id, accepted_seq AS order_from, until_seq AS order_until FROM o_fold WHERE accepted_seq IS NOT NULL),
i_fold AS (
  SELECT v.order_item_id, v.batch_seq,
         min(CASE WHEN p.product_from IS NOT NULL AND w.order_from IS NOT NULL
                   AND greatest(v.batch_seq, p.product_from, w.order_from)
                       <= least(coalesce(v.until_seq, 2147483647), coalesce(w.order_until, 2147483647))
                  THEN greatest(v.batch_seq, p.product_from, w.order_from) END) AS accepted_seq
  FROM i_ver v LEFT JOIN p_from p USING (product_id) LEFT JOIN o_windows w USING (order_id)
  GROUP BY v.order_item_id, v.batch_seq),
silver_order_items AS (SELECT {ITEM_COLS}, {LINEAGE_COLS} FROM (
    SELECT v.*, row_number() OVER (PARTITION BY v.order_item_id ORDER BY v.batch_seq DESC) AS rn
    FROM i_ver v JOIN i_fold f USING (order_item_id, batch_seq) WHERE f.accepted_seq IS NOT NULL) WHERE rn = 1),
detail AS (
  SELECT i.product_id, o.customer_id, i.order_id, i.order_item_id, i.quantity, i.unit_price, i.discount_pct,
         o.order_date, o.order_status, o.sales_channel, c.customer_name, c.segment, c.city, c.state,
         p.product_name, p.category, p.brand, p.cost_price, strftime(o.order_date, '%Y-%m') AS order_month,
         CAST(i.quantity * i.unit_price AS DECIMAL(18,4)) AS gross_sales,
         CAST(CAST(i.quantity * i.unit_price AS DECIMAL(18,4)) * i.discount_pct * 0.01 AS DECIMAL(18,4)) AS discount_amount
  FROM silver_order_items i JOIN silver_orders o USING (order_id) JOIN silver_customers c ON o.customer_id = c.customer_id
  JOIN silver_products p ON i.product_id = p.product_id
  WHERE o.order_status <> 'Cancelled'),
gold_sales_detail AS (
  SELECT *, CAST(gross_sales - discount_amount AS DECIMAL(18,4)) AS net_sales,
         CAST(CAST(gross_sales - discount_amount AS DECIMAL(18,4)) - quantity * cost_price AS DECIMAL(18,4)) AS profit
  FROM detail)
"""

SILVER_CUSTOMERS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_customers"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_products"
SILVER_ORDERS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_orders"
SILVER_ORDER_ITEMS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_order_items"
GOLD_SALES_DETAIL_SQL = f"WITH {SILVER_CTES} SELECT * FROM gold_sales_detail"
GOLD_MONTHLY_CATEGORY_SQL = f"""WITH {SILVER_CTES}
SELECT order_month, category, count(DISTINCT order_id) AS num_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(gross_sales) AS DECIMAL(28,4)) AS gross_sales, CAST(sum(net_sales) AS DECIMAL(28,4)) AS net_sales,
       CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM gold_sales_detail GROUP BY order_month, category"""
MONTHLY_CATEGORY_SALES_SQL = f"""WITH {SILVER_CTES}
SELECT order_month, category, count(DISTINCT order_id) AS num_orders, CAST(sum(net_sales) AS DECIMAL(28,4)) AS net_sales,
       CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM gold_sales_detail GROUP BY order_month, category"""
SALES_TOTALS_SQL = f"""WITH {SILVER_CTES}
SELECT count(*) AS detail_rows, CAST(coalesce(sum(gross_sales), 0) AS DECIMAL(28,4)) AS gross_sales,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(28,4)) AS discount_amount,
       CAST(coalesce(sum(net_sales), 0) AS DECIMAL(28,4)) AS net_sales, CAST(coalesce(sum(profit), 0) AS DECIMAL(28,4)) AS profit
FROM gold_sales_detail"""
CUSTOMER_SUMMARY_SQL = f"""WITH {SILVER_CTES}
SELECT customer_id, count(DISTINCT order_id) AS order_count, CAST(sum(net_sales) AS DECIMAL(28,4)) AS lifetime_value
FROM gold_sales_detail GROUP BY customer_id"""
PRODUCT_REVENUE_SQL = f"""WITH {SILVER_CTES}
SELECT category, product_id, product_name, CAST(sum(net_sales) AS DECIMAL(28,4)) AS revenue
FROM gold_sales_detail GROUP BY category, product_id, product_name"""
MONTHLY_SALES_SQL = f"""WITH {SILVER_CTES}
SELECT order_month, CAST(sum(net_sales) AS DECIMAL(28,4)) AS monthly_revenue FROM gold_sales_detail GROUP BY order_month"""
MONTHLY_SEGMENT_CHANNEL_SALES_SQL = f"""WITH {SILVER_CTES}
SELECT order_month, segment, sales_channel, count(DISTINCT order_id) AS num_orders,
       CAST(sum(net_sales) AS DECIMAL(28,4)) AS net_sales
FROM gold_sales_detail GROUP BY order_month, segment, sales_channel"""
ORDER_STATUS_GROUPS_SQL = f"""WITH {SILVER_CTES}
SELECT strftime(order_date, '%Y-%m') AS order_month,
       CASE WHEN order_status IN ('Completed', 'Shipped') THEN 'FULFILLED' ELSE 'OTHER' END AS status_group,
       count(*) AS orders
FROM silver_orders GROUP BY 1, 2"""
CATEGORY_VOLUME_SQL = f"""WITH {SILVER_CTES}
SELECT p.category, CAST(sum(i.quantity) AS BIGINT) AS units, CAST(sum(i.quantity * i.unit_price) AS DECIMAL(31,2)) AS revenue,
       count(i.order_item_id) AS order_items
FROM silver_order_items i JOIN silver_products p USING (product_id) GROUP BY p.category"""
KEY_SKEW_PROFILE_SQL = """
SELECT product_id, count(*) AS row_count,
       round(count(*) / (SELECT count(*) FROM raw_order_items) * 100, 2) AS pct_of_rows
FROM raw_order_items GROUP BY product_id"""
DISTINCT_KEY_COUNTS_SQL = """
SELECT 'customers' AS entity, count(*) AS rows, count(DISTINCT customer_id) AS distinct_keys,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys FROM raw_customers
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id), count(*) FILTER (WHERE product_id IS NULL) FROM raw_products
UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders
UNION ALL SELECT 'order_items', count(*), count(DISTINCT order_item_id), count(*) FILTER (WHERE order_item_id IS NULL)
FROM raw_order_items"""
