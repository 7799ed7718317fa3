"""DuckDB SQL stating the results of the sales jobs, over tables named as the feeds."""

from feedworks.plans.sql_text import decimal_of, trim_ctl



_JOINED = f"""
WITH c AS (SELECT customer_id, {trim_ctl('location')} AS location FROM shoppers),
t AS (
  SELECT transaction_id, product_id, customer_id,
         {trim_ctl('item_description')} AS item_description,
         {decimal_of('sell_price')} AS sell_price
  FROM purchases),
j AS (SELECT t.item_description, c.location, t.product_id, t.customer_id, t.sell_price
      FROM t JOIN c ON t.customer_id = c.customer_id)
"""

SALES_JOIN_SQL = _JOINED + "SELECT item_description, location, product_id, customer_id, sell_price FROM j"

UNITS_BY_ITEM_LOCATION_SQL = _JOINED + """
SELECT item_description, location, count(*) AS units FROM j GROUP BY ALL"""

ITEMS_BY_CUSTOMER_SQL = _JOINED + """
SELECT customer_id, count(item_description) AS itemcount FROM j GROUP BY customer_id"""

SPEND_BY_CUSTOMER_SQL = _JOINED + """
SELECT customer_id, CAST(sum(sell_price) AS DECIMAL(38,2)) AS spend FROM j GROUP BY customer_id"""

REVENUE_BY_ITEM_SQL = _JOINED + """
SELECT item_description, CAST(sum(sell_price) AS DECIMAL(38,2)) AS revenue FROM j GROUP BY item_description"""

UNITS_BY_ITEM_SQL = _JOINED + """
SELECT item_description, count(*) AS units FROM j GROUP BY item_description"""

SALES_BY_LOCATION_SQL = _JOINED + """
SELECT location, count(*) AS units, count(DISTINCT customer_id) AS customers,
       CAST(sum(sell_price) AS DECIMAL(38,2)) AS revenue
FROM j GROUP BY location"""

TOP_LOCATION_PER_ITEM_SQL = _JOINED + """,
u AS (SELECT item_description, location, count(*) AS units FROM j GROUP BY ALL)
SELECT item_description, location, units FROM u
WHERE units = (SELECT max(units) FROM u u2 WHERE u2.item_description IS NOT DISTINCT FROM u.item_description)"""

TOP_CUSTOMER_BY_ITEMS_SQL = _JOINED + """,
u AS (SELECT customer_id, count(item_description) AS itemcount FROM j GROUP BY customer_id)
SELECT customer_id, itemcount FROM u WHERE itemcount = (SELECT max(itemcount) FROM u)"""

TOP_CUSTOMER_BY_SPEND_SQL = _JOINED + """,
u AS (SELECT customer_id, CAST(sum(sell_price) AS DECIMAL(38,2)) AS spend FROM j GROUP BY customer_id)
SELECT customer_id, spend FROM u WHERE spend = (SELECT max(spend) FROM u)"""

BOTTOM_ITEM_BY_REVENUE_SQL = _JOINED + """,
u AS (SELECT item_description, CAST(sum(sell_price) AS DECIMAL(38,2)) AS revenue FROM j
      WHERE item_description IS NOT NULL GROUP BY item_description)
SELECT item_description, revenue FROM u WHERE revenue = (SELECT min(revenue) FROM u)"""

BOTTOM_ITEM_BY_UNITS_SQL = _JOINED + """,
u AS (SELECT item_description, count(*) AS units FROM j
      WHERE item_description IS NOT NULL GROUP BY item_description)
SELECT item_description, units FROM u WHERE units = (SELECT min(units) FROM u)"""

SALES_UNITS_SQL = UNITS_BY_ITEM_SQL

PURCHASE_PRICE_QUARANTINE_SQL = f"""
SELECT transaction_id, sell_price,
  CASE WHEN sell_price IS NULL THEN 'null'
       WHEN {trim_ctl('sell_price')} = '' THEN 'empty'
       ELSE 'not_a_number' END AS reason
FROM purchases WHERE {decimal_of('sell_price')} IS NULL"""

PURCHASE_DEDUP_SQL = """
SELECT DISTINCT transaction_id, product_id, customer_id, sell_price, item_description FROM purchases"""

CUSTOMER_ITEM_SETS_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, {trim_ctl('item_description')} AS item FROM purchases
           WHERE customer_id IS NOT NULL AND item_description IS NOT NULL)
SELECT customer_id, string_agg(item, ' | ' ORDER BY item) AS items, count(*) AS n_items
FROM p GROUP BY customer_id"""

CUSTOMER_JOIN_SKEW_REPORT_SQL = """
SELECT customer_id, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM purchases WHERE customer_id IN (SELECT customer_id FROM shoppers) GROUP BY customer_id"""
