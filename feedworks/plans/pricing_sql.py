"""DuckDB SQL stating the results of the pricing jobs."""

from feedworks.plans.sql_text import decimal_of

_CHEAPEST = """
WITH ranked AS (
  SELECT product_id, price, rival_name,
         row_number() OVER (PARTITION BY product_id ORDER BY price, rival_name NULLS LAST) AS rn
  FROM offers WHERE price IS NOT NULL),
best AS (SELECT product_id, price, rival_name FROM ranked WHERE rn = 1)
"""

CHEAPEST_OFFER_PER_PRODUCT_SQL = _CHEAPEST + "SELECT product_id, price, rival_name FROM best"

COMPETITOR_PRICES_SQL = _CHEAPEST + """
SELECT p.product_id AS productid, b.price AS msprice, '' AS timestamp, b.price AS cheapestprice,
       b.rival_name AS rivalname,
       CASE WHEN s.seller_id IS NULL THEN '' ELSE s.net_value END AS sellerdescription
FROM products p JOIN best b ON p.product_id = b.product_id
LEFT JOIN sellers s ON p.seller_id = s.seller_id"""

OFFER_PRICE_SPREAD_SQL = """
SELECT product_id, count(*) AS offers, count(DISTINCT rival_name) AS rivals,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       max(price) - min(price) AS spread
FROM offers WHERE price IS NOT NULL GROUP BY product_id"""

RIVAL_PRICE_LEADERSHIP_SQL = """
WITH o AS (SELECT * FROM offers WHERE price IS NOT NULL AND rival_name IS NOT NULL),
lo AS (SELECT product_id, min(price) AS lowest FROM o GROUP BY product_id),
led AS (SELECT DISTINCT o.product_id, o.rival_name FROM o JOIN lo USING (product_id) WHERE o.price = lo.lowest),
n AS (SELECT product_id, count(*) AS leaders FROM led GROUP BY product_id),
per AS (SELECT rival_name, count(*) AS products_led, count(*) FILTER (WHERE leaders = 1) AS sole_led
        FROM led JOIN n USING (product_id) GROUP BY rival_name),
off AS (SELECT rival_name, count(DISTINCT product_id) AS products_offered FROM o GROUP BY rival_name)
SELECT off.rival_name, products_offered, coalesce(products_led, 0) AS products_led, coalesce(sole_led, 0) AS sole_led
FROM off LEFT JOIN per USING (rival_name)"""

PRODUCTS_WITHOUT_OFFER_SQL = """
WITH own AS (SELECT DISTINCT product_id, seller_id FROM products
             WHERE product_id NOT IN (SELECT product_id FROM offers WHERE price IS NOT NULL))
SELECT own.product_id, own.seller_id, s.net_value FROM own LEFT JOIN sellers s ON own.seller_id = s.seller_id"""

SELLER_LOOKUP_DEFAULT_SQL = """
SELECT p.product_id, p.seller_id, CASE WHEN s.seller_id IS NULL THEN '' ELSE s.net_value END AS net_value
FROM products p LEFT JOIN sellers s ON p.seller_id = s.seller_id"""

SELLER_RATING_ENUM_CHECK_SQL = """
SELECT seller_id, net_value FROM sellers
WHERE net_value IS NOT NULL AND net_value NOT IN ('HIGH', 'MEDIUM', 'LOW')"""

SALES_ABOVE_CHEAPEST_OFFER_SQL = f"""
WITH c AS (SELECT product_id, min(price) AS cheapest_price FROM offers WHERE price IS NOT NULL GROUP BY product_id),
s AS (SELECT product_id, CAST({decimal_of('sell_price')} AS DOUBLE) AS price FROM purchases)
SELECT s.product_id, c.cheapest_price, count(*) AS units, count(*) FILTER (WHERE s.price > c.cheapest_price) AS units_above,
       max(s.price) - c.cheapest_price AS max_gap
FROM s JOIN c USING (product_id) WHERE s.price IS NOT NULL GROUP BY s.product_id, c.cheapest_price"""
