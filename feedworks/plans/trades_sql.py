"""DuckDB SQL stating the results of the trade jobs."""

GROUPING_SQL = """
SELECT source_system, currency, CAST(min(amount) AS BIGINT) AS min_amount, CAST(max(amount) AS BIGINT) AS max_amount,
       CAST(sum(amount) AS BIGINT) AS sum_amount, count(record_id) AS count_record_id
FROM trades GROUP BY source_system, currency"""

DERIVED_SQL = """
SELECT asset_id AS "AssetID", upper(currency) AS "CURRENCY", name || '-' || trade_type AS "Partyname",
       CAST(amount * 1.5 AS DOUBLE) AS "TradeAmount" FROM trades"""

CUSTOMER_PRODUCT_JOIN_SQL = """
SELECT a.customer_id AS a_customer_id, a.email_id, a.language, a.location, a.profile, b.transaction_id,
       b.product_id AS b_product_id, b.customer_id AS b_customer_id, b.sell_price, b.item_description,
       c.product_id AS c_product_id, c.seller_id
FROM shoppers a JOIN purchases b ON a.customer_id = b.customer_id JOIN products c ON b.product_id = c.product_id"""

AMOUNT_DISAGREEMENT_SQL = """
SELECT a.record_id AS a_record_id, b.record_id AS b_record_id, a.asset_id, a.amount AS a_amount, b.amount AS b_amount
FROM trades a JOIN trades b ON a.asset_id = b.asset_id AND a.amount <> b.amount
WHERE a.source_system = 'FO' AND b.source_system = 'BO'"""

_RECON = """
WITH l AS (SELECT asset_id, count(*) AS n, max(amount) AS amount FROM trades WHERE source_system = 'FO' GROUP BY asset_id),
r AS (SELECT asset_id, count(*) AS n, max(amount) AS amount FROM trades WHERE source_system = 'BO' GROUP BY asset_id),
j AS (SELECT coalesce(l.asset_id, r.asset_id) AS asset_id, l.n AS ln, r.n AS rn, l.amount AS la, r.amount AS ra
      FROM l FULL OUTER JOIN r ON l.asset_id = r.asset_id),
rep AS (
  SELECT asset_id,
         CASE WHEN ln > 1 OR rn > 1 THEN NULL ELSE la END AS left_amount,
         CASE WHEN ln > 1 OR rn > 1 THEN NULL ELSE ra END AS right_amount,
         CASE WHEN ln > 1 OR rn > 1 THEN 'duplicate' WHEN rn IS NULL THEN 'left_only' WHEN ln IS NULL THEN 'right_only'
              WHEN (la IS NULL AND ra IS NULL) OR abs(la - ra) <= 0 THEN 'match' ELSE 'break' END AS status
  FROM j)
"""

TRADE_RECON_REPORT_SQL = _RECON + "SELECT asset_id, left_amount, right_amount, status FROM rep"

RECON_STATUS_SUMMARY_SQL = _RECON + """
SELECT status, count(*) AS assets,
       CAST(coalesce(sum(abs(left_amount - right_amount)) FILTER (WHERE left_amount IS NOT NULL AND right_amount IS NOT NULL), 0) AS BIGINT) AS abs_difference
FROM rep GROUP BY status"""

TRADE_RECON_WITH_TOLERANCE_SQL = TRADE_RECON_REPORT_SQL.replace("abs(la - ra) <= 0", "abs(la - ra) <= 5")

TRADE_EXCEPTION_REPORT_SQL = """
WITH k AS (
  SELECT asset_id, name, count(*) FILTER (source_system = 'FO') AS ln, count(*) FILTER (source_system = 'BO') AS rn,
         max(amount) FILTER (source_system = 'FO') AS la, max(amount) FILTER (source_system = 'BO') AS ra,
         max(trade_type) FILTER (source_system = 'FO') AS lt, max(trade_type) FILTER (source_system = 'BO') AS rt
  FROM trades WHERE source_system IN ('FO', 'BO') GROUP BY asset_id, name)
SELECT asset_id, name, CASE WHEN ln > 1 OR rn > 1 THEN 'duplicate' WHEN rn = 0 THEN 'left_only' ELSE 'right_only' END AS exception,
       NULL AS left_value, NULL AS right_value
FROM k WHERE ln <> 1 OR rn <> 1
UNION ALL
SELECT asset_id, name, 'amount', CAST(la AS VARCHAR), CAST(ra AS VARCHAR)
FROM k WHERE ln = 1 AND rn = 1 AND la IS DISTINCT FROM ra
UNION ALL
SELECT asset_id, name, 'trade_type', lt, rt FROM k WHERE ln = 1 AND rn = 1 AND lt IS DISTINCT FROM rt"""

UNMATCHED_TRADE_CANDIDATES_SQL = """
WITH l AS (SELECT * FROM trades WHERE source_system = 'FO'
           AND asset_id NOT IN (SELECT asset_id FROM trades WHERE source_system = 'BO')),
     r AS (SELECT * FROM trades WHERE source_system = 'BO'
           AND asset_id NOT IN (SELECT asset_id FROM trades WHERE source_system = 'FO')),
     p AS (SELECT l.record_id, r.record_id AS other,
                  row_number() OVER (PARTITION BY l.record_id ORDER BY abs(l.amount - r.amount),
                                     abs(epoch_us(l.booked_at) - epoch_us(r.booked_at)), r.record_id) AS place
           FROM l JOIN r ON abs(l.amount - r.amount) <= 50
                        AND abs(epoch_us(l.booked_at) - epoch_us(r.booked_at)) <= 259200000000)
SELECT l.record_id, l.asset_id, count(p.other) AS candidates, max(CASE WHEN place = 1 THEN p.other END) AS nearest_record_id
FROM l LEFT JOIN p USING (record_id) GROUP BY l.record_id, l.asset_id"""

SIGNED_AMOUNTS_SQL = """
WITH d AS (SELECT *, CASE trade_type WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS direction FROM trades)
SELECT record_id, asset_id, direction, amount * direction, CAST(amount * 1.5 * direction AS DOUBLE) FROM d"""
