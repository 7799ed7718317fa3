"""DuckDB SQL stating the results of the constrained loads."""

CONSTRAINED_LOAD_SQL = """
WITH s AS (SELECT count(*) AS n, count(*) FILTER (net_value NOT IN ('HIGH', 'MEDIUM', 'LOW')) AS v FROM sellers),
t AS (SELECT count(*) AS n, count(*) FILTER (source_system NOT IN ('FO', 'BO')) AS v1,
             count(*) FILTER (trade_type NOT IN ('BUY', 'SELL')) AS v2 FROM trades)
SELECT 'sellers' AS table_name, 'net_value' AS column_name, n AS rows_read, v AS violations, v = 0 AS loaded FROM s
UNION ALL SELECT 'trades', 'source_system', n, v1, v1 + v2 = 0 FROM t
UNION ALL SELECT 'trades', 'trade_type', n, v2, v1 + v2 = 0 FROM t"""
