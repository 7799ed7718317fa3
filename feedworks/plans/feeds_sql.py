"""DuckDB SQL stating the results of the landed-file jobs."""

from feedworks.plans.sql_text import trim_ctl, whole_of

_KV = """
kv AS (
  SELECT file, entry, line_no, substr(line, 1, instr(line, '=') - 1) AS key, substr(line, instr(line, '=') + 1) AS value
  FROM feed_lines WHERE instr(line, '=') > 0)"""

_META = _KV + """,
side AS (SELECT file, lower(key) AS key, arg_max(value, line_no) AS value FROM kv WHERE entry = 'env.txt' GROUP BY ALL),
m AS (SELECT file, max(CASE WHEN key = 'date' THEN value END) AS date,
             max(CASE WHEN key = 'location' THEN value END) AS location,
             max(CASE WHEN key = 'filetype' THEN value END) AS filetype,
             max(CASE WHEN key = 'tradetype' THEN value END) AS tradetype
      FROM side GROUP BY file),
d AS (SELECT file, string_split(line, ',') AS f FROM feed_lines
      WHERE entry = 'data.txt' AND line_no > 1 AND line <> '')"""

PROPERTIES_SCAN_SQL = "WITH" + _KV + """
SELECT file, lower(key) AS key, arg_max(value, line_no) AS value FROM kv
WHERE entry = 'env.txt' AND lower(key) IN ('date', 'location', 'filetype') GROUP BY file, lower(key)"""

ENV_KEY_VALUES_SQL = "WITH" + _KV + """
SELECT key, string_agg(value, '' ORDER BY file, entry, line_no) AS joined, count(*) AS n,
       list_sort(list_distinct(list(value))) AS "values"
FROM kv WHERE starts_with(entry, 'env') GROUP BY key"""

TYPED_TRADE_LINES_SQL = f"""
WITH l AS (SELECT file, line_no, string_split(line, ',') AS f FROM feed_lines
           WHERE entry = 'data.txt' AND line_no > 1 AND line <> '')
SELECT file, line_no, {whole_of('f[1]', 'BIGINT')} AS assetid, f[2] AS currency, {whole_of('f[3]', 'INTEGER')} AS amount,
       f[4] AS "tradeType", f[5] AS name FROM l"""

TRADE_LINE_QUARANTINE_SQL = f"""
WITH l AS (SELECT file, line_no, line, string_split(line, ',') AS f FROM feed_lines WHERE entry = 'data.txt' AND line_no > 1),
r AS (SELECT file, line_no, line,
        CASE WHEN line = '' THEN 'empty' WHEN len(f) < 5 THEN 'too_few_fields'
             WHEN {whole_of('f[1]', 'BIGINT')} IS NULL THEN 'bad_assetid'
             WHEN {whole_of('f[3]', 'INTEGER')} IS NULL THEN 'bad_amount' END AS reason FROM l)
SELECT file, line_no, line, reason FROM r WHERE reason IS NOT NULL"""

CONFIG_TRANSPOSE_SQL = "WITH" + _META + f"""
SELECT d.file, f[1] AS assetid, f[2] AS currency, f[3] AS amount, f[4] AS "tradeType", f[5] AS name,
       {whole_of('m.date', 'INTEGER')} AS date, m.location, m.filetype
FROM d LEFT JOIN m USING (file)"""

ATTACH_TRADE_METADATA_SQL = "WITH" + _META + f"""
SELECT d.file, {whole_of('f[1]', 'BIGINT')} AS assetid, f[2] AS currency, {whole_of('f[3]', 'INTEGER')} AS amount,
       f[4] AS "tradeType", f[5] AS name, m.date AS date, m.tradetype AS "envTradetype"
FROM d LEFT JOIN m USING (file)"""

ARCHIVE_TRADE_TOTALS_SQL = f"""
SELECT date, "envTradetype", currency, count(DISTINCT file) AS archives, count(*) AS trades,
       CAST(sum(amount) AS BIGINT) AS amount, count(*) - count(amount) AS unread_amounts
FROM ({ATTACH_TRADE_METADATA_SQL}) GROUP BY ALL"""

_PLAYERS = f"""
WITH l AS (SELECT file, line_no, string_split(line, chr(9)) AS f FROM feed_lines
           WHERE entry IS NULL AND ends_with(file, '.tsv')),
p AS (SELECT file, line_no, {trim_ctl('f[1]')} AS fn, {trim_ctl('f[2]')} AS ln, {trim_ctl('f[3]')} AS c,
             {trim_ctl('f[4]')} AS m, {trim_ctl('f[5]')} AS s FROM l WHERE len(f) >= 5)
"""

PLAYER_SCORE_MAPS_SQL = _PLAYERS + """,
latest AS (SELECT fn, ln, c, m, arg_max(s, (file, line_no)) AS s FROM p GROUP BY ALL)
SELECT fn AS first_name, ln AS last_name, c AS country, map_from_entries(list((m, s))) AS scores FROM latest GROUP BY ALL"""

INT_PLAYER_SCORE_MAPS_SQL = _PLAYERS + f""",
v AS (SELECT *, {whole_of('s', 'INTEGER')} AS si FROM p),
latest AS (SELECT fn, ln, c, m, arg_max(si, (file, line_no)) AS s FROM v WHERE si IS NOT NULL GROUP BY ALL)
SELECT fn AS first_name, ln AS last_name, c AS country, map_from_entries(list((m, s))) AS scores FROM latest GROUP BY ALL"""
