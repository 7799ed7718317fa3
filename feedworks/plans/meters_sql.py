"""DuckDB SQL stating the results of the meter jobs."""

from feedworks.plans.sql_text import double_of, trim_ctl

_PARSED = f"""
WITH s AS (SELECT msg_id, arrival_ts, value, string_split(value, ',') AS f FROM meter_readings),
x AS (
  SELECT msg_id, arrival_ts, value, len(f) AS nf,
         nullif({trim_ctl('f[1]')}, '') AS customer_id,
         regexp_replace({trim_ctl('f[2]')}, ' (AM|PM)$', '') AS t,
         {double_of('f[3]')} AS kwh
  FROM s),
p AS (
  SELECT msg_id, arrival_ts, value, nf, customer_id, kwh,
         CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
              THEN try_strptime(t, '%d/%m/%Y %H:%M') END AS reading_ts
  FROM x),
v AS (SELECT * FROM p WHERE customer_id IS NOT NULL AND reading_ts IS NOT NULL AND kwh IS NOT NULL),
b AS (
  SELECT {trim_ctl('customer_id')} AS customer_id, arg_max(avg_kwh, line_no) AS avg_kwh
  FROM meter_baselines GROUP BY 1),
a AS (SELECT v.*, b.avg_kwh FROM v JOIN b USING (customer_id) WHERE b.avg_kwh IS NOT NULL AND v.kwh > b.avg_kwh),
f1 AS (SELECT customer_id, reading_ts, arg_min(kwh, msg_id) AS kwh, min(msg_id) AS msg_id FROM v GROUP BY ALL)
"""

PARSE_READINGS_SQL = _PARSED + """
SELECT msg_id, customer_id, reading_ts, kwh,
       (customer_id IS NOT NULL AND reading_ts IS NOT NULL AND kwh IS NOT NULL) AS valid FROM p"""

METER_MESSAGE_QUARANTINE_SQL = _PARSED + """
SELECT msg_id, value,
  CASE WHEN nf < 3 THEN 'too_few_fields' WHEN customer_id IS NULL THEN 'empty_customer'
       WHEN reading_ts IS NULL THEN 'bad_time' ELSE 'bad_kwh' END AS reason
FROM p WHERE customer_id IS NULL OR reading_ts IS NULL OR kwh IS NULL"""

READINGS_ABOVE_BASELINE_SQL = _PARSED + "SELECT msg_id, customer_id, reading_ts, kwh, avg_kwh FROM a"

ARRIVAL_WINDOW_COUNTS_SQL = _PARSED + """,
w AS (
  SELECT customer_id, to_timestamp((floor(epoch(arrival_ts) / 10) * 10 - k * 10)) AS ws
  FROM a, range(0, 4) r(k))
SELECT customer_id, ws AS window_start, ws + INTERVAL 40 SECOND AS window_end, count(*) AS readings
FROM w GROUP BY ALL"""

METER_ALERTS_SQL = _PARSED + """,
t AS (SELECT * FROM a WHERE arrival_ts <= reading_ts + INTERVAL 2 HOUR),
w AS (
  SELECT customer_id, to_timestamp((floor(epoch(reading_ts) / 900) * 900 - k * 900)) AS ws
  FROM t, range(0, 4) r(k))
SELECT customer_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS readings
FROM w GROUP BY ALL"""

READING_HISTORY_ORDER_SQL = _PARSED + """
SELECT msg_id, customer_id, reading_ts, kwh,
       row_number() OVER (ORDER BY reading_ts, customer_id, kwh, msg_id) AS position FROM v"""

DEDUP_READINGS_SQL = _PARSED + "SELECT customer_id, reading_ts, kwh, msg_id FROM f1"

METER_DAILY_USAGE_SQL = _PARSED + """
SELECT customer_id, CAST(reading_ts AS DATE) AS day, count(*) AS readings, sum(kwh) AS kwh_total, max(kwh) AS kwh_max
FROM f1 GROUP BY ALL"""

LATE_READING_COUNTS_SQL = _PARSED + """
SELECT customer_id, count(*) AS readings,
       count(*) FILTER (WHERE arrival_ts > reading_ts + INTERVAL 2 HOUR) AS late,
       max(CAST(floor((epoch_us(arrival_ts) - epoch_us(reading_ts)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM v GROUP BY customer_id"""

BASELINE_RECOMPUTE_SQL = _PARSED + """
SELECT customer_id, count(*) AS readings, avg(kwh) AS avg_kwh FROM f1 GROUP BY customer_id"""

REDELIVERED_MESSAGES_SQL = _PARSED + """
SELECT value, count(*) AS deliveries, min(msg_id) AS first_msg_id, min(arrival_ts) AS first_arrival,
       max(arrival_ts) AS last_arrival
FROM v GROUP BY value HAVING count(*) > 1"""

CONFLICTING_READINGS_SQL = _PARSED + """
SELECT customer_id, reading_ts, count(*) AS readings, count(DISTINCT kwh) AS distinct_kwh, min(kwh) AS min_kwh,
       max(kwh) AS max_kwh
FROM v GROUP BY customer_id, reading_ts HAVING count(DISTINCT kwh) > 1"""

METER_GAP_REPORT_SQL = _PARSED + """
, s15 AS (SELECT DISTINCT customer_id, time_bucket(INTERVAL '15 minutes', reading_ts) AS slot FROM v),
g AS (SELECT customer_id, slot,
             date_diff('minute', lag(slot) OVER (PARTITION BY customer_id ORDER BY slot), slot) // 15 - 1 AS gap FROM s15)
SELECT customer_id, min(slot) AS first_slot, max(slot) AS last_slot,
       CAST(date_diff('minute', min(slot), max(slot)) // 15 + 1 AS BIGINT) AS expected,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY customer_id"""

METER_SILENCE_SQL = _PARSED + """,
n AS (SELECT customer_id, arrival_ts, lead(arrival_ts) OVER (PARTITION BY customer_id ORDER BY arrival_ts) AS back_at FROM v)
SELECT customer_id, arrival_ts AS silent_since, back_at FROM n
WHERE coalesce(back_at, (SELECT max(arrival_ts) FROM meter_readings)) - arrival_ts > INTERVAL 72 HOURS"""
