"""DuckDB SQL stating the results of the risk jobs."""

RISK_RECORD_INGEST_SQL = """
WITH r AS (SELECT *, axisDetails.axisPoints AS pts FROM risk_records),
e AS (
  SELECT r.*, p.i, r.pts[p.i] AS pt FROM r, LATERAL (SELECT unnest(range(1, len(r.pts) + 1)) AS i) p
  WHERE r.pts IS NOT NULL AND len(r.pts) > 0
  UNION ALL
  SELECT r.*, NULL AS i, NULL AS pt FROM r WHERE r.pts IS NULL OR len(r.pts) = 0)
SELECT riskSource.sourceIdentifier AS "sourceIdentifier", riskSource.tradeId AS "tradeId", "valuationDate",
       measure.name AS measure_name, measure.unitName AS unit_name, "validFrom", coalesce("validTo", 99991231) AS "validTo",
       CAST(i AS INTEGER) AS point_index, pt.xAxisPoints.label AS x_label, pt.xAxisPoints.value AS x_value,
       pt.measureValue AS "measureValue"
FROM e"""

RISK_MEASURE_TOTALS_SQL = """
WITH r AS (SELECT "valuationDate", measure.name AS measure_name, measure.unitName AS unit_name,
                  coalesce(len(axisDetails.axisPoints), 0) AS n,
                  list_sum(list_filter(list_transform(axisDetails.axisPoints, lambda p: p.measureValue), lambda v: v IS NOT NULL)) AS s
           FROM risk_records)
SELECT "valuationDate", measure_name, unit_name, count(*) AS records, CAST(sum(n) AS BIGINT) AS points, sum(s) AS total_value
FROM r GROUP BY ALL"""

STRESS_IMPACT_SQL = """
WITH r AS (SELECT "valuationDate" AS valuation_date, measure.name AS measure_name, measure.unitName AS unit_name,
                  scenario.name AS scenario_name,
                  list_sum(list_filter(list_transform(axisDetails.axisPoints, lambda p: p.measureValue), lambda v: v IS NOT NULL)) AS s
           FROM risk_records WHERE scenario.name IS NOT NULL),
t AS (SELECT valuation_date, measure_name, unit_name, scenario_name, count(*) AS records, sum(s) AS total_value FROM r GROUP BY ALL)
SELECT t.*, b.total_value AS base_value, t.total_value - b.total_value AS impact
FROM t LEFT JOIN (SELECT * FROM t WHERE scenario_name = 'BASE') b
  ON t.valuation_date = b.valuation_date AND t.measure_name IS NOT DISTINCT FROM b.measure_name
 AND t.unit_name IS NOT DISTINCT FROM b.unit_name
WHERE t.scenario_name <> 'BASE'"""
