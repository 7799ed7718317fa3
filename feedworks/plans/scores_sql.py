"""DuckDB SQL stating the results of the score jobs."""

_STATS = """
WITH g AS (
  SELECT question_set,
         sum(qt) AS sq, count(qt) AS nq, sum(vb) AS sv, count(vb) AS nv, sum(ra) AS sr, count(ra) AS nr
  FROM exam_scores GROUP BY question_set),
w AS (
  SELECT e.*, g.*,
         (e.qt IS NOT NULL AND e.qt * g.nq < g.sq) AS bq,
         (e.vb IS NOT NULL AND e.vb * g.nv < g.sv) AS bv,
         (e.ra IS NOT NULL AND e.ra * g.nr < g.sr) AS br
  FROM exam_scores e JOIN g ON e.question_set IS NOT DISTINCT FROM g.question_set)
"""

GROUP_AVERAGES_SQL = """
SELECT question_set, avg(qt) AS qt, avg(vb) AS vb, avg(ra) AS ra FROM exam_scores GROUP BY question_set"""

BELOW_GROUP_AVERAGE_SQL = _STATS.replace("SELECT e.*, g.*", "SELECT e.student_id, e.question_set, e.qt, e.vb, e.ra, g.nq, g.sq, g.nv, g.sv, g.nr, g.sr") + """
SELECT student_id, question_set, qt, vb, ra FROM w WHERE bq OR bv OR br"""

BELOW_AVERAGE_FIRST10_SQL = BELOW_GROUP_AVERAGE_SQL + """
ORDER BY student_id NULLS FIRST, question_set NULLS FIRST, qt NULLS FIRST, vb NULLS FIRST, ra NULLS FIRST LIMIT 10"""

SCORES_WITH_SET_AVERAGES_SQL = """
WITH g AS (SELECT question_set, avg(qt) AS avg_qt, avg(vb) AS avg_vb, avg(ra) AS avg_ra FROM exam_scores GROUP BY question_set)
SELECT e.student_id, e.question_set, e.qt, e.vb, e.ra, g.avg_qt, g.avg_vb, g.avg_ra
FROM exam_scores e JOIN g ON e.question_set IS NOT DISTINCT FROM g.question_set"""

BELOW_AVERAGE_COUNTS_PER_SET_SQL = _STATS.replace("SELECT e.*, g.*", "SELECT e.student_id, e.question_set AS qs, e.qt, e.vb, e.ra, g.nq, g.sq, g.nv, g.sv, g.nr, g.sr") + """
SELECT qs AS question_set, count(*) AS responses, count(*) FILTER (WHERE bq) AS below_qt,
       count(*) FILTER (WHERE bv) AS below_vb, count(*) FILTER (WHERE br) AS below_ra,
       count(*) FILTER (WHERE bq OR bv OR br) AS below_any
FROM w GROUP BY qs"""
