import pytest

from feedworks.plans import risk
from feedworks.plans import risk_sql as q
from feedworks.sources.risk import RISK_RECORD_SCHEMA, read_risk_records
from helpers import assert_same_rows

CASES = [
    (risk.run_risk_record_ingest, q.RISK_RECORD_INGEST_SQL),
    (risk.run_risk_measure_totals, q.RISK_MEASURE_TOTALS_SQL),
    (risk.run_stress_impact, q.STRESS_IMPACT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement_on_odd_rows(spark, odd_dir, run, sql):
    assert_same_rows(run(spark, odd_dir), odd_dir, sql)


def test_json_round_trip_keeps_records(spark, odd_dir, tmp_path):
    from feedworks.sources import tables

    src = spark.read.parquet(tables.table_path(odd_dir, "risk_records"))
    assert src.schema.simpleString() == RISK_RECORD_SCHEMA.simpleString()
    src.write.json(str(tmp_path / "risk_json"))
    back = read_risk_records(spark, str(tmp_path / "risk_json"), fmt="json")
    par = read_risk_records(spark, tables.table_path(odd_dir, "risk_records"))
    assert back.count() == par.count()
    assert risk.flatten_points(back).exceptAll(risk.flatten_points(par)).count() == 0
    assert par.where("validTo IS NULL").count() == 0
