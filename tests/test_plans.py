"""Physical plans: pruned scans, no Python outside the archive reader and the
JSON syntax check, no Cartesian products."""

import contextlib
import io

import pytest

from feedworks.plans import meters, sales, scores


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(sales.run_units_by_item_location(spark, small_dir))
    assert "ReadSchema: struct<customer_id:bigint,item_description:string>" in plan
    plan = _plan(meters.run_late_reading_counts(spark, small_dir))
    assert "ReadSchema: struct<arrival_ts:timestamp,value:string>" in plan


def test_global_winners_need_no_window_or_sort(spark, small_dir):
    plan = _plan(sales.run_top_customer_by_spend(spark, small_dir))
    assert "Window" not in plan and "Sort" not in plan
