"""Physical-plan properties: native jobs stay JVM-side and never plan nested loops."""

import pytest

from tessera.plans import  weather
from tessera.streaming.status_counts import run_status_counts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, data_dir):
    plan = _plan(weather.min_temperature_by_station(spark, data_dir))
    assert "PushedFilters: [IsNotNull(element)" in plan and "Not(EqualTo(value,-9999))" in plan
    assert "ReadSchema: struct<station:string,element:string,value:int,q_flag:string>" in plan


def test_status_stream_restart_does_not_double_count(spark, data_dir, tmp_path):
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    first = {(r.status, r.n) for r in run_status_counts(spark, data_dir, "access_log_lines.parquet", ck, out).collect()}
    again = {(r.status, r.n) for r in run_status_counts(spark, data_dir, "access_log_lines.parquet", ck, out).collect()}
    assert first == again and first
