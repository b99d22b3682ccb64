"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from haulwatch.maintenance import build_hourly_batches
from haulwatch.plans import registry
from haulwatch.session import session_options
from haulwatch.sources.dataset import Dataset


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        registry.discover_jobs()[name](spark, f"{data_dir}/sf0.001").explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("detect_alerts", 0),
        ("clamp_readings", 0),
        ("recent_windows", 0),
        ("top_risk_vehicles", 0),
        ("dedupe_readings", 1),
        ("masked_alerts", 1),
    ],
)
def test_plan_has_no_extra_shuffles_python_udfs_or_cross_joins(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "functions"),
    [("sequence_violations", 1), ("route_excursions", 2), ("fuel_runout_forecast", 2)],
)
def test_sliced_timeline_adds_one_hot_key_scan_per_window_function(
    spark, plan_of, monkeypatch, name, functions
):
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def explain_and_collect(df):
        df.explain("formatted")
        return original_to_arrow(df)

    monkeypatch.setattr(dataframe_cls, "toArrow", explain_and_collect)
    with session_options(spark, {"spark.sql.shuffle.partitions": "64"}):
        sample_plan, *summary_plans, result_plan = plan_of(name).split(
            "== Physical Plan =="
        )[1:]
    assert len(summary_plans) == functions
    for plan in (sample_plan, *summary_plans, result_plan):
        assert "raw_telemetry" not in plan
        assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
        assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 2


def test_hourly_batches_do_not_rescan_window_history(spark, data_dir):
    batches = build_hourly_batches(Dataset(spark, f"{data_dir}/sf0.001").windows.read())
    files = [file for batch in batches for file in batch.rows.inputFiles()]
    assert len(set(files)) == len(files) == len(batches) > 3
    assert not any("window_history" in file for file in files)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert "LessThan(min_fuel_pct,15.0)" in plan_of("fuel_critical_vehicles")
    assert "ReadSchema: struct<event_type:string>" in plan_of("event_distribution")
