"""Physical plans: the port join is an equi-join, rules stay in the JVM, tracks are bucketed."""

from __future__ import annotations

import re

from keelson.operators import clean as C
from keelson.operators import flags as FL
from keelson.operators import ports as PO
from keelson.operators import profile as P
from keelson.operators import rules as R
from keelson.operators import weather as W
from keelson.sources import tables as T

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_port_join_is_broadcast_equi_join(spark, sf001):
    clean = C.clean_pings(T.ais_pings(spark, sf001))
    plan = _plan(PO.port_proximity_flat(clean, PO.prepare_ports(T.ports(spark, sf001))))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_rules_run_without_python_workers(spark, sf001):
    clean = C.clean_pings(T.ais_pings(spark, sf001))
    ports = PO.prepare_ports(T.ports(spark, sf001))
    flags = FL.rule_flags(clean, ports, W.weather_response_load(T.weather_responses(spark, sf001)))
    plan = _plan(flags)
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_track_windows_are_bucketed(spark, sf001):
    plan = _plan(R.dark_gaps(C.clean_pings(T.ais_pings(spark, sf001))))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # The window over pings partitions by vessel and time bucket; only the
    # per-bucket edge table is windowed by vessel alone.
    assert any("_trk_bucket" in w for w in windows)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("_trk_bucket" in e for e in exchanges)


def test_exact_duplicates_are_grouped_after_the_shuffle_alone(spark, sf001):
    # Grouping nearly unique rows where they are read would hold a task's whole input in memory.
    pings = T.ais_pings(spark, sf001)
    for df in (C.drop_exact_duplicates(pings), P.ais_profile_report(pings), P.duplicate_count({"ais_pings": pings})):
        steps = re.findall(r"HashAggregate|Exchange|FileScan", _plan(df))
        assert steps[-2:] == ["Exchange", "FileScan"]


def test_vessels_per_cell_are_estimated_by_sketches_that_grow(spark, sf001):
    # A fixed-size buffer per cell, as in a plain HashAggregate, would take kilobytes for a single vessel.
    plan = _plan(R.approx_distinct_vessels_per_cell(T.ais_pings(spark, sf001)))
    assert re.findall(r"\w*HashAggregate|SortAggregate", plan) == ["ObjectHashAggregate"] * 2
