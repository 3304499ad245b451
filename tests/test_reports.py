"""Contents of the schema report and of the dashboard filters."""

from __future__ import annotations

from keelson.operators.flags import filter_flags
from keelson.operators.profile import schema_report


def test_schema_report_lists_columns_in_order(spark):
    tables = {"b": spark.createDataFrame([], "z bigint, a string"), "a": spark.createDataFrame([], "t timestamp_ntz")}
    got = {tuple(str(v) for v in r) for r in schema_report(spark, tables).collect()}
    assert {(r[0], r[2]) for r in got} == {("b", "z"), ("b", "a"), ("a", "t")}
    position = {r[2]: int(r[1]) for r in got}
    assert position["a"] == position["z"] + 1 and {r[2]: r[3] for r in got} == {"z": "bigint", "a": "string", "t": "timestamp_ntz"}


def test_filters_keep_only_what_matches(spark):
    rows = [(1, "dark_gap", 70, True), (2, "dark_gap", 30, False), (3, "loitering", 70, False), (4, "port_pass", None, None)]
    flags = spark.createDataFrame(rows, "id long, anomaly_type string, VesselType int, near_port boolean")

    def kept(**filters):
        return sorted(r.id for r in filter_flags(flags, **filters).collect())

    assert kept() == [1, 2, 3, 4]
    assert kept(vessel_types=[70]) == [1, 3] and kept(anomaly_types=["dark_gap"]) == [1, 2] and kept(near_port=False) == [2, 3]
    assert kept(vessel_types=[70], anomaly_types=["loitering", "port_pass"], near_port=False) == [3] and kept(vessel_types=[]) == []
