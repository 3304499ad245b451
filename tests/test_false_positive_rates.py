"""The false-positive estimate: port context only removes flags, and port passes keep all of theirs."""

from __future__ import annotations

from keelson import catalog


def test_rates_are_consistent(spark, sf001):
    rows = {r["anomaly_type"]: r for r in catalog.flag_false_positive_rates(spark, sf001).collect()}
    assert set(rows) == {"dark_gap", "loitering", "speed_inconsistency", "identity_inconsistency", "port_pass"}
    for r in rows.values():
        assert 0 <= r["n_with_port_context"] <= r["n_without_port_context"]
        assert r["n_presumed_false_positive"] == r["n_without_port_context"] - r["n_with_port_context"]
    assert rows["port_pass"]["n_presumed_false_positive"] == 0
    shares = {r["variant"]: r["n_events"] for r in catalog.port_context_effect(spark, sf001).collect()}
    assert rows["loitering"]["n_without_port_context"] == shares["without_port_test"]
    assert rows["loitering"]["n_with_port_context"] == shares["with_port_test"]
