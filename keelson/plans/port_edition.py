"""Taking in a new edition of the port index and bringing the stored flags up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.flags import flagged_events, locate_flags, rule_flags
from keelson.plans.ports_refresh import port_index_refresh
from keelson.plans.storage import current_version, publish_version, read_version

# Rules whose flags depend on where ports are; for the others only the port named beside a flag does.
PORT_RULES = ["loitering", "port_pass"]
FLAG_KEY = ["anomaly_type", "MMSI", "event_ts", "LAT", "LON"]


def start_port_flags(spark: SparkSession, edition: DataFrame, clean: DataFrame, hourly: DataFrame, state_dir: str) -> DataFrame:
    """Publish a first edition of the ports and the flags raised with it, both under ``state_dir``."""
    ports = port_index_refresh(spark, edition, state_dir)
    return publish_version(spark, flagged_events(clean, ports, hourly), f"{state_dir}/flags", 1)


def flag_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Flags that are only in ``new`` (added) or ``old`` (removed), or in both with another end or port (changed)."""

    def side(flags: DataFrame, name: str) -> DataFrame:
        return flags.select(*FLAG_KEY, *[F.col(c).alias(f"{name}_{c}") for c in ("end_ts", "port_name")], F.lit(True).alias(name))

    both = side(old, "old").join(side(new, "new"), FLAG_KEY, "full")
    same = F.col("old_end_ts").eqNullSafe(F.col("new_end_ts")) & F.col("old_port_name").eqNullSafe(F.col("new_port_name"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *FLAG_KEY, "change", "old_end_ts", "new_end_ts", "old_port_name", "new_port_name")


def port_edition_update(spark: SparkSession, edition: DataFrame, clean: DataFrame, hourly: DataFrame, state_dir: str) -> DataFrame:
    """Replace the published ports of ``state_dir`` with ``edition``, update the flags, and return what changed.

    Unrecognised harbor sizes are reported first (see :func:`port_index_refresh`).
    Only rules that depend on ports run again, on the table just published;
    other flags keep their events and get the port that is now nearest.
    """
    flags_dir = f"{state_dir}/flags"
    version = current_version(spark, flags_dir)
    old = read_version(spark, flags_dir, version)
    ports = port_index_refresh(spark, edition, state_dir)
    kept = old.where(~F.col("anomaly_type").isin(PORT_RULES)).drop("near_port", "port_name")
    flags = locate_flags(kept.unionByName(rule_flags(clean, ports, hourly, PORT_RULES)), ports)
    return flag_changes(old, publish_version(spark, flags, flags_dir, version + 1, note="port edition"))
