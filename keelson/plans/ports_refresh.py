"""Refreshing the prepared port table from a new edition of the port index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.ports import prepare_ports
from keelson.operators.profile import unknown_harbor_size_counts
from keelson.plans.storage import current_version, publish_version, write_table


def port_index_refresh(spark: SparkSession, edition: DataFrame, out_dir: str) -> DataFrame:
    """Guard a new port index edition and replace the prepared port table atomically.

    The unrecognised harbor size values and their counts are written to
    ``{out_dir}/unknown_harbor_sizes`` before anything is replaced; the
    prepared table is then published as the next version of
    ``{out_dir}/prepared_ports``.  Ports without coordinates stay in the
    table; the proximity join skips them.
    """
    write_table(unknown_harbor_size_counts(edition), f"{out_dir}/unknown_harbor_sizes")
    table_dir = f"{out_dir}/prepared_ports"
    latest = current_version(spark, table_dir)
    version = 1 if latest is None else latest + 1
    return publish_version(spark, prepare_ports(edition), table_dir, version, note="port index refresh")
