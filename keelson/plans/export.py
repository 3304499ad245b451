"""Delivering the flagged-events table to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_flags_jdbc(
    flags: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    num_partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Write ``flags`` into ``table`` at the JDBC ``url`` (driver and credentials in ``properties``).

    ``num_partitions`` bounds the number of concurrent connections; an
    overwrite truncates the table instead of dropping it, so grants and
    indexes on the target survive.  The database's JDBC driver must be on
    the cluster's class path.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("truncate", "true")
    flags.coalesce(num_partitions).write.jdbc(url=url, table=table, mode=mode, properties=props)
