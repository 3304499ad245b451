"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keelson") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint folder).  When neither is set, a folder under the
    session's warehouse directory, which a cluster keeps on shared storage,
    is used and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_keelson_work"
        sc.setCheckpointDir(f"{root}/checkpoints")
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/keelson-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Lets Spark remove the shuffle files of each job at its end, not only when memory is collected.

    A job with many steps would otherwise fill the executors' disks with files that nothing reads again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    Used where one intermediate (such as the clean pings) feeds several
    rules, so it is computed once and a lost executor does not force the
    whole upstream plan to rerun.
    """
    checkpoint_root(df.sparkSession)
    with _shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # the setting holds for DataFrames made under it


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared checkpoint folder, and read it.

    Like ``materialize``, but Spark knows the table's size, so that it can
    send a small one to all executors instead of shuffling what it meets.
    """
    path = new_work_dir(df.sparkSession, label)
    with _shuffles_removed(df.sparkSession):
        df.select("*").write.parquet(path)
    return df.sparkSession.read.parquet(path)
