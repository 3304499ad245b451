"""Loading landing AIS files: pending days, the load ledger and the daily ingest job.

The ledger records one row per load attempt (started, failed, complete).
A day is pending until some attempt is complete.  A load appends a
'started' row, replaces that day's partitions of the ping and quarantine
tables, then appends a 'complete' row with the rows loaded, so a stopped
run is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.profile import ais_profile_report
from keelson.plans.storage import is_written, path_exists, write_partitions
from keelson.schemas import AIS_COLUMNS
from keelson.session import materialize, stored
from keelson.sources.archives import archive_manifest, fetch_archives, unpack_archives
from keelson.sources.landing import file_day, landing_days, landing_pings, parse_lines, read_landing_files

LEDGER_SCHEMA = (
    "load_id bigint, ais_date date, archive_name string, status string, rows_loaded bigint, "
    "started_at timestamp_ntz, finished_at timestamp_ntz"
)


def archive_name(day: Column) -> Column:
    """'AIS_YYYY_MM_DD.zip' for a date."""
    return F.date_format(day, "'AIS_'yyyy_MM_dd'.zip'")


def pending_days(load_log: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Days of [start_date, end_date] without a complete load, with their last status."""
    spark = load_log.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))).alias("ais_date")
    )
    per_day = load_log.groupBy("ais_date").agg(
        F.max(F.coalesce(F.col("status") == F.lit("complete"), F.lit(False))).alias("_done"),
        F.max_by("status", "load_id").alias("last_status"),
    )
    return days.join(per_day, "ais_date", "left").where(~F.coalesce(F.col("_done"), F.lit(False))).select(
        "ais_date", archive_name(F.col("ais_date")).alias("zip_name"), "last_status"
    )


def _ledger(spark: SparkSession, ledger_path: str, seed: DataFrame) -> DataFrame:
    if not is_written(spark, ledger_path):
        seed.select(*[c.split(" ")[0] for c in LEDGER_SCHEMA.split(", ")]).write.mode("overwrite").parquet(ledger_path)
    return spark.read.parquet(ledger_path)


def _append_ledger(spark: SparkSession, ledger_path: str, days: DataFrame, status: str, counts: DataFrame | None) -> None:
    # Load ids continue from the ledger's largest id; days get consecutive ids in date order.
    base = spark.read.parquet(ledger_path).agg(F.coalesce(F.max("load_id"), F.lit(0)).alias("b")).first()["b"]
    new = days.select("ais_date").distinct().withColumn("_k", F.row_number().over(Window.orderBy("ais_date")))
    if counts is not None:
        new = new.join(counts, "ais_date", "left")
    else:
        new = new.withColumn("rows_loaded", F.lit(None).cast("bigint"))
    now = F.localtimestamp()
    complete = status == "complete"
    entry = new.select(
        (F.lit(int(base)) + F.col("_k")).cast("bigint").alias("load_id"),
        "ais_date",
        archive_name(F.col("ais_date")).alias("archive_name"),
        F.lit(status).alias("status"),
        (F.coalesce(F.col("rows_loaded"), F.lit(0)) if complete else F.lit(None)).cast("bigint").alias("rows_loaded"),
        now.alias("started_at"),
        (now if complete else F.lit(None)).cast("timestamp_ntz").alias("finished_at"),
    )
    entry.write.mode("append").parquet(ledger_path)


def daily_ais_ingest(
    spark: SparkSession,
    lines: DataFrame,
    load_log: DataFrame,
    out_dir: str,
    days: list[str] | None = None,
) -> DataFrame:
    """Load every landing file of each pending day into ``{out_dir}/pings``.

    ``lines`` are landing files as (path, line_no, line) rows; ``load_log``
    seeds the ledger kept at ``{out_dir}/load_log``.  ``days`` restricts the
    load to those file days.  Malformed lines go to ``{out_dir}/quarantine``
    with path, line number and reason.  Returns the stored ping table.
    """
    ledger_path = f"{out_dir}/load_log"
    ledger = _ledger(spark, ledger_path, load_log)
    complete = ledger.where(F.col("status") == F.lit("complete")).select("ais_date").distinct()
    todo = landing_days(lines).join(complete, "ais_date", "left_anti")
    if days is not None:
        todo = todo.where(F.col("ais_date").isin([dt.date.fromisoformat(d) for d in days]))
    todo = todo.cache()
    if todo.isEmpty():
        todo.unpersist()
        return read_pings(spark, f"{out_dir}/pings")
    selected = lines.withColumn("ais_date", file_day(F.col("path"))).join(F.broadcast(todo), "ais_date", "left_semi")
    _append_ledger(spark, ledger_path, todo, "started", None)
    parsed = stored(parse_lines(selected.drop("ais_date")), "parsed-lines")  # feeds both tables
    good = parsed.where(F.col("reason").isNull()).select(*AIS_COLUMNS, file_day(F.col("path")).alias("ais_date"))
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "path", "line_no", "line", "reason", file_day(F.col("path")).alias("ais_date"))
    # Lines of files whose path names no day belong to no load; they are set aside with every run.
    undated = lines.where(file_day(F.col("path")).isNull()).select(
        "path", "line_no", "line", F.lit("no_day").alias("reason"), F.lit(None).cast("date").alias("ais_date"))
    write_partitions(bad.unionByName(undated), f"{out_dir}/quarantine", "ais_date")
    write_partitions(good, f"{out_dir}/pings", "ais_date")
    pings = read_pings(spark, f"{out_dir}/pings")
    counts = pings.join(F.broadcast(todo), "ais_date", "left_semi").groupBy("ais_date").agg(
        F.count(F.lit(1)).alias("rows_loaded"))
    _append_ledger(spark, ledger_path, todo, "complete", counts)
    todo.unpersist()
    return pings


def archive_day_load(spark: SparkSession, days: DataFrame, load_log: DataFrame, base_url: str, out_dir: str) -> DataFrame:
    """Take each missing day of ``days`` (ais_date) from its remote archive to loaded pings, and profile it.

    Archives below ``base_url`` are stored in ``{out_dir}/raw`` and unpacked to
    ``{out_dir}/landing``; ``daily_ais_ingest`` loads them.  A day whose download
    fails is noted in ``{out_dir}/fetch_log`` and stays pending.  Returns the
    profile of the days this run loaded, each report counted in its archive's
    day; a run without missing days downloads, loads and returns nothing.
    """
    def complete() -> DataFrame:
        ledger = _ledger(spark, f"{out_dir}/load_log", load_log)
        return ledger.where(F.col("status") == F.lit("complete")).select("ais_date").distinct()

    # Stored, since the ledger it is read from grows during the run.
    todo = materialize(days.select("ais_date").distinct().join(complete(), "ais_date", "left_anti"))
    raw, landing = f"{out_dir}/raw", f"{out_dir}/landing"
    fetch_archives(archive_manifest(todo, base_url, raw)).write.mode("append").parquet(f"{out_dir}/fetch_log")
    if path_exists(spark, raw):
        unpack_archives(spark, raw, landing, set_aside=True).write.mode("append").parquet(f"{out_dir}/unpack_log")
    if path_exists(spark, landing):
        daily_ais_ingest(spark, read_landing_files(spark, landing), load_log, out_dir)
    loaded = todo.join(complete(), "ais_date", "left_semi")
    # The few days go to every task: a shuffle by day would put each day's pings into one.
    pings = read_pings(spark, f"{out_dir}/pings").join(F.broadcast(loaded), "ais_date", "left_semi")
    return ais_profile_report(pings, days=loaded)


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """The stored ping table (17 columns plus ais_date), empty when nothing is loaded yet."""
    if not path_exists(spark, path):
        from keelson.schemas import AIS_SCHEMA
        return spark.createDataFrame([], AIS_SCHEMA).withColumn("ais_date", F.lit(None).cast("date"))
    df = spark.read.parquet(path)
    return df.select(*AIS_COLUMNS, df["ais_date"].cast("date").alias("ais_date"))


def landing_day_profile(
    spark: SparkSession, lines: DataFrame, load_log: DataFrame, ais_date: str, out_dir: str
) -> DataFrame:
    """The command-line job for one date: load the day unless complete, then profile it.

    The profile covers every row parsed from the files of that day, read
    even when the ledger marks the day complete, so it never depends on the
    ledger; all rows count in the file's day.
    """
    day = dt.date.fromisoformat(ais_date)
    ledger = _ledger(spark, f"{out_dir}/load_log", load_log)
    done = ledger.where((F.col("status") == F.lit("complete")) & (F.col("ais_date") == F.lit(day))).limit(1).count() > 0
    if not done:
        daily_ais_ingest(spark, lines, ledger, out_dir, days=[ais_date])
    day_lines = lines.where(file_day(F.col("path")) == F.lit(day))
    rows = landing_pings(day_lines).select(*AIS_COLUMNS)
    return ais_profile_report(rows, day=F.lit(day))
