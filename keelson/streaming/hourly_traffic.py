"""Reports and distinct vessels per hour, counted as reports stream in.

Each micro-batch is reduced to (hour, vessel, reports) partials and
stored under its batch id.  The hourly table sums the partials and counts
distinct vessels over them, so a late report is counted in its own hour
no matter when it arrives, and no state grows without bound in the
stream itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.timekeys import epoch_seconds, from_epoch_seconds
from keelson.schemas import AIS_SCHEMA
from keelson.streaming.common import read_batches, write_batch

PARTIAL_SCHEMA = "window_start timestamp_ntz, MMSI bigint, n bigint"


def hour_start(ts) -> "F.Column":
    """Start of the clock hour holding ``ts``."""
    return from_epoch_seconds(F.floor(epoch_seconds(ts) / F.lit(3600)) * F.lit(3600))


def hourly_partials(pings: DataFrame) -> DataFrame:
    """(hour, vessel, reports) for the rows of one batch; rows without time are ignored."""
    return pings.where(F.col("BaseDateTime").isNotNull()).groupBy(
        hour_start(F.col("BaseDateTime")).alias("window_start"), "MMSI"
    ).agg(F.count(F.lit(1)).alias("n"))


def start_hourly_traffic(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Start the stream over Parquet ping files arriving in ``source_dir``; process what is there, then stop."""
    stream = spark.readStream.schema(AIS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    partial_root = f"{out_dir}/partials"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_partials(batch), partial_root, batch_id)

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly table from every stored batch: reports and distinct vessels per hour."""
    partials = read_batches(spark, f"{out_dir}/partials", PARTIAL_SCHEMA)
    return partials.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_reports"), F.countDistinct("MMSI").alias("n_vessels")
    )
