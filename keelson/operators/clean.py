"""Validation and cleaning of loaded pings.

The clean ping table every rule reads is built as: drop rows failing a
blocking rule (null key, coordinates out of range), keep one row per
(MMSI, BaseDateTime, LAT, LON), mask the COG/SOG/Heading sentinels as null,
and add flags for the IMO and the sparse fields.  Nothing is imputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.sentinels import (
    IMO_PLACEHOLDER,
    NAV_SENTINELS,
    imo_status,
    is_sentinel,
    masked,
)
from keelson.operators.profile import copies_of_rows
from keelson.schemas import AIS_COLUMNS, PING_KEY, PING_REST


def blocking_rules() -> list[tuple[str, Column]]:
    """Blocking validation rules in the order a row is tested; the first that holds is its reason."""
    return [
        ("mmsi_null", F.col("MMSI").isNull()),
        ("time_null", F.col("BaseDateTime").isNull()),
        ("position_null", F.col("LAT").isNull() | F.col("LON").isNull()),
        ("lat_out_of_range", (F.col("LAT") < -90.0) | (F.col("LAT") > 90.0)),
        ("lon_out_of_range", (F.col("LON") < -180.0) | (F.col("LON") > 180.0)),
    ]


def blocking_reason() -> Column:
    """Name of the first blocking rule a row fails, null when it passes all."""
    expr = F.lit(None).cast("string")
    for name, pred in reversed(blocking_rules()):
        expr = F.when(F.coalesce(pred, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def invalid_ping_quarantine(pings: DataFrame) -> DataFrame:
    """Rows failing a blocking rule, unchanged, with the first rule they fail."""
    return pings.select(*AIS_COLUMNS, blocking_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_pings(pings: DataFrame) -> DataFrame:
    """Rows passing every blocking rule; with the quarantine, a partition of the input."""
    return pings.where(blocking_reason().isNull())


def drop_exact_duplicates(pings: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, null equal to null."""
    return copies_of_rows(pings.select(*AIS_COLUMNS)).drop("_copies")


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per (MMSI, BaseDateTime, LAT, LON), chosen deterministically.

    Among rows of one key the least by the remaining 13 columns (ascending,
    nulls last, strings by code point) is kept.  Keys are nearly unique, so
    a map-side combine would not shrink the data: rows are shuffled once on
    the key and ranked in a single sort, and the result does not depend on
    row order or partitioning.
    """
    w = Window.partitionBy(*PING_KEY).orderBy(*[F.col(c).asc_nulls_last() for c in PING_REST])
    ranked = pings.select(*AIS_COLUMNS).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def flag_sentinels(pings: DataFrame) -> DataFrame:
    """Per ping: whether COG, SOG and Heading carry their sentinel (null gives false)."""
    return pings.select(
        "MMSI", "BaseDateTime", "LAT", "LON", "SOG", "COG", "Heading",
        is_sentinel("COG").alias("cog_unavailable"),
        is_sentinel("SOG").alias("sog_unavailable"),
        is_sentinel("Heading").alias("heading_unavailable"),
    )


def exclude_sentinels(pings: DataFrame, mode: str = "mask", columns: list[str] | None = None) -> DataFrame:
    """Exclude navigation sentinels before rules run.

    ``mode="mask"`` (the default) turns each sentinel into null and keeps
    every ping; ``mode="drop"`` removes whole pings carrying any sentinel,
    the literal reading of the cleaning plan.
    """
    columns = list(NAV_SENTINELS) if columns is None else columns
    if mode == "mask":
        return pings.withColumns({c: masked(c) for c in columns})
    if mode == "drop":
        any_sentinel = F.lit(False)
        for c in columns:
            any_sentinel = any_sentinel | is_sentinel(c)
        return pings.where(~any_sentinel)
    raise ValueError(f"unknown mode {mode!r}; use 'mask' or 'drop'")


def drop_sentinel_rows(pings: DataFrame) -> DataFrame:
    """Every ping carrying no COG, SOG or Heading sentinel, all columns unchanged."""
    return exclude_sentinels(pings.select(*AIS_COLUMNS), mode="drop")


def flag_unreliable_imo(pings: DataFrame) -> DataFrame:
    """Per ping: the IMO and whether it is missing, the placeholder or present."""
    return pings.select("MMSI", "BaseDateTime", "LAT", "LON", "IMO", imo_status().alias("imo_status"))


def sparse_field_flags(pings: DataFrame) -> DataFrame:
    """Per ping: Status, Draft, Cargo and whether each is missing; nothing imputed."""
    return pings.select(
        "MMSI", "BaseDateTime", "LAT", "LON", "Status", "Draft", "Cargo",
        F.col("Status").isNull().alias("status_missing"),
        F.col("Draft").isNull().alias("draft_missing"),
        F.col("Cargo").isNull().alias("cargo_missing"),
    )


def finish_clean(deduped: DataFrame) -> DataFrame:
    """Mask sentinels and add the date, IMO status and sparse-field flags."""
    return exclude_sentinels(deduped, mode="mask").select(
        *AIS_COLUMNS,
        F.to_date("BaseDateTime").alias("ais_date"),
        imo_status().alias("imo_status"),
        F.col("Status").isNull().alias("status_missing"),
        F.col("Draft").isNull().alias("draft_missing"),
        F.col("Cargo").isNull().alias("cargo_missing"),
    )


def clean_pings(pings: DataFrame) -> DataFrame:
    """The clean ping table: valid keys, one row per key, sentinels masked, flags added.

    Idempotent on its 17 AIS columns and independent of input order.
    """
    return finish_clean(dedupe_pings(valid_pings(pings.select(*AIS_COLUMNS))))


def quality_rules() -> list[tuple[str, Column]]:
    """Non-blocking rules: sentinels, IMO quality and sparse fields."""
    return [
        ("sog_unavailable", is_sentinel("SOG")),
        ("cog_unavailable", is_sentinel("COG")),
        ("heading_unavailable", is_sentinel("Heading")),
        ("imo_missing", F.col("IMO").isNull()),
        ("imo_placeholder", F.coalesce(F.col("IMO") == F.lit(IMO_PLACEHOLDER), F.lit(False))),
        ("status_missing", F.col("Status").isNull()),
        ("draft_missing", F.col("Draft").isNull()),
        ("cargo_missing", F.col("Cargo").isNull()),
    ]


def validation_report(pings: DataFrame) -> DataFrame:
    """Failures per named rule over all rows, zero counts included.

    Rows are hash-partitioned once on the ping key; grouping on all 17
    columns and then on the key both reuse that partitioning, so exact and
    key duplicates and every row-level rule cost a single shuffle.
    """
    rows = pings.select(*AIS_COLUMNS).repartition(*PING_KEY)
    exact = rows.groupBy(*AIS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    cnt = F.col("_copies")
    blocking = blocking_rules()
    rules = [(n, F.coalesce(p, F.lit(False))) for n, p in blocking] + quality_rules()
    per_key = exact.groupBy(*PING_KEY).agg(
        F.sum(cnt).alias("_rows"),
        F.sum(cnt - 1).alias("_exact"),
        *[F.sum(F.when(p, cnt).otherwise(0)).alias(f"_r{i}") for i, (_, p) in enumerate(rules)],
    )
    totals = per_key.agg(
        *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(rules))],
        F.sum("_exact").alias("_exact"),
        F.sum(F.col("_rows") - 1).alias("_key"),
    )
    items = [(n, F.col(f"_r{i}"), i < len(blocking)) for i, (n, _) in enumerate(rules)]
    items += [("exact_duplicate", F.col("_exact"), False), ("key_duplicate", F.col("_key"), False)]
    return totals.select(F.inline(F.array(*[
        F.struct(
            F.lit(n).alias("rule_name"),
            F.coalesce(v, F.lit(0)).cast("bigint").alias("n_failed"),
            F.lit(b).alias("blocking"),
        )
        for n, v, b in items
    ])))


def cleaning_audit_by_day(pings: DataFrame) -> DataFrame:
    """Per day: raw rows, quarantined, removed as duplicate key, kept, and masked values."""
    raw = pings.select(*AIS_COLUMNS)
    raw_days = raw.groupBy(F.to_date("BaseDateTime").alias("ais_date")).agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(blocking_reason().isNotNull()).alias("n_quarantined"),
    )
    deduped = dedupe_pings(valid_pings(raw))
    clean_days = deduped.groupBy(F.to_date("BaseDateTime").alias("ais_date")).agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if(is_sentinel("SOG")).alias("n_sog_masked"),
        F.count_if(is_sentinel("COG")).alias("n_cog_masked"),
        F.count_if(is_sentinel("Heading")).alias("n_heading_masked"),
    )
    zero = F.lit(0).cast("bigint")
    stacked = raw_days.select(
        "ais_date", "n_raw", "n_quarantined",
        zero.alias("n_clean"), zero.alias("n_sog_masked"), zero.alias("n_cog_masked"), zero.alias("n_heading_masked"),
    ).unionByName(
        clean_days.select(
            "ais_date", zero.alias("n_raw"), zero.alias("n_quarantined"),
            "n_clean", "n_sog_masked", "n_cog_masked", "n_heading_masked",
        )
    )
    out = stacked.groupBy("ais_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ["n_raw", "n_quarantined", "n_clean", "n_sog_masked", "n_cog_masked", "n_heading_masked"]]
    )
    return out.select(
        "ais_date", "n_raw", "n_quarantined",
        (F.col("n_raw") - F.col("n_quarantined") - F.col("n_clean")).alias("n_key_removed"),
        "n_clean", "n_sog_masked", "n_cog_masked", "n_heading_masked",
    )
