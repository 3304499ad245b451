"""Profiling of loaded tables: shape, schema, sentinels, nulls, duplicates, categories.

Each profile is one aggregation pass (or one grouping pass for duplicate
counting), never one pass per column, and returns a small DataFrame instead
of printing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.sentinels import (
    COG_UNAVAILABLE,
    HEADING_UNAVAILABLE,
    IMO_PLACEHOLDER,
    SOG_UNAVAILABLE,
)
from keelson.schemas import AIS_COLUMNS, PING_KEY

# The four harbor sizes the port index documents.
KNOWN_HARBOR_SIZES = ["Very Small", "Small", "Medium", "Large"]


def _unpivot(pairs: list[tuple[Column, Column]], names: tuple[str, str]) -> Column:
    """An ``inline`` generator turning (name, value) pairs into rows."""
    a, b = names
    return F.inline(F.array(*[F.struct(x.alias(a), y.alias(b)) for x, y in pairs]))


def sentinel_predicates() -> list[tuple[str, Column]]:
    """Named predicates for the in-band sentinels; null never matches."""
    return [
        ("COG_360", F.col("COG") == F.lit(COG_UNAVAILABLE)),
        ("SOG_102_3", F.col("SOG") == F.lit(SOG_UNAVAILABLE)),
        ("Heading_511", F.col("Heading") == F.lit(HEADING_UNAVAILABLE)),
        ("IMO_placeholder", F.col("IMO") == F.lit(IMO_PLACEHOLDER)),
    ]


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table (duplicates included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each column of each table in order with its lower-case type name."""
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def sentinel_counts(pings: DataFrame) -> DataFrame:
    """Counts of COG 360, SOG 102.3, Heading 511 and the placeholder IMO."""
    preds = sentinel_predicates()
    wide = pings.agg(*[F.count_if(p).alias(n) for n, p in preds])
    return wide.select(
        _unpivot([(F.lit(n), F.col(n).cast("bigint")) for n, _ in preds], ("item", "n"))
    )


def null_counts(pings: DataFrame) -> DataFrame:
    """Null count of every column, zeros included, with its 1-based position."""
    cols = pings.columns
    wide = pings.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("bigint").alias("n_null"),
        )
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


def null_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and percentage of rows for every column with at least one null."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        rows = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("n_null"))
            for i, c in enumerate(cols)
        ])
        parts.append(
            wide.select(F.col("_rows"), F.inline(rows))
            .where(F.col("n_null") > 0)
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "n_null",
                F.try_divide(F.lit(100.0) * F.col("n_null"), F.col("_rows")).alias("pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_duplicate_total(df: DataFrame) -> Column:
    """Aggregate over ``df.groupBy(all columns).count()``: copies beyond the first."""
    return F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint")


def copies_of_rows(df: DataFrame) -> DataFrame:
    """Each distinct row of ``df``, null equal to null, with ``_copies``, how often it occurs.

    Rows are dealt out by their content before they are grouped.  Nearly all
    rows differ, so grouping them where they are read would save no shuffling
    and hold a task's whole share of the input in memory.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows minus distinct rows, null equal to null, per table.

    Grouping on every column shuffles each row once; a task keeps one row and
    a count for all copies of a row.
    """
    parts = []
    for name, df in tables.items():
        grouped = copies_of_rows(df)
        parts.append(
            grouped.agg(exact_duplicate_total(grouped).alias("n_duplicates")).select(
                F.lit(name).alias("table_name"), "n_duplicates"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each exact value of ``column``; null is one group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def is_known_harbor_size(column: str = "harbor_size") -> Column:
    """True only for one of the four documented sizes; null gives false."""
    return F.coalesce(F.col(column).isin(KNOWN_HARBOR_SIZES), F.lit(False))


def unknown_harbor_sizes(ports: DataFrame) -> DataFrame:
    """Port rows whose size is null or not exactly one of the known sizes."""
    return ports.where(~is_known_harbor_size()).select(
        "port_number", "main_port_name", "harbor_size"
    )


def quoted(column: Column) -> Column:
    """The value between single quotes, so whitespace stays visible."""
    return F.concat(F.lit("'"), column, F.lit("'"))


def utf8_hex(column: Column) -> Column:
    """Lower-case hex of the value's UTF-8 bytes (tabs and no-break spaces show)."""
    return F.lower(F.hex(F.encode(column, "UTF-8")))


def unknown_harbor_size_counts(ports: DataFrame) -> DataFrame:
    """Count of each unrecognised size value, with quoted and hex forms."""
    return (
        unknown_harbor_sizes(ports)
        .groupBy("harbor_size")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(
            "harbor_size",
            quoted(F.col("harbor_size")).alias("quoted"),
            utf8_hex(F.col("harbor_size")).alias("utf8_hex"),
            "n",
        )
    )


def blank_harbor_size_cells(ports: DataFrame) -> DataFrame:
    """Cells that are null or exactly '' (the test that single spaces slip past)."""
    return ports.where(F.coalesce(F.col("harbor_size"), F.lit("")) == F.lit("")).select(
        "port_number", "harbor_size"
    )


def value_type_counts(ports: DataFrame, column: str = "harbor_size") -> DataFrame:
    """Cells by runtime kind: 'null' for missing cells, 'string' for any text."""
    kind = F.when(F.col(column).isNull(), F.lit("null")).otherwise(F.lit("string"))
    return ports.groupBy(kind.alias("value_type")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def first_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` then every other column, nulls last.

    Planned as a per-partition top-k followed by a merge of ``n`` rows per
    partition, so nothing but the result reaches one task.
    """
    rest = [c for c in df.columns if c not in order]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order + rest]).limit(n)


def first_pings(pings: DataFrame, n: int = 5) -> DataFrame:
    """First pings by vessel, time and position: a quick look at raw data."""
    return first_rows(pings, PING_KEY, n)


def weather_request_params(pings: DataFrame) -> DataFrame:
    """Vessel, position and date of every ping, the inputs of a weather request."""
    return pings.select("MMSI", "LAT", "LON", F.to_date("BaseDateTime").alias("request_date"))


def _report_rows(items: list[tuple[str, str, Column, Column]]) -> Column:
    return F.inline(F.array(*[
        F.struct(
            F.lit(s).alias("section"),
            (i if isinstance(i, Column) else F.lit(i)).alias("item"),
            n.cast("bigint").alias("n"),
            p.cast("double").alias("pct"),
        )
        for s, i, n, p in items
    ]))


def ais_profile_report(pings: DataFrame, day: Column | None = None, days: DataFrame | None = None) -> DataFrame:
    """How dirty each day of pings is: shape, sentinels, null rates, exact duplicates.

    One shuffle: rows are grouped on all 17 columns (which also yields the
    duplicate count), and every other figure is summed from those groups
    per day.  ``day`` overrides the grouping date (default: date of
    BaseDateTime, null time in its own group).  With ``days``, pings carry
    their own ais_date, and each day listed there is reported, with zeros
    when it has no pings.
    """
    cols = [c for c in AIS_COLUMNS if c in pings.columns]
    own_day = [] if days is None else ["ais_date"]
    grouped = copies_of_rows(pings.select(*own_day, *cols))
    cnt = F.col("_copies")
    aggs = [F.sum(cnt).alias("_rows"), F.sum(cnt - 1).alias("_dups")]
    aggs += [F.sum(F.when(p, cnt).otherwise(0)).alias(f"_s{i}") for i, (_, p) in enumerate(sentinel_predicates())]
    aggs += [F.sum(F.when(F.col(c).isNull(), cnt).otherwise(0)).alias(f"_n{i}") for i, c in enumerate(cols)]
    if days is not None:
        per_day = days.select("ais_date").distinct().join(grouped.groupBy("ais_date").agg(*aggs), "ais_date", "left")
    elif day is None:
        per_day = grouped.groupBy(F.to_date("BaseDateTime").alias("ais_date")).agg(*aggs)
    else:
        # One fixed day: a global aggregate, so an empty input still reports zeros.
        per_day = grouped.agg(*aggs).select(day.alias("ais_date"), "*")
    per_day = per_day.select(
        "ais_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in per_day.columns if c != "ais_date"]
    )
    rows = F.col("_rows")
    null_d = F.lit(None).cast("double")
    items = [("shape", "rows", rows, null_d), ("shape", "columns", F.lit(len(cols)), null_d)]
    items += [("sentinel", n, F.col(f"_s{i}"), null_d) for i, (n, _) in enumerate(sentinel_predicates())]
    items += [("nulls", c, F.col(f"_n{i}"), F.try_divide(F.lit(100.0) * F.col(f"_n{i}"), rows)) for i, c in enumerate(cols)]
    items += [("duplicates", "exact_duplicates", F.col("_dups"), null_d)]
    return (
        per_day.select("ais_date", _report_rows(items))
        .where((F.col("section") != F.lit("nulls")) | (F.col("n") > 0))
    )


def port_profile_report(ports: DataFrame) -> DataFrame:
    """Port index profile: shape, null rates, duplicates, size breakdown, unknown sizes."""
    cols = ports.columns
    wide = ports.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    null_d = F.lit(None).cast("double")
    rows = F.col("_rows")
    items = [("shape", "rows", rows, null_d), ("shape", "columns", F.lit(len(cols)), null_d)]
    items += [("nulls", c, F.col(f"_n{i}"), F.try_divide(F.lit(100.0) * F.col(f"_n{i}"), rows)) for i, c in enumerate(cols)]
    head = wide.select(_report_rows(items)).where(
        (F.col("section") != F.lit("nulls")) | (F.col("n") > 0)
    )
    grouped = ports.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    dups = grouped.agg(exact_duplicate_total(grouped).alias("n")).select(
        F.lit("duplicates").alias("section"), F.lit("exact_duplicates").alias("item"), "n", null_d.alias("pct")
    )
    sizes = value_counts(ports, "harbor_size").select(
        F.lit("harbor_size").alias("section"), F.col("harbor_size").alias("item"), "n", null_d.alias("pct")
    )
    unknown = (
        ports.where(~is_known_harbor_size())
        .groupBy("harbor_size")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(
            F.lit("unknown_harbor_size").alias("section"),
            F.coalesce(quoted(F.col("harbor_size")), F.lit("None")).alias("item"),
            "n",
            null_d.alias("pct"),
        )
    )
    return head.unionByName(dups).unionByName(sizes).unionByName(unknown)
