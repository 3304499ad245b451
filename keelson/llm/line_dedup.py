"""Remove lines that many documents share, such as menus and legal notices.

Lines are exploded, normalised and hashed; documents are counted per hash; and
lines whose hash reaches the threshold are dropped, the rest put back together
in order.  Everything runs as built-in expressions.  Only hashes and positions
are exploded; each text crosses the network once, when it meets the positions
to drop.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import new_work_dir

SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """A line as it is compared: ASCII white space stripped at both ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(SPACE))
    # lower() changes other letters too, so it serves only lines that are all ASCII.
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def _hashes(*cols: Column) -> list[Column]:
    """Two independent 64-bit hashes: together wide enough to stand for the value."""
    return [F.xxhash64(*cols).alias("h1"), F.xxhash64(F.lit("second"), *cols).alias("h2")]


def common_lines(
    docs: DataFrame, text: str = "text", min_docs: int = 10, min_length: int = 1, copies: bool = True
) -> DataFrame:
    """Hashes (h1, h2) of line keys found in at least ``min_docs`` documents, with their count.

    Without ``copies``, documents with equal texts count as one.
    """
    keys = F.array_distinct(F.transform(F.split(F.col(text), "\n"), line_key))
    of_text = [] if copies else [F.xxhash64(text).alias("text_hash")]
    lines = docs.select(*of_text, F.explode(keys).alias("key")).where(F.length("key") >= min_length)
    lines = lines.select(*_hashes(F.col("key")), *(["text_hash"] if of_text else []))
    return (
        (lines if copies else lines.distinct())
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
    )


def drop_common_lines(
    docs: DataFrame, id: str = "doc_id", text: str = "text", min_docs: int = 10, min_length: int = 1, copies: bool = True
) -> DataFrame:
    """``docs`` with a struct column ``line_dedup`` of (text, n_lines, n_dropped).

    ``line_dedup.text`` is the text without the lines found in ``min_docs`` or
    more documents.  A null or empty text is one empty line and stays empty.
    Each row counts as one document, so repeated rows count repeatedly; without
    ``copies``, all documents with the same text count once.  A
    column of ``docs`` already named ``line_dedup`` is replaced; others may have
    any name.
    """
    spark = docs.sparkSession
    # Packed into one column, so that no name of ``docs`` meets a name used here.
    docs = docs.drop("line_dedup").select(F.struct("*").alias("doc"))
    id, text = f"doc.{id}", f"doc.{text}"
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    path = new_work_dir(spark, "common-lines")
    common_lines(docs, text, min_docs, min_length, copies).select("h1", "h2").write.parquet(path)
    common = spark.read.parquet(path)

    row_key = [F.xxhash64(id, text), F.xxhash64(F.lit("row"), text, id)]
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    drops = (
        docs.select(row_key[0].alias("_row1"), row_key[1].alias("_row2"),
                    F.posexplode(F.transform(lines, line_key)).alias("_at", "_key"))
        .where(F.length("_key") >= min_length)
        .select("_row1", "_row2", "_at", *_hashes(F.col("_key")))
        .join(common, ["h1", "h2"])
        .groupBy("_row1", "_row2")
        .agg(F.array_sort(F.collect_set("_at")).alias("_drops"))
    )

    # The runs of kept lines between one dropped position and the next.
    def kept_run(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get("_drops", i - 1) + 1)
        end = F.coalesce(F.get("_drops", i), F.size("_lines"))
        return F.slice("_lines", start + 1, end - start)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("_drops")), kept_run))
    result = F.when(
        F.col("_drops").isNull(),
        F.struct(F.coalesce(F.col(text), F.lit("")).alias("text"),
                 F.size("_lines").cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")),
    ).otherwise(
        F.struct(F.array_join(kept, "\n").alias("text"),
                 F.size("_lines").cast("long").alias("n_lines"), F.size("_drops").cast("long").alias("n_dropped"))
    )
    return (
        docs.withColumns({"_row1": row_key[0], "_row2": row_key[1]})
        .join(drops, ["_row1", "_row2"], "left")
        .withColumn("_lines", lines)
        .withColumn("line_dedup", result)
        .select("doc.*", "line_dedup")
    )


DROP_COMMON_LINES = r"""
WITH lines AS (
    SELECT doc_id, i, line,
           translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                 generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i
          FROM documents)
),
common AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
"""
