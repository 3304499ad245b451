"""Prepare a text corpus for training: from raw documents to a deduplicated mixture.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept and returns documents with the same columns; the last adds the
number of each copy.  ``run`` stores every step's result as Parquet in the shared
checkpoint folder, so a lost executor or a failed step costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontaminate import find_benchmark_text
from keelson.llm.language import identify_language, train_on
from keelson.llm.line_dedup import drop_common_lines
from keelson.llm.mixing import mix_sources
from keelson.llm.near_duplicates import near_duplicates
from keelson.session import stored
from keelson.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc``, which keeps its columns apart from those that operators add."""
    return docs.select(F.struct("*").alias("doc"))


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, min_score: float = 0.3) -> DataFrame:
    """Drops documents without letters and those that resemble no language more than the others.

    If no document has a language to learn from, all stay.
    """
    model = train_on(docs)
    if model is None:
        return docs
    found = identify_language(packed(docs), model, "doc.text")
    return found.where((F.col("language.lang") != "und") & (F.col("language.score") >= min_score)).select("doc.*")


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes the lines that ten or more different texts share; every document stays, a null text as an empty one.

    Documents with the same text count as one: their copies are for the next stage, which keeps one of them whole.
    """
    changed = {"text": F.col("line_dedup.text"), "n_chars": F.length("line_dedup.text").cast("long")}
    columns = [changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    return drop_common_lines(packed(docs), "doc.doc_id", "doc.text", copies=False).select(*columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that share an id count as one document, of which one row stays.
    Rows without an id stay.
    """
    groups = (
        near_duplicates(docs).groupBy(F.col("id").alias("doc_id"))
        .agg(F.max("component").alias("component"), F.count("*").alias("n_rows"))
    )
    # Stored, so that Spark knows that these ids are few and need not shuffle all texts to find them.
    special = stored(groups.where("component <> doc_id OR n_rows > 1"), "repeated-ids")
    repeated = special.where("n_rows > 1")
    single = docs.join(special, "doc_id", "left_anti")
    once = docs.join(repeated.where("component = doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(once).select(*docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or all words of a shorter one."""
    found = find_benchmark_text(packed(docs), read_table(spark, sf_dir, "benchmark"), "doc.text")
    return found.where(F.size("benchmark.words") == 0).select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that small sources gain weight, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language", in_known_language),
    ("common lines", without_common_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark text", without_benchmark_text),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
