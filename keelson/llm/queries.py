"""The operators applied to the tables of one data folder.

Each function takes the session and the folder, and returns one row per
document, vector pair or page.  Texts and spans are reduced to counts and
digests; the operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import html_text
from keelson.llm.copied_words import remove_copied_passages
from keelson.llm.decontaminate import find_benchmark_text, n_hit
from keelson.llm.html_text import extract_text
from keelson.llm.language import identify_language, train_on
from keelson.llm.licenses import find_licenses
from keelson.llm.line_dedup import drop_common_lines
from keelson.llm.mixing import mix_sources
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.ranked_search import rank_documents
from keelson.llm.repeats import remove_repeats
from keelson.llm.secrets import BASE_KINDS, find_secrets, spans_text
from keelson.llm.vector_search import nearest_vectors
from keelson.sources.tables import read_table


def shared_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its lines ten or more documents share, and a digest of the text without them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", F.sha2("line_dedup.text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words lie in a ten-word passage of a benchmark item, and which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "benchmark.n_words",
        n_hit().alias("n_hit"),
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        (F.size("benchmark.words") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the places that hold passwords, tokens and keys."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its language as told by a network trained on three quarters of the labelled documents."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = train_on(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by cosine."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in random order."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the group of documents that share four fifths of its four-word shingles, and whether it stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle=4).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the license statements it holds and where they stand."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_statements"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("licenses"),
        F.array_join(F.transform("licenses", lambda s: F.concat_ws(":", s["license"], s["start"], s["end"])), ",").alias("spans"),
    )


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere in passages of 200 bytes or more, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page, its article without menus, adverts, comments and markup."""
    pages = read_table(spark, base_dir, "pages")
    text = F.coalesce("main_text", F.lit(""))
    return extract_text(pages, html_text.train_on(pages)).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )


def documents_for_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    docs, items = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    return rank_documents(docs, items).select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def copied_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words stand in passages of 35 words that occur elsewhere, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("copied.passages", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_copied_passages(docs).select(
        "doc_id", "copied.n_words", removed.alias("n_removed"), F.sha2("copied.text", 256).alias("kept_sha256")
    )
