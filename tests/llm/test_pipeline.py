"""The stages of the corpus pipeline on small made-up documents with odd rows and columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "language string, line_dedup string, benchmark string, mean string, parts string, doc string, _drops string, copy string"
)


def words(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bdfgklmn" for b in ("al", "en", "or", "ut")], k=n))


def rows(texts, first_id=0):
    return [(i, t, "xx", f"s{i % 2}", len(t or ""), *"abcdefgh") for i, t in enumerate(texts, first_id)]


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, words(100, 12)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda x: (x is None, x))


def test_language_stage(spark, base_dir):
    docs = spark.createDataFrame(rows([words(1), None, "", "12 !", words(2)]), COLUMNS)
    kept = pipeline.in_known_language(spark, docs, base_dir)
    assert ids(kept) == [0, 4] and kept.columns == docs.columns and kept.first().language == "a"
    assert ids(pipeline.in_known_language(spark, docs.replace("xx", None, "lang"), base_dir)) == [0, 1, 2, 3, 4]


def test_line_stage(spark, base_dir):
    docs = spark.createDataFrame(rows([f"Menu\nown {i}" for i in range(10)] + [None]), COLUMNS)
    kept = pipeline.without_common_lines(spark, docs, base_dir)
    assert kept.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars, r.line_dedup, r["_drops"]) for r in kept.collect()}
    assert got == {**{i: (f"own {i}", 5, "b", "g") for i in range(10)}, 10: ("", 0, "b", "g")}


def test_one_of_many_equal_documents_survives_whole(spark, base_dir):
    docs = spark.createDataFrame(rows([words(7) + "\n" + words(8)] * 12 + [f"menu\n{words(i)}" for i in range(20, 30)]), COLUMNS)
    kept = pipeline.one_of_each_group(spark, pipeline.without_common_lines(spark, docs, base_dir), base_dir)
    assert {r.doc_id: r.text for r in kept.collect()} == {0: docs.first().text, **{i - 8: words(i) for i in range(20, 30)}}


def test_near_duplicate_stage(spark, base_dir):
    texts = [words(1), words(1), words(1) + " end", words(2), None, ""]
    given = rows(texts)
    docs = spark.createDataFrame([*given, given[0], given[3], given[3], (None, words(1), *given[0][2:])], COLUMNS)
    kept = pipeline.one_of_each_group(spark, docs, base_dir)
    assert ids(kept) == [0, 3, 4, 5, None] and kept.columns == docs.columns


def test_benchmark_stage(spark, base_dir):
    docs = spark.createDataFrame(rows([words(1) + " " + words(100, 12).upper(), words(3), None]), COLUMNS)
    kept = pipeline.without_benchmark_text(spark, docs, base_dir)
    assert ids(kept) == [1, 2] and kept.columns == docs.columns and kept.first().benchmark == "c"


def test_mixing_stage(spark, base_dir):
    docs = spark.createDataFrame(rows([words(i) for i in range(200)]), COLUMNS)
    mixed = pipeline.mixed(spark, docs, base_dir)
    assert mixed.columns == docs.columns and mixed.count() == pytest.approx(200, rel=0.25)
    assert {(r["mean"], r["parts"]) for r in mixed.collect()} == {("d", "e")}


def test_empty_documents_pass_all_stages(spark, base_dir):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, base_dir)
        assert docs.isEmpty() and docs.columns == spark.createDataFrame([], COLUMNS).columns
