"""Remove passages of many words that occur more than once in a corpus.

Hashing every window of the wanted length would put each word of the corpus on
the network.  Instead, short windows are hashed at the places of a difference
cover only: places modulo a period, chosen so that any two equal passages have
such a window at the same distance from their start.  Short windows that occur
once are dropped.  The others are extended: the whole windows around them are
hashed and counted, and those that occur more than once are removed.

Windows are shuffled once and counted where they are sorted.  Spark keeps on disk
what exceeds its memory, so a passage may stand in a third of all documents.
Equal texts are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.shingles import in_slices, mix, shingle_hashes, word_hashes
from keelson.session import stored

RUNS = "array<struct<start: int, end: int>>"


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """The fewest places below ``period`` of which two lie at any given distance, modulo ``period``."""
    for size in range(1, period + 1):
        for rest in combinations(range(1, period), size - 1):
            places = (0, *rest)
            if len({(a - b) % period for a in places for b in places}) == period:
                return places
    return ()


def _anchors(text: Column, words: int, period: int) -> Column:
    """Hashes of the windows of ``words`` - ``period`` + 1 words at the places of the cover, in order."""
    size, cover = words - period + 1, np.array(difference_cover(period))

    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        out = []
        for some in in_slices(texts.tolist()):
            hashes, counts = word_hashes(some, None)
            joined, at = shingle_hashes(hashes, size), 0
            for n in counts:
                places = (np.arange(0, n if n >= words else 0, period)[:, None] + cover).ravel()
                out.append(joined[at + places[places <= n - size]].astype(np.int64))
                at += n
        return pd.Series(out, dtype=object)

    return of(text.cast("binary"))


def _merged(starts: Column, before: int, after: int) -> Column:
    """Runs of the places from ``before`` ahead of each start until ``after`` behind it."""

    @F.pandas_udf(RUNS)
    def of(lists: pd.Series) -> pd.Series:
        out = []
        for some in lists:
            places = np.unique(some)
            cuts = np.flatnonzero(np.diff(places) > before + after)
            first, last = np.r_[places[:1], places[cuts + 1]], np.r_[places[cuts], places[-1:]]
            out.append([{"start": max(a - before, 0), "end": b + after} for a, b in zip(first.tolist(), last.tolist(), strict=True)])
        return pd.Series(out, dtype=object)

    return of(starts)


def _windows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(id, t, h1, h2, at) of each window of ``words`` words that starts in the runs ``near`` of rows (id, t, text, near)."""
    for batch in batches:
        ids, marks = (batch.column(c).to_numpy() for c in ("id", "t"))
        near, row = iter(batch.column("near").to_pylist()), 0
        for some in in_slices(batch.column("text").to_pylist()):
            hashes, counts = word_hashes(some, None)
            joined = shingle_hashes(hashes, words), shingle_hashes(mix(~hashes), words)
            starts = np.cumsum(counts) - counts
            places = [
                np.concatenate([np.arange(r["start"], min(r["end"], n - words + 1)) for r in own])
                for n, own in zip(counts, near, strict=False)
            ]
            owner, at = np.repeat(np.arange(len(some)), [len(p) for p in places]), np.concatenate(places)
            h1, h2 = (h[starts[owner] + at] for h in joined)
            columns = [ids[row + owner], marks[row + owner], h1.astype(np.int64), h2.astype(np.uint32).view(np.int32), at.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "t", "h1", "h2", "at"])
            row += len(some)


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key occurs more than once, found in one shuffle of the rows."""
    return rows.withColumn("n", F.count("*").over(Window.partitionBy(*key))).where("n > 1").drop("n")


def _key(id: str, text: str) -> list[Column]:
    """What names a row here: its id and, as ids may repeat, a hash of its text."""
    return [F.coalesce(F.col(id).cast("long"), F.lit(0)).alias("id"), F.hash(text).alias("t")]


def copied_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 35) -> DataFrame:
    """(id, t, runs): the words of a text covered by windows of ``words`` words that also start elsewhere.

    A text that occurs more than once is covered whole.
    """
    period = max(1, min(21, words * 3 // 5))
    cover = F.array(*map(F.lit, difference_cover(period)))
    texts = docs.where(F.col(text).isNotNull()).select(*_key(id, text), F.col(text).alias("text"))
    hashed = texts.select("id", "t", F.xxhash64("text").alias("text1"), F.xxhash64(F.lit("second"), "text").alias("text2"))
    first = hashed.groupBy("text1", "text2").agg(F.min(F.struct("id", "t")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(
        hashed.join(first, ["text1", "text2"]).select("id", "t", (F.struct("id", "t") > F.col("first")).alias("later")).distinct(),
        "copied-texts",
    )

    anchors = texts.select("id", "t", F.posexplode(_anchors(F.col("text"), words, period)).alias("k", "h"))
    place = F.expr(f"k div {len(difference_cover(period))}") * period + F.get(cover, F.col("k") % F.size(cover))
    near = (
        _repeated(anchors, "h").groupBy("id", "t").agg(F.collect_list(place.cast("int")).alias("starts"))
        .select("id", "t", _merged(F.col("starts"), period - 1, 1).alias("near"))
    )
    near = stored(near.join(copies.where("later"), ["id", "t"], "left_anti"), "copied-anchors")
    windows = (
        texts.join(near, ["id", "t"]).select("id", "t", F.col("text").cast("binary").alias("text"), "near")
        .mapInArrow(lambda batches: _windows(batches, words), "id long, t int, h1 long, h2 int, at int")
    )
    found = (
        _repeated(windows, "h1", "h2").groupBy("id", "t").agg(F.collect_list("at").alias("starts"))
        .select("id", "t", _merged(F.col("starts"), 0, words).alias("runs"))
    )
    whole = F.array(F.struct(F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))).cast(RUNS)
    return found.join(copies, ["id", "t"], "left_anti").union(copies.select("id", "t", whole))


def remove_copied_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 35) -> DataFrame:
    """``docs`` with a struct column ``copied`` of (n_words, passages, text).

    ``passages`` are the (start, end) of the stretches of words that other
    places of the corpus, or of the same text, hold too in windows of ``words``
    words; ``text`` is the rest, its words joined by one space.  Words are runs
    of characters other than ASCII white space, compared as they are.  A null
    text has no words.  Rows that repeat are copies of each other, and so are
    all other equal texts of at least ``words`` words: nothing of them stays.
    ``id`` is an integer column; it may repeat or be null.  A column of ``docs``
    already named ``copied`` is replaced; others may have any name.
    """

    @F.pandas_udf(f"n_words: bigint, passages: {RUNS}, text: string")
    def split(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for content, own in zip(texts, runs, strict=True):
            found, kept, passages, at = (content or b"").split(), [], [], 0
            for run in own if own is not None and len(found) >= words else []:
                passages.append({"start": run["start"], "end": min(run["end"], len(found))})
                kept += found[at : run["start"]]
                at = run["end"]
            out.append((len(found), passages, b" ".join(kept + found[at:]).decode()))
        return pd.DataFrame(out, columns=["n_words", "passages", "text"])

    docs = docs.drop("copied").select(F.struct("*").alias("doc"))
    id, text = f"doc.{id}", f"doc.{text}"
    passages = stored(copied_passages(docs, id, text, words), "copied-passages")
    return (
        docs.select("doc", *_key(id, text))
        .join(passages, ["id", "t"], "left")
        .withColumn("copied", split(F.col(text).cast("binary"), F.col("runs")))
        .select("doc.*", "copied")
    )
