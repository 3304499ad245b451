"""Find benchmark questions and answers inside documents.

The windows of all benchmark items form one Aho-Corasick automaton.  Each
document is normalised and scanned once, and matches are mapped back to word
numbers and to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import materialize

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLD = bytes.maketrans(
    ascii_uppercase.encode() + bytes(c for c in range(128) if not chr(c).isalnum()),
    ascii_lowercase.encode() + b" " * sum(not chr(c).isalnum() for c in range(128)),
)
_HITS = "words: array<struct<first: int, last: int>>, chars: array<struct<start: int, end: int>>, items: array<string>, n_words: bigint"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def benchmark_windows(items: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """Distinct windows (window, ids): every ``size`` consecutive words of an item, or all words of a shorter one."""

    @F.pandas_udf("array<string>")
    def windows(texts: pd.Series) -> pd.Series:
        def of(text):
            words = words_of(text)
            count = max(1, len(words) - size + 1) if words else 0
            return sorted({b" ".join(words[i : i + size]).decode() for i in range(count)})

        return texts.map(of)

    return (
        items.select(F.col(id).cast("string").alias("id"), F.explode(windows(F.col(text).cast("binary"))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("id").alias("ids"))
    )


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Union of inclusive (first, last) ranges, in order; touching ranges join."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    new = np.r_[True, ranges[1:, 0] > reach[:-1] + 1]
    return np.c_[ranges[new, 0], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(ranges) - 1]]]


def _scanner(windows: list[tuple[str, list[str]]]):
    """A function from one UTF-8 text to (merged word ranges, item ids, number of words)."""
    automaton = ahocorasick.Automaton()
    for number, (window, _) in enumerate(windows):
        automaton.add_word(f" {window} ", (number, len(window), window.count(" ")))
    automaton.make_automaton()

    def scan(text: bytes | None):
        words = words_of(text)
        if not words or not windows:
            return None, set(), len(words)
        line = f" {b' '.join(words).decode()} "
        found = list(automaton.iter(line))
        if not found:
            return None, set(), len(words)
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        # A match ends at the space after its last word.
        last = np.searchsorted(spaces, [end for end, _ in found]) - 1
        ranges = np.c_[last - [more for _, (_, _, more) in found], last]
        return _merged(ranges), {x for number in {m[0] for _, m in found} for x in windows[number][1]}, len(words)

    return scan


def _char_spans(text: bytes, ranges: np.ndarray) -> list[dict]:
    """Code-point spans in the original text of ranges of words."""
    at = np.array([m.span() for m in WORD.finditer(text)])
    points = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return [{"start": int(points[at[a, 0]]), "end": int(points[at[b, 1]])} for a, b in ranges]


def _scan_with(windows: Broadcast):
    """A column function (text, hits so far) that adds the hits of ``windows``."""

    @F.pandas_udf(_HITS)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        look = _scanner(windows.value)
        for texts, before in batches:
            rows = []
            for body, words, items in zip(texts, before["words"], before["items"], strict=True):
                ranges, ids, count = look(body)
                if words is not None and len(words):
                    old = np.array([[w["first"], w["last"]] for w in words])
                    ranges = old if ranges is None else _merged(np.r_[old, ranges])
                    ids |= set(items)
                if ranges is None:
                    rows.append(([], [], [], count))
                else:
                    rows.append(([{"first": int(a), "last": int(b)} for a, b in ranges],
                                 _char_spans(body, ranges), sorted(ids), count))
            yield pd.DataFrame(rows, columns=["words", "chars", "items", "n_words"])

    return scan


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    automaton_windows: int = 500_000,
) -> DataFrame:
    """``docs`` with a struct column ``benchmark`` of (words, chars, items, n_words).

    ``words`` and ``chars`` are the merged ranges of words (first and last,
    from 0) and of characters (end exclusive) that lie in any occurrence of a
    benchmark window; ``items`` are the ids of the items found, sorted as
    strings.  A null text has no words.  Items without words match nothing;
    one with a null id marks words but is not listed.  A column of ``docs``
    already named ``benchmark`` is replaced.

    An automaton holds about ``automaton_windows`` windows; a larger benchmark
    is scanned for with several, one after the other.
    """
    spark = docs.sparkSession
    all_windows = materialize(benchmark_windows(benchmark, item_id, item_text, window))
    parts = max(1, -(-all_windows.count() // automaton_windows))
    out = docs.withColumn("benchmark", F.lit(None).cast(f"struct<{_HITS}>"))
    for part in range(parts):
        mine = all_windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        scan = _scan_with(spark.sparkContext.broadcast([(r.window, r.ids) for r in mine]))
        out = out.withColumn("benchmark", scan(F.col(text).cast("binary"), F.col("benchmark")))
    return out


def n_hit(hits: str = "benchmark"):
    """Number of words inside any occurrence."""
    return F.aggregate(f"{hits}.words", F.lit(0).cast("long"), lambda n, w: n + w["last"] - w["first"] + 1)
