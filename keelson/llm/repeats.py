"""Remove passages that occur more than once in a corpus, byte for byte.

The suffixes that matter start at anchors: from every window of the wanted
length, the place whose next bytes hash lowest.  The choice depends on content
alone, so two equal passages have an anchor at the same place.  Anchors whose
bytes occur once are dropped; the others are sorted by what follows them, which
makes an enhanced suffix array, and its common-prefix intervals are found by a
stack scan.  Within an interval, how far its suffixes agree to the left gives
the maximal repeats.

Anchors with equal surroundings count as one, so many exact copies cost little.
Suffixes are sorted and scanned by groups that share a longer stretch on one
side, which splits a common phrase with different surroundings.

A phrase with very many anchors, such as a notice in most documents, would make
a group too large for one task.  For these, Spark counts the hashes of all
windows around the anchors instead, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.shingles import in_slices, mix
from keelson.session import stored

GRAM = 32
_U = np.uint64
_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[_U(1), np.full(n, base, _U)])


class _Hasher:
    """Hashes of any stretch of some bytes, from running sums of a polynomial modulo 2^64."""

    up = down = np.ones(1, _U)

    def __init__(self, data: np.ndarray):
        if len(self.up) <= len(data):
            size = max(2 * len(data), 2**20)
            _Hasher.up, _Hasher.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.r_[_U(0), np.cumsum(_BYTE[data] * self.up[: len(data)], dtype=_U)]

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        first = self.down[: len(self.sums)][start]
        return mix((self.sums[end] - self.sums[start]) * first)


def _sliding(least_or_most: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values, in steps that double."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = least_or_most(x[:-step], x[step:])
        done += step
    return x


def find_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of some texts, as arrays (number of the text, at, gram, context).

    ``gram`` is the hash of the bytes at the anchor, ``context`` that of all
    windows of ``length`` bytes that hold them.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes, width = _Hasher(data), length - GRAM + 1
    grams = np.maximum(hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, None)), _U(1))
    least = _sliding(np.minimum, grams, width)
    # Windows across the end of a text don't count.
    least[np.arange(len(least)) + length > np.repeat(ends, sizes)[: len(least)]] = 0
    around = np.zeros(len(grams) + width - 1, _U)
    around[width - 1 : width - 1 + len(least)] = least
    at = np.flatnonzero(_sliding(np.maximum, around, width) == grams)
    text = np.searchsorted(ends, at, side="right")
    first, last = (ends - sizes)[text], ends[text]
    left, right = np.maximum(first, at - (length - GRAM)), np.minimum(last, at + length)
    context = mix(hashes.of(left, right) + (at - left).astype(_U) * _U(1024) + (right - at).astype(_U))
    return text, at - first, grams[at].view(np.int64), context.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (key, at, gram, context) for rows (key, text)."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for texts in in_slices(batch.column("text").to_pylist()):
            text, at, gram, context = find_anchors(texts, length)
            columns = [pa.array(keys[text]), pa.array(at.astype(np.int32)), pa.array(gram), pa.array(context)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "at", "gram", "context"])
            keys = keys[len(texts) :]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    same, differ = 0, min(len(a), len(b)) + 1
    if a[: differ - 1] == b[: differ - 1]:
        return differ - 1
    while differ - same > 1:
        middle = (same + differ) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            differ = middle
    return same


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every interval of a sorted list of suffixes with a common prefix, inner ones first.

    ``shared`` holds the common prefix lengths of neighbours.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*shared, 0]):
        first = i
        while stack and stack[-1][0] > depth:
            inner, first = stack.pop()
            yield inner, first, i
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def reach(lefts: list[bytes], rights: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far (left, right) each suffix lies in repeats of ``length`` or more bytes; (0, 0) if in none.

    ``rights`` are the suffixes in order, ``lefts`` what stands before them,
    backwards.  Among the suffixes of an interval, sorted by what stands to the
    left, each agrees longest with a neighbour; where neighbours differ, a
    repeat is maximal.
    """
    n, out = len(rights), [(0, 0)] * len(rights)
    after = [0, *(common_prefix(a, b) for a, b in zip(rights, rights[1:], strict=False)), 0]
    order = sorted(range(n), key=lefts.__getitem__)
    before = [0, *(common_prefix(lefts[a], lefts[b]) for a, b in zip(order, order[1:], strict=False)), 0]
    most = [0] * n
    for place, x in enumerate(order):
        most[x] = max(before[place], before[place + 1])
    # A suffix is settled once no other interval can take it further.
    settled = bytearray(most[x] + max(after[x], after[x + 1]) < length for x in range(n))
    for depth, first, last in prefix_intervals(after[1:-1]):
        if settled.find(0, first, last + 1) < 0:
            continue
        if last - first + 1 < n:
            own = sorted(range(first, last + 1), key=lefts.__getitem__)
            shared = [0, *(common_prefix(lefts[a], lefts[b]) for a, b in zip(own, own[1:], strict=False)), 0]
        else:
            own, shared = order, before
        for place, x in enumerate(own):
            left = max(shared[place], shared[place + 1])
            if not settled[x] and left + depth >= length:
                out[x] = max(out[x][0], left), max(out[x][1], depth)
                settled[x] = left == most[x]
    return out


def _scan(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(gram, context, before, after) for rows in order of their group and suffix."""
    names = ["gram", "context", "before", "after"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    group, rows = None, []

    def finish() -> list[tuple]:
        if len(rows) < 2:
            return []
        far = reach([r[2][::-1] for r in rows], [r[3] for r in rows], length)
        return [(*r[:2], *f) for r, f in zip(rows, far, strict=True) if f != (0, 0)]

    def batch(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for some in batches:
        out, side, gram = [], some.column("side").to_numpy(), some.column("gram").to_numpy()
        cuts = np.flatnonzero((side[1:] != side[:-1]) | (gram[1:] != gram[:-1])) + 1
        columns = [some.column(c).to_pylist() for c in names[:2] + ["left", "right"]]
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(side)], strict=True):
            if start == end:
                continue
            if (key := (side[start], gram[start])) != group:
                out += finish()
                group, rows = key, []
            rows += zip(*(c[start:end] for c in columns), strict=True)
        yield batch(out)
    yield batch(finish())


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (context, before, window) for rows (gram, context, left, right).

    One for each window of ``length`` bytes in which no place hashes lower than
    the anchor: how many of its bytes stand before the anchor, and a hash of that
    number and the bytes.  Other windows are counted at their own anchor.
    """
    for batch in batches:
        gram, context = (batch.column(c).to_numpy() for c in ("gram", "context"))
        lefts = batch.column("left").to_pylist()
        around = [a + b for a, b in zip(lefts, batch.column("right").to_pylist(), strict=True)]
        first = 0
        for texts in in_slices(around):
            own = slice(first, first := first + len(texts))
            sizes = np.array([len(t) for t in texts])
            n = np.maximum(sizes - length + 1, 0)
            if not n.any():
                continue
            row = np.repeat(np.arange(len(texts)), n)
            at = np.arange(n.sum()) - (np.cumsum(n) - n)[row]
            before = np.array([len(left) for left in lefts[own]])[row] - at
            start = (np.cumsum(sizes) - sizes)[row] + at
            hashes = _Hasher(np.frombuffer(b"".join(texts), np.uint8))
            grams = np.maximum(hashes.of(slice(0, sizes.sum() - GRAM + 1), slice(GRAM, None)), _U(1))
            lowest = _sliding(np.minimum, grams, length - GRAM + 1)[start].view(np.int64) == gram[own][row]
            row, before, start = row[lowest], before[lowest], start[lowest]
            window = mix(hashes.of(start, start + length) + before.astype(_U)).view(np.int64)
            arrays = [context[own][row], before.astype(np.int32), window]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["context", "before", "window"])


def _reach_by_counts(contexts: DataFrame, length: int) -> DataFrame:
    """Like ``_scan``, for groups of any size: no task holds more than a batch of a group's rows."""
    windows = contexts.select("gram", "context", "left", "right").mapInArrow(
        lambda batches: _windows(batches, length), "context long, before int, window long"
    )
    # Stored, so that the join can split the places of a very common window.
    shared = stored(windows.groupBy("window").count().where("count > 1").select("window"), "shared-windows")
    far = windows.join(shared, "window").groupBy("context").agg(
        F.max("before").alias("before"), (length - F.min("before")).alias("after")
    )
    return contexts.select("gram", "context").join(far, "context").select("gram", "context", "before", "after")


def remove_repeats(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200, most_scanned: int = 10_000
) -> DataFrame:
    """One row (id, kept, n_bytes, removed) per row of ``docs``: its text without repeated passages.

    Every byte goes that lies in a string of ``length`` bytes (64 or more) that
    also starts elsewhere, in another text or the same one.  ``kept`` is what
    remains, as bytes, since a cut may split a character; ``removed`` are the
    cut stretches (start, end) of the UTF-8 text.  A null text counts as empty.
    ``id`` is an integer column that identifies a text; equal rows count as
    copies of each other.  Phrases that stand in more than ``most_scanned`` different
    surroundings are settled by counts, not by a scan in one task; the result is the same.
    """
    # Stands for a null id, so that its rows are joined too.
    nobody = F.lit(-(2**63))
    texts = docs.select(
        F.coalesce(F.col(id).cast("long"), nobody).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    )
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, length), "key long, at int, gram long, context long")
    same = Window.partitionBy("gram")
    repeated = stored(
        anchors.select("*", *(of("context").over(same).alias(name) for of, name in ((F.count, "n"), (F.min, "low"), (F.max, "high"))))
        .where("n > 1").select("key", "at", "gram", "context", F.expr("low != high").alias("mixed")),
        "repeated-anchors",
    )
    before, half = length - GRAM, (length - GRAM) // 2

    # Only anchors with different surroundings make a group large; copies don't.
    one_of_each = repeated.where("mixed").groupBy("gram", "context").agg(F.min(F.struct("key", "at")).alias("one"))
    # Stored, as are the spans below, so that the shuffled texts leave the disk before the next step fills it.
    contexts = stored(
        one_of_each.select("gram", "context", "one.*").join(texts, "key").select(
            "gram", "context",
            F.col("text").substr(F.greatest(F.col("at") - before, F.lit(0)) + 1, F.least("at", F.lit(before))).alias("left"),
            F.col("text").substr(F.col("at") + 1, F.lit(length)).alias("right"),
        ),
        "surroundings",
    )
    common = stored(contexts.groupBy("gram").count().where(F.col("count") > most_scanned).select("gram"), "common-phrases")
    by_counts = _reach_by_counts(stored(contexts.join(common, "gram", "left_semi"), "common-surroundings"), length)
    # Two equal passages agree on half of the rest, on one side of the anchor at least.
    right_half = F.when(F.length("right") >= GRAM + half, F.xxhash64(F.lit("right"), F.col("right").substr(F.lit(GRAM + 1), F.lit(half))))
    left_half = F.when(F.length("left") >= half, F.xxhash64(F.lit("left"), F.col("left").substr(F.length("left") - half + 1, F.lit(half))))
    found = (
        contexts.join(common, "gram", "left_anti").select("*", F.explode(F.array_compact(F.array(right_half, left_half))).alias("side"))
        .repartition("gram", "side")
        .sortWithinPartitions("gram", "side", "right")
        .select("side", "gram", "context", "left", "right")
        .mapInArrow(lambda batches: _scan(batches, length), "gram long, context long, before int, after int")
    )
    # What occurs twice with all its surroundings repeats as far as they reach.
    copies = repeated.where("mixed").groupBy("gram", "context").count().where("count > 1").select(
        "gram", "context", F.lit(before).alias("before"), F.lit(length).alias("after")
    )
    far = found.union(by_counts).union(copies).groupBy("gram", "context").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    spans = stored(
        repeated.where("mixed").join(far, ["gram", "context"]).select("key", "at", "before", "after")
        .union(repeated.where("NOT mixed").select("key", "at", F.lit(before), F.lit(length)))
        .groupBy("key")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))).alias("spans")),
        "repeated-spans",
    )
    without = F.pandas_udf(cut, "kept: binary, n_bytes: bigint, removed: array<struct<start: int, end: int>>")
    return (
        texts.join(spans, "key", "left")
        .select("key", without("text", "spans").alias("cut"))
        .select(F.nullif("key", nobody).alias("id"), "cut.*")
    )


def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The text without ``spans``, which may overlap and reach beyond it."""
    rows = []
    for text, own in zip(texts, spans, strict=True):
        merged: list[list[int]] = []
        for start, end in sorted((max(0, s["start"]), min(len(text), s["end"])) for s in (own if own is not None else ())):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            elif start < end:
                merged.append([start, end])
        edges = [0, *(x for span in merged for x in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        rows.append((kept, len(text), [{"start": a, "end": b} for a, b in merged]))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "removed"])
