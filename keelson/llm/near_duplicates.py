"""Group documents whose sets of word shingles are nearly the same.

A chosen-path similarity join finds candidates.  Several independent trees
branch the documents by selected minwise values: documents that agree on the
values chosen along a path meet in one node.  A node that is still large
branches again, a small one is compared exhaustively on short signatures.  Each
link is then confirmed on the full shingle sets.

Documents with equal sets are represented by one of them throughout, so many
exact copies cost no more than one.  Nodes that stay large, as thousands of near
copies do, are first compared in random blocks that differ from tree to tree and
share one member, which links most groups without listing all their pairs.
Members that are still apart from the largest group of their node are then
compared with the whole node, on the full sets, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.shingles import mix, shingle_sets
from keelson.operators.components import connected_components
from keelson.session import materialize, stored

#: Most members, and about most shingles, of a block of a large node.
BLOCK, BLOCK_SHINGLES = 1024, 2**20
#: Minwise values for branching, and bytes of the signature for comparing.
VALUES, SIGNATURE = 64, 128
_SEEDS = mix(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64)).astype(np.uint32)
_FACTOR, _SHIFT = _SEEDS[:SIGNATURE, None] | np.uint32(1), _SEEDS[SIGNATURE:, None]


def _minwise(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 2048):
        least = np.minimum(least, (low[i : i + 2048] * _FACTOR + _SHIFT).min(axis=1))
    return least


def sketch(text: Column, shingle: int) -> Column:
    """Struct of (n, set1, set2, path, signature): a text's number of shingles, a hash of its set, its minwise values."""

    @F.pandas_udf("n: bigint, set1: bigint, set2: bigint, path: binary, signature: binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for s in shingle_sets(texts.tolist(), shingle):
            least = _minwise(s)
            whole = [int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
            rows.append((len(s), *whole, least[:VALUES].tobytes(), (least >> np.uint32(9)).astype(np.uint8).tobytes()))
        return pd.DataFrame(rows, columns=["n", "set1", "set2", "path", "signature"])

    return of(text.cast("binary"))


def _children(node: Column) -> Column:
    """Nodes below ``node`` that a document enters: by one chosen value, in a quarter of the nodes by two."""

    def child(choice: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(choice)), F.lit(VALUES)).cast("int") * 4 + 1
        return F.xxhash64(node, F.lit(choice), F.col("path").substr(place, F.lit(4)))

    return F.when(F.pmod(node, F.lit(4)) == 0, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def candidate_groups(sketches: DataFrame, trees: int, node_size: int, depth: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows (node, id) of the small nodes of all trees, and of those still large after ``depth`` branchings.

    The small ones include random blocks of the large ones; none holds many more than ``node_size``.
    """
    root = F.explode(F.transform(F.sequence(F.lit(1), F.lit(trees)), lambda t: F.xxhash64(F.lit("tree"), t)))
    rows = sketches.select("id", "path", root.alias("node")).select("id", F.explode(_children(F.col("node"))).alias("node"))
    done, large = [], None
    for level in range(depth):
        rows = materialize(rows)
        sizes = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
        rows = materialize(rows.join(sizes, "node"))
        done.append(rows.where(F.col("size") <= node_size).select("node", "id"))
        rows = rows.where(F.col("size") > node_size)
        if rows.isEmpty():
            break
        if level == depth - 1:
            large = rows.select("node", "id")
            blocks = F.ceil(F.col("size") * 2 / node_size)
            block = F.xxhash64("node", F.pmod(F.xxhash64("node", "id"), blocks)).alias("block")
            rows = rows.select(block, "id", "first")
            done += [rows.select("block", "id"), rows.select("block", "first")]
        else:
            rows = rows.select("node", "id").join(sketches.select("id", "path"), "id").select(
                "id", F.explode(_children(F.col("node"))).alias("node")
            )
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.distinct(), large


def _likely_pairs(batches: Iterator[pa.RecordBatch], least: float, all_pairs: bool) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of each group whose signatures agree in ``least`` or more, from different components.

    Unless ``all_pairs``, only the likeliest that connect the group.
    """
    for batch in batches:
        a, b = [], []
        members = batch.column("members")
        flat, ends = members.flatten(), members.offsets.to_numpy()
        ids, parts = flat.field("id").to_numpy(), flat.field("component").to_numpy()
        signs = np.frombuffer(b"".join(flat.field("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        base = ends[0]
        for start, end in zip(ends[:-1] - base, ends[1:] - base, strict=True):
            own, part = signs[start:end], parts[start:end]
            i, j = np.triu_indices(len(own), 1)
            alike = np.concatenate([(own[k] == own[k + 1 :]).mean(axis=1) for k in range(len(own) - 1)])
            good = np.flatnonzero((alike >= least) & (part[i] != part[j]))
            if not all_pairs and len(good) > 1:
                good, root = good[np.argsort(-alike[good], kind="stable")], list(range(len(own)))

                def top(x: int, root: list[int] = root) -> int:
                    while root[x] != x:
                        root[x] = x = root[root[x]]
                    return x

                tree = []
                for p in good:
                    if (x := top(i[p])) != (y := top(j[p])):
                        root[x] = y
                        tree.append(p)
                good = np.array(tree)
            a.append(ids[start:end][i[good]])
            b.append(ids[start:end][j[good]])
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) among rows (a, b, text) in order of a, where b = a comes first and brings a's own text."""
    hub, own = None, None
    for batch in batches:
        a, b = [], []
        rows = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
        for (x, y), s in zip(rows, shingle_sets(batch.column("text").to_pylist(), shingle), strict=True):
            if x == y:
                hub, own = x, s
            elif x == hub:
                both = len(np.intersect1d(own, s, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(s) - both):
                    a.append(x)
                    b.append(y)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``."""
    flat = [np.concatenate(sets) for sets in (a, b)]
    shared = np.intersect1d(*flat)
    entries = []
    for sets, values in zip((a, b), flat, strict=True):
        known = np.isin(values, shared)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known]
        place = np.searchsorted(shared, values[known])
        order = np.argsort(place, kind="stable")
        entries.append((len(sets), place[order], owner[order]))
    out = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(shared), 2048):
        sides = []
        for n, place, owner in entries:
            some = slice(*np.searchsorted(place, (start, start + 2048)))
            side = np.zeros((n, min(2048, len(shared) - start)), np.float32)
            side[owner[some], place[some] - start] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out.astype(np.int64)


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) between the apart and the other members of a block, as few as connect what is linked."""
    apart = np.array(block.column("apart").to_pylist(), bool)
    ids, a, b = block.column("id").to_numpy(), [], []
    if apart.any() and not apart.all():
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
        rows, columns = np.flatnonzero(apart), np.flatnonzero(~apart)
        both = _common([sets[i] for i in rows], [sets[i] for i in columns])
        sizes = np.array([len(s) for s in sets])
        linked = 100 * both >= percent * (sizes[rows][:, None] + sizes[columns] - both)
        group = np.arange(len(columns))
        for i in np.flatnonzero(linked.any(axis=1)):
            own = np.flatnonzero(linked[i])
            groups, first = np.unique(group[own], return_index=True)
            a += [ids[rows[i]]] * len(first)
            b += ids[columns[own[first]]].tolist()
            group[np.isin(group, groups)] = groups[0]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_large_nodes(
    large: DataFrame, components: DataFrame, docs: DataFrame, sizes: DataFrame, shingle: int, percent: int
) -> DataFrame:
    """Links of the members (node, id) that are not in the largest component of their node."""

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([s.tobytes() for s in shingle_sets(texts.tolist(), shingle)], dtype=object)

    def blocks(weight: Column) -> Column:
        return F.ceil(weight / BLOCK_SHINGLES).cast("int")

    members = (
        large.join(components.withColumnRenamed("node", "id"), "id", "left")
        .join(sizes, "id")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("weight", F.greatest("n", F.lit(BLOCK_SHINGLES // BLOCK)))
    )
    nodes = (
        members.groupBy("node", "component").agg(F.sum("weight").alias("weight"))
        .groupBy("node").agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("weight"))
        .where(F.col("weight") > F.col("main.weight"))
        .select(
            "node", "main.component", blocks(F.col("weight") - F.col("main.weight")).alias("rows"), blocks(F.col("weight")).alias("columns")
        )
        .withColumnRenamed("component", "main")
    )
    members = materialize(members.join(nodes, "node").select("node", "id", (F.col("component") != F.col("main")).alias("apart"), "rows", "columns"))
    sets = materialize(
        docs.join(stored(members.select("id").distinct(), "large-node-ids"), "id").select("id", shingles(F.col("text").cast("binary")).alias("shingles"))
    )

    def dealt(some: DataFrame, apart: bool, own: str, other: str) -> DataFrame:
        """Each member in one block of its own side, met by every block of the other."""
        place = F.pmod(F.xxhash64("id", "node"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return some.select("node", "id", F.lit(apart).alias("apart"), place, every).select("node", "id", "apart", "rows", "columns")

    return materialize(
        dealt(members.where("apart"), True, "rows", "columns").union(dealt(members, False, "columns", "rows"))
        .join(sets, "id")
        .groupBy("node", "rows", "columns")
        .applyInArrow(lambda block: _block_links(block, percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle: int = 5,
    percent: int = 80,
    trees: int = 12,
    node_size: int = 48,
    depth: int = 4,
) -> DataFrame:
    """(id, n_shingles, component) for each row of ``docs``; component is the smallest id reachable over links.

    Two documents are linked if their sets of ``shingle`` consecutive words
    have a Jaccard similarity of ``percent`` percent or more.  Words are runs of
    non-space characters, A-Z in lower case.  A text of fewer words has its
    whole word sequence as its only shingle; one without words, or null, has
    none and is its own component.  ``id`` is an integer column; rows without
    an id are left out.

    A pair just at the threshold still shares a node after four branchings, in
    at least one of 12 trees, with a probability above 0.999, and is compared
    there however large the node is.  Transitive links raise this.
    """
    docs = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    all_rows = materialize(docs.select("id", sketch(F.col("text"), shingle).alias("s")).select("id", "s.*"))
    same = ["set1", "set2"]
    # One document stands for all with the same set.
    first = all_rows.where("n > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("path").alias("path"), F.first("signature").alias("signature"))
    sets = materialize(first)
    groups, large = candidate_groups(sets, trees, node_size, depth)
    grouped = materialize(groups.join(sets.select("id", "signature"), "id"))

    # Signatures err by 0.035 at the threshold; what they let through is confirmed below.
    least = percent / 100 - 0.12
    links = None
    parts = grouped.withColumn("component", F.col("id"))
    for last in (False, True):
        pairs = materialize(
            parts.groupBy("node").agg(F.collect_list(F.struct("id", "component", "signature")).alias("members"))
            .where(F.size("members") > 1).select("members")
            .mapInArrow(lambda batches, last=last: _likely_pairs(batches, least, last), "a long, b long")
            .distinct()
        )
        wanted = pairs.union(pairs.select("a", F.col("a").alias("b"))).distinct()
        if not last:
            # Every document with a likely partner is in these pairs; only their texts are read again.
            involved = stored(wanted.select(F.col("b").alias("id")).distinct(), "similar-ids")
            texts = stored(docs.join(involved, "id").select("id", F.col("text").cast("binary").alias("text")), "similar-texts")
        confirmed = materialize(
            wanted.join(texts, F.col("b") == F.col("id")).select("a", "b", "text")
            .repartition("a").sortWithinPartitions("a", "b")
            .mapInArrow(lambda batches: _confirm(batches, shingle, percent), "a long, b long")
        )
        links = confirmed if links is None else links.union(confirmed)
        if last and large is not None:
            sizes = sets.select("id", "n")
            links = links.union(_links_in_large_nodes(large, components, docs, sizes, shingle, percent))
        components = connected_components(links)
        if not last:
            # The links chosen first may fail where others hold: try all pairs that are still apart.
            parts = grouped.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
                "component", F.coalesce("component", "id")
            )
    return (
        all_rows.select("id", "n", *same)
        .join(sets.select(*same, F.col("id").alias("node")), same, "left")
        .join(components, "node", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "id").alias("component"))
    )
