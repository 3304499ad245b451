"""Nearest vectors by cosine, through randomly rotated one-bit codes.

Every vector is normalised, rotated at random and reduced to the signs of its
coordinates, plus one correction scalar.  From packed bits and scalar follows an
unbiased estimate of the inner product with a query and a bound of its error.
Only vectors whose upper bound reaches the k-th best lower bound are compared
exactly.

Index and queries are cut into blocks of bounded size, and each pair of blocks
is one group of a cogrouped join, so no task or driver holds all of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import materialize


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for the same size and seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed sign bits, correction scalar) of unit vectors.

    The scalar is the inner product of a rotated vector with its own code,
    taken as a unit vector.
    """
    turned = vectors @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(bits: np.ndarray, scalar: np.ndarray, queries: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """(estimated inner products (query, vector), their error bound per vector) for rotated unit ``queries``.

    ``width`` scales the bound in standard deviations.
    """
    size = queries.shape[1]
    codes = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    inner = queries.astype(np.float32) @ codes.T / np.float32(np.sqrt(size)) / scalar.astype(np.float32)
    return inner, width * np.sqrt(np.maximum(1 - scalar**2, 0)) / scalar / np.sqrt(max(size - 1, 1)) + 1e-6


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small values stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _search(queries: pd.DataFrame, index: pd.DataFrame, k: int, width: float) -> pd.DataFrame:
    """The k nearest rows of one index block for each query of one query block."""
    ids, vectors = index["id"].to_numpy(), _unit(_matrix(index["vector"]))
    bits = np.frombuffer(b"".join(index["bits"]), np.uint8).reshape(len(index), -1)
    scalar = index["scalar"].to_numpy()
    query_ids, asked = queries["id"].to_numpy(), _unit(_matrix(queries["vector"]))
    turned, out = asked @ rotation(asked.shape[1]), []
    for first in range(0, len(asked), 128):
        near, error = estimate(bits, scalar, turned[first : first + 128], width)
        own = query_ids[first : first + 128, None] == ids
        low = np.where(own, -np.inf, near - error)
        enough = min(k, len(ids))
        least = -np.partition(-low, enough - 1, axis=1)[:, enough - 1]
        maybe = (near + error >= least[:, None]) & ~own
        for q, chosen in enumerate(maybe, first):
            at = np.flatnonzero(chosen)
            exact = np.einsum("ij,j->i", vectors[at], asked[q])
            best = np.lexsort((ids[at], -exact))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[q], "id": ids[at][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})


def nearest_vectors(
    index: DataFrame,
    queries: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    width: float = 3.0,
    index_block: int = 30_000,
    query_block: int = 4_000,
) -> DataFrame:
    """The ``k`` rows of ``index`` with the largest cosine for each row of ``queries``.

    Returns (query_id, rank, id, score): nearest first, ties to the smaller id,
    fewer than ``k`` if there are no more.  A row is never its own neighbour.
    Vectors that are null, empty, zero, or hold null or non-finite values take
    no part, on either side; vectors of different lengths are not compared.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.where(finite & F.exists(vector, lambda x: x != 0)).select(
            F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("size")
        )

    @F.pandas_udf("bits: binary, scalar: double")
    def codes(vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"bits": b"", "scalar": 0.0}, index=vectors.index)
        for size, rows in vectors.groupby(vectors.map(len)):
            bits, scalar = encode(_unit(_matrix(rows)), rotation(size))
            out.loc[rows.index, "bits"] = pd.Series([b.tobytes() for b in bits], rows.index)
            out.loc[rows.index, "scalar"] = scalar
        return out

    asked = usable(queries)
    coded = materialize(usable(index).withColumn("code", codes("vector")).select("id", "vector", "size", "code.*"))
    index_blocks = max(1, -(-coded.count() // index_block))
    query_blocks = max(1, -(-asked.count() // query_block))
    # Numbering rows spreads them evenly, whatever repeats in them.
    row = F.monotonically_increasing_id()
    left = asked.withColumn("q", F.pmod(row, F.lit(query_blocks))).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(index_blocks - 1)).cast("array<long>"))
    )
    right = coded.withColumn("i", F.pmod(row, F.lit(index_blocks))).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))
    )

    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or index.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        return _search(queries, index, k, width)

    id_type = coded.schema["id"].dataType.simpleString()
    found = (
        left.groupBy("size", "q", "i")
        .cogroup(right.groupBy("size", "q", "i"))
        .applyInPandas(search, f"query_id {id_type}, id {id_type}, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
