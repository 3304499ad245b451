"""Rank documents for questions by the terms they share.

Each document is folded into a hashed max-sketch: every term adds its impact,
a number that grows with the term's share of the document, to one of a fixed
number of places, and a place keeps the largest.  Looking up a question's terms
there gives an upper bound of the document's score, for all questions at once.
Documents are then scored exactly in descending order of their bounds, until no
bound can reach the best ones found so far.

A task keeps only its best documents for each question, and Spark merges them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.shingles import in_slices, word_hashes
from keelson.session import materialize

#: Terms are runs of digits, letters and characters beyond ASCII; all else separates them like a space.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_READ_AS = bytes.maketrans(_SEPARATORS + ascii_uppercase.encode(), b" " * len(_SEPARATORS) + ascii_lowercase.encode())


def _term_counts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of all distinct terms of each text, in order, and the number of terms of each text."""
    terms, counts = word_hashes(texts, _READ_AS)
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])][: len(terms)])
    return owner[first], terms[first], np.diff(np.r_[first, len(terms)]), counts


def _statistics(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(term, documents, terms): of each wanted term the documents with it; for no term, those with any and all their terms."""
    found, with_terms, total = np.zeros(len(wanted), np.int64), 0, 0
    for batch in batches:
        for some in in_slices(batch.column("text").to_pylist()):
            _, terms, _, counts = _term_counts(some)
            place = np.searchsorted(wanted, terms)
            hit = wanted[np.minimum(place, len(wanted) - 1)] == terms
            found += np.bincount(place[hit], minlength=len(wanted))
            with_terms, total = with_terms + int((counts > 0).sum()), total + int(counts.sum())
    columns = [[*range(len(wanted)), None], [*found.tolist(), with_terms], [0] * len(wanted) + [total]]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "documents", "terms"])


class _Questions:
    """The distinct terms of each question, one after the other, with their weights."""

    def __init__(self, texts: list[str | None]):
        self.owner, self.terms, self.times, _ = _term_counts([(t or "").encode() for t in texts])
        self.distinct = np.unique(self.terms)
        self.ends = np.searchsorted(self.owner, np.arange(len(texts) + 1))

    def weigh(self, documents: dict[int, int], with_terms: int) -> None:
        """Set the weight of each term from the number of documents that hold it."""
        weights = [math.floor(1000 * math.log((2 * with_terms + 2) / (2 * documents.get(i, 0) + 1))) for i in range(len(self.distinct))]
        self.weights = np.array(weights, np.int64)[np.searchsorted(self.distinct, self.terms)] * self.times


def _search(
    batches: Iterator[pa.RecordBatch], questions: _Questions, with_terms: int, total: int, best: int, width: int
) -> Iterator[pa.RecordBatch]:
    """(question, score, id) of the ``best`` documents for each question among rows (id, text)."""
    places = (questions.terms % np.uint64(width)).astype(np.int64)
    asked = [q for q in range(len(questions.ends) - 1) if questions.ends[q] < questions.ends[q + 1]]
    found: dict[int, list[tuple[int, int]]] = {q: [] for q in asked}
    for batch in batches:
        ids, row = batch.column("id").to_numpy(), 0
        for some in in_slices(batch.column("text").to_pylist()):
            own, row = ids[row : row + len(some)], row + len(some)
            owner, terms, times, counts = _term_counts(some)
            if not len(terms) or not asked:
                continue
            lengths = np.array([75 + 25 * n * with_terms // total for n in counts.tolist()], np.int64)
            impacts = (1_000_000_000 * times) // (1000 * times + 12 * lengths[owner])
            sketches = np.zeros((len(some), width), np.int64)
            np.maximum.at(sketches, (owner, (terms % np.uint64(width)).astype(np.int64)), impacts)
            bounds = np.add.reduceat(sketches[:, places] * questions.weights, questions.ends[asked], axis=1)
            ends = np.searchsorted(owner, np.arange(len(some) + 1))
            for column, q in enumerate(asked):
                top, bound = found[q], bounds[:, column]
                likely = np.flatnonzero(bound >= (-top[-1][0] if len(top) == best else 1))
                mine = slice(questions.ends[q], questions.ends[q + 1])
                for d in likely[np.lexsort((own[likely], -bound[likely]))].tolist():
                    if len(top) == best and (-int(bound[d]), int(own[d])) >= top[-1]:
                        break
                    held, impact = terms[ends[d] : ends[d + 1]], impacts[ends[d] : ends[d + 1]]
                    at = np.minimum(np.searchsorted(held, questions.terms[mine]), len(held) - 1)
                    score = int((questions.weights[mine] * impact[at])[held[at] == questions.terms[mine]].sum())
                    if score > 0:
                        top.append((-score, int(own[d])))
                        top.sort()
                        del top[best:]
    rows = [(q, -score, id) for q, top in found.items() for score, id in top]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["question", "score", "id"])


def _ranked(docs: DataFrame, asked: DataFrame, best: int, width: int) -> DataFrame:
    """(item, rank, id, score) for one block of questions (item, text)."""
    block = asked.collect()
    questions = _Questions([r.text for r in block])
    counted = {
        r.term: (r.documents, r.terms)
        for r in docs.select("text").mapInArrow(
            lambda batches, wanted=questions.distinct: _statistics(batches, wanted), "term long, documents long, terms long"
        ).groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    } if len(questions.distinct) else {}
    with_terms, total = counted.pop(None, (0, 0))
    questions.weigh({term: n for term, (n, _) in counted.items()}, with_terms)
    names = docs.sparkSession.createDataFrame(
        [(i, r.item) for i, r in enumerate(block)], f"question long, item {asked.schema['item'].dataType.simpleString()}"
    )
    order = Window.partitionBy("question").orderBy(F.desc("score"), "id")
    return (
        docs.where("id IS NOT NULL")
        .mapInArrow(lambda batches: _search(batches, questions, with_terms, total, best, width), "question long, score long, id long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .join(F.broadcast(names), "question")
        .select("item", "rank", "id", "score")
    )


def rank_documents(
    docs: DataFrame,
    questions: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    question: str = "text",
    best: int = 20,
    width: int = 4096,
    block: int = 1000,
) -> DataFrame:
    """(item, rank, id, score) of the ``best`` documents of ``docs`` for each of ``questions``.

    A document's score sums, over the question's terms, a weight that is larger
    the fewer documents hold the term, times an impact that grows with the
    term's count in the document and falls with the document's length.  Only
    scores above 0 count; equal ones go by ascending id.  Terms are runs of
    digits, letters and characters beyond ASCII, with A-Z in lower case.

    Null and empty texts have no terms.  Rows of ``docs`` that share an id are
    documents of their own; those without an id count in the statistics, but are
    not returned.  Equal questions count as one; different ones with the same
    ``item`` (an integer or a string) get a ranking each.  ``docs`` is read once
    for every ``block`` questions or so, which are held at a time.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    asked = materialize(questions.select(F.col(item).alias("item"), F.col(question).alias("text")).distinct())
    blocks = max(1, math.ceil(asked.count() / block))
    number = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = [materialize(_ranked(docs, asked.where(number == b), best, width)) for b in range(blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked
