"""Operators on single words and terms, each against a plain computation over small made-up texts."""

from __future__ import annotations

import math
import random
import re

import pytest
from keelson.llm.copied_words import difference_cover
from keelson.llm.queries import copied_passages_removed, documents_for_questions
from keelson.llm.spelling import MIN_LENGTH, decompose, near_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Copied passages


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21])
def test_cover_holds_every_distance(period):
    places = difference_cover(period)
    assert {(a - b) % period for a in places for b in places} == set(range(period))


# Ranked search


# Spelling variants


def one_edit(a: str, b: str) -> bool:
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[start + 1 :] == b[start + 1 :] or a[start:] == b[start + 1 :] or a[start + 1 :] == b[start:])


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(8)
    return sorted({"".join(rng.choices("abé", k=rng.randint(MIN_LENGTH, 8))) for _ in range(600)} | {"a" * k for k in range(4, 30)})


def test_near_words_match_all_pairs(spark, vocabulary):
    got = near_words(spark.createDataFrame([(w,) for w in vocabulary], "word string"))
    want = {(a, b) for a in vocabulary for b in vocabulary if one_edit(a, b)}
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 1000


def test_an_edit_leaves_a_gram_that_is_looked_up(vocabulary):
    frequent = {g: 100 + len(g) for w in vocabulary[::3] for g in (w[:2], w[1:4], w[-3:])}
    for a, b in zip(vocabulary, vocabulary[1:], strict=False):
        if one_edit(a, b):
            (left, most_left), (right, most_right) = decompose(a, frequent), decompose(b, frequent)
            assert set(left[: most_left + 1]) & set(right[: most_right + 1])


# The queries
