"""Group the spelling variants of the words of a corpus.

Words one edit apart are found through an index of grams of variable length.  A
dictionary holds the frequent grams; a gram of a word grows, to the right or to
the left, until it is no longer frequent, so no gram leads to very many words.
An edit changes only the grams around it.  The largest number that one edit can
change is known for each word; a near word shares all others, so it is found
without the word's most frequent grams, whose lists are the longest.  Pairs that
meet in a list are then verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Shortest and longest gram.  Words of four letters or more keep a gram of two under any edit.
SHORTEST, LONGEST, MIN_LENGTH = 2, 8, 4


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(0))


def frequent_grams(vocabulary: DataFrame, list_size: int = 50, most: int = 500_000) -> dict[str, int]:
    """The number of places of each gram that stands at more than ``list_size`` places in ``vocabulary``.

    ``list_size`` is raised for a large vocabulary, so that at most ``most`` grams are frequent.
    """
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST - 1)))
    grams = F.flatten(F.transform(lengths, lambda size: F.transform(
        F.sequence(F.lit(1), F.length("word") - size + 1), lambda start: F.substring(F.col("word"), start, size)
    )))
    places = vocabulary.agg(F.sum(F.length("word") * (LONGEST - SHORTEST))).first()[0] or 0
    least = max(list_size, places // most)
    counts = vocabulary.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return {r.gram: r.n for r in counts.where(F.col("n") > least).toLocalIterator()}


def decompose(word: str, frequent: dict[str, int]) -> tuple[list[str], int]:
    """The grams of ``word``, the rarest first, and how many of them one edit can change at most."""
    end, grams, changed = len(word), [], [0] * (len(word) + 1)
    for i in range(end - SHORTEST + 1):
        to_right, to_left = i + SHORTEST, end - i - SHORTEST
        while to_right < end and to_right - i < LONGEST and word[i:to_right] in frequent:
            to_right += 1
        while to_left > 0 and end - i - to_left < LONGEST and word[to_left : end - i] in frequent:
            to_left -= 1
        for side, first, last in ((">", i, to_right), ("<", to_left, end - i)):
            grams.append((frequent.get(word[first:last], 0), side + word[first:last]))
            changed[first] += 1
            changed[last] -= 1
    most, covering = 0, 0
    for change in changed:
        covering += change
        most = max(most, covering)
    seen: Counter[str] = Counter()
    numbered = []
    for _, gram in sorted(grams):
        seen[gram] += 1  # the second "an" of "banana" is a gram of its own
        numbered.append(f"{gram}{seen[gram]}" if seen[gram] > 1 else gram)
    return numbered, most


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (word, near) of ``vocabulary`` that differ by one inserted, deleted or replaced character, both ways.

    ``vocabulary`` holds distinct words of ``MIN_LENGTH`` characters or more in its column ``word``.
    """
    frequent = vocabulary.sparkSession.sparkContext.broadcast(frequent_grams(vocabulary))

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                grams, most = decompose(word, frequent.value)
                rows += [(gram, word) for gram in grams[: most + 1]]
            yield pd.DataFrame(rows, columns=["gram", "word"])

    index = vocabulary.select("word").mapInPandas(keys, "gram string, word string").select(F.xxhash64("gram").alias("gram"), "word")
    a, b = index.alias("a"), index.alias("b")
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.word") < F.col("b.word")) & one_edit)
    pairs = materialize(pairs.select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct())
    return pairs.union(pairs.select("near", "word"))


def variants(counts: DataFrame, factor: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the distinct words and their counts n in ``counts``.

    A word's form is the most frequent of its near words, if that is at least
    ``factor`` times as frequent as the word; of equally frequent ones, the first
    in code-point order.  Its root is the last of its form, that form's form, and
    so on.  ``factor`` is above 1.
    """
    counts = materialize(counts.select("word", "n"))
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form_n = -F.col("best.col1")
    is_form = form_n >= factor * F.col("n")
    found = materialize(
        counts.join(best, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, form_n).alias("form_n"),
        )
    )
    # Each step doubles the number of forms followed; counts double with each form, so chains are short.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next IS NOT NULL").isEmpty():
            break
        roots = roots.drop("next")
    return found.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_counts(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words of at least ``min_length`` characters that occur ``min_count`` times or more."""
    if min_length < MIN_LENGTH:
        raise ValueError(f"words of fewer than {MIN_LENGTH} characters have no near words that grams can find")
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The words of all texts with the more frequent words that they look like variants of (see :func:`variants`).

    Words are runs of Latin letters, with only A-Z in lower case.  Null and
    empty texts have none; rows that repeat count as often as they occur.
    """
    return variants(word_counts(docs.select(F.explode(words(F.col(text))).alias("word")), min_length, min_count))
