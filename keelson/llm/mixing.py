"""Mix the sources of a corpus to target weights by repeating documents at random.

A source's target weight and size give the mean number of times its documents
should appear.  Each document's own count is drawn from the Poisson
distribution of that mean, by inverting it at a number hashed from a seed and
the document.  So the draw needs no state, any task can repeat it, and totals
come close to the target without whole rounds over a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import new_work_dir

#: Larger means are drawn as a sum of several Poisson numbers, as e^-mean must stay above zero.
_LARGEST_MEAN = 200.0


def _cumulative(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson number, as far as doubles can tell them from 1."""
    many = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(state["sums"], F.element_at(state["sums"], -1) + p).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), many), start, step, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, text: str, source: str, weights: dict[str, float] | None, size: float) -> DataFrame:
    """Per source: its mean number of repetitions, split into ``parts`` draws, and the table to invert."""
    totals = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(F.length(text)).alias("chars"))
    if weights is None:
        totals = totals.withColumn("weight", F.sqrt("chars"))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        table = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        totals = totals.withColumn("weight", F.coalesce(F.try_element_at(table, F.col("_source")), F.lit(0.0)))
    whole = totals.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    mean = F.lit(size) * F.col("all_chars") * F.col("weight") / F.col("all_weight") / F.col("chars")
    return (
        totals.where("chars > 0 AND weight > 0")
        .join(F.broadcast(whole))  # one row
        .withColumn("mean", mean)
        .withColumn("parts", F.ceil(F.col("mean") / _LARGEST_MEAN).cast("int"))
        .withColumn("sums", _cumulative(F.col("mean") / F.col("parts")))
        .select("_source", "mean", "parts", "sums")
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` repeated so that each source's share of characters nears its weight, in random order.

    ``weights`` need not add up to 1; a source that it leaves out is dropped.
    Without ``weights``, a source weighs the square root of its size, which
    raises small sources.  The result has about ``size`` times the characters
    of ``docs``.  The column ``copy`` counts a document's copies from 1 (an
    older column of that name is replaced); other columns may have any name.  A
    null source is a source of its own, which only the default weights include.
    Null texts count as empty, and a source without any text is dropped.  Equal
    rows get equal counts.
    """
    spark = docs.sparkSession
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    path = new_work_dir(spark, "source-rates")
    repetition_rates(docs, text, source, weights, size).write.parquet(path)
    rates = spark.read.parquet(path)

    # Packed into one column, so that no name of ``docs`` meets a name used here.
    packed = docs.drop("copy").select(F.struct("*").alias("doc"))
    # The state carries the document's hash, so that its text is hashed once and not for each comparison.
    start = F.struct(F.xxhash64(F.lit(seed), F.col(f"doc.{id}"), F.col(f"doc.{text}")).alias("row"), F.lit(0).alias("n"))

    def draw(state: Column, part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(state["row"], part), 11) / float(2**53)
        n = state["n"] + F.size(F.filter("sums", lambda s: s <= uniform))
        return F.struct(state["row"].alias("row"), n.alias("n"))

    copies = F.when(F.col("drawn.n") > 0, F.sequence(F.lit(1), F.col("drawn.n")))
    return (
        packed.join(rates, F.col(f"doc.{source}").eqNullSafe(F.col("_source")))
        .withColumn("drawn", F.aggregate(F.sequence(F.lit(1), F.col("parts")), start, draw))
        .select("doc", F.col("drawn.row").alias("row"), F.explode(copies).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit("place"), "row", "copy"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("doc.*", "copy")
    )
