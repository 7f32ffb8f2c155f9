"""Mixing sources to target weights.

Every document gets a hash-random key. Within each source the documents are
ordered by it and the running total of their words is taken; the mix takes
documents up to the source's budget, to the word, and starts over as often as
the budget exceeds the source. Equal inputs give equal mixes.

A null source is a source. Null and empty texts have no words and are never taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroute.llm.storage import stored
from sortroute.llm.totals import with_running_totals

WORD_END = r"(?<=[^ \t-\r])(?=[ \t-\r])"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII blanks; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def weights_in_turn(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add ``weight``: sources in code point order, null last, take the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def share_out(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``).

    The targets share out ``share`` times all sizes by weight. None exceeds
    ``most`` times its source's size; the excess goes to the others by weight.
    A source below its bound gets its weight times one common level. That level
    is the highest that any prefix of the sources, ordered by bound per weight,
    would leave to the rest.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.least(F.lit(share), F.lit(most)) * F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("bound").over(order), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0))
    levels = sources.withColumn("bound", F.lit(float(most)) * F.col("source_size")).withColumn("level", left / weight)
    target = F.least("bound", F.col("weight") * F.max("level").over(everything))
    return levels.withColumn("target", target).drop("bound", "level")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (of the source) and ``taken``: words that the mix takes, repeats counted. One
    document of each source may be taken in part.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long"), "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = weights_in_turn(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    targets = share_out(sources, share, most).select(F.col("source").alias("of"), "source_size", "target")
    ordered = with_running_totals(sized, "source", "size", "doc_id")
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - rounds * F.col("source_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return ordered.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as the mix takes them.

    The last copy of a document taken in part ends after the words taken;
    ``n_chars``, if there is one, follows the text.
    """
    plan = mix(docs, **options).where("taken > 0").select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("taken").alias("_taken")).distinct()
    copies = F.sequence(F.lit(0), F.floor((F.col("_taken") - 1) / F.col("_size")).cast("int"))
    rows = docs.join(plan, F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))).withColumn("_copy", F.explode(copies))
    words = F.col("_taken") - F.col("_copy") * F.col("_size")
    begun = F.array_join(F.slice(F.split("text", WORD_END), 1, words.cast("int")), "")
    rows = rows.withColumn("text", F.when(words < F.col("_size"), begun).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
