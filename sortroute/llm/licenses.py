"""Licences in documents, by the Dice coefficient over word bigrams.

Each template, a notice or a whole licence, is compared with the passages of a text that have as many
bigrams as it has, wherever they begin and across line ends. A passage matches if twice the
bigrams in common over those of both sides reach a threshold. That bounds how short a text can be, and how few of
a template's bigrams it can have at all: other templates are passed over before any passage is compared.

Of several licences that match at one place, the likest counts, then the longest template. Null and empty texts match nothing. Rows that repeat
an id are searched one by one. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroute.llm.license_texts import TEMPLATES

THRESHOLD = 0.8
WORDS = r"[^\p{L}\p{N}]+"


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), WORDS), lambda word: word != "")


def bigrams(words: Column) -> Column:
    """A hash of each pair of neighbouring words, in order."""
    before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    after = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(before, after, lambda a, b: F.xxhash64(a, b))


def template_bigrams(docs: DataFrame) -> DataFrame:
    """Each different bigram of each template: template, license, length (bigrams with repeats), size (without) and pair."""
    rows = [(n, name, text) for n, (name, text) in enumerate((name, text) for name, texts in TEMPLATES.items() for text in texts)]
    table = docs.sparkSession.createDataFrame(rows, "template int, license string, text string")
    pairs = table.select("template", "license", bigrams(normal_words(F.col("text"))).alias("pairs"))
    different = pairs.select("template", "license", F.size("pairs").alias("length"), F.array_distinct("pairs").alias("pairs"))
    return different.select("template", "license", "length", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))


def found_licenses(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document and licence found: ``doc_id``, ``license``, the best ``dice``, and
    ``position``: how many words stand before the first passage that is so like it."""
    # Dice >= t needs sizes a, b with min(a, b) >= t / (2 - t) * max(a, b)
    slack = threshold / (2 - threshold)
    pairs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("same"), bigrams(normal_words(F.col("text"))).alias("pairs"))
    each = pairs.select("doc_id", "same", F.size("pairs").alias("n"), F.posexplode("pairs").alias("at", "pair"))
    hits = each.join(F.broadcast(template_bigrams(docs)), "pair").where(F.col("n") >= F.col("size") * slack)
    grouped = hits.groupBy("doc_id", "same", "n", "template", "license", "length", "size").agg(F.array_sort(F.collect_set(F.struct("at", "pair"))).alias("hits"))
    likely = grouped.where(F.size(F.array_distinct(F.col("hits")["pair"])) >= F.col("size") * slack)

    def compared(hit: Column, i: Column) -> Column:
        within = F.filter(F.slice("hits", i + 1, F.col("length")), lambda other: other["at"] < hit["at"] + F.col("length"))
        common = F.size(F.array_distinct(within["pair"]))
        others = F.least("n", "length") - F.size(within)
        return F.struct((2.0 * common / (common + others + F.col("size"))).alias("dice"), (-hit["at"]).alias("back"))

    best = likely.withColumn("best", F.array_max(F.transform("hits", compared))).where(F.col("best.dice") >= threshold)
    here = Window.partitionBy("doc_id", "same", "best.back").orderBy(F.col("best.dice").desc(), F.col("size").desc(), "template")
    likest = best.withColumn("place", F.row_number().over(here)).where("place = 1")
    return likest.groupBy("doc_id", "license").agg(F.max("best").alias("best")).select("doc_id", "license", "best.dice", (-F.col("best.back")).alias("position"))
