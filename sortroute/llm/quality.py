"""Quality rules: counts within each text, and lines that many documents of a host share.

Lines are compared in lower case and with single blanks. A line that at least ``limit`` different
documents of one host have is boilerplate: it is removed. Equal texts count as
one document, so copies alone don't make a page's own lines boilerplate. A document that
loses most of its words with these lines is rejected.

Null texts have no words. Rows with a null source belong to one host. Rows that repeat an id are
judged one by one. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroute.llm.hot import join_counted
from sortroute.llm.storage import stored

BLANK = r"[ \t-\r]"
BLANKS = " \t\n\x0b\x0c\r"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Different documents of a host that must share a line for it to count as boilerplate.
LIMIT = 30
#: A document is rejected if fewer of its words are left, in percent.
LEAST_LEFT_PERCENT = 20


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII blanks."""
    return F.filter(F.split(text, BLANK + "+"), lambda word: word != "")


def normal_line(line: Column) -> Column:
    """Lower case, each run of blanks one blank, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(line), BLANK + "+", " "))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    The last counts the words that lie in a run of three words found twice or more
    in the text. Runs are compared by hash and sorted, so the work is in
    proportion to the text even if all of it repeats.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    hashed = docs.select(
        "*",
        F.transform(words_of(text), lambda word: F.xxhash64(word)).alias("_words"),
        (F.length(text) - F.regexp_count(text, F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("_lines"),
    )
    begins = F.when(F.size("_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>"))
    runs = hashed.withColumn("_runs", F.transform(begins, lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    several = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.array_sort(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    ordered = runs.withColumn("_ordered", F.when(several, placed))

    def repeated(here: Column, i: Column) -> Column:
        return (here["run"] == F.get("_ordered", i + 1)["run"]) | (here["run"] == F.get("_ordered", i - 1)["run"])

    begun = ordered.withColumn("_begun", F.array_sort(F.transform(F.filter("_ordered", repeated), lambda here: here["at"])))
    covered = F.aggregate(
        "_begun",
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda so_far, at: F.struct((so_far["words"] + F.least(F.lit(3), at - so_far["last"])).alias("words"), at.alias("last")),
        lambda end: end["words"],
    )
    return begun.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def line_key(line: Column) -> Column:
    """A hash of a line as it is compared."""
    return F.xxhash64(normal_line(line))


def boilerplate(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``same`` (hash of source and text) and ``common``: the keys of the lines above the limit in a document.

    Documents without such a line are left out.
    """
    each = docs.select(
        "doc_id", F.xxhash64("source").alias("host"), F.xxhash64("text", "source").alias("same"), F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line")
    ).where(F.col("line") != line_key(F.lit("")))
    texts = each.groupBy("host", "line", "same").agg(F.count("*").alias("rows"))
    shared = texts.groupBy("host", "line").agg(F.count("*").alias("documents"), F.sum("rows").alias("rows"))
    shared = stored(shared.where(F.col("documents") >= limit).drop("documents"), "shared-lines")
    found = join_counted(each, shared, ["host", "line"], "rows")
    return found.groupBy("doc_id", "same").agg(F.collect_set("line").alias("common"))


def without_boilerplate(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Add ``cleaned``: the text without the lines that many documents of its host share."""
    common = boilerplate(docs, limit).withColumnRenamed("doc_id", "_id")
    here = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text", "source") == F.col("same"))
    own = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("common", line_key(line)))
    cleaned = F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(own, "\n"))
    return docs.join(common, here, "left").select(*docs.columns, cleaned.alias("cleaned"))


def _verdicts(rows: DataFrame, limit: int, least_left_percent: int) -> DataFrame:
    """Add the counts of ``text_counts``, ``cleaned``, ``lost_words``, ``base_failed`` and ``kept`` to all columns."""
    counts = text_counts(without_boilerplate(rows, limit)).withColumn("base_failed", base_failed())
    left = F.coalesce(F.size(words_of(F.col("cleaned"))), F.lit(0)).cast("long")
    return counts.withColumn("lost_words", F.col("n_words") - left).withColumn(
        "kept", ~F.col("base_failed") & (100 * (F.col("n_words") - F.col("lost_words")) >= least_left_percent * F.col("n_words"))
    )


def judged(docs: DataFrame, limit: int = LIMIT, least_left_percent: int = LEAST_LEFT_PERCENT) -> DataFrame:
    """``doc_id``, the counts of ``text_counts``, ``cleaned`` (the text without boilerplate lines), ``lost_words``
    (those in the lines removed), ``base_failed``, and ``kept``: whether the document passes all rules."""
    return _verdicts(docs.select(F.col("doc_id").cast("long"), "text", "source"), limit, least_left_percent).drop("text", "source")


def accepted(docs: DataFrame, limit: int = LIMIT, least_left_percent: int = LEAST_LEFT_PERCENT) -> DataFrame:
    """The rows of ``docs`` that pass all rules, without their boilerplate lines; ``n_chars``, if there is one, follows the text.

    Verdicts are stored before they are filtered on: Spark would otherwise move the filter into the
    steps that count, and so repeat them for every word.
    """
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("_others")
    verdicts = _verdicts(docs.select("doc_id", "text", "source", others), limit, least_left_percent)
    kept = stored(verdicts.select("_others", "cleaned", "kept"), "verdicts").where("kept")
    changed = {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(changed.get(c, F.col("_others")[c]).alias(c) for c in docs.columns))
