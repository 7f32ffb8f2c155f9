"""Named jobs on the tables of a folder: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute.llm.alignment import link_strengths
from sortroute.llm.domain_fit import scores
from sortroute.llm.first_fit import pack_first_fit
from sortroute.llm.licenses import found_licenses
from sortroute.llm.mixing import mix
from sortroute.llm.packing import ids_crc32, pack, token_pieces
from sortroute.llm.passages import without_repeated_passages
from sortroute.llm.private_data import KINDS, found_spans
from sortroute.llm.quality import judged
from sortroute.llm.search import top_documents
from sortroute.llm.simhash import near_duplicates

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 5, 2, 1 in turn and share out one and a half times all words,
    none more than twice its own.
    """
    taken = mix(table(spark, root, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 4096 tokens."""
    pieces = token_pieces(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), CAPACITY)
    placed = pack(ids_crc32(pieces), CAPACITY)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each text and whether it passes the quality rules."""
    return judged(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the rest."""
    kept = without_repeated_passages(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has personal data, how often by the fixed rules, and a digest of their spans."""
    found = found_spans(table(spark, root, "documents"))
    order = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        placed = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("fixed", _of(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"), listed(F.concat("fixed", "added")).alias("spans"), F.size("added").alias("n_added"))


def _of(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def score_domain_fit(spark: SparkSession, root: str) -> DataFrame:
    """How close each document is to those labelled good and harmless.

    The target model learns from all of these, the background model from all documents.
    """
    good = table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return scores(table(spark, root, "documents"), good)


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The public licences that each document names, with the best likeness to a known notice."""
    return found_licenses(table(spark, root, "documents"))


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return top_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=50)


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = link_strengths(table(spark, root, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
    return found.withColumnRenamed("groups", "groups_sha256")


def pack_without_padding(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens."""
    pieces = pack_first_fit(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
