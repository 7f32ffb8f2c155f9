"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

A text is cut into sections after empty lines, these into paragraphs after line
ends, and these into phrases of up to six words that end at punctuation.
Each piece keeps the blanks that follow it, so the pieces make up the whole text.
A phrase has the hash of its characters; a paragraph, a section and the root have
the hash of their children's hashes. Equal roots mean equal texts; where two
trees differ, the branches show which paragraphs were edited.

Null texts are empty. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)(?!\n)"
PARAGRAPH_END = r"(?<=\n)(?!\n)"
#: Up to five words without punctuation at their end, then any one word; or blanks alone.
PHRASE = r"(?:[^ \t-\r]*[^ \t-\r.,;:!?|][ \t-\r]+){0,5}[^ \t-\r]+[ \t-\r]*|[ \t-\r]+"


def tree(text: Column) -> Column:
    """Phrase hashes by section and paragraph, the leaves of the tree: array<array<array<long>>>."""

    def phrases(paragraph: Column) -> Column:
        return F.transform(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0)), lambda phrase: F.xxhash64(phrase))

    return F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), lambda section: F.transform(F.split(section, PARAGRAPH_END), phrases))


def _hash(children: Column) -> Column:
    return F.sha2(children.cast("string"), 256)


def paragraph_hashes(leaves: Column) -> Column:
    """The hashes of the paragraphs, by section."""
    return F.transform(leaves, lambda section: F.transform(section, _hash))


def root(leaves: Column) -> Column:
    """The fingerprint of the whole text, in hexadecimal digits."""
    return _hash(F.transform(paragraph_hashes(leaves), _hash))


def edited_paragraphs(leaves: Column, others: Column) -> Column:
    """Numbers, from 0, of the paragraphs that the other text doesn't have."""
    own, known = F.flatten(paragraph_hashes(leaves)), F.flatten(paragraph_hashes(others))
    numbered = F.transform(own, lambda paragraph, i: F.struct(paragraph.alias("hash"), i.alias("at")))
    gone = F.array_except(own, known)
    return F.transform(F.filter(numbered, lambda here: F.array_contains(gone, here["hash"])), lambda here: here["at"])


def likeness(phrases: Column, others: Column) -> Column:
    """From 0 to 1: twice the distinct phrases in common over those of either text."""
    both = F.size(F.array_distinct(phrases)) + F.size(F.array_distinct(others))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(phrases, others)) / both)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``leaves`` (see ``tree``) of every document."""
    leaves = docs.select(F.col("doc_id").cast("long"), tree(F.col("text")).alias("leaves"))
    return leaves.select("doc_id", root(F.col("leaves")).alias("fingerprint"), "leaves")
