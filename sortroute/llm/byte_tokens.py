"""Byte-level tokenizer files, read by a faster encoder with the same ids."""

from __future__ import annotations

import json
import os
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: Where the usual byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAMPLE = "It's  Öl, 12\n\n\tthe%s end…   "


def _bytes_of_letters() -> dict[str, int]:
    """Bytes by the letters that stand for them: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@cache
def byte_level(path: str) -> tiktoken.Encoding:
    """This process's encoder for a byte-level tokenizer file whose ids follow its merges."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _bytes_of_letters()
    ranks = {bytes(map(letters.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    sample = SAMPLE % next(iter(special), "")
    if encoding.encode(sample, allowed_special="all") != Tokenizer.from_file(path).encode(sample, add_special_tokens=False).ids:
        raise ValueError(f"{path} does not tokenize as expected of a byte-level tokenizer")
    return encoding
