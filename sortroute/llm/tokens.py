"""Token ids of whole texts by a tokenizer file that never looks across white space."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words remembered by a Python worker. A full memory is emptied and fills again.
REMEMBERED = 800_000
#: A word of Latin letters, and the punctuation after it.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
ENDED = re.compile(f"([{LATIN}]+)([.,;:!?|#$%&*]*)")


class Encoder(dict):
    """Maps a word to its ids as little-endian 32-bit bytes, and remembers them.

    For byte-level tokenizers that lower-case, drop white space and split words
    from the punctuation around them: the ids of a text are then those of its
    words, and a word of Latin letters can go straight to the merge rules.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        sample = "Öl, the\nÇa  is: 12 it's"
        if self.encode(sample) != self._whole(sample):
            raise ValueError(f"{path} does not tokenize word by word")

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not (ended := ENDED.fullmatch(word)):
            ids = self._whole(word)
        elif (letters := ended[1].lower()) != word:
            ids = self[letters] + (self[ended[2]] if ended[2] else b"")
        else:
            ids = b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(word.translate(self.letters)))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return Encoder(path)
