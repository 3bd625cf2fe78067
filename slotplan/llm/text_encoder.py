"""Fast byte-pair encoding of whole texts, for operators that only need the ids."""

from __future__ import annotations

import re

import numpy as np
import tiktoken

from slotplan.llm.byte_pairs import PATTERN, BytePairs

#: tiktoken fails on runs of white space that are much longer than this.
LONG_SPACE = 100_000


class TextEncoder:
    """Encodes texts with the vocabulary whose JSON text is ``definition``."""

    def __init__(self, definition: str) -> None:
        self.plain = BytePairs(definition)
        special = self.plain.special
        ranks = {piece: i for i, piece in enumerate(self.plain.pieces) if i not in special.values()}
        self.fast = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and self.long_space.search(text):
            return np.frombuffer(next(self.plain.encode([text])), "<u4")
        return self.fast.encode_to_numpy(text, allowed_special="all")
