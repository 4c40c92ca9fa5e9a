"""Splitting text into the pieces inside which a byte-level BPE vocabulary merges.

A byte-level tokenizer first cuts a text into words, numbers, symbol runs and white space,
then merges bytes inside each piece only. ``re`` finds these pieces many times faster than
the tokenizers library, but the two follow different Unicode versions. Every character is
therefore first tried against the library; a text that holds one on which they differ is
split by the library itself.
"""

from __future__ import annotations

import re
from functools import lru_cache

_PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_FIRST_TRIED = 0x250  # the ASCII and Latin letters are tried when a tokenizer is loaded


class PieceSplitter:
    """Splits text exactly as the pre-tokenizer of a byte-level BPE file does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._library = self.tokenizer.pre_tokenizer
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._alike: set[str] = set()
        self._differ: set[str] = set()
        self._try(map(chr, range(_FIRST_TRIED)))

    def _try(self, characters) -> None:
        for c in characters:
            probe = f"a{c}b{c}1 {c}{c} !{c}"
            same = _PIECES.findall(probe) == self._by_library(probe)
            (self._alike if same else self._differ).add(c)
        self._untried = re.compile(f"[^{re.escape(''.join(sorted(self._alike)))}]")

    def _by_library(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens, in order; joined, they are the text."""
        if self._untried.search(text):
            found = set(text)
            if new := found - self._alike - self._differ:
                self._try(new)
            if found & self._differ:
                return self._by_library(text)
        return _PIECES.findall(text)

    def segments(self, text: str) -> list[str]:
        """The text cut around special tokens; these stand at the odd places."""
        return self._specials.split(text) if self._specials else [text]


@lru_cache(maxsize=4)
def splitter(path: str) -> PieceSplitter:
    """One splitter for each Python worker and file."""
    return PieceSplitter(path)
