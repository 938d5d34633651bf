"""Tokenizes texts word by word, so that a word seen before costs one look-up."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

_SPACES = re.compile(r"\s[ \n]")
_WORD_STARTS = re.compile(r"(?<=\S)(?=[ \n])")


def cut_before_spaces(text: str) -> list[str]:
    """``text`` cut before every space or line end that follows a visible character."""
    if "\0" in text or _SPACES.search(text):
        return _WORD_STARTS.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class WordCache:
    """Token ids of words, as bytes; ``encode`` makes those of a list of new words.

    Only for tokenizers in which no token reaches over such a cut.  All words of one
    list start with white space and end without it, so they may be encoded as one
    text; others come in a list of their own.  Once ``limit`` words are known no
    more are kept, which bounds the memory; by then the frequent ones are among them.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 700_000):
        self._encode, self._limit, self._known = encode, limit, {}

    def encode(self, text: str) -> bytes:
        words = cut_before_spaces(text)
        known = self._known
        new = set(words).difference(known)
        if not new:
            return b"".join(map(known.__getitem__, words))
        found = {w: next(iter(self._encode([w]))) for w in new.intersection((words[0], words[-1]))}
        inner = list(new.difference(found))
        if inner:
            found.update(zip(inner, self._encode(inner), strict=True))
        if len(known) < self._limit:
            known.update(found)
            return b"".join(map(known.__getitem__, words))
        return b"".join([found[w] if w in found else known[w] for w in words])
