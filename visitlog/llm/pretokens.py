"""Cutting texts into the pieces a byte-level BPE vocabulary encodes on their own.

A byte-level BPE tokenizer first splits a text by a pattern and then merges
bytes inside each part, so a text's tokens are the tokens of its parts. Most
texts separate words by one space or line feed. Those are cut at each such
character by plain string splitting, which keeps the parts whole, and the few
texts with other white space are split by the pattern itself. Words repeat, so
callers keep the result for each piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import regex

#: The split pattern of the GPT-2 family of byte-level vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Separates pieces while a text is cut; it counts as white space, so texts holding it take the pattern's way.
_MARK = "\x1f"


def pieces(text: str) -> list[str]:
    """Pieces that join to ``text`` and whose tokens join to its tokens."""
    if not text:
        return []
    words = text.replace("\n", " ").split(" ")
    if "" not in words and len(words) == len(text.split()):
        return text.replace(" ", _MARK + " ").replace("\n", _MARK + "\n" + _MARK).split(_MARK)
    return PATTERN.findall(text)


class PieceCache(dict):
    """Results by piece, computed for all new pieces of a block at once.

    Kept between blocks and emptied once it holds ``limit`` pieces, so its
    memory is bounded and only repeated work depends on the limit.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 400_000) -> None:
        super().__init__()
        self._compute, self._limit = compute, limit

    def learn(self, texts: list[list[str]]) -> None:
        new = set().union(*texts).difference(self)
        if len(self) + len(new) > self._limit:
            self.clear()
            new = set().union(*texts)
        new = list(new)
        self.update(zip(new, self._compute(new), strict=True))
