"""Count the BPE tokens of whole texts by merging arrays of symbols.

Pre-tokens are held together as ragged arrays of symbol ids. In each step
every pre-token applies its own lowest-rank pair, at all places at once, until
no pair of any pre-token is in the merge list. The symbols left are counted.
A merge list learns a pair only after both of its halves, so a new symbol never
opens a pair of lower rank and the steps give the usual one-by-one result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.blocks import text_blocks
from visitlog.llm.pretokens import PATTERN, PieceCache, pieces

_NO_PAIR = np.int64(1) << 40


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class MergeTable:
    """A byte-level BPE vocabulary as sorted arrays of pairs, ranks and merged symbols."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.of_byte = np.array([ids[c] for c in byte_characters()], dtype=np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", ())]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_PAIR)


def merged_sizes(table: MergeTable, pretokens: list[bytes]) -> np.ndarray:
    """How many symbols each non-empty pre-token ends with."""
    sizes = np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens))
    result = np.ones(len(pretokens), dtype=np.int64)
    owner = np.repeat(np.arange(len(pretokens)), sizes)
    symbols = table.of_byte[np.frombuffer(b"".join(pretokens), dtype=np.uint8)]
    while len(symbols):
        rank = np.full(len(symbols), _NO_PAIR)
        rank[:-1] = np.where(owner[1:] == owner[:-1], table.rank(symbols[:-1], symbols[1:]), _NO_PAIR)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        size = np.diff(np.r_[first, len(symbols)])
        lowest = np.minimum.reduceat(rank, first)
        done = lowest == _NO_PAIR
        result[owner[first[done]]] = size[done]
        lowest, live = np.repeat(lowest, size), np.repeat(~done, size)
        at = np.flatnonzero(live & (rank == lowest))
        # In a run such as "aaa" the pair overlaps itself: take every second place from the left.
        begins = np.r_[True, np.diff(at) > 1] if len(at) else np.zeros(0, dtype=bool)
        place = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        at = at[place % 2 == 0]
        symbols[at] = table.merged[rank[at]]
        live[at + 1] = False
        symbols, owner = symbols[live], owner[live]
    return result


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> tuple[MergeTable, PieceCache]:
    table = MergeTable(vocabulary)

    def compute(new: list[str]) -> list[int]:
        parts = [PATTERN.findall(piece) for piece in new]
        sizes = merged_sizes(table, [p.encode() for group in parts for p in group])
        ends = np.cumsum([0, *map(len, parts)])
        total = np.r_[0, np.cumsum(sizes)]
        return (total[ends[1:]] - total[ends[:-1]]).tolist()

    return table, PieceCache(compute)


def text_token_counts(vocabulary: str, texts: list[str]) -> list[int]:
    """The number of tokens of each text; ``vocabulary`` is the content of a tokenizer's JSON file.

    A special token's string inside a text counts as that one token.
    """
    table, cache = _counter(vocabulary)
    counts, parts = [0] * len(texts), [(i, text) for i, text in enumerate(texts)]
    for special in table.special:
        split = []
        for i, text in parts:
            if special in text:
                pieces_between = text.split(special)
                counts[i] += len(pieces_between) - 1
                split += [(i, part) for part in pieces_between]
            else:
                split.append((i, text))
        parts = split
    cut = [pieces(text) for _, text in parts]
    cache.learn(cut)
    for (i, _), words in zip(parts, cut, strict=True):
        counts[i] += sum(map(cache.__getitem__, words))
    return counts


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the content of a byte-level BPE tokenizer's JSON file.
    Reads ``doc_id`` and ``text``; other columns, whatever their names, are left
    out. Returns one row for each input row: doc_id, n_bytes, n_tokens and
    over_limit. Null and empty texts have 0 bytes and tokens; a null doc_id stays
    null; repeated rows are each counted; an empty table gives an empty result.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = ["" if t is None else t for t in block.rows.column("text").to_pylist()]
            tokens = pa.array(text_token_counts(vocabulary, texts), type=pa.int64())
            sizes = pa.array(np.diff(block.offsets), type=pa.int64())
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), sizes, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
