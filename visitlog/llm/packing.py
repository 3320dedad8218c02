"""Harmonic packing of tokenized documents into fixed-length training sequences.

Harmonic packing sorts items into classes by the reciprocal of the capacity: class j
holds items of more than 1/(j+1) and at most 1/j of a sequence, and each of its bins
takes exactly j of them. A bin needs only its own class's count, so workers fill
their bins without talking to each other.

Documents up to the capacity stay whole where they can. The room that a bin's
documents leave is filled with the next piece of a document that has to be cut anyway
because it is longer than a sequence; only when many bins wait for one is another
document cut. So every sequence is full. What is left at a worker's end is joined and
cut into full sequences and into shorter ones whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import string
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlog.llm.blocks import text_blocks
from visitlog.llm.pretokens import PATTERN, pieces
from visitlog.llm.token_counts import byte_characters

ID_BYTES = 4
KNOWN_PIECES = 1_000_000

_FIELDS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


def _packed(ids: Iterable[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class PieceIds(dict):
    """The packed ids of each piece of text met so far; a new piece is encoded when it is looked up."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._model = tokenizer.model
        self._characters = dict(enumerate(byte_characters()))

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(string.punctuation)
        if word.lstrip(" ").isalpha():
            parts = [word, piece[len(word) :]] if len(word) < len(piece) else [piece]
        else:
            parts = PATTERN.findall(piece)
        if len(parts) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        else:
            symbols = piece.encode().decode("latin-1").translate(self._characters)
            ids = _packed([token.id for token in self._model.tokenize(symbols)])
        self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> tuple[Tokenizer, list[str], PieceIds]:
    tokenizer = Tokenizer.from_str(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, special, PieceIds(tokenizer)


def encode_texts(vocabulary: str, texts: Iterable[str]) -> Iterator[bytes]:
    """The token ids of each text as little-endian 32-bit integers.

    Texts that hold the string of a special token are encoded in one go, since
    that string may span pieces. The ids of known pieces are forgotten once
    there are ``KNOWN_PIECES``, which bounds a worker's memory.
    """
    tokenizer, special, known = _encoder(vocabulary)
    for text in texts:
        if any(s in text for s in special):
            yield _packed(tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            parts = pieces(text)
            # One call that looks up all pieces is faster than one call for each.
            yield b"".join(itemgetter(*parts)(known) if len(parts) > 1 else map(known.__getitem__, parts))
        if len(known) > KNOWN_PIECES:
            known.clear()


#: Part of a document: doc_id, start, length, ids, and the document's number of ids.
Piece = tuple[int | None, int, int, bytes, int]

#: Bins that may wait for a long document to fill their room before another one is cut.
WAITING_BINS = 64


def _cut(piece: Piece, size: int) -> tuple[Piece, Piece]:
    doc_id, start, length, ids, total = piece
    at = size * ID_BYTES
    return (doc_id, start, size, ids[:at], total), (doc_id, start + size, length - size, ids[at:], total)


class HarmonicBins:
    """One worker's open bins: for each class the documents met so far, and bins with room to fill."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        if capacity < 1 or capacity & (capacity - 1):
            raise ValueError("the sequence length must be a power of two")
        self.capacity, self.next_sequence = capacity, first_sequence
        self.open: dict[int, list[Piece]] = {}
        self.with_room: list[tuple[list[Piece], int]] = []

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_sequence, offset)
            offset += piece[2]
        self.next_sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Place a document and give back the rows of every bin that is now full."""
        total = len(ids) // ID_BYTES
        rest: Piece = (doc_id, 0, total, ids, total)
        while self.with_room and rest[2] and (total > self.capacity or len(self.with_room) > WAITING_BINS):
            pieces, room = self.with_room.pop()
            part, rest = _cut(rest, min(room, rest[2]))
            pieces.append(part)
            if part[2] == room:
                yield from self._close(pieces)
            else:
                self.with_room.append((pieces, room - part[2]))
        while rest[2] >= self.capacity:
            part, rest = _cut(rest, self.capacity)
            yield from self._close([part])
        if rest[2]:
            count = self.capacity // rest[2]
            pieces = self.open.setdefault(count, [])
            pieces.append(rest)
            if len(pieces) == count:
                room = self.capacity - sum(piece[2] for piece in self.open.pop(count))
                if room:
                    self.with_room.append((pieces, room))
                else:
                    yield from self._close(pieces)

    def finish(self) -> Iterator[tuple]:
        """The rows of all open bins, as full sequences and then as shorter ones of power-of-two length."""
        left = [piece for pieces, _ in self.with_room for piece in pieces] + [piece for pieces in self.open.values() for piece in pieces]
        self.open, self.with_room = {}, []
        total, at = sum(piece[2] for piece in left), 0
        while total:
            size = min(self.capacity, 1 << (total.bit_length() - 1))
            pieces, room = [], size
            while room:
                part, rest = _cut(left[at], min(room, left[at][2]))
                pieces.append(part)
                room -= part[2]
                left[at] = rest
                at += not rest[2]
            yield from self._close(pieces)
            total -= size


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, without padding.

    ``vocabulary`` is the content of a tokenizer's JSON file. Each document is
    its token ids followed by ``end_id``. Reads ``doc_id`` and ``text``; other
    columns are left out, whatever their names. Returns one row for each piece:
    doc_id, start (ids of the document before the piece), length, ids
    (little-endian 32-bit), doc_tokens (with the end id), sequence_id and offset
    in the sequence. A null or empty text is just the end id; repeated rows are
    packed once each; an empty table gives an empty result.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 33)
        end = end_id.to_bytes(ID_BYTES, "little")

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(_FIELDS)
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, _TYPES, strict=True)], names=_FIELDS)

        for block in text_blocks(batches):
            texts = ["" if t is None else t for t in block.rows.column("text").to_pylist()]
            rows: list[tuple] = []
            for doc_id, ids in zip(block.rows.column("doc_id").to_pylist(), encode_texts(vocabulary, texts), strict=True):
                rows.extend(bins.add(doc_id, ids + end))
            yield table(rows)
        yield table(list(bins.finish()))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema)
