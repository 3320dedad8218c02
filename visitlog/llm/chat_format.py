r"""Format chat turns as token ids with a loss mask.

A turn reads ``<turn>role<text>text</turn>``. Role and text are encoded on their
own, and the three control strings are spliced in between as reserved ids above the
vocabulary, so no merge ever crosses a border and no text can produce a control id.
The mask marks the texts of assistant turns; it is the running sum of a one where
such a text begins and a minus one after its end.

Texts may hold control strings, also those of the tokenizer. They get a backslash
after their first character, as in ``<\turn>``, and those that have backslashes there
already get one more, so taking one away restores every text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.blocks import text_blocks
from visitlog.llm.packing import encode_texts
from visitlog.llm.token_counts import byte_characters

CONTROLS = ("<turn>", "<text>", "</turn>")
LOSS_ROLE = "assistant"


class Template:
    """The reserved ids and escapes for one vocabulary (the content of a tokenizer's JSON file)."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        special = [token["content"] for token in spec.get("added_tokens", ())]
        ids = spec["model"]["vocab"] | {token["content"]: token["id"] for token in spec.get("added_tokens", ())}
        self.first_control = max(ids.values()) + 1
        of_character = {c: b for b, c in enumerate(byte_characters())}
        self.bytes_of = [b""] * self.first_control
        for token, number in ids.items():
            self.bytes_of[number] = token.encode() if token in special else bytes(of_character[c] for c in token)
        self.bytes_of += [c.encode() for c in CONTROLS]
        after_first = [(re.escape(c[0]), re.escape(c[1:])) for c in (*CONTROLS, *special)]
        self._plain = re.compile("|".join(rf"(?<={first})\\*{rest}" for first, rest in after_first))
        self._escaped = re.compile("|".join(rf"(?<={first})\\+{rest}" for first, rest in after_first))

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda found: "\\" + found[0], text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda found: found[0][1:], text)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=1)
def template(vocabulary: str) -> Template:
    return Template(vocabulary)


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Each turn's token ids and loss mask; a conversation's sequence is that of its turns in order.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Returns conv_id, turn, ids (little-endian 32-bit) and loss (one byte for each id).
    Null roles and texts are empty; repeated rows are each formatted; an empty table
    gives an empty result. Rows keep their partition and order, and no row needs
    another one, so a conversation of any length is formatted piece by piece.
    """

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = template(vocabulary)
        start, middle, end = (np.uint32(form.first_control + i).astype("<u4").tobytes() for i in range(3))
        for block in text_blocks(batches):
            roles, texts = (block.rows.column(name).to_pylist() for name in ("role", "text"))
            encoded = [list(encode_texts(vocabulary, map(form.escape, part))) for part in (roles, texts)]
            segments = [part for role, text in zip(*encoded, strict=True) for part in (start, role, middle, text, end)]
            ends = np.cumsum([0, *map(len, segments)]) // 4
            learned = np.array([role == LOSS_ROLE for role in roles], dtype=np.int8)
            change = np.zeros(ends[-1] + 1, dtype=np.int8)
            np.add.at(change, ends[3::5], learned)
            np.add.at(change, ends[4::5], -learned)
            mask = np.cumsum(change[:-1], dtype=np.int8)
            columns = [pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(roles), [None, pa.py_buffer(ends[::5] * size), pa.py_buffer(data)]).cast(pa.binary()) for size, data in ((4, b"".join(segments)), (1, mask))]
            yield pa.RecordBatch.from_arrays([block.rows.column("conv_id"), block.rows.column("turn"), *columns], names=["conv_id", "turn", "ids", "loss"])

    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *texts)
    return rows.mapInArrow(assemble, "conv_id long, turn long, ids binary, loss binary")


def read_turns(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What formatted turns say: conv_id, turn, role, text, learned (the text under the mask) and formatted.

    ``formatted`` is the turn with its control strings and escapes. Rows keep their
    partition and order.
    """
    names = ["conv_id", "turn", "role", "text", "learned", "formatted"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = template(vocabulary)
        for batch in batches:
            found = []
            for ids, loss in zip(batch.column("ids").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                ids = np.frombuffer(ids, dtype="<u4")
                start, middle, end = np.flatnonzero(ids >= form.first_control)
                role, text = form.decode(ids[start + 1 : middle]), form.decode(ids[middle + 1 : end])
                learned = form.decode(ids[np.frombuffer(loss, dtype=np.int8) == 1])
                formatted = CONTROLS[0] + role + CONTROLS[1] + text + CONTROLS[2]
                found.append((*map(form.unescape, (role, text, learned)), formatted))
            texts = [pa.array(c, pa.string()) for c in (zip(*found, strict=True) if found else [()] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *texts], names=names)

    return formatted.select("conv_id", "turn", "ids", "loss").mapInArrow(read, "conv_id long, turn long, role string, text string, learned string, formatted string")
