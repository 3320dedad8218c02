"""Remove byte sequences that repeat earlier text, by sorting suffixes in blocks.

A suffix array of a whole corpus would have an entry for every byte. Here only
suffixes that can repeat are sorted, one bucket at a time. A suffix belongs to
the bucket of the smallest short byte sequence (its anchor) in its first
``width`` bytes; equal strings have equal anchors, so they meet in one bucket, and
buckets whose anchor occurs once are never built.

Within a block of buckets, suffixes are sorted by their first and last bytes. Ties
that go on for longer are resolved by a difference cover: a few residues modulo
31 of which every difference modulo 31 is a difference of two. For any two suffixes
there is then a shift that takes both to positions of the cover, whose strings
were ranked beforehand, so a long tie costs one comparison of ranks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.blocks import byte_codes, inside_windows, text_blocks, window_hashes
from visitlog.llm.substring_dedup import (
    CONTEXT_SCHEMA,
    _batch,
    _list_values,
    context_rows,
    later_runs,
    runs_of_anchors,
    smallest_in_span,
    sorted_repeats,
)

ANCHOR_BYTES = 16

PERIOD = 31
COVER = np.array([1, 5, 11, 24, 25, 27])


def _shifts() -> np.ndarray:
    """For each pair of residues, the shift that takes both into the cover."""
    table = np.full((PERIOD, PERIOD), -1)
    for a in COVER:
        for b in COVER:
            for shift in range(PERIOD):
                table[(a - shift) % PERIOD, (b - shift) % PERIOD] = shift
    if (table < 0).any():
        raise AssertionError("not a difference cover")
    return table


_SHIFT = _shifts()


def _ranks(data: np.ndarray, starts: np.ndarray, parts: list[tuple[int, int]]) -> np.ndarray:
    """The rank of each start by the bytes in ``parts``, given as (offset, length)."""
    strings = np.concatenate([np.lib.stride_tricks.sliding_window_view(data, n)[starts + at] for at, n in parts], axis=1)
    return np.unique(np.ascontiguousarray(strings).view(f"V{strings.shape[1]}").ravel(), return_inverse=True)[1]


def equal_strings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A label for each start; equal labels mean equal strings of ``width`` bytes."""
    group = _ranks(data, starts, [(0, PERIOD), (width - PERIOD, PERIOD)])
    depth = width - PERIOD
    if depth <= PERIOD:
        return group
    # Only strings inside the sorted windows are ranked; others keep no rank and are never asked for.
    wanted = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(wanted, starts, 1)
    np.add.at(wanted, starts + PERIOD, -1)
    sampled = np.flatnonzero((np.cumsum(wanted)[:-1] > 0) & np.isin(np.arange(len(data)) % PERIOD, COVER))
    rank = np.full(len(data), -1, dtype=np.int64)
    rank[sampled] = _ranks(data, sampled, [(0, depth)])
    label, used = np.full(len(starts), -1, dtype=np.int64), 0
    rest = np.arange(len(starts))
    while len(rest):
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        own, pivot = starts[rest], starts[rest[first]][group]
        shift = _SHIFT[own % PERIOD, pivot % PERIOD]
        order = np.sign(rank[own + shift] - rank[pivot + shift])
        equal = order == 0
        label[rest[equal]] = used + group[equal]
        used += len(first)
        rest, group = rest[~equal], 2 * group[~equal] + (order[~equal] > 0)
    return label


def repeated_runs(ids: np.ndarray, begins: np.ndarray, contexts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (id, start, end) of each context's strings that an earlier place has too."""
    data = np.frombuffer(b"".join(contexts) + bytes(PERIOD), dtype=np.uint8)
    offsets = np.r_[0, np.cumsum([len(c) for c in contexts])]
    starts = inside_windows(offsets, width)
    # A string whose hash occurs once has no equal; only the others are sorted.
    hashes = window_hashes(byte_codes(data), width)[starts]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    starts = np.sort(starts[order[np.r_[False, same] | np.r_[same, False]]]) if len(starts) else starts
    if not len(starts):
        return starts, starts, starts
    owner = np.searchsorted(offsets, starts, side="right") - 1
    label = equal_strings(data, starts, width)
    return later_runs((label,), ids[owner], begins[owner] + starts - offsets[owner], owner, width)


_ANCHORS = [("anchor", pa.int64()), ("id", pa.int64()), ("place", pa.int32())]


def remove_repeated_bytes(docs: DataFrame, width: int = 100) -> DataFrame:
    """What is left of each text after repeated strings of ``width`` bytes are cut.

    A string is repeated if it also starts in a document with a smaller
    ``doc_id``, or earlier in the same one; strings are judged on the input.
    ``width`` must be at least 62. Reads ``doc_id`` and ``text`` and returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept (binary, as a cut may
    fall inside a character). Null texts are empty. Documents with a null id count as
    the last ones and come back with a null id. Repeated rows of one document are one
    document. An empty table gives an empty result.
    """
    if width < 2 * PERIOD:
        raise ValueError(f"width must be at least {2 * PERIOD}")
    span = width - ANCHOR_BYTES + 1
    last = (1 << 63) - 1
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )

    def anchored(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grams = window_hashes(byte_codes(block.data), ANCHOR_BYTES)
        starts = inside_windows(block.offsets, width)
        return starts, smallest_in_span(grams, span)[starts] if len(starts) else starts, grams

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            _, places, grams = anchored(block)
            places = places[np.r_[True, places[1:] != places[:-1]]] if len(places) else places
            owner = np.searchsorted(block.offsets, places, side="right") - 1
            ids = block.rows.column("id").to_numpy()[owner]
            yield _batch(_ANCHORS, grams[places].view(np.int64), ids, places - block.offsets[owner])

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            starts, places, grams = anchored(block)
            row, place = _list_values(block.rows.column("places"))
            seeds = np.zeros(len(block.data) + 1, dtype=bool)
            seeds[block.offsets[row] + place] = True
            first, last = runs_of_anchors(places)
            chosen = seeds[places[first]]
            first, last = first[chosen], last[chosen]
            owner = np.searchsorted(block.offsets, starts[first], side="right") - 1
            raw, ends = block.data.tobytes(), starts[last] + width
            strings = [raw[a:b] for a, b in zip(starts[first], ends, strict=True)]
            ids = block.rows.column("id").to_numpy()[owner]
            yield context_rows(grams[places[first]], ids, starts[first] - block.offsets[owner], ends - starts[first], strings)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            change = np.zeros(len(block.data) + 1, dtype=np.int64)
            copies = np.array([c is True for c in block.rows.column("copy").to_pylist()]) & (np.diff(block.offsets) >= width)
            for name, step in (("starts", 1), ("ends", -1)):
                row, place = _list_values(block.rows.column(name))
                np.add.at(change, block.offsets[row] + place, step)
            np.add.at(change, block.offsets[:-1][copies], 1)
            np.add.at(change, block.offsets[1:][copies], -1)
            removed = np.cumsum(change)[:-1] > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            inner = block.offsets[:-1][np.diff(block.offsets) > 0]
            begins[inner] = removed[inner]
            counts = [np.diff(np.r_[0, np.cumsum(x)][block.offsets]) for x in (removed, begins)]
            kept = [block.data[a:b][~removed[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
            arrays = [pa.array(c, pa.int64()) for c in (np.diff(block.offsets), *counts)]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("id"), *arrays, pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    found = texts.mapInArrow(anchors, "anchor long, id long, place int")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    seeds = found.join(shared, "anchor").groupBy("id").agg(F.collect_list("place").alias("places"))
    digests = texts.select("id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("id > first").select("id").distinct().withColumn("copy", F.lit(True))
    # Copies of earlier texts are cut whole; only other documents take part in the search.
    hints = seeds.join(copies, "id", "left_anti")
    rows = texts.join(hints, "id", "left").mapInArrow(contexts, CONTEXT_SCHEMA)
    runs = sorted_repeats(rows, lambda _, ids, begins, strings: repeated_runs(ids, begins, strings, width))
    cuts = runs.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    cleaned = texts.join(cuts.join(copies, "id", "full"), "id", "left").mapInArrow(cut, schema)
    return cleaned.select(F.when(F.col("id") != last, F.col("id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")
