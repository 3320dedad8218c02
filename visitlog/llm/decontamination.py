"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item and a long document have a tiny Jaccard similarity even when the
document holds the whole item, so MinHash cannot compare them directly. Items
are therefore partitioned by size, and for each size class a document is seen as
overlapping windows of about twice that size. An item inside a document then
fills a good part of one window, and shares a minimum with it for at least one
of many hash functions, with near certainty. Each candidate is verified by the
exact share of the item's shingles that the document has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.blocks import mix, split_words, text_blocks, window_hashes

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
HASH_FUNCTIONS = 48

_FACTORS = mix(np.arange(1, HASH_FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class SizeClass:
    """Items of one size class: window span, and per hash function the sorted minima and their items."""

    span: int
    minima: np.ndarray
    items: np.ndarray


@dataclass
class ItemIndex:
    """Items whose shingles have ``width`` words, ready to be looked up."""

    width: int
    ids: list
    shingles: list[np.ndarray]
    classes: list[SizeClass]


def index_items(items: Iterable[tuple[object, str | None]], width: int = SHINGLE_WORDS) -> list[ItemIndex]:
    """Index items by shingle width and size; an item shorter than ``width`` words is one shingle."""
    rows = [(i, text) for i, text in items if text]
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in rows], pa.string())], names=["text"])
    by_width: dict[int, list[tuple[object, np.ndarray]]] = {}
    at = 0
    for block in text_blocks([batch]):
        words = split_words(block, lower=True)
        for first, last in zip(words.offsets[:-1], words.offsets[1:], strict=True):
            if last > first:
                w = min(width, int(last - first))
                by_width.setdefault(w, []).append((rows[at][0], np.unique(window_hashes(words.hashes[first:last], w))))
            at += 1
    indexes = []
    for w, group in by_width.items():
        sizes = np.array([len(s) for _, s in group])
        classes = []
        for power in np.unique(np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)):
            members = np.flatnonzero(np.ceil(np.log2(np.maximum(sizes, 2))).astype(int) == power)
            minima = np.stack([[(group[m][1] * f).min() for m in members] for f in _FACTORS])
            order = np.argsort(minima, axis=1)
            classes.append(SizeClass(1 << int(power), np.take_along_axis(minima, order, 1), members[order]))
        indexes.append(ItemIndex(w, [i for i, _ in group], [s for _, s in group], classes))
    return indexes


def _candidates(index: ItemIndex, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of a text and an item that share a minimum in some window of the text."""
    found: set[tuple[int, int]] = set()
    sizes = np.diff(offsets)
    spans = []
    for group in index.classes:
        # Each text is cut into steps of one span; a window is a step and the next one of the same text.
        steps = -(-sizes // group.span)
        owner = np.repeat(np.arange(len(sizes)), steps)
        place = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
        spans.append((group, owner, offsets[:-1][owner] + place * group.span))
    for k, factor in enumerate(_FACTORS):
        values = hashes * factor
        for group, owner, starts in spans:
            least = np.minimum.reduceat(values, starts)
            both = least.copy()
            np.minimum(least[:-1], least[1:], out=both[:-1], where=owner[:-1] == owner[1:])
            known = group.minima[k]
            for side in (both, least):
                at = np.searchsorted(known, side)
                hit = np.flatnonzero((at < len(known)) & (known[np.minimum(at, len(known) - 1)] == side))
                for h in hit:
                    for j in range(at[h], np.searchsorted(known, side[h], side="right")):
                        found.add((int(owner[h]), int(group.items[k][j])))
    return found


def _matches(indexes: list[ItemIndex], block, min_containment: float) -> Iterator[tuple[int, object, float]]:
    words = split_words(block, lower=True)
    for index in indexes:
        hashes = window_hashes(words.hashes, index.width)
        sizes = np.maximum(np.diff(words.offsets) - index.width + 1, 0)
        own = np.repeat(words.offsets[:-1] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        hashes, offsets = hashes[own], np.r_[0, np.cumsum(sizes)]
        if not len(hashes):
            continue
        for text, item in sorted(_candidates(index, hashes, offsets)):
            share = float(np.isin(index.shingles[item], hashes[offsets[text] : offsets[text + 1]]).mean())
            if share >= min_containment:
                yield text, index.ids[item], share


def find_items(
    docs: DataFrame,
    items: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    items_per_pass: int = 20_000,
) -> DataFrame:
    """Every pair of a document and a benchmark item that the document contains.

    Containment is the share of the item's distinct five-word shingles, with A-Z
    in lower case, that occur in the document. Reads ``doc_id`` and ``text`` of
    ``docs`` and ``item_id`` and ``text`` of ``items``. Items travel to the tasks
    in groups of ``items_per_pass``, which bounds what a task holds; each group is
    one pass over the documents. Returns doc_id, item_id and containment. Null and
    empty texts on either side match nothing; a repeated document row gives its
    pairs again; an empty table on either side gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, containment double"

    def search(indexes: list[ItemIndex]) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                ids = block.rows.column("doc_id").to_pylist()
                found = [(ids[text], item, share) for text, item, share in _matches(indexes, block, min_containment)]
                columns = zip(*found, strict=True) if found else ((), (), ())
                types = (pa.int64(), pa.int64(), pa.float64())
                arrays = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "containment"])

        return rows.mapInArrow(run, schema)

    listed = ((r["item_id"], r["text"]) for r in items.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator())
    passes = [search(index_items(group)) for group in batched(listed, items_per_pass)]
    return reduce(DataFrame.unionAll, passes) if passes else docs.sparkSession.createDataFrame([], schema)
