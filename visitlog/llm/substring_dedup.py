"""Remove word sequences that repeat earlier text, found by seed and extend.

1. Seed: winnowing picks, from every window of ``min_words`` words, the short
   word sequence with the smallest hash. Equal windows pick equal anchors, so
   documents that share a long passage meet on a shared anchor, while about one
   word in nine is an anchor at all.
2. Extend: anchors found in two places are extended both ways, to every window
   of ``min_words`` words whose anchor they are. A window is a repeat if the same
   word sequence starts earlier.
3. Keep maximal repeats: overlapping repeated windows merge into runs, which are
   cut from the text.

Places that share an anchor are never paired with each other: the windows of an
anchor are sorted, and each is compared with the first of its kind. Windows that
are equal within a block of text are settled there, so of a passage that countless
documents share, each block sends one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from visitlog.llm.blocks import inside_windows, positions_within, split_words, text_blocks, window_hashes

ANCHOR_WORDS = 5


def smallest_in_span(values: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` values, the place of its smallest one, the leftmost of equals."""
    at, size = np.arange(len(values)), 1
    while size < span and len(values):
        step = min(size, span - size)
        later = values[step:] < values[:-step]
        values = np.where(later, values[step:], values[:-step])
        at = np.where(later, at[step:], at[:-step])
        size += step
    return at


def anchored_windows(hashes: np.ndarray, offsets: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows inside a text, the place of each one's anchor, and all anchor hashes."""
    grams = window_hashes(hashes, anchor)
    starts = inside_windows(offsets, width)
    places = smallest_in_span(grams, width - anchor + 1)[starts] if len(starts) else starts
    return starts, places, grams


def _batch(schema: list[tuple[str, pa.DataType]], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, (_, t) in zip(columns, schema, strict=True)], names=[n for n, _ in schema])


_ANCHOR_ROWS = [("anchor", pa.int64()), ("id", pa.int64()), ("place", pa.int32())]
_CONTEXT_ROWS = [("anchor", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("context", pa.binary())]
_RUN_ROWS = [("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
CONTEXT_SCHEMA = "anchor long, id long, start int, size int, context binary"
RUN_SCHEMA = "id long, start int, end int"

#: Contexts of about this many bytes are sorted at a time.
SORT_BYTES = 1 << 21


def _list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column as row numbers and values."""
    sizes = np.array([0 if v is None else v for v in column.value_lengths().to_pylist()], dtype=np.int64)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False)


def runs_of_anchors(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of windows with the same anchor."""
    if not len(places):
        return places, places
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    return first, np.r_[first[1:], len(places)] - 1


def context_rows(anchors: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, contexts: list[bytes]) -> pa.RecordBatch:
    """Rows for the sort; of equal contexts all but the earliest are repeats already and travel without it."""
    known: set[bytes] = set()
    anchors, sent = anchors.view(np.int64).copy(), list(contexts)
    for i in np.lexsort((starts, ids)):
        if contexts[i] in known:
            sent[i], anchors[i] = None, i
        else:
            known.add(contexts[i])
    return _batch(_CONTEXT_ROWS, anchors, ids, starts, sizes, sent)


Repeats = Callable[[np.ndarray, np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sorted_repeats(rows: DataFrame, find: Repeats) -> DataFrame:
    """Runs (id, start, end) that ``find`` sees repeated among the contexts of each anchor.

    Anchors arrive in order, so a task holds some whole anchors at a time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, int, bytes]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            anchors, ids, starts, contexts = zip(*waiting, strict=True)
            return _batch(_RUN_ROWS, *find(np.array(anchors), np.array(ids), np.array(starts), list(contexts)))

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name, _ in _CONTEXT_ROWS]
            settled = [(i, start, start + n) for _, i, start, n, context in zip(*columns, strict=True) if context is None]
            if settled:
                yield _batch(_RUN_ROWS, *map(np.array, zip(*settled, strict=True)))
            for anchor, i, start, _, context in zip(*columns, strict=True):
                if context is None:
                    continue
                if size > SORT_BYTES and anchor != waiting[-1][0]:
                    yield flush()
                    waiting, size = [], 0
                waiting.append((anchor, i, start, context))
                size += len(context)
        if waiting:
            yield flush()

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, RUN_SCHEMA)


def later_places(keys: tuple[np.ndarray, ...], ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sorted positions of the entries whose keys an earlier (id, place) has too."""
    order = np.lexsort((places, ids, *keys))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return np.sort(order[(ids[order] != ids[first]) | (places[order] != places[first])])


def covered_runs(ids: np.ndarray, places: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (id, start, end) covered by windows; those next to each other with one ``owner`` are joined."""
    begins = np.flatnonzero(np.r_[True, (np.diff(places) != 1) | (np.diff(owner) != 0)][: len(places)])
    last = np.r_[begins[1:], len(places)][: len(begins)] - 1
    return ids[begins], places[begins], places[last] + width


def later_runs(keys: tuple[np.ndarray, ...], ids: np.ndarray, places: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs covered by windows whose keys an earlier (id, place) has too; ``owner`` numbers their contexts."""
    hit = later_places(keys, ids, places)
    return covered_runs(ids[hit], places[hit], owner[hit], width)


def remove_repeated_passages(docs: DataFrame, min_words: int = 20, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``docs`` without the words that a repeated window of ``min_words`` words covers.

    A window is repeated if the same sequence of words also starts in a document
    with a smaller ``doc_id``, or earlier in the same document. Words are compared
    as they are, and windows are judged on the input, not on what is left.

    All columns are kept; ``text`` loses the repeated words (a text without any
    stays as it is; what is left around a cut is joined by a line feed), and
    ``n_words`` and ``n_removed`` are added, replacing columns of these names. Null
    texts stay null and have no words. Documents with a null id count as the last
    ones. Repeated rows of one document are one document: both keep its first
    passages. An empty table gives an empty result.
    """
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    names = [c for c in docs.columns if c not in {"n_words", "n_removed"}]
    last = F.lit((1 << 63) - 1)
    base = docs.select(
        F.struct(*(c for c in names if c != "text")).alias("rest"),
        F.coalesce(F.col("doc_id").cast("long"), last).alias("id"),
        F.col("text").cast("string").alias("text"),
    )
    texts = base.select("id", "text")

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block)
            starts, places, grams = anchored_windows(words.hashes, words.offsets, min_words, anchor_words)
            places = places[np.r_[True, places[1:] != places[:-1]]] if len(places) else places
            owner = np.searchsorted(words.offsets, places, side="right") - 1
            ids = block.rows.column("id").to_numpy()[owner]
            yield _batch(_ANCHOR_ROWS, grams[places].view(np.int64), ids, places - words.offsets[owner])

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block)
            starts, places, grams = anchored_windows(words.hashes, words.offsets, min_words, anchor_words)
            row, place = _list_values(block.rows.column("places"))
            seeds = np.zeros(len(words.hashes) + 1, dtype=bool)
            seeds[words.offsets[row] + place] = True
            chosen = seeds[places] if len(places) else np.zeros(0, dtype=bool)
            starts, places = starts[chosen], places[chosen]
            owner = np.searchsorted(words.offsets, starts, side="right") - 1
            ids, begins = block.rows.column("id").to_numpy()[owner], starts - words.offsets[owner]
            windows = window_hashes(words.hashes, min_words)[starts]
            # Windows that stand earlier in this block are repeats already; the others go to the sort.
            later = later_places((windows,), ids, begins)
            known = covered_runs(ids[later], begins[later], owner[later], min_words)
            unsettled = np.ones(len(starts), dtype=bool)
            unsettled[later] = False
            starts, places, ids, begins, windows = (x[unsettled] for x in (starts, places, ids, begins, windows))
            edges = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (np.diff(places) != 0), True]) if len(starts) else np.zeros(1, dtype=int)
            first, last = edges[:-1], edges[1:] - 1
            contexts = [windows[a : b + 1].tobytes() for a, b in zip(first, last, strict=True)]
            yield _batch(_CONTEXT_ROWS, grams[places[first]].view(np.int64), ids[first], begins[first], last - first + min_words, contexts)
            yield _batch(_CONTEXT_ROWS, np.arange(len(known[0])), known[0], known[1], known[2] - known[1], [None] * len(known[0]))

    def repeats(anchors: np.ndarray, ids: np.ndarray, starts: np.ndarray, contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = np.frombuffer(b"".join(contexts), dtype=np.int64)
        owner, place = positions_within(np.r_[0, np.cumsum([len(c) // 8 for c in contexts])])
        return later_runs((windows, anchors[owner]), ids[owner], starts[owner] + place, owner, min_words)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block)
            change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            copies = np.array([c is True for c in block.rows.column("copy").to_pylist()])
            copies &= np.diff(words.offsets) >= min_words
            np.add.at(change, words.offsets[:-1][copies], 1)
            np.add.at(change, words.offsets[1:][copies], -1)
            for name, step in (("starts", 1), ("ends", -1)):
                row, place = _list_values(block.rows.column(name))
                np.add.at(change, words.offsets[row] + place, step)
            removed = np.cumsum(change)[: len(words.hashes)] > 0
            lost = np.r_[0, np.cumsum(removed)][words.offsets]
            lost = lost[1:] - lost[:-1]
            left = block.rows.column("text").to_pylist()
            for i in np.flatnonzero(lost):
                first, end = words.offsets[i], words.offsets[i + 1]
                kept = np.flatnonzero(~removed[first:end]) + first
                breaks = np.flatnonzero(np.diff(kept) > 1)
                begins, stops = (kept[np.r_[0, breaks + 1]], kept[np.r_[breaks, len(kept) - 1]]) if len(kept) else (kept, kept)
                runs = (block.data[words.starts[a] : words.ends[b]].tobytes() for a, b in zip(begins, stops, strict=True))
                left[i] = b"\n".join(runs).decode()
            counts = [pa.array(np.diff(words.offsets), pa.int64()), pa.array(lost, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("rest"), pa.array(left, pa.string()), *counts], names=["rest", "text", "n_words", "n_removed"]
            )

    found = texts.mapInArrow(anchors, "anchor long, id long, place int")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    seeds = found.join(shared, "anchor").groupBy("id").agg(F.collect_list("place").alias("places"))
    # The first of equal texts stands for all of them: each later copy is a repeat from its first window on.
    digests = texts.select("id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("id > first").select("id").distinct().withColumn("copy", F.lit(True))
    hints = seeds.join(copies, "id", "left_anti")
    runs = sorted_repeats(base.join(hints, "id", "left").mapInArrow(extend, CONTEXT_SCHEMA), repeats)
    cuts = runs.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    marks = cuts.join(copies, "id", "full")
    row_type = StructType([base.schema["rest"], base.schema["text"], *added])
    cleaned = base.join(marks, "id", "left").mapInArrow(cut, row_type)
    return cleaned.select(*(F.col("text") if n == "text" else F.col("rest")[n].alias(n) for n in names), "n_words", "n_removed")
