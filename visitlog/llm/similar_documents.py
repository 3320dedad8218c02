"""Group documents whose sets of word n-grams have a high Jaccard similarity.

Candidates come from PartEnum signatures. Sets are put in bands of similar size;
two similar sets fall in the same or in neighbouring bands, and in a band their
difference has at most k elements. The domain of n-grams is partitioned into
more than k/2 groups of three parts, so in at least one group two similar sets
differ by one element at most and agree on two of the three parts. Each choice
of two parts of a group gives a signature, and similar sets share one for certain.

At lower similarities the parts get so small that many are empty, and unrelated
sets would meet in them. Groups can then be sampled: two similar sets agree on two
parts of about every second group, so sixteen groups find them all but surely.

Documents that share signatures form candidate groups, in which every pair of different
sets is compared exactly, in blocks of bounded size. Pairs are never written out: a
block returns for each document the smallest one that it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.blocks import Block, mix, split_words, text_blocks, window_hashes
from visitlog.operators.graph import connected_components
from visitlog.runtime import materialize

#: Documents of a candidate group compared with one another in one go.
BLOCK_DOCUMENTS = 256

#: Elements that a signature must cover when groups are sampled, so that unrelated sets seldom share one.
SAMPLED_CONTENT = 3

_FEATURE_COLUMNS = 4096


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text, A-Z in lower case; a shorter text is one n-gram."""
    words = split_words(block, lower=True)
    grams = window_hashes(words.hashes, width)
    sets = []
    for first, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if end - first >= width:
            sets.append(np.unique(grams[first : end - width + 1]))
        else:
            sets.append(window_hashes(words.hashes[first:end], int(end - first)) if end > first else grams[:0])
    return sets


def size_band(size: int, percent: int) -> int:
    """The band of a set's size; sizes within ``percent`` of each other are at most one band apart."""
    return int(np.log(size) / np.log(100 / percent) + 1e-9)


def signatures(items: np.ndarray, percent: int, sampled_groups: int | None = None) -> np.ndarray:
    """The PartEnum signatures of a non-empty set for a similarity of ``percent`` in a hundred.

    Bands in which similar sets must be equal give none; equal sets are found
    by their fingerprints. ``sampled_groups`` takes that many groups, from as many
    partitions of the domain as it needs, and only signatures over at least
    ``SAMPLED_CONTENT`` elements.
    """
    found = []
    own = size_band(len(items), percent)
    for band in (own, own + 1):
        largest = int((100 / percent) ** (band + 1) + 1e-6) + 1
        most = 2 * largest * (100 - percent) // (100 + percent)  # elements in which two similar sets can differ
        if not most:
            continue
        domain = 3 * (most // 2 + 1)  # parts of one partition
        count = 3 * sampled_groups if sampled_groups else domain
        partition = np.arange(-(-count // domain), dtype=np.uint64)[:, None]
        hashes = mix(items ^ (partition << np.uint64(32) | np.uint64(band + 1)))
        part = (hashes >> np.uint64(11)) % np.uint64(domain) + partition * np.uint64(domain)
        used = part < count
        part, hashes = part[used].astype(np.int64), hashes[used]
        sums = np.zeros(count, dtype=np.uint64)
        np.add.at(sums, part, hashes)
        place = np.arange(count, dtype=np.uint64) | np.uint64(band << 40)
        parts = mix(sums ^ mix(place)).reshape(-1, 3)
        choices = ((0, 1), (0, 2), (1, 2))
        pairs = np.stack([parts[:, a] + mix(parts[:, b]) for a, b in choices])
        if sampled_groups:
            content = np.bincount(part, minlength=count).reshape(-1, 3)
            pairs = pairs[np.stack([content[:, a] + content[:, b] for a, b in choices]) >= SAMPLED_CONTENT]
        found.append(mix(pairs.ravel()))
    return np.concatenate(found) if found else items[:0]


def _records(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names.split())


def compare_sets(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """The first set that each is connected to by links.

    ``sides`` is 0 or 1 for each set. If both occur, only links between the two
    sides count. Intersections are products of 0/1 matrices over some features
    at a time, which bounds the memory.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, feature, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), sizes)
    shared = times[feature] > 1
    feature, owner = np.unique(feature[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(feature, kind="stable")
    feature, owner = feature[order], owner[order]
    common = np.zeros((count, count), dtype=np.float32)
    for first in range(0, int(feature[-1]) + 1 if len(feature) else 0, _FEATURE_COLUMNS):
        low, high = np.searchsorted(feature, [first, first + _FEATURE_COLUMNS])
        held = np.zeros((count, _FEATURE_COLUMNS), dtype=np.float32)
        held[owner[low:high], feature[low:high] - first] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    if sides.any() and not sides.all():
        linked &= sides[:, None] != sides[None, :]
    root = np.arange(count)
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], count).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def joined_by_signatures(owner: np.ndarray, signature: np.ndarray, count: int) -> np.ndarray:
    """The first of ``count`` documents that each is connected to by common signatures."""
    root = np.arange(count)
    if not len(owner):
        return root
    order = np.argsort(signature, kind="stable")
    owner, first = owner[order], np.flatnonzero(np.r_[True, np.diff(signature[order]) != 0])
    sizes = np.diff(np.r_[first, len(owner)])
    while True:
        lower = root.copy()
        np.minimum.at(lower, owner, np.repeat(np.minimum.reduceat(root[owner], first), sizes))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def candidate_links(known: DataFrame, shingle_words: int, percent: int, sampled_groups: int | None = None) -> DataFrame:
    """Links (src, dst) that connect all documents with a common signature. Reads ``id`` and ``text``.

    Documents of a block that signatures connect send one link each, and their
    signatures travel once, under the smallest id, so copies add no more than a row.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ids, place = np.unique(block.rows.column("id").to_numpy(), return_inverse=True)
            signed = [signatures(s, percent, sampled_groups) if len(s) else s for s in shingle_sets(block, shingle_words)]
            owner = np.repeat(place, [len(s) for s in signed])
            signature = np.concatenate(signed).view(np.int64)
            root = joined_by_signatures(owner, signature, len(ids))
            signature, sender = np.unique(np.stack([signature, root[owner]]), axis=1)
            yield _records("signature id peer", signature, ids[sender], ids[sender])
            others = np.flatnonzero(root != np.arange(len(ids)))
            yield _records("signature id peer", others, ids[others], ids[root[others]])

    # A link found within a block stands as it is; its number only spreads the rows.
    local = F.col("id") != F.col("peer")
    by_signature = Window.partitionBy("signature", local).orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    signed = known.mapInArrow(sign, "signature long, id long, peer long")
    met = signed.select(F.col("id").alias("src"), F.when(local, F.col("peer")).otherwise(F.min("id").over(by_signature)).alias("dst"))
    return met.where("src <> dst").distinct()


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (id, component) of components with several, each in one of their ``blocks``."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    placed = members.join(sizes.select("component", blocks.alias("blocks")), "component")
    return placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def compare_cells(known: DataFrame, cells: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Connections (src, dst) within each cell (component, low, high).

    ``cells`` has the ``id`` of each member and its ``side``; if a cell has two sides,
    only links between them count.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, at = np.unique(table.column("id").to_numpy(), return_index=True)
        table = table.take(at)
        sets = [s for block in text_blocks(table.to_batches()) for s in shingle_sets(block, shingle_words)]
        root = compare_sets(sets, table.column("side").to_numpy(), percent)
        return pa.table({"src": pa.array(ids, pa.int64()), "dst": pa.array(ids[root], pa.int64())})

    return known.join(cells, "id").groupBy("component", "low", "high").applyInArrow(compare, "src long, dst long")


def similar_links(known: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect exactly the ``members`` (id, component) connected by similarity."""
    placed = in_blocks(members).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    cells = placed.select("id", "component", low.alias("low"), high.alias("high"), (F.col("block") != low).cast("int").alias("side"))
    return compare_cells(known, cells, shingle_words, percent)


def group_similar(docs: DataFrame, shingle_words: int = 3, percent: int = 90, sampled_groups: int | None = None) -> DataFrame:
    """The group of each document under links of at least ``percent`` in a hundred similarity.

    Reads ``doc_id`` and ``text``; other columns are left out. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links. Null and empty texts have no n-grams and
    link with nothing. A null doc_id is returned as it is, without a group of others.
    Repeated rows are returned once each and belong together. An empty table gives
    an empty result.

    With ``sampled_groups`` signatures come from that many PartEnum groups instead
    of all. With 16, two sets exactly at the threshold are missed about once in a
    million times, more similar ones less often.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    known = texts.where("id IS NOT NULL")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block, shingle_words)
            marks = [[mix(s ^ np.uint64(seed)).sum(dtype=np.uint64) for s in sets] for seed in (1, 2)]
            arrays = [pa.array(np.array(m, dtype=np.uint64).view(np.int64)) for m in marks]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([block.rows.column("id"), sizes, *arrays], names=["id", "n_shingles", "mark", "check"])

    described = materialize(known.mapInArrow(describe, "id long, n_shingles long, mark long, check long"))
    same = ["n_shingles", "mark", "check"]
    classes = described.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    candidates = materialize(candidate_links(known, shingle_words, percent, sampled_groups))
    nodes = candidates.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(nodes, candidates)

    distinct_sets = classes.select(F.col("first").alias("node")).distinct()
    members = groups.join(distinct_sets, "node").select(F.col("node").alias("id"), "component")
    linked = materialize(similar_links(known, members, shingle_words, percent).where("src <> dst"))
    ends = linked.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    joined = connected_components(ends, linked)
    classed = classes.join(joined.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    grouped = described.join(classed, same, "left").select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    unnamed = texts.where("id IS NULL").mapInArrow(describe, "id long, n_shingles long, mark long, check long")
    return grouped.unionAll(unnamed.select("id", "n_shingles", "id"))
