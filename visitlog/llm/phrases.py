"""Find phrases whose words belong together, by dynamic itemset counting.

The texts are dealt into shards. The first round scans them in turn; each later round
reads all shards in one scan, and each for what it has not counted yet. A scan
counts words and longer phrases side by side. A phrase is active, so that it is counted,
once its first words and its last words (all but one) have both been seen often
enough, and longer phrases join in while shorter ones are still being counted. Every
phrase is counted in each shard once after it became active. The scans end when
every shard has been read under the final set of active phrases.

Most phrases are rare, so these scans count fingerprints of phrases and spell none out.
Which phrases were seen often enough travels with the tasks as a bitmap of fixed
size. The first scans may count a phrase in pieces, at most one for each shard. A frequent
phrase has its share of the occurrences in one of them, so each scan keeps only the phrases
that reach this share, and no counts are carried on to the next. Two phrases may share a fingerprint or a bit; then more is counted than needed,
never less. A last scan counts the phrases left by their words, and these exact counts
decide. It also finds the longest phrases, which admit no others.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.blocks import Block, byte_codes, lower_case, mix, run_hashes, text_blocks
from visitlog.runtime import ScratchTables, short_lived_shuffles

LONGEST = 5
SHARDS = 2
BITMAP_BITS = 1 << 26

#: Bytes that end a piece of text, so no phrase reaches over them, and bytes between words.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _ENDS.copy()
_GAPS[[0x20, 0x09]] = True

NO_LANGUAGE = "und"


def _packed(bitmap: np.ndarray) -> bytes:
    return zlib.compress(bitmap.tobytes(), 1)


@lru_cache(maxsize=4)
def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), dtype=np.uint8)


class PhraseBlock:
    """The words of a block of texts in lower case, and which of them share a piece of text."""

    def __init__(self, block: Block) -> None:
        data = lower_case(block.data)
        inside = ~_GAPS[data]
        text_ends = np.zeros(len(data) + 1, dtype=bool)
        text_ends[block.offsets] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | text_ends[1:-1]
        last[:-1] &= ~inside[1:] | text_ends[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.hashes = run_hashes(byte_codes(data), starts, ends)
        text = np.searchsorted(block.offsets, starts, side="right") - 1
        self.piece = np.cumsum(_ENDS[data])[starts] + text
        languages = block.rows.column("lang").fill_null(NO_LANGUAGE).dictionary_encode()
        self.languages, self.language = languages.dictionary, languages.indices.to_numpy()[text]
        seeds = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in self.languages.to_pylist()]
        self.seeds = np.array(seeds, dtype=np.uint64)
        self._letters, self._lengths = data[inside], ends - starts

    @cached_property
    def words(self) -> pa.LargeStringArray:
        ends = np.r_[0, np.cumsum(self._lengths)]
        return pa.LargeStringArray.from_buffers(len(self._lengths), pa.py_buffer(ends), pa.py_buffer(self._letters))

    def marks(self, first: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Fingerprints of the phrases of ``sizes`` words that begin at the words ``first``, with their language."""
        return mix(run_hashes(self.hashes, first, first + sizes) ^ self.seeds[self.language[first]])

    def starts(self, size: int) -> np.ndarray:
        """The words at which a phrase of ``size`` words begins."""
        count = max(0, len(self.hashes) - size + 1)
        return np.flatnonzero(self.piece[:count] == self.piece[len(self.piece) - count :])

    def admitted(self, active: bytes, before: bytes | None, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The phrases of each size that ``active`` admits and ``before`` did not: their first words and marks.

        ``before`` is None in a shard's first scan, which also has all words and, as a
        phrase of size 0 at each word, their number.
        """
        first = self.starts(1)
        marks = self.marks(first, 1)
        if before is None:
            yield 0, first, self.marks(first, 0)
            yield 1, first, marks
        counted = np.full(len(first), before is not None)
        for size in range(2, longest + 1):
            # Only phrases that are admitted themselves can admit longer ones, so ever fewer are looked at.
            seen, seen_before = np.zeros((2, len(self.hashes) + 1), dtype=bool)
            seen[first] = _is_set(active, marks)
            if before is not None:
                seen_before[first] = counted & _is_set(before, marks)
            first = self.starts(size)
            first = first[seen[first] & seen[first + 1]]
            counted = seen_before[first] & seen_before[first + 1]
            marks = self.marks(first, size)
            yield size, first[~counted], marks[~counted]

    def spelled(self, first: np.ndarray, size: int, times: np.ndarray) -> pa.RecordBatch:
        """The phrases of ``size`` words that begin at the words ``first``, with how often each occurs."""
        words = [self.words.take(pa.array(first + i)) for i in range(size)]
        text = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if size else pa.array([""] * len(first))
        language = self.languages.take(pa.array(self.language[first]))
        return pa.RecordBatch.from_arrays([language, text.cast(pa.string()), pa.array(times, pa.int64())], names=["lang", "phrase", "n"])


def _bits(marks: np.ndarray) -> np.ndarray:
    return ((marks >> np.uint64(20)) % np.uint64(BITMAP_BITS)).astype(np.int64)


def _is_set(packed: bytes, marks: np.ndarray) -> np.ndarray:
    bits, bitmap = _bits(marks), _unpacked(packed)
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def count_marks(texts: DataFrame, active: bytes, before: bytes | None, longest: int) -> DataFrame:
    """``(mark, n)``: occurrences within each block of the phrases that ``active`` admits and ``before`` did not.

    A mark is a phrase's fingerprint; it is odd for phrases of ``longest`` words.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            for size, _, marks in PhraseBlock(block).admitted(active, before, longest):
                found, times = np.unique(marks >> np.uint64(1) << np.uint64(1) | np.uint64(size == longest), return_counts=True)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())], names=["mark", "n"])

    return texts.select("lang", "text").mapInArrow(count, "mark long, n long")


def count_phrases(texts: DataFrame, frequent: bytes, longest: int) -> DataFrame:
    """``(lang, phrase, n)``: occurrences within each block of the phrases in ``frequent``, and of the longest that they admit."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = PhraseBlock(block)
            for size, first, marks in words.admitted(frequent, None, longest):
                if size < longest:
                    kept = _is_set(frequent, marks)
                    first, marks = first[kept], marks[kept]
                _, at, times = np.unique(marks, return_index=True, return_counts=True)
                if len(at):
                    yield words.spelled(first[at], size, times)

    return texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")


def read_bitmap(counts: DataFrame) -> bytes:
    """The bits of all marks in ``counts`` as one packed bitmap; its size is bounded, whatever the number of rows."""
    bit = F.shiftrightunsigned("mark", 20).bitwiseAND(F.lit(BITMAP_BITS - 1))
    part, place = F.shiftright(bit, 15), bit.bitwiseAND(F.lit((1 << 15) - 1))
    parts = counts.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    bitmap = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for row in parts.collect():
        bitmap[row["part"] << 12 : (row["part"] + 1) << 12] = np.frombuffer(row["bits"], dtype=np.uint8)
    return _packed(bitmap)


def frequent_phrases(texts: DataFrame, least: int, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """All words and phrases of up to ``longest`` words that occur ``least`` times in their language.

    Returns lang, size, phrase and n; the row of size 0 has the number of all words.
    """
    scratch = ScratchTables(texts.sparkSession, "phrases")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int").alias("shard")
    with short_lived_shuffles(texts.sparkSession):
        scratch.add("texts", texts.select("lang", "text", shard), "shard")
        dealt = scratch.read("texts")
        active = _packed(np.zeros(BITMAP_BITS // 8, dtype=np.uint8))
        scanned: list[bytes | None] = [None] * shards
        scans = 0
        while any(bitmap != active for bitmap in scanned):
            turns = [scans] if scans < shards else range(shards)
            found = [count_marks(dealt.where(F.col("shard") == turn), active, scanned[turn], longest - 1) for turn in turns]
            for turn in turns:
                scanned[turn] = active
            totals = reduce(DataFrame.unionByName, found).groupBy("mark").agg(F.sum("n").alias("n"))
            # Phrases that join in after the first scan of all shards are counted in one piece.
            share = math.ceil(least / shards) if scans <= shards else least
            scratch.add("marks", totals.where(F.col("n") >= share))
            active = read_bitmap(scratch.read("marks").where(F.col("mark") % 2 == 0))
            scans += 1
        frequent = read_bitmap(scratch.read("marks"))
        totals = count_phrases(dealt, frequent, longest).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
        scratch.add("phrases", totals.select("lang", size.alias("size"), "phrase", "n"))
    return scratch.read("phrases")


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = LONGEST, best: int = 2_000, absorbed_percent: int = 100) -> DataFrame:
    """The ``best`` phrases of each language by how much more often their words meet than by chance.

    Reads ``lang`` and ``text``; other columns are left out. Phrases have 2 to
    ``longest`` words and occur at least ``least`` times. Returns lang, rank, phrase, a
    (its occurrences), l and r (those of its two parts, cut where they fit best
    by chance), n (all words of the language) and score = 1000 * a * n / (l * r),
    rounded down. A phrase within a longer one that has ``absorbed_percent`` of its
    occurrences is left out. A null language is ``und``; null and empty texts have no
    words; repeated rows count each time; an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = frequent_phrases(texts, least, longest)
    known = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "size", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size")).alias("rest"))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    words = counts.where("size = 0").select("lang", "n")
    exact = "CAST({} AS DECIMAL(38, 0))"
    score = F.expr(f"{exact.format('1000')} * {exact.format('a')} * {exact.format('n')} div ({exact.format('l')} * {exact.format('r')})")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(words, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    span = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("span")
    inner = phrases.where("size > 2").select("lang", "size", "a", "words", span)
    inner = inner.select("lang", "a", "words", "span", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("span") + 1)).alias("at"))
    longer = inner.groupBy("lang", _part(F.col("at"), F.col("span")).alias("phrase")).agg(F.max("a").alias("longer"))
    absorbed = F.coalesce(100 * F.col("longer") >= absorbed_percent * F.col("a"), F.lit(False))
    left_over = lowest.join(longer, ["lang", "phrase"], "left").where(~absorbed)

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left_over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
