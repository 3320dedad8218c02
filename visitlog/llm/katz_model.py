"""Score texts with a Katz backoff model of words, next to a plain word-count baseline.

A text is read as its words in lower case and an end mark. The model predicts
each of them from the words before. Seen n-grams get their Good-Turing discounted
share; what the discounts free is spread over the words not seen after a history
by the next shorter history. The backoff weights are computed from both sums, so
the probabilities after every history add up to one. All words that training lacks
count as one.

N-grams are counted by their fingerprints. Each block of texts sends its distinct
ones, packed, to the task that counts their range of fingerprints, and gets the
counts back in the same order. With them it scores its texts; only the backoff
weights that texts outside training ask for are gathered in a second exchange, to
which one block adds each n-gram, however many blocks have it. Both exchanges go
range by range, so what lies on disk at one time is a fraction of all n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlog.llm.blocks import mix, split_words, text_blocks
from visitlog.runtime import ScratchTables, short_lived_shuffles

ORDER = 3
LARGEST_DISCOUNTED = 5
WORD_SMOOTHING = 0.1

#: Exchanges go in so many turns, and a task counts about so many fingerprints at once.
TURNS = 4
RANGE_TOKENS = 1 << 20
TEXT_BYTES = 4 << 20

_END_WORD = np.uint64(0x5851F42D4C957F2D)
_START = np.uint64(0x14057B7EF767814F)
_LEARNED, _ASKED = 1, 2

_BLOCK = "doc_ids array<long>, flags binary, ends binary, tokens binary, learned_texts long, learned_tokens long"
_ENTRIES = "size int, bucket int, block long, part int, keys binary, counts binary"
_REPLIES = "block long, part int, size int, bucket int, counts binary, of_count array<long>"
_TEXTS = "place int, doc_id long, n_tokens long, n_known long, base double, score double"
_WEIGHTS = "block long, places binary, scores binary"
_SCORED = f"block long, turn int, size int, bucket int, keys binary, freed binary, covered binary, places binary, {_TEXTS}"


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, dtype=f"u{packed[0]}", offset=1).astype(np.int64)


def _table(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: the hashes of a start mark, the words and an end mark for each text."""
    for block in text_blocks(batches, limit=TEXT_BYTES):
        words = split_words(block, lower=True)
        texts = len(block)
        marks = np.stack([np.full(texts, _START), np.full(texts, _END_WORD)], axis=1).ravel()
        at = np.stack([words.offsets[:-1], words.offsets[1:]], axis=1).ravel()
        tokens = np.insert(words.hashes, at, marks)
        ends = words.offsets[1:] + 2 * np.arange(1, texts + 1)
        learned, asked = (block.rows.column(name).to_numpy(zero_copy_only=False).astype(bool) for name in ("learned", "asked"))
        columns = [
            pa.ListArray.from_arrays(pa.array([0, texts], pa.int32()), block.rows.column("doc_id")),
            *(pa.array([x.tobytes()], pa.binary()) for x in ((learned * _LEARNED + asked * _ASKED).astype(np.uint8), ends.astype(np.int64), tokens)),
            pa.array([int(learned.sum())], pa.int64()),
            pa.array([int((np.diff(ends, prepend=0) - 1)[learned].sum())], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in _BLOCK.split(", ")])


class TokenBlock:
    """The tokens of a block with the fingerprints of the n-grams that end at each."""

    def __init__(self, row: dict, order: int) -> None:
        tokens = np.frombuffer(row["tokens"], dtype=np.uint64)
        self.ends = np.frombuffer(row["ends"], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]]
        flags = np.frombuffer(row["flags"], dtype=np.uint8)
        self.asked = flags & _ASKED > 0
        self.place = np.repeat(np.arange(len(self.ends)), self.ends - self.starts)
        self.learned = (flags & _LEARNED > 0)[self.place]
        self.grams = [tokens]
        for _ in range(1, order):
            before = np.roll(self.grams[-1], 1)
            before[self.starts] = self.grams[-1][self.starts]
            self.grams.append(mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens))
        # Backoff weights are only asked for by texts outside training, whose n-grams can be new.
        self.history = (self.asked & (flags & _LEARNED == 0))[self.place]
        self.history[self.ends - 1] = False


def _by_bucket(keys: np.ndarray, shift: int) -> Iterator[tuple[int, slice]]:
    """Each range of fingerprints that the sorted ``keys`` touch, and where its keys lie."""
    buckets = (keys >> np.uint64(shift)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
    return ((int(buckets[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def good_turing_discounts(of_count: dict[int, int], largest: int = LARGEST_DISCOUNTED) -> list[float]:
    """The factor for each count from 1 to ``largest``; 1 where too few counts allow no estimate."""
    ones = of_count.get(1, 0)
    if not ones or not all(of_count.get(r) for r in range(1, largest + 2)):
        return [1.0] * largest
    common = (largest + 1) * of_count[largest + 1] / ones
    factors = [((r + 1) * of_count[r + 1] / (r * of_count[r]) - common) / (1 - common) if common < 1 else 1.0 for r in range(1, largest + 1)]
    return [f if 0 < f <= 1 else 1.0 for f in factors]


def ask_counts(blocks: DataFrame, order: int, shift: int, turn: int) -> DataFrame:
    """The distinct n-grams of each block in one turn's ranges, with twice their count in training, plus 1 for a wanted history."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))):
            block = TokenBlock(row, order)
            for size, grams in enumerate(block.grams, 1):
                chosen = np.flatnonzero(grams >> np.uint64(62) == turn)
                keys, at = np.unique(grams[chosen], return_inverse=True)
                counts = 2 * np.bincount(at, block.learned[chosen], len(keys)).astype(np.int64)
                counts += np.bincount(at, block.history[chosen], len(keys)) > 0
                place = {"size": size, "block": row["block"], "part": row["part"]}
                rows = [{**place, "bucket": bucket, "keys": keys[own].tobytes(), "counts": _pack(counts[own])} for bucket, own in _by_bucket(keys, shift)]
                yield from _table(_ENTRIES, rows).to_batches()

    return blocks.select("block", "part", "flags", "ends", "tokens").mapInArrow(ask, _ENTRIES)


def _merged(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct fingerprints of several rows, the place of each entry among them, and where each row begins."""
    found, at = np.unique(np.frombuffer(b"".join(keys), dtype=np.uint64), return_inverse=True)
    return found, at, np.r_[0, np.cumsum([len(k) // 8 for k in keys])]


def reply_counts(entries: pa.Table) -> pa.Table:
    """Sum one range of fingerprints over all blocks and answer each block in its own order.

    An answer is four times the count in training, plus 2 for the one block that adds the
    n-gram to the backoff weight of its history, plus 1 for a wanted history.
    """
    size, bucket, block, part, keys, counts = (entries.column(name).to_pylist() for name in ("size", "bucket", "block", "part", "keys", "counts"))
    found, at, cuts = _merged(keys)
    sent = np.concatenate([_unpack(c) for c in counts])
    total = np.bincount(at, sent >> 1, len(found)).astype(np.int64)
    answer = (4 * total + (np.bincount(at, sent & 1, len(found)) > 0))[at]
    learned, adds = np.flatnonzero(sent >> 1), np.zeros(len(found), np.int64)
    adds[at[learned]] = learned
    answer[adds[total > 0]] += 2
    of_count = [int((total > 0).sum()), *np.bincount(total[total <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)[1:].tolist()]
    rows = [
        {"block": block[i], "part": part[i], "size": size[i], "bucket": bucket[i], "counts": _pack(answer[cuts[i] : cuts[i + 1]]), "of_count": None if i else of_count}
        for i in range(len(keys))
    ]
    return _table(_REPLIES, rows)


def score_blocks(blocks: DataFrame, replies: DataFrame, factors: list[list[float]], total: float, shift: int) -> DataFrame:
    """Score the texts of each block as far as its counts tell.

    Returns a row for each text; packed, what each block adds to the backoff weights of
    wanted histories (``freed`` and ``covered``); and the texts (``places``) that need the
    weight of a history.
    """
    order = len(factors)
    discounts = [np.r_[1.0, f, 1.0] for f in factors]

    def score(rows: pa.Table) -> pa.Table:
        parts = sorted(rows.to_pylist(), key=lambda row: (row["size"], row["bucket"]))
        block, answers = TokenBlock(parts[0], order), parts[1:]
        counts, wanted, adds = [], [], []
        learned = np.flatnonzero(block.learned)
        for size, grams in enumerate(block.grams, 1):
            answer = np.concatenate([_unpack(row["counts"]) for row in answers if row["size"] == size])
            at = np.unique(grams, return_inverse=True)[1]
            place = np.zeros(len(answer), np.int64)
            place[at[learned]] = learned
            adds.append(np.zeros(len(grams), dtype=bool))
            adds[-1][place[answer & 2 > 0]] = True
            answer = answer[at]
            counts.append(answer >> 2)
            wanted.append(answer & 1 > 0)
        word = np.ones(len(block.place), dtype=bool)
        word[block.starts] = False
        base = np.where(word, np.log10((counts[0] + WORD_SMOOTHING) / total), 0.0)
        kept = [d[np.minimum(c, LARGEST_DISCOUNTED + 1)] * c for d, c in zip(discounts, counts, strict=True)]
        out, logs, still = [], np.zeros(len(word)), word & block.asked[block.place]
        for size in range(order, 1, -1):
            history = np.roll(block.grams[size - 2], 1)
            seen_before = np.roll(counts[size - 2], 1)
            logs[still] -= np.log10(seen_before[still] + 1)
            seen = still & (counts[size - 1] > 0)
            logs[seen] += np.log10(kept[size - 1][seen])
            still &= ~seen
            asking = np.flatnonzero(still & (seen_before > 0))
            asking = asking[np.argsort(history[asking], kind="stable")]
            for bucket, own in _by_bucket(history[asking], shift):
                out.append({"size": size, "bucket": bucket, "keys": history[asking[own]].tobytes(), "places": _pack(block.place[asking[own]])})
            adding = np.flatnonzero(word & adds[size - 1] & np.roll(wanted[size - 2], 1))
            keys, at = np.unique(history[adding], return_inverse=True)
            freed = np.bincount(at, counts[size - 1][adding] - kept[size - 1][adding], len(keys))
            if size == 2:
                shorter = (counts[0][adding] + WORD_SMOOTHING) / total
            else:
                shorter = kept[size - 2][adding] / (np.roll(counts[size - 3], 1)[adding] + 1)
            covered = np.bincount(at, shorter, len(keys))
            for bucket, own in _by_bucket(keys, shift):
                out.append({"size": size, "bucket": bucket, "keys": keys[own].tobytes(), "freed": freed[own].tobytes(), "covered": covered[own].tobytes()})
        for row in out:
            row["turn"] = row["bucket"] >> (62 - shift)
        logs[still] += base[still]
        sums = [np.add.reduceat(x, block.starts).tolist() for x in (word.astype(np.int64), (word & (counts[0] > 0)).astype(np.int64), base, logs)]
        texts = zip(parts[0]["doc_ids"], *sums, strict=True)
        names = ["doc_id", "n_tokens", "n_known", "base", "score"]
        out += [{"turn": -1, "place": i, **dict(zip(names, text, strict=True))} for i, text in enumerate(texts) if block.asked[i]]
        return _table(_SCORED, [{"block": parts[0]["block"], **row} for row in out])

    own = blocks.select("block", F.lit(0).alias("size"), F.lit(0).alias("bucket"), "doc_ids", "flags", "ends", "tokens")
    both = own.unionByName(replies.select("block", "size", "bucket", "counts"), allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(score, _SCORED)


def weigh_histories(entries: pa.Table) -> pa.Table:
    """Sum up the backoff weights of one range of histories for the texts that need them."""
    rows = entries.to_pylist()
    given, asking = ([row for row in rows if (row["places"] is None) == kind] for kind in (True, False))
    if not asking:
        return _table(_WEIGHTS, [])
    known, at, _ = _merged([row["keys"] for row in given])
    freed, covered = (np.bincount(at, np.frombuffer(b"".join(row[name] for row in given)), len(known)) for name in ("freed", "covered"))
    weights = np.log10(1 + freed) - np.log10(1 - covered)
    out = []
    for row in asking:
        wanted = weights[np.searchsorted(known, np.frombuffer(row["keys"], dtype=np.uint64))]
        places, at = np.unique(_unpack(row["places"]), return_inverse=True)
        out.append({"block": row["block"], "places": _pack(places), "scores": np.bincount(at, wanted).tobytes()})
    return _table(_WEIGHTS, out)


def sum_weights(weights: pa.Table) -> pa.Table:
    """One sum for each text of a block that needed backoff weights."""
    places, at = np.unique(np.concatenate([_unpack(x) for x in weights.column("places").to_pylist()]), return_inverse=True)
    sums = np.bincount(at, np.frombuffer(b"".join(weights.column("scores").to_pylist())))
    return pa.table({"block": weights.column("block")[:1].take(pa.array(np.zeros(len(places), np.int64))), "place": pa.array(places, pa.int32()), "score": sums})


def score_texts(docs: DataFrame, training: DataFrame | Column, order: int = ORDER) -> DataFrame:
    """Log10 probabilities of each text under the backoff model and under word counts.

    Both learn from ``training``: a table with a ``text``, or a condition that picks rows
    of ``docs``, which are then read once. Tokens are words in lower case (A-Z) and one
    end for each text. Reads ``doc_id`` and ``text`` of ``docs`` and returns doc_id,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score and
    score. Null and empty texts are just the end. Repeated rows are each scored, a null
    doc_id stays null, and an empty table gives an empty result. Without training texts
    all tokens are the one unknown word.
    """
    spark = docs.sparkSession
    doc_id, text = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    picked = F.coalesce(training, F.lit(False)) if isinstance(training, Column) else F.lit(False)
    texts = docs.select(doc_id, text, picked.alias("learned"), F.lit(True).alias("asked"))
    if isinstance(training, DataFrame):
        texts = texts.unionAll(training.select(F.lit(None).cast("long"), text, F.lit(True), F.lit(False)))
    scratch = ScratchTables(spark, "katz-model")
    with short_lived_shuffles(spark):
        blocks = texts.mapInArrow(token_blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id())
        for_part = F.pmod(F.xxhash64("block"), F.lit(TURNS)).cast("int")
        scratch.add("blocks", blocks.withColumn("part", for_part), "part", rows_at_once=4)
        blocks = scratch.read("blocks")
        size = blocks.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("learned_texts", "learned_tokens", F.octet_length("tokens")))).first()
        learned_texts, learned_tokens, all_tokens = size[0], size[1], size[2] // 8
        shift = 62 - max(0, (all_tokens // (TURNS * RANGE_TOKENS)).bit_length())
        for turn in range(TURNS):
            scratch.add("replies", ask_counts(blocks, order, shift, turn).groupBy("size", "bucket").applyInArrow(reply_counts, _REPLIES), "part")
        replies = scratch.read("replies")
        sums = [F.sum(F.col("of_count")[i]) for i in range(LARGEST_DISCOUNTED + 2)]
        of_count = {row[0]: list(row[1:]) for row in replies.where("of_count IS NOT NULL").groupBy("size").agg(*sums).collect()}
        for found in of_count.values() if learned_texts else ():
            # The start mark is no word.
            for i in {0, learned_texts} & set(range(len(found))):
                found[i] -= 1
        factors = [good_turing_discounts(dict(enumerate(of_count.get(k, [0])))) for k in range(1, order + 1)]
        total = learned_tokens + WORD_SMOOTHING * (of_count.get(1, [0])[0] + 1)
        for part in range(TURNS):
            own = F.col("part") == part
            scratch.add("scored", score_blocks(blocks.where(own), replies.where(own), factors, total, shift), "turn")
            scratch.drop("blocks", part)
            scratch.drop("replies", part)
        scored = scratch.read("scored")
        for turn in range(TURNS):
            entries = scored.where(F.col("turn") == turn).select("block", "size", "bucket", "keys", "freed", "covered", "places")
            scratch.add("weights", entries.groupBy("size", "bucket").applyInArrow(weigh_histories, _WEIGHTS))
            scratch.drop("scored", turn)
    backoffs = scratch.read("weights").groupBy("block").applyInArrow(sum_weights, "block long, place int, score double")
    done = scored.where("turn = -1").select("block", "place", "doc_id", "n_tokens", "n_known", "base", "score")
    return (
        done.unionByName(backoffs, allowMissingColumns=True)
        .groupBy("block", "place")
        .agg(*(F.max(x).alias(x) for x in ("doc_id", "n_tokens", "n_known", "base")), F.sum("score").alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(learned_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
    )
