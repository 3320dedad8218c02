"""Text quality rules: base limits and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed word n-grams are estimated, one from trusted
documents and one from the whole corpus. A document's score is the mean, over
its n-grams, of the log ratio of the two probabilities, so long and short texts
compare alike. Every document is judged by the same fixed threshold; nothing is
drawn at random.

All of it is Spark SQL expressions. A text is split once, each word is hashed
once, and everything else works on the array of word hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words, for trimming and as a pattern.
SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[ \t-\r]+"

SYMBOLS = "#*$%&|<>"

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Bits of the filter that tells which ids may be trusted; its 8 MB are the same for any number of ids.
FILTER_BITS = 1 << 26


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def words_of(text: Column) -> Column:
    """The words of a text; an empty array where there are none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def repeated_word_count(hashes: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the text.

    ``hashes`` holds one hash for each word. Texts without a repeated window,
    the most common case, need no sorting.
    """
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))),
    )

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ordered: Column) -> Column:
            twice = F.filter(
                ordered,
                lambda x, j: (x["h"] == F.get(ordered, j + 1)["h"])
                | ((j > 0) & (x["h"] == F.get(ordered, F.greatest(j - 1, F.lit(0)))["h"])),
            )
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def spread(at: Column) -> Column:
            gaps = F.transform(at, lambda p, j: F.least(F.lit(width), F.coalesce(F.get(at, j + 1) - p, F.lit(width))))
            return _total(gaps)

        return let(let(placed, starts), spread)

    return let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)),
    )


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The bucket of each single word and each pair of neighbouring words."""
    pairs = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1))
    )
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def mark_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``trusted`` (1 or null) and ``text`` of every document.

    A bitmap of hashed ids, bounded in size and so safe to broadcast, first tells which
    documents may be trusted. Only their texts are shuffled to be joined with the ids,
    which decides; all others stay where they are. The two tables grow together, so that
    join is always by sorting.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(FILTER_BITS))
    part, place = F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).cast("int").alias("place")
    # Dealt by part first, so that ids are shuffled and not a bitmap from every task.
    bitmap = trusted.select(part, place).repartition("part").groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("place", 3) + 1, F.lit(1))), 16, 10).cast("int")
    may_be = F.coalesce(F.getbit(byte, F.col("place") % 8) == 1, F.lit(False)).alias("may_be")
    texts = docs.select("doc_id", "text", part, place).join(F.broadcast(bitmap), "part", "left").select("doc_id", "text", may_be)
    chosen = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1))
    joined = texts.where("may_be").join(chosen.hint("merge"), "doc_id", "left").select("trusted", "text")
    return joined.unionByName(texts.where("NOT may_be").select(F.lit(None).cast("int").alias("trusted"), "text"))


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int, smoothing: float) -> Column:
    """The log probability ratio, trusted over raw, of every bucket in order, as a constant array.

    The target counts take every trusted document, the raw counts every document.
    Counts are summed within each task before they are shuffled, and ``buckets``
    bounds what is left.
    """
    hashes = F.transform(words_of(F.coalesce("text", F.lit(""))), lambda w: F.xxhash64(w))
    grams = mark_trusted(docs, trusted).select("trusted", F.explode(let(hashes, lambda h: ngram_buckets(h, buckets))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    raw, target = [0] * buckets, [0] * buckets
    for row in counts.collect():
        raw[row["bucket"]], target[row["bucket"]] = row["raw"], row["target"]

    def log_shares(seen: list[int]) -> list[float]:
        total = math.log(sum(seen) + smoothing * buckets)
        return [math.log(n + smoothing) - total for n in seen]

    ratios = (repr(t - r) for t, r in zip(log_shares(target), log_shares(raw), strict=True))
    return F.split(F.lit(",".join(ratios)), ",").cast("array<double>")


def judge_documents(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 1.0,
    threshold: float = -0.15,
) -> DataFrame:
    """Word statistics, base verdict, n-gram score and final verdict of each document.

    ``trusted`` lists the ``doc_id`` of the trusted documents of ``docs``. Reads ``doc_id`` and ``text``; other columns are left out. A null
    or empty text has no words, fails the base rules and scores 0. Repeated rows
    are judged alike, and an empty table gives an empty result. Without trusted
    documents every n-gram counts as rare in the target.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    weights = bucket_weights(docs, trusted, buckets, smoothing)
    filled = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def score(hashes: Column) -> Column:
        total = F.aggregate(ngram_buckets(hashes, buckets), F.lit(0.0), lambda a, b: a + F.get(weights, b))
        return F.when(F.size(hashes) == 0, F.lit(0.0)).otherwise(total / (2 * F.size(hashes) - 1))

    measured = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        let(
            F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)),
            lambda h: F.struct(
                F.size(h).cast("long").alias("n_words"),
                repeated_word_count(h).alias("n_repeat_words"),
                score(h).alias("score"),
            ),
        ).alias("words"),
        F.char_length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.select("doc_id", "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words", "words.score")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
