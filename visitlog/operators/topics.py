"""Topics of visit descriptions, named by the words that most visits use.

The leading words of the descriptions anchor the topics: a description belongs
to the first leading word it holds, and those with words but no leading word form
the last topic. Every description gets its row, however rare its words are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.runtime import materialize

TOPIC_WORDS = 5


def described_words(visits: DataFrame) -> DataFrame:
    """``(description, visits, words)`` of each non-empty description, with its distinct words.

    Words are unbroken runs of letters, combining marks and digits in lower case.
    """
    described = visits.where(F.col("description") != "").groupBy("description").agg(F.count("*").alias("visits"))
    words = F.filter(F.split(F.lower("description"), r"[^\p{L}\p{M}\p{Nd}]+"), lambda w: w != "")
    return described.withColumn("words", F.array_distinct(words))


def description_topic_clusters(visits: DataFrame, k: int = 8) -> DataFrame:
    """``(description, visits, topic, topic_words)`` per distinct non-empty description.

    ``topic`` runs from 1 to ``k`` and is null for a description without a word.
    ``topic_words`` are the most used words among those that occur in a larger
    share of the topic's visits than of all visits.
    """
    described = materialize(described_words(visits))
    by_word = described.select("visits", F.explode("words").alias("word")).groupBy("word").agg(F.sum("visits").alias("n"))
    leading = [r["word"] for r in by_word.orderBy(F.desc("n"), "word").limit(k - 1).collect()]
    has_words = F.when(F.size("words") > 0, F.lit(k))
    topic = reduce(lambda rest, i: F.when(F.array_contains("words", leading[i]), i + 1).otherwise(rest), reversed(range(len(leading))), has_words)
    assigned = materialize(described.withColumn("topic", topic.cast("int")))

    sizes = assigned.groupBy("topic").agg(F.sum("visits").alias("topic_visits"))
    total = assigned.agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("n")).first()["n"]
    used = assigned.select("topic", "visits", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.sum("visits").alias("here"))
    typical = used.join(by_word, "word").join(sizes, "topic").where(F.col("here") * total > F.col("n") * F.col("topic_visits"))
    typical = materialize(typical.select("topic", "word", "here"))
    # One bounded selection for each topic, so no task holds all words of a topic.
    best = (typical.where(F.col("topic") == t).orderBy(F.desc("here"), "word").limit(TOPIC_WORDS) for t in range(1, k + 1))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("here")).alias("order"), "word")))
    words = reduce(DataFrame.unionAll, best).groupBy("topic").agg(F.transform(ranked, lambda w: w["word"]).alias("topic_words"))
    none = F.when(F.col("topic").isNotNull(), F.array().cast("array<string>"))
    return assigned.join(words, "topic", "left").select(
        "description", "visits", "topic", F.coalesce("topic_words", none).alias("topic_words")
    )


def topic_sizes(assigned: DataFrame) -> DataFrame:
    """``(topic, visits, topic_words)`` of the topics that ``description_topic_clusters`` found."""
    return assigned.where("topic IS NOT NULL").groupBy("topic", "topic_words").agg(F.sum("visits").alias("visits")).select("topic", "visits", "topic_words")
