"""Named queries over the tables of documents, pages, labels and benchmark items.

Each function takes a session and the folder that holds the tables. Tokenizer
files are read on the driver from the folder named by ``TOKENIZER_DIR`` and
travel with the tasks, so executors need no copy of their own.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.llm import decontamination, katz_model, packing, page_text, phrases, quality_rules, rule_classifier, similar_documents, substring_dedup, suffix_dedup, token_counts


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file, by default from the folder ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), read_vocabulary(), limit=512)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), read_vocabulary(), capacity=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def text_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base statistics and the n-gram verdict of every document.

    All documents labelled as good are the trusted target.
    """
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return quality_rules.judge_documents(read_table(spark, sf_dir, "documents"), trusted)


def hash_remainder(doc_id: str, divisor: int) -> Column:
    """The CRC-32 of an id's text modulo ``divisor``, which sets documents aside for testing."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(divisor))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").where(hash_remainder("doc_id", 5) != 0)
    scored = rule_classifier.score_quality(read_table(spark, sf_dir, "documents"), labels)
    held_out = F.coalesce(hash_remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share found."""
    return decontamination.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def words_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document after repeated passages of 20 words or more are cut."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_passages(docs, min_words=20)
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), quality_rules.SPACE_PATTERN, " ")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.btrim(spaced), 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more of their three-word shingles."""
    return similar_documents.group_similar(read_table(spark, sf_dir, "documents"), shingle_words=3, percent=90)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, without what its site's template adds."""
    return page_text.extract_pages(read_table(spark, sf_dir, "pages"))


def bytes_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document after repeated strings of 100 bytes are cut."""
    cleaned = suffix_dedup.remove_repeated_bytes(read_table(spark, sf_dir, "documents"), width=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a backoff model learned from nine tenths of them."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(hash_remainder("doc_id", 10) == 0, F.lit(False))
    scored = katz_model.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def collocated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, among those found 100 times."""
    return phrases.mine_phrases(read_table(spark, sf_dir, "documents"), least=100, best=2_000)
