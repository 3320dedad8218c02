"""Readers for the three input tables and for plain-text releases.

All readers use a fixed schema. Raw text is never parsed as CSV: quoting in
the logs means nothing, so lines are only ever cut by the tokenizer.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlog.runtime import qualified_path
from visitlog.schema import (
    CLEANSED_LINES_SCHEMA,
    CLEANSED_TABLE,
    CONTACT_LINES_SCHEMA,
    CONTACT_TABLE,
    LOG_LINES_SCHEMA,
    LOG_TABLE,
)


def table_path(data_dir: str, table: str) -> str:
    """Path of ``table`` stored as Parquet inside ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")


def table_pattern(data_dir: str, table: str) -> str:
    """A glob matching exactly the Parquet file of ``table``.

    Streaming sources take a folder or a pattern, not a single file; the
    one-character class makes the pattern match that file alone.
    """
    return os.path.join(data_dir, f"{table}.parque[t]")


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines ``(line_id, source_file, line, arrived_at)`` from Parquet."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)


def read_cleansed_table(spark: SparkSession, path: str) -> DataFrame:
    """Archived cleansed text lines ``(line_id, line)`` from Parquet."""
    return spark.read.schema(CLEANSED_LINES_SCHEMA).parquet(path)


def read_contact_table(spark: SparkSession, path: str) -> DataFrame:
    """Contact-list lines ``(line_id, list_name, line)`` from Parquet."""
    return spark.read.schema(CONTACT_LINES_SCHEMA).parquet(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines as ``(line_id, source_file, value)``, the text untouched."""
    return read_log_table(spark, path).select("line_id", "source_file", F.col("line").alias("value"))


def _uniform(path: Column) -> Column:
    """A path with one slash after ``file:``, which readers write in several ways."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def read_text_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Every line of every text file under ``path`` as ``(source_file, value)``.

    This is the entry for releases delivered as files rather than tables. Files are
    named by their full path, so a file keeps its name whichever folder above it is
    read, and files of one name in different folders stay apart. With ``root`` they
    are named by their path below that folder, which recognises a file that is
    delivered again in another place. The text reader strips line endings and nothing
    else.
    """
    lines = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).option("recursiveFileLookup", True).text(path)
    # File names come percent-encoded, in which a plus sign stands for itself.
    name = _uniform(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))
    if root is not None:
        top = _uniform(F.lit(qualified_path(spark, root).rstrip("/") + "/"))
        name = F.when(F.startswith(name, top), F.substring(name, F.length(top) + 1, F.length(name))).otherwise(name)
    return lines.select(name.alias("source_file"), "value")


def read_release_files(spark: SparkSession, path: str, root: str | None = None, first_id: int = 0) -> DataFrame:
    """Released log files under ``path`` as ``(line_id, source_file, line)``, numbered from ``first_id`` with gaps."""
    line_id = F.monotonically_increasing_id() + first_id
    return read_text_lines(spark, path, root).select(line_id.alias("line_id"), "source_file", F.col("value").alias("line"))


def read_contact_files(spark: SparkSession, path: str) -> DataFrame:
    """Contact lists under ``path`` as ``(line_id, list_name, line)``."""
    return read_release_files(spark, path).withColumnRenamed("source_file", "list_name")


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text written in part files as ``(part, place, line)``, by which they sort as written."""
    lines = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return lines.select(F.col("_metadata.file_name").alias("part"), place.alias("place"), F.col("value").alias("line"))
