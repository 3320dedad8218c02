"""Ordering of reports, with explicit 1-based positions.

A global sort is a range-partitioned shuffle, so the sorted rows are spread
over many tasks and no task holds the whole report. Positions are derived from
that layout: the sorted rows are checkpointed, each partition's row count is
taken (one row per partition), the running offsets are broadcast (their size is
the partition count, not the data size) and each row adds its index inside the
partition. Nothing ever funnels through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlog.runtime import materialize

_PID, _RID = "_pid", "_rid"


def with_position(df: DataFrame, order: Sequence[Column | str], pos_col: str = "pos") -> DataFrame:
    """``df`` with ``pos_col``: the 1-based rank of each row in ``order``.

    ``order`` must be a total order for positions to be unique.
    """
    sorted_rows = df.orderBy(*order).select(
        F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_RID), *df.columns
    )
    sorted_rows = materialize(sorted_rows)
    sizes = sorted_rows.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        _PID,
        (F.sum("_rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    first_id = F.shiftleft(F.col(_PID).cast("long"), 33)
    positioned = sorted_rows.join(F.broadcast(offsets), _PID).withColumn(
        pos_col, (F.col("_offset") + (F.col(_RID) - first_id) + F.lit(1)).cast("long")
    )
    return positioned.select(pos_col, *df.columns)


def key_order(key: str) -> list[Column]:
    return [F.asc(key)]


def count_order(key: str, count_col: str = "n") -> list[Column]:
    return [F.desc(count_col), F.asc(key)]


def sort_by_key(freq: DataFrame, key: str) -> DataFrame:
    """A frequency report ordered by key ascending, with positions."""
    return with_position(freq, key_order(key))


def sort_by_count(freq: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """A frequency report ordered by count descending, then key, with positions."""
    return with_position(freq, count_order(key, count_col))


def sort_matches(matches: DataFrame, key: str = "person") -> DataFrame:
    """Matched person keys in ascending order, with positions."""
    return with_position(matches, key_order(key))


def preview(df: DataFrame, order: Sequence[Column | str] = ("line_id",), n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a per-task top-n."""
    return df.orderBy(*order).limit(n)
