"""Approximate counts for very large archives.

Distinct visitors use HyperLogLog++ (``approx_count_distinct``): each task
keeps a fixed-size register array per group and only those arrays are
shuffled, so memory does not grow with the number of visitors. The relative
standard deviation is chosen well inside the allowed error.

The most visited keys need no sketch: a keyed count is already one pass with
a partial aggregation in every task, it is exact (so within any error bound),
and the top 20 are taken with a per-task top-n before a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.functions.dates import year_month
from visitlog.operators.visits import visitee_key, visitor_key


def approx_distinct_visitors(visits: DataFrame, rsd: float = 0.004) -> DataFrame:
    """One row ``visitors_est``: estimated distinct visitor keys."""
    return visits.agg(F.approx_count_distinct(visitor_key(), rsd).cast("double").alias("visitors_est"))


def approx_distinct_visitors_by_year_month(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitor keys per ``YYYY_MM`` month key."""
    return visits.groupBy(year_month("visit_date").alias("year_month")).agg(
        F.approx_count_distinct(visitor_key(), rsd).cast("double").alias("visitors_est")
    )


def approx_top_visitees(visits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most visited visitee keys with their counts, ranked 1..k."""
    counts = visits.groupBy(visitee_key().alias("person")).agg(F.count(F.lit(1)).cast("double").alias("n_est"))
    top = counts.orderBy(F.desc("n_est"), F.asc("person")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_est"), F.asc("person"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "person", "n_est")
