"""A visit archive that grows by released log files, with a monthly report.

The archive is a table of earlier visits (``start``) plus an incrementally loaded
visit table. The report keeps monthly counts per load. An update counts only the
loads that the latest report lacks and writes a new version of it, so whatever a
stop interrupts, the next update completes it, and no load is counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions.dates import year_month
from visitlog.operators.visits import is_host, is_tour
from visitlog.plans.incremental import load_release, read_loaded_visits, visit_table
from visitlog.runtime import child_names, finish_run, latest_run, start_run
from visitlog.schema import FLOTUS, POTUS, VISIT_COLUMNS

START = "start"


def _monthly_counts(visits: DataFrame) -> DataFrame:
    return visits.groupBy("load", year_month("visit_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_tour()).alias("tour_visits"),
        F.count_if(is_host(POTUS)).alias("potus_visits"),
        F.count_if(is_host(FLOTUS)).alias("flotus_visits"),
    )


def start_archive(spark: SparkSession, visits: DataFrame, base: str) -> None:
    """Begin an archive under ``base`` with the visits known so far."""
    folder = start_run(os.path.join(base, START))
    visits.select("line_id", *VISIT_COLUMNS).write.parquet(os.path.join(folder, "visits"))
    finish_run(spark, folder)
    update_report(spark, base)


def read_archive(spark: SparkSession, base: str) -> DataFrame:
    """All visits of the archive with the ``load`` that brought them."""
    begun = spark.read.parquet(os.path.join(latest_run(spark, os.path.join(base, START)), "visits"))
    begun = begun.select(F.lit(START).alias("load"), *VISIT_COLUMNS)
    if not child_names(spark, visit_table(base).manifest):
        return begun
    return begun.unionByName(read_loaded_visits(spark, visit_table(base)).select("load", *VISIT_COLUMNS))


def add_release(spark: SparkSession, delivered: DataFrame, base: str) -> None:
    """Load the delivered files that are new and bring the report up to date."""
    load_release(spark, delivered, visit_table(base))
    update_report(spark, base)


def update_report(spark: SparkSession, base: str) -> None:
    """Write a new version of the report with the loads that it lacks."""
    reports = os.path.join(base, "report")
    visits = read_archive(spark, base)
    if child_names(spark, reports):
        counted = spark.read.parquet(os.path.join(latest_run(spark, reports), "months"))
        missing = visits.join(counted.select("load").distinct(), "load", "left_anti")
        months = counted.unionByName(_monthly_counts(missing))
    else:
        months = _monthly_counts(visits)
    folder = start_run(reports)
    months.write.parquet(os.path.join(folder, "months"))
    finish_run(spark, folder)


def monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """Visits per month: those present at the start, those added, tours and host visits."""
    months = spark.read.parquet(os.path.join(latest_run(spark, os.path.join(base, "report")), "months"))
    begun = F.col("load") == START
    return months.groupBy("year_month").agg(
        F.sum(F.when(begun, F.col("visits")).otherwise(0)).alias("archive_visits"),
        F.sum(F.when(begun, 0).otherwise(F.col("visits"))).alias("added_visits"),
        *[F.sum(c).alias(c) for c in ("tour_visits", "potus_visits", "flotus_visits")],
    )
