"""Row-level selections and derived keys on cleansed visits.

Hosts match by exact equality in either visitee field, tours by substring of
the description, and calendar keys come from the date text without any
validation, so impossible dates remain their own groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlog.functions.dates import season, year_month
from visitlog.functions.text import person_key
from visitlog.schema import POTUS, TOUR_KEYWORD


def visitor_key() -> Column:
    return person_key("visitor_last", "visitor_first")


def visitee_key() -> Column:
    return person_key("visitee_last", "visitee_first")


def is_host(host: str = POTUS) -> Column:
    """True when either visitee field equals ``host`` exactly."""
    return (F.col("visitee_last") == F.lit(host)) | (F.col("visitee_first") == F.lit(host))


def is_tour(keyword: str = TOUR_KEYWORD) -> Column:
    """True when the description contains ``keyword`` anywhere."""
    return F.col("description").contains(keyword)


def with_person_key(visits: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns plus ``visitor_person`` and ``visitee_person`` keys."""
    return visits.select(*keep, visitor_key().alias("visitor_person"), visitee_key().alias("visitee_person"))


def visits_to_host(visits: DataFrame, host: str = POTUS) -> DataFrame:
    """Visits whose visitee is ``host`` in either name field; each visit once."""
    return visits.where(is_host(host))


def tour_visits(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """Visits whose description contains ``keyword``."""
    return visits.where(is_tour(keyword))


def with_year_month(visits: DataFrame, date_col: str = "visit_date") -> DataFrame:
    """Adds ``year_month`` (``YYYY_MM`` from the date text)."""
    return visits.withColumn("year_month", year_month(date_col))


def with_season(visits: DataFrame, date_col: str = "visit_date") -> DataFrame:
    """Adds ``season`` from the month of the date text."""
    return visits.withColumn("season", season(date_col))
