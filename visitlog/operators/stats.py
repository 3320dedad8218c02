"""Statistics reports on cleansed visits.

Every report is a keyed count. Spark plans each as a partial aggregation in
the scan stage followed by a final aggregation after a shuffle on the key, so
a hot key (the empty description, the ``[potus, ]`` visitee, one busy month)
is collapsed to one row per map task before anything moves. Only keys that
occur appear; nothing is zero-filled, capped or sampled. Several measures that
share a key are computed in one aggregation with ``count_if``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlog.functions.dates import date_class, season, year_month
from visitlog.functions.numeric import percent
from visitlog.operators.visits import is_host, is_tour, visitee_key, visitor_key
from visitlog.schema import FLOTUS, FLOTUS_LABEL, POTUS, POTUS_LABEL, TOUR_KEYWORD


def _count() -> Column:
    return F.count(F.lit(1))


def frequency(df: DataFrame, key: Column | str, name: str | None = None, count_col: str = "n") -> DataFrame:
    """Rows per distinct value of ``key`` as ``(name, n)``."""
    key_col = F.col(key) if isinstance(key, str) else key
    alias = name or (key if isinstance(key, str) else "key")
    return df.groupBy(key_col.alias(alias)).agg(_count().alias(count_col))


def freq_description(visits: DataFrame) -> DataFrame:
    """Visits per description, the empty one included."""
    return frequency(visits, "description")


def freq_visitee(visits: DataFrame) -> DataFrame:
    """Visits per visitee key ``[last, first]``, blanks included."""
    return frequency(visits, visitee_key(), "person")


def count_host(visits: DataFrame, host: str = POTUS, label: str = POTUS_LABEL) -> DataFrame:
    """One row ``(label, n)``: visits to ``host``, 0 when there are none."""
    return visits.agg(F.count_if(is_host(host)).alias("n")).select(F.lit(label).alias("label"), "n")


def count_potus(visits: DataFrame) -> DataFrame:
    return count_host(visits, POTUS, POTUS_LABEL)


def count_flotus(visits: DataFrame) -> DataFrame:
    return count_host(visits, FLOTUS, FLOTUS_LABEL)


def freq_host_visitors(visits: DataFrame, host: str = POTUS) -> DataFrame:
    """Visits to ``host`` per visitor key."""
    return frequency(visits.where(is_host(host)), visitor_key(), "person")


def freq_potus_visitors(visits: DataFrame) -> DataFrame:
    return freq_host_visitors(visits, POTUS)


def freq_flotus_visitors(visits: DataFrame) -> DataFrame:
    return freq_host_visitors(visits, FLOTUS)


def pct_visitors_on_tour(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """One row: tour visits, all visits and their percentage (null when empty)."""
    counts = visits.agg(F.count_if(is_tour(keyword)).alias("tour_visits"), _count().alias("total_visits"))
    return counts.withColumn("pct", percent("tour_visits", "total_visits"))


def freq_visitors_on_tour(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """Tour visits per visitor key; single tours are kept."""
    return frequency(visits.where(is_tour(keyword)), visitor_key(), "person")


def repeat_tour_visitors(visits: DataFrame, keyword: str = TOUR_KEYWORD, min_tours: int = 2) -> DataFrame:
    """Visitors with at least ``min_tours`` tour visits."""
    return freq_visitors_on_tour(visits, keyword).where(F.col("n") >= min_tours)


def freq_tour_by_year_month(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """Tour visits per ``YYYY_MM`` key of the date text."""
    return frequency(visits.where(is_tour(keyword)), year_month("visit_date"), "year_month")


def freq_tour_by_season(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """Tour visits per season, all years pooled."""
    return frequency(visits.where(is_tour(keyword)), season("visit_date"), "season")


def visits_by_year_month(visits: DataFrame) -> DataFrame:
    """All visits per ``YYYY_MM`` key."""
    return frequency(visits, year_month("visit_date"), "year_month")


def host_visits_by_year_month(visits: DataFrame) -> DataFrame:
    """Visits to each host per month that has any visit."""
    return visits.groupBy(year_month("visit_date").alias("year_month")).agg(
        F.count_if(is_host(POTUS)).alias("potus_visits"),
        F.count_if(is_host(FLOTUS)).alias("flotus_visits"),
    )


def _tour_share(visits: DataFrame, key: Column, name: str, keyword: str) -> DataFrame:
    counts = visits.groupBy(key.alias(name)).agg(
        F.count_if(is_tour(keyword)).alias("tour_visits"), _count().alias("total_visits")
    )
    return counts.withColumn("pct", percent("tour_visits", "total_visits"))


def tour_share_by_year_month(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """Tours, all visits and tour percentage per month."""
    return _tour_share(visits, year_month("visit_date"), "year_month", keyword)


def tour_share_by_season(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """Tours, all visits and tour percentage per season."""
    return _tour_share(visits, season("visit_date"), "season", keyword)


def visitee_by_year_month(visits: DataFrame) -> DataFrame:
    """Visits per (month, visitee key)."""
    return visits.groupBy(year_month("visit_date").alias("year_month"), visitee_key().alias("person")).agg(
        _count().alias("n")
    )


def visitor_visitee_pairs(visits: DataFrame) -> DataFrame:
    """Visits per (visitor key, visitee key) pair."""
    return visits.groupBy(visitor_key().alias("visitor"), visitee_key().alias("visitee")).agg(_count().alias("n"))


def distinct_visitors_by_year_month(visits: DataFrame) -> DataFrame:
    """Exact distinct visitors and visits per month.

    Spark rewrites the distinct count into an aggregation on (month, visitor)
    first, so no single task ever holds a month's visitors.
    """
    return visits.groupBy(year_month("visit_date").alias("year_month")).agg(
        F.count_distinct(visitor_key()).alias("visitors"), _count().alias("visits")
    )


def top_visitees_by_year(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited visitee keys per year, ranked 1..k.

    Ties are broken by the key in code-point order. The rank filter lets
    Spark apply a per-partition group limit before the shuffle, so only ``k``
    rows per year and map task are exchanged.
    """
    counts = visits.groupBy(
        F.split_part(F.col("visit_date"), F.lit("/"), F.lit(3)).alias("year"), visitee_key().alias("person")
    ).agg(_count().alias("n"))
    order = Window.partitionBy("year").orderBy(F.desc("n"), F.asc("person"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "person", "n")


def visitors_of_both_hosts(visits: DataFrame) -> DataFrame:
    """Visitors who met both hosts, with their visit counts to each."""
    both = visits.where(is_host(POTUS) | is_host(FLOTUS)).groupBy(visitor_key().alias("person")).agg(
        F.count_if(is_host(POTUS)).alias("potus_visits"), F.count_if(is_host(FLOTUS)).alias("flotus_visits")
    )
    return both.where((F.col("potus_visits") > 0) & (F.col("flotus_visits") > 0))


def visitor_summary(visits: DataFrame, keyword: str = TOUR_KEYWORD) -> DataFrame:
    """One row per visitor: visits, tours and visits to each host."""
    return visits.groupBy(visitor_key().alias("person")).agg(
        _count().alias("visits"),
        F.count_if(is_tour(keyword)).alias("tour_visits"),
        F.count_if(is_host(POTUS)).alias("potus_visits"),
        F.count_if(is_host(FLOTUS)).alias("flotus_visits"),
    )


def visitor_first_last_visit(visits: DataFrame) -> DataFrame:
    """Per visitor: first and last visit on a real calendar date, and how many such visits.

    Only visits whose date is a valid Gregorian date count; visitors without
    any are left out. Repeat visitors show a span between the two dates.
    """
    valid = date_class("visit_date") == F.lit("valid")
    day = F.when(
        valid,
        F.make_date(
            F.split_part("visit_date", F.lit("/"), F.lit(3)).cast("int"),
            F.split_part("visit_date", F.lit("/"), F.lit(1)).cast("int"),
            F.split_part("visit_date", F.lit("/"), F.lit(2)).cast("int"),
        ),
    )
    dated = visits.select(visitor_key().alias("person"), day.alias("day")).where(F.col("day").isNotNull())
    return dated.groupBy("person").agg(
        F.min("day").alias("first_visit"), F.max("day").alias("last_visit"), _count().alias("dated_visits")
    )


def host_visitor_overlap_by_year(visits: DataFrame) -> DataFrame:
    """Per year of the visit date: distinct visitors of each host and of both.

    Visits are first reduced to one row per (year, visitor) with a flag per
    host, a partial aggregation that collapses frequent visitors in each
    task; the per-year counts then run over those rows. Only years with a
    visit to either host appear.
    """
    year = F.split_part(F.col("visit_date"), F.lit("/"), F.lit(3))
    per_visitor = (
        visits.where(is_host(POTUS) | is_host(FLOTUS))
        .groupBy(year.alias("year"), visitor_key().alias("person"))
        .agg(F.bool_or(is_host(POTUS)).alias("met_potus"), F.bool_or(is_host(FLOTUS)).alias("met_flotus"))
    )
    return per_visitor.groupBy("year").agg(
        F.count_if("met_potus").alias("potus_visitors"),
        F.count_if("met_flotus").alias("flotus_visitors"),
        F.count_if(F.col("met_potus") & F.col("met_flotus")).alias("both_hosts"),
    )
