"""Named queries over a data folder holding the three input tables.

Each function takes a session and the folder that holds
``visit_log_lines.parquet``, ``cleansed_visit_lines.parquet`` and
``contact_lines.parquet``, and returns a DataFrame. Queries that stand for a
whole job (cleansing, statistics, cross-reference, exports) run that job
against a fresh folder under the shared checkpoint folder and return what it
wrote, read back, so their results come through real output files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions.dates import normalize_date
from visitlog.functions.text import field
from visitlog.operators import cleanse as C
from visitlog.operators import graph as G
from visitlog.operators import ordering as O
from visitlog.operators import sketches as K
from visitlog.operators import stats as S
from visitlog.operators import undescribed as U
from visitlog.operators import visits as V
from visitlog.operators import xref as X
from visitlog.operators.forecast import forecast_monthly_tour_visits as _forecast
from visitlog.operators.topics import description_topic_clusters as _topics
from visitlog.operators.topics import topic_sizes
from visitlog.plans import archive as A
from visitlog.runtime import export_folder, finish_run, materialize, run_folder, start_run
from visitlog.schema import CLEANSED_TABLE, CONTACT_TABLE, LOG_TABLE, VISIT_COLUMNS
from visitlog.sources.cleansed import read_cleansed_visits as _parse_cleansed
from visitlog.sources.tables import (
    read_cleansed_table,
    read_contact_table,
    read_log_table,
    table_path,
    table_pattern,
)
from visitlog.sources.tables import read_log_lines as _read_log_lines


# ---------------------------------------------------------------- inputs

def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(data_dir, LOG_TABLE))


def archive_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the cleansed archive, parsed from its text lines."""
    return _parse_cleansed(read_cleansed_table(spark, table_path(data_dir, CLEANSED_TABLE)))


def contact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_contact_table(spark, table_path(data_dir, CONTACT_TABLE))


def log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits cleansed from the raw log lines."""
    return C.cleanse_visit_log(log_lines(spark, data_dir))


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.cleanse_contacts(contact_lines(spark, data_dir))


# ------------------------------------------------------- raw log and cleansing

def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_log_lines(spark, table_path(data_dir, LOG_TABLE))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tokenize_lines(log_lines(spark, data_dir))


def keep_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.keep_complete_records(tokenize_lines(spark, data_dir))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_header_rows(tokenize_lines(spark, data_dir))


def require_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.require_names(tokenize_lines(spark, data_dir))


def project_visit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.project_visit_fields(tokenize_lines(spark, data_dir))


def normalize_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = C.require_names(C.drop_header_rows(C.keep_complete_records(tokenize_lines(spark, data_dir))))
    raw = field("fields", 11)
    return tokens.select("line_id", raw.alias("raw_date"), normalize_date(raw).alias("visit_date"))


def cleanse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleanse_counts(log_lines(spark, data_dir))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rejected_log_lines(log_lines(spark, data_dir))


def raw_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.raw_width_profile(log_lines(spark, data_dir))


def rejection_reasons_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rejection_reasons_by_file(log_lines(spark, data_dir))


def preview_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.preview(log_visits(spark, data_dir))


def tour_season_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: tour visits per season straight from the raw log lines."""
    return S.freq_tour_by_season(log_visits(spark, data_dir))


# --------------------------------------------------------------- profiles


# ------------------------------------------------------ archive: row level

def read_cleansed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_visits(spark, data_dir)


def with_person_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.with_person_key(archive_visits(spark, data_dir))


def visits_to_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visits_to_host(archive_visits(spark, data_dir))


def tour_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.tour_visits(archive_visits(spark, data_dir))


def with_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.with_year_month(archive_visits(spark, data_dir)).select("line_id", "visit_date", "year_month")


def with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.with_season(archive_visits(spark, data_dir)).select("line_id", "visit_date", "season")


# ------------------------------------------------------- archive: reports

def freq_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freq_description(archive_visits(spark, data_dir))


def freq_visitee(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freq_visitee(archive_visits(spark, data_dir))


def count_potus(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.count_potus(archive_visits(spark, data_dir))


def count_flotus(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.count_flotus(archive_visits(spark, data_dir))


def freq_potus_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freq_potus_visitors(archive_visits(spark, data_dir))


def freq_flotus_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freq_flotus_visitors(archive_visits(spark, data_dir))


def pct_visitors_on_tour(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pct_visitors_on_tour(archive_visits(spark, data_dir))


def freq_visitors_on_tour(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freq_visitors_on_tour(archive_visits(spark, data_dir))


def repeat_tour_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.repeat_tour_visitors(archive_visits(spark, data_dir))


def freq_tour_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freq_tour_by_year_month(archive_visits(spark, data_dir))


def freq_tour_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.freq_tour_by_season(archive_visits(spark, data_dir))


def visits_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visits_by_year_month(archive_visits(spark, data_dir))


def host_visits_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.host_visits_by_year_month(archive_visits(spark, data_dir))


def tour_share_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tour_share_by_year_month(archive_visits(spark, data_dir))


def tour_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tour_share_by_season(archive_visits(spark, data_dir))


def visitee_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visitee_by_year_month(archive_visits(spark, data_dir))


def visitor_visitee_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visitor_visitee_pairs(archive_visits(spark, data_dir))


def distinct_visitors_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_visitors_by_year_month(archive_visits(spark, data_dir))


def top_visitees_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_visitees_by_year(archive_visits(spark, data_dir))


def visitors_of_both_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visitors_of_both_hosts(archive_visits(spark, data_dir))


def visitor_first_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visitor_first_last_visit(archive_visits(spark, data_dir))


def host_visitor_overlap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.host_visitor_overlap_by_year(archive_visits(spark, data_dir))


def visitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visitor_summary(archive_visits(spark, data_dir))


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_visitors(archive_visits(spark, data_dir))


def approx_distinct_visitors_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_visitors_by_year_month(archive_visits(spark, data_dir))


def approx_top_visitees(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_top_visitees(archive_visits(spark, data_dir))


def visit_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.visit_graph_components(archive_visits(spark, data_dir))


def visitee_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.visitee_influence_rank(archive_visits(spark, data_dir))


def forecast_monthly_tour_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(archive_visits(spark, data_dir))


def description_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the visits and leading words of each topic; returns the topic of every description."""
    assigned = materialize(_topics(archive_visits(spark, data_dir)))
    run = start_run(export_folder(spark, "topics"))
    topic_sizes(assigned).write.parquet(os.path.join(run, "topics"))
    finish_run(spark, run)
    return assigned


def estimate_undescribed_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the estimates and the tour share that follows from them; returns the estimates."""
    run = start_run(export_folder(spark, "undescribed_tours"))
    U.estimate_undescribed_tours(archive_visits(spark, data_dir)).write.parquet(os.path.join(run, "visits"))
    estimates = spark.read.parquet(os.path.join(run, "visits"))
    U.tour_share(estimates).write.parquet(os.path.join(run, "share"))
    finish_run(spark, run)
    return estimates


# ---------------------------------------------------------- ordered output

def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.sort_by_key(freq_tour_by_year_month(spark, data_dir), "year_month")


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.sort_by_count(freq_visitee(spark, data_dir), "person")


def sort_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.sort_matches(match_contacts(spark, data_dir))


# ------------------------------------------------------- cross-reference

def cleanse_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts(spark, data_dir)


def match_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.match_contacts(contacts(spark, data_dir), archive_visits(spark, data_dir))


def xref_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.xref_counts(contacts(spark, data_dir), archive_visits(spark, data_dir))


def contacts_never_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.contacts_never_visited(contacts(spark, data_dir), archive_visits(spark, data_dir))


def contact_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.contact_visit_summary(contacts(spark, data_dir), archive_visits(spark, data_dir))


def contact_list_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.contact_list_match_summary(contact_lines(spark, data_dir), archive_visits(spark, data_dir))


def fuzzy_contact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.fuzzy_contact_matches(contact_lines(spark, data_dir), archive_visits(spark, data_dir))


def contact_match_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.contact_match_confidence(contact_lines(spark, data_dir), archive_visits(spark, data_dir))


# ------------------------------------------------------------ whole jobs


# ------------------------------------------------------------ incremental

def _deliveries(lines: DataFrame) -> list[DataFrame]:
    """The log lines in deliveries of four release years each, newest first; the first comes again."""
    release_year = F.regexp_extract("source_file", r"(\d{4})", 1)
    years = [r[0] for r in lines.select(release_year.alias("y")).distinct().orderBy(F.desc("y")).collect()]
    batches = [years[i : i + 4] for i in range(0, len(years), 4)]
    return [lines.where(release_year.isin(*batch)) for batch in batches + batches[:1]]


def update_archive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the released log files to the cleansed archive, the first delivery twice,
    and returns the monthly report, which is brought up to date after each delivery."""
    base = run_folder(spark, "archive")
    A.start_archive(spark, archive_visits(spark, data_dir), base)
    for delivered in _deliveries(log_lines(spark, data_dir)):
        A.add_release(spark, delivered, base)
    return A.monthly_report(spark, base)


# ------------------------------------------------------------- streaming
