"""Physical plans: no Python in SQL-only queries, one split per line, pruned scans."""

from __future__ import annotations

import pytest

from visitlog.plans import queries

PLAIN_QUERIES = [
    "tour_season_entry",
    "cleanse_counts",
    "freq_visitee",
    "visitor_summary",
    "match_contacts",
    "fuzzy_contact_matches",
    "top_visitees_by_year",
    "distinct_visitors_by_year_month",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_line_is_split_once(spark, sf0001):
    optimized = queries.log_visits(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(rtrim(coalesce(lower(line") == 1


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(queries.tour_season_entry(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_visitees_limit_before_shuffle(spark, sf0001):
    plan = _plan(queries.top_visitees_by_year(spark, sf0001))
    assert "WindowGroupLimit" in plan
