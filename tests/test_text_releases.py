"""Loading text releases from folders, and rules for months with many digits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from visitlog.functions.dates import season
from visitlog.operators.xref import match_contacts


def _line(last: str) -> str:
    fields = [""] * 28
    fields[0], fields[1], fields[11], fields[27] = last, "Ann", "3/1/2010 9:00", "5/1/2010"
    return ",".join(fields)


def test_months_may_have_any_number_of_digits(spark):
    dates = spark.createDataFrame([("0000000003/01/2010",), ("+12/01/2010",), ("99999999999/01/2010",)], "d string")
    assert [r[0] for r in dates.select(season("d")).collect()] == ["Spring", "Winter", "<unknown>"]


def test_contacts_are_the_side_that_can_be_broadcast(spark):
    contacts = spark.createDataFrame([("[able, ann]",), ("[cole, cy]",)], "person string")
    visits = spark.createDataFrame([("able", "ann"), ("able", "ann"), ("baker", "bo")], "visitor_last string, visitor_first string")
    matches = match_contacts(F.broadcast(contacts), visits)
    assert [r.person for r in matches.collect()] == ["[able, ann]"]
    plan = matches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftSemi") > plan.index("Aggregate")
