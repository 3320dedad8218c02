"""Cleansing, date, key and report rules on small hand-written inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import handmade as H
from visitlog.functions.dates import normalize_date, season
from visitlog.functions.numeric import percent_float32_text
from visitlog.functions.text import tokenize, utf16_length
from visitlog.operators import cleanse as C
from visitlog.operators import stats as S
from visitlog.operators import xref as X
from visitlog.operators.ordering import preview
from visitlog.sources.cleansed import read_cleansed_visits


@pytest.fixture()
def log_lines(spark):
    rows = [(i, "made_up.csv", line) for i, line in enumerate(H.LOG_LINES)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line string")


@pytest.fixture()
def visits(log_lines):
    return C.cleanse_visit_log(log_lines)


def _lines(df, col="line"):
    return [r[0] for r in df.select(col).collect()]


def _file_lines(folder):
    """Lines of a written text output, reading its part files in name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_null_line_is_rejected(spark):
    lines = spark.createDataFrame([(1, "f", None)], "line_id long, source_file string, line string")
    assert C.cleanse_visit_log(lines).count() == 0
    assert [r.reason for r in C.rejected_log_lines(lines).collect()] == ["width"]


def test_counts_and_rejections(log_lines):
    counts = C.cleanse_counts(log_lines).first()
    assert (counts.raw_count, counts.cleansed_count) == (15, 8)
    rejected = {r.line_id: r.reason for r in C.rejected_log_lines(log_lines).collect()}
    assert rejected == {0: "header", 9: "width", 10: "width", 11: "no_last_name", 12: "no_first_name", 13: "width", 14: "width"}


def test_tokenizer_edge_cases(spark):
    # Made-up lines: a trailing space field, a line of commas, an empty line,
    # a tab-padded field and a no-break space that must survive trimming.
    df = spark.createDataFrame([("a, ,",), (",,,",), ("",), ("\tB ,c",), (" x,İ",)], "line string")
    got = [r[0] for r in df.select(tokenize("line")).collect()]
    assert got == [["a", ""], [], [""], ["b", "c"], [" x", "i̇"]]


def test_utf16_length(spark):
    df = spark.createDataFrame([("a\U00020000",), ("",), ("é",)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [3, 0, 1]


@pytest.mark.parametrize("raw,normalized,expected_season", H.DATES)
def test_dates(spark, raw, normalized, expected_season):
    df = spark.createDataFrame([(raw,)], "d string")
    row = df.select(normalize_date("d").alias("n")).select("n", season("n").alias("s"), normalize_date("n").alias("again")).first()
    assert (row.n, row.s) == (normalized, expected_season)
    assert row.again == normalized


def test_float32_percentage_text(spark):
    df = spark.createDataFrame([(1, 3), (3, 4), (0, 0), (16_777_217, 33_554_435)], "t long, n long")
    got = [r[0] for r in df.select(percent_float32_text("t", "n")).collect()]
    assert got[:3] == ["33.333336", "75.0", "NaN"]
    import numpy as np

    expected = np.float32(np.float32(16_777_217) / np.float32(33_554_435)) * np.float32(100)
    assert np.float32(float(got[3])) == expected


def test_short_cleansed_line_fails(spark):
    df = spark.createDataFrame([(7, "a, b, c")], "line_id long, line string")
    with pytest.raises(Exception, match="fewer than 7 fields"):
        read_cleansed_visits(df).collect()


def test_contacts_and_matches(spark, visits):
    rows = [(i, "made_up.csv", line) for i, (line, _) in enumerate(H.CONTACTS)]
    lines = spark.createDataFrame(rows, "line_id long, list_name string, line string")
    contacts = X.cleanse_contacts(lines)
    expected = {i: key for i, (_, key) in enumerate(H.CONTACTS) if key}
    assert {r.line_id: r.person for r in contacts.collect()} == expected
    matches = sorted(r.person for r in X.match_contacts(contacts, visits).collect())
    assert matches == H.MATCHES
    counts = X.xref_counts(contacts, visits).first()
    assert (counts.contact_count, counts.visit_count, counts.match_count) == (5, 8, 3)
    never = {r.person for r in X.contacts_never_visited(contacts, visits).collect()}
    assert never == {"[nobody, zed]"}


def test_row_steps_match_hand_results(spark):
    good = H.log_line({0: " Able ", 1: "Ann", 2: "J", 11: "3/1/10 9:00", 19: "POTUS", 26: "Tour", 27: "x"})
    lines = [good, good + ",,", good + ",y", H.log_line({0: "NAMELAST", 1: "F", 27: "x"}), H.log_line({0: "Baker", 1: " ", 27: "x"}), ",,,", ""]
    tokens = C.tokenize_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
    first = ["able", "ann", "j", *[""] * 8, "3/1/10 9:00", *[""] * 7, "potus", *[""] * 6, "tour", "x"]
    by_id = {r.line_id: r.fields for r in tokens.collect()}
    assert (by_id[0], by_id[1], by_id[2], by_id[5], by_id[6]) == (first, first, [*first, "y"], [], [""])

    def kept(rows):
        return sorted(r.line_id for r in rows.collect())

    assert kept(C.keep_complete_records(tokens)) == [0, 1, 3, 4]
    assert kept(C.drop_header_rows(tokens)) == [0, 1, 2, 4, 5, 6]
    assert kept(C.require_names(tokens)) == [0, 1, 2, 3]
    visits = C.project_visit_fields(tokens).where("line_id = 0")
    assert tuple(visits.first()) == (0, "able", "ann", "j", "3/1/10 9:00", "potus", "", "tour")
    assert C.normalize_visit_dates(visits).first().visit_date == "03/01/2010"
    assert visits._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert kept(preview(tokens.orderBy(F.rand(1)), n=3)) == [0, 1, 2]
