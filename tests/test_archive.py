"""Repeated releases, the growing archive, match confidence and estimated tours.

All names and lines here are made up for the tests.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tests.handmade import log_line
from visitlog.operators import cleanse, undescribed, visits, xref
from visitlog.plans import archive, queries
from visitlog.schema import VISIT_COLUMNS

VISITS = "line_id long, " + ", ".join(f"{c} string" for c in VISIT_COLUMNS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_middle_names_tell_contacts_from_namesakes(spark):
    contacts = ["Ann,J.,Li,555-0100", "ANN,k,LI,555-0101", "Bo,,Ng,555-0102", "Cy,Q,Ode,555-0103"]
    seen = [("li", "ann", m) for m in ("j", "kim", "x", "")] + [("ng", "bo", "j"), ("else", "who", "j")]
    table = spark.createDataFrame([(i, *v, "", "", "", "") for i, v in enumerate(seen)], VISITS)
    found = xref.contact_match_confidence(spark.createDataFrame([(c,) for c in contacts], "line string"), table)
    assert _rows(found) == [("[li, ann]", 2, 1, 1), ("[ng, bo]", 0, 0, 1)]


def test_undescribed_tours_are_estimated_from_other_visits(spark, sf001):
    def estimates(rows):
        table = spark.createDataFrame([(i, str(i), "a", "", "", who, "", what) for i, (who, what) in enumerate(rows)], VISITS)
        return {r.line_id: (r.is_tour, r.p_tour) for r in undescribed.estimate_undescribed_tours(table).collect()}

    found = estimates([("office", "tour")] * 20 + [("staff", "lunch")] * 20 + [("office", ""), ("staff", "")])
    assert found[40][0] is None and found[40][1] > 0.8 and found[41][1] < 0.2
    # A visit's own description has no say in its estimate.
    one, other = (estimates([("office", what), ("office", "tour"), ("staff", "lunch")])[0][1] for what in ("tour", "lunch"))
    assert one == other
    assert estimates([("office", "")]) == {0: (None, None)}

    table = queries.archive_visits(spark, sf001)
    known = undescribed.estimate_undescribed_tours(table).where("is_tour IS NOT NULL")
    loss = -F.log(F.when(F.col("is_tour"), F.col("p_tour")).otherwise(1 - F.col("p_tour")))
    share = known.agg(F.avg(F.col("is_tour").cast("double"))).first()[0]
    plain = -F.log(F.when(F.col("is_tour"), F.lit(share)).otherwise(F.lit(1 - share)))
    measured = known.agg(F.avg(loss), F.avg(plain), F.min("p_tour"), F.max("p_tour")).first()
    assert measured[0] <= 0.9 * measured[1]
    assert 0 < measured[2] and measured[3] < 1


def test_archive_report_equals_one_count_over_everything(spark, sf0001, out_dir):
    begun, lines = queries.archive_visits(spark, sf0001), queries.log_lines(spark, sf0001)
    early = F.col("source_file") < "visitor_records_2013"
    base = os.path.join(out_dir, "archive")
    archive.start_archive(spark, begun, base)
    for delivered in (lines.where(~early), lines.where(early), lines.where(~early)):
        archive.add_release(spark, delivered, base)
    both = begun.withColumn("added", F.lit(0)).unionByName(cleanse.cleanse_visit_log(lines).withColumn("added", F.lit(1)))
    expected = visits.with_year_month(both).groupBy("year_month").agg(
        F.count_if(F.col("added") == 0),
        F.sum("added"),
        F.count_if(F.col("description").contains("tour")),
        *[F.count_if((F.col("visitee_last") == host) | (F.col("visitee_first") == host)) for host in ("potus", "flotus")],
    )
    assert _rows(archive.monthly_report(spark, base)) == _rows(expected)
