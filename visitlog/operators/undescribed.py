"""Estimate which visits without a description were tours.

Tours are recognised by their description, which about a third of all visits
lack. Who was visited tells much of it: some offices receive hardly anything but
tours. The estimate is the share of tours among the described visits to the same
visitee, drawn towards the overall share where there are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.operators.visits import is_tour
from visitlog.schema import VISIT_COLUMNS

#: The overall share counts as much as this many visits to the same visitee.
PRIOR_VISITS = 5.0


def estimate_undescribed_tours(visits: DataFrame) -> DataFrame:
    """``line_id``, ``is_tour`` (null without a description) and ``p_tour`` for every visit.

    A described visit is estimated from other visits only: those that agree
    with it in all seven columns are taken out of every count first. Without any
    described visit ``p_tour`` is null.
    """
    described = visits.where("description <> ''")
    alike = described.groupBy(*VISIT_COLUMNS).agg(F.count(F.lit(1)).alias("n_alike"))
    tours = F.sum(F.when(is_tour(), F.col("n_alike")).otherwise(0))
    visitee = ["visitee_last", "visitee_first"]
    by_visitee = alike.groupBy(*visitee).agg(F.sum("n_alike").alias("n"), tours.alias("tours"))
    total = by_visitee.agg(F.sum("n").alias("n"), F.sum("tours").alias("tours")).first()

    label = F.when(F.col("description") != "", is_tour())
    joined = visits.join(alike, list(VISIT_COLUMNS), "left").join(by_visitee, visitee, "left")
    own = F.coalesce("n_alike", F.lit(0))
    own_tours = F.when(label, own).otherwise(0)
    overall = (F.lit(total["tours"]) - own_tours + 1) / (F.lit(total["n"]) - own + 2)
    n, hits = (F.coalesce(c, F.lit(0)) for c in ("n", "tours"))
    estimate = (hits - own_tours + PRIOR_VISITS * overall) / (n - own + PRIOR_VISITS)
    return joined.select("line_id", label.alias("is_tour"), estimate.cast("double").alias("p_tour"))


def tour_share(estimates: DataFrame) -> DataFrame:
    """One row: visits, and the share of tours with and without the undescribed visits."""
    known = F.col("is_tour").cast("double")
    return estimates.agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(known).alias("described_share"),
        F.avg(F.coalesce(known, "p_tour")).alias("estimated_share"),
    )
