"""Forecast of monthly tour visits, for planning tour staff.

The model is a least-squares linear trend over the month index plus a
seasonal offset per calendar month (the mean residual of that month). All
fitting is aggregation: the trend needs five sums over the monthly series and
the seasonal offsets one group-by with at most twelve groups, so the cost is
one pass over the visits plus work on a series of a few hundred months. Only
months whose key is a real calendar month (year 1900-2199, month 01-12)
inform the model; impossible dates are counted by the tour reports but say
nothing about when tours happen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.functions.dates import year_month
from visitlog.operators.visits import is_tour


#: A stretch of months with a smaller share of all tours comes from mistyped dates.
STRAY_SHARE = 0.01


def monthly_tour_series(visits: DataFrame) -> DataFrame:
    """``(t, year, month, n)``: tour visits per real calendar month, t = 12*year + month - 1."""
    keyed = visits.where(is_tour()).select(year_month("visit_date").alias("ym"))
    valid = keyed.where(F.col("ym").rlike(r"^(19|20|21)[0-9]{2}_(0[1-9]|1[0-2])$"))
    counts = valid.groupBy("ym").agg(F.count(F.lit(1)).alias("n"))
    year = F.substring("ym", 1, 4).cast("int")
    month = F.substring("ym", 6, 2).cast("int")
    return counts.select((year * 12 + month - 1).alias("t"), year.alias("year"), month.alias("month"), "n")


def main_span(series: DataFrame) -> DataFrame:
    """``(t0, t1)``: the first and last month of the history, without stray dates.

    Mistyped dates put a few tours decades away. A gap of more than a year ends a
    stretch, and stretches with under ``STRAY_SHARE`` of all tours are left out at both
    ends. Tours that pause and go on keep their whole history. There is one row for
    each month, so the ordering over all of them is small whatever the number of visits.
    """
    ordered = Window.orderBy("t")
    gap = F.coalesce((F.col("t") - F.lag("t").over(ordered) > 12).cast("int"), F.lit(0))
    stretches = series.select("t", "n", gap.alias("gap")).select("t", "n", F.sum("gap").over(ordered).alias("stretch"))
    sizes = stretches.groupBy("stretch").agg(F.sum("n").alias("n"), F.min("t").alias("t0"), F.max("t").alias("t1"))
    shares = sizes.select("t0", "t1", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    return shares.where(F.col("share") >= STRAY_SHARE).agg(F.min("t0").alias("t0"), F.max("t1").alias("t1")).where("t0 IS NOT NULL")


def forecast_monthly_tour_visits(visits: DataFrame, horizon: int = 12, until: str | None = None) -> DataFrame:
    """``(year_month, forecast, trend, seasonal)`` for the ``horizon`` months after the last one seen.

    Months without tours inside the observed span count as 0 in the fit.
    ``until`` (``YYYY_MM``) fits on the months up to and including it only,
    which is how the forecast is checked against months held out.
    ``forecast`` is never below 0.
    """
    series = monthly_tour_series(visits)
    if until is not None:
        year, month = (int(x) for x in until.split("_"))
        series = series.where(F.col("t") <= year * 12 + month - 1)
    span = main_span(series)
    months = span.select(F.explode(F.sequence("t0", "t1")).alias("t"))
    filled = months.join(series.select("t", "n"), "t", "left").select(
        "t", ((F.col("t") % 12) + 1).alias("month"), F.coalesce("n", F.lit(0)).cast("double").alias("y")
    )
    sums = filled.agg(
        F.count(F.lit(1)).cast("double").alias("k"),
        F.sum("t").cast("double").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t").cast("double") * F.col("y")).alias("sty"),
        F.sum(F.col("t").cast("double") * F.col("t")).alias("stt"),
        F.max("t").alias("t_last"),
    )
    denom = F.col("k") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("k") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    model = sums.select(
        "t_last",
        slope.alias("b"),
        ((F.col("sy") - slope * F.col("st")) / F.col("k")).alias("a"),
    )
    return _forecast_rows(filled, model, horizon)


def _forecast_rows(filled: DataFrame, model: DataFrame, horizon: int) -> DataFrame:
    # The one-row model is spread over the twelve calendar months, so both
    # the observed months (for the seasonal residuals) and the future months
    # pick up the coefficients through an equi-join on a key with at most
    # twelve values.
    per_month_coef = model.select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "a", "b", "t_last")
    observed = filled.join(per_month_coef, "month")
    seasonal = observed.groupBy("month").agg(
        F.avg(F.col("y") - (F.col("a") + F.col("b") * F.col("t"))).alias("seasonal")
    )
    future = per_month_coef.select(
        "month", "a", "b", F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)).alias("t")
    ).where(((F.col("t") % 12) + 1) == F.col("month"))
    rows = future.join(seasonal, "month", "left")
    trend = F.col("a") + F.col("b") * F.col("t")
    season_part = F.coalesce("seasonal", F.lit(0.0))
    year = F.floor(F.col("t") / 12).cast("int")
    label = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("_"), F.lpad(F.col("month").cast("string"), 2, "0"))
    return rows.select(
        label.alias("year_month"),
        F.greatest(trend + season_part, F.lit(0.0)).alias("forecast"),
        trend.alias("trend"),
        season_part.alias("seasonal"),
    )
