"""Column expressions for visit dates kept as text.

Visit dates are free-form text in the raw logs. Cleansing pads them into the
``MM/DD/YYYY`` shape without any calendar check, so impossible dates such as
``13/45/2010`` or ``02/30/2011`` survive and later reports group on the text.
None of this goes through ``DateType``, which could not hold such values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlog.functions.text import _col, split_fields

MISSING_DATE = "00/00/0000"

# Seasons by month number; every other month, or a month that is not a number,
# is "<unknown>".
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}
UNKNOWN_SEASON = "<unknown>"


def _pad_month_day(part: Column) -> Column:
    n = F.length(part)
    return (
        F.when(n == 1, F.concat(F.lit("0"), part))
        .when(n == 2, part)
        .otherwise(F.lit("00"))
    )


def _pad_year(part: Column) -> Column:
    n = F.length(part)
    return (
        F.when(n == 2, F.concat(F.lit("20"), part))
        .when(n == 4, part)
        .otherwise(F.lit("0000"))
    )


def normalize_date(raw: Column | str) -> Column:
    """Rewrite free-form date text as ``MM/DD/YYYY`` by padding its parts.

    Only the text before the first space counts; it is cut at every ``/``
    with trailing empty parts dropped. Anything but three parts gives
    ``00/00/0000``. Month and day: one character gets a leading ``0``, two
    are kept, other lengths give ``00``. Year: two characters get the prefix
    ``20``, four are kept, other lengths give ``0000``. Parts fail on their
    own, and the result is a fixed point: normalizing again changes nothing.
    """
    head = F.substring_index(_col(raw), " ", 1)
    parts = split_fields(head, "/")
    month, day, year = (F.get(parts, i) for i in range(3))
    return F.when(
        F.size(parts) == 3,
        F.concat(_pad_month_day(month), F.lit("/"), _pad_month_day(day), F.lit("/"), _pad_year(year)),
    ).otherwise(F.lit(MISSING_DATE))


def date_part(date_text: Column | str, index: int) -> Column:
    """Part ``index`` (1-based) of the date cut at ``/``; empty when missing."""
    return F.split_part(_col(date_text), F.lit("/"), F.lit(index))


def year_month(date_text: Column | str) -> Column:
    """``YYYY_MM`` from the third and first ``/`` parts, with no validation."""
    return F.concat(date_part(date_text, 3), F.lit("_"), date_part(date_text, 1))


def month_number(date_text: Column | str) -> Column:
    """The text before the first ``/`` read as a signed decimal integer, else null."""
    text = F.substring_index(_col(date_text), "/", 1)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def season(date_text: Column | str) -> Column:
    """Season of the month in the date text; ``<unknown>`` for anything else."""
    month = month_number(date_text)
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_SEASON))


def date_class(date_text: Column | str) -> Column:
    """How usable a normalized date is: missing, partial, valid or invalid.

    ``valid`` means all three parts are digits and name a real day of the
    proleptic Gregorian calendar; the check is plain arithmetic.
    """
    d = _col(date_text)
    mm, dd, yyyy = date_part(d, 1), date_part(d, 2), date_part(d, 3)
    digits = d.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$")
    m, day, y = mm.try_cast("int"), dd.try_cast("int"), yyyy.try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
    )
    real = digits & m.between(1, 12) & (day >= 1) & (day <= month_days)
    return (
        F.when(d == F.lit(MISSING_DATE), F.lit("missing"))
        .when((mm == "00") | (dd == "00") | (yyyy == "0000"), F.lit("partial"))
        .when(F.coalesce(real, F.lit(False)), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
