"""Column expressions shared by the operators: text, dates and shares."""

from visitlog.functions.dates import (
    MISSING_DATE,
    UNKNOWN_SEASON,
    date_class,
    month_number,
    normalize_date,
    season,
    year_month,
)
from visitlog.functions.numeric import percent, percent_float32_text
from visitlog.functions.text import (
    TRIM_CHARS,
    field,
    jvm_trim,
    no_nulls,
    person_key,
    split_fields,
    tokenize,
    utf16_length,
)

__all__ = [
    "MISSING_DATE",
    "TRIM_CHARS",
    "UNKNOWN_SEASON",
    "date_class",
    "field",
    "jvm_trim",
    "month_number",
    "no_nulls",
    "normalize_date",
    "percent",
    "percent_float32_text",
    "person_key",
    "season",
    "split_fields",
    "tokenize",
    "utf16_length",
    "year_month",
]
