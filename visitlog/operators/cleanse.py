"""Cleansing of raw visitor-log lines into seven-field visits.

A raw line is kept when, after tokenizing, it has exactly 28 fields, its first
field is not the header marker and both visitor names are non-empty. The kept
line becomes one visit row; repeated lines stay repeated. Every rule is a
built-in expression, so cleansing is one narrow, pipelined stage with no
shuffle, whatever the input size.

The untrimmed pieces of a line are computed once and only the fields that are
tested or kept are trimmed. Pushing the filter below that projection would
copy the split into every predicate, so the pieces pass through a one-row
generator, which the optimizer does not look through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlog.functions.dates import normalize_date
from visitlog.functions.text import field, jvm_trim, split_fields, tokenize
from visitlog.schema import HEADER_MARKER, LOG_WIDTH, VISIT_COLUMNS, VISIT_POSITIONS

_PIECES = "_pieces"


def tokenize_lines(lines: DataFrame, text_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per line with its ``fields``: lower-cased, cut, trimmed.

    Trailing empty fields are dropped before trimming, so a last field of one
    space survives as ``''``; an empty line gives ``['']`` and a line of only
    commas gives ``[]``. The tokens pass through a one-row generator, so later filters
    and projections read them instead of cutting the line again.
    """
    return lines.select(*keep, F.explode(F.array(tokenize(text_col))).alias("fields"))


def keep_complete_records(tokens: DataFrame, width: int = LOG_WIDTH, fields_col: str = "fields") -> DataFrame:
    """Rows whose token list has exactly ``width`` fields."""
    return tokens.where(F.size(fields_col) == width)


def drop_header_rows(tokens: DataFrame, marker: str = HEADER_MARKER, fields_col: str = "fields") -> DataFrame:
    """Drop rows whose first field equals ``marker``, wherever they occur."""
    first = field(fields_col, 0)
    return tokens.where(first.isNull() | (first != F.lit(marker)))


def require_names(tokens: DataFrame, positions: Sequence[int] = (0, 1), fields_col: str = "fields") -> DataFrame:
    """Keep rows whose fields at ``positions`` all exist and are non-empty."""
    cond = F.lit(True)
    for pos in positions:
        cond = cond & F.coalesce(jvm_trim(field(fields_col, pos)) != F.lit(""), F.lit(False))
    return tokens.where(cond)


def project_visit_fields(tokens: DataFrame, fields_col: str = "fields", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The seven visit columns picked from 28-field records, date still raw."""
    complete = keep_complete_records(tokens, fields_col=fields_col)
    return complete.select(
        *keep, *[field(fields_col, pos).alias(name) for name, pos in VISIT_POSITIONS.items()]
    )


def normalize_visit_dates(visits: DataFrame, date_col: str = "visit_date") -> DataFrame:
    """Replace ``date_col`` by its ``MM/DD/YYYY`` normalization; no row is dropped."""
    return visits.withColumn(date_col, normalize_date(date_col))


def _pieces(lines: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """Lines with their untrimmed, lower-cased pieces, computed exactly once."""
    pieces = split_fields(F.lower(F.col(text_col)), ",")
    return lines.select(*keep, F.explode(F.array(pieces)).alias(_PIECES))


def _piece(pos: int) -> Column:
    return jvm_trim(field(_PIECES, pos))


def _reject_reason(width: int = LOG_WIDTH, marker: str = HEADER_MARKER) -> Column:
    """The first cleansing rule a line fails, or null when it is kept."""
    first, second = _piece(0), _piece(1)
    return (
        F.when(F.size(_PIECES) != width, F.lit("width"))
        .when(first == F.lit(marker), F.lit("header"))
        .when(first == F.lit(""), F.lit("no_last_name"))
        .when(second == F.lit(""), F.lit("no_first_name"))
    )


def _visit_columns() -> list[Column]:
    cols = []
    for name, pos in VISIT_POSITIONS.items():
        value = _piece(pos)
        cols.append((normalize_date(value) if name == "visit_date" else value).alias(name))
    return cols


def classify_log_lines(lines: DataFrame, text_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Every line with ``field_count``, ``reason`` (null when kept) and the visit columns.

    This is the single definition of the cleansing rules; the cleansed
    visits, the quarantine report and the counts are all views of it.
    """
    staged = _pieces(lines, text_col, list(keep) + ([text_col] if text_col not in keep else []))
    return staged.select(
        *keep,
        F.size(_PIECES).alias("field_count"),
        _reject_reason().alias("reason"),
        *_visit_columns(),
    )


def cleanse_visit_log(lines: DataFrame, text_col: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Cleansed visits: ``keep`` columns plus the seven visit columns.

    Lines of the wrong width, header lines and lines without both visitor
    names are dropped; dates are normalized; repeats are kept.
    """
    staged = _pieces(lines, text_col, keep)
    return staged.where(_reject_reason().isNull()).select(*keep, *_visit_columns())


def cleansed_records(
    lines: DataFrame, text_col: str = "line", keep: Sequence[str] = ("line_id",), more: Mapping[str, int] | None = None
) -> DataFrame:
    """Cleansed visits with ``record``, a digest of all trimmed fields but the last.

    No field holds a comma, so the joined fields are unambiguous. ``more`` names
    further fields to keep, with their positions.
    """
    staged = _pieces(lines, text_col, keep).where(_reject_reason().isNull())
    fields = F.transform(F.slice(_PIECES, 1, LOG_WIDTH - 1), jvm_trim)
    extra = [_piece(position).alias(name) for name, position in (more or {}).items()]
    return staged.select(*keep, F.sha2(F.array_join(fields, ","), 256).alias("record"), *_visit_columns(), *extra)


def rejected_log_lines(
    lines: DataFrame, text_col: str = "line", keep: Sequence[str] = ("line_id", "source_file")
) -> DataFrame:
    """Every dropped line with its field count and the first rule it fails."""
    staged = _pieces(lines, text_col, list(keep) + [text_col])
    return staged.select(
        *keep, text_col, F.size(_PIECES).alias("field_count"), _reject_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def raw_width_profile(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Histogram ``(field_count, n)`` of fields per raw line, before trimming."""
    counts = lines.select(F.size(split_fields(F.col(text_col), ",")).alias("field_count"))
    return counts.groupBy("field_count").agg(F.count(F.lit(1)).alias("n"))


def cleanse_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row: raw lines, and visits kept by cleansing, in a single pass."""
    staged = _pieces(lines, text_col, [])
    return staged.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(_reject_reason().isNull()).alias("cleansed_count"),
    )


REJECT_REASONS = ["width", "header", "no_last_name", "no_first_name"]


def rejection_reasons_by_file(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Per release file: lines, kept lines, and lines rejected for each reason.

    A release with many rejections of one kind points at a broken export
    (cut lines, stray headers, missing names) that should be fixed upstream.
    """
    classified = classify_log_lines(lines, text_col, ("source_file",))
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS],
    )
