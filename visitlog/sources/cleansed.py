"""Reading archived cleansed visits back into the seven visit columns.

Archived lines hold the seven fields joined by ``", "``. Reloading cuts them
at every comma, drops trailing empty pieces and trims each piece; there is no
lower-casing and no filtering. A line with fewer than seven fields stops the
job with an error naming that line rather than yielding wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions.text import field, jvm_trim, split_fields
from visitlog.schema import VISIT_COLUMNS
from visitlog.sources.tables import read_text_lines

_PIECES = "_pieces"


def parse_cleansed_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep`` columns plus the seven visit columns parsed from cleansed text."""
    staged = lines.select(*keep, text_col, F.explode(F.array(split_fields(F.col(text_col), ","))).alias(_PIECES))
    width = len(VISIT_COLUMNS)
    where = ", ".join(keep) if keep else "text"
    who = F.concat_ws(", ", *[F.col(k).cast("string") for k in keep]) if keep else F.col(text_col)
    message = F.concat(
        F.lit(f"cleansed visit line ({where}) "),
        who,
        F.lit(f" has fewer than {width} fields: "),
        F.col(text_col),
    )
    guarded = staged.where(
        F.when(F.size(_PIECES) < width, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    )
    return guarded.select(*keep, *[jvm_trim(field(_PIECES, i)).alias(name) for i, name in enumerate(VISIT_COLUMNS)])


def read_cleansed_visits(cleansed_lines: DataFrame) -> DataFrame:
    """Visits ``(line_id, seven columns)`` from an archive of ``(line_id, line)``."""
    return parse_cleansed_lines(cleansed_lines, "line", ("line_id",))


def read_cleansed_text(spark: SparkSession, path: str) -> DataFrame:
    """Visits from cleansed text files under ``path``, as written by the cleansing job.

    Text files carry no line ids, so ``source_file`` names each visit's file.
    """
    return parse_cleansed_lines(read_text_lines(spark, path), "value", ("source_file",))
