"""Names, positions and fixed schemas of the visitor-log tables.

Nothing is inferred: every reader states its schema, and headers inside the
data are dropped by rule, not by a reader option.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A raw log record has 28 comma-separated fields; seven of them are kept.
LOG_WIDTH = 28
HEADER_MARKER = "namelast"

# Raw field position of each kept visit column, counting from 0.
VISIT_POSITIONS = {
    "visitor_last": 0,
    "visitor_first": 1,
    "visitor_middle": 2,
    "visit_date": 11,
    "visitee_last": 19,
    "visitee_first": 20,
    "description": 26,
}
VISIT_COLUMNS = list(VISIT_POSITIONS)

# The five fields whose lengths are profiled after cleansing.
LENGTH_FIELDS = ["visitor_last", "visitor_first", "visitee_last", "visitee_first", "description"]

# Contact lists: first name, middle initial, last name, then optional fields.
CONTACT_MIN_FIELDS = 4
CONTACT_HEADER_MARKER = "first name"
CONTACT_FIRST, CONTACT_MIDDLE, CONTACT_LAST = 0, 1, 2

# Hosts of interest and the tour keyword.
POTUS = "potus"
FLOTUS = "flotus"
TOUR_KEYWORD = "tour"

# Labels of the three one-value reports.
POTUS_LABEL = "POTUS"
FLOTUS_LABEL = "FLOTUS"
TOUR_PCT_LABEL = "Percent of visitors on a tour"

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
        # Arrival times are stored as wall-clock values without a zone.
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

CLEANSED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CONTACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

VISITS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in VISIT_COLUMNS]
)

# Table file names inside a data folder.
LOG_TABLE = "visit_log_lines"
CLEANSED_TABLE = "cleansed_visit_lines"
CONTACT_TABLE = "contact_lines"
