"""Reference SQL for the named queries, written for DuckDB.

Each constant states, in plain SQL over the three input tables registered as
views under their own names, what one query of ``visitlog.plans.queries``
returns. The statements are written independently of the Spark code (list
indexes are 1-based here, and DuckDB's string functions differ from the JVM
rules in ways spelled out in the shared pieces below), so agreement between
the two is a real check of the cleansing and reporting rules.

DuckDB lower-cases ``İ`` to a plain ``i`` whereas the JVM rule gives ``i``
followed by U+0307, so the statements map that letter first.
"""

from __future__ import annotations

# Trims U+0000..U+0020 at both ends, as a JVM String.trim does.
_TRIM_RE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, {_TRIM_RE}, '', 'g')"


def _split(expr: str, sep: str = ",") -> str:
    """Cut at every separator, dropping trailing empty pieces (JVM split)."""
    return (
        f"(CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{sep}'), '{sep}') END)"
    )


def _lower(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def _pad2(e: str) -> str:
    return f"(CASE length({e}) WHEN 1 THEN '0' || {e} WHEN 2 THEN {e} ELSE '00' END)"


def _pad4(e: str) -> str:
    return f"(CASE length({e}) WHEN 2 THEN '20' || {e} WHEN 4 THEN {e} ELSE '0000' END)"


def _u16len(e: str) -> str:
    return f"CAST(length({e}) + length(regexp_replace({e}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)"


def _year_month(d: str) -> str:
    return f"(split_part({d}, '/', 3) || '_' || split_part({d}, '/', 1))"


def _season(d: str) -> str:
    m = f"split_part({d}, '/', 1)"
    mi = f"(CASE WHEN regexp_full_match({m}, '[+-]?[0-9]+') THEN TRY_CAST({m} AS INTEGER) END)"
    return (
        f"(CASE WHEN {mi} IN (3, 4, 5) THEN 'Spring' WHEN {mi} IN (6, 7, 8) THEN 'Summer' "
        f"WHEN {mi} IN (9, 10, 11) THEN 'Fall' WHEN {mi} IN (12, 1, 2) THEN 'Winter' ELSE '<unknown>' END)"
    )


def _person(last: str, first: str) -> str:
    return f"('[' || {last} || ', ' || {first} || ']')"


_VISITOR = _person("visitor_last", "visitor_first")
_VISITEE = _person("visitee_last", "visitee_first")
_TOUR = "contains(description, 'tour')"
_POTUS = "(visitee_last = 'potus' OR visitee_first = 'potus')"
_FLOTUS = "(visitee_last = 'flotus' OR visitee_first = 'flotus')"
_N = "CAST(count(*) AS BIGINT)"


def _count_if(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


# Raw log lines, tokenized and classified; kept lines become visits.
_RAW = f"""
raw_pieces AS (
  SELECT line_id, source_file, line, {_split(_lower('line'))} AS pieces FROM visit_log_lines
),
raw_fields AS (
  SELECT line_id, source_file, line, CAST(len(pieces) AS INTEGER) AS field_count,
         list_transform(pieces, lambda x: {_trim("x")}) AS f
  FROM raw_pieces
),
raw_class AS (
  SELECT *, CASE WHEN field_count <> 28 THEN 'width' WHEN f[1] = 'namelast' THEN 'header'
                 WHEN f[1] = '' THEN 'no_last_name' WHEN f[2] = '' THEN 'no_first_name' END AS reason
  FROM raw_fields
),
raw_kept AS (
  SELECT line_id, source_file, f, {_split("split_part(f[12], ' ', 1)", '/')} AS dp
  FROM raw_class WHERE reason IS NULL
),
log_visits AS (
  SELECT line_id, f[1] AS visitor_last, f[2] AS visitor_first, f[3] AS visitor_middle,
         CASE WHEN len(dp) = 3 THEN {_pad2('dp[1]')} || '/' || {_pad2('dp[2]')} || '/' || {_pad4('dp[3]')}
              ELSE '00/00/0000' END AS visit_date,
         f[20] AS visitee_last, f[21] AS visitee_first, f[27] AS description
  FROM raw_kept
)"""

# The cleansed archive, reloaded into seven columns.
_ARCHIVE = f"""
arch_fields AS (
  SELECT line_id, list_transform({_split('line')}, lambda x: {_trim("x")}) AS f FROM cleansed_visit_lines
),
visits AS (
  SELECT line_id, f[1] AS visitor_last, f[2] AS visitor_first, f[3] AS visitor_middle, f[4] AS visit_date,
         f[5] AS visitee_last, f[6] AS visitee_first, f[7] AS description
  FROM arch_fields
)"""

# Contact lines, cleansed into last and first names.
_CONTACTS = f"""
contact_pieces AS (
  SELECT line_id, list_name, list_transform({_split(_lower('line'))}, lambda x: {_trim("x")}) AS p FROM contact_lines
),
contact_rows AS (
  SELECT line_id, list_name,
         (len(p) >= 4 AND p[1] <> 'first name' AND p[1] <> '' AND p[3] <> '') AS kept,
         p[3] AS last, p[1] AS first
  FROM contact_pieces
),
contacts AS (
  SELECT line_id, list_name, last, first, {_person('last', 'first')} AS person FROM contact_rows WHERE kept
),
visitor_keys AS (SELECT DISTINCT {_VISITOR} AS person FROM visits),
matches AS (SELECT DISTINCT person FROM contacts WHERE person IN (SELECT person FROM visitor_keys))"""


# Public names for the shared pieces, for statements that feed other inputs in.
RAW_LOG_CTES = _RAW
ARCHIVE_CTES = _ARCHIVE
CONTACT_CTES = _CONTACTS


def season_sql(date_expr: str) -> str:
    """SQL for the season of a date text."""
    return _season(date_expr)


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


def _raw(body: str) -> str:
    return _with(_RAW) + body


def _arch(body: str) -> str:
    return _with(_ARCHIVE) + body


def _xref(body: str) -> str:
    return _with(_ARCHIVE, _CONTACTS) + body


def _freq(source: str, key: str, alias: str, where: str = "TRUE") -> str:
    return f"SELECT {key} AS {alias}, {_N} AS n FROM {source} WHERE {where} GROUP BY 1"


# ----------------------------------------------------------- raw log queries

READ_LOG_LINES_SQL = "SELECT line_id, source_file, line AS value FROM visit_log_lines"
TOKENIZE_LINES_SQL = _raw("SELECT line_id, f AS fields FROM raw_fields")
KEEP_COMPLETE_RECORDS_SQL = _raw("SELECT line_id, f AS fields FROM raw_fields WHERE len(f) = 28")
DROP_HEADER_ROWS_SQL = _raw("SELECT line_id, f AS fields FROM raw_fields WHERE f[1] IS NULL OR f[1] <> 'namelast'")
REQUIRE_NAMES_SQL = _raw(
    "SELECT line_id, f AS fields FROM raw_fields WHERE coalesce(f[1] <> '', FALSE) AND coalesce(f[2] <> '', FALSE)"
)
PROJECT_VISIT_FIELDS_SQL = _raw(
    "SELECT line_id, f[1] AS visitor_last, f[2] AS visitor_first, f[3] AS visitor_middle, f[12] AS visit_date, "
    "f[20] AS visitee_last, f[21] AS visitee_first, f[27] AS description FROM raw_fields WHERE len(f) = 28"
)
NORMALIZE_VISIT_DATES_SQL = _raw(
    "SELECT k.line_id, k.f[12] AS raw_date, v.visit_date FROM raw_kept k JOIN log_visits v USING (line_id)"
)
CLEANSE_VISIT_LOG_SQL = _raw("SELECT * FROM log_visits")
CLEANSE_COUNTS_SQL = _raw(f"SELECT {_N} AS raw_count, {_count_if('reason IS NULL')} AS cleansed_count FROM raw_class")
REJECTED_LOG_LINES_SQL = _raw(
    "SELECT line_id, source_file, line, field_count, reason FROM raw_class WHERE reason IS NOT NULL"
)
RAW_WIDTH_PROFILE_SQL = _raw(f"SELECT field_count, {_N} AS n FROM raw_fields GROUP BY 1")
PREVIEW_CLEANSED_SQL = _raw("SELECT * FROM log_visits ORDER BY line_id LIMIT 20")
WRITE_CLEANSED_TEXT_SQL = _raw(
    "SELECT line_id, concat_ws(', ', visitor_last, visitor_first, visitor_middle, visit_date, visitee_last, "
    "visitee_first, description) AS line FROM log_visits"
)
TOUR_SEASON_ENTRY_SQL = _raw(_freq("log_visits", _season("visit_date"), "season", _TOUR))

_LENGTH_FIELDS = ["visitor_last", "visitor_first", "visitee_last", "visitee_first", "description"]
LENGTH_PROFILE_ALL_SQL = _raw(
    " UNION ALL ".join(
        f"SELECT '{c}' AS field, {_u16len(c)} AS length, {_N} AS n FROM log_visits GROUP BY 2" for c in _LENGTH_FIELDS
    )
)
FREQ_LEN_VISITOR_LAST_SQL = _raw(_freq("log_visits", _u16len("visitor_last"), "length"))
FREQ_LEN_VISITOR_FIRST_SQL = _raw(_freq("log_visits", _u16len("visitor_first"), "length"))
FREQ_LEN_VISITEE_LAST_SQL = _raw(_freq("log_visits", _u16len("visitee_last"), "length"))
FREQ_LEN_VISITEE_FIRST_SQL = _raw(_freq("log_visits", _u16len("visitee_first"), "length"))
FREQ_LEN_DESCRIPTION_SQL = _raw(_freq("log_visits", _u16len("description"), "length"))

_DATE_CLASS = """CASE WHEN visit_date = '00/00/0000' THEN 'missing'
  WHEN split_part(visit_date, '/', 1) = '00' OR split_part(visit_date, '/', 2) = '00'
       OR split_part(visit_date, '/', 3) = '0000' THEN 'partial'
  WHEN regexp_full_match(visit_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       AND try_strptime(visit_date, '%m/%d/%Y') IS NOT NULL THEN 'valid'
  ELSE 'invalid' END"""
DATE_QUALITY_PROFILE_SQL = _raw(f"SELECT {_DATE_CLASS} AS date_class, {_N} AS n FROM log_visits GROUP BY 1")

# ------------------------------------------------------------ archive queries

READ_CLEANSED_VISITS_SQL = _arch("SELECT * FROM visits")
WITH_PERSON_KEY_SQL = _arch(f"SELECT line_id, {_VISITOR} AS visitor_person, {_VISITEE} AS visitee_person FROM visits")
VISITS_TO_HOST_SQL = _arch(f"SELECT * FROM visits WHERE {_POTUS}")
TOUR_VISITS_SQL = _arch(f"SELECT * FROM visits WHERE {_TOUR}")
WITH_YEAR_MONTH_SQL = _arch(f"SELECT line_id, visit_date, {_year_month('visit_date')} AS year_month FROM visits")
WITH_SEASON_SQL = _arch(f"SELECT line_id, visit_date, {_season('visit_date')} AS season FROM visits")

FREQ_DESCRIPTION_SQL = _arch(_freq("visits", "description", "description"))
FREQ_VISITEE_SQL = _arch(_freq("visits", _VISITEE, "person"))
COUNT_POTUS_SQL = _arch(f"SELECT 'POTUS' AS label, {_count_if(_POTUS)} AS n FROM visits")
COUNT_FLOTUS_SQL = _arch(f"SELECT 'FLOTUS' AS label, {_count_if(_FLOTUS)} AS n FROM visits")
FREQ_POTUS_VISITORS_SQL = _arch(_freq("visits", _VISITOR, "person", _POTUS))
FREQ_FLOTUS_VISITORS_SQL = _arch(_freq("visits", _VISITOR, "person", _FLOTUS))
PCT_VISITORS_ON_TOUR_SQL = _arch(
    f"SELECT {_count_if(_TOUR)} AS tour_visits, {_N} AS total_visits, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {_TOUR}) / count(*) END AS pct FROM visits"
)
FREQ_VISITORS_ON_TOUR_SQL = _arch(_freq("visits", _VISITOR, "person", _TOUR))
REPEAT_TOUR_VISITORS_SQL = _arch(
    f"SELECT * FROM ({_freq('visits', _VISITOR, 'person', _TOUR)}) WHERE n >= 2"
)
FREQ_TOUR_BY_YEAR_MONTH_SQL = _arch(_freq("visits", _year_month("visit_date"), "year_month", _TOUR))
FREQ_TOUR_BY_SEASON_SQL = _arch(_freq("visits", _season("visit_date"), "season", _TOUR))
VISITS_BY_YEAR_MONTH_SQL = _arch(_freq("visits", _year_month("visit_date"), "year_month"))
HOST_VISITS_BY_YEAR_MONTH_SQL = _arch(
    f"SELECT {_year_month('visit_date')} AS year_month, {_count_if(_POTUS)} AS potus_visits, "
    f"{_count_if(_FLOTUS)} AS flotus_visits FROM visits GROUP BY 1"
)


def _share(key: str, alias: str) -> str:
    return _arch(
        f"SELECT {key} AS {alias}, {_count_if(_TOUR)} AS tour_visits, {_N} AS total_visits, "
        f"100.0 * count(*) FILTER (WHERE {_TOUR}) / count(*) AS pct FROM visits GROUP BY 1"
    )


TOUR_SHARE_BY_YEAR_MONTH_SQL = _share(_year_month("visit_date"), "year_month")
TOUR_SHARE_BY_SEASON_SQL = _share(_season("visit_date"), "season")
VISITEE_BY_YEAR_MONTH_SQL = _arch(
    f"SELECT {_year_month('visit_date')} AS year_month, {_VISITEE} AS person, {_N} AS n FROM visits GROUP BY 1, 2"
)
VISITOR_VISITEE_PAIRS_SQL = _arch(f"SELECT {_VISITOR} AS visitor, {_VISITEE} AS visitee, {_N} AS n FROM visits GROUP BY 1, 2")
DISTINCT_VISITORS_BY_YEAR_MONTH_SQL = _arch(
    f"SELECT {_year_month('visit_date')} AS year_month, CAST(count(DISTINCT {_VISITOR}) AS BIGINT) AS visitors, "
    f"{_N} AS visits FROM visits GROUP BY 1"
)
TOP_VISITEES_BY_YEAR_SQL = _arch(
    f"""SELECT year, CAST(rank AS INTEGER) AS rank, person, n FROM (
  SELECT year, person, n, row_number() OVER (PARTITION BY year ORDER BY n DESC, person COLLATE "binary") AS rank
  FROM (SELECT split_part(visit_date, '/', 3) AS year, {_VISITEE} AS person, {_N} AS n FROM visits GROUP BY 1, 2)
) WHERE rank <= 10"""
)
VISITORS_OF_BOTH_HOSTS_SQL = _arch(
    f"SELECT * FROM (SELECT {_VISITOR} AS person, {_count_if(_POTUS)} AS potus_visits, "
    f"{_count_if(_FLOTUS)} AS flotus_visits FROM visits GROUP BY 1) WHERE potus_visits > 0 AND flotus_visits > 0"
)
VISITOR_SUMMARY_SQL = _arch(
    f"SELECT {_VISITOR} AS person, {_N} AS visits, {_count_if(_TOUR)} AS tour_visits, "
    f"{_count_if(_POTUS)} AS potus_visits, {_count_if(_FLOTUS)} AS flotus_visits FROM visits GROUP BY 1"
)

SORT_BY_KEY_SQL = _arch(
    f"""SELECT CAST(row_number() OVER (ORDER BY year_month COLLATE "binary") AS BIGINT) AS pos, year_month, n
FROM ({_freq('visits', _year_month('visit_date'), 'year_month', _TOUR)})"""
)
SORT_BY_COUNT_SQL = _arch(
    f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, person COLLATE "binary") AS BIGINT) AS pos, person, n
FROM ({_freq('visits', _VISITEE, 'person')})"""
)
WRITE_FREQUENCY_REPORT_SQL = _arch(
    f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, description COLLATE "binary") AS BIGINT) AS pos,
  '(' || description || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM ({_freq('visits', 'description', 'description')})"""
)
_PCT32 = (
    "CASE WHEN count(*) = 0 THEN 'NaN' ELSE CAST(CAST(CAST(count(*) FILTER (WHERE " + _TOUR + ") AS FLOAT) "
    "/ CAST(count(*) AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS VARCHAR) END"
)
WRITE_SCALAR_REPORT_SQL = _arch(
    f"""SELECT 'count_POTUS' AS report, '(POTUS,' || CAST({_count_if(_POTUS)} AS VARCHAR) || ')' AS line FROM visits
UNION ALL SELECT 'count_FLOTUS', '(FLOTUS,' || CAST({_count_if(_FLOTUS)} AS VARCHAR) || ')' FROM visits
UNION ALL SELECT 'pct_visitors_on_tour', '(Percent of visitors on a tour,' || {_PCT32} || ')' FROM visits"""
)


def _stats_rows(source: str) -> str:
    keyed = [
        ("freq_description", "description", "TRUE"),
        ("freq_visitee", _VISITEE, "TRUE"),
        ("freq_potus_visitors", _VISITOR, _POTUS),
        ("freq_flotus_visitors", _VISITOR, _FLOTUS),
        ("freq_visitors_on_tour", _VISITOR, _TOUR),
        ("freq_tour_by_year_month", _year_month("visit_date"), _TOUR),
        ("freq_tour_by_season", _season("visit_date"), _TOUR),
    ]
    parts = [
        f"SELECT '{name}' AS report, {key} AS key, {_N} AS n, CAST(NULL AS DOUBLE) AS pct "
        f"FROM {source} WHERE {cond} GROUP BY 2"
        for name, key, cond in keyed
    ]
    parts.append(f"SELECT 'count_potus', 'POTUS', {_count_if(_POTUS)}, CAST(NULL AS DOUBLE) FROM {source}")
    parts.append(f"SELECT 'count_flotus', 'FLOTUS', {_count_if(_FLOTUS)}, CAST(NULL AS DOUBLE) FROM {source}")
    parts.append(
        f"SELECT 'pct_visitors_on_tour', 'Percent of visitors on a tour', {_count_if(_TOUR)}, "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {_TOUR}) / count(*) END FROM {source}"
    )
    return "\nUNION ALL ".join(parts)


VISIT_STATISTICS_REPORTS_SQL = _arch(_stats_rows("visits"))

# ----------------------------------------------------------- cross-reference

CLEANSE_CONTACTS_SQL = _xref("SELECT line_id, person FROM contacts")
MATCH_CONTACTS_SQL = _xref("SELECT person FROM matches")
CONTACT_CROSS_REFERENCE_SQL = MATCH_CONTACTS_SQL
XREF_COUNTS_SQL = _xref(
    "SELECT (SELECT CAST(count(*) AS BIGINT) FROM contacts) AS contact_count, "
    "(SELECT CAST(count(*) AS BIGINT) FROM visits) AS visit_count, "
    "(SELECT CAST(count(*) AS BIGINT) FROM matches) AS match_count"
)
SORT_MATCHES_SQL = _xref(
    'SELECT CAST(row_number() OVER (ORDER BY person COLLATE "binary") AS BIGINT) AS pos, person FROM matches'
)
WRITE_MATCH_LIST_SQL = _xref(
    'SELECT CAST(row_number() OVER (ORDER BY person COLLATE "binary") AS BIGINT) AS pos, person AS line FROM matches '
    "UNION ALL SELECT 1, 'No contacts found among the visitors.' WHERE NOT EXISTS (SELECT 1 FROM matches)"
)
CONTACTS_NEVER_VISITED_SQL = _xref(
    "SELECT DISTINCT person FROM contacts WHERE person NOT IN (SELECT person FROM visitor_keys)"
)
CONTACT_VISIT_SUMMARY_SQL = _xref(
    f"SELECT {_VISITOR} AS person, {_N} AS visits, {_count_if(_TOUR)} AS tour_visits, "
    f"{_count_if(_POTUS)} AS potus_visits, {_count_if(_FLOTUS)} AS flotus_visits FROM visits "
    f"WHERE {_VISITOR} IN (SELECT person FROM matches) GROUP BY 1"
)
CONTACT_LIST_MATCH_SUMMARY_SQL = _xref(
    """SELECT r.list_name,
  CAST(count(c.person) AS BIGINT) AS contact_rows,
  CAST(count(DISTINCT c.person) AS BIGINT) AS distinct_people,
  CAST(count(DISTINCT CASE WHEN c.person IN (SELECT person FROM visitor_keys) THEN c.person END) AS BIGINT)
    AS matched_people
FROM contact_rows r LEFT JOIN contacts c USING (line_id)
GROUP BY r.list_name"""
)
FUZZY_CONTACT_MATCHES_SQL = _xref(
    f"""SELECT DISTINCT {_person('c.last', 'c.first')} AS contact_person, {_person('v.visitor_last', 'v.visitor_first')} AS visitor_person,
  v.n AS visits
FROM (SELECT DISTINCT last, first FROM contacts) c
JOIN (SELECT visitor_last, visitor_first, {_N} AS n FROM visits GROUP BY 1, 2) v ON c.last = v.visitor_last
WHERE levenshtein(c.first, v.visitor_first) = 1"""
)

# ----------------------------------------------------------- whole flow

REPORTS_FROM_RAW_LOG_SQL = (
    _with(_RAW, _CONTACTS.replace("FROM visits", "FROM log_visits"))
    + " UNION ALL ".join(
        f"SELECT 'freq_len_{c}' AS report, CAST({_u16len(c)} AS VARCHAR) AS key, {_N} AS n, "
        f"CAST(NULL AS DOUBLE) AS pct FROM log_visits GROUP BY 2"
        for c in _LENGTH_FIELDS
    )
    + "\nUNION ALL "
    + _stats_rows("log_visits")
    + "\nUNION ALL SELECT 'matches', person, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE) FROM matches"
)

# ------------------------------------------- streams and incremental loads
# Their final results, once every line has arrived, equal these batch results.

_CARRIED = "JOIN visit_log_lines l USING (line_id)"
_VISIT_COLS = "v.visitor_last, v.visitor_first, v.visitor_middle, v.visit_date, v.visitee_last, v.visitee_first, v.description"

STREAM_CLEANSE_LOG_SQL = _raw(
    f"SELECT v.line_id, l.source_file, l.arrived_at, {_VISIT_COLS} FROM log_visits v {_CARRIED}"
)
INCREMENTAL_CLEANSE_BY_FILE_SQL = _raw(f"SELECT v.line_id, l.source_file, {_VISIT_COLS} FROM log_visits v {_CARRIED}")
STREAM_TOUR_BY_YEAR_MONTH_SQL = _raw(_freq("log_visits", _year_month("visit_date"), "year_month", _TOUR))
STREAM_VISITEE_COUNTS_SQL = _raw(_freq("log_visits", _VISITEE, "person"))
STREAM_HOST_COUNTS_SQL = _raw(
    f"SELECT 'POTUS' AS label, {_count_if(_POTUS)} AS n FROM log_visits "
    f"UNION ALL SELECT 'FLOTUS', {_count_if(_FLOTUS)} FROM log_visits"
)
STREAM_NEW_CONTACT_MATCHES_SQL = (
    _with(_RAW, _CONTACTS.replace("FROM visits", "FROM log_visits"))
    + f"""SELECT person, first_arrived_at, CAST(min(line_id) AS BIGINT) AS first_line_id FROM (
  SELECT {_VISITOR} AS person, l.arrived_at, v.line_id,
         min(l.arrived_at) OVER (PARTITION BY {_VISITOR}) AS first_arrived_at
  FROM log_visits v {_CARRIED}
  WHERE {_VISITOR} IN (SELECT person FROM contacts)
) WHERE arrived_at = first_arrived_at GROUP BY person, first_arrived_at"""
)
STREAM_ARRIVALS_BY_DAY_SQL = _raw(
    f"SELECT CAST(l.arrived_at AS DATE) AS day, {_N} AS lines, {_count_if('c.reason IS NULL')} AS kept, "
    f"{_count_if('c.reason IS NOT NULL')} AS rejected FROM raw_class c JOIN visit_log_lines l USING (line_id) GROUP BY 1"
)

_REASON_COUNTS = ", ".join(
    _count_if("reason = '" + r + "'") + " AS " + r for r in ["width", "header", "no_last_name", "no_first_name"]
)
REJECTION_REASONS_BY_FILE_SQL = _raw(
    f"SELECT source_file, {_N} AS lines, {_count_if('reason IS NULL')} AS kept, {_REASON_COUNTS} "
    "FROM raw_class GROUP BY 1"
)
ARRIVAL_LAG_PROFILE_SQL = _raw(
    """SELECT CAST((year(l.arrived_at) * 12 + month(l.arrived_at))
              - (CAST(split_part(v.visit_date, '/', 3) AS INTEGER) * 12 + CAST(split_part(v.visit_date, '/', 1) AS INTEGER))
              AS INTEGER) AS lag_months,
       CAST(count(*) AS BIGINT) AS n
FROM log_visits v JOIN visit_log_lines l USING (line_id)
WHERE regexp_full_match(split_part(v.visit_date, '/', 1), '0[1-9]|1[0-2]')
  AND regexp_full_match(split_part(v.visit_date, '/', 3), '(19|20|21)[0-9]{2}')
GROUP BY 1"""
)

VISITOR_FIRST_LAST_VISIT_SQL = _arch(
    f"""SELECT {_VISITOR} AS person, min(d) AS first_visit, max(d) AS last_visit, {_N} AS dated_visits
FROM (SELECT *, CAST(try_strptime(visit_date, '%m/%d/%Y') AS DATE) AS d FROM visits
      WHERE regexp_full_match(visit_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND split_part(visit_date, '/', 3) <> '0000'
        AND split_part(visit_date, '/', 1) <> '00' AND split_part(visit_date, '/', 2) <> '00')
WHERE d IS NOT NULL GROUP BY 1"""
)

HOST_VISITOR_OVERLAP_BY_YEAR_SQL = _arch(
    f"""SELECT year, CAST(count(*) FILTER (WHERE met_potus) AS BIGINT) AS potus_visitors,
       CAST(count(*) FILTER (WHERE met_flotus) AS BIGINT) AS flotus_visitors,
       CAST(count(*) FILTER (WHERE met_potus AND met_flotus) AS BIGINT) AS both_hosts
FROM (
  SELECT split_part(visit_date, '/', 3) AS year, {_VISITOR} AS person,
         bool_or({_POTUS}) AS met_potus, bool_or({_FLOTUS}) AS met_flotus
  FROM visits WHERE {_POTUS} OR {_FLOTUS} GROUP BY 1, 2
) GROUP BY 1"""
)
