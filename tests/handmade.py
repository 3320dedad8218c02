"""Small hand-written inputs with odd rows, and their expected results.

All names, dates and lines here are made up for the tests.
"""

from __future__ import annotations

TAB = "\t"


def log_line(values: dict[int, str]) -> str:
    """A raw line of 28 comma-separated fields with the given positions set."""
    fields = [""] * 28
    for pos, value in values.items():
        fields[pos] = value
    return ",".join(fields)


def _row(last, first, middle, date, visitee_last, visitee_first, description, release):
    return log_line({0: last, 1: first, 2: middle, 11: date, 19: visitee_last, 20: visitee_first, 26: description, 27: release})


# Thirteen built lines, then an empty line and a short line: 15 raw lines.
LOG_LINES = [
    _row("NAMELAST", "NAMEFIRST", "H", "H", "H", "H", "H", "H"),
    _row("SMITH", "Ann", "J", "3/7/10 9:30", "POTUS", "", "GROUP TOUR", "x"),
    _row("SMITH", "Ann", "J", "3/7/10 9:30", "POTUS", "", "GROUP TOUR", "x"),
    _row(f" Smith{TAB}", "Ann Marie", "", "12/25/2012", "POTUS", "FLOTUS", "Detour briefing", "x,,,"),
    _row("Smith", "Ann Marie", "K", "7/4/2011", "potus", "POTUS", "", " "),
    _row("De", "Al", "", "", "", "FLOTUS", "Group Tour", "x"),
    _row("De La Cruz", "Al", "", "9/2/201", "POTUS/FLOTUS", "", "tours", "x"),
    _row("Li", "Bo", "", "6/1/2013", "", "", "group tour", "x"),
    _row("Ng", "Cy", "", "1/2/99", "Office", "Visitors", '"Lunch, tour"', ""),
    _row("Ng", "Di", "", "1/2/10", "", "", '"Lunch, tour"', "x"),
    _row("Ng", "Ed", "", "1/2/10", "", "", "tour", ""),
    _row("", "Flo", "", "1/2/10", "", "", "tour", "x"),
    _row("Ng", " ", "", "1/2/10", "", "", "tour", "x"),
    "",
    "a,b,c",
]

CLEANSED_TEXT = [
    "smith, ann, j, 03/07/2010, potus, , group tour",
    "smith, ann, j, 03/07/2010, potus, , group tour",
    "smith, ann marie, , 12/25/2012, potus, flotus, detour briefing",
    "smith, ann marie, k, 07/04/2011, potus, potus, ",
    "de, al, , 00/00/0000, , flotus, group tour",
    "de la cruz, al, , 09/02/0000, potus/flotus, , tours",
    "li, bo, , 06/01/2013, , , group tour",
    'ng, cy, , 01/02/2099, office, visitors, "lunch',
]

# (input, normalized, season)
DATES = [
    ("1/2/10 9:30", "01/02/2010", "Winter"),
    ("12/25/2012", "12/25/2012", "Winter"),
    ("3/7/2011 10:00:00 am", "03/07/2011", "Spring"),
    ("1/2/99", "01/02/2099", "Winter"),
    ("", "00/00/0000", "<unknown>"),
    ("2010-01-02", "00/00/0000", "<unknown>"),
    ("1/2", "00/00/0000", "<unknown>"),
    ("1/2/", "00/00/0000", "<unknown>"),
    ("1/2/2010/", "01/02/2010", "Winter"),
    ("1/2/3/4", "00/00/0000", "<unknown>"),
    ("///", "00/00/0000", "<unknown>"),
    ("/5/2010", "00/05/2010", "<unknown>"),
    ("6//2010", "06/00/2010", "Summer"),
    ("123/4/2010", "00/04/2010", "<unknown>"),
    ("9/2/201", "09/02/0000", "Fall"),
    ("2010/01/02", "00/01/2002", "<unknown>"),
    ("13/45/2010", "13/45/2010", "<unknown>"),
    ("2/30/2011", "02/30/2011", "Winter"),
    ("1/2/109:30", "01/02/0000", "Winter"),
    ("+3/1/10", "+3/01/2010", "Spring"),
    ("ab/c/de", "ab/0c/20de", "<unknown>"),
]

# (contact line, expected person key or None when dropped)
CONTACTS = [
    ("First Name,Middle Name,Last Name,Phone", None),
    ("ANN,J, Smith ,x", "[smith, ann]"),
    ("Ann,Q,Smith,x,y", "[smith, ann]"),
    ("Al,,De La Cruz,x", "[de la cruz, al]"),
    ("Bo,,Li,,,", None),
    ("Al,,De, ", "[de, al]"),
    (",,Ng,x", None),
    ("Cy,,,x", None),
    ("Zed,,Nobody,x", "[nobody, zed]"),
]
MATCHES = ["[de la cruz, al]", "[de, al]", "[smith, ann]"]
