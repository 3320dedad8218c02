"""Column expressions for the plain-text rules of the visitor logs.

The logs were produced and consumed by JVM string code, so "split", "trim",
"lower" and "length" have to mean what they mean there, not what the Spark
functions of the same name do by default:

* a line is cut at every separator (quotes mean nothing) and trailing empty
  pieces are dropped *before* any trimming, so a last field of one space
  survives as an empty field;
* trimming removes every character from U+0000 to U+0020 at both ends, tabs
  included, while U+00A0 and U+FEFF stay;
* a length counts UTF-16 code units, so a character above U+FFFF counts 2.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a JVM String.trim() removes: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Characters outside the Basic Multilingual Plane take two UTF-16 units.
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, like a JVM ``String.trim``."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Cut ``text`` at every ``sep`` and drop trailing empty pieces.

    Empty text gives one empty piece and text made only of separators gives
    none, as a JVM ``String.split`` does. Pieces are not trimmed. A null is
    read as empty text, so it can never slip through a width test.
    """
    text = F.coalesce(_col(text), F.lit(""))
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _regex_literal(sep), -1))
    )


def tokenize(text: Column | str, sep: str = ",") -> Column:
    """Lower-case, cut at every separator, drop trailing empties, trim each."""
    return F.transform(split_fields(F.lower(_col(text)), sep), jvm_trim)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a token array, null when it is missing."""
    return F.get(_col(fields), index)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units; the regex only runs on non-ASCII values."""
    c = _col(c)
    chars = F.length(c)
    return F.when(F.octet_length(c) == chars, chars).otherwise(
        chars + F.regexp_count(c, F.lit(_ASTRAL))
    ).cast("int")


def person_key(last: Column | str, first: Column | str) -> Column:
    """The ``[last, first]`` key naming a person; blanks stay visible."""
    return F.concat(F.lit("["), _col(last), F.lit(", "), _col(first), F.lit("]"))


def no_nulls(c: Column | str) -> Column:
    """Empty text instead of null, for frames that did not come from a split."""
    return F.coalesce(_col(c), F.lit(""))


def _regex_literal(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
