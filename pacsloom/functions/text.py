"""Text cleaning and labelling expressions.

All of these are built from Spark's own functions so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes by default, as a Java regex class.
# Spark's trim() only removes spaces, so tabs and other blanks need this.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

# Longest text kept as is; longer text keeps this many characters plus '...'.
MAX_TEXT_LENGTH = 256
TRUNCATED_LENGTH = 253

# Lower-case spellings that mean "no value" in free text fields.
NULL_LIKE_STRINGS = ("none", "null", "nan", "n/a", "na")


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def remove_nul(col: Column) -> Column:
    return F.regexp_replace(col, "\\x00", "")


def truncate_text(col: Column) -> Column:
    return F.when(
        F.length(col) > MAX_TEXT_LENGTH,
        F.concat(F.substring(col, 1, TRUNCATED_LENGTH), F.lit("...")),
    ).otherwise(col)


def clean_text(col: Column) -> Column:
    """Remove NUL characters, strip surrounding blanks, then cut long text."""
    return truncate_text(strip_whitespace(remove_nul(col)))


def is_null_like(col: Column) -> Column:
    """True when the exact text, lower-cased, is one of the null spellings."""
    return F.lower(col).isin(*NULL_LIKE_STRINGS)


def escape_nonprintable(col: Column) -> Column:
    """Replace characters outside printable ASCII by Python-style escapes.

    Tab, newline and carriage return become ``\\t``, ``\\n`` and ``\\r``;
    other codes below 256 become ``\\xhh``, then ``\\uhhhh`` and
    ``\\Uhhhhhhhh``. The per-character pass only runs on values that hold
    such a character.
    """
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)

    def escape_char(c: Column) -> Column:
        code = F.ascii(c)
        return (
            F.when(c.rlike("^[\\x20-\\x7e]$"), c)
            .when(c == "\t", F.lit("\\t"))
            .when(c == "\n", F.lit("\\n"))
            .when(c == "\r", F.lit("\\r"))
            .when(code < 256, F.format_string("\\x%02x", code))
            .when(code < 65536, F.format_string("\\u%04x", code))
            .otherwise(F.format_string("\\U%08x", code))
        )

    escaped = F.array_join(F.transform(chars, escape_char), "")
    return F.when(col.rlike("[^\\x20-\\x7e]"), escaped).otherwise(col)


def blank_label(col: Column, missing: str = "_missing_", empty: str = "_empty_") -> Column:
    """Display label: null and '' get explicit markers, other text is escaped."""
    return (
        F.when(col.isNull(), F.lit(missing))
        .when(col == "", F.lit(empty))
        .otherwise(escape_nonprintable(col))
    )
