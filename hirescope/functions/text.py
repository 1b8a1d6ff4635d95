"""String helpers shared by the lake, the mart and the reports.

All of them are plain Column expressions, so they run inside whole-stage
code generation (or, for the higher-order ones, inside the JVM) and never
cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as whitespace: ASCII tab, line feed,
# vertical tab, form feed, carriage return, the four information separators
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. Written as a regex class that Java and RE2 both read.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A comma with any ASCII whitespace (space, tab, CR, LF, VT, FF) next to it.
LIST_SEPARATOR = r"\s*,\s*"

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_int(col: Column | str) -> Column:
    """Base-10 integer text (surrounding ASCII whitespace allowed) to bigint.

    Anything else, including overflow, gives NULL instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Testing the whole text is much faster than extracting a group; the cast ignores whitespace around it.
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def is_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))


def split_list(col: Column | str) -> Column:
    """Split a comma list, dropping ASCII whitespace next to each comma.

    Empty and repeated elements are kept; whitespace at the two ends of the
    whole string stays; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, LIST_SEPARATOR, -1)


def strip_unicode(col: Column) -> Column:
    """Remove Unicode whitespace from both ends, as Python's str.strip() does."""
    pattern = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return F.regexp_replace(col, pattern, "")


def collapse_spaces(col: Column) -> Column:
    """Strip Unicode whitespace at the ends and turn inner runs into one space."""
    inner = F.regexp_replace(col, f"{UNICODE_SPACE_CLASS}+", " ")
    return strip_unicode(inner)


def split_hierarchy(col: Column, separator: str = ">") -> Column:
    """Split `a > b > c` into its stripped, non-empty parts."""
    parts = F.transform(F.split(col, separator, -1), strip_unicode)
    return F.filter(parts, lambda p: p != F.lit(""))


def term_set(col: Column | str) -> Column:
    """Comma list to its distinct non-empty lower-cased terms.

    Each element is stripped of Unicode whitespace. Used for skill strings and
    keyword lists when they are matched as terms rather than exact labels.
    """
    c = F.col(col) if isinstance(col, str) else col
    terms = F.transform(F.split(c, ",", -1), lambda t: F.lower(strip_unicode(t)))
    return F.array_distinct(F.filter(terms, lambda t: t != F.lit("")))
