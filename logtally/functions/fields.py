"""Column expressions for splitting log and corpus lines into fields.

Every job in this library sees a line the way a Java ``String.split("\\s")``
would: it splits at each single ASCII whitespace character, keeps leading and
interior empty fields and drops trailing ones.  A whitespace-only line has no
fields and the empty line has one empty field.  All of this is expressed with
Spark's own regular-expression functions so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
WS_CLASS = r"[ \t\n\x0B\f\r]"
# The trailing run of whitespace; the lookbehind lets only the start of a run
# begin a match, so a long run of interior blanks is scanned once, not once per blank.
TRAILING_WS = r"(?<!" + WS_CLASS + ")" + WS_CLASS + r"++\z"
ALL_WS = r"\A" + WS_CLASS + r"+\z"

# Lines with no field (whitespace only) and with at most one field; possessive
# quantifiers keep the match linear on long lines.
NO_FIELDS = r"\A" + WS_CLASS + r"++\z"
AT_MOST_ONE_FIELD = r"\A[^ \t\n\x0B\f\r]*+" + WS_CLASS + r"*+\z"
STARTS_WITH_WS = r"\A" + WS_CLASS
# Field 1 is empty: the first field is followed by two whitespace characters.
EMPTY_SECOND_FIELD = r"\A[^ \t\n\x0B\f\r]*+" + WS_CLASS + "{2}"

# An integer as the count and value columns accept it: optional sign, ASCII digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_ws(line: Column | str) -> Column:
    """Array of fields of ``line`` split at single ASCII whitespace characters."""
    line = _col(line)
    stripped = F.regexp_replace(line, TRAILING_WS, "")
    return F.when(
        (F.length(stripped) == 0) & (F.length(line) > 0),
        F.array().cast("array<string>"),
    ).otherwise(F.split(stripped, WS_CLASS, -1))


def has_fields(line: Column | str, n: int) -> Column:
    """True when ``line`` splits into at least ``n`` (0, 1 or 2) fields.

    Decided with one anchored regular expression on the line itself, so a
    filter on it never re-runs the full split.
    """
    line = _col(line)
    if n <= 0:
        return F.lit(True)
    if n == 1:
        return ~line.rlike(NO_FIELDS)
    if n == 2:
        return ~line.rlike(AT_MOST_ONE_FIELD)
    return F.size(split_ws(line)) >= n


def leading_fields(line: Column | str, n: int) -> Column:
    """Fields 0..n-1 of ``line`` without splitting the rest of it.

    The split stops after ``n`` separators, so a long tail (an extra field of
    several KB) is not cut up.  For lines that have at least ``n`` fields the
    first ``n`` entries equal those of ``split_ws``; a field that ``split_ws``
    would drop as trailing comes back as ``''`` rather than missing, which the
    callers treat alike.
    """
    return F.split(_col(line), WS_CLASS, n + 1)


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a field array, null when the line is too short."""
    return F.get(_col(fields), i)


def is_blank(line: Column | str) -> Column:
    """True for the empty line and for lines of ASCII whitespace only."""
    line = _col(line)
    return (F.length(line) == 0) | line.rlike(ALL_WS)


def non_empty_tokens(line: Column | str) -> Column:
    """Tokens of ``line`` with the empty ones left out."""
    return F.filter(split_ws(line), lambda t: F.length(t) > 0)


def parse_long(text: Column | str) -> Column:
    """``text`` as a 64-bit integer, or null unless it is ``[+-]?[0-9]+`` within range.

    Spark's cast alone would also accept padding blanks, so the shape is checked
    first; ``try_cast`` then turns an out-of-range number into null.
    """
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strip_first_line_bom(line: Column | str, line_no: Column | str) -> Column:
    """Drop a byte-order mark that starts line 1 of a file, as a file reader would."""
    line, line_no = _col(line), _col(line_no)
    return F.when(
        (line_no == 1) & line.startswith(BOM), F.substring(line, 2, 1 << 30)
    ).otherwise(line)


def split_first_tab(line: Column | str) -> tuple[Column, Column]:
    """(key, value) of a ``key TAB value`` line split at its first tab.

    A line without a tab is all key and its value is the empty string.
    """
    parts = F.split(_col(line), "\t", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def has_tab(line: Column | str) -> Column:
    """True when ``line`` contains a tab."""
    return F.instr(_col(line), "\t") > 0


def fail_unless(ok: Column, message: str) -> Column:
    """A filter predicate that keeps rows where ``ok`` holds and fails the job otherwise.

    Used inside ``filter`` rather than ``select`` so column pruning cannot remove it.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message)))
