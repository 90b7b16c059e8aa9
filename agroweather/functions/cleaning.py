"""Column expressions that turn landed workbook text into typed values.

All work stays in built-in Spark expressions so it runs inside whole-stage
codegen on the executors; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned measure must look like a plain decimal number, optionally with an
# exponent.  This also rejects "nan", "inf", "12F" and hex floats that a bare
# cast to double would accept.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted reading-time layouts: 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss'
# and 'yyyy-MM-dd HH:mm'.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})$"

# Unicode white space (the White_Space property): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, Ogham
# space mark, en quad through hair space (U+2000-U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(code) for code in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim,
    not a regular expression, so it stays cheap on every cell)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _quote(text: str) -> str:
    return r"\Q" + text + r"\E"


def strip_units(c, units, *, ignore_case: bool = False) -> Column:
    """Remove every occurrence of each unit text, in the order given."""
    out = _col(c).cast("string")
    for unit in units:
        if ignore_case:
            out = F.regexp_replace(out, "(?i)" + _quote(unit), "")
        else:
            out = F.replace(out, F.lit(unit), F.lit(""))
    return out


def number_text(text) -> Column:
    """Commas become dots and edge white space is trimmed."""
    return unicode_trim(F.replace(_col(text), F.lit(","), F.lit(".")))


def decimal_value(s) -> Column:
    """A double when the text is a plain decimal number, else NULL (may still
    overflow to infinity; see :func:`finite`)."""
    s = _col(s)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def finite(value) -> Column:
    """The value when it is finite, else NULL."""
    v = _col(value)
    return F.when(F.abs(v) <= F.lit(_MAX_DOUBLE), v)


def parse_number(text) -> Column:
    """Commas become dots, white space is trimmed, and the rest must be a finite
    decimal number; anything else is NULL."""
    return finite(decimal_value(number_text(text)))


def clean_numeric(c, unit: str, *, lenient: bool = False, extra_units=()) -> Column:
    """One landed measure cell to a double, or NULL when it is not a number.

    The unit text is removed exactly and case-sensitively (every occurrence);
    with ``lenient`` the removal ignores case and ``extra_units`` are removed
    first (for example "mm/hr" before "mm").
    """
    return parse_number(unitless(c, unit, lenient=lenient, extra_units=extra_units))


def unitless(c, unit: str, *, lenient: bool = False, extra_units=()) -> Column:
    """The cell text with its unit removed, as :func:`clean_numeric` reads it."""
    units = (*extra_units, unit) if lenient else (unit,)
    return strip_units(c, units, ignore_case=lenient)


def parse_reading_time(c) -> Column:
    """Reading time text to TIMESTAMP_NTZ (station wall clock), NULL when the
    trimmed text is not one of the accepted layouts or not a valid time."""
    return time_value(unicode_trim(_col(c)))


def time_value(s) -> Column:
    """TIMESTAMP_NTZ of already-trimmed text in an accepted layout, else NULL."""
    s = _col(s)
    return F.when(s.rlike(TIME_PATTERN), s.try_cast("timestamp_ntz"))
