"""Column expressions shared by reports and jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact BIGINT floor division for a positive denominator."""
    return F.call_function("div", numerator - F.pmod(numerator, denominator), denominator)


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two places, in exact integer arithmetic.

    floor((part * 20000 + whole) / (2 * whole)) / 100; 0.0 when whole is null or
    not positive.  Integer arithmetic avoids the tie errors of rounding a double.
    """
    num = part * F.lit(20000) + whole
    den = whole * F.lit(2)
    hundredths = floor_div(num, den)
    return (F.when(whole.isNotNull() & (whole > 0), hundredths.cast("double") / F.lit(100.0))
            .otherwise(F.lit(0.0)))


def fill_status(fill: Column, capacity: Column, unknown: bool = True) -> Column:
    """'empty', 'partial' or 'full' by first match on a cell's fill."""
    status = (F.when(fill == 0, F.lit("empty"))
              .when(fill < capacity, F.lit("partial"))
              .when(fill >= capacity, F.lit("full")))
    return status.otherwise(F.lit("unknown")) if unknown else status


def location_text(zone_name: Column, row_number: Column, cell_number: Column) -> Column:
    """'zone (row.cell)'; null when any part is null (plain concatenation)."""
    return F.concat(zone_name, F.lit(" ("), row_number.cast("string"), F.lit("."),
                    cell_number.cast("string"), F.lit(")"))


def has_visible_char(text: Column) -> Column:
    """True when the text holds a character other than Unicode white space."""
    return text.rlike(r"(?U)\S")


# A run of ASCII digits, optionally signed, with optional outer blanks.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def integer_from_text(text: Column) -> Column:
    """BIGINT from integer text, null for anything else (fractions, other digits, overflow)."""
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast("bigint"))


def timestamp_bound(text: Column) -> Column:
    """A date ('yyyy-MM-dd', meaning midnight at its start) or a date and time, as TIMESTAMP_NTZ.

    ``try_to_timestamp`` decides whether the text is valid without raising;
    the value itself is parsed straight to TIMESTAMP_NTZ, so no session time
    zone is involved.
    """
    t = F.trim(text)
    out = None
    for pattern in ("yyyy-MM-dd HH:mm:ss[.SSSSSS]", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                    "yyyy-MM-dd'T'HH:mm[:ss]", "yyyy-MM-dd HH:mm", "yyyy-MM-dd"):
        valid = F.try_to_timestamp(t, F.lit(pattern)).isNotNull()
        value = F.to_timestamp_ntz(t, F.lit(pattern))
        out = F.when(valid, value) if out is None else out.when(valid, value)
    return out
