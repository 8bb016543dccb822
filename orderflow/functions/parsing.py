"""Strict text-to-number and text-to-date conversion.

Spark's casts are more lenient than the order feeds allow: a string cast to DOUBLE accepts
Java literals such as ``0x1p3`` or ``1.5d``, a cast to DATE accepts ``2026``, and
``-nan`` is refused. Each parser here first checks the text against an exact pattern and
only then casts with ``try_cast``, so a value either follows the rule or becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.text import _col, strip_whitespace

# Optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign and ASCII digits, optionally followed by a fraction made only of zeros.
INTEGRAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# Decimal or exponent notation: 12, 12.5, 12., .5, 1e3, -2.5E-4.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Four-digit year, one- or two-digit month and day.
LOOSE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Special floating-point words accepted (compared lower-cased).
NAN_WORDS = ["nan", "+nan", "-nan"]
POSITIVE_INFINITY_WORDS = ["inf", "+inf", "infinity", "+infinity"]
NEGATIVE_INFINITY_WORDS = ["-inf", "-infinity"]


def parse_int64(c: Column | str, trim: bool = True) -> Column:
    """Text of an optional sign and digits as a 64-bit integer; NULL otherwise or on overflow."""
    t = strip_whitespace(c) if trim else _col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_integral(c: Column | str, trim: bool = True) -> Column:
    """Like ``parse_int64`` but also accepts a zero fraction such as ``3.0`` or ``3.``."""
    t = strip_whitespace(c) if trim else _col(c)
    digits = F.regexp_replace(t, r"\.0*\z", "")
    return F.when(t.rlike(INTEGRAL_PATTERN), digits.try_cast("bigint"))


def parse_double(c: Column | str, trim: bool = True, allow_special: bool = True) -> Column:
    """Decimal or exponent text as a DOUBLE; NULL otherwise.

    With ``allow_special`` the words NaN, inf and infinity (signed, any case) give
    those values.
    """
    t = strip_whitespace(c) if trim else _col(c)
    numeric = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    if not allow_special:
        return numeric
    low = F.lower(t)
    return (
        F.when(low.isin(NAN_WORDS), F.lit(float("nan")))
        .when(low.isin(POSITIVE_INFINITY_WORDS), F.lit(float("inf")))
        .when(low.isin(NEGATIVE_INFINITY_WORDS), F.lit(float("-inf")))
        .otherwise(numeric)
    )


def parse_date(c: Column | str, trim: bool = True, two_digit: bool = False) -> Column:
    """A valid calendar date written year-month-day with '-'; NULL otherwise.

    ``two_digit`` requires the strict ``YYYY-MM-DD`` form; otherwise month and day may
    have one or two digits.
    """
    t = strip_whitespace(c) if trim else _col(c)
    pattern = ISO_DATE_PATTERN if two_digit else LOOSE_DATE_PATTERN
    return F.when(t.rlike(pattern), F.try_to_date(t, "yyyy-M-d"))
