"""Number text, signed zero and report rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Surrounding white space, stripped before a cell or summary field is read.
_EDGE_SPACE = r"^\s+|\s+\z"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def is_decimal_text(text: Column) -> Column:
    """True when the text, without surrounding white space, is an ASCII decimal number."""
    return strip_space(text).rlike(DECIMAL_PATTERN)


def decimal_cell_value(text: Column) -> Column:
    """A wide-file cell as double, or null when it is not a decimal number."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def strict_number(text: Column, to: str) -> Column:
    """Read summary text as ``to``: decimal numbers and 'NaN' only, anything else null.

    A decimal is cast straight from its text, so each value is the one of the
    target type nearest to the text (no detour through another type). Integer
    types have no NaN, which is null there.
    """
    t = strip_space(text)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(to))
        .when(t == "NaN", F.lit(float("nan") if to in ("float", "double") else None).cast(to))
    )


def normalize_zero(value: Column) -> Column:
    """Map -0.0 to 0.0 (IEEE: -0.0 + 0.0 == +0.0); NaN and null pass through."""
    return value + F.lit(0.0).cast("float")


def round_half_even_tenths(x: Column) -> Column:
    """x*10 in double arithmetic, rounded half to even, divided by 10."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def text_to_report_value(text: Column) -> Column:
    """Summary text as a report value: a double, or null for null, 'NaN' and unreadable text."""
    d = strict_number(text, "double")
    return F.when(~F.isnan(d), d)
