"""Column expressions shared by every job: coercion, strict time parsing, rounding.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after trimming: optional sign, digits with an optional
# point and fraction (or a bare fraction), optional exponent. Anything else,
# including thousands separators, percent signs, units and words, is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space, including no-break and other Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_double(c: str | Column) -> Column:
    """Text to DOUBLE: the trimmed value if it is a plain decimal number, else NULL.

    ``' 1.5 '`` gives 1.5; ``'x'``, ``'1,000'``, ``'NaN'`` and ``''`` give NULL;
    ``'-1'`` gives -1.
    """
    trimmed = F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def clean_label(c: str | Column) -> Column:
    """A label in lower case, without leading and trailing white space."""
    return F.regexp_replace(F.lower(_col(c)), _EDGE_SPACE, "")


def nan_to_null(c: str | Column) -> Column:
    """Turn a DOUBLE NaN into NULL so that aggregates skip it."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def strict_timestamp(c: str | Column, pattern: str, what: str) -> Column:
    """Parse text to TIMESTAMP_NTZ; a malformed non-null value fails the whole job.

    The session's time zone plays no part, so hours that its summer time skips stay.
    An unparseable value fails under either ANSI setting: in the parser, or through
    ``raise_error`` where the parser returns null.
    """
    raw = _col(c)
    parsed = F.to_timestamp_ntz(raw, F.lit(pattern))
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), raw)),
    ).otherwise(parsed)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round a DOUBLE the way NumPy rounds floats: scale, round half to even, unscale.

    Spark's ``round`` and ``bround`` work on the decimal expansion and so differ at
    values like 0.125 and 1.015.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def pct_of_true(flag: str | Column) -> Column:
    """100 times the share of TRUE among the non-null values of a boolean column."""
    return F.avg(_col(flag).cast("double")) * F.lit(100.0)


def fixed(c: str | Column, digits: int) -> Column:
    """Plain fixed-point text of a number with ``digits`` decimals, no grouping."""
    return F.format_string(f"%.{digits}f", _col(c))
