"""Numbers read from text, guarded arithmetic and exact money sums.

Raw exports store many counts as text, with padding, empty strings and the odd
decimal.  Every reader here trims spaces, checks the text against a pattern and
only then casts, so the result never depends on the session's ANSI setting:
bad text becomes NULL instead of failing the job or being silently truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole number: optional minus sign, then digits (after trimming spaces).
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+$"
# A decimal number: optional minus sign, digits, optional fraction.
DECIMAL_NUMBER_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Money and prices are summed as exact decimals with this many fraction digits,
# so totals do not depend on row order or partitioning.
MONEY_TYPE = "decimal(28,6)"
# Whole numbers staged in fixed-point tables.
WHOLE_DECIMAL_TYPE = "decimal(18,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column) -> Column:
    """Text read as a bigint after trimming spaces; anything else is NULL.

    ``' 12 '`` gives 12; ``''``, ``'12.5'``, ``'+4'`` and overflowing digits
    give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def decimal_number(c: str | Column) -> Column:
    """Text read as a double after trimming spaces; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))


def is_whole_number_text(c: str | Column) -> Column:
    return F.trim(_col(c)).rlike(WHOLE_NUMBER_PATTERN)


def is_decimal_number_text(c: str | Column) -> Column:
    return F.trim(_col(c)).rlike(DECIMAL_NUMBER_PATTERN)


def safe_ratio(num: str | Column, den: str | Column, scale: float | None = None) -> Column:
    """``num / den`` as a double, times ``scale`` if given.

    A NULL operand or a zero divisor gives NULL rather than an error.
    """
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return ratio * F.lit(float(scale)) if scale is not None else ratio


def share_to_count(pct: str | Column, base: str | Column) -> Column:
    """A percentage applied to a base count: ``(pct * base) / 100``.

    ``pct`` is text read as a decimal number.
    """
    return (decimal_number(pct) * _col(base).cast("double")) / F.lit(100.0)


def round_whole(c: str | Column) -> Column:
    """Nearest whole number, halves away from zero, as ``decimal(18,0)``."""
    return F.round(_col(c).cast("double"), 0).cast(WHOLE_DECIMAL_TYPE)


def money(c: str | Column) -> Column:
    """A price or amount as an exact decimal, ready for summing."""
    return _col(c).cast(MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of prices, returned as a double.

    Summing doubles gives results that drift in the last bits with row order;
    summing fixed-point decimals is exact and partition-independent.
    """
    return F.sum(money(c)).cast("double")


def strict_cast(c: str | Column, to: str | T.DataType, label: str | None = None) -> Column:
    """``c`` converted to type ``to``; a non-NULL value that does not convert
    fails the job with a message naming ``label`` and the value.

    The check does not depend on the session's ANSI setting, under which a
    plain cast would either fail or silently give NULL.
    """
    source = _col(c)
    converted = source.try_cast(to)
    name = label or (c if isinstance(c, str) else "value")
    target = to if isinstance(to, str) else to.simpleString()
    message = F.concat(F.lit(f"{name} is not a {target}: '"), source.cast("string"), F.lit("'"))
    return F.when(source.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)
