"""Parsing, aggregation and leading-digit extraction for monetary amounts stored as exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_substr,
    translate,
    when,
)
from pyspark.sql.types import DecimalType

from tieout.schema import MONEY, TOTAL

PENNY = Decimal("0.01")

# Currency symbols, thousands separators and accounting parentheses, removed before parsing.
FORMATTING_CHARS = "£$,()"

_PARENTHESISED = r"(?Us)^\s*+\(.*\)\s*+\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_amount(text: Column, decimal_type: DecimalType = MONEY) -> Column:
    """Parse amounts like ``£1,234.50``, ``1e3`` or ``(5.00)``, rounding half away from zero; return null if invalid.

    Parentheses negate the value only if they enclose all of it, so ``(£5)`` is -5 and ``£(5)`` is 5.
    """
    cleaned = translate(text, FORMATTING_CHARS, "")

    def extract_number(exponent_pattern: str) -> Column:
        return regexp_extract(
            cleaned, rf"(?U)^\s*+({_MANTISSA}(?:[eE][+-]?{exponent_pattern})?)\s*+\z", 1
        )

    # A decimal cast rejects 0e99 and takes minutes on 1e-99999999, so cast to double to detect that both are zero.
    is_near_zero = F.abs(extract_number("[0-9]+").try_cast("double")) < 10.0 ** -(
        decimal_type.scale + 1
    )
    value = coalesce(
        extract_number("0*[0-9]{1,4}").try_cast(decimal_type),
        when(is_near_zero, lit(0).cast(decimal_type)),
    )
    return when(text.rlike(_PARENTHESISED), -value).otherwise(value)


def total(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact sum, returning zero if there are none."""
    return amount_or_zero(F.sum(amount))


def amount_or_zero(amount: Column | str, decimal_type: DecimalType = TOTAL) -> Column:
    """Cast the amount to ``decimal_type``, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(decimal_type)


def pence(amount: Column) -> Column:
    """Convert the amount to integer pence, or null on overflow. Division is much faster on longs than on decimals."""
    return (amount * 100).try_cast("long")


def is_within_tolerance(difference: Column, tolerance: Decimal | float) -> Column:
    """Check whether the absolute difference is at most the tolerance, compared as decimals."""
    return F.abs(difference) <= lit(Decimal(str(tolerance)))


def leading_digit(amount: Column) -> Column:
    """Return the first non-zero digit, ignoring sign, or null for null, zero and non-finite values."""
    return regexp_substr(amount.cast("string"), lit("[1-9]")).cast("int")
