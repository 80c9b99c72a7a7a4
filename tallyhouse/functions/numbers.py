"""Column expressions for monetary amounts and other numeric values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    regexp_extract,
    replace,
    try_divide,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Accepted formats: plain decimal, scientific notation, and an integer part with an optional fraction.
_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
PLAIN_NUMBER_PATTERN = rf"^ *{_MANTISSA} *\z"
SCIENTIFIC_NUMBER_PATTERN = rf"^ *{_MANTISSA}[eE][+-]?[0-9]+ *\z"
INTEGER_PART_PATTERN = r"^ *([+-]?[0-9]+)(?:\.[0-9]*)? *\z"


def read_money(text: ColumnOrName) -> Column:
    """Parse a number to two decimal places, rounding half away from zero: ``1.005`` is 1.01, ``1e3`` is 1000.00.

    Returns null for non-numeric text and for values with more than 16 integer digits.
    """
    text = as_column(text)
    decimal_value = text.try_cast(MONEY)
    # Rescaling 1e-999999999 as a decimal would take hours, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 0.001, lit(0).cast(MONEY)).when(
        magnitude < 1e17, decimal_value
    )
    return when(text.rlike(PLAIN_NUMBER_PATTERN), decimal_value).when(
        text.rlike(SCIENTIFIC_NUMBER_PATTERN), scientific_value
    )


def stored_money(number: ColumnOrName) -> Column:
    """Cast a double to two decimal places via its shortest decimal representation; NaN and infinity become null."""
    return as_column(number).try_cast(MONEY)


def read_dollars(text: ColumnOrName, symbol: str = "$") -> Column:
    """Parse a currency string as a 32-bit integer, stripping the symbol and truncating the fraction.

    ``$-8019`` and ``-$8019`` are equivalent, and ``$12.99`` is 12. Separators, exponents and overflow return null.
    """
    return regexp_extract(replace(text, lit(symbol)), INTEGER_PART_PATTERN, 1).try_cast(
        "int"
    )


def floor_divide(number: ColumnOrName, divisor: int | Column) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity, so -1 gives -1 rather than 0."""
    number = as_column(number).cast("long")
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts as exact decimals, ignoring nulls; returns 0 if there are no non-null values."""
    return coalesce(
        F.sum(as_column(amount).cast(MONEY_TOTAL_TYPE)), lit(0).cast(MONEY_TOTAL_TYPE)
    )


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles with a single ``expr`` call, regardless of length."""
    return expr("array(" + ", ".join(f"{value:.17e}" for value in values) + ")")


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
