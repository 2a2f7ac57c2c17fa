"""Exact decimal arithmetic for money. Sums are independent of partitioning and are rounded once, at the end."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyline.functions.text import WHITESPACE_PATTERN

CURRENCY_SIGN = "฿"
THOUSANDS_SEPARATOR = ","

PRICE_TYPE = "decimal(18,6)"
# Fits any total at full scale, with headroom to add or multiply without precision loss.
AMOUNT_TYPE = "decimal(32,10)"

# Limit exponents to four significant digits: longer ones are out of range for a price and expensive to cast.
_NUMBER_PATTERN = rf"\A{WHITESPACE_PATTERN}*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?0*\d{{1,4}})?){WHITESPACE_PATTERN}*\z"


def try_read_price(text: Column | str) -> Column:
    """Parse a price string such as `฿1,090`, returning null if it is invalid."""
    for symbol in (CURRENCY_SIGN, THOUSANDS_SEPARATOR):
        text = F.replace(text, F.lit(symbol))
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(PRICE_TYPE)


def parse_price(text: Column | str) -> Column:
    """Parse a price string. An invalid price defaults to 0, which flags the line as a test order."""
    return zero_if_null(try_read_price(text))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is 0."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(divisor).cast("double")
    )


def rounded_ratio(
    numerator: Column | str,
    divisor: Column | str,
    scale: int,
    *,
    times: int = 1,
    half_even: bool = True,
) -> Column:
    """Return `times * numerator / divisor` rounded exactly to `scale` places, or null if the divisor is 0.

    Spark's decimal division already rounds to six places, which can turn a near tie into a tie, so
    this uses integer division and its remainder instead. Ties round to even if `half_even` is set,
    and away from zero otherwise.
    """
    decimal_numerator = _column(numerator).cast(AMOUNT_TYPE)
    decimal_divisor = _column(divisor).cast(AMOUNT_TYPE)
    abs_divisor = F.when(decimal_divisor != 0, F.abs(decimal_divisor))
    # Dividing this by twice the divisor gives the quotient in units of the last decimal place, plus 0.5.
    dividend = F.abs(decimal_numerator) * (2 * times * 10**scale) + abs_divisor
    quotient = F.call_function("div", dividend, abs_divisor * 2)
    if half_even:
        quotient -= (dividend % (abs_divisor * 4) == abs_divisor * 2).cast("int")
    return F.when((decimal_numerator < 0) == (decimal_divisor < 0), quotient).otherwise(
        -quotient
    ) * F.lit(Decimal(1).scaleb(-scale))


def rounded_percentage_point_diff(
    part_col: str, total_col: str, other_part_col: str, other_total_col: str
) -> Column:
    """Subtract the second percentage from the first, rounding half-even to one decimal; null if either total is 0.

    Each percentage is split into an integer quotient, in units of 0.05 points, and a remainder. A tie
    requires equal remainders, and otherwise only their ordering matters, so the rounding is exact.
    """
    operands = []
    for numerator, divisor in (
        (part_col, total_col),
        (other_part_col, other_total_col),
    ):
        numerator = F.col(numerator).cast(AMOUNT_TYPE) * 2000
        divisor = F.col(divisor).cast(AMOUNT_TYPE)
        numerator = F.when(divisor < 0, -numerator).otherwise(numerator)
        abs_divisor = F.when(divisor != 0, F.abs(divisor))
        remainder = F.pmod(numerator, abs_divisor)
        operands.append(
            (
                F.call_function("div", numerator - remainder, abs_divisor),
                remainder,
                abs_divisor,
            )
        )
    (quotient, remainder, abs_divisor), (
        other_quotient,
        other_remainder,
        other_abs_divisor,
    ) = operands
    comparison = _compare_products(
        remainder, other_abs_divisor, other_remainder, abs_divisor
    )
    return F.bround(
        (2 * (quotient - other_quotient) + comparison) * F.lit(Decimal("0.025")), 1
    )


def _compare_products(*amounts: Column) -> Column:
    """Return the sign of `a * b - c * d`, splitting each amount into two 16-digit limbs to avoid decimal overflow."""
    limb_type = "decimal(18,0)"
    base = 10**16
    clamp_limit = 10**17
    a, b, c, d = (
        F.call_function("div", amount, F.lit(10**6)).cast(limb_type)
        for amount in amounts
    )
    a_low, b_low, c_low, d_low = (
        (amount % 10**6 * 10**10).cast(limb_type) for amount in amounts
    )
    difference = a * b - c * d
    for lower_term in (
        a * b_low + a_low * b - c * d_low - c_low * d,
        a_low * b_low - c_low * d_low,
    ):
        difference = (
            F.greatest(F.least(difference, F.lit(clamp_limit)), F.lit(-clamp_limit))
            * base
            + lower_term
        )
    return F.signum(difference).cast("int")


def margin_pct(margin: Column | str, gmv: Column | str) -> Column:
    """Return margin as a percentage of GMV, rounded to one decimal, or 0 if there is no GMV."""
    return zero_if_null(rounded_ratio(margin, gmv, 1, times=100))


def average_order_value(gmv: Column | str, order_count: Column | str) -> Column:
    """Return GMV per order, rounded to two decimals, or 0 if there are no orders."""
    return zero_if_null(rounded_ratio(gmv, order_count, 2))


def round_amounts(df: DataFrame) -> DataFrame:
    """Round every decimal column to two places using half-even rounding."""
    return _map_decimals(df, lambda amount: F.bround(amount, 2))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for final output."""
    return _map_decimals(df, lambda amount: amount.cast("double"))


def format_decimal(amount: Column | str) -> Column:
    """Format a decimal as a string without an exponent or trailing zeros. Its scale must be positive."""
    amount_str = _column(amount).try_cast("string")
    return F.rtrim(F.rtrim(amount_str, F.lit("0")), F.lit("."))


def _map_decimals(df: DataFrame, convert: Callable[[Column], Column]) -> DataFrame:
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: convert(F.col(name)) for name in decimal_cols})
        if decimal_cols
        else df
    )


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
