"""Currency conversion, and sums and ratios that are deterministic regardless of partitioning."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    try_divide,
    try_mod,
    when,
)


class ExchangeRate(NamedTuple):
    """A rate of ``dollars`` per ``units`` of a currency, stored as quoted since its reciprocal can round differently."""

    units: float
    dollars: float


# Default exchange rates to US dollars.
USD_RATES = {
    "BRL": ExchangeRate(units=5.65, dollars=1.0),
    "EUR": ExchangeRate(units=1.0, dollars=1.08),
}


def to_usd(
    amount: Column,
    currency: Column,
    rates: Mapping[str, ExchangeRate] = USD_RATES,
    *,
    to_cents: bool = False
) -> Column:
    """Convert to US dollars. Amounts with no exchange rate pass through unchanged and unrounded."""
    result = amount
    for code, rate in rates.items():
        converted = amount * rate.dollars / rate.units
        result = when(
            currency == code, F.round(converted, 2) if to_cents else converted
        ).otherwise(result)
    return result


def cents_to_dollars(cents: Column) -> Column:
    """Convert cents to dollars with two decimal places, without precision loss for any 64-bit integer."""
    return (cents.cast("decimal(19,0)") * expr("0.01")).cast("decimal(21,2)")


def to_decimal_amount(amount: Column) -> Column:
    """Cast a double to a decimal so that sums are order-independent. Non-finite values become null.

    Amounts of a cent or more keep full precision. Amounts that overflow the decimal type fail the job.
    """
    error_msg = concat(
        lit("This amount is too large to be summed exactly: "), amount.cast("string")
    )
    return when(
        F.abs(amount) < math.inf,
        coalesce(amount.try_cast("decimal(38,18)"), raise_error(error_msg)),
    )


def amount_or_zero(amount: Column) -> Column:
    """Cast a monetary total to the standard decimal type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast("decimal(22,2)")


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def round_to_cents(total: Column) -> Column:
    """Round a decimal total to cents, half away from zero, and cast it to double."""
    return F.round(total, 2).cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """Return decimal ``total / count`` as a double rounded to cents, half away from zero, or null if ``count`` is 0.

    Decimal division also rounds, which could push the mean of a very large group up to a half cent. Subtracting
    the remainder first truncates the quotient to a tenth of a cent and avoids double rounding.
    """
    remainder = try_mod(total, count * expr("0.001"))
    return round_to_cents(try_divide(total - remainder, count))


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimal places, or null if ``whole`` is 0."""
    return F.round(try_divide(part * 100, whole), 2).cast("decimal(18,2)")


def loss_ratio(claimed: Column, premium: Column) -> Column:
    """Return ``claimed / premium`` to two decimal places if the premium is positive, otherwise 0."""
    return (
        when(premium > 0, F.round(try_divide(claimed, premium), 2))
        .otherwise(0)
        .cast("decimal(24,2)")
    )
