"""Exact monetary arithmetic. Amounts use decimal types, and division is applied last to preserve precision."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

AMOUNT_TYPE = "decimal(38,2)"


def total(amount: str) -> Column:
    """Sum an amount expression, returning null if there are no non-null values."""
    return expr(f"CAST(sum({amount}) AS {AMOUNT_TYPE})")


def sum_or_zero(amount: str) -> Column:
    """Sum an amount expression, returning 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS {AMOUNT_TYPE})")


def rounded_quotient(numerator: str, denominator: str) -> Column:
    """Divide two expressions and round to the nearest integer, with ties rounded away from zero.

    Uses only integer division: decimal division first rounds to six places and doubles lose cent
    precision, so either can round incorrectly near .5. The numerator may have two decimal places;
    the denominator must be an integer. Returns null if the denominator is zero.
    """
    dividend = f"CAST({numerator} AS decimal(35,2))"
    divisor = f"CAST(nullif({denominator}, 0) AS decimal(30,0))"
    sign = f"if(({dividend} < 0) = ({divisor} < 0), 1, -1)"
    return expr(
        f"{sign} * ((2 * abs({dividend}) + abs({divisor})) div (2 * abs({divisor})))"
    )
