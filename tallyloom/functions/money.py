"""Exact money arithmetic. Amounts are decimals from end to end."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.schemas import MONEY, MONEY_TOTAL

# The processor's contracted pricing: a percentage of the amount plus a fixed fee.
FEE_RATE = Decimal("0.029")
FIXED_FEE = Decimal("0.30")

CENT = Decimal("0.01")


def cast_money(amount: Column) -> Column:
    """Downcast to the money type. Overflow fails the job even in non-ANSI mode, where casts return null."""
    overflows = F.abs(amount) >= 10 ** (MONEY.precision - MONEY.scale)
    overflow_error = F.raise_error(
        F.concat(F.lit("Amount overflows the money type: "), amount.cast("string"))
    )
    return F.when(overflows, overflow_error).otherwise(
        amount.cast(MONEY.simpleString())
    )


def cast_money_total(amount: Column) -> Column:
    """Cast to the wider decimal type used for money totals."""
    return amount.cast(MONEY_TOTAL.simpleString())


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return cast_money_total(F.coalesce(F.sum(amount), F.lit(0)))


def agreed_fee(amount: Column) -> Column:
    """Return the contracted fee for an amount, rounded to cents using half-even (banker's) rounding."""
    return F.bround(amount * FEE_RATE + FIXED_FEE, 2).cast(MONEY.simpleString())
