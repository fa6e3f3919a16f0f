"""Affordability ratios of an application form, rounded half to even.

Money is held in whole currency units, so each ratio is an exact quotient
of integers.  Rounding that quotient half to even in decimal arithmetic
gives the exact decimal result; rounding a binary double instead would move
the last digit on ties that a double cannot hold.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_half_even(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half to even to a whole number.

    Both are integral columns; the result is null when either is null or the
    denominator is not positive.  The quotient of two DECIMAL(19, 0) values
    has type DECIMAL(38, 19): 19 exact fraction digits.  An exact tie is held
    exactly, and a quotient that is not a tie lies at least 1 / (2 x divisor)
    from one, far more than the 10^-19 that the last digit can move, so
    ``bround`` on it gives the exact half-to-even result.  Each operand
    appears once, which keeps nested ratios small enough for whole-stage
    code generation.
    """
    wide = "decimal(19,0)"
    d = denominator.cast("long")
    exact = numerator.cast(wide) / F.when(d > 0, d).cast(wide)
    return F.bround(exact, 0).cast("long")


def monthly_emi_cents(loan_amount: Column | str, tenure_months: Column | str) -> Column:
    """Instalment in hundredths: 100 x amount / tenure, half to even."""
    return div_half_even(_col(loan_amount).cast("long") * 100, _col(tenure_months))


def monthly_emi(loan_amount: Column | str = "loan_amount", tenure_months: Column | str = "loan_tenure_months") -> Column:
    """Amount / tenure to 2 places; no interest is charged."""
    return monthly_emi_cents(loan_amount, tenure_months) / F.lit(100.0)


def dti_ratio(
    loan_amount: Column | str = "loan_amount",
    tenure_months: Column | str = "loan_tenure_months",
    annual_income: Column | str = "annual_income",
) -> Column:
    """12 x the rounded instalment / annual income, to 4 places."""
    cents = monthly_emi_cents(loan_amount, tenure_months)
    return div_half_even(cents * 1200, _col(annual_income)) / F.lit(10000.0)


def ltv_ratio(loan_amount: Column | str = "loan_amount", annual_income: Column | str = "annual_income") -> Column:
    """Amount / (3 x annual income), to 4 places; collateral is not used."""
    return div_half_even(_col(loan_amount).cast("long") * 10000, _col(annual_income).cast("long") * 3) / F.lit(10000.0)


def percent_half_even(part: Column, whole: Column, places: int) -> Column:
    """100 x part / whole, half to even to ``places`` decimals; null when whole is 0."""
    scale = 10**places
    return div_half_even(part.cast("long") * (100 * scale), whole) / F.lit(float(scale))
