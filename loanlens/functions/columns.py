"""Row-level column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den; NULL when either side is NULL or den is 0 (never infinite)."""
    return F.try_divide(num, den)


def ratio_zero_on_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when den equals 0 whatever num is, NULL when den is missing
    or num is missing with a non-zero den."""
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def ratio_zero_unless_positive(num: Column, den: Column) -> Column:
    """num / den when den is strictly positive, else 0."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


# Payment gaps of an instalment row: positive when paid late or short.
def days_payment_diff() -> Column:
    return F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")


def amt_payment_diff() -> Column:
    return F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")


def credit_app_ratio() -> Column:
    """Credit granted over credit asked for, per earlier application."""
    return ratio_zero_on_zero(F.col("AMT_CREDIT"), F.col("AMT_APPLICATION"))


def utilization_ratio() -> Column:
    """Card balance over credit limit, unbounded."""
    return ratio_zero_on_zero(F.col("AMT_BALANCE"), F.col("AMT_CREDIT_LIMIT_ACTUAL"))


def years_from_days(days: Column) -> Column:
    """Signed day offset to fractional years, sign dropped (365 days a year)."""
    return F.abs(days.cast("double")) / F.lit(365.0)


def _two_product_error(a: Column, b: float) -> Column:
    """Exact rounding error of fl(a * b) for a constant b of at most 26 bits
    (Veltkamp split of a), so a * b == fl(a * b) + error exactly."""
    split = a * F.lit(134217729.0)  # 2^27 + 1
    hi = split - (split - a)
    lo = a - hi
    return (hi * F.lit(b) - a * F.lit(b)) + lo * F.lit(b)


def percent_two_decimals(p: Column) -> Column:
    """Text of 100 * p with exactly two decimals, rounded to nearest from the
    exact binary value of the double 100 * p, ties to even.

    ``format_string`` and ``round`` round the shortest decimal form of a double,
    which differs on values such as 1.005; this works on exact error terms
    instead, so every row agrees with a correctly rounded formatter.
    """
    t = p * F.lit(100.0)
    s = t * F.lit(100.0)
    err = _two_product_error(t, 100.0)
    n0 = F.floor(s)
    d = ((s - n0) - F.lit(0.5)) + err
    even = (n0 % 2) == 0
    n = (n0 + F.when((d > 0) | ((d == 0) & ~even), 1).otherwise(0)).cast("long")
    sign = F.when(n < 0, F.lit("-")).otherwise(F.lit(""))
    absn = F.abs(n)
    return F.concat(sign, (absn / 100).cast("long").cast("string"), F.lit("."),
                    F.lpad((absn % 100).cast("string"), 2, "0"))
