"""Ratio and rounding expressions. Operands are column names or Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(part: str, total: str) -> Column:
    """Return ``part / total`` as an unrounded double, or null if ``total`` is 0."""
    return F.expr(f"try_divide(CAST({part} AS double), CAST({total} AS double))")


def percent(part: str, total: str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.expr(f"try_divide(100 * CAST({part} AS double), CAST({total} AS double))")


def rounded_percent(part: str, total: str) -> Column:
    """Return one count as a percentage of another, rounded half to even to one decimal place.

    The division keeps 17 decimal places, enough to tell exact from near ties for any row count.
    """
    exact = f"try_divide(CAST(100 * ({part}) AS decimal(20,0)), CAST({total} AS decimal(16,0)))"
    return F.expr(f"CAST(bround({exact}, 1) AS decimal(4,1))")


def round_to_cents(amount: str) -> Column:
    """Round a cleaned salary to cents, with ties rounded away from zero.

    A median can end in half a cent, which a double only approximates. Rounding to whole
    thousandths first makes 3.515 round to 3.52 even if the double lies just below it. This is also
    faster than casting the double directly, which Spark does via a string.
    """
    thousandths = f"CAST(bigint(rint(double({amount}) * 1000)) AS decimal(11,0))"
    return F.expr(f"CAST({thousandths} * 0.001 AS decimal(10,2))")
