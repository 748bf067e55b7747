"""Money rounding as JVM-side column expressions.

Spark's ``round`` on a DOUBLE rounds the shortest decimal text of the value,
so ``round(0.145D, 2)`` gives 0.15 although the double stored for 0.145 lies
just below it.  Money rules here round the *exact binary value* of the double,
half away from zero.  ``round_half_up_exact`` does that with integer decimal
arithmetic only, so it stays inside whole-stage code generation:

    |x| = N * 2^-m exactly, with N an integer below 2^55
    units = floor(|x| * 10^p + 1/2) = (2 * 10^p * N + 2^m) div 2^(m + 1)

Both operands of the integer division are exact DECIMAL(38, 0) values.
That decimal path is only taken for values within a few ulps of a rounding
tie; all other values are decided exactly in plain double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def cents(x: Column) -> Column:
    """A money amount with two decimals as a whole number of cents (BIGINT).

    Sums of cents are exact, so they don't depend on the order of adding.
    """
    return F.floor(x * 100 + 0.5)


def _pow2_decimal(k: Column) -> Column:
    """2^k as an exact DECIMAL(38,0), for 0 <= k <= 124."""
    one = F.lit(1).cast("bigint")
    lo = F.least(k, F.lit(62)).cast("int")
    hi = F.greatest(k - F.lit(62), F.lit(0)).cast("int")
    return F.call_function("shiftleft", one, lo).cast(_DEC) * F.call_function(
        "shiftleft", one, hi
    ).cast(_DEC)


def round_half_up_exact(x: Column, places: int = 2) -> Column:
    """Round a DOUBLE to ``places`` decimals, ties away from zero, decided on
    the exact binary value of the double.  Returns DOUBLE; NULL stays NULL.

    Magnitudes whose scaled value is below 1/4 round to 0.0, and magnitudes of
    2^52 or more are already integral and pass through.
    """
    if not 0 <= places <= 8:
        raise ValueError("places must be between 0 and 8")
    scale = 10**places
    y = F.abs(x)
    # Fast path: t = y * 10^p carries a relative error below 2^-53, and
    # t - floor(t) is exact, so the rounding direction is certain unless the
    # fraction lies within a few ulps of one half.
    t = y * float(scale)
    whole = F.floor(t)
    frac = t - whole
    near_tie = F.abs(frac - 0.5) <= F.greatest(t, F.lit(1.0)) * float(2.0**-50)
    fast_units = whole + F.when(frac > 0.5, F.lit(1)).otherwise(F.lit(0))
    # Exact path for near ties.  floor(log2(y)) is off by at most one either
    # way in floating point, so e <= true exponent and N = y * 2^m is an
    # exact integer below 2^55.
    e = (F.floor(F.log2(y)) - 1).cast("int")
    m = F.lit(52) - e
    n = (y * F.pow(F.lit(2.0), m)).cast("bigint").cast(_DEC)
    numerator = n * F.lit(2 * scale).cast(_DEC) + _pow2_decimal(m)
    exact_units = F.call_function("div", numerator, _pow2_decimal(m + 1))
    units = F.when(near_tie, exact_units.cast("double")).otherwise(fast_units.cast("double"))
    rounded = units / F.lit(float(scale))
    signed = F.signum(x) * rounded
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x), x)
        .when(y >= float(2**52), x)
        .when(y * scale < 0.25, F.lit(0.0))
        .otherwise(signed)
    )


def mean_half_even(x: Column, places: int = 1, input_scale: int = 4) -> Column:
    """Exact mean of a group's non-NULL values rounded half to even.

    An aggregate expression.  Values are summed as decimals with
    ``input_scale`` places (exact for one-decimal ratings), and the quotient
    is rounded with integer arithmetic, so a mean of exactly 4.25 gives 4.2
    and a mean a hair above it gives 4.3.  NULL when there is no value.
    """
    total = F.sum(x.cast(f"decimal(18,{input_scale})"))
    n = F.count(x).cast(_DEC)
    units = (total * F.lit(10**input_scale)).cast(_DEC)
    den = n * F.lit(10 ** (input_scale - places)).cast(_DEC)
    q = F.call_function("div", units, den).cast(_DEC)
    twice_r = (units - q * den) * F.lit(2)
    up = (twice_r > den) | ((twice_r == den) & (F.pmod(q, F.lit(2)) == 1))
    tenths = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(F.count(x) > 0, tenths.cast("double") / F.lit(float(10**places)))
