"""Student-t quantiles for confidence intervals.

Spark SQL has no inverse t distribution. The quantile depends only on the degrees
of freedom, so the driver computes those of short series once and they enter the
plan as a literal array; for longer series a power series in 1 / df is exact to
double precision.
"""

from __future__ import annotations

import math
from functools import lru_cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degrees of freedom up to which quantiles are tabulated.
TABLE_DF = 400


def t_cdf(t: float, df: int) -> float:
    """Cumulative distribution function of Student's t for a whole number of degrees of freedom.

    With ``angle = atan(t / sqrt(df))`` the central probability is a finite sum of
    powers of the cosine.
    """
    angle = math.atan(t / math.sqrt(df))
    sine, cosine = math.sin(angle), math.cos(angle)
    odd = df % 2
    term, total = (cosine if odd else 1.0), 0.0
    for power in range(odd, df - 1, 2):
        total += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    central = 2 / math.pi * (angle + sine * total) if odd else sine * total
    return 0.5 + central / 2


@lru_cache(maxsize=None)
def t_quantile(p: float, df: int) -> float:
    """Quantile of Student's t for probability ``0.5 < p < 1``, by bisection to full precision."""
    if not 0.5 < p < 1.0 or df < 1:
        raise ValueError("need 0.5 < p < 1 and df >= 1")
    low, high = 0.0, 1.0
    while t_cdf(high, df) < p:
        high *= 2.0
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (middle, high) if t_cdf(middle, df) < p else (low, middle)
    return middle


def _series_terms(p: float) -> list[float]:
    # Coefficients of 1, 1/df, 1/df^2, ... in the quantile's expansion around the normal quantile z.
    z = NormalDist().inv_cdf(p)
    return [z, (z**3 + z) / 4, (5 * z**5 + 16 * z**3 + 3 * z) / 96, (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
            (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160]


def t_quantile_column(df: Column, p: float = 0.975) -> Column:
    """``t_quantile(p, df)`` for an integer column, null below one degree of freedom."""
    table = F.array(*[F.lit(t_quantile(p, k)) for k in range(1, TABLE_DF + 1)])
    series = sum(F.lit(c) / F.pow(df.cast("double"), F.lit(i)) for i, c in enumerate(_series_terms(p)))
    return F.when(df > TABLE_DF, series).when(df >= 1, F.try_element_at(table, df.cast("int")))
