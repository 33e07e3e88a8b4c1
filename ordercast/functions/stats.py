"""Probability functions as Column expressions.

Spark has no ``erf`` or incomplete beta, but the JVM already ships Apache
Commons Math; ``reflect`` calls its static methods row by row on the executors,
without any Python round trip.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method), *args).cast("double")


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x), NULL for NULL input."""
    erfc = _call("org.apache.commons.math3.special.Erf", "erfc",
                 (-x / F.lit(math.sqrt(2.0))).cast("double"))
    return F.when(x.isNotNull(), F.lit(0.5) * erfc)


def normal_sf(x: Column) -> Column:
    """Upper tail 1 - Phi(x), computed directly so that it keeps precision."""
    erfc = _call("org.apache.commons.math3.special.Erf", "erfc",
                 (x / F.lit(math.sqrt(2.0))).cast("double"))
    return F.when(x.isNotNull(), F.lit(0.5) * erfc)


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    return _call("org.apache.commons.math3.special.Beta", "regularizedBeta",
                 x.cast("double"), a.cast("double"), b.cast("double"))


def student_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a Student t statistic with ``df`` degrees of freedom.

    P(|T| > |t|) = I_{df / (df + t^2)}(df / 2, 1 / 2).
    """
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  regularized_beta(x, df / 2.0, F.lit(0.5)))


def normal_quantile(p: float) -> float:
    """Exact standard normal quantile, evaluated once on the driver as a literal."""
    return NormalDist().inv_cdf(p)


# z multipliers of the usual central interval widths, as the published
# forecasting code hard-codes them (width 0.8 -> 1.282, 0.9 -> 1.645, 0.95 -> 1.96).
INTERVAL_Z = {0.8: 1.282, 0.9: 1.645, 0.95: 1.960}


def interval_z(width: float) -> float:
    """z multiplier of a central interval: the tabled value, else the exact quantile."""
    for w, z in INTERVAL_Z.items():
        if abs(w - width) < 1e-12:
            return z
    return normal_quantile(0.5 + width / 2.0)
