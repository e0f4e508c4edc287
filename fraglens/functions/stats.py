"""Student t tail probabilities (SciPy is not assumed).

The two-sided p-value of a t statistic with ``df`` degrees of freedom is the
regularized incomplete beta function I_x(df/2, 1/2) at x = df / (df + t^2).
I_x(a, b) is evaluated with its continued fraction (modified Lentz method),
using the symmetry I_x(a, b) = 1 - I_{1-x}(b, a) where the fraction
converges slowly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TINY = 1e-300
_EPS = 3e-16


def _beta_fraction(x: float, a: float, b: float, max_terms: int = 10000) -> float:
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, max_terms + 1):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a + m2 - 1.0) * (a + m2)),
                    -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > _TINY else _TINY)
            c = 1.0 + num / c
            c = c if abs(c) > _TINY else _TINY
            h *= d * c
        if abs(d * c - 1.0) < _EPS:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1, a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(x, a, b) / a
    return 1.0 - front * _beta_fraction(1.0 - x, b, a) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with df degrees of freedom; NaN when undefined."""
    if t is None or df is None or not np.isfinite(t) or not np.isfinite(df) or df <= 0:
        return float("nan")
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


@F.pandas_udf(T.DoubleType())
def _t_pvalue_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else float("nan")
                      for a, b in zip(t, df)], dtype="float64")


def t_pvalue(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value; null where t or df is null.

    Used on test-result tables (one row per tested feature), so the Python
    evaluation is a handful of rows.
    """
    p = _t_pvalue_udf(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & df.isNotNull(), F.nanvl(p, F.lit(None).cast("double")))
