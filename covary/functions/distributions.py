"""Two-sided tail probabilities computed inside the JVM.

Spark SQL has no t or normal distribution, but it ships Apache Commons Math,
whose regularised incomplete beta and complementary error function are
reached through ``try_reflect``.  The call is non-deterministic to the
optimiser, so these expressions belong after an aggregate, never inside one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom.

    Equals the regularised incomplete beta I(dof / (dof + t^2); dof/2, 1/2).
    NULL when either input is NULL or ``dof`` is not positive.
    """
    t = t.cast("double")
    dof = dof.cast("double")
    x = dof / (dof + t * t)
    p = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, dof / 2.0, F.lit(0.5)).cast("double")
    ok = t.isNotNull() & dof.isNotNull() & (dof > 0) & ~F.isnan(t)
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal: erfc(|z| / sqrt(2))."""
    z = z.cast("double")
    p = F.try_reflect(F.lit(_ERF), F.lit("erfc"), F.abs(z) / F.lit(2.0**0.5)).cast("double")
    return F.when(z.isNotNull() & ~F.isnan(z), p)
