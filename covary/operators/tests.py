"""Two-sample t-tests and Pearson correlation as grouped aggregates.

Each test is one ``groupBy(...).agg(...)`` of counts, means and sample
variances (or centred co-moments), which Spark combines map-side, followed by
a projection that turns the moments into the statistic and its p-value.
Nothing but one row per group reaches the final projection, so the tests
scale with the number of groups, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covary.functions.distributions import t_two_sided_p

GROUP_ALL = "_all"


def _groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Grouping keys; an empty ``by`` pools every row under one constant key."""
    if by:
        return df, list(by)
    return df.withColumn(GROUP_ALL, F.lit(0)), [GROUP_ALL]


def _drop_all(df: DataFrame) -> DataFrame:
    return df.drop(GROUP_ALL) if GROUP_ALL in df.columns else df


def every_group(df: DataFrame, keys: list[str], tested: DataFrame) -> DataFrame:
    """``tested`` with a row of n = 0 for every group of ``df`` without a complete pair; a pooled test always has its row."""
    if GROUP_ALL in keys:
        groups = df.agg(F.coalesce(F.max(GROUP_ALL), F.lit(0)).cast(df.schema[GROUP_ALL].dataType).alias(GROUP_ALL))
    else:
        groups = df.select(*keys).distinct()
    renamed = tested.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return groups.join(renamed, same, "left").drop(*[f"_of_{k}" for k in keys]).withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def two_samples(sample1: Column, sample2: Column) -> Column:
    """Aggregate of counts, means and sample variances of two samples, as one struct.

    The samples are expressions that are NULL for rows outside the sample.
    """
    parts = []
    for tag, value in (("1", sample1.cast("double")), ("2", sample2.cast("double"))):
        parts += [
            F.count(value).alias(f"n{tag}"),
            F.avg(value).alias(f"m{tag}"),
            F.coalesce(F.var_samp(value), F.lit(0.0)).alias(f"v{tag}"),
        ]
    return F.struct(*parts)


def pooled_t(m: Column) -> tuple[Column, Column, Column]:
    """Statistic, dof and p-value of Student's pooled-variance t-test from the moments of two samples.

    statistic and p-value are NULL when a sample is empty, dof < 1 or the pooled variance is 0.
    """
    n1, n2 = m["n1"].cast("double"), m["n2"].cast("double")
    dof = n1 + n2 - 2
    zero = F.lit(0.0)
    vp = ((n1 - 1) * m["v1"] + (n2 - 1) * m["v2"]) / F.nullif(dof, zero)
    t = F.when((dof >= 1) & (vp > 0), (m["m1"] - m["m2"]) / F.sqrt(vp * (1 / F.nullif(n1, zero) + 1 / F.nullif(n2, zero))))
    return t, dof, t_two_sided_p(t, dof)


def welch_t(m: Column) -> tuple[Column, Column, Column]:
    """Statistic, dof and p-value of Welch's unequal-variance t-test from the moments of two samples.

    All are NULL when either sample has fewer than 2 rows or both variances are 0.
    """
    n1, n2 = m["n1"].cast("double"), m["n2"].cast("double")
    a, b = (m[v] / F.nullif(n, F.lit(0.0)) for v, n in (("v1", n1), ("v2", n2)))
    ok = (m["n1"] >= 2) & (m["n2"] >= 2) & ((a + b) > 0)
    t = F.when(ok, (m["m1"] - m["m2"]) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    return t, dof, t_two_sided_p(t, dof)


def _ttest(df: DataFrame, sample1: Column, sample2: Column, by: Sequence[str], result) -> DataFrame:
    df, keys = _groups(df, by)
    moments = df.groupBy(*keys).agg(two_samples(sample1, sample2).alias("_m"))
    t, dof, p = result(F.col("_m"))
    return _drop_all(moments.select(*keys, "_m.n1", "_m.n2", t.alias("statistic"), dof.alias("dof"), p.alias("p_value")))


def pooled_ttest(df: DataFrame, sample1: Column, sample2: Column, by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Student's t-test of sample 1 against sample 2, per group: by..., n1, n2, statistic, dof, p_value."""
    return _ttest(df, sample1, sample2, by, pooled_t)


def welch_ttest(df: DataFrame, sample1: Column, sample2: Column, by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Welch's t-test of sample 1 against sample 2, per group: by..., n1, n2, statistic, dof, p_value."""
    return _ttest(df, sample1, sample2, by, welch_t)


def correlation_from_moments(n: Column, sxy: Column, sxx: Column, syy: Column) -> tuple[Column, Column, Column]:
    """Pearson r, dof and two-sided p-value from centred sums over n pairs.

    r is clamped to [-1, 1]; p is 0 when |r| = 1; r and p are NULL when
    n < 3 or either column is constant.
    """
    ok = (n >= 3) & (sxx > 0) & (syy > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
    dof = (n - 2).cast("double")
    t = r * F.sqrt(dof / (1 - r * r))
    p = F.when(F.abs(r) == 1.0, F.lit(0.0)).otherwise(t_two_sided_p(t, dof))
    return r, dof, F.when(r.isNotNull(), p)


def comoments(x: Column, y: Column) -> Column:
    """Aggregate of the count and the centred co-moments of rows where both values are non-null, as one struct.

    Not ``corr``, which raises on a constant column under ANSI mode.
    """
    x, y = x.cast("double"), y.cast("double")
    return F.struct(
        F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy")
    )


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Pearson r of x and y over rows where both are non-null, with its p-value, per group."""
    df, keys = _groups(df, by)
    moments = df.groupBy(*keys).agg(comoments(F.col(x), F.col(y)).alias("_m")).select(*keys, "_m.*")
    r, dof, p = correlation_from_moments(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy"))
    return _drop_all(moments.select(*keys, "n", r.alias("statistic"), dof.alias("dof"), p.alias("p_value")))
