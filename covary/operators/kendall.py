"""Kendall's tau-b without a pair join.

S, concordant minus discordant pairs, is counted in O(n log k) rows, where k
is the number of distinct values of y:

1. identical (x, y) pairs are merged into one row with a count;
2. y gets a zero-based dense rank r; every row is repeated once per bit b of r;
3. two rows whose ranks first differ at bit b share the prefix r >> (b + 1)
   and differ in bit b, the row with the bit set having the larger y;
4. inside each (b, prefix) group, ordered by x, running sums give for every
   x the rows with bit 0 (c0) and bit 1 (c1) at strictly smaller x, and
   S = sum(c1 * c0_below - c0 * c1_below).

Every pair is counted exactly once, at the highest bit where its ranks
differ; pairs tied in x or y count as neither.  The running sums are those of
:mod:`covary.operators.ranks`, so no partition grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covary.functions.distributions import normal_two_sided_p
from covary.operators.ranks import distinct_pairs, rows_below, values_below
from covary.operators.tests import _drop_all, _groups, every_group


def _tie_terms(counts: DataFrame, tag: str) -> DataFrame:
    """Sums over the ties of one column; ``counts`` has a row with ``cnt`` for each distinct value."""
    k = F.col("cnt").cast("double")
    return counts.groupBy("_g").agg(
        F.sum(k * (k - 1) / 2).alias(f"a{tag}"),
        F.sum(k * (k - 1) * (k - 2)).alias(f"b{tag}"),
        F.sum(k * (k - 1) * (2 * k + 5)).alias(f"c{tag}"),
    )


def _terms(pairs: DataFrame, y_below: DataFrame) -> DataFrame:
    """n, S and the tie terms of each group ``_g``."""
    # the zero-based dense rank of a y is the number of distinct values below it
    nbits = y_below.groupBy("_g").agg(
        F.greatest(F.lit(1), F.ceil(F.log2(F.max("one_below") + 1))).cast("int").alias("_bits")
    )
    ranked = pairs.join(y_below.select("_g", "_y", F.col("one_below").alias("_r")), ["_g", "_y"]).join(nbits, "_g")
    bit = F.expr("shiftright(_r, _b) & 1")
    cells = (
        ranked.withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)))
        .groupBy("_g", "_b", F.expr("shiftright(_r, _b + 1)").alias("_prefix"), "_x")
        .agg(F.sum(F.when(bit == 0, F.col("_c")).otherwise(0)).alias("_c0"), F.sum(F.when(bit == 1, F.col("_c")).otherwise(0)).alias("_c1"))
    )
    s = rows_below(cells, ["_g", "_b", "_prefix"], "_x", ["_c0", "_c1"]).groupBy("_g").agg(
        F.sum(F.col("_c1") * F.col("_c0_below") - F.col("_c0") * F.col("_c1_below")).cast("long").alias("s")
    )
    n = pairs.groupBy("_g").agg(F.sum("_c").alias("n"))
    x_counts = pairs.groupBy("_g", "_x").agg(F.sum("_c").alias("cnt"))
    return n.join(s, "_g", "left").join(_tie_terms(x_counts, "x"), "_g").join(_tie_terms(y_below, "y"), "_g")


def tau_of_pairs(pairs: DataFrame, y_below: DataFrame) -> DataFrame:
    """Kendall's tau-b per group of distinct pairs: the keys, n, statistic, dof (NULL), p_value.

    ``y_below`` holds the values below each ``_y``, as :func:`covary.operators.ranks.values_below` counts them.
    """
    stats = _terms(pairs, y_below)
    nd = F.col("n").cast("double")
    n0 = nd * (nd - 1) / 2
    m = nd * (nd - 1)
    sval = F.coalesce(F.col("s"), F.lit(0)).cast("double")
    ok = (F.col("n") >= 3) & (F.col("ax") < n0) & (F.col("ay") < n0)
    tau = F.when(ok, sval / F.sqrt((n0 - F.col("ax")) * (n0 - F.col("ay"))))
    var = (
        (m * (2 * nd + 5) - F.col("cx") - F.col("cy")) / 18
        + 2 * F.col("ax") * F.col("ay") / m
        + F.col("bx") * F.col("by") / (9 * m * (nd - 2))
    )
    z = F.when(ok & (var > 0), sval / F.sqrt(var))
    return stats.select(
        "_g.*", "n", tau.alias("statistic"), F.lit(None).cast("double").alias("dof"), normal_two_sided_p(z).alias("p_value")
    )


def kendall_tau_b(df: DataFrame, x: str, y: str, by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Kendall's tau-b of x and y per group with a normal-approximation p-value.

    Rows where either value is NULL are dropped.  x and y may be of any orderable
    type (text orders by code point).  Result: by..., n, statistic, dof (NULL),
    p_value; statistic and p_value are NULL when n < 3 or a column is constant.
    """
    df, keys = _groups(df, by)
    pairs = distinct_pairs(df, keys, x, y)
    return _drop_all(every_group(df, keys, tau_of_pairs(pairs, values_below(pairs, "_y"))))
