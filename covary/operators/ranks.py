"""Distributed ranking: average ranks, Spearman's rho, and an approximate rho.

``Window.orderBy`` without a partition sends every row to one task, so ranks
are built from bounded pieces instead:

1. rows are pre-aggregated to one row per distinct value (a hot value that
   holds a third of the data becomes one row with a large count);
2. distinct values are range-partitioned by group and value, which works for
   every type that can be ordered; running sums run inside one group's share
   of one partition, and the number of partitions follows the data;
3. the totals of a group's earlier partitions are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covary import session as S
from covary.operators.tests import _drop_all, _groups, correlation_from_moments, every_group


def rows_below(counts: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]) -> DataFrame:
    """For each row of ``counts`` (distinct on keys + value), the sums of ``weights`` over strictly smaller values.

    Adds ``<weight>_below`` columns.  Keys must not be NULL.
    """
    keys = list(keys)
    # written once, so that every later step sees the same partition numbers
    parts = S.cut_lineage(counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy(*keys, "_part").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    offsets = totals.select(
        *keys, "_part", *[F.coalesce(F.sum(f"_t_{w}").over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights]
    )
    out = parts.join(offsets, keys + ["_part"])
    for w in weights:
        out = out.withColumn(f"{w}_below", F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0)))
    return out.drop("_part", *[f"_off_{w}" for w in weights])


def least_above(rows: DataFrame, keys: Sequence[str], value: str, measure: str, out: str, itself: bool = True) -> DataFrame:
    """``rows`` (distinct on keys + value) with the least ``measure`` of all rows of their group with a greater ``value``.

    The row's own measure counts too if ``itself``.  Like :func:`rows_below` it works on shares of a group.  Keys must not be NULL.
    """
    keys = list(keys)
    parts = S.cut_lineage(rows.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy(*keys, "_part").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    least = parts.groupBy(*keys, "_part").agg(F.min(measure).alias("_least")).select(*keys, "_part", F.min("_least").over(later).alias("_later"))
    return parts.join(least, keys + ["_part"]).withColumn(out, F.least(F.min(measure).over(inside), "_later")).drop("_part", "_later")


def values_below(df: DataFrame, value: str, weight: str = "_c") -> DataFrame:
    """Every distinct value per group ``_g`` with its rows, and the rows and distinct values below it.

    Result: _g, value, cnt, cnt_below, one, one_below.  ``weight`` is the count column of pre-aggregated rows.
    """
    counts = df.groupBy("_g", value).agg(F.sum(weight).cast("long").alias("cnt")).withColumn("one", F.lit(1))
    return rows_below(counts, ["_g"], value, ["cnt", "one"])


def pair_values_below(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The :func:`values_below` of ``_x`` and of ``_y`` of :func:`distinct_pairs`, from one running sum over both columns."""
    def only(column: str) -> Column:
        # a value of one column beside a NULL for the other, so that both kinds share one type
        return F.struct(F.lit(column).alias("_of"), F.struct(*[
            (F.col(c) if c == column else F.lit(None).cast(pairs.schema[c].dataType)).alias(c) for c in ("_x", "_y")
        ]).alias("_v"))

    values = pairs.select("_g", "_c", F.inline(F.array(only("_x"), only("_y"))))
    counts = values.groupBy("_g", "_of", "_v").agg(F.sum("_c").cast("long").alias("cnt")).withColumn("one", F.lit(1))
    below = rows_below(counts, ["_g", "_of"], "_v", ["cnt", "one"])
    return tuple(
        below.where(F.col("_of") == c).select("_g", F.col(f"_v.{c}").alias(c), "cnt", "cnt_below", "one", "one_below") for c in ("_x", "_y")
    )


def average_of_ties() -> Column:
    """Average rank of a value of :func:`values_below`: 1-based, ties share the mean of their positions."""
    return F.col("cnt_below") + (F.col("cnt") + 1) / 2.0


def distinct_pairs(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Complete pairs merged to one row each with their count: (_g, _x, _y, _c), written once.

    ``_g`` holds the keys in a struct, which unlike them is never NULL and so can be joined on.
    """
    return S.cut_lineage(
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.struct(*keys).alias("_g"), F.col(x).alias("_x"), F.col(y).alias("_y"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def average_rank(df: DataFrame, value: str, by: Sequence[str] = ("area_id",), out: str = "rank") -> DataFrame:
    """``df`` with the average rank of ``value`` within its group (NULL values get NULL)."""
    df, keys = _groups(df, by)
    df = S.cut_lineage(df.withColumn("_g", F.struct(*keys)))
    counts = df.where(F.col(value).isNotNull()).groupBy("_g", value).agg(F.count(F.lit(1)).alias("_c"))
    ranks = values_below(counts, value).select("_g", value, average_of_ties().alias(out))
    return _drop_all(df.join(ranks, ["_g", value], "left").drop("_g"))


def dof_of_pairs() -> Column:
    """Degrees of freedom of a correlation of ``n`` pairs, also where there are none."""
    return (F.col("n") - 2).cast("double")


def rho_of_pairs(pairs: DataFrame, x_below: DataFrame, y_below: DataFrame) -> DataFrame:
    """Spearman's rho per group of :func:`distinct_pairs`: the keys, n, statistic, dof, p_value.

    ``x_below`` and ``y_below`` are the :func:`pair_values_below`.  Pearson's r of the ranks is taken from weighted sums
    centred at the known mean rank (n + 1) / 2.
    """
    rx = x_below.select("_g", "_x", average_of_ties().alias("_rx"))
    ry = y_below.select("_g", "_y", average_of_ties().alias("_ry"))
    n = pairs.groupBy("_g").agg(F.sum("_c").alias("n"))
    ranked = pairs.join(rx, ["_g", "_x"]).join(ry, ["_g", "_y"]).join(n, "_g")
    mid = (F.col("n") + 1) / 2.0
    dx, dy, c = F.col("_rx") - mid, F.col("_ry") - mid, F.col("_c")
    m = ranked.groupBy("_g").agg(
        F.first("n").alias("n"),
        F.sum(c * dx * dy).alias("sxy"),
        F.sum(c * dx * dx).alias("sxx"),
        F.sum(c * dy * dy).alias("syy"),
    )
    r, dof, p = correlation_from_moments(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy"))
    return m.select("_g.*", "n", r.alias("statistic"), dof.alias("dof"), p.alias("p_value"))


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Spearman's rho of x and y per group, over rows where both are non-null."""
    df, keys = _groups(df, by)
    pairs = distinct_pairs(df, keys, x, y)
    return _drop_all(every_group(df, keys, rho_of_pairs(pairs, *pair_values_below(pairs)))).withColumn("dof", dof_of_pairs())


def approx_spearman(df: DataFrame, x: str, y: str, resolution: int = 2000) -> DataFrame:
    """Spearman's rho over all rows from quantile-binned ranks, with exact n.

    Each column is cut at ``resolution`` approximate quantiles
    (``QuantileDiscretizer``: one sketch pass, then a binary search per row in
    the JVM).  Equal values always share a bin.  Every row takes the mid rank
    of its bin, from exact bin counts, so a rank is off by at most half a bin,
    about n / (2 * resolution); rho moves far less than 0.005 at the default.
    Rows are reduced to (bin_x, bin_y) counts before anything else, so the
    ranking works on at most resolution^2 cells however large the input.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    binner = QuantileDiscretizer(
        numBuckets=resolution,
        inputCols=["_x", "_y"],
        outputCols=["_ix", "_iy"],
        relativeError=1.0 / (10 * resolution),
        handleInvalid="keep",
    ).fit(rows)
    cells = binner.transform(rows).groupBy("_ix", "_iy").agg(F.count(F.lit(1)).alias("_c"))

    def bin_ranks(col: str) -> DataFrame:
        # at most `resolution` bins: a bounded, single-partition running sum
        per_bin = cells.groupBy(col).agg(F.sum("_c").alias("_k"))
        earlier = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, -1)
        return per_bin.select(col, (F.coalesce(F.sum("_k").over(earlier), F.lit(0)) + (F.col("_k") + 1) / 2.0).alias(col + "_r"))

    ranked = cells.join(F.broadcast(bin_ranks("_ix")), "_ix").join(F.broadcast(bin_ranks("_iy")), "_iy")
    m = ranked.agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("_c") * F.col("_ix_r")).alias("sx"),
        F.sum(F.col("_c") * F.col("_iy_r")).alias("sy"),
        F.sum(F.col("_c") * F.col("_ix_r") * F.col("_iy_r")).alias("sxy_raw"),
        F.sum(F.col("_c") * F.col("_ix_r") * F.col("_ix_r")).alias("sxx_raw"),
        F.sum(F.col("_c") * F.col("_iy_r") * F.col("_iy_r")).alias("syy_raw"),
    )
    n = F.col("n")
    sxy = F.col("sxy_raw") - F.col("sx") * F.col("sy") / n
    sxx = F.col("sxx_raw") - F.col("sx") * F.col("sx") / n
    syy = F.col("syy_raw") - F.col("sy") * F.col("sy") / n
    r, dof, p = correlation_from_moments(n, sxy, sxx, syy)
    return m.select(F.coalesce(n, F.lit(0)).cast("long").alias("n"), r.alias("statistic"), dof.alias("dof"), p.alias("p_value"))
