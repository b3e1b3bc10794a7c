"""Least-squares trend lines per group and their bootstrap confidence band."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID_POINTS = 100
#: Rows of the panel that one task repeats for every replicate.
ROWS_PER_TASK = 20_000
REPLICATES = 1000
POISSON_TERMS = 12


def trend_lines(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Line of y on x per group: n, slope = Sxy / Sxx, intercept = mean(y) - slope * mean(x).

    Rows with a NULL x or y are left out; slope and intercept are NULL when
    n < 2 or x is constant.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.groupBy(*by).agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_avgx(yc, xc).alias("mx"),
        F.regr_avgy(yc, xc).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return m.select(*by, "n", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"))


def trend_by_year(panel: DataFrame, x: str = "reading", y: str = "event_count", by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Trend line of y on x per group and calendar year of ``day``."""
    rows = panel.where(F.col(x).isNotNull()).withColumn("year", F.year("day"))
    return trend_lines(rows, x, y, [*by, "year"])


def _poisson1(u):
    """Inverse-CDF draw of a Poisson(1) count from a uniform u in [0, 1)."""
    cdf, term, k = 0.0, math.exp(-1.0), 0
    draw = F.lit(0)
    for k in range(POISSON_TERMS):
        cdf += term
        draw = draw + F.when(u >= F.lit(cdf), 1).otherwise(0)
        term /= k + 1
    return draw


def trend_band(
    panel: DataFrame,
    x: str = "reading",
    y: str = "event_count",
    by: Sequence[str] = ("area_id",),
    seed: int = 0,
    replicates: int = REPLICATES,
    grid: int = GRID_POINTS,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap confidence band around each group-year trend line.

    Resampling is a seeded Poisson bootstrap: in replicate b every row gets a
    Poisson(1) weight drawn from a hash of (seed, b, row), so the band is
    repeatable and needs no shuffle of raw rows.  Weighted moments per
    replicate give the refitted lines; the band is their percentile at each
    of ``grid`` points spread evenly over the group's x range, taken from
    each group's at most ``replicates`` lines in one task.
    """
    keys = [*by, "year"]
    rows = panel.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("year", F.year("day"))
    lines = trend_lines(rows, x, y, keys).where(F.col("slope").isNotNull())
    ranges = rows.groupBy(*keys).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))

    # equal rows are numbered, so that each is drawn by itself
    numbered = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies")).withColumn("_copy", F.explode(F.expr("sequence(1, _copies)")))
    row_hash = F.xxhash64(*rows.columns, "_copy")
    # every row is repeated once per replicate: spread the rows over all task slots, or more tasks if there are many rows, so that
    # the repetition and the partial sums run in parallel
    tasks = max(panel.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    reps = numbered.join(lines.select(*keys), keys, "left_semi").repartition(tasks).select(
        *keys,
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
        row_hash.alias("_h"),
        F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_rep"),
    )
    u = (F.xxhash64(F.lit(seed), F.col("_rep"), F.col("_h")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    # the draw is positive exactly when u >= P(0) = e^-1: filtering on u drops
    # the zero-weight rows without evaluating the draw twice
    drawn = reps.select(*keys, "_rep", "_x", "_y", u.alias("_u")).where(F.col("_u") >= F.lit(math.exp(-1.0)))
    weighted = drawn.withColumn("_w", _poisson1(F.col("_u")))
    w, wx, wy = F.col("_w").cast("double"), F.col("_x"), F.col("_y")
    fits = weighted.groupBy(*keys, "_rep").agg(
        F.sum(w).alias("sw"),
        F.sum(w * wx).alias("sx"),
        F.sum(w * wy).alias("sy"),
        F.sum(w * wx * wx).alias("sxx"),
        F.sum(w * wx * wy).alias("sxy"),
    )
    sxx_c = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
    sxy_c = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw")
    refits = fits.select(
        *keys,
        F.when(sxx_c > 1e-12 * F.greatest(F.lit(1.0), F.col("sxx")), sxy_c / sxx_c).alias("_b"),
        (F.col("sx") / F.col("sw")).alias("_mx"),
        (F.col("sy") / F.col("sw")).alias("_my"),
    ).where(F.col("_b").isNotNull())

    band = band_percentiles(refits.join(ranges, keys), keys, grid, level)
    grid_pts = ranges.select(
        *keys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_idx")
    ).select(*keys, "grid_idx", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("grid_idx") / (grid - 1)).alias("x"))
    fit = F.col("intercept") + F.col("slope") * F.col("x")
    return (
        grid_pts.join(band, [*keys, "grid_idx"])
        .join(lines.select(*keys, "slope", "intercept"), keys)
        .select(
            *keys,
            F.col("grid_idx").cast("int").alias("grid_idx"),
            "x",
            fit.alias("fit"),
            F.least(F.col("_qlo"), fit).alias("lower"),
            F.greatest(F.col("_qhi"), fit).alias("upper"),
        )
    )


def band_percentiles(refits: DataFrame, keys: Sequence[str], grid: int, level: float) -> DataFrame:
    """Lower and upper percentiles of the refitted lines at each grid point, one group per task.

    ``refits`` holds one row per group and replicate (keys..., _b, _mx, _my,
    _lo, _hi), so a group has at most as many rows as there are replicates:
    a bound set by the caller, not by the data.  Each group's lines are
    evaluated on the grid as one replicates x grid matrix and the
    percentiles are taken along the replicates.
    """
    keys = list(keys)
    schema = T.StructType(
        [T.StructField(k, refits.schema[k].dataType) for k in keys]
        + [T.StructField("grid_idx", T.IntegerType()), T.StructField("_qlo", T.DoubleType()), T.StructField("_qhi", T.DoubleType())]
    )
    tail = 100 * (1 - level) / 2

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = float(pdf["_lo"].iloc[0]), float(pdf["_hi"].iloc[0])
        idx = np.arange(grid)
        xs = lo + (hi - lo) * idx / (grid - 1)
        b, mx, my = (pdf[c].to_numpy(dtype=float)[:, None] for c in ("_b", "_mx", "_my"))
        qlo, qhi = np.percentile(my + b * (xs[None, :] - mx), [tail, 100 - tail], axis=0)
        out = pd.DataFrame({k: [pdf[k].iloc[0]] * grid for k in keys})
        out["grid_idx"], out["_qlo"], out["_qhi"] = idx.astype("int32"), qlo, qhi
        return out

    return refits.select(*keys, "_b", "_mx", "_my", "_lo", "_hi").groupBy(*keys).applyInPandas(per_group, schema)
