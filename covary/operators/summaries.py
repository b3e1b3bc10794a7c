"""Grouped summaries of the panel and its inputs: totals, shapes, coverage, sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covary.operators.panel import daily_counts, series_a, series_b


def totals_by_flag(panel: DataFrame, flag: str = "flag", measure: str = "event_count",
                   yes: str = "YES", no: str = "NO", by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Sum of the measure over exactly-``yes`` rows and exactly-``no`` rows, one wide row per group.

    A side without rows totals 0: the table behind a rain / no-rain bar chart.
    """
    def total(v):
        return F.coalesce(F.sum(F.when(F.col(flag) == v, F.col(measure))), F.lit(0)).cast("long")

    return panel.groupBy(*by).agg(total(yes).alias("yes_total"), total(no).alias("no_total"))


def yearly_summary(panel: DataFrame, by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Per group and calendar year: rows, total events, mean reading, YES and NO rows."""
    return panel.groupBy(*by, F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("event_count").cast("long").alias("events"),
        F.avg("reading").alias("mean_reading"),
        F.count(F.when(F.col("flag") == "YES", 1)).alias("yes_rows"),
        F.count(F.when(F.col("flag") == "NO", 1)).alias("no_rows"),
    )


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def panel_coverage(incidents: DataFrame, station: DataFrame, ingested_pages: DataFrame) -> DataFrame:
    """Per area: event days, days missing or repeated in each series, and panel rows.

    The panel has max(1, a) * max(1, b) rows for a day with a station rows and
    b scraped rows, so its size follows from the same counts without a join.
    """
    counts = daily_counts(incidents)
    a = series_a(station).groupBy("area_id", "day").agg(F.count(F.lit(1)).alias("_a"))
    b = series_b(ingested_pages).where(F.col("day").isNotNull()).groupBy("area_id", "day").agg(F.count(F.lit(1)).alias("_b"))
    days = counts.join(a, ["area_id", "day"], "left").join(b, ["area_id", "day"], "left")
    na, nb = F.coalesce(F.col("_a"), F.lit(0)), F.coalesce(F.col("_b"), F.lit(0))
    return days.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("event_days"),
        F.count(F.when(na == 0, 1)).alias("missing_a"),
        F.count(F.when(nb == 0, 1)).alias("missing_b"),
        F.count(F.when(na >= 2, 1)).alias("repeated_a"),
        F.count(F.when(nb >= 2, 1)).alias("repeated_b"),
        F.sum(F.greatest(na, F.lit(1)) * F.greatest(nb, F.lit(1))).cast("long").alias("panel_rows"),
    )


def series_agreement(panel: DataFrame, a: str = "reading_a", b: str = "reading_b", by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Agreement of two readings on rows where both exist: n, mean and largest difference, Pearson r."""
    both = panel.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    diff = F.col(a) - F.col(b)
    m = both.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(diff).alias("mean_diff"),
        F.max(F.abs(diff)).alias("max_abs_diff"),
        F.regr_sxy(F.col(b), F.col(a)).alias("_sab"),
        F.regr_sxx(F.col(b), F.col(a)).alias("_saa"),
        F.regr_syy(F.col(b), F.col(a)).alias("_sbb"),
    )
    ok = (F.col("n") >= 2) & (F.col("_saa") > 0) & (F.col("_sbb") > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_sab") / F.sqrt(F.col("_saa") * F.col("_sbb")))))
    return m.select(*by, "n", "mean_diff", "max_abs_diff", r.alias("r"))


def approx_distinct_reports(incidents: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and an estimate of distinct incident ids per area and day (HyperLogLog++).

    The estimate never exceeds the exact row count.
    """
    counts = incidents.where(F.col("incident_date").isNotNull()).groupBy("area_id", F.col("incident_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("incident_id", rsd).alias("_est")
    )
    return counts.select("area_id", "day", "rows", F.least(F.col("_est"), F.col("rows")).cast("long").alias("distinct_reports"))


def event_count_quantiles(counts: DataFrame, fractions: Sequence[float] = (0.1, 0.5, 0.9),
                          accuracy: int = 10000, by: Sequence[str] = ("area_id",)) -> DataFrame:
    """Approximate quantiles of the daily count per group; rank error about 1 / accuracy."""
    q = F.percentile_approx("event_count", list(fractions), accuracy)
    m = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
    names = [f"p{round(f * 100)}" for f in fractions]
    return m.select(*by, "days", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])
