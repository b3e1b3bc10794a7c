"""The analysis run: daily panel, test battery, report files and chart tables.

Every job takes the session and the folder holding the input tables.  The
panel is built once per job, materialised in the shared checkpoint folder,
and every test reads that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covary import session as S
from covary.functions.columns import encode_flag, nan_to_null
from covary.operators import kendall as K
from covary.operators import panel as P
from covary.operators import ranks as R
from covary.operators import summaries as SM
from covary.operators import tests as TT
from covary.operators import trend as TR
from covary.sources.html_tables import parse_pages
from covary.sources.tables import load
from covary.sources.weather_pages import ingest_monthly_pages

HOT_THRESHOLD = 65.0

# Test families and their tests, in report order.
FAMILIES = [
    ("t_test_pearsons_correlation", ["ttest_threshold", "ttest_columns", "pearson"]),
    ("t_test_rain_pearsons_correlation", ["ttest_welch", "point_biserial"]),
    ("kendalls_correlation", ["kendall", "kendall_flag"]),
    ("spearmans_correlation", ["spearman", "spearman_flag"]),
]

# Label and statistic name of each test in the report files.
REPORT_LABELS = {
    "ttest_threshold": ("T-test of the daily count: reading above 65 against the rest", "T-statistic"),
    "ttest_columns": ("T-test of the reading against the daily count (unpaired)", "T-statistic"),
    "pearson": ("Pearson correlation of the reading and the daily count", "Pearson's Correlation"),
    "ttest_welch": ("Welch t-test of the daily count: rainy days against dry days", "T-statistic"),
    "point_biserial": ("Pearson correlation of the rain flag (1/0) and the daily count", "Pearson's Correlation"),
    "kendall": ("Kendall correlation of the daily count and the reading", "Correlation"),
    "kendall_flag": ("Kendall correlation of the rain flag and the daily count", "Correlation"),
    "spearman": ("Spearman correlation of the daily count and the reading", "correlation"),
    "spearman_flag": ("Spearman correlation of the rain flag and the daily count", "correlation"),
}
# The family whose reports hold label and numbers in one line.
ONE_LINE_FAMILY = "spearmans_correlation"

BATTERY_COLUMNS = ["area_id", "family", "test", "n", "statistic", "dof", "p_value"]


# ---------------------------------------------------------------- inputs


def series_b_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scraped daily series from the stored weather pages."""
    return ingest_monthly_pages(parse_pages(load(spark, base_dir, "weather_pages")))


def build_panel(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """The daily panel of a dataset folder, not yet materialised."""
    S.tune(spark)
    incidents = load(spark, base_dir, "incident_reports")
    station = load(spark, base_dir, "station_daily")
    return P.daily_panel(incidents, station, series_b_rows(spark, base_dir), by)


def materialised_panel(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """The panel, computed once and kept in the shared checkpoint folder."""
    return S.cut_lineage(build_panel(spark, base_dir, by))


# ---------------------------------------------------------------- tests on a panel


def heat_samples(threshold: float = HOT_THRESHOLD) -> tuple[Column, Column]:
    """Daily counts with a reading above the threshold, and the others."""
    return tuple(F.when(hot, F.col("event_count")) for hot in (F.col("reading") > threshold, F.col("reading") <= threshold))


def rain_samples() -> tuple[Column, Column]:
    """Daily counts of days with rain, and of those without."""
    return tuple(F.when(F.col("flag") == flag, F.col("event_count")) for flag in ("YES", "NO"))


def ttest_threshold(panel: DataFrame, threshold: float = HOT_THRESHOLD) -> DataFrame:
    return TT.pooled_ttest(panel, *heat_samples(threshold))


def ttest_columns(panel: DataFrame) -> DataFrame:
    return TT.pooled_ttest(panel, F.col("reading"), F.col("event_count"))


def ttest_welch(panel: DataFrame) -> DataFrame:
    return TT.welch_ttest(panel, *rain_samples())


def pearson(panel: DataFrame) -> DataFrame:
    return TT.pearson(panel, "reading", "event_count")


def point_biserial(panel: DataFrame) -> DataFrame:
    return TT.pearson(panel.withColumn("_flag01", encode_flag("flag")), "_flag01", "event_count")


def kendall(panel: DataFrame) -> DataFrame:
    return K.kendall_tau_b(panel, "event_count", "reading")


def kendall_flag(panel: DataFrame) -> DataFrame:
    return K.kendall_tau_b(panel, "event_count", "flag")


def spearman(panel: DataFrame) -> DataFrame:
    return R.spearman(panel, "event_count", "reading")


def spearman_flag(panel: DataFrame) -> DataFrame:
    return R.spearman(panel, "flag", "event_count")


TESTS = {
    "ttest_threshold": ttest_threshold,
    "ttest_columns": ttest_columns,
    "pearson": pearson,
    "ttest_welch": ttest_welch,
    "point_biserial": point_biserial,
    "kendall": kendall,
    "kendall_flag": kendall_flag,
    "spearman": spearman,
    "spearman_flag": spearman_flag,
}


def moment_tests(panel: DataFrame) -> DataFrame:
    """All t-tests and Pearson tests from one aggregation: area_id, test, n, statistic, dof, p_value."""
    count, reading = F.col("event_count"), F.col("reading")
    samples = {
        "ttest_threshold": (heat_samples(), TT.pooled_t),
        "ttest_columns": ((reading, count), TT.pooled_t),
        "ttest_welch": (rain_samples(), TT.welch_t),
    }
    correlated = {"pearson": reading, "point_biserial": encode_flag("flag")}
    moments = panel.groupBy("area_id").agg(
        *[TT.two_samples(*pair).alias(test) for test, (pair, _) in samples.items()],
        *[TT.comoments(x, count).alias(test) for test, x in correlated.items()],
    )
    results = {test: (F.col(test)["n1"] + F.col(test)["n2"], *result(F.col(test))) for test, (_, result) in samples.items()}
    for test in correlated:
        m = F.col(test)
        results[test] = (m["n"], *TT.correlation_from_moments(m["n"], m["sxy"], m["sxx"], m["syy"]))
    rows = [
        F.struct(F.lit(test).alias("test"), n.alias("n"), statistic.alias("statistic"), dof.alias("dof"), p.alias("p_value"))
        for test, (n, statistic, dof, p) in results.items()
    ]
    return moments.select("area_id", F.inline(F.array(*rows)))


def rank_tests(panel: DataFrame) -> DataFrame:
    """Both Kendall and both Spearman tests from one set of pairs: area_id, test, n, statistic, dof, p_value.

    Reading and flag share one column of (number, text) pairs, which order like their only value.
    """
    number = F.when(F.col("reading").isNotNull(), F.struct(F.col("reading").alias("number"), F.lit(None).cast("string").alias("text")))
    text = F.when(F.col("flag").isNotNull(), F.struct(F.lit(None).cast("double").alias("number"), F.col("flag").alias("text")))
    both = F.array(F.struct(F.lit("").alias("ending"), number.alias("other")), F.struct(F.lit("_flag").alias("ending"), text.alias("other")))
    rows = panel.select("area_id", "event_count", F.inline(both))
    pairs = R.distinct_pairs(rows, ["area_id", "ending"], "event_count", "other")
    x_below, y_below = R.pair_values_below(pairs)
    tested = [
        result.withColumn("test", F.concat(F.lit(test), "ending")).drop("ending")
        for test, result in (("kendall", K.tau_of_pairs(pairs, y_below)), ("spearman", R.rho_of_pairs(pairs, x_below, y_below)))
    ]
    names = F.array(*[F.lit(test) for test in ("kendall", "kendall_flag", "spearman", "spearman_flag")])
    every = panel.select("area_id").distinct().select("area_id", F.explode(names).alias("test"))
    found = TT.every_group(every, ["area_id", "test"], tested[0].unionByName(tested[1]))
    return found.withColumn("dof", F.when(F.col("test").startswith("spearman"), R.dof_of_pairs()))


def analysis_report(panel: DataFrame) -> DataFrame:
    """All nine tests on one panel: one row per area and test."""
    family = F.create_map(*[F.lit(x) for name, tests in FAMILIES for test in tests for x in (test, name)])
    tested = moment_tests(panel).unionByName(rank_tests(panel))
    return tested.withColumn("family", family[F.col("test")]).select(*BATTERY_COLUMNS)


def report_lines(report: DataFrame) -> DataFrame:
    """Lines of the per-area, per-family report files: a label line and the numbers, or both in one line.

    Numbers are written at full double precision; NULL is written as ``nan``.
    """
    def of_test(values: dict) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("test")]

    place = of_test({test: i for _, tests in FAMILIES for i, test in enumerate(tests)})
    label, name = (of_test({test: texts[k] for test, texts in REPORT_LABELS.items()}) for k in (0, 1))
    statistic, p_value = (F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in ("statistic", "p_value"))
    numbers = F.concat(name, F.lit("="), statistic, F.lit(", p-value="), p_value)

    def line(number: Column, text: Column, *values: Column) -> Column:
        return F.struct(number.cast("int").alias("line_no"), text.alias("text"), *[v.cast("double").alias(c) for v, c in zip(values, ("statistic", "p_value"), strict=True)])

    own, none = (F.col("statistic"), F.col("p_value")), (F.lit(None), F.lit(None))
    lines = F.when(F.col("family") == ONE_LINE_FAMILY, F.array(line(place + 1, F.concat(label, F.lit(": "), numbers), *own))).otherwise(
        F.array(line(2 * place + 1, label, *none), line(2 * place + 2, numbers, *own))
    )
    return report.select("area_id", "family", F.inline(lines))


def write_report_files(lines: DataFrame, path: str) -> None:
    """One text file per area and family under ``path/area_id=../family=..``, lines in order."""
    (
        lines.repartition("area_id", "family")
        .sortWithinPartitions("area_id", "family", "line_no")
        .select("area_id", "family", "text")
        .write.mode("overwrite")
        .partitionBy("area_id", "family")
        .text(path)
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read report files back into (area_id, family, line_no, statistic, p_value)."""
    files = spark.read.text(path, wholetext=True)
    lines = files.select(
        F.col("area_id").cast("long").alias("area_id"),
        F.col("family").cast("string").alias("family"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("_pos", "_line"),
    )
    pattern = r"^[^=]+=([^,=]+), p-value=([^=]+)$"
    stat = F.when(F.col("_line").rlike(pattern), F.expr(f"try_cast(regexp_extract(_line, '{pattern}', 1) as double)"))
    pval = F.when(F.col("_line").rlike(pattern), F.expr(f"try_cast(regexp_extract(_line, '{pattern}', 2) as double)"))
    return lines.select(
        "area_id", "family", (F.col("_pos") + 1).cast("int").alias("line_no"),
        nan_to_null(stat).alias("statistic"), nan_to_null(pval).alias("p_value"),
    )


# ---------------------------------------------------------------- jobs


def run_daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the panel, write it as a table partitioned by area (replacing any earlier run), read it back."""
    out = S.job_output(spark, "daily_panel", base_dir) + "/panel"
    build_panel(spark, base_dir).write.mode("overwrite").partitionBy("area_id").parquet(out)
    return read_panel(spark, out)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        F.col("area_id").cast("long").alias("area_id"), "day", "event_count", "flag", "reading_a", "reading_b", "reading"
    )


def run_test(name: str):
    """Job running one test of the battery on a dataset folder's panel."""
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return TESTS[name](materialised_panel(spark, base_dir))

    job.__name__ = f"run_{name}"
    job.__doc__ = f"The {name} test of every area's daily panel."
    return job


run_ttest_threshold = run_test("ttest_threshold")
run_ttest_columns = run_test("ttest_columns")
run_pearson = run_test("pearson")
run_ttest_welch = run_test("ttest_welch")
run_point_biserial = run_test("point_biserial")
run_kendall = run_test("kendall")
run_kendall_flag = run_test("kendall_flag")
run_spearman = run_test("spearman")
run_spearman_flag = run_test("spearman_flag")


def run_analysis_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All nine tests per area on one materialised panel."""
    return analysis_report(materialised_panel(spark, base_dir)).select(*BATTERY_COLUMNS)


def run_write_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one report file per area and family, and return their lines read back."""
    out = S.job_output(spark, "write_report", base_dir) + "/reports"
    report = S.cut_lineage(analysis_report(materialised_panel(spark, base_dir)))
    write_report_files(report_lines(report), out)
    return read_report_files(spark, out)


def run_analyze(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole analysis run.

    Writes the panel (partitioned by area), then from that written copy the
    report files, the rain totals and the yearly trend lines, each replacing
    the previous run's; returns the battery's rows.
    """
    root = S.job_output(spark, "analyze_run", base_dir)
    build_panel(spark, base_dir).write.mode("overwrite").partitionBy("area_id").parquet(root + "/panel")
    panel = read_panel(spark, root + "/panel")
    report = S.cut_lineage(analysis_report(panel))
    write_report_files(report_lines(report), root + "/reports")
    SM.totals_by_flag(panel).write.mode("overwrite").parquet(root + "/rain_totals")
    TR.trend_by_year(panel).write.mode("overwrite").parquet(root + "/yearly_trends")
    return report.select(*BATTERY_COLUMNS)


def run_totals_by_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.totals_by_flag(build_panel(spark, base_dir))


def run_yearly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.yearly_summary(build_panel(spark, base_dir))


def run_trend_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.trend_by_year(build_panel(spark, base_dir)).select("area_id", "year", "n", "slope", "intercept")


def run_trend_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% bootstrap band (1,000 seeded replicates, 100 grid points) around each area-year line."""
    return TR.trend_band(materialised_panel(spark, base_dir), seed=20190101)


def run_series_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.series_agreement(build_panel(spark, base_dir))


def run_panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    S.tune(spark)
    return SM.panel_coverage(
        load(spark, base_dir, "incident_reports"), load(spark, base_dir, "station_daily"), series_b_rows(spark, base_dir)
    ).select("area_id", "event_days", "missing_a", "missing_b", "repeated_a", "repeated_b", "panel_rows")


def run_split_by_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    from covary.operators.splits import split_by_flag

    return split_by_flag(build_panel(spark, base_dir), "flag", "event_count")


def run_split_by_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    from covary.operators.splits import split_by_threshold

    return split_by_threshold(build_panel(spark, base_dir), "reading", "event_count", HOT_THRESHOLD)


def run_pooled_spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman's rho over every area's panel rows together, ranked exactly at full scale."""
    return R.spearman(materialised_panel(spark, base_dir), "event_count", "reading", by=())


def run_pooled_kendall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kendall's tau-b over every area's panel rows together."""
    return K.kendall_tau_b(materialised_panel(spark, base_dir), "event_count", "reading", by=())


def run_approx_pooled_spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman's rho over the pooled panel from quantile-binned ranks."""
    return R.approx_spearman(materialised_panel(spark, base_dir), "event_count", "reading").select("n", "statistic", "p_value")


def _category(c):
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def category_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily panel with one row per area, day and incident category (trimmed, lower-cased).

    Rows without a category are left out; a category's days without an
    incident have no row, as in the plain panel.
    """
    S.tune(spark)
    incidents = load(spark, base_dir, "incident_reports")
    incidents = incidents.withColumn("category", _category("incident_category")).where(F.col("category").isNotNull())
    return P.daily_panel(incidents, load(spark, base_dir, "station_daily"), series_b_rows(spark, base_dir), by=("category",))


def run_category_pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r of reading and daily count per area and incident category (trimmed, lower-cased)."""
    return TT.pearson(category_panel(spark, base_dir), "reading", "event_count", by=("area_id", "category"))


def run_category_spearman(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rho of daily count and reading per area and incident category: the rank-based
    companion of the category Pearson r, robust to a few extreme days."""
    panel = S.cut_lineage(category_panel(spark, base_dir))
    return R.spearman(panel, "event_count", "reading", by=("area_id", "category"))


def run_category_rain_welch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does rain shift some kinds of incident and not others? Welch t-test of the daily count on
    YES days against NO days per area and incident category (trimmed, lower-cased)."""
    panel = category_panel(spark, base_dir)
    return TT.welch_ttest(panel, *rain_samples(), by=("area_id", "category"))


def kendall_by_year(panel: DataFrame) -> DataFrame:
    """Kendall tau-b of daily count and reading per area and calendar year of the day."""
    with_year = panel.withColumn("year", F.year("day"))
    return K.kendall_tau_b(with_year, "event_count", "reading", by=("area_id", "year"))


def run_kendall_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kendall tau-b per area and year, to see whether the association holds from year to year."""
    return kendall_by_year(materialised_panel(spark, base_dir))


def run_district_rain_welch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch t-test of rainy against dry days per area and police district."""
    S.tune(spark)
    incidents = load(spark, base_dir, "incident_reports").where(F.col("police_district").isNotNull())
    panel = P.daily_panel(incidents, load(spark, base_dir, "station_daily"), series_b_rows(spark, base_dir), by=("police_district",))
    return TT.welch_ttest(panel, *rain_samples(), by=("area_id", "police_district"))


def lag_pearson(panel: DataFrame, lag_days: int = 1) -> DataFrame:
    """Pearson r of each panel row's daily count and the reading ``lag_days`` days earlier, per area.

    The earlier reading is the mean of that day's non-null panel readings, so
    a day with several series rows counts once; a row whose earlier day has
    no panel row or no reading is left out.  An equi-join on (area, day), so
    no area is ever ordered in one task.
    """
    earlier = panel.groupBy("area_id", F.date_add("day", lag_days).alias("day")).agg(F.avg("reading").alias("reading_before"))
    pairs = panel.select("area_id", "day", "event_count").join(earlier, ["area_id", "day"])
    return TT.pearson(pairs, "reading_before", "event_count")


def run_lag_pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the weather act with a delay? Pearson r of the daily count and the previous day's reading, per area."""
    return lag_pearson(materialised_panel(spark, base_dir))
