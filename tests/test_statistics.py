"""Statistics on a six-row panel with ties everywhere, against values worked out by hand."""

import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from covary.operators import kendall as K
from covary.operators import ranks as R
from covary.operators import summaries as SM
from covary.operators import tests as TT
from covary.operators import trend as TR
from covary.plans import analysis as A

SIX = [
    (dt.date(2020, 3, 1), 10, "NO", 50.0),
    (dt.date(2020, 3, 2), 12, "YES", 55.0),
    (dt.date(2020, 3, 3), 12, "NO", 65.0),
    (dt.date(2020, 3, 4), 20, "NO", 70.0),
    (dt.date(2020, 3, 5), 16, "YES", 70.0),
    (dt.date(2020, 3, 6), 9, "NO", 60.0),
]


@pytest.fixture(scope="module")
def panel(spark):
    rows = [(1, d, c, f, r) for d, c, f, r in SIX]
    return spark.createDataFrame(rows, "area_id long, day date, event_count long, flag string, reading double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_totals_by_flag(panel):
    r = one(SM.totals_by_flag(panel))
    assert (r.yes_total, r.no_total) == (28, 51)


def test_average_rank(panel):
    got = {r.day: r.rank for r in R.average_rank(panel, "event_count").collect()}
    assert [got[d] for d, *_ in SIX] == [2, 3.5, 3.5, 6, 5, 1]
    got = {r.day: r.rank for r in R.average_rank(panel, "reading").collect()}
    assert [got[d] for d, *_ in SIX] == [1, 2, 4, 5.5, 5.5, 3]


def test_t_tests(panel):
    r = one(A.ttest_threshold(panel))
    assert (r.statistic, r.dof) == (pytest.approx(4.359547, abs=1e-6), 4)
    r = one(A.ttest_columns(panel))
    assert (r.statistic, r.dof) == (pytest.approx(12.990554, abs=1e-6), 10)
    r = one(A.ttest_welch(panel))
    assert r.statistic == pytest.approx(0.390832, abs=1e-6)
    assert r.dof == pytest.approx(3.616342, abs=1e-6)


def test_correlations(panel):
    assert one(A.pearson(panel)).statistic == pytest.approx(0.763162, abs=1e-6)
    assert one(A.point_biserial(panel)).statistic == pytest.approx(0.156710, abs=1e-6)
    assert one(A.spearman(panel)).statistic == pytest.approx(0.764706, abs=1e-6)
    assert one(A.spearman_flag(panel)).statistic == pytest.approx(0.315063, abs=1e-6)
    k = one(A.kendall(panel))
    assert k.statistic == pytest.approx(0.642857, abs=1e-6)
    kf = one(A.kendall_flag(panel))
    assert kf.statistic == pytest.approx(0.283473, abs=1e-6)


def test_point_biserial_t_equals_pooled_t(panel):
    pb = one(A.point_biserial(panel))
    yes = F.when(F.col("flag") == "YES", F.col("event_count"))
    no = F.when(F.col("flag") == "NO", F.col("event_count"))
    pooled = one(TT.pooled_ttest(panel, yes, no))
    assert pb.p_value == pytest.approx(pooled.p_value, abs=1e-12)


def test_trend(panel):
    r = one(TR.trend_by_year(panel))
    assert r.slope == pytest.approx(0.385, abs=1e-9)
    assert r.intercept == pytest.approx(-10.575, abs=1e-9)


def test_degenerate_samples(spark):
    df = spark.createDataFrame(
        [(1, 5, 1.0, "YES"), (1, 5, 2.0, "NO"), (1, 5, 3.0, "yes"), (2, 1, 1.0, "YES"), (2, 2, None, None),
         (3, 4, float("nan"), " NO")],
        "area_id long, event_count long, reading double, flag string",
    ).withColumn("reading", F.when(~F.isnan("reading"), F.col("reading")))
    p = {r.area_id: r for r in TT.pearson(df, "reading", "event_count").collect()}
    assert p[1].statistic is None and p[1].p_value is None  # constant count
    assert p[2].n == 1 and p[2].statistic is None
    k = {r.area_id: r for r in K.kendall_tau_b(df, "event_count", "reading").collect()}
    assert k[1].statistic is None and k[1].n == 3
    w = {r.area_id: r for r in A.ttest_welch(df.withColumn("event_count", F.col("event_count"))).collect()}
    assert w[1].statistic is None and w[1].n1 == 1


def brute_kendall_s(xs, ys):
    s = 0
    for (x1, y1), (x2, y2) in itertools.combinations(zip(xs, ys), 2):
        a = (x1 > x2) - (x1 < x2)
        b = (y1 > y2) - (y1 < y2)
        s += a * b
    return s


def brute_avg_ranks(v):
    order = sorted(v)
    out = []
    for x in v:
        lo = sum(1 for o in order if o < x)
        k = sum(1 for o in order if o == x)
        out.append(lo + (k + 1) / 2)
    return out


def brute_pearson(x, y):
    n = len(x)
    mx, my = sum(x) / n, sum(y) / n
    sxy = sum((a - mx) * (b - my) for a, b in zip(x, y))
    sxx = sum((a - mx) ** 2 for a in x)
    syy = sum((b - my) ** 2 for b in y)
    return sxy / (sxx * syy) ** 0.5


@pytest.fixture
def many_parts(spark):
    """Keep small ranges apart, so that running sums cross partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_statistics_match_brute_force(spark, many_parts, seed):
    rnd = random.Random(seed)
    rows = []
    for g in (1, 2, 3):
        n = rnd.randint(20, 60)
        for _ in range(n):
            rows.append((g, rnd.randint(0, 8), float(rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13]))))
    df = spark.createDataFrame(rows, "area_id long, x long, y double")
    k = {r.area_id: r for r in K.kendall_tau_b(df, "x", "y").collect()}
    sp = {r.area_id: r for r in R.spearman(df, "x", "y").collect()}
    ranks = {(r.area_id, r.x, r.y, r.rank) for r in R.average_rank(df, "y").collect()}
    for g in (1, 2, 3):
        ys = [r[2] for r in rows if r[0] == g]
        want = dict(zip(ys, brute_avg_ranks(ys)))
        assert {(a, y, rk) for a, _, y, rk in ranks if a == g} == {(g, y, want[y]) for y in ys}
    for g in (1, 2, 3):
        xs = [r[1] for r in rows if r[0] == g]
        ys = [r[2] for r in rows if r[0] == g]
        n = len(xs)
        n0 = n * (n - 1) / 2
        tx = sum(c * (c - 1) / 2 for c in (xs.count(v) for v in set(xs)))
        ty = sum(c * (c - 1) / 2 for c in (ys.count(v) for v in set(ys)))
        tau = brute_kendall_s(xs, ys) / ((n0 - tx) * (n0 - ty)) ** 0.5
        assert k[g].statistic == pytest.approx(tau, abs=1e-12)
        assert k[g].n == n
        rho = brute_pearson(brute_avg_ranks(xs), brute_avg_ranks(ys))
        assert sp[g].statistic == pytest.approx(rho, abs=1e-12)
    pooled = one(K.kendall_tau_b(df, "x", "y", by=()))
    xs = [r[1] for r in rows]
    ys = [r[2] for r in rows]
    n = len(xs)
    n0 = n * (n - 1) / 2
    tx = sum(c * (c - 1) / 2 for c in (xs.count(v) for v in set(xs)))
    ty = sum(c * (c - 1) / 2 for c in (ys.count(v) for v in set(ys)))
    assert pooled.statistic == pytest.approx(brute_kendall_s(xs, ys) / ((n0 - tx) * (n0 - ty)) ** 0.5, abs=1e-12)
    approx = one(R.approx_spearman(df, "x", "y"))
    assert approx.statistic == pytest.approx(brute_pearson(brute_avg_ranks(xs), brute_avg_ranks(ys)), abs=0.005)


def test_kendall_variance_matches_permutations(spark, panel):
    """p-value of the six-row panel from Var = 26.4 (S = 9)."""
    import math

    k = one(A.kendall(panel))
    assert k.p_value == pytest.approx(math.erfc(9 / math.sqrt(2 * 26.4)), abs=1e-12)


def test_trend_band_brackets_fit(spark):
    rnd = random.Random(3)
    rows = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), 10 + int(0.5 * t + rnd.gauss(0, 3)), "NO", t)
            for i, t in enumerate(rnd.uniform(40, 80) for _ in range(120))]
    panel = spark.createDataFrame(rows, "area_id long, day date, event_count long, flag string, reading double")
    band = TR.trend_band(panel, seed=7, replicates=300).collect()
    assert len(band) == 100
    assert all(r.lower <= r.fit <= r.upper for r in band)
    again = {(r.grid_idx, r.lower) for r in TR.trend_band(panel, seed=7, replicates=300).collect()}
    assert again == {(r.grid_idx, r.lower) for r in band}


def test_kendall_by_year_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for area in (1, 2):
        for i in range(90):
            day = dt.date(2019, 11, 15) + dt.timedelta(days=i)
            reading = None if i % 17 == 0 else float(rnd.choice([40, 45, 45, 50, 60, 60, 70]))
            rows.append((area, day, rnd.randint(0, 6), "NO", reading))
    # one lone day in a third year: n < 3 gives a NULL statistic
    rows.append((1, dt.date(2021, 1, 2), 3, "NO", 50.0))
    panel = spark.createDataFrame(rows, "area_id long, day date, event_count long, flag string, reading double")
    got = {(r.area_id, r.year): r for r in A.kendall_by_year(panel).collect()}
    assert set(got) == {(1, 2019), (1, 2020), (1, 2021), (2, 2019), (2, 2020)}
    assert got[(1, 2021)].n == 1 and got[(1, 2021)].statistic is None
    for (area, year), r in got.items():
        pts = [(c, v) for a, d, c, _, v in rows if a == area and d.year == year and v is not None]
        if len(pts) < 3:
            continue
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        n = len(xs)
        n0 = n * (n - 1) / 2
        tx = sum(c * (c - 1) / 2 for c in (xs.count(v) for v in set(xs)))
        ty = sum(c * (c - 1) / 2 for c in (ys.count(v) for v in set(ys)))
        assert r.n == n
        assert r.statistic == pytest.approx(brute_kendall_s(xs, ys) / ((n0 - tx) * (n0 - ty)) ** 0.5, abs=1e-12)


def test_category_spearman_matches_brute_force(spark, data_dir):
    import os

    base = os.path.join(data_dir, "sf0.001")
    panel = A.category_panel(spark, base).collect()
    got = {(r.area_id, r.category): r for r in A.run_category_spearman(spark, base).collect()}
    groups = {}
    for r in panel:
        if r.reading is not None:
            groups.setdefault((r.area_id, r.category), []).append((r.event_count, r.reading))
    assert set(got) == set(groups)
    checked = 0
    for key, pts in groups.items():
        xs, ys = [p[0] for p in pts], [p[1] for p in pts]
        assert got[key].n == len(xs)
        if len(xs) < 3 or len(set(xs)) < 2 or len(set(ys)) < 2:
            continue
        rho = brute_pearson(brute_avg_ranks(xs), brute_avg_ranks(ys))
        assert got[key].statistic == pytest.approx(rho, abs=1e-9)
        checked += 1
    assert checked > 0


def test_rank_tests_of_text_over_several_parts(spark, many_parts):
    """Text values, an area without a name, a constant group, a two-row group and one without a pair."""
    rnd = random.Random(5)
    rows = [(area, rnd.randint(0, 9), rnd.choice(["NO", "YES", "yes", " NO", "é", None])) for area in (1, None) for _ in range(100)]
    rows += [(2, 4, "YES")] * 5 + [(3, 1, "NO"), (3, 2, "YES")] + [(4, None, "NO")]
    df = spark.createDataFrame(rows, "area_id long, x long, y string")
    tau = {r.area_id: r for r in K.kendall_tau_b(df, "x", "y").collect()}
    rho = {r.area_id: r for r in R.spearman(df, "x", "y").collect()}
    assert set(tau) == set(rho) == {1, 2, 3, 4, None}
    for area in tau:
        pairs = [(x, y) for a, x, y in rows if a == area and x is not None and y is not None]
        assert tau[area].n == rho[area].n == len(pairs)
        if area not in (1, None):
            assert tau[area].statistic is None and rho[area].statistic is None
            continue
        xs, ys = zip(*pairs)
        both = [len(pairs) * (len(pairs) - 1) / 2 - sum(v.count(k) * (v.count(k) - 1) / 2 for k in set(v)) for v in (xs, ys)]
        assert tau[area].statistic == pytest.approx(brute_kendall_s(xs, ys) / (both[0] * both[1]) ** 0.5, abs=1e-12)
        assert rho[area].statistic == pytest.approx(brute_pearson(brute_avg_ranks(xs), brute_avg_ranks(ys)), abs=1e-12)


def test_lag_pearson_matches_brute_force(spark):
    rnd = random.Random(17)
    rows = []
    for area in (1, 2):
        for i in range(60):
            if i % 11 == 5:
                continue  # a day without incidents: the next day has no earlier reading
            day = dt.date(2020, 2, 20) + dt.timedelta(days=i)
            reading = None if i % 13 == 0 else float(rnd.randint(30, 80))
            rows.append((area, day, rnd.randint(0, 9), "NO", reading))
            if i % 7 == 0:  # a repeated series day gives a second panel row
                rows.append((area, day, rows[-1][2], "YES", float(rnd.randint(30, 80))))
    panel = spark.createDataFrame(rows, "area_id long, day date, event_count long, flag string, reading double")
    got = {r.area_id: r for r in A.lag_pearson(panel).collect()}
    for area in (1, 2):
        by_day = {}
        for a, d, _, _, v in rows:
            if a == area and v is not None:
                by_day.setdefault(d, []).append(v)
        xs, ys = [], []
        for a, d, c, _, _ in rows:
            before = by_day.get(d - dt.timedelta(days=1))
            if a == area and before:
                xs.append(sum(before) / len(before))
                ys.append(c)
        assert got[area].n == len(xs)
        assert got[area].statistic == pytest.approx(brute_pearson(xs, ys), abs=1e-9)


def test_battery_rows_equal_single_tests(panel):
    report = {r.test: r for r in A.analysis_report(panel).collect()}
    assert set(report) == set(A.TESTS)
    for name, test in A.TESTS.items():
        single = one(test(panel))
        assert report[name].statistic == pytest.approx(single.statistic, abs=1e-12), name
        assert report[name].p_value == pytest.approx(single.p_value, abs=1e-12), name


def test_category_rain_welch_matches_numpy(spark, data_dir):
    import os

    import numpy as np

    base = os.path.join(data_dir, "sf0.001")
    panel = A.category_panel(spark, base).collect()
    got = {(r.area_id, r.category): r for r in A.run_category_rain_welch(spark, base).collect()}
    assert set(got) == {(r.area_id, r.category) for r in panel}
    checked = 0
    for key, res in got.items():
        yes = np.array([r.event_count for r in panel if (r.area_id, r.category) == key and r.flag == "YES"], float)
        no = np.array([r.event_count for r in panel if (r.area_id, r.category) == key and r.flag == "NO"], float)
        assert (res.n1, res.n2) == (len(yes), len(no))
        if len(yes) < 2 or len(no) < 2:
            assert res.statistic is None
            continue
        a, b = yes.var(ddof=1) / len(yes), no.var(ddof=1) / len(no)
        if a + b == 0:
            assert res.statistic is None
            continue
        assert res.statistic == pytest.approx((yes.mean() - no.mean()) / np.sqrt(a + b), abs=1e-9)
        assert res.dof == pytest.approx((a + b) ** 2 / (a * a / (len(yes) - 1) + b * b / (len(no) - 1)), abs=1e-9)
        checked += 1
    assert checked > 0


def test_rank_tests_keep_groups_without_a_pair(spark):
    df = spark.createDataFrame([(1, 1, None), (None, 2, None)], "area_id long, x long, y double")
    for test in (K.kendall_tau_b, R.spearman):
        found = {r.area_id: (r.n, r.statistic, r.p_value) for r in test(df, "x", "y").collect()}
        assert found == {1: (0, None, None), None: (0, None, None)}
        for rows in (df, df.limit(0)):
            pooled = test(rows, "x", "y", by=()).collect()
            assert [(r.n, r.statistic) for r in pooled] == [(0, None)]


def test_battery_survives_empty_samples(spark):
    """Areas without hot days, with only hot days, without readings, without flags and with one day."""
    days = [dt.date(2020, 5, d) for d in range(1, 9)]
    rows = [(1, d, k + 1, "NO", 40.0 + k) for k, d in enumerate(days)] + [(2, d, k * k, "YES", 70.0 + k) for k, d in enumerate(days)]
    rows += [(3, d, k, "NO" if k % 2 else "YES", None) for k, d in enumerate(days)] + [(4, d, k, None, 60.0 + k) for k, d in enumerate(days)]
    rows += [(5, days[0], 7, "YES", 80.0)]
    panel = spark.createDataFrame(rows, "area_id long, day date, event_count long, flag string, reading double")
    report = {(r.area_id, r.test): r for r in A.analysis_report(panel).collect()}
    assert len(report) == 5 * 9
    for area in (1, 2, 3, 5):
        assert report[area, "ttest_threshold"].statistic is None
    assert report[3, "ttest_columns"].statistic is None and report[3, "ttest_columns"].n == 8
    assert report[4, "ttest_threshold"].statistic is not None
    for (_, test), r in report.items():
        if test.startswith(("spearman", "pearson", "point")):
            assert r.dof == r.n - 2
    for single in ("ttest_threshold", "ttest_columns", "ttest_welch", "spearman", "spearman_flag"):
        for r in A.TESTS[single](panel).collect():
            assert (r.statistic, r.dof) == (report[r.area_id, single].statistic, report[r.area_id, single].dof)


def test_report_files_line_by_line(panel, tmp_path):
    A.write_report_files(A.report_lines(A.analysis_report(panel)), str(tmp_path))
    found = {}
    for family, _ in A.FAMILIES:
        (file,) = (tmp_path / "area_id=1" / f"family={family}").glob("part-*")
        found[family] = [re.sub(r"-?[0-9][0-9.E-]+", lambda m: f"{float(m[0]):.4f}", line) for line in file.read_text().splitlines()]
    values = {r.test: f"{r.statistic:.4f}, p-value={r.p_value:.4f}" for r in A.analysis_report(panel).collect()}
    label = {test: text.replace("65", "65.0000") for test, (text, _) in A.REPORT_LABELS.items()}
    assert found == {
        "t_test_pearsons_correlation": [
            label["ttest_threshold"], f"T-statistic={values['ttest_threshold']}",
            label["ttest_columns"], f"T-statistic={values['ttest_columns']}",
            label["pearson"], f"Pearson's Correlation={values['pearson']}",
        ],
        "t_test_rain_pearsons_correlation": [
            label["ttest_welch"], f"T-statistic={values['ttest_welch']}",
            label["point_biserial"], f"Pearson's Correlation={values['point_biserial']}",
        ],
        "kendalls_correlation": [
            label["kendall"], f"Correlation={values['kendall']}", label["kendall_flag"], f"Correlation={values['kendall_flag']}",
        ],
        "spearmans_correlation": [
            f"{label['spearman']}: correlation={values['spearman']}", f"{label['spearman_flag']}: correlation={values['spearman_flag']}",
        ],
    }


def test_band_draws_equal_rows_separately(spark):
    """Eight equal rows at each end: drawn together, the band would be nearly three times as wide."""
    day = dt.date(2020, 1, 1)
    rows = [(1, day, y, x) for x, ys in ((0.0, (1, 3)), (10.0, (11, 13))) for y in ys for _ in range(8)]
    panel = spark.createDataFrame(rows, "area_id long, day date, event_count long, reading double")
    ends = [r for r in TR.trend_band(panel, seed=3).collect() if r.grid_idx in (0, 99)]
    s = (32 / 30) ** 0.5
    for r in ends:
        assert (r.upper - r.lower) / 2 == pytest.approx(1.96 * s * (1 / 32 + 25 / 800) ** 0.5, rel=0.2)
