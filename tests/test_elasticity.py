import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.config import JOB_KEY
from shelfwise.operators import elasticity as el
from shelfwise.operators import regression
from shelfwise.sources.files import write_csv_matrix
from tests.conftest import rows_of

JOB = (1, 103, "41_43", "fw")
PANEL = ("store_a long, soar_no long, div_group string, season string, div_no long, class_key string, wk int, "
         "log_units double, log_price double")


def panel(spark, series):
    """series: {class: [(wk, log_units, log_price), ...]}"""
    rows = [(*JOB, 41, c, wk, None if y is None else float(y), None if p is None else float(p))
            for c, obs in series.items() for wk, y, p in obs]
    return spark.createDataFrame(rows, PANEL)


def stage_fits(spark, series, min_weeks, best=True):
    jp = panel(spark, series)
    support = el.class_support(jp, min_weeks)
    grid = el.impute_class_prices(jp, support)
    reg = el.regression_input(jp, support, grid)
    return (el.best_windows if best else el.window_regressions)(reg, support), support, jp, grid


def pairs(n):
    return [(i, j) for i in range(n) for j in range(i + 3, n - 1)]


def test_window_counts():
    for n, count in ((4, 0), (5, 1), (30, 351), (52, 1176)):
        i, j, _ = regression.fit_windows_batched(np.arange(n), np.ones(n), np.ones((n, 1)), 4, 1e-9)
        assert list(zip(i, j, strict=True)) == pairs(n) and len(i) == count


def test_fit_windows_in_spark(spark):
    series = {"A": [(201701 + i, 1.0, 1.0) for i in range(30)], "B": [(201701 + i, 1.0, 1.0) for i in range(4)]}
    jp = panel(spark, series)
    support = el.class_support(jp, 4)
    w = rows_of(el.fit_windows(jp, support), ["class_key", "i", "j"])
    assert len([r for r in w if r["class_key"] == "A"]) == 351
    assert not [r for r in w if r["class_key"] == "B"]
    first = w[0]
    assert (first["i"], first["j"], first["start_wk"], first["end_wk"], first["n_obs"]) == (0, 3, 201701, 201704, 4)


def test_regression_recovers_known_coefficients(spark):
    own, other, y = [1, 2, 3, 4, 5], [2, 1, 4, 2, 5], [9, 6.5, 6, 3, 2.5]
    series = {"A": [(201701 + i, y[i], own[i]) for i in range(5)],
              "B": [(201701 + i, 1.0, other[i]) for i in range(5)]}
    best, *_ = stage_fits(spark, series, 5)
    coef = {r["class_2"]: r for r in rows_of(best) if r["class_1"] == "A"}
    assert coef["A"]["coefficient"] == pytest.approx(-2.0)
    assert coef["B"]["coefficient"] == pytest.approx(0.5)
    assert (coef["A"]["i"], coef["A"]["j"]) == (0, 3)


def test_collinear_window_takes_minimum_norm():
    x = np.array([[1, 1], [2, 2], [3, 3], [4, 4], [9, 5]], dtype=float)
    y = np.array([8, 6, 4, 2, 7], dtype=float)
    i, j, slopes = regression.fit_windows_batched(np.arange(5), y, x, 4, 1e-9)
    assert (i.tolist(), j.tolist()) == ([0], [3]) and slopes[0] == pytest.approx([-1.0, -1.0])


def test_brute_force_against_numpy(spark):
    rng = np.random.default_rng(3)
    n = 12
    prices = {c: rng.normal(size=n) for c in "ABC"}
    series = {c: [(201710 + i, float(rng.normal()), float(prices[c][i])) for i in range(n)] for c in "ABC"}
    fits, *_ = stage_fits(spark, series, 5, best=False)
    got = {(r["class_1"], r["i"], r["j"], r["class_2"]): r["coefficient"] for r in rows_of(fits)}
    assert len(got) == 3 * len(pairs(n)) * 3
    for c1 in "ABC":
        y = np.array([s[1] for s in series[c1]])
        x = np.column_stack([prices[c] for c in "ABC"])
        for i, j in pairs(n):
            xi = np.column_stack([np.ones(j - i + 1), x[i:j + 1]])
            beta = np.linalg.lstsq(xi, y[i:j + 1], rcond=None)[0][1:] if j - i + 1 > 4 else None
            if beta is not None:
                for k, c2 in enumerate("ABC"):
                    assert got[(c1, i, j, c2)] == pytest.approx(beta[k], abs=1e-8)


def test_own_elasticity_is_the_coefficient_itself(spark):
    rng = np.random.default_rng(8)
    prices = rng.normal(size=9)
    series = {"A": [(201710 + i, float(rng.normal() - 2 * x), float(x)) for i, x in enumerate(prices)]}
    best, support, *_ = stage_fits(spark, series, 5)
    own, cross = rows_of(el.own_elasticity(best, support)), rows_of(el.cross_elasticities(best, support))
    assert own[0]["elasticity"] == cross[0]["elasticity"] != round(cross[0]["elasticity"], 9)


def test_own_elasticity_null_when_no_negative_fit(spark):
    series = {"A": [(201701 + i, float(i), float(i)) for i in range(6)]}
    best, support, *_ = stage_fits(spark, series, 5)
    own = rows_of(el.own_elasticity(best, support))
    assert len(own) == 1 and own[0]["elasticity"] is None and own[0]["i"] is None
    cross = rows_of(el.cross_elasticities(best, support))
    assert len(cross) == 1 and cross[0]["elasticity"] is None


def test_class_support_threshold_and_complete_matrix(spark):
    series = {"A": [(201701 + i, 1.0, 1.0) for i in range(30)],
              "B": [(201701 + i, 1.0, 1.0 if i < 29 else None) for i in range(31)]}
    best, support, *_ = stage_fits(spark, series, 30)
    s = {r["class_key"]: r for r in rows_of(support)}
    assert (s["A"]["priced_weeks"], s["A"]["kept"]) == (30, True)
    assert (s["B"]["priced_weeks"], s["B"]["kept"]) == (29, False)
    matrix = rows_of(el.price_elasticities(el.cross_elasticities(best, support), support))
    assert len(matrix) == 4
    assert all(r["elasticity"] == 0.0 for r in matrix if "B" in (r["class_1"], r["class_2"]))


def test_impute_fills_with_class_mean_then_zero(spark):
    series = {"A": [(201701, 1.0, 2.0), (201702, 1.0, None), (201703, 1.0, 4.0)],
              "B": [(201702, 1.0, 5.0)]}
    jp = panel(spark, series)
    support = el.class_support(jp, 1)
    grid = {(r["wk"], r["class_key"]): r["log_price"] for r in rows_of(el.impute_class_prices(jp, support))}
    assert grid[(201702, "A")] == 3.0
    assert grid[(201701, "B")] == 5.0 and grid[(201703, "B")] == 5.0
    assert len(grid) == 6


def test_as_of_join_example(spark):
    sales = spark.createDataFrame(
        [(1, 103, 41, 1, 1, "103_41_1_1", wk, 1.0) for wk in (201714, 201719, 201720)],
        "store_a long, soar_no long, div_no long, ln_no long, cls_no long, class_key string, wk int, log_units double")
    prices = spark.createDataFrame(
        [(1, 103, 41, 1, 1, "103_41_1_1", 201715, 0.5), (1, 103, 41, 1, 1, "103_41_1_1", 201720, 0.7)],
        "store_a long, soar_no long, div_no long, ln_no long, cls_no long, class_key string, price_wk int, "
        "log_price double")
    intervals = rows_of(el.price_intervals(prices), ["price_wk"])
    assert [r["next_wk"] for r in intervals] == [201720, 999999]
    out = rows_of(el.demand_price_panel(sales, el.price_intervals(prices)), ["wk"])
    assert [r["log_price"] for r in out] == [None, 0.5, 0.7]


def test_fits_take_each_weeks_prices_once(spark):
    series = {c: [(201710 + i, 1.0, float(i)) for i in range(6)] for c in "ABC"}
    jp = panel(spark, series)
    support = el.class_support(jp, 5)
    rows = rows_of(el.regression_input(jp, support, el.impute_class_prices(jp, support)), ["class_1", "wk"])
    assert len(rows) == 3 * 6
    assert [(r["own"], r["log_prices"]) for r in rows[::6]] == [(k, [0.0] * 3) for k in range(3)]


def test_exported_matrix_has_the_classes_of_its_job_only(spark, tmp_path):
    first = panel(spark, {"A": [(201701, 1.5, 2.0), (201702, 2.5, None)], "B": [(201702, 3.5, 5.0)]})
    other = panel(spark, {"C": [(201701, 4.5, 6.0)]}).withColumn("store_a", F.lit(2).cast("long"))
    matrix = el.price_matrix(first.union(other))
    write_csv_matrix(matrix, str(tmp_path / "m"), list(JOB_KEY), "class_keys", "log_prices")
    files = {p.read_text() for p in (tmp_path / "m").rglob("*.txt")}
    head = "store_a,soar_no,div_group,season,wk,class_key,log_units,"
    assert files == {
        f"{head}A,B\n1,103,41_43,fw,201701,A,1.5,2.0,null\n1,103,41_43,fw,201702,A,2.5,null,5.0\n"
        "1,103,41_43,fw,201702,B,3.5,null,5.0\n",
        f"{head}C\n2,103,41_43,fw,201701,C,4.5,6.0\n"}
