"""Approximate variants stay within their stated bounds of the exact jobs, at sf0.01."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, JOB_KEY
from shelfwise.operators.elasticity import ElasticityStage, own_elasticity
from shelfwise.plans import entrypoints as q
from shelfwise.plans.jobs import job_grid
from shelfwise.sources.tables import Tables

J = list(JOB_KEY)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_buyers_within_bounds(spark, root):
    ex = {(r["store_a"], r["product_id"]): r for r in q.lookalike_purchases(spark, root).collect()}
    ap = {(r["store_a"], r["product_id"]): r for r in q.approx_lookalike_buyers(spark, root).collect()}
    assert ex.keys() == ap.keys()
    for k, e in ex.items():
        a = ap[k]
        assert a["units"] == e["units"] and a["store_pool"] == e["store_pool"]
        if e["num_mem"] < 20:
            assert a["num_mem"] == e["num_mem"]
        else:
            assert abs(a["num_mem"] - e["num_mem"]) <= 0.05 * e["num_mem"]


def test_approx_median_within_positions_and_consistent(spark, root):
    stage = q._plan(spark, root)
    gate = stage.approx_median_gate
    existing = stage.dedupe_products.filter(F.col("type") == "existing")
    units = {}
    for r in existing.select(*J, "units").collect():
        units.setdefault(tuple(r[c] for c in J), []).append(r["units"])
    for r in gate.collect():
        key = tuple(r[c] for c in J)
        vals = sorted(units[key])
        n = len(vals)
        lo = min(max(math.floor(0.49 * n), 1), n)
        hi = min(max(math.ceil(0.51 * n), 1), n)
        assert vals[lo - 1] <= r["median_units"] <= vals[hi - 1]
        if r["type"] != "existing":
            assert (r["type"] == "new") == (r["cluster_max_old"] > r["median_units"])


def test_chosen_window_is_argmin_of_all_windows(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    e = ElasticityStage(t, job_grid(t.stores), DEFAULT.with_(min_weeks=8))
    full = e.window_regressions.filter(F.col("class_1") == F.col("class_2")).withColumn(
        "_r", F.round("coefficient", 9)).filter(F.col("_r") < 0)
    w = Window.partitionBy(*J, "class_1").orderBy("_r", "i", "j")
    want = {(tuple(r[c] for c in J), r["class_1"]): (r["_r"], r["i"], r["j"])
            for r in full.withColumn("_n", F.row_number().over(w)).filter("_n = 1").collect()}
    got = {(tuple(r[c] for c in J), r["class_key"]): (r["elasticity"], r["i"], r["j"])
           for r in own_elasticity(e.best_windows, e.class_support).collect() if r["elasticity"] is not None}
    assert want and got.keys() == want.keys()
    for k in want:
        assert got[k][1:] == want[k][1:] and got[k][0] == pytest.approx(want[k][0], abs=1e-9)
