import itertools
import math
import random

import pytest

from shelfwise.config import DEFAULT
from shelfwise.operators import scoring, selection
from tests.conftest import rows_of

JOB = (1, 103, "41_43", "fw")
JCOLS = "store_a long, soar_no long, div_group string, season string"


def elasticities(spark, pairs):
    rows = [(*JOB, c1, c2, e) for (c1, c2), e in pairs.items()]
    return spark.createDataFrame(rows, f"{JCOLS}, class_1 string, class_2 string, elasticity double")


def eligible(spark, cands):
    rows = [(*JOB, pid, cls, profit) for pid, cls, profit in cands]
    return spark.createDataFrame(rows, f"{JCOLS}, product_id long, class_key string, potential_profit double")


def quota(spark, q):
    return spark.createDataFrame([(*JOB, q)], f"{JCOLS}, quota long")


EXAMPLE_CANDS = [(1, "A", 100.0), (2, "A", 50.0), (3, "A", 10.0), (4, "B", 90.0)]
EXAMPLE_E = {("A", "A"): -1.0, ("B", "B"): -1.0, ("B", "A"): 0.5, ("A", "B"): 0.0}


def run_greedy(spark, cands, e, q, cfg=DEFAULT):
    m = selection.interaction_multipliers(elasticities(spark, e))
    picks = selection.greedy_assortment(eligible(spark, cands), m, quota(spark, q), cfg)
    return rows_of(picks, ["rank"]), m


def test_greedy_example(spark):
    picks, _ = run_greedy(spark, EXAMPLE_CANDS, EXAMPLE_E, 3)
    assert [p["product_id"] for p in picks] == [1, 2, 3]
    assert [round(math.exp(p["log_v1"]), 6) for p in picks] == [100.0, 135.914091, 73.890561]


def test_greedy_neutral_diagonal_and_seed_variants(spark):
    picks, _ = run_greedy(spark, EXAMPLE_CANDS, EXAMPLE_E, 3, DEFAULT.with_(neutral_diagonal=True))
    assert [p["product_id"] for p in picks] == [1, 2, 4]
    picks, _ = run_greedy(spark, EXAMPLE_CANDS, EXAMPLE_E, 3, DEFAULT.with_(interactions="seed"))
    assert [p["product_id"] for p in picks] == [1, 2, 4]


def test_greedy_stops_at_quota_or_when_candidates_run_out(spark):
    picks, _ = run_greedy(spark, EXAMPLE_CANDS, EXAMPLE_E, 10)
    assert len(picks) == 4 and [p["rank"] for p in picks] == [1, 2, 3, 4]
    picks, _ = run_greedy(spark, EXAMPLE_CANDS, EXAMPLE_E, 0)
    assert picks == []


def test_assortment_value_example(spark):
    cands = [(1, "A", 100.0), (2, "A", 50.0), (3, "A", 10.0)]
    picks_rows, m = run_greedy(spark, cands, {("A", "A"): -1.0}, 3)
    picks = spark.createDataFrame([(*JOB, p["rank"], p["product_id"], p["class_key"], p["log_v1"]) for p in picks_rows],
                                  selection.PICK_SCHEMA)
    scored = eligible(spark, cands)
    val = rows_of(selection.assortment_value(picks, scored, m), ["product_id"])
    assert [round(math.exp(v["log_adjusted_profit"]), 6) for v in val] == [738.90561, 369.452805, 73.890561]
    assert {round(math.exp(v["set_log_value"]), 6) for v in val} == {1182.248976}


def test_marginal_value_example(spark):
    e = {("A", "A"): -1.0, ("B", "A"): 0.5}
    m = selection.interaction_multipliers(elasticities(spark, e))
    out = rows_of(selection.marginal_value(eligible(spark, EXAMPLE_CANDS), m), ["product_id"])
    assert [r["v1"] for r in out] == pytest.approx([100.0, 135.914091, 27.182818, 33.109149], abs=1e-6)
    assert [r["is_seed"] for r in out] == [True, False, False, False]


def test_multiplier_signs(spark):
    e = {("A", "A"): -2.0, ("A", "B"): 3.0, ("B", "A"): None, ("B", "B"): 1e-12}
    out = {(r["class_1"], r["class_2"]): (r["sign"], r["multiplier"])
           for r in rows_of(selection.interaction_multipliers(elasticities(spark, e)))}
    assert out[("A", "A")] == (-1, pytest.approx(math.e))
    assert out[("A", "B")] == (1, pytest.approx(1 / math.e))
    assert out[("B", "A")] == (0, 1.0) and out[("B", "B")] == (0, 1.0)


def naive_greedy(cands, sign, quota):
    """Direct reading of the rule: rescore every remaining candidate against all picks each round."""
    picked, left = [], list(cands)
    while left and len(picked) < quota:
        def value(c):
            v = math.log(c[2]) - sum(sign.get((c[1], p[1]), 0) for p in picked)
            return (-round(v, 9), c[0])
        best = min(left, key=value)
        picked.append(best)
        left.remove(best)
    return [p[0] for p in picked]


@pytest.mark.parametrize("seed", range(6))
def test_greedy_equals_naive_rescoring(spark, seed):
    rng = random.Random(seed)
    classes = ["C1", "C2", "C3", "C4"]
    cands = [(i, rng.choice(classes), float(rng.choice([5, 10, 20, 40, 80, 160]) * rng.random() + 1))
             for i in range(1, 30)]
    e = {(a, b): rng.choice([-1.0, 0.0, 0.7, None]) for a, b in itertools.product(classes, classes)}
    sign = {k: (0 if v is None or v == 0 else (1 if v > 0 else -1)) for k, v in e.items()}
    q = rng.randint(1, 25)
    picks, _ = run_greedy(spark, cands, e, q)
    assert [p["product_id"] for p in picks] == naive_greedy(cands, sign, q)


def dedupe_rows(spark, rows):
    cols = scoring.DEDUPE_COLUMNS
    base = dict(store_a=1, soar_no=103, div_group="41_43", season="fw", store=1, div_no=41, div_name="d",
                ln_no=1, ln_desc="l", cls_no=1, cls_desc="c", product_id=1, item_no=1, product_desc="p",
                list_price=20.0, cost=4.0, units=0, cluster_max=0, type="existing", sell_thru=None, otd_amt=None,
                otd_pc=None, sim_mem_cnt=None, max_sim_mem_cnt=None, peer_div_units=None, store_div_units=None)
    from shelfwise.plans.planning import JOB_TYPES, STORE_PRODUCT_TYPES
    types = {**JOB_TYPES, **STORE_PRODUCT_TYPES}
    schema = ", ".join(f"{c} {types[c]}" for c in cols)
    return spark.createDataFrame([tuple({**base, **r}[c] for c in cols) for r in rows], schema)


def test_scale_and_median_gate_example(spark):
    df = dedupe_rows(spark, [
        dict(product_id=1, units=20), dict(product_id=2, units=40),
        dict(product_id=3, type="new", store=7, units=40, cluster_max=40, store_div_units=100, peer_div_units=200,
             sim_mem_cnt=50, max_sim_mem_cnt=50),
        dict(product_id=4, type="new", store=7, units=40, cluster_max=40, store_div_units=100, peer_div_units=0,
             sim_mem_cnt=50, max_sim_mem_cnt=50),
        dict(product_id=5, type="new", store=7, units=90, cluster_max=90, store_div_units=100, peer_div_units=100,
             sim_mem_cnt=50, max_sim_mem_cnt=50),
    ])
    scaled = scoring.scale_peer_demand(df)
    gate = {r["product_id"]: r for r in rows_of(scoring.median_gate(scaled))}
    assert gate[3]["cluster_max_old"] == 30.0 and gate[3]["median_units"] == 30.0
    assert gate[3]["type"] == "new-lessthanmedian"
    assert 4 not in gate  # zero divisor: no scaled demand, dropped
    assert gate[5]["type"] == "new" and gate[1]["type"] == "existing"


def test_potential_profit_example(spark):
    df = dedupe_rows(spark, [dict(product_id=1, units=30, sell_thru=0.5, otd_amt=10.0, otd_pc=0.5, cost=4.0)])
    gate = scoring.median_gate(scoring.scale_peer_demand(df))
    out = rows_of(scoring.score(gate))[0]
    assert round(out["potential_units"], 6) == 51.548455
    assert round(out["potential_profit"], 6) == 309.290729
    assert out["class_key"] == "103_41_1_1"
