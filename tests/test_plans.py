"""Plan shape: no cartesian or nested-loop joins, no window or exchange that gathers everything into one
partition, and Python only where the work is per-group numeric code (window fits, greedy picks)."""

import os

import pytest

from shelfwise.plans import entrypoints as q
from shelfwise.plans.stages import StageTables

PYTHON_NODES = ("FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas")
# stages whose work is per-group numeric code: the window fits and the greedy pick
PYTHON_STAGES = ("elasticity_best_windows", "plan_greedy_assortment")
QUERIES = ["store_products", "price_elasticities", "window_regressions", "assortment_plan", "choice_dataset",
           "marginal_value", "assortment_value", "approx_median_gate", "candidate_funnel", "top_members"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def check(name, text, python_ok):
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in text, f"{name}: {bad}"
    for line in text.splitlines():
        if "windowspecdefinition(specifiedwindowframe" in line:
            raise AssertionError(f"{name}: window without partitioning")
    if not python_ok:
        assert not any(n in text for n in PYTHON_NODES), f"{name}: Python in plan"


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, root, name, monkeypatch):
    seen = {}
    original = StageTables.save

    def recording(self, stage, df):
        if stage not in self.saved:
            seen[stage] = plan_text(df)
        return original(self, stage, df)

    monkeypatch.setattr(StageTables, "save", recording)
    df = getattr(q, name)(spark, root)
    df.count()
    seen["result"] = plan_text(df)
    for stage, text in seen.items():
        check(f"{name}/{stage}", text, stage in PYTHON_STAGES or (name == "window_regressions" and stage == "result"))
    assert len(seen) > 1 or name == "top_members"


def test_result_does_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(repr, q.plan_assortments(spark, root).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(repr, q.plan_assortments(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
