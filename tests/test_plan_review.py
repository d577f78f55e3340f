"""Classification, expected totals and the reviews of a plan, on hand-computed rows."""

import datetime as dt

from shelfwise.operators import sales, selection
from shelfwise.operators.elasticity import ElasticityStage, class_elasticity_summary
from shelfwise.plans.jobs import planned_grid
from tests.conftest import FakeTables, rows_of

JOB = (1, 103, "38", "fw")
JOB_SCHEMA = "store_a long, soar_no long, div_group string, season string"


def plan_of(spark, rows):
    """Plan rows of made-up products: (store, product, type2, units, revenue, margin)."""
    return spark.createDataFrame([(s, *JOB[1:], p, f"p{p}", t, u, r, m) for s, p, t, u, r, m in rows],
                                 JOB_SCHEMA + ", product_id long, product_desc string, type2 string, expected_units double,"
                                              " expected_rev double, expected_mgn double")


def test_products_are_classified_and_priced(spark):
    scored = spark.createDataFrame(
        [(*JOB, 1, "existing", 10, None, 5.0, 3.0), (*JOB, 2, "new", 99, 4.0, 2.5, 1.0), (*JOB, 3, "existing", 7, None, 5.0, None),
         (*JOB, 4, "new", 1, 8.0, 1.0, 1.0)],
        JOB_SCHEMA + ", product_id long, type string, units long, cluster_max_old double, price double, cost double")
    picks = spark.createDataFrame([(*JOB, 1, 2), (*JOB, 2, 1)], JOB_SCHEMA + ", product_id long, rank long")
    got = rows_of(selection.expected_financials(selection.classify_products(scored, picks)), ["product_id"])
    assert [(r["type2"], r["rank"], r["expected_units"], r["expected_rev"], r["expected_mgn"]) for r in got] == [
        ("Both", 2, 10.0, 50.0, 20.0), ("Optim", 1, 4.0, 10.0, 6.0), ("Current", 0, 7.0, 35.0, None),
        ("None", 0, 1.0, 1.0, 0.0)]


def test_plan_changes_and_totals_agree(spark):
    plan = plan_of(spark, [(1, 1, "Optim", 6.0, 90.0, 60.0), (1, 2, "Current", 2.0, 30.0, 25.0), (1, 3, "Current", 1.0, 15.0, 10.0),
                           (1, 4, "Both", 5.0, 50.0, 20.0), (1, 5, None, None, None, None), (2, 6, "Optim", 1.0, None, None),
                           (3, 7, "Both", 1.0, 1.0, 1.0)])
    got = rows_of(selection.plan_changes(plan), ["product_id"])
    assert [(r["product_id"], r["change"], r["margin_change"], r["job_margin_change"]) for r in got] == [
        (1, "added", 60.0, 25.0), (2, "dropped", -25.0, 25.0), (3, "dropped", -10.0, 25.0), (6, "added", None, 0.0)]
    totals = {(r["store_a"], r["type2"]): r["expected_mgn"] for r in rows_of(selection.plan_financial_totals(plan))}
    assert totals[1, "Optim"] - totals[1, "Current"] == 25.0 and totals[2, "Optim"] == 0.0


def test_product_rollout_counts_stores(spark):
    plan = plan_of(spark, [(1, 1, "Optim", 30.0, 60.0, None), (2, 1, "Both", 20.0, 40.0, 9.0), (3, 1, "Current", 5.0, 9.0, 9.0),
                           (4, 1, "None", 7.0, 7.0, 7.0), (1, 2, "Current", 5.0, 9.0, 9.0)])
    got = rows_of(selection.product_rollout(plan), ["product_id"])
    assert [tuple(r.values())[3:] for r in got] == [(1, "p1", 1, 1, 1, 50.0, 100.0, 9.0), (2, "p2", 0, 0, 1, 0.0, 0.0, 0.0)]


def test_planned_grid_crosses_stores_and_ranges(spark):
    t = FakeTables(spark, stores=[(s, "x", "A", "K", dt.date(2000, 1, 1), None) for s in (1, 2, 9300)],
                   planned_ranges=[(103, "41_43", "fw", 41), (103, "41_43", "fw", 43), (101, "7", "fw", 7)])
    got = sorted(map(tuple, planned_grid(t.stores, t.planned_ranges).collect()))
    assert got == sorted((s, *r) for s in (1, 2) for r in ((103, "41_43", "fw", 41), (103, "41_43", "fw", 43), (101, "7", "fw", 7)))
    assert planned_grid(t.stores, t.planned_ranges.limit(0)).count() == 0


def test_class_summary_counts_the_fitted_weeks(spark):
    stage = ElasticityStage(None, None)
    stage.class_support = spark.createDataFrame([(*JOB, "a", 31, True), (*JOB, "b", 30, True), (*JOB, "c", 3, False)],
                                                JOB_SCHEMA + ", class_key string, priced_weeks long, kept boolean")
    stage.own_elasticity = spark.createDataFrame([(*JOB, "a", -1.5, 201702, 201705), (*JOB, "b", None, None, None)],
                                                 JOB_SCHEMA + ", class_key string, elasticity double, start_wk int, end_wk int")
    stage.job_panel = spark.createDataFrame([(*JOB, k, w) for k in "ab" for w in (201701, 201702, 201703, 201705, 201706)],
                                            JOB_SCHEMA + ", class_key string, wk int")
    got = rows_of(class_elasticity_summary(stage), ["class_key"])
    assert [tuple(r.values())[4:] for r in got] == [("a", 31, -1.5, 201702, 201705, 3, 2), ("b", 30, None, None, None, None, 2)]


def test_qualified_sales_keeps_lines_of_the_profile(spark, data_dir):
    from shelfwise.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/sf0.001")
    lines = sales.enrich_sales(t.transactions, t.products)
    assert lines.count() == t.transactions.count()
    assert lines.filter("product_id <> sku_id div 1000").count() == 0
    kept = sales.qualified_sales(lines, "regular")
    assert 0 < kept.count() < lines.count() and kept.filter("sold_status = 'C'").count() == 0


def test_store_level_totals_never_group_by_member(spark):
    from shelfwise.operators import candidates, history
    t = FakeTables(spark)
    for df in (candidates.regular_sales(t.transactions, t.products), history.weekly_sku_sales(t.transactions),
               candidates.profile_totals(t.transactions, "existing", ["store", "product_id"])):
        assert "Aggregate" in (plan := df._jdf.queryExecution().optimizedPlan().toString())
        assert not any("member_id" in line for line in plan.splitlines() if "Aggregate" in line or "Project" in line)
