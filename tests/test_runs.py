"""Whole jobs over the sf0.001 tables: restartable runs, job slices, results-table replacement."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, JOB_KEY
from shelfwise.plans import entrypoints, runs
from shelfwise.plans.planning import PLAN_SCHEMA, PlanStage
from shelfwise.plans.stages import StageTables
from shelfwise.sources.files import new_run, read_current, recorded_jobs, write_run
from shelfwise.sources.tables import SCHEMAS, Tables

J = list(JOB_KEY)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def full_plan(spark, tables):
    return PlanStage(tables, stages=StageTables(spark)).assortment_plan


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_resume_after_stop_equals_one_run(spark, tables, full_plan, tmp_path):
    out = str(tmp_path / "resume")
    first = runs.plan_all_stores_resume(tables, out, batches=3, stop_after=1)
    n_first = first.select(*J).distinct().count()
    again = runs.plan_all_stores_resume(tables, out, batches=3)
    assert bag(again) == bag(full_plan.select(*again.columns))
    # a further restart finds everything done and changes nothing
    third = runs.plan_all_stores_resume(tables, out, batches=3)
    assert bag(third) == bag(again)
    assert n_first <= again.select(*J).distinct().count()


def test_one_job_equals_its_slice(spark, tables, full_plan):
    jobs = full_plan.select(*J).distinct().orderBy(*J).collect()
    job = jobs[0]
    one = runs.plan_one_store(tables, job["store_a"], job["div_group"], job["soar_no"], stages=StageTables(spark))
    cond = (F.col("store_a") == job["store_a"]) & (F.col("div_group") == job["div_group"])
    assert bag(one) == bag(full_plan.filter(cond))


def test_plan_one_store_needs_arguments(tables):
    with pytest.raises(ValueError):
        runs.plan_one_store(tables, None, "41_43", 103)


def test_results_rerun_replaces_job_rows(spark, tables, tmp_path):
    out = str(tmp_path / "plans")
    stage = PlanStage(tables, stages=StageTables(spark))
    first = runs.run_plan(stage, out)
    n = first.count()
    runs.run_plan(PlanStage(tables, stages=StageTables(spark)), out)
    results = read_current(spark, f"{out}/results", PLAN_SCHEMA, J)
    assert results.count() == n
    assert spark.read.parquet(f"{out}/plan_runs").count() == 2 * stage.grid.select(*J).distinct().count()


def test_plan_ranks_are_contiguous(full_plan):
    picked = full_plan.filter(F.col("rank") > 0).groupBy(*J).agg(
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("mx"), F.count_distinct("rank").alias("d"))
    for r in picked.collect():
        assert r["n"] == r["mx"] == r["d"]


def test_store_without_sales_plans_no_rows(spark, tables):
    assert runs.plan_one_store(tables, 987654, "41_43", 103, stages=StageTables(spark)).count() == 0
    assert runs.plan_one_store(tables, 9300, "41_43", 103, stages=StageTables(spark)).count() == 0


def test_a_replanned_job_without_rows_loses_its_old_plan(spark, tables, full_plan, tmp_path):
    class Planned:
        """A stage whose plan is given."""

        def __init__(self, plan):
            self.t, self.assortment_plan = tables, plan
            self.grid = full_plan.select(*J).distinct()

    out = str(tmp_path / "plans")
    job = full_plan.select("store_a").orderBy("store_a").first()["store_a"]
    before = runs.run_plan(Planned(full_plan), out)
    assert before.filter(F.col("store_a") == job).count() > 0
    after = runs.run_plan(Planned(full_plan.filter(F.col("store_a") != job)), out)
    want = bag(full_plan.filter(F.col("store_a") != job))
    assert bag(after) == want
    assert bag(read_current(spark, f"{out}/results", PLAN_SCHEMA, J)) == want
    latest = sorted((tmp_path / "plans" / "plan_csv").iterdir())[-1]
    assert latest.is_dir() and not (latest / f"part_store_a={job}").exists()


def test_jobs_of_other_runs_stay_and_unrecorded_rows_are_invisible(spark, tmp_path):
    df = lambda rows: spark.createDataFrame(rows, "job long, v string")
    path, jobs = str(tmp_path / "t"), df([(1, ""), (2, "")])
    schema = jobs.schema
    assert read_current(spark, path, schema, ["job"]).count() == 0
    write_run(df([(1, "a"), (2, "b")]), path, new_run(), jobs, ["job"])
    write_run(df([(2, "c")]), path, new_run(), jobs.filter("job = 2"), ["job"])
    df([(1, "half-written")]).write.parquet(f"{path}/rows/run={new_run()}")
    assert bag(read_current(spark, path, schema, ["job"])) == [(1, "a"), (2, "c")]


def test_restart_after_a_stop_in_the_first_record(spark, tables, full_plan, tmp_path):
    out = tmp_path / "resume"
    (out / "plan" / "jobs" / "_temporary").mkdir(parents=True)
    assert recorded_jobs(spark, str(out / "plan"), PLAN_SCHEMA, J).count() == 0
    assert bag(runs.plan_all_stores_resume(tables, str(out), batches=1)) == bag(full_plan)


def test_named_resume_job_continues_a_stopped_run(spark, data_dir, tables, full_plan):
    from shelfwise.plans import entrypoints
    root = os.path.join(data_dir, "sf0.001")
    out = entrypoints._kept_out(spark, root, "plan_all_stores_resume", f"{tables.version()}{DEFAULT}")
    runs.plan_all_stores_resume(Tables(spark, root), out, batches=4, stop_after=1)
    recorded = recorded_jobs(spark, f"{out}/plan", PLAN_SCHEMA, J).count()
    assert bag(entrypoints.plan_all_stores_resume(spark, root)) == bag(full_plan)
    runs_of = recorded_jobs(spark, f"{out}/plan", PLAN_SCHEMA, J).groupBy("run").count().count()
    assert recorded > 0 and runs_of > 1


def test_changed_files_change_the_version_of_the_tables(spark, tables, tmp_path):
    for name in SCHEMAS:
        getattr(tables, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    copy = Tables(spark, str(tmp_path))
    before = copy.version()
    assert before == Tables(spark, str(tmp_path)).version() != tables.version()
    tables.stores.limit(1).write.mode("append").parquet(str(tmp_path / "stores.parquet"))
    assert Tables(spark, str(tmp_path)).version() != before


def test_only_jobs_with_new_inputs_are_planned_again(spark, tables, data_dir, full_plan, tmp_path):
    out, root = str(tmp_path / "plans"), os.path.join(data_dir, "sf0.001")
    planned = lambda: spark.read.parquet(f"{out}/plan/jobs").count()
    assert bag(runs.replan_changed_jobs(tables, out)) == bag(full_plan)
    all_jobs = planned()
    assert bag(runs.replan_changed_jobs(tables, out)) == bag(full_plan) and planned() == all_jobs
    store = full_plan.filter("type = 'existing'").agg(F.min("store_a")).first()[0]
    fewer = Tables(spark, root, {"transactions": tables.transactions.filter(F.col("store") != store)})
    changed = runs.replan_changed_jobs(fewer, out)
    assert 0 < planned() - all_jobs < all_jobs
    assert bag(changed) == bag(PlanStage(fewer, stages=StageTables(spark)).assortment_plan)
    gone = runs.status_changes(full_plan, changed).filter(F.col("store_a") == store).collect()
    assert gone and all(r.type2_before and r.type2_after is None and r.expected_mgn_after is None for r in gone)


def test_a_new_season_is_planned_from_its_own_sales_alone(spark, tables, data_dir, tmp_path):
    from shelfwise.operators import refresh, similarity
    from shelfwise.plans import entrypoints
    plan = entrypoints.plan_new_season(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "season"))
    members = refresh.member_store_units(tables.transactions, tables.products)
    similar = similarity.member_similarity(tables.transactions, tables.products)
    renewed = Tables(spark, tables.root, {"store_members": members, "similar_members": similar,
                                          "similar_stores": refresh.store_similarity(similar, members)})
    assert bag(plan) == bag(PlanStage(renewed, stages=StageTables(spark)).assortment_plan) != []
    stored = spark.read.parquet(str(tmp_path / "season" / "similar_members" / "tables" / "*"))
    assert stored.columns == tables.similar_members.columns


def test_potential_profit_needs_no_elasticities(spark, tables):
    stages = StageTables(spark)
    assert PlanStage(tables, stages=stages).scored.count() > 0
    assert not [name for name in stages.saved if name.startswith("elasticity_")]


def test_interaction_multipliers_need_no_candidates(spark, tables):
    stages = StageTables(spark)
    assert PlanStage(tables, stages=stages).interaction_multipliers.count() > 0
    assert not [name for name in stages.saved if name.startswith("candidates_")]


def test_plans_before_and_after_late_lines_share_one_lookalike_pool(spark, data_dir, monkeypatch):
    made, save = [], StageTables.save

    def recorded(self, name, df):
        made.append(name)
        return save(self, name, df)

    monkeypatch.setattr(StageTables, "save", recorded)
    entrypoints.replan_changed_jobs(spark, os.path.join(data_dir, "sf0.001"))
    assert made.count("candidates_lookalike_pool") == 1
    assert made.count("candidates_store_products") == 2
