"""Whole jobs with their outputs: stage tables, per-job exports, restartable runs and the results table.

Layout under an output folder ``out``; ``<run>`` is a run's own folder, and tables with ``rows`` and ``jobs`` are read
with ``read_current``::

    out/store_products/<run>/           parquet
    out/store_products_csv/<run>/part_store_a=<s>/   one headered CSV per planned store
    out/panel/                          demand and price panel by job: rows and jobs
    out/price_matrix_csv/<run>/...      wide week x class matrix, one CSV per job
    out/elasticities_csv/<run>/...      class x class elasticities, one CSV per job
    out/plan/                           plans by job: rows and jobs
    out/plan_csv/<run>/...              one headered plan CSV per job
    out/plan_runs/                      run start and finish per job (appended)
    out/results/                        results table by job, each run partitioned by season: rows and jobs
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, JOB_KEY, PlanConfig
from shelfwise.operators.candidates import CandidateStage
from shelfwise.operators.elasticity import ElasticityStage, price_matrix
from shelfwise.plans.jobs import job_grid, job_keys
from shelfwise.plans.planning import PLAN_SCHEMA, PlanStage
from shelfwise.plans.stages import StageTables
from shelfwise.session import work_dir
from shelfwise.sources.files import (CATALOGUE_NULL, new_run, read_current, recorded_jobs, write_csv_matrix, write_csv_per_key,
                                     write_run)

J = list(JOB_KEY)


def _concurrently(*writes) -> None:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure."""
    if len(writes) <= 1:
        for w in writes:
            w()
        return
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


class PlannedTables:
    """The input tables as some planned stores need them.

    Look-alikes and peers are looked up by planned store, so those two tables are cut to the stores of ``grid``; what
    they then lead to at other stores, and each store's ranking of members, still come from the whole tables.
    """

    PLANNED_STORE = {"similar_members": "store", "similar_stores": "store_a"}

    def __init__(self, tables, grid: DataFrame):
        self.spark = tables.spark
        self._tables = tables
        self._stores = grid.select("store_a").distinct()

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        table = getattr(self._tables, name)
        if name not in self.PLANNED_STORE:
            return table
        key = self.PLANNED_STORE[name]
        # bounded by the stores table
        return table.join(F.broadcast(self._stores.withColumnRenamed("store_a", key)), key, "left_semi")


def run_store_products(stage: CandidateStage, out: str) -> DataFrame:
    """Store products table and one headered CSV per planned store, in a folder of this run."""
    run = new_run()
    stage.store_products.write.parquet(f"{out}/store_products/{run}")
    table = stage.t.spark.read.parquet(f"{out}/store_products/{run}")
    write_csv_per_key(table, f"{out}/store_products_csv/{run}", ["store_a"], CATALOGUE_NULL)
    return table


def export_per_store(spark: SparkSession, store_products: DataFrame, path: str) -> DataFrame:
    """Write one CSV per store and report the data rows in each file written."""
    write_csv_per_key(store_products, path, ["store_a"], CATALOGUE_NULL)
    files = (spark.read.option("header", True).option("multiLine", True).option("recursiveFileLookup", True)
             .option("nullValue", CATALOGUE_NULL).csv(path)).select(
        F.input_file_name().alias("_file"), F.col("store_a").cast("long").alias("store_a")
    )
    return files.groupBy("_file", "store_a").agg(F.count(F.lit(1)).alias("row_count")).select("store_a", "row_count")


def run_elasticities(stage: ElasticityStage, out: str) -> DataFrame:
    """Panel table by job, wide price matrix per job, elasticity CSV per job; returns the elasticities."""
    elasticities, run = stage.price_elasticities, new_run()
    _concurrently(
        lambda: write_run(stage.job_panel, f"{out}/panel", run, job_keys(stage.grid), J),
        lambda: write_csv_matrix(price_matrix(stage.job_panel), f"{out}/price_matrix_csv/{run}", J, "class_keys", "log_prices"),
        lambda: write_csv_per_key(elasticities, f"{out}/elasticities_csv/{run}", J),
    )
    return elasticities


def run_plan(stage: PlanStage, out: str, csv: bool = True, results: bool = True) -> DataFrame:
    """Plan every job of the stage's grid: plan table by job, run log, one plan CSV per job, and the results table.

    Each planned job replaces its last plan, also by no rows; other jobs keep theirs.
    """
    spark = stage.t.spark
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run, jobs = new_run(), job_keys(stage.grid)
    write_run(stage.assortment_plan, f"{out}/plan", run, jobs, J)
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = jobs.select(*J, F.lit(started).alias("started"), F.lit(finished).alias("finished"))
    log.write.mode("append").parquet(f"{out}/plan_runs")
    written = read_current(spark, f"{out}/plan", PLAN_SCHEMA, J).join(F.broadcast(jobs), J, "left_semi")
    exports = []
    if csv:
        exports.append(lambda: write_csv_per_key(written, f"{out}/plan_csv/{run}", J, CATALOGUE_NULL))
    if results:
        exports.append(lambda: write_run(written, f"{out}/results", run, jobs, J, ["season"]))
    _concurrently(*exports)
    return written


def part_of(stage: PlanStage, grid: DataFrame) -> PlanStage:
    """A stage that plans only the jobs of ``grid``, with the candidates and the demand and price panel of ``stage``."""
    own = StageTables(stage.t.spark)
    elasticity = ElasticityStage(stage.t, grid, stage.cfg, stages=own)
    elasticity.demand_price_panel = stage.elasticity.demand_price_panel
    return PlanStage(stage.t, grid, stage.cfg, stage.candidates, elasticity, own)


def plan_all_stores_resume(tables, out: str, cfg: PlanConfig = DEFAULT, exclude=DEFAULT.exclude_stores,
                           batches: int = 4, stop_after: int | None = None) -> DataFrame:
    """Plan every job of the grid in batches of jobs; a restart skips the jobs on record and returns all their plans.

    A job is on record once its plan is written whole, so a stop at any moment only means that a batch is planned again.
    All batches share the stages that don't depend on the job. ``stop_after`` ends the run after that many batches (to
    exercise restarts).
    """
    spark, path = tables.spark, f"{out}/plan"
    grid = job_grid(tables.stores, cfg.soar, cfg.season, cfg.div_groups, exclude)
    bucket = F.pmod(F.xxhash64(*J), F.lit(batches))
    work_dir(spark)
    # frozen before the records of the first batch are written
    todo = grid.join(recorded_jobs(spark, path, PLAN_SCHEMA, J), J, "left_anti").checkpoint()
    whole = PlanStage(PlannedTables(tables, todo), todo, cfg, stages=StageTables(spark))
    for b in range(batches if stop_after is None else min(batches, stop_after)):
        batch = todo.filter(bucket == b)
        if not batch.isEmpty():
            write_run(part_of(whole, batch).assortment_plan, path, new_run(), job_keys(batch), J)
    return read_current(spark, path, PLAN_SCHEMA, J)


def job_inputs(stage: PlanStage) -> DataFrame:
    """A digest, for each job with any, of the candidate products and the demand and price panel that its plan is made from."""
    products = stage.candidates.store_products.join(F.broadcast(stage.grid), ["store_a", "soar_no", "div_no"])

    def hashed(df: DataFrame) -> DataFrame:
        # sums of fractions depend on their order in the last digits
        values = [F.round(c, 9) if t == "double" else F.col(c) for c, t in df.dtypes]
        return df.select(*J, F.xxhash64(F.lit(len(df.columns)), *values).alias("h"))

    rows = hashed(products).union(hashed(stage.elasticity.job_panel))
    parts = F.count("*"), F.bit_xor("h"), F.sum(F.shiftrightunsigned("h", 32))
    return rows.groupBy(*J).agg(F.concat_ws("-", *parts).alias("inputs"))


def replan_changed_jobs(tables, out: str, cfg: PlanConfig = DEFAULT, pool: DataFrame | None = None) -> DataFrame:
    """Bring the plans under ``out`` up to date and return them all; only jobs whose inputs changed are planned again.

    Each plan is kept with a digest of the job's inputs, recorded after it: a run that stops in between plans the job again.
    ``pool`` is the look-alike pool of these tables, if it is at hand; it doesn't depend on till lines.
    """
    spark, plans, known = tables.spark, f"{out}/plan", f"{out}/inputs"
    work_dir(spark)
    stage = PlanStage(tables, None, cfg, stages=StageTables(spark))
    if pool is not None:
        stage.candidates.lookalike_pool = pool
    _concurrently(lambda: stage.candidates.store_products, lambda: stage.elasticity.job_panel)
    now = job_keys(stage.grid).join(job_inputs(stage), J, "left").fillna("none", ["inputs"]).checkpoint()
    changed = now.join(read_current(spark, known, now.schema, J), [*J, "inputs"], "left_anti").checkpoint()
    if not changed.isEmpty():
        # one row per job: bounded by the stores and planned ranges
        grid = stage.grid.join(F.broadcast(changed), J, "left_semi")
        run = new_run()
        write_run(part_of(stage, grid).assortment_plan, plans, run, changed, J)
        write_run(changed, known, run, changed, J)
    return read_current(spark, plans, PLAN_SCHEMA, J)


def status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose status differs between two plans, with their expected margins; NULL where a plan gives them none."""
    key = [*J, "product_id"]

    def named(plan: DataFrame, when: str) -> DataFrame:
        return plan.filter(F.col("type2").isNotNull()).select(
            *key, F.col("type2").alias(f"type2_{when}"), F.col("expected_mgn").alias(f"expected_mgn_{when}"))

    rows = named(before, "before").join(named(after, "after"), key, "full")
    return rows.filter(~F.col("type2_before").eqNullSafe(F.col("type2_after"))).select(
        *key, "type2_before", "type2_after", "expected_mgn_before", "expected_mgn_after")


def plan_one_store(tables, store: int, div_group: str, soar: int, cfg: PlanConfig = DEFAULT,
                   stages=None) -> DataFrame:
    """The plan of one job (store, soar, division group, season ``fw``); no rows for a store without sales."""
    if store is None or soar is None or not div_group:
        raise ValueError("plan_one_store needs a store, a division group and a business unit (soar)")
    cfg = cfg.with_(soar=int(soar), season="fw", div_groups=(str(div_group),))
    stores = tables.stores.filter(F.col("store") == int(store))
    grid = job_grid(stores, cfg.soar, cfg.season, cfg.div_groups, cfg.exclude_stores)
    return PlanStage(PlannedTables(tables, grid), grid, cfg, stages=stages).assortment_plan
