"""The whole planning chain for every job of the grid: elasticities, candidates, scoring and selection.

Everything is one lazy plan keyed by the job; nothing is collected. ``PlanStage`` exposes each intermediate
as an attribute so reports and tests can read any stage of the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.config import DEFAULT, JOB_KEY, PlanConfig
from shelfwise.operators import scoring, selection
from shelfwise.operators.candidates import CandidateStage
from shelfwise.operators.elasticity import ElasticityStage
from shelfwise.operators.exchange import range_improvement
from shelfwise.plans.jobs import job_grid

J = list(JOB_KEY)

SCORE_COLUMNS = ("cluster_max_old", "avg_otd", "price", "sell_thru_imputed", "potential_units", "potential_profit",
                 "class_key", "rank", "type2", "expected_units", "expected_rev", "expected_mgn")
PLAN_COLUMNS = tuple(scoring.DEDUPE_COLUMNS) + SCORE_COLUMNS

PLAN_TYPES = {
    "cluster_max_old": "double", "avg_otd": "double", "price": "double", "sell_thru_imputed": "double",
    "potential_units": "double", "potential_profit": "double", "class_key": "string", "rank": "long",
    "type2": "string", "expected_units": "double", "expected_rev": "double", "expected_mgn": "double",
}


STORE_PRODUCT_TYPES = {
    "store": "long", "div_no": "long", "div_name": "string", "ln_no": "long", "ln_desc": "string",
    "cls_no": "long", "cls_desc": "string", "product_id": "long", "item_no": "long", "product_desc": "string",
    "list_price": "double", "cost": "double", "units": "long", "cluster_max": "long", "type": "string",
    "sell_thru": "double", "otd_amt": "double", "otd_pc": "double", "sim_mem_cnt": "long",
    "max_sim_mem_cnt": "long", "peer_div_units": "long", "store_div_units": "long",
}
JOB_TYPES = {"store_a": "long", "soar_no": "long", "div_group": "string", "season": "string"}
_SPARK_TYPES = {"long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
PLAN_SCHEMA = T.StructType([
    T.StructField(c, _SPARK_TYPES[{**JOB_TYPES, **STORE_PRODUCT_TYPES, **PLAN_TYPES}[c]], True)
    for c in PLAN_COLUMNS
])


def assortment_plan(financials: DataFrame, gate: DataFrame) -> DataFrame:
    """Scored rows with their plan columns, plus below-median new rows with NULL scores and rank."""
    scored = financials.select(*PLAN_COLUMNS)
    below = gate.filter(F.col("type") == "new-lessthanmedian").select(
        *scoring.DEDUPE_COLUMNS, "cluster_max_old",
        *[F.lit(None).cast(PLAN_TYPES[c]).alias(c) for c in SCORE_COLUMNS if c != "cluster_max_old"],
    )
    return scored.unionByName(below.select(*PLAN_COLUMNS))


class PlanStage:
    """Scoring and selection over the candidate and elasticity stages of the same inputs."""

    def __init__(self, tables, grid: DataFrame | None = None, cfg: PlanConfig = DEFAULT,
                 candidates: CandidateStage | None = None, elasticity: ElasticityStage | None = None,
                 stages=None):
        self.t = tables
        self.cfg = cfg
        self.stages = stages
        self.grid = grid if grid is not None else job_grid(
            tables.stores, cfg.soar, cfg.season, cfg.div_groups, cfg.exclude_stores
        )
        self.candidates = candidates or CandidateStage(tables, cfg, stages=stages)
        self.elasticity = elasticity or ElasticityStage(tables, self.grid, cfg, stages=stages)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        builder = getattr(type(self), "_build_" + name, None)
        if builder is None:
            raise AttributeError(name)
        value = builder(self)
        if self.stages is not None and name in self.SAVED:
            value = self.stages.save("plan_" + name, value)
        self.__dict__[name] = value
        return value

    SAVED = ("dedupe_products", "median_gate", "scored", "greedy_assortment")

    def _prepare_inputs(self):
        """Materialise the candidate and elasticity stages, for operators that need both. They are independent, so with
        stage tables their Spark jobs are submitted from two threads and run side by side on the cluster."""
        if self.stages is None:
            return
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [pool.submit(lambda: self.candidates.store_products),
                    pool.submit(lambda: self.elasticity.price_elasticities)]
            for f in done:
                f.result()

    def _build_store_products(self):
        return self.candidates.store_products

    def _build_price_elasticities(self):
        return self.elasticity.price_elasticities

    def _build_dedupe_products(self):
        return scoring.dedupe_products(self.store_products, self.grid)

    def _build_scale_peer_demand(self):
        return scoring.scale_peer_demand(self.dedupe_products)

    def _build_median_gate(self):
        return scoring.median_gate(self.scale_peer_demand)

    def _build_approx_median_gate(self):
        med = scoring.approx_existing_median(self.scale_peer_demand)
        return scoring.median_gate(self.scale_peer_demand, med)

    def _build_scored(self):
        return scoring.score(self.median_gate)

    def _build_interaction_multipliers(self):
        return selection.interaction_multipliers(self.price_elasticities, self.cfg.zero_tolerance)

    def _build_eligible_products(self):
        self._prepare_inputs()
        return selection.eligible_products(self.scored, self.price_elasticities)

    def _build_marginal_value(self):
        return selection.marginal_value(self.eligible_products, self.interaction_multipliers)

    def _build_quota(self):
        return selection.job_quota(self.dedupe_products)

    def _build_greedy_assortment(self):
        return selection.greedy_assortment(self.eligible_products, self.interaction_multipliers, self.quota,
                                           self.cfg)

    def _build_assortment_value(self):
        return selection.assortment_value(self.greedy_assortment, self.scored, self.interaction_multipliers)

    def _build_range_improvement(self):
        return range_improvement(self.eligible_products, self.greedy_assortment, self.interaction_multipliers, self.quota, self.cfg)

    def _build_classify_products(self):
        self._prepare_inputs()
        return selection.classify_products(self.scored, self.greedy_assortment)

    def _build_expected_financials(self):
        return selection.expected_financials(self.classify_products)

    def _build_assortment_plan(self):
        return assortment_plan(self.expected_financials, self.median_gate)

    def _build_plan_financial_totals(self):
        return selection.plan_financial_totals(self.assortment_plan)

    def _build_plan_changes(self):
        return selection.plan_changes(self.assortment_plan)

    def _build_product_rollout(self):
        return selection.product_rollout(self.assortment_plan)
