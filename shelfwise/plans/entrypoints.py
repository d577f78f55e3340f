"""Named jobs over a folder of input tables: each function takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one ``{table}.parquet`` per input. Stage outputs and exports go under the session's shared work
folder (``spark.checkpoint.dir``). Functions here only wire inputs, parameters and outputs; the work is in
``shelfwise.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, JOB_KEY
from shelfwise.functions.calendar import calendar_week as _cal_week
from shelfwise.functions.calendar import with_fiscal_week
from shelfwise.functions.keys import class_key as _class_key
from shelfwise.functions.keys import div_ln, div_ln_cls, product_token
from shelfwise.functions.season import season_age, season_name, season_year
from shelfwise.operators import candidates as cand
from shelfwise.operators import refresh, sales, scoring
from shelfwise.operators.candidates import CandidateStage
from shelfwise.operators.elasticity import ElasticityStage, class_elasticity_summary as _class_summary
from shelfwise.operators.elasticity import price_matrix as _price_matrix
from shelfwise.operators.demand_transfer import demand_transfer as _demand_transfer
from shelfwise.operators.history import HistoryStage
from shelfwise.operators.lost_sales import unconstrained_demand as _unconstrained_demand
from shelfwise.operators.choice_model import choice_model as _choice_model
from shelfwise.operators.pooled import pooled_elasticities as _pooled_elasticities
from shelfwise.operators.shelf_prices import price_in_force as _price_in_force
from shelfwise.operators.similarity import member_similarity as _member_similarity
from shelfwise.plans import runs
from shelfwise.plans.jobs import job_grid as _job_grid, planned_grid
from shelfwise.plans.planning import PlanStage
from shelfwise.plans.stages import StageTables
from shelfwise.session import stage_path
from shelfwise.sources.files import read_csv, read_current, replace_table, write_csv_per_key
from shelfwise.sources.prices import load_price_history as _load_prices
from shelfwise.sources.tables import Tables

J = list(JOB_KEY)


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _out(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a named job."""
    import uuid
    return stage_path(spark, "outputs", name, uuid.uuid4().hex)


def _kept_out(spark: SparkSession, root: str, name: str, version: str = "") -> str:
    """The output folder that all runs of a named job over the same inputs share, so that each builds on the last."""
    import hashlib
    return stage_path(spark, "outputs", name, hashlib.sha256(f"{root}{version}".encode()).hexdigest()[:16])


def _candidates(spark, root) -> CandidateStage:
    return CandidateStage(_tables(spark, root), stages=StageTables(spark))


def _elasticity(spark, root) -> ElasticityStage:
    t = _tables(spark, root)
    return ElasticityStage(t, _job_grid(t.stores), stages=StageTables(spark))


def _plan(spark, root) -> PlanStage:
    return PlanStage(_tables(spark, root), stages=StageTables(spark))


def _history(spark, root) -> HistoryStage:
    return HistoryStage(_tables(spark, root), stages=StageTables(spark))


# ---------------------------------------------------------------- shared derivations

def qualified_sales(spark: SparkSession, root: str, profile: str = "existing") -> DataFrame:
    """Enriched till lines of one filter profile (default: the lines that make existing products)."""
    t = _tables(spark, root)
    return sales.qualified_sales(sales.enrich_sales(t.transactions, t.products), profile)


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return sales.enrich_sales(t.transactions, t.products)


def fiscal_week(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return with_fiscal_week(t.receipts, t.fiscal_calendar, "day").select(
        "sku_id", "store", "day", "wk_end", "units", "cost", "fiscal_year", "fiscal_week", "wk"
    )


def calendar_week(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return t.transactions.select("tran_date").distinct().select("tran_date", _cal_week("tran_date").alias("cal_wk"))


def hierarchy_keys(spark: SparkSession, root: str) -> DataFrame:
    p = _tables(spark, root).products
    return p.select("product_id", div_ln().alias("div_ln"), div_ln_cls().alias("div_ln_cls"),
                    _class_key().alias("class_key"), product_token().alias("product_token"))


def decode_season(spark: SparkSession, root: str, year: int = DEFAULT.history_year) -> DataFrame:
    p = _tables(spark, root).products
    out = p.select("product_id", "season_code", season_name("season_code").alias("season"),
                   season_year("season_code").alias("season_year"))
    return out.withColumn("season_age", season_age("season", "season_year", year))


def job_grid(spark: SparkSession, root: str) -> DataFrame:
    return _job_grid(_tables(spark, root).stores)


def load_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed price events; the typed table and the quarantine of bad rows are written to the work folder."""
    good, bad = _load_prices(_tables(spark, root).price_history)
    out = _out(spark, "load_price_history")
    good.write.mode("overwrite").parquet(f"{out}/prices")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/prices")


def price_in_force(spark, root):
    """The shelf price behind every till line, to see how much of the season was sold below it."""
    t = _tables(spark, root)
    return _price_in_force(t.transactions, _load_prices(t.price_history)[0])


# ---------------------------------------------------------------- candidates

def top_members(spark, root):
    return cand.top_members(_tables(spark, root).store_members)


def nearest_members(spark, root):
    return _candidates(spark, root).nearest_members


def lookalike_pool(spark, root):
    return _candidates(spark, root).lookalike_pool


def lookalike_purchases(spark, root):
    return _candidates(spark, root).lookalike_purchases


def approx_lookalike_buyers(spark, root):
    return _candidates(spark, root).lookalike_purchases_approx


def store_purchases(spark, root):
    return _candidates(spark, root).store_purchases


def assortment_gaps(spark, root):
    return _candidates(spark, root).assortment_gaps


def product_inventory(spark, root):
    return cand.product_inventory(_tables(spark, root).inventory)


def product_receipts(spark, root):
    return cand.product_receipts(_tables(spark, root).receipts)


def never_stocked(spark, root):
    return _candidates(spark, root).never_stocked


def regular_sales(spark, root):
    return _candidates(spark, root).regular_sales


def peer_candidate_sales(spark, root):
    return _candidates(spark, root).peer_candidate_sales


def peer_maxima(spark, root):
    return _candidates(spark, root).peer_maxima


def division_units(spark, root):
    return _candidates(spark, root).division_units


def new_candidates(spark, root):
    return _candidates(spark, root).new_candidates


def latest_on_hand(spark, root):
    return _candidates(spark, root).latest_on_hand.select("store", "product_id", "wk", "on_hand")


def existing_products(spark, root):
    return _candidates(spark, root).existing_products


def store_products(spark, root, out: str | None = None):
    """Whole candidate job: the store products table and one CSV per planned store are written."""
    return runs.run_store_products(_candidates(spark, root), out or _kept_out(spark, root, "store_products"))


def export_store_products_csv(spark, root):
    c = _candidates(spark, root)
    return runs.export_per_store(spark, c.store_products, _out(spark, "store_products_csv") + "/csv")


def profit_potential_top10(spark, root):
    return scoring.profit_potential_top(_candidates(spark, root).existing_products, 10)


def candidate_funnel(spark, root):
    """Per planned store, the rows surviving each candidate stage."""
    c = _candidates(spark, root)

    def count(df, name, distinct_products=False):
        col = F.count_distinct("product_id") if distinct_products else F.count(F.lit(1))
        return df.groupBy("store_a").agg(col.alias(name))

    stores = c.lookalike_purchases.select("store_a").unionByName(c.existing_products.select("store_a")).distinct()
    out = stores
    for df, name, dist in ((c.lookalike_purchases, "n_lookalike", False), (c.assortment_gaps, "n_gaps", False),
                           (c.never_stocked, "n_never_stocked", False), (c.new_candidates, "n_new", True),
                           (c.existing_products, "n_existing", False)):
        out = out.join(count(df, name, dist), "store_a", "left")
    names = ["n_lookalike", "n_gaps", "n_never_stocked", "n_new", "n_existing"]
    return out.select("store_a", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


# ---------------------------------------------------------------- elasticities

def peer_class_sales(spark, root):
    return _elasticity(spark, root).peer_class_sales


def weekly_item_price(spark, root):
    return _elasticity(spark, root).weekly_item_price


def peer_class_price(spark, root):
    return _elasticity(spark, root).peer_class_price


def price_intervals(spark, root):
    return _elasticity(spark, root).price_intervals


def demand_price_panel(spark, root):
    return _elasticity(spark, root).demand_price_panel


def price_matrix(spark, root):
    return _price_matrix(_elasticity(spark, root).job_panel)


def class_support(spark, root):
    return _elasticity(spark, root).class_support


def impute_class_prices(spark, root):
    return _elasticity(spark, root).impute_class_prices


def fit_windows(spark, root):
    return _elasticity(spark, root).fit_windows


def window_regressions(spark, root):
    return _elasticity(spark, root).window_regressions


def own_elasticity(spark, root):
    return _elasticity(spark, root).own_elasticity


def cross_elasticities(spark, root):
    return _elasticity(spark, root).cross_elasticities


def price_elasticities(spark, root, out: str | None = None):
    """Whole elasticity job: panel table, wide matrix and elasticity CSV per job are written."""
    return runs.run_elasticities(_elasticity(spark, root), out or _kept_out(spark, root, "price_elasticities"))


def class_elasticity_summary(spark, root):
    """Own elasticities of every planned range, with the window and size of each fit, for review before planning."""
    t = _tables(spark, root)
    return _class_summary(ElasticityStage(t, planned_grid(t.stores, t.planned_ranges), stages=StageTables(spark)))


def pooled_elasticities(spark, root, min_weeks: int = DEFAULT.min_weeks):
    """Elasticities common to all stores, to set beside those that single stores show."""
    return _pooled_elasticities(_elasticity(spark, root).job_panel, min_weeks)


def read_stage_csv(spark, root):
    """Elasticities written as headered CSV (NULL as the text null) and read back with their fixed schema."""
    e = _elasticity(spark, root).price_elasticities
    path = _out(spark, "read_stage_csv") + "/elasticities"
    write_csv_per_key(e, path, J)
    return read_csv(spark, path, e.schema)


# ---------------------------------------------------------------- scoring and selection

def dedupe_products(spark, root):
    return _plan(spark, root).dedupe_products


def scale_peer_demand(spark, root):
    return _plan(spark, root).scale_peer_demand.select(*J, "product_id", "type", "cluster_max_old")


def median_gate(spark, root):
    return _plan(spark, root).median_gate.select(*J, "product_id", "type", "cluster_max_old", "median_units")


def approx_median_gate(spark, root):
    return _plan(spark, root).approx_median_gate.select(*J, "product_id", "type", "cluster_max_old",
                                                        "median_units")


def impute_price(spark, root):
    return _plan(spark, root).scored.select(*J, "product_id", "avg_otd", "price")


def impute_sell_through(spark, root):
    return _plan(spark, root).scored.select(*J, "product_id", "sell_thru_imputed")


def potential_profit(spark, root):
    return _plan(spark, root).scored.select(*J, "product_id", "potential_units", "potential_profit")


def interaction_multipliers(spark, root):
    return _plan(spark, root).interaction_multipliers


def eligible_products(spark, root):
    return _plan(spark, root).eligible_products


def marginal_value(spark, root):
    return _plan(spark, root).marginal_value


def greedy_assortment(spark, root):
    return _plan(spark, root).greedy_assortment


def assortment_value(spark, root):
    return _plan(spark, root).assortment_value


def range_improvement(spark, root):
    """What each job's range gains if products are exchanged after the greedy pick."""
    return _plan(spark, root).range_improvement


def classify_products(spark, root):
    return _plan(spark, root).classify_products.select(*J, "product_id", "type", "rank", "type2")


def expected_financials(spark, root):
    return _plan(spark, root).expected_financials.select(*J, "product_id", "type2", "expected_units",
                                                         "expected_rev", "expected_mgn")


def assortment_plan(spark, root, out: str | None = None):
    """Whole scoring job: plans written by job, one plan CSV per job, rows added to the results table."""
    return runs.run_plan(_plan(spark, root), out or _kept_out(spark, root, "assortment_plan"))


def plan_financial_totals(spark, root):
    return _plan(spark, root).plan_financial_totals


def plan_changes(spark, root):
    """What the plan changes in each store's range, and what that is expected to do to its margin."""
    return _plan(spark, root).plan_changes


def product_rollout(spark, root):
    """How many stores are to add, keep and drop each product, with expected totals, for central buying."""
    return _plan(spark, root).product_rollout


def plan_assortments(spark, root, out: str | None = None):
    """The whole chain for every job of the default grid, written by job with a run log."""
    return runs.run_plan(_plan(spark, root), out or _kept_out(spark, root, "plan_assortments"), csv=False, results=False)


def plan_all_stores_resume(spark, root, out: str | None = None):
    """The whole chain in batches. A stopped run goes on where it was; changed input files or parameters start a new one."""
    t = _tables(spark, root)
    return runs.plan_all_stores_resume(
        t, out or _kept_out(spark, root, "plan_all_stores_resume", f"{t.version()}{DEFAULT}"))


def replan_changed_jobs(spark, root, cutoff: str = "2018-01-01 00:00:00", out: str | None = None):
    """What till lines that reached the warehouse from ``cutoff`` on change in the plans made before."""
    out, t = out or _out(spark, "replan_changed_jobs"), _tables(spark, root)
    early = t.transactions.filter(F.col("posted_ts") < F.lit(cutoff).cast("timestamp"))
    # late lines change no look-alikes, so both plans share them
    pool = _candidates(spark, root).lookalike_pool
    before = runs.replan_changed_jobs(Tables(spark, root, {"transactions": early}), out, pool=pool) \
        .select(*J, "product_id", "type2", "expected_mgn")
    # frozen, as the stored plan is about to change
    before = StageTables(spark).save("plan_before", before)
    return runs.status_changes(before, runs.replan_changed_jobs(t, out, pool=pool))


def busiest_store(tables: Tables) -> int:
    """The planned store with the most till lines: a single value, used as the default store to plan."""
    row = (tables.transactions.filter(F.col("store") != DEFAULT.fulfilment_store).groupBy("store")
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("store")).first())
    return int(row["store"])


def plan_one_store(spark, root, store: int | None = None, div_group: str = "41_43", soar: int = DEFAULT.soar):
    t = _tables(spark, root)
    store = busiest_store(t) if store is None else store
    return runs.plan_one_store(t, store, div_group, soar, stages=StageTables(spark))


def append_season_results(spark, root, out: str | None = None):
    """Plans appended to the per-season results table; returns the table's rows."""
    out = out or _kept_out(spark, root, "append_season_results")
    plan = runs.run_plan(_plan(spark, root), out, csv=False, results=True)
    return read_current(spark, f"{out}/results", plan.schema, J)


# ---------------------------------------------------------------- tables for a new season

def member_store_units(spark, root, out: str | None = None):
    """Loyalty members' units per store from the season's sales, stored in place of the last run's."""
    t = _tables(spark, root)
    return replace_table(refresh.member_store_units(t.transactions, t.products),
                         out or _kept_out(spark, root, "member_store_units"))


def store_similarity(spark, root, k: int = 10, out: str | None = None):
    """The stores where each store's look-alike shoppers also shop, stored in place of the last run's."""
    t = _tables(spark, root)
    return replace_table(refresh.store_similarity(t.similar_members, t.store_members, k),
                         out or _kept_out(spark, root, "store_similarity"))


def member_similarity(spark, root, k: int = DEFAULT.nearest_members, out: str | None = None):
    """Loyalty members' closest shoppers by what they bought, stored in place of the last run's."""
    t = _tables(spark, root)
    return replace_table(_member_similarity(t.transactions, t.products, k), out or _kept_out(spark, root, "member_similarity"))


def plan_new_season(spark, root, out: str | None = None):
    """Renew member volumes, look-alike shoppers and peer stores from the season's sales, and plan every job with them."""
    out = out or _kept_out(spark, root, "plan_new_season")
    t = _tables(spark, root)
    members = replace_table(refresh.member_store_units(t.transactions, t.products), f"{out}/store_members")
    similar = replace_table(_member_similarity(t.transactions, t.products), f"{out}/similar_members")
    peers = replace_table(refresh.store_similarity(similar, members), f"{out}/similar_stores")
    renewed = Tables(spark, root, {"store_members": members, "similar_members": similar, "similar_stores": peers})
    return runs.run_plan(PlanStage(renewed, stages=StageTables(spark)), out, csv=False, results=False)


def peer_demand_accuracy(spark, root):
    """How far demand scaled from peer stores is from the actual sales of products a store already carries."""
    c = _candidates(spark, root)
    return refresh.peer_demand_accuracy(c.regular_sales, c.division_units, c.t.similar_stores)


# ---------------------------------------------------------------- assortment history

def scope_divisions(spark, root):
    return _history(spark, root).scope_divisions


def scope_hierarchy(spark, root):
    return _history(spark, root).scope_hierarchy


def sku_hierarchy(spark, root):
    return _history(spark, root).sku_hierarchy


def weekly_receipts(spark, root):
    return _history(spark, root).weekly_receipts


def inventory_positions(spark, root):
    return _history(spark, root).inventory_positions.select(
        "sku_id", "store", "wk", "wk_end", "div_no", "ln_no", "subline_no", "cls_no", "on_hand", "damaged",
        "in_transit", "on_order")


def weekly_sku_sales(spark, root):
    return _history(spark, root).weekly_sku_sales


def sku_week_panel(spark, root):
    return _history(spark, root).sku_week_panel


def offered_products(spark, root):
    return _history(spark, root).offered_products


def weekly_assortment_product(spark, root):
    return _history(spark, root).weekly_assortment_product


def weekly_assortment_class(spark, root):
    return _history(spark, root).weekly_assortment_class


def weekly_assortment_line(spark, root):
    return _history(spark, root).weekly_assortment_line


def weekly_assortment_ima(spark, root):
    return _history(spark, root).weekly_assortment_ima


def assortment_ids_product(spark, root):
    return _history(spark, root).assortment_ids_product


def assortment_ids_class(spark, root):
    return _history(spark, root).assortment_ids_class


def assortment_ids_line(spark, root):
    return _history(spark, root).assortment_ids_line


def assortment_ids_ima(spark, root):
    return _history(spark, root).assortment_ids_ima


def label_assortments(spark, root):
    return _history(spark, root).label_assortments


def member_week_sales(spark, root):
    return _history(spark, root).member_week_sales


def product_taxonomy(spark, root):
    return _history(spark, root).product_taxonomy


def choice_dataset(spark, root):
    """Whole history job: the four set tables, the four dictionaries and the choice dataset are written."""
    h = HistoryStage(_tables(spark, root), stages=StageTables(spark, _out(spark, "choice_dataset")))
    h.materialise()
    return h.stages.save("choice_dataset", h.choice_dataset)


def choice_shares(spark, root):
    """How member purchases divide over the products on offer in each distinct product set."""
    return _history(spark, root).choice_shares


def unconstrained_demand(spark, root):
    """Weekly demand of every SKU at every store, with the units that were lost while it was out of stock."""
    return _unconstrained_demand(_history(spark, root).sku_week_panel)


def choice_model(spark, root):
    """How attractive each product is beside the others on offer, to predict how purchases divide in a new range."""
    h = _history(spark, root)
    return _choice_model(h.offered_products, h.member_week_sales, h.t.products)


def demand_transfer(spark, root):
    """Which products take over the demand for another of their line while a store lacks it."""
    h = _history(spark, root)
    return _demand_transfer(h.offered_products, h.weekly_sku_sales, h.t.products)
