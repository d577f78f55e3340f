"""Scoring: from candidate rows to each product's profit potential, per job.

Every median, mean and count here is per job ``J = (store_a, soar_no, div_group, season)``. Per-job statistics
are computed with ``groupBy(J)`` (partial aggregation, no job gathered in one task) and joined back; a job table
has one row per planned store and division group, bounded by the fixed stores table, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import JOB_KEY
from shelfwise.functions.keys import class_key
from shelfwise.operators.candidates import STORE_PRODUCT_COLUMNS

J = list(JOB_KEY)
DEDUPE_COLUMNS = J + [c for c in STORE_PRODUCT_COLUMNS if c not in J]


def per_job(df: DataFrame, *aggs) -> DataFrame:
    """Attach per-job aggregates to every row of ``df``."""
    stats = df.groupBy(*J).agg(*aggs)
    return df.join(F.broadcast(stats), J, "left")


def dedupe_products(store_products: DataFrame, grid: DataFrame) -> DataFrame:
    """The job's divisions only, one row per product: the existing row, else the new row of the lowest peer."""
    jobs = grid.select(*J, "div_no")
    rows = store_products.join(F.broadcast(jobs), ["store_a", "soar_no", "div_no"], "inner")
    w = Window.partitionBy(*J, "product_id").orderBy(
        F.when(F.col("type") == "existing", 0).otherwise(1), F.col("store").asc()
    )
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*DEDUPE_COLUMNS)


def scale_peer_demand(dedupe: DataFrame) -> DataFrame:
    """New rows: best-peer units scaled by the store's relative division volume and the peer's similarity."""
    ratio_units = F.try_divide(F.col("store_div_units").cast("double"), F.col("peer_div_units").cast("double"))
    ratio_sim = F.try_divide(F.col("sim_mem_cnt").cast("double"), F.col("max_sim_mem_cnt").cast("double"))
    scaled = F.col("cluster_max") * (ratio_units + ratio_sim) / F.lit(2.0)
    return dedupe.withColumn(
        "cluster_max_old", F.when(F.col("type") == "new", scaled).otherwise(F.lit(None).cast("double"))
    )


def existing_median(scaled: DataFrame) -> DataFrame:
    """Exact per-job median of existing units (mean of the two middle values), one row per job.

    Computed by ranking within the job, which Spark sorts with spill, instead of buffering each job's values.
    """
    ex = scaled.filter(F.col("type") == "existing").select(*J, F.col("units").cast("double").alias("u"))
    w = Window.partitionBy(*J).orderBy("u")
    ranked = ex.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*J))
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    mid = ranked.filter((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return mid.groupBy(*J).agg(F.avg("u").alias("median_units"))


def approx_existing_median(scaled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-job median of existing units from a mergeable quantile sketch (for very large jobs)."""
    ex = scaled.filter(F.col("type") == "existing")
    return ex.groupBy(*J).agg(
        F.percentile_approx(F.col("units").cast("double"), 0.5, accuracy).alias("median_units")
    )


def median_gate(scaled: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Existing rows stay; a new row passes if its scaled demand beats the job's median existing units,
    becomes ``new-lessthanmedian`` at or below it, and is dropped when either side is NULL."""
    med = existing_median(scaled) if medians is None else medians
    out = scaled.join(F.broadcast(med), J, "left")
    new = F.col("type") == "new"
    gated_type = (
        F.when(~new, F.col("type"))
        .when(F.col("cluster_max_old") > F.col("median_units"), F.lit("new"))
        .when(F.col("cluster_max_old") <= F.col("median_units"), F.lit("new-lessthanmedian"))
    )
    return out.withColumn("type", gated_type).filter(F.col("type").isNotNull())


def impute_price(gated: DataFrame) -> DataFrame:
    """``price`` is the realised unit price, else the list price times the job's mean price ratio."""
    out = per_job(gated, F.avg("otd_pc").alias("avg_otd"))
    return out.withColumn("price", F.coalesce(F.col("otd_amt"), F.col("list_price") * F.col("avg_otd")))


def impute_sell_through(gated: DataFrame) -> DataFrame:
    """A missing sell-through takes the job's mean sell-through."""
    out = per_job(gated, F.avg("sell_thru").alias("_avg_st"))
    return out.withColumn("sell_thru_imputed", F.coalesce(F.col("sell_thru"), F.col("_avg_st"))).drop("_avg_st")


def potential_profit(df: DataFrame) -> DataFrame:
    """``base * (exp(2 * sell-through) - 1)`` units times unit margin; base is units, or the best peer's
    units when a row has none. New rows are thereby scored on their best peer's raw units."""
    base = F.when(F.col("units") == 0, F.col("cluster_max")).otherwise(F.col("units")).cast("double")
    units = base * (F.exp(F.lit(2.0) * F.col("sell_thru_imputed")) - F.lit(1.0))
    return df.withColumn("potential_units", units).withColumn(
        "potential_profit", F.col("potential_units") * (F.col("price") - F.col("cost"))
    ).withColumn("class_key", class_key())


def score(gate: DataFrame) -> DataFrame:
    """Gated rows (``new`` and ``existing``) with price, sell-through, potential and class key."""
    gated = gate.filter(F.col("type").isin("new", "existing"))
    return potential_profit(impute_sell_through(impute_price(gated)))


def profit_potential_top(existing: DataFrame, n: int = 10) -> DataFrame:
    """Each store's ``n`` current products with the most profit potential per division.

    The same scoring as a job, with (store_a, div_no) groups standing in for jobs; ranked by profit
    descending (NULL last), ties by product id.
    """
    g = ["store_a", "div_no"]
    stats = existing.groupBy(*g).agg(F.avg("otd_pc").alias("_avg_otd"), F.avg("sell_thru").alias("_avg_st"))
    rows = existing.join(F.broadcast(stats), g, "left")
    price = F.coalesce(F.col("otd_amt"), F.col("list_price") * F.col("_avg_otd"))
    st = F.coalesce(F.col("sell_thru"), F.col("_avg_st"))
    profit = F.col("units") * (F.exp(F.lit(2.0) * st) - F.lit(1.0)) * (price - F.col("cost"))
    w = Window.partitionBy(*g).orderBy(F.col("potential_profit").desc_nulls_last(), F.col("product_id").asc())
    ranked = rows.withColumn("potential_profit", profit).withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.filter(F.col("rank") <= n).select("store_a", "div_no", "rank", "product_id", "potential_profit")


# ---------------------------------------------------------------- reference SQL (DuckDB), one view per input table

def _store_products_sql() -> str:
    from shelfwise.operators.candidates import STORE_PRODUCTS_SQL
    return STORE_PRODUCTS_SQL


def _job_grid_sql() -> str:
    from shelfwise.plans.jobs import JOB_GRID_SQL
    return JOB_GRID_SQL


SP_COLUMNS_SQL = ("sp.store, sp.div_no, sp.div_name, sp.ln_no, sp.ln_desc, sp.cls_no, sp.cls_desc, sp.product_id, "
                  "sp.item_no, sp.product_desc, sp.list_price, sp.cost, sp.units, sp.cluster_max, sp.type, "
                  "sp.sell_thru, sp.otd_amt, sp.otd_pc, sp.sim_mem_cnt, sp.max_sim_mem_cnt, sp.peer_div_units, "
                  "sp.store_div_units")

DEDUPE_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (r) FROM (
  SELECT g.store_a, g.soar_no, g.div_group, g.season, {SP_COLUMNS_SQL},
         row_number() OVER (PARTITION BY g.store_a, g.soar_no, g.div_group, g.season, sp.product_id
                            ORDER BY CASE WHEN sp.type = 'existing' THEN 0 ELSE 1 END, sp.store) AS r
  FROM ({_store_products_sql()}) sp JOIN ({_job_grid_sql()}) g
    ON g.store_a = sp.store_a AND g.soar_no = sp.soar_no AND g.div_no = sp.div_no)
WHERE r = 1
"""

SCALED_SQL = f"""
SELECT *, CASE WHEN type = 'new' AND peer_div_units <> 0 AND max_sim_mem_cnt <> 0
               THEN cluster_max * (store_div_units / peer_div_units + sim_mem_cnt / max_sim_mem_cnt) / 2 END
            AS cluster_max_old
FROM ({DEDUPE_PRODUCTS_SQL})
"""

SCALE_PEER_DEMAND_SQL = f"""
SELECT store_a, soar_no, div_group, season, product_id, type, cluster_max_old FROM ({SCALED_SQL})
"""

GATE_SQL = f"""
WITH s AS ({SCALED_SQL}),
m AS (SELECT store_a, soar_no, div_group, season, median(units) AS median_units FROM s WHERE type = 'existing'
      GROUP BY 1, 2, 3, 4)
SELECT s.* EXCLUDE (type),
       CASE WHEN s.type = 'existing' THEN 'existing' WHEN s.cluster_max_old > m.median_units THEN 'new'
            ELSE 'new-lessthanmedian' END AS type,
       m.median_units
FROM s LEFT JOIN m ON m.store_a = s.store_a AND m.soar_no = s.soar_no AND m.div_group = s.div_group
                  AND m.season = s.season
WHERE s.type = 'existing' OR (s.cluster_max_old IS NOT NULL AND m.median_units IS NOT NULL)
"""

MEDIAN_GATE_SQL = f"""
SELECT store_a, soar_no, div_group, season, product_id, type, cluster_max_old, median_units FROM ({GATE_SQL})
"""

SCORED_SQL = f"""
WITH g AS (SELECT * FROM ({GATE_SQL}) WHERE type IN ('new', 'existing')),
j AS (SELECT store_a, soar_no, div_group, season, avg(otd_pc) AS avg_otd, avg(sell_thru) AS avg_st FROM g
      GROUP BY 1, 2, 3, 4),
p AS (SELECT g.*, j.avg_otd, coalesce(g.otd_amt, g.list_price * j.avg_otd) AS price,
             coalesce(g.sell_thru, j.avg_st) AS sell_thru_imputed
      FROM g JOIN j ON j.store_a = g.store_a AND j.soar_no = g.soar_no AND j.div_group = g.div_group
                   AND j.season = g.season)
SELECT *, potential_units * (price - cost) AS potential_profit,
       soar_no || '_' || div_no || '_' || ln_no || '_' || cls_no AS class_key
FROM (SELECT *, (CASE WHEN units = 0 THEN cluster_max ELSE units END) * (exp(2 * sell_thru_imputed) - 1)
                  AS potential_units FROM p)
"""

IMPUTE_PRICE_SQL = f"SELECT store_a, soar_no, div_group, season, product_id, avg_otd, price FROM ({SCORED_SQL})"
IMPUTE_SELL_THROUGH_SQL = (f"SELECT store_a, soar_no, div_group, season, product_id, sell_thru_imputed "
                           f"FROM ({SCORED_SQL})")
POTENTIAL_PROFIT_SQL = (f"SELECT store_a, soar_no, div_group, season, product_id, potential_units, potential_profit "
                        f"FROM ({SCORED_SQL})")


def _class_support_sql() -> str:
    from shelfwise.operators.elasticity import CLASS_SUPPORT_SQL
    return CLASS_SUPPORT_SQL


# the elasticity matrix of a job covers every class of its panel, so its classes are the class-support rows
ELIGIBLE_PRODUCTS_SQL = f"""
SELECT s.store_a, s.soar_no, s.div_group, s.season, s.product_id, s.class_key, s.potential_profit
FROM ({SCORED_SQL}) s
WHERE s.potential_profit > 0 AND EXISTS (
  SELECT 1 FROM ({_class_support_sql()}) c
  WHERE c.store_a = s.store_a AND c.soar_no = s.soar_no AND c.div_group = s.div_group AND c.season = s.season
    AND c.class_key = s.class_key)
"""
