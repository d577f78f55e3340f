"""Shopper and peer-store tables for a new season, and how well demand scaled from peer stores would have predicted.

``store_members`` and ``similar_stores`` are inputs of the candidate stage; these jobs make them anew from the season's
sales and from the look-alike shoppers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, PlanConfig
from shelfwise.operators.candidates import CANDIDATE_WINDOW_SQL, COMMON_LINE_SQL, DIVISION_UNITS_SQL, REGULAR_SALES_SQL
from shelfwise.operators.sales import line_predicate, product_predicate


def season_lines(transactions: DataFrame, products: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Loyalty members' till lines of the season's products."""
    season = products.filter(product_predicate("lookalike", cfg)).select("product_id")
    return transactions.filter(line_predicate("lookalike", cfg)).join(season, "product_id", "left_semi")


def member_store_units(transactions: DataFrame, products: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Each loyalty member's units per store over the season's products; sums of any sign are kept."""
    return season_lines(transactions, products, cfg).groupBy("store", "member_id").agg(F.sum("qty").cast("long").alias("units"))


def store_similarity(similar_members: DataFrame, store_members: DataFrame, k: int = 10) -> DataFrame:
    """For each store the ``k`` stores where most of its look-alike shoppers are members; ties go to the lower store.

    A store competes as its own peer. Counts are per pair of stores, so what is ranked is bounded by the stores.
    """
    shoppers = similar_members.select(F.col("store").alias("store_a"), F.col("neighbour_id").alias("member_id")).distinct()
    homes = store_members.select("member_id", F.col("store").alias("store_b")).distinct()
    pairs = shoppers.join(homes, "member_id").groupBy("store_a", "store_b").agg(F.count(F.lit(1)).alias("sim_mem_cnt"))
    order = Window.partitionBy("store_a").orderBy(F.col("sim_mem_cnt").desc(), "store_b")
    return pairs.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k).drop("_r")


def peer_demand_accuracy(regular: DataFrame, div_units: DataFrame, similar_stores: DataFrame) -> DataFrame:
    """Per store and division, units of current products against what their best peer's sales would have suggested.

    Demand is scaled as for new products: by the division volume of the store against the peer's, and by the peer's share
    of the store's look-alike shoppers. Products whose estimate would divide by zero do not count.
    """
    own = regular.select(F.col("store").alias("store_a"), "soar_no", "div_no", "product_id", F.col("units").alias("actual"))
    # the peer table is fixed, and both sides are sums per store and product
    peers = similar_stores.filter("store_a <> store_b").distinct()
    sold = regular.select(F.col("store").alias("store_b"), "product_id", "units")
    rows = own.join(F.broadcast(peers), "store_a").join(sold, ["store_b", "product_id"])
    most = rows.groupBy("store_a").agg(F.max("sim_mem_cnt").alias("most"))
    best = rows.groupBy("store_a", "soar_no", "div_no", "product_id", "actual").agg(
        F.max_by(F.struct("store_b", "units", "sim_mem_cnt"), F.struct("units", -F.col("store_b"))).alias("best")
    ).select("store_a", "soar_no", "div_no", "actual", "best.*")
    here = div_units.select(F.col("store").alias("store_a"), "soar_no", "div_no", F.col("div_units").alias("here"))
    there = div_units.select(F.col("store").alias("store_b"), "soar_no", "div_no", F.col("div_units").alias("there"))
    scaled = best.join(F.broadcast(most), "store_a").join(here, ["store_a", "soar_no", "div_no"]) \
        .join(there, ["store_b", "soar_no", "div_no"])
    ratio = F.try_divide(F.col("here").cast("double"), F.col("there").cast("double")) \
        + F.try_divide(F.col("sim_mem_cnt").cast("double"), F.col("most").cast("double"))
    scaled = scaled.withColumn("estimate", F.col("units") * ratio / 2).filter(F.col("estimate").isNotNull())
    return scaled.groupBy("store_a", "soar_no", "div_no").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("actual").cast("long").alias("actual_units"),
        F.sum("estimate").alias("estimated_units"), F.avg(F.abs(F.col("estimate") - F.col("actual"))).alias("mean_abs_error"))


# ---------------------------------------------------------------- reference SQL (DuckDB), one view per input table

MEMBER_STORE_UNITS_SQL = f"""
SELECT t.store, t.member_id, CAST(sum(t.qty) AS BIGINT) AS units
FROM transactions t
WHERE {CANDIDATE_WINDOW_SQL} AND {COMMON_LINE_SQL} AND t.format IN ('A', 'B', 'C', 'D', 'M') AND t.member_id IS NOT NULL
  AND t.product_id IN (SELECT product_id FROM products WHERE soar_no BETWEEN 101 AND 105 AND season_code IN ('H7', 'F7'))
GROUP BY ALL
"""

STORE_SIMILARITY_SQL = """
SELECT store_a, store_b, count(*) AS sim_mem_cnt
FROM (SELECT DISTINCT store AS store_a, neighbour_id AS member_id FROM similar_members)
JOIN (SELECT DISTINCT store AS store_b, member_id FROM store_members) USING (member_id)
GROUP BY store_a, store_b
QUALIFY row_number() OVER (PARTITION BY store_a ORDER BY count(*) DESC, store_b) <= 10
"""

PEER_DEMAND_ACCURACY_SQL = f"""
WITH reg AS ({REGULAR_SALES_SQL}), du AS ({DIVISION_UNITS_SQL}),
peer_rows AS (
  SELECT p.store_a, p.store_b, p.sim_mem_cnt, a.soar_no, a.div_no, a.product_id, a.units AS actual, b.units
  FROM (SELECT DISTINCT * FROM similar_stores WHERE store_a <> store_b) p
  JOIN reg a ON a.store = p.store_a JOIN reg b ON b.store = p.store_b AND b.product_id = a.product_id),
best AS (
  SELECT *, (SELECT max(m.sim_mem_cnt) FROM peer_rows m WHERE m.store_a = r.store_a) AS most FROM peer_rows r
  QUALIFY row_number() OVER (PARTITION BY store_a, product_id ORDER BY units DESC, store_b) = 1),
scaled AS (
  SELECT b.*, b.units * (x.div_units / nullif(y.div_units, 0) + b.sim_mem_cnt / nullif(b.most, 0)) / 2 AS estimate
  FROM best b JOIN du x ON x.store = b.store_a AND x.soar_no = b.soar_no AND x.div_no = b.div_no
  JOIN du y ON y.store = b.store_b AND y.soar_no = b.soar_no AND y.div_no = b.div_no)
SELECT store_a, soar_no, div_no, count(*) AS n_products, CAST(sum(actual) AS BIGINT) AS actual_units,
       sum(estimate) AS estimated_units, avg(abs(estimate - actual)) AS mean_abs_error
FROM scaled WHERE estimate IS NOT NULL GROUP BY ALL
"""
