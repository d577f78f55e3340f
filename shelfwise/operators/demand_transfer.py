"""Which products gain when another of their line is missing from a store, and how much of its demand they take over.

For a product and a possible substitute, the weeks in which a store offers both show what each usually sells there, and the
other stores that offer both show how the week went. Where the product is missing, its expected sales are the missed demand,
and what the substitute sells beyond its own is gained.

A product's history is one row: units by store and week, which the fixed stores and weeks bound. Products of a line meet in
blocks, so a long line is shared by many tasks. Most products are on offer at few stores for part of the year, so only the
store-weeks that a pair has are visited.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT
from shelfwise.functions.calendar import sku_to_product
from shelfwise.session import ship_package

LINE = ["div_no", "ln_no"]
# products that a task compares with as many others
BLOCK = 128
# store-weeks that are held at a time while blocks are compared
HELD = 4_000_000
SCHEMA = "product_id long, substitute_id long, store_weeks long, missed_units double, extra_units double"


def _offers(products: pd.DataFrame, stores: np.ndarray, weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Store-weeks (numbered by store, then week) with a product on offer, the product's place and its units, in order."""
    at = np.searchsorted(stores, np.concatenate(list(products["stores"]))) * len(weeks) \
        + np.searchsorted(weeks, np.concatenate(list(products["weeks"])))
    order = np.argsort(at, kind="stable")
    place = np.repeat(np.arange(len(products)), products["stores"].map(len))
    return at[order], place[order], np.concatenate(list(products["units"]))[order].astype(float)


def _matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all equal values in two arrays, the second of them sorted."""
    first = np.searchsorted(right, left)
    n = np.searchsorted(right, left, "right") - first
    return np.repeat(np.arange(len(left)), n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b, or 0 where b is 0."""
    return np.divide(a, b, out=np.zeros_like(a), where=b != 0)


def transfers(products: pd.DataFrame, substitutes: pd.DataFrame) -> pd.DataFrame:
    """One row for each pair with store-weeks in which only the substitute was on offer and both have expected units."""
    stores, weeks = (np.unique(np.concatenate([*products[c], *substitutes[c]])) for c in ("stores", "weeks"))
    held = len(products) * (substitutes["stores"].map(len).sum() + len(substitutes) * max(len(stores), len(weeks)))
    if held > HELD and len(products) + len(substitutes) > 2:
        a, b = (-(-len(products) // 2), len(substitutes)) if len(products) > len(substitutes) else (len(products), -(-len(substitutes) // 2))
        parts = [(products[:a], substitutes[:b]), (products[a:], substitutes) if a < len(products) else (products, substitutes[b:])]
        return pd.concat([transfers(*part) for part in parts], ignore_index=True)
    n_p, n_q, n_w = len(products), len(substitutes), len(weeks)
    pairs = n_p * n_q
    by_store, by_week = len(stores) * pairs, n_w * pairs
    (p_at, p, p_units), (q_at, q, q_units) = _offers(products, stores, weeks), _offers(substitutes, stores, weeks)

    # store-weeks that offer both
    i, j = _matches(p_at, q_at)
    pair = p[i] * n_q + q[j]
    in_store, in_week = p_at[i] // n_w * pairs + pair, p_at[i] % n_w * pairs + pair
    common = np.bincount(in_store, minlength=by_store)
    usual_p, usual_q = (_divided(np.bincount(in_store, u, by_store), common) for u in (p_units[i], q_units[j]))
    base_p, base_q = (np.bincount(in_week, u[in_store], by_week) for u in (usual_p, usual_q))
    trend_p = _divided(np.bincount(in_week, p_units[i], by_week), base_p)
    trend_q = _divided(np.bincount(in_week, q_units[j], by_week), base_q)

    # the substitute's other weeks in stores that ever offered both
    met = np.flatnonzero(common)
    q_store = q_at // n_w * n_q + q
    order = np.argsort(q_store, kind="stable")
    i, j = _matches(met // pairs * n_q + met % n_q, q_store[order])
    in_store, j = met[i], order[j]
    in_week = q_at[j] % n_w * pairs + in_store % pairs
    p_on = np.zeros(len(stores) * n_w * n_p, bool)
    p_on[p_at * n_p + p] = True
    alone = ~p_on[q_at[j] * n_p + in_store % pairs // n_q] & (base_p[in_week] != 0) & (base_q[in_week] != 0)
    in_store, in_week, j = in_store[alone], in_week[alone], j[alone]

    def total(values: np.ndarray) -> np.ndarray:
        return values.reshape(-1, pairs).sum(axis=0)

    count = np.bincount(in_store % pairs, minlength=pairs)
    missed = total(usual_p * np.bincount(in_store, trend_p[in_week], by_store))
    extra = total(np.bincount(in_store, q_units[j], by_store) - usual_q * np.bincount(in_store, trend_q[in_week], by_store))
    found = np.flatnonzero(count)
    return pd.DataFrame({"product_id": products["product_id"].to_numpy()[found // n_q],
                         "substitute_id": substitutes["product_id"].to_numpy()[found % n_q],
                         "store_weeks": count[found], "missed_units": missed[found], "extra_units": extra[found]})


def demand_transfer(offers: DataFrame, sales: DataFrame, products: DataFrame, year: int = DEFAULT.history_year) -> DataFrame:
    """Per product and substitute of its line: store-weeks without the product, missed and extra units, and their ratio.

    The ratio is NULL where nothing was missed. Pairs that were never offered apart have no row.
    """
    ship_package(offers.sparkSession)
    weeks = F.col("wk").between(year * 100 + 1, year * 100 + 52)
    on_offer = offers.filter(weeks).select("store", "wk", "product_id").distinct()
    sold = sales.filter(weeks).withColumn("product_id", sku_to_product("sku_id")) \
        .groupBy("store", "wk", "product_id").agg(F.sum("sold_qty").alias("units"))
    rows = on_offer.join(sold, ["store", "wk", "product_id"], "left").fillna(0, ["units"]) \
        .groupBy("product_id").agg(F.collect_list(F.struct("store", "wk", "units")).alias("h")) \
        .join(products.select("product_id", *LINE), "product_id") \
        .select(*LINE, "product_id", F.col("h.store").alias("stores"), F.col("h.wk").alias("weeks"), F.col("h.units").alias("units"))
    rows = rows.join(rows.groupBy(*LINE).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), LINE)
    own, every = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def dealt(missing: bool, mine: str, theirs: str) -> DataFrame:
        return rows.select(*LINE, own.alias(mine), every.alias(theirs), F.lit(missing).alias("missing"), "product_id", "stores",
                           "weeks", "units")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = transfers(block[block["missing"]], block[~block["missing"]])
        return found[found["product_id"] != found["substitute_id"]]

    pairs = dealt(True, "a", "b").unionByName(dealt(False, "b", "a")).groupBy(*LINE, "a", "b").applyInPandas(compare, SCHEMA)
    return pairs.withColumn("transfer_share", F.try_divide("extra_units", "missed_units"))


def _demand_transfer_sql() -> str:
    from shelfwise.operators.history import OFFERED_PRODUCTS_SQL, WEEKLY_SKU_SALES_SQL
    return f"""
WITH sold AS (
  SELECT store, wk, sku_id // 1000 AS product_id, sum(sold_qty) AS units FROM ({WEEKLY_SKU_SALES_SQL}) GROUP BY ALL),
o AS (
  SELECT DISTINCT f.store, f.wk, f.product_id, p.div_no, p.ln_no, coalesce(s.units, 0) AS units
  FROM ({OFFERED_PRODUCTS_SQL}) f JOIN products p ON p.product_id = f.product_id
  LEFT JOIN sold s ON s.store = f.store AND s.wk = f.wk AND s.product_id = f.product_id
  WHERE f.wk BETWEEN 201701 AND 201752),
both_on AS (
  SELECT q.store, q.wk, p.product_id AS p, q.product_id AS q, p.units AS pu, q.units AS qu
  FROM o p JOIN o q ON p.store = q.store AND p.wk = q.wk AND p.div_no = q.div_no AND p.ln_no = q.ln_no AND p.product_id <> q.product_id),
usual AS (SELECT store, p, q, avg(pu) AS p_usual, avg(qu) AS q_usual FROM both_on GROUP BY ALL),
trend AS (
  SELECT b.wk, b.p, b.q, sum(b.pu) / nullif(sum(u.p_usual), 0) AS p_trend, sum(b.qu) / nullif(sum(u.q_usual), 0) AS q_trend
  FROM both_on b JOIN usual u ON u.store = b.store AND u.p = b.p AND u.q = b.q GROUP BY ALL)
SELECT u.p AS product_id, u.q AS substitute_id, count(*) AS store_weeks, sum(p_usual * p_trend) AS missed_units,
       sum(q.units - q_usual * q_trend) AS extra_units,
       sum(q.units - q_usual * q_trend) / nullif(sum(p_usual * p_trend), 0) AS transfer_share
FROM usual u JOIN o q ON q.store = u.store AND q.product_id = u.q JOIN trend t ON t.wk = q.wk AND t.p = u.p AND t.q = u.q
WHERE p_trend IS NOT NULL AND q_trend IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM o m WHERE m.store = u.store AND m.wk = q.wk AND m.product_id = u.p)
GROUP BY ALL
"""


# reference SQL (DuckDB), one view per input table
DEMAND_TRANSFER_SQL = _demand_transfer_sql()
