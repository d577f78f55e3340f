"""Look-alike shoppers: every loyalty member's closest others by what they bought in the season.

Two members are as close as their baskets overlap: products in both over products in either. The search is exact and
avoids most comparisons:

* Members with equal baskets are one entry, with as many of their ids as a neighbour list can hold.
* A first look among baskets with the same rarest product shows how close a basket's ``k``-th neighbour is at least.
* A neighbour that close shares so many products that one of them is among the basket's rarer ones. So baskets look for
  others under their rare products only, and bestsellers, which bring most members together, are mostly left out.

Members who share a product are compared in blocks by matrix products, and a bestseller's blocks are dealt over tasks. What
remains to compare grows with the square of the members who share a product that is rare for both, so on data where everyone
buys the same few products it is nearly every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, PlanConfig
from shelfwise.operators.refresh import season_lines
from shelfwise.session import ship_package, work_dir

# baskets of one product that a task compares with as many others
BLOCK = 4096
# products of the baskets that are compared at once
WIDTH = 4096


def _rows_of_matrix(baskets: list[np.ndarray], products: np.ndarray) -> np.ndarray:
    """One row per basket with a 1 for each of ``products`` (sorted) in it."""
    items = np.concatenate(baskets)
    at = np.searchsorted(products, items)
    known = products[np.minimum(at, len(products) - 1)] == items
    out = np.zeros((len(baskets), len(products)), np.float32)
    out[np.repeat(np.arange(len(baskets)), [len(b) for b in baskets])[known], at[known]] = 1
    return out


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of baskets with about ``WIDTH`` products in all."""
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // WIDTH)) + 1), len(sizes)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if a < b)


def closest(own: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each own basket's ``k`` closest among ``others`` that share a product and are at least as close as its ``reach``.

    Both have ``id`` and ``items``; equally close ones rank by id. Returns id, other, and the products in both and in either.
    """
    others = others.sort_values("id")
    ids, sizes = others["id"].to_numpy(), others["items"].map(len).to_numpy()
    baskets, found = list(others["items"]), []
    own_sizes = own["items"].map(len).to_numpy()
    for rows in _chunks(own_sizes):
        mine = own.iloc[rows]
        products = np.unique(np.concatenate(list(mine["items"])))
        both = (_rows_of_matrix(list(mine["items"]), products) @ _rows_of_matrix(baskets, products).T).astype(np.int64)
        either = own_sizes[rows, None] + sizes - both
        share = both / either
        share[(both == 0) | (mine["id"].to_numpy()[:, None] == ids) | (share < mine["reach"].to_numpy()[:, None])] = -1
        least = np.partition(share, -k, axis=1)[:, [-k]] if len(ids) > k else np.full((len(mine), 1), -1.0)
        more = share > least
        # of equally close ones at the end of the list the first ids count
        tied = (share == least) & (share >= 0)
        a, b = np.nonzero(more | (tied & (tied.cumsum(axis=1) <= k - more.sum(axis=1, keepdims=True))))
        found.append(pd.DataFrame({"id": mine["id"].to_numpy()[a], "other": ids[b], "both": both[a, b], "either": either[a, b]}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"id": [], "other": [], "both": [], "either": []}, dtype=np.int64)


def _baskets(lines: DataFrame) -> DataFrame:
    """member_id and its products, the rarest first."""
    bought = lines.select("member_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    items = F.array_sort(F.collect_list(F.struct("buyers", "product_id")))["product_id"]
    return bought.join(buyers, "product_id").groupBy("member_id").agg(items.alias("items"))


def _distinct_baskets(baskets: DataFrame, k: int) -> DataFrame:
    """basket (a digest), id (its smallest member), members (the ``k + 1`` smallest) and items of every distinct basket."""
    first = Window.partitionBy("basket").orderBy("member_id")
    few = baskets.withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
    members = few.groupBy("basket").agg(F.array_sort(F.collect_list("member_id")).alias("members"))
    return few.where("at = 1").select("basket", F.col("member_id").alias("id"), "items").join(members, "basket")


def _reach(distinct: DataFrame, k: int) -> DataFrame:
    """id and how close its ``k``-th neighbour is at least, from a block of baskets with the same rarest product."""
    rows = distinct.select("id", "items", F.col("items")[0].alias("rarest"))
    sizes = rows.groupBy("rarest").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = rows.join(sizes, "rarest").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))

    def look(block: pd.DataFrame) -> pd.DataFrame:
        near = closest(block.assign(reach=0.0), block, k)
        shares = (near["both"] / near["either"]).groupby(near["id"]).agg(["size", "min"])
        return shares[shares["size"] >= k]["min"].rename("reach").reset_index()

    return rows.select("rarest", "block", "id", "items").groupBy("rarest", "block").applyInPandas(look, "id bigint, reach double")


def _near(distinct: DataFrame, k: int) -> DataFrame:
    """id, other and distance of each distinct basket's ``k`` closest others."""
    rows = distinct.join(_reach(distinct, k), "id", "left").fillna(0.0, ["reach"])
    # a neighbour within reach shares at least so many products, so one of the others' positions before the last ones
    shared = F.greatest(F.lit(1), F.ceil(F.col("reach") * F.size("items") - 1e-9)).cast("int")
    own = rows.where(F.size("members") <= k).select(
        F.explode(F.slice("items", F.lit(1), F.size("items") - shared + 1)).alias("product_id"), "id", "items", "reach")
    others = rows.select(F.explode("items").alias("product_id"), "id", "items")

    def blocks(x: DataFrame, name: str) -> DataFrame:
        return x.groupBy("product_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = blocks(own, "own_blocks").join(blocks(others, "other_blocks"), "product_id")

    def dealt(x: DataFrame, mine: str, theirs: str, reach: Column, at: int) -> DataFrame:
        """Each row once for every block that it is compared with."""
        x = x.join(sizes, "product_id")
        places = [F.pmod(F.xxhash64("id"), F.col(mine)).cast("int"), F.col("place")]
        x = x.withColumn("place", F.explode(F.sequence(F.lit(0), F.col(theirs) - 1)))
        return x.select("product_id", places[at].alias("own_block"), places[1 - at].alias("other_block"), "id", "items", reach.alias("reach"))

    both = dealt(own, "own_blocks", "other_blocks", F.col("reach"), 0).union(
        dealt(others, "other_blocks", "own_blocks", F.lit(None).cast("double"), 1))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["reach"].notna()
        return closest(block[asks], block[~asks], k)

    found = both.groupBy("product_id", "own_block", "other_block").applyInPandas(
        compare, "id bigint, other bigint, both bigint, either bigint").distinct()
    order = Window.partitionBy("id").orderBy("distance", "other")
    return found.select("id", "other", (1 - F.col("both") / F.col("either")).alias("distance")) \
        .withColumn("at", F.row_number().over(order)).where(F.col("at") <= k).drop("at")


def member_similarity(transactions: DataFrame, products: DataFrame, k: int = DEFAULT.nearest_members,
                      cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Each member's ``k`` closest shoppers, repeated for every store where the member bought; ties by neighbour_id.

    Members who share no product with anyone have no rows, and fewer than ``k`` if few share one.
    """
    spark = transactions.sparkSession
    ship_package(spark)
    work_dir(spark)
    lines = season_lines(transactions, products, cfg).select("store", "member_id", "product_id").distinct().checkpoint()
    digest = F.unhex(F.sha2(F.concat_ws(",", "items"), 256))
    baskets = _baskets(lines).withColumn("basket", digest).checkpoint()
    distinct = _distinct_baskets(baskets, k).checkpoint()
    members = distinct.select(F.col("id").alias("other"), "members")
    near = _near(distinct, k).join(members, "other").select("id", F.explode("members").alias("neighbour_id"), "distance")
    equal = distinct.select("id", F.explode("members").alias("neighbour_id"), F.lit(0.0).alias("distance"))
    order = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    # one more than asked for, as a member is no neighbour of its own
    lists = near.union(equal).withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1) \
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("distance", "neighbour_id"))).alias("near"))
    others = F.filter("near", lambda x: x["neighbour_id"] != F.col("member_id"))
    own = baskets.select("member_id", "basket").join(distinct.select("basket", "id"), "basket").join(lists, "id") \
        .select("member_id", F.slice(others, 1, k).alias("near"))
    return lines.select("store", "member_id").distinct().join(own, "member_id") \
        .select("store", "member_id", F.inline("near")).select("store", "member_id", "neighbour_id", "distance")


# reference SQL (DuckDB), one view per input table; compares all pairs that share a product
MEMBER_SIMILARITY_SQL = """
WITH lines AS (
  SELECT DISTINCT t.store, t.member_id, t.product_id FROM transactions t JOIN products p ON p.product_id = t.product_id
  WHERE t.tran_date > DATE '2017-04-30' AND t.tran_date < DATE '2017-12-31' AND t.format IN ('A', 'B', 'C', 'D', 'M')
    AND t.member_id IS NOT NULL AND t.banner = 'S' AND t.tran_type = 'S' AND t.div_no NOT IN (0, 79)
    AND p.soar_no BETWEEN 101 AND 105 AND p.season_code IN ('H7', 'F7')),
bought AS (SELECT DISTINCT member_id, product_id FROM lines),
sizes AS (SELECT member_id, count(*) AS n FROM bought GROUP BY 1),
shared AS (
  SELECT a.member_id, b.member_id AS neighbour_id, count(*) AS n
  FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.member_id <> b.member_id GROUP BY 1, 2),
near AS (
  SELECT s.member_id, s.neighbour_id, 1 - s.n / (a.n + b.n - s.n) AS distance
  FROM shared s JOIN sizes a ON a.member_id = s.member_id JOIN sizes b ON b.member_id = s.neighbour_id
  QUALIFY row_number() OVER (PARTITION BY s.member_id ORDER BY 1 - s.n / (a.n + b.n - s.n), s.neighbour_id) <= 10)
SELECT l.store, n.* FROM near n JOIN (SELECT DISTINCT store, member_id FROM lines) l ON l.member_id = n.member_id
"""
