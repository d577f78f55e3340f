"""The shelf price behind each till line, and how far below it the goods were sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_in_force(transactions: DataFrame, prices: DataFrame) -> DataFrame:
    """Every till line with the price that held that day at its store for its SKU, since when, and the discount on it.

    A price holds from its start until the next one starts; of several on one day the lowest holds. Repeated lines and
    repeated prices count once. Prices are carried forward over days, not lines: a SKU has as many rows to sort at a store
    as there are days, however many of it are sold, and the lines then look up their day.
    """
    lines = transactions.select("tran_id", "line_no", "store", "sku_id", "tran_date", "otd_amt").dropDuplicates(["tran_id", "line_no"])
    sku = F.col("product_id") * 1000 + F.col("sku_no")
    events = prices.filter(F.col("price") > 0).groupBy("store", sku.alias("sku_id"), F.col("start_date").alias("tran_date")) \
        .agg(F.min("price").alias("price"))
    key = ["store", "sku_id", "tran_date"]
    days = transactions.select(*key).distinct().withColumn("price", F.lit(None).cast("double")).union(events.select(*key, "price")) \
        .groupBy(*key).agg(F.max("price").alias("price"))
    so_far = Window.partitionBy("store", "sku_id").orderBy("tran_date")
    event = F.when(F.col("price").isNotNull(), F.struct("price", F.col("tran_date").alias("price_start")))
    held = days.select(*key, F.last(event, ignorenulls=True).over(so_far).alias("held")).filter(F.col("held").isNotNull())
    return lines.join(held, key, "left").select(
        "tran_id", "line_no", *key, "otd_amt", "held.price", "held.price_start",
        (1 - F.col("otd_amt") / F.col("held.price")).alias("discount"))


def _price_in_force_sql() -> str:
    from shelfwise.sources.prices import LOAD_PRICE_HISTORY_SQL
    return f"""
SELECT t.*, e.price, e.start_date AS price_start, 1 - t.otd_amt / e.price AS discount
FROM (SELECT DISTINCT tran_id, line_no, store, sku_id, tran_date, otd_amt FROM transactions) t
ASOF LEFT JOIN (
  SELECT store, product_id * 1000 + sku_no AS sku_id, start_date, min(price) AS price
  FROM ({LOAD_PRICE_HISTORY_SQL}) WHERE price > 0 GROUP BY ALL) e
ON t.store = e.store AND t.sku_id = e.sku_id AND t.tran_date >= e.start_date
"""


# reference SQL (DuckDB), one view per input table
PRICE_IN_FORCE_SQL = _price_in_force_sql()
