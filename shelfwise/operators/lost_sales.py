"""Demand behind sales that empty shelves cut short."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ship_package


def hazard(least: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """P(X = least - 1) / P(X >= least) for Poisson X: the slope in ``mean`` of the log chance of selling ``least`` or more.

    The inverse is the series mean/c + mean^2/(c(c+1)) + ..., whose terms are added until they no longer count.
    """
    term = mean / np.maximum(least, 1)
    total, at = term.copy(), least + 1.0
    with np.errstate(over="ignore"):
        while True:
            term = term * mean / at
            total += term
            if ((term <= 1e-17 * total) & (at >= mean)).all():
                break
            at += 1
    with np.errstate(divide="ignore"):
        return np.where(least > 0, 1 / total, 0.0)


def likeliest_mean(units: np.ndarray, weeks: np.ndarray, pair: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The Poisson mean of greatest likelihood for each pair of store and SKU.

    A pair sold ``units`` in ``weeks`` full weeks, and at least ``least`` in each short one, whose ``pair`` is given. The slope
    of the log likelihood falls with the mean, so its zero is searched by Newton steps within narrowing bounds.
    """
    sold = np.bincount(pair, least, len(units)) + units
    low, high = sold / (weeks + np.bincount(pair, minlength=len(units))), sold / weeks
    mean = np.where(high > 0, (low + high) / 2, 1.0)
    for _ in range(200):
        h = hazard(least, mean[pair])
        slope = units / mean - weeks + np.bincount(pair, h, len(units))
        bend = -units / mean**2 + np.bincount(pair, h * ((least - 1) / mean[pair] - 1 - h), len(units))
        low, high = np.where(slope > 0, mean, low), np.where(slope < 0, mean, high)
        step = mean - np.divide(slope, bend, out=np.full(len(units), np.inf), where=bend < 0)
        new = np.where(slope == 0, mean, np.where((step > low) & (step < high), step, (low + high) / 2))
        new = np.where(sold > 0, new, 1.0)
        done = np.abs(new - mean) <= 1e-13 * mean
        mean = new
        if done.all():
            break
    return np.where(sold > 0, mean, 0.0)


def unconstrained_demand(panel: DataFrame) -> DataFrame:
    """What each store would have sold of each SKU had it never run out: weekly demand and units lost to empty shelves.

    ``panel`` has one row per SKU, store and week. Demand is Poisson with one mean over the weeks from the first to the last
    with stock or sales. A week without stock at its end is short: its sales are only the least that demand can have been.
    Negative sales count as none. Without a full week nothing can be said about demand.
    """
    ship_package(panel.sparkSession)

    @F.arrow_udf("double")
    def demand(units: pa.Array, weeks: pa.Array, short: pa.Array) -> pa.Array:
        known = weeks.to_numpy(zero_copy_only=False) > 0
        sizes = np.diff(short.offsets.to_numpy())
        pair = np.repeat(np.cumsum(known) - 1, sizes)[np.repeat(known, sizes)]
        least = short.flatten().to_numpy(zero_copy_only=False).astype(float)[np.repeat(known, sizes)]
        out = np.full(len(known), np.nan)
        out[known] = likeliest_mean(*(x.to_numpy(zero_copy_only=False)[known].astype(float) for x in (units, weeks)), pair, least)
        return pa.array(out, mask=~known)

    # a pair has no more rows than the panel has weeks
    seen = F.array_sort(F.collect_list(F.struct("wk", F.greatest("sold_qty", F.lit(0)).alias("sold"), (F.col("on_hand") > 0).alias("full"))))
    rows = panel.groupBy("store", "sku_id", "product_id").agg(seen.alias("seen"))
    rows = rows.withColumn("live", F.filter("seen", lambda w: w["full"] | (w["sold"] > 0))["wk"]).filter(F.size("live") > 0)
    rows = rows.withColumn("seen", F.filter("seen", lambda w: w["wk"].between(F.array_min("live"), F.array_max("live"))))
    full, short = F.filter("seen", lambda w: w["full"])["sold"], F.filter("seen", lambda w: ~w["full"])["sold"]

    def total(x):
        return F.aggregate(x, F.lit(0).cast("long"), lambda a, b: a + b)

    rows = rows.select("store", "sku_id", "product_id", F.size("seen").cast("long").alias("weeks"), full.alias("full"), short.alias("short"))
    rows = rows.select("store", "sku_id", "product_id", "weeks", F.size("short").cast("long").alias("short_weeks"),
                       (total("full") + total("short")).alias("sold_units"),
                       demand(total("full"), F.size("full").cast("long"), "short").alias("weekly_demand"))
    lost = F.greatest(F.col("weeks") * F.col("weekly_demand") - F.col("sold_units"), F.lit(0.0))
    return rows.withColumn("lost_units", F.when(F.col("weekly_demand").isNotNull(), F.when(F.col("short_weeks") == 0, 0.0).otherwise(lost)))
