"""How attractive each product is beside the others on offer, learned from what loyalty members bought.

A purchase from a store's range of the week is product p with chance exp(utility of p) over the sum of that for all products
on offer. Utilities are those of greatest likelihood, with a normal prior that keeps products apart that were seldom offered
with others. Every product line is fitted by itself. Spark sums purchases and merges the store-weeks with equal ranges, so a
fit sees each distinct range once: at most stores x weeks of them, whatever was sold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT
from shelfwise.session import ship_package

LINE = ["div_no", "ln_no"]


class Ranges:
    """Ranges of products with the units sold from each; products are numbered from 0."""

    def __init__(self, sizes: np.ndarray, product: np.ndarray, units: np.ndarray, products: int):
        self.product, self.products = product, products
        self.start = np.cumsum(sizes) - sizes
        self.range = np.repeat(np.arange(len(sizes)), sizes)
        self.units = units

    def totals(self, x: np.ndarray) -> np.ndarray:
        return np.bincount(self.product, x, self.products)

    def chances(self, utility: np.ndarray) -> tuple[np.ndarray, float]:
        """The chance of each product of each range, and the log likelihood that no sale would change."""
        x = utility[self.product]
        top = np.maximum.reduceat(x, self.start)
        weight = np.exp(x - top[self.range])
        whole = np.add.reduceat(weight, self.start)
        return weight / whole[self.range], float(self.units @ (np.log(whole) + top))

    def newton_step(self, chance: np.ndarray, slope: np.ndarray) -> np.ndarray:
        """The step that a quadratic through this point suggests, by conjugate gradients."""
        weight = chance * self.units[self.range]
        step, rest, way, size = np.zeros_like(slope), slope.copy(), slope.copy(), slope @ slope
        for _ in range(10 * self.products):
            if size <= 1e-24 * (slope @ slope):
                break
            x = way[self.product]
            bent = way + self.totals(weight * (x - np.add.reduceat(chance * x, self.start)[self.range]))
            length = size / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            size, before = rest @ rest, size
            way = rest + size / before * way
        return step


def fit(ranges: Ranges, sold: np.ndarray, precision: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Utility and expected units of each product. A slope below ``precision`` leaves a smaller error in every utility."""
    utility = np.zeros(ranges.products)
    chance, loss = ranges.chances(utility)
    for _ in range(100):
        slope = sold - ranges.totals(chance * ranges.units[ranges.range]) - utility
        if np.abs(slope).max() <= precision * max(1.0, np.sqrt(sold.max())):
            break
        step, share = ranges.newton_step(chance, slope), 1.0
        now = sold @ utility - loss - utility @ utility / 2
        while share > 1e-9:
            new = utility + share * step
            chance, loss = ranges.chances(new)
            if sold @ new - loss - new @ new / 2 >= now + 1e-4 * share * (slope @ step) - 1e-12 * abs(now):
                break
            share /= 2
        utility = new
    return utility, ranges.totals(chance * ranges.units[ranges.range])


def _fit_line(ranges: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
    products = products.sort_values("product_id")
    numbered = np.searchsorted(products["product_id"], np.concatenate(list(ranges["offered"])))
    found = Ranges(ranges["offered"].map(len).to_numpy(), numbered, ranges["sold"].to_numpy(float), len(products))
    utility, expected = fit(found, products["units"].to_numpy(float))
    return products.assign(utility=utility, expected_units=expected)


def choice_model(offers: DataFrame, member_sales: DataFrame, products: DataFrame, year: int = DEFAULT.history_year) -> DataFrame:
    """Per product offered in the sales year: in how many ranges, units bought from them, utility and expected units.

    A range is what one store offered in one week of one line. Returns count against sales, but no product sells less than
    nothing in a week. Utilities of a line add up to 0, and units less expected units are a product's utility.
    """
    ship_package(offers.sparkSession)
    weeks = F.col("wk").between(year * 100 + 1, year * 100 + 52)
    key = ["store", "wk", "product_id"]
    bought = member_sales.filter(weeks).groupBy(*key).agg(F.greatest(F.sum("qty"), F.lit(0)).alias("units"))
    rows = offers.filter(weeks).select(*key).distinct().join(bought, key, "left").fillna(0, ["units"]) \
        .join(products.select("product_id", *LINE), "product_id")
    ranges = rows.groupBy(*LINE, "store", "wk").agg(F.array_sort(F.collect_list("product_id")).alias("offered"),
                                                    F.sum("units").alias("sold"))
    ranges = ranges.groupBy(*LINE, "offered").agg(F.sum("sold").alias("sold"))
    # renamed, as both sides come from the same rows and Spark could not tell their keys apart
    ranges = ranges.withColumnsRenamed({c: f"range_{c}" for c in LINE})
    totals = rows.groupBy(*LINE, "product_id").agg(F.count("*").alias("n_sets"), F.sum("units").alias("units"))
    return ranges.groupBy(*[f"range_{c}" for c in LINE]).cogroup(totals.groupBy(*LINE)).applyInPandas(
        _fit_line, "div_no long, ln_no long, product_id long, n_sets long, units long, utility double, expected_units double")
