"""Better ranges than the greedy pick's, by exchanging products while the value of the whole range rises.

The greedy pick never takes a product back. Here one product of the range at a time gives way to one outside it. Class
interactions depend on classes only, so for two classes the best exchange is the least profitable product of the one in the
range for the most profitable of the other outside, and one matrix product values the exchanges between all classes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, JOB_KEY, PlanConfig
from shelfwise.session import ship_package

J = list(JOB_KEY)
SCHEMA = ("store_a long, soar_no long, div_group string, season string, product_id long, class_key string, change string, "
          "greedy_log_value double, log_value double")


class Exchanges:
    """A range of a job, and what it would be worth after any exchange.

    ``sign[c, d]`` is the sign of the elasticity of class c for the price of class d: each other product of class d in the
    range divides the profit of one of class c by e to that power.
    """

    def __init__(self, product: np.ndarray, cls: np.ndarray, profit: np.ndarray, sign: np.ndarray, inside: np.ndarray):
        self.product, self.cls, self.profit, self.sign, self.inside = product, cls, profit, sign, inside
        n, classes = np.bincount(cls[inside], minlength=len(sign)), len(sign)
        log_factor = np.diag(sign) - sign @ n
        total = np.bincount(cls[inside], profit[inside], classes)
        self.low, self.high = np.full(classes, np.inf), np.full(classes, -np.inf)
        np.minimum.at(self.low, cls[inside], profit[inside])
        np.maximum.at(self.high, cls[~inside], profit[~inside])
        # every value is kept relative to the largest, as factors can exceed any number
        with np.errstate(divide="ignore"):
            self.top = (log_factor + np.log(np.maximum(total, np.maximum(self.high, 0)))).max()
            factor = np.exp(np.minimum(log_factor - self.top, 700))
            self.now = np.log((total * factor).sum()) + self.top
        without, beside = np.exp(sign), np.exp(-sign)
        # by the classes of the products that leave and enter: the old range, and what a unit of either's profit counts
        self.rest = (without * (total * factor)[:, None]).T @ beside
        self.leaves = (np.diag(without) * factor)[:, None] * beside
        self.enters = without.T * (np.diag(beside) * factor)

    def log_values(self, leaving, entering, low, high) -> np.ndarray:
        """Log value, to 9 decimals, after exchanges of given classes and profits."""
        value = self.rest[leaving, entering] - low * self.leaves[leaving, entering] + high * self.enters[leaving, entering]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.round(np.log(np.maximum(value, 0)) + self.top, 9)

    def best(self) -> tuple[float, int, int] | None:
        """Log value and the places of both products of the best exchange; ties go to the smallest ids that leave, then enter."""
        a, b = np.nonzero(np.isfinite(self.low)[:, None] & np.isfinite(self.high))
        if not len(a):
            return None
        values = self.log_values(a, b, self.low[a], self.high[b])
        best, inside, outside = values.max(), np.flatnonzero(self.inside), np.flatnonzero(~self.inside)
        leave = None
        for x, y in zip(a[values == best], b[values == best]):
            same = inside[self.cls[inside] == x]
            same = same[self.log_values(x, y, self.profit[same], self.high[y]) == best]
            leave = min([leave, *same] if leave is not None else same, key=lambda i: self.product[i], default=leave)
        tied = self.log_values(self.cls[leave], self.cls[outside], self.profit[leave], self.profit[outside]) == best
        return float(best), leave, min(outside[tied], key=lambda i: self.product[i])


def improved(product: np.ndarray, cls: np.ndarray, profit: np.ndarray, sign: np.ndarray, inside: np.ndarray,
             least: float = 1e-9) -> tuple[np.ndarray, float, float]:
    """The last range, and the log values of the first and last."""
    state = Exchanges(product, cls, profit, sign, inside)
    first = state.now
    while (found := state.best()) and found[0] > state.now + least:
        inside = inside.copy()
        inside[found[1]], inside[found[2]] = False, True
        after = Exchanges(product, cls, profit, sign, inside)
        if after.now <= state.now + least:
            break
        state = after
    return state.inside, first, state.now


def _improve_job(key: tuple, rows: pd.DataFrame, signs: pd.DataFrame) -> pd.DataFrame:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    if rows.empty or not rows["picked"].any():
        return pd.DataFrame(columns=names)
    classes, cls = np.unique(rows["class_key"], return_inverse=True)
    sign = np.zeros((len(classes), len(classes)))
    known = signs[signs["class_1"].isin(classes) & signs["class_2"].isin(classes)]
    sign[np.searchsorted(classes, known["class_1"]), np.searchsorted(classes, known["class_2"])] = known["sign"]
    before = rows["picked"].to_numpy(bool)
    after, first, last = improved(rows["product_id"].to_numpy(), cls, rows["potential_profit"].to_numpy(float), sign, before)
    out = rows[["product_id", "class_key"]].assign(
        change=np.where(before & after, "kept", np.where(before, "removed", "added")), greedy_log_value=first, log_value=last)
    for at, (name, value) in enumerate(zip(J, key)):
        out.insert(at, name, value)
    return out[before | after]


def range_improvement(eligible: DataFrame, picks: DataFrame, multipliers: DataFrame, quota: DataFrame,
                      cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Products that each job's range keeps, gives up and gains, with the log value of the range before and after.

    A class never holds more of the range than the quota, so one product more of each class is enough to choose from.
    """
    ship_package(eligible.sparkSession)
    picked = picks.select(*J, "product_id", F.lit(True).alias("picked"))
    best = Window.partitionBy(*J, "class_key").orderBy(F.round(F.log("potential_profit"), cfg.round_digits).desc(), "product_id")
    rows = eligible.join(picked, [*J, "product_id"], "left").join(quota, J).withColumn("at", F.row_number().over(best)) \
        .filter((F.col("at") <= F.col("quota") + 1) | F.col("picked"))
    rows = rows.select(*J, "product_id", "class_key", "potential_profit", F.coalesce("picked", F.lit(False)).alias("picked"))
    signs = multipliers.select(*J, "class_1", "class_2", "sign")
    keys = [F.col(c) for c in J]
    return rows.groupBy(*keys).cogroup(signs.groupBy(*keys)).applyInPandas(_improve_job, SCHEMA)
