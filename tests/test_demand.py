"""Demand, choice, pooled price and exchange models against examples and brute force on small made-up data."""

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest

from shelfwise.config import JOB_KEY
from shelfwise.operators import exchange, lost_sales, similarity
from shelfwise.operators.choice_model import choice_model
from shelfwise.operators.demand_transfer import demand_transfer, transfers
from shelfwise.operators.shelf_prices import price_in_force
from tests.conftest import FakeTables, rows_of

PANEL = "store long, sku_id long, product_id long, wk int, on_hand long, sold_qty long"


def test_short_weeks_raise_demand(spark):
    weeks = {1: [(3, 9), (5, 9), (4, 0)], 2: [(4, 1), (2, 0)], 3: [(0, 0), (6, 0), (0, -2)], 4: [(0, 0), (0, 2), (-1, 3), (0, 0)],
             5: [(7, 3), (0, 0), (2, 4)], 6: [(0, 0), (0, 0)]}
    rows = [(1, s * 1000, s, 201701 + i, have, sold) for s, w in weeks.items() for i, (sold, have) in enumerate(w)]
    got = {r["product_id"]: r for r in rows_of(lost_sales.unconstrained_demand(spark.createDataFrame(rows, PANEL)))}
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[1]["weekly_demand"], got[1]["lost_units"]) == pytest.approx((4.563758, 1.691273), abs=1e-6)
    assert (got[2]["weekly_demand"], got[2]["lost_units"]) == pytest.approx((4.274474, 2.548947), abs=1e-6)
    assert (got[3]["weeks"], got[3]["short_weeks"], got[3]["weekly_demand"], got[3]["lost_units"]) == (1, 1, None, None)
    assert (got[4]["weeks"], got[4]["sold_units"], got[4]["weekly_demand"], got[4]["lost_units"]) == (2, 0, 0.0, 0.0)
    # an empty week without sales says nothing about demand
    assert (got[5]["weekly_demand"], got[5]["lost_units"]) == pytest.approx((4.5, 4.5))


def test_likeliest_mean_recovers_demand_and_beats_its_neighbours():
    rng = np.random.default_rng(2)
    true = np.array([0.5, 3.0, 40.0, 900.0])
    demand = rng.poisson(true, (400, 4))
    stock = rng.poisson(true, (400, 4))
    short = demand >= stock
    units, weeks = np.where(short, 0, demand).sum(axis=0).astype(float), (~short).sum(axis=0).astype(float)
    pair, least = np.nonzero(short.T)[0], stock.T[short.T].astype(float)
    mean = lost_sales.likeliest_mean(units, weeks, pair, least)
    assert mean == pytest.approx(true, rel=0.15)

    def log_likelihood(k, m):
        tail = sum(math.log(max(1 - sum(math.exp(x * math.log(m) - m - math.lgamma(x + 1)) for x in range(int(c))), 1e-300))
                   for c in least[pair == k])
        return units[k] * math.log(m) - weeks[k] * m + tail

    for k in range(3):
        assert log_likelihood(k, mean[k]) >= max(log_likelihood(k, mean[k] * f) for f in (0.999, 1.001))


def test_choice_model_recovers_utilities(spark):
    rng = np.random.default_rng(4)
    true = np.array([1.0, 0.0, -1.0, 0.5])
    offers, sales = [], []
    for wk in range(201701, 201741):
        on = np.flatnonzero(rng.random(4) < 0.8)
        if len(on):
            chance = np.exp(true[on]) / np.exp(true[on]).sum()
            offers += [(1, wk, int(p)) for p in on for _ in range(2)]
            sales += [(1, wk, int(p), int(n)) for p, n in zip(on, rng.multinomial(500, chance))]
    offers += [(2, 201701, 7), (2, 201701, 8), (2, 201801, 7)]
    sales += [(2, 201701, 7, 2), (2, 201701, 7, 1), (2, 201701, 8, 1), (2, 201702, 8, 5), (1, 201701, 9, 99)]
    products = [(p, 41, 1 if p < 7 else 2) for p in (0, 1, 2, 3, 7, 8, 9)]
    got = {r["product_id"]: r for r in rows_of(choice_model(
        spark.createDataFrame(offers, "store long, wk int, product_id long"),
        spark.createDataFrame(sales, "store long, wk int, product_id long, qty long"),
        spark.createDataFrame(products, "product_id long, div_no long, ln_no long")))}
    assert [got[p]["utility"] for p in range(4)] == pytest.approx(true - true.mean(), abs=0.1)
    assert (got[7]["n_sets"], got[7]["units"], got[8]["units"]) == (1, 3, 1) and 9 not in got
    assert [got[7]["utility"], got[7]["expected_units"], got[8]["expected_units"]] == pytest.approx([0.341812, 2.658188, 1.341812], abs=1e-6)
    for r in got.values():
        assert r["units"] - r["expected_units"] == pytest.approx(r["utility"], abs=1e-6)


def log_value(inside, cls, profit, sign):
    at = np.flatnonzero(inside)
    return np.logaddexp.reduce([np.log(profit[p]) - sum(sign[cls[p], cls[s]] for s in at if s != p) for p in at])


@pytest.mark.parametrize("seed", range(40))
def test_exchanges_equal_trying_all(seed):
    rng = np.random.default_rng(seed)
    classes, n = rng.integers(1, 4), rng.integers(3, 9)
    cls, profit, ids = rng.integers(0, classes, n), rng.integers(1, 6, n) * 10.0, rng.permutation(n)
    sign = rng.integers(-1, 2, (classes, classes)).astype(float)
    inside = np.arange(n) < rng.integers(1, n)
    got, first, last = exchange.improved(ids, cls, profit, sign, inside)
    now = log_value(inside, cls, profit, sign)
    assert first == pytest.approx(now)
    while True:
        tried = []
        for a in np.flatnonzero(inside):
            for b in np.flatnonzero(~inside):
                new = inside.copy()
                new[a], new[b] = False, True
                value = log_value(new, cls, profit, sign)
                tried.append((-round(value, 9), ids[a], ids[b], value, new))
        best = min(tried, key=lambda t: t[:3])
        if best[3] <= now + 1e-9:
            break
        now, inside = best[3:]
    assert (got == inside).all() and last == pytest.approx(now)


def test_a_range_of_one_class_can_beat_the_greedy_pick(spark):
    job = (1, 103, "41", "fw")
    rows = [(*job, p, c, v) for p, c, v in ((1, "A", 10.0), (2, "B", 9.0), (3, "B", 9.0), (4, "B", 9.0))]
    keys = "store_a long, soar_no long, div_group string, season string"
    got = rows_of(exchange.range_improvement(
        spark.createDataFrame(rows, f"{keys}, product_id long, class_key string, potential_profit double"),
        spark.createDataFrame([(*job, p) for p in (1, 2, 3)], f"{keys}, product_id long"),
        spark.createDataFrame([(*job, c, c, -1) for c in "AB"], f"{keys}, class_1 string, class_2 string, sign int"),
        spark.createDataFrame([(*job, 3)], f"{keys}, quota long")), ["product_id"])
    assert [r["change"] for r in got] == ["removed", "kept", "kept", "added"]
    assert [got[0]["greedy_log_value"], got[0]["log_value"]] == pytest.approx([4.076335, 5.295837], abs=1e-6)
    assert list(got[0])[:4] == list(JOB_KEY)


def test_price_holds_until_the_next_one_starts(spark):
    day = lambda d: dt.date(2017, 5, d)
    lines = [(i, 1, 7, 5001, d, p) for i, (d, p) in enumerate(((day(9), 15.0), (day(10), 15.0), (dt.date(2017, 4, 30), 15.0), (day(1), 25.0)))]
    lines += [lines[0], (9, 1, 8, 5001, day(9), 15.0)]
    prices = [(7, 5, 1, day(1), 20.0), (7, 5, 1, day(1), 22.0), (7, 5, 1, day(10), 15.0), (7, 5, 1, day(10), 15.0), (7, 5, 1, day(5), 0.0)]
    got = rows_of(price_in_force(
        spark.createDataFrame(lines, "tran_id long, line_no int, store long, sku_id long, tran_date date, otd_amt double"),
        spark.createDataFrame(prices, "store long, product_id long, sku_no long, start_date date, price double")), ["tran_id"])
    assert [(r["tran_id"], r["price"], r["price_start"], r["discount"]) for r in got] == [
        (0, 20.0, day(1), 0.25), (1, 15.0, day(10), 0.0), (2, None, None, None), (3, 20.0, day(1), -0.25), (9, None, None, None)]


def test_a_planted_substitute_gains_its_share(spark):
    # Product 2 takes over half of what product 1 would have sold at store 1 in the fourth week; product 3 takes nothing.
    offers, sales = [], []
    for store in (1, 2, 3):
        for k, factor in enumerate((1, 2, 1, 3)):
            for product, usual in ((1, 4), (2, 6), (3, 2)):
                missing = (store, k) == (1, 3)
                if product != 1 or not missing:
                    offers.append((store, 201701 + k, product))
                units = usual * factor + (6 if missing and product == 2 else 0)
                sales.append((store, 201701 + k, product * 1000 + 1, units))
    got = {(r["product_id"], r["substitute_id"]): r for r in rows_of(demand_transfer(
        spark.createDataFrame(offers, "store long, wk int, product_id long"),
        spark.createDataFrame(sales, "store long, wk int, sku_id long, sold_qty long"),
        spark.createDataFrame([(p, 41, 1) for p in (1, 2, 3)], "product_id long, div_no long, ln_no long")))}
    assert set(got) == {(1, 2), (1, 3)}
    # what is usual at store 1 comes from its first three weeks, and how week 4 went from stores 2 and 3
    assert got[1, 2]["store_weeks"] == 1
    assert got[1, 2]["missed_units"] == pytest.approx(16 / 3 * (2 * 12) / (2 * 7))
    assert got[1, 2]["extra_units"] == pytest.approx(24 - 8 * (2 * 18) / (2 * 10.5))
    assert got[1, 3]["extra_units"] == pytest.approx(6 - 8 / 3 * (2 * 6) / (2 * 3.5))


def made_up_shoppers(spark, n, products, seed):
    rng = np.random.default_rng(seed)
    weight = 1 / np.arange(1, products + 1)
    lines, day = [], dt.date(2017, 8, 1)
    for member in range(n):
        for p in rng.choice(products, rng.integers(1, 6), p=weight / weight.sum()):
            for store in rng.choice(3, rng.integers(1, 3), replace=False):
                lines.append((member, 1, day, 201727, None, int(store), int(store), member, int(p), int(p) * 1000, 41, "S", "A", "S", "R", 1,
                              *[1.0] * 6))
    catalogue = [(p, p, 103, 41, 1, 1, "", "", "", "", 1.0, 1.0, None, "H7") for p in range(products)]
    return FakeTables(spark, transactions=lines, products=catalogue), lines


@pytest.mark.parametrize("block", [7, 4096])
def test_closest_shoppers_equal_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    monkeypatch.setattr(similarity, "WIDTH", 20)
    t, lines = made_up_shoppers(spark, 120, 12, block)
    baskets, stores = {}, {}
    for x in lines:
        baskets.setdefault(x[7], set()).add(x[8])
        stores.setdefault(x[7], set()).add(x[5])
    want = []
    for m, b in baskets.items():
        near = sorted((1 - len(b & o) / len(b | o), i) for i, o in baskets.items() if i != m and b & o)[:4]
        want += [(s, m, i, d) for s in stores[m] for d, i in near]
    assert sorted(map(tuple, similarity.member_similarity(t.transactions, t.products, 4).collect())) == sorted(want)
    assert similarity.member_similarity(t.transactions.limit(0), t.products).count() == 0


def test_comparing_products_takes_as_long_as_their_weeks_on_offer():
    def history(weeks):
        cells = [(s, w) for s in range(48) for w in weeks]
        stores, wks = (np.array(x) for x in zip(*cells))
        return pd.DataFrame([{"product_id": p, "stores": stores, "weeks": wks, "units": stores % 3 + p % 2} for p in range(24)])

    def seconds(rows):
        # the first product has every week, so that both cases span the same stores and weeks
        rows = pd.concat([history(range(52))[:1], rows[1:]])
        began = time.perf_counter()
        transfers(rows, rows)
        return time.perf_counter() - began

    short, long = history([7]), history(range(52))
    assert min(seconds(short) for _ in range(5)) < min(seconds(long) for _ in range(5)) / 2
