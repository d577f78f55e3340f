import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import candidates as cand
from shelfwise.operators.candidates import CandidateStage
from tests.conftest import FakeTables, rows_of

D = dt.date(2017, 6, 1)


def product(pid, soar=103, div=41, season="F7", list_price=20.0, cost=8.0):
    return (pid, pid, soar, div, 1, 1, "div", "line", "class", f"product {pid}", list_price, cost, None, season)


def line(store, member, pid, qty, otd=10.0, date=D, status="R", fmt="A", ringing=None, tran=1, ln=1):
    return (tran, ln, date, 201718, dt.datetime(2017, 6, 2), store, ringing or store, member, pid, pid * 1000 + 1,
            41, "S", fmt, "S", status, qty, otd, qty * otd, qty * 20.0, None, 0.0, 0.0)


def test_top_members_matches_plain_ranking(spark):
    rng = random.Random(1)
    rows = [(s, m, rng.randint(0, 20)) for s in (1, 2, 3) for m in range(200)]
    sm = spark.createDataFrame(rows, "store long, member_id long, units long")
    got = rows_of(cand.top_members(sm, 25), ["store", "mem_rank"])
    w = Window.partitionBy("store").orderBy(F.col("units").desc(), "member_id")
    want = rows_of(sm.withColumn("mem_rank", F.row_number().over(w).cast("long")).filter("mem_rank <= 25"),
                   ["store", "mem_rank"])
    assert got == want


def test_nearest_members_ranks_null_distance_last(spark):
    sim = spark.createDataFrame([(1, 10, 100, None), (1, 10, 101, 0.5), (1, 10, 102, 0.5), (1, 10, 103, 0.1)],
                                "store long, member_id long, neighbour_id long, distance double")
    top = spark.createDataFrame([(2, 10, 5, 1)], "store long, member_id long, units long, mem_rank long")
    got = rows_of(cand.nearest_members(sim, top, k=3), ["rnk"])
    assert [r["neighbour_id"] for r in got] == [103, 101, 102]
    assert {r["store_b"] for r in got} == {2} and {r["store_a"] for r in got} == {1}


def test_lookalike_purchases_counts_each_pool_path_and_sorts_stores(spark):
    pool = spark.createDataFrame(
        [(1, 500, 2, "b", 2), (1, 500, 3, "c", 2)],
        "store_a long, neighbour_id long, store_b long, store_desc string, num_sim_mem long")
    tx = FakeTables(spark, transactions=[line(10, 500, 7, 2), line(9, 500, 7, 1), line(1, 500, 7, 5)],
                    products=[product(7)])
    out = rows_of(cand.lookalike_purchases(pool, tx.transactions, tx.products))
    assert len(out) == 1
    r = out[0]
    assert r["store_pool"] == "9,10" and r["num_mem"] == 1 and r["units"] == 6 and r["num_sim_mem"] == 2


def test_lookalike_purchases_over_many_stores_match_plain_sets(spark):
    rng = random.Random(3)
    # more selling stores than a word has bits, and ids far apart
    stores = [*range(1, 150), 70_001, 70_002]
    pool = [(a, m, b, "s", 9) for a in (1, 2, 70_001) for m in range(40) for b in range(rng.randint(0, 2))]
    lines = [line(rng.choice(stores), rng.randrange(40), rng.randrange(4), rng.randint(1, 3), tran=i) for i in range(900)]
    lines += [line(a, 5, 8, 1, tran=2000 + a) for a in (1, 2)]
    tx = FakeTables(spark, transactions=lines, products=[product(p) for p in (*range(4), 8)])
    frame = spark.createDataFrame(pool, "store_a long, neighbour_id long, store_b long, store_desc string, num_sim_mem long")
    want = {}
    for a, member, *_ in pool:
        for x in lines:
            if x[7] == member and x[5] != a:
                sold, buyers, units = want.setdefault((a, x[8]), (set(), set(), [0]))
                sold.add(x[5])
                buyers.add(member)
                units[0] += x[15]
    got = {(r["store_a"], r["product_id"]): (r["store_pool"], r["num_mem"], r["units"])
           for r in cand.lookalike_purchases(frame, tx.transactions, tx.products).collect()}
    assert got == {k: (",".join(map(str, sorted(s))), len(b), u[0]) for k, (s, b, u) in want.items()}


def test_joined_lookalike_lines_are_summed_without_sorting_them(spark):
    pool = spark.createDataFrame([(1, 500, 2, "b", 2)],
                                 "store_a long, neighbour_id long, store_b long, store_desc string, num_sim_mem long")
    tx = FakeTables(spark, transactions=[line(10, 500, 7, 2)], products=[product(7)])
    plan = cand.lookalike_purchases(pool, tx.transactions, tx.products)._jdf.queryExecution().executedPlan().toString()
    # the innermost sum over (store_a, product) reads the join; collected sets would need an ObjectHashAggregate there
    sums = [x for x in plan.splitlines() if "Aggregate(keys=[store_a" in x and "product_id" in x]
    assert "HashAggregate" in sums[-1] and "ObjectHashAggregate" not in sums[-1]


def test_never_stocked_rules(spark):
    gaps = spark.createDataFrame([(1, p) for p in (1, 2, 3, 4)], "store_a long, product_id long")
    gaps = gaps.select("store_a", "product_id", *[F.lit(None).cast("string").alias(c) for c in
                       ("num_sim_mem", "soar_no", "div_no", "div_name", "ln_no", "ln_desc", "cls_no", "cls_desc",
                        "product_desc", "store_pool", "num_mem", "units")])
    receipts = spark.createDataFrame([(3, 1, 0)], "product_id long, store long, receipt_units long")
    stock = spark.createDataFrame([(1, 1, 201720, 5), (2, 1, 201720, 6), (2, 1, 201721, 0)],
                                  "product_id long, store long, wk int, on_hand long")
    kept = {r["product_id"] for r in rows_of(cand.never_stocked(gaps, receipts, stock, 6))}
    assert kept == {1, 4}


def test_existing_products_example(spark):
    inv = [(5001, 1, 201720, dt.date(2017, 6, 10), "H", "A", 30)]
    t = FakeTables(spark, transactions=[line(1, None, 5, 10, otd=8.0), line(1, None, 5, 20, otd=11.0, ln=2)],
                   products=[product(5, list_price=20.0)], inventory=inv)
    stage = CandidateStage(t)
    r = rows_of(stage.existing_products)[0]
    assert r["units"] == 30 and r["type"] == "existing" and r["cluster_max"] == 0
    assert r["sell_thru"] == 0.5 and r["otd_amt"] == 10.0 and r["otd_pc"] == 0.5


def test_product_inventory_buckets_positive_only(spark):
    we = dt.date(2017, 6, 10)
    inv = [(5001, 1, 201720, we, "H", "A", 5), (5002, 1, 201720, we, "H", "D", 2), (5001, 1, 201720, we, "H", "R", 9),
           (5001, 1, 201720, we, "H", None, 9), (5001, 1, 201720, we, "I", None, 3), (5001, 1, 201720, we, "O", None, 4),
           (5001, 1, 201720, we, "H", "A", -7)]
    t = FakeTables(spark, inventory=inv)
    r = rows_of(cand.product_inventory(t.inventory))[0]
    assert (r["on_hand"], r["damaged"], r["in_transit"], r["on_order"]) == (5, 2, 3, 4)


def test_nearest_members_equals_plain_ranking(spark):
    rng = random.Random(7)
    sim = [(s, m, rng.randint(100, 130), rng.choice([None, 0.1, 0.2, 0.2, 0.5]))
           for s in range(1, 6) for m in range(20) for _ in range(rng.randint(0, 8))]
    top = [(s, m, 1, 1) for m in range(20) for s in rng.sample(range(1, 15), rng.randint(1, 12))]
    sim_df = spark.createDataFrame(sim, "store long, member_id long, neighbour_id long, distance double")
    top_df = spark.createDataFrame(top, "store long, member_id long, units long, mem_rank long")
    got = sorted(map(tuple, cand.nearest_members(sim_df, top_df, k=3).collect()), key=repr)
    joined = sim_df.join(top_df.select("member_id", F.col("store").alias("store_b")), "member_id").select(
        F.col("store").alias("store_a"), "member_id", "neighbour_id", "distance", "store_b")
    w = Window.partitionBy("store_a", "member_id").orderBy(
        F.col("distance").asc_nulls_last(), "neighbour_id", "store_b")
    want = joined.withColumn("rnk", F.row_number().over(w).cast("long")).filter("rnk <= 3")
    assert got == sorted(map(tuple, want.collect()), key=repr)
