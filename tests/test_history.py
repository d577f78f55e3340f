import datetime as dt


from shelfwise.operators import history as h
from tests.conftest import FakeTables, rows_of

WE = dt.date(2017, 6, 10)


def test_inventory_positions_example(spark):
    skus = spark.createDataFrame([(5001, 803, 1, 1, 41, 1, 1, 1)], ", ".join(
        f"{c} long" for c in h.SKU_LEVELS))
    inv = [(5001, 1, 201720, WE, "H", "A", 5), (5001, 1, 201720, WE, "H", "D", 2), (5001, 1, 201720, WE, "H", "R", 9),
           (5001, 1, 201720, WE, "H", None, 9), (5001, 1, 201720, WE, "I", None, 3), (5001, 1, 201720, WE, "O", None, 4),
           (5001, 1, 201720, WE, "H", "A", -1)]
    t = FakeTables(spark, inventory=inv)
    r = rows_of(h.inventory_positions(t.inventory, skus))[0]
    assert (r["on_hand"], r["damaged"], r["in_transit"], r["on_order"]) == (4, 2, 3, 4)


def till(qty, wk=201720, date=dt.date(2017, 6, 1)):
    return (1, 1, date, wk, dt.datetime(2017, 6, 2), 1, 1, 7, 5, 5001, 41, "S", "A", "S", "R", qty, 1.0, 1.0, 1.0,
            0.1, 0.0, 0.0)


def test_weekly_sku_sales_counts_zero_as_one(spark):
    t = FakeTables(spark, transactions=[till(0), till(2), till(-1)])
    assert rows_of(h.weekly_sku_sales(t.transactions))[0]["sold_qty"] == 2


def test_offered_rules(spark):
    cols = ("sku_id long, store long, wk int, wk_end date, div_no long, ln_no long, subline_no long, cls_no long, "
            "on_hand long, damaged long, in_transit long, on_order long, product_id long, item_no long, "
            "list_price double, product_type string, ima_type string, sold_qty long, ttl_receipt_units long, "
            "ttl_receipt_cost double, class_key string, line_key string")
    base = [5001, 1, 201720, WE, 41, 1, 1, 1, 0, 0, 0, 0, 5, 5, 1.0, "T", "I", 0, 0, 0.0, "41_1_1", "41_1"]

    def row(sku, **kw):
        r = list(base)
        r[0] = sku
        for k, v in kw.items():
            r[["sku_id", "store", "wk"].index(k) if k in ("sku_id", "store", "wk") else
              {"on_hand": 8, "sold_qty": 17, "ttl_receipt_units": 18}[k]] = v
        return tuple(r)

    panel = spark.createDataFrame([row(1, ttl_receipt_units=1), row(2, ttl_receipt_units=2),
                                   row(3, wk=201801, on_hand=4), row(4, wk=201801, sold_qty=1)], cols)
    products = FakeTables(spark, products=[(5, 5, 103, 41, 1, 1, "d", "l", "c", "p", 1.0, 1.0, None, "F7")]).products
    offered = {r["sku_id"] for r in rows_of(h.offered_products(panel, products))}
    assert offered == {2, 4}


def test_weekly_sets_sorted_distinct_and_empty_is_null(spark):
    cols = "div_no long, product_type string, season string, season_age string, wk int, store long, product_token string"
    offers = spark.createDataFrame(
        [(7, "T", "fall", "current", 201720, 1, t) for t in ("7-2-F7", "7-10-F7", "7-2-F7", None)]
        + [(7, "T", "fall", "current", 201721, 1, None)], cols)
    got = {r["wk"]: r["assortment"] for r in rows_of(h.weekly_assortment(offers, "prod"))}
    assert got == {201720: "7-10-F7,7-2-F7", 201721: None}


def test_assortment_ids_number_sets_in_code_point_order(spark):
    cols = "div_no long, product_type string, season string, season_age string, wk int, store long, assortment string"
    sets = spark.createDataFrame(
        [(7, "T", "fall", "current", 1, 1, "b"), (7, "T", "fall", "current", 2, 1, "B"),
         (7, "T", "fall", "current", 3, 1, "b"), (7, None, "fall", "current", 3, 1, "a"),
         (7, "T", "fall", "current", 4, 1, None)], cols)
    ids = rows_of(h.assortment_ids(sets, "prod"), ["unique_id"])
    assert [(r["assortment"], r["unique_id"]) for r in ids] == [("B", 1), ("b", 2)]
    assert ids[0]["label"] == "prd_7_T_fall_current_1"


def test_one_large_group_is_numbered_over_many_tasks(spark):
    cols = "div_no long, product_type string, season string, season_age string, wk int, store long, assortment string"
    names = [f"{k * 7919 % 5003}-x" for k in range(5003)]
    sets = spark.createDataFrame([(7, "T", "fall", None, 1, 1, n) for n in names]
                                 + [(8, "T", "fall", "current", 1, 1, n) for n in names[:3]], cols)
    ids = h.assortment_ids(sets, "prod")
    got = {r["assortment"]: r["unique_id"] for r in rows_of(ids) if r["div_no"] == 7}
    assert got == {n: k + 1 for k, n in enumerate(sorted(names))}
    assert sorted(r["unique_id"] for r in rows_of(ids) if r["div_no"] == 8) == [1, 2, 3]
