from shelfwise.operators import refresh
from shelfwise.sources.files import read_table, replace_table
from tests.conftest import FakeTables


def test_shoppers_lead_to_the_stores_where_they_are_members(spark):
    t = FakeTables(spark, similar_members=[(10, 1, n, d) for n, d in ((1, 0.1), (2, None), (3, 0.2), (3, 0.2))],
                   store_members=[(20, 1, 5), (20, 2, 0), (10, 3, 1), (30, 3, 9), (30, 3, 9)])
    got = refresh.store_similarity(t.similar_members, t.store_members, 2)
    assert sorted(map(tuple, got.collect())) == [(10, 10, 1), (10, 20, 2)]


def test_estimate_takes_the_best_peer(spark):
    regular = spark.createDataFrame(
        [(1, 103, 41, 7, 10), (2, 103, 41, 7, 30), (3, 103, 41, 7, 30), (2, 103, 41, 8, 99), (1, 103, 41, 9, 10)],
        "store long, soar_no long, div_no long, product_id long, units long")
    volumes = spark.createDataFrame([(1, 103, 41, 20), (2, 103, 41, 40), (3, 103, 41, 30)],
                                    "store long, soar_no long, div_no long, div_units long")
    peers = spark.createDataFrame([(1, 2, 5), (1, 2, 5), (1, 3, 10), (1, 1, 90)], "store_a long, store_b long, sim_mem_cnt long")
    # store 2 sells as much as store 3 and has the lower number: 30 * (20 / 40 + 5 / 10) / 2
    assert [tuple(r) for r in refresh.peer_demand_accuracy(regular, volumes, peers).collect()] == [
        (1, 103, 41, 1, 10, 15.0, 5.0)]


def test_a_rewritten_table_replaces_the_last_one(spark, tmp_path):
    path, make = str(tmp_path / "t"), lambda rows: spark.createDataFrame(rows, "a long")
    replace_table(make([(1,), (2,)]), path)
    assert [r.a for r in replace_table(make([(3,)]), path).collect()] == [3]
    assert replace_table(make([]), path).count() == 0 == read_table(spark, path, make([]).schema).count()
