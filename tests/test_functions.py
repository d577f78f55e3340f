import datetime as dt


from shelfwise.functions.calendar import calendar_week, sku_to_product
from shelfwise.functions.keys import class_key, product_token
from shelfwise.functions.season import season_age, season_name, season_year
from shelfwise.plans.jobs import group_divisions, job_grid
from shelfwise.sources.tables import struct_of
from tests.conftest import rows_of


def test_calendar_week_counts_sundays(spark):
    days = [dt.date(2017, 1, 1), dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 1, 7),
            dt.date(2017, 1, 7), dt.date(2016, 1, 2)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", calendar_week("d").alias("w"))
    got = {r.d: r.w for r in df.collect()}
    assert got[dt.date(2017, 1, 1)] == 201701
    assert got[dt.date(2017, 12, 31)] == 201753
    assert got[dt.date(2018, 1, 1)] == 201800
    assert got[dt.date(2018, 1, 7)] == 201801
    assert got[dt.date(2017, 1, 7)] == 201701
    assert got[dt.date(2016, 1, 2)] == 201600


def test_calendar_week_matches_python_for_every_day(spark):
    start = dt.date(2015, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(365 * 5)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", calendar_week("d").alias("w"))
    for r in df.collect():
        expected = r.d.year * 100 + int(r.d.strftime("%U"))
        assert r.w == expected, r.d


def test_season_decoding_examples(spark):
    codes = ["F7", "C8", "S6", "F1", "", "X1", "h7", None, " F7", "C10", "C3", "U9", "H2", "C2"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    out = df.select("c", season_name("c").alias("s"), season_year("c").alias("y")).withColumn(
        "a", season_age("s", "y", 2017))
    got = {r.c: (r.s, r.y, r.a) for r in out.collect()}
    assert got["F7"] == ("fall", 2017, "current")
    assert got["C8"] == ("basic", 2017, "current")
    assert got["S6"] == ("spring", 2016, "aged")
    assert got["F1"] == ("fall", 0, "aged")
    assert got[""] == ("NA", 0, "aged")
    assert got["X1"] == ("special", 0, "special")
    assert got["h7"] == ("special", 0, "special")
    assert got[None] == ("special", 0, "special")
    assert got[" F7"] == ("special", 0, "special")
    assert got["C10"] == ("basic", 2019, "current")
    assert got["C3"] == ("basic", 2012, "aged")
    assert got["U9"] == ("summer", 2019, "current")
    assert got["H2"] == ("winter", 2012, "aged")
    assert got["C2"] == ("basic", 0, "aged")


def test_keys_are_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(103, 41, 2, 9, 41000123, "F7"), (103, 41, None, 9, 5, ""),
                                (103, 41, 2, 9, 7, None), (103, 41, 2, 9, 8, " F7")],
                               "soar_no long, div_no long, ln_no long, cls_no long, product_id long, season_code string")
    out = df.select(class_key().alias("k"), product_token().alias("t")).collect()
    assert out[0].k == "103_41_2_9" and out[0].t == "41-41000123-F7"
    assert out[1].k is None and out[1].t == "41-5-"
    assert out[2].t is None
    assert out[3].t == "41-8- F7"


def test_sku_to_product(spark):
    df = spark.createDataFrame([(30010369001,), (999,)], "s long").select(sku_to_product("s").alias("p"))
    assert [r.p for r in df.collect()] == [30010369, 0]


def test_job_grid(spark):
    stores = spark.createDataFrame(
        [(1, "a", "A", "S", dt.date(2000, 1, 1), None), (2, "b", "X", "K", dt.date(2000, 1, 1), dt.date(2018, 1, 1)),
         (9300, "dc", "Z", "S", dt.date(2000, 1, 1), None)], struct_of("stores"))
    grid = job_grid(stores, soar=103, season="fw", div_groups=("38", "41_43", "41_41"), exclude=(9300,))
    rows = rows_of(grid, ["store_a", "div_group", "div_no"])
    assert len(rows) == 2 * (1 + 2 + 1)
    assert {r["div_group"] for r in rows} == {"38", "41_43", "41_41"}
    assert all(r["soar_no"] == 103 and r["season"] == "fw" for r in rows)
    assert group_divisions("41_43_41") == [41, 43]
