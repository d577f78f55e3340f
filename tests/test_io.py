
from pyspark.sql import functions as F

from shelfwise.sources.files import CATALOGUE_NULL, read_csv, write_csv_per_key
from shelfwise.sources.prices import load_price_history
from shelfwise.sources.tables import struct_of
from tests.conftest import rows_of


def test_price_loader_quarantines_bad_fields(spark):
    raw = [(" 0001042 ", "41", "7", "001", "5", "2017-05-01", "12.50"),
           ("1", "41", "7", "001", "5", "2017-05-01", "-3"),
           ("1", "41", "7", "001", "5", "2017-05-01", "NA"),
           ("1", "41", "7", "001", "5", "2017-05-01", ""),
           ("1", "41", "7", "001", "5", "N/A", "1"),
           ("1", "41", "7", "001", "5", "2017-05-01", "$12.50"),
           ("1", "41", "7", "001", "5", "2017/05/01", "1"),
           ("1", "41", "7", "001", "5", "2017-02-30", "1"),
           ("1", "4 1", "7", "001", "5", "2017-05-01", "1")]
    good, bad = load_price_history(spark.createDataFrame(raw, struct_of("price_history")))
    g = rows_of(good, ["store"])
    assert [(r["store"], r["price"]) for r in g] == [(1, -3.0), (1042, 12.5)]
    assert g[0]["sku_no"] == 1
    b = rows_of(bad, ["bad_field"])
    assert sorted(r["bad_field"] for r in b) == ["div_no", "price", "price", "price", "start_date", "start_date",
                                                  "start_date"]
    assert {r["price"] for r in b} >= {"NA", "", "$12.50"}


def test_stage_csv_round_trip(spark, tmp_path):
    # made-up rows with NULLs, Unicode and spacing
    rows = [(1, 103, "41_43", "fw", "a_1", "b_2", None), (1, 103, "41_43", "fw", "Ünï ", " x", 1.2345678901234567e-9),
            (2, 103, "38", "fw", "", "c", -0.1)]
    schema = "store_a long, soar_no long, div_group string, season string, class_1 string, class_2 string, elasticity double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "e")
    write_csv_per_key(df, path, ["store_a", "soar_no", "div_group", "season"])
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_per_key_export_holds_one_store_per_file(spark, tmp_path):
    df = spark.createDataFrame([(s, i) for s in (1, 2, 3) for i in range(5)], "store_a long, v long").repartition(4)
    path = str(tmp_path / "x")
    write_csv_per_key(df, path, ["store_a"])
    files = spark.read.option("header", True).option("recursiveFileLookup", True).csv(path).select(
        F.input_file_name().alias("f"), "store_a")
    per_file = files.groupBy("f").agg(F.count_distinct("store_a").alias("n"), F.count(F.lit(1)).alias("rows"))
    got = rows_of(per_file)
    assert len(got) == 3 and all(r["n"] == 1 and r["rows"] == 5 for r in got)


def test_stage_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "e.csv").write_text("b,c,a\nx,0.5,7\nnull,null,8\n")
    back = read_csv(spark, str(tmp_path), spark.createDataFrame([], "a long, b string, c double").schema)
    assert sorted(map(tuple, back.collect())) == [(7, "x", 0.5), (8, None, None)]


def test_catalogue_text_null_survives_an_export(spark, tmp_path):
    df = spark.createDataFrame([(1, "null"), (1, None), (1, ""), (2, " N, \"q\"")], "store_a long, product_desc string")
    write_csv_per_key(df, str(tmp_path / "x"), ["store_a"], CATALOGUE_NULL)
    back = read_csv(spark, str(tmp_path / "x"), df.schema, CATALOGUE_NULL)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
