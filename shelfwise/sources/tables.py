"""Input tables: fixed schemas and a lazy loader.

Each table is read from ``{root}/{name}.parquet`` and projected onto a fixed, typed schema, so later stages never
depend on inferred types. Reads are lazy: Catalyst prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, DT, TS = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType(),
                      T.TimestampType())

SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "transactions": [
        ("tran_id", L), ("line_no", I), ("tran_date", DT), ("wk", I), ("posted_ts", TS), ("store", L),
        ("ringing_store", L), ("member_id", L), ("product_id", L), ("sku_id", L), ("div_no", L),
        ("banner", S), ("format", S), ("tran_type", S), ("sold_status", S), ("qty", L), ("otd_amt", D),
        ("net_amt", D), ("gross_amt", D), ("margin_amt", D), ("earn_amt", D), ("burn_amt", D),
    ],
    "products": [
        ("product_id", L), ("item_no", L), ("soar_no", L), ("div_no", L), ("ln_no", L), ("cls_no", L),
        ("div_name", S), ("ln_desc", S), ("cls_desc", S), ("product_desc", S), ("list_price", D), ("cost", D),
        ("purge_date", DT), ("season_code", S),
    ],
    "product_attributes": [
        ("product_id", L), ("div_no", L), ("ln_no", L), ("cls_no", L), ("product_type", S), ("ima_type", S),
    ],
    "merch_hierarchy": [
        ("sku_id", L), ("group_no", L), ("category_no", L), ("vertical_no", L), ("div_no", L), ("ln_no", L),
        ("subline_no", L), ("cls_no", L), ("banner", S), ("group_desc", S), ("category_desc", S),
        ("vertical_desc", S), ("div_desc", S), ("soar_no", L), ("soar_name", S),
    ],
    "fiscal_calendar": [("day", DT), ("fiscal_year", I), ("fiscal_week", I)],
    "receipts": [("sku_id", L), ("store", L), ("day", DT), ("wk_end", DT), ("units", L), ("cost", D)],
    "inventory": [
        ("sku_id", L), ("store", L), ("wk", I), ("wk_end", DT), ("inv_type", S), ("inv_subtype", S),
        ("units", L),
    ],
    # exported by the pricing system as text; see sources.prices.load_price_history for the typed form
    "price_history": [
        ("store", S), ("div_no", S), ("item_no", S), ("sku_no", S), ("product_id", S), ("start_date", S),
        ("price", S),
    ],
    "stores": [
        ("store", L), ("store_desc", S), ("format", S), ("banner", S), ("open_date", DT), ("close_date", DT),
    ],
    "store_members": [("store", L), ("member_id", L), ("units", L)],
    "similar_members": [("store", L), ("member_id", L), ("neighbour_id", L), ("distance", D)],
    "similar_stores": [("store_a", L), ("store_b", L), ("sim_mem_cnt", L)],
    "planned_ranges": [("soar_no", L), ("div_group", S), ("season", S), ("div_no", L)],
}


def struct_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table and cast it to its fixed schema."""
    return typed(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), name)


def typed(df: DataFrame, name: str) -> DataFrame:
    """The columns of an input table, cast to its fixed schema."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


class Tables:
    """Lazy, memoised access to the input tables under one folder: ``Tables(spark, root).transactions``.

    ``instead`` names tables to take in place of the stored ones, such as those renewed for another season.
    """

    def __init__(self, spark: SparkSession, root: str, instead: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {name: typed(df, name) for name, df in (instead or {}).items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def version(self) -> str:
        """A text that changes with the stored files of any input table."""
        parts = [self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet").select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for name in SCHEMAS]
        files = functools.reduce(DataFrame.union, parts).distinct()
        return "-".join(map(str, files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()))
