"""Stage files: tables kept by run, per-key CSV exports and the CSV reader.

A table that is planned job by job keeps every run in a folder of its own, and a record of the jobs each run covered.
Readers take each job's latest recorded run. So a run replaces exactly the jobs it planned, also those that now have no
rows, a run that stopped half-way stays invisible, and nothing written before is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# text written for and read as a missing value in stage CSVs
CSV_NULL = "null"
# the same for exports whose text columns may hold the word null
CATALOGUE_NULL = "\\N"


def new_run() -> str:
    """A run id; later runs sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_run(df: DataFrame, path: str, run: str, jobs: DataFrame, keys: Sequence[str],
              partition_by: Sequence[str] = ()) -> None:
    """Write one run's rows, then record the jobs it covers; with the record the run becomes current."""
    df.write.partitionBy(*partition_by).parquet(f"{path}/rows/run={run}")
    jobs.select(*keys).distinct().withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{path}/jobs")


def recorded_jobs(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Each job on record with its latest run; none before the first record is complete."""
    known = T.StructType([*(schema[k] for k in keys), T.StructField("run", T.StringType())])
    if not path_exists(spark, f"{path}/jobs"):
        return spark.createDataFrame([], known)
    return spark.read.schema(known).parquet(f"{path}/jobs").groupBy(*keys).agg(F.max("run").alias("run"))


def read_current(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The rows of each job's latest recorded run."""
    if not path_exists(spark, f"{path}/rows"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])) \
        .parquet(f"{path}/rows")
    # one row per planned job: bounded by the stores and planned ranges
    current = F.broadcast(recorded_jobs(spark, path, schema, keys))
    return rows.join(current, [*keys, "run"], "left_semi").select(*schema.fieldNames())


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a whole table so that readers see it in place of the last run's, and return it as stored.

    A run's files lie in a folder of their own with the table's columns only, and count once the run is on record.
    """
    spark, run = df.sparkSession, new_run()
    df.write.parquet(f"{path}/tables/{run}")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{path}/runs")
    return read_table(spark, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``replace_table`` last wrote to ``path``; empty before the first run."""
    last = path_exists(spark, f"{path}/runs") and spark.read.schema("run string").parquet(f"{path}/runs").agg(F.max("run")).first()[0]
    return spark.read.schema(schema).parquet(f"{path}/tables/{last}") if last else spark.createDataFrame([], schema)


def write_csv_per_key(df: DataFrame, path: str, keys: Sequence[str], null: str = CSV_NULL) -> None:
    """One headered CSV file per distinct key, in a ``key=value`` folder per key.

    Rows are hash-partitioned on the key first, so every key's rows are written by a single task and land in
    exactly one file. Key values are kept inside the file as well (through a copy of each key column), so a
    file is self-contained when read on its own.
    """
    parts = [f"part_{k}" for k in keys]
    out = df.select(*df.columns, *[F.col(k).alias(p) for k, p in zip(keys, parts)])
    (out.repartition(*parts).write.option("header", True).option("nullValue", null).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy(*parts).csv(path))


def write_csv_matrix(df: DataFrame, path: str, keys: Sequence[str], names: str, values: str) -> None:
    """One headered CSV file per distinct key, whose last columns differ from key to key.

    They are named by the array column ``names``, the same throughout a key, and filled from the array ``values``. Names
    hold no commas or quotes. All else is as in ``write_csv_per_key``.
    """
    fixed = [c for c in df.columns if c not in (names, values)]
    parts = [F.col(k).alias(f"part_{k}") for k in keys]
    cells = F.array_join(F.transform(values, lambda v: v.cast("string")), ",", CSV_NULL)
    row = F.concat_ws(",", F.to_csv(F.struct(*fixed), {"nullValue": CSV_NULL}), cells)
    head = F.concat_ws(",", F.lit(",".join(fixed)), F.array_join(names, ","))
    lines = df.select(*parts, F.lit(1).alias("_n"), row.alias("value")) \
        .union(df.select(*keys, names).distinct().select(*parts, F.lit(0), head))
    by = [f"part_{k}" for k in keys]
    lines.repartition(*by).sortWithinPartitions(*by, "_n", "value").drop("_n").write.partitionBy(*by).text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null: str = CSV_NULL) -> DataFrame:
    """Read headered stage CSVs with a fixed schema; the text ``null`` means missing.

    Columns are matched by header name, so the result follows the schema's order, not the file's. A missing column or a
    value that is not of its type is an error.
    """
    df = (spark.read.option("header", True).option("nullValue", null).option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True).option("enforceSchema", False).option("mode", "FAILFAST")
          .option("recursiveFileLookup", True).csv(path))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
