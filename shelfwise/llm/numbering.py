"""Gapless numbers within large groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, name: str, order: list[str], parts: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is dealt over ``parts`` parts by a hash of the ``order`` columns, numbered within each, and moved up by the
    sizes of the parts before it. Only those sizes are broadcast: ``parts`` rows per group, so there must be few groups.
    """
    part: Column = F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int")
    rows = rows.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, "_part").agg(F.count("*").alias("_n")) \
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return rows.withColumn("_at", within - 1).join(F.broadcast(sizes), [group, "_part"]) \
        .withColumn(name, F.col("_base") + F.col("_at")).drop("_part", "_base", "_at")
