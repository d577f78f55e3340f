"""The job grid: which (store, business unit, division group, season) combinations get a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, JOB_KEY


def group_divisions(div_group: str) -> list[int]:
    """Divisions named by a group string such as ``41_43``, repeats removed, in first-seen order."""
    out: list[int] = []
    for part in div_group.split("_"):
        part = part.strip()
        if not part:
            continue
        d = int(part)
        if d not in out:
            out.append(d)
    if not out:
        raise ValueError(f"division group {div_group!r} names no division")
    return out


def job_grid(stores: DataFrame, soar: int = DEFAULT.soar, season: str = DEFAULT.season,
             div_groups=DEFAULT.div_groups, exclude=DEFAULT.exclude_stores) -> DataFrame:
    """One row per planned store, division group and division of that group.

    Planned stores are the distinct stores not excluded, whatever their format or close date. The groups are
    parameters, so they are attached by exploding a literal array rather than by a cross join.
    """
    pairs = [F.struct(F.lit(g).alias("div_group"), F.lit(d).cast("long").alias("div_no"))
             for g in div_groups for d in group_divisions(g)]
    planned = stores.select(F.col("store").alias("store_a")).distinct()
    if exclude:
        planned = planned.filter(~F.col("store_a").isin(*[int(s) for s in exclude]))
    grid = planned.select("store_a", F.explode(F.array(*pairs)).alias("_g"))
    return grid.select(
        "store_a", F.lit(soar).cast("long").alias("soar_no"), F.col("_g.div_group").alias("div_group"),
        F.lit(season).alias("season"), F.col("_g.div_no").alias("div_no"),
    )


def planned_grid(stores: DataFrame, ranges: DataFrame, exclude=DEFAULT.exclude_stores) -> DataFrame:
    """The grid for every planned store and every range of a planning round (soar_no, div_group, season, div_no).

    The ranges are a short fixed list, so they are attached as a literal array like the groups of ``job_grid``.
    """
    listed = [F.struct(*[F.lit(r[c]).cast(t).alias(c) for c, t in
                         (("soar_no", "long"), ("div_group", "string"), ("season", "string"), ("div_no", "long"))])
              for r in ranges.distinct().collect()]
    planned = stores.select(F.col("store").alias("store_a")).distinct()
    if exclude:
        planned = planned.filter(~F.col("store_a").isin(*[int(s) for s in exclude]))
    kind = "array<struct<soar_no: bigint, div_group: string, season: string, div_no: bigint>>"
    return planned.select("store_a", F.inline(F.array(*listed).cast(kind)))


def job_keys(grid: DataFrame) -> DataFrame:
    return grid.select(*JOB_KEY).distinct()


# reference SQL (DuckDB) for the default grid: business unit 103, season fw, groups 38 and 41_43, without 9300
JOB_GRID_SQL = """
SELECT s.store AS store_a, CAST(103 AS BIGINT) AS soar_no, g.div_group, 'fw' AS season, CAST(g.div_no AS BIGINT) AS div_no
FROM (SELECT DISTINCT store FROM stores WHERE store <> 9300) s
CROSS JOIN (VALUES ('38', 38), ('41_43', 41), ('41_43', 43)) g(div_group, div_no)
"""
