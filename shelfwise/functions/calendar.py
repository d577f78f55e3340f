"""Week numbering.

Two week systems coexist. The elasticity stage numbers *calendar* weeks that start on Sunday, with the days
before a year's first Sunday in week 0, so a week can be split at New Year. The assortment history uses the
*fiscal* 4-4-5 calendar, looked up from the ``fiscal_calendar`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_week(date: Column | str) -> Column:
    """``year*100 + n`` where ``n`` counts the Sundays from 1 January up to and including ``date``.

    ``dayofweek`` is 1 on Sunday, so ``dayofyear + 7 - dayofweek`` reaches a multiple of 7 exactly on Sundays.
    ISO ``weekofyear`` is a different week and must not be used here.
    """
    d = F.col(date) if isinstance(date, str) else date
    week = F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7))
    return (F.year(d) * 100 + week).cast("int")


def with_fiscal_week(df: DataFrame, calendar: DataFrame, day_col: str = "day") -> DataFrame:
    """Inner-join the fiscal calendar on the day: adds ``fiscal_year``, ``fiscal_week`` and
    ``wk = fiscal_year*100 + fiscal_week``. Days outside the calendar drop out.

    The calendar has one row per day for a fixed span of years (about a thousand rows whatever the data
    size), so it is broadcast and the fact side is never shuffled for this join.
    """
    cal = calendar.select(
        F.col("day").alias("_cal_day"), "fiscal_year", "fiscal_week",
        (F.col("fiscal_year") * 100 + F.col("fiscal_week")).cast("int").alias("wk"),
    )
    out = df.join(F.broadcast(cal), F.col(day_col) == F.col("_cal_day"), "inner")
    return out.drop("_cal_day")


def sku_to_product(sku: Column | str) -> Column:
    """A SKU's product is the SKU with its last three digits dropped."""
    s = F.col(sku) if isinstance(sku, str) else sku
    return F.call_function("div", s, F.lit(1000)).cast("long")


# reference SQL (DuckDB): strftime's %U counts Sunday-started weeks with the days before the first Sunday in week 0
CALENDAR_WEEK_SQL = """
SELECT DISTINCT tran_date, CAST(year(tran_date) * 100 + CAST(strftime(tran_date, '%U') AS INTEGER) AS INTEGER)
       AS cal_wk
FROM transactions
"""

FISCAL_WEEK_SQL = """
SELECT r.sku_id, r.store, r.day, r.wk_end, r.units, r.cost, c.fiscal_year, c.fiscal_week,
       c.fiscal_year * 100 + c.fiscal_week AS wk
FROM receipts r JOIN fiscal_calendar c ON c.day = r.day
"""
