"""Season codes.

A product's season code is a letter and a number, such as ``F7`` (fall 2017) or ``C10`` (basic 2019). Codes are
compared exactly as stored: a lower-case or space-padded code is not recognised and decodes as ``special``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading letter of a season code and the season it names.
SEASON_LETTERS = (("C", "basic"), ("F", "fall"), ("H", "winter"), ("U", "summer"), ("S", "spring"))

# Codes whose number is a year digit: F/H/U/S followed by 2..9 stand for 2012..2019.
DIGIT_YEAR_CODES = tuple(f"{letter}{n}" for letter in "FHUS" for n in range(2, 10))
# Basic codes C3..C10 also stand for 2012..2019, with the number offset by 2009.
BASIC_YEAR_CODES = tuple(f"C{n}" for n in range(3, 11))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_name(code: Column | str) -> Column:
    c = _col(code)
    expr = F.when(c == F.lit(""), F.lit("NA"))
    for letter, name in SEASON_LETTERS:
        expr = expr.when(c.startswith(letter), F.lit(name))
    return expr.otherwise(F.lit("special"))


def season_year(code: Column | str) -> Column:
    c = _col(code)
    number = F.substring(c, 2, 2).cast("int")
    return (
        F.when(c.isin(*DIGIT_YEAR_CODES), F.lit(2010) + number)
        .when(c.isin(*BASIC_YEAR_CODES), F.lit(2009) + number)
        .otherwise(F.lit(0))
        .cast("int")
    )


def season_age(season: Column | str, year_of_season: Column | str, sales_year: Column | int) -> Column:
    """``special`` for special seasons, ``current`` while the sales year has not passed the season's year,
    else ``aged``; year-0 codes are therefore aged."""
    s, y = _col(season), _col(year_of_season)
    year = F.lit(sales_year) if isinstance(sales_year, int) else sales_year
    return (
        F.when(s == F.lit("special"), F.lit("special"))
        .when(year <= y, F.lit("current"))
        .otherwise(F.lit("aged"))
    )


# reference SQL (DuckDB) for the sales year 2017
DECODE_SEASON_SQL = """
SELECT product_id, season_code, season, season_year,
       CASE WHEN season = 'special' THEN 'special' WHEN 2017 <= season_year THEN 'current' ELSE 'aged' END
         AS season_age
FROM (SELECT product_id, season_code,
        CASE WHEN season_code = '' THEN 'NA' WHEN season_code LIKE 'C%' THEN 'basic'
             WHEN season_code LIKE 'F%' THEN 'fall' WHEN season_code LIKE 'H%' THEN 'winter'
             WHEN season_code LIKE 'U%' THEN 'summer' WHEN season_code LIKE 'S%' THEN 'spring'
             ELSE 'special' END AS season,
        CASE WHEN regexp_full_match(season_code, '[FHUS][2-9]') THEN 2010 + CAST(substr(season_code, 2) AS INT)
             WHEN regexp_full_match(season_code, 'C([3-9]|10)') THEN 2009 + CAST(substr(season_code, 2) AS INT)
             ELSE 0 END AS season_year
      FROM products)
"""
