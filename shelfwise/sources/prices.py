"""Typed price events from the pricing system's text export.

Every field arrives as text: stores zero- or space-padded, dates in several styles, prices with currency signs
or placeholders. Fields are trimmed, validated against strict patterns and cast; a row with any failing field
goes, unchanged and tagged with the first failing field, to a quarantine output instead of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_FIELDS = ("store", "div_no", "item_no", "sku_no", "product_id")
PRICE_COLUMNS = ID_FIELDS + ("start_date", "price")

_DIGITS = r"^[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _trimmed(name: str) -> Column:
    return F.regexp_replace(F.col(name), r"^\s+|\s+$", "")


def _parsed(raw: DataFrame) -> DataFrame:
    cols = [F.col(c).alias(f"_raw_{c}") for c in PRICE_COLUMNS]
    out = raw.select(*cols, *[_trimmed(c).alias(f"_t_{c}") for c in PRICE_COLUMNS])
    typed = []
    for c in ID_FIELDS:
        t = F.col(f"_t_{c}")
        typed.append(F.when(t.rlike(_DIGITS), F.expr(f"try_cast(_t_{c} AS BIGINT)")).alias(c))
    d = F.col("_t_start_date")
    typed.append(F.when(d.rlike(_DATE), F.try_to_date(d, "yyyy-MM-dd")).alias("start_date"))
    p = F.col("_t_price")
    typed.append(F.when(p.rlike(_NUMBER), F.expr("try_cast(_t_price AS DOUBLE)")).alias("price"))
    out = out.select(*[F.col(f"_raw_{c}") for c in PRICE_COLUMNS], *typed)
    failing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in PRICE_COLUMNS])
    return out.withColumn("bad_field", failing)


def load_price_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw export into (typed good rows, quarantined bad rows with ``bad_field``).

    Repeated rows stay repeated; negative and zero prices are valid here and filtered by the stages that
    need positive prices.
    """
    parsed = _parsed(raw)
    good = parsed.filter(F.col("bad_field").isNull()).select(*PRICE_COLUMNS)
    bad = parsed.filter(F.col("bad_field").isNotNull()).select(
        *[F.col(f"_raw_{c}").alias(c) for c in PRICE_COLUMNS], "bad_field"
    )
    return good, bad


# reference SQL (DuckDB): the typed rows, restated over the raw export view
LOAD_PRICE_HISTORY_SQL = r"""
WITH t AS (
  SELECT regexp_replace(store, '^\s+|\s+$', '', 'g') AS store, regexp_replace(div_no, '^\s+|\s+$', '', 'g') AS div_no,
         regexp_replace(item_no, '^\s+|\s+$', '', 'g') AS item_no, regexp_replace(sku_no, '^\s+|\s+$', '', 'g') AS sku_no,
         regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS product_id,
         regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS start_date,
         regexp_replace(price, '^\s+|\s+$', '', 'g') AS price
  FROM price_history)
SELECT CAST(store AS BIGINT) AS store, CAST(div_no AS BIGINT) AS div_no, CAST(item_no AS BIGINT) AS item_no,
       CAST(sku_no AS BIGINT) AS sku_no, CAST(product_id AS BIGINT) AS product_id,
       CAST(start_date AS DATE) AS start_date, CAST(price AS DOUBLE) AS price
FROM t
WHERE regexp_full_match(store, '[0-9]+') AND try_cast(store AS BIGINT) IS NOT NULL
  AND regexp_full_match(div_no, '[0-9]+') AND try_cast(div_no AS BIGINT) IS NOT NULL
  AND regexp_full_match(item_no, '[0-9]+') AND try_cast(item_no AS BIGINT) IS NOT NULL
  AND regexp_full_match(sku_no, '[0-9]+') AND try_cast(sku_no AS BIGINT) IS NOT NULL
  AND regexp_full_match(product_id, '[0-9]+') AND try_cast(product_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(start_date AS DATE) IS NOT NULL
  AND regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
"""
