"""Composite hierarchy keys.

Keys are the parts written in plain decimal and joined by a separator. ``concat`` (not ``concat_ws``) is used on
purpose: a key is NULL as soon as one part is NULL, instead of silently collapsing to a shorter key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_key(*parts: str | Column, sep: str = "_") -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)


def class_key(soar="soar_no", div="div_no", ln="ln_no", cls="cls_no") -> Column:
    """Business unit, division, line and class: the class node the elasticities are estimated for."""
    return joined_key(soar, div, ln, cls)


def div_ln(div="div_no", ln="ln_no") -> Column:
    return joined_key(div, ln)


def div_ln_cls(div="div_no", ln="ln_no", cls="cls_no") -> Column:
    return joined_key(div, ln, cls)


def product_token(div="div_no", product="product_id", season_code="season_code") -> Column:
    """``div-product-season``: one product of one season, the element of an offered set."""
    return joined_key(div, product, season_code, sep="-")


# reference SQL (DuckDB): || yields NULL as soon as one part is NULL
HIERARCHY_KEYS_SQL = """
SELECT product_id, div_no || '_' || ln_no AS div_ln, div_no || '_' || ln_no || '_' || cls_no AS div_ln_cls,
       soar_no || '_' || div_no || '_' || ln_no || '_' || cls_no AS class_key,
       div_no || '-' || product_id || '-' || season_code AS product_token
FROM products
"""
