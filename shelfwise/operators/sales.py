"""Till-line filters and enrichment shared by every stage.

The seven filter profiles differ in their date window and in which of a fixed set of predicates they apply.
Each profile is split into a *line* predicate (columns of the till line) and a *product* predicate (columns of
the product). Stages that aggregate apply the line predicate, aggregate to store x product first, and only then
join the catalogue and apply the product predicate: equivalent, because the product predicate depends only on
``product_id``, and the join then sees one row per store and product instead of one per till line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, PlanConfig
from shelfwise.functions.calendar import sku_to_product

PROFILES = ("panel", "choice", "elasticity", "lookalike", "own", "regular", "existing")

PRODUCT_COLUMNS = (
    "soar_no", "div_no", "ln_no", "cls_no", "div_name", "ln_desc", "cls_desc", "product_desc", "item_no",
    "list_price", "cost", "purge_date", "season_code",
)


def _common(cfg: PlanConfig) -> Column:
    return (
        (F.col("banner") == "S")
        & (F.col("tran_type") == "S")
        & ~F.col("div_no").isin(*cfg.non_merch_divisions)
    )


def _shop_format(cfg: PlanConfig) -> Column:
    return F.col("format").isin(*cfg.shop_formats)


def _not_fulfilment(cfg: PlanConfig) -> Column:
    return (F.col("store") != cfg.fulfilment_store) & (F.col("ringing_store") != cfg.fulfilment_store)


def _candidate_window(cfg: PlanConfig) -> Column:
    return (F.col("tran_date") > F.lit(cfg.candidate_after)) & (F.col("tran_date") < F.lit(cfg.candidate_before))


def line_predicate(profile: str, cfg: PlanConfig = DEFAULT) -> Column:
    """Predicate over till-line columns for a named profile."""
    if profile == "panel":
        return ((F.col("tran_date") >= F.lit(cfg.history_sales_from)) & (F.col("wk") > cfg.history_min_week)
                & _shop_format(cfg) & _common(cfg))
    if profile == "choice":
        return ((F.col("tran_date") > F.lit(cfg.history_sales_from)) & (F.col("wk") > cfg.history_min_week)
                & F.col("member_id").isNotNull() & _shop_format(cfg) & _common(cfg))
    if profile == "elasticity":
        return ((F.col("tran_date") > F.lit(cfg.elasticity_after))
                & (F.col("tran_date") < F.lit(cfg.elasticity_before))
                & _shop_format(cfg) & _common(cfg) & (F.col("qty") > 0))
    if profile == "lookalike":
        return (_candidate_window(cfg) & _shop_format(cfg) & F.col("member_id").isNotNull() & _common(cfg))
    if profile == "own":
        return line_predicate("lookalike", cfg) & _not_fulfilment(cfg)
    if profile == "regular":
        return (_candidate_window(cfg) & _common(cfg) & _not_fulfilment(cfg)
                & F.col("sold_status").isin(*cfg.regular_statuses))
    if profile == "existing":
        return (_candidate_window(cfg) & _shop_format(cfg) & _common(cfg) & _not_fulfilment(cfg)
                & F.col("sold_status").isin(*cfg.regular_statuses))
    raise ValueError(f"unknown sales profile {profile!r}; expected one of {PROFILES}")


def product_predicate(profile: str, cfg: PlanConfig = DEFAULT) -> Column | None:
    """Predicate over catalogue columns for a named profile, or None when the profile has none."""
    lo, hi = cfg.soar_range
    soar = F.col("soar_no").between(lo, hi)
    season = F.col("season_code").isin(*cfg.season_codes)
    if profile in ("panel", "choice"):
        return None
    if profile in ("elasticity", "regular"):
        return soar
    if profile in ("lookalike", "own"):
        return soar & season
    if profile == "existing":
        return soar & season & (F.col("list_price") > 0)
    raise ValueError(f"unknown sales profile {profile!r}; expected one of {PROFILES}")


def enrich_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Every till line with its product's hierarchy, prices and season code (NULL for unknown products), and
    ``sku_product``, the product derived from the SKU. Row count equals the input's."""
    prod = products.select(
        "product_id", *[F.col(c).alias("prod_div_no") if c == "div_no" else F.col(c) for c in PRODUCT_COLUMNS]
    )
    out = transactions.join(prod, "product_id", "left")
    cols = [c for c in transactions.columns] + [
        "soar_no", "prod_div_no", "ln_no", "cls_no", "div_name", "ln_desc", "cls_desc", "product_desc",
        "item_no", "list_price", "cost", "purge_date", "season_code",
    ]
    return out.select(*cols, sku_to_product("sku_id").alias("sku_product"))


def qualified_sales(enriched: DataFrame, profile: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Filter enriched till lines (``enrich_sales`` output, catalogue division as ``prod_div_no``) by a profile.

    Profile conditions that need other tables (peer stores, the planned store, divisions with stock) are applied
    by the stage that owns those tables.
    """
    cond = line_predicate(profile, cfg)
    prod = product_predicate(profile, cfg)
    if prod is not None:
        cond = cond & prod
    return enriched.filter(cond)
