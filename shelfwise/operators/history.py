"""Assortment history: which set of products each store offered each week, and every member purchase tagged
with those sets.

An SKU counts as offered in a store-week when it had stock on hand (in the sales year), sold, or received more
than one unit. Offered products are collected into sorted set strings at four levels - division, class, line
and the second product-type taxonomy - each set is numbered within its group, and every member's weekly
purchase gets the labels of the sets its store offered that week.

Scale notes. Sets are collected per store-week-group, so a set is bounded by the catalogue of one group, never
by the data volume. All four label levels share the (store, week, division, product type, season, age) prefix,
so labels are folded into one row per prefix (one value and three small maps) and the member purchases are
shuffled once for the labelling instead of once per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, PlanConfig
from shelfwise.functions.calendar import sku_to_product, with_fiscal_week
from shelfwise.functions.keys import div_ln, div_ln_cls, joined_key, product_token
from shelfwise.functions.season import season_age, season_name, season_year
from shelfwise.operators.candidates import _stock_buckets
from shelfwise.operators.sales import line_predicate
from shelfwise.session import work_dir

HIERARCHY_NODE = ("group_no", "category_no", "vertical_no", "div_no", "ln_no", "subline_no", "cls_no",
                  "group_desc", "category_desc", "vertical_desc", "div_desc")
SKU_LEVELS = ("sku_id", "group_no", "category_no", "vertical_no", "div_no", "ln_no", "subline_no", "cls_no")

# Set levels: the extra grouping column of each level, whether rows with a NULL product type take part, the
# numbering group of its dictionary and the dictionary's label prefix parts.
LEVELS = {
    "prod": dict(key=None, keep_null_type=True, number_by=("div_no",), prefix="prd", prefix_key="div_no"),
    "cls": dict(key="class_key", keep_null_type=False, number_by=("class_key",), prefix="cls",
                prefix_key="class_key"),
    "line": dict(key="line_key", keep_null_type=False, number_by=("line_key",), prefix="ln",
                 prefix_key="line_key"),
    "ima": dict(key="ima_type", keep_null_type=True, number_by=("div_no", "ima_type"), prefix="ima",
                prefix_key="ima_type"),
}
SET_TAIL = ("product_type", "season", "season_age")

MEMBER_WEEK_KEYS = ("member_id", "wk", "store", "ringing_store", "tran_type", "sold_status", "div_no", "ln_no",
                    "cls_no", "sku_id", "product_id", "season_code", "product_token", "season", "season_age")
AMOUNTS = ("net_amt", "gross_amt", "margin_amt", "earn_amt", "burn_amt")


def scope_divisions(merch_hierarchy: DataFrame, words=DEFAULT.scope_words) -> DataFrame:
    """Distinct divisions of business units whose name contains one of ``words`` (case-sensitive)."""
    cond = None
    for w in words:
        c = F.col("soar_name").contains(w)
        cond = c if cond is None else (cond | c)
    return merch_hierarchy.filter(cond).select("div_no").distinct()


def scope_hierarchy(merch_hierarchy: DataFrame, divisions: DataFrame, group: int = DEFAULT.history_group
                    ) -> DataFrame:
    """Distinct hierarchy nodes of the in-scope divisions within one merchandise group."""
    rows = merch_hierarchy.filter(F.col("group_no") == group).join(F.broadcast(divisions), "div_no", "left_semi")
    return rows.select(*HIERARCHY_NODE).distinct()


def sku_hierarchy(merch_hierarchy: DataFrame, nodes: DataFrame) -> DataFrame:
    """Banner-S SKUs of the scoped group with their levels. Matches on group only, so divisions outside the
    scope are kept."""
    groups = nodes.select("group_no").distinct()
    rows = merch_hierarchy.filter(F.col("banner") == "S").join(F.broadcast(groups), "group_no", "left_semi")
    return rows.select(*SKU_LEVELS).distinct()


def weekly_receipts(receipts: DataFrame, calendar: DataFrame, skus: DataFrame, cfg: PlanConfig = DEFAULT
                    ) -> DataFrame:
    """Units and cost received per SKU, store and fiscal week; identical receipt rows count once."""
    rows = receipts.filter(F.col("day").between(F.lit(cfg.history_receipts_from), F.lit(cfg.history_receipts_to)))
    # partitioning by (sku, store) serves the de-duplication, the broadcast calendar join keeps it, and the
    # weekly sum reuses it; the SKU list grows with the catalogue, so its join strategy is left to AQE
    rows = rows.join(skus.select("sku_id"), "sku_id", "left_semi")
    rows = rows.repartition("sku_id", "store").distinct()
    rows = with_fiscal_week(rows, calendar, "day")
    return rows.groupBy("sku_id", "store", "wk").agg(
        F.sum("units").alias("ttl_receipt_units"), F.sum("cost").alias("ttl_receipt_cost")
    )


def inventory_positions(inventory: DataFrame, skus: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Weekly on hand, damaged, in transit and on order per SKU and store (all signs summed)."""
    rows = inventory.filter(F.col("wk_end").between(F.lit(cfg.history_stock_from), F.lit(cfg.history_stock_to)))
    levels = skus.select("sku_id", "div_no", "ln_no", "subline_no", "cls_no")
    rows = rows.join(levels, "sku_id", "inner")
    return rows.groupBy("sku_id", "store", "wk", "wk_end", "div_no", "ln_no", "subline_no", "cls_no").agg(
        *_stock_buckets()
    )


LINE_KEYS = ("member_id", "wk", "store", "ringing_store", "tran_type", "sold_status", "div_no", "sku_id",
             "product_id")


def weekly_sku_sales(transactions: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Units sold per store, fiscal week and SKU (panel profile); a zero-quantity line counts as one."""
    sold = F.when(F.col("qty") == 0, F.lit(1)).otherwise(F.col("qty"))
    return transactions.filter(line_predicate("panel", cfg)).groupBy("store", "wk", "sku_id").agg(
        F.sum(sold).cast("long").alias("sold_qty")
    )


def sku_week_panel(positions: DataFrame, products: DataFrame, attributes: DataFrame, sales: DataFrame,
                   receipts_weekly: DataFrame) -> DataFrame:
    """Stock positions with unpurged product data, attributes, sales and receipts; one row per position.

    Product data matches on product and the position's division; attributes come only with that match.
    Sales and receipts without a stock row do not appear.
    """
    unpurged = products.filter(F.col("purge_date").isNull()).select("product_id", "div_no", "item_no", "list_price")
    attrs = attributes.select("product_id", "product_type", "ima_type")
    catalogue = unpurged.join(attrs, "product_id", "left")
    rows = positions.withColumn("product_id", sku_to_product("sku_id"))
    rows = rows.join(catalogue, ["product_id", "div_no"], "left")
    rows = rows.join(sales, ["store", "wk", "sku_id"], "left").join(receipts_weekly, ["sku_id", "store", "wk"], "left")
    zero = F.lit(0).cast("long")
    return rows.select(
        "sku_id", "store", "wk", "wk_end", "div_no", "ln_no", "subline_no", "cls_no", "on_hand", "damaged",
        "in_transit", "on_order", "product_id", "item_no", "list_price", "product_type", "ima_type",
        F.coalesce("sold_qty", zero).alias("sold_qty"),
        F.coalesce("ttl_receipt_units", zero).alias("ttl_receipt_units"),
        F.coalesce("ttl_receipt_cost", F.lit(0.0)).alias("ttl_receipt_cost"),
        div_ln_cls().alias("class_key"), div_ln().alias("line_key"),
    )


def with_season(df: DataFrame, year) -> DataFrame:
    """Adds ``season``, ``season_age`` and ``product_token`` from ``season_code`` for a sales year."""
    return df.withColumn("season", season_name("season_code")).withColumn(
        "season_age", season_age("season", season_year("season_code"), year)
    ).withColumn("product_token", product_token())


def offered_products(panel: DataFrame, products: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """SKU-weeks a store offered: stock on hand in the sales year, or any sale, or more than one unit received.

    The week test guards only the stock branch.
    """
    year_lo, year_hi = cfg.history_year * 100, (cfg.history_year + 1) * 100
    stocked = (F.col("wk") > year_lo) & (F.col("wk") < year_hi) & (F.col("on_hand") > 0)
    rows = panel.filter(stocked | (F.col("sold_qty") > 0) | (F.col("ttl_receipt_units") > 1))
    rows = rows.join(products.select("product_id", "season_code"), "product_id", "left")
    rows = with_season(rows, (F.col("wk") / 100).cast("int"))
    return rows.select(
        "sku_id", "store", "wk", "div_no", "ln_no", "cls_no", "product_id", "product_type", "ima_type",
        "class_key", "line_key", "season_code", "season", "season_age", "product_token",
    )


def set_group(level: str) -> list[str]:
    spec = LEVELS[level]
    extra = [spec["key"]] if spec["key"] else []
    return ["div_no", *extra, *SET_TAIL, "wk", "store"]


def weekly_assortment(offers: DataFrame, level: str) -> DataFrame:
    """The sorted set of distinct product tokens per store-week group at one level; NULL for an empty set."""
    spec = LEVELS[level]
    rows = offers if spec["keep_null_type"] else offers.filter(F.col("product_type").isNotNull())
    tokens = F.array_sort(F.collect_set("product_token"))
    out = rows.groupBy(*set_group(level)).agg(tokens.alias("_t"))
    return out.select(*set_group(level), F.when(F.size("_t") > 0, F.array_join("_t", ",")).alias("assortment"))


def _numbered(rows: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order``, with large groups spread over many tasks.

    Rows are cut into ranges of (group, order), numbered within each range, and moved up by the group's rows in the
    ranges before. The ranges are checkpointed, as recomputed ones could be cut elsewhere.
    """
    spark = rows.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, *group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col("_range").alias("_r"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(order))
    same = F.col("_range") == F.col("_r")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return rows.withColumn("_at", within).join(sizes, same).select(
        *[c for c in rows.columns if c != "_range"], (F.col("_before") + F.col("_at")).cast("long").alias(name))


def assortment_ids(sets: DataFrame, level: str) -> DataFrame:
    """Numbers the distinct sets 1, 2, ... within each numbering group, in code-point order of the set string.

    Sets with a NULL set, product type or season (and for the IMA level a NULL IMA type) get no number.
    """
    spec = LEVELS[level]
    number_by = [*spec["number_by"], *SET_TAIL]
    cols = ["div_no"] + [c for c in number_by if c != "div_no"] + ["assortment"]
    rows = sets.filter(F.col("assortment").isNotNull() & F.col("product_type").isNotNull()
                       & F.col("season").isNotNull())
    if level == "ima":
        rows = rows.filter(F.col("ima_type").isNotNull())
    rows = rows.select(*cols).distinct()
    prefix = F.concat(F.lit(spec["prefix"] + "_"), joined_key(spec["prefix_key"], *SET_TAIL))
    out = _numbered(rows, number_by, "assortment", "unique_id").withColumn("prefix", prefix)
    return out.withColumn("label", F.concat(F.col("prefix"), F.lit("_"), F.col("unique_id").cast("string")))


def label_assortments(sets: dict[str, DataFrame], ids: dict[str, DataFrame]) -> DataFrame:
    """Every store-week set of the four levels that has a label, in one long table.

    Set strings can hold thousands of products, so sets meet their labels by a digest.
    """
    digest = F.sha2("assortment", 256).alias("_set")
    parts = []
    for level, spec in LEVELS.items():
        number_by = [*spec["number_by"], *SET_TAIL]
        key = ["div_no"] + [c for c in number_by if c != "div_no"]
        joined = sets[level].select(*set_group(level), digest).join(
            ids[level].select(*key, digest, "label"), [*key, "_set"], "inner")
        level_key = F.col(spec["key"]) if spec["key"] else F.lit(None).cast("string")
        parts.append(joined.select(
            F.lit(level).alias("level"), "store", "wk", "div_no", level_key.alias("level_key"), *SET_TAIL, "label"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def member_week_sales(transactions: DataFrame, products: DataFrame, positions: DataFrame,
                      cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Each member's weekly purchases per store, SKU and status (choice profile, divisions with stock).

    Lines are summed per line-level key first; catalogue columns depend on the product only, so they are
    joined to the aggregate.
    """
    stocked = positions.select("div_no").distinct()
    # the member profile is the panel profile without anonymous lines and without the window's first day
    lines = transactions.filter(line_predicate("panel", cfg) & F.col("member_id").isNotNull()
                                & (F.col("tran_date") > F.lit(cfg.history_sales_from)))
    lines = lines.join(F.broadcast(stocked), "div_no", "left_semi")
    agg = lines.groupBy(*LINE_KEYS).agg(*[F.sum(a).alias(a) for a in AMOUNTS], F.sum("qty").alias("qty"))
    cat = products.select("product_id", "ln_no", "cls_no", "season_code")
    rows = agg.join(cat, "product_id", "left")
    rows = with_season(rows, (F.col("wk") / 100).cast("int"))
    # the added columns depend on (product, division, week) only, so groups stay one-to-one
    return rows.select(*MEMBER_WEEK_KEYS, *AMOUNTS, "qty")


def product_taxonomy(attributes: DataFrame) -> DataFrame:
    """Each product's two type taxonomies with class and line keys from its attribute row."""
    return attributes.select("product_id", "product_type", "ima_type", div_ln_cls().alias("class_key"),
                             div_ln().alias("line_key"))


def choice_dataset(member_sales: DataFrame, taxonomy: DataFrame, labels: DataFrame) -> DataFrame:
    """Member purchases tagged with the four assortment labels of their store-week; rows missing any are
    dropped. NULL keys never match."""
    prefix = ["store", "wk", "div_no", *SET_TAIL]
    folded = labels.groupBy(*prefix).agg(
        F.max(F.when(F.col("level") == "prod", F.col("label"))).alias("_prod"),
        *[F.map_from_entries(F.collect_list(F.when((F.col("level") == lv) & F.col("level_key").isNotNull(),
                                                F.struct("level_key", "label"))))
          .alias(f"_{lv}") for lv in ("cls", "line", "ima")],
    )
    tax = taxonomy.select("product_id", "product_type", F.col("class_key").alias("_ck"),
                          F.col("line_key").alias("_lk"), F.col("ima_type").alias("_it"))
    rows = member_sales.join(tax, "product_id", "inner").join(folded, prefix, "inner")
    out = rows.select(
        "member_id", "wk", "store", "ringing_store", "tran_type", "sold_status", "div_no", "ln_no", "cls_no",
        "sku_id", "product_id", "season_code", "product_token", "season_age", "season", "product_type",
        *AMOUNTS, "qty",
        F.col("_prod").alias("assortment_id_prod"),
        F.try_element_at("_line", F.col("_lk")).alias("assortment_id_line"),
        F.try_element_at("_cls", F.col("_ck")).alias("assortment_id_cls"),
        F.try_element_at("_ima", F.col("_it")).alias("assortment_id_imaprod"),
        F.lit("_ALL_").alias("assortment_id_na"),
    )
    return out.filter(
        F.col("assortment_id_prod").isNotNull() & F.col("assortment_id_line").isNotNull()
        & F.col("assortment_id_cls").isNotNull() & F.col("assortment_id_imaprod").isNotNull()
    )


def choice_shares(labels: DataFrame, ids: DataFrame, choices: DataFrame) -> DataFrame:
    """How purchases divide over the products of each distinct product set, those never bought included.

    ``ids`` is the dictionary of product sets: its set strings are the products on offer, so store-weeks are counted and
    never multiplied by products.
    """
    group = ["div_no", *SET_TAIL, "label"]
    weeks = labels.filter(F.col("level") == "prod").groupBy(*group).agg(F.count_distinct("store", "wk").alias("store_weeks"))
    offer = ids.select(*group, F.explode(F.split("assortment", ",")).alias("product_token"))
    bought = choices.withColumnRenamed("assortment_id_prod", "label").groupBy(*group, "product_token").agg(
        F.sum("qty").cast("long").alias("units"), F.count_distinct("member_id").alias("buyers"))
    rows = offer.join(weeks, group).join(bought, [*group, "product_token"], "left").fillna(0, ["units", "buyers"])
    total = F.sum("units").over(Window.partitionBy(*group))
    return rows.select(*group, "product_token", "store_weeks", "units", "buyers",
                       F.try_divide(F.col("units").cast("double"), total.cast("double")).alias("share"))


class HistoryStage:
    """All history operators over one set of inputs; attributes are lazy DataFrames."""

    SAVED = ("sku_hierarchy", "inventory_positions", "offered_products", "member_week_sales",
             "label_assortments")

    def __init__(self, tables, cfg: PlanConfig = DEFAULT, stages=None):
        self.t = tables
        self.cfg = cfg
        self.stages = stages

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        builder = getattr(type(self), "_build_" + name, None)
        if builder is None:
            for level in LEVELS:
                if name == f"weekly_assortment_{_level_name(level)}":
                    return self._memo(name, weekly_assortment(self.offered_products, level))
                if name == f"assortment_ids_{_level_name(level)}":
                    return self._memo(name, assortment_ids(getattr(self, f"weekly_assortment_{_level_name(level)}"),
                                                           level))
            raise AttributeError(name)
        return self._memo(name, builder(self))

    def _memo(self, name, value):
        if self.stages is not None and (name in self.SAVED or name.startswith(("weekly_assortment_",
                                                                               "assortment_ids_"))):
            value = self.stages.save("history_" + name, value)
        self.__dict__[name] = value
        return value

    def sets(self) -> dict[str, DataFrame]:
        return {lv: getattr(self, f"weekly_assortment_{_level_name(lv)}") for lv in LEVELS}

    def ids(self) -> dict[str, DataFrame]:
        return {lv: getattr(self, f"assortment_ids_{_level_name(lv)}") for lv in LEVELS}

    def materialise(self) -> None:
        """Write the set tables, dictionaries and member purchases. The four levels and the member purchases
        are independent chains, so their Spark jobs are submitted from several threads at once."""
        if self.stages is None:
            return
        from concurrent.futures import ThreadPoolExecutor
        self.offered_products  # shared by every level; built once before the fan-out
        tasks = [lambda lv=lv: getattr(self, f"assortment_ids_{_level_name(lv)}") for lv in LEVELS]
        tasks.append(lambda: self.member_week_sales)
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            for f in [pool.submit(t) for t in tasks]:
                f.result()

    def _build_scope_divisions(self):
        return scope_divisions(self.t.merch_hierarchy, self.cfg.scope_words)

    def _build_scope_hierarchy(self):
        return scope_hierarchy(self.t.merch_hierarchy, self.scope_divisions, self.cfg.history_group)

    def _build_sku_hierarchy(self):
        return sku_hierarchy(self.t.merch_hierarchy, self.scope_hierarchy)

    def _build_weekly_receipts(self):
        return weekly_receipts(self.t.receipts, self.t.fiscal_calendar, self.sku_hierarchy, self.cfg)

    def _build_inventory_positions(self):
        return inventory_positions(self.t.inventory, self.sku_hierarchy, self.cfg)

    def _build_weekly_sku_sales(self):
        return weekly_sku_sales(self.t.transactions, self.cfg)

    def _build_sku_week_panel(self):
        return sku_week_panel(self.inventory_positions, self.t.products, self.t.product_attributes,
                              self.weekly_sku_sales, self.weekly_receipts)

    def _build_offered_products(self):
        return offered_products(self.sku_week_panel, self.t.products, self.cfg)

    def _build_label_assortments(self):
        return label_assortments(self.sets(), self.ids())

    def _build_member_week_sales(self):
        return member_week_sales(self.t.transactions, self.t.products, self.inventory_positions, self.cfg)

    def _build_product_taxonomy(self):
        return product_taxonomy(self.t.product_attributes)

    def _build_choice_shares(self):
        return choice_shares(self.label_assortments, self.assortment_ids_product, self.choice_dataset)

    def _build_choice_dataset(self):
        return choice_dataset(self.member_week_sales, self.product_taxonomy, self.label_assortments)


def _level_name(level: str) -> str:
    return {"prod": "product", "cls": "class", "line": "line", "ima": "ima"}[level]


# ---------------------------------------------------------------- reference SQL (DuckDB), one view per input table

def season_sql(code: str, year: str) -> tuple[str, str, str]:
    """SQL expressions for season, season year and age of a season-code column in a sales year."""
    season = (f"CASE WHEN {code} = '' THEN 'NA' WHEN {code} LIKE 'C%' THEN 'basic' WHEN {code} LIKE 'F%' THEN 'fall' "
              f"WHEN {code} LIKE 'H%' THEN 'winter' WHEN {code} LIKE 'U%' THEN 'summer' "
              f"WHEN {code} LIKE 'S%' THEN 'spring' ELSE 'special' END")
    season_year_ = (f"CASE WHEN regexp_full_match({code}, '[FHUS][2-9]') THEN 2010 + CAST(substr({code}, 2) AS INT) "
                    f"WHEN regexp_full_match({code}, 'C([3-9]|10)') THEN 2009 + CAST(substr({code}, 2) AS INT) "
                    f"ELSE 0 END")
    age = (f"CASE WHEN ({season}) = 'special' THEN 'special' WHEN {year} <= ({season_year_}) THEN 'current' "
           f"ELSE 'aged' END")
    return season, season_year_, age


SCOPE_DIVISIONS_SQL = """
SELECT DISTINCT div_no FROM merch_hierarchy
WHERE soar_name LIKE '%APPAREL%' OR soar_name LIKE '%TOOL%' OR soar_name LIKE '%HOME%'
"""

SCOPE_HIERARCHY_SQL = f"""
SELECT DISTINCT group_no, category_no, vertical_no, div_no, ln_no, subline_no, cls_no, group_desc, category_desc,
       vertical_desc, div_desc
FROM merch_hierarchy WHERE group_no = 803 AND div_no IN (SELECT div_no FROM ({SCOPE_DIVISIONS_SQL}))
"""

SKU_HIERARCHY_SQL = f"""
SELECT DISTINCT sku_id, group_no, category_no, vertical_no, div_no, ln_no, subline_no, cls_no
FROM merch_hierarchy WHERE banner = 'S' AND group_no IN (SELECT group_no FROM ({SCOPE_HIERARCHY_SQL}))
"""

WEEKLY_RECEIPTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM receipts
           WHERE day BETWEEN DATE '2017-01-29' AND DATE '2018-01-27'
             AND sku_id IN (SELECT sku_id FROM ({SKU_HIERARCHY_SQL})))
SELECT r.sku_id, r.store, c.fiscal_year * 100 + c.fiscal_week AS wk, sum(r.units) AS ttl_receipt_units,
       sum(r.cost) AS ttl_receipt_cost
FROM r JOIN fiscal_calendar c ON c.day = r.day
GROUP BY 1, 2, 3
"""

INVENTORY_POSITIONS_SQL = f"""
WITH sk AS ({SKU_HIERARCHY_SQL})
SELECT i.sku_id, i.store, i.wk, i.wk_end, sk.div_no, sk.ln_no, sk.subline_no, sk.cls_no,
  sum(CASE WHEN i.inv_type = 'H' AND i.inv_subtype IS NOT NULL AND i.inv_subtype NOT IN ('R', 'D', 'N')
           THEN i.units ELSE 0 END) AS on_hand,
  sum(CASE WHEN i.inv_type = 'H' AND i.inv_subtype IN ('D', 'N') THEN i.units ELSE 0 END) AS damaged,
  sum(CASE WHEN i.inv_type = 'I' THEN i.units ELSE 0 END) AS in_transit,
  sum(CASE WHEN i.inv_type = 'O' THEN i.units ELSE 0 END) AS on_order
FROM inventory i JOIN sk ON sk.sku_id = i.sku_id
WHERE i.wk_end BETWEEN DATE '2017-02-05' AND DATE '2018-02-03'
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

WEEKLY_SKU_SALES_SQL = """
SELECT store, wk, sku_id, sum(CASE WHEN qty = 0 THEN 1 ELSE qty END) AS sold_qty
FROM transactions
WHERE tran_date >= DATE '2017-01-01' AND wk > 201700 AND format IN ('A', 'B', 'C', 'D', 'M')
  AND banner = 'S' AND tran_type = 'S' AND div_no NOT IN (0, 79)
GROUP BY 1, 2, 3
"""

SKU_WEEK_PANEL_SQL = f"""
WITH ip AS ({INVENTORY_POSITIONS_SQL}), ws AS ({WEEKLY_SKU_SALES_SQL}), wr AS ({WEEKLY_RECEIPTS_SQL}),
cat AS (SELECT p.product_id, p.div_no, p.item_no, p.list_price, a.product_type, a.ima_type
        FROM products p LEFT JOIN product_attributes a ON a.product_id = p.product_id
        WHERE p.purge_date IS NULL)
SELECT ip.sku_id, ip.store, ip.wk, ip.wk_end, ip.div_no, ip.ln_no, ip.subline_no, ip.cls_no, ip.on_hand, ip.damaged,
       ip.in_transit, ip.on_order, ip.sku_id // 1000 AS product_id, cat.item_no, cat.list_price, cat.product_type,
       cat.ima_type, coalesce(ws.sold_qty, 0) AS sold_qty, coalesce(wr.ttl_receipt_units, 0) AS ttl_receipt_units,
       coalesce(wr.ttl_receipt_cost, 0.0) AS ttl_receipt_cost,
       ip.div_no || '_' || ip.ln_no || '_' || ip.cls_no AS class_key, ip.div_no || '_' || ip.ln_no AS line_key
FROM ip
LEFT JOIN cat ON cat.product_id = ip.sku_id // 1000 AND cat.div_no = ip.div_no
LEFT JOIN ws ON ws.store = ip.store AND ws.wk = ip.wk AND ws.sku_id = ip.sku_id
LEFT JOIN wr ON wr.sku_id = ip.sku_id AND wr.store = ip.store AND wr.wk = ip.wk
"""

_S, _Y, _A = season_sql("season_code", "yr")

OFFERED_PRODUCTS_SQL = f"""
WITH panel AS ({SKU_WEEK_PANEL_SQL}),
o AS (SELECT panel.*, p.season_code, panel.wk // 100 AS yr
      FROM panel LEFT JOIN products p ON p.product_id = panel.product_id
      WHERE (panel.wk > 201700 AND panel.wk < 201800 AND panel.on_hand > 0) OR panel.sold_qty > 0
         OR panel.ttl_receipt_units > 1)
SELECT sku_id, store, wk, div_no, ln_no, cls_no, product_id, product_type, ima_type, class_key, line_key,
       season_code, {_S} AS season, {_A} AS season_age,
       div_no || '-' || product_id || '-' || season_code AS product_token
FROM o
"""

WEEKLY_ASSORTMENT_PRODUCT_SQL = f"""
SELECT div_no, product_type, season, season_age, wk, store,
       string_agg(DISTINCT product_token, ',' ORDER BY product_token) AS assortment
FROM ({OFFERED_PRODUCTS_SQL}) GROUP BY ALL
"""

WEEKLY_ASSORTMENT_CLASS_SQL = f"""
SELECT div_no, class_key, product_type, season, season_age, wk, store,
       string_agg(DISTINCT product_token, ',' ORDER BY product_token) AS assortment
FROM ({OFFERED_PRODUCTS_SQL}) WHERE product_type IS NOT NULL GROUP BY ALL
"""

WEEKLY_ASSORTMENT_LINE_SQL = f"""
SELECT div_no, line_key, product_type, season, season_age, wk, store,
       string_agg(DISTINCT product_token, ',' ORDER BY product_token) AS assortment
FROM ({OFFERED_PRODUCTS_SQL}) WHERE product_type IS NOT NULL GROUP BY ALL
"""

WEEKLY_ASSORTMENT_IMA_SQL = f"""
SELECT div_no, ima_type, product_type, season, season_age, wk, store,
       string_agg(DISTINCT product_token, ',' ORDER BY product_token) AS assortment
FROM ({OFFERED_PRODUCTS_SQL}) GROUP BY ALL
"""


def _ids_sql(sets_sql: str, key_cols: str, number_by: str, prefix: str, extra_filter: str = "") -> str:
    return f"""
WITH s AS (SELECT DISTINCT {key_cols}, assortment FROM ({sets_sql})
           WHERE assortment IS NOT NULL AND product_type IS NOT NULL AND season IS NOT NULL {extra_filter}),
n AS (SELECT *, row_number() OVER (PARTITION BY {number_by} ORDER BY assortment) AS unique_id,
             {prefix} AS prefix FROM s)
SELECT *, prefix || '_' || unique_id AS label FROM n
"""


ASSORTMENT_IDS_PRODUCT_SQL = _ids_sql(
    WEEKLY_ASSORTMENT_PRODUCT_SQL, "div_no, product_type, season, season_age",
    "div_no, product_type, season, season_age",
    "'prd_' || div_no || '_' || product_type || '_' || season || '_' || season_age")
ASSORTMENT_IDS_CLASS_SQL = _ids_sql(
    WEEKLY_ASSORTMENT_CLASS_SQL, "div_no, class_key, product_type, season, season_age",
    "class_key, product_type, season, season_age",
    "'cls_' || class_key || '_' || product_type || '_' || season || '_' || season_age")
ASSORTMENT_IDS_LINE_SQL = _ids_sql(
    WEEKLY_ASSORTMENT_LINE_SQL, "div_no, line_key, product_type, season, season_age",
    "line_key, product_type, season, season_age",
    "'ln_' || line_key || '_' || product_type || '_' || season || '_' || season_age")
ASSORTMENT_IDS_IMA_SQL = _ids_sql(
    WEEKLY_ASSORTMENT_IMA_SQL, "div_no, ima_type, product_type, season, season_age",
    "div_no, ima_type, product_type, season, season_age",
    "'ima_' || ima_type || '_' || product_type || '_' || season || '_' || season_age", "AND ima_type IS NOT NULL")

LABEL_ASSORTMENTS_SQL = f"""
SELECT 'prod' AS level, s.store, s.wk, s.div_no, CAST(NULL AS VARCHAR) AS level_key, s.product_type, s.season,
       s.season_age, i.label
FROM ({WEEKLY_ASSORTMENT_PRODUCT_SQL}) s JOIN ({ASSORTMENT_IDS_PRODUCT_SQL}) i
  ON i.div_no = s.div_no AND i.product_type = s.product_type AND i.season = s.season
 AND i.season_age = s.season_age AND i.assortment = s.assortment
UNION ALL
SELECT 'cls', s.store, s.wk, s.div_no, s.class_key, s.product_type, s.season, s.season_age, i.label
FROM ({WEEKLY_ASSORTMENT_CLASS_SQL}) s JOIN ({ASSORTMENT_IDS_CLASS_SQL}) i
  ON i.div_no = s.div_no AND i.class_key = s.class_key AND i.product_type = s.product_type AND i.season = s.season
 AND i.season_age = s.season_age AND i.assortment = s.assortment
UNION ALL
SELECT 'line', s.store, s.wk, s.div_no, s.line_key, s.product_type, s.season, s.season_age, i.label
FROM ({WEEKLY_ASSORTMENT_LINE_SQL}) s JOIN ({ASSORTMENT_IDS_LINE_SQL}) i
  ON i.div_no = s.div_no AND i.line_key = s.line_key AND i.product_type = s.product_type AND i.season = s.season
 AND i.season_age = s.season_age AND i.assortment = s.assortment
UNION ALL
SELECT 'ima', s.store, s.wk, s.div_no, s.ima_type, s.product_type, s.season, s.season_age, i.label
FROM ({WEEKLY_ASSORTMENT_IMA_SQL}) s JOIN ({ASSORTMENT_IDS_IMA_SQL}) i
  ON i.div_no = s.div_no AND i.ima_type = s.ima_type AND i.product_type = s.product_type AND i.season = s.season
 AND i.season_age = s.season_age AND i.assortment = s.assortment
"""

_MS, _MY, _MA = season_sql("p.season_code", "t.wk // 100")

MEMBER_WEEK_SALES_SQL = f"""
SELECT t.member_id, t.wk, t.store, t.ringing_store, t.tran_type, t.sold_status, t.div_no, p.ln_no, p.cls_no,
       t.sku_id, t.product_id, p.season_code, t.div_no || '-' || t.product_id || '-' || p.season_code AS product_token,
       {_MS} AS season, {_MA} AS season_age,
       sum(t.net_amt) AS net_amt, sum(t.gross_amt) AS gross_amt, sum(t.margin_amt) AS margin_amt,
       sum(t.earn_amt) AS earn_amt, sum(t.burn_amt) AS burn_amt, sum(t.qty) AS qty
FROM transactions t LEFT JOIN products p ON p.product_id = t.product_id
WHERE t.tran_date > DATE '2017-01-01' AND t.wk > 201700 AND t.member_id IS NOT NULL
  AND t.format IN ('A', 'B', 'C', 'D', 'M') AND t.banner = 'S' AND t.tran_type = 'S' AND t.div_no NOT IN (0, 79)
  AND t.div_no IN (SELECT div_no FROM ({INVENTORY_POSITIONS_SQL}))
GROUP BY ALL
"""

PRODUCT_TAXONOMY_SQL = """
SELECT product_id, product_type, ima_type, div_no || '_' || ln_no || '_' || cls_no AS class_key,
       div_no || '_' || ln_no AS line_key
FROM product_attributes
"""

CHOICE_DATASET_SQL = f"""
WITH m AS ({MEMBER_WEEK_SALES_SQL}), tax AS ({PRODUCT_TAXONOMY_SQL}), lab AS ({LABEL_ASSORTMENTS_SQL})
SELECT m.member_id, m.wk, m.store, m.ringing_store, m.tran_type, m.sold_status, m.div_no, m.ln_no, m.cls_no,
       m.sku_id, m.product_id, m.season_code, m.product_token, m.season_age, m.season, tax.product_type,
       m.net_amt, m.gross_amt, m.margin_amt, m.earn_amt, m.burn_amt, m.qty,
       lp.label AS assortment_id_prod, ll.label AS assortment_id_line, lc.label AS assortment_id_cls,
       li.label AS assortment_id_imaprod, '_ALL_' AS assortment_id_na
FROM m JOIN tax ON tax.product_id = m.product_id
JOIN lab lp ON lp.level = 'prod' AND lp.store = m.store AND lp.wk = m.wk AND lp.div_no = m.div_no
  AND lp.product_type = tax.product_type AND lp.season = m.season AND lp.season_age = m.season_age
JOIN lab lc ON lc.level = 'cls' AND lc.store = m.store AND lc.wk = m.wk AND lc.div_no = m.div_no
  AND lc.product_type = tax.product_type AND lc.season = m.season AND lc.season_age = m.season_age
  AND lc.level_key = tax.class_key
JOIN lab ll ON ll.level = 'line' AND ll.store = m.store AND ll.wk = m.wk AND ll.div_no = m.div_no
  AND ll.product_type = tax.product_type AND ll.season = m.season AND ll.season_age = m.season_age
  AND ll.level_key = tax.line_key
JOIN lab li ON li.level = 'ima' AND li.store = m.store AND li.wk = m.wk AND li.div_no = m.div_no
  AND li.product_type = tax.product_type AND li.season = m.season AND li.season_age = m.season_age
  AND li.level_key = tax.ima_type
"""

CHOICE_SHARES_SQL = f"""
WITH sets AS (SELECT * FROM ({LABEL_ASSORTMENTS_SQL}) WHERE level = 'prod'),
weeks AS (SELECT div_no, product_type, season, season_age, label, count(*) AS store_weeks FROM sets GROUP BY ALL),
offer AS (
  SELECT DISTINCT s.div_no, s.product_type, s.season, s.season_age, s.label, o.product_token
  FROM sets s JOIN ({OFFERED_PRODUCTS_SQL}) o USING (store, wk, div_no, product_type, season, season_age)
  WHERE o.product_token IS NOT NULL),
bought AS (
  SELECT div_no, product_type, season, season_age, assortment_id_prod AS label, product_token, sum(qty) AS units,
         count(DISTINCT member_id) AS buyers
  FROM ({CHOICE_DATASET_SQL}) GROUP BY ALL)
SELECT div_no, product_type, season, season_age, label, product_token, store_weeks,
       CAST(coalesce(units, 0) AS BIGINT) AS units, coalesce(buyers, 0) AS buyers,
       coalesce(units, 0) / nullif(sum(coalesce(units, 0)) OVER (PARTITION BY div_no, product_type, season, season_age, label), 0)
         AS share
FROM offer JOIN weeks USING (div_no, product_type, season, season_age, label)
LEFT JOIN bought USING (div_no, product_type, season, season_age, label, product_token)
"""
