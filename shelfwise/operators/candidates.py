"""Candidate products for every store.

Two kinds of rows come out of this stage, for all stores at once:

* ``new``: products the store never stocked that its look-alike shoppers buy at other stores, carried with the
  best peer store's regular sales so demand can be scaled to the store;
* ``existing``: products the store already sells, with sell-through and realised price.

Scale notes. Till lines are the only large input. Every operator that reads them filters on line columns,
aggregates to (member|store) x product first - a map-side partial aggregate - and joins the catalogue only
afterwards. Per-store aggregates are bounded by the fixed ``stores`` table and are the only sides broadcast
explicitly; everything else is left to AQE, which broadcasts from measured sizes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, PlanConfig
from shelfwise.functions.calendar import sku_to_product
from shelfwise.operators.sales import product_predicate

HIERARCHY = ("soar_no", "div_no", "div_name", "ln_no", "ln_desc", "cls_no", "cls_desc")

LOOKALIKE_COLUMNS = (
    "store_a", "num_sim_mem", "soar_no", "div_no", "div_name", "ln_no", "ln_desc", "cls_no", "cls_desc",
    "product_id", "product_desc", "store_pool", "num_mem", "units",
)

STORE_PRODUCT_COLUMNS = (
    "store_a", "store", "soar_no", "div_no", "div_name", "ln_no", "ln_desc", "cls_no", "cls_desc", "product_id",
    "item_no", "product_desc", "list_price", "cost", "units", "cluster_max", "type", "sell_thru", "otd_amt",
    "otd_pc", "sim_mem_cnt", "max_sim_mem_cnt", "peer_div_units", "store_div_units",
)

# number of salt buckets used to spread one store's member ranking over several tasks
RANK_SALT_BUCKETS = 32


def _catalogue(products: DataFrame, profile: str, cfg: PlanConfig) -> DataFrame:
    pred = product_predicate(profile, cfg)
    return products if pred is None else products.filter(pred)


def top_members(store_members: DataFrame, k: int = DEFAULT.top_members) -> DataFrame:
    """Each store's top ``k`` members by units (ties by member id), ranked 1..k.

    Exact two-phase top-k: members are first ranked within (store, salt bucket) and cut at ``k``, so a store
    holding a third of all members is sorted by many tasks; the global top ``k`` of a store is always inside
    the union of its buckets' top ``k``, so the second ranking over at most ``k x buckets`` rows per store is
    exact.
    """
    order = [F.col("units").desc(), F.col("member_id").asc()]
    salted = store_members.withColumn("_salt", F.pmod(F.xxhash64("member_id"), F.lit(RANK_SALT_BUCKETS)))
    local = (
        salted.withColumn("_r", F.row_number().over(Window.partitionBy("store", "_salt").orderBy(*order)))
        .filter(F.col("_r") <= k)
    )
    ranked = local.withColumn("mem_rank", F.row_number().over(Window.partitionBy("store").orderBy(*order)))
    return ranked.filter(F.col("mem_rank") <= k).select(
        "store", "member_id", "units", F.col("mem_rank").cast("long")
    )


def nearest_members(similar_members: DataFrame, top: DataFrame, k: int = DEFAULT.nearest_members) -> DataFrame:
    """Each top member's ``k`` closest neighbours, joined to the top lists by member only.

    ``store_a`` is the store of the similarity row and ``store_b`` the store where the member ranks, so a
    member who is top at ``m`` stores keeps about ``k/m`` neighbours per store. Ranking is by distance (NULL
    last), then neighbour, then ``store_b``; the per-group limit below 1000 lets Spark cut each group before
    the shuffle (WindowGroupLimit).
    """
    # A joined row's rank is driven by its similarity row first (distance, then neighbour), so only each
    # (store, member)'s own k best similarity rows can reach the final top k; cutting them before the fan-out
    # over the member's top stores is exact and bounds the join at k rows per member and store.
    members = top.select("member_id").distinct()
    sim_order = Window.partitionBy("store", "member_id").orderBy(
        F.col("distance").asc_nulls_last(), F.col("neighbour_id").asc()
    )
    near = (
        similar_members.join(members, "member_id", "left_semi")
        .withColumn("_sr", F.row_number().over(sim_order))
        .filter(F.col("_sr") <= k)
    )
    # Likewise, within one similarity row the pairs run in store_b order, so only a member's k lowest top
    # stores can appear: the fan-out is bounded by k stores per member however many stores rank it.
    tops = top.select("member_id", F.col("store").alias("store_b")).withColumn(
        "_br", F.row_number().over(Window.partitionBy("member_id").orderBy("store_b"))
    ).filter(F.col("_br") <= k).drop("_br")
    joined = near.join(tops, "member_id", "inner").select(
        F.col("store").alias("store_a"), "member_id", "neighbour_id", "distance", "store_b"
    )
    w = Window.partitionBy("store_a", "member_id").orderBy(
        F.col("distance").asc_nulls_last(), F.col("neighbour_id").asc(), F.col("store_b").asc()
    )
    return (
        joined.withColumn("rnk", F.row_number().over(w).cast("long"))
        .filter(F.col("rnk") <= k)
    )


def lookalike_pool(nearest: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct (store_a, neighbour, store_b) with store_b's description and the pool size per store_a."""
    pool = nearest.select("store_a", "neighbour_id", "store_b").distinct()
    desc = stores.select(F.col("store").alias("store_b"), "store_desc")
    pool = pool.join(F.broadcast(desc), "store_b", "left")
    # one row per planned store: bounded by the fixed stores table, so broadcasting it back is safe
    sizes = pool.groupBy("store_a").agg(F.count(F.lit(1)).alias("num_sim_mem"))
    return pool.join(F.broadcast(sizes), "store_a").select(
        "store_a", "neighbour_id", "store_b", "store_desc", "num_sim_mem"
    )


# what the lines of each candidate profile need beside the common window, banner, type and division
PROFILE_TESTS = {
    "lookalike": ("shop_format", "member"),
    "own": ("shop_format", "member", "not_fulfilment"),
    "regular": ("not_fulfilment", "regular_status"),
    "existing": ("shop_format", "not_fulfilment", "regular_status"),
}


def profile_totals(transactions: DataFrame, profile: str, keys, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Sums of qty (and qty x realised price) per ``keys`` over the till lines of one profile.

    Each profile scans the till table for itself: the scan reads few columns, and sums per output key shrink the lines
    before they are shuffled, which a total shared by all profiles would not.
    """
    tests = {
        "shop_format": F.col("format").isin(*cfg.shop_formats),
        "member": F.col("member_id").isNotNull(),
        "not_fulfilment": (F.col("store") != cfg.fulfilment_store) & (F.col("ringing_store") != cfg.fulfilment_store),
        "regular_status": F.col("sold_status").isin(*cfg.regular_statuses),
    }
    cond = (F.col("tran_date") > F.lit(cfg.candidate_after)) & (F.col("tran_date") < F.lit(cfg.candidate_before))
    cond &= (F.col("banner") == "S") & (F.col("tran_type") == "S") & ~F.col("div_no").isin(*cfg.non_merch_divisions)
    for name in PROFILE_TESTS[profile]:
        cond &= tests[name]
    return transactions.filter(cond).groupBy(*keys).agg(
        F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("otd_amt")).alias("qty_otd"))


def member_product_units(transactions: DataFrame, profile: str, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Units per member, selling store and product for lines of a profile (line predicate only)."""
    return profile_totals(transactions, profile, ["member_id", "store", "product_id"], cfg).drop("qty_otd")


# store ids that are numbered together; most chains fit in one range
STORE_RANGE = 10_000


def _store_bits(transactions: DataFrame) -> DataFrame:
    """Each selling store's own bit of a 64-bit word, so that a set of stores is one number a word."""
    part = F.floor(F.col("store") / STORE_RANGE)
    at = F.row_number().over(Window.partitionBy(part).orderBy("store")) - 1
    return transactions.select("store").distinct().withColumn("_at", at).select(
        "store", (part * STORE_RANGE + F.floor(F.col("_at") / 64)).alias("_word"), F.expr("shiftleft(1L, _at % 64)").alias("_bit"))


def _lookalike_lines(pool: DataFrame, transactions: DataFrame, products: DataFrame, cfg: PlanConfig) -> DataFrame:
    """Units per (store_a, product, neighbour, selling store) that look-alikes bought at other stores.

    A line reached through ``m`` pool rows counts ``m`` times, so the pool is first collapsed to
    (store_a, neighbour, m) and purchases are multiplied by ``m``: the join then emits one row per distinct
    look-alike and purchase instead of one per pool path. Purchases are aggregated to member x store x product
    before the join. ``_counts`` marks one row per (store_a, product, neighbour), so that buyers can be counted without
    keeping them apart.
    """
    bought = member_product_units(transactions, "lookalike", cfg)
    cat = _catalogue(products, "lookalike", cfg).select("product_id")
    # one shuffle by member serves the totals per member as well as the join
    bought = bought.join(cat, "product_id", "left_semi").withColumnRenamed("member_id", "neighbour_id").repartition("neighbour_id")
    same = Window.partitionBy("neighbour_id", "product_id")
    bought = bought.withColumns({"_first": F.min("store").over(same), "_last": F.max("store").over(same)})
    paths = pool.repartition("neighbour_id").groupBy("store_a", "neighbour_id").agg(
        F.count(F.lit(1)).alias("_paths"), F.max("num_sim_mem").alias("num_sim_mem")
    )
    lines = paths.join(bought, "neighbour_id", "inner").filter(F.col("store") != F.col("store_a"))
    # the lowest selling store other than store_a, or the highest if the lowest is store_a itself
    counted = F.when(F.col("_first") != F.col("store_a"), F.col("_first")).otherwise(F.col("_last"))
    return lines.withColumn("_counts", F.col("store") == counted)


def _lookalike_totals(lines: DataFrame, transactions: DataFrame, products: DataFrame, buyers, all_buyers) -> DataFrame:
    """One row per (store_a, product) with positive units; the set of selling stores is bounded by the stores table.

    The join makes many more rows than it reads, so they are summed into numbers of fixed width: Spark then keeps one
    small row per product and store in memory, where collected sets would have every joined row sorted and spilled.
    ``buyers`` is taken over the lines and ``all_buyers`` over its results (``num_mem``).
    """
    bits = _store_bits(transactions)
    agg = lines.join(F.broadcast(bits), "store").groupBy("store_a", "product_id", "_word").agg(
        F.max("num_sim_mem").alias("num_sim_mem"), F.bit_or("_bit").alias("_set"), buyers.alias("num_mem"),
        F.sum(F.col("qty") * F.col("_paths")).alias("units"),
    )
    words = bits.groupBy("_word").agg(F.collect_list(F.struct("store", "_bit")).alias("_stores"))
    sold_at = F.filter("_stores", lambda s: s["_bit"].bitwiseAND(F.col("_set")) != 0)["store"]
    agg = agg.join(F.broadcast(words), "_word").withColumn("_sold_at", sold_at).groupBy("store_a", "product_id").agg(
        F.max("num_sim_mem").alias("num_sim_mem"), F.array_sort(F.flatten(F.collect_list("_sold_at"))).alias("_stores"),
        all_buyers.alias("num_mem"), F.sum("units").alias("units"),
    ).filter(F.col("units") > 0)
    agg = agg.withColumn("store_pool", F.array_join(F.col("_stores").cast("array<string>"), ","))
    hier = products.select("product_id", *HIERARCHY, "product_desc")
    return agg.join(hier, "product_id", "inner").select(*LOOKALIKE_COLUMNS)


def lookalike_purchases(pool: DataFrame, transactions: DataFrame, products: DataFrame,
                        cfg: PlanConfig = DEFAULT) -> DataFrame:
    """What each store's look-alike shoppers bought at *other* stores, per product: the selling stores in
    numeric order, the distinct buying neighbours and the units (a line reached through two pool rows counts
    twice), kept when units are positive.
    """
    lines = _lookalike_lines(pool, transactions, products, cfg)
    return _lookalike_totals(lines, transactions, products, F.count_if("_counts"), F.sum("num_mem"))


def lookalike_purchases_approx(pool: DataFrame, transactions: DataFrame, products: DataFrame,
                               cfg: PlanConfig = DEFAULT, lg_k: int = 14) -> DataFrame:
    """``lookalike_purchases`` with the distinct buyer count estimated by a mergeable HLL sketch.

    The DataSketches HLL keeps exact coupon lists while a group is small, so small counts come out exact;
    ``lg_k=14`` gives a relative standard error below 1% for large ones. Sketches are built before the shuffle and
    merged after it, so rows are never grouped by buyer.
    """
    lines = _lookalike_lines(pool, transactions, products, cfg)
    return _lookalike_totals(lines, transactions, products, F.hll_sketch_agg("neighbour_id", lg_k),
                             F.hll_sketch_estimate(F.hll_union_agg("num_mem")).cast("long"))


def store_purchases(transactions: DataFrame, products: DataFrame, lookalike: DataFrame,
                    cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Products the planned stores' own members bought there (own profile), units > 0."""
    planned = lookalike.select(F.col("store_a").alias("store")).distinct()
    # planned stores are bounded by the stores table
    agg = profile_totals(transactions, "own", ["store", "product_id"], cfg).join(
        F.broadcast(planned), "store", "left_semi").select("store", "product_id", F.col("qty").alias("units"))
    cat = _catalogue(products, "own", cfg).select("product_id", *HIERARCHY, "product_desc")
    return agg.join(cat, "product_id", "inner").filter(F.col("units") > 0).select(
        "store", *HIERARCHY, "product_id", "product_desc", "units"
    )


def assortment_gaps(lookalike: DataFrame, own: DataFrame) -> DataFrame:
    """Look-alike purchases of products the store's own members did not buy there."""
    sold = own.select(F.col("store").alias("store_a"), "product_id")
    return lookalike.join(sold, ["store_a", "product_id"], "left_anti").select(*LOOKALIKE_COLUMNS)


def _stock_buckets(units="units"):
    h = F.col("inv_type") == "H"
    sub = F.col("inv_subtype")
    u = F.col(units)
    zero = F.lit(0).cast("long")
    return [
        F.sum(F.when(h & sub.isNotNull() & ~sub.isin("R", "D", "N"), u).otherwise(zero)).alias("on_hand"),
        F.sum(F.when(h & sub.isin("D", "N"), u).otherwise(zero)).alias("damaged"),
        F.sum(F.when(F.col("inv_type") == "I", u).otherwise(zero)).alias("in_transit"),
        F.sum(F.when(F.col("inv_type") == "O", u).otherwise(zero)).alias("on_order"),
    ]


def product_inventory(inventory: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Weekly stock buckets per product and store for the stock window, from positive quantities only."""
    rows = inventory.filter(
        F.col("wk_end").between(F.lit(cfg.stock_from), F.lit(cfg.stock_to)) & (F.col("units") > 0)
    ).withColumn("product_id", sku_to_product("sku_id"))
    return rows.groupBy("product_id", "store", "wk", "wk_end").agg(*_stock_buckets())


def product_receipts(receipts: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Units received per product and store in the stock window; identical receipt rows count once."""
    # one shuffle: partitioning by (product, store) serves both the de-duplication and the sum
    rows = receipts.filter(F.col("day").between(F.lit(cfg.stock_from), F.lit(cfg.stock_to))).withColumn(
        "product_id", sku_to_product("sku_id")
    )
    rows = rows.repartition("product_id", "store").distinct()
    return rows.groupBy("product_id", "store").agg(F.sum("units").alias("receipt_units"))


def never_stocked(gaps: DataFrame, receipts_by_product: DataFrame, stock: DataFrame,
                  limit: int = DEFAULT.stock_limit) -> DataFrame:
    """Gaps the store never received (not even a zero total) and whose peak on hand stayed below ``limit``."""
    received = receipts_by_product.select(F.col("store").alias("store_a"), "product_id")
    peak = stock.groupBy(F.col("store").alias("store_a"), "product_id").agg(F.max("on_hand").alias("_peak"))
    out = (
        gaps.join(received, ["store_a", "product_id"], "left_anti")
        .join(peak, ["store_a", "product_id"], "left")
        .filter(F.coalesce(F.col("_peak"), F.lit(0)) < limit)
    )
    return out.select(*LOOKALIKE_COLUMNS)


def regular_sales(transactions: DataFrame, products: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Regular and promotional units per store and product in the candidate window, units > 0."""
    agg = profile_totals(transactions, "regular", ["store", "product_id"], cfg).select(
        "store", "product_id", F.col("qty").alias("units"))
    cat = _catalogue(products, "regular", cfg).select(
        "product_id", *HIERARCHY, "product_desc", "item_no", "list_price", "cost"
    )
    return agg.join(cat, "product_id", "inner").filter(F.col("units") > 0).select(
        "store", *HIERARCHY, "product_id", "product_desc", "item_no", "list_price", "cost", "units"
    )


def peer_candidate_sales(similar_stores: DataFrame, lookalike: DataFrame, regular: DataFrame,
                         never: DataFrame) -> DataFrame:
    """Each peer's regular sales of the products its planned store never stocked.

    The never-stocked (store_a, product) pairs are fanned out over the peers first and then matched to the
    peers' sales, so sales rows are only touched for products that are candidates somewhere. Repeated peer
    rows give repeated rows.
    """
    planned = lookalike.select("store_a").distinct()
    peers = similar_stores.join(F.broadcast(planned), "store_a", "left_semi")
    wanted = never.select("store_a", "product_id").distinct()
    # peers come from the fixed similar_stores table
    pairs = wanted.join(F.broadcast(peers), "store_a", "inner")
    sales = regular.withColumnRenamed("store", "store_b")
    out = pairs.join(sales, ["store_b", "product_id"], "inner")
    return out.select(
        "store_a", F.col("store_b").alias("store"), *HIERARCHY, "product_id", "product_desc", "item_no",
        "list_price", "cost", "units", "sim_mem_cnt",
    )


def peer_maxima(peer_sales: DataFrame) -> DataFrame:
    """Adds the best peer units per (store_a, product) and the highest peer similarity count per store_a."""
    best = peer_sales.groupBy("store_a", "product_id").agg(F.max("units").alias("cluster_max"))
    top_sim = peer_sales.groupBy("store_a").agg(F.max("sim_mem_cnt").alias("max_sim_mem_cnt"))
    return peer_sales.join(best, ["store_a", "product_id"]).join(F.broadcast(top_sim), "store_a").select(
        *peer_sales.columns, "cluster_max", "max_sim_mem_cnt")


def division_units(regular: DataFrame) -> DataFrame:
    """Regular-sale unit volume per store, business unit and division."""
    return regular.groupBy("store", "soar_no", "div_no").agg(F.sum("units").alias("div_units"))


def new_candidates(maxima: DataFrame, div_units: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """The best peer's row for each never-stocked product (all tying peers), typed ``new``."""
    lo, hi = cfg.soar_range
    best = maxima.filter((F.col("units") == F.col("cluster_max")) & F.col("soar_no").between(lo, hi))
    peer_units = div_units.select("store", "soar_no", "div_no", F.col("div_units").alias("peer_div_units"))
    own_units = div_units.select(F.col("store").alias("store_a"), "soar_no", "div_no",
                                 F.col("div_units").alias("store_div_units"))
    out = best.join(peer_units, ["store", "soar_no", "div_no"], "left").join(
        own_units, ["store_a", "soar_no", "div_no"], "left"
    )
    null_d = F.lit(None).cast("double")
    return out.select(
        "store_a", "store", "soar_no", "div_no", "div_name", "ln_no", "ln_desc", "cls_no", "cls_desc",
        "product_id", "item_no", "product_desc", "list_price", "cost", "units", "cluster_max",
        F.lit("new").alias("type"), null_d.alias("sell_thru"), null_d.alias("otd_amt"), null_d.alias("otd_pc"),
        "sim_mem_cnt", "max_sim_mem_cnt", "peer_div_units", "store_div_units",
    )


def latest_on_hand(stock: DataFrame) -> DataFrame:
    """On hand per store and product in the latest week of the positive-stock view."""
    return stock.groupBy("store", "product_id").agg(
        F.max("wk").alias("wk"),
        F.max_by("on_hand", F.struct("wk", "wk_end")).alias("on_hand"),
    )


def existing_products(transactions: DataFrame, products: DataFrame, on_hand: DataFrame,
                      cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Products each store already sells (existing profile), with sell-through and realised price."""
    agg = profile_totals(transactions, "existing", ["store", "product_id"], cfg).select(
        "store", "product_id", F.col("qty").alias("units"), F.col("qty_otd").alias("_qty_otd"))
    cat = _catalogue(products, "existing", cfg).select(
        "product_id", *HIERARCHY, "item_no", "product_desc", "list_price", "cost"
    )
    stock = on_hand.select("store", "product_id", F.col("on_hand").alias("_on_hand"))
    out = agg.join(cat, "product_id", "inner").filter(F.col("units") > 0).join(
        stock, ["store", "product_id"], "left"
    )
    otd = F.try_divide(F.col("_qty_otd"), F.col("units").cast("double"))
    null_l = F.lit(None).cast("long")
    return out.select(
        F.col("store").alias("store_a"), "store", "soar_no", "div_no", "div_name", "ln_no", "ln_desc", "cls_no",
        "cls_desc", "product_id", "item_no", "product_desc", "list_price", "cost", "units",
        F.lit(0).cast("long").alias("cluster_max"), F.lit("existing").alias("type"),
        F.try_divide(F.col("units").cast("double"), (F.col("units") + F.col("_on_hand")).cast("double"))
        .alias("sell_thru"),
        otd.alias("otd_amt"),
        F.try_divide(otd, F.col("list_price")).alias("otd_pc"),
        null_l.alias("sim_mem_cnt"), null_l.alias("max_sim_mem_cnt"), null_l.alias("peer_div_units"),
        null_l.alias("store_div_units"),
    )


def store_products(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Bag union of new and existing rows in the stage's column order; nothing is deduplicated."""
    return new.select(*STORE_PRODUCT_COLUMNS).unionByName(existing.select(*STORE_PRODUCT_COLUMNS))


class CandidateStage:
    """All candidate operators wired over one set of inputs; each attribute is a lazy DataFrame."""

    def __init__(self, tables, cfg: PlanConfig = DEFAULT, top_k: int | None = None,
                 nearest_k: int | None = None, stages=None):
        self.t = tables
        self.cfg = cfg
        self.stages = stages
        self.top_k = cfg.top_members if top_k is None else top_k
        self.nearest_k = cfg.nearest_members if nearest_k is None else nearest_k

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        builder = getattr(type(self), "_build_" + name, None)
        if builder is None:
            raise AttributeError(name)
        value = builder(self)
        if self.stages is not None and name in self.SAVED:
            value = self.stages.save("candidates_" + name, value)
        self.__dict__[name] = value
        return value

    # stages read by several later operators
    SAVED = ("lookalike_pool", "lookalike_purchases", "never_stocked", "regular_sales", "existing_products",
             "store_products")

    def _build_top_members(self):
        return top_members(self.t.store_members, self.top_k)

    def _build_nearest_members(self):
        return nearest_members(self.t.similar_members, self.top_members, self.nearest_k)

    def _build_lookalike_pool(self):
        return lookalike_pool(self.nearest_members, self.t.stores)

    def _build_lookalike_purchases(self):
        return lookalike_purchases(self.lookalike_pool, self.t.transactions, self.t.products, self.cfg)

    def _build_lookalike_purchases_approx(self):
        return lookalike_purchases_approx(self.lookalike_pool, self.t.transactions, self.t.products, self.cfg)

    def _build_store_purchases(self):
        return store_purchases(self.t.transactions, self.t.products, self.lookalike_purchases, self.cfg)

    def _build_assortment_gaps(self):
        return assortment_gaps(self.lookalike_purchases, self.store_purchases)

    def _build_product_inventory(self):
        return product_inventory(self.t.inventory, self.cfg)

    def _build_product_receipts(self):
        return product_receipts(self.t.receipts, self.cfg)

    def _build_never_stocked(self):
        return never_stocked(self.assortment_gaps, self.product_receipts, self.product_inventory,
                             self.cfg.stock_limit)

    def _build_regular_sales(self):
        return regular_sales(self.t.transactions, self.t.products, self.cfg)

    def _build_peer_candidate_sales(self):
        return peer_candidate_sales(self.t.similar_stores, self.lookalike_purchases, self.regular_sales,
                                    self.never_stocked)

    def _build_peer_maxima(self):
        return peer_maxima(self.peer_candidate_sales)

    def _build_division_units(self):
        return division_units(self.regular_sales)

    def _build_new_candidates(self):
        return new_candidates(self.peer_maxima, self.division_units, self.cfg)

    def _build_latest_on_hand(self):
        return latest_on_hand(self.product_inventory)

    def _build_existing_products(self):
        return existing_products(self.t.transactions, self.t.products, self.latest_on_hand, self.cfg)

    def _build_store_products(self):
        return store_products(self.new_candidates, self.existing_products)


# ---------------------------------------------------------------- reference SQL (DuckDB), one view per input table
# Each statement restates one operator's result independently of the DataFrame code; tests compare the two.

CANDIDATE_WINDOW_SQL = "t.tran_date > DATE '2017-04-30' AND t.tran_date < DATE '2017-12-31'"
COMMON_LINE_SQL = "t.banner = 'S' AND t.tran_type = 'S' AND t.div_no NOT IN (0, 79)"

TOP_MEMBERS_SQL = """
SELECT store, member_id, units, mem_rank FROM (
  SELECT store, member_id, units,
         row_number() OVER (PARTITION BY store ORDER BY units DESC, member_id) AS mem_rank
  FROM store_members)
WHERE mem_rank <= 15000
"""

NEAREST_MEMBERS_SQL = f"""
WITH top AS ({TOP_MEMBERS_SQL}),
j AS (SELECT s.store AS store_a, s.member_id, s.neighbour_id, s.distance, t.store AS store_b
      FROM similar_members s JOIN top t ON s.member_id = t.member_id)
SELECT store_a, member_id, neighbour_id, distance, store_b, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY store_a, member_id
                               ORDER BY distance ASC NULLS LAST, neighbour_id, store_b) AS rnk FROM j)
WHERE rnk <= 10
"""

LOOKALIKE_POOL_SQL = f"""
WITH nearest AS ({NEAREST_MEMBERS_SQL}),
d AS (SELECT DISTINCT store_a, neighbour_id, store_b FROM nearest)
SELECT d.store_a, d.neighbour_id, d.store_b, s.store_desc,
       count(*) OVER (PARTITION BY d.store_a) AS num_sim_mem
FROM d LEFT JOIN stores s ON s.store = d.store_b
"""

LOOKALIKE_PURCHASES_SQL = f"""
WITH pool AS ({LOOKALIKE_POOL_SQL})
SELECT pool.store_a, max(pool.num_sim_mem) AS num_sim_mem, p.soar_no, p.div_no, p.div_name, p.ln_no, p.ln_desc,
       p.cls_no, p.cls_desc, t.product_id, p.product_desc,
       array_to_string(list_sort(list_distinct(list(t.store))), ',') AS store_pool,
       count(DISTINCT pool.neighbour_id) AS num_mem, sum(t.qty) AS units
FROM pool JOIN transactions t ON t.member_id = pool.neighbour_id
JOIN products p ON p.product_id = t.product_id
WHERE {CANDIDATE_WINDOW_SQL} AND t.format IN ('A', 'B', 'C', 'D', 'M') AND {COMMON_LINE_SQL}
  AND p.soar_no BETWEEN 101 AND 105 AND p.season_code IN ('H7', 'F7') AND t.store <> pool.store_a
GROUP BY pool.store_a, p.soar_no, p.div_no, p.div_name, p.ln_no, p.ln_desc, p.cls_no, p.cls_desc, t.product_id,
         p.product_desc
HAVING sum(t.qty) > 0
"""

STORE_PURCHASES_SQL = f"""
WITH lk AS ({LOOKALIKE_PURCHASES_SQL})
SELECT t.store, p.soar_no, p.div_no, p.div_name, p.ln_no, p.ln_desc, p.cls_no, p.cls_desc, t.product_id,
       p.product_desc, sum(t.qty) AS units
FROM transactions t JOIN products p ON p.product_id = t.product_id
WHERE {CANDIDATE_WINDOW_SQL} AND t.format IN ('A', 'B', 'C', 'D', 'M') AND t.member_id IS NOT NULL
  AND {COMMON_LINE_SQL} AND t.store <> 9300 AND t.ringing_store <> 9300
  AND p.soar_no BETWEEN 101 AND 105 AND p.season_code IN ('H7', 'F7')
  AND t.store IN (SELECT store_a FROM lk)
GROUP BY t.store, p.soar_no, p.div_no, p.div_name, p.ln_no, p.ln_desc, p.cls_no, p.cls_desc, t.product_id,
         p.product_desc
HAVING sum(t.qty) > 0
"""

ASSORTMENT_GAPS_SQL = f"""
WITH lk AS ({LOOKALIKE_PURCHASES_SQL}), own AS ({STORE_PURCHASES_SQL})
SELECT lk.* FROM lk
WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.store = lk.store_a AND own.product_id = lk.product_id)
"""

PRODUCT_INVENTORY_SQL = """
SELECT sku_id // 1000 AS product_id, store, wk, wk_end,
  sum(CASE WHEN inv_type = 'H' AND inv_subtype IS NOT NULL AND inv_subtype NOT IN ('R', 'D', 'N') THEN units ELSE 0 END)
    AS on_hand,
  sum(CASE WHEN inv_type = 'H' AND inv_subtype IN ('D', 'N') THEN units ELSE 0 END) AS damaged,
  sum(CASE WHEN inv_type = 'I' THEN units ELSE 0 END) AS in_transit,
  sum(CASE WHEN inv_type = 'O' THEN units ELSE 0 END) AS on_order
FROM inventory
WHERE wk_end BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' AND units > 0
GROUP BY 1, 2, 3, 4
"""

PRODUCT_RECEIPTS_SQL = """
SELECT sku_id // 1000 AS product_id, store, sum(units) AS receipt_units
FROM (SELECT DISTINCT * FROM receipts WHERE day BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
GROUP BY 1, 2
"""

NEVER_STOCKED_SQL = f"""
WITH gaps AS ({ASSORTMENT_GAPS_SQL}), rc AS ({PRODUCT_RECEIPTS_SQL}), inv AS ({PRODUCT_INVENTORY_SQL})
SELECT g.* FROM gaps g
WHERE NOT EXISTS (SELECT 1 FROM rc WHERE rc.product_id = g.product_id AND rc.store = g.store_a)
  AND coalesce((SELECT max(on_hand) FROM inv WHERE inv.product_id = g.product_id AND inv.store = g.store_a), 0) < 6
"""

REGULAR_SALES_SQL = f"""
SELECT t.store, p.soar_no, p.div_no, p.div_name, p.ln_no, p.ln_desc, p.cls_no, p.cls_desc, t.product_id,
       p.product_desc, p.item_no, p.list_price, p.cost, sum(t.qty) AS units
FROM transactions t JOIN products p ON p.product_id = t.product_id
WHERE {CANDIDATE_WINDOW_SQL} AND {COMMON_LINE_SQL} AND t.store <> 9300 AND t.ringing_store <> 9300
  AND p.soar_no BETWEEN 101 AND 105 AND t.sold_status IN ('R', 'P')
GROUP BY t.store, p.soar_no, p.div_no, p.div_name, p.ln_no, p.ln_desc, p.cls_no, p.cls_desc, t.product_id,
         p.product_desc, p.item_no, p.list_price, p.cost
HAVING sum(t.qty) > 0
"""

PEER_CANDIDATE_SALES_SQL = f"""
WITH lk AS ({LOOKALIKE_PURCHASES_SQL}), ns AS ({NEVER_STOCKED_SQL}), rs AS ({REGULAR_SALES_SQL})
SELECT ss.store_a, rs.store, rs.soar_no, rs.div_no, rs.div_name, rs.ln_no, rs.ln_desc, rs.cls_no, rs.cls_desc,
       rs.product_id, rs.product_desc, rs.item_no, rs.list_price, rs.cost, rs.units, ss.sim_mem_cnt
FROM similar_stores ss JOIN rs ON rs.store = ss.store_b
WHERE ss.store_a IN (SELECT store_a FROM lk)
  AND EXISTS (SELECT 1 FROM ns WHERE ns.store_a = ss.store_a AND ns.product_id = rs.product_id)
"""

PEER_MAXIMA_SQL = f"""
SELECT *, max(units) OVER (PARTITION BY store_a, product_id) AS cluster_max,
       max(sim_mem_cnt) OVER (PARTITION BY store_a) AS max_sim_mem_cnt
FROM ({PEER_CANDIDATE_SALES_SQL})
"""

DIVISION_UNITS_SQL = f"""
SELECT store, soar_no, div_no, sum(units) AS div_units FROM ({REGULAR_SALES_SQL}) GROUP BY 1, 2, 3
"""

NEW_CANDIDATES_SQL = f"""
WITH pm AS ({PEER_MAXIMA_SQL}), du AS ({DIVISION_UNITS_SQL})
SELECT pm.store_a, pm.store, pm.soar_no, pm.div_no, pm.div_name, pm.ln_no, pm.ln_desc, pm.cls_no, pm.cls_desc,
       pm.product_id, pm.item_no, pm.product_desc, pm.list_price, pm.cost, pm.units, pm.cluster_max, 'new' AS type,
       CAST(NULL AS DOUBLE) AS sell_thru, CAST(NULL AS DOUBLE) AS otd_amt, CAST(NULL AS DOUBLE) AS otd_pc,
       pm.sim_mem_cnt, pm.max_sim_mem_cnt, peer.div_units AS peer_div_units, own.div_units AS store_div_units
FROM pm
LEFT JOIN du peer ON peer.store = pm.store AND peer.soar_no = pm.soar_no AND peer.div_no = pm.div_no
LEFT JOIN du own ON own.store = pm.store_a AND own.soar_no = pm.soar_no AND own.div_no = pm.div_no
WHERE pm.units = pm.cluster_max AND pm.soar_no BETWEEN 101 AND 105
"""

LATEST_ON_HAND_SQL = f"""
SELECT store, product_id, wk, on_hand FROM (
  SELECT *, rank() OVER (PARTITION BY store, product_id ORDER BY wk DESC) AS r FROM ({PRODUCT_INVENTORY_SQL}))
WHERE r = 1
"""

EXISTING_PRODUCTS_SQL = f"""
WITH agg AS (
  SELECT t.store, t.product_id, sum(t.qty) AS units, sum(t.qty * t.otd_amt) AS qty_otd
  FROM transactions t JOIN products p ON p.product_id = t.product_id
  WHERE {CANDIDATE_WINDOW_SQL} AND t.format IN ('A', 'B', 'C', 'D', 'M') AND t.sold_status IN ('R', 'P')
    AND {COMMON_LINE_SQL} AND t.store <> 9300 AND t.ringing_store <> 9300
    AND p.soar_no BETWEEN 101 AND 105 AND p.season_code IN ('H7', 'F7') AND p.list_price > 0
  GROUP BY 1, 2 HAVING sum(t.qty) > 0),
loh AS ({LATEST_ON_HAND_SQL})
SELECT a.store AS store_a, a.store, p.soar_no, p.div_no, p.div_name, p.ln_no, p.ln_desc, p.cls_no, p.cls_desc,
       a.product_id, p.item_no, p.product_desc, p.list_price, p.cost, a.units, CAST(0 AS BIGINT) AS cluster_max,
       'existing' AS type, a.units / (a.units + loh.on_hand) AS sell_thru, a.qty_otd / a.units AS otd_amt,
       a.qty_otd / a.units / p.list_price AS otd_pc, CAST(NULL AS BIGINT) AS sim_mem_cnt,
       CAST(NULL AS BIGINT) AS max_sim_mem_cnt, CAST(NULL AS BIGINT) AS peer_div_units,
       CAST(NULL AS BIGINT) AS store_div_units
FROM agg a JOIN products p ON p.product_id = a.product_id
LEFT JOIN loh ON loh.store = a.store AND loh.product_id = a.product_id
"""

STORE_PRODUCTS_SQL = f"""
SELECT * FROM ({NEW_CANDIDATES_SQL}) UNION ALL SELECT * FROM ({EXISTING_PRODUCTS_SQL})
"""

PROFIT_POTENTIAL_TOP10_SQL = f"""
WITH ex AS ({EXISTING_PRODUCTS_SQL}),
g AS (SELECT store_a, div_no, avg(otd_pc) AS avg_otd, avg(sell_thru) AS avg_st FROM ex GROUP BY 1, 2),
s AS (SELECT ex.store_a, ex.div_no, ex.product_id,
             ex.units * (exp(2 * coalesce(ex.sell_thru, g.avg_st)) - 1)
               * (coalesce(ex.otd_amt, ex.list_price * g.avg_otd) - ex.cost) AS potential_profit
      FROM ex JOIN g ON g.store_a = ex.store_a AND g.div_no = ex.div_no)
SELECT store_a, div_no, rank, product_id, potential_profit FROM (
  SELECT *, row_number() OVER (PARTITION BY store_a, div_no ORDER BY potential_profit DESC NULLS LAST, product_id)
    AS rank FROM s)
WHERE rank <= 10
"""
