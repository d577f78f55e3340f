"""Price elasticities per job: how weekly class demand at a store's peers responds to every class's price.

Demand and prices are both summarised over the planned store's peer stores. Till lines and price events are
aggregated to store x class x week *before* the fan-out over peers (carrying sum and count for the mean price),
so the peer join multiplies small aggregates instead of lines. Prices hold as steps until the class's next
price, which makes the demand/price pairing an as-of join: an equi-join on (store_a, class) with a half-open
week range as residual, at most one interval per class and week.

Python runs once, inside ``applyInPandas`` per (job, class), for the small least-squares fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.config import DEFAULT, JOB_KEY, PlanConfig
from shelfwise.functions.calendar import calendar_week
from shelfwise.functions.keys import class_key
from shelfwise.operators import regression
from shelfwise.operators.sales import line_predicate

J = list(JOB_KEY)
CLASS = ["soar_no", "div_no", "ln_no", "cls_no"]


def peer_pairs(similar_stores: DataFrame) -> DataFrame:
    """Distinct (store_a, peer) pairs; a store is its own peer only if listed. From the fixed peer table."""
    return similar_stores.select("store_a", F.col("store_b").alias("store")).distinct()


def peer_class_sales(transactions: DataFrame, products: DataFrame, similar_stores: DataFrame,
                     cfg: PlanConfig = DEFAULT) -> DataFrame:
    """``ln`` of weekly units per class summed over each planned store's peers (elasticity profile)."""
    lo, hi = cfg.soar_range
    lines = transactions.filter(line_predicate("elasticity", cfg))
    by_product = lines.groupBy("store", "product_id", calendar_week("tran_date").alias("wk")).agg(
        F.sum("qty").alias("qty")
    )
    cat = products.filter(F.col("soar_no").between(lo, hi)).select("product_id", *CLASS)
    by_class = by_product.join(cat, "product_id", "inner").groupBy("store", *CLASS, "wk").agg(
        F.sum("qty").alias("qty")
    )
    summed = by_class.join(F.broadcast(peer_pairs(similar_stores)), "store", "inner").groupBy(
        "store_a", *CLASS, "wk"
    ).agg(F.sum("qty").alias("qty"))
    return summed.select(
        "store_a", *CLASS, class_key().alias("class_key"), "wk", F.log(F.col("qty").cast("double")).alias("log_units")
    )


def weekly_item_price(prices: DataFrame, products: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Lowest price starting in each calendar week per store and SKU; division from the price row, business
    unit, line and class from the product."""
    lo, hi = cfg.soar_range
    rows = prices.filter(F.col("start_date").between(F.lit(cfg.price_from), F.lit(cfg.price_to)))
    cat = products.filter(F.col("soar_no").between(lo, hi)).select("product_id", "soar_no", "ln_no", "cls_no")
    rows = rows.join(cat, "product_id", "inner").withColumn("price_wk", calendar_week("start_date"))
    return rows.groupBy(
        "store", "soar_no", "div_no", "ln_no", "cls_no", "item_no", "sku_no", "product_id", "price_wk"
    ).agg(F.min("price").alias("price"))


def peer_class_price(item_prices: DataFrame, similar_stores: DataFrame) -> DataFrame:
    """``ln`` of the unweighted mean of positive new prices per class and week over each store's peers."""
    by_store = item_prices.filter(F.col("price") > 0).groupBy("store", *CLASS, "price_wk").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    summed = by_store.join(F.broadcast(peer_pairs(similar_stores)), "store", "inner").groupBy(
        "store_a", *CLASS, "price_wk"
    ).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return summed.select(
        "store_a", *CLASS, class_key().alias("class_key"), "price_wk",
        F.log(F.col("_sum") / F.col("_n")).alias("log_price"),
    )


def price_intervals(class_prices: DataFrame, open_end: int = 999999) -> DataFrame:
    """Each class price with the week the class's next price starts (``open_end`` for the last)."""
    w = Window.partitionBy("store_a", "class_key").orderBy("price_wk")
    return class_prices.withColumn("next_wk", F.lead("price_wk", 1, open_end).over(w).cast("int"))


def demand_price_panel(class_sales: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each peer class-week's demand with the price in force that week; NULL before the first price."""
    s = class_sales.alias("s")
    p = intervals.select("store_a", "class_key", "price_wk", "next_wk", "log_price").alias("p")
    cond = (
        (F.col("s.store_a") == F.col("p.store_a")) & (F.col("s.class_key") == F.col("p.class_key"))
        & (F.col("p.price_wk") <= F.col("s.wk")) & (F.col("s.wk") < F.col("p.next_wk"))
    )
    out = s.join(p, cond, "left")
    return out.select(*[F.col(f"s.{c}") for c in class_sales.columns], F.col("p.log_price"))


def job_panel(panel: DataFrame, grid: DataFrame) -> DataFrame:
    """A job's panel: rows of its store, business unit and divisions, tagged with the job key."""
    jobs = grid.select(*J, "div_no")
    return panel.join(F.broadcast(jobs), ["store_a", "soar_no", "div_no"], "inner")


def price_matrix(jpanel: DataFrame) -> DataFrame:
    """Each panel row beside that week's log price of every class of its job, for export.

    ``log_prices`` follows ``class_keys``, the job's own classes in order; NULL where a class has no price in the week.
    """
    classes = jpanel.groupBy(*J).agg(F.array_sort(F.collect_set("class_key")).alias("class_keys"))
    prices = jpanel.groupBy(*J, "wk", "class_key").agg(F.first("log_price").alias("log_price")).groupBy(*J, "wk").agg(
        F.map_from_entries(F.collect_list(F.struct("class_key", "log_price"))).alias("_p"))
    wide = prices.join(classes, J).select(
        *J, "wk", "class_keys", F.transform("class_keys", lambda c: F.try_element_at("_p", c)).alias("log_prices"))
    return jpanel.select(*J, "wk", "class_key", "log_units").join(wide, J + ["wk"], "left")


def class_support(jpanel: DataFrame, min_weeks: int = DEFAULT.min_weeks) -> DataFrame:
    """Priced weeks per job and class; a class below ``min_weeks`` is neither target nor regressor."""
    out = jpanel.groupBy(*J, "class_key").agg(
        F.count_distinct(F.when(F.col("log_price").isNotNull(), F.col("wk"))).alias("priced_weeks")
    )
    return out.withColumn("kept", F.col("priced_weeks") >= min_weeks)


def _kept_panel(jpanel: DataFrame, support: DataFrame) -> DataFrame:
    kept = support.filter("kept").select(*J, "class_key")
    return jpanel.join(kept, J + ["class_key"], "left_semi")


def impute_class_prices(jpanel: DataFrame, support: DataFrame) -> DataFrame:
    """Dense week x kept-class log price grid per job: the class's price that week, else its mean price
    over the job's priced weeks, else 0. Weeks are those of the job's kept-class panel rows."""
    kp = _kept_panel(jpanel, support)
    weeks = kp.select(*J, "wk").distinct()
    classes = kp.groupBy(*J, "class_key").agg(F.avg("log_price").alias("_mean"))
    grid = weeks.join(classes, J, "inner")
    prices = kp.select(*J, "wk", "class_key", F.col("log_price").alias("_p"))
    out = grid.join(prices, J + ["wk", "class_key"], "left")
    return out.select(*J, "wk", "class_key",
                      F.coalesce(F.col("_p"), F.col("_mean"), F.lit(0.0)).alias("log_price"))


def fit_windows(jpanel: DataFrame, support: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """All windows tried per job and kept class: sorted weeks above ``fit_after_week`` numbered 0..n-1,
    pairs ``i + min_window - 1 <= j <= n - 2``."""
    kp = _kept_panel(jpanel, support).filter(F.col("wk") > cfg.fit_after_week)
    weeks = kp.groupBy(*J, "class_key").agg(F.array_sort(F.collect_set("wk")).alias("_w"))
    span = cfg.min_window - 1
    weeks = weeks.withColumn("_n", F.size("_w")).filter(F.col("_n") >= cfg.min_window + 1)
    rows = weeks.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("_n") - (span + 2)))).withColumn(
        "j", F.explode(F.sequence(F.col("i") + span, F.col("_n") - 2))
    )
    return rows.select(
        *J, "class_key", F.col("i").cast("int"), F.col("j").cast("int"),
        F.element_at("_w", F.col("i") + 1).alias("start_wk"), F.element_at("_w", F.col("j") + 1).alias("end_wk"),
        (F.col("j") - F.col("i") + 1).cast("int").alias("n_obs"),
    )


def _kept_classes(support: DataFrame) -> DataFrame:
    """The kept classes of each job in order; fits refer to them by position."""
    return support.filter("kept").groupBy(*J).agg(F.array_sort(F.collect_list("class_key")).alias("classes"))


def regression_input(jpanel: DataFrame, support: DataFrame, grid_prices: DataFrame,
                     cfg: PlanConfig = DEFAULT) -> DataFrame:
    """One row per job, target class and fit week: y, the log prices of all kept classes, and the target's place there."""
    target = _kept_panel(jpanel, support).filter(F.col("wk") > cfg.fit_after_week).select(
        *J, F.col("class_key").alias("class_1"), "wk", "log_units"
    )
    x = grid_prices.groupBy(*J, "wk").agg(F.array_sort(F.collect_list(F.struct("class_key", "log_price"))).alias("_x"))
    own = F.array_position("classes", F.col("class_1")) - 1
    return target.join(x, J + ["wk"]).join(_kept_classes(support), J).select(
        *J, "class_1", "wk", "log_units", F.col("_x.log_price").alias("log_prices"), own.cast("int").alias("own"))


_KEY_FIELDS = [
    T.StructField("store_a", T.LongType()), T.StructField("soar_no", T.LongType()),
    T.StructField("div_group", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("class_1", T.StringType()),
]
WINDOW_SCHEMA = T.StructType(_KEY_FIELDS + [
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
])
BEST_SCHEMA = T.StructType(_KEY_FIELDS + [
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("start_wk", T.IntegerType()), T.StructField("end_wk", T.IntegerType()),
    T.StructField("own", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
])


def _spread(reg_input: DataFrame) -> DataFrame:
    """Hash-partition the fit input by (job, class) over the session's shuffle partitions.

    The fits are CPU-bound while their input is small, so adaptive execution would coalesce the shuffle into a
    few tasks; an explicit partition count keeps every core busy. It also satisfies the grouping below, so no
    second exchange is added.
    """
    from shelfwise.session import ship_package
    ship_package(reg_input.sparkSession)
    n = int(reg_input.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reg_input.repartition(n, *J, "class_1")


def _by_class(fits: DataFrame, support: DataFrame) -> DataFrame:
    """One row per regressor class of every fit, in place of the array of coefficients."""
    pairs = F.inline(F.arrays_zip("classes", "coefficients")).alias("class_2", "coefficient")
    return fits.join(_kept_classes(support), J).select(*[c for c in fits.columns if c != "coefficients"], pairs)


def window_regressions(reg_input: DataFrame, support: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Every window's slope of every regressor class, per job and target class."""
    mw, rc = cfg.min_window, cfg.rcond

    def run(key, pdf):
        return regression.all_windows(key, pdf, mw, rc)

    return _by_class(_spread(reg_input).groupBy(*J, "class_1").applyInPandas(run, WINDOW_SCHEMA), support)


def best_windows(reg_input: DataFrame, support: DataFrame, cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Per job and target class, only the chosen window's coefficients (no row when none is negative)."""
    mw, rc, dg = cfg.min_window, cfg.rcond, cfg.round_digits

    def run(key, pdf):
        return regression.best_window(key, pdf, mw, rc, dg)

    return _by_class(_spread(reg_input).groupBy(*J, "class_1").applyInPandas(run, BEST_SCHEMA), support)


def own_elasticity(best: DataFrame, support: DataFrame) -> DataFrame:
    """One row per job and kept class: the chosen window's own coefficient and bounds, NULL if none."""
    kept = support.filter("kept").select(*J, "class_key")
    chosen = best.filter(F.col("class_1") == F.col("class_2")).select(
        *J, F.col("class_1").alias("class_key"), F.col("own").alias("elasticity"), "i", "j", "start_wk", "end_wk"
    )
    return kept.join(chosen, J + ["class_key"], "left")


def cross_elasticities(best: DataFrame, support: DataFrame) -> DataFrame:
    """Every kept (demand class, price class) pair of a job with the chosen window's coefficient."""
    kept = support.filter("kept").select(*J, "class_key")
    pairs = kept.withColumnRenamed("class_key", "class_1").join(kept.withColumnRenamed("class_key", "class_2"), J)
    coef = best.select(*J, "class_1", "class_2", F.col("coefficient").alias("elasticity"))
    return pairs.join(coef, J + ["class_1", "class_2"], "left")


def price_elasticities(cross: DataFrame, support: DataFrame) -> DataFrame:
    """The full class x class matrix of each job: kept pairs from the fits, 0 for pairs with a dropped class."""
    classes = support.select(*J, "class_key", "kept")
    pairs = classes.select(*J, F.col("class_key").alias("class_1"), F.col("kept").alias("_k1")).join(
        classes.select(*J, F.col("class_key").alias("class_2"), F.col("kept").alias("_k2")), J
    )
    out = pairs.join(cross, J + ["class_1", "class_2"], "left")
    value = F.when(F.col("_k1") & F.col("_k2"), F.col("elasticity")).otherwise(F.lit(0.0))
    return out.select(*J, "class_1", "class_2", value.alias("elasticity"))


def class_elasticity_summary(stage: ElasticityStage) -> DataFrame:
    """Every kept class's own elasticity with its window, the weeks fitted and the number of class prices in the fit.

    A class without a negative own coefficient keeps its row without elasticity, window and weeks.
    """
    kept = stage.class_support.filter("kept").select(*J, "class_key", "priced_weeks")
    regressors = kept.groupBy(*J).agg(F.count("*").alias("n_regressors"))
    own = stage.own_elasticity.select(*J, "class_key", F.col("elasticity").alias("own_elasticity"), "start_wk", "end_wk")
    weeks = stage.job_panel.select(*J, "class_key", "wk").distinct()
    inside = F.col("wk").between(F.col("start_wk"), F.col("end_wk"))
    fitted = own.join(weeks, J + ["class_key"]).groupBy(*J, "class_key").agg(F.count_if(inside).cast("int").alias("n_obs"))
    return kept.join(own, J + ["class_key"], "left").join(fitted, J + ["class_key"], "left").join(regressors, J).select(
        *J, "class_key", "priced_weeks", "own_elasticity", F.col("start_wk").cast("int").alias("start_wk"),
        F.col("end_wk").cast("int").alias("end_wk"),
        F.when(F.col("own_elasticity").isNotNull(), F.col("n_obs")).alias("n_obs"), "n_regressors")


class ElasticityStage:
    """All elasticity operators over one set of inputs; attributes are lazy DataFrames."""

    def __init__(self, tables, grid: DataFrame, cfg: PlanConfig = DEFAULT, prices: DataFrame | None = None,
                 stages=None):
        self.t = tables
        self.grid = grid
        self.cfg = cfg
        self._prices = prices
        self.stages = stages

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        builder = getattr(type(self), "_build_" + name, None)
        if builder is None:
            raise AttributeError(name)
        value = builder(self)
        if self.stages is not None and name in self.SAVED:
            value = self.stages.save("elasticity_" + name, value)
        self.__dict__[name] = value
        return value

    # stages read by several later operators; the pandas fits run once
    SAVED = ("demand_price_panel", "job_panel", "class_support", "impute_class_prices", "best_windows",
             "price_elasticities")

    def _build_prices(self):
        if self._prices is not None:
            return self._prices
        from shelfwise.sources.prices import load_price_history
        return load_price_history(self.t.price_history)[0]

    def _build_peer_class_sales(self):
        return peer_class_sales(self.t.transactions, self.t.products, self.t.similar_stores, self.cfg)

    def _build_weekly_item_price(self):
        return weekly_item_price(self.prices, self.t.products, self.cfg)

    def _build_peer_class_price(self):
        return peer_class_price(self.weekly_item_price, self.t.similar_stores)

    def _build_price_intervals(self):
        return price_intervals(self.peer_class_price)

    def _build_demand_price_panel(self):
        return demand_price_panel(self.peer_class_sales, self.price_intervals)

    def _build_job_panel(self):
        return job_panel(self.demand_price_panel, self.grid)

    def _build_class_support(self):
        return class_support(self.job_panel, self.cfg.min_weeks)

    def _build_impute_class_prices(self):
        return impute_class_prices(self.job_panel, self.class_support)

    def _build_fit_windows(self):
        return fit_windows(self.job_panel, self.class_support, self.cfg)

    def _build_regression_input(self):
        return regression_input(self.job_panel, self.class_support, self.impute_class_prices, self.cfg)

    def _build_window_regressions(self):
        return window_regressions(self.regression_input, self.class_support, self.cfg)

    def _build_best_windows(self):
        return best_windows(self.regression_input, self.class_support, self.cfg)

    def _build_own_elasticity(self):
        return own_elasticity(self.best_windows, self.class_support)

    def _build_cross_elasticities(self):
        return cross_elasticities(self.best_windows, self.class_support)

    def _build_price_elasticities(self):
        return price_elasticities(self.cross_elasticities, self.class_support)


# ---------------------------------------------------------------- reference SQL (DuckDB), one view per input table

PEERS_SQL = "SELECT DISTINCT store_a, store_b FROM similar_stores"

PEER_CLASS_SALES_SQL = f"""
SELECT pr.store_a, p.soar_no, p.div_no, p.ln_no, p.cls_no,
       p.soar_no || '_' || p.div_no || '_' || p.ln_no || '_' || p.cls_no AS class_key,
       CAST(year(t.tran_date) * 100 + CAST(strftime(t.tran_date, '%U') AS INTEGER) AS INTEGER) AS wk,
       ln(sum(t.qty)) AS log_units
FROM transactions t JOIN products p ON p.product_id = t.product_id
JOIN ({PEERS_SQL}) pr ON pr.store_b = t.store
WHERE t.tran_date > DATE '2017-04-01' AND t.tran_date < DATE '2018-03-31' AND t.format IN ('A', 'B', 'C', 'D', 'M')
  AND t.banner = 'S' AND t.tran_type = 'S' AND t.div_no NOT IN (0, 79) AND t.qty > 0
  AND p.soar_no BETWEEN 101 AND 105
GROUP BY ALL
"""


def _weekly_item_price_sql(prices_sql: str) -> str:
    return f"""
SELECT ph.store, p.soar_no, ph.div_no, p.ln_no, p.cls_no, ph.item_no, ph.sku_no, ph.product_id,
       CAST(year(ph.start_date) * 100 + CAST(strftime(ph.start_date, '%U') AS INTEGER) AS INTEGER) AS price_wk,
       min(ph.price) AS price
FROM ({prices_sql}) ph JOIN products p ON p.product_id = ph.product_id
WHERE ph.start_date BETWEEN DATE '2017-04-01' AND DATE '2018-03-31' AND p.soar_no BETWEEN 101 AND 105
GROUP BY ALL
"""


def _typed_prices_sql() -> str:
    from shelfwise.sources.prices import LOAD_PRICE_HISTORY_SQL
    return LOAD_PRICE_HISTORY_SQL


WEEKLY_ITEM_PRICE_SQL = _weekly_item_price_sql(_typed_prices_sql())

PEER_CLASS_PRICE_SQL = f"""
SELECT pr.store_a, w.soar_no, w.div_no, w.ln_no, w.cls_no,
       w.soar_no || '_' || w.div_no || '_' || w.ln_no || '_' || w.cls_no AS class_key, w.price_wk,
       ln(avg(w.price)) AS log_price
FROM ({WEEKLY_ITEM_PRICE_SQL}) w JOIN ({PEERS_SQL}) pr ON pr.store_b = w.store
WHERE w.price > 0
GROUP BY ALL
"""

PRICE_INTERVALS_SQL = f"""
SELECT *, coalesce(lead(price_wk) OVER (PARTITION BY store_a, class_key ORDER BY price_wk), 999999) AS next_wk
FROM ({PEER_CLASS_PRICE_SQL})
"""

DEMAND_PRICE_PANEL_SQL = f"""
SELECT s.*, i.log_price
FROM ({PEER_CLASS_SALES_SQL}) s LEFT JOIN ({PRICE_INTERVALS_SQL}) i
  ON i.store_a = s.store_a AND i.class_key = s.class_key AND i.price_wk <= s.wk AND s.wk < i.next_wk
"""


def _job_panel_sql() -> str:
    from shelfwise.plans.jobs import JOB_GRID_SQL
    return f"""
SELECT g.store_a, g.soar_no, g.div_group, g.season, p.div_no, p.class_key, p.wk, p.log_units, p.log_price
FROM ({DEMAND_PRICE_PANEL_SQL}) p JOIN ({JOB_GRID_SQL}) g
  ON g.store_a = p.store_a AND g.soar_no = p.soar_no AND g.div_no = p.div_no
"""


JOB_PANEL_SQL = _job_panel_sql()

CLASS_SUPPORT_SQL = f"""
SELECT store_a, soar_no, div_group, season, class_key,
       count(DISTINCT CASE WHEN log_price IS NOT NULL THEN wk END) AS priced_weeks,
       count(DISTINCT CASE WHEN log_price IS NOT NULL THEN wk END) >= 30 AS kept
FROM ({JOB_PANEL_SQL}) GROUP BY 1, 2, 3, 4, 5
"""
