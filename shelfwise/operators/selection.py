"""Range selection: greedy picks with class interactions, then classification and expected financials.

A candidate's value is its profit potential times one multiplier per earlier pick, looked up by (candidate's
class, pick's class) from the signs of the job's elasticity matrix: ``exp(-sign)``, so a substitute class
(positive cross elasticity) loses a factor ``e`` per pick and a complement gains one.

Because the multiplier depends on classes only, all candidates of a class share the same adjustment: in log
space a candidate scores ``ln(profit) + k[class]``. So only the best remaining product of each class can win
a round, and after a pick from class ``p`` every ``k[c]`` moves by ``-sign[c, p]``. One job is then
``O(N log N + K*C)`` for N candidates, K picks and C classes, and cannot overflow.

The greedy loop is sequential within a job and independent across jobs, so it runs as a pandas function over
``cogroup(candidates, signs)`` keyed by job. Before the shuffle each class is cut to its best ``quota``
candidates - a class can never contribute more picks than the quota - so a group holds at most
``classes x quota`` small rows however many products the job has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.config import DEFAULT, JOB_KEY, PlanConfig

J = list(JOB_KEY)

PICK_SCHEMA = T.StructType([
    T.StructField("store_a", T.LongType()), T.StructField("soar_no", T.LongType()),
    T.StructField("div_group", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("rank", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("class_key", T.StringType()), T.StructField("log_v1", T.DoubleType()),
])


def interaction_multipliers(elasticities: DataFrame, tolerance: float = DEFAULT.zero_tolerance) -> DataFrame:
    """Sign of every elasticity (NULL and near-zero count as 0) and its multiplier ``exp(-sign)``."""
    e = F.col("elasticity")
    sign = (
        F.when(e.isNull() | (F.abs(e) <= tolerance), F.lit(0))
        .when(e > 0, F.lit(1))
        .otherwise(F.lit(-1))
        .cast("int")
    )
    return elasticities.select(*J, "class_1", "class_2", sign.alias("sign")).withColumn(
        "multiplier", F.exp(-F.col("sign").cast("double"))
    )


def matrix_classes(elasticities: DataFrame) -> DataFrame:
    """Classes present on either side of a job's elasticity matrix."""
    one = elasticities.select(*J, F.col("class_1").alias("class_key"))
    two = elasticities.select(*J, F.col("class_2").alias("class_key"))
    return one.unionByName(two).distinct()


def eligible_products(scored: DataFrame, elasticities: DataFrame) -> DataFrame:
    """Scored rows the selection may pick: positive potential and a class known to the job's matrix."""
    rows = scored.filter(F.col("potential_profit") > 0)
    return rows.join(matrix_classes(elasticities), J + ["class_key"], "left_semi").select(
        *J, "product_id", "class_key", "potential_profit"
    )


def job_quota(dedupe: DataFrame) -> DataFrame:
    """Picks allowed per job: its number of existing rows, eligible or not."""
    return dedupe.groupBy(*J).agg(F.sum(F.when(F.col("type") == "existing", 1).otherwise(0)).cast("long")
                                  .alias("quota"))


def marginal_value(eligible: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Every eligible product scored against the job's seed (highest profit, ties to the smallest id) only."""
    w = Window.partitionBy(*J).orderBy(F.col("potential_profit").desc(), F.col("product_id").asc())
    seeds = eligible.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        *J, F.col("product_id").alias("_seed_id"), F.col("class_key").alias("_seed_class")
    )
    rows = eligible.join(F.broadcast(seeds), J, "inner")
    m = multipliers.select(*J, F.col("class_1").alias("class_key"), F.col("class_2").alias("_seed_class"),
                           "multiplier")
    rows = rows.join(m, J + ["class_key", "_seed_class"], "left")
    is_seed = F.col("product_id") == F.col("_seed_id")
    v1 = F.when(is_seed, F.col("potential_profit")).otherwise(
        F.col("potential_profit") * F.coalesce(F.col("multiplier"), F.lit(1.0))
    )
    return rows.select(*J, "product_id", "class_key", is_seed.alias("is_seed"), v1.alias("v1"))


def _greedy_one_job(key, cands: pd.DataFrame, signs: pd.DataFrame, neutral_diagonal: bool,
                    digits: int, seed_only: bool = False) -> pd.DataFrame:
    empty = pd.DataFrame({f.name: pd.Series(dtype=object) for f in PICK_SCHEMA.fields})
    if cands.empty:
        return empty
    quota = int(cands["quota"].iloc[0])
    if quota <= 0:
        return empty
    classes = sorted(cands["class_key"].unique())
    index = {c: i for i, c in enumerate(classes)}
    n_cls = len(classes)
    sign = np.zeros((n_cls, n_cls))
    if not signs.empty:
        s = signs[signs["class_1"].isin(index) & signs["class_2"].isin(index)]
        sign[s["class_1"].map(index).to_numpy(), s["class_2"].map(index).to_numpy()] = s["sign"].to_numpy()
    if neutral_diagonal:
        np.fill_diagonal(sign, 0.0)

    c = cands.assign(
        _ci=cands["class_key"].map(index).astype(np.int64),
        _lnp=np.log(cands["potential_profit"].astype(float)),
    )
    c["_lnr"] = c["_lnp"].round(digits)
    c = c.sort_values(["_ci", "_lnr", "product_id"], ascending=[True, False, True], kind="mergesort")
    ci = c["_ci"].to_numpy()
    lnp = c["_lnp"].to_numpy()
    pid = c["product_id"].to_numpy().astype(np.int64)
    starts = np.searchsorted(ci, np.arange(n_cls), side="left")
    ends = np.searchsorted(ci, np.arange(n_cls), side="right")
    head = starts.copy()
    k = np.zeros(n_cls)
    picks_pos, picks_score = [], []
    for _ in range(quota):
        live = head < ends
        if not live.any():
            break
        hp = np.where(live, head, 0)
        score = np.where(live, np.round(lnp[hp] + k, digits), -np.inf)
        best = score.max()
        tied = np.flatnonzero(score == best)
        winner = tied[np.argmin(pid[hp[tied]])] if len(tied) > 1 else tied[0]
        pos = head[winner]
        picks_pos.append(pos)
        picks_score.append(lnp[pos] + k[winner])
        if not (seed_only and len(picks_pos) > 1):
            k -= sign[:, winner]
        head[winner] += 1
    chosen = c.iloc[picks_pos]
    out = pd.DataFrame({
        "store_a": key[0], "soar_no": key[1], "div_group": key[2], "season": key[3],
        "rank": np.arange(1, len(picks_pos) + 1, dtype=np.int64),
        "product_id": chosen["product_id"].to_numpy().astype(np.int64),
        "class_key": chosen["class_key"].to_numpy(),
        "log_v1": np.asarray(picks_score, dtype=float),
    })
    return out


def greedy_assortment(eligible: DataFrame, multipliers: DataFrame, quota: DataFrame,
                      cfg: PlanConfig = DEFAULT) -> DataFrame:
    """Each job's picks in order: seed with the highest profit, then the highest interaction-adjusted value
    until the quota is reached or no candidate is left. Ties go to the smallest product id."""
    w = Window.partitionBy(*J, "class_key").orderBy(
        F.round(F.log(F.col("potential_profit")), cfg.round_digits).desc(), F.col("product_id").asc()
    )
    cands = (
        eligible.join(F.broadcast(quota), J, "inner")
        .withColumn("_cr", F.row_number().over(w))
        .filter(F.col("_cr") <= F.col("quota"))
        .select(*J, "product_id", "class_key", "potential_profit", "quota")
    )
    signs = multipliers.select(*J, "class_1", "class_2", "sign")
    from shelfwise.session import ship_package
    ship_package(eligible.sparkSession)
    neutral, digits = cfg.neutral_diagonal, cfg.round_digits
    if cfg.interactions not in ("all", "seed"):
        raise ValueError(f"interactions must be 'all' or 'seed', not {cfg.interactions!r}")
    seed_only = cfg.interactions == "seed"

    def run(key, left, right):
        return _greedy_one_job(key, left, right, neutral, digits, seed_only)

    # group by unresolved column expressions: both sides descend from the same job grid, and name-resolved
    # keys would be tagged with their Dataset and trip the self-join ambiguity check
    keys = [F.col(c) for c in J]
    return cands.groupBy(*keys).cogroup(signs.groupBy(*keys)).applyInPandas(run, PICK_SCHEMA)


def assortment_value(picks: DataFrame, scored: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Each pick's profit after the interactions of every *other* pick, and the whole range's value.

    ``log_adjusted_profit = ln(profit) + sum_s ln m[class(p), class(s)]`` over the other picks. The sum is the same for all
    picks of a class, so it is made once per class from the numbers of picks and then joined to them.
    """
    profit = scored.select(*J, "product_id", "potential_profit")
    p = picks.select(*J, "product_id", "class_key").join(profit, J + ["product_id"], "inner")
    counts = picks.groupBy(*J, F.col("class_key").alias("class_2")).agg(F.count(F.lit(1)).alias("_n"))
    # the pick itself is one of the counted picks of its own class; take it out
    others = F.col("_n") - F.when(F.col("class_2") == F.col("class_1"), 1).otherwise(0)
    adj = multipliers.join(counts, J + ["class_2"]).groupBy(*J, F.col("class_1").alias("class_key")).agg(
        F.sum(F.log("multiplier") * others).alias("_adj"))
    out = p.join(adj, J + ["class_key"], "left").withColumn(
        "log_adjusted_profit", F.log(F.col("potential_profit")) + F.coalesce(F.col("_adj"), F.lit(0.0))
    )
    mx = out.groupBy(*J).agg(F.max("log_adjusted_profit").alias("_mx"))
    lse = out.join(F.broadcast(mx), J).groupBy(*J).agg(
        (F.first("_mx") + F.log(F.sum(F.exp(F.col("log_adjusted_profit") - F.col("_mx"))))).alias("set_log_value")
    )
    return out.join(F.broadcast(lse), J).select(*J, "product_id", "log_adjusted_profit", "set_log_value")


def classify_products(scored: DataFrame, picks: DataFrame) -> DataFrame:
    """Rank from the picks (0 if unpicked) and ``type2``: Both, Optim, Current or the text None."""
    r = picks.select(*J, "product_id", F.col("rank").alias("_pick_rank"))
    out = scored.join(r, J + ["product_id"], "left")
    picked = F.col("_pick_rank").isNotNull()
    existing = F.col("type") == "existing"
    type2 = (
        F.when(existing & picked, F.lit("Both"))
        .when((F.col("type") == "new") & picked, F.lit("Optim"))
        .when(existing & ~picked, F.lit("Current"))
        .otherwise(F.lit("None"))
    )
    return out.withColumn("rank", F.coalesce(F.col("_pick_rank"), F.lit(0)).cast("long")).withColumn(
        "type2", type2
    ).drop("_pick_rank")


def expected_financials(classified: DataFrame) -> DataFrame:
    """Expected units (scaled peer demand for added products, else units), revenue and margin."""
    units = F.when(F.col("type2") == "Optim", F.col("cluster_max_old")).otherwise(F.col("units").cast("double"))
    return classified.withColumn("expected_units", units).withColumn(
        "expected_rev", F.col("expected_units") * F.col("price")
    ).withColumn("expected_mgn", F.col("expected_units") * (F.col("price") - F.col("cost")))


def plan_financial_totals(plan: DataFrame) -> DataFrame:
    """Per job and ``type2``: product count and summed expected units, revenue and margin."""
    rows = plan.filter(F.col("type2").isNotNull())
    z = F.lit(0.0)
    return rows.groupBy(*J, "type2").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.coalesce(F.sum("expected_units"), z).alias("expected_units"),
        F.coalesce(F.sum("expected_rev"), z).alias("expected_rev"),
        F.coalesce(F.sum("expected_mgn"), z).alias("expected_mgn"),
    )


def plan_changes(plan: DataFrame) -> DataFrame:
    """Products a plan adds to and drops from each store's range, with the margin each change and the job gain or lose."""
    sign = F.when(F.col("type2") == "Optim", 1).otherwise(-1)
    rows = plan.filter(F.col("type2").isin("Optim", "Current")).select(
        *J, "product_id", "product_desc", F.when(sign == 1, "added").otherwise("dropped").alias("change"),
        "expected_units", (sign * F.col("expected_mgn")).alias("margin_change"))
    # one row per job: bounded by the stores and planned ranges
    total = rows.groupBy(*J).agg(F.coalesce(F.sum("margin_change"), F.lit(0.0)).alias("job_margin_change"))
    return rows.join(F.broadcast(total), J).select(*rows.columns, "job_margin_change")


def product_rollout(plan: DataFrame) -> DataFrame:
    """Per product, the stores that add, keep and drop it, and what those that carry it are expected to sell."""
    rows = plan.filter(F.col("type2").isin("Optim", "Both", "Current"))
    stays = F.col("type2") != "Current"
    return rows.groupBy("soar_no", "div_group", "season", "product_id").agg(
        F.min("product_desc").alias("product_desc"),
        *[F.count_if(F.col("type2") == kind).alias(name)
          for kind, name in (("Optim", "n_added"), ("Both", "n_kept"), ("Current", "n_dropped"))],
        *[F.coalesce(F.sum(F.when(stays, F.col(c))), F.lit(0.0)).alias(c)
          for c in ("expected_units", "expected_rev", "expected_mgn")])
