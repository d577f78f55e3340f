"""Weekly sales totals maintained from till lines arriving as a stream.

Lines arrive in posting order, most of them within ten weeks of their sale date. Each stream is a stateful aggregation
in ``update`` mode: every micro-batch emits the current totals of the keys it touched. The totals are keyed by the
sale week, with a 7-day event-time window beside it, so a watermark lets Spark drop the state of windows that can no
longer change. A line's event time is its sale date, but never more than ``HELD`` before its posting: a line that comes
later than that opens a new window of its key instead of missing a closed one. A key's total is the sum over its windows,
so no line is lost however long after its sale it is posted.

Sink: ``foreachBatch`` writes each micro-batch's updates to ``updates/batch_id=<n>`` with overwrite, so a batch
re-run after a failure replaces its own output - together with the checkpointed offsets and state this gives
exactly-once results across stops and restarts. The current result is the latest update of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.config import DEFAULT, PlanConfig
from shelfwise.operators.history import AMOUNTS, MEMBER_WEEK_KEYS, with_season
from shelfwise.operators.sales import line_predicate
from shelfwise.sources.tables import struct_of

# sale weeks stay open this long; one more week of slack lets lines arrive out of posting order
HELD = "11 weeks"
DEFAULT_LATENESS = "12 weeks"


def _event_week(df: DataFrame) -> DataFrame:
    # midnight UTC of the sale date, independent of the session time zone, so windows align with weeks
    ts = F.timestamp_seconds(F.unix_date(F.col("tran_date")).cast("long") * F.lit(86400))
    # a sale dated after its posting must not close the weeks of others
    ts = F.greatest(F.least(ts, F.col("posted_ts")), F.col("posted_ts") - F.expr(f"INTERVAL {HELD}"))
    return df.withColumn("_event_ts", ts)


def _window():
    # epoch day 0 is a Thursday: a 3-day offset starts every window on a Sunday, like the fiscal week
    return F.window("_event_ts", "7 days", "7 days", "3 days").alias("_week")


def till_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Till lines as a stream from parquet files landing in ``source``."""
    r = spark.readStream.schema(struct_of("transactions"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def weekly_sku_sales_stream(lines: DataFrame, cfg: PlanConfig = DEFAULT, lateness: str = DEFAULT_LATENESS
                            ) -> DataFrame:
    """Streaming units per store, fiscal week and SKU (panel profile, zero-quantity lines count as one)."""
    units = F.when(F.col("qty") == 0, F.lit(1)).otherwise(F.col("qty"))
    rows = _event_week(lines.filter(line_predicate("panel", cfg))).withWatermark("_event_ts", lateness)
    return rows.groupBy("store", "wk", "sku_id", _window()).agg(F.sum(units).cast("long").alias("sold_qty"))


def member_week_sales_stream(lines: DataFrame, products: DataFrame, stocked_divisions: DataFrame,
                             cfg: PlanConfig = DEFAULT, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming member weekly purchases (choice profile), joined to the static catalogue and divisions."""
    rows = lines.filter(line_predicate("choice", cfg)).join(
        F.broadcast(stocked_divisions.select("div_no").distinct()), "div_no", "left_semi"
    )
    rows = rows.join(products.select("product_id", "ln_no", "cls_no", "season_code"), "product_id", "left")
    rows = with_season(rows, (F.col("wk") / 100).cast("int"))
    rows = _event_week(rows).withWatermark("_event_ts", lateness)
    return rows.groupBy(*MEMBER_WEEK_KEYS, _window()).agg(
        *[F.sum(a).alias(a) for a in AMOUNTS], F.sum("qty").alias("qty")
    )


def run_to_updates(aggregated: DataFrame, out: str, available_now: bool = True, query_name: str | None = None):
    """Run a streaming aggregate into ``out/updates`` with its checkpoint in ``out/checkpoint``.

    ``available_now`` processes everything that has landed and stops; otherwise the query keeps running and
    is returned for the caller to manage.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_week_start", F.col("_week.start")).drop("_week")
         .write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}"))

    w = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{out}/checkpoint"))
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def latest_totals(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current result: for every key, its totals from the latest micro-batch that updated it."""
    updates = spark.read.option("basePath", f"{out}/updates").parquet(f"{out}/updates")
    latest = updates.groupBy(*keys, "_week_start").agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    # each window holds a disjoint share of a key's lines
    return latest.groupBy(*keys).agg(*[F.sum(F.col(f"_v.{v}")).alias(v) for v in values])


def weekly_sku_sales_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_totals(spark, out, ["store", "wk", "sku_id"], ["sold_qty"])


def member_week_sales_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_totals(spark, out, list(MEMBER_WEEK_KEYS), [*AMOUNTS, "qty"])


