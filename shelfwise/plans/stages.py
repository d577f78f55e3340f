"""Stage tables: materialised intermediate results in the shared work folder.

Writing a stage once and reading it back cuts the lineage (later stages plan against a parquet scan, with
pushdown, instead of re-deriving it), lets several consumers share one computation, and survives executor
loss: a lost task re-reads the stage instead of recomputing the chain. Each run writes into a folder of its own.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import stage_path


class StageTables:
    """Writes named stages under ``{work}/stages/{run}`` and returns them re-read from parquet."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or stage_path(spark, "stages", uuid.uuid4().hex)
        self.saved: dict[str, DataFrame] = {}
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a stage once, even when several threads build it at the same time."""
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name in self.saved:
                return self.saved[name]
            path = f"{self.root}/{name}"
            df.write.mode("overwrite").parquet(path)
            out = self.spark.read.parquet(path)
            self.saved[name] = out
            return out

