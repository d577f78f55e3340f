"""Cutting lineage between the passes of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import work_dir


def cut(df: DataFrame) -> DataFrame:
    """Materialise in the shared checkpoint folder, so that later passes neither recompute nor depend on an executor."""
    work_dir(df.sparkSession)
    return df.checkpoint()
