"""Spark session settings and the shared work folder.

Stage outputs, checkpoints and streaming state go under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # totals of open weeks grow with the members, so they belong on disk rather than on the heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "shelfwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stage tables, checkpoints and stream state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local session without one gets
    a fresh folder, which is then also set as its checkpoint folder; a cluster session without one is an error,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="shelfwise-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def stage_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(work_dir(spark), *parts)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``shelfwise`` importable in the Python workers: grouped pandas functions call its code by name.

    The package's modules are zipped once per application and added with ``addPyFile``, which Spark copies to
    every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shelfwise
    pkg = os.path.dirname(os.path.abspath(shelfwise.__file__))
    fd, path = tempfile.mkstemp(prefix="shelfwise-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
