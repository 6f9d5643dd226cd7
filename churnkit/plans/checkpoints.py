"""Shared storage for materialized intermediates and stored tables.

Intermediates are cut from their lineage with reliable `checkpoint()` into the
folder the cluster names in `spark.checkpoint.dir`, so a lost executor never
forces a recomputation from the raw log. Stored tables go to a folder that the
caller names, or by default to a `tables` folder beside the checkpoints.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.churnkit.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, registered with the SparkContext; raises when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage that every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one intermediate table of this run, under the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/churnkit-intermediate/{run_id()}/{name}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write `df` as Parquet under the checkpoint folder now and return it read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write `df` as Parquet under the checkpoint folder now and return it read back, cached.

    The result's lineage is a Parquet scan of shared storage, so a lost
    executor re-reads the file instead of recomputing the plan that made it;
    the columnar file lets later passes read only the columns they use, and
    the cache serves repeated passes from memory.
    """
    return stored(df, name).cache()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at `path`, or no rows while nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store_root(spark: SparkSession) -> str:
    """Where stored tables and exports go unless the caller names a folder."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/churnkit"


def run_id() -> str:
    """A fresh, sortable name for the output folder of one run."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:8]}"
