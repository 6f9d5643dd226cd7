"""Connected components of links between rows, and helpers to store and carry tables between steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.plans.checkpoints import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder now and return it read back, cut from its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside(names: Sequence[str]) -> Column:
    """A struct `others` of the columns that an operator hands through; clashing names can't meet its own."""
    fields = [F.col(f"`{name}`") for name in names] or [F.lit(None).cast("int").alias("none")]
    return F.struct(*fields).alias("others")


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: (id, component), for ids that reach a smaller one.

    `links` has two columns of ids, null-free, in any order and direction; repeats do no harm.
    Each round hangs every id's larger neighbours on its smallest one, then its smaller ones too,
    until all links point at their component's smallest id. Chains shorten by a constant factor a round.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id != to").distinct(), "links")
    shape = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.min("to").alias("low")).select("id", F.least("id", "low").alias("low"))
        larger = both.where(F.col("to") > F.col("id")).join(least, "id").select(F.col("to").alias("id"), F.col("low").alias("to")).distinct()
        smallest = larger.groupBy("id").agg(F.min("to").alias("low"))
        hung = larger.join(smallest, "id").select(F.explode(F.array(F.struct("id", F.col("low").alias("to")), F.struct(F.col("to").alias("id"), F.col("low").alias("to")))).alias("e")).select("e.*")
        edges = stored(hung.where("id != to").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == shape:
            return edges.select("id", F.col("to").alias("component"))
        shape = now
