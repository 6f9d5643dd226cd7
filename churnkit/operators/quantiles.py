"""Exact and approximate quantiles, and first rows of an order, that scale past one task.

Spark's exact `percentile` merges every distinct value into a single task, which does not survive
a billion-visitor population. Here the values are counted, dealt into ranges of the order and
stored with the number of their range. The sizes of the ranges tell which one holds a wanted rank,
and only that range is counted through. Input of any size takes this same way.

A q-quantile of m values is the linear interpolation at position (m - 1) * q of the ascending values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.plans.checkpoints import stored

DEFAULT_ACCURACY = 10_000


@dataclass(frozen=True)
class QuantileSpec:
    """Quantile `q` of column `column`, reported as `name`."""

    name: str
    column: str
    q: float


def _in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """`df` stored in ranges of `order`; `slice` is the number of a row's range."""
    return stored(df.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "ranges")


def quantiles_by_key(values: DataFrame, qs: list[float]) -> DataFrame:
    """Exact quantiles (k, q, value) of a table (k, v); null keys, null values and NaN take no part."""
    v = F.col("v").cast("double")
    kept = values.select("k", v.alias("v")).where(F.col("k").isNotNull() & F.col("v").isNotNull() & ~F.isnan("v"))
    counts = _in_ranges(kept.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")), "k", "v")

    def end(q: float, rank) -> Column:
        position = (F.col("m") - 1) * F.lit(q)
        return F.struct(F.lit(q).alias("q"), rank(position).cast("long").alias("rank"), (position - F.floor(position)).alias("part"))

    key = Window.partitionBy("k")
    ends = F.array(*[end(float(q), rank) for q in qs for rank in (F.floor, F.ceil)])
    slices = counts.groupBy("k", "slice").agg(F.sum("n").alias("size"))
    slices = slices.select("k", "slice", "size", (F.sum("size").over(key.orderBy("slice")) - F.col("size")).alias("before"), F.sum("size").over(key).alias("m"))
    wanted = slices.select("k", "slice", "before", F.filter(ends, lambda e: (e.rank >= F.col("before")) & (e.rank < F.col("before") + F.col("size"))).alias("ends"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("k", "slice").orderBy("v"))
    found = counts.join(wanted.where(F.size("ends") > 0), ["k", "slice"]).withColumn("upto", upto)
    mine = F.filter("ends", lambda e: (e.rank >= F.col("upto") - F.col("n")) & (e.rank < F.col("upto")))
    low, high = F.min("v"), F.max("v")
    return found.select("k", "v", F.inline(mine)).groupBy("k", "q").agg(F.when(low == high, low).otherwise(low + (high - low) * F.max("part")).alias("value"))


def exact_quantiles(df: DataFrame, specs: list[QuantileSpec]) -> dict[str, float | None]:
    """Exact quantiles of a few columns; None for a column without values."""
    columns = list(dict.fromkeys(s.column for s in specs))
    entries = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])
    found = {(columns[r["k"]], r["q"]): r["value"] for r in quantiles_by_key(df.select(F.inline(entries)), sorted({s.q for s in specs})).collect()}
    return {s.name: found.get((s.column, float(s.q))) for s in specs}


def first_rows(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first `n` rows in ascending `order`, which must tell all rows apart."""
    rows = _in_ranges(df, *order)
    slices = rows.groupBy("slice").agg(F.count(F.lit(1)).alias("size"))
    # One row for each range, so that a single task may number them.
    before = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("slice")) - F.col("size")
    place = F.row_number().over(Window.partitionBy("slice").orderBy(*order))
    placed = rows.join(slices.select("slice", before.alias("before")).where(F.col("before") < n), "slice").withColumn("place", place)
    return placed.where(F.col("before") + F.col("place") <= n).select(df.columns)


def approx_quantiles(df: DataFrame, specs: list[QuantileSpec], accuracy: int = DEFAULT_ACCURACY) -> dict[str, float | None]:
    """Quantiles from `percentile_approx` sketches: each equals a value whose rank is within m/accuracy."""
    columns = list(dict.fromkeys(s.column for s in specs))
    aggs = []
    for c in columns:
        qs = [s.q for s in specs if s.column == c]
        aggs.append(F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c))
    row = df.select(*[nan_free(c) for c in columns]).agg(*aggs).first()
    out = {}
    for c in columns:
        vals = row[c]
        for s, v in zip([s for s in specs if s.column == c], vals or [None] * len(specs)):
            out[s.name] = None if v is None else float(v)
    return out


def nan_free(c: str) -> Column:
    return F.when(~F.isnan(F.col(c).cast("double")), F.col(c)).alias(c)
