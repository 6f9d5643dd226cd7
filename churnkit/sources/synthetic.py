"""A seeded synthetic event log, generated in parallel, for demos and load tests.

Each field is a hash of (seed, field, row id), so any row can be produced by
any task and the table has the same rows at any partitioning. Shape: visitors
drawn from `n_users` ids in 100000-999998, times over 150 days from
2015-05-01 at whole hours, events `view` / `addtocart` / `transaction` in a
60/20/20 mix, item ids 10000-99998, purchase ids 1000-9998 on purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config as C


def _draw(seed: int, field: str, modulus: int) -> Column:
    """A uniform integer in [0, modulus) from the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(modulus))


def synthetic_events(spark: SparkSession, n_users: int = 10_000, n_events: int = 50_000, seed: int = 42) -> DataFrame:
    """`n_events` rows of made-up events over at most `n_users` visitors."""
    users = F.lit(100_000) + F.pmod(F.xxhash64(F.lit(seed), F.lit("user"), _draw(seed, "pick", n_users)), F.lit(899_999))
    u = _draw(seed, "event", 10)
    event = F.when(u < 6, F.lit(C.VIEW)).when(u < 8, F.lit(C.ADD_TO_CART)).otherwise(F.lit(C.TRANSACTION))
    start = F.lit("2015-05-01 00:00:00").cast("timestamp_ntz")
    hours = _draw(seed, "day", 150) * 24 + _draw(seed, "hour", 24)
    return spark.range(n_events).select(
        F.timestamp_add("HOUR", hours, start).alias("timestamp"),
        users.alias("visitorid"),
        event.alias("event"),
        (F.lit(10_000) + _draw(seed, "item", 89_999)).alias("itemid"),
        F.when(event == C.TRANSACTION, F.lit(1_000) + _draw(seed, "purchase", 8_999)).alias("transactionid"),
    )
