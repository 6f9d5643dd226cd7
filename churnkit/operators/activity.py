"""Per-visitor activity aggregates of the event log.

Plan shape: narrow rows are dealt out by (visitor, hour) and reduced there, then
per visitor and day, then per visitor. An event time lies in one hour only, so
distinct times add up. Distinct items are found among rows dealt out by (visitor,
item). Either key spreads a visitor that holds a large share of all rows. Nearly
every row has a key of its own, so reducing rows before they are dealt out would
fill the memory of the scanning tasks and save nothing. No step collects a
visitor's values into one set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions.metrics import calendar_date


def _is(value: str):
    return F.col("event") == F.lit(value)


def visitor_day_counts(events: DataFrame) -> DataFrame:
    """Events per non-NULL visitor and calendar date of the timestamp (copies counted)."""
    return (
        events.where(F.col("visitorid").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("visitorid", calendar_date("timestamp").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def rollup_hour_partials(per_hour: DataFrame) -> DataFrame:
    """(visitor, hour) partials → (visitor, day) → visitor: counts, first and last time, day statistics.

    Both the batch rollup and the streaming aggregates end in this step.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "times", "ids", "v", "c", "t")]
    per_day = per_hour.groupBy("visitorid", "day").agg(*sums, F.min("first").alias("first"), F.max("last").alias("last"))
    return per_day.groupBy("visitorid").agg(
        F.sum("n").alias("event_count"),
        F.min("first").alias("first_activity"),
        F.max("last").alias("last_activity"),
        F.sum("times").alias("unique_sessions"),
        F.sum("ids").alias("total_transactions"),
        F.sum("v").alias("view"),
        F.sum("c").alias("addtocart"),
        F.sum("t").alias("transaction"),
        F.avg("n").alias("avg_events_per_day"),
        F.coalesce(F.stddev_samp("n"), F.lit(0.0)).alias("std_events_per_day"),
        F.max("n").alias("max_events_per_day"),
    )


def _dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows` shuffled by `keys` into as many parts as the session names, whatever their size."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _hour_partials(valid: DataFrame) -> DataFrame:
    """The rows that `rollup_hour_partials` reads: additive measures and distinct times per (visitor, hour)."""
    hour = ("visitorid", "day", "hour")
    kind = F.when(_is(C.VIEW), 1).when(_is(C.ADD_TO_CART), 2).when(_is(C.TRANSACTION), 3)
    rows = valid.select(
        "visitorid",
        calendar_date("timestamp").alias("day"),
        F.hour("timestamp").alias("hour"),
        "timestamp",
        kind.alias("kind"),
        F.col("transactionid").isNotNull().alias("has_id"),
    )
    per_time = _dealt_out(rows, *hour).groupBy(*hour, "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("has_id").alias("ids"),
        *[F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate("vct", 1)],
    )
    return per_time.groupBy(*hour).agg(
        F.count(F.lit(1)).alias("times"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        *[F.sum(c).alias(c) for c in ("n", "ids", "v", "c", "t")],
    )


def visitor_rollup(events: DataFrame) -> DataFrame:
    """Every per-visitor aggregate the features need, in one table.

    Columns: visitorid (one NULL row for events without a visitor), event_count,
    first_activity, last_activity, unique_sessions, event_types, unique_items,
    total_transactions, view, addtocart, transaction, avg/std/max_events_per_day.
    """
    valid = events.where(F.col("timestamp").isNotNull())
    named = valid.where(F.col("visitorid").isNotNull())
    # A visitor has one row for each active hour at most, so these may meet in one task.
    base = rollup_hour_partials(_hour_partials(valid).repartition("visitorid"))
    items = _dealt_out(named.where(F.col("itemid").isNotNull()).select("visitorid", "itemid"), "visitorid", "itemid").distinct()
    known = (C.VIEW, C.ADD_TO_CART, C.TRANSACTION)
    others = named.where(~F.col("event").isin(*known)).groupBy("visitorid").agg(F.count_distinct("event").alias("event_types"))
    rollup = assemble_rollup(base, items.groupBy("visitorid").agg(F.count(F.lit(1)).alias("unique_items")), others)
    # The three known values have counts of their own.
    return rollup.withColumn("event_types", sum(((F.col(c) > 0).cast("bigint") for c in known), F.col("event_types")))


def assemble_rollup(base: DataFrame, *distinct: DataFrame) -> DataFrame:
    """Join the additive rollup with per-visitor distinct counts (absent visitors count 0)."""
    joined = base
    for d in distinct:
        joined = joined.join(d, "visitorid", "left")
    return joined.select(
        "visitorid",
        "event_count",
        "first_activity",
        "last_activity",
        F.coalesce("unique_sessions", F.lit(0)).cast("bigint").alias("unique_sessions"),
        F.coalesce("event_types", F.lit(0)).alias("event_types"),
        F.coalesce("unique_items", F.lit(0)).alias("unique_items"),
        "total_transactions",
        "view",
        "addtocart",
        "transaction",
        "avg_events_per_day",
        "std_events_per_day",
        "max_events_per_day",
    )


def user_activity(events: DataFrame) -> DataFrame:
    """Per non-NULL visitor: events, first and last time, distinct times, event kinds, items, purchase ids."""
    return visitor_rollup(events).where(F.col("visitorid").isNotNull()).select(
        "visitorid",
        "event_count",
        "first_activity",
        "last_activity",
        "unique_sessions",
        "event_types",
        "unique_items",
        "total_transactions",
    )


def event_type_counts(events: DataFrame, all_types: bool = False) -> DataFrame:
    """Per non-NULL visitor: rows whose event is exactly `view`, `addtocart` or `transaction`.

    With `all_types=True`, one more column `event=<value>` per other non-NULL
    event value as well (a pivot over the listed distinct values, which Spark
    caps by `spark.sql.pivotMaxValues`); the three named columns always exist,
    gaps are 0.
    """
    known = [
        F.count_if(_is(C.VIEW)).alias("view"),
        F.count_if(_is(C.ADD_TO_CART)).alias("addtocart"),
        F.count_if(_is(C.TRANSACTION)).alias("transaction"),
    ]
    named = events.where(F.col("visitorid").isNotNull()).groupBy("visitorid").agg(*known)
    if not all_types:
        return named
    counts = event_value_counts(events).where(
        F.col("event").isNotNull() & ~F.col("event").isin(C.VIEW, C.ADD_TO_CART, C.TRANSACTION)
    )
    cap = int(events.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))
    values = [r["event"] for r in counts.select("event").distinct().orderBy("event").limit(cap + 1).collect()]
    if len(values) > cap:
        raise ValueError(f"more than {cap} distinct event values; raise spark.sql.pivotMaxValues to pivot them all")
    if not values:
        return named
    # Column names resolve case-insensitively, so each value gets its own `event=<value>` name.
    names, seen = [], set()
    for v in values:
        name = f"event={v}"
        while name.lower() in seen or name.lower() in ("view", "addtocart", "transaction"):
            name += "'"
        seen.add(name.lower())
        names.append(name)
    wide = counts.groupBy("visitorid").pivot("event", values).agg(F.sum("events")).toDF("visitorid", *names)
    joined = named.join(wide, "visitorid", "left")
    quoted = [f"`{n.replace('`', '``')}`" for n in names]
    return joined.select(
        "visitorid", "view", "addtocart", "transaction",
        *[F.coalesce(F.col(q), F.lit(0)).cast("bigint").alias(n) for q, n in zip(quoted, names)],
    )


def event_value_counts(events: DataFrame) -> DataFrame:
    """Rows per (visitor, exact event text); NULL is a value of its own, nothing is trimmed."""
    return (
        events.where(F.col("visitorid").isNotNull())
        .groupBy("visitorid", "event")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def daily_activity_stats(events: DataFrame) -> DataFrame:
    """Per visitor: mean, sample deviation (0 for one day) and peak of events per active day."""
    return (
        visitor_day_counts(events)
        .groupBy("visitorid")
        .agg(
            F.avg("events").alias("avg_events_per_day"),
            F.coalesce(F.stddev_samp("events"), F.lit(0.0)).alias("std_events_per_day"),
            F.max("events").alias("max_events_per_day"),
        )
    )
