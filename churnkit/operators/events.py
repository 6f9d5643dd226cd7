"""Event-level operators: filters, samples, profiles and previews.

Every operator takes and returns DataFrames with the typed event columns.
Visitor-level filters are semi-joins against a per-visitor aggregate, never a
window partitioned by visitor: one crawler visitor may hold a large share of
all rows, and partial aggregation keeps it from landing in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.plans.checkpoints import stored
from churnkit import config as C
from churnkit.functions.metrics import calendar_date
from churnkit.operators.quantiles import first_rows


def _day_bounds(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    # The range ends at 23:59:59.000, so later events in that second are out.
    hi = F.lit(f"{end.isoformat()} 23:59:59").cast("timestamp_ntz")
    return lo, hi


def filter_date_range(events: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Keep events from `start` 00:00:00.000 to `end` 23:59:59.000; no filter unless both are given.

    The bounds are literals, so the predicate reaches the Parquet scan.
    """
    if start is None or end is None:
        return events
    lo, hi = _day_bounds(start, end)
    return events.where(F.col("timestamp").between(lo, hi))


def visitor_event_counts(events: DataFrame) -> DataFrame:
    """Rows per non-NULL visitor, exact copies included."""
    return (
        events.where(F.col("visitorid").isNotNull())
        .groupBy("visitorid")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def events_for_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events of the listed visitors (a semi-join on `visitorid`)."""
    return events.join(users.select("visitorid"), "visitorid", "left_semi").select(*events.columns)


def filter_min_events(events: DataFrame, min_events: int = 2) -> DataFrame:
    """Keep every event of visitors with at least `min_events` rows; NULL visitors are dropped.

    The kept visitors are stored first: Spark then splits a heavy visitor's rows in the inner join,
    which it doesn't do for a semi-join or beside an aggregate. They are the side that is held in
    memory, so that events pass by unsorted, however many a visitor has.
    """
    keep = stored(visitor_event_counts(events).where(F.col("event_count") >= min_events).select("visitorid"), "kept_visitors")
    return events.join(keep.hint("shuffle_hash"), "visitorid").select(*events.columns)


def sample_users(events: DataFrame, sample_size: int, seed: int = 42) -> DataFrame:
    """All events of exactly min(sample_size, visitors) visitors chosen by a seeded hash.

    The choice depends only on the visitor ids and the seed, never on row
    order or partitioning. As in `filter_min_events`, the chosen visitors are
    stored first, so that Spark can split a heavy visitor's rows in the join.
    """
    if sample_size < 0:
        raise ValueError("sample_size must be non-negative")
    users = events.where(F.col("visitorid").isNotNull()).select("visitorid").distinct()
    hashed = users.withColumn("hash", F.xxhash64(F.lit(int(seed)), F.col("visitorid")))
    chosen = stored(first_rows(hashed, sample_size, "hash", "visitorid").select("visitorid"), "sampled_visitors")
    return events.join(chosen.hint("shuffle_hash"), "visitorid").select(*events.columns)


# Relative standard deviation of approximate distinct counts (HyperLogLog++).
DISTINCT_RSD = 0.01


def distinct_visitors(approximate: bool = False) -> Column:
    """Distinct non-NULL visitors: exact, or a HyperLogLog++ estimate within about 1%."""
    if approximate:
        return F.approx_count_distinct("visitorid", DISTINCT_RSD)
    return F.count_distinct("visitorid")


def active_users(
    events: DataFrame, start: dt.date | None = None, end: dt.date | None = None, approximate: bool = False
) -> DataFrame:
    """Distinct non-NULL visitors with an event in the date range (no minimum-event rule)."""
    return filter_date_range(events, start, end).agg(distinct_visitors(approximate).alias("active_users"))


def dataset_profile(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Events (copies and NULL visitors counted), distinct visitors, first and last date."""
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        distinct_visitors(approximate).alias("distinct_users"),
        calendar_date(F.min("timestamp")).alias("first_date"),
        calendar_date(F.max("timestamp")).alias("last_date"),
    )


def event_preview(
    events: DataFrame, start: dt.date | None = None, end: dt.date | None = None, n: int = 10
) -> DataFrame:
    """First `n` events of the date range in a total order (time, then every column, NULLs first)."""
    kept = filter_date_range(events, start, end)
    order = [F.col(c).asc_nulls_first() for c in C.EVENT_COLUMNS]
    return kept.orderBy(*order).limit(n)


def attach_scores_to_events(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Put each visitor's churn score on every one of its events; NULL for unscored visitors.

    A shuffle join: the visitor table grows with the data, so it is never
    forced into a broadcast. AQE splits the partition of a heavy visitor, and
    the scores are held in memory, so that no task sorts a visitor's events.
    """
    return events.join(
        scores.select("visitorid", "churn_probability").hint("shuffle_hash"), "visitorid", "left"
    ).select(*events.columns, "churn_probability")
