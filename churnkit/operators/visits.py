"""Visits and returns: events grouped into visits, and who came back month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.operators.activity import _is
from churnkit.plans.checkpoints import stored


def visitor_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: (visitorid, session_start, session_end, events, unique_items, view, addtocart, transaction).

    A visit ends when the visitor's next event comes more than `gap_minutes` later. Events in the same slot of
    that length always share a visit, so they are summed per slot before any visitor's rows meet. What is then put in
    order is at most 48 slots per visitor and day (for 30 minutes), however busy the visitor was. Rows without a
    time or a visitor are left out; copies count as events.
    """
    slot = F.window("timestamp", f"{gap_minutes} minutes")["start"].alias("slot")
    own = events.where(F.col("timestamp").isNotNull() & F.col("visitorid").isNotNull()).select("*", slot)
    per_item = own.groupBy("visitorid", "slot", "itemid").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(_is(kind)).alias(kind) for kind in (C.VIEW, C.ADD_TO_CART, C.TRANSACTION)],
    )
    slots = per_item.groupBy("visitorid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("visitorid").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = F.when(before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL '{gap_minutes}' MINUTE")), F.col("first"))
    visits = slots.select("visitorid", "slot", "first", starts.alias("starts"))
    visits = visits.select("visitorid", "slot", F.max("starts").over(in_order).alias("session_start"))
    return per_item.join(visits, ["visitorid", "slot"]).groupBy("visitorid", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("events").alias("events"),
        F.count_distinct("itemid").alias("unique_items"),
        *[F.sum(kind).alias(kind) for kind in (C.VIEW, C.ADD_TO_CART, C.TRANSACTION)],
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Who came back and who bought, for the visitors first seen in each month.

    Columns: cohort_month, month, cohort_users, active_users, buyers, retention_rate. Each cohort has a row for every month
    up to the log's last one, with 0 where nobody came. Rows without a time or a visitor are left out.
    """
    own = events.where(F.col("timestamp").isNotNull() & F.col("visitorid").isNotNull())
    monthly = own.groupBy("visitorid", F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(F.max(F.coalesce(_is(C.TRANSACTION), F.lit(False))).alias("bought"))
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("visitorid")))
    active = stored(joined.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"), F.count_if("bought").alias("buyers")), "cohort_months")
    last = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    every_month = F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active_users").alias("cohort_users"), every_month)
    users, buyers = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("active_users", "buyers"))
    found = cohorts.join(active, ["cohort_month", "month"], "left").select("cohort_month", "month", "cohort_users", users.alias("active_users"), buyers.alias("buyers"))
    return found.withColumn("retention_rate", F.col("active_users") / F.col("cohort_users"))
