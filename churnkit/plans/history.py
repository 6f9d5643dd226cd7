"""How customers and their scores develop: month-end snapshots, segment moves, a backtest, and carts left open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions.parsing import time_literal
from churnkit.operators.activity import _is
from churnkit.operators.reports import churn_bin
from churnkit.plans.checkpoints import stored
from churnkit.plans.model import ChurnModel
from churnkit.plans.populations import score_populations

NOT_SCORED = "Not scored"


def month_end_totals(events: DataFrame) -> DataFrame:
    """Each visitor's running totals at the end of every month of the log, from the visitor's first month on.

    Columns: month, as_of (the latest time of the log up to then) and the additive columns of the visitor rollup. The log is
    read once and reduced to (visitor, month) before it is shuffled. Months without events have no rows.
    """
    per_month = events.where(F.col("timestamp").isNotNull()).groupBy("visitorid", F.trunc(F.to_date("timestamp"), "month").alias("month"))
    monthly = per_month.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("timestamp").alias("first_activity"),
        F.max("timestamp").alias("last_activity"),
        F.count("transactionid").alias("total_transactions"),
        F.count_if(_is(C.VIEW)).alias("view"),
        F.count_if(_is(C.ADD_TO_CART)).alias("addtocart"),
        F.count_if(_is(C.TRANSACTION)).alias("transaction"),
    )
    monthly = stored(monthly, "monthly_totals")
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row a month, so a single task may order them
    months = stored(monthly.groupBy("month").agg(F.max("last_activity").alias("latest")).select("month", F.max("latest").over(upto).alias("as_of")), "months")
    last = F.lit(months.agg(F.max("month")).first()[0]).cast("date")

    visitor = Window.partitionBy("visitorid").orderBy("month")
    running = visitor.rowsBetween(Window.unboundedPreceding, 0)
    sums = ("event_count", "total_transactions", "view", "addtocart", "transaction")
    totals = monthly.where("visitorid is not null").select(
        "visitorid",
        F.col("month").alias("since"),
        F.coalesce(F.add_months(F.lead("month").over(visitor), -1), last).alias("until"),
        F.min("first_activity").over(running).alias("first_activity"),
        F.max("last_activity").over(running).alias("last_activity"),
        *[F.sum(c).over(running).alias(c) for c in sums],
    )
    every_month = F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return totals.select("*", every_month).drop("since", "until").join(months, "month")


def risk_segment_migration(events: DataFrame, params: C.ModelParams = C.ModelParams()) -> DataFrame:
    """Visitors who moved from one risk segment to another, month by month: (month, from_segment, to_segment, users, total_clv).

    Every month's snapshot is scored from the events up to its end, with its own reference time and cut points, so later
    months never change earlier rows. from_segment is the visitor's segment in the snapshot before, `Not scored`
    if there is none.
    """
    number = F.months_between("month", F.lit("1970-01-01").cast("date")).cast("int")
    totals = month_end_totals(events).withColumns({"population": number, "min_events": F.lit(params.min_events)})
    scored = score_populations(totals, params.clv).select("visitorid", "month", "risk_segment", "clv_estimate")
    before = F.lag("risk_segment").over(Window.partitionBy("visitorid").orderBy("month"))
    moves = scored.withColumn("from_segment", F.coalesce(before, F.lit(NOT_SCORED)))
    return moves.groupBy("month", "from_segment", F.col("risk_segment").alias("to_segment")).agg(F.count("*").alias("users"), F.sum("clv_estimate").alias("total_clv"))


def outcomes(events: DataFrame, days: int = 90, params: C.ModelParams = C.ModelParams()) -> DataFrame:
    """Visitors scored as of a cutoff, `days` times 24 hours before the latest event, and whether they were `lost`: no event after it."""
    latest = events.agg(F.max("timestamp")).first()[0]
    cutoff = time_literal(latest and latest - dt.timedelta(days=days))
    scores = ChurnModel.fit(events.where(F.col("timestamp") <= cutoff), params).scores()
    returned = events.where((F.col("timestamp") > cutoff) & F.col("visitorid").isNotNull()).groupBy("visitorid").agg(F.lit(True).alias("returned"))
    return scores.join(returned, "visitorid", "left").withColumn("lost", F.col("returned").isNull()).drop("returned")


def churn_score_backtest(events: DataFrame, days: int = 90, bins: int = 20, params: C.ModelParams = C.ModelParams()) -> DataFrame:
    """How many visitors of each score bin never came back: (bin, users, lost_users, lost_rate, avg_churn_probability).

    Visitors are scored and judged by `outcomes`. Every bin has a row; the last two columns are NULL in an empty one.
    """
    found = outcomes(events, days, params).groupBy(churn_bin(F.col("churn_probability"), bins).alias("bin"))
    found = found.agg(F.count("*").alias("users"), F.count_if("lost").alias("lost_users"), F.avg("churn_probability").alias("avg_churn_probability"))
    frame = events.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    users, lost = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("users", "lost_users"))
    return frame.join(found, "bin", "left").select("bin", users.alias("users"), lost.alias("lost_users"), (F.col("lost_users") / F.col("users")).alias("lost_rate"), "avg_churn_probability")


def cart_recovery_list(events: DataFrame, scores: DataFrame, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Items that at-risk visitors put in the cart and haven't bought since: (visitorid, itemid, last_added, churn_probability, clv_estimate).

    An item is open if the visitor's latest cart row for it is later than every purchase row; one at the same instant
    closes it. Only the exact event values `addtocart` and `transaction` count. Each visitor's items are reduced to one row before the join.
    """
    cart, bought = _is(C.ADD_TO_CART), _is(C.TRANSACTION)
    moved = events.where((cart | bought) & F.col("visitorid").isNotNull() & F.col("itemid").isNotNull())
    latest = moved.groupBy("visitorid", "itemid").agg(F.max(F.when(cart, F.col("timestamp"))).alias("last_added"), F.max(F.when(bought, F.col("timestamp"))).alias("last_bought"))
    still_open = latest.where(F.col("last_added").isNotNull() & (F.col("last_bought").isNull() | (F.col("last_bought") < F.col("last_added"))))
    at_risk = scores.where(F.col("churn_probability") > threshold).select("visitorid", "churn_probability", "clv_estimate")
    return still_open.join(at_risk, "visitorid").select("visitorid", "itemid", "last_added", "churn_probability", "clv_estimate")


def newly_at_risk_users(before: DataFrame, after: DataFrame, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Visitors at risk in `after` who weren't in `before`, with their score then; NULL if they weren't scored.

    `before` and `after` are the scored visitors of an event log before and after new events were added.
    """
    known = before.select("visitorid", F.col("churn_probability").alias("previous_churn_probability"))
    risen = after.where(F.col("churn_probability") > threshold).join(known, "visitorid", "left")
    risen = risen.where(F.col("previous_churn_probability").isNull() | (F.col("previous_churn_probability") <= threshold))
    return risen.select("visitorid", "previous_churn_probability", "churn_probability", "clv_estimate", "recency", "churn_cause", "recommendation", "risk_segment")
