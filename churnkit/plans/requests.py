"""Run the report settings that analysts stored.

Each request names a minimum event count, an at-risk threshold, an optional
date range and a list of risk segments. The requests stay a table: every figure
is worked out once for each distinct setting and joined back to the requests.
One visitor rollup serves all minimum event counts, and the plan is the same however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions.metrics import calendar_date
from churnkit.operators.activity import visitor_rollup
from churnkit.operators.reports import feature_distribution_by_segment
from churnkit.functions.parsing import time_literal
from churnkit.plans.checkpoints import stored
from churnkit.plans.populations import score_populations

ALWAYS = ("0001-01-01", "9999-12-31")


def _scored(events: DataFrame, requests: DataFrame, clv: C.ClvParams) -> DataFrame:
    """The scored visitors at each minimum event count that `requests` name, from one rollup."""
    rollup = stored(visitor_rollup(events), "visitor_rollup")
    as_of = time_literal(rollup.agg(F.max("last_activity")).first()[0])
    settings = stored(requests.select("min_events").distinct(), "minimum_events")
    totals = rollup.join(settings, F.col("event_count") >= F.col("min_events"))
    return score_populations(totals.withColumns({"population": F.col("min_events"), "as_of": as_of}), clv)


def _active_visitors(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct visitors from `since` 00:00:00.000 to `until` 23:59:59.000, for each range."""
    days = (
        events.where(F.col("visitorid").isNotNull())
        .groupBy("visitorid", calendar_date("timestamp").alias("day"))
        .agg(F.min("timestamp").alias("first"))
    )
    last = F.col("until").cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    inside = F.col("day").between(F.col("since"), F.col("until")) & (F.col("first") <= last)
    return days.join(ranges, inside).groupBy("since", "until").agg(F.count_distinct("visitorid").alias("active"))


def report_request_overview(events: DataFrame, requests: DataFrame, clv: C.ClvParams = C.ClvParams()) -> DataFrame:
    """One row per stored request: headline figures at its settings, active and listed visitors.

    Without both dates a request covers the whole log, and without segments all scored visitors.
    Requests without a minimum event count are left out.
    """
    always = F.col("start_date").isNull() | F.col("end_date").isNull()
    asked = requests.where("min_events is not null").select(
        F.col("request_id").cast("long").alias("request_id"),
        F.col("min_events").cast("int").alias("min_events"),
        F.col("churn_threshold").cast("double").alias("churn_threshold"),
        F.when(always, F.lit(ALWAYS[0]).cast("date")).otherwise(F.col("start_date")).alias("since"),
        F.when(always, F.lit(ALWAYS[1]).cast("date")).otherwise(F.col("end_date")).alias("until"),
        F.array_distinct("segments").alias("segments"),
    )
    visitors = _scored(events, asked, clv).select("min_events", "churn_probability", "clv_estimate", "risk_segment")

    thresholds = stored(asked.select("min_events", "churn_threshold").distinct(), "thresholds")
    p = F.col("churn_probability")
    risk = p > F.col("churn_threshold")
    at_risk = visitors.join(thresholds, "min_events").where(risk).groupBy("min_events", "churn_threshold")
    at_risk = at_risk.agg(F.count("*").alias("n"), F.sum(F.col("clv_estimate") * p).alias("revenue"))
    sizes = visitors.groupBy("min_events", "risk_segment").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("min_events").agg(F.sum("n").alias("users"), F.map_from_entries(F.collect_list(F.struct("risk_segment", "n"))).alias("sizes"))
    active = _active_visitors(events, stored(asked.select("since", "until").distinct(), "date_ranges"))

    none = F.lit(0).cast("long")
    listed = F.aggregate("segments", none, lambda total, segment: total + F.coalesce(F.try_element_at("sizes", segment), none))
    users, n = F.coalesce("users", none), F.coalesce("n", none)
    answered = asked.join(sizes, "min_events", "left").join(at_risk, ["min_events", "churn_threshold"], "left").join(active, ["since", "until"], "left")
    return answered.select(
        "request_id",
        "min_events",
        "churn_threshold",
        users.alias("total_users"),
        n.alias("at_risk_users"),
        F.coalesce(F.try_divide(n.cast("double"), users), F.lit(0.0)).alias("churn_rate"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue_at_risk"),
        F.coalesce("active", none).alias("active_users"),
        F.when(F.size("segments") > 0, F.coalesce(listed, none)).otherwise(users).alias("segment_users"),
    )


PROFILE_FEATURES = (
    "recency", "frequency", "total_events", "conversion_rate", "view", "addtocart", "transaction",
    "unique_items", "view_to_cart_rate", "cart_abandonment_rate", "events_per_session",
)


def profile_feature_by_segment(events: DataFrame, requests: DataFrame, clv: C.ClvParams = C.ClvParams()) -> DataFrame:
    """Box-plot figures of the feature that each request names, per risk segment at the request's `min_events`.

    One row per request and segment that has visitors; a request for an unknown feature has none.
    Requests with equal settings share one calculation.
    """
    named = requests.where(F.col("profile_feature").isin(*PROFILE_FEATURES))
    named = named.select("request_id", F.col("min_events").cast("int").alias("min_events"), F.col("profile_feature").alias("feature"))
    wanted = stored(named.select("min_events", "feature").distinct(), "wanted_features")
    value = F.coalesce(*(F.when(F.col("feature") == f, F.col(f).cast("double")) for f in PROFILE_FEATURES))
    key = F.concat_ws("|", "min_events", "feature", "risk_segment")
    values = _scored(events, wanted, clv).join(wanted, "min_events").select(key.alias("risk_segment"), value.alias("x"))
    figures = feature_distribution_by_segment(values, "x")
    part = F.split("risk_segment", "[|]")
    figures = figures.drop("feature").select(part[0].cast("int").alias("min_events"), part[1].alias("feature"), part[2].alias("segment"), *[c for c in figures.columns if c not in ("risk_segment", "feature")])
    joined = named.join(figures, ["min_events", "feature"]).withColumnRenamed("segment", "risk_segment")
    return joined.select("request_id", "risk_segment", "feature", "users", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")
