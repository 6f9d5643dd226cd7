"""Visitor features, scores, segments and causes as projections over the visitor rollup.

Population figures (reference time, p99 caps, score range, cut points) enter
as literal Columns, so each function here is a narrow projection that never
shuffles. `churnkit.plans.model.ChurnModel` computes those figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.parsing import time_literal
from churnkit import config as C
from churnkit.functions import metrics as M

FEATURE_COLUMNS = (
    "visitorid",
    "total_events",
    "first_activity",
    "last_activity",
    "unique_sessions",
    "event_types",
    "unique_items",
    "total_transactions",
    "activity_span",
    "recency",
    "frequency",
    "addtocart",
    "transaction",
    "view",
    "conversion_rate",
    "cart_abandonment_rate",
    "view_to_cart_rate",
    "avg_events_per_day",
    "std_events_per_day",
    "max_events_per_day",
    "clv_estimate",
    "bounce_rate",
    "return_visitor",
    "events_per_session",
)
SCORE_COLUMNS = FEATURE_COLUMNS + ("churn_probability",)
SCORED_COLUMNS = SCORE_COLUMNS + ("churn_cause", "recommendation", "risk_segment")


def attach_reference_time(features: DataFrame, events: DataFrame) -> DataFrame:
    """Give every row `as_of`: the latest valid event time of the whole log.

    One aggregate over the log's time column, applied as a literal, so the
    visitor rows are never joined or shuffled.
    """
    as_of = events.agg(F.max("timestamp")).first()[0]
    return features.withColumn("as_of", time_literal(as_of))


def eligible_visitors(rollup: DataFrame, min_events: int | Column) -> DataFrame:
    """Rollup rows of non-NULL visitors with at least `min_events` events."""
    return rollup.where(F.col("visitorid").isNotNull() & (F.col("event_count") >= min_events))


def unclipped_features(rollup: DataFrame, as_of: Column, min_events: int | Column, clv: C.ClvParams) -> DataFrame:
    """Features before the p99 caps; `total_events` is still the raw event count."""
    n = F.col("event_count")
    span = M.activity_span("first_activity", "last_activity")
    rec = M.recency("last_activity", as_of)
    return (
        eligible_visitors(rollup, min_events)
        .withColumns({"activity_span": span, "recency": rec})
        .withColumns(
            {
                "total_events": n.cast("double"),
                "frequency": M.frequency(n, "activity_span"),
                "conversion_rate": M.conversion_rate("transaction", n),
                "cart_abandonment_rate": M.cart_abandonment_rate("addtocart", "transaction"),
                "view_to_cart_rate": M.view_to_cart_rate("view", "addtocart"),
                "clv_estimate": M.clv_estimate("transaction", n, "recency", clv),
                "bounce_rate": M.bounce_flag(n, min_events),
                "return_visitor": M.return_visitor("unique_sessions"),
                "events_per_session": M.events_per_session(n, "unique_sessions"),
            }
        )
    )


def clip_upper(col: str, cap: Column) -> Column:
    """Cap a column at `cap` from above; NULL caps leave it unchanged; no row is dropped."""
    c = F.col(col)
    return F.when(cap.isNotNull() & (c > cap), cap).otherwise(c)


def clipped_features(
    unclipped: DataFrame, p99_events: Column, p99_frequency: Column, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Apply the p99 caps to `total_events` and `frequency`, last of all feature steps.

    Returns the feature columns, plus any columns named in `keep`.
    """
    return unclipped.withColumns(
        {
            "total_events": clip_upper("total_events", p99_events).cast("double"),
            "frequency": clip_upper("frequency", p99_frequency).cast("double"),
        }
    ).select(*FEATURE_COLUMNS, *keep)


def impute_score_inputs(features: DataFrame, max_recency: Column) -> dict[str, Column]:
    """Score inputs with gaps filled: recency by the population maximum, the rest by 0."""
    return {
        "recency": F.coalesce(F.col("recency"), max_recency),
        "frequency": F.coalesce(F.col("frequency"), F.lit(0.0)),
        "conversion_rate": F.coalesce(F.col("conversion_rate"), F.lit(0.0)),
        "cart_abandonment_rate": F.coalesce(F.col("cart_abandonment_rate"), F.lit(0.0)),
        "total_transactions": F.coalesce(F.col("total_transactions"), F.lit(0)),
    }


def raw_score_column(features: DataFrame, max_frequency: Column, max_recency: Column) -> Column:
    """The raw rule score of each visitor (see `churnkit.functions.metrics.raw_churn_score`)."""
    x = impute_score_inputs(features, max_recency)
    return M.raw_churn_score(
        x["recency"],
        x["frequency"],
        x["conversion_rate"],
        x["cart_abandonment_rate"],
        x["total_transactions"],
        max_frequency,
    )
