"""Reports over scored visitors: headline figures, distributions, rankings and maps.

Each report is one aggregate (or filter, or bounded top-k) over the scored
table. Reports that need population figures of their own (value ranges,
quartiles) compute them in a separate small pass and apply them as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions.metrics import week_start
from churnkit.operators.quantiles import QuantileSpec, approx_quantiles, exact_quantiles, quantiles_by_key
from churnkit.plans.checkpoints import stored



def _at_risk(t: float) -> Column:
    return F.col("churn_probability") > F.lit(float(t))


def _risk_value() -> Column:
    return F.col("clv_estimate") * F.col("churn_probability")


def at_risk_users(scored: DataFrame, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Every visitor whose churn score is strictly above the threshold, all columns unchanged."""
    return scored.where(_at_risk(threshold))


def churn_overview(scores: DataFrame, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Scored visitors, at-risk visitors, churn rate, revenue at risk and means, in one row."""
    risk = _at_risk(threshold)
    agg = scores.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(risk).alias("at_risk_users"),
        F.coalesce(F.sum(F.when(risk, _risk_value())), F.lit(0.0)).alias("revenue_at_risk"),
        F.avg("clv_estimate").alias("avg_clv"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
    )
    return agg.select(
        "total_users",
        "at_risk_users",
        F.coalesce(F.try_divide(F.col("at_risk_users").cast("double"), F.col("total_users")), F.lit(0.0)).alias(
            "churn_rate"
        ),
        "revenue_at_risk",
        F.coalesce(F.try_divide(F.col("revenue_at_risk"), F.col("at_risk_users")), F.lit(0.0)).alias(
            "revenue_per_at_risk_user"
        ),
        "avg_clv",
        "avg_recency",
    )


def transaction_stats(scored: DataFrame, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Buyers, purchase events, mean value, and the at-risk figures, in one row."""
    risk = _at_risk(threshold)
    return scored.agg(
        F.count_if(F.col("transaction") > 0).alias("buyers"),
        F.coalesce(F.sum("transaction"), F.lit(0)).cast("bigint").alias("transaction_events"),
        F.avg("clv_estimate").alias("avg_clv"),
        F.count_if(risk).alias("at_risk_users"),
        F.coalesce(F.sum(F.when(risk, _risk_value())), F.lit(0.0)).alias("revenue_at_risk"),
    )


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of equal width over [lo, hi]; the top edge falls in the last bin; one bin when lo = hi."""
    raw = F.floor(F.lit(bins) * (x - lo) / (hi - lo)).cast("int") + 1
    return F.when(hi > lo, F.least(F.greatest(raw, F.lit(1)), F.lit(bins))).otherwise(F.lit(1))


def churn_bin(p: Column, bins: int = 20) -> Column:
    """Histogram bin of a churn score: b - 1 <= bins * p < b, and a score of 1 in the last bin."""
    return F.least(F.floor(p * F.lit(bins)).cast("int") + 1, F.lit(bins))


def churn_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Visitors in each of `bins` equal score bins; every bin is listed, empty ones with 0."""
    spark = scores.sparkSession
    counts = scores.groupBy(churn_bin(F.col("churn_probability"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("users")
    )
    # The bin list has `bins` rows, a fixed bound, so broadcasting it is safe.
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        F.broadcast(frame)
        .join(counts, "bin", "left")
        .select(
            "bin",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_start"),
            (F.col("bin") / F.lit(float(bins))).alias("bin_end"),
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        )
    )


def risk_segment_counts(segments: DataFrame) -> DataFrame:
    """Visitors and share per risk segment; all three segments, empty ones with 0."""
    spark = segments.sparkSession
    counts = segments.groupBy("risk_segment").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy(F.lit(0)))
    labels = spark.createDataFrame([(s,) for s in C.SEGMENTS], "risk_segment string")
    # Three labels and at most three counts: the window below spans three rows.
    return (
        F.broadcast(labels)
        .join(counts, "risk_segment", "left")
        .select("risk_segment", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))
        .select(
            "risk_segment",
            "users",
            F.coalesce(F.try_divide(F.col("users").cast("double"), total), F.lit(0.0)).alias("share"),
        )
        .orderBy(F.desc("users"), "risk_segment")
    )


def weekly_churn_trend(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week: event-weighted mean current score and distinct active visitors.

    Events are first reduced to (visitor, week) counts, so the join with the
    scores is between two visitor-level tables and no heavy visitor's events
    are ever shuffled one by one. NULL visitors count towards neither figure.
    """
    per_visit_week = (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(week_start("timestamp").alias("week_start"), "visitorid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_visit_week.join(scores.select("visitorid", "churn_probability"), "visitorid", "left")
    scored_n = F.when(F.col("churn_probability").isNotNull(), F.col("n"))
    return joined.groupBy("week_start").agg(
        F.try_divide(F.sum(F.col("n") * F.col("churn_probability")), F.sum(scored_n)).alias(
            "avg_churn_probability"
        ),
        F.count("visitorid").alias("active_users"),
    )


def feature_correlations(scores: DataFrame, features: tuple[str, ...] = C.CORRELATION_FEATURES) -> DataFrame:
    """Pearson correlation of each feature with the churn score, over rows where both are present.

    Sample covariance over the product of sample deviations; NULL with fewer
    than two rows or a constant column, instead of a division error.
    """
    target = "churn_probability"
    feats = [f for f in features if f != target]
    aggs = []
    for f in feats:
        both = F.col(f).isNotNull() & F.col(target).isNotNull()
        x = F.when(both, F.col(f).cast("double"))
        y = F.when(both, F.col(target))
        r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        # Rounding can step a hair outside [-1, 1]; clamp, keeping NULL as NULL.
        aggs.append(F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias(f))
    wide = scores.agg(*aggs)
    return wide.unpivot([], feats, "feature", "correlation")


def feature_importance(correlations: DataFrame) -> DataFrame:
    """Features ranked by absolute correlation, NULLs last, ties by name; the score itself excluded.

    The input has one row per feature of a fixed list, so ranking it in one
    window is bounded by that list's length.
    """
    ranked = correlations.where(F.col("feature") != "churn_probability").withColumn(
        "abs_correlation", F.abs("correlation")
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("abs_correlation"), F.asc("feature"))
    return ranked.select("feature", "correlation", "abs_correlation", F.row_number().over(w).alias("rank"))


def feature_distribution_by_segment(scored: DataFrame, feature: str = "recency") -> DataFrame:
    """Box-plot figures of one feature per risk segment: quartiles, whiskers within 1.5 IQR, outliers.

    The quartiles are stored as a table of one row per segment and joined back, so one more
    aggregate gives the rest.
    """
    x = F.col(feature).cast("double")
    found = quantiles_by_key(scored.select(F.col("risk_segment").alias("k"), x.alias("v")), [0.25, 0.5, 0.75])
    quartiles = {name: F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))}
    box = stored(found.groupBy(F.col("k").alias("risk_segment")).agg(*quartiles.values()), "quartiles")
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    figures = scored.select("risk_segment", x.alias("x")).join(box, "risk_segment", "left").groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.first(c).alias(c) for c in quartiles],
        F.min(F.when(F.col("x") >= low, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= high, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < low) | (F.col("x") > high)).alias("outliers"),
    )
    return figures.select("risk_segment", F.lit(feature).alias("feature"), "users", *quartiles, iqr.alias("iqr"), "lower_whisker", "upper_whisker", "outliers")


def feature_summary(
    scores: DataFrame, features: tuple[str, ...] = C.SUMMARY_FEATURES, approximate: bool = False
) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of each feature."""
    specs = [QuantileSpec(f"{f}|{q}", f, q) for f in features for q in (0.25, 0.5, 0.75)]
    cuts = (approx_quantiles if approximate else exact_quantiles)(scores, specs)

    def cut(q: float) -> Column:
        expr = None
        for f in features:
            v = F.lit(cuts[f"{f}|{q}"]).cast("double")
            expr = F.when(F.col("feature") == f, v) if expr is None else expr.when(F.col("feature") == f, v)
        return expr

    def described(f: str) -> Column:
        x = F.col(f).cast("double")
        fields = (F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
        return F.struct(F.lit(f).alias("feature"), *fields)

    # One row of all features, so that each has its line even when nobody is scored.
    agg = scores.agg(F.array(*map(described, features)).alias("rows")).select(F.inline("rows"))
    return agg.select(
        "feature",
        "count",
        "mean",
        "std",
        "min",
        cut(0.25).alias("p25"),
        cut(0.5).alias("p50"),
        cut(0.75).alias("p75"),
        "max",
    )


def _ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[object, object]]:
    row = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def clv_risk_map(scored: DataFrame, bins: int | None = 20) -> DataFrame:
    """Visitors and summed activity per (segment, score bin, value bin) cell of a grid.

    With `bins=None`, the per-visitor points instead: value, score, segment and
    activity (the point size), for populations small enough to plot.
    """
    if bins is None:
        return scored.select("visitorid", "clv_estimate", "churn_probability", "risk_segment", "total_events")
    rng = _ranges(scored, ["clv_estimate"])["clv_estimate"]
    lo, hi = F.lit(rng[0]).cast("double"), F.lit(rng[1]).cast("double")
    return scored.groupBy(
        "risk_segment",
        churn_bin(F.col("churn_probability"), bins).alias("p_bin"),
        _bin(F.col("clv_estimate"), lo, hi, bins).alias("clv_bin"),
    ).agg(F.count(F.lit(1)).alias("users"), F.sum("total_events").cast("double").alias("weight"))


def rfm_map(scored: DataFrame, bins: int | None = 20) -> DataFrame:
    """Visitors, mean score and summed value per (recency bin, frequency bin) cell of a grid.

    With `bins=None`, the per-visitor points: recency, frequency, score and value.
    """
    if bins is None:
        return scored.select("visitorid", "recency", "frequency", "churn_probability", "clv_estimate")
    rng = _ranges(scored, ["recency", "frequency"])
    r_lo, r_hi = (F.lit(v).cast("double") for v in rng["recency"])
    f_lo, f_hi = (F.lit(v).cast("double") for v in rng["frequency"])
    return scored.groupBy(
        _bin(F.col("recency").cast("double"), r_lo, r_hi, bins).alias("recency_bin"),
        _bin(F.col("frequency"), f_lo, f_hi, bins).alias("frequency_bin"),
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("churn_probability").alias("avg_churn_probability"),
        F.sum("clv_estimate").alias("total_clv"),
    )


def filter_risk_segments(scored: DataFrame, segments: list[str] | tuple[str, ...]) -> DataFrame:
    """Visitors in the listed segments; an empty list keeps everyone."""
    if not segments:
        return scored
    return scored.where(F.col("risk_segment").isin(list(segments)))


def user_action_report(scored: DataFrame) -> DataFrame:
    """Per visitor: value, score, inactivity, activity, cause, action and segment."""
    return scored.select(*C.ACTION_REPORT_COLUMNS)


def segment_action_report(scored: DataFrame, segments: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Action list of the chosen segments: value, score, inactivity, activity, cause and action."""
    return user_action_report(filter_risk_segments(scored, segments))


def segment_cause_matrix(scored: DataFrame, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Per (segment, cause) cell: visitors, at-risk visitors, revenue at risk and mean value."""
    risk = _at_risk(threshold)
    return scored.groupBy("risk_segment", "churn_cause").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(risk).alias("at_risk_users"),
        F.coalesce(F.sum(F.when(risk, _risk_value())), F.lit(0.0)).alias("revenue_at_risk"),
        F.avg("clv_estimate").alias("avg_clv"),
    )


def high_value_at_risk(
    scores: DataFrame, p75_clv: float | None, threshold: float = C.DEFAULT_THRESHOLD, k: int = 10
) -> DataFrame:
    """The `k` most valuable at-risk visitors whose value is above the population's upper quartile."""
    cols = ["visitorid", "clv_estimate", "churn_probability", "recency", "total_events", "conversion_rate"]
    if p75_clv is None:
        return scores.where(F.lit(False)).select(*cols)
    cands = scores.where(_at_risk(threshold) & (F.col("clv_estimate") > F.lit(float(p75_clv))))
    return cands.orderBy(F.desc("clv_estimate"), F.asc("visitorid")).limit(k).select(*cols)


def recent_high_risk(scored: DataFrame, threshold: float = C.DEFAULT_THRESHOLD, k: int = 100) -> DataFrame:
    """The `k` at-risk visitors seen most recently, with cause and action."""
    cols = [
        "visitorid",
        "clv_estimate",
        "churn_probability",
        "recency",
        "total_events",
        "churn_cause",
        "recommendation",
    ]
    return scored.where(_at_risk(threshold)).orderBy(F.asc("recency"), F.asc("visitorid")).limit(k).select(*cols)


def preview_by_key(df: DataFrame, n: int = 10) -> DataFrame:
    """The `n` rows with the smallest visitor keys."""
    return df.orderBy("visitorid").limit(n)
