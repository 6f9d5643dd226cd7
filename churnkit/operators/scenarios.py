"""What-if scenarios: rescore every visitor under shorter inactivity and more purchases.

A scenario scales each visitor's recency and purchase events, recomputes the
value estimate from the clipped event count and rescales the raw score over
the scenario's own range.

A stored grid stays a table. Visitors alike in everything a score reads (days,
counts and their ratios) are counted as one group. Each distinct setting is paired
with every group once, and the pairs are summed per setting in the task that makes
them, before any shuffle. The range of the raw score depends on the cut to recency alone, so
a first pass finds it per cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions import metrics as M
from churnkit.plans.checkpoints import stored

# Sweep thresholds 0.1 + i * 0.1 in double precision, so 0.30000000000000004
# and 0.7000000000000001 appear as computed.
SWEEP_THRESHOLDS = tuple(0.1 + i * 0.1 for i in range(9))


@dataclass(frozen=True)
class _Cols:
    recency: Column
    transaction: Column
    clv: Column
    raw: Column


def _scenario_columns(scenario: C.Scenario, max_frequency: Column) -> _Cols:
    rec = F.col("recency").cast("double") * F.lit(1.0 - scenario.recency_reduction / 100.0)
    tx = F.col("transaction").cast("double") * F.lit(1.0 + scenario.transaction_increase / 100.0)
    clv = M.clv_estimate(tx, F.col("total_events"), rec, scenario.clv)
    raw = M.raw_churn_score(
        rec,
        F.col("frequency"),
        F.col("conversion_rate"),
        F.col("cart_abandonment_rate"),
        F.col("total_transactions"),
        max_frequency,
    )
    return _Cols(rec, tx, clv, raw)


def _score_ranges(features: DataFrame, cols: list[_Cols]) -> list[tuple[float | None, float | None]]:
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c.raw).alias(f"lo{i}"), F.max(c.raw).alias(f"hi{i}")]
    row = features.agg(*aggs).first()
    return [(row[f"lo{i}"], row[f"hi{i}"]) for i in range(len(cols))]


def _max_frequency(features: DataFrame, max_frequency: float | None) -> Column:
    if max_frequency is None:
        max_frequency = features.agg(F.max("frequency")).first()[0]
    return F.lit(max_frequency).cast("double")


def scenario_scores(features: DataFrame, scenario: C.Scenario, max_frequency: float | None = None) -> DataFrame:
    """Per visitor under the scenario: recency, purchase events, value estimate and churn score.

    `transaction_increase` changes value only, never the score.
    """
    fmax = _max_frequency(features, max_frequency)
    cols = _scenario_columns(scenario, fmax)
    lo, hi = _score_ranges(features, [cols])[0]
    p = M.min_max_scale(cols.raw, F.lit(lo).cast("double"), F.lit(hi).cast("double"))
    return features.select(
        "visitorid",
        cols.recency.alias("recency"),
        cols.transaction.alias("transaction"),
        cols.clv.alias("clv_estimate"),
        p.alias("churn_probability"),
    )


def _risk_aggs(p: Column, clv: Column, threshold: float, prefix: str) -> list[Column]:
    risk = p > F.lit(float(threshold))
    return [
        F.count_if(risk).alias(f"{prefix}_n"),
        F.coalesce(F.sum(F.when(risk, clv * p)), F.lit(0.0)).alias(f"{prefix}_rev"),
    ]


def scenario_revenue_at_risk(
    scenario_scored: DataFrame, base_avg_clv: float | None, threshold: float = C.DEFAULT_THRESHOLD
) -> DataFrame:
    """One row of at-risk figures under a scenario, beside the base mean value."""
    p, clv = F.col("churn_probability"), F.col("clv_estimate")
    agg = scenario_scored.agg(
        F.count(F.lit(1)).alias("users"),
        *_risk_aggs(p, clv, threshold, "r"),
        F.avg(clv).alias("avg_clv"),
    )
    return agg.select(
        F.col("r_n").alias("at_risk_users"),
        F.coalesce(F.try_divide(F.col("r_n").cast("double"), F.col("users")), F.lit(0.0)).alias("churn_rate"),
        F.col("r_rev").alias("revenue_at_risk"),
        F.coalesce(F.try_divide(F.col("r_rev"), F.col("r_n")), F.lit(0.0)).alias("revenue_per_at_risk_user"),
        "avg_clv",
        F.lit(base_avg_clv).cast("double").alias("base_avg_clv"),
    )


def threshold_sweep(scenario_scored: DataFrame, thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Visitors and revenue at risk at each threshold, from one pass of conditional aggregates."""
    p, clv = F.col("churn_probability"), F.col("clv_estimate")
    aggs = [a for i, t in enumerate(thresholds) for a in _risk_aggs(p, clv, t, f"t{i}")]
    wide = scenario_scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.col(f"t{i}_n").alias("users_at_risk"),
                F.col(f"t{i}_rev").alias("revenue_at_risk"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(F.inline(rows))


SETTINGS = ("recency_reduction", "transaction_increase", "avg_transaction_value", "decay_factor", "base_event_value")


def _typed_grid(grid: DataFrame) -> DataFrame:
    return grid.select("scenario_id", "scenario_name", *[F.col(c).cast("double").alias(c) for c in (*SETTINGS, "churn_threshold")])


def _rescored(features: DataFrame, settings: DataFrame, max_frequency: float | None) -> DataFrame:
    """Score `p` and `clv` of every group of `visitors` alike under every row of `settings`, beside that row's columns."""
    fmax = _max_frequency(features, max_frequency)
    inputs = ("recency", "transaction", "total_events", "frequency", "conversion_rate", "cart_abandonment_rate", "total_transactions")
    groups = features.groupBy(*inputs).agg(F.count(F.lit(1)).alias("visitors"))
    # The groups take little room; dealt out anew, their pairs keep every core busy.
    groups = groups.repartition(int(features.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rec = F.col("recency").cast("double") * (F.lit(1.0) - F.col("recency_reduction") / F.lit(100.0))
    raw = M.raw_churn_score(rec, *inputs[3:], fmax)
    cuts = settings.select("recency_reduction").distinct()
    ranges = groups.crossJoin(cuts).groupBy("recency_reduction").agg(F.min(raw).alias("lo"), F.max(raw).alias("hi"))
    tx = F.col("transaction").cast("double") * (F.lit(1.0) + F.col("transaction_increase") / F.lit(100.0))
    clv = M.clv_estimate(tx, F.col("total_events"), rec, C.ClvParams(*map(F.col, SETTINGS[2:])))
    pairs = groups.crossJoin(stored(settings.join(ranges, "recency_reduction"), "scenario_settings"))
    figures = F.struct(M.min_max_scale(raw, F.col("lo"), F.col("hi")).alias("p"), clv.alias("clv"))
    # As a generated row, the score is computed once; as a column, once for each place that reads it.
    return pairs.select(*settings.columns, "visitors", F.inline(F.array(figures)))


def scenario_grid_comparison(
    features: DataFrame, grid: DataFrame, base_avg_clv: float | None, max_frequency: float | None = None
) -> DataFrame:
    """Every stored scenario under its own settings and threshold: at-risk figures and mean value.

    A scenario that lacks a setting has no visitors at risk and no mean value.
    """
    grid = _typed_grid(grid)
    keys = [*SETTINGS, "churn_threshold"]
    risk = F.col("p") > F.col("churn_threshold")
    figures = _rescored(features, grid.select(*keys).distinct(), max_frequency).groupBy(*keys).agg(
        F.sum("visitors").alias("users"),
        F.sum(F.when(risk, F.col("visitors"))).alias("n"),
        F.sum(F.when(risk, F.col("clv") * F.col("p") * F.col("visitors"))).alias("revenue"),
        (F.sum(F.col("clv") * F.col("visitors")) / F.sum("visitors")).alias("avg_clv"),
    )
    n, revenue = F.coalesce("n", F.lit(0)), F.coalesce("revenue", F.lit(0.0))
    return grid.join(figures, keys, "left").select(
        "scenario_id",
        "scenario_name",
        n.alias("at_risk_users"),
        F.coalesce(F.try_divide(n.cast("double"), F.col("users")), F.lit(0.0)).alias("churn_rate"),
        revenue.alias("revenue_at_risk"),
        F.coalesce(F.try_divide(revenue, n), F.lit(0.0)).alias("revenue_per_at_risk_user"),
        "avg_clv",
        F.lit(base_avg_clv).cast("double").alias("base_avg_clv"),
    )


def scenario_threshold_surface(
    features: DataFrame,
    grid: DataFrame,
    max_frequency: float | None = None,
    thresholds: tuple[float, ...] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """For every stored scenario, visitors and revenue at risk at each sweep threshold."""
    grid = _typed_grid(grid)
    # Visitors that exceed i thresholds count at each of the first i.
    exceeded = sum((F.col("p") > F.lit(t)).cast("int") for t in thresholds)
    levels = _rescored(features, grid.select(*SETTINGS).distinct(), max_frequency).groupBy(*SETTINGS, exceeded.alias("exceeded"))
    levels = levels.agg(F.sum("visitors").alias("n"), F.sum(F.col("clv") * F.col("p") * F.col("visitors")).alias("revenue"))
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(t).alias("threshold")) for i, t in enumerate(thresholds)])
    figures = levels.select("*", F.inline(steps)).where("exceeded > step").groupBy(*SETTINGS, "threshold").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    return grid.select("scenario_id", *SETTINGS, F.inline(steps)).join(figures, [*SETTINGS, "threshold"], "left").select(
        "scenario_id", "threshold", F.coalesce("n", F.lit(0)).alias("users_at_risk"), F.coalesce("revenue", F.lit(0.0)).alias("revenue_at_risk")
    )
