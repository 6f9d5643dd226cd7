"""The scored-visitor model: features, churn score, segments and causes.

Plan: the event log is reduced once to the visitor rollup, which is written
to shared storage under the checkpoint folder and read back. The population
figures are then computed in four small steps over that rollup: the
reference time; the p99 caps; the raw score range; and the cut points of
score, frequency and value. Each returns a few scalars. Every output table is a narrow projection
of the stored rollup with those scalars as literals: no further shuffle and no
recomputation of the log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions import metrics as M
from churnkit.operators.activity import visitor_rollup
from churnkit.functions.parsing import time_literal
from churnkit.operators.features import (
    FEATURE_COLUMNS,
    SCORE_COLUMNS,
    SCORED_COLUMNS,
    clipped_features,
    raw_score_column,
    unclipped_features,
)
from churnkit.operators.quantiles import QuantileSpec, approx_quantiles, exact_quantiles
from churnkit.plans.checkpoints import materialize


CAPS = [QuantileSpec("p99_events", "total_events", 0.99), QuantileSpec("p99_frequency", "frequency", 0.99)]
CUTS = [
    QuantileSpec("q60_churn", "churn_probability", 0.60),
    QuantileSpec("q85_churn", "churn_probability", 0.85),
    QuantileSpec("median_frequency", "frequency", 0.50),
    QuantileSpec("p75_clv", "clv_estimate", 0.75),
]


def _lit(value, dtype: str) -> Column:
    return F.lit(value).cast(dtype)


@dataclass(frozen=True)
class PopulationStats:
    """Scalars that tie every visitor's score to the population."""

    as_of: object = None  # latest valid event time of the whole log
    users: int = 0  # scored visitors
    p99_events: float | None = None
    p99_frequency: float | None = None
    max_frequency: float | None = None  # of clipped frequency
    max_recency: int | None = None
    score_min: float | None = None
    score_max: float | None = None
    q60_churn: float | None = None
    q85_churn: float | None = None
    median_frequency: float | None = None  # of clipped frequency
    p75_clv: float | None = None


class ChurnModel:
    """Scores every visitor of an event log with at least `min_events` valid events.

    Build with `ChurnModel.fit(valid_events, params)`. The tables it returns
    are lazily planned projections of one checkpointed visitor rollup.
    """

    def __init__(self, rollup: DataFrame, params: C.ModelParams, stats: PopulationStats):
        self.rollup = rollup
        self.params = params
        self.stats = stats

    # -- construction ---------------------------------------------------------------

    @classmethod
    def fit(cls, events: DataFrame, params: C.ModelParams | None = None) -> "ChurnModel":
        """Fit on valid events (rows with a time)."""
        return cls.fit_rollup(visitor_rollup(events), params)

    @classmethod
    def fit_rollup(cls, rollup: DataFrame, params: C.ModelParams | None = None) -> "ChurnModel":
        """Fit on a visitor rollup (see `churnkit.operators.activity.visitor_rollup`)."""
        return cls.fit_materialized(materialize(rollup, "visitor_rollup"), params)

    @classmethod
    def fit_materialized(cls, rollup: DataFrame, params: C.ModelParams | None = None) -> "ChurnModel":
        """Fit on a rollup already written to shared storage, e.g. to fit several settings on one rollup."""
        params = params or C.ModelParams()
        return cls(rollup, params, cls._population(rollup, params))

    @classmethod
    def _population(cls, rollup: DataFrame, params: C.ModelParams) -> PopulationStats:
        eligible = F.col("visitorid").isNotNull() & (F.col("event_count") >= params.min_events)
        head = rollup.agg(
            F.max("last_activity").alias("as_of"),
            F.count_if(eligible).alias("users"),
            F.min(F.when(eligible, F.col("last_activity"))).alias("oldest_last"),
        ).first()
        stats = PopulationStats(as_of=head["as_of"], users=int(head["users"]))
        if stats.users == 0:
            return stats
        raw = unclipped_features(rollup, cls._as_of_lit(stats), params.min_events, params.clv)
        caps = exact_quantiles(raw, CAPS)
        # The largest clipped frequency is the cap itself, which never exceeds the maximum.
        stats = replace(stats, max_frequency=caps["p99_frequency"], **caps)
        feats = clipped_features(raw, _lit(stats.p99_events, "double"), _lit(stats.p99_frequency, "double"))
        # Recency falls as the last event gets later, so its maximum is the oldest last event's.
        max_recency = (head["as_of"] - head["oldest_last"]) // dt.timedelta(days=1)
        stats = replace(stats, max_recency=max_recency)
        score = raw_score_column(feats, _lit(stats.max_frequency, "double"), _lit(stats.max_recency, "bigint"))
        srange = feats.select(score.alias("s")).agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
        stats = replace(stats, score_min=srange["lo"], score_max=srange["hi"])
        scored = feats.withColumn("churn_probability", cls._probability(feats, stats))
        cuts = (approx_quantiles if params.approximate_quantiles else exact_quantiles)(scored, CUTS)
        return replace(stats, **cuts)

    # -- literals ---------------------------------------------------------------------

    @staticmethod
    def _as_of_lit(stats: PopulationStats) -> Column:
        return time_literal(stats.as_of)

    @staticmethod
    def _probability(features: DataFrame, stats: PopulationStats) -> Column:
        s = raw_score_column(features, _lit(stats.max_frequency, "double"), _lit(stats.max_recency, "bigint"))
        return M.min_max_scale(s, _lit(stats.score_min, "double"), _lit(stats.score_max, "double"))

    # -- tables -----------------------------------------------------------------------

    def unclipped(self) -> DataFrame:
        return unclipped_features(self.rollup, self._as_of_lit(self.stats), self.params.min_events, self.params.clv)

    def features(self) -> DataFrame:
        """One row per scored visitor with the 23 feature columns."""
        if self.stats.users == 0:
            return self.unclipped().select(*FEATURE_COLUMNS)
        s = self.stats
        return clipped_features(self.unclipped(), _lit(s.p99_events, "double"), _lit(s.p99_frequency, "double"))

    def raw_scores(self) -> DataFrame:
        """visitorid and the raw score before normalization."""
        f = self.features()
        s = self.stats
        return f.select(
            "visitorid",
            raw_score_column(f, _lit(s.max_frequency, "double"), _lit(s.max_recency, "bigint")).alias("raw_score"),
        )

    def scores(self) -> DataFrame:
        """The features plus `churn_probability` in [0, 1]."""
        f = self.features()
        return f.withColumn("churn_probability", self._probability(f, self.stats)).select(*SCORE_COLUMNS)

    def scored(self) -> DataFrame:
        """The scores plus cause, recommended action and risk segment."""
        s = self.stats
        sc = self.scores()
        cause, action = M.churn_cause(
            "recency", "frequency", "cart_abandonment_rate", _lit(s.median_frequency, "double")
        )
        segment = M.risk_segment("churn_probability", _lit(s.q60_churn, "double"), _lit(s.q85_churn, "double"))
        return sc.withColumns({"churn_cause": cause, "recommendation": action, "risk_segment": segment}).select(
            *SCORED_COLUMNS
        )

    def approximate_quantiles(self, accuracy: int = 10_000) -> PopulationStats:
        """The cut points of this model's columns from `percentile_approx` sketches (rank error 1/accuracy)."""
        if self.stats.users == 0:
            return replace(self.stats, p99_events=None, p99_frequency=None, q60_churn=None, q85_churn=None,
                           median_frequency=None, p75_clv=None)
        raw = approx_quantiles(self.unclipped(), CAPS, accuracy)
        cuts = {} if self.params.approximate_quantiles else approx_quantiles(self.scores(), CUTS, accuracy)
        return replace(self.stats, **raw, **cuts)

    def population_quantiles(self, stats: PopulationStats | None = None) -> DataFrame:
        """One row of the cut points behind clipping, segments, causes and the high-value list."""
        s = stats or self.stats
        spark = self.rollup.sparkSession
        cols = ["p99_events", "p99_frequency", "q60_churn", "q85_churn", "p75_clv", "median_frequency"]
        return spark.range(1).select(*[_lit(getattr(s, c), "double").alias(c) for c in cols])
