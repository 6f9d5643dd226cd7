"""Score the visitors of many populations in one run.

A population is a set of visitor totals with its own reference time and minimum number of events, such as the
shop's visitors as they stood at the end of one month. Its caps, score range and cut points form one row of a table that is
joined back to the visitors, so the plan is the same for two populations and for thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions import metrics as M
from churnkit.operators.features import clip_upper, raw_score_column, unclipped_features
from churnkit.operators.quantiles import QuantileSpec, quantiles_by_key
from churnkit.plans.checkpoints import stored
from churnkit.plans.model import CAPS, CUTS

#: Parts of a visitor's totals that no score, cause or segment depends on.
UNSCORED = ("unique_sessions", "event_types", "unique_items", "avg_events_per_day", "std_events_per_day", "max_events_per_day")


def _figures(visitors: DataFrame, specs: Sequence[QuantileSpec]) -> DataFrame:
    """One row for each population: the exact quantiles that `specs` name."""
    columns = dict.fromkeys(s.column for s in specs)
    values = F.array(*[F.struct(F.struct("population", F.lit(c).alias("column")).alias("k"), F.col(c).cast("double").alias("v")) for c in columns])
    found = quantiles_by_key(visitors.select(F.inline(values)), sorted({s.q for s in specs}))
    picked = [F.max(F.when((F.col("k.column") == s.column) & (F.col("q") == s.q), F.col("value"))).alias(s.name) for s in specs]
    # Stored, so that Spark knows how small the table is before it joins it to the visitors.
    return stored(found.groupBy("k.population").agg(*picked), "population_figures")


def score_populations(totals: DataFrame, clv: C.ClvParams = C.ClvParams()) -> DataFrame:
    """Features, churn_probability, churn_cause, recommendation and risk_segment of each population's visitors.

    `totals` has the columns of `churnkit.operators.activity.visitor_rollup`, and for each population a whole
    number `population`, its reference time `as_of` and its `min_events`. Columns named in UNSCORED may be absent; they
    are NULL then. Rows without a visitor or with too few events are left out. Other columns are kept.
    """
    for name in UNSCORED:
        if name not in totals.columns:
            totals = totals.withColumn(name, F.lit(None).cast("bigint"))
    raw = stored(unclipped_features(totals, F.col("as_of"), F.col("min_events"), clv), "population_features")
    clipped = raw.join(_figures(raw, CAPS), "population").withColumns({c: clip_upper(c, F.col(cap)) for c, cap in (("total_events", "p99_events"), ("frequency", "p99_frequency"))})
    # The largest clipped frequency is the cap itself. Recency is never missing here, so nothing stands in for it.
    raw_score = raw_score_column(clipped, F.col("p99_frequency"), F.lit(None).cast("bigint"))
    rated = stored(clipped.withColumn("raw_score", raw_score), "population_scores")
    ranges = stored(rated.groupBy("population").agg(F.min("raw_score").alias("low"), F.max("raw_score").alias("high")), "score_ranges")
    scores = rated.join(ranges, "population").withColumn("churn_probability", M.min_max_scale("raw_score", F.col("low"), F.col("high")))
    placed = scores.join(_figures(scores, CUTS), "population")
    cause, action = M.churn_cause("recency", "frequency", "cart_abandonment_rate", F.col("median_frequency"))
    segment = M.risk_segment("churn_probability", F.col("q60_churn"), F.col("q85_churn"))
    figures = [s.name for s in [*CAPS, *CUTS]]
    return placed.withColumns({"churn_cause": cause, "recommendation": action, "risk_segment": segment}).drop("raw_score", "low", "high", *figures)
