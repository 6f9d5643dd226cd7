"""Stand-alone scoring operators over any visitor-feature DataFrame.

`churnkit.plans.model.ChurnModel` chains these steps over one materialized
rollup. The functions here do the same steps one at a time on a DataFrame the
caller supplies: each population figure is one aggregate (or an exact
quantile selection), applied back as a literal, so no step joins or shuffles
visitor rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.functions import metrics as M
from churnkit.operators.features import clip_upper, raw_score_column
from churnkit.operators.quantiles import QuantileSpec, exact_quantiles


def _lit(v, dtype: str = "double"):
    return F.lit(v).cast(dtype)


def clip_outliers(df: DataFrame, cols: tuple[str, ...] = ("total_events", "frequency"), q: float = 0.99) -> DataFrame:
    """Cap each column from above at its own exact q-quantile; no row is dropped."""
    caps = exact_quantiles(df, [QuantileSpec(c, c, q) for c in cols])
    return df.withColumns({c: clip_upper(c, _lit(caps[c])).cast("double") for c in cols})


def min_max_normalize(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """(x - min) / (max - min) over the whole table; 0 for everyone when min = max."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return df.withColumn(out or col, M.min_max_scale(col, _lit(row["lo"]), _lit(row["hi"])))


def churn_raw_score(features: DataFrame) -> DataFrame:
    """The features plus `raw_score`, with the largest frequency and recency of the table."""
    row = features.agg(F.max("frequency").alias("f"), F.max("recency").alias("r")).first()
    return features.withColumn("raw_score", raw_score_column(features, _lit(row["f"]), _lit(row["r"], "bigint")))


def churn_scores(features: DataFrame) -> DataFrame:
    """The features, unchanged, plus `churn_probability`: the raw score rescaled to [0, 1]."""
    raw = churn_raw_score(features)
    return min_max_normalize(raw, "raw_score", "churn_probability").drop("raw_score")


def risk_segments(scores: DataFrame, cuts: tuple[float, float] = (0.60, 0.85)) -> DataFrame:
    """Add `risk_segment` from the exact score quantiles at `cuts`; ties go to the lower segment."""
    q = exact_quantiles(
        scores, [QuantileSpec("lo", "churn_probability", cuts[0]), QuantileSpec("hi", "churn_probability", cuts[1])]
    )
    return scores.withColumn("risk_segment", M.risk_segment("churn_probability", _lit(q["lo"]), _lit(q["hi"])))


def churn_causes(scores: DataFrame) -> DataFrame:
    """Add `churn_cause` and `recommendation` by the first matching rule; every visitor gets one."""
    median = exact_quantiles(scores, [QuantileSpec("m", "frequency", 0.5)])["m"]
    cause, action = M.churn_cause("recency", "frequency", "cart_abandonment_rate", _lit(median))
    return scores.withColumns({"churn_cause": cause, "recommendation": action})


def user_features(events: DataFrame, min_events: int = 2, clv: C.ClvParams = C.ClvParams()) -> DataFrame:
    """Valid events to one row of the 23 feature columns per visitor with at least `min_events` events."""
    from churnkit.plans.model import ChurnModel

    return ChurnModel.fit(events, C.ModelParams(min_events=min_events, clv=clv)).features()


def join_feature_blocks(base: DataFrame, *blocks: DataFrame, key: str = "visitorid") -> DataFrame:
    """Left-join per-visitor tables onto `base`; a visitor missing from a block gets 0 there."""
    out = base
    for block in blocks:
        added = [c for c in block.columns if c != key]
        out = out.join(block, key, "left").fillna(0, subset=added)
    return out


def preview(df: DataFrame, order_by: list[str] | tuple[str, ...], n: int = 10) -> DataFrame:
    """The first `n` rows in the given order (a bounded top-k, never a full sort to one task)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
