"""A churn model learned from who came back, beside the rule-based score."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.plans.checkpoints import stored
from churnkit.plans.history import outcomes

log = logging.getLogger(__name__)

#: Fewest lost and fewest kept visitors to learn from.
LEAST_OUTCOMES = 50
FOLDS = 5
#: The chance of coming back falls fast in the first days and slowly after months, so recency enters in several forms.
INPUTS = {
    "recency": "double(recency)",
    "week": "double(least(recency, 7))",
    "month": "double(least(recency, 30))",
    "log_recency": "ln(1.0D + recency)",
    "log_events": "ln(1.0D + total_events)",
    "log_frequency": "ln(1.0D + frequency)",
    "conversion": "double(conversion_rate)",
    "abandonment": "double(cart_abandonment_rate)",
    "rule": "double(churn_probability)",
}


@dataclass(frozen=True)
class LearnedChurn:
    scores: DataFrame  # visitorid, lost, churn_probability, lost_probability
    model: PipelineModel | None  # fitted on all visitors; adds `probability` to any table of scored visitors
    learned_area: float | None  # area under the ROC curve of lost_probability
    rule_area: float | None  # the same of churn_probability


def _pipeline() -> Pipeline:
    inputs = ", ".join(f"coalesce({sql}, 0.0D) AS in_{name}" for name, sql in INPUTS.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {inputs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"in_{name}" for name in INPUTS], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="label", regParam=1e-4, maxIter=50),
    ])


def learn_churn(events: DataFrame, model_dir: str | None = None, days: int = 90, params: C.ModelParams = C.ModelParams()) -> LearnedChurn:
    """Learn from the visitors' last `days` who is lost, and score each by a model that never saw its own outcome.

    Visitors are dealt to five folds by a hash of their key; each fold is scored by a logistic regression fitted on the other
    four. The inputs come from events up to the cutoff alone. One more model, fitted on all visitors, is for
    scoring current ones; it is saved to `model_dir` if that is given. With fewer than 50 lost or 50 kept visitors nothing is learned, and
    lost_probability is NULL.
    """
    known = outcomes(events, days, params).withColumns({"label": F.col("lost").cast("double"), "fold": F.pmod(F.xxhash64("visitorid"), F.lit(FOLDS))})
    known = stored(known, "churn_outcomes")
    columns = ["visitorid", "lost", "churn_probability"]
    if min(known.agg(F.count_if("lost"), F.count_if(~F.col("lost"))).first()) < LEAST_OUTCOMES:
        return LearnedChurn(known.select(*columns, F.lit(None).cast("double").alias("lost_probability")), None, None, None)
    parts = []
    for fold in range(FOLDS):
        fitted = _pipeline().fit(known.where(F.col("fold") != fold))
        chance = vector_to_array("probability")[1].alias("lost_probability")
        parts.append(fitted.transform(known.where(F.col("fold") == fold)).select(*columns, "label", chance))
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    scores = stored(scores, "learned_scores")
    learned, rule = (BinaryClassificationEvaluator(rawPredictionCol=c).evaluate(scores) for c in ("lost_probability", "churn_probability"))
    log.info("area under the ROC curve: %.3f learned, %.3f by rules", learned, rule)
    model = _pipeline().fit(known)
    if model_dir:
        model.save(model_dir)
    return LearnedChurn(scores.drop("label"), model, learned, rule)
