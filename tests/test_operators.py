"""Stand-alone operators agree with the fitted model and with brute force."""

from __future__ import annotations

import pytest

from churnkit.operators import activity as A
from churnkit.operators import reports as R
from churnkit.operators import scoring as SC
from churnkit.plans import jobs


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return jobs.model(spark, sf001)


def by_key(df, col):
    return {r["visitorid"]: r[col] for r in df.collect()}


def test_stepwise_scoring_matches_the_model(fitted):
    unclipped = fitted.unclipped().select(*fitted.features().columns)
    feats = SC.clip_outliers(unclipped)
    want_f = by_key(fitted.features(), "frequency")
    assert by_key(feats, "frequency") == pytest.approx(want_f)
    scores = SC.churn_scores(feats)
    assert by_key(scores, "churn_probability") == pytest.approx(by_key(fitted.scores(), "churn_probability"))
    labelled = SC.churn_causes(SC.risk_segments(scores))
    scored = fitted.scored()
    assert by_key(labelled, "risk_segment") == by_key(scored, "risk_segment")
    assert by_key(labelled, "churn_cause") == by_key(scored, "churn_cause")
    raw = SC.churn_raw_score(feats)
    assert by_key(raw, "raw_score") == pytest.approx(by_key(fitted.raw_scores(), "raw_score"))


def test_min_max_and_blocks(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 6.0)], "visitorid bigint, x double")
    assert by_key(SC.min_max_normalize(df, "x"), "x") == {1: 0.0, 2: 0.5, 3: 1.0}
    flat = spark.createDataFrame([(1, 5.0), (2, 5.0)], "visitorid bigint, x double")
    assert set(by_key(SC.min_max_normalize(flat, "x"), "x").values()) == {0.0}
    block = spark.createDataFrame([(1, 7)], "visitorid bigint, y bigint")
    assert by_key(SC.join_feature_blocks(df, block), "y") == {1: 7, 2: 0, 3: 0}
    assert [r["visitorid"] for r in SC.preview(df, ["x"], 2).collect()] == [1, 2]


def test_all_event_types(spark, sf001):
    ev = jobs.valid_events(spark, sf001)
    wide = A.event_type_counts(ev, all_types=True)
    counts = {(r["visitorid"], r["event"]): r["events"] for r in A.event_value_counts(ev).collect()}
    names = wide.columns[1:]
    for row in wide.orderBy("visitorid").limit(50).collect():
        vid = row[0]
        for name, value in zip(names, row[1:]):
            event = name[len("event="):].rstrip("'") if name.startswith("event=") else name
            assert value == counts.get((vid, event), 0), (vid, name)
    assert {"view", "addtocart", "transaction", "event=search", "event=View"} <= set(wide.columns)


def test_user_action_report_columns(fitted):
    assert R.user_action_report(fitted.scored()).columns == [
        "visitorid", "clv_estimate", "churn_probability", "recency", "total_events",
        "churn_cause", "recommendation", "risk_segment",
    ]


def test_reference_time_and_calendar_buckets(spark, sf001, fitted):
    import datetime as dt

    from churnkit.functions.metrics import calendar_buckets
    from churnkit.operators.features import attach_reference_time

    events = jobs.valid_events(spark, sf001)
    row = attach_reference_time(fitted.features(), events).first()
    assert row["as_of"] == fitted.stats.as_of
    df = spark.createDataFrame([(dt.datetime(2022, 6, 5, 23, 59),)], "t timestamp_ntz")
    day, week = calendar_buckets("t")
    assert tuple(df.select(day, week).first()) == (dt.date(2022, 6, 5), dt.date(2022, 5, 30))
