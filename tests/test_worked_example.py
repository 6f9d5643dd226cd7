"""A 20-row event log whose features, scores, labels and scenarios were worked out by hand.

The rows are made up for the test; each visitor exercises one rule:
1 recency 0 and a median frequency; 2 a midnight crossing and the lapsed boost;
3 a repeated time, an unknown event, a NULL item and both p99 caps;
4 negative cart abandonment and a repeated purchase id; 5 recency exactly 90;
6 a buyer at 91 days; 7 dropped by the minimum-event rule yet setting "now".
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.operators import reports as R
from churnkit.operators import scenarios as S
from churnkit.plans.model import ChurnModel

ROWS = [
    ("2015-08-30 10:00:00", 1, "view", 10, None),
    ("2015-08-30 10:05:00", 1, "addtocart", 10, None),
    ("2015-08-30 10:10:00", 1, "transaction", 10, 9001),
    ("2015-08-31 13:00:00", 1, "view", 11, None),
    ("2015-05-01 23:00:00", 2, "view", 12, None),
    ("2015-05-02 01:00:00", 2, "view", 12, None),
    ("2015-08-20 09:00:00", 3, "view", 13, None),
    ("2015-08-20 09:00:00", 3, "addtocart", 13, None),
    ("2015-08-20 09:01:00", 3, "addtocart", 14, None),
    ("2015-08-20 09:02:00", 3, "view", 14, None),
    ("2015-08-20 09:03:00", 3, "view", 15, None),
    ("2015-08-20 09:04:00", 3, "search", None, None),
    ("2015-07-01 08:00:00", 4, "addtocart", 16, None),
    ("2015-07-01 08:30:00", 4, "transaction", 16, 9002),
    ("2015-07-01 08:30:00", 4, "transaction", 17, 9002),
    ("2015-05-10 12:00:00", 5, "view", 18, None),
    ("2015-06-03 12:00:00", 5, "view", 19, None),
    ("2015-05-20 12:00:00", 6, "view", 20, None),
    ("2015-06-02 12:00:00", 6, "transaction", 20, 9003),
    ("2015-09-01 12:00:00", 7, "view", 21, None),
]

EXPECTED = {
    # column: values for visitors 1..6
    "total_events": [4, 2, 5.9, 3, 2, 2],
    "unique_sessions": [4, 2, 5, 2, 2, 2],
    "event_types": [3, 1, 3, 2, 1, 2],
    "unique_items": [2, 1, 3, 2, 2, 1],
    "total_transactions": [1, 0, 0, 2, 0, 1],
    "activity_span": [1, 0, 0, 0, 24, 13],
    "recency": [0, 122, 12, 62, 90, 91],
    "frequency": [2, 2, 5.85, 3, 0.08, 0.142857],
    "view": [2, 2, 3, 0, 2, 1],
    "addtocart": [1, 0, 2, 1, 0, 0],
    "transaction": [1, 0, 0, 2, 0, 1],
    "conversion_rate": [0.25, 0, 0, 0.666667, 0, 0.5],
    "cart_abandonment_rate": [0, 0, 1, -1, 0, 0],
    "view_to_cart_rate": [0.5, 0, 0.666667, 0, 0, 0],
    "avg_events_per_day": [2, 1, 6, 3, 1, 1],
    "std_events_per_day": [1.414214, 0, 0, 0, 0, 0],
    "max_events_per_day": [3, 1, 6, 3, 1, 1],
    "clv_estimate": [100, 40, 120, 119.301118, 40, 46.844652],
    "churn_probability": [0.265932, 1, 0.287764, 0, 0.835911, 0.640139],
}
RAW = [0.470712, 0.953175, 0.485061, 0.295929, 0.845328, 0.716658]
SEGMENTS = ["Low Risk", "High Risk", "Low Risk", "Low Risk", "Medium Risk", "Low Risk"]
CAUSES = [
    "Multiple Factors",
    "High Recency (Long Inactivity)",
    "High Cart Abandonment",
    "Multiple Factors",
    "Low Activity Frequency",
    "High Recency (Long Inactivity)",
]


def close(a, b, tol=1e-6):
    return math.isclose(float(a), float(b), abs_tol=tol)


@pytest.fixture(scope="module")
def example(spark):
    rows = [(dt.datetime.fromisoformat(t), v, e, i, x) for t, v, e, i, x in ROWS]
    events = spark.createDataFrame(
        rows, "timestamp timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"
    )
    return ChurnModel.fit(events)


def test_features_scores_segments_and_causes(example):
    scored = {r["visitorid"]: r for r in example.scored().collect()}
    assert sorted(scored) == [1, 2, 3, 4, 5, 6]
    for col, values in EXPECTED.items():
        for vid, want in zip(range(1, 7), values):
            assert close(scored[vid][col], want), (col, vid, scored[vid][col], want)
    raw = {r["visitorid"]: r["raw_score"] for r in example.raw_scores().collect()}
    for vid, want in zip(range(1, 7), RAW):
        assert close(raw[vid], want)
    assert [scored[v]["risk_segment"] for v in range(1, 7)] == SEGMENTS
    assert [scored[v]["churn_cause"] for v in range(1, 7)] == CAUSES


def test_cut_points(example):
    s = example.stats
    assert close(s.q60_churn, 0.640139)
    assert close(s.q85_churn, 0.876933)
    assert close(s.median_frequency, 2)
    assert close(s.p75_clv, 114.475838)
    assert s.as_of == dt.datetime(2015, 9, 1, 12, 0)


def test_rankings_and_sweep(example):
    assert R.high_value_at_risk(example.scores(), example.stats.p75_clv).count() == 0
    assert [r["visitorid"] for r in R.recent_high_risk(example.scored()).collect()] == [5, 2]
    sweep = S.threshold_sweep(example.scores())
    assert [r["users_at_risk"] for r in sweep.orderBy("threshold").collect()] == [5, 5, 3, 3, 3, 3, 2, 2, 1]
    assert sweep.orderBy("threshold").collect()[2]["threshold"] == 0.1 + 2 * 0.1


@pytest.mark.parametrize(
    "scenario, at_risk, revenue, mean_clv",
    [
        (C.Scenario(), 2, 73.436453, 77.357628),
        (C.Scenario(transaction_increase=50), 2, 73.436453, 99.536443),
        (C.Scenario(recency_reduction=50), 3, 125.689397, 86.818450),
        (C.Scenario(clv=C.ClvParams(decay_factor=30)), 2, 73.436453, 55.553570),
    ],
)
def test_scenarios(example, scenario, at_risk, revenue, mean_clv):
    scen = S.scenario_scores(example.features(), scenario, example.stats.max_frequency)
    row = S.scenario_revenue_at_risk(scen, 77.690962).first()
    assert row["at_risk_users"] == at_risk
    assert close(row["revenue_at_risk"], revenue)
    assert close(row["avg_clv"], mean_clv)


def test_base_overview(example):
    row = R.churn_overview(example.scores()).first()
    assert row["at_risk_users"] == 2
    assert close(row["revenue_at_risk"], 73.436453)
    assert close(row["avg_clv"], 77.690962)


def test_grid_passes_match_single_scenarios(example, spark):
    grid = spark.createDataFrame(
        [
            (1, "base", 100.0, 120.0, 20.0, 0.0, 0.0, 0.7),
            (2, "half", 100.0, 120.0, 20.0, 50.0, 0.0, 0.7),
            (3, "copy", 100.0, 120.0, 20.0, 50.0, 0.0, 0.7),
        ],
        "scenario_id bigint, scenario_name string, avg_transaction_value double, decay_factor double, "
        "base_event_value double, recency_reduction double, transaction_increase double, churn_threshold double",
    )
    got = {r["scenario_id"]: r for r in S.scenario_grid_comparison(example.features(), grid, 77.69).collect()}
    assert got[2]["at_risk_users"] == 3 and close(got[2]["revenue_at_risk"], 125.689397)
    assert got[2]["revenue_at_risk"] == got[3]["revenue_at_risk"]
    surface = S.scenario_threshold_surface(example.features(), grid).where(F.col("scenario_id") == 1)
    assert [r["users_at_risk"] for r in surface.orderBy("threshold").collect()] == [5, 5, 3, 3, 3, 3, 2, 2, 1]
