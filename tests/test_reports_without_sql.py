"""Reports whose result SQL does not state directly, checked against brute force on collected rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from churnkit import config as C
from churnkit.operators import reports as R
from churnkit.operators import scenarios as S
from churnkit.plans import jobs


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return jobs.model(spark, sf001)


@pytest.fixture(scope="module")
def scored_rows(fitted):
    return [r.asDict() for r in fitted.scored().collect()]


def interp(xs, q):
    xs = sorted(xs)
    pos = (len(xs) - 1) * q
    lo = math.floor(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def grid_bin(x, lo, hi, bins=20):
    if hi <= lo:
        return 1
    return min(max(math.floor(bins * (x - lo) / (hi - lo)) + 1, 1), bins)


def test_box_plot_by_segment(fitted, scored_rows):
    got = {r["risk_segment"]: r for r in R.feature_distribution_by_segment(fitted.scored(), "recency").collect()}
    for seg in {r["risk_segment"] for r in scored_rows}:
        xs = [float(r["recency"]) for r in scored_rows if r["risk_segment"] == seg]
        q1, med, q3 = interp(xs, 0.25), interp(xs, 0.5), interp(xs, 0.75)
        iqr = q3 - q1
        lw = min(x for x in xs if x >= q1 - 1.5 * iqr)
        uw = max(x for x in xs if x <= q3 + 1.5 * iqr)
        g = got[seg]
        assert g["users"] == len(xs)
        assert g["q1"] == pytest.approx(q1) and g["median"] == pytest.approx(med) and g["q3"] == pytest.approx(q3)
        assert g["lower_whisker"] == lw and g["upper_whisker"] == uw
        assert g["outliers"] == sum(x < lw or x > uw for x in xs)


def test_clv_risk_map(fitted, scored_rows):
    lo = min(r["clv_estimate"] for r in scored_rows)
    hi = max(r["clv_estimate"] for r in scored_rows)
    want: dict = {}
    for r in scored_rows:
        key = (r["risk_segment"], min(math.floor(r["churn_probability"] * 20) + 1, 20), grid_bin(r["clv_estimate"], lo, hi))
        n, w = want.get(key, (0, 0.0))
        want[key] = (n + 1, w + r["total_events"])
    got = {(r["risk_segment"], r["p_bin"], r["clv_bin"]): (r["users"], r["weight"]) for r in R.clv_risk_map(fitted.scored()).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1])
    assert sum(v[0] for v in got.values()) == len(scored_rows)


def test_rfm_map(fitted, scored_rows):
    rl, rh = min(r["recency"] for r in scored_rows), max(r["recency"] for r in scored_rows)
    fl, fh = min(r["frequency"] for r in scored_rows), max(r["frequency"] for r in scored_rows)
    want: dict = {}
    for r in scored_rows:
        key = (grid_bin(float(r["recency"]), rl, rh), grid_bin(r["frequency"], fl, fh))
        want.setdefault(key, []).append(r)
    got = {(r["recency_bin"], r["frequency_bin"]): r for r in R.rfm_map(fitted.scored()).collect()}
    assert set(got) == set(want)
    for k, rows in want.items():
        assert got[k]["users"] == len(rows)
        assert got[k]["avg_churn_probability"] == pytest.approx(np.mean([r["churn_probability"] for r in rows]))
        assert got[k]["total_clv"] == pytest.approx(sum(r["clv_estimate"] for r in rows))


def test_grid_matches_one_scenario_at_a_time(spark, sf001, fitted):
    grid = spark.read.parquet(os.path.join(sf001, "scenario_grid.parquet"))
    base = R.churn_overview(fitted.scores()).first()["avg_clv"]
    got = {r["scenario_id"]: r for r in S.scenario_grid_comparison(fitted.features(), grid, base, fitted.stats.max_frequency).collect()}
    surface = S.scenario_threshold_surface(fitted.features(), grid, fitted.stats.max_frequency).collect()
    for row in grid.orderBy("scenario_id").limit(6).collect():
        clv = C.ClvParams(row.avg_transaction_value, row.decay_factor, row.base_event_value)
        scenario = C.Scenario(clv, row.recency_reduction, row.transaction_increase)
        scen = S.scenario_scores(fitted.features(), scenario, fitted.stats.max_frequency)
        one = S.scenario_revenue_at_risk(scen, base, row.churn_threshold).first()
        g = got[row.scenario_id]
        assert g["at_risk_users"] == one["at_risk_users"]
        assert g["revenue_at_risk"] == pytest.approx(one["revenue_at_risk"])
        assert g["avg_clv"] == pytest.approx(one["avg_clv"])
        sweep = {r["threshold"]: r for r in S.threshold_sweep(scen).collect()}
        for s in surface:
            if s["scenario_id"] == row.scenario_id:
                assert s["users_at_risk"] == sweep[s["threshold"]]["users_at_risk"]
                assert s["revenue_at_risk"] == pytest.approx(sweep[s["threshold"]]["revenue_at_risk"])


def test_sampled_overview_laws(spark, sf001):
    row = jobs.sampled_churn_overview(spark, sf001).first()
    assert 0 < row["total_users"] <= 5000
    assert row["at_risk_users"] <= row["total_users"]
    assert 0 <= row["churn_rate"] <= 1 and row["revenue_at_risk"] >= 0


def test_approximate_variants_stay_within_their_bounds(spark, sf001, fitted):
    exact = fitted.stats
    approx = jobs.approx_population_quantiles(spark, sf001).first()
    scores = fitted.scores().collect()
    unclipped = fitted.unclipped().collect()

    def rank_ok(values, q, v):
        xs = sorted(values)
        m = len(xs)
        ranks = [i for i, x in enumerate(xs) if x == v]
        return ranks and min(abs(i - q * (m - 1)) for i in ranks) <= 0.01 * m

    assert rank_ok([r["total_events"] for r in unclipped], 0.99, approx.p99_events)
    assert rank_ok([r["frequency"] for r in unclipped], 0.99, approx.p99_frequency)
    assert rank_ok([r["churn_probability"] for r in scores], 0.60, approx.q60_churn)
    assert rank_ok([r["churn_probability"] for r in scores], 0.85, approx.q85_churn)
    assert rank_ok([r["clv_estimate"] for r in scores], 0.75, approx.p75_clv)
    assert approx.q60_churn <= approx.q85_churn and exact.q60_churn is not None
    segs = jobs.approx_risk_segments(spark, sf001).collect()
    for r in segs:
        p = r["churn_probability"]
        want = C.LOW_RISK if p <= approx.q60_churn else C.MEDIUM_RISK if p <= approx.q85_churn else C.HIGH_RISK
        assert r["risk_segment"] == want
    summary = {r["feature"]: r for r in jobs.approx_feature_summary(spark, sf001).collect()}
    for feature, row in summary.items():
        values = [r[feature] for r in scores]
        assert row["count"] == len(values) and row["mean"] == pytest.approx(np.mean([float(v) for v in values]))
        assert all(rank_ok([float(v) for v in values], q, row[c]) for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")))
    trend = sorted(jobs.approx_weekly_churn_trend(spark, sf001).collect())
    for got, want in zip(trend, sorted(jobs.weekly_churn_trend(spark, sf001).collect()), strict=True):
        assert (got["week_start"], got["active_users"]) == (want["week_start"], want["active_users"])
        assert got["avg_churn_probability"] == pytest.approx(want["avg_churn_probability"])
    exact_active = jobs.active_users(spark, sf001).first()[0]
    assert abs(jobs.approx_active_users(spark, sf001).first()[0] - exact_active) <= 0.05 * exact_active
    exact_profile = jobs.dataset_profile(spark, sf001).first()
    approx_profile = jobs.approx_dataset_profile(spark, sf001).first()
    assert approx_profile["total_events"] == exact_profile["total_events"]
    assert abs(approx_profile["distinct_users"] - exact_profile["distinct_users"]) <= 0.05 * exact_profile["distinct_users"]


def test_stored_table_is_replaced_whole(spark, sf001):
    first = jobs.build_scored_users(spark, sf001)
    path1 = first.inputFiles()
    second = jobs.build_scored_users(spark, sf001)
    assert second.inputFiles() != path1
    a = sorted(tuple(r) for r in first.collect())
    b = sorted(tuple(r) for r in spark.table("churnkit_scored_users").collect())
    assert a == b and len(b) == jobs.model(spark, sf001).stats.users


def test_report_requests_match_one_request_at_a_time(spark, sf001):
    from churnkit.operators import events as E
    from churnkit.plans.model import ChurnModel

    got = {r["request_id"]: r for r in jobs.report_request_overview(spark, sf001).collect()}
    requests = spark.read.parquet(os.path.join(sf001, "report_requests.parquet")).orderBy("request_id").collect()
    assert len(got) == len(requests)
    events = jobs.valid_events(spark, sf001)
    for r in requests[:5]:
        model = ChurnModel.fit(events, C.ModelParams(min_events=r["min_events"]))
        one = R.churn_overview(model.scores(), r["churn_threshold"]).first()
        g = got[r["request_id"]]
        assert (g["total_users"], g["at_risk_users"]) == (one["total_users"], one["at_risk_users"])
        assert g["revenue_at_risk"] == pytest.approx(one["revenue_at_risk"])
        assert g["active_users"] == E.active_users(events, r["start_date"], r["end_date"]).first()[0]
        assert g["segment_users"] == R.filter_risk_segments(model.scored(), list(r["segments"])).count()
