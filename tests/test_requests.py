"""Stored report requests: feature profiles and the export without chosen segments."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.operators import reports as R
from churnkit.plans import jobs
from churnkit.plans.model import ChurnModel

FIGURES = ("users", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def test_profiles_match_one_request_at_a_time(spark, sf001):
    got = {(r["request_id"], r["risk_segment"]): r for r in jobs.profile_feature_by_segment(spark, sf001).collect()}
    requests = spark.read.parquet(os.path.join(sf001, "report_requests.parquet")).orderBy("request_id").collect()
    assert {i for i, _ in got} == {r["request_id"] for r in requests}
    for request in requests[:3]:
        scored = ChurnModel.fit(jobs.valid_events(spark, sf001), C.ModelParams(min_events=request["min_events"])).scored()
        for want in R.feature_distribution_by_segment(scored, request["profile_feature"]).collect():
            row = got[request["request_id"], want["risk_segment"]]
            assert [row[c] for c in FIGURES] == pytest.approx([want[c] for c in FIGURES])


def test_export_without_segments_holds_every_scored_visitor(spark, sf001):
    every = jobs.export_segment_users_all_data(spark, sf001)
    assert every.count() == jobs.churn_overview(spark, sf001).first()["total_users"]
    chosen = every.where(F.col("risk_segment").isin("High Risk", "Medium Risk"))
    assert sorted(map(tuple, chosen.collect())) == sorted(map(tuple, jobs.export_segment_users(spark, sf001).collect()))
