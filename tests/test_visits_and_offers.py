"""Visits, offers and the learned churn model on small made-up logs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from churnkit.operators.offers import item_offers
from churnkit.operators.visits import cohort_retention, visitor_sessions
from churnkit.plans import jobs
from churnkit.plans.learned import PipelineModel, learn_churn

SCHEMA = "timestamp timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    start, minute = dt.datetime(2023, 3, 25, 23, 20), dt.timedelta(minutes=1)
    times = [start, start + 30 * minute, start + 60 * minute, start + 90 * minute + dt.timedelta(microseconds=1), start + 500 * minute]
    rows = [(t, 1, "view", i % 2, None) for i, t in enumerate(times)] + [(times[0], 1, "View", None, None), (times[1], 2, "transaction", 5, 1), (None, 2, "view", 5, None), (times[1], None, "view", 5, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Berlin"):  # where an hour is missing in this night
            spark.conf.set("spark.sql.session.timeZone", other)
            got = sorted(map(tuple, visitor_sessions(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()))
            assert got == [
                (1, times[0], times[2], 4, 2, 3, 0, 0), (1, times[3], times[3], 1, 1, 1, 0, 0), (1, times[4], times[4], 1, 1, 1, 0, 0),
                (2, times[1], times[1], 1, 1, 0, 0, 1),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_logs_have_no_visits_and_no_cohorts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert visitor_sessions(none).count() == cohort_retention(none).count() == 0


def test_offers_match_a_plain_search(spark):
    pick = random.Random(8)
    # Few items, so that ties are common and some customers have seen every item that was bought.
    rows = [(dt.datetime(2023, 1, 1), pick.choice([None, *range(40)]), pick.choice(["view", "view", "transaction", None]), pick.choice([None, -3, *range(9)]), None) for _ in range(260)]
    rows += [(dt.datetime(2023, 1, 1), 50, "view", i, None) for i in (-3, *range(9))]
    seen, bought = {}, {}
    for _, v, event, i, _ in rows:
        if v is not None and i is not None:
            seen.setdefault(i, set()).add(v)
            if event == "transaction":
                bought.setdefault(i, set()).add(v)
    want = {}
    for v in (*range(40), 50, 99):
        own = [i for i in seen if v in seen[i]]
        ranked = [(max([len(seen[i] & bought[j]) / len(seen[i] | bought[j]) for i in own], default=0.0), len(bought[j]), -j) for j in bought if j not in own]
        want[v] = (-max(ranked)[2], *max(ranked)[:2]) if ranked else (None, None, None)
    customers = spark.createDataFrame([(v,) for v in want], "visitorid long")
    got = {r["visitorid"]: (r["itemid"], r["match"], r["buyers"]) for r in item_offers(spark.createDataFrame(rows, SCHEMA), customers).collect()}
    assert got == want and got[50] == (None, None, None) and got[99][1] == 0


@pytest.fixture(scope="module")
def learned(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    return learn_churn(jobs.valid_events(spark, sf001), f"{folder}/churn"), f"{folder}/churn"


def test_learned_scores_are_chances(learned):
    found, folder = learned
    means = found.scores.agg(F.avg("lost_probability"), F.avg(F.col("lost").cast("double")), F.min("lost_probability"), F.max("lost_probability")).first()
    assert abs(means[0] - means[1]) < 0.02 and 0 <= means[2] <= means[3] <= 1
    assert found.learned_area > found.rule_area - 0.02
    assert os.path.isdir(folder) and len(PipelineModel.load(folder).stages) == 3


def test_a_visitor_does_not_learn_from_its_own_outcome(spark, sf001, learned):
    events, scores = jobs.valid_events(spark, sf001), learned[0].scores
    one = scores.where("lost").orderBy("visitorid").first()
    latest = events.agg(F.max("timestamp")).first()[0]
    back = spark.createDataFrame([(latest, one["visitorid"], "view", 1, None)], SCHEMA)
    again = learn_churn(events.unionByName(back)).scores.where(F.col("visitorid") == one["visitorid"]).first()
    assert not again["lost"] and again["lost_probability"] == pytest.approx(one["lost_probability"], abs=1e-6)


def test_too_few_outcomes_teach_nothing(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [(start + dt.timedelta(days=d), v, "view", 1, None) for v in range(60) for d in (0, 1)] + [(start + dt.timedelta(days=120), 1, "view", 1, None)]
    found = learn_churn(spark.createDataFrame(rows, SCHEMA))
    assert found.model is None and [tuple(r) for r in found.scores.groupBy("lost", "lost_probability").count().orderBy("lost").collect()] == [(False, None, 1), (True, None, 59)]
    assert learn_churn(spark.createDataFrame([], SCHEMA)).scores.isEmpty()
