"""Plan shape: no Python evaluation, filters and columns pushed to the scan, skew-safe shuffles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from churnkit.operators import events as E
from churnkit.operators.activity import daily_activity_stats, visitor_rollup
from churnkit.plans import jobs
from churnkit.sources.events import read_events_parquet


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "churn_overview",
        "user_activity",
        "weekly_churn_trend",
        "attach_scores_to_events",
        "feature_summary",
        "threshold_sweep",
        "segment_cause_matrix",
        "read_events_csv",
        "upload_validation_report",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", text)


def test_date_filter_and_columns_reach_the_scan(spark, sf001):
    ev = read_events_parquet(spark, f"{sf001}/shop_events.parquet")
    text = plan(E.active_users(ev, *[__import__("datetime").date(2022, 6, d) for d in (1, 7)]))
    assert re.search(r"PushedFilters: \[[^\]]*timestamp", text)
    assert re.search(r"ReadSchema: struct<timestamp:timestamp_ntz,visitorid:bigint>", text)
    text = plan(daily_activity_stats(ev))
    assert "itemid" not in re.search(r"ReadSchema: (.*)", text).group(1)


def test_rollup_never_shuffles_raw_rows_by_visitor_alone(spark, sf001):
    ev = read_events_parquet(spark, f"{sf001}/shop_events.parquet")
    text = plan(visitor_rollup(ev))
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(([^)]*)\)", text)
    keys = [tuple(k.split("#")[0] for k in args.split(", ")[:-1]) for _, args in exchanges]
    # Raw rows are exchanged on (visitor, hour) and on (visitor, item) keys, before any hash table is
    # built of them; the rare other event values after a map-side partial aggregate. The visitor-only
    # exchanges carry reduced rows.
    assert sorted(keys) == [
        ("visitorid",), ("visitorid",), ("visitorid",), ("visitorid", "day", "hour"), ("visitorid", "event"), ("visitorid", "itemid"),
    ]
    assert len(exchanges) == 6
    assert not re.search(r"Window|SinglePartition", text)
    titles = re.findall(r"^\(\d+\) (\w+)", text, flags=re.M)
    before = [titles[i - 1] for i, title in enumerate(titles) if title == "Exchange"]
    assert sorted(before) == ["HashAggregate"] * 4 + ["Project"] * 2, titles


def test_rows_of_the_log_are_not_sorted_to_join_them_with_visitors(spark, sf001):
    ev = read_events_parquet(spark, f"{sf001}/shop_events.parquet")
    scores = ev.groupBy("visitorid").count().withColumnRenamed("count", "churn_probability")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more visitors than fit a broadcast
    try:
        plans = [plan(joined) for joined in (E.filter_min_events(ev), E.sample_users(ev, 10), E.attach_scores_to_events(ev, scores))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for text in plans:
        assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_a_scenario_computes_each_score_once(spark, sf001):
    surface = jobs.scenario_threshold_surface(spark, sf001)
    scaled = re.findall(r"CASE WHEN \(hi#\d+ > lo#\d+\)", surface._jdf.queryExecution().optimizedPlan().toString())
    assert len(scaled) == 1
