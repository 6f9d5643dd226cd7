"""The exact quantile selection and the visitor sample, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.operators import events as E
from churnkit.operators.quantiles import QuantileSpec, exact_quantiles, first_rows, quantiles_by_key


def brute(values, q):
    xs = sorted(values)
    pos = (len(xs) - 1) * q
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up values: a third of them equal to one hot value, the rest spread with repeats.
    rng = np.random.default_rng(7)
    values = [5.0] * 700 + [float(x) for x in rng.integers(0, 300, 1300)] + [float(x) / 7 for x in range(100)]
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "x double, g int")
    return df, values


@pytest.fixture(params=[1, 8, 60])
def partitions(spark, request):
    """Numbers of ranges, kept apart as Spark would keep them on large data."""
    settings = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield request.param
    for k, v in before.items():
        spark.conf.set(k, v)


def test_quantiles_are_exact(skewed, partitions):
    df, values = skewed
    qs = [0.0, 0.01, 0.25, 0.333, 0.5, 0.6, 0.85, 0.99, 1.0]
    got = exact_quantiles(df, [QuantileSpec(str(q), "x", q) for q in qs])
    for q in qs:
        assert got[str(q)] == pytest.approx(brute(values, q), rel=1e-12, abs=1e-12), q


def test_grouped_quantiles(skewed, partitions):
    df, values = skewed
    got = {(r["k"], r["q"]): r["value"] for r in quantiles_by_key(df.select(F.col("g").alias("k"), F.col("x").alias("v")), [0.25, 0.75]).collect()}
    for g in range(3):
        mine = [v for i, v in enumerate(values) if i % 3 == g]
        assert got[g, 0.25] == pytest.approx(brute(mine, 0.25))
        assert got[g, 0.75] == pytest.approx(brute(mine, 0.75))


def test_first_rows(skewed, partitions):
    df, values = skewed
    numbered = df.withColumn("i", F.monotonically_increasing_id())
    xs = sorted(values)
    for k in (0, 1, 2, 700, 1500, len(xs), len(xs) + 1):
        assert sorted(r["x"] for r in first_rows(numbered, k, "x", "i").collect()) == xs[:k]


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, [QuantileSpec("m", "x", 0.5)])["m"] is None


def test_sample_keeps_whole_visitors_and_exact_size(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/shop_events.parquet")
    sample = E.sample_users(ev, 500, seed=42)
    chosen = sample.select("visitorid").distinct()
    assert chosen.count() == 500
    full = ev.join(chosen, "visitorid", "left_semi")
    assert full.count() == sample.count()
    again = E.sample_users(ev.repartition(7), 500, seed=42).select("visitorid").distinct()
    assert chosen.exceptAll(again).count() == 0
    other = E.sample_users(ev, 500, seed=43).select("visitorid").distinct()
    assert chosen.exceptAll(other).count() > 0


def test_samples_hold_the_same_visitors_in_any_number_of_ranges(spark, sf001, partitions):
    ev = spark.read.parquet(f"{sf001}/shop_events.parquet")
    users = ev.where(F.col("visitorid").isNotNull()).select("visitorid").distinct()
    expected = users.orderBy(F.xxhash64(F.lit(1), "visitorid"), "visitorid").limit(300)
    chosen = E.sample_users(ev, 300, seed=1).select("visitorid").distinct()
    assert chosen.count() == 300 and expected.exceptAll(chosen).count() == 0
    everyone = E.sample_users(ev, 10**9, seed=1).select("visitorid").distinct().count()
    assert everyone == ev.where(F.col("visitorid").isNotNull()).select("visitorid").distinct().count()


def test_model_cut_points_agree_with_percentile(spark, sf001):
    from churnkit.plans import jobs

    fitted = jobs.model(spark, sf001)
    columns = {
        "total_events": {"p99_events": 0.99}, "frequency": {"p99_frequency": 0.99},
        "churn_probability": {"q60_churn": 0.6, "q85_churn": 0.85}, "clv_estimate": {"p75_clv": 0.75},
    }
    for column, cuts in columns.items():
        table = fitted.unclipped() if column in ("total_events", "frequency") else fitted.scores()
        for name, q in cuts.items():
            assert getattr(fitted.stats, name) == pytest.approx(table.agg(F.percentile(column, q)).first()[0], rel=1e-12, abs=1e-12), name


def test_fitting_several_settings_at_once_matches_one_at_a_time(spark, sf001):
    from churnkit import config as C
    from churnkit.operators.activity import visitor_rollup
    from churnkit.plans import jobs
    from churnkit.plans.checkpoints import materialize
    from churnkit.plans.model import ChurnModel
    from churnkit.plans.requests import _scored
    from tests.compare import assert_same_rows

    events = jobs.valid_events(spark, sf001)
    rollup = materialize(visitor_rollup(events))
    settings = (1, 2, 7, 10**6)
    together = _scored(events, spark.createDataFrame([(m,) for m in settings], "min_events int"), C.ClvParams())
    for m in settings:
        alone = ChurnModel.fit_materialized(rollup, C.ModelParams(min_events=m)).scored()
        assert_same_rows([tuple(r) for r in together.where(F.col("min_events") == m).select(alone.columns).collect()], [tuple(r) for r in alone.collect()])


def test_the_plan_does_not_grow_with_the_settings(spark, sf001, capsys):
    from churnkit.plans import jobs
    from churnkit.plans.requests import report_request_overview

    requests = spark.read.parquet(f"{sf001}/report_requests.parquet").limit(1)
    lengths = []
    for many in (2, 300):
        several = requests.withColumn("min_events", F.explode(F.sequence(F.lit(1), F.lit(many))))
        report_request_overview(jobs.valid_events(spark, sf001), several).explain()
        lengths.append(capsys.readouterr().out.count("\n"))
    assert lengths[0] == lengths[1]
    assert report_request_overview(jobs.valid_events(spark, sf001), requests.limit(0)).count() == 0
