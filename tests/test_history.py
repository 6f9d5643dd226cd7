"""Laws of the queries that follow customers over time, and of taking over uploads with odd keys and types."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnkit.operators import reports
from churnkit.plans import history, jobs
from churnkit.plans.model import ChurnModel
from churnkit.plans.populations import score_populations
from churnkit.sources.stored_uploads import read_stored_uploads
from tests.compare import assert_same_rows

SCHEMA = "timestamp timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events of 80 visitors from January to June; April has none."""
    pick, rows = random.Random(4), []
    for visitor in [*range(80), None]:
        start = pick.uniform(0, 170)
        for _ in range(pick.choice([1, 2, 5, 30])):
            time = dt.datetime(2023, 1, 1) + dt.timedelta(days=min(start + pick.expovariate(1 / 25), 180), milliseconds=pick.randrange(86_400_000))
            kind = pick.choice(["view"] * 5 + ["addtocart", "addtocart", "transaction", None, "View"])
            if time.month != 4:
                rows.append((time, visitor, kind, pick.choice([1, 2, 3, None]), 7 if kind == "transaction" else None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_later_months_never_change_earlier_moves(events):
    every = rows_of(history.risk_segment_migration(events))
    assert {r[0].month for r in every} == {1, 2, 3, 5, 6, 7} or {r[0].month for r in every} == {1, 2, 3, 5, 6}
    early = events.where("timestamp < '2023-04-01'")
    assert_same_rows([r for r in every if r[0] < dt.date(2023, 4, 1)], rows_of(history.risk_segment_migration(early)))
    for month in {r[0] for r in every}:
        end = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        counted = reports.risk_segment_counts(ChurnModel.fit(events.where(F.col("timestamp") < F.lit(end))).scored()).collect()
        for r in counted:
            assert sum(n for m, _, to, n, _ in every if m == month and to == r["risk_segment"]) == r["users"]
    scored = [sum(r[3] for r in every if r[0] == m) for m in sorted({r[0] for r in every})]
    assert scored == sorted(scored), "a scored visitor dropped out"


def test_many_populations_are_scored_like_one(events):
    model = ChurnModel.fit(events)
    totals = model.rollup.withColumns({"as_of": F.lit(model.stats.as_of.isoformat(" ")).cast("timestamp_ntz"), "min_events": F.lit(2)})
    several = score_populations(totals.withColumn("population", F.explode(F.array(F.lit(1), F.lit(5)))))
    want = rows_of(model.scored())
    for population in (1, 5):
        assert_same_rows(rows_of(several.where(F.col("population") == population).select(model.scored().columns)), want)


def test_events_after_the_cutoff_change_no_score(events):
    latest = events.agg(F.max("timestamp")).first()[0]
    more = events.sparkSession.createDataFrame([(latest - dt.timedelta(days=5), v, "transaction", 1, 1) for v in range(80)], SCHEMA)
    before, after = (history.churn_score_backtest(e).orderBy("bin").collect() for e in (events, events.union(more)))
    assert [r["bin"] for r in before] == list(range(1, 21))
    assert_same_rows(*([(r["users"], r["avg_churn_probability"]) for r in rows] for rows in (before, after)))
    assert sum(r["lost_users"] for r in before) > 0 == sum(r["lost_users"] for r in after)
    early = events.where(F.col("timestamp") <= F.lit((latest - dt.timedelta(days=90)).isoformat(" ")).cast("timestamp_ntz"))
    assert sum(r["users"] for r in before) == early.where("visitorid is not null").groupBy("visitorid").count().where("count >= 2").count()


@pytest.mark.parametrize("days", [90, None])
def test_a_log_without_earlier_events_has_empty_bins(events, days):
    short = events.where("timestamp >= '2023-06-01'") if days else events.limit(0)
    got = history.churn_score_backtest(short).collect()
    assert sorted(map(tuple, got)) == [(b, 0, 0, None, None) for b in range(1, 21)]


def test_open_cart_items(spark):
    t = [dt.datetime(2023, 1, 1, 0, 0, s) for s in range(9)]
    moves = [
        *[(t[i], 1, "addtocart", 10, None) for i in (0, 2, 2)],  # added several times
        (t[0], 1, "addtocart", 11, None), (t[1], 1, "transaction", 11, 5),  # bought
        (t[0], 1, "transaction", 12, 5), (t[1], 1, "addtocart", 12, None),  # bought, then added again
        (t[3], 1, "addtocart", 13, None), (t[3], 1, "transaction", 13, 5),  # both at the same instant
        (t[0], 1, "addtocart", 14, None), (t[1], 2, "transaction", 14, 5), (t[1], None, "transaction", 14, 5),  # bought by others
        (t[0], 1, "AddToCart", 15, None), (t[0], 1, "addtocart", None, None), (t[0], 1, "addtocart", 16, None), (t[5], 1, "remove_from_cart", 16, None),
        (t[0], 3, "addtocart", 10, None),  # not at risk: the score must exceed the threshold
    ]
    scores = spark.createDataFrame([(1, 0.9, 50.0), (2, 0.8, 1.0), (3, 0.7, 1.0)], "visitorid long, churn_probability double, clv_estimate double")
    got = sorted(rows_of(history.cart_recovery_list(spark.createDataFrame(moves, SCHEMA), scores)))
    assert got == [(1, i, last, 0.9, 50.0) for i, last in ((10, t[2]), (12, t[1]), (14, t[0]), (16, t[0]))]


def test_nobody_becomes_at_risk_without_new_events(events):
    scored = ChurnModel.fit(events).scored()
    assert history.newly_at_risk_users(scored, scored).count() == 0
    risen = history.newly_at_risk_users(scored.where("visitorid % 2 = 0"), scored)
    assert {tuple(r) for r in risen.select("visitorid", "previous_churn_probability").collect()} == {(r[0], None) for r in scored.where("visitorid % 2 = 1 and churn_probability > 0.7").select("visitorid").collect()}


def test_renaming_visitors_changes_nothing_else(spark, events, scratch):
    # Made-up uploads: the same events under number keys and under account names that differ in case and zeros alone.
    text = events.select(
        (F.unix_micros(F.col("timestamp").cast("timestamp")) / 1000).cast("long").cast("string").alias("timestamp"),
        F.col("visitorid").cast("string").alias("visitorid"), "event", F.col("itemid").cast("string").alias("itemid"), F.col("transactionid").cast("string").alias("transactionid"),
        F.lit("a.csv").alias("source_file"),
    )
    number = F.col("visitorid").cast("int")
    name = F.concat(F.when(number % 2 == 0, "User ").otherwise("user "), F.lpad((number / 2).cast("int").cast("string"), 3, "0"), F.when(number % 3 == 0, " ").otherwise(""))
    text.write.parquet(f"{scratch}/numbers/event_uploads.parquet")
    text.withColumn("visitorid", F.coalesce(name, F.lit(""))).write.parquet(f"{scratch}/names/event_uploads.parquet")
    numbers = jobs.score_uploaded_visitors(spark, f"{scratch}/numbers")
    names = jobs.score_uploaded_visitors(spark, f"{scratch}/names")
    assert numbers.count() > 40 and names.where("visitorid = ''").isEmpty()
    assert_same_rows(rows_of(names), rows_of(numbers.withColumn("visitorid", name)))


def test_stored_uploads_of_any_types_and_order(spark, scratch):
    nanos = np.array(["2022-05-01T10:00:00.123456789", "1969-12-31T23:59:59.999999999", "NaT"], "datetime64[ns]")
    times = pa.array(nanos, pa.timestamp("ns"))
    pq.write_table(pa.table({"timestamp": times, "visitorid": [2**60 + 1, 2, 3], "event": ["view", None, " x"], "itemid": [1.0, np.nan, None], "transactionid": pa.nulls(3)}), f"{scratch}/a.parquet")
    pq.write_table(pa.table({"event": ["view"], "transactionid": [5], "visitorid": [7.0], "timestamp": times[:1]}), f"{scratch}/b.parquet")
    time, old = dt.datetime(2022, 5, 1, 10, 0, 0, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    want = [(time, 2**60 + 1, "view", 1, None), (old, 2, None, None, None), (None, 3, " x", None, None), (time, 7, "view", None, 5)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert sorted(rows_of(read_stored_uploads(spark, scratch)), key=str) == sorted(want, key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    pq.write_table(pa.table({"event": ["view"], "visitorid": [7]}), f"{scratch}/c.parquet")
    with pytest.raises(Exception, match="timestamp"):
        read_stored_uploads(spark, scratch).collect()
