"""Answers follow the input: other time zones, rewritten files, and logs stored as folders."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.operators import events as E
from churnkit.operators import reports as R
from churnkit.operators.activity import visitor_rollup
from churnkit.plans import jobs
from churnkit.plans.model import ChurnModel
from churnkit.sources.events import NANOS_AS_LONG, load_events
from churnkit.streaming import jobs as streaming

LOG = "timestamp timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"


def log(spark, visitors):
    """Two views of each visitor, 30 days before visitor 0's last one."""
    rows = [(v, day) for v in range(visitors) for day in (1, 31 if v == 0 else 1)]
    times = [(f"2022-03-{day:02d} 12:00:00", v, "view", 1, None) for v, day in rows]
    return spark.createDataFrame(times, LOG.replace("timestamp_ntz", "string")).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_recency_does_not_depend_on_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        recency = {r["visitorid"]: r["recency"] for r in ChurnModel.fit(log(spark, 3)).features().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert recency == {0: 0, 1: 30, 2: 30}


def test_rewritten_files_give_new_figures(spark, scratch):
    path = f"{scratch}/shop_events.parquet"
    for visitors in (5, 3):
        log(spark, visitors).write.mode("overwrite").parquet(path)
        assert jobs.churn_overview(spark, scratch).first()["total_users"] == visitors


def test_streams_read_a_log_stored_as_a_folder(spark, scratch):
    log(spark, 4).repartition(3).write.parquet(f"{scratch}/shop_events.parquet")
    assert streaming.ingest_events(spark, scratch, f"{scratch}/out").count() == 8


def test_summary_has_a_row_for_each_feature_when_nobody_is_scored(spark):
    rows = R.feature_summary(ChurnModel.fit(log(spark, 0)).scores()).collect()
    assert sorted(r["feature"] for r in rows) == sorted(C.SUMMARY_FEATURES) and {r["count"] for r in rows} == {0}


def test_min_events_keeps_all_rows_of_busy_visitors(spark):
    events = log(spark, 3).unionByName(log(spark, 1))
    assert {r["visitorid"]: r["count"] for r in E.filter_min_events(events, 3).groupBy("visitorid").count().collect()} == {0: 4}


def test_rollup_counts_distinct_times_items_and_event_values(spark):
    # Made-up rows: two hours and two days, copies, unknown values that differ in case, and nulls.
    rows = [
        ("2022-03-01 12:00:00", 1, "view", 7, None),
        ("2022-03-01 12:00:00", 1, "view", 7, None),
        ("2022-03-01 12:00:01", 1, "View", 8, None),
        ("2022-03-01 13:00:00", 1, "transaction", 7, 5),
        ("2022-03-02 12:00:00", 1, None, None, None),
        (None, 1, "search", 9, None),
        ("2022-03-01 12:00:00", 2, None, None, None),
        ("2022-03-03 12:00:00", None, "view", 7, None),
    ]
    events = spark.createDataFrame(rows, LOG.replace("timestamp_ntz", "string")).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    found = {r["visitorid"]: r for r in visitor_rollup(events).collect()}
    columns = ("event_count", "unique_sessions", "event_types", "unique_items", "total_transactions", "view", "addtocart", "transaction", "max_events_per_day")
    assert [found[1][c] for c in columns] == [5, 4, 3, 2, 1, 2, 0, 1, 4]
    assert [found[2][c] for c in columns] == [1, 1, 0, 0, 0, 0, 0, 0, 1]
    assert found[None]["last_activity"] == dt.datetime(2022, 3, 3, 12) and len(found) == 3


TIME = dt.datetime(2022, 3, 1, 12, 0, 0, 123456)


@pytest.mark.parametrize("unit, count", [("us", 1646136000123456), ("ns", 1646136000123456789), ("ms", 1646136000123)])
def test_whole_numbers_are_read_as_times_to_the_microsecond(spark, scratch, unit, count):
    rows = spark.createDataFrame([(count, 1, "view"), (2**62, 1, "view")], "timestamp long, visitorid long, event string")
    rows.write.parquet(f"{scratch}/log.parquet")
    loaded = load_events(spark, f"{scratch}/log.parquet", unit=unit)
    assert loaded.events.agg(F.min("timestamp")).first()[0] == (TIME.replace(microsecond=123000) if unit == "ms" else TIME)
    assert loaded.dropped_rows == (0 if unit == "ns" else 1)


def test_times_stored_in_nanoseconds_are_read(spark, scratch):
    table = pa.table({"timestamp": pa.array([TIME, None], pa.timestamp("ns")), "visitorid": [1, 2], "event": ["view", "view"]})
    pq.write_table(table, f"{scratch}/log.parquet")
    try:
        for _ in range(2):  # the second read finds the session's setting switched on
            loaded = load_events(spark, f"{scratch}/log.parquet")
            assert [r["timestamp"] for r in loaded.events.collect()] == [TIME]
    finally:
        spark.conf.unset(NANOS_AS_LONG)


def test_visitors_with_text_keys_are_scored(spark, scratch):
    # The keys are made up for the test.
    log(spark, 3).withColumn("visitorid", F.concat(F.lit("a1b2-"), "visitorid")).write.parquet(f"{scratch}/log.parquet")
    scores = ChurnModel.fit(load_events(spark, f"{scratch}/log.parquet").events).scores()
    assert sorted(r["visitorid"] for r in scores.collect()) == ["a1b2-0", "a1b2-1", "a1b2-2"]


def test_a_csv_export_is_loaded(spark, scratch):
    with open(f"{scratch}/log.csv", "w") as file:
        file.write("visitorid,timestamp,event\n7,1646136000123,view\n8,n/a,view\n")
    loaded = load_events(spark, f"{scratch}/log.csv")
    assert loaded.dropped_rows == 1
    assert tuple(loaded.events.first())[:3] == (TIME.replace(microsecond=123000), 7, "view")
