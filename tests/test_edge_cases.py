"""Input handling and boundary rules, each on a few rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.functions.parsing import parse_epoch_millis, parse_whole_number
from churnkit.operators import events as E
from churnkit.operators import reports as R
from churnkit.plans.model import ChurnModel
from churnkit.plans.store import export_csv
from churnkit.sources import events as SRC

SCHEMA = "timestamp timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, rows):
    return spark.createDataFrame([(ts(t) if t else None, v, e, i, x) for t, v, e, i, x in rows], SCHEMA)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1433221332117", "2015-06-02 05:02:12.117"),
        ("1433221332117.0", "2015-06-02 05:02:12.117"),
        ("1433221332117.999", "2015-06-02 05:02:12.117"),
        ("  1433221332117 ", "2015-06-02 05:02:12.117"),
        ("0001433221332117", "2015-06-02 05:02:12.117"),
        ("0", "1970-01-01 00:00:00"),
        ("9223372036854", "2262-04-11 23:47:16.854"),
        ("9223372036854.999", "2262-04-11 23:47:16.854"),
        ("9223372036855", None),
        ("9246182399999", None),
        ("99999999999999999999999", None),
        ("NaN", None),
        ("n/a", None),
        ("#VALUE!", None),
        ("1.65E+12ms", None),
        ("-5", None),
        ("2022-05-03 10:11:12", None),
        ("2022-06-21T22:34:15Z", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_epoch_millis(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_epoch_millis("t").alias("x")).first()["x"]
    assert got == (ts(expected) if expected else None)


@pytest.mark.parametrize(
    "text, expected",
    [("123", 123), ("123.0", 123), ("123.", 123), ("123.5", None), ("abc", None), ("", None), (None, None),
     ("7005000000105.0", 7005000000105), ("99999999999999999999", None)],
)
def test_parse_whole_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_whole_number("t").alias("x")).first()["x"]
    assert got == expected


def test_invalid_times_are_dropped_counted_or_rejected(spark):
    ev = frame(spark, [("2022-01-01 00:00:00", 1, "view", 1, None), (None, 1, "view", 1, None)])
    kept, q = SRC.drop_invalid_timestamps(ev)
    assert kept.count() == 1 and q.invalid_timestamps == 1
    with pytest.raises(SRC.EventInputError):
        SRC.drop_invalid_timestamps(ev, on_invalid="fail")
    with pytest.raises(SRC.EventInputError):
        SRC.drop_invalid_timestamps(frame(spark, [(None, 1, "view", 1, None)]))


def test_missing_columns(spark):
    df = spark.createDataFrame([(1, "view")], "visitorid bigint, event string")
    with pytest.raises(SRC.EventInputError, match="timestamp"):
        SRC.validate_event_columns(df)
    df = spark.createDataFrame([(ts("2022-01-01 00:00:00"), 1, "view")], "timestamp timestamp_ntz, visitorid bigint, event string")
    out = SRC.validate_event_columns(df)
    assert {"itemid", "transactionid"} <= set(out.columns)
    assert out.select("itemid", "transactionid").first() == (None, None)


def test_csv_reader_keeps_extra_columns_and_text(spark, scratch):
    path = f"{scratch}/events.csv"
    with open(path, "w") as fh:
        fh.write('extra,event,visitorid,timestamp,itemid,transactionid\n')
        fh.write('a," view",7,1433221332117,10,\n')
        fh.write('b,View,7,1433221332117.0,11,9001.0\n')
    rows = SRC.read_events_csv(spark, path).collect()
    assert [r["event"] for r in rows] == [" view", "View"]
    assert rows[1]["transactionid"] == 9001 and rows[0]["extra"] == "a"
    assert rows[0]["timestamp"] == ts("2015-06-02 05:02:12.117")


def test_unsupported_suffix(spark):
    with pytest.raises(SRC.EventInputError):
        SRC.load_events(spark, "/nowhere/events.json")


def test_date_range_ends_at_the_last_whole_second(spark):
    ev = frame(
        spark,
        [
            ("2022-06-07 23:59:59", 1, "view", 1, None),
            ("2022-06-07 23:59:59.407", 2, "view", 1, None),
            ("2022-06-01 00:00:00", 3, "view", 1, None),
            ("2022-05-31 23:59:59.999", 4, "view", 1, None),
        ],
    )
    kept = E.filter_date_range(ev, dt.date(2022, 6, 1), dt.date(2022, 6, 7))
    assert sorted(r["visitorid"] for r in kept.collect()) == [1, 3]
    assert E.filter_date_range(ev, None, dt.date(2022, 6, 7)).count() == 4


def test_nulls_copies_and_unknown_events(spark):
    ev = frame(
        spark,
        [
            ("2022-01-01 10:00:00", 1, None, 1, None),
            ("2022-01-01 10:00:00", 1, "view", 1, None),
            ("2022-01-01 10:00:00", 1, "view", 1, None),
            ("2022-01-02 10:00:00", 1, " view", None, 5),
            ("2022-01-03 10:00:00", None, "view", 2, None),
        ],
    )
    model = ChurnModel.fit(ev)
    rows = model.features().collect()
    assert len(rows) == 1  # the NULL visitor is never a user
    r = rows[0]
    assert r["total_events"] == 4 and r["event_types"] == 2 and r["view"] == 2
    assert r["unique_sessions"] == 2 and r["unique_items"] == 1 and r["total_transactions"] == 1
    assert model.stats.as_of == ts("2022-01-03 10:00:00")  # set by the NULL visitor's event
    assert r["recency"] == 1


def test_single_user_and_identical_users_score_zero(spark):
    rows = [("2022-01-01 10:00:00", v, "view", 1, None) for v in (1, 2)] + [
        ("2022-01-01 11:00:00", v, "view", 1, None) for v in (1, 2)
    ]
    model = ChurnModel.fit(frame(spark, rows))
    out = model.scored().collect()
    assert {r["churn_probability"] for r in out} == {0.0}
    assert {r["risk_segment"] for r in out} == {"Low Risk"}


def test_nobody_passes_min_events(spark):
    model = ChurnModel.fit(frame(spark, [("2022-01-01 10:00:00", 1, "view", 1, None)]))
    assert model.scores().count() == 0
    row = R.churn_overview(model.scores()).first()
    assert row["total_users"] == 0 and row["revenue_at_risk"] == 0.0 and row["churn_rate"] == 0.0
    assert row["avg_clv"] is None
    assert model.population_quantiles().first()["q60_churn"] is None


def test_threshold_one_and_segment_lists(spark):
    rows = [("2022-01-01 10:00:00", v, "view", 1, None) for v in range(1, 6)]
    rows += [(f"2022-01-0{v} 11:00:00", v, "addtocart", 1, None) for v in range(1, 6)]
    model = ChurnModel.fit(frame(spark, rows))
    row = R.churn_overview(model.scores(), 1.0).first()
    assert row["at_risk_users"] == 0 and row["revenue_at_risk"] == 0.0
    assert R.segment_action_report(model.scored(), []).count() == 5
    counts = {r["risk_segment"]: r["users"] for r in R.risk_segment_counts(model.scored()).collect()}
    assert set(counts) == {"Low Risk", "Medium Risk", "High Risk"} and sum(counts.values()) == 5


def test_constant_feature_has_null_correlation_ranked_last(spark):
    rows = [(f"2022-01-0{d} 10:00:00", v, "view", v, None) for v in range(1, 5) for d in range(1, v + 1)]
    model = ChurnModel.fit(frame(spark, rows))
    corr = {r["feature"]: r["correlation"] for r in R.feature_correlations(model.scores()).collect()}
    assert corr["transaction"] is None
    ranks = R.feature_importance(R.feature_correlations(model.scores())).orderBy("rank").collect()
    assert ranks[-1]["correlation"] is None
    assert all(-1 <= r["correlation"] <= 1 for r in ranks if r["correlation"] is not None)


def test_csv_export_round_trip_keeps_commas(spark, scratch):
    rows = [("2022-01-01 10:00:00.123", v, "addtocart", v, None) for v in (1, 2)]
    rows += [("2022-01-02 10:00:00", v, "view", v, None) for v in (1, 2)]
    scored = ChurnModel.fit(frame(spark, rows)).scored()
    back = export_csv(scored, scratch, "user_features", dt.date(2022, 1, 3))
    assert (
        sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in scored.collect())
    )
    import os

    assert os.path.isdir(f"{scratch}/user_features_20220103")
    assert all("," in r["recommendation"] for r in back.collect())


def test_weekly_trend_counts_unscored_visitors(spark):
    rows = [("2022-01-03 10:00:00", 1, "view", 1, None), ("2022-01-04 10:00:00", 1, "view", 1, None)]
    rows += [("2022-01-05 10:00:00", 2, "view", 1, None), ("2022-01-05 10:00:00", None, "view", 1, None)]
    ev = frame(spark, rows)
    trend = R.weekly_churn_trend(ev, ChurnModel.fit(ev).scores()).collect()
    assert len(trend) == 1
    assert trend[0]["week_start"] == dt.date(2022, 1, 3) and trend[0]["active_users"] == 2
    assert trend[0]["avg_churn_probability"] == 0.0


def test_synthetic_log_shape_and_fallback(spark):
    from churnkit.sources.synthetic import synthetic_events

    ev = synthetic_events(spark, n_users=100, n_events=2000, seed=42)
    rows = ev.collect()
    assert len(rows) == 2000
    assert len({r["visitorid"] for r in rows}) <= 100
    assert all(100_000 <= r["visitorid"] <= 999_998 for r in rows)
    assert all((r["transactionid"] is not None) == (r["event"] == "transaction") for r in rows)
    mix = {e: sum(r["event"] == e for r in rows) / len(rows) for e in ("view", "addtocart", "transaction")}
    assert 0.5 < mix["view"] < 0.7 and 0.1 < mix["addtocart"] < 0.3
    assert sorted(tuple(r) for r in synthetic_events(spark, 100, 2000, 42).repartition(5).collect()) == sorted(
        tuple(r) for r in rows
    )
    loaded = SRC.load_events(spark, "/nowhere/events.parquet", fallback=True)
    assert loaded.events.count() == 50_000


def test_elapsed_days_ignore_the_session_time_zone(spark):
    from churnkit.functions.metrics import elapsed_days

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 2022-03-13 02:00-03:00 does not exist on Los Angeles clocks.
        df = spark.createDataFrame(
            [(ts("2022-03-12 03:00:00"), ts("2022-03-13 02:45:00")), (ts("2022-03-12 10:00:00"), ts("2022-03-13 10:00:00"))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [0, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_to_parquet_keeps_the_cleaned_rows(spark, scratch):
    path = f"{scratch}/events.csv"
    with open(path, "w") as fh:
        fh.write("timestamp,visitorid,event,itemid,transactionid\n")
        fh.write("1433221332117,7,view,10,\n")
        fh.write("not a time,7,view,10,\n")
        fh.write('1433221332118,8,"add,to,cart",11,5\n')
    out = SRC.csv_to_parquet(spark, path, f"{scratch}/events.parquet")
    rows = sorted(tuple(r) for r in out.collect())
    assert [r[1:] for r in rows] == [(7, "view", 10, None), (8, "add,to,cart", 11, 5)]
    assert any(n.endswith(".snappy.parquet") for n in __import__("os").listdir(f"{scratch}/events.parquet"))


def test_model_with_approximate_cut_points(spark):
    from churnkit.config import ModelParams

    rows = [(f"2022-01-{d:02d} 10:00:00", v, "view" if d % 3 else "addtocart", v, None) for v in range(1, 30) for d in range(1, v % 9 + 3)]
    model = ChurnModel.fit(frame(spark, rows), ModelParams(approximate_quantiles=True))
    exact = ChurnModel.fit(frame(spark, rows))
    ps = sorted(r["churn_probability"] for r in model.scores().collect())
    assert model.stats.q60_churn in ps and model.stats.q60_churn <= model.stats.q85_churn
    assert model.stats.users == exact.stats.users
    assert {r["risk_segment"] for r in model.scored().collect()} <= {"Low Risk", "Medium Risk", "High Risk"}
