"""Upload ingestion, the append-only store and streaming ingestion: laws of reruns and stops."""

from __future__ import annotations

import os

import pytest

from churnkit.sources import events as SRC
from churnkit.sources.events import ingest_event_parquet
from churnkit.streaming import pipelines as P
from tests.compare import assert_same_rows

TEXT = "timestamp string, visitorid string, event string, itemid string, transactionid string, source_file string"


def _split_events(spark, sf001, landing, parts=3):
    ev = spark.read.parquet(f"{sf001}/shop_events.parquet")
    pieces = ev.randomSplit([1.0] * parts, seed=3)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{landing}/tmp{i}")
        (f,) = [n for n in os.listdir(f"{landing}/tmp{i}") if n.endswith(".parquet")]
        os.rename(f"{landing}/tmp{i}/{f}", f"{landing}/in/part{i}.parquet")


def test_streaming_ingest_survives_a_stop(spark, sf001, scratch):
    os.makedirs(f"{scratch}/in")
    _split_events(spark, sf001, scratch)
    stream = P.event_stream(spark, f"{scratch}/in", "part*.parquet", max_files_per_trigger=1)
    # First run sees two files and stops; the restart with the same checkpoint sees all three.
    os.rename(f"{scratch}/in/part2.parquet", f"{scratch}/part2.parquet")
    P.start_event_ingest(stream, f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    first = P.read_event_store(spark, f"{scratch}/store").count()
    os.rename(f"{scratch}/part2.parquet", f"{scratch}/in/part2.parquet")
    stream = P.event_stream(spark, f"{scratch}/in", "part*.parquet", max_files_per_trigger=1)
    P.start_event_ingest(stream, f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    P.start_event_ingest(stream, f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    loaded = ingest_event_parquet(spark, f"{sf001}/shop_events.parquet")
    got = P.read_event_store(spark, f"{scratch}/store")
    assert 0 < first < got.count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in loaded.events.collect()], "stream")
    assert P.dropped_rows(spark, f"{scratch}/store") == loaded.dropped_rows


def test_streaming_partials_give_batch_activity(spark, sf001, scratch):
    from churnkit.operators.activity import user_activity

    os.makedirs(f"{scratch}/in")
    _split_events(spark, sf001, scratch, 5)
    log = P.Changelog(spark, f"{scratch}/log", P.HOUR_KEYS, every=2)
    # The stream stops after three files; the rest, late rows among them, arrives before it starts again.
    for late in ("part3.parquet", "part4.parquet"):
        os.rename(f"{scratch}/in/{late}", f"{scratch}/{late}")
    for arrived in ((), ("part3.parquet", "part4.parquet")):
        for name in arrived:
            os.rename(f"{scratch}/{name}", f"{scratch}/in/{name}")
        stream = P.event_stream(spark, f"{scratch}/in", "part*.parquet", max_files_per_trigger=1)
        P.start_visitor_hour_partials(stream, log, f"{scratch}/ck").awaitTermination()
    events = ingest_event_parquet(spark, f"{sf001}/shop_events.parquet").events
    got = P.user_activity_from_partials(log.latest())
    want = [tuple(r) for r in user_activity(events).select(*got.columns).collect()]
    assert_same_rows([tuple(r) for r in got.collect()], want, "activity")
    assert log.latest().count() < events.count() / 2
    # Two snapshots stand for the first four batches: only the last batch is read beside them.
    read = log.latest().inputFiles()
    assert not [f for f in read if "/changes/0/" in f or "/changes/1/" in f] and len({f.rsplit("/", 2)[1] for f in read}) == 2


def test_a_replayed_batch_changes_nothing(spark, scratch):
    log = P.Changelog(spark, scratch, ["k"], every=2)
    for batch_id, rows in [(0, [(1, 1), (2, 1)]), (1, [(1, 2)]), (2, [(3, 1)]), (2, [(3, 1)]), (3, [(2, 5)]), (4, []), (4, [])]:
        log.append(spark.createDataFrame(rows, "k long, n long"), batch_id)
    assert sorted(map(tuple, log.latest().collect())) == [(1, 2), (2, 5), (3, 1)]


def test_csv_files_of_a_folder_may_order_their_columns_differently(spark, scratch):
    # Rows made up for this test; the second file has an extra column and a quoted comma, and lacks one id.
    folder = os.path.join(scratch, "log.csv")
    os.mkdir(folder)
    texts = {
        "a.csv": "timestamp,visitorid,event,itemid,transactionid\n1641031200000,7,view,10,\n1641031201000,u-8,addtocart,11,5\n",
        "b.csv": 'visitorid,note,event,timestamp,itemid\n9,"x, y",view,1641031202000,12\n',
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = {r["itemid"]: r for r in SRC.read_events_csv(spark, folder).collect()}
    assert {i: (r["visitorid"], r["event"], r["transactionid"], r["note"]) for i, r in rows.items()} == {
        10: (7, "view", None, None), 11: (None, "addtocart", 5, None), 12: (9, "view", None, "x, y"),
    }
    assert [rows[i]["timestamp"].second for i in (10, 11, 12)] == [0, 1, 2]
    kept = SRC.load_events(spark, folder, text_visitors=True).events
    assert {r["visitorid"] for r in kept.collect()} == {"7", "u-8", "9"}
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write("timestamp,event\n1641031200000,view\n")
    with pytest.raises(SRC.EventInputError, match="1 of 3"):
        SRC.read_events_csv(spark, folder)
