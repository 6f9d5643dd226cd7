"""Ready-to-run streaming jobs over a folder of event tables.

Each job streams the folder's `shop_events.parquet` (every Parquet file named
so in the folder), drains what has arrived (`availableNow`), and returns the
resulting table. Stores, changelogs and checkpoints go to a new folder under
the store root for every run; pointing a job at an existing folder resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.reports import churn_overview
from churnkit.plans.checkpoints import run_id, store_root
from churnkit.plans.model import ChurnModel
from churnkit.sources.uploads import EventStore
from churnkit.streaming import pipelines as P

EVENTS_FILE = "shop_events.parquet"


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{store_root(spark)}/streams/{name}/{run_id()}"


def ingest_events(spark: SparkSession, folder: str, root: str, file_glob: str = EVENTS_FILE) -> DataFrame:
    """Stream the event files of `folder` into an event store under `root`; returns the stored valid rows."""
    query = P.start_event_ingest(P.event_stream(spark, folder, file_glob), f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return P.read_event_store(spark, f"{root}/store")


def ingest_uploads(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Stream uploaded CSV files from `landing` into a ledgered store under `root`; returns the stored rows."""
    store = EventStore(spark, f"{root}/store")
    query = P.start_upload_ingest(P.upload_stream(spark, landing), store, f"{root}/checkpoint")
    query.awaitTermination()
    return store.read_uploads()


def maintain_hour_partials(spark: SparkSession, folder: str, root: str, file_glob: str = EVENTS_FILE) -> DataFrame:
    """Stream the event files into (visitor, hour) partials under `root`; returns the latest partials."""
    log = P.Changelog(spark, f"{root}/changelog", P.HOUR_KEYS)
    P.start_visitor_hour_partials(P.event_stream(spark, folder, file_glob), log, f"{root}/checkpoint").awaitTermination()
    return log.latest()


def streaming_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_events(spark, data_dir, _run_dir(spark, "event_ingest"))


def streaming_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    partials = maintain_hour_partials(spark, data_dir, _run_dir(spark, "user_activity"))
    return P.user_activity_from_partials(partials)


def streaming_user_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_dir(spark, "user_day_counts")
    log = P.Changelog(spark, f"{root}/changelog", P.DAY_KEYS)
    P.start_user_day_counts(P.event_stream(spark, data_dir, EVENTS_FILE), log, f"{root}/checkpoint").awaitTermination()
    return log.latest()


def streaming_churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures from the streamed partials: the model is refitted on the maintained rollup."""
    partials = maintain_hour_partials(spark, data_dir, _run_dir(spark, "churn_overview"))
    return churn_overview(ChurnModel.fit_rollup(P.rollup_from_partials(partials)).scores())
