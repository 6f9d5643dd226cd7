"""Structured Streaming: continuous ingestion and continuously maintained visitor aggregates.

* Event ingest: a file stream of the event log goes to the exactly-once
  Parquet file sink. Rows without a valid time are kept apart in the
  `time_valid=false` partition, which makes the running dropped-row count a
  query over committed files; restarts resume from the checkpoint.
* Upload ingest: each micro-batch of landed upload files is judged file by
  file and appended to the ledgered event store (see
  `churnkit.sources.uploads.EventStore`), which stores a file whole or not at
  all and never twice.
* Visitor aggregates: a stateful aggregation keyed by (visitor, hour) or
  (visitor, day), in update mode, with no watermark, because late rows
  count however late they are. Each micro-batch appends its updated keys to a
  `Changelog`, whose readers take the latest row per key, so a batch replayed
  after a stop changes nothing. User activity, daily counts and the churn
  figures are computed from those partials, never from raw events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit import config as C
from churnkit.functions.metrics import calendar_date
from churnkit.operators.activity import assemble_rollup, rollup_hour_partials
from churnkit.plans.checkpoints import read_or_empty, run_id
from churnkit.sources.events import _typed_events
from churnkit.sources.uploads import EventStore, parse_uploads


@dataclass(frozen=True)
class StreamTrigger:
    """`available_now=True` drains what has landed and stops; otherwise run every `interval`."""

    available_now: bool = True
    interval: str = "1 minute"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


# -- sources ---------------------------------------------------------------------------


def event_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    unit: str = "ms",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet event files landing in `folder`, typed like the batch reader, in arrival order."""
    named = f"{folder.rstrip('/')}/{file_glob}"
    file = spark.read.format("binaryFile").load(named).select("path").first()
    if file and "*" not in file_glob and not file["path"].endswith(f"/{file_glob}"):  # a folder of part files
        folder, file_glob = named, "*.parquet"
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(folder)
    missing = [c for c in C.REQUIRED_EVENT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"event stream lacks required columns: {', '.join(missing)}")
    for name in C.OPTIONAL_EVENT_COLUMNS:
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast("bigint"))
    return _typed_events(raw, unit).select(*C.EVENT_COLUMNS)


UPLOAD_TEXT_SCHEMA = (
    "timestamp string, visitorid string, event string, itemid string, transactionid string, source_file string"
)


def upload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploaded event CSV files as all-text rows, each named by its `source_file=<name>` folder.

    A file must land whole (written elsewhere, then moved in), so that the
    file source hands each file to exactly one micro-batch.
    """
    reader = (
        spark.readStream.schema(UPLOAD_TEXT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing)


# -- event ingest ----------------------------------------------------------------------


def start_event_ingest(
    events: DataFrame, store_dir: str, checkpoint_dir: str, trigger: StreamTrigger = StreamTrigger()
) -> StreamingQuery:
    """Append every streamed row to the store, valid times and invalid ones in separate partitions."""
    flagged = events.withColumn("time_valid", F.col("timestamp").isNotNull())
    writer = (
        flagged.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("time_valid")
        .option("checkpointLocation", checkpoint_dir)
    )
    return trigger.apply(writer).start(store_dir)


def read_event_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Committed rows with a valid time (the file sink's log hides uncommitted files)."""
    return spark.read.parquet(store_dir).where(F.col("time_valid").cast("boolean")).select(*C.EVENT_COLUMNS)


def dropped_rows(spark: SparkSession, store_dir: str) -> int:
    """Streamed rows dropped so far for lacking a valid time."""
    return spark.read.parquet(store_dir).where(~F.col("time_valid").cast("boolean")).count()


# -- upload ingest ---------------------------------------------------------------------


def start_upload_ingest(
    uploads: DataFrame, store: EventStore, checkpoint_dir: str, trigger: StreamTrigger = StreamTrigger()
) -> StreamingQuery:
    """Judge and append each micro-batch of landed files to the ledgered store."""

    def append(batch: DataFrame, batch_id: int) -> None:
        store.append_uploads(parse_uploads(batch))

    writer = uploads.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    return trigger.apply(writer).start()


# -- keyed aggregates with a changelog ----------------------------------------------------


class Changelog:
    """Updates of keyed aggregates; the newest row of each key is the current one.

    Layout under `root`: `changes/<n>` holds the updates of `every` micro-batches in a row, `snapshots/<run>` the newest
    row of each key up to the end of one such stretch, and `ledger` one row per finished snapshot. A reader needs
    the last snapshot and the changes since, so its work doesn't grow with the number of batches before.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], every: int = 100):
        self.spark, self.root, self.keys, self.every = spark, root.rstrip("/"), keys, every

    def _newest(self) -> DataFrame:
        """The newest row of each key, with the batch that wrote it; replayed batches carry identical rows."""
        ledger = read_or_empty(self.spark, f"{self.root}/ledger", "stretch bigint, path string")
        done = ledger.orderBy(F.desc("stretch"), "path").first()
        log = self.spark.read.parquet(f"{self.root}/changes/{done['stretch'] + 1 if done else 0}")
        if done:
            log = log.unionByName(self.spark.read.parquet(done["path"]))
        values = [c for c in log.columns if c not in self.keys]
        return log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*self.keys, "v.*")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Add the updates of one micro-batch; the first of a new stretch also sums up the one before."""
        stretch = batch_id // self.every
        path = f"{self.root}/snapshots/{run_id()}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{self.root}/changes/{stretch}")
        if stretch and batch_id % self.every == 0:
            self._newest().write.mode("errorifexists").parquet(path)
            self.spark.createDataFrame([(stretch - 1, path)], "stretch bigint, path string").coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def latest(self) -> DataFrame:
        """The current row of each key."""
        return self._newest().drop("batch_id")


def start_keyed_aggregation(
    stream: DataFrame, aggs: list, log: Changelog, checkpoint_dir: str, trigger: StreamTrigger = StreamTrigger()
) -> StreamingQuery:
    """Maintain `aggs` per key of the changelog in streaming state and append every update to it."""
    updated = stream.groupBy(*log.keys).agg(*aggs)
    writer = updated.writeStream.outputMode("update").foreachBatch(log.append).option("checkpointLocation", checkpoint_dir)
    return trigger.apply(writer).start()


HOUR_KEYS = ["visitorid", "day", "hour"]


def hour_partial_aggs() -> list:
    """Per (visitor, hour): counts, first and last time, and the event values and items seen.

    An event time lies in one hour only, so its distinct times are counted here and add up later.
    """
    def is_(value: str):
        return F.col("event") == F.lit(value)

    return [
        F.count(F.lit(1)).alias("n"),
        F.size(F.collect_set("timestamp")).alias("times"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count("transactionid").alias("ids"),
        F.count_if(is_(C.VIEW)).alias("v"),
        F.count_if(is_(C.ADD_TO_CART)).alias("c"),
        F.count_if(is_(C.TRANSACTION)).alias("t"),
        F.collect_set("event").alias("events"),
        F.collect_set("itemid").alias("items"),
    ]


def start_visitor_hour_partials(
    events: DataFrame, log: Changelog, checkpoint_dir: str, trigger: StreamTrigger = StreamTrigger()
) -> StreamingQuery:
    """Keep (visitor, hour) partials current in a changelog keyed by HOUR_KEYS; rows without a time are skipped.

    State has one row per hour in which a visitor was active, and holds that hour's distinct times and items.
    """
    valid = events.where(F.col("timestamp").isNotNull())
    keyed = valid.withColumns({"day": calendar_date("timestamp"), "hour": F.hour("timestamp")})
    return start_keyed_aggregation(keyed, hour_partial_aggs(), log, checkpoint_dir, trigger)


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """The visitor rollup of `churnkit.operators.activity.visitor_rollup`, from (visitor, hour) partials."""
    base = rollup_hour_partials(partials)

    def distinct_count(set_col: str, name: str) -> DataFrame:
        return (
            partials.where(F.col("visitorid").isNotNull())
            .select("visitorid", F.explode(set_col).alias("x"))
            .distinct()
            .groupBy("visitorid")
            .agg(F.count(F.lit(1)).alias(name))
        )

    return assemble_rollup(base, distinct_count("events", "event_types"), distinct_count("items", "unique_items"))


def user_activity_from_partials(partials: DataFrame) -> DataFrame:
    """Per-visitor activity totals from (visitor, hour) partials."""
    return rollup_from_partials(partials).where(F.col("visitorid").isNotNull()).select(
        "visitorid",
        "event_count",
        "first_activity",
        "last_activity",
        "unique_sessions",
        "event_types",
        "unique_items",
        "total_transactions",
    )


DAY_KEYS = ["visitorid", "activity_date"]


def start_user_day_counts(
    events: DataFrame, log: Changelog, checkpoint_dir: str, trigger: StreamTrigger = StreamTrigger()
) -> StreamingQuery:
    """Keep events per (visitor, calendar day) current in a changelog keyed by DAY_KEYS, late rows included."""
    valid = events.where(F.col("timestamp").isNotNull() & F.col("visitorid").isNotNull())
    keyed = valid.withColumn("activity_date", calendar_date("timestamp"))
    return start_keyed_aggregation(keyed, [F.count(F.lit(1)).alias("events")], log, checkpoint_dir, trigger)
