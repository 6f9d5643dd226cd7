"""Event-log sources: Parquet and CSV readers, column checks and time cleaning.

The loaders return lazily planned DataFrames. The only eager step is the
time-quality check, one aggregate over the `timestamp` column, because an
input whose times are all invalid must be rejected before any report runs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import config as C
from churnkit.functions.parsing import coerce_timestamp, nan_to_null, parse_epoch_millis, parse_whole_number
from churnkit.plans.checkpoints import stored

log = logging.getLogger(__name__)

NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


class EventInputError(ValueError):
    """The event input cannot be used: missing columns, no valid time, unknown format."""


def validate_event_columns(df: DataFrame) -> DataFrame:
    """Require `timestamp`, `visitorid` and `event`; add absent optional columns as NULL bigints.

    Raises naming every missing required column. A missing `itemid` or
    `transactionid` is added with a warning: without purchase ids every lapsed
    visitor becomes eligible for the score's boost.
    """
    missing = [c for c in C.REQUIRED_EVENT_COLUMNS if c not in df.columns]
    if missing:
        raise EventInputError(f"event input lacks required columns: {', '.join(missing)}")
    for name in C.OPTIONAL_EVENT_COLUMNS:
        if name not in df.columns:
            log.warning("event input has no %s column; it is added as NULL", name)
            df = df.withColumn(name, F.lit(None).cast("bigint"))
    return df


def _typed_events(df: DataFrame, unit: str) -> DataFrame:
    """Cast the five event columns by name; extra columns are kept after them.

    Visitor keys stored as text stay text, so that keys other than numbers keep their visitors apart.
    """
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}

    def ident(name: str):
        dtype = fields[name]
        if isinstance(dtype, T.StringType):
            return parse_whole_number(name)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return nan_to_null(name).try_cast("bigint")
        return F.col(name).cast("bigint") if types[name] != "bigint" else F.col(name)

    cols = [
        coerce_timestamp("timestamp", fields["timestamp"], unit).alias("timestamp"),
        (F.col("visitorid") if isinstance(fields["visitorid"], T.StringType) else ident("visitorid")).alias("visitorid"),
        F.col("event").cast("string").alias("event"),
        ident("itemid").alias("itemid"),
        ident("transactionid").alias("transactionid"),
    ]
    extra = [F.col(f"`{c}`") for c in df.columns if c not in C.EVENT_COLUMNS]
    return df.select(*cols, *extra)


def _refuses_nanoseconds(spark: SparkSession, path: str) -> bool:
    """Whether Spark's default settings refuse the files for their times in nanoseconds."""
    plain = spark.newSession()
    plain.conf.set(NANOS_AS_LONG, "false")
    try:
        plain.read.parquet(path)
    except AnalysisException as refused:
        if "NANOS" not in str(refused):
            raise
        return True
    return False


def read_events_parquet(spark: SparkSession, path: str, unit: str = "ms") -> DataFrame:
    """Read a Parquet event log into the typed event schema.

    Integer time columns are read as epoch counts in `unit` (milliseconds by
    default, as in CSV exports). Nothing is dropped here.

    Spark reads times in nanoseconds only as integers, and only under a session
    setting. For files that hold them it is switched on, and stays on because
    the plan is run later; it has no effect on other files.
    """
    try:
        raw = spark.read.parquet(path)
    except AnalysisException as refused:
        if "NANOS" not in str(refused):
            raise
        log.warning("%s holds times in nanoseconds; %s is switched on for this session", path, NANOS_AS_LONG)
        spark.conf.set(NANOS_AS_LONG, "true")
        raw = spark.read.parquet(path)
    if dict(raw.dtypes).get("timestamp") == "bigint" and spark.conf.get(NANOS_AS_LONG) == "true" and _refuses_nanoseconds(spark, path):
        unit = "ns"
    return _typed_events(validate_event_columns(raw), unit)


def read_events_text(df: DataFrame, text_visitors: bool = False) -> DataFrame:
    """Type an all-text event table by column name, keeping extra columns and every row.

    `timestamp` is epoch milliseconds as a plain decimal number; ids are whole
    numbers (`123.0` accepted); `event` is kept as stored, and with
    `text_visitors` so is `visitorid`, for logs whose visitors have no numbers.
    """
    df = validate_event_columns(df)
    cols = [
        parse_epoch_millis("timestamp").alias("timestamp"),
        (F.col("visitorid") if text_visitors else parse_whole_number("visitorid")).alias("visitorid"),
        F.col("event").cast("string").alias("event"),
        parse_whole_number(F.col("itemid").cast("string")).alias("itemid"),
        parse_whole_number(F.col("transactionid").cast("string")).alias("transactionid"),
    ]
    extra = [F.col(f"`{c}`") for c in df.columns if c not in C.EVENT_COLUMNS]
    return df.select(*cols, *extra)


def _header_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line with all required column names of each text file: (file, header)."""
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place")
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), place, "value")
    for name in C.REQUIRED_EVENT_COLUMNS:
        lines = lines.where(F.col("value").contains(name))
    return lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))


def _read_by_own_headers(csv: DataFrameReader, path: str, headers: DataFrame) -> DataFrame:
    """Rows of CSV files whose columns differ, each read by the header of its own file."""
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0]
    cells = [f"c{i}" for i in range(width)]
    schema = ", ".join(f"{c} string" for c in cells)
    parsed = headers.withColumn("parsed", F.from_csv("header", schema, {"escape": '"'}))
    names = stored(parsed.select("file", F.array(*[f"parsed.{c}" for c in cells]).alias("names")), "csv_headers")
    rows = csv.schema(schema).csv(path).select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file")).join(names, "file")
    columns = [r[0] for r in names.select(F.explode("names").alias("name")).where("name is not null").distinct().orderBy("name").collect()]
    # A file without the column has it at place 0, and no cell lies before the first.
    return rows.select(*[F.get("cells", (F.array_position("names", F.lit(c)) - 1).cast("int")).alias(c) for c in columns])


def read_events_csv(spark: SparkSession, path: str, text_visitors: bool = False) -> DataFrame:
    """Read event CSV files with a header, every field as text, then type them by name.

    White space inside fields is kept so that event values stay exactly as
    written; quoted fields may hold commas. Files of a folder may order their
    columns differently: one pass over the text of several files finds that out.
    """
    csv = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    raw = csv.csv(path)
    files = spark.read.format("binaryFile").load(path).where("length > 0").count()
    if files > 1:
        headers = stored(_header_lines(spark, path), "csv_header_lines")
        found, kinds = headers.agg(F.count("*"), F.count_distinct("header")).first()
        if found < files:
            raise EventInputError(f"{files - found} of {files} event files lack a required column: {', '.join(C.REQUIRED_EVENT_COLUMNS)}")
        if kinds > 1:
            raw = _read_by_own_headers(csv, path, headers)
    return read_events_text(raw, text_visitors)


@dataclass(frozen=True)
class TimestampQuality:
    total_rows: int
    invalid_timestamps: int
    latest: object  # the latest valid time, or None

    @property
    def any_invalid(self) -> bool:
        return self.invalid_timestamps > 0

    @property
    def all_invalid(self) -> bool:
        return self.total_rows > 0 and self.invalid_timestamps == self.total_rows


def timestamp_quality(events: DataFrame) -> DataFrame:
    """One row: all rows, rows without a time, and whether some or all lack one."""
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("timestamp").isNull()).alias("invalid_timestamps"),
    ).select(
        "total_rows",
        "invalid_timestamps",
        (F.col("invalid_timestamps") > 0).alias("any_invalid"),
        ((F.col("invalid_timestamps") == F.col("total_rows")) & (F.col("total_rows") > 0)).alias(
            "all_invalid"
        ),
    )


def measure_timestamps(events: DataFrame) -> TimestampQuality:
    """Run the time-quality aggregate (one pass over `timestamp` only)."""
    row = events.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("timestamp").isNull()).alias("bad"),
        F.max("timestamp").alias("latest"),
    ).first()
    return TimestampQuality(int(row["n"]), int(row["bad"]), row["latest"])


def drop_invalid_timestamps(
    events: DataFrame, on_invalid: str = "drop", quality: TimestampQuality | None = None
) -> tuple[DataFrame, TimestampQuality]:
    """Drop rows without a valid time, or reject the input when `on_invalid="fail"`.

    Input whose times are all invalid is always rejected. Returns the kept rows
    and the measured quality, whose `invalid_timestamps` is the dropped count.
    """
    if on_invalid not in ("drop", "fail"):
        raise ValueError("on_invalid must be 'drop' or 'fail'")
    q = quality or measure_timestamps(events)
    if q.all_invalid:
        raise EventInputError("every timestamp in the event input is invalid")
    if q.any_invalid:
        if on_invalid == "fail":
            raise EventInputError(f"{q.invalid_timestamps} timestamps in the event input are invalid")
        log.warning("dropping %d rows with an invalid timestamp", q.invalid_timestamps)
    return events.where(F.col("timestamp").isNotNull()), q


@dataclass(frozen=True)
class LoadedEvents:
    """Valid events and what loading found out about them."""

    events: DataFrame
    quality: TimestampQuality

    @property
    def dropped_rows(self) -> int:
        return self.quality.invalid_timestamps


def ingest_event_parquet(spark: SparkSession, path: str, on_invalid: str = "drop", unit: str = "ms") -> LoadedEvents:
    """Load a Parquet event log: check columns, count and drop rows without a valid time."""
    events = read_events_parquet(spark, path, unit).select(*C.EVENT_COLUMNS)
    kept, quality = drop_invalid_timestamps(events, on_invalid)
    return LoadedEvents(kept, quality)


def load_events(
    spark: SparkSession,
    path: str,
    sample_size: int | None = None,
    on_invalid: str = "drop",
    seed: int = 42,
    unit: str = "ms",
    fallback: bool = False,
    text_visitors: bool = False,
) -> LoadedEvents:
    """Pick the reader by suffix, validate, clean times, and optionally sample visitors.

    `.csv` paths are read as CSV text, `.parquet` paths as Parquet; any other
    suffix is rejected. `text_visitors` keeps the visitor keys of CSV files as
    text; Parquet files tell their type themselves. A failed load raises; only with `fallback=True` does it
    log a warning and return the synthetic demo log instead.
    """
    try:
        return _load_events(spark, path, sample_size, on_invalid, seed, unit, text_visitors)
    except Exception:
        if not fallback:
            raise
        log.warning("could not load %s; using the synthetic demo event log", path, exc_info=True)
        from churnkit.sources.synthetic import synthetic_events

        events = synthetic_events(spark, seed=seed)
        return LoadedEvents(events, measure_timestamps(events))


def _load_events(
    spark: SparkSession, path: str, sample_size: int | None, on_invalid: str, seed: int, unit: str, text_visitors: bool
) -> LoadedEvents:
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        events = read_events_csv(spark, path, text_visitors).select(*C.EVENT_COLUMNS)
    elif lowered.endswith(".parquet"):
        events = read_events_parquet(spark, path, unit).select(*C.EVENT_COLUMNS)
    else:
        raise EventInputError(f"unsupported event file type: {path}")
    kept, quality = drop_invalid_timestamps(events, on_invalid)
    if sample_size is not None:
        from churnkit.operators.events import sample_users

        kept = sample_users(kept, sample_size, seed)
    return LoadedEvents(kept, quality)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, on_invalid: str = "drop", text_visitors: bool = False) -> DataFrame:
    """Convert a cleaned event CSV to Snappy Parquet at `dst` and read it back."""
    kept, _ = drop_invalid_timestamps(read_events_csv(spark, src, text_visitors), on_invalid)
    kept.write.mode("errorifexists").option("compression", "snappy").parquet(dst)
    return spark.read.parquet(dst)
