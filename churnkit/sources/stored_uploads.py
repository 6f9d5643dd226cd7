"""Parquet files of earlier uploads, as a pandas application stored them.

Each file holds one upload. Times are in nanoseconds, which Spark doesn't read as times, ids are whole numbers
in one file and floating-point ones in the next, where some were missing, and columns stand in any order. One Spark schema can't
describe such a folder, so each file is brought to the event schema by its own types.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from churnkit import config as C

ROWS_AT_ONCE = 1 << 16
SCHEMA = "timestamp timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"


def wall_times(column: pa.Array) -> pa.Array:
    """Zone-less times to the microsecond; finer digits are dropped."""
    if pa.types.is_timestamp(column.type) and column.type.unit == "ns":
        nanos = column.cast(pa.int64())
        return pa.array(nanos.fill_null(0).to_numpy() // 1000, mask=column.is_null().to_numpy(zero_copy_only=False)).cast(pa.timestamp("us"))
    return column.cast(pa.timestamp("us"), safe=False)


def whole_ids(column: pa.Array) -> pa.Array:
    """64-bit whole numbers; missing ones, NaN among them, and anything else are null."""
    if not pa.types.is_floating(column.type):
        return column.cast(pa.int64())
    values = column.to_numpy(zero_copy_only=False)
    whole = (np.abs(values) < 2.0**63) & (np.floor(values) == values)
    return pa.array(np.where(whole, values, 0).astype(np.int64), mask=~whole)


def _events(batch: pa.RecordBatch) -> pa.RecordBatch:
    missing = pa.nulls(batch.num_rows)
    column = {name: batch.column(name) if name in batch.schema.names else missing for name in C.EVENT_COLUMNS}
    ids = {name: whole_ids(column[name]) for name in ("visitorid", "itemid", "transactionid")}
    columns = column | ids | {"timestamp": wall_times(column["timestamp"]), "event": column["event"].cast(pa.string())}
    return pa.RecordBatch.from_arrays([columns[name] for name in C.EVENT_COLUMNS], list(C.EVENT_COLUMNS))


def read_stored_uploads(spark: SparkSession, path: str) -> DataFrame:
    """One event row per stored row of all Parquet files under `path`, copies kept, columns matched by name.

    A task reads one file at a time and holds its packed bytes, at most 2 GB; uploads are far smaller. Files without a required
    column fail the run. A missing `itemid` or `transactionid` is NULL.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in ((n, c) for batch in batches for n, c in zip(batch.column("path"), batch.column("content"))):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            if lacking := [c for c in C.REQUIRED_EVENT_COLUMNS if c not in file.schema_arrow.names]:
                raise ValueError(f"{name} lacks required columns: {', '.join(lacking)}")
            yield from map(_events, file.iter_batches(ROWS_AT_ONCE))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path", "content").mapInArrow(read, SCHEMA)
