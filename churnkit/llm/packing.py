"""Packing documents into training sequences of a fixed length with little padding.

Shortest pack first, over the histogram of lengths: lengths are placed longest first, each into
the packs with the most room; a new pack takes as many of one length as fit. Packs alike are
counted, not listed, so the work depends on the number of lengths alone. Documents then take the
places of their length by rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnkit.llm.bpe import ENCODED_BYTES, Vocabulary
from churnkit.llm.words import slices
from churnkit.plans.checkpoints import scratch_path

#: Ranks are counted within this many groups of each length, so that a common length is spread over many tasks.
RANK_GROUPS = 1024
PIECES = "doc_id {}, start long, length long, ids_crc32 long, doc_tokens long"


class Places(NamedTuple):
    """Places for pieces, by length and then by rank: ranks from `rank` on lie in sequences from `sequence` on, at `offset`."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan(histogram: dict[int, int], max_length: int) -> tuple[Places, int]:
    """Places for `histogram[length]` pieces of each length, and the number of sequences."""
    open_packs: list[tuple[int, int, int, tuple | None]] = []  # (-room, order, count, pieces as a linked list)
    closed, order = [], 0

    def put(room: int, count: int, pieces: tuple | None) -> None:
        nonlocal order
        order += 1
        if room:
            heapq.heappush(open_packs, (-room, order, count, pieces))
        else:
            closed.append((count, pieces))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not open_packs or -open_packs[0][0] < length:
                most = max_length // length
                for count, held in ((left // most, most), (1, left % most)):
                    if count and held:
                        pieces = None
                        for _ in range(held):
                            pieces = (length, pieces)
                        put(max_length - held * length, count, pieces)
                break
            room, _, count, pieces = heapq.heappop(open_packs)
            used = min(count, left)
            if used < count:
                put(-room, count - used, pieces)
            put(-room - length, used, (length, pieces))
            left -= used
    closed += [(count, pieces) for _, _, count, pieces in open_packs]

    places, sequence = [], 0
    for count, pieces in closed:
        offset = 0
        while pieces:
            length, pieces = pieces
            places.append((length, count, sequence, offset))
            offset += length
        sequence += count
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    lengths, counts = table[:, 0], table[:, 1]
    before = np.cumsum(counts) - counts
    first = np.searchsorted(lengths, lengths)
    return Places(lengths, before - before[first] if len(table) else before, table[:, 2], table[:, 3]), sequence


def cut(docs: DataFrame, vocabulary_path: str, max_length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole documents, end each with `end_id`, and cut those longer than `max_length`.

    One row per piece: doc_id, start (its document's ids before it), length, ids_crc32 (of the
    little-endian unsigned 32-bit ids) and doc_tokens. A null or empty text is one piece, the end id.
    """
    vocabulary = Vocabulary(docs, vocabulary_path)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most=ENCODED_BYTES)):
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, ids in enumerate(vocabulary.encoder().encode(batch.column("text").to_pylist())):
                ids = memoryview(ids + end)
                for at in range(0, len(ids), 4 * max_length):
                    piece = ids[at : at + 4 * max_length]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, PIECES.format(docs.schema[doc_id].dataType.simpleString()))


def pack(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Add sequence_id and offset to rows of `cut`: pieces fill each sequence gaplessly from 0, up to `max_length`.

    Equal pieces take different places in any order. No rows give no sequences.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")).write.parquet(path)
    stored = spark.read.parquet(path)
    groups = stored.groupBy("length", "_group").agg(F.count("*").alias("_count"))
    histogram = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_count").alias("n")).collect()}  # max_length rows at most
    places, _ = plan(histogram, max_length)
    sent = spark.sparkContext.broadcast(places)  # grows with max_length alone
    by_group = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("length", "_group", F.coalesce(F.sum("_count").over(by_group), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "start")
    ranked = stored.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_group"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank"))
    names = pieces.columns
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = sent.value
        key = length * (1 << 44) + rank
        for batch in batches:
            ranks = batch.column("_rank").to_numpy()
            at = np.searchsorted(key, batch.column("length").to_numpy() * (1 << 44) + ranks, "right") - 1
            own = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sequence[at] + ranks - rank[at]), pa.array(offset[at])], [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")
