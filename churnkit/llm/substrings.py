"""Removal of long word sequences that an earlier document already holds.

Seed and extend: in every window of `window` words, the anchor is the ten-word run with the lowest
hash, so equal windows have equal anchors at the same place. The windows of an anchor form a span.
A span that a text repeats, as when one line fills pages, is one row with a list of its places.
Where a whole span also lies in an earlier document, the match extends as far as the anchor reaches.
Elsewhere, if an earlier document has the anchor among other words, the match is extended word by
word: each window of the anchor is compared. Only the first document of a span or window is kept at
each step, so a passage in many documents never makes pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import beside, stored
from churnkit.llm.words import WORD_BASE, buffers, run_hashes, slices, words_of

ANCHOR_WORDS = 10
PLACES = "array<struct<start: int, windows: int>>"


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest of `width` values from each place on, the first among equals."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = places[: len(places) - step], places[step:]
        places = np.where(values[b] < values[a], b, a)
        reach += step
    return places


def spans(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, start word, number of windows, anchor hash, span hash) of each anchor in each text."""
    n = len(hashes)
    if n < window:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    begins = np.arange(n - ANCHOR_WORDS + 1)
    anchors = run_hashes(hashes, begins, begins + ANCHOR_WORDS, WORD_BASE)
    at = lowest(anchors, window - ANCHOR_WORDS + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(at)]
    whole = np.flatnonzero(np.arange(len(at)) + window <= first[text + 1])
    at, text = at[whole], text[whole]
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])])) if len(at) else np.zeros(0, np.int64)
    windows = np.diff(np.append(new, len(at)))
    start = whole[new]
    # Equal spans have their anchor at the same place, too.
    content = run_hashes(hashes, start, start + windows + window - 1, WORD_BASE) + (at[new] - start).astype(np.uint64)
    return text[new], start - first[text[new]], windows, anchors[at[new]], content


def gathered(text: np.ndarray, start: np.ndarray, windows: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """One index for each distinct span of each text, and the places of that span; adjoining places are one."""
    order = np.lexsort((start, content, text))
    text, start, windows, content = text[order], start[order], windows[order], content[order]
    new = np.ones(len(order), bool)
    new[1:] = (text[1:] != text[:-1]) | (content[1:] != content[:-1])
    apart = new.copy()
    apart[1:] |= start[1:] != start[:-1] + windows[:-1]
    runs = np.flatnonzero(apart)
    length = np.add.reduceat(windows, runs) if len(runs) else windows
    bounds = np.append(np.flatnonzero(new[runs]), len(runs)).astype(np.int32)
    places = pa.StructArray.from_arrays([pa.array(start[runs].astype(np.int32)), pa.array(length.astype(np.int32))], ["start", "windows"])
    return order[new], pa.ListArray.from_arrays(pa.array(bounds), places)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that start in an earlier document, too: (doc_id, text_hash, start, windows)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(*buffers(batch.column("text")))
            text, start, windows, anchor, content = spans(words.hashes, words.first, window)
            one, places = gathered(text, start, windows, content)
            rows = pa.array(text[one])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(anchor[one].view(np.int64)), pa.array(content[one].view(np.int64)), places], ["doc_id", "text_hash", "anchor", "span", "places"]
            )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(*buffers(batch.column("text")))
            found = batch.column("open").combine_chunks() if isinstance(batch.column("open"), pa.ChunkedArray) else batch.column("open")
            text = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            start, windows = (found.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))
            each = np.repeat(np.arange(len(start)), windows)
            start = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
            begin = start + words.first[text[each]]
            content = run_hashes(words.hashes, begin, begin + window, WORD_BASE)
            rows = pa.array(text[each])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(content.view(np.int64)), pa.array(start.astype(np.int32))], ["doc_id", "text_hash", "content", "start"])

    row = ["doc_id", "text_hash"]
    every = stored(docs.where("doc_id is not null").mapInArrow(find, f"doc_id long, text_hash long, anchor long, span long, places {PLACES}"), "spans")
    by_span = every.groupBy("anchor", "span").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    by_anchor = by_span.groupBy("anchor").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"), F.sum("n").alias("n")).where("n > 1")
    by_span = stored(by_span.drop("n").join(by_anchor, "anchor").select("anchor", "span", "first_id", (F.col("low") != F.col("high")).alias("contested")), "shared-spans")
    shared = stored(every.join(by_span, ["anchor", "span"]).where("doc_id > first_id or contested"), "shared")
    whole = shared.where("doc_id > first_id").select(*row, F.inline("places"))

    first = shared.where("contested and doc_id = first_id").groupBy(row).agg(F.flatten(F.collect_list("places")).alias("open"))
    windows = stored(docs.join(first, row).select(*row, "text", "open").mapInArrow(extend, "doc_id long, text_hash long, content long, start int"), "windows")
    earliest = windows.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    single = windows.join(earliest, "content").where("doc_id > low").select(*row, "start", F.lit(1).alias("windows"))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text", others: Sequence[str] = (), respace: bool = True) -> DataFrame:
    """Remove every word inside a window of `window` words that also starts in a document with a smaller id.

    One row per input row: (doc_id, n_words, n_removed, kept_text, others), the kept words joined by one
    space; without `respace`, a text that loses none stays as it is. `others` is a struct of the input's
    columns of these names.
    Windows are judged on the texts as given, so the order of removal doesn't matter. A null text has
    no words. Rows without a doc_id keep all their words and count as no other's earlier document;
    rows that share a doc_id aren't earlier than each other.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), beside(others))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    row = ["doc_id", "text_hash"]
    runs = repeated_windows(docs.drop("others"), window).groupBy(row).agg(F.collect_set(F.struct("start", "windows")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(*buffers(batch.column("text")))
            counts, removed, kept = np.diff(words.first), [], []
            for text, runs, n in zip(batch.column("text").to_pylist(), batch.column("runs"), counts.tolist()):
                own = text.encode().split()  # bytes are split at ASCII white space alone
                if runs.is_valid:
                    change = np.zeros(n + 1, np.int64)
                    start, length = (runs.values.field(c).to_numpy() for c in ("start", "windows"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length + window - 1, -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0).tolist()]
                removed.append(n - len(own))
                kept.append(b" ".join(own) if respace or len(own) < n else text.encode())
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(removed, pa.int64()), texts, batch.column("others")], ["doc_id", "n_words", "n_removed", "kept_text", "others"])

    kind = docs.schema["others"].dataType.simpleString()
    return docs.join(runs, row, "left").select("doc_id", "text", "runs", "others").mapInArrow(cut, f"doc_id long, n_words long, n_removed long, kept_text string, others {kind}")
