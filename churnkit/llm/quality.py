"""A quality classifier for documents: histogram gradient-boosted trees over text statistics.

Trees are grown level by level on binned statistics and flattened into arrays, so that a whole batch
of documents walks down all trees at once in numpy. Only the fit sees labels, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import buffers, slices, words_of

#: Most labelled documents that a fit uses, and that reach the driver: those with the lowest hashes of their ids.
SAMPLE_ROWS = 10_000
TREES, DEPTH, RATE, BINS, LEAST_WEIGHT, RIDGE = 80, 4, 0.15, 64, 1.0, 1.0

_SIGNS = b".,;:!?'\"()-/|#$%&*@+=<>[]{}_~^\\`"
_CLASSES = [range(65, 91), range(97, 123), range(48, 58), range(128, 256), (10, 13), (9, 32), *((c,) for c in _SIGNS)]
STATISTICS = len(_CLASSES) + 10


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text; all are finite, for empty texts too."""
    data, offsets = buffers(column)
    words = words_of(data, offsets)
    out = np.zeros((len(column), STATISTICS), np.float32)
    lengths = words.ends - words.starts
    ends_in = data[words.ends - 1] if len(words.ends) else data[:0]
    for t, (a, b, v, w) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), words.first[:-1].tolist(), words.first[1:].tolist())):
        if v == w:
            continue
        counts = np.bincount(data[a:b], minlength=256)
        shares = [counts[c[0] : c[-1] + 1].sum() if isinstance(c, range) else counts[list(c)].sum() for c in _CLASSES]
        hashes, sizes = words.hashes[v:w], lengths[v:w]
        n = w - v
        pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
        rest = [
            np.log1p(n), sizes.mean(), sizes.std(), sizes.max(), (sizes == 1).mean(), len(np.unique(hashes)) / np.sqrt(n),
            len(np.unique(pairs)) / max(1, len(pairs)), np.isin(ends_in[v:w], (46, 33, 63)).mean(), (counts > 0).sum(), counts.max() / (b - a),
        ]
        out[t] = [*(x / (b - a) for x in shares), *rest]
    return out


class Forest(NamedTuple):
    """Trees as arrays, one row a tree; the children of node i are 2 i + 1 and 2 i + 2, and a leaf's row in `value` is its place in the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Forest:
    """Boost trees on the logistic loss. Without rows of both labels, all scores are their share, or a half."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Forest(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 1)), start)
    n, columns = rows.shape
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T.astype(np.float32)  # (columns, BINS - 1)
    binned = np.stack([np.searchsorted(cuts[c], rows[:, c], "left") for c in range(columns)], 1)
    slots = binned + np.arange(columns) * BINS
    total, forest = np.full(n, start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        feature, threshold = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf, np.float32)
        for level in range(DEPTH):
            first, many = 2**level - 1, 2**level
            key = ((node - first)[:, None] * (columns * BINS) + slots).ravel()
            g, h = (np.bincount(key, np.repeat(x, columns), many * columns * BINS).reshape(many, columns, BINS).cumsum(2) for x in (slope, weight))
            left_g, left_h, all_g, all_h = g[..., :-1], h[..., :-1], g[..., -1:], h[..., -1:]
            gain = left_g**2 / (left_h + RIDGE) + (all_g - left_g) ** 2 / (all_h - left_h + RIDGE) - all_g**2 / (all_h + RIDGE)
            gain[(left_h < LEAST_WEIGHT) | (all_h - left_h < LEAST_WEIGHT)] = 0
            best = gain.reshape(many, -1).argmax(1)
            split = gain.reshape(many, -1)[np.arange(many), best] > 1e-9
            column, cut = best // (BINS - 1), best % (BINS - 1)
            feature[first : first + many] = column
            threshold[first : first + many][split] = cuts[column, cut][split]
            own = node - first
            node = 2 * node + 1 + ((binned[np.arange(n), column[own]] > cut[own]) & split[own])
        leaf = node - (2**DEPTH - 1)
        g, h = (np.bincount(leaf, x, 2**DEPTH) for x in (slope, weight))
        value = RATE * g / (h + RIDGE)
        total += value[leaf]
        forest.append((feature, threshold, value))
    return Forest(*(np.stack(x) for x in zip(*forest)), start)


def _with_statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = statistics(batch.column("text"))
            ends = pa.array(np.arange(0, rows.size + 1, STATISTICS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["label", "statistics"])

    return docs.select("label", "text").mapInArrow(run, "label int, statistics array<float>")


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Forest:
    """Fit the classifier on at most `most` of the labelled documents, chosen by a hash of their ids.

    Rows without an id or a label of 0 or 1 are left out; labels of documents that aren't there do no harm.
    """
    labels = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = labels.orderBy(F.xxhash64("id"), "label").limit(most)
    docs = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = docs.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id", "text"), "label").limit(most)  # at most `most` ids and numbers
    rows = _with_statistics(found).toArrow()
    values = rows.column("statistics").combine_chunks().flatten().to_numpy().reshape(-1, STATISTICS)
    given = rows.column("label").to_numpy().astype(float)
    order = np.lexsort([*values.T, given])  # the same fit in whatever order rows arrive
    return fit(values[order], given[order])


def score(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """The input rows with a last column `quality_score`, from 0 to 1; null texts score as empty ones."""
    names, field = docs.columns, docs.columns.index(text)
    kept = docs.toDF(*(f"c{i}" for i in range(len(names))))  # whatever the columns' names are
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema) + ", quality_score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, f"c{field}")):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(statistics(batch.column(field))))], [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(run, schema).toDF(*names, "quality_score")
