"""Nearest neighbours and near copies among embedding vectors.

A vector takes part if it has as many components as most vectors do, all finite and not all zero.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import components, stored

QUERY_BLOCK, ROW_BLOCK = 1024, 16_384
#: Part of such a tile whose products are held at once.
QUERY_SLICE, ROW_SLICE = 256, 4096
#: Vectors next to each other in one order that are compared, and orders made at a time. A pair at a cosine of 0.98
#: agrees in one bit of an order with a chance of 0.94, so large labels of similar vectors need many orders.
WINDOW, ORDERS = 512, 16
TILE = 512
#: Products made again in double precision at once.
PAIRS_AT_ONCE = 1 << 14


def usable(rows: DataFrame, vector: str) -> Column:
    """Whether a row's vector takes part."""
    sizes = rows.groupBy(F.size(vector).alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == (sizes["n"] if sizes else 1)) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long, null-free vectors as rows of doubles."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 components, each vector's scale, and the length of what rounding lost."""
    scale = np.abs(vectors).max(1, keepdims=True) / 127
    scale[scale == 0] = 1  # below the smallest number that can be divided
    small = np.rint(vectors / scale).clip(-127, 127).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(vectors - small * scale, axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of int8 vectors, exact: single precision holds the sum of 1024 components, double the sum of these."""
    return sum((a[:, at : at + 1024].astype(np.float32) @ b[:, at : at + 1024].astype(np.float32).T).astype(np.float64) for at in range(0, a.shape[1], 1024))


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query id, row id, inner product) of the k best other rows for each query, ties to smaller ids.

    Products are those of the int8 vectors. What rounding can have changed is bounded by the lengths of
    its remainders; rows whose best case reaches the k-th worst case are multiplied again in double
    precision. A slice of the tile is in work at a time, which bounds memory: each query keeps its k-th worst case from slice to slice.
    """
    small_q, scale_q, lost_q = quantised(queries)
    long_q = np.linalg.norm(queries, axis=1)
    kept = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)  # scores and ids of the best rows so far
    for start in range(0, len(rows), ROW_SLICE):
        some, some_ids = rows[start : start + ROW_SLICE], row_ids[start : start + ROW_SLICE]
        small_r, scale_r, lost_r = quantised(some)
        long_r = np.linalg.norm(some, axis=1)
        for first in range(0, len(queries), QUERY_SLICE):
            q = slice(first, first + QUERY_SLICE)
            about = products(small_q[q], small_r) * scale_q[q, None] * scale_r
            bound = (long_q[q, None] * lost_r + lost_q[q, None] * (long_r + lost_r)) * (1 + 1e-9) + 1e-12 * long_q[q, None] * long_r
            about[query_ids[q, None] == some_ids] = -np.inf
            least = np.partition(about - bound, -k, axis=1)[:, -k] if k < len(some) else np.full(len(about), -np.inf)
            best_case = about + bound
            for i, kth in enumerate(least.tolist(), first):
                scores, ids = kept[i]
                if len(scores) == k:
                    kth = max(kth, scores[-1])
                at = np.flatnonzero((best_case[i - first] >= kth) & (about[i - first] > -np.inf))
                scores, ids = np.concatenate([scores, (some[at] * queries[i]).sum(1)]), np.concatenate([ids, some_ids[at]])
                order = np.lexsort((ids, -scores))[:k]
                kept[i] = scores[order], ids[order]
    for query_id, (scores, ids) in zip(query_ids.tolist(), kept):
        yield from zip([query_id] * len(ids), ids.tolist(), scores.tolist())


def nearest(rows: DataFrame, is_query: Column, k: int = 20, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows with the largest inner product for each query row: (query_id, rank, vec_id, score).

    Queries are the rows where `is_query` holds; every other row is a candidate. Blocks of queries
    meet blocks of rows, so no task holds more than one of each. Rows without an id or a usable vector
    take no part. Ids should be unique: rows with the query's own id are never its neighbours.
    """
    rows = rows.select(F.col(row_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(rows, "vector"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-n // ROW_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def block(df: DataFrame, blocks: int, name: str) -> DataFrame:
        packed = F.collect_list(F.struct("vec_id", "vector"))  # about a block's size
        return df.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name)).agg(packed.alias(f"{name}_rows"))

    queries = block(rows.where("asks"), query_blocks, "q").withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    tiles = queries.withColumn("r", F.col("r").cast("long")).join(block(rows, row_blocks, "r"), "r").select("q_rows", "r_rows")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, r in zip(batch.column("q_rows"), batch.column("r_rows")):
                found = list(nearest_in_tile(matrix(q.values.field("vector")), q.values.field("vec_id").to_numpy(), matrix(r.values.field("vector")), r.values.field("vec_id").to_numpy(), k))
                ids, others, scores = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score"))))
        for query_id, found in itertools.groupby(rows, key=lambda row: row[0]):
            best: list[tuple[float, int]] = []  # a heap with the worst of the best on top
            for _, vec_id, score in found:
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -vec_id))
            best.sort(reverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([query_id] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()), pa.array([-i for _, i in best], pa.int64()), pa.array([s for s, _ in best], pa.float64())],
                ["query_id", "rank", "vec_id", "score"],
            )

    found = tiles.mapInArrow(compare, "query_id long, vec_id long, score double")
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(merge, "query_id long, rank int, vec_id long, score double")


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (in a, in b) of the pairs of unit vectors whose cosine reaches the threshold.

    Products are in single precision; those that its rounding can have moved over the threshold are made again in double.
    """
    error = (a.shape[1] + 8) * 2.0**-24
    about = a.astype(np.float32) @ b.astype(np.float32).T
    x, y = np.nonzero(about >= cosine - error)
    unsure = np.flatnonzero(about[x, y] < cosine + error)
    close = np.ones(len(x), bool)
    for some in np.array_split(unsure, len(unsure) // PAIRS_AT_ONCE + 1):
        close[some] = (a[x[some]] * b[y[some]]).sum(1) >= cosine
    return x[close], y[close]


def smallest_reached(ids: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over links between rows x and y."""
    reached = ids.copy()
    while True:
        low, before = np.minimum(reached[x], reached[y]), reached.copy()
        np.minimum.at(reached, x, low)
        np.minimum.at(reached, y, low)
        if (reached == before).all():
            return reached


def _unit(column: pa.Array) -> np.ndarray:
    vectors = matrix(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _new_links(classes: DataFrame, reached: DataFrame, orders: range, cosine: float, window: int) -> DataFrame:
    """(id, component): components that neighbours in these orders link, of those in `reached` so far."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
        for batch in batches:
            vectors, bits = matrix(batch.column("vector")), np.empty((batch.num_rows, len(orders)), np.int64)
            for i, number in enumerate(orders):
                planes = np.random.default_rng(number).standard_normal((vectors.shape[1], 64))
                bits[:, i] = (((vectors @ planes > 0) * weights).sum(1, dtype=np.uint64) ^ np.uint64(1 << 63)).view(np.int64)  # signed numbers sort alike
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(orders))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(bits.ravel()))], [*batch.schema.names, "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (whole.slice(at, window) for whole in batches for at in range(0, whole.num_rows, window)):
            now = (batch.column("id").to_numpy(), batch.column("place").to_numpy(), _unit(batch.column("vector")))
            ids, places, vectors = now if held is None else map(np.concatenate, zip(held, now))
            x, y = close_pairs(now[2], vectors, cosine)
            x += len(ids) - len(now[0])
            new = (y < x) & (places[x] == places[y])
            low = smallest_reached(ids, x[new], y[new])
            held = ids[-window:], places[-window:], vectors[-window:]
            yield pa.RecordBatch.from_arrays([pa.array(ids[ids != low]), pa.array(low[ids != low])], ["id", "low"])

    kinds = {field.name: field.dataType.simpleString() for field in classes.schema}
    hashed = classes.select("id", "vector", "label").mapInArrow(hashes, f"id long, vector {kinds['vector']}, label {kinds['label']}, hashes array<long>")
    keys = ["number", "label", "hash", F.xxhash64("id", "number")]  # the last deals out equal hashes anew in each order
    ordered = hashed.select("id", "vector", "label", F.posexplode("hashes").alias("number", "hash"))
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
    links = ordered.select("id", F.xxhash64("number", "label").alias("place"), "vector").mapInArrow(compare, "id long, low long").distinct()
    for end in ("id", "low"):
        links = links.join(reached.select(F.col("id").alias(end), "component"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return links.where("id != low").select("id", F.col("low").alias("component"))


def _links_inside(members: DataFrame, classes: DataFrame, cosine: float) -> DataFrame:
    """(id, links): vectors of other classes linked with each class, counted tile by tile in its component."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))  # ids only: a component may be large
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    dealt = placed.join(classes, "id").select("component", "own", "id", "n", "vector", other)
    dealt = dealt.select("component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "id", "n", "vector")

    def count(tile: pa.Table) -> pa.Table:
        own, n, ids = (tile.column(c).to_numpy() for c in ("own", "n", "id"))
        a, b = tile.column("a")[0].as_py(), tile.column("b")[0].as_py()
        vectors, left, right = _unit(tile.column("vector").combine_chunks()), np.flatnonzero(own == a), np.flatnonzero(own == b)
        x, y = close_pairs(vectors[left], vectors[right], cosine)
        x, y = left[x], right[y]
        x, y = x[x != y], y[x != y]
        links = np.bincount(x, n[y], len(ids))
        if a != b:
            links += np.bincount(y, n[x], len(ids))
        return pa.table({"id": ids, "links": links.astype(np.int64)})

    return dealt.groupBy("component", "a", "b").applyInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_copies(rows: DataFrame, cosine: float = 0.98, row_id: str = "vec_id", vector: str = "embedding", label: str = "label", window: int = WINDOW) -> DataFrame:
    """One row per input row: (vec_id, n_links, component_id, kept).

    Vectors with equal labels are linked if their cosine reaches the threshold. Equal vectors form one
    class first, so a vector that fills much of the table is compared once. Classes are put in the
    order of a concatenation of random hashes, and each is compared with the `window` next to it. New
    orders follow until `ORDERS` of them in a row bring no link between components. All links lie
    within the components found, so their number is then counted exactly there, tile by tile.
    component_id is the smallest vec_id that links reach. Rows without a label or a usable vector link
    with nothing. Ids should be unique: rows that share one count as several vectors. A row without one is kept.
    """
    rows = rows.select(F.col(row_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    part = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(rows, "vector")
    # Two hashes of 64 bits name a class.
    keys = [F.when(part, F.xxhash64("label", "vector")).alias("hash_a"), F.when(part, F.xxhash64("vector", "label")).alias("hash_b")]
    keyed, one_class = rows.select("*", *keys), ["hash_a", "hash_b"]
    classes = keyed.where("hash_a is not null").groupBy(one_class).agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    classes = stored(classes, "vector-classes")

    reached = rows.sparkSession.createDataFrame([], "id long, component long")
    for first in itertools.count(0, ORDERS):
        links = stored(_new_links(classes, reached, range(first, first + ORDERS), cosine, window), "vector-links")
        if links.isEmpty():
            break
        reached = components(reached.unionByName(links))

    members = reached.unionByName(reached.select(F.col("component").alias("id"), "component").distinct())
    found = classes.select(*one_class, "id", "n").join(members, "id", "left").join(_links_inside(members, classes, cosine), "id", "left")
    found = found.select(*one_class, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = keyed.select("vec_id", *one_class).join(found, one_class, "left")
    joined = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
