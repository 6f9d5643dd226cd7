"""Near-duplicate documents by min-max hashing, confirmed on their full sets of word shingles.

Both the smallest and the largest value under each permutation go into a signature, so it takes
half the hash evaluations of one with minima only. Documents that share a band of it are candidates.
Equal sets form one class first.

The members of a band's group are compared with its first document. Those linked with it are in
one component, so only the others can still join components: they are compared with the whole
group, in blocks, by a matrix product over the shingles of both blocks. Only links come out of a
block, never its pairs, and no link between components that share a band is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import components, stored
from churnkit.llm.filters import HashFilter, hash_filters
from churnkit.llm.words import WORD_BASE, buffers, mix, powers, slices, words_of

VALUES = 96  # in a signature
PERMUTATIONS = VALUES // 2
_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = np.random.default_rng(11).integers(1 << 62, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ROWS_AT_ONCE = 1 << 15
#: Sets on each side of a block, and shingles multiplied at once.
BLOCK, COLUMNS = 256, 1 << 13
#: Members of a group that one copy of its first document's set serves.
CROWD = 1024


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of `width` words, A to Z lower-cased; fewer words make one shingle."""
    words = words_of(*buffers(batch.column("text")), lower=True)
    up, _ = powers(WORD_BASE, width)
    n = max(0, len(words.hashes) - width + 1)
    every = np.zeros(n, np.uint64)
    for j in range(width):
        every += words.hashes[j : j + n] * up[j]
    every = mix(every)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            yield np.unique(every[a : b - width + 1])
        elif b > a:
            yield mix((words.hashes[a:b] * up[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def band_values(percent: int) -> int:
    """Values in a band: the most, up to 4, with which pairs at the threshold share a band with a chance of 98 % or more.

    Long bands spare comparisons of documents that have little in common. From 63 % on it is 4: then a pair at 80 %
    is missed 3 times in a million, and one at 85 % 2 times in 100 million. At 50 % it is 3, and 1.4 % of such pairs are missed.
    """
    missed = lambda values: (1 - (percent / 100) ** values) ** (VALUES // values)
    return next((values for values in (4, 3, 2) if missed(values) <= 0.02), 1)


def signature(shingles: np.ndarray, in_band: int = 4) -> np.ndarray:
    """Band hashes of a set that isn't empty, of `in_band` values each."""
    bands = VALUES // in_band
    low, high = np.full(PERMUTATIONS, ~np.uint64(0)), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), ROWS_AT_ONCE):
        for i in range(0, PERMUTATIONS, 16):  # few at once stay in the processor's cache
            values = _FACTORS[i : i + 16, None] * shingles[at : at + ROWS_AT_ONCE]
            np.minimum(low[i : i + 16], values.min(1), out=low[i : i + 16])
            np.maximum(high[i : i + 16], values.max(1), out=high[i : i + 16])
    return mix((np.concatenate([low, high]).reshape(in_band, bands).T * _BAND.reshape(bands, in_band)).sum(1) + np.arange(bands, dtype=np.uint64))


def signatures(docs: DataFrame, width: int, in_band: int = 4) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands); set_a and set_b together identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sizes, a, b, bands = [], [], [], []
            for shingles in shingle_sets(batch, width):
                sizes.append(len(shingles))
                a.append(shingles.sum())
                b.append(mix(shingles).sum())
                bands.append(signature(shingles, in_band) if len(shingles) else np.zeros(0, np.uint64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            values = np.concatenate(bands).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _sets(docs: DataFrame, width: int, wanted: HashFilter) -> DataFrame:
    """(doc_id, set_a, shingles): whole sets of the documents that may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            held = whole.filter(pa.array(wanted.might_hold(whole.column("hash").to_numpy().view(np.uint64))))
            for batch in slices(held):
                sets = list(shingle_sets(batch, width))
                sums = np.array([s.sum() for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "set_a", "shingles"])

    hashed = docs.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
    return hashed.mapInArrow(run, "doc_id long, set_a long, shingles binary")


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """(leader, member, linked): whether the intersection of x and y holds at least `percent` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("leader"), batch.column("member"), pa.array(linked, pa.bool_())], ["leader", "member", "linked"])

    return pairs.mapInArrow(run, "leader long, member long, linked boolean")


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of a with every set of b."""
    values = np.concatenate([*a, *b])
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in [*a, *b]])
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else values.astype(np.int64)
    in_a, in_b = (np.bincount(column[side], minlength=column[-1] + 1 if len(column) else 0) > 0 for side in (row < len(a), row >= len(a)))
    both = (in_a & in_b)[column]
    row, column = row[both], np.cumsum(in_a & in_b)[column[both]] - 1
    counts = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):  # in slices, to bound memory
        from_, to = np.searchsorted(column, [at, at + COLUMNS])
        holds = np.zeros((len(a) + len(b), COLUMNS), np.float32)
        holds[row[from_:to], column[from_:to] - at] = 1
        counts += holds[: len(a)] @ holds[len(a) :].T
    return counts


def _beside_leaders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (leader, member) with both sets, x and y. A large group is dealt out: a copy of its leader's set goes with each share."""
    crowds = pairs.groupBy("leader").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("shares")).where("shares > 1")
    shares = F.coalesce("shares", F.lit(1))
    dealt = pairs.join(crowds, "leader", "left").select("leader", "member", F.pmod(F.xxhash64("member"), shares).cast("int").alias("share"))
    of_leader = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("x")).join(crowds, "leader", "left")
    of_leader = of_leader.select("leader", "x", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    of_member = sets.select(F.col("doc_id").alias("member"), F.col("shingles").alias("y"))
    return dealt.join(of_leader, ["leader", "share"]).join(of_member, "member").select("leader", "member", "x", "y")


def _links_in_blocks(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, component): components that hold a set linked with the document's.

    `apart` has the members of each leader's group: leader, doc, component and outside (not in the leader's
    component). Every one outside is compared with all members of its group.
    """
    sizes = apart.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count_if("outside") / BLOCK).cast("int").alias("outer"))
    placed = apart.join(sizes, "leader").join(sets.withColumnRenamed("doc_id", "doc"), "doc")  # sets last: a group may be large
    block = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["doc", "component", "shingles"]
    asking = placed.where("outside").select("leader", block("outer").alias("a"), every("blocks").alias("b"), F.lit(True).alias("asks"), *columns)
    asked = placed.select("leader", every("outer").alias("a"), block("blocks").alias("b"), F.lit(False).alias("asks"), *columns)

    def run(tile: pa.Table) -> pa.Table:
        asks, docs, components = (tile.column(c).to_numpy() for c in ("asks", "doc", "component"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("shingles")]
        x, y = np.flatnonzero(asks), np.flatnonzero(~asks)
        shared = overlaps([sets[i] for i in x], [sets[i] for i in y]).astype(np.int64)
        length = np.array([len(s) for s in sets], np.int64)
        linked = (100 * shared >= percent * (length[x][:, None] + length[y] - shared)) & (components[x][:, None] != components[y])
        i, j = np.nonzero(linked)
        found = np.unique(np.stack([docs[x[i]], components[y[j]]]), axis=1)
        return pa.table({"id": found[0], "component": found[1]})

    # Without this exchange, the blocks of a group would stay in the one task that its leader's hash names.
    tiles = asking.unionByName(asked).repartition("leader", "a", "b")
    return tiles.groupBy("leader", "a", "b").applyInArrow(run, "id long, component long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if they share at least `percent` of the distinct shingles that either
    has. component_id is the smallest doc_id that links reach; kept marks the row that has it as
    its own. Null, empty and blank texts have no shingles and no links. Rows that share a doc_id
    count as one document. A row without a doc_id links with nothing and is kept.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(signatures(docs, width, band_values(percent)), "signatures")
    one_set = ["set_a", "set_b", "n_shingles"]
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linked.groupBy(one_set).agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    classes = stored(classes, "classes")

    groups = classes.select(F.explode("bands").alias("band"), F.col("first_id").alias("doc"), F.col("n_shingles").alias("n"))
    # Rows that share an id may differ in size, so the leader has a range of sizes.
    low, high = F.min(F.struct("doc", "n")), F.max(F.struct(-F.col("doc"), "n"))
    leaders = groups.groupBy("band").agg(low.alias("low"), high.alias("high"), F.max("doc").alias("last")).where("low.doc != last")
    leaders = leaders.select("band", F.col("low.doc").alias("leader"), F.col("low.n").alias("least_n"), F.col("high.n").alias("most_n"))
    # Sets of too different sizes can't share enough. That is known before any set is moved.
    may_link = 100 * F.least("n", "most_n") >= percent * F.greatest("n", "least_n")
    pairs = groups.join(leaders, "band").where("leader != doc").select("leader", F.col("doc").alias("member"), may_link.alias("may_link"))
    pairs = stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("leader", "member")).alias("doc_id")).distinct()
    filters = hash_filters(wanted.select(F.xxhash64("doc_id").alias("hash")))
    sets = _sets(docs if filters else docs.limit(0), width, filters.get(0)).join(wanted, "doc_id", "left_semi").groupBy("doc_id", "set_a").agg(F.first("shingles").alias("shingles"))
    sets = stored(sets.select("doc_id", "shingles"), "shingle-sets")
    near = _beside_leaders(pairs.where("may_link"), sets)
    far = pairs.where("not may_link").select("leader", "member", F.lit(False).alias("linked"))
    compared = stored(_linked(near, percent).unionByName(far), "compared")
    reached = components(compared.where("linked").select("leader", "member"))

    own = lambda name: reached.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component"))
    members = compared.select("leader", "member").distinct().join(own("member"), "member", "left").join(own("leader"), "leader", "left")
    members = members.select("leader", F.col("member").alias("doc"), F.coalesce("member_component", "member").alias("component"), F.coalesce("leader_component", "leader").alias("first"))
    open_groups = members.groupBy("leader").agg(F.count("*").alias("n"), F.max(F.col("component") != F.col("first")).alias("open")).where("n > 1 and open").select("leader")
    apart = members.join(open_groups, "leader").select("leader", "doc", "component", (F.col("component") != F.col("first")).alias("outside"))
    reached = components(reached.unionByName(_links_in_blocks(apart, sets, percent)))

    member_of = classes.select(*one_set, "first_id").join(reached, F.col("first_id") == F.col("id"), "left")
    member_of = member_of.select(*one_set, F.coalesce("component", "first_id").alias("component"))
    joined = signed.select("doc_id", *one_set).join(member_of, one_set, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
