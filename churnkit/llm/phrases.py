"""Collocations: phrases of two or three words that stand together far more often than their parts would.

Each task counts phrases in a HAT-trie: hash tables under a shallow trie of word ids. A table that grows
large bursts into one for each next word, and when the trie is full, whole subtrees leave it as sorted
runs. Spark merges the runs by the first two words of the phrases. A phrase can't be more common than its parts, so a pass
over the texts counts only phrases whose shorter parts are common enough; that loses none.

A word id is a 64-bit hash of language and word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.components import stored
from churnkit.llm.filters import HashFilter, hash_filters
from churnkit.llm.words import buffers, mix, slices, words_of

#: Entries at which a table bursts, and at which subtrees leave the trie.
BURST, MOST_PHRASES = 1 << 14, 400_000
#: Groups in which the phrases of one language are ranked before their best are ranked together.
RANK_GROUPS = 256
ID_BYTES = 8
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[10, 11, 12, 13, *b".,;:!?"]] = True
_BETWEEN = _PIECE_ENDS.copy()
_BETWEEN[[9, 32]] = True
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


class _Branch(dict):
    """A node of the trie: the next word's id to a branch or to a table, a plain dict of counts."""


class PhraseTrie:
    """Counts of phrases of `words` ids each."""

    def __init__(self, words: int, burst: int = BURST, most: int = MOST_PHRASES):
        self.width, self.burst, self.most = words * ID_BYTES, burst, most
        self.top: dict = {}
        self.size = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add rows of ids, each with its count."""
        keys = phrases.tobytes()
        for start, count in zip(range(0, len(keys), self.width), counts.tolist()):
            above, word, node, at = None, b"", self.top, start
            while type(node) is _Branch:
                above, word = node, keys[at : at + ID_BYTES]
                at += ID_BYTES
                if (node := above.get(word)) is None:
                    node = above[word] = {}
            rest = keys[at : start + self.width]
            if rest in node:
                node[rest] += count
                continue
            node[rest] = count
            self.size += 1
            if len(node) > self.burst and len(rest) > ID_BYTES:
                branch = _Branch()
                for key, n in node.items():
                    branch.setdefault(key[:ID_BYTES], {})[key[ID_BYTES:]] = n
                if above is None:
                    self.top = branch
                else:
                    above[word] = branch

    def _entries(self, node: dict, prefix: bytes) -> Iterator[tuple[bytes, int]]:
        if type(node) is _Branch:
            for word in sorted(node):
                yield from self._entries(node[word], prefix + word)
        else:
            yield from ((prefix + rest, node[rest]) for rest in sorted(node))

    def spill(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Take out the largest subtrees, one sorted run each, until at most `keep` phrases are left."""
        if type(self.top) is not _Branch:
            run, self.top, self.size = list(self._entries(self.top, b"")), {}, 0
            yield self._run(run)
            return
        sizes = {word: sum(map(len, node.values())) if type(node) is _Branch else len(node) for word, node in self.top.items()}
        run = []
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            run += self._entries(self.top.pop(word), word)
            self.size -= sizes[word]
            if len(run) >= self.burst:
                yield self._run(run)
                run = []
        if run:
            yield self._run(run)

    def _run(self, run: list[tuple[bytes, int]]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(key for key, _ in run), np.int64).reshape(-1, self.width // ID_BYTES)
        columns = [*(pa.array(np.ascontiguousarray(c)) for c in ids.T), pa.array([n for _, n in run], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, [*(f"w{i + 1}" for i in range(ids.shape[1])), "a"])


def _ids(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each language of a slice: its name, its words, their ids, their bytes, and whether a word's piece goes on with the next."""
    for language in batch.column("lang").unique().to_pylist():
        part = batch.filter(pc.equal(batch.column("lang"), language))
        data, offsets = buffers(part.column("text"))
        words = words_of(data, offsets, lower=True, between=_BETWEEN)
        salt = np.frombuffer(hashlib.blake2b(language.encode(), digest_size=ID_BYTES).digest(), np.uint64)
        piece = np.searchsorted(np.flatnonzero(_PIECE_ENDS[data]), words.starts)
        goes_on = np.zeros(len(words.starts), bool)
        goes_on[:-1] = piece[1:] == piece[:-1]
        last = words.first[1:] - 1
        goes_on[last[last >= 0]] = False
        yield language, words, mix(words.hashes ^ salt), data, goes_on


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        for language, words, ids, data, _ in _ids(batch):
            distinct, at, counts = np.unique(ids, return_index=True, return_counts=True)
            lower = data.tobytes().lower()  # A to Z alone
            texts = [lower[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(distinct.view(np.int64)), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["lang", "id", "word", "n"])


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _PAIR + right)


def _phrases(docs: DataFrame, words: int, parts: HashFilter) -> DataFrame:
    """(w1, ..., a): phrases of two or three words with their occurrences; `parts` holds the ids or pairs that are common enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(words)
        for batch in (part for whole in batches for part in slices(whole)):
            for _, _, ids, _, goes_on in _ids(batch):
                if len(ids) < words:
                    continue
                held = goes_on[:-1].copy()
                if words == 2:
                    common = parts.might_hold(ids)
                    held &= common[:-1] & common[1:]
                else:
                    held[held] = parts.might_hold(pair_hashes(ids[:-1][held], ids[1:][held]))
                    held = held[:-1] & held[1:]
                at = np.flatnonzero(held)
                hashes = ids[at].copy()
                for j in range(1, words):
                    hashes = pair_hashes(hashes, ids[at + j])
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                phrases = np.stack([ids[at[first] + j] for j in range(words)], axis=1)
                for row in range(0, len(phrases), trie.burst):
                    trie.add(phrases[row : row + trie.burst], counts[row : row + trie.burst])
                    if trie.size > trie.most:
                        yield from trie.spill(trie.most // 2)
        yield from trie.spill()

    names = [f"w{i + 1}" for i in range(words)]
    runs = docs.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "a"]))
    return runs.repartition("w1", "w2").groupBy(names).agg(F.sum("a").alias("a"))


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The `top` phrases of each language: (lang, rank, phrase, a, l, r, n, score), numbers long.

    Texts are parted at . , ; : ! ? and line ends, then into words at spaces and tabs; A to Z are
    lower-cased. A phrase has two or three words and a >= `least` occurrences. Cut in two, with l and r
    occurrences of the parts, it scores floor(1000000 * a * a / (l * r)); the cut with the lowest score counts, the
    first among equals. n is the number of words of the language. A phrase of two words goes if a phrase that holds it
    has `inside_percent` of its occurrences. Ties rank by a, then by phrase. Null languages are `und`, null texts
    empty, and repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = docs.mapInArrow(_count_words, "lang string, id long, word string, n long")
    every = stored(counted.groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "words")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = every.where(F.col("n") >= least)
    nothing = docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    if not (common := hash_filters(words.select(F.col("id").alias("hash")))):
        return nothing
    pairs = stored(_phrases(docs, 2, common[0]).where(F.col("a") >= least), "pairs")

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_numpy().view(np.uint64) for c in ("w1", "w2"))
            yield pa.RecordBatch.from_arrays([pa.array(pair_hashes(left, right).view(np.int64))], ["hash"])

    if not (common := hash_filters(pairs.select("w1", "w2").mapInArrow(add_hashes, "hash long"))):
        return nothing
    triples = stored(_phrases(docs, 3, common[0]).where(F.col("a") >= least), "triples")

    part = lambda i: words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else []))
    ends = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair")
    longest = triples.select("a", ends).groupBy("pair.w1", "pair.w2").agg(F.max("a").alias("longer"))
    free = pairs.join(longest, ["w1", "w2"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))

    whole = lambda c: F.col(c).cast("decimal(18,0)")
    score = lambda l, r: F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole("a") * whole("a")), whole(l) * whole(r))
    cut = lambda k, l, r: F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    of_two = free.join(part(1), "w1").join(part(2), "w2").select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", cut(1, "n1", "n2").alias("cut"))
    head = pairs.select("w1", "w2", F.col("a").alias("head"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"))
    of_three = triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]).join(part(1), "w1").join(part(2), "w2").join(part(3), "w3")
    of_three = of_three.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.least(cut(1, "n1", "tail"), cut(2, "head", "n3")).alias("cut"))

    scored = of_two.unionByName(of_three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
