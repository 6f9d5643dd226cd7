"""Spelling variants: words that differ by one letter, grouped under the common form they come from.

Each word's edits are generated inside its task and looked up in broadcast Bloom filters, one for each word
length. Only edits that a filter may hold are shuffled, to an exact join with the vocabulary that
removes the rest. Deletions and replacements by a later letter suffice: every pair of near words is
met exactly once, from one of its sides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import stored
from churnkit.llm.filters import HashFilter, hash_filters
from churnkit.llm.words import BYTE_BASE, mix, slices

#: Words longer than this share one filter.
LAST_SHARD = 32
#: Distinct words that a task counts before it hands them on, and edits looked up at once.
WORDS_AT_ONCE, EDITS_AT_ONCE = 200_000, 1 << 20
_INVERSE = np.uint64(pow(BYTE_BASE, -1, 1 << 64))


def vocabulary(docs: DataFrame, least_length: int, least_count: int, text: str = "text") -> DataFrame:
    """(word, n): maximal runs of A to Z and U+00C0 to U+00FF, A to Z lower-cased, with their occurrences."""
    run_of_letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_length)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in (part for whole in batches for part in slices(whole)):
            for text in batch.column("text").to_pylist():
                # One byte a letter: all letters lie in Latin-1, anything beyond it becomes a question mark.
                counts.update(run_of_letters.findall((text or "").encode("latin-1", "replace").lower()))
                if len(counts) >= WORDS_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([1, *[BYTE_BASE] * n], np.uint64))


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """Hashes of equally long words, a row of Latin-1 bytes each."""
    return mix((letters * _powers(letters.shape[1])[:-1]).sum(1, dtype=np.uint64))


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, letters) of words of one length, few enough to make all their edits at once."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == length)
        step = max(1, EDITS_AT_ONCE // max(1, length))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            yield part, np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), length).astype(np.uint64)


def edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, HashFilter]) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
    """(rows, places, letter) of the edits that a filter may hold: the letter put in that place, or none where it is deleted."""
    length = letters.shape[1]
    powers = _powers(length)
    terms = letters * powers[:-1]
    to = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = to[:, -1:]
    if shorter := filters.get(min(length - 1, LAST_SHARD)):
        held = shorter.might_hold(mix(to - terms + (whole - to) * _INVERSE))
        held[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # deleting either of two equal letters gives the same word
        yield *np.nonzero(held), None
    if same := filters.get(min(length, LAST_SHARD)):
        rest = whole - terms
        for letter in alphabet.tolist():
            rows, places = np.nonzero(letters < letter)
            held = same.might_hold(mix(rest[rows, places] + np.uint64(letter) * powers[places]))
            yield rows[held], places[held], letter


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two of `words` (word, n) that differ by one inserted, deleted or replaced letter, both ways round."""

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.zeros(batch.num_rows, np.uint64)
            for rows, letters in _by_length([w.encode("latin-1") for w in batch.column("word").to_pylist()]):
                hashes[rows] = word_hashes(letters)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(hashes.view(np.int64))], ["word", "hash"])

    hashed = words.select("word").mapInArrow(add_hashes, "word string, hash long")
    filters = hash_filters(hashed, F.least(F.length("word"), F.lit(LAST_SHARD)))
    used = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()  # 90 letters at most
    alphabet = np.array(sorted(ord(r["letter"]) for r in used if r["letter"]), np.uint64)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            for rows, letters in _by_length(words):
                for found, places, letter in edits(letters, alphabet, filters):
                    if len(found):
                        put = b"" if letter is None else bytes([letter])
                        at = rows[found]
                        near = [(w := words[i])[:p] + put + w[p + 1 :] for i, p in zip(at.tolist(), places.tolist())]
                        columns = [batch.column(c).take(pa.array(at)) for c in ("word", "n")]
                        yield pa.RecordBatch.from_arrays([*columns, pa.array([w.decode("latin-1") for w in near])], ["word", "n", "near"])

    guessed = words.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    pairs = guessed.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    sides = [F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))]
    return pairs.select(F.explode(F.array(*sides)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms that lead on from each word. A form is always more common, so chains end."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, text: str = "text") -> DataFrame:
    """One row for each word of the texts: (word, form, root, n, n_near, form_n).

    Words are maximal runs of Latin letters with at least `least_length` letters and `least_count` occurrences, n.
    n_near counts the words that differ from it by one letter. Its form is the most common of these, the
    first in code-point order among equals, if that is at least `times` as common as the word, else null.
    root is where forms lead from the word: itself, if it has none. Null and empty texts have no
    words, repeated rows count each time, and other columns are not read.
    """
    words = stored(vocabulary(docs, least_length, least_count, text), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    common = F.col("form_n") >= times * F.col("n")
    found = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    found = stored(found, "forms")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
