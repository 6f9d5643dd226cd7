"""Byte-pair encoding and decoding of whole documents with a public vocabulary file.

Reads `tokenizers` files whose BPE model marks word ends, lower-cases text and drops white space.
A word's parts and the ranks of its neighbouring pairs lie in two short arrays: the lowest rank
is looked up again and again, its boundary deleted, and the two ranks beside it refreshed.
Words recur, so each worker keeps a bounded table of encoded words.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.words import slices

#: Words up to this many bytes are merged together in arrays; longer ones through a heap, as repeated scans would take quadratic time.
SHORT_WORD = 32
#: Bytes of encoded words that a worker keeps, about ENTRY_BYTES of them for each entry's objects.
CACHED_BYTES, ENTRY_BYTES = 128 << 20, 200
#: Bytes of text that are encoded together.
ENCODED_BYTES = 4 << 20
NO_RANK = (1 << 31) - 1
#: Unicode's White_Space characters. Python's str.split() also splits at U+001C to U+001F.
WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")
PYTHON_ONLY_WHITE = ("\x1c", "\x1d", "\x1e", "\x1f")


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PairRanks:
    """Ranks of token pairs in a few hash arrays: a pair whose slot is taken goes to the next array."""

    def __init__(self, pairs: dict[int, int]):
        keys, ranks = np.array(list(pairs), np.uint64), np.array(list(pairs.values()), np.int32)
        self.levels = []
        bits = max(8, len(keys).bit_length() + 2)
        while len(keys):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.levels))
            slots = (keys * factor) >> np.uint64(64 - bits)
            _, chosen = np.unique(slots, return_index=True)
            held, rank = np.full(1 << bits, ~np.uint64(0)), np.full(1 << bits, NO_RANK, np.int32)
            held[slots[chosen]], rank[slots[chosen]] = keys[chosen], ranks[chosen]
            self.levels.append((factor, np.uint64(64 - bits), held, rank))
            rest = np.ones(len(keys), bool)
            rest[chosen] = False
            keys, ranks = keys[rest], ranks[rest]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(20) | right.astype(np.uint64)
        found = np.full(keys.shape, NO_RANK, np.int32)
        for factor, shift, held, rank in self.levels:
            slots = (keys * factor) >> shift
            np.copyto(found, rank[slots], where=held[slots] == keys)
        return found


class WordEncoder:
    """Encodes text as the `tokenizers` library does with the same file and no added tokens."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or steps != ["NFC", "Replace", "Lowercase"] or spec.get("decoder"):
            raise ValueError("not a lower-casing BPE vocabulary with word ends and no decoder")
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {name: i.to_bytes(4, "little") for name, i in special.items()}
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + end] for c in letters], np.int32)
        self.ranks: dict[int, int] = {}
        merged = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(vocab[left] << 20 | vocab[right], rank)
            merged.append(vocab[left + right])
        self.merged = np.array(merged, np.int32)
        self.pair_ranks = PairRanks(self.ranks)
        self.pattern = regex.compile(next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"])
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.chunks = dict(self.special)
        self.cached_bytes = 0
        self.recent: set[str] = set()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit numbers."""
        if not texts:
            return []
        texts = [t or "" for t in texts]
        apart = {i: self._chunks(t) for i, t in enumerate(texts) if self._is_apart(t)}
        # Arrow splits where str.split() does; white space at either end gives an empty run, which has no tokens.
        runs = pc.utf8_split_whitespace(pa.array(["" if i in apart else t for i, t in enumerate(texts)], pa.large_string()))
        places = runs.values.dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.recent = set(distinct).union(*apart.values())
        self._learn([run for run in self.recent if run not in self.chunks])
        ids = self.chunks.__getitem__
        tokens = pa.array(list(map(ids, distinct)), pa.large_binary()).take(places.indices)
        _, ends, data = tokens.buffers()
        ends = np.frombuffer(ends, np.int64)[runs.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [b"".join(map(ids, apart[i])) if i in apart else bytes(data[ends[i] : ends[i + 1]]) for i in range(len(texts))]

    def _is_apart(self, text: str) -> bool:
        """Whether `text` may hold special tokens or characters that are white space to Python and Arrow alone."""
        return bool(self.special and "<" in text and self.split_special.search(text)) or any(c in text for c in PYTHON_ONLY_WHITE)

    def _chunks(self, text: str) -> list[str]:
        """The runs without white space, and the special tokens, which stand alone."""
        if self.special and "<" in text and self.split_special.search(text):
            parts = self.split_special.split(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._chunks(p))]
        if any(c in text for c in PYTHON_ONLY_WHITE):
            return [c for c in WHITE.split(text) if c]
        return text.split()

    def _learn(self, chunks: list[str]) -> None:
        """Encode the chunks that the table lacks."""
        single, several = {}, {}
        for chunk in chunks:
            plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")  # no final form of sigma
            plain = plain.lower()
            if plain.isalpha():  # letters alone are one word
                single[chunk] = plain
            else:
                several[chunk] = self.pattern.findall(plain)
        wanted = {*single.values(), *itertools.chain.from_iterable(several.values())}
        words = {word: self.chunks[word] for word in wanted if word.isalpha() and word in self.chunks}
        new = list(wanted.difference(words))
        words.update(zip(new, self.merge([w.encode() for w in new])))
        learnt = {chunk: words[word] for chunk, word in single.items()}
        learnt.update((chunk, b"".join(map(words.__getitem__, found))) for chunk, found in several.items())
        self.chunks.update(learnt)
        self.cached_bytes += self._size(learnt)

    @staticmethod
    def _size(chunks: dict[str, bytes]) -> int:
        return sum(map(len, chunks)) + sum(map(len, chunks.values())) + ENTRY_BYTES * len(chunks)

    def forget(self) -> None:
        """Once the table of words is large, keep only what the last texts held, or nothing if that is large too."""
        if self.cached_bytes > CACHED_BYTES:
            recent = {chunk: self.chunks[chunk] for chunk in self.recent}
            self.cached_bytes = self._size(recent)
            if self.cached_bytes > CACHED_BYTES // 2:
                recent, self.cached_bytes = {}, 0
            self.chunks = self.special | recent

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of single words. Those of a like length are merged side by side, a row of parts and ranks each."""
        ids = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for i in np.flatnonzero(sizes > SHORT_WORD):
            ids[i] = np.array(self._merge_long(words[i]), "<u4").tobytes()
        for low, high in ((1, 4), (5, 8), (9, 12), (13, 16), (17, 24), (25, SHORT_WORD)):
            rows = np.flatnonzero((sizes >= low) & (sizes <= high))
            for at in range(0, len(rows), 20_000):
                self._merge_rows(words, rows[at : at + 20_000], high, ids)
        return ids

    def _merge_rows(self, words: list[bytes], rows: np.ndarray, width: int, ids: list[bytes]) -> None:
        letters = np.array([words[i].ljust(width, b"\0") for i in rows], f"S{width}").view(np.uint8).reshape(len(rows), width)
        count = np.array([len(words[i]) for i in rows])
        parts = self.inner[letters]
        every = np.arange(len(rows))
        parts[every, count - 1] = self.last[letters[every, count - 1]]
        ranks = self.pair_ranks(parts[:, :-1], parts[:, 1:])
        ranks[np.arange(width - 1) >= count[:, None] - 1] = NO_RANK
        columns = np.arange(width)
        while len(rows):
            at = ranks.argmin(1)
            every = np.arange(len(rows))
            least = ranks[every, at]
            if (done := least == NO_RANK).any():
                for i, part, n in zip(rows[done].tolist(), parts[done].astype("<u4"), count[done].tolist()):
                    ids[i] = part[:n].tobytes()
                rows, parts, ranks, count, at, least = (x[~done] for x in (rows, parts, ranks, count, at, least))
                every = np.arange(len(rows))
                if not len(rows):
                    break
            # Delete the boundary behind `at`: what stands right of it moves up by one.
            parts[:, :-1] = np.where(columns[:-1] > at[:, None], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(columns[:-2] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_RANK
            parts[every, at] = new = self.merged[least]
            count -= 1
            left, right = at > 0, at < count - 1
            ranks[every[left], at[left] - 1] = self.pair_ranks(parts[every[left], at[left] - 1], new[left])
            ranks[every[right], at[right]] = self.pair_ranks(new[right], parts[every[right], at[right] + 1])
            ranks[every[~right], at[~right]] = NO_RANK

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for a long word: lowest rank first, leftmost among equals."""
        parts = [*self.inner[list(word)].tolist()[:-1], int(self.last[word[-1]])]
        n, rank_of = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(rank, i, parts[i], parts[i + 1]) for i in range(n - 1) if (rank := rank_of(parts[i] << 20 | parts[i + 1])) is not None]
        heapq.heapify(waiting)
        while waiting:
            rank, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := rank_of(parts[a] << 20 | parts[b])) is not None:
                    heapq.heappush(waiting, (rank, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]


def token_names(content: bytes) -> list[str]:
    """The text of each token id, special tokens included."""
    spec = json.loads(content)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max(ids.values()) + 1)
    for name, i in ids.items():
        names[i] = name
    return names


class Vocabulary:
    """A vocabulary file, read on the driver and sent to the executors once (a few MB, whatever the data).

    What a worker makes of it lasts as long as its copy of the file. Spark drops that when the worker
    turns to tasks without this vocabulary, so their memory holds no table of encoded words.
    """

    _sent: dict[tuple[str, str], Broadcast] = {}
    _encoders: WeakKeyDictionary[Broadcast, WordEncoder] = WeakKeyDictionary()
    _names: WeakKeyDictionary[Broadcast, list[str]] = WeakKeyDictionary()

    def __init__(self, df: DataFrame, path: str):
        content, context = Path(path).read_bytes(), df.sparkSession.sparkContext
        key = (context.applicationId, hashlib.sha256(content).hexdigest())
        if key not in self._sent:
            self._sent[key] = context.broadcast(content)
        self.content = self._sent[key]

    def encoder(self) -> WordEncoder:
        """This process's encoder, with the words it has met so far."""
        if self.content not in self._encoders:
            self._encoders[self.content] = WordEncoder(self.content.value)
        self._encoders[self.content].forget()
        return self._encoders[self.content]

    def names(self) -> list[str]:
        """This process's texts of token ids."""
        if self.content not in self._names:
            self._names[self.content] = token_names(self.content.value)
        return self._names[self.content]


def encode(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: one row (doc_id, token_ids) for each input row.

    A null or empty text has no tokens. Ids may be null or repeat; other columns are not read.
    """
    vocabulary = Vocabulary(docs, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, most=ENCODED_BYTES)):
            encoder = vocabulary.encoder()
            ids = encoder.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens], ["doc_id", "token_ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, token_ids array<int>")


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Rows of `encode` with their decoded text: (doc_id, token_ids, decoded).

    The tokens' texts are joined by spaces, special ones included. Null ids decode to an empty text.
    """
    vocabulary = Vocabulary(encoded, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = vocabulary.names().__getitem__
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [" ".join(map(name, ids.values.to_numpy().tolist())) if ids.is_valid else "" for ids in batch.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")
