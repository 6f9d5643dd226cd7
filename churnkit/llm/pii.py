"""Personal data in documents: patterns, and words that give such data away.

Patterns find e-mail and IP addresses, payment cards and phone numbers. A word in the same document
may reveal one of these, as a name does its owner's address. How much is estimated from the whole corpus: with
N documents, an entity that n of them hold carries log(N / n) of information, and a word discloses
the share of it that its pointwise mutual information with the entity makes up. Words above a
threshold, seen with the entity in sources that aren't copies of each other, are generalised as well,
wherever they stand in a document that holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import beside, stored
from churnkit.llm.minhash import near_duplicates
from churnkit.llm.words import buffers, mix, slices, words_of

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: The look-behind starts a match at the first digit of a run only, so long runs are read once.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Share of an entity's information above which a word discloses it, and sources that must show it.
DISCLOSURE, SOURCES = 0.8, 3
#: Texts that share this many of 100 of their runs of 3 words are copies of one source.
COPY_PERCENT = 50
#: Bits of the maps that select words: fixed, so more words only make them less selective.
MAP_BITS = 20
#: Pairs of a word and entities that are counted together, to bound a task's memory.
PAIRS_AT_ONCE = 1 << 19

_BETWEEN_WORDS = np.ones(256, bool)
_BETWEEN_WORDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Span(NamedTuple):
    """Code points from start up to end."""

    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def find_patterns(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, cards and phone numbers, by kind and then by start."""
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at)):
            free = domain.end()
            found.append(Span("email", start, free))
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 3 or len(part) == 3 and part <= "255" for p in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def _hashes(words: list[str]) -> np.ndarray:
    return words_of(*buffers(pa.array(words, pa.string())), lower=True, between=np.zeros(256, bool)).hashes


def without(text: str, spans: list[Span]) -> str:
    """The text with blanks in the place of each span, so that all else stays where it is."""
    pieces, at = [], 0
    for span in sorted(spans, key=lambda s: s.start):
        start = max(at, span.start)
        pieces += [text[at:start], " " * (span.end - start)]
        at = max(at, span.end)
    return "".join([*pieces, text[at:]])


SPANS = "array<struct<kind:string,start:int,end:int>>"
#: `rest` is the text without its entities, null if it has none.
FOUND = f"doc_id long, text_hash long, spans {SPANS}, entities array<long>, rest string"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        spans, entities, rests = [], [], []
        for text in batch.column("text").to_pylist():
            found = find_patterns(text)
            spans.append([s._asdict() for s in found])
            names = {s.kind + (re.sub("[^0-9]", "", text[s.start : s.end]) if s.kind in ("card", "phone") else text[s.start : s.end].lower()) for s in found}
            entities.append(_hashes(list(names)).view(np.int64).tolist() if names else [])
            rests.append(without(text, found) if found else None)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(spans, pa.list_(kind)), pa.array(entities, pa.list_(pa.int64())), pa.array(rests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "spans", "entities", "rest"])


def _holders(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts with entities that other texts hold too, and the number of rows that hold these.

    Texts are (text_hash, rest, rows, groups). Entities that the same texts hold are one group.
    """
    texts = stored(found.where("rest is not null").groupBy("text_hash").agg(F.first("rest").alias("rest"), F.first("entities").alias("entities"), F.count("*").alias("rows")), "texts")
    held = texts.select("text_hash", "rows", F.explode("entities").alias("entity"))
    same = F.xxhash64(F.count("*"), F.sum(F.xxhash64("text_hash").cast("decimal(38,0)")))
    entities = held.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("rows").alias("holders"), same.alias("group")).where(F.col("texts") >= SOURCES)
    entities = stored(entities, "entities")
    groups = held.join(entities, "entity").groupBy("text_hash").agg(F.collect_set("group").alias("groups"))
    shared = stored(texts.select("text_hash", "rest", "rows").join(groups, "text_hash"), "holders")
    return shared, entities.select("group", "holders").distinct()


def _counted(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Sums of rows by group, term and source. Sources after the first few of a pair are added to the last of these."""
    group, term, source, rows = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((source, term, group))
    group, term, source, rows = (x[order] for x in (group, term, source, rows))
    pair = np.ones(len(group), bool)
    pair[1:] = (group[1:] != group[:-1]) | (term[1:] != term[:-1])
    other = pair.copy()
    other[1:] |= source[1:] != source[:-1]
    number = np.cumsum(other)
    first = np.flatnonzero(other & (number - np.maximum.accumulate(np.where(pair, number, 0)) < SOURCES))
    rows = np.add.reduceat(rows, first) if len(first) else rows
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (group[first], term[first], source[first], rows)], ["group", "term", "source", "rows"])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, term, source, rows) for each word of a text and each group of entities that it holds."""
    for batch in (part for whole in batches for part in slices(whole, "rest")):
        words = words_of(*buffers(batch.column("rest")), lower=True, between=_BETWEEN_WORDS)
        parts, size = [], 0
        for row, (groups, source, rows) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("groups", "source", "rows")))):
            terms = np.unique(words.hashes[words.first[row] : words.first[row + 1]]).view(np.int64)
            for group in groups:
                parts.append((np.full(len(terms), group), terms, np.full(len(terms), source), np.full(len(terms), rows)))
                size += len(terms)
                if size >= PAIRS_AT_ONCE:
                    yield _counted(parts)
                    parts, size = [], 0
        if parts:
            yield _counted(parts)


def _map(values: DataFrame) -> Broadcast:
    """Which remainders modulo 2**MAP_BITS the only column of `values` has."""
    slots = values.select(F.pmod(values.columns[0], F.lit(1 << MAP_BITS)).alias("slot")).distinct().toArrow().column("slot").to_numpy()  # 2**MAP_BITS numbers at most
    wanted = np.zeros(1 << MAP_BITS, bool)
    wanted[slots] = True
    return values.sparkSession.sparkContext.broadcast(wanted)


def _documents_with(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(term, documents): how many documents hold each of `words`."""
    words = words.distinct()
    sent = _map(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(*buffers(batch.column("text")), lower=True, between=_BETWEEN_WORDS)
            at = np.flatnonzero(sent.value[words.hashes & np.uint64((1 << MAP_BITS) - 1)])
            text = np.searchsorted(words.first, at, "right")
            _, once = np.unique(words.hashes[at] ^ mix(text.astype(np.uint64)), return_index=True)
            terms, documents = np.unique(words.hashes[at[once]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents)], ["term", "documents"])

    return docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).join(words, "term", "left_semi")


def _places(texts: DataFrame, disclosing: DataFrame) -> DataFrame:
    """(text_hash, terms): all places of the words that disclose an entity of their text."""
    sent = _map(disclosing.select(F.col("group").bitwiseXOR(F.col("term")).alias("pair")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "rest")):
            data, offsets = buffers(batch.column("rest"))
            words = words_of(data, offsets, lower=True, between=_BETWEEN_WORDS)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
            for row, groups in enumerate(batch.column("groups").to_pylist()):
                hashes = words.hashes[words.first[row] : words.first[row + 1]]
                for group in np.array(groups, np.int64):
                    at = np.flatnonzero(sent.value[(hashes ^ group.view(np.uint64)) & np.uint64((1 << MAP_BITS) - 1)])
                    if len(at):
                        start, end = (points[x[words.first[row] + at]] - points[offsets[row]] for x in (words.starts, words.ends))
                        columns = [batch.column("text_hash").take(pa.array(np.full(len(at), row))), pa.array(np.full(len(at), group)), pa.array(hashes[at].view(np.int64)), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
                        yield pa.RecordBatch.from_arrays(columns, ["text_hash", "group", "term", "start", "end"])

    hit = texts.select("text_hash", "rest", "groups").mapInArrow(run, "text_hash long, group long, term long, start int, end int").join(disclosing, ["group", "term"], "left_semi")
    return hit.groupBy("text_hash").agg(F.array_sort(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms"))


def _disclosing(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text_hash, terms): spans of the words that disclose an entity in their document."""
    nothing = docs.sparkSession.createDataFrame([], f"doc_id long, text_hash long, terms {SPANS}")
    texts, holders = _holders(found)
    if texts.isEmpty():
        return nothing
    # Near copies, and copies of these, are one source.
    copies = near_duplicates(texts, width=3, percent=COPY_PERCENT, doc_id="text_hash", text="rest")
    sourced = texts.join(copies.select(F.col("doc_id").alias("text_hash"), F.col("component_id").alias("source")), "text_hash")
    by_source = sourced.mapInArrow(_together, "group long, term long, source long, rows long").groupBy("group", "term", "source").agg(F.sum("rows").alias("rows"))
    pairs = by_source.groupBy("group", "term").agg(F.sum("rows").alias("together"), F.count("*").alias("sources")).where(F.col("sources") >= SOURCES).drop("sources")
    pairs = stored(pairs, "pairs")
    if pairs.isEmpty():
        return nothing
    total = F.lit(float(docs.count()))
    scored = pairs.join(holders, "group").join(_documents_with(docs, pairs.select("term")), "term")
    information = F.log(total / F.col("holders"))
    shared = F.log(F.col("together") * total / (F.col("holders") * F.col("documents")))
    disclosing = stored(scored.where(shared >= DISCLOSURE * information).select("group", "term"), "disclosing")
    return found.where("rest is not null").select("doc_id", "text_hash").distinct().join(_places(texts, disclosing), "text_hash")


def _prepared(docs: DataFrame, doc_id: str, text: str, others: Sequence[str] = ()) -> DataFrame:
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), beside(others))
    return docs.withColumn("text_hash", F.xxhash64("text"))


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: (doc_id, spans), each span a kind, a start and an end in code points.

    Spans stand by kind (email, ip, card, phone, term), then by start. Null and empty texts have none.
    Rows may repeat or lack an id; disclosing words are marked in rows with an id only.
    """
    docs = _prepared(docs, doc_id, text)
    found = stored(docs.drop("others").mapInArrow(_find, FOUND), "personal-data")
    joined = found.join(_disclosing(docs, found), ["doc_id", "text_hash"], "left")
    return joined.select("doc_id", F.concat("spans", F.coalesce("terms", F.array().cast(SPANS))).alias("spans"))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """One row per input row: (doc_id, text, others), with each span that `find` gives replaced by its kind, as in [EMAIL].

    Spans that overlap are replaced together, by the kind that starts first. A null text becomes empty.
    `others` is a struct of the input's columns of these names.
    """
    docs = _prepared(docs, doc_id, text, others)
    found = stored(docs.drop("others").mapInArrow(_find, FOUND), "personal-data")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = []
            for text, terms in zip(batch.column("text").to_pylist(), batch.column("terms").to_pylist()):
                spans = [*find_patterns(text), *(Span(**t) for t in terms or ())]
                pieces, at = [], 0
                for span in sorted(spans, key=lambda s: (s.start, -s.end)):
                    if span.start >= at:
                        pieces += [text[at : span.start], f"[{span.kind.upper()}]"]
                    at = max(at, span.end)
                texts.append("".join([*pieces, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("others")], ["doc_id", "text", "others"])

    kind = docs.schema["others"].dataType.simpleString()
    return docs.join(_disclosing(docs, found), ["doc_id", "text_hash"], "left").select("doc_id", "text", "terms", "others").mapInArrow(replace, f"doc_id long, text string, others {kind}")
