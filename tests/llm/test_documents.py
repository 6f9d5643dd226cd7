"""Document operators against plain versions of the same rules, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Row

from churnkit.llm import bpe, minhash, packing, pii, quality, substrings, token_counts

WHITE = "[^\x20\x09-\x0d]+"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(60, 260))) for _ in range(12)]
    for base in texts[:4]:
        for edits in (0, 1, 3, 12):
            copy = base.split()
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append("  ".join(copy).replace("a", "A", edits))
    passage = " ".join(pick.choices(words, k=55))
    texts += [f"{pick.choice(words)}\n{passage} {pick.choice(words)} {i}" for i in range(8)]
    return [*texts, None, "", " \t\n", "one", "one two", "one two", "the the " * 90, "of the the " * 70 + "end", "so " + "the of " * 99, "the of " * 60, "x" * 5000, "Σ É <|endoftext|> it's 東京 \x1c ٣"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry the names of results, to show that they don't clash."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_tokens double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_encoding_and_decoding_match_the_library(docs, nothing, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    got = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.encode(nothing, VOCABULARY).count() == 0


def test_encoding_keeps_texts_apart_whatever_their_white_space():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    special = next(iter(library.get_added_tokens_decoder().values())).content
    texts = ["", " \t ", "  one two  one\n", "one\x1ctwo", f"one{special}two", None, "two\u2003one\x85two, one"]
    encoder = bpe.WordEncoder(Path(VOCABULARY).read_bytes())
    for some in ([], [""], texts, texts[::-1]):
        ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(some)]
        assert ids == [library.encode(t or "", add_special_tokens=False).ids for t in some]


def test_token_counts_match_the_library_and_are_cached(spark, docs, texts, scratch):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    want = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    for _ in range(2):
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, PIECES, f"{scratch}/cache").collect()} == want
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in texts})  # the second run adds none
    # Rows that repeat an id, or have none, and one text that fills much of the table.
    rows = [(1, "new text"), (1, "new text"), (1, "another"), (None, "a third"), *((i, "one text") for i in range(50)), (60, None)]
    counted = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), PIECES, f"{scratch}/cache").collect()
    assert sorted(map(str, counted)) == sorted(str(Row(doc_id=i, n_bytes=len(t or ""), n_tokens=len(library.encode(t or "")))) for i, t in rows)
    assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in texts}) + 4


def test_packing_places_every_token_once(docs, nothing, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    rows = packing.pack(packing.cut(docs, VOCABULARY, 256), 256).collect()
    places, covered = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert (len(piece), zlib.crc32(piece.tobytes()), r["doc_tokens"]) == (r["length"], r["ids_crc32"], len(ids[r["doc_id"]]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        covered[r["doc_id"]].append((r["start"], r["length"]))
    for runs, end in [*((runs, None) for runs in places.values()), *((covered[i], len(x)) for i, x in ids.items())]:
        at = 0
        for start, length in sorted(runs):
            assert start == at
            at += length
        assert at == end if end else at <= 256
    assert sum(sum(n for _, n in runs) <= 128 for runs in places.values()) <= 1  # two that are half full would be one
    assert packing.pack(packing.cut(nothing, VOCABULARY)).count() == 0


@pytest.mark.parametrize("histogram,sequences", [({1000: 2}, 1), ({100: 1001}, 51), ({1: 5000}, 3), ({2048: 2, 1500: 3, 20: 1000}, 15)])
def test_equal_lengths_share_sequences(histogram, sequences):
    places, n = packing.plan(histogram, 2048)
    assert n == sequences
    free = np.ones((n, 2048), bool)
    for length, count in histogram.items():
        at = np.flatnonzero(places.length == length)
        for rank in range(count):
            i = at[np.searchsorted(places.rank[at], rank, "right") - 1]
            piece = free[places.sequence[i] + rank - places.rank[i], places.offset[i] : places.offset[i] + length]
            assert len(piece) == length and piece.all()
            piece[:] = False


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, nothing, texts, width, percent):
    sets = {}
    for i, t in enumerate(texts):
        words = re.findall(WHITE, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[j : j + width]) for j in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs, width, percent).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert minhash.near_duplicates(nothing).count() == 0


def test_blocks_count_shared_shingles():
    pick = np.random.default_rng(3)
    sets = [np.unique(pick.integers(0, 40, n).astype(np.uint64)) for n in (1, 5, 30, 60, 0)]
    assert minhash.overlaps(sets[:3], sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:3]]


def test_repeated_passages_match_every_window(docs, nothing, texts):
    seen, want = {}, {}
    for i, t in enumerate(texts):
        words = re.findall(WHITE, t or "")
        gone = set()
        for j in range(len(words) - 49):
            if seen.setdefault(tuple(words[j : j + 50]), i) < i:
                gone.update(range(j, j + 50))
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    assert sum(0 < n < total for total, n, _ in want.values()) >= 8
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in substrings.remove_repeats(docs).collect()} == want
    assert substrings.remove_repeats(nothing).count() == 0


# Made-up personal data for the tests below.
PERSONAL = "mail a.b@c.example.org, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, +1 (555) 010-9999"


def test_personal_data_is_found_and_replaced(spark):
    rows = [(1, PERSONAL), (2, None), (3, ""), (4, "nothing here"), (None, PERSONAL)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], PERSONAL[s["start"] : s["end"]]) for s in r["spans"]] for r in pii.find(docs).collect()}
    assert found[1] == found[None] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[2] == found[3] == found[4] == []
    clean = {r["doc_id"]: r["text"] for r in pii.sanitise(docs).collect()}
    assert clean[1] == "mail [EMAIL], [IP] or 10.0.0.256; card [CARD], [PHONE]" and clean[4] == "nothing here" and clean[2] == ""
    assert pii.find(docs.limit(0)).count() == 0


def test_words_that_give_an_address_away_are_marked(spark):
    """A made-up name that only ever stands by one address discloses it; common words don't, nor do words of copies."""
    pick = random.Random(1)
    filler = lambda: " ".join("".join(pick.choices("abcdef", k=6)) for _ in range(12))
    rows = [f"{filler()} and Zebulon at z@own.example and {filler()}" for _ in range(6)] + [f"{filler()} and {filler()}" for _ in range(60)]
    rows += ["Quentin wrote q@own.example and left"] * 6
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    terms = {rows[r["doc_id"]][s["start"] : s["end"]] for r in pii.find(docs).collect() for s in r["spans"] if s["kind"] == "term"}
    assert "Zebulon" in terms and not terms & {"and", "Quentin", "wrote"}


def test_copies_of_a_text_count_as_one_source(spark):
    """Made-up names: one in ten independent texts, one of them copied often; the other in edited copies of one text only."""
    pick = random.Random(3)
    filler = lambda n: ["".join(pick.choices("abcdef", k=6)) for _ in range(n)]
    independent = [" ".join([*filler(20), "Zebulon z@own.example", *filler(20)]) for _ in range(10)]
    copied = [*filler(20), "Quentin q@own.example", *filler(40)]
    edited = [" ".join([*copied[:i], *filler(1), *copied[i + 1 :]]) for i in range(30, 60)]
    rows = independent + independent[:1] * 19 + edited + [" ".join(filler(20)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    marked = {r["doc_id"]: {rows[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"} for r in pii.find(docs).collect()}
    assert all(marked[i] == {"Zebulon"} for i in range(29)) and not any(marked[i] for i in range(29, len(rows)))


def test_words_that_give_an_address_away_are_marked_everywhere(spark):
    """A made-up name far from the address that it discloses; without the address, it stays."""
    pick = random.Random(4)
    filler = lambda: " ".join("".join(pick.choices("abcdéf", k=6)) for _ in range(30))
    rows = [f"Zebulon {filler()} ZEBULON, {filler()} z@own.example {filler()} Zebulon" for _ in range(6)] + [f"{filler()} Zebulon"] + [filler() for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    marked = {r["doc_id"]: [rows[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"] for r in pii.find(docs).collect()}
    assert marked == {i: ["Zebulon", "ZEBULON", "Zebulon"] if i < 6 else [] for i in range(len(rows))}
    assert not any("zebulon" in r["text"].lower() for r in pii.sanitise(docs).collect() if r["doc_id"] < 6)


def test_quality_is_learnt(spark):
    """Shouted texts are made up as bad ones; every third row is held out."""
    pick = random.Random(2)
    text = lambda bad: " ".join("".join(pick.choices("abcdefgh", k=5)).upper() + "!!" if bad else "".join(pick.choices("abcdefgh", k=5)) for _ in range(pick.randint(5, 80)))
    rows = [(i, text(i % 2), 1 - i % 2) for i in range(300)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, _, q in rows if i % 3), (None, 1), (5000, 0), (7, None)], "doc_id long, quality int")
    scored = {r["doc_id"]: r["quality_score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert sum((scored[i] >= 0.5) == q for i, _, q in rows if i % 3 == 0) >= 98
    assert scored[900] == scored[901] and 0 <= scored[900] <= 1
    assert {r["quality_score"] for r in quality.score(docs, quality.train(docs, labels.limit(0))).collect()} == {0.5}


def test_blocks_of_one_group_are_dealt_to_many_tasks(spark, capsys):
    rows = spark.createDataFrame([], "leader long, doc long, component long, outside boolean")
    minhash._links_in_blocks(rows, spark.createDataFrame([], "doc_id long, shingles binary"), 80).explain()
    assert re.search(r"hashpartitioning\(leader#\d+L?, a#\d+L?, b#\d+L?, ", capsys.readouterr().out)


def test_a_large_group_meets_its_first_document_in_shares(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CROWD", 8)
    pairs = spark.createDataFrame([*((0, i) for i in range(1, 60)), (3, 4), (3, 9)], "leader long, member long")
    sets = spark.createDataFrame([(i, bytes([i])) for i in range(61)], "doc_id long, shingles binary")
    met = minhash._beside_leaders(pairs, sets)
    assert sorted((r["leader"], r["member"], bytes(r["x"]), bytes(r["y"])) for r in met.collect()) == sorted((r["leader"], r["member"], bytes([r["leader"]]), bytes([r["member"]])) for r in pairs.collect())
    # Made-up versions of one text, each with words of its own.
    pick = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base[:at] + [f"own{i}"] + base[at + 1 :]) for i, at in enumerate(pick.choices(range(120), k=60))]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["component_id"] for r in minhash.near_duplicates(docs).collect()} == {5}


@pytest.mark.parametrize("percent, least", [(50, 0.97), (80, 0.999)])
def test_pairs_at_the_threshold_share_a_band(percent, least):
    pick = np.random.default_rng(percent)
    found = 0
    for _ in range(1000):
        every = pick.integers(1, 1 << 63, 200, dtype=np.uint64)
        own = (200 - 2 * percent) // 2  # shingles that only one of the two has
        a, b = (minhash.signature(np.sort(part), minhash.band_values(percent)) for part in (every[own:], every[: 200 - own]))
        found += bool(np.isin(a, b).any())
    assert found >= least * 1000
