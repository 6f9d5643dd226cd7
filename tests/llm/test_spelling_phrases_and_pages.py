"""Spelling variants, collocations and page extraction against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnkit.llm import html, phrases, spelling
from churnkit.llm.filters import hash_filters

LOWER = {c: c + 32 for c in range(65, 91)}


def plain_variants(texts: list[str | None], least_length: int = 7, least_count: int = 2, times: int = 10) -> dict[str, tuple]:
    """word -> (form, root, n, n_near, form_n), by comparing the words that share a pattern with one letter missing."""
    runs = (run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in Counter(r for r in runs if len(r) >= least_length).items() if n >= least_count}
    holes, near = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            holes[word[:i] + "*" + word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in holes.values():
        for word in group:
            near[word] |= group - {word}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, len(near[word]), counts[forms[word]] if forms[word] else None)
    return found


def plain_collocations(docs: list[tuple[str | None, str | None]], least: int = 10, top: int = 2000) -> list[tuple]:
    """Rows of `collocations` by counting every phrase of (text, lang)."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for phrase, a in candidates.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    covered[part] = max(covered[part], a)
        best = []
        for phrase, a in candidates.items():
            if 100 * covered[phrase] >= 50 * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), l, r))
        rows += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:top])]
    return rows


@pytest.fixture(scope="module")
def word_texts() -> list[str | None]:
    """Made-up texts: common words, misspelt ones, and words that lie two letters apart."""
    pick = random.Random(3)
    words = ["Recette", "éÿßtraße", "bookkeeper", "aaaaaaaa", "aaaaaaaab", "abcdefghij" * 5, "x" * 40, "short", "resumé×a"]
    texts = []
    for _ in range(60):
        some = pick.choices(words, weights=range(len(words), 0, -1), k=60)
        for i in range(0, 60, 9):
            at = pick.randrange(len(some[i]))
            some[i] = some[i][:at] + pick.choice(["", "e", "é", some[i][at] * 2]) + some[i][at + 1 :]
        texts.append(pick.choice([" ", "1", "\n", "東", "Ā"]).join(some))
    return [*texts, None, "", " ", "seldomly", "doubles doubles", "A" * 2000 + " " + "a" * 2000, "wonderful " * 1000 + "Wonderfu " * 60 + "wonderf " * 5, texts[0]]


def test_variants_equal_a_comparison_of_all_words(spark, word_texts):
    docs = spark.createDataFrame([(t, "x") for t in word_texts], "text string, word string").repartition(4)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(docs).collect()}
    want = plain_variants(word_texts)
    assert got == want
    assert any(form and root != form for form, root, *_ in want.values()), "no chain of forms is tested"


def test_words_leave_a_task_before_they_fill_it(spark, word_texts, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 3)
    docs = spark.createDataFrame([(t,) for t in word_texts], "text string")
    got = {r["word"]: r["n"] for r in spelling.vocabulary(docs, 7, 2).collect()}
    assert got == {w: found[2] for w, found in plain_variants(word_texts).items()}


def test_a_filter_holds_all_it_was_given_and_little_else(spark):
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 60_000, dtype=np.uint64)
    rows = spark.createDataFrame([(int(h),) for h in hashes[:30_000].view(np.int64)], "hash long")
    held = hash_filters(rows)[0]
    assert held.might_hold(hashes[:30_000]).all()
    assert held.might_hold(hashes[30_000:]).mean() < 0.005
    assert hash_filters(rows.limit(0)) == {}


@pytest.fixture(scope="module")
def phrase_docs() -> list[tuple[str | None, str | None]]:
    """Made-up texts in which a few phrases recur; some end at the border of a text or a piece."""
    pick = random.Random(9)
    words = ["New", "York", "city", "the", "of", "é", "\xa0", "a\x1cb", "hall"]
    docs = []
    for i in range(200):
        parts = [pick.choice([*words, "New York", "New York City Hall", "in spite of", "x y z"]) for _ in range(40)]
        docs.append(("".join(p + pick.choice([" ", " ", " ", "\t", ". ", "\n", " ,"]) for p in parts), pick.choice(["en", "en", "fr", None, "und", ""])))
    return [*docs, (None, "en"), ("", None), (" .,", "fr"), docs[0], ("the " * 20_000, "en")]


def test_collocations_equal_a_count_of_all_phrases(spark, phrase_docs):
    docs = spark.createDataFrame([(*d, 1) for d in phrase_docs], "text string, lang string, score int").repartition(3)
    want = plain_collocations([(text, "und" if lang is None else lang or "\0") for text, lang in phrase_docs])
    want = sorted(("" if lang == "\0" else lang, *rest) for lang, *rest in want)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == want
    best = phrases.collocations(docs, top=5).collect()
    assert sorted(map(tuple, best)) == [row for row in want if row[1] <= 5]


def test_no_phrases_and_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None, None), ("one two", "en")], "text string, lang string")
    for empty in (docs, docs.limit(0)):
        assert phrases.collocations(empty).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert phrases.collocations(empty).count() == spelling.spelling_variants(empty).count() == 0


@pytest.mark.parametrize("width", [2, 3])
def test_a_trie_that_bursts_and_spills_counts_the_same(width):
    pick = np.random.default_rng(2)
    trie, want, got = phrases.PhraseTrie(width, burst=8, most=60), Counter(), Counter()
    for _ in range(40):
        rows, counts = pick.integers(0, 9, (30, width)).astype(np.uint64), pick.integers(1, 5, 30)
        trie.add(rows, counts)
        for row, n in zip(rows.tolist(), counts.tolist()):
            want[tuple(row)] += n
        batches = list(trie.spill(30)) if trie.size > trie.most else []
        assert trie.size <= trie.most
        for batch in batches:
            got.update({tuple(r[:-1]): r[-1] for r in zip(*batch.to_pydict().values())})
    for batch in trie.spill():
        for *phrase, n in zip(*batch.to_pydict().values()):
            got[tuple(phrase)] += n
    assert trie.size == 0 and got == want


ARTICLE = ["A title", "The first paragraph, which is long enough; it says &lt;so&gt; & more than once.", "Short.", "Another one, with a link and bold text. It goes on, and on, for a while.", "an item of a list", "The last paragraph ends here, at last."]
INNER = """<h1>A  title</h1><p>The first paragraph, which is long enough; it says &amp;lt;so&amp;gt; &amp; more than&nbsp;once.
<p>Short.<p title="a > b">Another one, with a <a href='/x'>link</a> and <b>bold</b> text.<br>It goes on, and on, for a while.</p>
<ul><li>an item of a list</ul><!-- not <p>shown</p> --><script>var t = "</p><p>code, code, code.";</script><P>The last paragraph ends here, at last.</P>"""
AROUND = {
    "tags": "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>About us</a></ul></nav><main>{}</main><aside><p>Read this, too.</p></aside><footer>Made by us, 2024.</footer>",
    "article and comments": "<header><h2>The site, of all sites</h2></header><article>{}<section id='comments'><p>Nice text, thanks!</p></section></article><form>Your name: <input></form>",
    "classes": "<div class='top-menu'><a href='/'>Home</a></div><div class='cookie-notice'>We use cookies, as all do.</div><div id='content'>{}</div><div class='sidebar'><p>Other news, in short.</p></div>",
    "paths alone": "<div><span><a href='/1'>One</a> <a href='/2'>Two</a></span></div><div><div class='text'>{}</div></div><table><tr><td><a href='/3'>Three</a><td><a href='/4'>Four</a></table>",
}


@pytest.mark.parametrize("name", AROUND)
def test_main_text_is_the_article_alone(name):
    page = f"<!DOCTYPE html><html><head><title>T, t.</title><style>p {{}}</style></head><body>{AROUND[name].format(INNER)}"
    assert html.main_text(page).split("\n") == ARTICLE


@pytest.mark.parametrize("piece", ["<", "<!--", "<a ", "&", "<div>", "<b>", "</p>", "<script>", "<p a='", "<![CDATA[", "<li>x"])
def test_broken_markup_is_read_once(piece):
    html.main_text(piece * 50_000)


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", "<article><p>Text, here. \U0001f600</article>", "x"), (1, None, None, "x"), (None, "u", "", "x"), (2, "u", "no markup, at all", "x"), (3, "u", "<nav>menu</nav>", "x")]
    got = html.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "u", "Text, here. \U0001f600", 13), (1, None, "", 0), (None, "u", "", 0), (2, "u", "no markup, at all", 17), (3, "u", "", 0)]
