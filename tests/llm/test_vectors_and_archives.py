"""Vector operators against all pairs, and a round trip of web archive files, on made-up rows."""

from __future__ import annotations

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm import vectors, warc


@pytest.fixture(scope="module")
def rows(spark):
    pick = np.random.default_rng(4)
    base = pick.standard_normal((60, 8))
    near = np.repeat(base[:6], 7, axis=0) + 0.02 * pick.standard_normal((42, 8))
    found = [(i, [float(x) for x in v], i % 2 if i < 60 else (i - 60) // 7 % 2) for i, v in enumerate(np.concatenate([base, near, base[:3]]).astype(np.float32))]
    odd = [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, [1.0, None] * 4, 1), (204, found[0][1], None), (205, [1.0], 0)]
    return spark.createDataFrame([*found, *odd], "vec_id long, embedding array<float>, label int"), found


def test_nearest_matches_all_products(rows):
    df, found = rows
    x, ids = np.array([v for _, v, _ in found] + [found[0][1]], float), np.array([i for i, *_ in found] + [204])
    want = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = (x * x[i]).sum(1)
        best = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        want |= {(ids[i], rank): (ids[j], score[j]) for rank, j in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vectors.nearest(df, F.col("vec_id") % 20 == 0, 5).collect()} == want
    assert vectors.nearest(df.limit(0), F.lit(True)).count() == 0


def test_near_copies_match_all_cosines(rows):
    df, found = rows
    x, ids, label = np.array([v for _, v, _ in found], float), [i for i, *_ in found], np.array([c for *_, c in found])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (label[:, None] == label)
    component = np.array(ids)
    for _ in ids:
        component = np.where(linked, component, 999).min(1)
    want = {i: (int(n) - 1, int(c), i == c) for i, n, c in zip(ids, linked.sum(1), component)} | {i: (0, i, True) for i in range(200, 206)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_copies(df).collect()} == want
    assert vectors.near_copies(df.limit(0)).count() == 0


def test_near_copies_are_found_among_similar_vectors(spark):
    """One label with a mean cosine of 0.94; a narrow window makes it as hard as a label of many more vectors."""
    pick = np.random.default_rng(6)
    x = 0.5 + pick.standard_normal((2000, 64)) / 8
    x = np.concatenate([x, x[:200] + 0.02 * pick.standard_normal((200, 64))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_copies(df, window=4).collect()}
    assert links.sum() >= 400 and found == dict(enumerate(links.tolist()))


def test_archive_files_hold_the_derived_records(spark, scratch):
    page = '<html lang="de"><title>A &amp; B</title><script>x="</p>"</script><body><p>One<br>two&nbsp;<a href="/c">three</a></p><!-- no --></body>'
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None), (None, "http://b.example/", "")], "page_id long, url string, html string")
    derived = warc.derive(warc.responses(pages, "2024-01-01T00:00:00Z"))
    by = {(r["page_id"], r["record_type"]): r for r in derived.collect()}
    assert len(by) == 6 and by[1, "conversion"]["block"] == "One\ntwo three" and by[2, "conversion"]["block"] == ""
    assert {"title: A & B", "language: de", "outlink: /c"} <= set(by[1, "metadata"]["block"].split("\r\n"))
    assert by[1, "metadata"]["refers_to"] == by[1, "conversion"]["refers_to"] != by[2, "metadata"]["refers_to"]
    warc.write(derived, f"{scratch}/warc")
    read = {r["headers"]["WARC-Record-ID"]: r for r in warc.read(spark, f"{scratch}/warc").collect()}
    assert {i: bytes(r["block"]).decode() for i, r in read.items()} == {r["record_id"]: r["block"] for r in by.values()}
    assert all(warc.digest(bytes(r["block"])) == r["headers"]["WARC-Block-Digest"] for r in read.values())
    assert f"source-payload-digest: {warc.digest(page.encode())}\r\n".encode() in read[by[1, "metadata"]["record_id"]]["block"]


def test_responses_of_an_archive_keep_what_they_have(spark, scratch):
    """A made-up archive: a page in chunks, packed and in Latin-1, with a digest of its own; an image; a request."""
    packed = gzip.compress("<title>Caf\u00e9</title><p>Th\u00e9".encode("latin-1"))
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in (packed[:9], packed[9:], b""))
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    content = b""
    for name, kind, more, block in (("a", "response", "WARC-Payload-Digest: sha1:OWN\r\n", page), ("b", "response", "", image), ("c", "request", "", b"GET / HTTP/1.1\r\n\r\n")):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2020-02-0{len(name)}T00:00:00Z\r\nWARC-Target-URI: http://{name}.example/\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        content += gzip.compress(head.encode() + block + b"\r\n\r\n")
    with open(f"{scratch}/made-up.warc.gz", "wb") as file:
        file.write(content)
    by = {(r["refers_to"], r["record_type"]): r for r in warc.derive(warc.archived(warc.read(spark, scratch))).collect()}
    assert {i for i, _ in by} == {"<urn:a>", "<urn:b>"} and len(by) == 4
    text = by["<urn:a>", "conversion"]
    assert (text["block"], text["warc_date"], text["target_uri"], text["source_payload_digest"]) == ("Th\u00e9", "2020-02-01T00:00:00Z", "http://a.example/", "sha1:OWN")
    assert {"title: Caf\u00e9", "source-payload-digest: sha1:OWN", "http-header: Content-Encoding: gzip"} <= set(by["<urn:a>", "metadata"]["block"].split("\r\n"))
    assert by["<urn:b>", "conversion"]["block"] == "" and by["<urn:b>", "metadata"]["source_payload_digest"] == warc.digest(b"\x89PNG")


def test_damaged_archives_give_their_whole_records():
    import gzip

    # Made-up records: the second has no length, the last is cut off.
    record = lambda i, length, block: f"WARC/1.1\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {length}\r\n\r\n{block}\r\n\r\n".encode()
    records = [record(1, 5, "first"), record(2, "?", "second"), record(3, 0, ""), record(4, 5, "WARC/"), record(5, 50_000, "x" * 50_000)]
    want = [("<1>", b"first"), ("<3>", b""), ("<4>", b"WARC/"), ("<5>", b"x" * 50_000)]
    found = lambda content: [(headers["WARC-Record-ID"], block) for headers, block in warc.parse(content)]
    whole, members = b"".join(records), b"".join(map(gzip.compress, records))
    assert found(whole) == found(gzip.compress(whole)) == found(members) == want
    assert found(whole[:-100]) == found(members[:-20]) == want[:-1]
    assert found(members + b"\x1f\x8bnot gzip") == want
    assert found(b"") == found(b"WARC/1.1") == []


def test_quoted_attributes_leave_nothing_in_the_text():
    page = """<p title="a > b">x</p><i class='>'>y</i> <b title="it's">z</b><p title=it's>open quote</p> 1 < 2"""
    assert warc.plain_text(page) == "x\ny z\nopen quote\n1 < 2"
    warc.plain_text("<a '>\"" * 100_000)


def test_a_vector_that_fills_a_third_of_the_rows(spark, monkeypatch):
    """Copies of one vector beside near copies of it, with tiles small enough that a component has many."""
    monkeypatch.setattr(vectors, "TILE", 16)
    pick = np.random.default_rng(8)
    centre = pick.standard_normal(16)
    x = np.concatenate([np.repeat(centre[None], 150, 0), centre + 0.12 * pick.standard_normal((200, 16)), pick.standard_normal((100, 16))])
    x = x[pick.permutation(len(x))]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    df = spark.createDataFrame([(i, v, "a") for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label string")
    assert {r["vec_id"]: r["n_links"] for r in vectors.near_copies(df).collect()} == dict(enumerate(links.tolist()))
    assert len(set(links.tolist())) > 20


def test_nearest_across_tiles_and_slices(spark, monkeypatch):
    pick = np.random.default_rng(3)
    x = np.round(pick.standard_normal((700, 6)), 1) * pick.choice([1, 1, 50], (700, 1))  # rounded, so that ties occur
    x[100:140] = x[100]
    for name, size in (("QUERY_BLOCK", 20), ("ROW_BLOCK", 150), ("QUERY_SLICE", 7), ("ROW_SLICE", 40)):
        monkeypatch.setattr(vectors, name, size)
    ids = np.arange(len(x))
    for queries, k in ((ids[::9], 5), (ids[::9], 60)):
        got = list(vectors.nearest_in_tile(x[queries], queries, x, ids, k))
        want = [(q, j, (x[j] * x[q]).sum()) for q in queries for j in [j for j in np.lexsort((ids, -(x * x[q]).sum(1))) if j != q][:k]]
        assert got == want
    found = vectors.nearest(spark.createDataFrame([(int(i), v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), F.col("vec_id") % 9 == 0, 5)
    want = {(q, rank): j for q in ids[::9] for rank, j in enumerate([j for j in np.lexsort((ids, -(x * x[q]).sum(1))) if j != q][:5], 1)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()} == want


def test_products_of_long_vectors_are_exact():
    a = np.full((2, 3000), 127, np.int8)
    a[1, ::2] = -126
    assert (vectors.products(a, a) == a.astype(np.int64) @ a.astype(np.int64).T).all()
