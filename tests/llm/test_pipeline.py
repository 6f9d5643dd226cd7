"""The corpus pipeline's stages on small made-up documents, with odd rows and a column named like a result."""

from __future__ import annotations

import gc
import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from churnkit.llm import bpe
from churnkit.llm.queries import tokenizer_file


def test_stages_keep_what_they_should(spark, scratch):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(pick.choice(words) + pick.choice(["", "", "", ",", "."]) for _ in range(n))
    good, junk = [prose(120) for _ in range(30)], ["$$ %% 111 " * pick.randint(20, 60) for _ in range(30)]
    passage = prose(60)
    # Made-up contact data; example.org is reserved for such use.
    good += [good[0], f"{prose(70)} {passage} {prose(70)}", f"{prose(80)} {passage} {prose(80)}", f"{prose(60)} mail ann@example.org now"]
    rows = [(i, text, "en", len(text), "kept") for i, text in enumerate([*good, *junk])]
    rows += [(900, None, None, None, None), (901, "", "en", 0, None), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, quality_score string")
    spark.createDataFrame([(i, int(i < len(good))) for i in range(len(good) + len(junk))], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    stages, seen = dict(corpus_pipeline.STAGES), {}
    assert list(stages) == ["quality", "near_duplicates", "repeated_passages", "personal_data", "packing"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        result = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = result.collect()
        if name != "packing":
            assert result.columns == docs.columns
            docs = result
    ids = {name: sorted(r["doc_id"] for r in found if r["doc_id"] < 900) for name, found in seen.items()}
    texts = {name: {r["doc_id"]: r["text"] for r in found} for name, found in seen.items() if name != "packing"}
    n = len(good)
    assert ids["quality"] == sorted([*range(n), 1])
    assert ids["near_duplicates"] == ids["repeated_passages"] == ids["personal_data"] == [i for i in range(n) if i != 30]
    assert passage in texts["repeated_passages"][31] and passage not in texts["repeated_passages"][32]
    assert "ann@example.org" not in texts["personal_data"][33] and "[EMAIL]" in texts["personal_data"][33]
    assert all(r["quality_score"] == "kept" for r in seen["personal_data"] if r["doc_id"] < 900)
    assert set(ids["packing"]) == set(ids["personal_data"])


def test_long_texts_go_to_python_a_few_megabytes_at_a_time(spark, scratch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes], "texts": [batch.num_rows]})

    docs = spark.range(0, 2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    stage = corpus_pipeline.in_small_batches(lambda spark, docs, folder: docs.mapInArrow(sizes, "bytes long, texts long"))
    found = stage(spark, docs, scratch).collect()
    assert sum(r["texts"] for r in found) == 2000
    assert max(r["bytes"] for r in found) < 2 * corpus_pipeline.BATCH_BYTES


def test_workers_drop_encoded_words_when_they_turn_to_other_tasks(spark):
    def encoders(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(x, bpe.WordEncoder) for x in gc.get_objects())]})

    ids = spark.range(0, 64, numPartitions=8)
    docs = ids.select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), "id").alias("text"))
    assert bpe.encode(docs, tokenizer_file("word_bpe_49k.json")).count() == 64
    assert {r["n"] for r in ids.mapInArrow(encoders, "n long").collect()} == {0}
