"""Ready-to-run jobs over the tables of one folder. Each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import bpe, html, minhash, packing, phrases, pii, quality, substrings, token_counts, vectors, warc
from churnkit.plans.checkpoints import scratch_path


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048."""
    return packing.pack(packing.cut(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document: 3-word shingles, a similarity of 0.85 or more."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def link_near_copies_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies of each vector among those with its label."""
    return vectors.near_copies(_table(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that are left without passages of 50 words or more from earlier ones."""
    kept = substrings.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document; a third of them is held out from the fit, by a checksum of the id."""
    docs, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    forest = quality.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), forest)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in each document, and of words that give it away."""
    found = pii.find(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(of_kind, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def derive_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records of each web page; the pages carry no time of capture, so all get one."""
    return warc.derive(warc.responses(_table(spark, folder, "pages"), "2024-01-01T00:00:00Z"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most above chance."""
    return phrases.collocations(_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page without what surrounds it."""
    return html.extract(_table(spark, folder, "pages"))
