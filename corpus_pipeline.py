"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the columns
that they had; the last returns the places of their tokens. `folder` holds the tables `documents`
and `labels`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import minhash, packing, pii, quality, substrings
from churnkit.llm.components import stored
from churnkit.llm.queries import tokenizer_file

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Bytes of rows that go to Python at once. Each task holds several buffers of this size, in the JVM and in Python; Spark's default is 64 MB.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with its session set to send whole texts to Python a few MB at a time."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return run


def _like(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """`changed` with the columns of `docs`: its text, the length of that, and the others as they were."""
    new = {"doc_id": F.col("doc_id"), "text": F.col(text), "n_chars": F.length(text).cast("long")}
    return changed.select(*(new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns))


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]


@in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below a half."""
    forest = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = max(docs.columns, key=len) + "_"  # a name that no column has
    return quality.score(docs, forest).toDF(*docs.columns, score).where(F.col(f"`{score}`") >= 0.5).drop(score)


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; repeated rows become one."""
    kept = minhash.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).distinct().unionByName(docs.where("doc_id is null"))


@in_small_batches
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; other texts stay as they are."""
    return _like(docs, substrings.remove_repeats(docs, others=_others(docs), respace=False), "kept_text")


@in_small_batches
def generalise_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _like(docs, pii.sanitise(docs, others=_others(docs)), "text")


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    return packing.pack(packing.cut(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", generalise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`, each result written to shared storage for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
