"""Token counts of documents through a stored cache of digests.

A text is known by the SHA-256 of its content, a tokenizer by that of its model file. Only distinct
texts that the cache lacks are encoded; their counts are appended to it, so unchanged documents are
never encoded twice and a new tokenizer version starts afresh. Only digests are joined: texts are
encoded where they are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.filters import hash_filters
from churnkit.llm.words import slices

CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"
_PROCESSORS: dict = {}


def _cached(df: DataFrame, cache_path: str, tokenizer_digest: str) -> DataFrame | None:
    try:
        return df.sparkSession.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer_digest") == tokenizer_digest)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text by a sentencepiece model: one row (doc_id, n_bytes, n_tokens) for each input row.

    Content is normalised only where that can't change a count: a null text is an empty one, with no
    tokens. `cache_path` names the cache's folder, made on first use; writers that run at once may
    both store a digest, which does no harm. Ids may be null or repeat; other columns are not read.
    """
    content = Path(model_path).read_bytes()
    digest = hashlib.sha256(content).hexdigest()
    model = docs.sparkSession.sparkContext.broadcast(content)  # a vocabulary file: a MB or so, whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        if digest not in _PROCESSORS:
            _PROCESSORS[digest] = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        held = (batch.filter(pa.array(wanted.might_hold(batch.column("hash").to_numpy().view(np.uint64)))) for batch in batches)
        for batch in (part for whole in held for part in slices(whole, most=1 << 20)):
            counts = [len(ids) for ids in _PROCESSORS[digest].encode(batch.column("text").to_pylist(), num_threads=1)]
            yield pa.RecordBatch.from_arrays([batch.column("text_digest"), pa.array([digest] * len(counts)), pa.array(counts, pa.int64())], ["text_digest", "tokenizer_digest", "n_tokens"])

    content_of = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), content_of.alias("text"), F.unhex(F.sha2(content_of, 256)).alias("text_digest"))
    misses = rows.groupBy("text_digest").agg(F.min("doc_id").alias("doc_id"))  # one row stands for each text
    if (known := _cached(docs, cache_path, digest)) is not None:
        misses = misses.join(known.select("text_digest"), "text_digest", "left_anti")
    name = F.xxhash64("text_digest", "doc_id").alias("hash")
    wanted = hash_filters(misses.select(name)).get(0)
    encoded = rows.select("text", "text_digest", name).mapInArrow(run, CACHE) if wanted else docs.sparkSession.createDataFrame([], CACHE)
    encoded.distinct().write.mode("append").parquet(cache_path)
    counts = _cached(docs, cache_path, digest).groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = rows.select("doc_id", "text_digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(counts, "text_digest").select("doc_id", "n_bytes", "n_tokens")
