"""Token counts of texts, with a cache that remembers every text counted before.

The cache is a table of (content digest, tokens), partitioned by a digest of the tokenizer's
file and of the library that reads it: a new vocabulary or library never meets old counts.
Texts are joined with it by digest; each distinct text that it lacks is encoded once and
appended. A job that stops before the append has only to run again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import words as w
from bidlake.llm.storage import written
from bidlake.session import new_work_dir

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"
#: A text that makes up more than one row in so many is joined apart from the others.
FREQUENT = 1000


def tokenizer_digest(path: str) -> str:
    """Digest of all that a count depends on besides the text."""
    library = sentencepiece if path.endswith(".model") else tokenizers
    return hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + Path(path).read_bytes()).hexdigest()


def _splits_before_spaces(path: str) -> bool:
    """Whether the vocabulary never joins a visible character with white space after it."""
    if path.endswith(".model"):
        return False
    model = json.loads(Path(path).read_text())
    before, added = model["pre_tokenizer"] or {}, model["added_tokens"]
    return (before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
            and model["normalizer"] is None
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or len(t["content"].split()) != 1 for t in added))


def _piece_starts(chunk: w.Chunk) -> np.ndarray:
    """Where white space follows a visible character, and where texts begin.

    White space beyond ASCII joins what follows, so no piece begins right after it.
    """
    data = chunk.data
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third, second, last = padded[:-3], padded[1:-2], padded[2:-1]
    wide = (second == 0xC2) & ((last == 0x85) | (last == 0xA0))
    wide |= (third == 0xE1) & (second == 0x9A) & (last == 0x80)
    wide |= (third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | np.isin(last, [0xA8, 0xA9, 0xAF]))
    wide |= (third == 0xE2) & (second == 0x81) & (last == 0x9F)
    wide |= (third == 0xE3) & (second == 0x80) & (last == 0x80)
    fresh = (w.SPACED[data] == 0) & (last > 0x20) & ~wide
    fresh[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = True
    return np.flatnonzero(fresh)


class TokenCounter:
    """Counts as the tokenizer's own library gives them, without begin, end or padding.

    Where the vocabulary allows it, texts are cut before white space and each distinct piece is encoded once.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._count = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._count = lambda texts: [len(e.ids) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
        self.by_piece, self.memo = _splits_before_spaces(path), w.Memo()

    def of(self, chunk: w.Chunk) -> np.ndarray:
        """Tokens of each text."""
        n = len(chunk.offsets) - 1
        if not self.by_piece:
            return np.array(self._count([chunk.text(i) for i in range(n)]), np.int64)
        starts = _piece_starts(chunk)
        if not len(starts):
            return np.zeros(n, np.int64)
        ends = np.append(starts[1:], len(chunk.data))
        distinct, first, kind = np.unique(w.raw_hashes(chunk, starts, ends), return_index=True, return_inverse=True)
        counts = self.memo.of(distinct, lambda new: np.array(
            self._count(w.spelled(chunk, starts[first[new]], ends[first[new]])), np.int64))[kind]
        until = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(until[np.searchsorted(starts, chunk.offsets)])


def _count_batches(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        counter = TokenCounter(tokenizer)
        for batch in batches:
            counts = [counter.of(c) for c in w.chunks(batch.column(1))]
            if counts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(counts))], ["content", "n_tokens"])
    return run


def _stored(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Counts under one tokenizer. Writers that ran side by side may have stored a text twice, with the same count."""
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _append(rows: DataFrame, cache: str) -> None:
    rows.write.mode("append").partitionBy("tokenizer").parquet(cache)


def count_tokens(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """Per row of docs (doc_id, text; other columns are ignored): doc_id, n_bytes in UTF-8 and n_tokens.

    A null text counts as empty, with no tokens. Repeated rows are returned each. `cache` is a folder that all
    executors share; it is made on first use, and later calls encode only texts that no call has seen.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    _append(spark.createDataFrame([], CACHE_SCHEMA), cache)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    rows = written(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), "contents")
    distinct = written(rows.groupBy("content").agg(F.min("doc_id").alias("holder"), F.count("*").alias("copies")), "distinct")
    missing = written(distinct.join(_stored(spark, cache, version), "content", "left_anti").select("content", "holder"), "missing")
    # One holder of each missing text gives it; the texts themselves are shuffled once.
    chosen = texts.join(missing.withColumnRenamed("content", "wanted"),
                        (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    fresh = chosen.select("content", "text").mapInArrow(_count_batches(tokenizer), "content binary, n_tokens long")
    _append(fresh.dropDuplicates(["content"]).withColumn("tokenizer", F.lit(version)), cache)

    # Fewer than FREQUENT texts can each hold more than that share of the rows, so these few may be broadcast.
    counts = _stored(spark, cache, version)
    frequent = distinct.where(F.col("copies") * FREQUENT > rows.count()).select("content").join(counts, "content")
    marked = rows.join(F.broadcast(written(frequent, "frequent").withColumnRenamed("n_tokens", "known")), "content", "left")
    return (marked.where("known is not null").select("doc_id", "n_bytes", F.col("known").alias("n_tokens"))
            .unionByName(marked.where("known is null").join(counts, "content").select("doc_id", "n_bytes", "n_tokens")))


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training window of 512. Starts with an empty cache."""
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "token-counts"),
                           os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
