"""Cached token counts against whole-text encodings."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidlake.llm import token_counts
from bidlake.llm import words as w
from bidlake.session import new_work_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
#: Every kind of white space, control characters, markers, apostrophes and letters of several scripts.
PARTS = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\u1680", "\u2003", "\u200a", "\u200b", "\u2028", "\u2029", "\u202f",
         "\u205f", "\ufeff", "\x85", "\x1c", "\x00", "'s", "'", "don't", "word", "é", "\u201d", "—", "\u2026", "漢字", "かな", "12",
         "٣", "<|endoftext|>", "<|endof", "!", "?!", "😀", "x" * 50]


@pytest.fixture(scope="module")
def library():
    model = Tokenizer.from_file(PATH)
    return lambda text: len(model.encode(text or "", add_special_tokens=False).ids)


def test_pieces_give_the_counts_of_whole_texts(library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(20_000)]
    counter = token_counts.TokenCounter(PATH)
    assert counter.by_piece
    got = [n for c in w.chunks(pa.array(texts), 20_000) for n in counter.of(c).tolist()]
    assert got == [library(t) for t in texts]


def test_other_vocabularies_are_counted_by_whole_text():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world", "", "a b\nc"]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    chunk, = w.chunks(pa.array(texts))
    assert token_counts.TokenCounter(path).of(chunk).tolist() == [len(model.encode(t)) for t in texts]
    assert not token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).by_piece


def test_cache_counts_each_text_once(spark, library):
    cache = new_work_dir(spark, "token-count-test")
    texts = [None, "", "same text", "same text", "<|endoftext|>", "long " * 50_000, "漢字 — é"]
    rows = [*enumerate(texts), (2, "same text"), (None, "no id"), (None, "same text")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_tokens string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    expected = sorted([(i, len((t or "").encode()), library(t)) for i, t in rows], key=key)
    stored = lambda: spark.read.parquet(cache)
    for _ in range(2):  # the second call finds every text in the cache
        assert sorted(map(tuple, token_counts.count_tokens(docs, cache, PATH).collect()), key=key) == expected
        assert stored().count() == len({t or "" for _, t in rows})

    # Only what is new gets encoded: a stored count is believed, here one made up for the test.
    version = token_counts.tokenizer_digest(PATH)
    made_up = spark.range(1).select(F.unhex(F.sha2(F.lit("told"), 256)).alias("content"), F.lit(77).cast("long").alias("n_tokens"),
                                    F.lit(version).alias("tokenizer"))
    made_up.write.mode("append").partitionBy("tokenizer").parquet(cache)
    more = spark.createDataFrame([(1, "told"), (2, "brand new")], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(more, cache, PATH).collect()}
    assert got == {1: 77, 2: library("brand new")}
    assert token_counts.count_tokens(docs.limit(0), cache, PATH).count() == 0


def test_copies_of_one_text_beside_many_others(spark, library):
    rows = [(i, "copied text" if i % 3 else f"text {i}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, new_work_dir(spark, "token-count-test"), PATH).collect()}
    assert got == {i: library(t) for i, t in rows}
