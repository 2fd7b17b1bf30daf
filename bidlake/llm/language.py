"""Language identification with unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word can
be cut into pieces in many ways; a forward pass adds up the probability of all of them.
The pieces' probabilities are learned by expectation maximisation from labelled texts:
a forward and a backward pass yield how often each piece is expected to occur.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import words as w
from bidlake.llm.storage import written

VOCABULARY = "piece_bpe_32k.model"
#: Labelled texts that the model learns from, at most about so many.
SAMPLE = 8_000
PASSES = 3
#: Longer runs of letters, as in scripts without spaces, are learned and scored in parts of this length.
LONGEST_WORD = 32
SMOOTHING = 0.1
UNKNOWN_CHARACTER = 1e-7
UNDETERMINED = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """keys: sorted piece hashes. chances: a row per piece, then one for an unknown character and one of zeros."""

    languages: list[str]
    keys: np.ndarray
    chances: np.ndarray
    longest_piece: int


def read_pieces(path: str) -> tuple[np.ndarray, int]:
    """Hashes of the vocabulary's pieces of letters, lower-cased, without word marks, and the longest one's length."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {pieces.id_to_piece(i).replace("▁", "").lower() for i in range(pieces.get_piece_size())}
    texts = [t for t in texts if t.isalpha()]
    keys = np.zeros(len(texts), np.uint64)
    codes = _codes(texts)
    for i in range(codes.shape[1]):
        keys += codes[:, i] * _power(i)
    return np.unique(w.mix(keys)), codes.shape[1]


def _power(i: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), i, 2**64))


def _codes(texts: list[str]) -> np.ndarray:
    """Characters as numbers, padded with 0."""
    longest = max(map(len, texts), default=1)
    return np.array(texts, dtype=f"<U{longest}").view(np.uint32).reshape(len(texts), longest).astype(np.uint64)


def _lattice(codes: np.ndarray, model: Model) -> list[np.ndarray]:
    """For each piece length and start, the row of that piece in the model's chances."""
    n, length = codes.shape
    keys, rows, hashes = model.keys, [], np.zeros((n, length), np.uint64)
    for size in range(1, min(model.longest_piece, length) + 1):
        hashes = hashes[:, :length - size + 1] + codes[:, size - 1:] * _power(size - 1)
        mixed = w.mix(hashes)
        at = np.minimum(np.searchsorted(keys, mixed), len(keys) - 1)
        missing = len(keys) if size == 1 else len(keys) + 1
        rows.append(np.where(keys[at] == mixed, at, missing))
    return rows


def _forward(rows: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """(word, position, language): probability of the characters before, over all segmentations."""
    n, length = rows[0].shape
    total = np.zeros((n, length + 1, chances.shape[1]))
    total[:, 0] = 1
    for end in range(1, length + 1):
        for size in range(1, min(len(rows), end) + 1):
            total[:, end] += total[:, end - size] * chances[rows[size - 1][:, end - size]]
    return total


def _by_length(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices and characters of texts of equal length, in blocks."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(group), 8192):
            block = group[at:at + 8192]
            if len(block):
                yield block, _codes([texts[i] for i in block])


def letter_parts(word: str) -> list[str]:
    """The letters of a word, lower-cased, in parts that the model can take."""
    letters = "".join(filter(str.isalpha, word.lower()))
    return [letters[at:at + LONGEST_WORD] for at in range(0, len(letters), LONGEST_WORD)]


def score_words(texts: list[str], model: Model) -> np.ndarray:
    """Log probability of each word by language; the last column tells whether it has a letter."""
    cut = [letter_parts(text) for text in texts]
    parts, owner = [p for own in cut for p in own], [i for i, own in enumerate(cut) for _ in own]
    scores = np.zeros((len(texts), len(model.languages) + 1), np.float32)
    owners = np.array(owner, np.int64)
    for block, codes in _by_length(parts):
        chance = _forward(_lattice(codes, model), model.chances)[:, -1]
        np.add.at(scores[:, :-1], owners[block], np.log(np.maximum(chance, 1e-300)))
    scores[owners, -1] = 1
    return scores


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        langs = batch.column(0).to_pylist()
        for chunk in w.chunks(batch.column(1)):
            cut = w.words(chunk, w.ALPHABETIC)
            for text, word in zip(cut.text_of().tolist(), w.spelled(chunk, cut.starts, cut.ends), strict=True):
                counts.update((langs[chunk.first + text], part) for part in letter_parts(word))
        found = [(lang, word, n) for (lang, word), n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in found], pa.string()), pa.array(
            [r[1] for r in found], pa.string()), pa.array([r[2] for r in found], pa.int64())], ["lang", "word", "n"])


def _expect(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each piece is expected in the words (lang, word, n) of its language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = model.value
        pieces, langs = m.chances.shape
        expected = np.zeros(pieces * langs)
        for batch in batches:
            lang = np.array([m.languages.index(x) for x in batch.column(0).to_pylist()], np.int64)
            times = batch.column(2).to_numpy()
            for block, codes in _by_length(batch.column(1).to_pylist()):
                rows, own = _lattice(codes, m), lang[block]
                here = np.arange(len(block))
                ahead = _forward(rows, m.chances)[here, :, own]
                mirrored = [r[:, ::-1] for r in rows]
                behind = _forward(mirrored, m.chances)[here, :, own][:, ::-1]
                scale = times[block] / np.maximum(ahead[:, -1], 1e-300)
                for size, r in enumerate(rows, 1):
                    use = ahead[:, :-size] * m.chances[r, own[:, None]] * behind[:, size:] * scale[:, None]
                    expected += np.bincount((r * langs + own[:, None]).ravel(), use.ravel(), len(expected))
        some = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(expected[some])], ["cell", "n"])
    return run


def learn(labelled: DataFrame, vocabulary: str, sample: int = SAMPLE) -> Model:
    """Learn from texts with a language (lang, text). Larger tables are sampled by a hash of the text."""
    spark = labelled.sparkSession
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    size = labelled.select("lang").count()
    if size > sample:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * sample // size)
    counted = written(labelled.mapInArrow(_count_words, "lang string, word string, n long")
                      .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = [r.lang for r in counted.select("lang").distinct().orderBy("lang").collect()]
    keys, longest = read_pieces(vocabulary)
    chances = np.full((len(keys) + 2, max(len(languages), 1)), 1 / len(keys))
    chances[-2:] = [[UNKNOWN_CHARACTER], [0]]
    model = Model(languages, keys, chances, longest)
    for _ in range(PASSES if languages else 0):
        cells = (counted.mapInArrow(_expect(spark.sparkContext.broadcast(model)), "cell long, n double")
                 .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        found = np.zeros(chances.size)
        found[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        found = found.reshape(chances.shape)[:-2] + SMOOTHING
        model = replace(model, chances=np.concatenate([found / found.sum(axis=0), chances[-2:]]))
    return model


def _identify(model: Broadcast, text: int, keep: list[int], name: str
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = model.value
        memo = w.Memo()
        names = pa.array([*m.languages, UNDETERMINED], pa.string())
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for chunk in w.chunks(batch.column(text)):
                found = w.words(chunk, w.ALPHABETIC)
                distinct, first, kind = np.unique(found.hashes, return_index=True, return_inverse=True)
                each = memo.of(distinct, lambda new, c=chunk, f=found, i=first: score_words(
                    w.spelled(c, f.starts[i[new]], f.ends[i[new]]), m))
                until = np.zeros((len(kind) + 1, each.shape[1]))
                np.cumsum(each[kind], axis=0, out=until[1:], dtype=np.float64)
                total = until[found.bounds[1:]] - until[found.bounds[:-1]]
                known = (total[:, -1] > 0) & bool(m.languages)
                chance = np.exp(total[:, :-1] - total[:, :-1].max(axis=1, keepdims=True, initial=-1e300))
                best.append(np.where(known, chance.argmax(axis=1) if m.languages else 0, len(m.languages)))
                score.append(np.where(known, 1 / np.maximum(chance.sum(axis=1), 1), 0.0))
            out = pa.StructArray.from_arrays([names.take(pa.array(np.concatenate(best))), pa.array(np.concatenate(score))],
                                             ["lang_pred", "score"])
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), out],
                                             [*(batch.schema.names[k] for k in keep), name])
    return run


def identify(docs: DataFrame, model: Model, keep: list[str], name: str = "language") -> DataFrame:
    """Columns `keep` of every row of docs and a struct `name` with lang_pred and score.

    The score is the language's share of the probability that all languages give the whole
    text. Null texts and texts without a letter are `und` with score 0, and so is every text
    if the model has learned no language.
    """
    inputs = list(dict.fromkeys([*keep, "text"]))
    kept = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(*[f"`{c}`" for c in inputs]).mapInArrow(
        _identify(docs.sparkSession.sparkContext.broadcast(model), inputs.index("text"),
                  [inputs.index(c) for c in keep], name),
        ", ".join([*kept, f"`{name}` struct<lang_pred: string, score: double>"]))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Rows of docs whose text is in one of the languages that column lang names, with all their columns.

    Null texts and texts without a letter go; repeated rows are judged alike. If no row has both a text
    and a lang, there is nothing to judge by, and all rows stay.
    """
    model = learn(docs, vocabulary_path())
    if not model.languages:
        return docs
    name = "language"
    while name in docs.columns:
        name += "_"
    return identify(docs, model, docs.columns, name).where(f"`{name}`.score >= {least_score}").drop(name)


def held_out() -> Column:
    """A fixed quarter of the documents that nothing is learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def run_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, learn(docs.where(~held_out()), vocabulary_path()), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")
