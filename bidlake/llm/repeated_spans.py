"""Remove passages that an earlier document already holds.

A passage goes if it also stands earlier: in a document with a smaller id, or further up.
Two kinds are looked for, and hashes of them are joined over all documents:

* Runs of SPAN sentences, however short. Long sentences are cut into parts.
* Any PASSAGE words in a row, wherever they begin. To hash them only where a repeat is
  possible, every text first gives some runs of ANCHOR words, chosen by their hashes: two
  texts with PASSAGE words in common have chosen a run in common among these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlake.llm import words as w
from bidlake.llm.storage import written

SPAN = 3
#: Longer sentences count as several.
LONGEST_PART = 16
PASSAGE = 51
#: A passage holds ANCHORS runs of ANCHOR words, and the least of their hashes is chosen.
ANCHORS = 32
ANCHOR = PASSAGE - ANCHORS + 1


def sentences(chunk: w.Chunk) -> tuple[w.Words, np.ndarray, np.ndarray]:
    """Words, the first word of every sentence or part, and where each text's sentences begin."""
    found = w.words(chunk, w.SPACED_FOLDED)
    n = len(found.hashes)
    if not n:
        return found, np.zeros(0, np.int64), np.zeros(len(found.bounds), np.int64)
    breaks = np.concatenate([[0], np.cumsum(chunk.data == 10)])
    first = np.zeros(n, bool)
    first[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
    first[1:] |= np.isin(chunk.data[found.ends[:-1] - 1], np.frombuffer(b".!?", np.uint8))
    first[1:] |= breaks[found.starts[1:]] > breaks[found.ends[:-1]]
    begun = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    firsts = np.flatnonzero((np.arange(n) - begun) % LONGEST_PART == 0)
    return found, firsts, np.searchsorted(firsts, found.bounds)


def runs(found: w.Words, firsts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word after the run that begins at each sentence, and whether the text ends too soon for one."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    edges = np.append(firsts, len(found.hashes))
    stops = np.arange(len(firsts)) + SPAN
    return edges[np.minimum(stops, last)], stops > last


def repeated_inside(hashes: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Which runs of one text stand further up too. A run that overlaps its first place is no copy of it."""
    _, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
    return np.flatnonzero((np.arange(len(hashes)) - first[kind] >= SPAN) & ~short)


def _slid(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """The best of every ANCHORS values in a row."""
    step = 1
    while step < ANCHORS:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def anchors(found: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words and hashes of the chosen runs, and where each text's begin."""
    n = len(found.hashes)
    if n < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(found.bounds), np.int64)
    at = np.arange(n - ANCHOR + 1)
    hashes = w.run_hashes(found, at, at + ANCHOR)
    least = _slid(hashes, np.minimum)
    last = np.repeat(found.bounds[1:], np.diff(found.bounds))
    least[at[:len(least)] + PASSAGE > last[:len(least)]] = 0
    # Chosen is what is the least of any passage around it.
    chosen = np.flatnonzero(_slid(np.pad(least, ANCHORS - 1), np.maximum) == hashes)
    return chosen, hashes[chosen], np.searchsorted(chosen, found.bounds)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the even hash of the run at each sentence, null where it is too short, and odd hashes of anchors."""
    for batch in batches:
        for chunk in w.chunks(batch.column(1)):
            found, firsts, bounds = sentences(chunk)
            ends, short = runs(found, firsts, bounds)
            _, chosen, chosen_bounds = anchors(found)
            hashes = np.concatenate([w.run_hashes(found, firsts, ends) & ~np.uint64(1), chosen | np.uint64(1)])
            texts = np.concatenate([np.repeat(np.arange(len(b) - 1), np.diff(b)) for b in (bounds, chosen_bounds)])
            order = np.argsort(texts, kind="stable")
            short = np.append(short, np.zeros(len(chosen), bool))
            lists = pa.ListArray.from_arrays(pa.array(bounds + chosen_bounds, pa.int32()),
                                             pa.array(w.signed(hashes[order]), mask=short[order]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(lists)), lists], ["doc_id", "spans"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First word and hash of every passage around the listed anchors of (doc_id, text, shared)."""
    for batch in batches:
        for chunk in w.chunks(batch.column(1)):
            found, _, bounds = sentences(chunk)
            chosen, _, chosen_bounds = anchors(found)
            wanted = np.zeros(len(found.hashes) + 1, np.int64)
            for i in range(len(bounds) - 1):
                numbers = batch.column(2)[chunk.first + i].values.to_numpy() - (bounds[i + 1] - bounds[i])
                own = chosen[chosen_bounds[i]:chosen_bounds[i + 1]]
                own = own[numbers[(numbers >= 0) & (numbers < len(own))]]
                np.add.at(wanted, np.maximum(own - ANCHORS + 1, found.bounds[i]), 1)
                np.add.at(wanted, own + 1, -1)
            texts = found.text_of()
            at = np.flatnonzero(np.cumsum(wanted[:-1]) > 0)
            at = at[at + PASSAGE <= found.bounds[texts[at] + 1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(texts[at] + chunk.first)), pa.array(at - found.bounds[texts[at]], pa.int32()),
                 pa.array(w.signed(w.run_hashes(found, at, at + PASSAGE)))], ["doc_id", "at", "span"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the runs at the listed sentences and the passages at the listed words out of (doc_id, text, shared, passages)."""
    for batch in batches:
        listed = [[x.values for x in batch.column(c)] for c in (2, 3)]
        texts: list[str | None] = batch.column(1).to_pylist()
        removed = np.zeros(len(batch), np.int64)
        for chunk in w.chunks(batch.column(1)):
            here = slice(chunk.first, chunk.first + len(chunk.offsets) - 1)
            found, firsts, bounds = sentences(chunk)
            ends, short = runs(found, firsts, bounds)
            hashes = w.run_hashes(found, firsts, ends)
            for i, (at_sentences, at_words) in enumerate(zip(listed[0][here], listed[1][here], strict=True)):
                begin, n = found.bounds[i], found.bounds[i + 1] - found.bounds[i]
                marks = np.zeros(n + 1, np.int64)
                here_only = slice(bounds[i], bounds[i + 1])
                own = repeated_inside(hashes[here_only], short[here_only]) + bounds[i]
                if at_sentences is not None:
                    own = np.concatenate([own, at_sentences.to_numpy() + bounds[i]])
                own = own[own < bounds[i + 1]]
                np.add.at(marks, firsts[own] - begin, 1)
                np.add.at(marks, ends[own] - begin, -1)
                if at_words is not None:
                    own = at_words.to_numpy()
                    own = own[own + PASSAGE <= n]
                    np.add.at(marks, own, 1)
                    np.add.at(marks, own + PASSAGE, -1)
                gone = np.cumsum(marks[:-1]) > 0
                if not gone.any():
                    continue
                removed[chunk.first + i] = gone.sum()
                # What is kept lies between the edges, in turns with what goes.
                turns = np.flatnonzero(np.diff(gone, prepend=False))
                edges = [int(chunk.offsets[i]), *found.starts[begin + turns].tolist(), int(chunk.offsets[i + 1])]
                kept = [chunk.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=False)]
                texts[chunk.first + i] = b"".join(kept).decode("utf-8", "replace")
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed)],
                                         ["doc_id", "text", "n_removed"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Every row of docs (doc_id, text; other columns are ignored) without repeated passages.

    Returns doc_id, text and n_removed, the words taken out. A text may end up empty. Null and
    empty texts stay as they are, as do rows without an id. Ids should differ: of rows that
    share one, each counts as the first to hold its text. What a text repeats itself goes too.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known_ids = docs.where("doc_id is not null")
    hashed = written(known_ids.mapInArrow(_spans, f"doc_id {id_type}, spans array<long>"), "spans")
    spans = hashed.select("doc_id", F.posexplode("spans").alias("at", "span")).where("span is not null")
    known = spans.groupBy("span").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1").drop("n")
    # Anchors count in their first place too, since passages have to be compared with it. Runs that
    # a text repeats itself are found when it is cut.
    shared = written(spans.join(known, "span").withColumn("anchor", F.expr("span & 1 = 1"))
                     .where("anchor or doc_id > first").groupBy("doc_id")
                     .agg(F.collect_list("at").alias("shared"), F.max("anchor").alias("anchored")), "shared")
    passages = known_ids.join(shared.where("anchored"), "doc_id").select("doc_id", "text", "shared").mapInArrow(
        _passages, f"doc_id {id_type}, at int, span long")
    # Rank, not row number: rows that share an id and a place are all the first.
    repeated = (passages.withColumn("place", F.rank().over(Window.partitionBy("span").orderBy("doc_id", "at")))
                .where("place > 1").groupBy("doc_id").agg(F.collect_list("at").alias("passages")))
    places = shared.join(repeated, "doc_id", "left").select("doc_id", "shared", "passages")
    # Both joins take the same rows of docs, so that Spark shuffles the texts once.
    without_id = docs.where("doc_id is null").withColumns({c: F.lit(None).cast("array<int>") for c in ("shared", "passages")})
    placed = known_ids.join(places, "doc_id", "left").select("doc_id", "text", "shared", "passages")
    return placed.unionAll(without_id).mapInArrow(
        _cut, f"doc_id {id_type}, text string, n_removed long")


def run_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one holds."""
    return remove_repeated_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
