"""Find benchmark passages in training texts with suffix arrays.

Documents are handled in shards of whole texts. Each shard gets a suffix array over
its words; every suffix of the benchmark is binary-searched in it, which yields all
places where `WINDOW` words, or a whole shorter item, stand verbatim. Suffixes that
hold a word which no benchmark item has within that reach cannot match, so they are
left out of the array.

The benchmark is broadcast in blocks of bounded size. With several blocks, documents
pass through one after the other in the same stage, and their hits add up.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import words as w

WINDOW = 13
BLOCK_CHARS = 2_000_000
#: A document is contaminated if one word in so many, or more, lies in a benchmark passage.
ONE_WORD_IN = 20


@dataclass
class Suffixes:
    """The benchmark's suffixes, cut to a window: words (padded with 0), their number, item ids."""

    words: np.ndarray
    lengths: np.ndarray
    items: list[str]
    vocabulary: np.ndarray


def benchmark_suffixes(items: list[tuple[object, str | None]]) -> Suffixes:
    rows, lengths, ids = [np.zeros((0, WINDOW), np.uint64)], [], []
    for item, text in items:
        found = w.words(next(w.chunks(pa.array([text], pa.string()))), w.LETTERS_FOLDED).hashes
        if not len(found):
            continue
        size = min(len(found), WINDOW)
        view = np.lib.stride_tricks.sliding_window_view(found, size)
        rows.append(np.pad(view, ((0, 0), (0, WINDOW - size))))
        lengths += [size] * len(view)
        ids += ["" if item is None else str(item)] * len(view)
    words = np.concatenate(rows)
    return Suffixes(words, np.array(lengths, np.int64), ids, np.unique(words[words > 0]))


def _suffix_array(hashes: np.ndarray, bounds: np.ndarray, known: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Positions of suffixes in order of their words, and these words (a row per suffix)."""
    n = len(hashes)
    at = np.minimum(np.searchsorted(known.vocabulary, hashes), len(known.vocabulary) - 1)
    stops = np.where(known.vocabulary[at] == hashes, n, np.arange(n))
    starts = bounds[(bounds > 0) & (bounds < n)]
    stops[starts - 1] = np.minimum(stops[starts - 1], np.where(stops[starts - 1] == n, starts, starts - 1))
    reach = np.minimum.accumulate(stops[::-1])[::-1] - np.arange(n)
    positions = np.flatnonzero(reach >= known.lengths.min())
    steps = np.arange(WINDOW)
    rows = np.where(steps < reach[positions, None], hashes[np.minimum(positions[:, None] + steps, n - 1)], np.uint64(0))
    order = np.lexsort(rows.T[::-1])
    return positions[order], rows[order]


def _search(rows: np.ndarray, known: Suffixes, after_equal: bool) -> np.ndarray:
    """For each benchmark suffix the first row that is not less, or the first that is greater."""
    low, high = np.zeros(len(known.words), np.int64), np.full(len(known.words), len(rows), np.int64)
    counts = np.arange(WINDOW) < known.lengths[:, None]
    each = np.arange(len(known.words))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(rows) - 1)
        differ = (rows[middle] != known.words) & counts
        first = differ.argmax(axis=1)
        less = np.where(differ[each, first], rows[middle, first] < known.words[each, first], after_equal)
        open_ = low < high
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def find_passages(chunk: w.Chunk, known: Suffixes) -> tuple[np.ndarray, list[tuple[int, int, int, str]]]:
    """Words per text, and each match as (text, its first word in the text, words, item)."""
    found = w.words(chunk, w.LETTERS_FOLDED)
    if not len(found.hashes) or not len(known.words):
        return np.diff(found.bounds), []
    positions, rows = _suffix_array(found.hashes, found.bounds, known)
    if not len(positions):
        return np.diff(found.bounds), []
    low, high = _search(rows, known, False), _search(rows, known, True)
    matches = []
    for i in np.flatnonzero(high > low):
        for p in positions[low[i]:high[i]]:
            text = int(np.searchsorted(found.bounds, p, side="right")) - 1
            matches.append((text, int(p - found.bounds[text]), int(known.lengths[i]), known.items[i]))
    return np.diff(found.bounds), matches


def _covered(spans: list[tuple[int, int]]) -> int:
    total, reached = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


REPORT = "n_words: bigint, n_hit: bigint, n_items: bigint, items_sha256: string, contaminated: boolean"
_STATE = pa.struct([("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])
_STATE_DDL = "struct<starts: array<bigint>, ends: array<bigint>, items: array<string>>"
_REPORT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                     ("items_sha256", pa.string()), ("contaminated", pa.bool_())])


def _report(n_words: int, spans: set[tuple[int, int]], items: set[str]) -> dict:
    hit = _covered(list(spans))
    return {"n_words": n_words, "n_hit": hit, "n_items": len(items),
            "items_sha256": hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
            "contaminated": hit > 0 and ONE_WORD_IN * hit >= n_words}


def _pass(block: Broadcast, text: int, first: bool, last: bool, keep: list[int], name: str
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the hits of one block. The last column holds earlier hits unless this is the first pass."""
    clean = _report(0, set(), set())["items_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: dict[int, set] = {}
            items: dict[int, set] = {}
            counts = [np.zeros(0, np.int64)]
            if not first:
                for i, s in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                    if s["items"]:
                        spans[i], items[i] = set(zip(s["starts"], s["ends"], strict=True)), set(s["items"])
            for chunk in w.chunks(batch.column(text)):
                n_words, matches = find_passages(chunk, block.value)
                counts.append(n_words)
                for i, start, length, item in matches:
                    spans.setdefault(chunk.first + i, set()).add((start, start + length))
                    items.setdefault(chunk.first + i, set()).add(item)
            if last:
                words = np.concatenate(counts)
                out = pa.StructArray.from_arrays([
                    pa.array(words), pa.array(np.zeros(len(words), np.int64)), pa.array(np.zeros(len(words), np.int64)),
                    pa.array([clean] * len(words), pa.string()), pa.array(np.zeros(len(words), bool))],
                    fields=list(_REPORT)) if not spans else pa.array(
                    [_report(int(n), spans.get(i, set()), items.get(i, set())) for i, n in enumerate(words)], _REPORT)
            else:
                out = pa.array([{"starts": [s for s, _ in sorted(spans.get(i, ()))], "ends": [e for _, e in sorted(
                    spans.get(i, ()))], "items": sorted(items.get(i, ()))} for i in range(len(batch))], _STATE)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), out],
                                             [*(batch.schema.names[k] for k in keep), name])
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], name: str = "benchmark_hits",
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Columns `keep` of every row of docs, and a struct `name` that says which benchmark items it holds.

    Its fields: n_words, n_hit (words inside any verbatim passage), n_items, items_sha256
    (of the sorted, comma-joined item ids; an id of null counts as empty text) and
    contaminated. Null and empty texts have no words and are clean. Repeated benchmark
    rows count once.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars) or 1
    rows = docs
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        first, last = i == 0, i == blocks - 1
        names = keep if last else list(dict.fromkeys([*keep, "text"]))
        inputs = [*dict.fromkeys([*keep, "text"]), *([] if first else [name])]
        kept = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names]
        rows = rows.select(*[F.col(f"`{c}`") for c in inputs]).mapInArrow(
            _pass(spark.sparkContext.broadcast(benchmark_suffixes(part)), inputs.index("text"), first, last,
                  [inputs.index(c) for c in names], name),
            ", ".join([*kept, f"`{name}` " + (f"struct<{REPORT}>" if last else _STATE_DDL)]))
    return rows


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that are not contaminated, with all their columns."""
    name = "benchmark_hits"
    while name in docs.columns:
        name += "_"
    return benchmark_hits(docs, benchmark, docs.columns, name).where(f"not `{name}`.contaminated").drop(name)


def run_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each lies in them."""
    return benchmark_hits(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"]).select("doc_id", "benchmark_hits.*")
