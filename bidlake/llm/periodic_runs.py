"""Find and collapse periodic runs: words, phrases or passages repeated back to back.

In a run with at least four periods every word occurs at least four times. So a word that is
rarer than that within its segment lies in no run of it and splits the segment; the parts are
counted anew until none has such a word. Little ordinary text survives this. What does is scanned
for lags: the distance from each window of words to the next equal one. Where windows at least a
period long keep the same lag, that lag is the smallest period of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlake.llm import words as w

LEAST_WORDS, LEAST_PERIODS = 6, 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one range after the other."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def surviving_segments(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments in which every word occurs LEAST_PERIODS times.

    `words` are numbered from 0 and `bounds` are the ends of texts. When a segment splits, words are looked up again in
    its smaller parts, and in the largest only those that it shared with them. So no word is looked up often.
    """
    n = len(words)
    places = np.sort(words * (n + 1) + np.arange(n))  # by word, then place
    start, end = bounds[:-1].copy(), bounds[1:].copy()
    segment = np.repeat(np.arange(len(start)), end - start)
    asked, word = segment, words
    while len(asked):
        low = np.searchsorted(places, word * (n + 1) + start[asked])
        high = np.searchsorted(places, word * (n + 1) + end[asked])
        rare = (high > low) & (high - low < LEAST_PERIODS)
        low, first = np.unique(low[rare], return_index=True)
        cuts = np.sort(places[_ranges(low, high[rare][first])] % (n + 1))
        if not len(cuts):
            break
        # Parts lie before each cut and behind a segment's last one.
        change = np.flatnonzero(np.diff(segment[cuts], prepend=-1))
        split = segment[cuts][change]
        left = np.sort(np.concatenate([start[split], cuts + 1]))
        right = np.sort(np.concatenate([cuts, end[split]]))
        n_parts = np.diff(change, append=len(cuts)) + 1
        order = np.lexsort((left - right, np.repeat(np.arange(len(split)), n_parts)))
        largest = np.zeros(len(left), bool)
        largest[order[np.cumsum(n_parts) - n_parts]] = True
        small = ~largest
        start[split], end[split] = left[largest], right[largest]
        parts = _ranges(left[small], right[small])
        fresh = np.repeat(np.arange(len(start), len(start) + small.sum()), (right - left)[small])
        asked = np.concatenate([fresh, segment[parts], segment[cuts]])
        word = np.concatenate([words[parts], words[parts], words[cuts]])
        segment[parts] = fresh
        start, end = np.concatenate([start, left[small]]), np.concatenate([end, right[small]])
    long = end - start >= LEAST_WORDS
    order = np.argsort(start[long])
    return start[long][order], end[long][order]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period): all longest stretches of LEAST_WORDS words and LEAST_PERIODS smallest periods."""
    start, end = surviving_segments(words, bounds)
    found, size = [np.zeros((0, 3), np.int64)], 1
    place = _ranges(start, end)
    until = np.repeat(end, end - start)
    name = np.zeros(bounds[-1] + 1, np.int64)  # equal windows of `size` words have equal names
    name[place] = words[place]
    while True:
        # Windows of a size find the periods from over half of it up to it.
        fits = (place + size <= until) & (until - np.repeat(start, end - start) >= LEAST_PERIODS * (size // 2 + 1))
        begin, stop = place[fits], until[fits]
        if not len(begin):
            break
        order = np.lexsort((begin, name[begin], stop))
        same = (name[begin][order][1:] == name[begin][order][:-1]) & (stop[order][1:] == stop[order][:-1])
        lag = np.zeros(len(begin), np.int64)
        lag[order[:-1][same]] = np.diff(begin[order])[same]
        edge = np.flatnonzero((lag[1:] != lag[:-1]) | (begin[1:] != begin[:-1] + 1)) + 1
        first, last = np.concatenate([[0], edge]), np.concatenate([edge, [len(begin)]]) - 1
        period = lag[first]
        length = last - first + size + period
        good = (2 * period > size) & (period <= size) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append(np.stack([begin[first], length, period], axis=1)[good])
        # Two windows in a row make one of twice the size.
        double = begin[begin + 2 * size <= stop]
        name[double] = np.unique(name[double] * (bounds[-1] + 1) + name[double + size], return_inverse=True)[1]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(chunk: w.Chunk, found: w.Words, runs: np.ndarray) -> pa.Array:
    """Texts without the words that runs hold after their first period; one space between words."""
    inside = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(found.starts) + 1)
    inside -= np.bincount(runs[:, 0] + runs[:, 1], minlength=len(found.starts) + 1)
    kept = np.cumsum(inside)[:-1] == 0
    starts, ends, text = found.starts[kept], found.ends[kept], found.text_of()[kept]
    after = np.cumsum(ends - starts + 1)
    data = np.append(chunk.data, np.uint8(32))[_ranges(starts, ends + 1)]
    data[after - 1] = 32
    offsets = np.concatenate([[0], after])[np.searchsorted(text, np.arange(len(chunk.offsets)))]
    filled = np.diff(offsets) > 0
    data = np.delete(data, offsets[1:][filled] - 1)
    offsets -= np.concatenate([[0], np.cumsum(filled)])
    return pa.Array.from_buffers(pa.large_string(), len(filled), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in w.chunks(batch.column(1)):
            found = w.words(chunk, w.SPACED)
            runs = find_runs(np.unique(found.hashes, return_inverse=True)[1], found.bounds)
            edges = np.searchsorted(runs[:, 0], found.bounds)
            edges[-1] = len(runs)
            texts = _collapsed(chunk, found, runs)
            own = np.repeat(found.bounds[:-1], np.diff(edges))
            fields = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - own), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(texts)), pa.array(np.diff(found.bounds)),
                 pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), fields), texts.cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text; other columns are ignored): doc_id, n_words, runs and collapsed.

    `runs` holds (start, length, period) in words, by start and period; runs may overlap. `collapsed` is the text with
    only the first period of each run. Words are what white space separates, compared exactly. A null or empty text has
    no runs and an empty `collapsed`. Repeated rows are returned each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_run_batches, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of `periodic_runs`: the number of runs, the one with most periods, and digests of runs and collapsed text.

    Of equal numbers of periods the first start counts, then the smaller period. Without runs its columns are null.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("negated"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    top = found.withColumn("top", most)
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
