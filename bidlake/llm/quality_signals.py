"""Counts over whole texts that the quality rules judge."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bidlake.llm import words as w

REPEAT_WORDS = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
DIGITS = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))


def _repeats_per_text(keys: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """How many keys of each text equal an earlier key of the same text."""
    _, first = np.unique(w.keyed(keys, texts), return_index=True)
    return np.bincount(texts, minlength=n) - np.bincount(texts[first], minlength=n)


def _words_in_repeats(found: w.Words) -> np.ndarray:
    """Words of each text that lie in a window which the text holds twice or more."""
    firsts, hashes = w.windows(found, REPEAT_WORDS)
    _, kind, count = np.unique(w.keyed(hashes, found.text_of()[firsts]), return_inverse=True, return_counts=True)
    repeated = firsts[count[kind] > 1]
    edges = np.bincount(repeated, minlength=len(found.hashes) + REPEAT_WORDS + 1)
    edges[REPEAT_WORDS:] -= np.bincount(repeated, minlength=len(edges))[:len(edges) - REPEAT_WORDS]
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:len(found.hashes)] > 0)])
    return covered[found.bounds[1:]] - covered[found.bounds[:-1]]


def signals(chunk: w.Chunk) -> dict[str, np.ndarray]:
    """One count per text and signal."""
    n = len(chunk.offsets) - 1
    found = w.words(chunk, w.SPACED)
    in_word = w.SPACED[chunk.data] != 0
    starts, ends = w.line_spans(chunk)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    full = filled[ends] > filled[starts]
    starts, ends = starts[full], ends[full]
    line_text = np.searchsorted(chunk.offsets, starts, side="right") - 1
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": chunk.per_text(in_word & ((chunk.data & 0xC0) != 0x80)),
        "n_symbols": chunk.per_text(SYMBOLS[chunk.data]),
        "n_dup_lines": _repeats_per_text(w.raw_hashes(chunk, starts, ends), line_text, n),
        "n_repeat_words": _words_in_repeats(found),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_digits": chunk.per_text(DIGITS[chunk.data]),
        "n_capitals": chunk.per_text(CAPITALS[chunk.data]),
        "n_marks": chunk.per_text(MARKS[chunk.data]),
        "n_distinct_words": np.diff(found.bounds) - _repeats_per_text(found.hashes, found.text_of(), n),
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits",
          "n_capitals", "n_marks", "n_distinct_words"]


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) batches to (id, counts) batches."""
    for batch in batches:
        parts = [signals(c) for c in w.chunks(batch.column(1))]
        if parts:
            columns = [pa.array(np.concatenate([p[k] for p in parts]).astype(np.int64)) for k in COUNTS]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *COUNTS])
