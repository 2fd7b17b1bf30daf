"""Words, lines and word windows of whole texts, as 64-bit hashes in NumPy.

Texts stay in their Arrow buffers: no Python string is made per word. A hash is
a polynomial over bytes modulo 2**64, taken from prefix sums, then mixed. Equal
words have equal hashes in every process, so hashes can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def byte_table(separators: bytes, fold: bool) -> np.ndarray:
    """For each byte its value inside a word (A-Z folded if asked), 0 for a separator."""
    table = np.arange(256, dtype=np.uint8)
    if fold:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    table[0] = 0 if 0 in separators else 255
    return table


SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words are runs of anything but white space.
SPACED = byte_table(SPACES, fold=False)
SPACED_FOLDED = byte_table(SPACES, fold=True)
#: Words are runs of a-z, 0-9 and any character beyond ASCII, after folding A-Z.
LETTERS_FOLDED = byte_table(
    bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)), fold=True)

#: Words are runs of A-Z, a-z and any character beyond ASCII.
ALPHABETIC = byte_table(bytes(b for b in range(128) if not (65 <= b <= 90 or 97 <= b <= 122)), fold=False)


class _Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            for name, factor in (("up", self.base), ("down", pow(self.base, -1, 2**64))):
                steps = np.full(n, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _Powers(_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Chunk:
    """Some whole texts: their bytes and, per text, where it begins (one more entry for the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte, for each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def text(self, i: int) -> str:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts in runs of at most max_bytes; a longer text is a run of its own. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    plain = texts.cast(pa.large_string()).fill_null("")
    if not len(plain):
        return
    _, offsets, data = plain.buffers()
    offsets = np.frombuffer(offsets, np.int64)[plain.offset:plain.offset + len(plain) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(plain):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(plain))
        yield Chunk(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


@dataclass
class Words:
    """Words of a chunk in order. bounds: per text its first word (one more entry for the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.of(max(len(values), 1))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:], dtype=np.uint64)
    return (total[ends] - total[starts]) * down[starts] if len(starts) else np.zeros(0, np.uint64)


def words(chunk: Chunk, table: np.ndarray) -> Words:
    """Maximal runs of non-separator bytes; a word never crosses two texts."""
    mapped = table[chunk.data]
    inside = mapped != 0
    cuts = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(inside))]
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[cuts], after[cuts - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(mix(_span_hashes(mapped.astype(np.uint64), starts, ends, _BYTES)), starts, ends,
                 np.searchsorted(starts, chunk.offsets))


def line_spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the \\n-separated lines of every text."""
    breaks = np.flatnonzero(chunk.data == 10)
    filled = np.diff(chunk.offsets) > 0
    starts = np.union1d(chunk.offsets[:-1][filled], breaks + 1)
    starts = starts[starts < len(chunk.data)]
    ends = np.minimum(np.append(starts[1:], len(chunk.data)), len(chunk.data))
    return starts, ends - ((ends > starts) & (chunk.data[np.maximum(ends - 1, 0)] == 10))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans of already mapped data."""
    return mix(_span_hashes(data.astype(np.uint64), starts, ends, _BYTES))


def raw_hashes(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans as they are."""
    return mix(_span_hashes(chunk.data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTES))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every run of `size` words inside one text: the first word's index and the run's hash."""
    n = len(found.hashes)
    last = np.repeat(found.bounds[1:], np.diff(found.bounds))
    firsts = np.flatnonzero(np.arange(n) + size <= last)
    return firsts, mix(_span_hashes(found.hashes, firsts, firsts + size, _WORDS))


def run_hashes(found: Words, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of words, from the first to before the end."""
    return mix(_span_hashes(found.hashes, firsts, ends, _WORDS))


def keyed(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts, to find repeats inside each text in one pass."""
    return hashes + mix(texts.astype(np.uint64) + np.uint64(1))


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's long."""
    return hashes.view(np.int64)


class Memo:
    """Remembers a value for each distinct hash, so that work on a word is done once per process.

    `learn` gets the positions of unknown hashes and returns an array with a row for each.
    The table starts anew when it has grown beyond `most` rows.
    """

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.place, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int32), None

    def of(self, distinct: np.ndarray, learn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Values of sorted distinct hashes."""
        if len(self.hashes) > self.most:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        old = at < len(self.hashes)
        new[old] = self.hashes[at[old]] != distinct[old]
        if new.any() or self.values is None:
            values = learn(np.flatnonzero(new))
            place = np.arange(len(self.hashes), len(self.hashes) + len(values), dtype=np.int32)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], place)
            self.values = values if self.values is None else np.concatenate([self.values, values])
            at = np.searchsorted(self.hashes, distinct)
        return self.values[self.place[at]]


def spelled(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The text of byte spans."""
    data = chunk.data.tobytes()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
