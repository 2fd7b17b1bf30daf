"""Encode whole texts with a word-based tokenizer, each distinct word once.

The tokenizers library takes far longer than reading the text does. Its word-based
vocabularies never join characters over white space, nor over a change between letters,
digits and punctuation, so texts are cut there and equal pieces share one encoding.
Cuts are made only where the byte values settle the matter; next to an apostrophe or a
character beyond Latin-1 the piece stays whole.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from bidlake.llm import words as w

LETTER, DIGIT, OTHER, UNSURE = 1, 2, 3, 0
_KINDS = np.full(256, OTHER, np.uint8)
_KINDS[48:58] = DIGIT
_KINDS[65:91] = _KINDS[97:123] = LETTER
_KINDS[39] = UNSURE
_KINDS[128:] = UNSURE
MOST_PIECES = 1_500_000


def _pieces(chunk: w.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces between white space and sure changes of kind."""
    data = chunk.data
    inside = w.SPACED[data] != 0
    kinds = _KINDS[data]
    # Letters of the Latin-1 supplement: all of C3 80 to C3 BF but the signs for times and divided by.
    lead = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kinds[lead] = kinds[lead + 1] = LETTER
    fresh = np.zeros(len(data) + 1, bool)
    fresh[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[1:] != UNSURE) & (kinds[:-1] != UNSURE)
    fresh[1:-1] |= ~inside[:-1]
    fresh[chunk.offsets] = True
    starts = np.flatnonzero(fresh[:-1] & inside)
    fresh[:-1] |= ~inside
    edges = np.flatnonzero(fresh)
    return starts, edges[np.searchsorted(edges, starts, side="right")]


def _byte_characters() -> dict[int, int]:
    """Byte-level vocabularies write a visible Latin-1 byte as itself, and the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodings by piece, kept from batch to batch in a table of bounded size.

    The tokenizer has to be a lower-casing, byte-level one whose words don't cross white space.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.characters = _byte_characters()
        self.markers = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        """Words of Latin letters go straight to the model, which spares most of the time."""
        found: list[list[int] | None] = []
        for piece in pieces:
            if piece.isalpha() and max(piece) <= "\xff":
                word = piece.lower().encode().decode("latin-1").translate(self.characters)
                found.append([t.id for t in self.model.tokenize(word)])
            else:
                found.append(None)
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, self._encode([pieces[i] for i in rest]), strict=True):
            found[i] = e
        return found

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, at: np.ndarray, pieces: list[str]) -> None:
        found = self._ids(pieces)
        ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        place = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(found), dtype=np.int32)
        self.hashes, self.place = np.insert(self.hashes, at, hashes), np.insert(self.place, at, place)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.starts = np.concatenate([self.starts, ends])

    def encode(self, chunk: w.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        n, data = len(chunk.offsets) - 1, chunk.data.tobytes()
        if any(m in data for m in self.markers):  # these may stand anywhere in a text
            plain = self._encode([chunk.text(i) for i in range(n)])
            return np.fromiter(chain.from_iterable(plain), np.uint32), np.array([len(x) for x in plain], np.int64)
        if not data:
            return np.zeros(0, np.uint32), np.zeros(n, np.int64)
        starts, ends = _pieces(chunk)
        distinct, first, kind = np.unique(w.span_hashes(w.SPACED_FOLDED[chunk.data], starts, ends),
                                          return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_PIECES:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        old = at < len(self.hashes)
        new[old] = self.hashes[at[old]] != distinct[old]
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], at[new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        place = self.place[at][kind]
        counts = (self.starts[1:] - self.starts[:-1]).astype(np.int32)[place]
        until = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[place] - until[:-1], counts) + np.arange(until[-1])]
        return ids, np.diff(until[np.searchsorted(starts, chunk.offsets)])
