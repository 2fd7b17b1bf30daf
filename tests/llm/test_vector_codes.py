"""Vector codes against plain Lloyd rounds in Python integers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from bidlake.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, codes string, part int"


def plain(rows, parts=8, entries=16, rounds=6):
    """Every part against every entry in every round."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[own[p] for own in cut[:entries]] for p in range(parts)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, y)), e) for e, y in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for own in cut:
                groups[nearest(own[p], book)[1]].append(own[p])
            for e, group in groups.items():
                book[e] = [sum(x) // len(group) for x in zip(*group)]
    found, by_label = [], defaultdict(int)
    for (i, _, label), own in zip(kept, cut):
        best = [nearest(own[p], books[p]) for p in range(parts)]
        found.append((i, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), label))
        by_label[label] += found[-1][2]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: (code, error, by_label[label], digest) for i, code, error, label in found}


def compressed(spark, rows):
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], VECTORS)
    coded, books = vector_codes.compress(frame.repartition(3))
    return {r.vec_id: (r.codes.hex(), r.error, r.label_error, books.digest()) for r in vector_codes.label_errors(coded).collect()}


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) / 5).astype("float32").tolist(), i % 3 or None) for i in range(400)]
    rows += [(1000 + i, [float(i % 2)] * 16, 1) for i in range(40)]  # ties and repeated vectors
    rows += [(2000, None, 1), (2001, [None] + [0.0] * 15, 1), (2002, [math.nan] * 16, 1), (2003, [-math.inf] + [0.0] * 15, None)]
    assert compressed(spark, rows) == plain(rows)


def test_ties_between_whole_numbers(spark):
    rng = np.random.default_rng(4)  # few values, so that many distances are equal
    rows = [(i, (rng.integers(0, 3, 8) / 4096).tolist(), 0) for i in range(200)]
    assert compressed(spark, rows) == plain(rows)


def test_few_odd_and_no_vectors(spark):
    rows = [(5, [0.5] * 8, None), (7, [1.5] * 8, None)]
    assert compressed(spark, rows) == plain(rows)
    assert compressed(spark, [(1, None, 1), (2, [], 1)]) == {}
    # Lengths that parts don't divide, other lengths, and components beyond what 64 bits can square.
    odd = compressed(spark, [(1, [0.5] * 9, 1), (2, [0.5] * 9, 1), (3, [0.5] * 8, 1), (4, [3e38] * 9, 1)])
    assert set(odd) == {1, 2, 4} and {v[1] for v in odd.values()} == {0} and odd[1][0] == odd[2][0]


@pytest.mark.parametrize("seed", range(3))
def test_comparing_moved_entries_only(seed):
    """After any moves, stored codes and distances brought up to date equal a full comparison."""
    rng = np.random.default_rng(seed)
    parts = rng.integers(0, 6, (300, 2, 3))
    books = vector_codes.Codebooks(rng.integers(0, 6, (2, 8, 3)), np.ones((2, 8), bool))
    codes, distances = np.zeros((300, 2), np.uint8), np.zeros((300, 2), np.int64)
    for _ in range(6):
        vector_codes.assign(parts, books, codes, distances)
        apart = ((parts[:, :, None] - books.entries[None]) ** 2).sum(axis=3)
        assert (codes == apart.argmin(axis=2)).all() and (distances == apart.min(axis=2)).all()
        moved = rng.random((2, 8)) < 0.3
        books = vector_codes.Codebooks(np.where(moved[:, :, None], rng.integers(0, 6, (2, 8, 3)), books.entries), moved)
