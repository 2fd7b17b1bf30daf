"""Periodic runs against a plain search over every period."""

import hashlib
import random
import re

import numpy as np
import pytest

from bidlake.llm import periodic_runs as pr

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every longest stretch for every period; a stretch belongs to its smallest."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def repetitive(rng):
    """Made-up words with repeated and nested stretches among others."""
    words = []
    while len(words) < rng.randrange(5, 150):
        unit = [rng.choice("abcdef") for _ in range(rng.randrange(1, 8))]
        if rng.random() < 0.3:
            unit = unit * rng.randrange(1, 5) + [rng.choice("abcxyz")]
        words += unit * rng.choice([1, 1, 2, 4, 5, 7]) + unit[:rng.randrange(len(unit))]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_a_plain_search(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng) for _ in range(400)] + [[], ["a"] * 5, ["a"] * 6]
    names = {x: i for i, x in enumerate(sorted({x for t in texts for x in t}))}
    bounds = np.cumsum([0, *map(len, texts)])
    got = pr.find_runs(np.array([names[x] for t in texts for x in t]), bounds)
    expected = [(a + i, n, q) for a, t in zip(bounds.tolist(), texts) for i, n, q in plain_runs(t)]
    assert got.tolist() == [list(r) for r in sorted(expected, key=lambda r: (r[0], r[2]))] and len(expected) > 300


def test_segments_hold_no_rare_word():
    rng = random.Random(9)
    words = np.array([int(rng.paretovariate(0.7)) % 500 for _ in range(5000)])
    bounds = np.array([0, 1500, 1500, 5000])

    def split(a, b):
        rare = [i for i in range(a, b) if (words[a:b] == words[i]).sum() < 4]
        if not rare:
            return [(a, b)] if b - a >= 6 else []
        return [s for x, y in zip([a - 1, *rare], [*rare, b]) for s in split(x + 1, y)]
    start, end = pr.surviving_segments(words, bounds)
    assert list(zip(start.tolist(), end.tolist())) == [s for a, b in zip(bounds, bounds[1:]) for s in split(int(a), int(b))]


def test_one_rare_word_at_a_time():
    """A text made up so that each split leaves just one more rare word."""
    words = np.array([x for i in range(20_000) for x in (i + 1, i, i, i)])
    assert not len(pr.surviving_segments(words, np.array([0, len(words)]))[0])


def test_texts(spark):
    long = " ".join(f"w{i % 5000}" for i in range(25_000))
    texts = [None, "", " \n", "go go go go go", "Oh no no no no no no no!", "a b\ta b\na b  a b c", "漢字 é " * 4 + "x", long,
             "a a a a a a b a a a a a a b " * 4, "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, *texts])], "doc_id long, text string, runs string")
    found = pr.periodic_runs(docs)
    digests = {r.doc_id: r for r in pr.run_digests(found).collect()}
    rows = found.collect()
    assert len(rows) == len(digests) == 2 * len(texts)
    for r in rows:
        words = WORDS.findall(texts[r.doc_id % len(texts)] or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 25_000, 5000)]
        runs.sort(key=lambda x: (x[0], x[2]))
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        collapsed = " ".join(x for i, x in enumerate(words) if i not in dropped)
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), runs, collapsed)
        s, n, q = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert tuple(digests[r.doc_id])[1:] == (
            len(runs), s, n, q, n and 1000 * n // q, hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest(),
            hashlib.sha256(collapsed.encode()).hexdigest())
    assert pr.run_digests(pr.periodic_runs(docs.limit(0))).count() == 0
