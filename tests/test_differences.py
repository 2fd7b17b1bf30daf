"""Table differences against a plain comparison, and by hand."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

from bidlake.operators.differences import table_differences, unequal_parts

SCHEMA = "day string, source string, deal string, n long, usd decimal(20,10), tag string"
GRAIN, MEASURES = ["day", "source", "deal"], ["n", "usd"]


def frame(spark, rows):
    return spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows], SCHEMA)


def diff(spark, before, after):
    got = table_differences(frame(spark, before), frame(spark, after), "day", "source", GRAIN, MEASURES)
    return {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}


def test_changed_lost_repeated_and_new_rows(spark):
    same = [("d1", "s1", "a", 1, 2, "x"), ("d2", None, None, None, None, "x")]
    before = [*same, ("d1", "s2", "a", 5, 1, "x"), ("d1", "s2", "lost", 1, 1, "x"), ("d3", "s", "twice", 3, 0, "x"),
              ("d3", "s", "null", None, 0, "x"), (None, "s", "swap", 1, 0, "x"), (None, "s", "swap", 2, 0, "x")]
    after = [*[(*r[:5], "other tag") for r in same], ("d1", "s2", "a", 6, 1, "x"), ("d3", "s", "twice", 3, 0, "x"), ("d3", "s", "twice", 3, 0, "x"),
             ("d3", "s", "null", 0, 0, "x"), ("d4", "s", "new", 0, 7, "x"), (None, "s", "swap", 3, 0, "x"), (None, "s", "swap", 0, 0, "x")]
    assert diff(spark, before, after) == {
        ("d1", "s2", "a"): ("changed", 1, 1, ["n"]), ("d1", "s2", "lost"): ("removed", 1, 0, ["n", "usd"]),
        ("d3", "s", "twice"): ("changed", 1, 2, ["n"]), ("d3", "s", "null"): ("changed", 1, 1, []),
        ("d4", "s", "new"): ("added", 0, 1, ["usd"]), (None, "s", "swap"): ("changed", 2, 2, [])}
    assert diff(spark, before, before) == {} and diff(spark, [], []) == {}


def test_a_null_that_moves_to_the_next_column(spark):
    assert diff(spark, [("d", None, "a", 1, 1, "x")], [("d", "a", None, 1, 1, "x")]).keys() == {("d", None, "a"), ("d", "a", None)}


def test_random_versions(spark):
    rng = random.Random(8)

    def row():
        return (f"d{rng.randrange(4)}", rng.choice(["s1", "s2", None]), rng.choice("abc"), rng.choice([None, 0, 1, 2]), rng.randrange(3), "x")
    before = [row() for _ in range(200)]
    after = [r for r in before if rng.random() > 0.03] + [row() for _ in range(3)]
    bags = [defaultdict(Counter), defaultdict(Counter)]
    for bag, rows in zip(bags, (before, after), strict=True):
        for r in rows:
            bag[r[:3]][r[3:5]] += 1
    expected = {k for k in {*bags[0], *bags[1]} if bags[0][k] != bags[1][k]}
    got = diff(spark, before, after)
    assert set(got) == expected and expected
    assert all(v[1:3] == (bags[0][k].total(), bags[1][k].total()) for k, v in got.items())
    parts = unequal_parts(frame(spark, before), frame(spark, after), ["day", "source"], [*GRAIN, *MEASURES])
    assert {tuple(r) for r in parts.collect()} == {k[:2] for k in expected}
