"""Quality rules whose cutoffs carry a guarantee against rejecting good texts.

Each signal is a share between 0 and 1, and a text fails a rule when its share
exceeds the cutoff of its stratum (a band of text length). Cutoffs come from all
labelled texts. A cutoff is admissible if an exact binomial test rejects "more
than `risk` of the good texts fall to it". Cutoffs are tested from the strictest
down, stopping at the first that is not admissible, and the error level is split
over all strata and signals, so that with probability 1 - `error` every cutoff in
use keeps its promise. Of the admissible cutoffs the most useful one is taken; a
signal that does not separate good from poor texts gets none.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm.quality_signals import COUNTS, count_batches
from bidlake.llm.storage import written

#: Least word counts of the strata above the first.
LENGTH_BANDS = (100, 500, 2000)
LEVELS = 200
#: Good texts lost weigh this much more than poor texts caught, both as shares of their kind.
LOSS_WEIGHT = 5.0

SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "digits": ("n_digits", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "same_words": ("n_words - n_distinct_words", "n_words"),
}


def count_signals(docs: DataFrame) -> DataFrame:
    """Counts of every whole text (null: no words), one row per input row."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count_batches, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    """Too short, or too much of it repeated, whatever the labels say."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _level(signal: str) -> Column:
    part, whole = SHARES[signal]
    return F.expr(f"ceil(coalesce(least(try_divide({part}, {whole}), 1), 0) * {LEVELS})").cast("int")


def _stratum() -> Column:
    return sum(((F.col("n_words") >= edge).cast("int") for edge in LENGTH_BANDS), F.lit(0))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial (n, p), exact to rounding, in memory that grows with the root of n."""
    if k < 0 or k >= n:
        return float(k >= n)
    if k >= n * p:
        return 1 - chance_of_at_most(n - k - 1, n, 1 - p)
    last = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    # Below the mean terms fall off so fast that those left out are less than rounding errors.
    i = np.arange(k, max(0, k - 12 * math.isqrt(int(n * p) + 1) - 12), -1.0)
    return math.exp(last) * (1 + float(np.cumprod(i * (1 - p) / ((n - i + 1) * p)).sum()))


def choose_cutoff(good: np.ndarray, poor: np.ndarray, risk: float, error: float) -> int | None:
    """The most useful admissible level, given how many good and poor texts lie at each level."""
    n_good, n_poor = int(good.sum()), int(poor.sum())
    if not n_good or not n_poor:
        return None
    above = lambda counts: (counts.sum() - np.cumsum(counts))[:LEVELS][::-1]
    lost, caught = above(good), above(poor)
    tested = next((i for i, k in enumerate(lost.tolist()) if chance_of_at_most(k, n_good, risk) > error), LEVELS)
    gain = (caught / n_poor - LOSS_WEIGHT * lost / n_good)[:tested]
    if not len(gain) or gain.max() <= 0:
        return None
    # Among equals, the middle of the run: as far from the good as from the poor texts.
    best = np.flatnonzero(gain == gain.max())
    return LEVELS - 1 - int(best[len(best) // 2])


def cutoffs(counted: DataFrame, labels: DataFrame, risk: float, error: float) -> dict[tuple[int, str], int]:
    """Cutoff level per stratum and signal. Only counts per level reach the driver."""
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("signal"), _level(name).alias("level"))
                                 for name in SHARES]))
    rows = (counted.where(~base_failed())
            .join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
            .select(_stratum().alias("stratum"), "quality", levels.alias("at"))
            .groupBy("stratum", "at.signal", "at.level", "quality").count().collect())
    tables: dict[tuple[int, str], np.ndarray] = {}
    for r in rows:
        tables.setdefault((r.stratum, r.signal), np.zeros((2, LEVELS + 1), np.int64))[r.quality, r.level] += r["count"]
    share = error / (len(SHARES) * (len(LENGTH_BANDS) + 1))
    found = {key: choose_cutoff(t[1], t[0], risk / len(SHARES), share) for key, t in tables.items()}
    return {key: level for key, level in found.items() if level is not None}


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Counts and verdict for every row of docs (doc_id, text; other columns are ignored).

    Returns doc_id, the counts, base_failed, failed (names of the rules it broke) and
    kept. A null or empty text has no words and fails the base rules. Repeated rows are
    judged alike. Without labels, only the base rules apply.
    """
    counted = written(count_signals(docs), "quality")
    chosen = cutoffs(counted, labels, risk, error)
    broken = [F.when((_stratum() == stratum) & (_level(name) > level), F.lit(name))
              for (stratum, name), level in sorted(chosen.items())]
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return (counted.withColumn("base_failed", base_failed()).withColumn("failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)))


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep, with the counts behind the decision."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "kept", "failed")
