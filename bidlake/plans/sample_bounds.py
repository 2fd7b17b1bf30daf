"""Confidence bounds for delivery metrics that are estimated from a sample of users.

A user is in the sample with all of their beacons or with none, so what varies from sample to sample is
the number of users and not that of beacons.  The sum over sampled users is a weighted Poisson count, for which
a gamma distribution with the same mean and variance gives bounds that also hold for a handful
of users.  They need only sums, so one pass over the sample is enough and nothing is resampled.
No sample tells of users far more active than all those in it: where a few of them make up most of a
number, bounds hold less often than stated.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.config import DEFAULTS, JobSettings
from bidlake.plans.derived import sampled_user_beacons
from bidlake.sources.tables import read_table


def _chi_square(freedom: Column, z: float) -> Column:
    """Quantile at the normal quantile ``z``, by the cube-root approximation; never below 0."""
    spread = 2 / (9 * freedom)
    return freedom * F.pow(F.greatest(1 - spread + z * F.sqrt(spread), F.lit(0.0)), 3)


def poisson_bounds(total: Column, squares: Column, largest: Column, confidence: float) -> tuple[Column, Column]:
    """Bounds for the expected value of a sum of independent parts, from the sum, its squares and the largest part."""
    z = NormalDist().inv_cdf(0.5 + confidence / 2)
    more, more_squares = total + largest, squares + largest * largest
    low = squares / (2 * total) * _chi_square(2 * total * total / squares, -z)
    return low, more_squares / (2 * more) * _chi_square(2 * more * more / more_squares, z)


def uid_sampled_metric_bounds(per_user: DataFrame, percent: int, confidence: float) -> DataFrame:
    """Estimated beacons and users per day, DSP and beacon type, each with its bounds.

    ``per_user`` holds the beacons (n) of every sampled user per day, DSP and type.  In the stated share of
    rows the number over all users lies within the bounds.  It is never below what the sample itself holds.
    """
    keys, scale = ["event_day", "dsp_id", "beacon_type"], 100 / percent
    n = F.col("n").cast("double")
    sums = per_user.groupBy(*keys).agg(F.sum(n).alias("beacons"), F.sum(n * n).alias("squares"), F.max(n).alias("largest"),
                                       F.count("*").cast("double").alias("users"))
    found = []
    for name, parts in (("beacons", ("beacons", "squares", "largest")), ("users", ("users", "users", None))):
        low, high = poisson_bounds(*[F.lit(1.0) if p is None else F.col(p) for p in parts], confidence)
        found += [F.round(F.col(name) * scale).cast("bigint").alias(f"estimated_{name}"),
                  F.greatest(F.floor(low * scale), F.col(name)).cast("bigint").alias(f"{name}_low"),
                  F.ceil(high * scale).cast("bigint").alias(f"{name}_high")]
    return sums.select(*keys, *found)


def run_uid_sampled_metric_bounds(spark: SparkSession, root: str, settings: JobSettings = DEFAULTS) -> DataFrame:
    per_user = sampled_user_beacons(read_table(spark, root, "beacon_ingest"), read_table(spark, root, "auction_wins"),
                                    settings.uid_sample_percent)
    return uid_sampled_metric_bounds(per_user, settings.uid_sample_percent, settings.confidence)
