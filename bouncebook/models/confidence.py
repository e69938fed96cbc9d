"""Confidence intervals for cure rates that account for bounces clustering within loans.

Loans, not bounces, are resampled. The Poisson bootstrap gives each loan an independent weight in
every replicate, so no group has to fit in a single partition. The weights of n loans with identical
counts sum to one Poisson variable with mean n, which is sampled exactly for any n. Sampling is
seeded by those counts, so it is deterministic across reruns and task retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    expr,
    percentile,
    posexplode,
    xxhash64,
)

from bouncebook.functions.numbers import safe_divide
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import Settings

GROUP_KEY = ["posted_year", "nsf_source"]


def cure_rate_confidence(
    transactions: DataFrame, settings: Settings, replicates: int = 2000
) -> DataFrame:
    """Compute the cure rate of mature first NSFs by year and platform, with a 95% interval."""
    is_mature = col("posted_date") < settings.days_ago(settings.cure_threshold_days)
    profiles = materialize(
        transactions.filter(expr("first_nsf AND loan_id IS NOT NULL") & is_mature)
        .groupBy(*GROUP_KEY, "loan_id")
        .agg(F.count("*").alias("nsfs"), count_if("resolved").alias("cured"))
        .groupBy(*GROUP_KEY, "nsfs", "cured")
        .agg(F.count("*").alias("loans"))
    )
    observed = profiles.groupBy(*GROUP_KEY).agg(
        expr("sum(loans * nsfs) AS nsf_count"),
        F.sum("loans").alias("loan_count"),
        _cure_rate("loans"),
    )
    intervals = (
        _bootstrap_resample(profiles, replicates)
        .groupBy(*GROUP_KEY, "replicate")
        .agg(_cure_rate("weight"))
        .groupBy(*GROUP_KEY)
        .agg(
            percentile("cure_rate", 0.025).alias("rate_low"),
            percentile("cure_rate", 0.975).alias("rate_high"),
        )
    )
    return observed.join(intervals, GROUP_KEY)


def _cure_rate(weight_column: str) -> Column:
    cured_count, nsf_count = (
        expr(f"sum({weight_column} * {column})") for column in ("cured", "nsfs")
    )
    return safe_divide(cured_count, nsf_count).alias("cure_rate")


def _bootstrap_resample(profiles: DataFrame, replicates: int) -> DataFrame:
    """Return one row per profile and replicate, with the number of loans sampled as ``weight``."""

    @arrow_udf("array<bigint>")
    def sample_weights(seeds: pa.Array, loan_counts: pa.Array) -> pa.Array:
        weights = [
            np.random.default_rng(abs(seed)).poisson(count, replicates)
            for seed, count in zip(seeds.to_pylist(), loan_counts.to_pylist())
        ]
        return pa.array(weights, pa.list_(pa.int64()))

    weights = sample_weights(xxhash64(*GROUP_KEY, "nsfs", "cured"), "loans")
    return profiles.select("*", posexplode(weights).alias("replicate", "weight"))
