"""Bucket definitions used to segment loans and borrowers in the report."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from bouncebook.functions.numbers import as_column


class BucketSpec(NamedTuple):
    """An input column, its bucket edges and ``len(edges) + 1`` bucket labels."""

    value: str
    edges: Sequence[int]
    labels: Sequence[str]


# The report's bucket columns. Dashboards filter on the labels, so keep the mixed K/k casing.
BUCKET_SPECS = {
    "fico_bucket": BucketSpec(
        "fico",
        (600, 650, 700, 750),
        ("below 600", "600-649", "650-699", "700-749", "750 or above"),
    ),
    "balance_bucket": BucketSpec(
        "outstanding_balance",
        (10000, 20000, 50000),
        ("below $10k", "$10K-$20k", "$20K-$50k", "$50k or above"),
    ),
    "age_bucket": BucketSpec(
        "loan_age_days",
        (90, 180, 365),
        ("less than 3 months", "3-6 months", "6-12 months", "12 months or above"),
    ),
    "term_bucket": BucketSpec(
        "term_months",
        (9, 12, 18),
        ("less than 9 months", "9-12 months", "12-18 months", "18 months or above"),
    ),
    "sales_bucket": BucketSpec(
        "avg_monthly_sales",
        (50000, 100000, 200000, 1000000),
        ("below $50k", "$50K-$100k", "$100k-$200k", "$200k-$1M", "$1M or above"),
    ),
    "origination_amount_bucket": BucketSpec(
        "loan_amount",
        (25000, 50000, 100000),
        ("below $25k", "$25K-$50k", "$50K-$100k", "$100k or above"),
    ),
}


def bucketize(
    value: Column | str, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the bucket label for ``value``. Lower bounds are inclusive, upper bounds exclusive."""
    if not edges or len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("expected ascending edges and one label more than edges")
    value = as_column(value)
    bucket_expr = when(value < edges[0], labels[0])
    for upper_bound, label in zip(edges[1:], labels[1:]):
        bucket_expr = bucket_expr.when(value < upper_bound, label)
    return bucket_expr.when(isnotnull(value), labels[-1])


def bands(*names: str) -> dict[str, Column]:
    """Return expressions for the named bucket columns, for use with ``withColumns``."""
    return {name: bucketize(*BUCKET_SPECS[name]) for name in names}
