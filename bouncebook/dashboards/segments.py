"""Bounce rates by borrower, loan and risk segment.

The report is pre-aggregated to about one row per loan and year before it is expanded for each
dimension or subtotal. This keeps the expansion cheap and avoids skew from high-volume loans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from bouncebook.dashboards.weekly import is_payment_row
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.operators.joins import lookup
from bouncebook.operators.ranking import keep_top

DIMENSIONS = (
    "fico_bucket",
    "balance_bucket",
    "age_bucket",
    "term_bucket",
    "sales_bucket",
    "origination_amount_bucket",
    "client_type",
    "risk_group_combined",
    "repayment_schedule",
    "industry",
    "province",
)
CUBE_DIMENSIONS = ("posted_year", "industry", "province", "risk_group_combined")
_CUBE_CELL_KEY = ("rolled_up", *CUBE_DIMENSIONS)


def _bounce_rate(measure: str) -> Column:
    return safe_divide(
        f"nsf_{measure}", col(f"nsf_{measure}") + col(f"payment_{measure}")
    )


def nsf_rate_by_segment(report: DataFrame) -> DataFrame:
    """Compute yearly first-NSF rates for each segment of each dimension in ``DIMENSIONS``."""
    measures = {
        "payment_count": count_if(is_payment_row()),
        "payment_amount": total("amount", where=is_payment_row()),
        "nsf_count": count_if("first_nsf"),
        "nsf_amount": total("amount", where=col("first_nsf")),
    }
    stack_args = ", ".join(f"'{dimension}', {dimension}" for dimension in DIMENSIONS)
    return (
        report.groupBy("loan_id", "posted_year", *DIMENSIONS)
        .agg(*[value.alias(name) for name, value in measures.items()])
        # Partition by loan so the distinct count does not need to shuffle the unpivoted rows.
        .repartition("loan_id")
        .selectExpr(
            "*", f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, segment)"
        )
        .groupBy("dimension", "segment", "posted_year")
        .agg(
            count_distinct("loan_id").alias("loan_count"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .withColumn("nsf_frequency_rate", _bounce_rate("count"))
        .withColumn("nsf_amount_rate", _bounce_rate("amount"))
    )


def nsf_rate_cube(report: DataFrame) -> DataFrame:
    """Compute bounce rates with all subtotals. ``rolled_up`` is the ``grouping_id`` bitmask."""
    measures = ("payment_amount", "nsf_amount")
    amounts = (
        report.groupBy(*CUBE_DIMENSIONS)
        .agg(
            total("amount", where=is_payment_row()).alias("payment_amount"),
            total("amount", where=col("is_nsf")).alias("nsf_amount"),
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    return lookup(amounts, _count_bounced_loans_by_cell(report), _CUBE_CELL_KEY).select(
        *_CUBE_CELL_KEY,
        *measures,
        _bounce_rate("amount").alias("nsf_amount_rate"),
        coalesce("count", lit(0)).alias("nsf_loan_count"),
    )


def _count_bounced_loans_by_cell(report: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct loans with a bounce per cube cell, omitting empty cells.

    Rows are deduplicated and partitioned by loan first, so each loan's subtotal rows are generated
    and counted within one task, without being shuffled.
    """

    def build_cell_key(grouping_id: int) -> Column:
        bits = format(grouping_id, f"0{len(CUBE_DIMENSIONS)}b")
        values = [
            when(lit(bit == "0"), col(name)).alias(name)
            for name, bit in zip(CUBE_DIMENSIONS, bits)
        ]
        return struct(lit(grouping_id).alias("rolled_up"), *values)

    return (
        report.filter("is_nsf AND loan_id IS NOT NULL")
        .select("loan_id", *CUBE_DIMENSIONS)
        .distinct()
        .repartition("loan_id")
        .select(
            "loan_id",
            inline(array(*map(build_cell_key, range(1 << len(CUBE_DIMENSIONS))))),
        )
        .distinct()
        .groupBy(*_CUBE_CELL_KEY)
        .count()
    )


def top_nsf_merchants(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top merchants per year and industry by bounced amount not cured in time."""
    group_cols = ["posted_year", "industry"]
    merchants = (
        report.filter("is_nsf AND NOT resolved AND merchant_guid IS NOT NULL")
        .groupBy(*group_cols, "merchant_guid")
        .agg(
            total("amount").alias("nsf_amount"),
            count("*").alias("nsf_count"),
            count_distinct("loan_id").alias("loan_count"),
        )
    )
    order_by = [desc("nsf_amount"), "merchant_guid"]
    return keep_top(merchants, group_cols, order_by, top_n, "merchant_rank").select(
        *group_cols,
        "merchant_rank",
        "merchant_guid",
        "nsf_amount",
        "nsf_count",
        "loan_count",
    )


def rate_change_breakdown(segments: DataFrame) -> DataFrame:
    """Decompose the year-over-year first-NSF rate change, given ``nsf_rate_by_segment`` output.

    ``mix_effect`` comes from the change in a segment's share of attempts, weighted by its two-year
    mean rate. ``rate_effect`` comes from the change in its rate, weighted by its two-year mean
    share. Summed over a dimension's segments, they equal the change in the overall rate. A segment
    present in only one of the two years contributes only to ``mix_effect``.
    """
    counts = segments.selectExpr(
        "dimension",
        "segment",
        "int(posted_year) AS year",
        "nsf_count + payment_count AS attempts",
        "nsf_frequency_rate AS rate",
    ).filter("attempts > 0")
    totals = counts.groupBy("dimension", "year").agg(
        F.sum("attempts").alias("year_attempts")
    )
    prior_totals = totals.selectExpr(
        "dimension", "year + 1 AS year", "year_attempts AS prior_total"
    )
    yoy_segments = (
        counts.selectExpr(
            "* EXCEPT (year)", "stack(2, year, true, year + 1, false) AS (year, now)"
        )
        .groupBy("dimension", "segment", "year")
        .agg(
            total("attempts", where=col("now")).alias("attempts"),
            total("attempts", where=~col("now")).alias("prior_attempts"),
            expr("max(rate) FILTER (WHERE now) AS rate"),
            expr("max(rate) FILTER (WHERE NOT now) AS prior_rate"),
        )
    )
    mean_rate = "coalesce((rate + prior_rate) / 2, rate, prior_rate)"
    yoy_totals = totals.join(prior_totals, ["dimension", "year"])
    return (
        lookup(yoy_segments, yoy_totals, ["dimension", "year"], "inner")
        .selectExpr(
            "dimension",
            "segment",
            "string(year) AS posted_year",
            "prior_attempts / prior_total AS prior_share",
            "attempts / year_attempts AS share",
            "prior_rate",
            "rate",
        )
        .selectExpr(
            "*",
            f"(share - prior_share) * {mean_rate} AS mix_effect",
            "nvl(rate - prior_rate, 0) * (share + prior_share) / 2 AS rate_effect",
        )
    )
