"""Validate origination ratings for early-bounce discrimination and distribution drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    trunc,
)

from bouncebook.functions.dates import posting_day
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.runtime.scratch import materialize

_COHORT_KEY = ["rating", "funding_quarter"]


def loan_ratings(loan_risk: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each loan's worst risk group and first credit score as ``badness`` (higher is worse)."""
    risk_groups = loan_risk.groupBy("loan_guid").agg(
        lit("risk_group"), F.max("risk_group_combined")
    )
    first_score = F.min(struct("dbt_valid_from", "beacon_score"))["beacon_score"]
    scored_snapshots = snapshots.filter("beacon_score > 0")
    credit_scores = scored_snapshots.groupBy("loan_guid").agg(
        lit("credit_score"), -first_score
    )
    return (
        risk_groups.union(credit_scores).toDF("loan_id", "rating", "badness").dropna()
    )


def validate_ratings(loans: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute exact ``auc`` and ``ks`` for ``bounced``, and ``drift``, by rating and funding quarter.

    ``ks`` is the Kolmogorov-Smirnov statistic between bounced and other loans; ``drift`` is the
    same statistic between the quarter and all earlier ones. Each is null if either sample is empty.
    Loans are pre-aggregated, so each window partition holds one row per rating value.
    """
    quarter = trunc(posting_day("loan_deposited_at"), "quarter").alias(
        "funding_quarter"
    )
    counts = materialize(
        loans.join(ratings, "loan_id")
        .groupBy("rating", quarter, "badness")
        .agg(count("*").alias("loans"), count_if("bounced").alias("bounced"))
    )
    last_quarter = lit(counts.agg(F.max("funding_quarter")).first()[0]).cast("date")
    quarter_range = sequence("funding_quarter", last_quarter, expr("INTERVAL 3 MONTHS"))
    later_quarter = explode(array_remove(quarter_range, col("funding_quarter")))
    history = counts.select("rating", later_quarter, "badness", "loans").toDF(
        *_COHORT_KEY, "badness", "earlier"
    )

    def cumulative_share(column: str) -> Column:
        cohort = Window.partitionBy(*_COHORT_KEY)
        return safe_divide(
            F.sum(column).over(cohort.orderBy("badness")), F.sum(column).over(cohort)
        )

    cumulative_good = F.sum("good").over(
        Window.partitionBy(*_COHORT_KEY).orderBy("badness")
    )
    return (
        counts.unionByName(history, allowMissingColumns=True)
        .groupBy(*_COHORT_KEY, "badness")
        .agg(
            *[total(column).alias(column) for column in ("loans", "bounced", "earlier")]
        )
        .withColumn("good", expr("double(loans - bounced)"))
        .withColumns(
            {
                "pairs_won": col("bounced") * (cumulative_good - col("good") / 2),
                "gap": F.abs(cumulative_share("bounced") - cumulative_share("good")),
                "shift": F.abs(cumulative_share("loans") - cumulative_share("earlier")),
            }
        )
        .groupBy(*_COHORT_KEY)
        .agg(
            F.sum("loans").alias("loan_count"),
            F.sum("bounced").alias("bounced_count"),
            safe_divide(F.sum("pairs_won"), F.sum("bounced") * F.sum("good")).alias(
                "auc"
            ),
            F.max("gap").alias("ks"),
            F.max("shift").alias("drift"),
        )
        .filter("loan_count > 0")
    )
