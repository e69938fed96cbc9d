"""Predict whether a bounce will be cured, and whether a loan will bounce next month.

Both models are logistic regressions that train on an earlier period and score a later one, using
only point-in-time features. Numeric features are scaled so that 0 is a typical value and 1 is a
large change. Missing values are treated as 0, so every row gets a score.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    last_day,
    lit,
    when,
)

from bouncebook.functions.dates import days_between
from bouncebook.functions.loans import return_reason
from bouncebook.operators.asof import asof_join
from bouncebook.operators.joins import lookup
from bouncebook.portfolio.book import is_live, loan_book, month_ends
from bouncebook.report.origination import with_merchant
from bouncebook.report.versions import version_spans
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources

_HASHED_FEATURES = 2048
# L2 penalty on the summed log loss, to avoid overfitting rare categories.
_REGULARIZATION = 10.0

# Features as SQL expressions. String features are treated as categorical.
_LOAN_FEATURES = {
    "risk_group": "risk_group - 3.5",
    "returning": "existing_customer",
    "schedule": "lower(trim(repayment_schedule))",
    "industry": "lower(trim(industry))",
    "credit_score": "if(beacon_score BETWEEN 300 AND 900, (beacon_score - 660) / 50, NULL)",
    "days_past_due": "log1p(greatest(dpd, 0))",
    "status": "lower(trim(account_status))",
    "state": "lower(trim(state))",
}
_CURE_FEATURES = {
    **_LOAN_FEATURES,
    "amount": "ln(amount / 500)",
    "platform": "nsf_source",
    "reason": "reason",
}
_BOUNCE_FEATURES = {
    **_LOAN_FEATURES,
    "stage": "stage",
    "share_owed": "tanh(try_divide(double(outstanding_balance), principal_amount) - 0.7)",
    "bounces_this_month": "log1p(bounces)",
    "bounces_this_quarter": "log1p(recent_bounces)",
    "bounces_ever": "log1p(all_bounces)",
}


def predict_probability(
    df: DataFrame, features: Mapping[str, str], label: str, learn: Column, score: Column
) -> DataFrame:
    """Train on rows matching ``learn``; return rows matching ``score`` with a ``probability``.

    Falls back to the smoothed base rate if the training set is empty or has only one class.
    """
    feature_columns = {
        f"_feature_{name}": F.expr(expr) for name, expr in features.items()
    }
    prepared = df.filter(learn | score).withColumns(feature_columns)
    numeric_columns = [
        name
        for name, dtype in prepared.dtypes
        if name in feature_columns and dtype != "string"
    ]
    prepared = materialize(
        prepared.withColumns({c: col(c).cast("double") for c in numeric_columns})
    )
    train_count, positive_count = (
        prepared.filter(learn).agg(count("*"), count_if(label)).first()
    )
    if positive_count in (0, train_count):
        base_rate = lit((positive_count + 1) / (train_count + 2)).alias("probability")
        return prepared.filter(score).select(*df.columns, base_rate)

    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=list(feature_columns),
        outputCol="features",
    )
    hashed = hasher.transform(prepared)
    training = hashed.filter(learn).select(
        "features", col(label).cast("double").alias("label")
    )
    regression = LogisticRegression(
        regParam=_REGULARIZATION / train_count, standardization=False, tol=1e-4
    )
    scored = regression.fit(training).transform(hashed.filter(score))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _build_loan_profiles(sources: Sources) -> DataFrame:
    """Return one row per loan with its origination attributes. Multiple ratings are averaged."""
    ratings = (
        sources["loan_risk"]
        .groupBy("loan_guid")
        .agg(
            avg("risk_group_combined").alias("risk_group"),
            F.expr("avg(if(existing_customer = 1, 1, 0)) AS existing_customer"),
        )
    )
    return (
        with_merchant(sources["loans"], sources["merchants"])
        .select("loan_guid", "repayment_schedule", "principal_amount", "industry")
        .join(ratings, "loan_guid", "full")
        .withColumnRenamed("loan_guid", "loan_id")
    )


def cure_propensity(
    events: DataFrame, sources: Sources, scored_from: date, settings: Settings
) -> DataFrame:
    """Return the cure probability and actual outcome of mature bounces on or after ``scored_from``.

    The model trains only on bounces whose outcome was known before ``scored_from``.
    """
    threshold_days = settings.cure_threshold_days
    versions = version_spans(sources["loan_snapshots"]).select(
        "loan_id", "dbt_valid_from", "dpd", "beacon_score", "account_status", "state"
    )
    previous_day_end = F.expr(
        "cast(posted_date AS timestamp_ntz) - INTERVAL 1 MICROSECOND"
    )
    bounces = events.withColumns(
        {"eve": previous_day_end, "reason": return_reason("description")}
    )
    bounces_with_state = asof_join(
        bounces.drop("description"), versions, "loan_id", "eve", "dbt_valid_from"
    )
    is_cured = (
        days_between("posted_date", "resolved_date") <= threshold_days
    ).eqNullSafe(True)
    examples = lookup(
        bounces_with_state, _build_loan_profiles(sources), ["loan_id"]
    ).withColumn("cured", is_cured)
    posted_date = col("posted_date")
    scored = predict_probability(
        examples,
        _CURE_FEATURES,
        "cured",
        learn=posted_date < scored_from - timedelta(days=threshold_days),
        score=(posted_date >= scored_from)
        & (posted_date < settings.days_ago(threshold_days)),
    )
    return scored.selectExpr(
        "nsf_source",
        "a_transaction_id",
        "b_transaction_id",
        "loan_id",
        "posted_date",
        "cured",
        "probability AS cure_probability",
    )


def next_month_bounce_risk(
    events: DataFrame, sources: Sources, scored_from: date, settings: Settings
) -> DataFrame:
    """Score active loans at each month end on or after ``scored_from``, alongside actual outcomes.

    The model trains on earlier month ends. The outcome is null until the next month is complete.
    """
    portfolio = loan_book(
        sources["loan_snapshots"],
        month_ends(settings),
        "month_end",
        also=("beacon_score", "account_status"),
    )
    monthly_bounces = (
        events.dropna(subset=["loan_id", "posted_date"])
        .groupBy("loan_id", last_day("posted_date").alias("month_end"))
        .agg(count("*").alias("bounces"))
    )
    # One row per loan and month, so window partitions are bounded by the number of months.
    month_number = F.expr("year(month_end) * 12 + month(month_end)")
    loan_window = Window.partitionBy("loan_id").orderBy(month_number)
    is_next_month_complete = last_day(date_add("month_end", 1)) <= settings.last_day
    bounced_next_month = count("bounces").over(loan_window.rangeBetween(1, 1)) > 0
    history = (
        portfolio.filter(is_live())
        .join(monthly_bounces, ["loan_id", "month_end"], "full")
        .withColumns(
            {
                "recent_bounces": F.sum("bounces").over(
                    loan_window.rangeBetween(-2, 0)
                ),
                "all_bounces": F.sum("bounces").over(loan_window),
                "bounced_next_month": when(is_next_month_complete, bounced_next_month),
            }
        )
        .filter("stage IS NOT NULL")
    )
    scored = predict_probability(
        lookup(history, _build_loan_profiles(sources), ["loan_id"]),
        _BOUNCE_FEATURES,
        "bounced_next_month",
        learn=(col("month_end") < scored_from) & is_next_month_complete,
        score=col("month_end") >= scored_from,
    )
    return scored.selectExpr(
        "loan_id", "month_end", "bounced_next_month", "probability AS nsf_probability"
    )
