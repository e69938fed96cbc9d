"""Point-in-time loan delinquency, balances and credit score for each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from bouncebook.functions.bands import bands
from bouncebook.functions.dates import days_between
from bouncebook.functions.loans import percentage_paid
from bouncebook.operators.intervals import SpanIndex
from bouncebook.operators.ranking import keep_first
from bouncebook.report.columns import LOAN_STATE_COLUMNS
from bouncebook.report.versions import newest_version_first, version_spans
from bouncebook.settings import Settings

STATE_BANDS = ("fico_bucket", "balance_bucket", "age_bucket")

_VERSION_VALUES = (
    "dpd",
    "account_status",
    "total_nsfs",
    "provision_rate",
    "arrears_balance",
    "outstanding_balance",
    "outstanding_principal",
    "percentage_paid",
    "fico",
)


def index_versions(
    snapshots: DataFrame, transactions: DataFrame, settings: Settings
) -> SpanIndex:
    """Index the latest valid version of each loan for the posting dates in ``transactions``."""
    spans = (
        version_spans(snapshots)
        .withColumn("percentage_paid", percentage_paid("principal_balance", "new_cash"))
        .withColumnsRenamed(
            {"principal_balance": "outstanding_principal", "beacon_score": "fico"}
        )
        .selectExpr(
            "loan_id",
            "first_day",
            "last_day",
            "dbt_updated_at",
            "dbt_valid_from",
            *_VERSION_VALUES,
            "to_date(loan_deposited_at) AS deposit_day",
        )
    )
    order_by = [
        *newest_version_first(),
        *_VERSION_VALUES,
        desc_nulls_last("deposit_day"),
    ]
    loan_days = transactions.select("posted_date", "loan_id")
    return SpanIndex.of_best(
        spans,
        ["loan_id"],
        order_by,
        loan_days,
        settings.report_period,
        own_days_only=True,
    )


def point_in_time_join(
    transactions: DataFrame, versions: SpanIndex, daily: bool = False
) -> DataFrame:
    """Join each row to the latest loan version valid on its posting date and add the loan's age.

    ``daily`` assumes at most one row per loan and day, and leaves the result partitioned by loan.
    """
    attach = versions.attach_daily if daily else versions.attach
    return (
        attach(transactions, "posted_date")
        .withColumn("loan_age_days", days_between("deposit_day", "posted_date"))
        .drop("deposit_day")
    )


def with_state_bands(state: DataFrame) -> DataFrame:
    """Add the credit score, balance and loan age buckets."""
    return state.withColumns(bands(*STATE_BANDS))


def loan_state_attributes(joined: DataFrame) -> DataFrame:
    """Deduplicate the output of ``point_in_time_join`` to one loan state per transaction id.

    Each id gets the latest version matched by any of its rows. An unmatched row has a null update
    time, which sorts first, so the state of that id is null.
    """
    order_by = [
        *newest_version_first(),
        "posted_date",
        *_VERSION_VALUES,
        "loan_age_days",
    ]
    latest = keep_first(
        joined.filter("transaction_id IS NOT NULL"), ["transaction_id"], order_by
    )
    return with_state_bands(latest).select("transaction_id", *LOAN_STATE_COLUMNS)
