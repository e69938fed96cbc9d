"""Outstanding balance and bounce history of returning merchants at the time of each renewal.

To avoid a self-join of loans by merchant, activity on earlier loans is converted to deltas on a
per-merchant timeline. Each funding then reads the running totals as of its timestamp.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, to_date

from bouncebook.functions.loans import effective_dpd
from bouncebook.operators.intervals import interval_join
from bouncebook.operators.ordered import fold_max, fold_previous, fold_sum, with_folds
from bouncebook.operators.ranking import keep_first
from bouncebook.report.versions import newest_version_first
from bouncebook.settings import Settings

_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"
_TOTALS = ("prior_loans", "prior_nsfs", "open_nsfs", "open_amount", "prior_balance")


def renewal_risk_review(
    loans: DataFrame, events: DataFrame, snapshots: DataFrame, settings: Settings
) -> DataFrame:
    """For each renewal, return the bounces and balance of the merchant's prior loans at funding.

    Includes only loans funded strictly earlier, and only bounces posted before the funding date.
    """
    fundings = loans.selectExpr(
        "loan_guid AS loan_id", "merchant_guid", "loan_deposited_at AS at"
    ).dropna()
    prior_loans = fundings.selectExpr(
        "loan_id", "merchant_guid", f"at + {_ONE_MICROSECOND} AS counts_from"
    )
    timeline_dfs = [
        fundings,
        prior_loans.selectExpr(
            "merchant_guid", "counts_from AS at", "1 AS prior_loans"
        ),
        _bounce_deltas(events.join(prior_loans, "loan_id")),
        _balance_changes(snapshots, settings)
        .join(prior_loans, "loan_id")
        .selectExpr(
            "merchant_guid",
            "greatest(at, counts_from) AS at",
            "change AS prior_balance",
        ),
    ]
    timeline = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), timeline_dfs
    )
    sum_folds = {f"total_{name}": fold_sum(name) for name in _TOTALS}
    running_totals = with_folds(
        timeline,
        ["merchant_guid"],
        ["at", asc_nulls_first("loan_id")],
        last_nsf_date=fold_max("posted_date"),
        **sum_folds,
    )
    return running_totals.filter(
        "loan_id IS NOT NULL AND total_prior_loans > 0"
    ).selectExpr(
        "loan_id",
        "merchant_guid",
        "total_prior_loans AS prior_loans",
        "nvl(total_prior_nsfs, 0) AS prior_nsfs",
        "last_nsf_date",
        "nvl(total_open_nsfs, 0) AS open_nsfs",
        "nvl(total_open_amount, 0) AS open_amount",
        "cast(nvl(total_prior_balance, 0) AS decimal(28,2)) AS prior_balance",
    )


def _bounce_deltas(events: DataFrame) -> DataFrame:
    """Emit deltas that count and open a bounce the day after it posts and close it on resolution."""
    dated_events = events.filter("posted_date IS NOT NULL").selectExpr(
        "*",
        "greatest(cast(date_add(posted_date, 1) AS timestamp_ntz), counts_from) AS known_from",
    )
    closed_at_expr = (
        "if(resolved_date IS NULL, NULL, greatest(resolved_date, known_from))"
    )
    stack_expr = f"stack(2, known_from, 1, 1, amount, {closed_at_expr}, 0, -1, -amount)"
    deltas_expr = f"{stack_expr} AS (at, prior_nsfs, open_nsfs, open_amount)"
    return dated_events.selectExpr("merchant_guid", "posted_date", deltas_expr).filter(
        "at IS NOT NULL"
    )


def _balance_changes(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``change`` in a loan's effective balance at each version boundary (``at``)."""
    versions = snapshots.withColumn("dpd", effective_dpd()).selectExpr(
        "loan_guid AS loan_id",
        "to_date(dbt_valid_from) AS first_day",
        "to_date(dbt_valid_to) AS last_day",
        "dbt_valid_from",
        "dbt_valid_to",
        "dbt_updated_at",
        "state",
        "dpd",
        "outstanding_balance",
    )
    boundary_expr = (
        f"explode(array(dbt_valid_from, dbt_valid_to + {_ONE_MICROSECOND})) AS at"
    )
    boundaries = versions.selectExpr("loan_id", boundary_expr).dropna().distinct()
    period = (settings.history_start, settings.today)
    valid_versions = interval_join(
        boundaries.withColumn("day", to_date("at")),
        versions.distinct(),
        ["loan_id"],
        "day",
        period,
    ).filter("at BETWEEN dbt_valid_from AND nvl(dbt_valid_to, at)")
    order_by = [*newest_version_first(), "state", "dpd", "outstanding_balance"]
    balances = boundaries.join(
        keep_first(valid_versions, ["loan_id", "at"], order_by),
        ["loan_id", "at"],
        "left",
    ).selectExpr("loan_id", "at", "nvl(outstanding_balance, 0) AS balance")
    return (
        with_folds(balances, ["loan_id"], ["at"], before=fold_previous("balance"))
        .selectExpr("loan_id", "at", "balance - nvl(before, 0) AS change")
        .filter("change <> 0")
    )
