"""Maintain the latest state of each loan from the loan version feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first

from bouncebook.functions.loans import effective_dpd
from bouncebook.operators.joins import semi_join
from bouncebook.operators.ranking import keep_first
from bouncebook.runtime.scratch import materialize
from bouncebook.sources.store import TableStore
from bouncebook.streaming.feeds import drain

CURRENT_LOAN_STATE = "current_loan_state"

_STATE_COLUMNS = (
    "state",
    "account_status",
    "dpd",
    "arrears_balance",
    "outstanding_balance",
)


def maintain_loan_state(version_feed: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each loan's latest version by ``dbt_valid_from``, regardless of arrival order."""
    order_by = [
        desc("dbt_valid_from"),
        desc_nulls_first("dbt_updated_at"),
        *_STATE_COLUMNS,
    ]

    def apply_batch(store: TableStore, batch: DataFrame) -> None:
        latest = keep_first(batch, ["loan_id"], order_by)
        if CURRENT_LOAN_STATE not in store:
            store.replace(CURRENT_LOAN_STATE, latest)
            return
        existing = materialize(
            semi_join(store.read(CURRENT_LOAN_STATE), batch, ["loan_id"])
        )
        merged = keep_first(latest.unionByName(existing), ["loan_id"], order_by)
        store.upsert(CURRENT_LOAN_STATE, merged, ["loan_id"], existing)

    versions = version_feed.withColumn("dpd", effective_dpd()).selectExpr(
        "loan_guid AS loan_id", "dbt_valid_from", "dbt_updated_at", *_STATE_COLUMNS
    )
    return (
        drain(versions, output_dir, apply_batch)
        .read(CURRENT_LOAN_STATE)
        .drop("dbt_updated_at")
    )
