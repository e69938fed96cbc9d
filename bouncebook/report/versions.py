"""Validity date ranges of loan versions, for point-in-time lookups of loan state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_first, desc_nulls_last

from bouncebook.functions.dates import first_midnight_from, posting_day
from bouncebook.functions.loans import effective_dpd


def version_spans(snapshots: DataFrame) -> DataFrame:
    """Add ``loan_id``, ``dpd`` and the date range in which each version is valid.

    Validity is evaluated at midnight and both bounds are inclusive. A version that starts and ends
    between two midnights therefore has an empty range. An open version has a null ``last_day``.
    """
    return snapshots.withColumnRenamed("loan_guid", "loan_id").withColumns(
        {
            "dpd": effective_dpd(),
            "first_day": first_midnight_from(col("dbt_valid_from")),
            "last_day": posting_day("dbt_valid_to"),
        }
    )


def newest_version_first() -> list[Column]:
    """Return the precedence order for overlapping versions. A null update time sorts as latest."""
    return [desc_nulls_first("dbt_updated_at"), desc_nulls_last("dbt_valid_from")]
