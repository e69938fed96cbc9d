"""Report assembly: enrich transactions with loan state, origination facts and portfolio balance.

Attributes are defined per transaction id, not per row. Nearly every id is unique, and those rows
use their lookup results directly. Only the few rows with duplicate ids are regrouped by id, which
avoids shuffling the job's widest table once per group of attributes.

Most rows are payments, with at most one per loan per day. They are shuffled once, by loan and while
still narrow, and all attribute joins reuse that partitioning. Bounces can be skewed by loan, so
they use joins whose skewed partitions Spark can split.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from bouncebook.operators.intervals import SpanIndex
from bouncebook.operators.joins import find_skewed_keys, fan_out_join
from bouncebook.operators.sieve import Sieve, bloom_filter
from bouncebook.report.columns import REPORT_COLUMNS, TRANSACTION_COLUMNS
from bouncebook.report.loan_state import (
    index_versions,
    loan_state_attributes,
    point_in_time_join,
    with_state_bands,
)
from bouncebook.report.origination import (
    dimension_lookup,
    loan_facts,
    merchant_attributes,
)
from bouncebook.report.portfolio_balance import (
    portfolio_attributes,
    portfolio_calendar,
    portfolio_range_join,
)
from bouncebook.report.shared_ids import deduplicate_by_id, find_duplicate_ids
from bouncebook.report.transactions import enriched_transactions
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources


def build_report(
    sources: Sources, settings: Settings = DEFAULTS, dedupe_transactions: bool = False
) -> DataFrame:
    """Build the report DataFrame from the raw tables without storing it.

    ``dedupe_transactions`` deduplicates transactions by id first, which prevents join fan-out.
    """
    transactions, facts = run_concurrently(
        sources["ledger"].sparkSession,
        lambda: materialize(enriched_transactions(sources, settings)),
        lambda: materialize(loan_facts(sources, settings)),
    )
    if dedupe_transactions:
        without_id = transactions.filter("transaction_id IS NULL")
        transactions = materialize(
            deduplicate_by_id(transactions).unionByName(without_id)
        )
    versions = index_versions(
        sources["loan_snapshots"], transactions, settings
    ).materialized()
    return assemble_report(
        transactions, versions, facts, sources["portfolio_snapshots"], settings
    )


def assemble_report(
    transactions: DataFrame,
    versions: SpanIndex,
    facts: DataFrame,
    portfolio: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the report rows for ``transactions``, which must contain all rows for each of its ids.

    The transactions, ``index_versions`` and ``loan_facts`` are read more than once, so pass them in
    stored or materialized. Rows with a null id get no attributes.
    """
    calendar = portfolio_calendar(portfolio, settings.portfolio_window_days)
    with_id = transactions.filter("transaction_id IS NOT NULL")
    # Hash collisions cause unnecessary regrouping, but each id still gets its own attributes.
    id_hash = xxhash64("transaction_id")
    duplicate_hashes, skewed_keys = run_concurrently(
        transactions.sparkSession,
        lambda: materialize(
            find_duplicate_ids(with_id.select(id_hash.alias("transaction_id")))
        ),
        lambda: find_skewed_keys(facts, "loan_id"),
    )

    def join_snapshots(df: DataFrame, daily: bool = False) -> DataFrame:
        index = versions if daily else versions.near(df, "posted_date")
        return portfolio_range_join(point_in_time_join(df, index, daily), calendar)

    def add_row_attributes(enriched: DataFrame, facts: DataFrame) -> DataFrame:
        return with_state_bands(dimension_lookup(enriched, facts, skewed_keys)).select(
            *REPORT_COLUMNS
        )

    # The Bloom filter can be broadcast for any number of duplicates, so no join by id shuffles all
    # payments.
    duplicate_hashes = duplicate_hashes.selectExpr(
        "transaction_id AS _id_hash", "true AS _shared"
    )
    hashed = with_id.withColumn("_id_hash", id_hash)
    flagged = Sieve.of(duplicate_hashes, ["_id_hash"]).mark(
        hashed, ["_id_hash"], "_suspect"
    )
    payments = join_snapshots(flagged.filter("NOT is_nsf AND NOT _suspect"), daily=True)
    remaining = materialize(
        join_snapshots(flagged.filter("is_nsf OR _suspect").drop("_id_hash"))
    )
    possible_duplicates = remaining.filter("_suspect").join(
        duplicate_hashes, id_hash == col("_id_hash"), "left"
    )
    possible_duplicates = materialize(possible_duplicates.drop("_id_hash"))
    unique_rows = remaining.filter("NOT _suspect").union(
        possible_duplicates.filter("_shared IS NULL").drop("_shared")
    )
    filtered_facts = bloom_filter(facts, remaining, ["loan_id"])
    join_facts = partial(
        dimension_lookup,
        facts=bloom_filter(facts, possible_duplicates, ["loan_id"]),
        crowded=skewed_keys,
    )
    remaining_report = (
        add_row_attributes(unique_rows, filtered_facts)
        .unionByName(
            attach_attributes(possible_duplicates.filter("_shared"), join_facts)
        )
        .unionByName(
            transactions.filter("transaction_id IS NULL"), allowMissingColumns=True
        )
    )
    # Rebalance these few rows to avoid writing one small file per task and month.
    rebalanced = remaining_report.hint(
        "rebalance", "is_nsf", "posted_year", "posted_month"
    )
    # A sort-merge join clusters payments by loan, so their attributes compress well.
    return add_row_attributes(payments.hint("merge"), facts).unionByName(rebalanced)


def attach_attributes(
    enriched: DataFrame, join_facts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each transaction to the attributes derived from all ``enriched`` rows with its id.

    Loan state and portfolio balance are per id. Merchant attributes are per row, so k rows with the
    same id fan out to k * k rows; use ``deduplicate_report`` to get one row per id instead.
    """
    id_attributes = loan_state_attributes(enriched).join(
        portfolio_attributes(enriched), "transaction_id"
    )
    loans = join_facts(enriched.select("transaction_id", "loan_id"))
    attributes = merchant_attributes(loans).join(id_attributes, "transaction_id")
    transactions = enriched.select(*TRANSACTION_COLUMNS)
    skewed_keys = find_skewed_keys(enriched, "transaction_id")
    return fan_out_join(transactions, attributes, "transaction_id", skewed_keys).select(
        *REPORT_COLUMNS
    )
