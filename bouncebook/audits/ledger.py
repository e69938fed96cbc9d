"""Ledger audits: charge reconciliation, late-arriving data and transaction ID linkage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, when

from bouncebook.functions.dates import midnight, posting_day, week_monday
from bouncebook.functions.ledger import (
    is_collection,
    is_reversal,
    is_posted_on_or_after,
)
from bouncebook.functions.numbers import safe_divide, total
from bouncebook.operators.components import connected_components
from bouncebook.operators.joins import lookup
from bouncebook.operators.sieve import Sieve
from bouncebook.report.events import ledger_reversals
from bouncebook.runtime.scratch import materialize

# Maps each ID type to its ledger column. Keys are listed in sort order.
ID_COLUMNS = {
    "A": "correlation_guid",
    "B": "b_transaction_guid",
    "T": "money_transfer_id",
}


def charge_ledger_reconciliation(
    ledger: DataFrame, charges_a: DataFrame, charges_b: DataFrame, history_start: date
) -> DataFrame:
    """Reconcile charges with reversals, by transfer ID on platform A and transaction ID on B.

    Both sides are unioned and aggregated once, which avoids a join and any resulting fan-out.
    """
    is_recent = col("created_at") > midnight(history_start)
    charges = (
        charges_a.filter(is_recent)
        .selectExpr("'A' AS platform", "money_transfer_id AS match_key", "amount")
        .union(
            charges_b.filter(is_recent).selectExpr(
                "'B'", "transaction_guid", "effective_amount"
            )
        )
        .withColumn("is_charge", lit(True))
    )
    reversals = ledger_reversals(ledger, history_start).selectExpr(
        "if(b_transaction_id IS NULL, 'A', 'B') AS platform",
        "coalesce(b_transaction_id, money_transfer_id) AS match_key",
        "debit_amount AS amount",
        "false AS is_charge",
    )
    is_charge = col("is_charge")
    status = (
        when(isnull("match_key"), "no key")
        .when(col("charge_count") == 0, "no charge")
        .when(col("reversal_count") == 0, "no reversal")
        .when(col("charge_amount") != col("reversal_amount"), "amount differs")
        .otherwise("matched")
    )
    return (
        charges.unionByName(reversals)
        .groupBy("platform", "match_key")
        .agg(
            count_if(is_charge).alias("charge_count"),
            count_if(~is_charge).alias("reversal_count"),
            total("amount", where=is_charge).alias("charge_amount"),
            total("amount", where=~is_charge).alias("reversal_amount"),
        )
        .withColumn("status", status)
    )


def late_arrival_restatement(
    ledger: DataFrame, report_start: date, freshness_hours: int = 24
) -> DataFrame:
    """Measure how much of each week's payments and reversals arrived after the freshness target."""
    is_late = expr(f"loaded_at > posted_at + INTERVAL {freshness_hours:d} HOURS")
    return (
        ledger.filter(is_collection() & is_posted_on_or_after(report_start))
        .groupBy(
            week_monday(posting_day("posted_at")).alias("week_monday"),
            when(is_reversal(), "reversal").otherwise("payment").alias("line_kind"),
        )
        .agg(
            count("*").alias("line_count"),
            F.sum("debit_amount").alias("amount"),
            count_if(is_late).alias("late_count"),
            total("debit_amount", where=is_late).alias("late_amount"),
            safe_divide(
                total("debit_amount", where=is_late), F.sum("debit_amount")
            ).alias("late_share"),
            F.max("loaded_at").alias("complete_at"),
        )
    )


def linked_transaction_ids(ledger: DataFrame) -> DataFrame:
    """Group the transfer, platform A and platform B IDs transitively linked by ledger lines.

    Most ID combinations share no ID with any other and already form a complete group. Only the
    remaining combinations are shuffled by ID.
    """
    id_exprs = [
        f"'{kind}:' || {column} AS {kind}" for kind, column in ID_COLUMNS.items()
    ]
    ids_df = materialize(ledger.select(*ID_COLUMNS.values()).distinct()).selectExpr(
        *id_exprs
    )
    duplicate_filter = Sieve(
        materialize(Sieve.of_repeated(_build_id_links(ids_df), ["id"]).words)
    )
    for kind in ID_COLUMNS:
        ids_df = duplicate_filter.mark(ids_df, [kind], f"{kind}_recurs")
    is_linked = expr(
        " OR ".join(f"{kind} IS NOT NULL AND {kind}_recurs" for kind in ID_COLUMNS)
    )
    isolated = _build_id_links(ids_df.filter(~is_linked)).toDF(
        "id", "group_id", "group_size"
    )
    linked = materialize(ids_df.filter(is_linked).select(*ID_COLUMNS))
    return isolated.unionByName(
        _find_connected_id_groups(_build_id_links(linked))
    ).selectExpr(
        "left(id, 1) AS id_kind",
        "substring(id, 3) AS id_value",
        "group_id",
        "group_size",
    )


def _build_id_links(ids_df: DataFrame) -> DataFrame:
    """Explode each row's non-null IDs, adding the row's minimum ID (``anchor``) and ID count."""
    id_columns_sql = ", ".join(ID_COLUMNS)
    id_count = " + ".join(f"bigint({kind} IS NOT NULL)" for kind in ID_COLUMNS)
    return ids_df.selectExpr(
        f"explode(array({id_columns_sql})) AS id",
        f"coalesce({id_columns_sql}) AS anchor",
        f"{id_count} AS id_count",
    ).filter("id IS NOT NULL")


def _find_connected_id_groups(links: DataFrame) -> DataFrame:
    """Return each ``id`` with the ``group_id`` and ``group_size`` of its connected component.

    Each ID is first mapped to its minimum anchor. Only IDs with multiple anchors create edges
    between anchors, so connected components only has to run on that small graph.
    """
    id_nodes = materialize(
        links.groupBy("id").agg(
            F.min("anchor").alias("node"),
            expr("min(anchor) < max(anchor) AS is_bridge"),
        )
    )
    edges = links.join(id_nodes.filter("is_bridge"), "id").select("node", "anchor")
    members = id_nodes.join(connected_components(edges), "node", "left").selectExpr(
        "id", "coalesce(component, node) AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group_id"])
