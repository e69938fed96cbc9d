"""Loan attributes fixed at origination: terms, risk rating, merchant and merchant sales.

These depend only on the loan, so they are computed once per loan rather than per transaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from bouncebook.functions.bands import bands
from bouncebook.functions.documents import legal_province, monthly_sales
from bouncebook.functions.loans import client_type, instalments_per_month
from bouncebook.functions.numbers import safe_cast, safe_divide
from bouncebook.operators.asof import asof_join
from bouncebook.operators.joins import fan_out_join, lookup, lookup_with_duplicates
from bouncebook.operators.ranking import keep_first
from bouncebook.report.columns import MERCHANT_COLUMNS
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources

SALES_COLUMNS = ("adjudication_date", "avg_monthly_sales", "sales_bucket")


def term_in_months(loans: DataFrame) -> DataFrame:
    """Add the integer instalment count, instalments per month and resulting term in months."""
    return loans.withColumns(
        {
            "loan_term_length": safe_cast("loan_term", "int"),
            "term_quotient": instalments_per_month("repayment_schedule"),
        }
    ).withColumn("term_months", safe_divide("loan_term_length", "term_quotient"))


def loan_terms(loans: DataFrame) -> DataFrame:
    """Return each loan's merchant, funding time, term and amount, with term and amount buckets."""
    return (
        term_in_months(loans)
        .selectExpr(
            "loan_guid AS loan_id",
            "merchant_guid",
            "loan_deposited_at",
            "repayment_schedule",
            "loan_term_length",
            "principal_amount AS loan_amount",
            "term_quotient",
            "term_months",
        )
        .withColumns(bands("term_bucket", "origination_amount_bucket"))
    )


def merchant_sales(adjudications: DataFrame, target_id: int) -> DataFrame:
    """Return monthly sales per credit decision, taking the maximum across simultaneous offers."""
    return (
        adjudications.filter(col("target_id") == target_id)
        .groupBy("merchant_guid", col("created_at").alias("adjudication_date"))
        .agg(F.max(monthly_sales("offer_context")).alias("avg_monthly_sales"))
    )


def sales_asof_funding(loans: DataFrame, sales: DataFrame) -> DataFrame:
    """Join each loan to its merchant's latest assessment before funding, even if sales are null."""
    with_sales = asof_join(
        loans, sales, "merchant_guid", "loan_deposited_at", "adjudication_date"
    )
    return with_sales.withColumns(bands("sales_bucket"))


def with_merchant(loans: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the industry and province of each loan's merchant."""
    profiles = merchants.select(
        col("guid").alias("merchant_guid"),
        col("macro_industry").alias("industry"),
        legal_province("addresses").alias("province"),
    )
    return loans.join(profiles, "merchant_guid", "left")


def funded_loans(sources: Sources, settings: Settings) -> DataFrame:
    """Build one row per loan from the raw tables, with its terms, merchant and sales at funding."""
    sales = merchant_sales(sources["adjudications"], settings.sales_target_id)
    with_sales = sales_asof_funding(loan_terms(sources["loans"]), sales)
    return with_merchant(with_sales, sources["merchants"])


def loan_facts(sources: Sources, settings: Settings) -> DataFrame:
    """Expand ``funded_loans`` to one row per risk rating, keeping loans only in ``loan_risk``."""
    ratings = sources["loan_risk"].select(
        col("loan_guid").alias("loan_id"),
        safe_cast("risk_group_combined", "string").alias("risk_group_combined"),
        "existing_customer",
    )
    rated_loan_ids = ratings.select("loan_id").distinct()
    all_loans = funded_loans(sources, settings).join(rated_loan_ids, "loan_id", "full")
    return lookup_with_duplicates(all_loans, ratings, ["loan_id"])


def dimension_lookup(
    transactions: DataFrame, facts: DataFrame, crowded: DataFrame | None
) -> DataFrame:
    """Join transactions to ``loan_facts``. A loan with multiple ratings yields one row per rating.

    ``crowded`` holds the skewed loan ids in ``facts``, as returned by ``find_skewed_keys``.
    """
    return (
        fan_out_join(transactions, facts, "loan_id", crowded)
        .withColumn("client_type", client_type("existing_customer"))
        .drop("existing_customer")
    )


def merchant_attributes(joined: DataFrame) -> DataFrame:
    """Return the merchant columns for each ``dimension_lookup`` row that has a transaction id.

    Rows with the same id keep their own loan facts, but all use the most recently assessed sales.
    """
    rows_with_id = joined.filter("transaction_id IS NOT NULL")
    order_by = [
        desc_nulls_last("adjudication_date"),
        desc_nulls_last("avg_monthly_sales"),
    ]
    latest_sales = keep_first(rows_with_id, ["transaction_id"], order_by)
    return lookup(
        rows_with_id.drop(*SALES_COLUMNS),
        latest_sales.select("transaction_id", *SALES_COLUMNS),
        ["transaction_id"],
    ).select("transaction_id", *MERCHANT_COLUMNS)
