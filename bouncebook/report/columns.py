"""The report's 46 columns in output order, grouped by source."""

TRANSACTION_COLUMNS = (
    "loan_id",
    "transaction_id",
    "a_transaction_id",
    "b_transaction_id",
    "amount",
    "posted_date",
    "posted_week",
    "posted_month",
    "posted_year",
    "pymt_type",
    "first_nsf",
    "platform_resolved",
    "resolved_date",
    "time_to_cure",
    "resolved",
    "is_nsf",
    "nsf_source",
)
MERCHANT_COLUMNS = (
    "merchant_guid",
    "loan_deposited_at",
    "repayment_schedule",
    "loan_term_length",
    "loan_amount",
    "risk_group_combined",
    "avg_monthly_sales",
    "industry",
    "province",
    "term_quotient",
    "term_months",
    "term_bucket",
    "client_type",
    "sales_bucket",
    "origination_amount_bucket",
)
LOAN_STATE_COLUMNS = (
    "dpd",
    "account_status",
    "total_nsfs",
    "provision_rate",
    "arrears_balance",
    "outstanding_balance",
    "outstanding_principal",
    "percentage_paid",
    "fico",
    "fico_bucket",
    "balance_bucket",
    "loan_age_days",
    "age_bucket",
)
PORTFOLIO_COLUMNS = ("portfolio_outstanding",)

REPORT_COLUMNS = (
    TRANSACTION_COLUMNS + MERCHANT_COLUMNS + LOAN_STATE_COLUMNS + PORTFOLIO_COLUMNS
)
