"""Declared schemas of the eleven raw tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
TIMESTAMP = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "ledger": _schema(
        money_transfer_id=TEXT,
        loan_guid=TEXT,
        correlation_id=TEXT,
        correlation_guid=TEXT,
        b_transaction_guid=TEXT,
        posted_at=TIMESTAMP,
        debit_amount=MONEY,
        transaction_type=TEXT,
        request_type=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "charges_a": _schema(
        money_transfer_id=TEXT,
        state=TEXT,
        description=TEXT,
        amount=MONEY,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "charges_b": _schema(
        transaction_guid=TEXT,
        loan_guid=TEXT,
        effective_date=DATE,
        effective_amount=MONEY,
        is_nsf_resolved=BOOLEAN,
        description=TEXT,
        created_at=TIMESTAMP,
    ),
    "charge_details_b": _schema(
        nsf_transaction_guid=TEXT,
        resolved_date=TIMESTAMP,
        updated_date=TIMESTAMP,
    ),
    "loan_snapshots": _schema(
        loan_guid=TEXT,
        dbt_valid_from=TIMESTAMP,
        dbt_valid_to=TIMESTAMP,
        dbt_updated_at=TIMESTAMP,
        state=TEXT,
        account_status=TEXT,
        overridden_dpd=INT,
        final_delinquency=INT,
        total_nsfs=INT,
        provision_rate=DOUBLE,
        arrears_balance=MONEY,
        outstanding_balance=MONEY,
        principal_balance=MONEY,
        new_cash=MONEY,
        beacon_score=INT,
        loan_deposited_at=TIMESTAMP,
    ),
    "adjudications": _schema(
        merchant_guid=TEXT,
        created_at=TIMESTAMP,
        target_id=INT,
        offer_context=TEXT,
    ),
    "loans": _schema(
        loan_guid=TEXT,
        merchant_guid=TEXT,
        loan_deposited_at=TIMESTAMP,
        repayment_schedule=TEXT,
        loan_term=DOUBLE,
        principal_amount=MONEY,
    ),
    "loan_risk": _schema(
        loan_guid=TEXT,
        risk_group_combined=INT,
        existing_customer=INT,
    ),
    "merchants": _schema(
        guid=TEXT,
        macro_industry=TEXT,
        addresses=TEXT,
    ),
    "portfolio_snapshots": _schema(
        as_of_date=DATE,
        total_outstanding_balance=MONEY,
    ),
    "payment_plans": _schema(
        guid=TEXT,
        b_guid=TEXT,
        loan_guid=TEXT,
        merchant_guid=TEXT,
        plan_type=TEXT,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
    ),
}

# Arrival timestamp column for each table that has one. These columns are never null.
ARRIVAL_TIME = {
    "ledger": "loaded_at",
    "charges_a": "created_at",
    "charges_b": "created_at",
    "adjudications": "created_at",
}
