"""Synthetic raw tables for tests. No row describes a real loan or merchant."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bouncebook.plans.plan_types import PLAN_CATEGORIES
from bouncebook.sources.schemas import SCHEMAS


def _coerce_value(value: object, kind: DataType) -> object:
    """Coerce a value to its column type, so tests can use date strings and plain numbers."""
    if value is not None and isinstance(kind, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(kind, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(kind, DateType):
        return date.fromisoformat(value)
    return value


def _make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    typed_rows = [
        {name: _coerce_value(row[name], schema[name].dataType) for name in row}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_raw_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Omitted columns are null."""
    return _make_arrow_table(SCHEMAS[table_name], rows)


def make_raw_df(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_raw_table(table_name, rows), SCHEMAS[table_name])


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        _make_arrow_table(schema, [dict(zip(schema.names, r)) for r in rows]), schema
    )


def write_sources(source_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every raw table to ``source_dir`` as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_raw_table(table_name, tables.get(table_name, [])),
            source_dir / f"{table_name}.parquet",
        )
    return str(source_dir)


def make_ledger_line(
    kind: str, posted_at: str | None, amount: float | None, **columns: object
) -> dict:
    """Build a ledger line for a scheduled instalment on loan L1, with ``columns`` as overrides."""
    return {
        "transaction_type": kind,
        "request_type": "normal_payments",
        "posted_at": posted_at,
        "debit_amount": amount,
        "loan_guid": "L1",
        "loaded_at": posted_at or "2024-01-01",
        **columns,
    }


def make_raw_df_from_tuples(
    spark: SparkSession, table_name: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a raw table DataFrame from tuples matching the space-separated ``columns``."""
    return make_raw_df(
        spark, table_name, *[dict(zip(columns.split(), row)) for row in rows]
    )


def make_nsf_events(
    spark: SparkSession, rows: Iterable[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build platform B NSF events with an amount of 100 and sequential IDs starting at b0.

    Each row holds the loan ID, posting date and resolution time, then any ``extra_columns``.
    """
    columns = "b_transaction_id string, loan_id string, posted_date date, resolved_date timestamp_ntz"
    rows_with_ids = [(f"b{index}", *row) for index, row in enumerate(rows)]
    return make_df(
        spark, columns + (extra_columns and f", {extra_columns}"), rows_with_ids
    ).selectExpr(
        "*",
        "'B' AS nsf_source",
        "string(NULL) AS a_transaction_id",
        "cast(100 AS decimal(28,2)) AS amount",
        "resolved_date IS NOT NULL AS platform_resolved",
    )


class EdgeCaseLoanBook:
    """Random loan book generator with a high rate of edge cases.

    Keys come from small pools, so they collide across loans and platforms. The data is skewed
    towards one hot loan, transfer and merchant. Timestamps cluster around cut-off dates, year
    boundaries and midnight. Nullable columns contain nulls, and some rows are duplicated.
    """

    BUSY_DAYS = (
        date(2023, 1, 1),
        date(2024, 1, 1),
        date(2024, 3, 1),
        date(2024, 12, 30),
        date(2025, 3, 1),
        date(2025, 7, 1),
        date(2025, 12, 31),
        date(2026, 1, 30),
        date(2026, 3, 1),
    )
    SALES = (
        "49999.5",
        "-2.5",
        '"100000.49"',
        '"n/a"',
        "null",
        "true",
        "2e5",
        "1e30",
        "1000000",
    )
    PROVINCES = (
        '[{"province": "ON"}]',
        '[{"province": "QC"}, {}]',
        '[{"province": null}]',
        "[]",
    )
    STATES = ("active",) * 6 + (
        "closed",
        "writtenoff",
        "settled",
        "suspended",
        "Suspended",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        row_counts = {
            "ledger": 3000,
            "charges_a": 500,
            "charges_b": 500,
            "charge_details_b": 600,
            "loan_snapshots": 500,
            "adjudications": 300,
            "loan_risk": 60,
            "portfolio_snapshots": 90,
            "payment_plans": 900,
        }
        tables = {}
        for table_name, row_count in row_counts.items():
            rows = [getattr(self, table_name)() for _ in range(row_count)]
            tables[table_name] = rows + self.random.choices(rows, k=row_count // 10)
        tables["loans"] = [self.loan(f"L{index}") for index in range(70)]
        tables["merchants"] = [self.merchant(f"M{index}") for index in range(16)]
        return tables

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else value

    def key(self, prefix: str, cardinality: int, hot: float = 0.0) -> str:
        index = 0 if self.random.random() < hot else self.random.randrange(cardinality)
        return f"{prefix}{index}"

    def day(self) -> date:
        if self.random.random() < 0.005:
            return self.pick(date(1969, 12, 31), date(2099, 6, 1))
        max_offset = self.pick(1, 5, 40)
        return self.pick(*self.BUSY_DAYS) + timedelta(
            days=self.random.randint(-max_offset, max_offset)
        )

    def instant(self) -> datetime:
        time_of_day = self.pick(time.min, time.min, time(9, 30), time(17, 0), time.max)
        return datetime.combine(self.day(), time_of_day)

    def after(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(
            days=self.pick(-2, 0, 0, 1, 1, 3, 7, 14, 15, 30, 70)
        )

    def money(self):
        return self.maybe(
            self.pick(0, -5, 0.01, 80, 80, 120.5, 9999.99, 10000, 25000, 100000)
        )

    def ledger(self) -> dict:
        posted_at = self.instant()
        transaction_types = ("Principal Paid", "Interest Paid", "Reversal") * 4 + (
            "reversal",
            "Return Fee",
        )
        return {
            "money_transfer_id": self.maybe(self.key("T", 900, hot=0.02)),
            "loan_guid": self.maybe(self.key("L", 80, hot=0.3), 0.15),
            "correlation_id": self.maybe(self.key("L", 80), 0.4),
            "correlation_guid": self.maybe(
                self.key(self.pick("x", "É", "Z"), 700), 0.3
            ),
            "b_transaction_guid": self.maybe(self.key("x", 900), 0.8),
            "posted_at": self.maybe(posted_at, 0.02),
            "debit_amount": self.money(),
            "transaction_type": self.maybe(self.pick(*transaction_types), 0.02),
            "request_type": self.maybe(
                self.pick(*["normal_payments"] * 15, "fees"), 0.02
            ),
            "loaded_at": self.after(posted_at),
        }

    def charges_a(self) -> dict:
        return {
            "money_transfer_id": self.maybe(self.key("T", 900, hot=0.3)),
            "state": self.maybe(
                self.pick("RESOLVED", "RESOLVED", "RESOLVED", "resolved", "OPEN")
            ),
            "description": self.maybe(
                self.pick("", "too low", "refusé", 'see\t"note"\n')
            ),
            "amount": self.money(),
            "created_at": self.instant(),
            "updated_at": self.maybe(self.instant()),
        }

    def charges_b(self) -> dict:
        return {
            "transaction_guid": self.key("x", 400),
            "loan_guid": self.maybe(self.key("L", 50, hot=0.3)),
            "effective_date": self.maybe(self.day()),
            "effective_amount": self.money(),
            "is_nsf_resolved": self.maybe(self.pick(True, True, True, False)),
            "description": self.maybe(self.pick("", "too low", "closed (trace 1)")),
            "created_at": self.instant(),
        }

    def charge_details_b(self) -> dict:
        return {
            "nsf_transaction_guid": self.maybe(self.key("x", 400, hot=0.1)),
            "resolved_date": self.maybe(self.instant(), 0.4),
            "updated_date": self.maybe(self.instant()),
        }

    def loan_snapshots(self) -> dict:
        valid_from = self.instant()
        valid_to = (
            datetime(9999, 12, 31)
            if self.random.random() < 0.005
            else self.after(valid_from)
        )
        return {
            "loan_guid": self.key("L", 75, hot=0.15),
            "dbt_valid_from": valid_from,
            "dbt_valid_to": self.maybe(valid_to, 0.2),
            "dbt_updated_at": self.maybe(
                self.pick(valid_from, valid_from, datetime(2025, 1, 1))
            ),
            "state": self.maybe(self.pick(*self.STATES)),
            "account_status": self.maybe(self.pick("Current", "Past Due")),
            "overridden_dpd": self.maybe(self.pick(0, 2, 3), 0.8),
            "final_delinquency": self.maybe(
                self.pick(-1, 0, 0, 2, 3, 30, 31, 60, 61, 90, 91)
            ),
            "total_nsfs": self.maybe(self.pick(0, 1, 7)),
            "provision_rate": self.maybe(self.pick(0.02, 0.5)),
            "arrears_balance": self.money(),
            "outstanding_balance": self.money(),
            "principal_balance": self.money(),
            "new_cash": self.money(),
            "beacon_score": self.maybe(self.pick(0, 599, 600, 650, 749, 750)),
            "loan_deposited_at": self.maybe(self.instant()),
        }

    def adjudications(self) -> dict:
        offer_json = f'{{"merchant.average_monthly_sales": {self.pick(*self.SALES)}, "ceiling": 1}}'
        return {
            "merchant_guid": self.maybe(self.key("M", 20, hot=0.3)),
            "created_at": self.instant(),
            "target_id": self.maybe(self.pick(5, 5, 5, 4)),
            # Deliberately truncate some values to produce malformed JSON.
            "offer_context": self.maybe(self.pick(*[offer_json] * 9, offer_json[:-3])),
        }

    def loan(self, guid: str) -> dict:
        return {
            "loan_guid": guid,
            "merchant_guid": self.maybe(self.key("M", 20, hot=0.3)),
            "loan_deposited_at": self.maybe(self.instant()),
            "repayment_schedule": self.maybe(
                self.pick("daily", "weekly", "bi-weekly", "Weekly")
            ),
            "loan_term": self.maybe(
                self.pick(-2.5, 25.5, 26.0, 38.5, 52.0, 365.0, 3e9)
            ),
            "principal_amount": self.money(),
        }

    def loan_risk(self) -> dict:
        return {
            "loan_guid": self.key("L", 80),
            "risk_group_combined": self.maybe(self.pick(1, 3, 6)),
            "existing_customer": self.maybe(self.pick(0, 1, 2)),
        }

    def merchant(self, guid: str) -> dict:
        addresses_json = f'{{"legal_business_address": {self.pick(*self.PROVINCES)}}}'
        return {
            "guid": guid,
            "macro_industry": self.maybe(self.pick("Retail", "retail ", "Hôtellerie")),
            # Deliberately truncate some values to produce malformed JSON.
            "addresses": self.maybe(
                self.pick(*[addresses_json] * 6, addresses_json[:-1])
            ),
        }

    def portfolio_snapshots(self) -> dict:
        return {"as_of_date": self.day(), "total_outstanding_balance": self.money()}

    def payment_plans(self) -> dict:
        plan_types = [
            plan_type
            for category_types in PLAN_CATEGORIES.values()
            for plan_type in category_types
        ]
        start_date = self.instant()
        return {
            "guid": self.maybe(self.key("P", 900), 0.4),
            "b_guid": self.maybe(self.key("P", 900), 0.3),
            "loan_guid": self.maybe(self.key("L", 80, hot=0.1)),
            "merchant_guid": self.maybe(self.key("M", 20)),
            "plan_type": self.maybe(self.pick(*plan_types, "deferred", "Deferred")),
            "start_date": self.maybe(start_date),
            "end_date": self.maybe(self.after(start_date), 0.03),
        }
