"""Monthly roll-forward of the loss provision."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    lag,
    last_day,
    lead,
    lit,
)

from bouncebook.functions.numbers import total
from bouncebook.portfolio.book import WRITTEN_OFF, is_live


def provision(balance: Column, rate: Column) -> Column:
    """Multiply a balance by its provision rate, rounded to the cent; 0 if either is unknown."""
    return coalesce(
        (balance * rate.try_cast("decimal(12,8)")).cast("decimal(22,2)"), lit(0)
    )


def provision_roll_forward(book: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Compute each month's opening provision, movements and closing provision.

    Only live loans carry a provision. Movements cover new loans, write-offs and releases on other
    exits. For loans that remain live, the change is split into a balance effect and a rate effect.
    The movements reconcile to the cent.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month_end")
    balance = col("outstanding_balance")
    rate = col("provision_rate")
    next_month_end = last_day(date_add("month_end", 1))
    has_next = lead("month_end").over(loan_window) == next_month_end
    has_previous = lag(next_month_end).over(loan_window) == col("month_end")
    loan_months = book.withColumns(
        {
            "next_month_end": next_month_end,
            "was_live": has_previous & lag(is_live()).over(loan_window),
            "stays": has_next & lead(is_live()).over(loan_window),
            "is_lost": has_next & (lead("stage").over(loan_window) == WRITTEN_OFF),
            "held": provision(balance, rate),
            "at_next_balance": provision(lead(balance).over(loan_window), rate),
            "held_next": lead(provision(balance, rate)).over(loan_window),
        }
    ).fillna(False)
    # Each row produces a closing entry for its own month and an opening entry for the next.
    entries = loan_months.filter(is_live()).selectExpr(
        "* EXCEPT (month_end)",
        "stack(2, month_end, false, next_month_end, true) AS (month_end, opens)",
    )
    movements = {
        "opening": ("held", "opens"),
        "new_loans": ("held", "NOT opens AND NOT was_live"),
        "balance_change": ("at_next_balance - held", "opens AND stays"),
        "rate_change": ("held_next - at_next_balance", "opens AND stays"),
        "written_off": ("-held", "opens AND is_lost"),
        "released": ("-held", "opens AND NOT stays AND NOT is_lost"),
        "closing": ("held", "NOT opens"),
    }
    aggregations = [
        total(expr(amount), where=expr(condition)).cast("decimal(38,2)").alias(name)
        for name, (amount, condition) in movements.items()
    ]
    has_opening = col("month_end").isin(list(month_ends[1:]))
    return entries.filter(has_opening).groupBy("month_end").agg(*aggregations)
