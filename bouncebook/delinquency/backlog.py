"""Unresolved bounces: the daily backlog and the current collections worklist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from bouncebook.functions.dates import days_between, posting_day
from bouncebook.functions.numbers import total
from bouncebook.portfolio.book import is_live, loan_book
from bouncebook.report.events import EVENT_KEY
from bouncebook.settings import Settings


def open_nsf_backlog(events: DataFrame, settings: Settings) -> DataFrame:
    """Count new, open and overdue bounces by platform for each day of the reporting period.

    Each bounce emits +1/-1 deltas as it enters and leaves a status, and the backlog is their
    running sum. This avoids exploding a bounce into one row for every day it stays open.
    """
    posted_date = col("posted_date")
    resolved_date = posting_day("resolved_date")
    status_intervals = {
        "new": (posted_date, date_add(posted_date, 1)),
        "open": (posted_date, resolved_date),
        "overdue": (
            date_add(posted_date, settings.cure_threshold_days + 1),
            resolved_date,
        ),
    }

    def build_delta(status: str, day: Column, sign: int) -> Column:
        return struct(
            lit(status).alias("stock"), day.alias("day"), lit(sign).alias("sign")
        )

    deltas = []
    for status, (start, end) in status_intervals.items():
        # Clamp the end to the start so the deltas cancel out if the status was never reached.
        end = when(end.isNotNull(), greatest(start, end))
        deltas += [build_delta(status, start, 1), build_delta(status, end, -1)]

    def sum_deltas(status: str, delta: Column | str = "sign") -> Column:
        return total(delta, where=col("stock") == status)

    measures = {
        "new_count": sum_deltas("new"),
        "open_count": sum_deltas("open"),
        "open_amount": sum_deltas("open", expr("if(sign > 0, amount, -amount)")),
        "overdue_count": sum_deltas("overdue"),
    }
    date_spine = events.sparkSession.range(
        (settings.today - settings.report_start).days
    ).select(
        date_add(lit(settings.report_start), col("id").cast("int")).alias("day"),
        explode(lit(["A", "B"])).alias("nsf_source"),
    )
    running_window = Window.partitionBy("nsf_source").orderBy("backlog_date")
    return (
        events.filter(posted_date.isNotNull())
        .select("nsf_source", "amount", inline(array(*deltas)))
        .unionByName(date_spine, allowMissingColumns=True)
        .filter(col("day") <= settings.last_day)
        .groupBy(col("day").alias("backlog_date"), "nsf_source")
        .agg(*[value.alias(name) for name, value in measures.items()])
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .filter(col("backlog_date") >= settings.report_start)
    )


def collections_worklist(
    flagged_events: DataFrame,
    snapshots: DataFrame,
    payment_plans: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return loans with unresolved bounces, excluding those ended or on an active payment plan."""
    today = lit(settings.today)
    open_bounces = (
        flagged_events.filter("loan_id IS NOT NULL AND platform_resolved IS NOT TRUE")
        .filter(col("posted_date") < today)
        .select("loan_id", *EVENT_KEY, "posted_date", "amount")
        .distinct()
        .groupBy("loan_id")
        .agg(
            count("*").alias("open_count"),
            total("amount").alias("open_amount"),
            days_between(F.min("posted_date"), today).alias("oldest_days"),
        )
    )
    is_plan_active = today.between(
        posting_day("start_date"), coalesce(posting_day("end_date"), today)
    )
    loans_on_plan = (
        payment_plans.filter(is_plan_active)
        .selectExpr("loan_guid AS loan_id")
        .distinct()
    )
    book = loan_book(snapshots, [settings.last_day], "day")
    return (
        open_bounces.join(loans_on_plan, "loan_id", "left_anti")
        .join(book.select("loan_id", "stage", "outstanding_balance"), "loan_id", "left")
        .filter(isnull("stage") | is_live())
    )
