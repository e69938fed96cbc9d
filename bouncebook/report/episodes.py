"""Flag NSF events that start a delinquency episode and apply platform precedence per loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from bouncebook.operators.intervals import interval_join
from bouncebook.operators.ordered import (
    Fold,
    fold_max,
    fold_min,
    fold_previous,
    with_folds,
)
from bouncebook.report.events import EVENT_COLUMNS, collect_events
from bouncebook.report.versions import version_spans
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources

FLAGGED_COLUMNS = (*EVENT_COLUMNS[:-1], "is_first_nsf", "nsf_source")

# Sort order for a loan's events. The ids only break ties within a day.
EVENT_ORDER = ("posted_date", "nsf_source", "b_transaction_id", "a_transaction_id")

# States that indicate a loan is already distressed.
DISTRESSED_STATES = (
    "writtenoff",
    "readyforsettlement",
    "readyforwriteoff",
    "settled",
    "suspended",
)

_VERSION_COLUMNS = ("dbt_valid_from", "state", "dpd")


def closed_interval_join(
    events: DataFrame, snapshots: DataFrame, settings: Settings
) -> DataFrame:
    """Left join each event to every closed version of its loan that was valid on the posting date.

    Open-ended versions never match. Unmatched events are kept with null version columns.
    """
    closed_versions = version_spans(snapshots.filter("dbt_valid_to IS NOT NULL"))
    spans = closed_versions.select(
        "loan_id", "first_day", "last_day", *_VERSION_COLUMNS
    )
    period = (settings.history_start, settings.today)
    return interval_join(
        events, spans, ["loan_id"], "posted_date", period, "left", few_rows=True
    )


def previous_resolution() -> Fold:
    """Return a fold for the resolution date of the loan's previous NSF, ignoring older ones."""
    return fold_previous("resolved_date")


def earliest_nsf_date() -> Fold:
    """Return a fold for the date of the earliest NSF in the loan's full history."""
    return fold_min("posted_date").over_whole_key()


def _episode_rules(settings: Settings) -> list[tuple[Column, bool]]:
    """Return ``(condition, starts_episode)`` pairs in priority order. The first match applies."""
    prev_resolved_date = col("prev_resolved_date")
    posted_date = col("posted_date")
    return [
        (posted_date == col("earliest_nsf_date"), True),
        (prev_resolved_date.isNull(), False),
        (prev_resolved_date >= posted_date, False),
        (col("state").isin(*DISTRESSED_STATES), False),
        (col("dpd") > settings.max_first_nsf_dpd, False),
        (lit(True), True),
    ]


def flag_first_nsf(
    events: DataFrame, snapshots: DataFrame, settings: Settings
) -> DataFrame:
    """Flag events that start an episode, retaining the rule inputs and the matched rule number.

    A loan's earliest NSFs always start one. A later NSF does only if the previous NSF was already
    resolved and the loan is in good standing. Events with a null loan id are treated as one loan.
    """
    with_history = with_folds(
        closed_interval_join(events, snapshots, settings),
        ["loan_id"],
        [*EVENT_ORDER, *_VERSION_COLUMNS],
        prev_resolved_date=previous_resolution(),
        earliest_nsf_date=earliest_nsf_date(),
        loan_has_b_id=fold_max(isnotnull("b_transaction_id")).over_whole_key(),
    )
    rules = dict(enumerate(_episode_rules(settings), start=1))
    matched_rule = coalesce(
        *[when(cond, number) for number, (cond, _) in rules.items()]
    )
    start_rules = [
        number for number, (_, starts_episode) in rules.items() if starts_episode
    ]
    return with_history.withColumn("rule_number", matched_rule).withColumn(
        "is_first_nsf", col("rule_number").isin(start_rules)
    )


def is_superseded() -> Column:
    """Check whether a ``flag_first_nsf`` row has no platform B id although its loan has one."""
    return expr("loan_has_b_id AND b_transaction_id IS NULL")


def apply_platform_precedence(flagged: DataFrame) -> DataFrame:
    """Drop events without a platform B id if another event of the same loan has one.

    Flags are computed before this filter, so a loan may be left without a first NSF.
    """
    return flagged.filter(~is_superseded()).select(*FLAGGED_COLUMNS)


def judged_events(sources: Sources, settings: Settings) -> DataFrame:
    """Build events from the raw tables and apply ``flag_first_nsf``."""
    return flag_first_nsf(
        collect_events(sources, settings), sources["loan_snapshots"], settings
    )


def flagged_events(sources: Sources, settings: Settings) -> DataFrame:
    """Build events with episode flags from the raw tables and apply platform precedence."""
    return apply_platform_precedence(judged_events(sources, settings))
