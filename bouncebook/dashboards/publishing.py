"""Daily job that derives plan coverage and the six dashboard datasets from the stored report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from bouncebook.dashboards import weekly
from bouncebook.dashboards.cure_curves import AMOUNT_CURVE, FREQUENCY_CURVE, cure_curve
from bouncebook.plans.uptake import coverage_of_report, plan_uptake_curve
from bouncebook.report.stored import REPORT
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.settings import Settings
from bouncebook.sources.store import TableStore
from bouncebook.sources.views import publish_views


def publish_dashboards(
    store: TableStore, payment_plans: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Derive the seven tables from the stored report and publish each as a view of the same name.

    The caller commits them atomically, so a dashboard never shows a mix of old and new tables.
    """
    report = store.read(REPORT)
    transforms = {
        "weekly_amount_rate": weekly.weekly_amount_rate,
        "weekly_frequency_rate": weekly.weekly_frequency_rate,
        "weekly_balance_exposure": weekly.weekly_balance_exposure,
        "cure_curve_amount": partial(
            cure_curve, controls=AMOUNT_CURVE, today=settings.today
        ),
        "cure_curve_frequency": partial(
            cure_curve, controls=FREQUENCY_CURVE, today=settings.today
        ),
    }

    def write_table(name: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        store.replace(name, transform(report))

    def write_plan_tables() -> None:
        coverage = coverage_of_report(report, payment_plans, settings)
        coverage = store.replace("plan_coverage", coverage)
        store.replace(
            "plan_uptake_curve", plan_uptake_curve(report, coverage, settings=settings)
        )

    tasks = [
        partial(write_table, name, transform) for name, transform in transforms.items()
    ]
    run_concurrently(store.spark, write_plan_tables, *tasks)
    table_names = ["plan_coverage", *transforms, "plan_uptake_curve"]
    tables = {name: store.read(name) for name in table_names}
    publish_views(tables)
    return tables
