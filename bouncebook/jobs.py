"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from bouncebook.audits import queries as audits
from bouncebook.dashboards import queries as dashboards
from bouncebook.dashboards import steps as curve_steps
from bouncebook.delinquency import queries as delinquency
from bouncebook.models import queries as models
from bouncebook.plans import queries as plans
from bouncebook.plans import steps as plan_steps
from bouncebook.portfolio import queries as portfolio
from bouncebook.report import queries as report
from bouncebook.report import steps as report_steps
from bouncebook.sketches import queries as sketches
from bouncebook.sources import maintenance
from bouncebook.streaming import ledger_jobs, loan_state_job, report_jobs


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


# Batch jobs take a SparkSession and a directory of raw tables.
BATCH_JOBS = _collect_public_functions(
    report,
    dashboards,
    plans,
    delinquency,
    portfolio,
    audits,
    sketches,
    models,
    report_steps,
    plan_steps,
    curve_steps,
)

# Streaming jobs take one stream per source table, named ``<table>_feed``, and an output directory.
STREAMING_JOBS = _collect_public_functions(report_jobs, ledger_jobs, loan_state_job)

# Maintenance jobs take a SparkSession and an output directory.
MAINTENANCE_JOBS = _collect_public_functions(maintenance)
