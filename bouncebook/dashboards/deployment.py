"""Build the report from catalog tables and expose it through persistent, up-to-date views."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bouncebook.dashboards.cure_curves import AMOUNT_CURVE, CureCurveConfig, cure_curve
from bouncebook.plans.attribution import attributed_plans, first_nsfs
from bouncebook.plans.queries import ATTRIBUTION_VIEW, COVERAGE_VIEW
from bouncebook.plans.uptake import plan_coverage
from bouncebook.report import stored
from bouncebook.report.incremental import merge_arrivals, update_report
from bouncebook.report.source_changes import capture_changes
from bouncebook.runtime.scratch import scratch_scope
from bouncebook.settings import DEFAULTS, Settings
from bouncebook.sources.reader import Sources
from bouncebook.sources.store import TableStore
from bouncebook.streaming.feeds import drain


@dataclass(frozen=True)
class Deployment:
    """Publishes the report and its stages as six views in a catalog database.

    The views are ``nsf_events``, ``first_nsf_events``, ``loan_transactions``, ``report``,
    ``plan_attribution`` and ``plan_coverage``. Each build, merge and micro-batch becomes visible
    in all of them on commit. They only select from stored tables, so reads have no side effects.

    Attributes:
        source_tables: Qualified catalog name for each of the eleven raw tables.
        database: Existing database in which to create the views.
        output_dir: Directory containing the stored tables.
    """

    spark: SparkSession
    source_tables: Mapping[str, str]
    database: str
    output_dir: str
    settings: Settings = DEFAULTS

    def build(self) -> None:
        """Run a full rebuild from the raw tables and create or replace the views."""
        store = TableStore(self.spark, self.output_dir)
        stored.register_stage_views(store, self.database, self.settings)
        stored.register_table_views(
            store, self.database, [ATTRIBUTION_VIEW, COVERAGE_VIEW]
        )
        with scratch_scope(self.spark):
            stored.rebuild_batch_report(
                store, self._sources(), self.settings, "the catalog"
            )
            self._store_plan_tables(store)
        store.commit()

    def merge(self, batch_id: str, new_lines: DataFrame | None = None) -> None:
        """Merge new ledger lines and any changes to the other raw tables into the report.

        A ``batch_id`` that has already been merged is skipped.
        """
        store = TableStore(self.spark, self.output_dir)
        sources = self._sources()
        merge_arrivals(
            store, sources, new_lines, batch_id, self.settings, self._store_plan_tables
        )

    def follow(self, ledger_feed: DataFrame) -> None:
        """Ingest all available data from a stream of ledger lines no build or merge has loaded."""
        stored.require_report(TableStore(self.spark, self.output_dir), self.settings)

        def apply_batch(store: TableStore, batch_df: DataFrame) -> None:
            sources = self._sources()
            source_changes = capture_changes(store, sources, stored.SIDE_SOURCES)
            update_report(
                store, sources, {**source_changes, "ledger": batch_df}, self.settings
            )
            self._store_plan_tables(store)

        drain(ledger_feed, self.output_dir, apply_batch)

    def cure_curve(
        self, controls: CureCurveConfig = AMOUNT_CURVE, today: date | None = None
    ) -> DataFrame:
        """Compute the published report's cure curve as of ``today`` (default: the current date)."""
        report = self.spark.table(f"{self.database}.{stored.REPORT}")
        return cure_curve(report, controls, today or date.today())

    def _sources(self) -> Sources:
        for table in self.source_tables.values():
            self.spark.catalog.refreshTable(table)
        return Sources.in_catalog(self.spark, self.source_tables)

    def _store_plan_tables(self, store: TableStore) -> None:
        report = store.read(stored.REPORT)
        plans = Sources.in_catalog(self.spark, self.source_tables)["payment_plans"]
        attributed = store.replace(
            ATTRIBUTION_VIEW, attributed_plans(report, plans, self.settings)
        )
        store.replace(COVERAGE_VIEW, plan_coverage(first_nsfs(report), attributed))
