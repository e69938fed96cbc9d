"""Access to the events and transactions used by analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from bouncebook.report import episodes, stored, transactions
from bouncebook.report.events import collect_events
from bouncebook.settings import Settings
from bouncebook.sources.reader import Sources


class Stages:
    """The intermediate stages of the report pipeline.

    If ``output_dir`` is given, stages are read from the tables stored with the report, which avoids
    rescanning the ledger. Otherwise, each stage is computed on demand from the raw tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        settings: Settings,
    ):
        self.sources = Sources.in_folder(spark, source_dir)
        self._settings = settings
        self._store = None
        if output_dir is not None:
            self._store = stored.report_store(spark, source_dir, output_dir, settings)

    def events(self) -> DataFrame:
        """Return the NSF events from both platforms."""
        if self._store is None:
            return collect_events(self.sources, self._settings)
        return stored.stored_events(self._store)

    def judged_events(self) -> DataFrame:
        """Return all events with their episode rule, before filtering by platform precedence."""
        snapshots = self.sources["loan_snapshots"]
        return episodes.flag_first_nsf(self.events(), snapshots, self._settings)

    def flagged_events(self) -> DataFrame:
        """Return the events retained by platform precedence, with their episode flags."""
        if self._store is None:
            return episodes.flagged_events(self.sources, self._settings)
        return self._store.read(stored.FLAGGED_EVENTS)

    def transactions(self) -> DataFrame:
        """Return NSF events and daily payments with their ID, calendar columns and cure status."""
        if self._store is None:
            return transactions.enriched_transactions(self.sources, self._settings)
        transactions_df = stored.stored_transactions(self._store, self._settings)
        return transactions.enrich_transactions(transactions_df, self._settings)
