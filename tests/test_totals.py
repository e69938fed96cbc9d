"""Reconciliation tests for totals produced by different jobs."""

from collections import Counter
from itertools import pairwise

import pytest

from bouncebook.audits.queries import shared_transaction_id_audit
from bouncebook.dashboards.queries import rate_change_breakdown, weekly_frequency_rate
from bouncebook.portfolio.queries import provision_roll_forward
from bouncebook.report.stored import REPORT, report_store, stored_transactions
from bouncebook.settings import DEFAULTS
from tests.comparison import values


def test_provision_movements_reconcile_opening_and_closing_balances(spark, awkward_dir):
    months = values(provision_roll_forward(spark, awkward_dir))
    assert all(
        opening + sum(movements) == closing
        for _, opening, *movements, closing in months
    )
    assert all(month[-1] == next_month[1] for month, next_month in pairwise(months))


def test_mix_and_rate_effects_sum_to_total_rate_change(spark, awkward_dir):
    by_year = weekly_frequency_rate(spark, awkward_dir).groupBy("posted_year")
    counts = values(by_year.sum("nsf_count", "total_count"))
    rate_by_year = {
        int(year): nsf_count / total_count for year, nsf_count, total_count in counts
    }
    breakdown = rate_change_breakdown(spark, awkward_dir)
    total_effects = Counter()
    for dimension, _, year, *_, mix_effect, rate_effect in values(breakdown):
        total_effects[dimension, int(year)] += mix_effect + rate_effect
    assert total_effects
    for (_, year), change in total_effects.items():
        assert change == pytest.approx(rate_by_year[year] - rate_by_year[year - 1])


def test_shared_id_audit_reconciles_with_report_excess_amount(spark, awkward_dir):
    def sum_column(df, column="amount"):
        return df.groupBy().sum(column).first()[0]

    store = report_store(spark, awkward_dir)
    excess_amount = sum_column(store.read(REPORT)) - sum_column(
        stored_transactions(store, DEFAULTS)
    )
    audit = shared_transaction_id_audit(spark, awkward_dir, output_dir=store.path)
    assert sum_column(audit, "excess_amount") == excess_amount > 0
