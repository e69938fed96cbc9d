"""Configurable business rules for reporting."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Settings:
    """Cut-off dates and thresholds shared by every job.

    Attributes:
        history_start: First date for which NSF events are collected. Events before ``report_start``
            are not reported, but they determine whether later events start an episode.
        report_start: First posting date included in the report.
        today: As-of date of the report; the previous day is the last complete day.
        max_first_nsf_dpd: Maximum days past due at which an NSF event can start a new episode.
            Above this, the loan is already delinquent.
        cure_threshold_days: An NSF event counts as cured only if resolved within this many days.
        sales_target_id: Product code of the credit decisions whose sales figure is trusted.
        portfolio_window_days: Number of days a portfolio balance applies to, up to and including
            its snapshot date.
        plan_window_days: Lookback window, in days, for attributing a payment plan to an NSF event.
        plan_curve_days: Number of days on the plan uptake curve, counted from day 0.
    """

    history_start: date = date(2023, 1, 1)
    report_start: date = date(2024, 1, 1)
    today: date = date(2026, 3, 1)
    max_first_nsf_dpd: int = 2
    cure_threshold_days: int = 14
    sales_target_id: int = 5
    portfolio_window_days: int = 7
    plan_window_days: int = 55
    plan_curve_days: int = 55

    def __post_init__(self) -> None:
        if not self.history_start <= self.report_start <= self.today:
            raise ValueError("expected history_start <= report_start <= today")
        if self.portfolio_window_days < 1:
            raise ValueError("portfolio_window_days must be at least 1")
        if (
            min(self.cure_threshold_days, self.plan_window_days, self.plan_curve_days)
            < 0
        ):
            raise ValueError("thresholds and windows cannot be negative")

    @property
    def report_rules(self) -> str:
        """The settings that affect the report's rows, serialized as a string."""
        return (
            f"history from {self.history_start}, report from {self.report_start}, "
            f"dpd {self.max_first_nsf_dpd}, cure {self.cure_threshold_days}, "
            f"sales {self.sales_target_id}, portfolio {self.portfolio_window_days}"
        )

    @property
    def report_period(self) -> tuple[date, date]:
        """The reporting period as ``(report_start, today)``."""
        return self.report_start, self.today

    @property
    def last_day(self) -> date:
        """The last complete day."""
        return self.days_ago(1)

    def days_ago(self, days: int) -> date:
        """Return the date ``days`` days before ``today``."""
        return self.today - timedelta(days=days)


DEFAULTS = Settings()
