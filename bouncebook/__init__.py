"""Spark analytics for failed payments in a lender's loan portfolio."""

from bouncebook.settings import Settings

__all__ = ["Settings"]
