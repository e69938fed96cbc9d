"""Payment plan categories, and normalization of both platforms' plans to a common schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

from bouncebook.functions.dates import posting_day

# Plan types by reporting category. Unlisted types are never attributed to a bounce.
PLAN_CATEGORIES = {
    "Deferred": ("deferred",),
    "Reduction and skip": ("skip_payment", "reduction", "up_to_50", "51_to_80"),
    "Restructured": ("restructured_plan", "frequency_plan"),
    "Other": ("nominal", "covid_recovered"),
}

WHILE_OPEN = "while open"
AFTER_RESOLUTION = "after resolution"
ANY_TIME = "any time"

# When a plan of each category must start, relative to a bounce, to be eligible for attribution.
TIMING_OF_CATEGORY = {
    "Deferred": WHILE_OPEN,
    "Reduction and skip": AFTER_RESOLUTION,
    "Restructured": AFTER_RESOLUTION,
    "Other": ANY_TIME,
}


def _map_value(key: Column | str, mapping: Mapping[str, str]) -> Column:
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_col, key)


def plan_category(plan_type: Column | str) -> Column:
    """Return the reporting category of a plan type, or null if the type is unknown."""
    category_by_type = {
        name: category for category, names in PLAN_CATEGORIES.items() for name in names
    }
    return _map_value(plan_type, category_by_type)


def plan_timing(category: Column | str) -> Column:
    """Return the timing rule for a plan category."""
    return _map_value(category, TIMING_OF_CATEGORY)


def normalize_plans(payment_plans: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize each plan to a single id (preferring platform A's) and its start and end dates."""
    return payment_plans.select(
        coalesce("guid", "b_guid").alias("pp_guid"),
        "loan_guid",
        "merchant_guid",
        "plan_type",
        posting_day("start_date").alias("plan_start"),
        posting_day("end_date").alias("plan_end"),
        *extra_columns,
    )
