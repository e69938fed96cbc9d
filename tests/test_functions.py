"""Edge-case tests for the column functions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct

from bouncebook.functions import dates
from bouncebook.functions.bands import BUCKET_SPECS, bucketize
from bouncebook.functions.documents import legal_province, monthly_sales
from bouncebook.functions.loans import client_type, instalments_per_month, return_reason
from bouncebook.functions.numbers import safe_cast, safe_divide
from bouncebook.plans.plan_types import plan_category
from bouncebook.settings import Settings
from tests.made_up import make_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps ``expected`` keys to their values."""

    def assert_mapping(column_fn, data_type: str, expected: dict):
        input_df = make_df(spark, f"x {data_type}", [(value,) for value in expected])
        actual = input_df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()
        assert dict(zip(expected, actual)) == expected

    return assert_mapping


@pytest.mark.parametrize("name", BUCKET_SPECS)
def test_bucket_lower_bound_is_inclusive(check, name):
    _, edges, labels = BUCKET_SPECS[name]
    expected = {None: None, -1: labels[0]}
    for edge, lower_label, upper_label in zip(edges, labels, labels[1:]):
        expected |= {edge - 0.01: lower_label, edge: upper_label}
    check(lambda value: bucketize(value, edges, labels), "double", expected)


def test_bucketize_requires_one_more_label_than_edges():
    with pytest.raises(ValueError):
        bucketize("x", [1, 2], ["low", "high"])


def test_safe_cast_rounds_half_away_from_zero_and_returns_null_on_overflow(check):
    expected = {
        2.5: 3,
        -2.5: -3,
        2.49: 2,
        2147483647.4: 2147483647,
        2147483647.5: None,
        None: None,
    }
    check(
        lambda value: safe_cast(value, "int"),
        "double",
        {**expected, float("inf"): None},
    )


def test_safe_divide_returns_null_for_zero_divisor(check):
    check(
        lambda value: safe_divide(lit(1), value),
        "decimal(18,2)",
        {0: None, None: None, -4: -0.25},
    )


def test_monthly_sales_parses_numbers_and_plain_decimal_strings(check):
    cases = {
        "82000.5": 82001,
        "-0.5": -1,
        '"1200.49"': 1200,
        "1e3": 1000,
        "9007199254740993.5": 9007199254740994,
        "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None,
        "1e400": None,
        '"1e3"': None,
        '" 3 "': None,
        '"not stated"': None,
        "true": None,
        "null": None,
        "[1]": None,
    }
    expected = {
        f'{{"merchant.average_monthly_sales": {k}}}': v for k, v in cases.items()
    }
    check(monthly_sales, "string", expected)


def test_monthly_sales_requires_exact_key_in_valid_json_object(check):
    entry = '"merchant.average_monthly_sales": 5'
    # The malformed JSON documents are synthetic and intentionally corrupted.
    expected = {
        f'{{"notes": "{"x" * 30000}", {entry}}}': 5,
        f'{{"a": 1, "a": 2, {entry}}}': 5,
        '{"merchant": {"average_monthly_sales": 5}}': None,
        f"{{{entry.upper()}}}": None,
        f'{{{entry}, "cut off": ': None,
        f"{{{entry}": None,
        f"{{{entry}}} and more": None,
        f"[{{{entry}}}]": None,
        f"{{{entry}}}]": None,
        f"{{{entry}}}] junk": None,
        f'{{{entry}}},{{"x": 1}}': None,
        f'{{{entry}}},{{"_seal": 1}}]': None,
        "": None,
        None: None,
    }
    check(monthly_sales, "string", expected)


def test_province_comes_from_the_first_legal_address(check):
    # The malformed JSON documents are synthetic and intentionally corrupted.
    json_prefix = '{"legal_business_address": [{"province": "ON"}'
    expected = {
        json_prefix + ', {"city": "a", "city": "b"}]}': "ON",
        json_prefix + ", null]}": "ON",
        json_prefix + "]}]": None,
        json_prefix + "]}] junk": None,
        json_prefix + ']},{"x": 1}': None,
        '{"legal_business_address": [{"province": " Québec"}, {"province": "ON"}]}': " Québec",
        '{"legal_business_address": [{"province": ""}]}': "",
        '{"legal_business_address": [{"province": null}, {"province": "ON"}]}': None,
        '{"legal_business_address": []}': None,
        '{"mailing_address": [{"province": "ON"}]}': None,
        '{"legal_business_address": [{"province": "ON"}], "outlet_address": [': None,
    }
    check(legal_province, "string", expected)


def test_return_reason_strips_trace_numbers_and_agent_notes(check):
    expected = {
        "Account closed": "account closed",
        " ACCOUNT\tclosed (trace 4711)": "account closed",
        "Account closed (trace 1) | agent notes: called (twice\n| no answer": "account closed",
        " | agent notes: nothing else": None,
        "": None,
        None: None,
    }
    check(return_reason, "string", expected)


def test_iso_week_year_can_differ_from_calendar_year(check):
    expected = {
        "2024-12-30": {"posted_week": 1, "posted_month": 12, "posted_year": "2025"},
        "2027-01-03": {"posted_week": 53, "posted_month": 1, "posted_year": "2026"},
    }

    def build_calendar_struct(day):
        return struct(
            *[value.alias(name) for name, value in dates.iso_calendar(day).items()]
        )

    check(build_calendar_struct, "date", expected)


def test_date_arithmetic_uses_calendar_days(check):
    start = lit(date(2024, 3, 1))
    check(
        lambda end: dates.days_between(start, end),
        "timestamp_ntz",
        {
            "2024-03-01 23:59": 0,
            "2024-03-02 00:00": 1,
            "2024-02-29 23:59": -1,
            None: None,
        },
    )
    check(
        lambda day: dates.days_before(7, day), "date", {"2024-03-01": date(2024, 2, 23)}
    )


def test_first_midnight_from_rounds_up_unless_exactly_midnight(check):
    expected = {
        "2024-03-01": date(2024, 3, 1),
        "2024-03-01 00:00:00.000001": date(2024, 3, 2),
    }
    check(dates.first_midnight_from, "timestamp_ntz", expected)


def test_code_lookups_require_exact_match(check):
    check(client_type, "int", {1: "Existing", 0: "New", 2: "New", None: "New"})
    check(
        instalments_per_month,
        "string",
        {"weekly": 52 / 12, "Weekly": None, "monthly": None},
    )
    check(
        plan_category,
        "string",
        {"up_to_50": "Reduction and skip", "Deferred": None, None: None},
    )


def test_settings_reject_dates_out_of_order():
    with pytest.raises(ValueError):
        Settings(today=date(2023, 6, 1))
