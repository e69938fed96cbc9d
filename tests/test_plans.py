"""Tests for payment plan attribution, rematching and effect estimation."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from bouncebook.functions.dates import iso_calendar
from bouncebook.plans import attribution, effects, queries, rematching, uptake
from bouncebook.plans.rematching import rematch_plans
from bouncebook.settings import DEFAULTS
from tests.comparison import run_sql_definition, to_records, values
from tests.made_up import make_df, make_raw_df


def make_first_nsfs(spark, rows):
    """Build first-NSF report rows (amount 100) from (loan, ID, posted date, resolved time)."""
    schema = "loan_id string, transaction_id string, posted_date date, resolved_date timestamp_ntz"
    return (
        make_df(spark, schema, rows)
        .withColumns(iso_calendar("posted_date"))
        .selectExpr(
            "*",
            "100 AS amount",
            "true AS resolved",
            "true AS is_nsf",
            "true AS first_nsf",
        )
    )


def make_payment_plans(spark, rows):
    columns = ("guid", "loan_guid", "plan_type", "start_date")
    return make_raw_df(
        spark, "payment_plans", *[dict(zip(columns, row)) for row in rows]
    )


def test_attribution_timing_rules_and_uptake_curve(spark):
    report = make_first_nsfs(
        spark,
        [
            ("1", "t1", "2024-03-01", None),
            ("2", "t2", "2024-03-01", "2024-03-05"),
            ("3", "t3", "2024-03-01", "2024-03-05"),
            ("4", "t4", "2024-03-01", None),
        ],
    )
    plans = make_payment_plans(
        spark,
        [
            ("earlier of two", "1", "deferred", "2024-03-03"),
            ("later of two", "1", "nominal", "2024-03-10"),
            ("not after the resolution", "2", "reduction", "2024-03-05 15:00"),
            ("not before the resolution", "2", "deferred", "2024-03-05"),
            ("on day 55", "3", "frequency_plan", "2024-04-25"),
            ("on day 56", "4", "nominal", "2024-04-26"),
        ],
    )
    coverage = uptake.coverage_of_report(report, plans, DEFAULTS)
    assert values(coverage, "loan_id", "pp_guid", "has_pp") == [
        ("1", "earlier of two", True),
        ("2", None, False),
        ("3", "on day 55", True),
        ("4", None, False),
    ]
    assert values(uptake.plan_uptake_curve(report, coverage)) == [
        (0, None, None, None, None),
        (1, None, None, None, None),
        *[(day, "2024", "Deferred", 0.25, 0.25) for day in range(2, 55)],
    ]
    unresolved_curve = uptake.plan_uptake_curve(
        report, coverage, "resolved_date IS NULL", [3]
    )
    assert values(unresolved_curve)[-1] == (54, "2024", "Deferred", 0.5, 0.5)


@pytest.mark.parametrize(
    ("attributed", "left_over"),
    [([], ["a", "b", "b", None]), (["a"], ["b", "b"]), (["a", None], [])],
)
def test_nsfs_without_plan_follows_sql_not_in_null_semantics(
    spark, attributed, left_over
):
    def make_ids_df(ids):
        return make_df(spark, "transaction_id string", [(txn_id,) for txn_id in ids])

    actual = uptake.nsfs_without_plan(
        make_ids_df(["a", "b", "b", None]), make_ids_df(attributed)
    )
    assert values(actual) == [(txn_id,) for txn_id in left_over]


def compute_expected_matches(candidates: list[dict]) -> list[dict]:
    def deduplicate_by_key(rows: list[dict], key: str, *tiebreakers: str) -> list[dict]:
        def sort_key(row: dict) -> list:
            tiebreak_values = [
                (row[name] is None, row[name]) for name in (*tiebreakers, *row)
            ]
            return [-row["posted_date"].toordinal(), *tiebreak_values]

        return list(
            {row[key]: row for row in sorted(rows, key=sort_key, reverse=True)}.values()
        )

    matches = []
    while candidates:
        best_per_plan = deduplicate_by_key(candidates, "pp_guid", "transaction_id")
        round_matches = deduplicate_by_key(
            best_per_plan, "transaction_id", "plan_start", "pp_guid"
        )
        match_round = matches[-1]["match_round"] + 1 if matches else 1
        matches += [{**row, "match_round": match_round} for row in round_matches]
        for key in ("pp_guid", "transaction_id"):
            matched_ids = {row[key] for row in round_matches}
            candidates = [row for row in candidates if row[key] not in matched_ids]
    return sorted(matches, key=lambda row: row["pp_guid"])


def test_rematching_agrees_with_reference_on_sample_data(spark, sample_dir):
    actual = to_records(queries.plan_rematching(spark, sample_dir).orderBy("pp_guid"))
    assert actual == compute_expected_matches(
        to_records(run_sql_definition(sample_dir, "plan_candidates"))
    )


def test_rematching_handles_competing_candidates_with_ids_shared_across_loans(spark):
    rng = random.Random(11)

    def random_date() -> str:
        return str(date(2024, 3, 1) + timedelta(days=rng.choice([0, 0, 3, 20, 50, 70])))

    def random_nsf() -> tuple:
        loan_id = rng.choice("12")
        transaction_id = rng.choice([None, *"abcdefghijklmnop"])
        return loan_id, transaction_id, random_date(), rng.choice([None, random_date()])

    def random_plan() -> tuple:
        plan_type = rng.choice(["deferred", "reduction", "nominal", "nominal"])
        return f"p{rng.randrange(30)}", rng.choice("12"), plan_type, random_date()

    nsfs = attribution.first_nsfs(
        make_first_nsfs(spark, [random_nsf() for _ in range(24)])
    )
    plans = attribution.attributable_plans(
        make_payment_plans(spark, [random_plan() for _ in range(40)])
    )
    expected = compute_expected_matches(
        to_records(attribution.plan_candidates(nsfs, plans, DEFAULTS))
    )
    assert max(row["match_round"] for row in expected) >= 3
    assert (
        to_records(rematch_plans(nsfs, plans, DEFAULTS).orderBy("pp_guid")) == expected
    )


def test_all_plans_on_one_loan_are_matched_with_one_write_per_round(spark, monkeypatch):
    size = 12
    writes = []
    real_materialize = rematching.materialize
    monkeypatch.setattr(
        rematching, "materialize", lambda df: writes.append(1) or real_materialize(df)
    )
    nsfs = make_first_nsfs(
        spark, [("1", f"t{n:02d}", "2024-03-01", None) for n in range(size)]
    )
    plans = make_payment_plans(
        spark, [(f"p{n:02d}", "1", "nominal", "2024-03-02") for n in range(size)]
    )
    nsfs = attribution.first_nsfs(nsfs)
    plans = attribution.attributable_plans(plans)
    actual = values(
        rematch_plans(nsfs, plans, DEFAULTS), "transaction_id", "pp_guid", "match_round"
    )
    assert actual == [(f"t{n:02d}", f"p{n:02d}", n + 1) for n in range(size)]
    assert len(writes) == 2 + size, "two tables to start from, then one a round"


def compute_plan_effects(spark, rows):
    """Estimate bounce and write-off effects from (loan, stratum, plan, later bounce) tuples."""
    episodes = make_df(
        spark, "loan_id string, stratum string, plan string, later_bounce boolean", rows
    )
    episodes = episodes.selectExpr(
        "*",
        "plan IS NOT NULL AS has_plan",
        "'Deferred' AS plan_category",
        "if(plan IS NULL, 0, 3) AS first_lag",
        "if(plan IS NULL, 9, 3) AS last_lag",
        "false AS later_writeoff",
    )
    return to_records(effects.matched_effects(episodes).orderBy("outcome"))


def with_single_stratum(report):
    """Add constant covariates to the report so that all loans fall into one stratum."""
    return report.selectExpr(
        "*",
        "'3' AS risk_group_combined",
        "'weekly' AS repayment_schedule",
        "0 AS dpd",
        "700 AS fico",
        "1000 AS outstanding_balance",
    )


def make_attribution(spark, rows):
    return make_df(
        spark,
        "transaction_id string, plan_category string, time_to_payment_plan int",
        rows,
    )


def test_repeated_episodes_per_loan_do_not_narrow_confidence_interval(spark):
    rows = [(str(n), "1", "Deferred" if n % 2 else None, n % 4 < 2) for n in range(200)]
    baseline, repeated = (
        compute_plan_effects(spark, rows * copies)[0] for copies in (1, 9)
    )
    assert baseline["effect"] == repeated["effect"] == 0
    assert repeated["effect_high"] == pytest.approx(baseline["effect_high"], rel=0.02)


def test_ineligible_and_terminated_controls_do_not_bias_zero_effect(spark):
    # Repeat bounce rates: 50% for "planned" and "control", 100% for "open" and "slow", 0% for "ended".
    groups = {
        "planned": "03-03",
        "control": "03-03",
        "open": None,
        "slow": "03-20",
        "ended": "03-03",
    }
    loans = {
        f"{name} {n}": day and f"2024-{day}"
        for name, day in groups.items()
        for n in range(4)
    }
    repeat_loans = [
        loan
        for loan in loans
        if loan[0] in "os" or (loan[0] in "pc" and loan[-1] in "01")
    ]
    first_nsfs = make_first_nsfs(
        spark, [(loan, loan, "2024-03-01", day) for loan, day in loans.items()]
    )
    repeat_nsfs = make_first_nsfs(
        spark, [(loan, f"{loan} again", "2024-05-15", None) for loan in repeat_loans]
    )
    report = with_single_stratum(
        first_nsfs.union(repeat_nsfs.withColumn("first_nsf", lit(False)))
    )
    terminal_versions = [
        {"loan_guid": f"ended {n}", "state": state, "dbt_valid_from": "2024-04-25"}
        for n, state in enumerate(["closed", "settled"] * 2)
    ]
    plans = make_attribution(
        spark, [(f"planned {n}", "Restructured", 5) for n in range(4)]
    )
    snapshots = make_raw_df(spark, "loan_snapshots", *terminal_versions)
    estimates = effects.plan_effect_estimate(report, plans, snapshots, DEFAULTS)
    assert values(estimates, "outcome", "control_count", "control_rate", "effect") == [
        ("later_bounce", 4, 0.5, 0.0),
        ("later_writeoff", 4, 0.0, 0.0),
    ]


def test_matching_recovers_true_effect_under_simpsons_paradox(spark):
    # Plans cut the bounce rate by 10 points in both strata, but go mostly to the higher-risk one.
    cells = [("1", None, 900, 180), ("1", "Deferred", 100, 10)]
    cells += [
        ("6", None, 100, 80),
        ("6", "Deferred", 400, 280),
        ("unmatched", "Deferred", 7, 7),
    ]
    rows = [
        (stratum, plan, n < bounces)
        for stratum, plan, size, bounces in cells
        for n in range(size)
    ]
    bounce, writeoff = compute_plan_effects(
        spark, [(str(loan), *row) for loan, row in enumerate(rows)]
    )
    assert (bounce["plan_count"], bounce["matched_count"]) == (507, 500)
    assert bounce["effect"] == pytest.approx(-0.1)
    assert bounce["effect_low"] < -0.1 < bounce["effect_high"] < 0
    assert writeoff["effect_low"] < writeoff["effect"] == 0 < writeoff["effect_high"]


def test_outcomes_are_counted_only_after_plan_window(spark):
    loans = [
        "planned",
        "bounces early",
        "bounces later",
        "written off early",
        "written off later",
    ]
    first_nsfs = make_first_nsfs(
        spark, [(loan, loan, "2024-03-01", None) for loan in loans]
    )
    repeat_nsfs = make_first_nsfs(
        spark,
        [
            ("bounces early", "x", "2024-04-25", None),
            ("bounces later", "y", "2024-04-26", None),
        ],
    )
    report = with_single_stratum(
        first_nsfs.union(repeat_nsfs.withColumn("first_nsf", lit(False)))
    )
    snapshots = make_raw_df(
        spark,
        "loan_snapshots",
        {
            "loan_guid": "written off early",
            "state": "writtenoff",
            "dbt_valid_from": "2024-04-01",
        },
        {
            "loan_guid": "written off later",
            "state": "writtenoff",
            "dbt_valid_from": "2024-06-01",
        },
    )
    attributed = make_attribution(spark, [("planned", "Other", 3)])
    estimates = effects.plan_effect_estimate(report, attributed, snapshots, DEFAULTS)
    assert values(
        estimates, "outcome", "control_count", "plan_rate", "control_rate"
    ) == [
        ("later_bounce", 3, 0.0, 1 / 3),
        ("later_writeoff", 3, 0.0, 1 / 3),
    ]


def test_sample_data_yields_one_estimate_per_category_and_outcome(spark, sample_dir):
    estimates = to_records(queries.plan_effect_estimate(spark, sample_dir))
    assert (
        len({(row["plan_category"], row["outcome"]) for row in estimates})
        == len(estimates)
        == 8
    )
    assert all(
        row["effect_low"] < row["effect"] < row["effect_high"] for row in estimates
    )
