"""Validate models against holdout outcomes and independent reference implementations."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, ln, when

from bouncebook.definitions import build_definition_sql
from bouncebook.models import queries, scoring
from bouncebook.models.clusters import SHARE_COLUMNS, cluster_loans
from bouncebook.models.confidence import cure_rate_confidence
from bouncebook.models.forecast import weekly_rate_forecast
from bouncebook.models.risk_factors import FACTORS, compute_odds_ratios
from bouncebook.portfolio import queries as portfolio
from bouncebook.portfolio.roll_rates import eventual_writeoff_probability
from bouncebook.report.events import collect_events
from bouncebook.runtime.scratch import materialize
from bouncebook.settings import DEFAULTS
from bouncebook.sources.reader import Sources
from tests.comparison import (
    assert_same_rows,
    run_sql_definition,
    to_records,
    run_sql,
    values,
)
from tests.made_up import make_df

EVENTS_SUBQUERY = f"({build_definition_sql('nsf_events')})"
TRANSACTIONS_SUBQUERY = f"({build_definition_sql('transaction_cure_status')})"


def assert_beats_base_rate(outcomes, scores, base_rate: float, min_auc: float) -> None:
    outcomes = np.array(outcomes, dtype=bool)
    scores = np.array(scores)
    assert ((0 <= scores) & (scores <= 1)).all()
    n_pos, n_neg = outcomes.sum(), (~outcomes).sum()
    auc = (pd.Series(scores).rank()[outcomes].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= min_auc
    assert np.mean((scores - outcomes) ** 2) < np.mean((base_rate - outcomes) ** 2)


def test_cure_propensity_beats_base_rate_on_holdout(spark, large_sample_dir):
    labels_sql = f"""
        SELECT nsf_source, a_transaction_id, b_transaction_id, loan_id, posted_date,
               ifnull(CAST(resolved_date AS DATE) - posted_date <= 14, false) AS cured
        FROM {EVENTS_SUBQUERY} WHERE posted_date"""
    scored = queries.cure_propensity_model(spark, large_sample_dir).toArrow()
    holdout = run_sql(
        large_sample_dir, f"{labels_sql} BETWEEN '2025-07-01' AND '2026-02-14'"
    )
    assert_same_rows(scored.drop_columns("cure_probability"), holdout)
    base_rate = np.mean(
        run_sql(large_sample_dir, f"{labels_sql} < '2025-06-17'")["cured"]
    )
    assert_beats_base_rate(scored["cured"], scored["cure_probability"], base_rate, 0.68)


def test_cure_scores_do_not_leak_future_resolutions_or_snapshots(spark, sample_dir):
    sources = Sources.in_folder(spark, sample_dir)
    cutoff = date(2025, 7, 1)
    events = materialize(collect_events(sources, DEFAULTS))
    events = events.withColumn("posted_date", least("posted_date", lit(cutoff)))
    masked_events = events.withColumn(
        "resolved_date", when(col("posted_date") < cutoff, col("resolved_date"))
    )
    past_snapshots = sources["loan_snapshots"].where(col("dbt_valid_from") < cutoff)
    masked_sources = sources.replacing({"loan_snapshots": past_snapshots})
    assert_same_rows(
        scoring.cure_propensity(events, sources, cutoff, DEFAULTS).drop("cured"),
        scoring.cure_propensity(masked_events, masked_sources, cutoff, DEFAULTS).drop(
            "cured"
        ),
    )


def test_next_month_nsf_model_beats_base_rate_on_holdout(spark, large_sample_dir):
    labels_sql = f"""
        SELECT loan_id, month_end,
               if(month_end < '2026-02-28', EXISTS (
                   FROM {EVENTS_SUBQUERY}
                   WHERE loan_id = book.loan_id AND last_day(posted_date) = last_day(month_end + 1)
               ), NULL) AS bounced_next_month
        FROM ({build_definition_sql("month_end_loan_book")}) AS book
        WHERE stage NOT IN ('closed', 'settled', 'writtenoff') AND month_end"""
    scored = queries.next_month_nsf_model(spark, large_sample_dir).toArrow()
    holdout = run_sql(large_sample_dir, f"{labels_sql} >= '2025-06-30'")
    assert_same_rows(scored.drop_columns("nsf_probability"), holdout)
    assert scored["nsf_probability"].null_count == 0
    train = run_sql(large_sample_dir, f"{labels_sql} <= '2025-05-31'")
    labelled = scored.drop_null()
    base_rate = np.mean(train["bounced_next_month"])
    outcomes = labelled["bounced_next_month"]
    scores = labelled["nsf_probability"]
    assert_beats_base_rate(outcomes, scores, base_rate, 0.66)


@pytest.mark.parametrize(
    "job", [queries.cure_propensity_model, queries.next_month_nsf_model]
)
def test_scores_rows_with_missing_or_edge_case_features(spark, awkward_dir, job):
    scores = job(spark, awkward_dir).toArrow().columns[-1].to_pylist()
    assert scores and all(0 <= score <= 1 for score in scores)


def test_single_class_training_set_falls_back_to_base_rate(spark):
    df = make_df(spark, "x int, won boolean", [(1, True), (2, True), (9, False)])
    is_train = col("x") < 5
    scored = scoring.predict_probability(df, {"x": "x"}, "won", is_train, ~is_train)
    assert values(scored) == [(9, False, 0.75)]


@pytest.mark.parametrize("book", ["large_sample_dir", "awkward_dir"])
def test_odds_ratios_match_newtons_method(spark, request, book):
    source_dir = request.getfixturevalue(book)
    loans = f"""
        SELECT *, macro_industry AS industry, EXISTS (
            FROM {EVENTS_SUBQUERY} WHERE loan_id = terms.loan_id
            AND posted_date - CAST(loan_deposited_at AS DATE) BETWEEN 0 AND 180
        ) AS bounced
        FROM ({build_definition_sql("loan_terms")}) AS terms
        JOIN (SELECT loan_id, sales_bucket FROM ({build_definition_sql("sales_at_funding")})) USING (loan_id)
        LEFT JOIN merchants ON guid = merchant_guid
        WHERE CAST(loan_deposited_at AS DATE) BETWEEN '2023-01-01' AND '2025-08-31'"""
    loans = to_records(run_sql(source_dir, loans))
    levels = list({(factor, loan[factor]) for loan in loans for factor in FACTORS})
    design = np.array(
        [[loan[f] == level for f, level in levels] + [1.0] for loan in loans]
    )
    bounced = np.array([loan["bounced"] for loan in loans])
    penalty, weights = np.diag([1.0] * len(levels) + [0.0]), np.zeros(len(levels) + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probs * (1 - probs)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - bounced) + penalty @ weights
        )
    expected = {
        level: (
            indicator.sum(),
            indicator @ bounced,
            pytest.approx(np.exp(weight), rel=1e-8),
        )
        for level, indicator, weight in zip(levels, design.T, weights)
    }
    actual = values(queries.nsf_risk_factors(spark, source_dir))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_odds_ratios_support_high_cardinality_factors(spark):
    constant_exprs = [
        f"'alike' AS {factor}" for factor in FACTORS if factor != "industry"
    ]
    loans = spark.range(50_000).selectExpr(
        *constant_exprs, "string(id) AS industry", "id % 2 = 0 AS bounced"
    )
    ratios = compute_odds_ratios(loans).where("factor = 'industry'")
    # By symmetry, the coefficient w of a bounced loan's industry solves w = 1 / (1 + exp(w)).
    actual = ratios.groupBy("bounced_count", F.round(ln("odds_ratio"), 5)).count()
    assert values(actual) == [(0, -0.40106, 25_000), (1, 0.40106, 25_000)]


def test_odds_ratios_are_one_if_no_loan_bounced(spark):
    factor_schema = ", ".join(f"{factor} string" for factor in FACTORS)
    loans = make_df(
        spark,
        f"{factor_schema}, bounced boolean",
        [(*"abcde", False), (*"abxyz", False)],
    )
    assert set(values(compute_odds_ratios(loans), "odds_ratio")) == {(1.0,)}


@pytest.mark.parametrize("book", ["sample_dir", "large_sample_dir"])
def test_clustering_converges_with_low_within_cluster_variance(spark, request, book):
    source_dir = request.getfixturevalue(book)
    shares_sql = f"""
        SELECT loan_id, avg(is_nsf::INT) AS nsf_share,
               avg((resolved IS TRUE)::INT) FILTER (is_nsf) AS cured_share,
               avg((NOT first_nsf)::INT) AS repeat_share
        FROM {TRANSACTIONS_SUBQUERY} WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING bool_or(is_nsf)"""
    loans = queries.loan_behaviour_clusters(spark, source_dir).toArrow()
    assert_same_rows(loans.drop_columns("cluster_id"), run_sql(source_dir, shares_sql))
    points = loans.select(SHARE_COLUMNS).to_pandas().to_numpy()
    labels = np.array(loans["cluster_id"])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    schema = ", ".join(f"{column} double" for column in SHARE_COLUMNS)
    shares = make_df(spark, schema, [(0.1, 0.0, 0.0), (0.1, 1.0, 0.0), (0.1, 1.0, 0.0)])
    assert values(cluster_loans(shares), "cluster_id", "cured_share") == [
        (0, 0),
        (1, 1),
        (1, 1),
    ]


def test_confidence_intervals_match_loan_level_bootstrap(
    spark, scattered_spark, sample_dir
):
    per_loan_sql = f"""
        SELECT posted_year, nsf_source, count(*), count(*) FILTER (resolved)
        FROM {TRANSACTIONS_SUBQUERY}
        WHERE first_nsf AND loan_id IS NOT NULL AND posted_date < '2026-02-15'
        GROUP BY posted_year, nsf_source, loan_id"""
    groups = defaultdict(list)
    for row in values(run_sql(sample_dir, per_loan_sql)):
        groups[row[:2]].append(row[2:])
    intervals = queries.cure_rate_confidence(spark, sample_dir).toArrow()
    assert values(intervals) == values(
        queries.cure_rate_confidence(scattered_spark, sample_dir)
    )
    assert intervals.num_rows == len(groups) and max(map(len, groups.values())) >= 50
    for year, platform, nsf_count, loan_count, rate, low, high in values(intervals):
        nsfs, cured = np.array(groups[year, platform]).T
        assert (nsf_count, loan_count, rate) == (
            nsfs.sum(),
            len(nsfs),
            cured.sum() / nsfs.sum(),
        )
        assert 0 <= low <= high <= 1
        if loan_count >= 50:
            indices = np.random.default_rng(0).integers(
                loan_count, size=(20_000, loan_count)
            )
            rates = cured[indices].sum(axis=1) / nsfs[indices].sum(axis=1)
            bounds = np.percentile(rates, [0.5, 6, 94, 99.5])
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@pytest.mark.parametrize("alike", [1, 15, 25, 4000])
def test_confidence_intervals_match_bootstrap_with_duplicate_loan_profiles(
    spark, alike
):
    profiles = np.array(
        [(nsfs, cured) for nsfs in range(1, 11) for cured in range(nsfs + 1)]
    )
    transactions = (
        make_df(spark, "nsfs int, cured int", profiles.tolist())
        .selectExpr("*", f"explode(sequence(1, {alike})) AS copy")
        .selectExpr(
            "*",
            "concat_ws('-', nsfs, cured, copy) AS loan_id",
            "explode(sequence(1, nsfs)) n",
        )
        .selectExpr(
            "loan_id",
            "n <= cured AS resolved",
            "true AS first_nsf",
            "'A' AS nsf_source",
        )
        .selectExpr("*", "DATE '2024-03-01' AS posted_date", "'2024' AS posted_year")
    )
    ((low, high),) = values(
        cure_rate_confidence(transactions, DEFAULTS), "rate_low", "rate_high"
    )
    probs = np.full(len(profiles), 1 / len(profiles))
    totals = (
        np.random.default_rng(0).multinomial(alike * len(profiles), probs, 20_000)
        @ profiles
    )
    bounds = np.percentile(totals[:, 1] / totals[:, 0], [0.5, 6, 94, 99.5])
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_forecast_error_is_within_tolerance_of_last_quarter_baseline(
    spark, large_sample_dir
):
    columns = ["industry", "posted_date", "is_nsf"]
    report = (
        run_sql_definition(large_sample_dir, "report")
        .select(columns)
        .to_pandas()
        .fillna("(none)")
    )
    report["week"] = [
        (day - date(2026, 1, 5)).days // 7 for day in report["posted_date"]
    ]
    baseline_rate = (
        report[report["week"].between(-13, -1)].groupby("industry")["is_nsf"].mean()
    )
    weekly_groups = report.groupby(["industry", "week"])["is_nsf"]
    total_counts = weekly_groups.size()
    nsf_counts = weekly_groups.sum()
    forecast = values(
        queries.weekly_rate_forecast(spark, large_sample_dir).fillna("(none)")
    )
    assert len(forecast) == 8 * report[report["week"] < 0]["industry"].nunique()
    forecast_error = baseline_error = 0
    for industry, week_start, total_count, nsf_count, rate in forecast:
        key = (industry, (week_start - date(2026, 1, 5)).days // 7)
        assert (total_count, nsf_count) == (
            total_counts.get(key, 0),
            nsf_counts.get(key, 0),
        )
        assert 0 <= rate <= 1
        forecast_error += abs(nsf_count - total_count * rate)
        baseline_error += abs(nsf_count - total_count * baseline_rate.get(industry, 0))
    assert forecast_error <= 1.15 * baseline_error


def test_forecast_does_not_leak_data_from_forecast_horizon(spark):
    rows = [
        (None, "2026-01-04", False),
        (None, "2026-01-05", True),
        ("new", "2026-01-05", True),
    ]
    report = make_df(spark, "industry string, posted_date date, is_nsf boolean", rows)
    assert values(weekly_rate_forecast(report, date(2026, 1, 5), weeks=2)) == [
        (None, date(2026, 1, 5), 1, 1, 0.0),
        (None, date(2026, 1, 12), 0, 0, 0.0),
    ]


def test_absorption_probabilities_match_transition_matrix_powers(spark, sample_dir):
    transitions = (
        run_sql_definition(sample_dir, "dpd_roll_rates")
        .to_pandas()
        .query("to_stage != 'missing'")
    )
    counts = transitions.pivot_table(
        "loan_count", "from_stage", "to_stage", "sum", fill_value=0
    )
    stages = sorted({*counts.index, *counts.columns, "closed", "settled", "writtenoff"})
    transition_matrix = pd.DataFrame(np.eye(len(stages)), stages, stages)
    probs = counts.div(counts.sum(axis=1), axis=0)
    transition_matrix.loc[counts.index] = probs.reindex(columns=stages, fill_value=0.0)
    one_year, long_run = (
        pd.DataFrame(np.linalg.matrix_power(transition_matrix, months), stages, stages)
        for months in (12, 100_000)
    )
    actual = values(portfolio.eventual_writeoff_probability(spark, sample_dir))
    assert [row[:2] for row in actual] == sorted(counts.sum(axis=1).items())
    for stage, _, *projected in actual:
        absorption = long_run.loc[stage, ["closed", "settled", "writtenoff"]]
        assert projected == pytest.approx(
            [one_year.loc[stage, "writtenoff"], *absorption], abs=1e-9
        )


def test_stages_in_closed_cycle_have_zero_absorption_probability(spark):
    transitions = [
        ("current", "writtenoff", 1),
        ("current", "3-30", 3),
        ("current", "missing", 9),
    ]
    transitions += [("3-30", "31-60", 5), ("31-60", "3-30", 5)]
    rates = make_df(
        spark, "from_stage string, to_stage string, loan_count bigint", transitions
    )
    assert values(eventual_writeoff_probability(rates)) == [
        ("3-30", 5, 0, 0, 0, 0),
        ("31-60", 5, 0, 0, 0, 0),
        ("current", 4, 0.25, 0, 0, 0.25),
    ]
