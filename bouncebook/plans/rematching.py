"""Iterative rematching of plans left unmatched by the one-to-one attribution."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, struct

from bouncebook.operators.joins import lookup, semi_join
from bouncebook.plans.attribution import (
    attribute_plans,
    best_candidates,
    nsf_eligibility_segments,
    prefilter_eligibility_segments,
)
from bouncebook.plans.plan_types import plan_timing
from bouncebook.runtime.scratch import materialize, materialize_result
from bouncebook.settings import Settings

_PLAN_COLUMNS = ("pp_guid", "plan_start", "plan_end", "plan_type", "plan_category")


def rematch_plans(nsfs: DataFrame, plans: DataFrame, settings: Settings) -> DataFrame:
    """Repeat attribution on the unmatched plans and NSFs until no more matches are possible.

    ``match_round`` numbers the rounds from 1, and each round makes at least one match. The NSF
    eligibility segments are computed once. Each round materializes a single table holding its
    matches, the next-best candidates for unmatched plans, and the unmatched NSFs of loans that
    still had candidates. That table is the only input to the next round.
    """

    def run_all_rounds() -> DataFrame:
        prefiltered = prefilter_eligibility_segments(
            nsf_eligibility_segments(nsfs.distinct(), settings), plans
        )
        segments = materialize(prefiltered)
        round_results = []
        candidates = materialize(best_candidates(segments, plans))
        while not round_results or not candidates.isEmpty():
            state = materialize(_run_matching_round(segments, candidates))
            matches, segments, candidates = (
                state.filter(isnotnull(column)).select(f"{column}.*")
                for column in state.columns
            )
            round_results.append(
                matches.withColumn("match_round", lit(len(round_results) + 1))
            )
        return reduce(DataFrame.union, round_results)

    return materialize_result(nsfs.sparkSession, run_all_rounds)


def _run_matching_round(segments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Run one round. Each output row sets one struct: ``matched``, ``opening`` or ``candidate``."""
    matches = attribute_plans(candidates)
    unmatched_plans = candidates.join(matches, "pp_guid", "left_anti").select(
        "loan_id", *_PLAN_COLUMNS, plan_timing("plan_category").alias("timing")
    )
    active_segments = semi_join(segments, candidates, ["loan_id"])
    unmatched_segments = lookup(
        active_segments,
        matches.select("transaction_id"),
        ["transaction_id"],
        "left_anti",
    )
    outputs = {
        "matched": matches,
        "opening": unmatched_segments,
        "candidate": best_candidates(unmatched_segments, unmatched_plans),
    }
    struct_dfs = [df.select(struct("*").alias(name)) for name, df in outputs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )
