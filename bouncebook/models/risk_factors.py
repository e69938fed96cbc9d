"""Early-bounce odds ratios for each origination segment, controlling for the other segments."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    from_json,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from bouncebook.functions.dates import days_between, posting_day
from bouncebook.operators.joins import lookup
from bouncebook.operators.ordered import sort_with_rank
from bouncebook.runtime.scratch import materialize

FACTORS = (
    "repayment_schedule",
    "term_bucket",
    "origination_amount_bucket",
    "sales_bucket",
    "industry",
)

_COUNT_COLUMNS = ["loan_count", "bounced_count"]
_MAX_ITERATIONS = 2000


def with_early_bounce(
    loans: DataFrame, events: DataFrame, within_days: int
) -> DataFrame:
    """Add a ``bounced`` flag, true if the loan bounced within ``within_days`` of funding."""
    early_bounces = (
        events.select("loan_id", "posted_date")
        .distinct()
        .join(
            loans.select("loan_id", posting_day("loan_deposited_at").alias("funded")),
            "loan_id",
        )
        .filter(days_between("funded", "posted_date").between(0, within_days))
        .selectExpr("loan_id", "true AS bounced")
        .distinct()
    )
    return loans.join(early_bounces, "loan_id", "left").fillna(False, "bounced")


def compute_odds_ratios(loans: DataFrame) -> DataFrame:
    """Compute the odds ratio of ``bounced`` for every level of the ``FACTORS``, including null.

    Fits an L2-regularised logistic regression with one weight per level, minimising the summed log
    loss plus half the squared weights. Loans with identical factors are aggregated into one row, so
    iteration cost is independent of the loan count. Features are sparse and the levels stay
    distributed; only the weight vector is collected to the driver.
    """
    cells = materialize(
        loans.groupBy(*FACTORS)
        .agg(count("*"), count_if("bounced"))
        .toDF(*FACTORS, *_COUNT_COLUMNS)
    )
    levels = (
        cells.unpivot(_COUNT_COLUMNS, list(FACTORS), "factor", "level")
        .groupBy(struct("factor", "level").alias("name"))
        .agg(*[F.sum(column).alias(column) for column in _COUNT_COLUMNS])
    )
    levels = materialize(
        sort_with_rank(levels, "name").selectExpr(
            "name.*", *_COUNT_COLUMNS, "int(sort_rank - 1) AS term"
        )
    )
    weights = _create_term_weights_df(levels, _fit_logistic_regression(cells, levels))
    return levels.join(weights, "term").select(
        "factor", "level", *_COUNT_COLUMNS, exp("weight").alias("odds_ratio")
    )


def _create_term_weights_df(df: DataFrame, weights: np.ndarray) -> DataFrame:
    table = pa.table(
        {"term": np.arange(len(weights), dtype=np.int32), "weight": weights}
    )
    return df.sparkSession.createDataFrame(table)


def _fit_logistic_regression(cells: DataFrame, levels: DataFrame) -> np.ndarray:
    """Return the fitted weight of each term, or all zeros unless both classes are present."""
    num_features = levels.count()
    loan_count, bounced_count = cells.agg(*map(F.sum, _COUNT_COLUMNS)).first()
    if bounced_count in (0, loan_count):
        return np.zeros(num_features)
    examples = materialize(_build_training_examples(cells, levels)).withColumn(
        "features", _encode_sparse_vector(num_features)
    )
    # Spark minimises the mean loss, so the penalty is divided by the number of loans too.
    model = LogisticRegression(
        weightCol="loans",
        regParam=1 / loan_count,
        standardization=False,
        tol=1e-14,
        maxIter=_MAX_ITERATIONS,
    ).fit(examples)
    predictions = model.transform(examples).withColumn(
        "chance", vector_to_array(col("probability"))[1]
    )
    weights = model.coefficients.toArray()
    return weights + _newton_step(predictions, weights)


def _build_training_examples(cells: DataFrame, levels: DataFrame) -> DataFrame:
    """Return one row per cell and label, with its ``loans`` count and feature indices (``terms``)."""
    for factor in FACTORS:
        terms = levels.filter(col("factor") == factor).select("level", "term")
        cells = lookup(cells, terms.toDF(factor, f"{factor}_term"), [factor])
    terms = sort_array(array(*[f"{factor}_term" for factor in FACTORS])).alias("terms")
    outcomes = (
        "stack(2, 1D, bounced_count, 0D, loan_count - bounced_count) AS (label, loans)"
    )
    return cells.select(terms, expr(outcomes)).filter("loans > 0")


def _encode_sparse_vector(size: int) -> Column:
    """Encode ``terms`` as a multi-hot sparse vector. Spark SQL can only build one via JSON."""
    ones = "array_repeat(1D, size(terms))"
    vector = (
        f"named_struct('type', 0, 'size', {size}, 'indices', terms, 'values', {ones})"
    )
    vector_json = expr(f"to_json(named_struct('vector', {vector}))")
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _newton_step(predictions: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute a Newton correction for nearly converged weights.

    The optimiser stops when the mean loss converges, which a rare level in a large portfolio barely
    affects. One Newton step, solved as sparse least squares, converges those weights too: the
    examples supply the Hessian, and one extra row per term supplies its penalty and gradient.
    """
    intercept_index = len(weights)
    predictions = predictions.withColumn(
        "terms", array_append("terms", intercept_index)
    )
    hessian_rows = predictions.selectExpr(
        "terms", "0D AS label", "loans * chance * (1 - chance) AS stiffness"
    )
    gradient_rows = (
        predictions.select(
            explode("terms").alias("term"), expr("loans * (chance - label) AS slope")
        )
        .union(_create_term_weights_df(predictions, weights))
        .groupBy("term")
        .agg(
            F.sum("slope").alias("slope"),
            expr(f"if(term = {intercept_index}, 1e-4, 1D) AS stiffness"),
        )
        .selectExpr("array(term) AS terms", "-slope / stiffness AS label", "stiffness")
    )
    training = materialize(hessian_rows.union(gradient_rows).hint("rebalance"))
    step_model = LinearRegression(
        weightCol="stiffness",
        fitIntercept=False,
        solver="l-bfgs",
        tol=1e-12,
        maxIter=_MAX_ITERATIONS,
    ).fit(training.withColumn("features", _encode_sparse_vector(intercept_index + 1)))
    return step_model.coefficients.toArray()[:intercept_index]
