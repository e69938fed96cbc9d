"""Cluster loans that have bounced by behaviour, so collections can be tailored to each cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, count_if, lit

from bouncebook.functions.numbers import safe_divide
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import materialize

SHARE_COLUMNS = ["nsf_share", "cured_share", "repeat_share"]


def compute_behaviour_shares(transactions: DataFrame) -> DataFrame:
    """Compute the bounce, on-time cure and repeat bounce rates of each loan that has bounced."""
    nsf_count = count_if("is_nsf")
    return (
        transactions.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(
            safe_divide(nsf_count, count("*")).alias("nsf_share"),
            safe_divide(count_if("resolved"), nsf_count).alias("cured_share"),
            safe_divide(count_if(~col("first_nsf")), nsf_count).alias("repeat_share"),
        )
        .filter("nsf_share > 0")
    )


def cluster_loans(
    shares: DataFrame, num_clusters: int = 5, restarts: int = 6
) -> DataFrame:
    """Add a ``cluster_id`` using k-means on the unscaled shares, keeping the lowest-cost restart.

    Loans with identical shares are fitted as one weighted point. Clusters are numbered by ascending
    cured share, so that IDs are comparable across runs.
    """
    shares = materialize(shares)
    profiles = materialize(
        shares.groupBy(*SHARE_COLUMNS).count().sortWithinPartitions(*SHARE_COLUMNS)
    )
    num_clusters = min(num_clusters, profiles.count())
    if num_clusters < 2:
        return shares.withColumn("cluster_id", lit(0))
    assemble_features = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform
    points = assemble_features(profiles)
    fit_jobs = [
        partial(
            KMeans(k=num_clusters, weightCol="count", seed=seed, maxIter=100).fit,
            points,
        )
        for seed in range(restarts)
    ]
    best_model = min(
        run_concurrently(shares.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = best_model.clusterCenters()
    ranking = sorted(
        range(len(centroids)),
        key=lambda i: centroids[i][SHARE_COLUMNS.index("cured_share")],
    )
    cluster_id = (array_position(lit(ranking), col("prediction")) - 1).cast("int")
    return best_model.transform(assemble_features(shares)).select(
        *shares.columns, cluster_id.alias("cluster_id")
    )
