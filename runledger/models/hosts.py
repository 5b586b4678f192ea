"""Cluster hosts by their distribution of task outcomes."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.summaries import host_results
from runledger.plans import views
from runledger.session import run_concurrently
from runledger.sources.files import materialize, resolve_output_dir, write_table
from runledger.sources.tables import Tables
from runledger.vocabulary import TASK_OUTCOMES

# K-means can converge to a poor local optimum, so fit with this many seeds and keep the best model.
RESTARTS = 3


def _fit_centers(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return the cluster centers, sorted by descending ``ok`` rate."""
    if profiles.isEmpty():
        return [[0.0] * len(TASK_OUTCOMES)]
    features_df = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, tol=1e-3).fit, features_df)
        for seed in range(RESTARTS)
    )
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = (center.tolist() for center in best_model.clusterCenters())
    return sorted(centers, key=lambda center: -center[TASK_OUTCOMES.index("ok")])


def _nearest_center(profile: Column, centers: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum(F.pow(profile[i] - rate, 2) for i, rate in enumerate(center))
            for center in centers
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def host_behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    num_clusters: int = 4,
    min_results: int = 10,
) -> DataFrame:
    """Cluster hosts by the rate of each task outcome. Cluster 0 has the highest ``ok`` rate.

    Each cluster's size and mean profile are written to ``host_clusters``.
    """
    result_count = F.count("*")
    outcome_rates = F.array(
        *(F.count_if(F.col("outcome") == name) / result_count for name in TASK_OUTCOMES)
    )
    profiles = materialize(
        host_results(views.get_matched_host_events(Tables(spark, data_dir)))
        .groupBy("host_id")
        .agg(result_count.alias("results"), outcome_rates.alias("profile"))
        .filter(F.col("results") >= min_results)
    )
    profile = F.col("profile")
    assigned = profiles.withColumn(
        "cluster", _nearest_center(profile, _fit_centers(profiles, num_clusters))
    )
    cluster_summary = assigned.groupBy("cluster").agg(
        F.count("*").alias("hosts"),
        *(
            F.avg(profile[i]).alias(f"{name}_share")
            for i, name in enumerate(TASK_OUTCOMES)
        ),
    )
    write_table(cluster_summary, resolve_output_dir(spark, output), "host_clusters")
    return assigned.select("host_id", "results", "cluster")
