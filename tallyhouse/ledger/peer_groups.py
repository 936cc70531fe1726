"""Cluster properties into peer groups by their spending distribution across expense groups."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tallyhouse.ledger.entries import expense_group_entries
from tallyhouse.session import cached, map_concurrently
from tallyhouse.sources.folders import materialize

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 20
_PROFILES_PER_TASK = 50_000
# Equal ratios can differ in the last bit of a double, so round them to compare equal.
_SHARE_DECIMAL_PLACES = 13


def build_spending_profiles(lines: DataFrame) -> DataFrame:
    """Sum each property's positive expenses (``despesa``), with ``shares`` per group in use."""
    spending = materialize(
        expense_group_entries(lines)
        .filter(col("valor") > 0)
        .groupBy("id_condominio", "grupo")
        .agg(F.sum("valor").alias("total"))
        .groupBy("id_condominio")
        .agg(
            F.sum("total").alias("despesa"),
            map_from_entries(collect_list(struct("grupo", "total"))).alias("totals"),
        )
    )
    # Group numbers have at most four digits, which bounds the size of this list and the maps above.
    group_rows = spending.select(explode(map_keys("totals"))).distinct().collect()
    groups = lit(sorted(group for (group,) in group_rows)).cast("array<int>")

    def compute_share(group: Column) -> Column:
        total = coalesce(col("totals")[group].cast("double"), lit(0.0))
        return F.round(total / col("despesa").cast("double"), _SHARE_DECIMAL_PLACES)

    return spending.select(
        "id_condominio", "despesa", transform(groups, compute_share).alias("shares")
    )


def assign_peer_groups(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the profiles into at most ``num_clusters`` peer groups.

    ``perfil`` numbers the groups from 1, ordered by their smallest property id. ``distancia`` is
    the Euclidean distance from a property's profile to its cluster centroid.
    """
    clustered = materialize(_assign_clusters(profiles, num_clusters))
    # Sum shares as decimals so that the mean does not depend on row order.
    mean_share = F.sum(col("share").cast("decimal(21,20)")).cast("double") / count("*")
    centroids = (
        clustered.select(
            "cluster", "id_condominio", posexplode("shares").alias("axis", "share")
        )
        .groupBy("cluster", "axis")
        .agg(F.min("id_condominio").alias("first"), mean_share.alias("mean"))
        .groupBy("cluster", "first")
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"))
    )
    sorted_centroids = centroids.select(
        sort_array(collect_list(struct("first", "cluster", "centre")))
    )
    diffs = zip_with(
        "shares",
        element_at("centres.centre", col("perfil")),
        lambda share, mean: share - mean,
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    return (
        clustered.withColumn("centres", sorted_centroids.scalar())
        .withColumn(
            "perfil", array_position("centres.cluster", col("cluster")).cast("int")
        )
        .select("id_condominio", "despesa", "perfil", distance.alias("distancia"))
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    # Seeded initialisation samples by position, so partitioning and order must be deterministic.
    num_partitions = math.ceil(profiles.count() / _PROFILES_PER_TASK)
    if num_partitions == 0:
        return profiles.withColumn("cluster", lit(0))
    partitioned = profiles.repartition(
        num_partitions, "id_condominio"
    ).sortWithinPartitions("id_condominio")
    features = array_to_vector(col("shares")).alias("features")

    with cached(partitioned.select(features)) as training_data:

        def fit(seed: int) -> KMeansModel:
            kmeans = KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=_MAX_ITERATIONS,
                predictionCol="cluster",
            )
            return kmeans.fit(training_data)

        models = map_concurrently(profiles.sparkSession, fit, _SEEDS)
    # Round costs before comparing, as their last digits depend on task completion order.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(profiles.select("*", features)).drop("features")
