"""Compare municipalities by their age profile: the share of the population in each age band."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.ages import N_BANDS, population_in_age_range
from censario.functions.measures import safe_ratio
from censario.model.vocabulary import ELDERLY_AGES
from censario.operators.neighbours import nearest_neighbours
from censario.operators.reshape import last_per_key
from censario.plans.series import build_age_tables_from_feed
from censario.storage import materialise


def build_latest_profiles(
    age_lines_df: DataFrame, min_population: int = 1
) -> DataFrame:
    """Materialise each code's latest ``profile`` with all bands and at least ``min_population``."""
    age_tables_df = build_age_tables_from_feed(age_lines_df).withColumn(
        "population", population_in_age_range("counts")
    )
    eligible_df = age_tables_df.filter(F.col("population") >= min_population)
    latest_df = last_per_key(
        eligible_df, ["cod_espazo"], ["tempo"], ["tempo", "population", "counts"]
    )
    profiles_df = latest_df.select(
        "cod_espazo",
        "tempo",
        safe_ratio(population_in_age_range("counts", ELDERLY_AGES), "population").alias(
            "elderly_share"
        ),
        F.transform("counts", lambda count: count / F.col("population")).alias(
            "profile"
        ),
    )
    return materialise(profiles_df, "age-profiles")


def find_nearest_neighbours(profiles_df: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Find each code's approximate nearest neighbours by profile. Recall is about 98%."""
    points_df = profiles_df.select(
        F.col("cod_espazo").alias("id"), F.col("profile").alias("vector")
    )
    neighbours_df = nearest_neighbours(points_df, n_neighbours)
    neighbours_df = neighbours_df.toDF(
        "cod_espazo", "peer_code", "distance", "peer_rank"
    )
    return neighbours_df.join(profiles_df, "cod_espazo").select(
        "cod_espazo", "peer_rank", "tempo", "peer_code", "distance"
    )


def assign_clusters(
    profiles_df: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id``, using the best of ``n_init`` runs to avoid poor local optima."""
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    models = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id").fit(features_df)
        for seed in range(n_init)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def describe_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and mean profile."""
    band_means = [F.avg(F.col("profile")[band]) for band in range(N_BANDS)]
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("n_municipalities"),
        F.array(*band_means).alias("mean_profile"),
    )
