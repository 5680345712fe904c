"""Cluster viewers by genre preference, using k-means on each genre's share of their events."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructField, StructType

from playtrail.operators.joins import lookup
from playtrail.operators.ordered import with_row_number
from playtrail.schemas import Table
from playtrail.sources.dataset import read_input
from playtrail.sources.scratch import ScratchTable, materialize
from playtrail.sources.warehouse import Warehouse

NUM_CLUSTERS = 6

TASTE_CLUSTERS = Table(
    "taste_clusters",
    {
        "cluster_id": "int",
        "cluster_size": "bigint",
        "genre": "string",
        "mean_share": "double",
    },
    key=("cluster_id", "genre"),
)


def viewer_profiles(genre_counts: DataFrame) -> DataFrame:
    """Return each user's `event_count`, `top_genre` and a `features` vector of genre shares.

    Each genre is one dimension. The vectors are sparse, so storage scales with the number of
    genres a user watches rather than the total number of genres.
    """
    genres = with_row_number(
        genre_counts.select("genre").distinct(), ["genre"], "dimension"
    )
    genres = materialize(genres, "genres")
    genre_sort_key = struct((-col("events")).alias("rarity"), "genre")
    indexed_count = struct(
        (col("dimension") - 1).cast("int").alias("dimension"), "events"
    )
    users = (
        lookup(genre_counts, genres, ["genre"], "inner")
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.min(genre_sort_key)["genre"].alias("top_genre"),
            sort_array(collect_list(indexed_count)).alias("counts"),
        )
    )
    # Match MLlib's sparse vector storage layout so the struct can be read back as a VectorUDT.
    sparse_vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(genres.count()).alias("size"),
        col("counts.dimension").alias("indices"),
        transform("counts.events", lambda count: count / col("event_count")).alias(
            "values"
        ),
    )
    schema = StructType(
        [*users.drop("counts").schema, StructField("features", VectorUDT())]
    )
    profiles = users.withColumn("features", sparse_vector).drop("counts")
    return ScratchTable(users.sparkSession, "viewer-profiles").fill(profiles, schema)


def cluster_viewers(
    events: DataFrame, warehouse: Warehouse, clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Assign a `cluster_id` to each user who has events with a non-null genre.

    Each cluster's size and mean genre shares are written to `taste_clusters`.
    """
    grouped = events.filter(isnotnull("genre")).groupBy("user_id", "genre")
    genre_counts = materialize(
        grouped.agg(F.count("*").alias("events")), "genre-counts"
    )
    profiles = viewer_profiles(genre_counts)

    if profiles.isEmpty():
        viewers = profiles.withColumn("cluster_id", lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(k=clusters, seed=seed, maxIter=50, solver="row")
        viewers = (
            k_means.setPredictionCol("cluster_id").fit(profiles).transform(profiles)
        )
    viewers = viewers.select("user_id", "event_count", "top_genre", "cluster_id")
    warehouse.replace(TASTE_CLUSTERS, describe_clusters(viewers, genre_counts))
    return viewers


def describe_clusters(viewers: DataFrame, genre_counts: DataFrame) -> DataFrame:
    """Return the cluster size and mean genre share for each cluster and genre its users watch."""
    cluster_sizes = viewers.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    share_totals = (
        lookup(genre_counts, viewers, ["user_id"])
        .groupBy("cluster_id", "genre")
        .agg(F.sum(col("events") / col("event_count")).alias("shares"))
    )
    cluster_stats = lookup(share_totals, cluster_sizes, ["cluster_id"])
    return cluster_stats.withColumn("mean_share", col("shares") / col("cluster_size"))


def run_cluster_viewers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster the viewers in the event log by genre preference (six clusters by default)."""
    events = read_input(spark, data_dir, "viewing_events")
    return cluster_viewers(events, Warehouse.at(spark, target), clusters)
