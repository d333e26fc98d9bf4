"""Clustering of municipalities by the shape of their epidemic curves."""

from itertools import pairwise
from math import sqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.operators.daily import aggregate_weekly_cases
from casetide.workspace import checkpoint


def build_epidemic_curves(reports: DataFrame, min_cases: int = 100) -> DataFrame:
    """Return each municipality's ``total_cases`` and ``curve``, its cumulative case share by week.

    Negative weekly counts are clamped to 0. All curves are flat in a week with no reports, so that
    week is omitted and the preceding week's weight is increased, which preserves all distances.
    """
    weekly_df = checkpoint(
        aggregate_weekly_cases(reports).withColumn(
            "cases", F.greatest("cases", F.lit(0))
        )
    )
    # Safe to collect to the driver: there is only one value per calendar week.
    weeks = weekly_df.agg(F.sort_array(F.collect_set("week_start"))).first()[0]
    weights = [
        sqrt((next_week - week).days / 7) for week, next_week in pairwise(weeks)
    ] + [1.0]
    window = Window.partitionBy("municipality").orderBy("week_start")
    week_index = F.array_position(
        F.lit(weeks).cast("array<date>"), F.col("week_start")
    ).cast("int")
    # Forward-fill each running total until the next reported week. Totals never decrease, so
    # sorting by value restores chronological order.
    fill_length = F.lead("place", 1, len(weeks) + 1).over(window) - F.col("place")
    filled_totals = F.array_repeat(F.sum("cases").over(window), fill_length)
    leading_zeros = F.array_repeat(F.lit(0), F.min("place") - 1)
    weighted_shares = F.zip_with(
        "reached",
        F.lit(weights),
        lambda cases, weight: weight * cases / F.col("total_cases"),
    )
    return (
        weekly_df.withColumn("place", week_index)
        .withColumn("step", filled_totals)
        .groupBy("municipality")
        .agg(
            F.sum("cases").alias("total_cases"),
            F.concat(
                leading_zeros, F.sort_array(F.flatten(F.collect_list("step")))
            ).alias("reached"),
        )
        .filter(F.col("total_cases") >= max(min_cases, 1))
        .select("municipality", "total_cases", weighted_shares.alias("curve"))
    )


def cluster_epidemic_curves(
    reports: DataFrame, num_clusters: int = 5, min_cases: int = 100, seed: int = 1
) -> DataFrame:
    """Cluster epidemic curves with k-means and compute each curve's distance to its centroid."""
    curves_df = checkpoint(build_epidemic_curves(reports, min_cases))
    curves_df = curves_df.withColumn("features", array_to_vector(F.col("curve")))
    if curves_df.isEmpty():
        clustered_df = curves_df.withColumn("cluster_no", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster_no"
        )
        clustered_df = kmeans.fit(curves_df).transform(curves_df)
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids_df = clustered_df.groupBy("cluster_no").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with(
        "curve", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(F.broadcast(centroids_df), "cluster_no").select(
        "municipality", "total_cases", "cluster_no", distance.alias("distance")
    )
