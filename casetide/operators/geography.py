"""Spatial statistics based on municipal borders and mergers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.definitions import ALERT_THRESHOLD, CODE_COLUMN
from casetide.functions.measures import log_count, per_100k, safe_divide, sum_columns
from casetide.operators.daily import aggregate_daily_cases
from casetide.operators.graph import Adjacency, resolve_chain_ends, connected_components
from casetide.operators.incidence import find_weekly_hotspots, compute_weekly_incidence
from casetide.operators.windows import window_statistics
from casetide.partitioning import with_group_totals
from casetide.workspace import checkpoint

# Moran's I is constant on a complete graph, so any computed variance is floating-point error.
MIN_VARIANCE = 1e-14


def border_graph(borders: DataFrame) -> Adjacency:
    """Build the adjacency graph of municipalities that share a border."""
    return Adjacency(borders.select(CODE_COLUMN, "neighbour_code"))


def compute_neighbourhood_incidence(
    reports: DataFrame, register: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute weekly incidence per municipality, alone and pooled with its reporting neighbours."""
    weekly = checkpoint(
        compute_weekly_incidence(reports, register).select(
            CODE_COLUMN, "week_start", "cases", "population"
        )
    )
    own_rate = F.max(
        F.when(F.col(CODE_COLUMN) == F.col("neighbour"), per_100k("cases"))
    )
    return (
        border_graph(borders)
        .step(weekly, CODE_COLUMN, stay=True)
        .groupBy("neighbour", "week_start")
        .agg(
            own_rate.alias("cases_per_100k"),
            (F.count("*") - 1).alias("n_neighbours"),
            *sum_columns(["cases", "population"]),
        )
        .filter(F.col("cases_per_100k").isNotNull())
        .withColumnRenamed("neighbour", CODE_COLUMN)
        .withColumn("pooled_per_100k", per_100k("cases"))
        .drop("cases", "population")
    )


def compute_spatial_autocorrelation(
    reports: DataFrame, register: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute weekly Moran's I of log incidence, the similarity of adjacent municipalities.

    It is near 0 under spatial randomness and near 1 when high and low incidence are clustered.
    ``z_score`` is its distance from the value expected under randomness, in standard deviations
    (Cliff and Ord, 1981). Both are null if no two reporting municipalities are adjacent, or if all
    have the same incidence.
    """
    log_incidence = log_count("cases_per_100k").alias("level")
    weekly = checkpoint(
        compute_weekly_incidence(reports, register).select(
            CODE_COLUMN, "week_start", log_incidence
        )
    )
    # One row per week, so safe to broadcast. Centring avoids catastrophic cancellation below.
    means = F.broadcast(weekly.groupBy("week_start").agg(F.avg("level").alias("mean")))
    centred = weekly.join(means, "week_start").withColumn(
        "level", F.col("level") - F.col("mean")
    )
    is_self = F.col(CODE_COLUMN) == F.col("neighbour")
    value = F.col("own")
    spatial_lag = F.col("around")
    degree = F.col("degree")
    # Sum of the products of both endpoints' deviations from the mean, over all directed edges.
    cross_products = (
        F.sum(value * spatial_lag)
        - 2 * F.avg(value) * F.sum(spatial_lag)
        + F.avg(value) ** 2 * F.sum(degree)
    )
    n = F.count("*").cast("double")
    total_weight = F.sum(degree).cast("double")
    morans_i = F.when(
        F.max(value) > F.min(value),
        safe_divide(cross_products, total_weight * F.var_pop(value)),
    )
    expected_i = safe_divide(F.lit(-1), n - 1)
    second_moment = safe_divide(
        2 * n * n * total_weight - 4 * n * F.sum(degree**2) + 3 * total_weight**2,
        (n * n - 1) * total_weight**2,
    )
    variance = second_moment - expected_i**2
    z_score = F.when(
        variance > MIN_VARIANCE, (morans_i - expected_i) / F.sqrt(variance)
    )
    return (
        border_graph(borders)
        .step(centred, CODE_COLUMN, stay=True)
        .groupBy("neighbour", "week_start")
        .agg(
            F.max(F.when(is_self, F.col("level"))).alias("own"),
            F.sum(F.when(~is_self, F.col("level"))).alias("around"),
            F.count_if(~is_self).alias("degree"),
        )
        .filter(value.isNotNull())
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_municipalities"),
            F.expr("sum(degree) div 2").alias("n_borders"),
            morans_i.alias("morans_i"),
            z_score.alias("z_score"),
        )
    )


def find_hotspot_clusters(
    reports: DataFrame,
    register: DataFrame,
    borders: DataFrame,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Assign each weekly hotspot to its connected cluster of adjacent hotspots.

    A cluster is identified by its smallest municipality code and may span the whole country.
    """
    graph_id = F.unix_date("week_start").cast("bigint").alias("graph")
    hotspots = checkpoint(
        find_weekly_hotspots(reports, register, threshold).select(
            "*", graph_id, F.col(CODE_COLUMN).alias("node")
        )
    )
    nodes = hotspots.select("graph", "node")
    edges = (
        border_graph(borders)
        .step(nodes, "node")
        .filter(F.col("node") < F.col("neighbour"))
        .join(nodes.toDF("graph", "neighbour"), ["graph", "neighbour"], "left_semi")
    )
    members = hotspots.join(
        connected_components(edges), ["graph", "node"], "left"
    ).select(
        "week_start",
        CODE_COLUMN,
        "cases",
        F.coalesce("component", "node").alias("component"),
    )
    clusters = with_group_totals(
        members,
        ["week_start", "component"],
        salt=CODE_COLUMN,
        cluster_code=(F.min, CODE_COLUMN),
        cluster_size=(F.sum, F.lit(1)),
        cluster_cases=(F.sum, "cases"),
    )
    return clusters.drop("component", "cases")


def track_outbreaks(clusters: DataFrame) -> DataFrame:
    """Link the output of ``find_hotspot_clusters`` over time into one row per outbreak and week.

    Clusters in consecutive weeks that share a municipality belong to the same outbreak, including
    across merges and splits. An outbreak is identified by its ``first_week`` and ``origin_code``,
    the smallest code in that week.
    """
    cluster_keys = ["week_start", "cluster_code"]
    clusters = checkpoint(clusters)
    cluster_nodes = checkpoint(
        clusters.filter(F.col(CODE_COLUMN) == F.col("cluster_code"))
        .select(*cluster_keys, "cluster_size", "cluster_cases")
        .withColumn("node", F.monotonically_increasing_id())
    )
    municipality_window = Window.partitionBy(CODE_COLUMN).orderBy("week_start")
    continues_next_week = (
        F.datediff(F.lead("week_start").over(municipality_window), "week_start") == 7
    )
    edges = (
        clusters.join(cluster_nodes, cluster_keys)
        .select(
            "node",
            F.when(continues_next_week, F.lead("node").over(municipality_window)).alias(
                "neighbour"
            ),
        )
        .filter(F.col("neighbour").isNotNull())
        .distinct()
        .withColumn("graph", F.lit(0).cast("bigint"))
    )
    outbreak_window = Window.partitionBy("outbreak").orderBy("week_start")
    return (
        cluster_nodes.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("outbreak"), "week_start")
        .agg(
            F.min("cluster_code").alias("least_code"),
            F.count("*").alias("n_regions"),
            F.sum("cluster_size").alias("n_municipalities"),
            F.sum("cluster_cases").alias("cases"),
        )
        .select(
            F.first("week_start").over(outbreak_window).alias("first_week"),
            F.first("least_code").over(outbreak_window).alias("origin_code"),
            "week_start",
            "n_regions",
            "n_municipalities",
            "cases",
        )
    )


def find_hotspot_buffer_zones(
    reports: DataFrame,
    register: DataFrame,
    borders: DataFrame,
    max_hops: int = 3,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Return each code within ``max_hops`` borders of a weekly hotspot, with its nearest hotspot.

    Runs a multi-source breadth-first search, breaking ties by the smallest hotspot code. The cost
    therefore scales with the size of the zones rather than the number of hotspot-code pairs.
    """
    graph = border_graph(borders)
    keys = ["week_start", CODE_COLUMN]
    frontier = checkpoint(
        find_weekly_hotspots(reports, register, threshold).select(
            *keys, F.col(CODE_COLUMN).alias("hotspot_code")
        )
    )
    zones = frontier.withColumn("crossings", F.lit(0))
    for hops in range(1, max_hops + 1):
        frontier = (
            graph.step(frontier, CODE_COLUMN)
            .groupBy("week_start", F.col("neighbour").alias(CODE_COLUMN))
            .agg(F.min("hotspot_code").alias("hotspot_code"))
            .join(zones, keys, "left_anti")
        )
        if hops < max_hops:
            frontier = checkpoint(frontier)
        zones = zones.unionByName(frontier.withColumn("crossings", F.lit(hops)))
    return zones.select(*keys, "crossings", "hotspot_code")


def resolve_current_codes(register: DataFrame) -> DataFrame:
    """Map each registered code to the ``current_code`` at the end of its merger chain."""
    edges = register.select(
        F.col(CODE_COLUMN).alias("node"), F.col("successor_code").alias("successor")
    )
    return resolve_chain_ends(edges).toDF(CODE_COLUMN, "current_code")


def compute_merged_municipality_statistics(
    reports: DataFrame, register: DataFrame
) -> DataFrame:
    """Compute sliding case statistics per current municipality, with its member code count."""
    code_mapping = checkpoint(resolve_current_codes(register))
    member_counts = code_mapping.groupBy("current_code").agg(
        F.count("*").alias("n_members")
    )
    daily = (
        aggregate_daily_cases(reports, CODE_COLUMN)
        .join(code_mapping, CODE_COLUMN)
        .groupBy("current_code", "report_date")
        .agg(F.sum("cases").alias("cases"))
    )
    stat_cols = ["n_members", "n_days", "cases", "cases_avg", "cases_stddev"]
    return (
        window_statistics(daily, ["current_code"], ["cases"])
        .join(member_counts, "current_code")
        .select("current_code", "window_date", *stat_cols)
    )
