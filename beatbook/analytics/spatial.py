"""Hotspot detection and spatial clustering. Coordinates are in metres; 0 marks a missing location."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from beatbook.functions.outcomes import arrests, total
from beatbook.functions.sums import sum_columns
from beatbook.operators.bounded import collect_at_most, create_small_dataframe
from beatbook.operators.keys import deduplicate_by_key
from beatbook.operators.regions import with_regions
from beatbook.storage.scratch import materialize

CELL_METRES = 250
KMEANS_STEPS = 10
MAX_CENTROIDS = 10_000

Centroids = dict[int, tuple[float, float]]


def get_geolocated_incidents(incidents: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated geolocated incidents with ``x``, ``y``, ``arrest`` and the given columns."""
    x = F.col("x_coordinate")
    y = F.col("y_coordinate")
    geolocated = incidents.filter((x > 0) & (y > 0))
    return deduplicate_by_key(
        geolocated, "incident_id", x.alias("x"), y.alias("y"), "arrest", *columns
    )


def find_hotspots(incidents: DataFrame, cell_metres: int = CELL_METRES) -> DataFrame:
    """Find connected regions of grid cells that each have more incidents than the average non-empty cell.

    Each region is identified by its cell with the lowest x, with ties broken by the lowest y.
    """
    cell_coords = (
        F.floor(F.col(axis) / cell_metres).alias(axis) for axis in ("x", "y")
    )
    cell_counts = materialize(
        get_geolocated_incidents(incidents)
        .groupBy(*cell_coords)
        .agg(total(), arrests()),
        "cells",
    )
    hotspot_cells = cell_counts.filter(
        F.col("total") > cell_counts.agg(F.avg("total")).scalar()
    )
    return (
        with_regions(hotspot_cells)
        .groupBy(F.col("region_x").alias("cell_x"), F.col("region_y").alias("cell_y"))
        .agg(F.count("*").alias("n_cells"), *sum_columns("total", "arrests"))
    )


def cluster_incident_locations(
    incidents: DataFrame, max_iterations: int = KMEANS_STEPS
) -> DataFrame:
    """Run k-means on geolocated incidents, initializing one centroid at each district's mean location.

    ``cluster_no`` is the centroid's initial district; ``total`` and ``arrests`` describe the incidents
    assigned to it in the last iteration. MLlib's ``KMeans`` does not accept initial centroids. Incidents are
    pre-aggregated by location, and each iteration is one pass over those points that shuffles a single row per
    centroid and task.
    """
    points = materialize(
        get_geolocated_incidents(incidents, "district")
        .groupBy("district", "x", "y")
        .agg(total(), arrests()),
        "spots",
    )
    clusters = _compute_centroids(
        points.dropna(subset=["district"]).withColumnRenamed("district", "cluster_no")
    )
    centroids = {
        cluster_no: (row.x, row.y) for cluster_no, row in sorted(clusters.items())
    }
    for _ in range(max_iterations if centroids else 0):
        clusters = _compute_centroids(_with_nearest_centroid(points, centroids))
        new_centroids = centroids | {
            cluster_no: (row.x, row.y) for cluster_no, row in clusters.items()
        }
        if new_centroids == centroids:
            break
        centroids = new_centroids
    counts = {
        cluster_no: (row.total, row.arrests) for cluster_no, row in clusters.items()
    }
    return create_small_dataframe(
        incidents.sparkSession,
        [
            (cluster_no, *centroid, *counts.get(cluster_no, (0, 0)))
            for cluster_no, centroid in centroids.items()
        ],
        "cluster_no int, centre_x double, centre_y double, total bigint, arrests bigint",
    )


def _compute_centroids(points: DataFrame) -> dict[int, Row]:
    weight = F.col("total").cast("double")
    weighted_means = [
        (F.sum(F.col(axis) * weight) / F.sum(weight)).alias(axis) for axis in ("x", "y")
    ]
    clusters = points.groupBy("cluster_no").agg(
        *weighted_means, *sum_columns("total", "arrests")
    )
    return {
        row.cluster_no: row
        for row in collect_at_most(clusters, MAX_CENTROIDS, "districts")
    }


def _with_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid. Ties go to the centroid listed first.

    Centroids are passed as data rather than literals so that every iteration reuses the same generated code.
    """
    coordinates = [
        coordinate for centroid in centroids.values() for coordinate in centroid
    ]
    centroids_df = create_small_dataframe(
        points.sparkSession, [[coordinates]], "places array<double>"
    )
    offsets = (
        (f"(x - places[{i}])", f"(y - places[{i + 1}])")
        for i in range(0, len(coordinates), 2)
    )
    squared_distances = ", ".join(f"{dx} * {dx} + {dy} * {dy}" for dx, dy in offsets)
    nearest_position = F.array_position("distances", F.array_min("distances")).cast(
        "int"
    )
    return (
        points.withColumn("places", centroids_df.scalar())
        .withColumn("distances", F.expr(f"array({squared_distances})"))
        .withColumn(
            "cluster_no", F.element_at(F.lit(list(centroids)), nearest_position)
        )
    )
