"""K-means clusters of embeddings in whole numbers, as built-in Spark expressions.

Every component becomes an integer, so distances and centroids are exact and do
not depend on how rows are spread over tasks. In each round the centroids stand
in the plan as literal arrays: the nearest one is found row by row without a
join, and the next centroids are column sums per cluster, combined before the
shuffle. Only those sums, one row per cluster, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.shared import stored

LARGEST = 2**27  # of a component: squared distances over 64 components then fit 64 bits


@dataclass
class Clusters:
    """``members``: ``vec_id``, ``cluster``, ``distance`` (squared) of every usable vector;
    ``summary``: one row per used cluster with its ``centroid``, ``size`` and ``inertia``."""

    members: DataFrame
    summary: DataFrame


def integer_points(vectors: DataFrame, n_components: int = 64, scale: int = 64, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale`` rounded down.

    Vectors are left out that are null, have another number of components, or hold
    one that is null, not finite or beyond ``LARGEST`` after scaling.
    """
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    # A comparison with NaN or an infinity fails; one with null is null and counts as failed.
    inside = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST / scale, F.lit(False)))
    return (vectors.where((F.size(vector_col) == n_components) & inside)
            .select(F.col(id_col).cast("long").alias("vec_id"), scaled.alias("point")))


def nearest(centroids: list[list[int]], point: str = "point") -> Column:
    """The nearest centroid as a struct of ``distance`` and ``cluster``; of equal distances the smaller number."""
    def squared(centroid: list[int]) -> Column:
        literal = F.array(*map(F.lit, centroid)).cast("array<bigint>")
        return F.aggregate(F.zip_with(point, literal, lambda a, b: (a - b) * (a - b)),
                           F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.array(*[
        F.struct(squared(centroid).alias("distance"), F.lit(number).alias("cluster"))
        for number, centroid in enumerate(centroids)]))


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The mean of every centroid's points, rounded down; centroids without points stay."""
    sums = [F.sum(F.get("point", F.lit(i))).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    rows = (points.select(nearest(centroids)["cluster"].alias("cluster"), "point")
            .groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect())
    means = {row.cluster: [total // row.n for total in row[2:]] for row in rows}
    return [means.get(number, centroid) for number, centroid in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, n_clusters: int = 16, rounds: int = 3, seed: int = 1,
                    n_components: int = 64, scale: int = 64, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> Clusters:
    """Clusters of all usable vectors (see ``integer_points``).

    The first centroids are the points whose ``seed`` and id have the smallest
    SHA-256, so reruns agree. With fewer points than clusters every point starts
    one; without any, both tables are empty. Repeated rows count each. Other
    columns are ignored, whatever their names.
    """
    spark = vectors.sparkSession
    points = stored(integer_points(vectors, n_components, scale, id_col, vector_col), "cluster-points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(n_clusters)
    centroids = [row.point for row in first.select("point").collect()]
    for _ in range(rounds if centroids else 0):
        centroids = moved(points, centroids)
    if centroids:
        found = stored(points.select("vec_id", nearest(centroids).alias("found")), "cluster-members")
        members = found.select("vec_id", "found.cluster", "found.distance")
    else:
        members = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
    totals = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()
    summary = spark.createDataFrame(
        [(row.cluster, centroids[row.cluster], row.n, row.inertia) for row in totals],
        "cluster int, centroid array<bigint>, size bigint, inertia bigint")
    return Clusters(members, summary)
