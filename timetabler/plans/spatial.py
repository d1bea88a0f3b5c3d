"""Stops in space: walking-transfer clusters and learned service areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.operators.graph import connected_components, near_pairs
from timetabler.session import shared_dir
from timetabler.sources.feed import Feed, read_feed

TRANSFER_RADIUS_M = 150.0


def located_stops(stops: DataFrame) -> DataFrame:
    """Stops with usable coordinates (non-null and both non-zero)."""
    return stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull()
                       & (F.col("stop_lat") != 0.0) & (F.col("stop_lon") != 0.0))


def transfer_clusters(stops: DataFrame, radius_m: float = TRANSFER_RADIUS_M) -> DataFrame:
    """(stop_id, cluster_id): connected components of stops within
    ``radius_m`` of each other, named by their smallest stop id.

    Stops sharing exact coordinates are merged first, so a crowd of stops at
    one point costs no pairs; only distinct positions are compared."""
    located = located_stops(stops)
    positions = (located.groupBy("stop_lat", "stop_lon").agg(F.min("stop_id").alias("id"))
                 .select("id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")))
    edges = near_pairs(positions, radius_m)
    components = connected_components(positions.select("id"), edges)
    at_position = (located.select("stop_id", "stop_lat", "stop_lon")
                   .join(positions.withColumnRenamed("lat", "stop_lat").withColumnRenamed("lon", "stop_lon"),
                         ["stop_lat", "stop_lon"])
                   .join(components, "id").select("stop_id", "component"))
    return (stops.select("stop_id").join(at_position, "stop_id", "left")
            .select("stop_id", F.coalesce("component", "stop_id").alias("cluster_id")))


def transfer_clusters_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return transfer_clusters(read_feed(spark, feed_dir).stops)


def stop_area_clusters(feed: Feed, k: int = 20, route_weight_km: float = 2.0, seed: int = 7) -> DataFrame:
    """Learn service areas: k-means over each located stop's position (in
    km) and the routes serving it (hashed, unit length, weighted so that
    serving entirely different routes counts like ``route_weight_km`` of
    distance).  Returns (stop_id, area_id, routes_served); stops without
    coordinates get no area.  The routes of each stop are worked out once, for
    both the fit and the areas."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
    from pyspark.ml.functions import array_to_vector, vector_to_array

    shared_dir(feed.stops.sparkSession)
    located = located_stops(feed.stops).select("stop_id", "stop_lat", "stop_lon")
    served = (feed.stop_times.select("stop_id", "trip_id")
              .join(feed.trips.select("trip_id", "route_id").distinct(), "trip_id")
              .groupBy("stop_id").agg(F.array_sort(F.collect_set("route_id")).alias("route_ids")))
    rows = (located.join(served, "stop_id", "left")
            .withColumn("route_ids", F.coalesce("route_ids", F.array().cast("array<string>")))
            .withColumns({"y_km": F.col("stop_lat") * 110.574,
                          "x_km": F.col("stop_lon") * 111.320 * F.cos(F.radians("stop_lat"))})
            .checkpoint())
    hashed = HashingTF(inputCol="route_ids", outputCol="_tf", numFeatures=256).transform(rows)
    unit = Normalizer(inputCol="_tf", outputCol="_routes", p=2.0).transform(hashed)
    weighted = unit.withColumn("_w", F.lit(route_weight_km))
    assembled = VectorAssembler(inputCols=["x_km", "y_km", "_routes"], outputCol="_v",
                                handleInvalid="keep").transform(weighted)
    arr = vector_to_array("_v")
    scaled = assembled.withColumn("features", array_to_vector(F.concat(
        F.slice(arr, 1, 2), F.transform(F.slice(arr, 3, 256), lambda v: v * F.col("_w")))))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="area_id").fit(scaled)
    areas = model.transform(scaled).select("stop_id", F.col("area_id").cast("int"),
                                           F.size("route_ids").alias("routes_served"))
    return feed.stops.select("stop_id").join(areas, "stop_id", "left")


def stop_area_clusters_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stop_area_clusters(read_feed(spark, feed_dir))
