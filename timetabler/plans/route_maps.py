"""Routes as lines on a map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.operators.graph import haversine_m
from timetabler.plans.network import trip_patterns
from timetabler.session import new_run_dir
from timetabler.sources.feed import Feed, read_feed
from timetabler.sources.sinks import write_geojson_lines


def route_lines(feed: Feed) -> DataFrame:
    """Per route and direction, the line through the stops of the pattern that
    most of its trips follow; ties go to the longer pattern, then to the first
    in text order.  Stops without a usable position are left out of the line.

    Trips are counted per pattern before patterns are compared, so a busy
    route sends one row for each of its patterns, not for each trip."""
    trips = feed.trips.select("trip_id", "route_id", "direction_id").distinct()
    counted = (trip_patterns(feed.stop_times).join(trips, "trip_id").groupBy("route_id", "direction_id", "stops")
               .agg(F.count(F.lit(1)).alias("trips")))
    best = F.min(F.struct((-F.col("trips")).alias("fewer"), (-F.size("stops")).alias("shorter"), "stops"))
    chosen = counted.groupBy("route_id", "direction_id").agg(best.alias("best"))
    located = (feed.stops.where("stop_lat != 0 and stop_lon != 0 and stop_lat is not null and stop_lon is not null")
               .select("stop_id", F.struct(F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat")).alias("point")))
    points = (chosen.select("route_id", "direction_id", F.posexplode("best.stops").alias("at", "stop_id")).join(located, "stop_id")
              .groupBy("route_id", "direction_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "point"))), lambda p: p["point"]).alias("points"))
              .select(F.struct("route_id", "direction_id").alias("line"), "points"))
    names = feed.routes.select("route_id", "route_short_name")
    none = F.array().cast("array<struct<lon:double,lat:double>>")
    lines = (chosen.withColumn("line", F.struct("route_id", "direction_id")).join(points, "line", "left").join(names, "route_id", "left")
             .select("route_id", "direction_id", "route_short_name", (-F.col("best.fewer")).alias("trips"), F.coalesce("points", none).alias("points")))
    hops = F.zip_with(F.slice("points", 1, F.greatest(F.size("points") - 1, F.lit(0))), F.slice("points", 2, F.size("points")),
                      lambda a, b: haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]))
    return lines.withColumn("length_m", F.aggregate(hops, F.lit(0.0), lambda total, hop: total + hop))


def route_map_lines_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every line as a GeoJSON feature and return the lines."""
    out_dir = out_dir or new_run_dir(spark, "route_map_lines")
    lines = route_lines(read_feed(spark, feed_dir))
    lines.write.mode("overwrite").parquet(f"{out_dir}/rows")
    lines = spark.read.schema(lines.schema).parquet(f"{out_dir}/rows")
    write_geojson_lines(lines, "points", f"{out_dir}/features")
    return lines
