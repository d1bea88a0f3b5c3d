"""Feed validation: integrity rules, orphan references and key collisions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timetabler.functions.calendar import gtfs_date
from timetabler.functions.times import VALID_TIME_PATTERN
from timetabler.session import new_run_dir
from timetabler.sources.feed import WEEKDAYS, Feed, read_feed


def _count(df: DataFrame, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("bad_rows")).select(F.lit(rule).alias("rule"), "bad_rows")


def _copies(df: DataFrame, rule: str) -> DataFrame:
    """Copies beyond the first of rows equal in every column; the grouping
    aggregates map-side, so a hot group of copies costs one partial count."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("bad_rows")).select(
        F.lit(rule).alias("rule"), "bad_rows")


def _presence(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def bad_time(c: str = "departure_time") -> F.Column:
    return F.col(c).isNull() | ~F.col(c).rlike(VALID_TIME_PATTERN)


def flagged_stop_times(feed: Feed) -> DataFrame:
    """Each distinct stop_times row with its copy count and the rules it
    breaks apart from being a copy."""
    cols = feed.stop_times.columns
    # Equal rows share their trip, so dealing rows out by trip serves both the
    # copies and the look-up of trips.
    groups = feed.stop_times.repartition("trip_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    groups = _presence(groups, "trip_id", feed.trips, "trip_id", "_has_trip")
    groups = _presence(groups, "stop_id", feed.stops, "stop_id", "_has_stop")
    rules = F.array_compact(F.array(
        F.when(~F.col("_has_trip"), F.lit("stop_times.missing_trip")),
        F.when(~F.col("_has_stop"), F.lit("stop_times.missing_stop")),
        F.when(bad_time(), F.lit("stop_times.bad_time"))))
    return groups.withColumn("rules", rules).select(*cols, "_copies", "rules")


def split_stop_times(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean): every row that breaks a rule, with the rule
    names, and the remainder.  The first copy of a repeated row keeps the
    rules of its values; the other copies also carry the duplicate rule."""
    cols = [c for c in flagged.columns if c not in ("_copies", "rules")]
    first = flagged.select(*cols, "rules")
    extra = (flagged.where(F.col("_copies") > 1)
             .select(*cols, F.array_union(F.array(F.lit("stop_times.duplicate_row")), F.col("rules")).alias("rules"),
                     F.explode(F.array_repeat(F.lit(1), (F.col("_copies") - 1).cast("int"))).alias("_one"))
             .drop("_one"))
    rows = first.unionByName(extra)
    quarantine = rows.where(F.size("rules") > 0)
    clean = rows.where(F.size("rules") == 0).drop("rules")
    return quarantine, clean


STOP_TIME_RULES = ("stop_times.duplicate_row", "stop_times.missing_trip", "stop_times.missing_stop",
                   "stop_times.bad_time")


def stop_time_rule_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per stop-time rule, from the quarantine table."""
    spark = quarantine.sparkSession
    rules = spark.createDataFrame([(r,) for r in STOP_TIME_RULES], "rule string")
    counts = quarantine.select(F.explode("rules").alias("rule")).groupBy("rule").agg(
        F.count(F.lit(1)).alias("bad_rows"))
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"))


def quality_report(feed: Feed, quarantine: DataFrame | None = None) -> DataFrame:
    """Rows breaking each integrity rule; every rule gives a row.  Stop-time
    rules are counted from ``quarantine`` when it is given."""
    st, trips, cal, routes = feed.stop_times, feed.trips, feed.calendar, feed.routes
    flags = [c for c in WEEKDAYS if c in cal.columns]
    if quarantine is not None:
        stop_time_parts = [stop_time_rule_counts(quarantine)]
    else:
        stop_time_parts = [
            _copies(st, "stop_times.duplicate_row"),
            _count(st.join(trips.select("trip_id"), "trip_id", "left_anti"), "stop_times.missing_trip"),
            _count(st.join(feed.stops.select("stop_id"), "stop_id", "left_anti"), "stop_times.missing_stop"),
            _count(st.where(bad_time()), "stop_times.bad_time")]
    parts = [
        _copies(trips, "trips.duplicate_row"),
        *stop_time_parts,
        _count(trips.join(routes.select("route_id"), "route_id", "left_anti"), "trips.missing_route"),
        _count(trips.join(cal.select("service_id"), "service_id", "left_anti"), "trips.missing_service"),
        _count(cal.where(gtfs_date("start_date") > gtfs_date("end_date")), "calendar.bad_range"),
        _count(cal.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in flags])
                         if len(flags) == len(WEEKDAYS) else F.lit(True)), "calendar.null_flag"),
        _count(routes.where(F.col("route_short_name").isNull() | (F.col("route_short_name") == "")),
               "routes.null_short_name"),
    ]
    return reduce(DataFrame.unionByName, parts)


def write_quarantine(feed: Feed, out_dir: str) -> DataFrame:
    """Write bad stop times (with their rule names) and the clean remainder;
    return the quarantine table as written.  Both come from one flagged pass
    over stop times, which is kept as Parquet: in columns it takes a small part
    of the space that the same rows take in a checkpoint."""
    spark = feed.stop_times.sparkSession
    flagged, staged = flagged_stop_times(feed), f"{new_run_dir(spark, 'flagged_stop_times')}/rows"
    flagged.write.parquet(staged)
    quarantine, clean = split_stop_times(spark.read.schema(flagged.schema).parquet(staged))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/stop_times_quarantine")
    clean.write.mode("overwrite").parquet(f"{out_dir}/stop_times_clean")
    return spark.read.parquet(f"{out_dir}/stop_times_quarantine")


def orphan_references(feed: Feed) -> DataFrame:
    """Each non-null reference value without a parent row, with the number
    of child rows holding it."""
    checks = [("stop_times.trip_id", feed.stop_times, "trip_id", feed.trips, "trip_id"),
              ("stop_times.stop_id", feed.stop_times, "stop_id", feed.stops, "stop_id"),
              ("trips.route_id", feed.trips, "route_id", feed.routes, "route_id"),
              ("trips.service_id", feed.trips, "service_id", feed.calendar, "service_id")]
    parts = []
    for name, child, key, parent, parent_key in checks:
        values = (child.select(F.col(key).alias("value")).where(F.col("value").isNotNull())
                  .groupBy("value").agg(F.count(F.lit(1)).alias("rows")))
        orphans = values.join(parent.select(F.col(parent_key).alias("value")), "value", "left_anti")
        parts.append(orphans.select(F.lit(name).alias("reference"), "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def stop_code_collisions(stops: DataFrame) -> DataFrame:
    """Codes held by two or more stops, with their ids in text order."""
    return (stops.where(F.col("stop_code").isNotNull())
            .groupBy("stop_code")
            .agg(F.array_sort(F.collect_list("stop_id")).alias("stop_ids"), F.count(F.lit(1)).alias("stops"))
            .where(F.col("stops") >= 2))


def route_name_collisions(routes: DataFrame) -> DataFrame:
    """Short names held by two or more routes, with their agency count."""
    return (routes.where(F.col("route_short_name").isNotNull())
            .groupBy("route_short_name")
            .agg(F.count(F.lit(1)).alias("routes"), F.countDistinct("agency_id").alias("agencies"))
            .where(F.col("routes") >= 2))


def feed_quality_report_job(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = read_feed(spark, feed_dir)
    quarantine = write_quarantine(feed, out_dir or new_run_dir(spark, "feed_quality"))
    return quality_report(feed, quarantine)


def orphan_references_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return orphan_references(read_feed(spark, feed_dir))


def stop_code_collisions_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return stop_code_collisions(read_feed(spark, feed_dir).stops)


def route_name_collisions_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return route_name_collisions(read_feed(spark, feed_dir).routes)
