"""What changed for riders: weekly departures that appear or disappear between
successive landed versions of every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timetabler.functions.calendar import day_flags
from timetabler.functions.times import clock_number, clock_text
from timetabler.plans.ingest import feed_of, read_archives
from timetabler.session import new_run_dir
from timetabler.sources.archives import STANDARD_COLUMNS, land_unpacked, one_archive_per_batch, typed_table, valid_archives
from timetabler.sources.feed import FEED_TABLES


def version_chain(archives: DataFrame, staging_dir: str) -> DataFrame:
    """Usable versions as (feed, path, previous_path, version, source): numbered
    from 1 in each feed by modification time, then path.  ``source`` is the
    first of the versions up to this one that hold the same bytes, so a
    re-upload needs no unpacking."""
    with one_archive_per_batch(archives.sparkSession):
        valid_archives(archives).write.parquet(f"{staging_dir}/valid")
    valid = archives.sparkSession.read.schema("path string").parquet(f"{staging_dir}/valid")
    versions = (archives.select("path", "modification_time", F.sha2("content", 256).alias("digest")).join(valid, "path")
                .withColumn("feed", feed_of()))
    order = Window.partitionBy("feed").orderBy("modification_time", "path")
    changed = F.coalesce(F.col("digest") != F.lag("digest").over(order), F.lit(True))
    return (versions.withColumns({"version": F.row_number().over(order), "previous_path": F.lag("path").over(order), "changed": changed})
            .withColumn("source", F.last(F.when(F.col("changed"), F.col("path")), ignorenulls=True).over(order))
            .select("feed", "path", "previous_path", "version", "source"))


def weekly_departures(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (path, route_short_name, stop_code, minute, days) of archives'
    tables, ``days`` being a mask with bit 0 for Sunday.  All joins include the
    archive's path, as its ids mean nothing outside it.  A call carries one
    mask instead of a row for each weekday."""
    flags = F.transform(day_flags(tables["calendar"]), lambda flag, i: F.when(flag == 1, F.lit(1).cast("int") * F.pow(F.lit(2), i)).otherwise(0.0))
    days = tables["calendar"].select("path", "service_id", F.aggregate(flags, F.lit(0.0), lambda a, b: a + b).cast("int").alias("days")).where("days > 0")
    trips = (tables["trips"].select("path", "trip_id", "route_id", "service_id").distinct()
             .join(tables["routes"].select("path", "route_id", "route_short_name"), ["path", "route_id"]).join(days, ["path", "service_id"])
             .groupBy("path", "trip_id", "route_short_name").agg(F.bit_or("days").alias("days")))
    stops = tables["stops"].where("stop_code is not null").select("path", "stop_id", "stop_code")
    return (tables["stop_times"].select("path", "trip_id", "stop_id", clock_number("departure_time").alias("minute")).where("minute is not null")
            .join(stops, ["path", "stop_id"]).join(trips, ["path", "trip_id"])
            .groupBy("path", "route_short_name", "stop_code", "minute").agg(F.bit_or("days").alias("days")))


def timetable_changes(archives: DataFrame, staging_dir: str) -> DataFrame:
    """Departures that only one of two successive versions has, for every
    version but each feed's first.

    A version with new bytes starts a span that ends where the next such
    version begins.  Each departure counts one up where its span begins and
    one down where it ends; where a departure carries on, the two cancel out.
    So one aggregation compares the whole chain, however long it is."""
    spark = archives.sparkSession
    version_chain(archives, staging_dir).write.parquet(f"{staging_dir}/chain")
    chain = spark.read.parquet(f"{staging_dir}/chain")
    starts = chain.where("path = source")
    unpacked = land_unpacked(archives.join(starts.select("path"), "path", "left_semi"), staging_dir)
    tables = {name: typed_table(unpacked, name, STANDARD_COLUMNS[name]) for name in FEED_TABLES}
    spans = starts.select("feed", "path", F.col("version").alias("from"),
                          F.lead("version").over(Window.partitionBy("feed").orderBy("version")).alias("to"))
    ends = F.array(F.struct(F.col("from").alias("version"), F.lit(1).alias("step")), F.struct(F.col("to").alias("version"), F.lit(-1).alias("step")))
    day = F.explode(F.filter(F.sequence(F.lit(0), F.lit(6)), lambda d: F.get(F.array(*[F.col("days").bitwiseAND(1 << i) > 0 for i in range(7)]), d)))
    departures = weekly_departures(tables).select("path", "route_short_name", "stop_code", "minute", day.alias("day_index"))
    keys = ["feed", "version", "route_short_name", "stop_code", "day_index", "minute"]
    steps = (departures.join(spans, "path").select("*", F.inline(ends)).where("version > 1")
             .groupBy(*keys).agg(F.sum("step").alias("step")).where("step != 0"))
    return (steps.join(chain.select("feed", "version", "path", "previous_path"), ["feed", "version"])
            .select("feed", "path", "previous_path", "route_short_name", "stop_code", "day_index", clock_text("minute").alias("time"),
                    F.when(F.col("step") > 0, "added").otherwise("removed").alias("change")))


def timetable_change_history_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    return timetable_changes(read_archives(spark, feed_dir), new_run_dir(spark, "timetable_changes"))
