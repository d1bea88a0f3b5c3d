"""Continuous ingest of landed feed archives.

Archives arrive as files of ``feed_archives`` rows (path, modification_time,
length, content) in any order and batch size.  Each micro-batch is written
into its own ``batch=<id>`` folder with overwrite, so a batch replayed after
a failure replaces its earlier attempt; paths already ingested by another
batch are skipped, so each path is ingested once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timetabler.plans.ingest import upsert_versions
from timetabler.sources.archives import STANDARD_COLUMNS, land_unpacked, member_report, typed_table
from timetabler.sources.feed import FEED_TABLES, _jvm_path_exists

ARCHIVE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def archive_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """A stream of archive rows from Parquet files landing in ``landing_dir``.
    A batch takes files up to a total size, or one larger file, so the number of
    batches follows the amount of data and not the number of files."""
    return (spark.readStream.schema(ARCHIVE_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(landing_dir).select("path", "modification_time", "length", "content"))


def _ingested_paths(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    report = f"{out_dir}/report"
    if not _jvm_path_exists(spark, report):
        return spark.createDataFrame([], "path string")
    return spark.read.schema("path string, batch long").parquet(report).where(F.col("batch") != batch_id).select("path").distinct()


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    fresh = (batch.dropDuplicates(["path"])
             .join(_ingested_paths(spark, out_dir, batch_id), "path", "left_anti"))
    unpacked = land_unpacked(fresh, f"{out_dir}/staging/batch={batch_id}")
    for table in FEED_TABLES:
        (typed_table(unpacked, table, STANDARD_COLUMNS[table])
         .write.mode("overwrite").parquet(f"{out_dir}/tables/{table}/batch={batch_id}"))
    report = member_report(unpacked)
    (report.where(F.col("status") == "unreadable").select("path").distinct()
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
    report.write.mode("overwrite").parquet(f"{out_dir}/report/batch={batch_id}")


def start_archive_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """(path, table_name, status, row_count) over every batch so far."""
    schema = "path string, table_name string, status string, row_count long, batch long"
    return spark.read.schema(schema).parquet(f"{out_dir}/report").drop("batch")


def start_version_upsert(stream: DataFrame, store_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the current-version store up to date; each batch is merged with
    the store, which is idempotent, so a replayed batch changes nothing."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: upsert_versions(df, store_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
