"""Application log ingestion with Structured Streaming.

New application files are read as a stream with a declared schema. Each
micro-batch is split: rows missing board_idx or u_id go to a quarantine
table; the rest are pre-aggregated per (board_idx, u_id) into first and last
timestamps and a row count, and written as that batch's partial table. The
edge table is the re-aggregation of all partials. Partials are written under
their batch id with overwrite, and the stream's checkpoint records which
files each batch read, so a batch replayed after a crash replaces its own
output: no row is lost or counted twice across restarts, and late rows
simply fold into min/max/sum.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import SCHEMAS

EDGE_COLUMNS = ["board_idx", "u_id", "first_ts", "last_ts", "n_rows"]


def _write_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = F.col("board_idx").isNull() | F.col("u_id").isNull()
        batch.filter(bad).write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        partial = (batch.filter(~bad).groupBy("board_idx", "u_id")
                   .agg(F.min("apply_ts").alias("first_ts"), F.max("apply_ts").alias("last_ts"),
                        F.count(F.lit(1)).alias("n_rows")))
        partial.write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}")
    return handle


def start_ingest(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True, file_glob: str | None = None) -> StreamingQuery:
    """Start (or resume) ingesting parquet files from ``source_dir`` into ``root``.

    ``root`` holds the stream checkpoint, the per-batch partials and the
    quarantine; it must be on shared storage.
    """
    reader = spark.readStream.schema(SCHEMAS["applications"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(_write_batch(root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def edge_table(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated edge table: one row per (board_idx, u_id) over all ingested rows."""
    try:
        partials = spark.read.parquet(f"{root}/partials")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "board_idx bigint, u_id string, first_ts timestamp_ntz, "
                                         "last_ts timestamp_ntz, n_rows bigint")
    return (partials.groupBy("board_idx", "u_id")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.sum("n_rows").cast("bigint").alias("n_rows"))
            .select(*EDGE_COLUMNS))


def compact(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the re-aggregated edge table to ``out`` (a new folder) for fast reads."""
    edge_table(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_all(spark: SparkSession, source_dir: str, root: str,
               max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process everything available now and return the edge table."""
    q = start_ingest(spark, source_dir, root, max_files_per_trigger, True, file_glob)
    q.awaitTermination()
    return edge_table(spark, root)


APPLICATION_INGEST_SQL = """
SELECT board_idx, u_id, min(apply_ts) AS first_ts, max(apply_ts) AS last_ts, count(*) AS n_rows
FROM applications WHERE board_idx IS NOT NULL AND u_id IS NOT NULL GROUP BY board_idx, u_id"""
