"""Stage-table storage: CSV interchange, Parquet sinks, timestamped snapshots and reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a relational table, or a query given as ``(SELECT ...) AS t``, over JDBC.

    With ``partition_column`` (a numeric, date or timestamp column) and its
    ``lower``/``upper`` bounds the read is split into ``partitions`` range
    queries that run in parallel tasks instead of one connection reading
    everything; the bounds only set the stride, every row is read. Filters
    and column choices made on the result are pushed into those queries.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None or not partitions:
        raise ValueError("a partitioned JDBC read needs lower, upper and partitions")
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=int(partitions), properties=props)


def pick_columns(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Select ``wanted`` columns matched in any case, named as asked; absent ones become null text.

    Sources disagree on the case of optional text columns (``TITLE`` or
    ``title``) and some lack them; the choice is made from the schema, so
    only the columns that exist are read.
    """
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{by_lower[w.lower()]}`").alias(w) if w.lower() in by_lower
                       else F.lit(None).cast("string").alias(w) for w in wanted])


def conform_table(df: DataFrame, schema: T.StructType, required: list[str] | None = None,
                  defaults: dict | None = None) -> DataFrame:
    """Give a stage table exactly ``schema``: required columns checked, others defaulted.

    Columns of ``required`` must exist (matched in any case) or a
    ``ValueError`` names the missing ones. Other schema columns that are
    absent get ``defaults[name]`` (null without one). Extra columns are
    dropped, the rest are ordered as in ``schema`` and cast with
    ``try_cast``, so a value that does not parse (e.g. pay text "협의")
    becomes null instead of failing the job.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [c for c in (required or []) if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name.lower() in by_lower:
            c = F.col(f"`{by_lower[f.name.lower()]}`")
            if isinstance(f.dataType, (T.IntegralType, T.FractionalType)):
                c = F.trim(c.cast("string"))
            cols.append(c.try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV stage table with a header and quoted multi-line text."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a stage table as CSV; array columns become JSON text.

    Spark's CSV writer trims text by default; it is told not to, so values
    are stored as they are.
    """
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.StructType))
            else F.col(f.name) for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def table_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage table as Parquet, replacing earlier output at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def run_stamp(now: datetime | None = None) -> str:
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S%f")


class NoSnapshotError(FileNotFoundError):
    """Raised when no snapshot has been written yet."""


def write_snapshot(df: DataFrame, root: str, stamp: str | None = None) -> str:
    """Append ``df`` as a new snapshot partition ``run_ts=<stamp>`` under ``root``."""
    stamp = stamp or run_stamp()
    df.withColumn("run_ts", F.lit(stamp)).write.mode("append").partitionBy("run_ts").parquet(root)
    return stamp


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot under ``root`` (partition pruning on run_ts); fails when none exists."""
    try:
        df = spark.read.parquet(root)
    except Exception as exc:
        raise NoSnapshotError(f"no snapshot under {root}") from exc
    newest = df.agg(F.max("run_ts")).first()[0]
    if newest is None:
        raise NoSnapshotError(f"no snapshot under {root}")
    return df.filter(F.col("run_ts") == newest).drop("run_ts")


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report table as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)


def scan_reports(spark: SparkSession, pattern: str) -> DataFrame:
    """Read JSON reports matching ``pattern`` and label each row by its file's
    folder name: 'thr_<t>' for a fixed threshold, 'thr_calib' for a calibrated one."""
    df = spark.read.json(pattern).withColumn("_file", F.col("_metadata.file_path"))
    label = F.regexp_extract("_file", r"(thr_(?:calib|[0-9.]+))", 1)
    return df.withColumn("label", F.when(label != "", label)).drop("_file")
