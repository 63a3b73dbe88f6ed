"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing and skew-join
# splitting), a fixed time zone so dates never shift, and Arrow for the few
# pandas steps.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Spark deletes a query's shuffle files as soon as it has ended while this is on.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "medmatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_SETTINGS,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, which is then recorded
    in the session so later calls agree.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="medmatch-")
        try:
            spark.conf.set("spark.checkpoint.dir", path)
        except Exception:
            pass  # core settings may be read-only at run time; the context keeps the folder
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    One pass computes the plan (a reliable checkpoint would compute it twice
    unless cached), the stored table survives lost executors, and the
    read-back plan starts from the table, with column pruning and statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")  # nothing reads the shuffles of a stored result again
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage that Spark reads ``path`` from; a failing storage raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored_parts(spark: SparkSession, root: str) -> list[str]:
    """The whole tables stored under ``root`` by ``store_part``, oldest first; one whose writer died is left out."""
    if not path_exists(spark, root):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return [f"{root}/{name}" for name in sorted(names) if path_exists(spark, f"{root}/{name}/_SUCCESS")]


def store_part(df: DataFrame, root: str) -> str:
    """Store ``df`` as a further table under ``root``; nothing stored before is touched."""
    path = f"{root}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


def stage_root(spark: SparkSession, folder: str, name: str) -> str:
    """Where results that follow from a folder's present tables are kept; changed tables give another place."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in system.listStatus(path))
    key = hashlib.sha1("|".join([str(system.makeQualified(path)), *tables]).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/stages/{key}/{name}"


def stage(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A result of a folder's tables, built once and then read from the shared folder."""
    root = stage_root(spark, folder, name)
    return spark.read.parquet((stored_parts(spark, root) or [store_part(build(), root)])[0])
