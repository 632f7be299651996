"""Session settings and shared storage locations.

The jobs run on a session someone else built.  `prepare` pins only the
settings results depend on (UTC for every timestamp), turns on adaptive
execution, which coalesces small shuffles and splits skewed ones at run time, and
has many files looked up in few tasks (a stream looks up every new file, by
default in a task of its own).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def prepare(spark: SparkSession) -> SparkSession:
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="tollgate-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder for one run's outputs; the first write makes the folder."""
    base = shared_dir(spark)
    return f"{base}/tollgate/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """(path, file system) of the cluster for a folder or file, for listing, checking and removing."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    where, files = file_system(spark, path)
    return files.exists(where)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """A table of the input folder, stored as one Parquet dataset per name."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))
