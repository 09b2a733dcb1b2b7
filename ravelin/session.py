"""Session-level helpers: table paths and shared scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster `spark.checkpoint.dir` must name shared storage. Only a local session
    without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="ravelin-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, label: str) -> str:
    """Create a database whose managed tables live in a fresh run folder; return its name."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir(spark, label)}'")
    return name


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at `path`, in any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
