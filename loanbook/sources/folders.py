"""Folders on whatever file system the cluster uses, and working space that all executors share."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER: ContextVar[str | None] = ContextVar("run_folder", default=None)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, under the shared folder named by ``spark.checkpoint.dir``."""
    parent_folder = (
        _RUN_FOLDER.get() or f"{_get_shared_folder(spark).rstrip('/')}/loanbook"
    )
    return f"{parent_folder}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new work folder path and delete it recursively on exit."""
    folder = new_work_path(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def run_scope(spark: SparkSession) -> Iterator[None]:
    """Place all work folders created in the block under one parent, which is deleted on exit.

    Any data needed afterwards must be persisted elsewhere.
    """
    with temporary_work_folder(spark, "run") as folder:
        token = _RUN_FOLDER.set(folder)
        try:
            yield
        finally:
            _RUN_FOLDER.reset(token)


def materialize(df: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in shared storage and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    folder = (
        f"{parent_folder}/{uuid4().hex}"
        if parent_folder
        else new_work_path(spark, "rows")
    )
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    folder = _get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move_path(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanbook-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
