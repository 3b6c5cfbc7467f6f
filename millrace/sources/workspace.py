"""Working folders below ``spark.checkpoint.dir``, which outlives any executor."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from millrace.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory.

    A local session runs on one machine, so it can fall back to the application's temporary
    directory, which Spark deletes on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/millrace/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back to avoid recomputation.

    Unlike a cache, the copy survives executor loss. It is deleted when the enclosing
    ``scratch_scope`` exits, or on application exit if there is no active scope.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    df.write.parquet(scratch_dir)
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    if scope := _scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data written by ``materialize`` inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
