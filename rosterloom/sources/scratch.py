"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing lives only on an executor, so losing one costs a task and not the job.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from rosterloom.sources.files import own_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Get or set up the checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rosterloom-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rosterloom-{uuid.uuid4().hex}"


def temporary_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    return own_folder(spark, get_checkpoint_dir(spark))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about 2 MB for jobs submitted from this thread.

    By default Spark sends thousands of pages per batch, so Python worker memory grows with task
    size. The session config is unchanged, and a batch size set there takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_SETTING)
    sc.setLocalProperty(_BATCH_SETTING, previous_limit or str(_BATCH_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_SETTING, previous_limit)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it on reuse."""
    get_checkpoint_dir(df.sparkSession)
    with small_batches(df.sparkSession):
        return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the planner gets accurate size statistics.

    A checkpoint inherits the size estimate of its plan, and in a loop of self-joins that estimate
    is squared on every iteration until computing it dominates the job.
    """
    path = new_scratch_path(df.sparkSession)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
