"""Reliable checkpoints and other intermediate data that survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _local_temp_folder() -> str:
    """Create a temporary directory for a local-mode session, deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="gridposition-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(folder or _local_temp_folder())
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and truncate its lineage."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which allows column pruning and accurate size statistics.

    Use this instead of ``checkpoint`` in loops. A regular checkpoint inherits its plan's size
    estimate, every join multiplies it, and after a dozen iterations query planning hangs.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
