"""SparkSession factories for the CLI and tests.

The library's results do not depend on any of the settings below. The only change it makes to a
caller-supplied session is to set the checkpoint directory, and only if none is configured.
"""

from pyspark.sql import SparkSession

_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle in the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The feeds compress at about 50:1, so Spark's default size thresholds would leave most cores of a
# single machine idle. Listing local directories on the driver is also cheaper than a listing job.
_LOCAL_CONFIG = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def create_cluster_session(
    config_overrides: dict[str, str] | None = None,
) -> SparkSession:
    """Create a session on the master specified by ``spark-submit``."""
    config = {**_COMMON_CONFIG, **(config_overrides or {})}
    return SparkSession.builder.appName("gridposition").config(map=config).getOrCreate()


def create_local_session(
    cores: int, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with ``cores`` worker threads."""
    parallelism_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**parallelism_config, **_LOCAL_CONFIG, **(config_overrides or {})}
    )
