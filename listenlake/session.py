"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every listenlake job expects: UTC session clock, adaptive execution
# with skew-join splitting, exact (ANSI) arithmetic, and an explicit bound on
# what adaptive execution may broadcast after measuring a join side.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.ansi.enabled": "true",
}

_MB = 1 << 20


def sizing_conf(lake_bytes: int, shuffle_share: float = 0.3,
                target_partition_bytes: int = 256 * _MB) -> dict[str, str]:
    """Shuffle and scan sizing for a lake of ``lake_bytes`` compressed parquet.

    The initial shuffle partition count is set so that the shuffled share of
    the lake lands near ``target_partition_bytes`` per partition (adaptive
    execution then merges small ones and splits skewed ones); scans are split
    at the same size so a task's input fits executor memory.
    """
    partitions = max(200, min(200_000, int(lake_bytes * shuffle_share / target_partition_bytes) + 1))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def build_session(app_name: str = "listenlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, wiring it into the context.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). It must be storage every executor can reach: on a
    cluster an unset folder is an error. Only a single-machine ``local`` master
    falls back to a folder under the session's warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before "
                "running jobs that materialise intermediate results")
        configured = work_root(spark) + "/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse directory for job scratch output."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/listenlake_work"
