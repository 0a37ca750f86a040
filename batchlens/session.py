"""Session settings and the shared work folder.

Jobs that write files or tables need a folder every executor can reach. On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it is read
from the session and used as the root of all scratch output, so nothing is
written to a machine-local temporary folder. Every run takes a fresh,
uniquely named sub-folder and never removes anything it did not create.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession

# Settings that the reports rely on. AQE re-plans joins and coalesces shuffle
# partitions at run time; UTC keeps epoch and date conversions stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20,
                   shuffle_fraction: float = 0.25, max_shuffle_partitions: int = 50_000) -> dict[str, str]:
    """Shuffle and split sizes for a run over ``input_bytes`` on ``cores`` task slots.

    Scan splits aim at ``target_partition_bytes`` each. Shuffles carry far
    less than the input (columns are pruned and aggregates combine map-side),
    so shuffle partitions are sized for ``shuffle_fraction`` of the input at
    the same target size, at least a few waves of the cluster and at most
    ``max_shuffle_partitions``: every reducer fetches a block from every map
    task, so the number of shuffle blocks grows with maps x reducers and is
    kept in check. Adaptive execution then coalesces small partitions to the
    target size and splits partitions above four times it (skewed keys).
    """
    wanted = -(-int(input_bytes * shuffle_fraction) // target_partition_bytes)
    partitions = max(cores * 3, min(wanted, max_shuffle_partitions))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def build_session(master: str | None = None, app: str = "batchlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``. If the session names none, the
    warehouse folder (shared on a cluster) is used and registered as the
    checkpoint folder, so later ``checkpoint()`` calls land there too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(base)
    return base


def _stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{uuid.uuid4().hex[:10]}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder path under the shared folder (not yet created)."""
    safe = re.sub(r"[^A-Za-z0-9_.-]+", "_", label)
    return f"{shared_dir(spark)}/batchlens/{safe}-{_stamp()}"


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database whose files live under the shared folder."""
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    name = f"bl_{safe}_{uuid.uuid4().hex[:10]}"
    location = fresh_dir(spark, f"db-{safe}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
