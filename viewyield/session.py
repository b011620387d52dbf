"""Session settings the jobs are tuned for, and the shared output folder.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at scale: adaptive execution coalesces small
# shuffle partitions, splits skewed ones and turns a join into a broadcast
# only when the runtime size of a side is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Bytes per scan split and per shuffle partition: a size one task processes
# in memory with room to spare on a few-GB executor core.
SPLIT_BYTES = 256 * 1024 * 1024

# Bytes of raw logs behind one shuffle partition. Shuffles carry short keys and
# combined sums, not the request texts, so this much input fills a small partition.
INPUT_PER_SHUFFLE_PARTITION = 8 * SPLIT_BYTES


def scale_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Partition settings for jobs reading ``input_bytes`` of logs on ``cores`` executor cores.

    Scans split at ``SPLIT_BYTES``. Shuffles start with one partition per
    ``INPUT_PER_SHUFFLE_PARTITION`` of input, at least two waves of tasks;
    adaptive execution joins the partitions that turn out small.
    """
    partitions = max(math.ceil(input_bytes / INPUT_PER_SHUFFLE_PARTITION), 2 * cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SPLIT_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "viewyield",
                  extra: dict[str, str] | None = None, input_bytes: int | None = None,
                  cores: int | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides them.

    Given the size of the logs to read and the executor cores, partition
    settings come from ``scale_conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = scale_conf(input_bytes, cores or 1) if input_bytes is not None else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (one machine),
    a fresh folder is created and set as the checkpoint folder. On a cluster
    a missing setting is an error: a machine-local folder would not be seen
    by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewyield-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output below the shared folder."""
    return os.path.join(shared_dir(spark), "viewyield", *parts)


def source_tag(source: str, *settings: object) -> str:
    """A folder name for one source path and the settings of a job over it.

    Paths with a scheme stay as they are; local ones are made absolute, so that
    the name doesn't depend on the folder a job is started from.
    """
    path = source if "://" in source else os.path.abspath(source)
    return hashlib.sha1(repr((path, *map(str, settings))).encode()).hexdigest()[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a checkpoint in the shared folder.

    Meant for results that a plan reads several times (a reliable-product set,
    the per-day pair sums of a many-range sweep): the upstream scans run once,
    and a lost executor re-reads the written rows instead of recomputing them
    from the logs. The checkpoint is written by the executors in parallel.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
