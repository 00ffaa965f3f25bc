"""Session settings and the shared folder that jobs write to.

Jobs that write tables or keep streaming progress put them under the folder
the cluster names in ``spark.checkpoint.dir``: every executor can reach it, and
it survives the loss of any one machine. A session that leaves it unset (a
laptop or a test) gets a fresh private folder, set once for that session.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the analyses rely on: UTC wall clock, adaptive execution (it
# coalesces small shuffle partitions and splits skewed ones at run time) and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "storefunnel",
    conf: dict[str, str] | None = None,
    input_bytes: int | None = None,
    cores: int | None = None,
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf``.

    With ``input_bytes``, shuffles and splits are sized to it by :func:`fit_to_input`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if input_bytes:
        fit_to_input(spark, input_bytes, cores)
    return spark


def fit_to_input(spark: SparkSession, input_bytes: int, cores: int | None = None) -> None:
    """Apply :func:`sized_conf` to a session; ``cores`` defaults to Spark's own parallelism."""
    for key, value in sized_conf(input_bytes, cores or spark.sparkContext.defaultParallelism).items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session in local mode without one gets a new private folder for the rest
    of the session. On a cluster a folder on one machine cannot be shared, so
    the setting is required there.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="storefunnel-")
        log.warning("%s is unset; using the private folder %s", CHECKPOINT_KEY, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder, for outputs that a rerun replaces."""
    return "/".join([shared_dir(spark), "storefunnel", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder that no other run uses."""
    return "/".join([shared_dir(spark), "storefunnel", *parts, uuid.uuid4().hex])


def sized_conf(
    input_bytes: int,
    cores: int,
    partition_bytes: int = 1024 * 1024 * 1024,
    split_bytes: tuple[int, int] = (128 * 1024 * 1024, 1024 * 1024 * 1024),
) -> dict[str, str]:
    """Settings sized to an input of ``input_bytes`` on ``cores`` cores.

    Shuffle partitions are chosen so that a shuffle as large as the input
    gives about ``partition_bytes`` per partition, never fewer than the cores.
    Cleaning's deduplication shuffles about half the input (five of nine
    columns, repeats merged before the shuffle), so its partitions come out
    near half that and spill safely; adaptive execution starts from that
    number and merges partitions that turn out small. Fewer, larger partitions
    also keep the count of shuffle blocks (map tasks times partitions) in
    check. Input splits aim at a few waves of tasks per core, within
    ``split_bytes``.
    """
    low, high = split_bytes
    partitions = max(cores, -(-input_bytes // partition_bytes))
    split = min(high, max(low, input_bytes // max(1, cores * 4)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
    }
