"""Session settings and scratch space.

Jobs never pick a machine-local temporary folder: scratch data (stream
checkpoints, intermediate tables that cut lineage) goes under the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from runtime
# sizes (a shuffle side that turns out small becomes a broadcast, skewed
# partitions are split) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None,
    app_name: str = "tradewind",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local session without it (a
    single machine, as in tests) gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that keep state or cut lineage need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the session's checkpoint folder is set (see above)."""
    checkpoint_root(spark)


def checkpoint_in_shares(df: DataFrame) -> DataFrame:
    """``df`` from a checkpoint, computed by tasks that each read a small share of what is shuffled.

    Tasks that sort and aggregate hold their rows in memory.  With few shuffle
    partitions in the session their shares would grow with the input, so at least
    200 are made here; adaptive execution joins small ones up to 8 MB.  Sessions
    that set more partitions keep their number.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    share = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key, None) for key in (partitions, share)}
    spark.conf.set(partitions, max(200, int(before[partitions] or spark.conf.get("spark.sql.shuffle.partitions"))))
    spark.conf.set(share, "8m")
    try:
        return df.checkpoint(eager=True)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tradewind/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Steps that run library code in Python workers (stateful stream updates,
    transports, the page-reading data source) need ``tradewind`` there too.
    When it is not installed on the workers, the package is zipped and added
    with ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import shutil

    import tradewind

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(tradewind.__file__))
    staging = tempfile.mkdtemp(prefix="run-")
    archive = shutil.make_archive(
        os.path.join(staging, "tradewind"), "zip", root_dir=os.path.dirname(package_dir), base_dir="tradewind"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
