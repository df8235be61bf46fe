"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or cut lineage with
``checkpoint()`` put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session (tests, a laptop) with no
such setting gets a private temporary folder.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shelterlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: ANSI SQL, AQE, UTC session time."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).
    When neither is set and the session runs in local mode, a private temporary
    folder is created once per application and registered as the checkpoint
    folder. On a cluster an unset checkpoint folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="shelterlens-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[app])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[app]


#: How much of a file a task reads, and how many parts a shuffle has before small ones are merged, in ``small_tasks``.
SCAN_BYTES, SHUFFLE_PARTS = "16m", 512


@contextlib.contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Jobs started inside run with these SQL settings; the session's own return afterwards."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def small_tasks(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Jobs started inside are cut into smaller tasks; the session's settings return afterwards.

    For jobs whose tasks sort all their rows with all columns. Notices take about 20 times
    their stored size in memory, so a task over a usual part of a file would need gigabytes.
    """
    return settings(spark, {"spark.sql.files.maxPartitionBytes": SCAN_BYTES,
                            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(SHUFFLE_PARTS)})


def key_filter(spark: SparkSession, n_keys: int) -> contextlib.AbstractContextManager[None]:
    """Joins inside first drop most rows without a partner, by a Bloom filter over the ``n_keys`` keys of the smaller side.

    For large rows of which a join keeps few, so that the others aren't shuffled. Spark makes
    the filter only if the smaller side is read with a condition.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    return settings(spark, {prefix + "enabled": "true", prefix + "applicationSideScanSizeThreshold": "0",
                            prefix + "creationSideThreshold": "1t", prefix + "expectedNumItems": str(max(n_keys, 1)),
                            prefix + "maxNumItems": str(max(n_keys, 1))})


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return os.path.join(work_dir(spark), "runs", job, uuid.uuid4().hex)
