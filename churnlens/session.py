"""Session helpers: a sensible local session and shared work folders.

Jobs that cut lineage or write intermediate tables put them under the
checkpoint folder the cluster names (``spark.checkpoint.dir``).  Only when no
such folder is configured (a laptop or a test) is a private one created.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "churnlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for the library's jobs.

    ``shuffle_partitions`` is 8 on a single machine and Spark's own default on
    a cluster, unless it is given.
    """
    if shuffle_partitions is None and master.startswith("local["):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one if unset.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``) and is shared by all executors.  A private temporary
    folder is only made on a single machine; a cluster without a configured
    folder is an error, as its executors could not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="churnlens-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's written tables, beside the checkpoints."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "churnlens-work", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it, so the shuffle files of the write are released as soon as it ends.
    """
    spark, path, release = df.sparkSession, work_dir(df.sparkSession, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(release, None)
    spark.conf.set(release, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(release) if before is None else spark.conf.set(release, before)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str, groups: int = 0) -> DataFrame:
    """Partition rows by keys for groups that are small to move but long to compute.

    Adaptive execution would merge partitions of few bytes and leave all groups
    to one task; it keeps a partition count that is asked for.  With the number
    of ``groups`` known there are several partitions for each, up to 4000, so
    that few tasks get more than one and free cores take the next.
    """
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(4 * groups, 4000)), *keys)


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it, which need not be the machine's own."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def stored_once(spark: SparkSession, name: str, sources: list[str], build: Callable[[str], None],
                renew: bool = False) -> str:
    """The folder of a result that follows from the given files alone, built when first asked for.

    ``build(folder)`` writes the result to a new folder, which counts once it is
    complete.  Later calls, also of other sessions with the same
    ``spark.checkpoint.dir``, get that folder as long as name, size and time of
    the files stay the same.  ``renew`` builds it anew; the latest counts.
    """
    seen = [name]
    for source in sources:
        fs, path = hadoop_path(spark, source)
        seen += [f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}" for f in fs.listStatus(path)]
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    root = os.path.join(base, "churnlens-stored", f"{name}-{hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:20]}")
    fs, path = hadoop_path(spark, root)

    def complete() -> list:
        if not fs.exists(path):
            return []
        found = [(f.getModificationTime(), f.getPath().getName()) for f in fs.listStatus(path) if f.isFile()]
        return sorted((time, name[:-len(".complete")]) for time, name in found if name.endswith(".complete"))

    if renew or not complete():
        folder = uuid.uuid4().hex
        build(os.path.join(root, folder))
        fs.create(hadoop_path(spark, os.path.join(root, f"{folder}.complete"))[1]).close()
        return os.path.join(root, folder)
    return os.path.join(root, complete()[-1][1])
