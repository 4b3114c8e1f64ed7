"""Session helpers shared by jobs that cut lineage or keep state."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write materialised intermediates and stream state below it, so they
    survive the loss of any executor. The setting must be present; tests set
    their own when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` writes below the configured root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint root for a job's own output."""
    return f"{checkpoint_root(spark)}/sendwise-{name}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Steps that are built and checkpointed in here remove their shuffle files as soon as they are done.

    Otherwise these files stay until the driver collects garbage, and a job of many steps holds those of all at once.
    Build what is returned to a caller outside, as it may run more than once.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def complete_table(spark: SparkSession, folder: str) -> str | None:
    """The first completely written table below ``folder``, if any."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((str(f.getPath().getParent()) for f in found or []), default=None)


def deal_rows(df: DataFrame) -> DataFrame:
    """Deal rows by content over the session's number of shuffle partitions, each in a fixed order.

    Estimators draw rows and split candidates per partition. Dealt this way, a table gives the
    same model however it is stored and however many cores the cluster has.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)
