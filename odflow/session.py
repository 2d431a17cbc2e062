"""Session helpers: shared scratch space, checked broadcasts, lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables keyed by a taxi zone, a zone pair label or a cluster stay far
# below this many rows; anything larger is joined with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restartable state write below it.  A value
    is required: a machine-local temporary folder would vanish with an
    executor, so no fallback is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, S3, a shared mount)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_status(spark: SparkSession, path: str):
    """What the path's own file system says of it (size, time, file or folder)."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target)


def scratch_path(spark: SparkSession, tag: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/odflow-{tag}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder below a ``scratch_path`` of this run that nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its plan.

    Iterative jobs (k-means rounds, label propagation) call this so plans stay
    short and a lost executor recomputes from the checkpoint, not from the
    first round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_checked(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` fits in ``max_rows``.

    The count stops early (``limit``) so an oversized table costs little.
    Beyond the bound the table is returned unchanged and Spark joins it with a
    shuffle (or adaptive execution broadcasts it if runtime sizes allow).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Rows per partition for the small tables that iterative jobs scan each round.
ROWS_PER_PARTITION = 1_000_000


def sized_partitions(df: DataFrame, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Give ``df`` about one partition per ``rows_per_partition`` rows.

    Iterative jobs rescan the same table every round; a few hundred rows in
    many partitions cost more in task start-up than in work, while a large
    table keeps enough partitions to spread over the cluster.
    """
    target = max(1, -(-int(rows) // rows_per_partition))
    current = df.rdd.getNumPartitions()
    if target < current:
        return df.coalesce(target)
    if target > current:
        return df.repartition(target)
    return df


def equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` dealt by a hash of whole rows, added as ``__row``, into partitions of about ``ROWS_PER_PARTITION`` rows.

    All copies of a row lie in one partition.  A group-by or ``distinct`` over
    ``__row`` and the columns then needs no other shuffle, and a task holds
    only the rows of its partition, however large the files are.
    """
    return df.withColumn("__row", F.xxhash64(*df.columns)).repartition(max(1, -(-df.count() // ROWS_PER_PARTITION)), "__row")
