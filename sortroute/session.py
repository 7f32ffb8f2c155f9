"""Session settings every job relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All timestamps in the tables are UTC instants; hour and day truncation,
    ``from_utc_timestamp`` and date extraction are only right in a UTC
    session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Setting that holds how many tasks the parcels are spread over, and how many landed rows one of them gets.
PARCEL_TASKS = "sortroute.parcelTasks"
ROWS_PER_TASK = 300_000
#: A task's share of very large tables, before they are spread over more tasks than Spark writes to directly.
MOST_ROWS_PER_TASK = 3_000_000


def fit_parcel_tasks(rows: DataFrame) -> None:
    """Let ``by_parcel`` use as many tasks as the number of landed rows needs, so that the memory of each stays bounded.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, shuffled rows go straight to disk. For more, each task that
    reads landed rows would first hold all of its rows in memory, so larger shares are the lesser evil there.
    """
    direct = int(rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    n = rows.count()
    rows.sparkSession.conf.set(PARCEL_TASKS, str(max(min(-(-n // ROWS_PER_TASK), direct), -(-n // MOST_ROWS_PER_TASK))))


def by_parcel(df: DataFrame) -> DataFrame:
    """Bring the rows of each parcel together, spread evenly over tasks.

    Windows, groupings and joins by serial number then need no further shuffle. The number of
    tasks is fixed, at least the session's shuffle partitions: rows are compact here and expanded later, so
    adaptive execution would put too many into one task. Rows that are spread so already stay where they are.
    """
    conf = df.sparkSession.conf
    return df.repartition(max(int(conf.get("spark.sql.shuffle.partitions")), int(conf.get(PARCEL_TASKS, "1"))), "serial_number")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, from ``spark.checkpoint.dir``.

    On a cluster this names shared storage that survives executor loss. When
    it is unset, a cluster is refused; a local run gets a fresh folder under
    the system temporary directory, recorded in the session so that later
    calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="sortroute-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex}")
