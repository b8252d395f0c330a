"""Session-level helpers: the shared folder, scoped settings and checked broadcasts.

Jobs that store tables or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``; every executor can read it, so a
lost executor's work is recomputed from files rather than lost.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small tables up to this many rows may be broadcast to every task. The
# dictionaries of the survey hold a few dozen rows; the bound protects a join
# whose small side turns out not to be small.
BROADCAST_ROW_LIMIT = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/fuelstat/{job}-{uuid.uuid4().hex[:12]}"


def new_database_name(job: str) -> str:
    """A catalog database name that no other run uses."""
    return f"fuelstat_{job}_{uuid.uuid4().hex[:8]}"


@contextlib.contextmanager
def session_settings(spark: SparkSession, **settings: str):
    """Set session options for the duration of a block, then restore them.

    Keys use ``__`` for ``.``, e.g. ``spark__sql__shuffle__partitions='8'``.
    """
    saved = {}
    for key, value in settings.items():
        name = key.replace("__", ".")
        saved[name] = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in saved.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


#: Files that a task may keep open at once when it writes partitions.
OPEN_FILES = 100


def writing_unsorted(spark: SparkSession):
    """Within this block, tasks write to all their partitions at once instead of sorting their rows by partition first.

    A task with rows for more than ``OPEN_FILES`` files sorts the remaining ones.
    """
    return session_settings(spark, spark__sql__maxConcurrentOutputFileWriters=str(OPEN_FILES))


def settings_for_input(
    input_bytes: int,
    cores: int,
    split_bytes: int = 128 * 1024 * 1024,
    shuffle_partition_bytes: int = 512 * 1024 * 1024,
) -> dict[str, str]:
    """Session settings sized for jobs reading ``input_bytes`` on ``cores`` task slots.

    Scan splits aim at ``split_bytes``. Shuffle partitions are sized for the
    largest shuffles, those of whole lines (deduplication, the clustered
    table write), at about ``shuffle_partition_bytes`` each and at least two
    waves of tasks per core; aggregations shuffle far less, and adaptive
    execution coalesces their partitions to the advisory size and splits
    skewed ones. Apply with ``spark.conf.set`` (or ``--conf``) before running
    the jobs.
    """
    by_size = -(-input_bytes // shuffle_partition_bytes)
    shuffle_partitions = max(2 * cores, by_size)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked, and the join falls back
    to a shuffle join that adaptive execution can still re-plan.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and start a new plan from it."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint(eager=True)
