"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "rentgrid") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE and no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a local master may leave it unset and then gets a new temporary folder; on a
    cluster, executors could not see each other's local files, so the job stops instead.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not current:
        if not configured and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = configured or tempfile.mkdtemp(prefix="rentgrid-ckpt-")
        context.setCheckpointDir(configured)
    return configured or context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so lost executors do not replay its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that one task sorts or groups at a time, 50 to 100 MB for each step that holds them.
TASK_ROWS = 500_000


def task_count(df: DataFrame, lines: int = 1) -> int:
    """Into how many tasks to spread ``df``, each row of which becomes up to ``lines`` rows.

    Adaptive execution merges partitions by their compressed size, to as few as there are cores. Prices
    and orders compress so well that a task's memory would then grow with the table. A count that
    is given to ``repartition`` stays as it is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() * lines // TASK_ROWS))


#: Up to this many partitions (``spark.shuffle.sort.bypassMergeThreshold``), a task passes its rows on as
#: it reads them. For more, it first gathers all of them in memory, however many its file holds.
DIRECT_TASKS = 200


def distinct_in_tasks(df: DataFrame, tasks: int, by, columns) -> DataFrame:
    """``df`` without rows that repeat ``columns``, hash-partitioned into ``tasks`` by ``by``, some of those columns.

    Large tables are spread in two steps. The first goes straight from the files to few enough tasks that
    no reader gathers its rows; these remove the copies and hand on their small shares.
    """
    once = df.repartition(min(tasks, DIRECT_TASKS), *by).dropDuplicates(list(columns))
    return once if tasks <= DIRECT_TASKS else once.repartition(tasks, *by)


def output_root(spark: SparkSession) -> str:
    """Where jobs publish when no path is given: ``spark.rentgrid.output.dir`` if set,
    else a folder under the checkpoint folder."""
    configured = spark.conf.get("spark.rentgrid.output.dir", None)
    return configured or f"{checkpoint_dir(spark).rstrip('/')}/rentgrid-output"


def output_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A job's output folder for one data folder, so that two data folders never share results."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{name}-{tag}"
