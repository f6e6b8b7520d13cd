"""Session helpers: a tuned local session for tests and a shared work folder.

Cluster jobs receive their session from the launcher; the helpers here only
read its settings.  ``work_dir`` returns a fresh folder under the session's
``spark.checkpoint.dir`` for tables a job writes (lineage cuts, written feature
tables, streaming progress).  On a cluster that folder must be shared storage,
so a missing setting is an error there; in local mode a private temporary folder
is created and registered instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def local_session(app: str = "claimscope", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on, the UI off and UTC as the session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set up locally when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write tables"
        )
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="claimscope-")
        sc.setCheckpointDir(_LOCAL_ROOT[key])
    return sc.getCheckpointDir() or _LOCAL_ROOT[key]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path (not yet created) under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a table under the checkpoint root while a job needs it; each reader scans only its own columns.

    Results that outlast the block must be stored inside it, as the table is removed at the end.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


#: Rows that one task of a claim job holds at most, as a rule, and how much of a stored table or a shuffle it reads.
TASK_ROWS, TASK_BYTES = 250_000, "16m"


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Inside the block, jobs over so many rows run in tasks that fit in memory.

    With a fixed number of tasks, each would hold more as the tables grow, and sort and
    group more and more on disk. The session has its own settings back at the end.
    """
    wanted = {"spark.sql.files.maxPartitionBytes": TASK_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if rows > tasks * TASK_ROWS:
        wanted["spark.sql.shuffle.partitions"] = str(-(-rows // TASK_ROWS))
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def table_path(base_dir: str, name: str) -> str:
    """Path of a named parquet table inside a table folder."""
    return os.path.join(base_dir, f"{name}.parquet")
