"""Session settings and the shared work folder.

The jobs rely on adaptive query execution for three things: turning a
shuffle join into a broadcast only after the small side's real size is known
(``spark.sql.autoBroadcastJoinThreshold`` is that size check, sort-merge join
the way beyond it), splitting skewed join partitions, and coalescing small
shuffle partitions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "screentime",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or get) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting is required: every executor must reach the
    folder. A session in local mode without the setting (a test or a laptop
    run) gets a fresh temporary folder, set once as its checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; the jobs write their tables and "
                "checkpoints under that shared folder"
            )
        root = tempfile.mkdtemp(prefix="screentime-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/screentime/{name}-{uuid.uuid4().hex[:12]}"


#: Folders that ``staged`` has written within ``staged_folders``.
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


@contextmanager
def staged_folders() -> Iterator[list[str]]:
    """The folders that ``staged`` writes within the block, for ``remove_staged``."""
    paths: list[str] = []
    token = _written.set((*_written.get(), paths))
    try:
        yield paths
    finally:
        _written.reset(token)


def remove_staged(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders collected by ``staged_folders``, once all that was read
    from them is written elsewhere; the list is empty afterwards."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared folder and read it back.

    Cuts the lineage (a lost executor costs no recomputation of what lies
    before), computes the frame once however often it is used, and gives the
    planner its real size."""
    path = work_dir(df.sparkSession, name)
    for paths in _written.get():
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Stage a frame with a number for each of its rows: ``row``, and the columns
    together as ``document``.

    The numbers are written with the rows, so every later read finds the same
    ones. They tell rows apart whose own ids are null or repeated."""
    columns = F.struct(*(df[c] for c in df.columns)).alias("document")
    return staged(df.select(F.monotonically_increasing_id().alias("row"), columns), name)
