"""Spark session setup and helpers for checkpointing and sharing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.sources.folders import escape_glob

# These settings only affect performance, not results.
SPARK_TUNING_CONF = {
    # Reuse generated code: each load or micro-batch reruns the same dozens of query plans.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # By default, partition discovery launches one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Writes open one file per date partition, so small loads cost more than their size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; unspecified settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("spokehouse").config(
        map={**SPARK_TUNING_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors where it is not installed.

    Spark serves the zip archive to every executor, including those added later.
    """
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive_path))
    _contexts_with_package.add(spark.sparkContext)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """The path of a new folder inside the shared ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark)}/spokehouse-{uuid.uuid4().hex}"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to shared storage, which survives executor loss.

    Parquet is smaller than an RDD checkpoint and gives Spark accurate sizes for join planning.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary :func:`checkpoint` of ``rows`` and delete its directory on exit."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    try:
        yield _materialize_to_parquet(rows, path)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


class CheckpointManager(AbstractContextManager):
    """Context manager that deletes its checkpoints when they are replaced or on exit."""

    def __init__(self) -> None:
        self._held: dict[DataFrame, ExitStack] = {}

    def keep(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Checkpoint ``rows``, then delete the ``replacing`` checkpoint if this manager owns it."""
        cleanup_stack = ExitStack()
        checkpointed_df = cleanup_stack.enter_context(materialized(rows))
        self._held[checkpointed_df] = cleanup_stack
        if replacing in self._held:
            self._held.pop(replacing).close()
        return checkpointed_df

    def __exit__(self, *exc_info) -> None:
        while self._held:
            self._held.popitem()[1].close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small control or report DataFrame, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
