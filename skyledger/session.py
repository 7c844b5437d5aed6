"""Spark session setup, shared scratch storage and concurrent execution of independent jobs."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import lru_cache, partial
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.folders import Folder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Pipelines and streams repeatedly run the same few hundred small plans. These two settings
    # let them reuse the generated code instead of recompiling it for every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site per expression triples the time to build wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Materializer = Callable[[DataFrame], DataFrame]

MAX_OPEN_FILES = 64

_MAX_CONCURRENT_STEPS = 8
_SCRATCH_PREFIX = "skyledger-"
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("skyledger")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return _get_shared_folder(spark).temporary(_SCRATCH_PREFIX).path


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession), partition_by, compression
    )


def write_parquet(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
) -> None:
    """Write `rows` as Parquet with Zstandard, which unlike Snappy halves the size of hex keys.

    By default Spark sorts all of a task's rows by `partition_by`, spilling on wide rows. Here each
    task keeps one writer open per partition value, and only falls back to sorting the remaining
    rows after the first `MAX_OPEN_FILES` values.
    """
    if partition_by:
        # A union runs in the session of its left side.
        empty_df = _get_writer_session(spark).range(0).select()
        rows = empty_df.unionByName(rows, allowMissingColumns=True)
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results, which are deleted on exit."""
    with _get_shared_folder(spark).transient(_SCRATCH_PREFIX) as folder:
        yield partial(_write_and_read_back, folder=folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so they do not need it installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}.zip"
    with _SHIP_PACKAGE_LOCK:
        # A package imported from an archive was already distributed through `--py-files`.
        if not package_dir.is_dir() or any(
            file.endswith(archive_name) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, create_scratch_folder(spark))
        folder.write_bytes(archive_name, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{archive_name}")


def spread(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Hash-partition `rows` across all shuffle partitions before compute-intensive work.

    AQE coalesces small partitions but respects an explicit partition count. Spark optimizes away
    the repartition directly after a grouping by the same columns, so pass their hash in that case.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *columns)


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Cluster `rows` by `column` into evenly sized partitions before a write.

    AQE splits skewed partitions and coalesces small ones. The initial partition count is high
    because AQE would not separate two medium-sized groups that hash to the same partition.
    """
    return rows.hint("rebalance", max(_get_shuffle_partitions(rows), 200), column)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small local relation of known size that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first failure is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir.rstrip("/"))
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, tempfile.gettempdir())


def _get_writer_session(spark: SparkSession) -> SparkSession:
    """Return a separate session with the config of `spark` and concurrent file writers enabled."""
    writer_session = _new_session(spark)
    target_conf = {
        **spark.conf.getAll,
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    }
    # Otherwise a union of single-partition inputs would run as a single task.
    target_conf["spark.sql.unionOutputPartitioning"] = "false"
    current_conf = writer_session.conf.getAll
    for key in {key for key, _ in target_conf.items() ^ current_conf.items()}:
        # Application-level configs cannot be changed per session, but both share them anyway.
        with suppress(AnalysisException):
            if key in target_conf:
                writer_session.conf.set(key, target_conf[key])
            else:
                writer_session.conf.unset(key)
    return writer_session


@lru_cache(maxsize=4)
def _new_session(spark: SparkSession) -> SparkSession:
    return spark.newSession()


def _write_and_read_back(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    path = f"{folder}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
