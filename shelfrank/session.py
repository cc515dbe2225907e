"""Spark session setup, the shared checkpoint directory, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, fields
from functools import cache, partial
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import coalesce, lit

Name = TypeVar("Name")
Result = TypeVar("Result")

# These settings do not affect results; they only improve performance, skew handling and disk usage.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints and shuffle files from completed iterations while a long job is still running.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    # Checkpoints are written and read row by row, which is faster with Kryo than with Java serialisation.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryo.classesToRegister": "org.apache.spark.sql.catalyst.expressions.UnsafeRow",
    "spark.kryoserializer.buffer.max": "1g",
    # Split skewed join partitions, and preserve parallelism in small but expensive stages.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Streaming aggregation state grows with the log, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative training runs many small queries, so reduce query planning overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# If this setting is enabled when a query is created, Spark deletes the query's shuffle files as soon as it completes.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_FOLDER_LOCK = threading.Lock()
_CLEANUP_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("shelfrank").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@dataclass(frozen=True)
class TaskSizes:
    """How much one task is given. Each field can be set as ``spark.shelfrank.<field>``.

    The sizes only decide how work is cut up. They change no exact result, and a fit only in its last digits.
    """

    tile_queries: int = 8_192  # queries ranked per task
    tile_targets: int = 131_072  # dense target vectors those queries are compared with
    tile_entries: int = 4_000_000  # sparse entries per task
    tile_steps: int = 200_000_000  # sparse multiplications per task
    unpruned_pairs: int = (
        8_000_000_000  # above this many pairs, a dense search may build an index
    )
    unpruned_steps: int = (
        600_000_000  # above this many multiplications, a sparse search attempts pruning
    )
    query_steps: int = (
        1_000_000  # above this many multiplications, a single query falls back to joins
    )
    wave_entries: int = 1_000_000_000  # sparse entries per shuffle, across all tiles
    hot_key: int = (
        2_048  # a key with a longer posting list has the head of that list searched first
    )
    head: int = 256  # entries in the head of a posting list
    long_row: int = 4_096  # maximum vector entries packed into one row
    window_rows: int = 1_000_000  # maximum rows in a group sorted by a single task
    shard_ratings: int = 160_000  # ratings per matrix factorisation shard
    bucket_rows: int = (
        1_024  # a stored table with n * n times this many rows is split into n buckets
    )

    @classmethod
    def of(cls, spark: SparkSession) -> TaskSizes:
        return cls(
            **{
                f.name: int(spark.conf.get(f"spark.shelfrank.{f.name}", str(f.default)))
                for f in fields(cls)
            }
        )


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory for local sessions. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="shelfrank-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset. On a cluster that is an error, because a
    machine-local stand-in would silently lose data along with its machine.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = _local_temp_dir().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as a query with shuffle file cleanup enabled, unless the session sets that option explicitly."""
    conf = rows.sparkSession.conf
    with _CLEANUP_LOCK:
        if conf.get(_SHUFFLE_CLEANUP, None) is not None:
            return rows
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return rows.select("*")
        finally:
            conf.unset(_SHUFFLE_CLEANUP)


class CheckpointTracker:
    """Tracks the checkpoints that ``materialize`` creates in this thread, so they can be deleted when no longer needed.

    Spark deletes them only after a full garbage collection on the driver, which may not happen before the job ends.
    Checkpoints that remain when the ``with`` block exits pass to the enclosing tracker, if any. If ``with_jobs`` is
    set, the tracker also records checkpoints from jobs that ``run_concurrently`` starts within the block.
    """

    current: ContextVar[CheckpointTracker | None] = ContextVar(
        "working_tables", default=None
    )

    def __init__(self, with_jobs: bool = False) -> None:
        self._tables: list[DataFrame] = []
        self.for_jobs = self if with_jobs else None

    def __enter__(self) -> Self:
        if not self.for_jobs and (parent := self.current.get()):
            self.for_jobs = parent.for_jobs
        self._entry = self.current.set(self)
        return self

    def __exit__(self, *_) -> None:
        self.current.reset(self._entry)
        if parent := self.current.get():
            parent._tables.extend(self._tables)

    @contextmanager
    def superseded(self) -> Iterator[None]:
        """Delete all previously tracked checkpoints after the block has written their replacements."""
        stale_dfs, self._tables = self._tables, []
        yield
        for df in stale_dfs:
            spark = df.sparkSession
            checkpoint = df._jdf.logicalPlan().rdd()
            path = spark._jvm.org.apache.hadoop.fs.Path(
                checkpoint.getCheckpointFile().get()
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Delete all checkpoints created by the block and its jobs when it completes. Results must be written elsewhere."""
    with CheckpointTracker(with_jobs=True) as tracker:
        yield
        with tracker.superseded():
            pass


@contextmanager
def lasting_tables() -> Iterator[None]:
    """Exclude the block's checkpoints from cleanup by enclosing trackers, because they are cached for later calls."""
    token = CheckpointTracker.current.set(None)
    try:
        yield
    finally:
        CheckpointTracker.current.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so reuse is cheap and executor loss requires only a re-read.

    Upstream shuffle files are deleted immediately, so iterative jobs need shuffle space for only one iteration.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = _with_shuffle_cleanup(rows).checkpoint()
    if tracker := CheckpointTracker.current.get():
        tracker._tables.append(checkpointed_df)
    return checkpointed_df


def materialize_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate checkpoints."""
    with CheckpointTracker(with_jobs=True) as tracker:
        df = build()
        with tracker.superseded():
            return materialize(df)


def materialize_and_measure(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and compute numeric aggregates in the same pass. Aggregates default to 0 on empty input."""
    observation = Observation()
    aggregates = (
        coalesce(metric, lit(0)).alias(name) for name, metric in figures.items()
    )
    return materialize(rows.observe(observation, *aggregates)), Row(**observation.get)


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[Name, Callable[[], Result]],
    in_turn: bool = False,
) -> dict[Name, Result]:
    """Run independent jobs concurrently to make use of otherwise idle executors.

    Set ``in_turn`` to run jobs sequentially when each saturates the cluster, which limits peak shuffle disk usage.
    """
    tracker = CheckpointTracker.current.get()
    n_threads = 1 if in_turn else max(1, len(jobs))
    init_tracker = partial(CheckpointTracker.current.set, tracker and tracker.for_jobs)
    with ThreadPoolExecutor(n_threads, initializer=init_tracker) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
