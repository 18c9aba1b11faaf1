"""Utilities for shared scratch storage, checkpointing and concurrent Spark actions."""

import gc
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundloom.sources import files

Key = TypeVar("Key")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 10
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SWOLLEN_HEAP = 2 / 3
_DISPOSABLE_FOLDERS: ContextVar[list[str]] = ContextVar("disposable scratch folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fundloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared directory."""
    location = f"{shared_folder(spark)}/fundloom/{purpose}-{uuid.uuid4().hex}"
    _DISPOSABLE_FOLDERS.get([]).append(location)
    return location


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that this thread created inside the block.

    Any output needed afterwards must be written, before exit, to a path allocated outside the block.
    """
    scratch_locations: list[str] = []
    token = _DISPOSABLE_FOLDERS.set(scratch_locations)
    try:
        yield
    finally:
        _DISPOSABLE_FOLDERS.reset(token)
        for location in scratch_locations:
            fs, path = files.resolve_hadoop_path(spark, location)
            fs.delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it finishes instead of at a later garbage collection.

    Intended for a sequence of steps that each write their output. The setting is session-wide and does not
    affect results.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def release_finished_queries(spark: SparkSession) -> None:
    """Free driver JVM memory held by finished queries if the heap has grown past two thirds of its maximum.

    Spark releases a query's broadcasts only after its plan is garbage collected, and the JVM tends to grow
    the heap rather than collect. A long sequence of small steps can therefore use all available memory.
    """
    jvm = spark._jvm
    runtime = jvm.Runtime.getRuntime()
    if runtime.totalMemory() <= _SWOLLEN_HEAP * runtime.maxMemory():
        return
    gc.collect()
    runtime.gc()
    # The C allocator also retains freed off-heap memory. Not every JVM supports trimming the native heap.
    with suppress(Py4JJavaError):
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        invoke.invoke(
            mbean_server,
            jvm.java.util.ArrayList(
                [mbean_name, "systemTrimNativeHeap", None, None]
            ).toArray(),
        )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_all(tables: Mapping[Key, DataFrame]) -> dict[Key, DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    shared_folder(spark)
    return dict(
        zip(tables, run_concurrently(spark, [df.checkpoint for df in tables.values()]))
    )


def write_and_read(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as Parquet to a new location and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table so that joins are planned with accurate size statistics.

    Use this for a table that is usually small but derived from a large one. Spark would otherwise overestimate
    its size and shuffle the other side; with accurate statistics it broadcasts if small and shuffles if not.
    """
    return write_and_read(df, scratch_folder(df.sparkSession, "table"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Results are returned in the order of `actions`. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
