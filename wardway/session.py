"""Spark session setup and management of intermediate tables in shared scratch storage."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardway import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job generates more classes than the default limit of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM and each of its Python workers hold copies of an Arrow batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Recording a call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_scratch: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for these jobs. They also run on any other session."""
    builder = SparkSession.builder.appName("wardway").config(
        map={**_DEFAULT_SPARK_CONF, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardway-"))
        root = sc.getCheckpointDir()
    return folders.join(root, f"wardway-{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. Unlike a row-based checkpoint,
    the table is columnar and has size statistics, so Spark broadcasts it in a join only if it is
    under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. Each call creates a
    unique directory, which is deleted when the application or the ``scratch_scope`` exits.
    """
    return _materialize(df, _scoped_scratch.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that ``materialize`` created within this block.

    A long-running stream would otherwise accumulate scratch tables from every batch. Yields a
    variant of ``materialize`` for results that must outlive the block.
    """
    materialize_in_parent = partial(_materialize, scope=_scoped_scratch.get())
    scratch_dirs: list[str] = []
    token = _scoped_scratch.set(scratch_dirs)
    try:
        yield materialize_in_parent
    finally:
        _scoped_scratch.reset(token)
        for folder in scratch_dirs:
            folders.remove_now(spark, folder)


def tidy(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a ``(spark, ...)`` job to delete the scratch tables its result does not read."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        parent_scope = _scoped_scratch.get()
        with scratch_scope(spark):
            result = job(spark, *args, **kwargs)
            scratch_dirs = _scoped_scratch.get()
            referenced_names = (
                set(_input_folder_names(result))
                if scratch_dirs and result is not None
                else set()
            )
            for folder in [
                path
                for path in scratch_dirs
                if path.rpartition("/")[2] in referenced_names
            ]:
                scratch_dirs.remove(folder)
                _register_cleanup(spark, folder, parent_scope)
        return result

    return wrapper


def task_count(spark: SparkSession, work: int | None, work_per_task: int = 1) -> int:
    """Return the task count for a stage whose cost Spark cannot infer from its shuffle size."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil((work or 0) / work_per_task)
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 5,
) -> list[Result]:
    """Run ``job`` for each item on up to ``width`` threads and return results in input order."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _materialize(df: DataFrame, scope: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    folder = new_shared_path(spark, "scratch")
    df.write.parquet(folder)
    _register_cleanup(spark, folder, scope)
    return spark.read.schema(df.schema).parquet(folder)


def _input_folder_names(df: DataFrame) -> Iterator[str]:
    """Yield the basenames of the paths that ``df`` reads. ``inputFiles`` would miss subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    for subplan in [plan, *to_list(plan.subqueriesAll())]:
        for leaf in to_list(subplan.collectLeaves()):
            relation = leaf.relation() if leaf.nodeName() == "LogicalRelation" else None
            if relation and relation.getClass().getSimpleName() == "HadoopFsRelation":
                yield from (
                    path.getName() for path in to_list(relation.location().rootPaths())
                )


def _register_cleanup(
    spark: SparkSession, own_folder: str, scope: list[str] | None
) -> None:
    """Register a scratch table for deletion at scope exit, or at application exit if unscoped."""
    if scope is None:
        folders.remove_at_exit(spark, own_folder)
    else:
        scope.append(own_folder)
