"""Scratch storage for intermediate tables, and helpers for running independent Spark actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from posixpath import join, normpath

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equity_engine.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
RUN_ID = uuid.uuid4().hex[:12]

_MIN_BYTES_PER_CORE = 3 << 20
_BYTES_PER_LOCAL_TASK = 16 << 20
_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only a local session without the
    setting falls back to a temporary directory, which is removed when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_dir()


@cache
def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="equity-engine-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory; inside a ``scratch_space``, it is removed when the block exits."""
    return join(
        _SCRATCH_DIR.get() or get_shared_dir(spark),
        f"{purpose}-{RUN_ID}-{uuid.uuid4().hex[:12]}",
    )


def is_own_scratch_path(path: str) -> bool:
    """Return whether ``path`` is under a ``new_scratch_path`` of this process, and so holds only this run's data."""
    return f"-{RUN_ID}-" in normpath(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Remove all intermediate tables created in the block on exit. The job must write its results before then."""
    with files.own_folder(spark, new_scratch_path(spark, "job")) as scratch_dir:
        token = _SCRATCH_DIR.set(scratch_dir)
        try:
            yield
        finally:
            _SCRATCH_DIR.reset(token)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once by writing them to the shared directory and reading them back.

    Unlike a cache, the copy survives executor loss, and later scans read only the columns they need.
    """
    return _copy(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def working_copy(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but the copy is removed on exit and must not be read after the block."""
    with files.own_folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, purpose)
    ) as path:
        yield _copy(rows, path)


@contextmanager
def working_copies(purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that creates working copies, all of which are removed when the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(working_copy(rows, purpose))


def _copy(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; a large input is not shuffled.

    Spark sizes partitions by bytes, so a few megabytes would otherwise run in only one or two tasks.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if estimate_source_bytes(rows) < n_cores * _MIN_BYTES_PER_CORE
        else rows
    )


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest source table of ``rows`` from plan statistics, without scanning it."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def create_small_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side records, such as statistics or weights, in as few partitions as needed."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    table = pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))
    n_partitions = table.nbytes // _BYTES_PER_LOCAL_TASK + 1
    if n_partitions > 1:
        table = pa.Table.from_batches(
            table.to_batches(max(1, len(table) // n_partitions))
        )
    return spark.createDataFrame(table, struct).coalesce(n_partitions)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently; once all finish, return their results or raise the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, keys: Iterable) -> dict:
    """Return ``{key: action(key)}`` for all keys, computed concurrently."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )
