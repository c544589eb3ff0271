"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep every seen ID in state, so use RocksDB to store it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8
# Target row count per sort task; this many narrow rows need about 150 MB.
ROWS_PER_SORT = 1_000_000

# Per session: the number of active short_lived_shuffles blocks, and the exit stack that restores the config.
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_exit_stacks: dict[SparkSession, ExitStack] = {}
_cleanup_lock = Lock()


def build_session(
    name: str = "starcast", config: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``config``.

    Jobs can run in any session; these settings do not affect their results.
    """
    options = SESSION_CONFIG | (config or {})
    spark = SparkSession.builder.appName(name).config(map=options).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        # Streaming queries keep a state store per partition, and Spark's default count is far too high for one machine.
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if needed to sort about ``ROWS_PER_SORT`` rows per task."""
    return max(get_shuffle_partitions(spark), -(-n_rows // ROWS_PER_SORT))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the configuration of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    inherited_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if session.conf.get(name, None) != value
    }
    for name, value in (inherited_conf | dict(settings)).items():
        session.conf.set(name, value)
    return session


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session and restore the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block.

    Otherwise shuffle files accumulate on executor disks until garbage collection triggers cleanup.
    Use this for steps that materialize their results to tables, since they never reuse shuffle output.
    Thread-safe: blocks in different threads may overlap and exit in any order.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _cleanup_exit_stacks[spark] = ExitStack()
            _cleanup_exit_stacks[spark].enter_context(
                configured(spark, {SHUFFLE_CLEANUP_KEY: "true"})
            )
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                _cleanup_exit_stacks.pop(spark).close()


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions on up to ``at_once`` threads and return their results in order.

    Overlapping actions keeps cores busy while an action's last tasks finish. The threads inherit
    the caller's job group, so cancelling that group also cancels their jobs.
    """
    with ThreadPoolExecutor(at_once) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
