"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults the jobs rely on at scale. Values set by the cluster or the caller always take precedence.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark measures compressed bytes, and rows with the same key compress well, so it underestimates skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # The JVM does not JIT-compile larger methods, which is several times slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid a sort and spill in tasks that write to only a few partitions, as in a merge.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The streaming queries never drop late data, so their state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Target compressed input size per shuffle task. AQE coalesces partitions that turn out smaller.
INPUT_BYTES_PER_TASK = 128 * 2**20
_SHUFFLE_WIDTH = "spark.sql.shuffle.partitions"
_OWN_SHUFFLE_WIDTH = "spark.orderloom.ownShufflePartitions"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for any runtime settings that are not already set."""
    for key, value in (RUNTIME_DEFAULTS | _get_shuffle_defaults(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(input_df: DataFrame) -> DataFrame:
    """Increase the session's shuffle partition count to fit the input size, unless it was explicitly configured."""
    conf = input_df.sparkSession.conf
    auto_partition_count = conf.get(_OWN_SHUFFLE_WIDTH, None)
    if auto_partition_count == conf.get(_SHUFFLE_WIDTH):
        n_bytes = int(
            str(input_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )
        if n_bytes > int(auto_partition_count) * INPUT_BYTES_PER_TASK:
            for key in (_SHUFFLE_WIDTH, _OWN_SHUFFLE_WIDTH):
                conf.set(key, n_bytes // INPUT_BYTES_PER_TASK)
    return input_df


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables do not queue behind large ones."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _get_shuffle_defaults(spark: SparkSession) -> dict[str, str]:
    """Return shuffle defaults. Spark's 200 partitions are too many for local mode and too few for a large cluster."""
    defaults = (
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
        if is_local_mode(spark)
        else {}
    )
    if spark.conf.get(_SHUFFLE_WIDTH, None) is None:
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = n_cores if is_local_mode(spark) else max(4 * n_cores, 200)
        defaults |= dict.fromkeys(
            (_SHUFFLE_WIDTH, _OWN_SHUFFLE_WIDTH), str(n_partitions)
        )
    return defaults
