"""SparkSession setup for the CLI, and temporary configuration overrides."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Keep streaming state in RocksDB on executor disks instead of on the heap, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For short-lived streaming checkpoints on local disk, where Spark's defaults spawn several processes per file.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterations and micro-batches reuse generated code, but the codegen cache holds only 100 classes by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    **LARGE_STATE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp type (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "skywx", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session for the jobs. SQL settings from ``spark-submit`` or ``settings`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    overrides = {**dict(spark.sparkContext.getConf().getAll()), **(settings or {})}
    for key, default in _SQL_DEFAULTS.items():
        spark.conf.set(key, overrides.get(key, default))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent tasks to plan for.

    On a cluster this is at least the shuffle partition count, because dynamic allocation starts with few executors.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism
        if is_local(spark)
        else max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
