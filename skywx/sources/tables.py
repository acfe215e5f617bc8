"""Readers for the input tables, each a Parquet file or directory in a common data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skywx.schemas import TABLES
from skywx.session import task_slots
from skywx.sources.folders import SharedPath
from skywx.sources.stored import StoredTable

_RAW_JSON_TABLES = ("weather_responses", "weather_messages", "flight_messages")
# Kafka metadata columns, absent when a directory is used in place of the topic.
_OPTIONAL_COLUMNS = {"topic_partition", "topic_offset"}
# Spark's minimum file split size. For compressed JSON, a sixteenth of this already justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_JSON_BYTES_PER_TASK = _MIN_SPLIT_BYTES // 16


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet or a ``StoredTable`` with the named table's schema; fail if a required column is missing."""
    schema = StructType.fromDDL(TABLES[name])
    table = StoredTable(spark, path)
    df = table.read() if table.version else spark.read.parquet(path)
    if missing := [
        column
        for column in schema.names
        if column not in {*df.columns, *_OPTIONAL_COLUMNS}
    ]:
        raise ValueError(
            f"{path} cannot be read as {name}: it lacks {', '.join(missing)}"
        )
    return df.to(schema) if table.version else _read_files(spark, path, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``. A single file is never job output, so it skips column validation."""
    path = table_path(data_dir, name)
    return (
        _read_files(spark, path, name)
        if SharedPath(spark, path).is_file()
        else read_table_at(spark, path, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def repartition_for_parsing(messages: DataFrame, path: str) -> DataFrame:
    """Repartition messages by ID if they come from a single file too small for Spark to split across all cores."""
    file = SharedPath(messages.sparkSession, path)
    cores = task_slots(messages.sparkSession)
    size_bytes = file.size() if file.is_file() else 0
    if 2 * _JSON_BYTES_PER_TASK <= size_bytes < cores * _MIN_SPLIT_BYTES:
        return messages.repartition(
            min(cores, size_bytes // _JSON_BYTES_PER_TASK), messages.columns[0]
        )
    return messages


def _read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.schema(TABLES[name]).parquet(path)
    return repartition_for_parsing(df, path) if name in _RAW_JSON_TABLES else df
