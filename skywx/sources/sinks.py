"""Batch and streaming writers for console, file and Kafka sinks."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skywx.sources.endpoints import Endpoint
from skywx.sources.folders import SharedPath


def json_message(*fields: Column | str) -> Column:
    """Serialize the fields, including nulls, as a UTF-8 JSON object in a ``value`` column."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    return F.to_json(F.struct(*fields), options).cast("binary").alias("value")


def write_to_sink(rows: DataFrame, address: str, append: bool = False) -> None:
    """Write rows to a sink. A directory must not exist unless ``append`` is set; the console shows the first rows."""
    sink = Endpoint.parse(address)
    if sink.format == "console":
        rows.show(truncate=False)
        return
    mode = "append" if append or sink.format == "kafka" else "errorifexists"
    as_sink_rows(rows, sink).write.format(sink.format).options(**sink.options).mode(
        mode
    ).save()


def append_new_rows(rows: DataFrame, address: str, id_column: str) -> None:
    """Append rows, skipping IDs that already exist in a Parquet or JSON sink. Other sinks receive every row."""
    sink = Endpoint.parse(address)
    spark = rows.sparkSession
    if sink.format in ("parquet", "json") and sink_folder_exists(spark, address):
        existing_ids = (
            spark.read.format(sink.format)
            .schema(rows.select(id_column).schema)
            .load(sink.options["path"])
        )
        rows = rows.join(existing_ids, id_column, "left_anti").select(*rows.columns)
    write_to_sink(rows, address, append=True)


def sink_folder_exists(spark: SparkSession, address: str) -> bool:
    """Return whether the address is a file sink whose directory already exists."""
    path = Endpoint.parse(address).options.get("path")
    return path is not None and SharedPath(spark, path).exists()


def stream_writer(rows: DataFrame, address: str) -> DataStreamWriter:
    """Build an append-mode stream writer. Delivery is exactly-once for file sinks and at-least-once for Kafka."""
    sink = Endpoint.parse(address)
    return (
        as_sink_rows(rows, sink)
        .writeStream.outputMode("append")
        .format(sink.format)
        .options(**sink.options)
    )


def update_writer(rows: DataFrame, address: str) -> DataStreamWriter:
    """Build an update-mode :func:`stream_writer`, which emits aggregates without waiting for the watermark.

    Spark's file sink does not support update mode, so each micro-batch goes to its own ``batch=<id>`` directory.
    """
    sink = Endpoint.parse(address)
    if "path" not in sink.options:
        return stream_writer(rows, address).outputMode("update")
    return rows.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: append_batch_idempotently(batch_df, batch_id, sink)
    )


def append_batch_idempotently(rows: DataFrame, batch_id: int, sink: Endpoint) -> None:
    """Atomically write a micro-batch to a file sink, unless an earlier attempt already committed it."""
    root = SharedPath(rows.sparkSession, sink.options["path"])
    batch_dir = root / f"batch={batch_id}"
    staging_dir = root / f"_draft-{uuid.uuid4().hex}"
    if batch_dir.exists():
        # Stateful operators commit their state only when their output is consumed.
        rows.write.format("noop").mode("append").save()
        return
    as_sink_rows(rows, sink).write.format(sink.format).save(str(staging_dir))
    staging_dir.move_to(batch_dir)


def as_sink_rows(rows: DataFrame, sink: Endpoint) -> DataFrame:
    """For Kafka and text sinks, select a single ``value`` column: the existing one, or else the row as JSON."""
    if sink.format not in ("kafka", "text"):
        return rows
    value = F.col("value") if "value" in rows.columns else json_message(*rows.columns)
    return rows.select(
        value.cast("binary" if sink.format == "kafka" else "string").alias("value")
    )
