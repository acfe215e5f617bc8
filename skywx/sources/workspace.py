"""Scratch space for intermediate results, on storage that survives executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

from skywx.session import configured, is_local
from skywx.sources.folders import SharedPath

# A task falls back to sorting by partition at this many open files. A boolean has only three values, including null.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder inside ``spark.checkpoint.dir`` that lasts as long as the application."""
    return str(
        SharedPath(spark, _get_checkpoint_root(spark)).make_temporary_folder(
            f"skywx-{label}"
        )
    )


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write rows to scratch space and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives Spark
    accurate size statistics for choosing a broadcast join.
    ``split_by`` names a boolean partition column; it moves to the end of the schema and enables partition pruning.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/rows"
    if split_by is None:
        rows.write.parquet(path)
    else:
        with configured(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            rows.write.partitionBy(split_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and compute named aggregates over them.

    An ``Observation`` would save the second pass, but in Spark 4.1 a session that has used one
    can no longer be serialized, which breaks MLlib models that keep a training summary.
    """
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(*aggregates).first().asDict()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skywx-"))
    return sc.getCheckpointDir()
