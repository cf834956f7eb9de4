"""Writing a job's result table to the shared folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchworks.session import fresh_output_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return the path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` in a fresh folder under the shared folder and read it back.

    The reloaded table has no lineage, so later stages never recompute the job.
    """
    path = write_table(df, fresh_output_dir(spark, job), partition_by)
    return spark.read.schema(df.schema).parquet(path)
