"""Incremental positive-pay export: each newly issued check exactly once.

Checks are read as a stream and de-duplicated on (bank account, check
number) with streaming state that never expires, so a check re-sent in a
later file is not exported again. Each micro-batch appends its checks as CSV
files per bank account under a folder named by its batch id; a batch
replayed after a failure rewrites the same folder with the same rows, and the
checkpoint makes a restart continue after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from branchworks.operators import finance as ops
from branchworks.sources.csv_export import write_csv
from branchworks.sources.erp import require_append_only, schema_of, stream_source_path


def start_check_export(
    spark: SparkSession, checks_path: str, out_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start an available-now export of new checks into ``out_dir`` (checkpoint included)."""
    require_append_only(spark, checks_path, out_dir)
    reader = spark.readStream.schema(schema_of("ap_checks"))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    checks = reader.parquet(stream_source_path(checks_path)).dropDuplicates(["bank_account", "check_no"])
    columns = [c for c, _ in ops.CHECK_COLUMNS]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        target = f"{out_dir}/exports/export_batch={batch_id}"
        ordered = rows.repartitionByRange(partitions, "bank_account", "check_no").sortWithinPartitions(
            "bank_account", "check_no"
        )
        write_csv(ordered, target, ["bank_account"], mode="overwrite")

    return (
        checks.writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def exported_checks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every exported check with the batch that exported it."""
    return ops.read_check_register(spark, f"{out_dir}/exports", ops.INCREMENTAL_CHECK_COLUMNS)
