"""A log of finished runs, so that a scheduled job goes on from its own last output.

Every run writes its tables and the rows it returns to a new folder and only then gets a line in the log of
its job. A run that was broken off has no line: its folder is never read, and the next call for its time makes
it up. A run that has a line is not repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.plans.output import write_table
from branchworks.session import fresh_output_dir

LOG_SCHEMA = "job string, run_at timestamp_ntz, row_count bigint, folder string"


def finished_runs(spark: SparkSession, state_folder: str, job: str) -> DataFrame:
    """``run_at``, ``row_count`` and ``folder`` of every finished run of ``job``; its rows lie in ``result`` there."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{state_folder}/{job}/runs")
    except AnalysisException:  # no run has finished
        return spark.createDataFrame([], LOG_SCHEMA)


def run_logged(
    spark: SparkSession, state_folder: str | None, job: str, run_at: dt.datetime,
    work: Callable[[str | None, str], DataFrame], row_count: Column | None = None,
) -> DataFrame:
    """The rows of the run of ``job`` at ``run_at``, made now unless the log has it.

    ``work`` gets the folder of the latest earlier run (None for a first run) and a new folder for the tables it
    writes, and returns the run's rows. Without ``state_folder`` the run stands alone, in a new folder.
    ``row_count`` is an aggregate of the rows that the log keeps; by default their number.
    """
    state_folder = (state_folder or fresh_output_dir(spark, job)).rstrip("/")
    done = {r.run_at: r.folder for r in finished_runs(spark, state_folder, job).collect()}  # one row for each run
    if run_at not in done:
        earlier = [at for at in done if at < run_at]
        done[run_at] = folder = f"{state_folder}/{job}/run-{uuid.uuid4().hex}"
        rows = work(done[max(earlier)] if earlier else None, folder)
        written = spark.read.schema(rows.schema).parquet(write_table(rows, f"{folder}/result"))
        count = written.agg(F.coalesce(F.count("*") if row_count is None else row_count, F.lit(0))).first()[0]
        line = spark.createDataFrame([(job, run_at, count, folder)], LOG_SCHEMA)
        line.coalesce(1).write.mode("append").parquet(f"{state_folder}/{job}/runs")
    return spark.read.parquet(f"{done[run_at]}/result")
