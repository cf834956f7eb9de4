"""The back-office schedule: every job at each time it falls due, each going on from its own last run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.functions.common import parse_columns, select_typed
from branchworks.plans import finance, inventory, orders, supersession
from branchworks.plans.run_log import finished_runs, run_logged
from branchworks.session import fresh_output_dir

SCHEDULE_COLUMNS = parse_columns("job string, run_at timestamp_ntz, row_count bigint, output_path string")
DEFAULT_START = dt.datetime(2026, 7, 1)
DEFAULT_END = dt.datetime(2026, 7, 3)
MAILING_DAYS = (0, 2, 4)  # Monday, Wednesday, Friday


def _mail_open_orders(spark: SparkSession, folder: str, at: dt.datetime, state_folder: str) -> None:
    run_logged(spark, state_folder, "open_order_mailing", at, lambda before, out: orders.open_order_mailing(spark, folder, out))


def _report_new_customers(spark: SparkSession, folder: str, at: dt.datetime, state_folder: str) -> None:
    run_logged(
        spark, state_folder, "new_customer_report", at, lambda before, out: finance.new_customer_rows(spark, folder, at.date())
    )


# Per job: hours between runs, counted from midnight; the days on which it runs; and the run itself.
JOBS: dict[str, tuple[int, Callable[[dt.datetime], bool], Callable]] = {
    "future_cost_update": (2, lambda day: True, lambda s, f, at, state: inventory.future_cost_update(s, f, at, state_folder=state)),
    "auto_discontinue": (24, lambda day: True, lambda s, f, at, state: supersession.auto_discontinue(s, f, at, state_folder=state)),
    "cancel_expired_quotes": (24, lambda day: True, lambda s, f, at, state: orders.cancel_expired_quotes(s, f, at, state_folder=state)),
    "open_order_mailing": (24, lambda day: day.weekday() in MAILING_DAYS, _mail_open_orders),
    "new_customer_report": (24, lambda day: day.day == 1, _report_new_customers),
}


def due_times(job: str, start: dt.datetime, end: dt.datetime) -> Iterator[dt.datetime]:
    """When ``job`` falls due from ``start`` on and before ``end``."""
    hours, runs_on, _ = JOBS[job]
    at = dt.datetime.combine(start.date(), dt.time())
    while at < end:
        if at >= start and runs_on(at):
            yield at
        at += dt.timedelta(hours=hours)


def back_office_schedule(
    spark: SparkSession, folder: str, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END,
    state_folder: str | None = None,
) -> DataFrame:
    """Run every job that falls due from ``start`` until before ``end``; list all finished runs and their output.

    Runs that ``state_folder`` already holds are listed but not repeated, and each job starts from the tables of
    its latest earlier run there. If a job fails, its later runs wait; the other jobs end before the error is raised.
    """
    state = (state_folder or fresh_output_dir(spark, "back_office_schedule")).rstrip("/")

    def run_due(job: str) -> None:
        for at in due_times(job, start, end):
            JOBS[job][2](spark, folder, at, state)

    # The jobs do not read each other's output, so they run side by side.
    with ThreadPoolExecutor(max_workers=len(JOBS)) as pool:
        done = [pool.submit(run_due, job) for job in JOBS]
    for job in done:
        job.result()
    runs = reduce(DataFrame.unionByName, [finished_runs(spark, state, job) for job in JOBS])
    return select_typed(runs.withColumn("output_path", F.concat("folder", F.lit("/result"))), SCHEDULE_COLUMNS)
