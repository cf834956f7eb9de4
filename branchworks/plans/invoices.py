"""Invoice print attribution jobs over the ERP tables in one folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from branchworks.operators import invoices as ops
from branchworks.plans.output import write_and_reload
from branchworks.session import fresh_output_dir
from branchworks.sources.erp import ErpTables, table_path
from branchworks.streaming import print_attribution as stream

# Default search for a lost print batch: the batch-print service user, June 2026.
DEFAULT_BATCH_USER = "svc_batchprint"
DEFAULT_BATCH_START = dt.datetime(2026, 6, 1)
DEFAULT_BATCH_END = dt.datetime(2026, 7, 1)


def first_print_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice, the first change with a print date and a known user."""
    return ops.first_print_events(ErpTables(spark, folder).invoice_changes)


def _attribution(erp: ErpTables) -> DataFrame:
    return ops.printed_by_upsert(ops.extension_rows(erp.invoices), ops.first_print_events(erp.invoice_changes))


def printed_by_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply first prints to the extension rows and write the table to a new folder."""
    return write_and_reload(spark, _attribution(ErpTables(spark, folder)), "invoice_extension")


def printed_by_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Run the change stream to the end (resuming from ``state_dir`` if given) and return the table."""
    erp = ErpTables(spark, folder)
    state_dir = state_dir or fresh_output_dir(spark, "printed_by_stream")
    stream.run_to_end(stream.start_attribution_stream(
        spark, table_path(folder, "invoice_changes"), state_dir, ops.extension_rows(erp.invoices)
    ))
    return stream.streamed_attribution(spark, state_dir)


def invoices_in_print_batch(
    spark: SparkSession, folder: str, user: str = DEFAULT_BATCH_USER,
    start: dt.datetime = DEFAULT_BATCH_START, end: dt.datetime = DEFAULT_BATCH_END,
) -> DataFrame:
    """Invoices credited to ``user`` whose current print date lies in ``[start, end)``."""
    erp = ErpTables(spark, folder)
    state = ops.current_print_state(erp.invoices, erp.invoice_changes)
    return ops.invoices_in_print_batch(_attribution(erp), state, user, start, end)


def first_prints_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices each user printed first, per calendar day of the print date."""
    return ops.first_prints_by_user(ops.first_print_events(ErpTables(spark, folder).invoice_changes))


def print_batch_sessions(
    spark: SparkSession, folder: str, gap: dt.timedelta = ops.DEFAULT_SESSION_GAP, state_dir: str | None = None
) -> DataFrame:
    """Run the change stream to the end (resuming from ``state_dir``, with its ``gap``) and return the print sessions."""
    state_dir = state_dir or fresh_output_dir(spark, "print_batch_sessions")
    stream.run_to_end(stream.start_session_stream(spark, table_path(folder, "invoice_changes"), state_dir, gap))
    return stream.streamed_sessions(spark, state_dir, gap)


def invoice_print_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every print, reprint and reset of each invoice's print date, with who did it."""
    return ops.invoice_print_history(ErpTables(spark, folder).invoice_changes)


def invoices_missed_by_batch(spark: SparkSession, folder: str, batch_user: str = DEFAULT_BATCH_USER) -> DataFrame:
    """Invoices that were printed by hand before the batch run, which therefore skips them."""
    erp = ErpTables(spark, folder)
    return ops.invoices_missed_by_batch(erp.invoices, erp.invoice_changes, batch_user)
