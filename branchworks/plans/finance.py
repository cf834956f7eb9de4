"""Finance jobs over the ERP tables in one folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.operators import finance as ops
from branchworks.plans.output import write_and_reload, write_table
from branchworks.session import cut_lineage, fresh_output_dir
from branchworks.sources.csv_export import write_reports
from branchworks.sources.erp import ErpTables, table_path
from branchworks.streaming import check_export
from branchworks.streaming.print_attribution import run_to_end

# Run date used when a caller gives none: the monthly jobs then cover June 2026.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
# First check date exported when a caller gives none.
DEFAULT_CHECKS_FROM = dt.date(2026, 1, 1)


def check_register_export(spark: SparkSession, folder: str, start_date: dt.date = DEFAULT_CHECKS_FROM,
                          out_dir: str | None = None) -> DataFrame:
    """Write the positive-pay CSV files per bank account and return the rows read back, in file order.

    The files for the bank go to ``out_dir`` (a new folder; by default one under the shared folder).
    """
    path = out_dir or fresh_output_dir(spark, "check_register")
    checks = ops.checks_from(ErpTables(spark, folder).ap_checks, start_date)
    ops.write_check_register(checks, path, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ops.read_check_register(spark, path).orderBy("bank_account", "check_no")


def check_register_incremental(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export checks not yet exported (resuming from ``out_dir`` if given); return every exported check."""
    out_dir = out_dir or fresh_output_dir(spark, "check_register_incremental")
    run_to_end(check_export.start_check_export(spark, table_path(folder, "ap_checks"), out_dir))
    return check_export.exported_checks(spark, out_dir)


def new_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer accounts created in the calendar month before ``as_of``."""
    return ops.new_customers(ErpTables(spark, folder).address_book, as_of)


def duplicate_customers(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                        max_edits: int = ops.DEFAULT_MAX_EDITS) -> DataFrame:
    """Pairs involving a new customer that share a phone, or a postal code and a similar name."""
    return ops.duplicate_customers(ErpTables(spark, folder).address_book, as_of, max_edits)


def new_customer_rows(spark: SparkSession, folder: str, as_of: dt.date, max_edits: int = ops.DEFAULT_MAX_EDITS) -> DataFrame:
    """The rows of the month's report: new accounts and their possible duplicates."""
    return ops.new_customer_report(ErpTables(spark, folder).address_book, as_of, max_edits)


def new_customer_report(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                        max_edits: int = ops.DEFAULT_MAX_EDITS) -> DataFrame:
    """Build the month's report table, write it, and return the written table."""
    return write_and_reload(spark, new_customer_rows(spark, folder, as_of, max_edits), "new_customer_report")


def near_duplicate_customer_names(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                                  threshold: float = ops.DEFAULT_SIMILARITY) -> DataFrame:
    """Pairs involving a new customer whose name-key 3-gram sets have Jaccard >= ``threshold``."""
    return ops.near_duplicate_customer_names(ErpTables(spark, folder).address_book, as_of, threshold)


def payment_receipts(spark: SparkSession, folder: str, invoice_no: str | None = None) -> DataFrame:
    """For each requested invoice, its latest receipt and every invoice that receipt paid."""
    return ops.payment_receipts(ErpTables(spark, folder).invoices, invoice_no)


def unapplied_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts holding more money than they applied to invoices."""
    return ops.unapplied_receipts(ErpTables(spark, folder).invoices)


def customer_account_merge(spark: SparkSession, folder: str, max_edits: int = ops.DEFAULT_MAX_EDITS,
                           out_dir: str | None = None) -> DataFrame:
    """Merge duplicate accounts: write orders, invoices and address book with one account for each group.

    The three tables go to ``out_dir`` (a new folder; by default one under the shared folder) under their
    usual names, so that later jobs can read them there. Returns the accounts of every group.
    """
    erp = ErpTables(spark, folder)
    out = out_dir or fresh_output_dir(spark, "customer_account_merge")
    groups = cut_lineage(ops.duplicate_account_groups(erp.address_book, max_edits))
    report = write_table(ops.customer_account_merge(groups, erp.order_headers, erp.invoices), f"{out}/merged_accounts")
    write_table(ops.moved_to_survivors(erp.order_headers, groups), table_path(out, "order_headers"))
    write_table(ops.moved_to_survivors(erp.invoices, groups), table_path(out, "invoices"))
    write_table(ops.without_merged_accounts(erp.address_book, groups), table_path(out, "address_book"))
    return spark.read.parquet(report)


def customer_statements(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write each customer's statement of open invoices, oldest first, and return all rows with where each lies.

    ``out_dir`` (a new folder; by default one under the shared folder) gets the rows in ``rows`` and a folder of
    CSV files for each customer in ``statements``. A large account's statement may be several files, read in the
    order of their names.
    """
    erp = ErpTables(spark, folder)
    out = out_dir or fresh_output_dir(spark, "customer_statements")
    rows = ops.open_invoice_statements(erp.invoices, erp.address_book, as_of)
    rows = spark.read.schema(rows.schema).parquet(write_table(rows, f"{out}/rows"))
    write_reports(rows, f"{out}/statements", "customer_id", ["invoice_date", "invoice_no"])
    return rows.withColumn("statement_path", F.concat(F.lit(f"{out}/statements/account="), F.col("customer_id").cast("string")))
