"""Inventory jobs over the ERP tables in one folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from branchworks.operators import forecast
from branchworks.operators import inventory as ops
from branchworks.plans.output import write_table
from branchworks.plans.run_log import run_logged
from branchworks.plans.supersession import usage_next_state
from branchworks.sources.erp import ErpTables

# Run time used when a caller gives none; jobs never read the clock.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def apply_future_costs(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Supplier detail with due future values moved into the active ones and cleared."""
    return ops.apply_future_costs(ops.supplier_detail(ErpTables(spark, folder).item_master), as_of)


def future_cost_changes(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Old value, new value and difference of every due supplier row."""
    return ops.future_cost_changes(ops.supplier_detail(ErpTables(spark, folder).item_master), as_of)


def future_cost_update(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, state_folder: str | None = None
) -> DataFrame:
    """Whole scheduled job: write the updated supplier detail and the change report; return the report.

    With ``state_folder``, each run starts from the supplier detail of the latest earlier run there.
    """

    def run(before: str | None, out: str) -> DataFrame:
        first = ops.supplier_detail(ErpTables(spark, folder).item_master)
        detail = spark.read.schema(first.schema).parquet(f"{before}/supplier_detail") if before else first
        write_table(ops.apply_future_costs(detail, as_of), f"{out}/supplier_detail")
        return ops.future_cost_changes(detail, as_of)

    return run_logged(spark, state_folder, "future_cost_update", as_of, run)


def bin_audit(spark: SparkSession, folder: str, inv_mast_uid: int | None = None) -> DataFrame:
    """Every bin record with the bin's running balance up to and including it."""
    return ops.bin_audit(ops.bin_records(ErpTables(spark, folder).doc_line_bins, inv_mast_uid))


def bin_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, location and bin: balance, quantity in, quantity out, records, last movement."""
    return ops.bin_balances(ops.bin_records(ErpTables(spark, folder).doc_line_bins))


def serial_history(spark: SparkSession, folder: str, serial: str | None = None) -> DataFrame:
    """Each serial's events in time order (NULL last) with the previous document."""
    erp = ErpTables(spark, folder)
    return ops.serial_history(ops.serial_events(erp.order_lines, erp.transfer_lines, serial))


def lost_bin_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-to-bin moves where stock left one bin but did not all arrive in another."""
    return ops.lost_bin_moves(ErpTables(spark, folder).doc_line_bins)


def item_delete_blockers(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Which items can be deleted, and what holds the others."""
    erp = ErpTables(spark, folder)
    return ops.item_delete_blockers(
        erp.item_master, erp.item_locations, erp.order_lines, erp.order_headers, erp.transfer_lines, as_of
    )


def min_max_review(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Min/Max settings that recent demand, with what superseded items passed on, no longer supports."""
    erp = ErpTables(spark, folder)
    usage = usage_next_state(spark, folder, as_of)
    return ops.min_max_review(erp.item_locations, erp.item_master, usage, erp.item_lead_times, as_of, months)


def demand_forecast(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Expected monthly demand per item and stocking location, with what superseded items passed on."""
    erp = ErpTables(spark, folder)
    return forecast.demand_forecast(usage_next_state(spark, folder, as_of), erp.item_locations, erp.item_master, as_of, months)


def dead_stock_review(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Stock without demand for ``months`` months, with its value and supplier, for returns and clearance."""
    erp = ErpTables(spark, folder)
    return ops.dead_stock_review(erp.item_locations, erp.item_master, erp.period_usage, as_of, months)


def branch_rebalancing(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that fill branches short of an item from those with too much, before anyone buys more."""
    erp = ErpTables(spark, folder)
    return ops.branch_rebalancing(erp.item_locations, erp.item_master, erp.transfer_lines)
