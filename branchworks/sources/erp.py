"""Declared schemas of the ERP extracts and readers that apply them.

Every job reads its inputs with a fixed schema instead of inferring one, so a
drifted file fails loudly at the scan and Parquet column pruning and predicate
pushdown work on known column names. Times carry no zone (``TIMESTAMP_NTZ``).
Child rows that are always read through their parent arrive nested as arrays
of structs.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Q = "decimal(19,9)"  # quantities, weights, usage, prices
N = "decimal(19,0)"  # order and hit counts
M = "decimal(19,2)"  # money
T = "timestamp_ntz"

SCHEMAS: dict[str, str] = {
    "item_master": f"""
        inv_mast_uid bigint, item_id string, item_desc string, weight {Q}, net_weight {Q},
        product_group_id string, primary_supplier_id bigint, list_price {Q}, serialized string,
        date_created {T},
        substitutes array<struct<sub_inv_mast_uid: bigint, auto_discontinue: string>>,
        accessories array<struct<accessory_uid: bigint, qty: {Q}, mandatory_flag: string>>,
        suppliers array<struct<supplier_id: bigint, cost: {Q}, list_price: {Q}, future_cost: {Q},
            future_list_price: {Q}, effective_date: {T}, date_last_modified: {T}>>
    """,
    "item_locations": f"""
        inv_mast_uid bigint, location_id bigint, product_group_id string,
        qty_on_hand {Q}, qty_backordered {Q}, qty_allocated {Q}, qty_in_process {Q},
        qty_in_transit {Q}, discontinued string, stockable string, sellable string,
        replenishment_method string, drp_item_flag string, inv_min {Q}, inv_max {Q},
        purchase_class string, putaway_rank string, date_last_modified {T}
    """,
    "period_usage": f"""
        inv_period_usage_uid bigint, inv_mast_uid bigint, location_id bigint,
        demand_period_uid bigint, year_for_period int, period int,
        inv_period_usage {Q}, inv_period_usage_this_location {Q}, filtered_usage {Q},
        number_of_orders {N}, number_of_hits {N}, edited string, date_created {T},
        date_last_modified {T}, last_maintained_by string,
        copied array<struct<sub_inv_mast_uid: bigint, usage_copied_to_supercede: {Q},
            orders_copied_to_supercede: {N}, hits_copied_to_supercede: {N},
            filtered_usage_copied_to_super: {Q}, date_created: {T}, date_last_modified: {T},
            created_by: string, last_maintained_by: string>>
    """,
    "address_book": f"""
        id bigint, kind string, name string, phys_address1 string, phys_address2 string,
        phys_city string, phys_state string, phys_postal_code string,
        central_phone_number string, email_address string, date_created {T},
        created_by string, delete_flag string,
        price_rules array<struct<rule_id: bigint, scope: string, scope_key: string,
            multiplier: {Q}, fixed_price: {Q}, valid_from: {T}, valid_to: {T}>>
    """,
    "order_headers": f"""
        order_no bigint, customer_id bigint, location_id bigint, order_date {T},
        requested_date {T},
        contact struct<contact_id: bigint, first_name: string, last_name: string>,
        po_no string, job_name string, ship2_name string, ship2_add1 string, ship2_add2 string,
        ship2_city string, ship2_state string, ship2_zip string, ship_to_phone string,
        quote_flag string, cancel_flag string, completed string, expiration_date {T},
        will_call string, taker string, date_last_modified {T}
    """,
    "order_lines": f"""
        order_no bigint, line_no int, inv_mast_uid bigint, qty_ordered {Q}, qty_invoiced {Q},
        qty_canceled {Q}, unit_price {Q}, disposition string, required_date {T},
        parent_line_no int, source_location_id bigint, serials array<string>,
        date_created {T}, delete_flag string
    """,
    "pick_ticket_lines": f"""
        pick_ticket_no bigint, line_number int, location_id bigint, order_no bigint,
        oe_line_no int, inv_mast_uid bigint, ship_quantity {Q}, qty_to_pick {Q},
        ship_date {T}, delivery_uid bigint, delivery_no bigint, delivery_date {T},
        driver_id bigint, driver struct<first_name: string, last_name: string>,
        route_name string, vehicle_id string, stop_uid bigint, delivery_order int
    """,
    "doc_line_bins": f"""
        bin_record_id bigint, document_type string, document_no bigint, line_no int,
        inv_mast_uid bigint, location_id bigint, bin string, in_out string,
        quantity {Q}, unit_size {Q}, date_created {T}, created_by string
    """,
    "transfer_lines": f"""
        transfer_no bigint, line_no int, from_location_id bigint, to_location_id bigint,
        transfer_date {T}, printed_date {T}, delete_flag string, complete_flag string,
        inv_mast_uid bigint, qty_to_transfer {Q},
        order_links array<struct<order_number: bigint, line_number: int, quantity_on_po: {Q},
            connection_type: string, cancel_flag: string, delete_flag: string, completed: string>>,
        shipments array<struct<transfer_shipment_hdr_uid: bigint, transfer_shipment_no: bigint,
            ship_date: {T}, planned_recpt_date: {T}, shipment_recpt_date: {T}, ts_line_no: int,
            inv_mast_uid: bigint, sku_qty_shipped: {Q}, sku_qty_received: {Q},
            pallets: array<struct<pallet_hdr_uid: bigint, pallet_status: string, sku_qty: {Q},
                serial_number: string>>>>
    """,
    "invoices": f"""
        invoice_no string, order_no bigint, customer_id bigint, invoice_date {T},
        total_amount {M}, amount_paid {M}, printed_date {T},
        ext struct<printed_by: string, date_created: {T}, created_by: string,
            date_last_modified: {T}, last_maintained_by: string>,
        payments array<struct<receipt_no: bigint, paid_at: {T}, payment_method: string,
            receipt_amount: {M}, applied_amount: {M}>>
    """,
    "invoice_changes": f"""
        event_id bigint, event_ts {T}, actor string, invoice_no string, change_type string,
        printed_date {T}, customer_id bigint, total_amount {M}
    """,
    "ap_checks": f"""
        bank_account string, check_no bigint, check_date {T}, amount {M}, payee_id bigint,
        payee_name string, void_flag string, check_run_id bigint, date_created {T}
    """,
    "item_lead_times": "inv_mast_uid bigint, location_id bigint, lead_time_days int",
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of one ERP table."""
    return StructType.fromDDL(" ".join(SCHEMAS[name].split()))


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source reads folders; a single extract file is named through a
    one-choice glob (``folder/{name}``) so it is read as a file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        folder, name = os.path.split(path)
        return f"{folder}/{{{name}}}"
    return path


def require_append_only(spark: SparkSession, path: str, state_dir: str) -> None:
    """Fail if a file that a stream has read was replaced; remember the files that are new.

    The file stream source knows files by their path, so it would skip the rows
    of a new extract written over an old one. ``state_dir`` is the stream's own
    state folder.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.select("path", "modificationTime", "length")
    seen_path = f"{state_dir}/source-files"
    try:
        seen = spark.read.schema(files.schema).parquet(seen_path)
    except AnalysisException:  # the first run
        seen = spark.createDataFrame([], files.schema)
    changed = files.join(seen, "path").where(
        (files["length"] != seen["length"]) | (files["modificationTime"] != seen["modificationTime"])
    )
    if replaced := changed.select("path").first():
        raise ValueError(
            f"{replaced.path} was replaced since the stream read it; add new extracts as new files, or start with new state"
        )
    files.join(seen, "path", "left_anti").write.mode("append").parquet(seen_path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one ERP table from ``folder`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


class ErpTables:
    """Lazy bundle of the ERP tables in one folder: ``erp.order_lines`` etc.

    Each attribute is read on first use with its declared schema; nothing is
    scanned until a job runs an action, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
