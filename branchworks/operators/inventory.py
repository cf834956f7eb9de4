"""Inventory maintenance and tracing: future costs, bin movements, serial numbers.

* Future costs: a supplier row may carry a future cost and list price with an
  effective date; once due they become the active values. The update is a
  pure function of the table and the run time, so rerunning it is harmless.
* Bin audit: every bin record signed (+ into a bin, - out of it), with a
  running balance per item, location and bin. Running balances are computed
  per day and offset per bin, so a busy bin does not sit in one task.
* Serial history: every order and transfer event that names a serial number,
  numbered per serial in time order with the previous document.
* Lost moves: bin-to-bin moves whose two sides do not add up.
* Rebalancing: transfers from branches with too much of an item to branches
  that are short of it.
* Item review: what keeps an item from being deleted, and whether its
  reorder settings still fit recent demand.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchworks.functions.common import flag_is, ntz_lit, parse_columns, select_typed, stripped
from branchworks.functions.ordered import bucketed_running_sum
from branchworks.operators.orders import quote_is_due
from branchworks.operators.supersession import DEFAULT_LOC_LIMIT, STOCK_FIGURES

SUPPLIER_DETAIL_COLUMNS = parse_columns(
    "inv_mast_uid bigint, supplier_id bigint, cost decimal(19,9), list_price decimal(19,9), "
    "future_cost decimal(19,9), future_list_price decimal(19,9), effective_date timestamp_ntz, "
    "date_last_modified timestamp_ntz"
)
COST_CHANGE_COLUMNS = parse_columns(
    "inv_mast_uid bigint, supplier_id bigint, effective_date timestamp_ntz, old_cost decimal(19,9), "
    "new_cost decimal(19,9), cost_change decimal(20,9), old_list_price decimal(19,9), "
    "new_list_price decimal(19,9), list_price_change decimal(20,9)"
)
BIN_AUDIT_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, bin string, bin_record_id bigint, document_type string, "
    "document_no bigint, line_no int, in_out string, date_created timestamp_ntz, "
    "signed_qty decimal(38,9), running_balance decimal(38,9)"
)
BIN_BALANCE_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, bin string, balance decimal(38,9), in_qty decimal(38,9), "
    "out_qty decimal(38,9), record_count bigint, last_movement timestamp_ntz"
)
SERIAL_HISTORY_COLUMNS = parse_columns(
    "serial string, step int, document_type string, document_no bigint, line_no int, "
    "occurred_at timestamp_ntz, location_id bigint, previous_document_type string, "
    "previous_document_no bigint"
)
LOST_MOVE_COLUMNS = parse_columns(
    "document_no bigint, inv_mast_uid bigint, location_id bigint, out_qty decimal(38,9), in_qty decimal(38,9), "
    "missing_qty decimal(38,9)"
) + [("from_bins", "array<string>"), ("to_bins", "array<string>"), ("moved_at", "timestamp_ntz"), ("moved_by", "array<string>")]
DELETE_BLOCKER_COLUMNS = parse_columns(
    "inv_mast_uid bigint, item_id string, open_order_lines bigint, open_quote_lines bigint, "
    "expired_quote_lines bigint, open_transfer_lines bigint, stocked_locations bigint, deletable boolean, "
    "deletable_after_cleanup boolean"
)
MIN_MAX_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, item_id string, inv_min decimal(19,9), inv_max decimal(19,9), "
    "lead_time_days int, recent_demand decimal(29,9), monthly_demand decimal(38,9), "
    "lead_time_demand decimal(38,9), min_too_low boolean, max_too_high boolean, max_below_min boolean"
)
DEAD_STOCK_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, item_id string, supplier_id bigint, qty_on_hand decimal(19,9), "
    "qty_allocated decimal(19,9), unit_cost decimal(19,9), stock_value decimal(38,2), last_demand_month date"
)
REBALANCING_COLUMNS = parse_columns(
    "inv_mast_uid bigint, item_id string, from_location_id bigint, to_location_id bigint, transfer_qty decimal(38,9)"
)
BIN_KEY = ["inv_mast_uid", "location_id", "bin"]


def supplier_detail(item_master: DataFrame) -> DataFrame:
    """One row per supplier of each item, keyed by (item, supplier)."""
    rows = item_master.select("inv_mast_uid", F.explode("suppliers").alias("s")).select("inv_mast_uid", "s.*")
    return select_typed(rows, SUPPLIER_DETAIL_COLUMNS)


def cost_is_due(as_of: dt.datetime) -> Column:
    """Whether a supplier row's future cost or list price has come into effect."""
    return (
        F.col("effective_date").isNotNull()
        & (F.col("effective_date") <= ntz_lit(as_of))
        & (F.col("future_cost").isNotNull() | F.col("future_list_price").isNotNull())
    )


def apply_future_costs(detail: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Supplier detail with due future values moved into the active ones and cleared."""
    due = cost_is_due(as_of)
    out = detail.select(
        "inv_mast_uid", "supplier_id",
        F.when(due, F.coalesce("future_cost", "cost")).otherwise(F.col("cost")).alias("cost"),
        F.when(due, F.coalesce("future_list_price", "list_price")).otherwise(F.col("list_price")).alias("list_price"),
        F.when(due, F.lit(None)).otherwise(F.col("future_cost")).alias("future_cost"),
        F.when(due, F.lit(None)).otherwise(F.col("future_list_price")).alias("future_list_price"),
        F.when(due, F.lit(None)).otherwise(F.col("effective_date")).alias("effective_date"),
        F.when(due, ntz_lit(as_of)).otherwise(F.col("date_last_modified")).alias("date_last_modified"),
    )
    return select_typed(out, SUPPLIER_DETAIL_COLUMNS)


def future_cost_changes(detail: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Old value, new value and difference of every due supplier row."""
    rows = detail.filter(cost_is_due(as_of)).select(
        "inv_mast_uid", "supplier_id", "effective_date",
        F.col("cost").alias("old_cost"), F.coalesce("future_cost", "cost").alias("new_cost"),
        F.col("list_price").alias("old_list_price"),
        F.coalesce("future_list_price", "list_price").alias("new_list_price"),
    )
    out = rows.withColumns({
        "cost_change": F.col("new_cost") - F.col("old_cost"),
        "list_price_change": F.col("new_list_price") - F.col("old_list_price"),
    })
    return select_typed(out, COST_CHANGE_COLUMNS)


def bin_records(doc_line_bins: DataFrame, inv_mast_uid: int | None = None) -> DataFrame:
    """Bin records once each, with a normalised bin and a signed quantity.

    ``signed_qty`` = quantity x unit size, positive into a bin (``I``) and
    negative out of it (``O``).
    """
    rows = doc_line_bins if inv_mast_uid is None else doc_line_bins.filter(F.col("inv_mast_uid") == F.lit(inv_mast_uid))
    rows = rows.dropDuplicates(["bin_record_id"])
    qty = (F.col("quantity") * F.col("unit_size")).cast("decimal(38,9)")
    signed = F.when(F.col("in_out") == "I", qty).when(F.col("in_out") == "O", -qty)
    return rows.withColumns({"bin": F.upper(F.trim("bin")), "signed_qty": signed.cast("decimal(38,9)")})


def bin_audit(records: DataFrame) -> DataFrame:
    """Every bin record with the bin's running balance up to and including it."""
    out = bucketed_running_sum(
        records, BIN_KEY, "date_created", ["bin_record_id"],
        F.coalesce(F.col("signed_qty"), F.lit(0).cast("decimal(38,9)")), "running_balance",
    )
    return select_typed(out, BIN_AUDIT_COLUMNS)


def bin_balances(records: DataFrame) -> DataFrame:
    """Per item, location and bin: balance, quantity in, quantity out, records, last movement."""
    zero = F.lit(0).cast("decimal(38,9)")
    out = records.groupBy(*BIN_KEY).agg(
        F.sum(F.coalesce("signed_qty", zero)).alias("balance"),
        F.coalesce(F.sum(F.when(F.col("signed_qty") > 0, F.col("signed_qty"))), zero).alias("in_qty"),
        F.coalesce(-F.sum(F.when(F.col("signed_qty") < 0, F.col("signed_qty"))), zero).alias("out_qty"),
        F.count(F.lit(1)).alias("record_count"),
        F.max("date_created").alias("last_movement"),
    )
    return select_typed(out, BIN_BALANCE_COLUMNS)


def serial_events(order_lines: DataFrame, transfer_lines: DataFrame, serial: str | None = None) -> DataFrame:
    """Order and transfer events naming a serial, trimmed, each (serial, document, line) once.

    With ``serial``, only that serial's events are kept, before any grouping.
    """
    orders = order_lines.select(
        F.explode("serials").alias("serial"), F.lit("ORDER").alias("document_type"),
        F.col("order_no").alias("document_no"), "line_no", F.col("date_created").alias("occurred_at"),
        F.col("source_location_id").alias("location_id"),
    )
    pallets = transfer_lines.select(
        "transfer_no", "line_no", "from_location_id", F.explode("shipments").alias("s")
    ).select(
        "transfer_no", "line_no", "from_location_id", F.col("s.ship_date").alias("ship_date"),
        F.explode("s.pallets").alias("p"),
    )
    transfers = pallets.select(
        F.col("p.serial_number").alias("serial"), F.lit("TRANSFER").alias("document_type"),
        F.col("transfer_no").alias("document_no"), "line_no", F.col("ship_date").alias("occurred_at"),
        F.col("from_location_id").alias("location_id"),
    )
    events = orders.unionByName(transfers).withColumn("serial", F.trim("serial")).filter(
        F.col("serial").isNotNull() & (F.length("serial") > 0)
    )
    if serial is not None:
        events = events.filter(F.col("serial") == F.lit(serial))
    # Earliest occurrence wins; a NULL time counts as latest.
    earliest = F.min(F.struct(F.col("occurred_at").isNull().alias("_late"), "occurred_at", "location_id"))
    return events.groupBy("serial", "document_type", "document_no", "line_no").agg(earliest.alias("_e")).select(
        "serial", "document_type", "document_no", "line_no", "_e.occurred_at", "_e.location_id"
    )


def serial_history(events: DataFrame) -> DataFrame:
    """Each serial's events in time order (NULL last) with the previous document."""
    w = Window.partitionBy("serial").orderBy(
        F.col("occurred_at").asc_nulls_last(), "document_type", "document_no", "line_no"
    )
    out = events.select(
        "*", F.row_number().over(w).alias("step"),
        F.lag("document_type").over(w).alias("previous_document_type"),
        F.lag("document_no").over(w).alias("previous_document_no"),
    )
    return select_typed(out, SERIAL_HISTORY_COLUMNS)


def lost_bin_moves(doc_line_bins: DataFrame) -> DataFrame:
    """Bin-to-bin moves whose quantity out of the old bins differs from the quantity into the new ones."""
    moves = bin_records(doc_line_bins.filter(F.col("document_type") == "BT"))
    qty = F.coalesce((F.col("quantity") * F.col("unit_size")).cast("decimal(38,9)"), F.lit(0).cast("decimal(38,9)"))

    def side(in_out: str, value: Column) -> Column:
        return F.when(F.col("in_out") == in_out, value)

    totals = moves.groupBy("document_no", "inv_mast_uid", "location_id").agg(
        F.coalesce(F.sum(side("O", qty)), F.lit(0)).alias("out_qty"),
        F.coalesce(F.sum(side("I", qty)), F.lit(0)).alias("in_qty"),
        F.array_sort(F.collect_set(side("O", F.col("bin")))).alias("from_bins"),
        F.array_sort(F.collect_set(side("I", F.col("bin")))).alias("to_bins"),
        F.min("date_created").alias("moved_at"),
        F.array_sort(F.collect_set("created_by")).alias("moved_by"),
    )
    lost = totals.filter(F.col("out_qty") != F.col("in_qty")).withColumn("missing_qty", F.col("out_qty") - F.col("in_qty"))
    return select_typed(lost, LOST_MOVE_COLUMNS)


def item_delete_blockers(
    item_master: DataFrame, item_locations: DataFrame, order_lines: DataFrame, order_headers: DataFrame,
    transfer_lines: DataFrame, as_of: dt.datetime,
) -> DataFrame:
    """Per item, the open orders, quotes, transfers and stock that keep it from being deleted.

    ``deletable_after_cleanup`` tells whether it could go once expired quotes are cancelled.
    """
    def unset(flag: str) -> Column:
        return ~flag_is(F.col(flag), "Y")

    orders = order_headers.filter(unset("completed") & unset("cancel_flag")).select(
        "order_no", flag_is(F.col("quote_flag"), "Y").alias("quote"), quote_is_due(as_of).alias("expired")
    )
    lines = order_lines.filter(unset("delete_flag")).select("order_no", "line_no", "inv_mast_uid")
    lines = lines.dropDuplicates(["order_no", "line_no"]).join(orders, "order_no").groupBy("inv_mast_uid").agg(
        F.count_if(~F.col("quote")).alias("open_order_lines"), F.count_if("quote").alias("open_quote_lines"),
        F.count_if("expired").alias("expired_quote_lines"),
    )
    moving = transfer_lines.filter(unset("delete_flag") & unset("complete_flag")).groupBy("inv_mast_uid").agg(
        F.count("*").alias("open_transfer_lines")
    )
    stocked = reduce(or_, (F.coalesce(F.col(c) != 0, F.lit(False)) for c in STOCK_FIGURES))
    stock = item_locations.filter(stocked).groupBy("inv_mast_uid").agg(F.count("*").alias("stocked_locations"))
    items = item_master.select("inv_mast_uid", "item_id")
    for part in (lines, moving, stock):
        items = items.join(part, "inv_mast_uid", "left")
    items = items.fillna(0)
    held = F.col("open_order_lines") + F.col("open_quote_lines") + F.col("open_transfer_lines") + F.col("stocked_locations")
    return select_typed(items.withColumns({
        "deletable": held == 0, "deletable_after_cleanup": held == F.col("expired_quote_lines"),
    }), DELETE_BLOCKER_COLUMNS)


def min_max_review(
    item_locations: DataFrame, item_master: DataFrame, usage: DataFrame, lead_times: DataFrame,
    as_of: dt.datetime, months: int = 12, loc_limit: int = DEFAULT_LOC_LIMIT,
) -> DataFrame:
    """Reorder settings of each Min/Max item and stocking location next to its recent demand.

    ``usage`` has the demand that old items passed on; items that are being replaced need no stock, so
    their own demand counts as 0. Flags name settings that a buyer should look at again.
    """
    end = as_of.year * 12 + as_of.month - 1
    days = (dt.date(as_of.year, as_of.month, 1) - dt.date((end - months) // 12, (end - months) % 12 + 1, 1)).days
    month = F.col("year_for_period") * 12 + F.col("period") - 1
    key = ["inv_mast_uid", "location_id"]
    demand = usage.filter((month >= end - months) & (month < end)).groupBy(*key).agg(F.sum("inv_period_usage").alias("_demand"))
    replaced = F.exists("substitutes", lambda s: F.coalesce(s["auto_discontinue"].isin("A", "S"), F.lit(False)))
    items = item_master.select("inv_mast_uid", "item_id", replaced.alias("_replaced"))
    rows = item_locations.filter(
        (F.col("location_id") < loc_limit) & ~flag_is(F.col("discontinued"), "Y")
        & (F.lower(stripped(F.col("replenishment_method"))) == "min/max")
    ).select(*key, "inv_min", "inv_max")
    rows = rows.join(demand, key, "left").join(items, "inv_mast_uid", "left").join(lead_times, key, "left")
    zero = F.lit(0).cast("decimal(23,9)")
    # Narrow enough for exact products and quotients below.
    recent = F.when(F.coalesce("_replaced", F.lit(False)), zero).otherwise(F.coalesce(F.col("_demand").cast("decimal(23,9)"), zero))
    rows = rows.withColumn("recent_demand", recent)

    def per(value: Column, n: int) -> Column:
        return F.round(value / F.lit(n).cast("decimal(5,0)"), 9)

    rows = rows.withColumns({
        "monthly_demand": per(F.col("recent_demand"), months),
        "lead_time_demand": per(F.col("recent_demand") * F.col("lead_time_days").cast("decimal(10,0)"), days),
    })
    low, high = F.coalesce("inv_min", zero), F.coalesce("inv_max", zero)
    return select_typed(rows.withColumns({
        "min_too_low": low < F.col("lead_time_demand"),
        "max_too_high": (high > 0) & (high > F.col("recent_demand")),
        "max_below_min": high < low,
    }), MIN_MAX_COLUMNS)


def dead_stock_review(
    item_locations: DataFrame, item_master: DataFrame, usage: DataFrame, as_of: dt.datetime, months: int = 12
) -> DataFrame:
    """Stock that had no demand for ``months`` months before that of ``as_of``, nor since, with its value.

    Items created in that time are too new to judge and left out. The unit cost is that of the item's primary
    supplier.
    """
    start = as_of.year * 12 + as_of.month - 1 - months
    opens = ntz_lit(dt.datetime(start // 12, start % 12 + 1, 1))
    key = ["inv_mast_uid", "location_id"]
    last = usage.filter(F.col("inv_period_usage") > 0).groupBy(*key).agg(
        F.max(F.make_date("year_for_period", "period", F.lit(1))).alias("last_demand_month")
    )
    own = F.filter("suppliers", lambda s: s["supplier_id"] == F.col("primary_supplier_id"))
    items = item_master.select(
        "inv_mast_uid", "item_id", F.col("primary_supplier_id").alias("supplier_id"), "date_created",
        F.array_min(F.transform(own, lambda s: s["cost"])).alias("unit_cost"),
    )
    rows = item_locations.filter(F.col("qty_on_hand") > 0).join(last, key, "left").join(items, "inv_mast_uid", "left")
    idle = F.col("last_demand_month").isNull() | (F.col("last_demand_month") < F.to_date(opens))
    old = F.col("date_created").isNull() | (F.col("date_created") < opens)
    value = F.round(F.col("qty_on_hand") * F.col("unit_cost"), 2)
    return select_typed(rows.filter(idle & old).withColumn("stock_value", value), DEAD_STOCK_COLUMNS)


def branch_rebalancing(
    item_locations: DataFrame, item_master: DataFrame, transfer_lines: DataFrame, loc_limit: int = DEFAULT_LOC_LIMIT
) -> DataFrame:
    """Transfers that move stock above an item's maximum to branches below its minimum.

    What is already on its way counts for the branch that gets it. The largest need is served first, from the
    largest excess. Needs and excesses of an item are laid side by side as running totals; where two overlap,
    that much moves.
    """
    qty, zero = "decimal(38,9)", F.lit(0).cast("decimal(38,9)")

    def value(column: str) -> Column:
        return F.coalesce(F.col(column).cast("decimal(28,9)"), F.lit(0).cast("decimal(28,9)"))

    received = F.aggregate("shipments", zero, lambda total, s: (total + F.coalesce(s["sku_qty_received"], zero)).cast(qty))
    moving = transfer_lines.filter(flag_is(F.col("delete_flag"), "N") & flag_is(F.col("complete_flag"), "N"))
    incoming = moving.groupBy("inv_mast_uid", F.col("to_location_id").alias("location_id")).agg(
        F.sum(F.greatest(value("qty_to_transfer") - received, zero)).cast(qty).alias("_incoming")
    )
    branches = item_locations.filter(
        (F.col("location_id") < loc_limit) & F.col("inv_min").isNotNull() & F.col("inv_max").isNotNull()
        & (F.lower(stripped(F.col("replenishment_method"))) == "min/max")
    ).join(incoming, ["inv_mast_uid", "location_id"], "left")
    free = value("qty_on_hand") - value("qty_allocated") - value("qty_backordered")
    branches = branches.withColumns({"_free": free.cast(qty), "_coming": (free + F.coalesce("_incoming", zero)).cast(qty)})
    stocked = ~flag_is(F.col("discontinued"), "Y") & ~flag_is(F.col("stockable"), "N")

    def side(rows: DataFrame, amount: Column, name: str) -> DataFrame:
        rows = rows.select("inv_mast_uid", F.col("location_id").alias(name), amount.cast(qty).alias("_qty")).filter("_qty > 0")
        order = Window.partitionBy("inv_mast_uid").orderBy(F.col("_qty").desc(), name).rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum("_qty").over(order).cast(qty)
        return rows.select("inv_mast_uid", name, (end - F.col("_qty")).cast(qty).alias(f"_since_{name}"), end.alias(f"_until_{name}"))

    gives = side(branches.filter("_free > inv_max"), F.col("_free") - F.col("inv_max"), "from_location_id")
    needs = side(branches.filter(stocked & (F.col("_coming") < F.col("inv_min"))), F.col("inv_max") - F.col("_coming"), "to_location_id")
    moves = gives.join(needs, "inv_mast_uid").withColumn(
        "transfer_qty",
        F.least("_until_from_location_id", "_until_to_location_id") - F.greatest("_since_from_location_id", "_since_to_location_id"),
    ).filter("transfer_qty > 0")
    return select_typed(moves.join(item_master.select("inv_mast_uid", "item_id"), "inv_mast_uid", "left"), REBALANCING_COLUMNS)
