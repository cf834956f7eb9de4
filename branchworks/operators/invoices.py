"""Invoice print attribution: who printed each invoice first, from the change feed.

Every change event of an invoice header carries the user who made it and the
row's print date after the change. The first event (by event time, then
event id) with a print date and a known user gets the credit, and the credit
is first-write-wins: an attribution already on file is never replaced, a
reset print date never clears it, and a reprint never moves it.

Choosing the first event is an aggregate, ``min`` over a struct of
(event_ts, event_id, ...), so repeated deliveries of one event fold away,
late events simply compete, and the work is combined map-side before the
shuffle. The same aggregate runs in batch and as a streaming aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchworks.functions.common import flag_is, ntz_lit, ntz_micros, parse_columns, select_typed

FIRST_PRINT_COLUMNS = parse_columns(
    "invoice_no string, event_id bigint, event_ts timestamp_ntz, actor string, printed_date timestamp_ntz"
)
ATTRIBUTION_COLUMNS = parse_columns(
    "invoice_no string, printed_by string, date_created timestamp_ntz, created_by string, "
    "date_last_modified timestamp_ntz, last_maintained_by string"
)
PRINT_BATCH_COLUMNS = parse_columns(
    "invoice_no string, customer_id bigint, printed_by string, old_printed_date timestamp_ntz, "
    "new_printed_date timestamp_ntz"
)
PRINTS_BY_USER_COLUMNS = parse_columns("actor string, print_day date, invoice_count bigint")
SESSION_COLUMNS = parse_columns(
    "actor string, session_start timestamp_ntz, session_end timestamp_ntz, invoice_count bigint"
)
HISTORY_COLUMNS = parse_columns(
    "invoice_no string, event_id bigint, event_ts timestamp_ntz, actor string, action string, "
    "printed_date timestamp_ntz, previous_printed_date timestamp_ntz"
)
MISSED_COLUMNS = parse_columns(
    "invoice_no string, customer_id bigint, printed_by string, printed_date timestamp_ntz, print_count bigint, "
    "balance decimal(20,2)"
)

DEFAULT_SESSION_GAP = dt.timedelta(minutes=10)


def eligible_prints(changes: DataFrame) -> DataFrame:
    """Changes that can earn print credit: a print date and a known user."""
    return changes.filter(F.col("printed_date").isNotNull() & F.col("actor").isNotNull())


def first_print_struct():
    """The aggregate that picks an invoice's first eligible change."""
    return F.min(F.struct("event_ts", "event_id", "actor", "printed_date")).alias("_first")


def first_print_events(changes: DataFrame) -> DataFrame:
    """Per invoice, the first change with a print date and a known user."""
    best = eligible_prints(changes).groupBy("invoice_no").agg(first_print_struct())
    return select_typed(best.select("invoice_no", "_first.*"), FIRST_PRINT_COLUMNS)


def extension_rows(invoices: DataFrame) -> DataFrame:
    """The invoice extension rows on file (invoices whose ``ext`` is not NULL)."""
    return invoices.filter(F.col("ext").isNotNull()).select("invoice_no", "ext.*")


def printed_by_upsert(extensions: DataFrame, first_prints: DataFrame) -> DataFrame:
    """Attribution table after applying first prints: fill empty, add missing, never overwrite.

    For an existing row only ``printed_by`` can change, and only when it is
    NULL or empty; a new row is stamped with the crediting event's time and user.
    """
    existing = extensions.select(*[c for c, _ in ATTRIBUTION_COLUMNS]).withColumn("_had", F.lit(True))
    credit = first_prints.select("invoice_no", F.col("actor").alias("_actor"), F.col("event_ts").alias("_ts"))
    merged = existing.join(credit, "invoice_no", "full_outer")
    had = F.col("_had").isNotNull()
    empty = F.col("printed_by").isNull() | (F.col("printed_by") == "")
    out = merged.select(
        "invoice_no",
        F.when(~empty, F.col("printed_by")).otherwise(F.coalesce("_actor", "printed_by")).alias("printed_by"),
        F.when(had, F.col("date_created")).otherwise(F.col("_ts")).alias("date_created"),
        F.when(had, F.col("created_by")).otherwise(F.col("_actor")).alias("created_by"),
        F.when(had, F.col("date_last_modified")).otherwise(F.col("_ts")).alias("date_last_modified"),
        F.when(had, F.col("last_maintained_by")).otherwise(F.col("_actor")).alias("last_maintained_by"),
    )
    return select_typed(out, ATTRIBUTION_COLUMNS)


def current_print_state(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Each invoice's current print date and customer: from its last change, else the snapshot."""
    last = changes.groupBy("invoice_no").agg(
        F.max(F.struct("event_ts", "event_id", "printed_date", "customer_id")).alias("_last")
    )
    snap = invoices.select("invoice_no", F.col("printed_date").alias("_snap_printed"),
                           F.col("customer_id").alias("_snap_customer"))
    merged = last.join(snap, "invoice_no", "full_outer")
    has_change = F.col("_last").isNotNull()
    return merged.select(
        "invoice_no",
        F.when(has_change, F.col("_last.printed_date")).otherwise(F.col("_snap_printed")).alias("printed_date"),
        F.when(has_change, F.col("_last.customer_id")).otherwise(F.col("_snap_customer")).alias("customer_id"),
    )


def invoices_in_print_batch(
    attribution: DataFrame, print_state: DataFrame, user: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Invoices credited to ``user`` whose current print date lies in ``[start, end)``.

    ``new_printed_date`` is the reset value, NULL.
    """
    mine = attribution.filter(F.col("printed_by") == F.lit(user)).select("invoice_no", "printed_by")
    in_window = print_state.filter(
        (F.col("printed_date") >= ntz_lit(start))
        & (F.col("printed_date") < ntz_lit(end))
    )
    out = mine.join(in_window, "invoice_no", "inner").select(
        "invoice_no", "customer_id", "printed_by",
        F.col("printed_date").alias("old_printed_date"),
        F.lit(None).cast("timestamp_ntz").alias("new_printed_date"),
    )
    return select_typed(out, PRINT_BATCH_COLUMNS)


def first_prints_by_user(first_prints: DataFrame) -> DataFrame:
    """Invoices each user printed first, per calendar day of the print date."""
    out = first_prints.groupBy("actor", F.to_date("printed_date").alias("print_day")).agg(
        F.count(F.lit(1)).alias("invoice_count")
    )
    return select_typed(out, PRINTS_BY_USER_COLUMNS)


def _after_gap(time: str, before: str, gap: dt.timedelta):
    """Whether more than ``gap`` lies between the times ``before`` (null: there is none) and ``time``."""
    apart = ntz_micros(F.col(time)) - ntz_micros(F.col(before))
    return F.when(F.col(before).isNull() | (apart > int(gap.total_seconds() * 1_000_000)), 1).otherwise(0)


def session_pieces(first_prints: DataFrame, gap: dt.timedelta, keys: list[str]) -> DataFrame:
    """The sessions within each group of ``keys``, which should hold one user's prints of a limited time."""
    order = Window.partitionBy(*keys).orderBy("event_ts", "event_id")
    rows = first_prints.withColumn("_before", F.lag("event_ts").over(order))
    rows = rows.withColumn("_piece", F.sum(_after_gap("event_ts", "_before", gap)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy(*keys, "_piece").agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count("*").alias("invoice_count")
    ).drop("_piece")


def joined_sessions(pieces: DataFrame, gap: dt.timedelta = DEFAULT_SESSION_GAP) -> DataFrame:
    """Sessions from pieces that do not overlap: those of one user at most ``gap`` apart are one session."""
    order = Window.partitionBy("actor").orderBy("session_start", "session_end")
    rows = pieces.withColumn("_before", F.lag("session_end").over(order))
    rows = rows.withColumn("_session", F.sum(_after_gap("session_start", "_before", gap)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    out = rows.groupBy("actor", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("invoice_count").alias("invoice_count")
    )
    return select_typed(out, SESSION_COLUMNS)


def print_sessions(first_prints: DataFrame, gap: dt.timedelta = DEFAULT_SESSION_GAP) -> DataFrame:
    """Each actor's first prints grouped into sessions separated by more than ``gap``.

    Sessions are found per actor and day first, in parallel, so one busy actor is spread over many tasks; a
    second pass over these much fewer pieces joins those that continue over midnight.
    """
    by_day = first_prints.withColumn("_day", F.to_date("event_ts"))
    return joined_sessions(session_pieces(by_day, gap, ["actor", "_day"]), gap)


def invoice_print_history(changes: DataFrame) -> DataFrame:
    """Every print, reprint and reset of each invoice's print date, with who did it.

    Events are de-duplicated and ordered within their invoice after one
    shuffle on the invoice number.
    """
    per_invoice = changes.repartition("invoice_no").dropDuplicates(["invoice_no", "event_id"])
    w = Window.partitionBy("invoice_no").orderBy("event_ts", "event_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    hist = per_invoice.select(
        "invoice_no", "event_id", "event_ts", "actor", "printed_date",
        F.lag("printed_date").over(w).alias("previous_printed_date"),
        F.max(F.col("printed_date").isNotNull()).over(earlier).alias("_printed_before"),
    )
    changed = hist.filter(~F.col("printed_date").eqNullSafe(F.col("previous_printed_date")))
    action = (
        F.when(F.col("printed_date").isNull(), "reset")
        .when(F.coalesce(F.col("_printed_before"), F.lit(False)), "reprint")
        .otherwise("print")
    )
    return select_typed(changed.withColumn("action", action), HISTORY_COLUMNS)


def invoices_missed_by_batch(invoices: DataFrame, changes: DataFrame, batch_user: str) -> DataFrame:
    """Invoices that only people have printed since their last reset, so that no batch will print them."""
    at = F.struct("event_ts", "event_id")
    history = invoice_print_history(changes)
    reset = F.max(F.when(F.col("action") == "reset", at)).over(Window.partitionBy("invoice_no"))
    prints = history.withColumn("_reset", reset).filter(
        (F.col("action") != "reset") & (F.col("_reset").isNull() | (at > F.col("_reset")))
    )
    current = prints.groupBy("invoice_no").agg(
        first_print_struct(), F.count("*").alias("print_count"), F.max(flag_is(F.col("actor"), batch_user)).alias("_batch")
    ).filter(~F.col("_batch"))
    customer = changes.groupBy("invoice_no").agg(F.max(F.struct("event_ts", "event_id", "customer_id")).alias("_last"))
    balance = F.col("total_amount") - F.coalesce("amount_paid", F.lit(0).cast("decimal(19,2)"))
    out = current.join(customer, "invoice_no").join(invoices.select("invoice_no", balance.alias("balance")), "invoice_no", "left")
    return select_typed(out.select(
        "invoice_no", "_last.customer_id", F.col("_first.actor").alias("printed_by"), "_first.printed_date",
        "print_count", "balance",
    ), MISSED_COLUMNS)
