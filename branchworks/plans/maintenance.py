"""Scheduled clean-up of the ERP tables, each run on the tables that the last one wrote.

One run moves demand to successor items, puts due costs into effect and cancels expired quotes. It writes
its five tables and a list of changed rows to a new folder, and only then adds that folder to the list of
finished runs. A run that was broken off is not in the list, so the next start repeats it from the last
finished one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.functions.common import ntz_lit, select_typed
from branchworks.operators import inventory, orders
from branchworks.operators import supersession as ops
from branchworks.plans.output import write_table
from branchworks.plans.supersession import DEFAULT_ACTOR, SupersessionState, plan_run
from branchworks.session import cut_lineage, fresh_output_dir
from branchworks.sources.erp import ErpTables

DEFAULT_RUN_TIMES = (dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1))
RUN_SCHEMA = "run_at timestamp_ntz, folder string"
KEYS = {
    "period_usage": ops.USAGE_KEY,
    "usage_copy_ledger": ops.LEDGER_KEY,
    "item_locations": ops.ITEM_LOCATION_KEY,
    "supplier_detail": ["inv_mast_uid", "supplier_id"],
    "order_headers": ["order_no"],
}
CHANGE_COLUMNS = [
    ("run_at", "timestamp_ntz"), ("table_name", "string"), ("inv_mast_uid", "bigint"), ("location_id", "bigint"),
    ("demand_period_uid", "bigint"), ("sub_inv_mast_uid", "bigint"), ("supplier_id", "bigint"), ("order_no", "bigint"),
    ("change", "string"), ("changed_columns", "array<string>"),
]


def first_tables(erp: ErpTables) -> dict[str, DataFrame]:
    """The tables that a first run starts from."""
    return {
        "period_usage": ops.usage_table(erp.period_usage),
        "usage_copy_ledger": ops.ledger_from_usage(erp.period_usage),
        "item_locations": erp.item_locations,
        "supplier_detail": inventory.supplier_detail(erp.item_master),
        "order_headers": erp.order_headers,
    }


def row_changes(name: str, before: DataFrame, touched: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The rows of ``touched`` that are new or differ from ``before``, with the names of the columns that differ."""
    key = KEYS[name]
    columns = sorted(set(before.columns) - set(key))
    old = before.select(*key, F.struct(*columns).alias("_old"))

    def changed(column: str) -> Column:
        return F.when(~F.col(column).eqNullSafe(F.col("_old")[column]), F.lit(column))

    rows = touched.join(old, key, "left").withColumn("changed_columns", F.array_compact(F.array(*map(changed, columns))))
    new = F.col("_old").isNull()
    rows = rows.filter(new | (F.size("changed_columns") > 0)).select(
        *key, F.when(new, "insert").otherwise("update").alias("change"),
        F.when(~new, F.col("changed_columns")).alias("changed_columns"),
        F.lit(name).alias("table_name"), ntz_lit(run_at).alias("run_at"),
    )
    return select_typed(rows, CHANGE_COLUMNS)


def maintenance_run(
    spark: SparkSession, edges: DataFrame, before: dict[str, DataFrame], run_at: dt.datetime, actor: str, out: str
) -> None:
    """One run: write the next five tables and the changed rows to the new folder ``out``."""
    state = SupersessionState(before["period_usage"], before["usage_copy_ledger"], before["item_locations"])
    run = plan_run(edges, state, run_at, actor, materialize=cut_lineage)
    after = {
        "period_usage": run.usage,
        "usage_copy_ledger": run.ledger,
        "item_locations": run.item_locations,
        "supplier_detail": inventory.apply_future_costs(before["supplier_detail"], run_at),
        "order_headers": orders.order_headers_after_cancel(before["order_headers"], run_at),
    }
    # Only these rows can differ, so no whole tables are compared.
    costs = before["supplier_detail"].filter(inventory.cost_is_due(run_at))
    quotes = before["order_headers"].filter(orders.quote_is_due(run_at))
    applied = ops.changed_ledger_count_rows(state.ledger, run.candidates, run.inserts)
    touched = {
        "period_usage": run.updates.unionByName(run.inserts),
        "usage_copy_ledger": run.ledger.join(applied, ops.LEDGER_KEY, "left_semi"),
        "item_locations": run.item_locations.join(run.changes, ops.ITEM_LOCATION_KEY, "left_semi"),
        "supplier_detail": inventory.apply_future_costs(costs, run_at),
        "order_headers": orders.order_headers_after_cancel(quotes, run_at),
    }
    jobs = [(table, f"{out}/{name}") for name, table in after.items()]
    jobs += [(row_changes(name, before[name], touched[name], run_at), f"{out}/changes/{name}") for name in KEYS]
    # Independent jobs, side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda job: write_table(*job), jobs))


def finished_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``run_at`` and ``folder`` of every finished run: where its five tables and its changes lie."""
    try:
        return spark.read.schema(RUN_SCHEMA).parquet(f"{out_dir}/runs")
    except AnalysisException:  # no run has finished
        return spark.createDataFrame([], RUN_SCHEMA)


def scheduled_maintenance(
    spark: SparkSession, folder: str, run_times: tuple[dt.datetime, ...] = DEFAULT_RUN_TIMES,
    actor: str = DEFAULT_ACTOR, out_dir: str | None = None,
) -> DataFrame:
    """Run the clean-up at each of ``run_times``, in order, and return every row that a run added or changed.

    Runs that ``out_dir`` already holds are not repeated; the others go on from the tables of the latest
    finished run before them, also if that was not asked for now. ``finished_runs`` tells where each run's tables
    lie. The input tables are never changed.
    """
    out_dir = (out_dir or fresh_output_dir(spark, "scheduled_maintenance")).rstrip("/")
    erp = ErpTables(spark, folder)
    edges, first = ops.substitute_edges(erp.item_master), first_tables(erp)
    done = {r.run_at: r.folder for r in finished_runs(spark, out_dir).collect()}  # one row for each run
    changes = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in CHANGE_COLUMNS))
    for run_at in sorted(run_times):
        if run_at not in done:
            earlier = [at for at in done if at < run_at]
            tables = {
                name: spark.read.schema(table.schema).parquet(f"{done[max(earlier)]}/{name}") if earlier else table
                for name, table in first.items()
            }
            done[run_at] = f"{out_dir}/run-{uuid.uuid4().hex}"
            maintenance_run(spark, edges, tables, run_at, actor, done[run_at])
            row = spark.createDataFrame([(run_at, done[run_at])], RUN_SCHEMA)
            row.coalesce(1).write.mode("append").parquet(f"{out_dir}/runs")
        changes = changes.unionByName(
            spark.read.schema(changes.schema).parquet(*(f"{done[run_at]}/changes/{name}" for name in KEYS))
        )
    return changes
