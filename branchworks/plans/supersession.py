"""Auto-discontinue jobs over the ERP tables in one folder.

``auto_discontinue`` is the whole run: it writes the next usage, copy-ledger
and item-location tables to a fresh folder under the shared folder and a run
summary last. The summary is the commit marker: a folder without it is an
incomplete run and must not be used. Inputs are never overwritten.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchworks.operators import supersession as ops
from branchworks.plans.output import write_table
from branchworks.plans.run_log import run_logged
from branchworks.session import cut_lineage, fresh_output_dir
from branchworks.sources.erp import ErpTables

# Run time and actor used when a caller gives none; jobs never read the clock.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
DEFAULT_ACTOR = "auto_discontinue"

SUMMARY_SCHEMA = "table_name string, row_count bigint, changed_rows bigint"
STABLE_SCHEMA = "run int, usage_changed bigint, ledger_changed bigint, locations_changed bigint"


@dataclass
class SupersessionState:
    """One snapshot of the tables a run reads and writes."""

    usage: DataFrame
    ledger: DataFrame
    item_locations: DataFrame


def _snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, SupersessionState]:
    erp = ErpTables(spark, folder)
    state = SupersessionState(
        usage=ops.usage_table(erp.period_usage),
        ledger=ops.ledger_from_usage(erp.period_usage),
        item_locations=erp.item_locations,
    )
    return ops.substitute_edges(erp.item_master), state


def _candidates(edges: DataFrame, state: SupersessionState, loc_limit: int) -> DataFrame:
    return ops.supersession_candidates(edges, state.usage, state.ledger, loc_limit)


def supersession_candidates(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Eligible (old demand row, successor) pairs with ledger values and outstanding deltas."""
    edges, state = _snapshot(spark, folder)
    return ops.candidates_view(_candidates(edges, state, loc_limit))


def usage_reversals(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Mode ``N`` candidates: the negative deltas that undo earlier copies."""
    edges, state = _snapshot(spark, folder)
    return ops.usage_reversals(_candidates(edges, state, loc_limit))


def usage_updates(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR,
                  loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """New state of existing successor rows that receive a non-zero summed delta."""
    edges, state = _snapshot(spark, folder)
    return ops.usage_updates(state.usage, _candidates(edges, state, loc_limit), as_of, actor)


def usage_inserts(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR,
                  loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """New successor rows: no target yet, an active mode, a non-zero sum, successor set up there."""
    edges, state = _snapshot(spark, folder)
    return ops.usage_inserts(_candidates(edges, state, loc_limit), state.item_locations, as_of, actor)


@dataclass
class RunResult:
    candidates: DataFrame
    updates: DataFrame
    inserts: DataFrame
    usage: DataFrame
    ledger: DataFrame
    changes: DataFrame
    item_locations: DataFrame


def plan_run(edges: DataFrame, state: SupersessionState, as_of: dt.datetime, actor: str,
             loc_limit: int = ops.DEFAULT_LOC_LIMIT, materialize=None) -> RunResult:
    """All next-state tables of one run, lazily, from one snapshot.

    ``materialize`` (e.g. ``checkpoint``) is applied to the candidates, the changed
    demand rows and the flag changes, which several outputs read, so they are computed once.
    """
    cands = _candidates(edges, state, loc_limit)
    if materialize is not None:
        cands = materialize(cands)
    updates = ops.usage_updates(state.usage, cands, as_of, actor)
    inserts = ops.usage_inserts(cands, state.item_locations, as_of, actor)
    changes = ops.flag_changes(state.item_locations, cands, loc_limit)
    if materialize is not None:
        updates, inserts, changes = materialize(updates), materialize(inserts), materialize(changes)
    return RunResult(
        candidates=cands,
        updates=updates,
        inserts=inserts,
        usage=ops.usage_next_state(state.usage, updates, inserts),
        ledger=ops.copy_ledger_upsert(state.ledger, cands, inserts, as_of, actor),
        changes=changes,
        item_locations=ops.item_location_next_state(state.item_locations, changes),
    )


def usage_next_state(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR,
                     loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """The whole demand table after the run: updated rows replaced, new rows added."""
    edges, state = _snapshot(spark, folder)
    return plan_run(edges, state, as_of, actor, loc_limit).usage


def copy_ledger_upsert(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR,
                       loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """The ledger after the run."""
    edges, state = _snapshot(spark, folder)
    return plan_run(edges, state, as_of, actor, loc_limit).ledger


def discontinue_at_location(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Mode ``S``: retired state of each (X, L) row with a candidate there and no stock."""
    edges, state = _snapshot(spark, folder)
    return ops.discontinue_at_location(state.item_locations, _candidates(edges, state, loc_limit))


def release_successor_at_location(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Mode ``S``: (Y, L) rows made sellable where X has nothing on hand."""
    edges, state = _snapshot(spark, folder)
    return ops.release_successor_at_location(state.item_locations, _candidates(edges, state, loc_limit))


def network_stockouts(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Old items whose five stock figures each sum to exactly 0 over stocking locations."""
    edges, state = _snapshot(spark, folder)
    return ops.network_stockouts(state.item_locations, _candidates(edges, state, loc_limit), loc_limit)


def discontinue_everywhere(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Mode ``A``: retired state of every row of a stocked-out item, non-stocking sites included."""
    edges, state = _snapshot(spark, folder)
    cands = _candidates(edges, state, loc_limit)
    stockouts = ops.network_stockouts(state.item_locations, cands, loc_limit)
    return ops.discontinue_everywhere(state.item_locations, cands, stockouts)


def release_successor_everywhere(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Mode ``A``: every row of the successor made sellable."""
    edges, state = _snapshot(spark, folder)
    cands = _candidates(edges, state, loc_limit)
    stockouts = ops.network_stockouts(state.item_locations, cands, loc_limit)
    return ops.release_successor_everywhere(state.item_locations, cands, stockouts)


def item_location_next_state(spark: SparkSession, folder: str, loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """The whole item-location table with retire and release changes applied."""
    edges, state = _snapshot(spark, folder)
    changes = ops.flag_changes(state.item_locations, _candidates(edges, state, loc_limit), loc_limit)
    return ops.item_location_next_state(state.item_locations, changes)


def supersession_preview(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR,
                         loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Dry run: every change a run would make; nothing is written."""
    erp = ErpTables(spark, folder)
    edges, state = _snapshot(spark, folder)
    run = plan_run(edges, state, as_of, actor, loc_limit)
    changed_ledger = ops.changed_ledger_entries(state.ledger, run.ledger)
    return ops.supersession_preview(erp.item_master, state.usage, run.updates, run.inserts, changed_ledger, run.changes)


def supersession_audit(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR,
                       loc_limit: int = ops.DEFAULT_LOC_LIMIT) -> DataFrame:
    """Before and after of every successor demand row a run would change, with the items feeding it."""
    edges, state = _snapshot(spark, folder)
    run = plan_run(edges, state, as_of, actor, loc_limit)
    return ops.supersession_audit(state.usage, run.candidates, run.updates, run.inserts)


def orphan_copy_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero ledger entries whose edge is gone or has no recognised mode; no run will reverse them."""
    edges, state = _snapshot(spark, folder)
    return ops.orphan_copy_ledger_entries(state.ledger, edges)


def supersession_successor_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Final successor of each item with an active substitute edge, following chains and flagging loops."""
    edges = ops.substitute_edges(ErpTables(spark, folder).item_master)
    return ops.successor_closure(edges, cut_lineage)


def _differing(rows: DataFrame, before: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``rows`` that are new or differ in any column from ``before`` on the same key."""
    cols = [c for c in rows.columns if c not in key]
    prev = before.select(*key, *[F.col(c).alias(f"_prev_{c}") for c in cols], F.lit(True).alias("_had"))
    joined = rows.join(prev, key, "left")
    differs = F.col("_had").isNull()
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return joined.filter(differs)


def changed_row_counts(state: SupersessionState, run: "RunResult") -> dict[str, int]:
    """Rows each next-state table adds or changes, found from the change sets alone.

    Only updated or inserted usage rows, applied ledger entries and flagged
    item-location keys can differ from the input, so each count joins a
    change set to its table instead of comparing whole tables.
    """
    usage_changes = run.updates.unionByName(run.inserts)
    touched = state.item_locations.join(run.changes.select(*ops.ITEM_LOCATION_KEY), ops.ITEM_LOCATION_KEY, "left_semi")
    flagged = ops.item_location_next_state(touched, run.changes)
    tagged = (
        _differing(usage_changes, state.usage, ops.USAGE_KEY).select(F.lit("period_usage").alias("t"))
        .unionByName(ops.changed_ledger_count_rows(state.ledger, run.candidates, run.inserts)
                     .select(F.lit("usage_copy_ledger").alias("t")))
        .unionByName(_differing(flagged, touched, ops.ITEM_LOCATION_KEY)
                     .select(F.lit("item_locations").alias("t")))
    )
    counts = {r.t: r.n for r in tagged.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) for name in ("period_usage", "usage_copy_ledger", "item_locations")}


def run_once(spark: SparkSession, edges: DataFrame, state: SupersessionState, as_of: dt.datetime, actor: str,
             loc_limit: int, out: str | None = None) -> tuple[str, SupersessionState, DataFrame]:
    """One run: write the three tables, then the summary, to ``out`` (a new folder).

    Returns the folder, the written state (read back) and the summary.
    """
    out = out or fresh_output_dir(spark, "auto_discontinue")
    run = plan_run(edges, state, as_of, actor, loc_limit, materialize=cut_lineage)
    tables = {"period_usage": run.usage, "usage_copy_ledger": run.ledger, "item_locations": run.item_locations}

    def write(name: str) -> int:
        path = write_table(tables[name], f"{out}/{name}")
        return spark.read.schema(tables[name].schema).parquet(path).count()

    # The three writes and the change count are independent Spark jobs; submitting
    # them from separate threads lets the cluster run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counted = {name: pool.submit(write, name) for name in tables}
        changed_future = pool.submit(changed_row_counts, state, run)
        counts = {name: f.result() for name, f in counted.items()}
        changed = changed_future.result()
    written = {name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in tables.items()}
    rows = [(name, counts[name], changed[name]) for name in tables]
    summary_path = write_table(spark.createDataFrame(rows, SUMMARY_SCHEMA).coalesce(1), f"{out}/run_summary")
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path)
    next_state = SupersessionState(
        usage=written["period_usage"], ledger=written["usage_copy_ledger"], item_locations=written["item_locations"]
    )
    return out, next_state, summary


def load_run(spark: SparkSession, run_folder: str) -> SupersessionState:
    """The three tables of a finished run, for the next run or for adoption.

    A folder without its run summary belongs to a run that did not finish and
    is refused, so a failed run is never picked up by mistake.
    """
    try:
        spark.read.schema(SUMMARY_SCHEMA).parquet(f"{run_folder}/run_summary").limit(0).collect()
    except AnalysisException as exc:
        raise RuntimeError(f"{run_folder} has no run summary; the run did not finish") from exc
    usage_schema = ", ".join(f"{c} {t}" for c, t in ops.USAGE_COLUMNS)
    ledger_schema = ", ".join(f"{c} {t}" for c, t in ops.LEDGER_COLUMNS)
    il_schema = ", ".join(f"{c} {t}" for c, t in ops.ITEM_LOCATION_COLUMNS)
    return SupersessionState(
        usage=spark.read.schema(usage_schema).parquet(f"{run_folder}/period_usage"),
        ledger=spark.read.schema(ledger_schema).parquet(f"{run_folder}/usage_copy_ledger"),
        item_locations=spark.read.schema(il_schema).parquet(f"{run_folder}/item_locations"),
    )


def auto_discontinue(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, actor: str = DEFAULT_ACTOR,
                     loc_limit: int = ops.DEFAULT_LOC_LIMIT, state_folder: str | None = None) -> DataFrame:
    """Whole run; returns one row per written table with its row and changed-row counts.

    With ``state_folder``, each run starts from the tables of the latest earlier run there.
    """

    def run(before: str | None, out: str) -> DataFrame:
        edges, first = _snapshot(spark, folder)
        return run_once(spark, edges, load_run(spark, before) if before else first, as_of, actor, loc_limit, out)[2]

    return run_logged(spark, state_folder, "auto_discontinue", as_of, run, F.sum("changed_rows"))


def auto_discontinue_until_stable(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                  actor: str = DEFAULT_ACTOR, loc_limit: int = ops.DEFAULT_LOC_LIMIT,
                                  max_runs: int = 10) -> DataFrame:
    """Repeat the run on its own output until a run changes nothing, or ``max_runs`` runs."""
    edges, state = _snapshot(spark, folder)
    report = []
    for run in range(1, max_runs + 1):
        _, state, summary = run_once(spark, edges, state, as_of, actor, loc_limit)
        changed = {r.table_name: r.changed_rows for r in summary.collect()}
        report.append((run, changed["period_usage"], changed["usage_copy_ledger"], changed["item_locations"]))
        if not any(changed.values()):
            break
    return spark.createDataFrame(report, STABLE_SCHEMA)
