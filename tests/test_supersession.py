import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchworks.functions.common import select_typed
from branchworks.operators import supersession as ops
from branchworks.operators import supersession_sql as ref
from branchworks.plans import supersession as jobs
from branchworks.sources.erp import schema_of

from branchworks.session import cut_lineage

from .oracle import assert_matches, assert_schema

CASES = [
    ("supersession_candidates", jobs.supersession_candidates, ref.SUPERSESSION_CANDIDATES_SQL, ops.CANDIDATE_COLUMNS),
    ("usage_reversals", jobs.usage_reversals, ref.USAGE_REVERSALS_SQL, ops.REVERSAL_COLUMNS),
    ("usage_updates", jobs.usage_updates, ref.USAGE_UPDATES_SQL, ops.USAGE_COLUMNS),
    ("usage_inserts", jobs.usage_inserts, ref.USAGE_INSERTS_SQL, ops.USAGE_COLUMNS),
    ("usage_next_state", jobs.usage_next_state, ref.USAGE_NEXT_STATE_SQL, ops.USAGE_COLUMNS),
    ("copy_ledger_upsert", jobs.copy_ledger_upsert, ref.COPY_LEDGER_UPSERT_SQL, ops.LEDGER_COLUMNS),
    ("discontinue_at_location", jobs.discontinue_at_location, ref.DISCONTINUE_AT_LOCATION_SQL, ops.ITEM_LOCATION_COLUMNS),
    ("release_successor_at_location", jobs.release_successor_at_location, ref.RELEASE_SUCCESSOR_AT_LOCATION_SQL, ops.ITEM_LOCATION_COLUMNS),
    ("network_stockouts", jobs.network_stockouts, ref.NETWORK_STOCKOUTS_SQL, ops.STOCKOUT_COLUMNS),
    ("discontinue_everywhere", jobs.discontinue_everywhere, ref.DISCONTINUE_EVERYWHERE_SQL, ops.ITEM_LOCATION_COLUMNS),
    ("release_successor_everywhere", jobs.release_successor_everywhere, ref.RELEASE_SUCCESSOR_EVERYWHERE_SQL, ops.ITEM_LOCATION_COLUMNS),
    ("item_location_next_state", jobs.item_location_next_state, ref.ITEM_LOCATION_NEXT_STATE_SQL, ops.ITEM_LOCATION_COLUMNS),
    ("supersession_preview", jobs.supersession_preview, ref.SUPERSESSION_PREVIEW_SQL, ops.PREVIEW_COLUMNS),
    ("orphan_copy_ledger_entries", jobs.orphan_copy_ledger_entries, ref.ORPHAN_COPY_LEDGER_ENTRIES_SQL, ops.ORPHAN_COLUMNS),
    ("supersession_successor_closure", jobs.supersession_successor_closure, ref.SUPERSESSION_SUCCESSOR_CLOSURE_SQL, ops.CLOSURE_COLUMNS),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql, columns):
    df = job(spark, tables_dir)
    assert_schema(df, columns)
    assert_matches(df, tables_dir, sql)


def _typed(spark, table, rows, ddl, extra=None):
    df = spark.createDataFrame(rows, ddl)
    if extra:
        df = df.withColumns(extra)
    return select_typed(df, [(f.name, f.dataType.simpleString()) for f in schema_of(table).fields])


AS_OF = dt.datetime(2026, 7, 1)


def _state(spark, mode):
    # Made-up items: X=1 superseded by Y=2; X has demand at location 10 for two
    # periods, Y has a row for period 100 only; Y is set up at location 10.
    items = _typed(
        spark, "item_master", [(1, "X"), (2, "Y")], "inv_mast_uid long, item_id string",
        {"substitutes": F.when(F.col("inv_mast_uid") == 1, F.array(F.struct(
            F.lit(2).cast("long").alias("sub_inv_mast_uid"), F.lit(mode).alias("auto_discontinue")
        ))).otherwise(F.array().cast("array<struct<sub_inv_mast_uid:bigint,auto_discontinue:string>>"))},
    )
    usage = _typed(
        spark, "period_usage",
        [(11, 1, 10, 100, 2026, 1, "5", "5", "4", "2", "3"),
         (12, 1, 10, 101, 2026, 2, "7", "7", None, "1", "1"),
         (21, 2, 10, 100, 2026, 1, "1", "1", "1", "1", "1")],
        "inv_period_usage_uid long, inv_mast_uid long, location_id long, demand_period_uid long, "
        "year_for_period int, period int, inv_period_usage string, inv_period_usage_this_location string, "
        "filtered_usage string, number_of_orders string, number_of_hits string",
    )
    locations = _typed(
        spark, "item_locations", [(1, 10, "0", "N", "Y"), (2, 10, "3", "N", "N")],
        "inv_mast_uid long, location_id long, qty_on_hand string, discontinued string, sellable string",
    )
    state = jobs.SupersessionState(ops.usage_table(usage), ops.ledger_from_usage(usage), locations)
    return ops.substitute_edges(items), state


def _measures(df):
    return {
        (r.inv_mast_uid, r.demand_period_uid): (str(r.inv_period_usage), str(r.number_of_orders))
        for r in df.collect()
    }


def test_copy_then_second_run_is_a_no_op_then_reversal_restores(spark):
    edges, state = _state(spark, "C")
    first = jobs.plan_run(edges, state, AS_OF, "tester")
    after = _measures(first.usage)
    assert after[(2, 100)] == ("6.000000000", "3")
    assert after[(2, 101)] == ("7.000000000", "1")
    nxt = jobs.SupersessionState(first.usage.cache(), first.ledger.cache(), state.item_locations)
    second = jobs.plan_run(edges, nxt, AS_OF, "tester")
    assert second.updates.count() == 0 and second.inserts.count() == 0
    assert ops.changed_ledger_entries(nxt.ledger, second.ledger).count() == 0

    off_edges, _ = _state(spark, "N")
    back = jobs.plan_run(off_edges, nxt, AS_OF, "tester")
    restored = _measures(back.usage)
    assert restored[(2, 100)] == ("1.000000000", "1")
    assert restored[(2, 101)] == ("0E-9", "0")
    ledger_values = {str(r.usage_copied_to_supercede) for r in back.ledger.collect()}
    assert ledger_values == {"0E-9"}


def test_mode_s_retires_and_releases_per_location(spark):
    edges, state = _state(spark, "S")
    run = jobs.plan_run(edges, state, AS_OF, "tester")
    rows = {(r.inv_mast_uid, r.location_id): r for r in run.item_locations.collect()}
    # X has qty_on_hand 0 but its other stock figures are NULL, so it is not retired.
    assert rows[(1, 10)].discontinued == "N"
    assert rows[(2, 10)].sellable == "Y"


def _brute_force_changed(written, before, key):
    cols = [c for c in written.columns if c not in key]
    prev = before.select(*key, *[F.col(c).alias(f"_p_{c}") for c in cols], F.lit(True).alias("_had"))
    joined = written.join(prev, key, "left")
    differs = F.col("_had").isNull()
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    return joined.filter(differs).count()


def test_run_summary_counts_equal_a_whole_table_comparison(spark, tables_dir):
    from branchworks.sources.erp import ErpTables

    erp = ErpTables(spark, tables_dir)
    edges = ops.substitute_edges(erp.item_master)
    state = jobs.SupersessionState(ops.usage_table(erp.period_usage), ops.ledger_from_usage(erp.period_usage), erp.item_locations)
    _, nxt, summary = jobs.run_once(spark, edges, state, AS_OF, "tester", 90)
    got = {r.table_name: (r.row_count, r.changed_rows) for r in summary.collect()}
    want = {
        "period_usage": (nxt.usage.count(), _brute_force_changed(nxt.usage, state.usage, ops.USAGE_KEY)),
        "usage_copy_ledger": (nxt.ledger.count(), _brute_force_changed(nxt.ledger, state.ledger, ops.LEDGER_KEY)),
        "item_locations": (nxt.item_locations.count(),
                           _brute_force_changed(nxt.item_locations, state.item_locations, ops.ITEM_LOCATION_KEY)),
    }
    assert got == want


def test_successor_closure_on_made_up_chains_and_loops(spark):
    # Made-up edges: 1->2->3 (3 has no active edge), 4->5->6->5 (loop of two
    # after a tail), 7->7 (self loop), 8->9 and 8->10 (smallest wins), 11->12
    # with mode N (inactive), 13->1 (joins the first chain).
    rows = [(1, 2, "A"), (2, 3, "C"), (4, 5, "S"), (5, 6, "A"), (6, 5, "A"), (7, 7, "C"),
            (8, 10, "A"), (8, 9, "A"), (11, 12, "N"), (13, 1, "S")]
    edges = spark.createDataFrame(rows, "inv_mast_uid long, sub_inv_mast_uid long, auto_discontinue string")
    got = {r.inv_mast_uid: (r.final_inv_mast_uid, r.hops, r.in_cycle)
           for r in ops.successor_closure(edges, cut_lineage).collect()}
    assert got == {
        1: (3, 2, False), 2: (3, 1, False), 13: (3, 3, False), 8: (9, 1, False),
        4: (None, 3, True), 5: (None, 2, True), 6: (None, 2, True), 7: (None, 1, True),
    }


def test_finished_run_loads_and_unfinished_run_is_refused(spark, sf_small):
    import os
    import shutil

    from branchworks.sources.erp import ErpTables

    erp = ErpTables(spark, sf_small)
    edges = ops.substitute_edges(erp.item_master)
    state = jobs.SupersessionState(ops.usage_table(erp.period_usage), ops.ledger_from_usage(erp.period_usage), erp.item_locations)
    folder, written, _ = jobs.run_once(spark, edges, state, AS_OF, "tester", 90)
    loaded = jobs.load_run(spark, folder)
    assert loaded.usage.count() == written.usage.count()
    # Simulate a run that stopped before its summary: a copy of the folder without it.
    partial = folder + "-partial"
    shutil.copytree(folder, partial, ignore=shutil.ignore_patterns("run_summary"))
    assert not os.path.exists(os.path.join(partial, "run_summary"))
    with pytest.raises(RuntimeError):
        jobs.load_run(spark, partial)


def test_audit_matches_reference_sql(spark, tables_dir):
    df = jobs.supersession_audit(spark, tables_dir)
    assert_schema(df, ops.AUDIT_COLUMNS)
    assert_matches(df, tables_dir, ref.SUPERSESSION_AUDIT_SQL)


def test_successor_gains_what_its_ledger_gains(spark, tables_dir):
    from branchworks.sources.erp import ErpTables

    erp = ErpTables(spark, tables_dir)
    edges = ops.substitute_edges(erp.item_master)
    state = jobs.SupersessionState(ops.usage_table(erp.period_usage), ops.ledger_from_usage(erp.period_usage), erp.item_locations)
    run = jobs.plan_run(edges, state, AS_OF, "tester", 90)
    key = ["inv_mast_uid", "location_id", "demand_period_uid"]
    target = [F.col("sub_inv_mast_uid").alias("inv_mast_uid"), "location_id", "demand_period_uid"]
    # Targets fed only by active modes, that are not old items themselves (no chains).
    modes = run.candidates.groupBy(*target).agg(F.max(F.col("auto_discontinue") == "N").alias("_has_n"))
    old_items = edges.select("inv_mast_uid").distinct()
    clean = modes.filter(~F.col("_has_n")).join(old_items, "inv_mast_uid", "left_anti").select(*key)
    old_ledger = state.ledger.select(*ops.LEDGER_KEY, F.col("usage_copied_to_supercede").alias("_old"))
    gain = (
        run.ledger.join(old_ledger, ops.LEDGER_KEY, "left")
        .select(*[F.col(c) for c in ops.LEDGER_KEY],
                (F.col("usage_copied_to_supercede") - F.coalesce("_old", F.lit(0))).alias("_gain"))
        .groupBy(F.col("sub_inv_mast_uid").alias("inv_mast_uid"), "location_id", "demand_period_uid")
        .agg(F.sum("_gain").alias("ledger_gain"))
    )
    before = state.usage.select(*key, F.col("inv_period_usage").alias("_before"))
    after = run.usage.select(*key, F.col("inv_period_usage").alias("_after"))
    grown = (
        after.join(before, key, "left").join(clean, key, "left_semi")
        # A NULL target measure stays NULL, so only non-NULL results can be compared.
        .filter(F.col("_after").isNotNull())
        .select(*key, (F.col("_after") - F.coalesce("_before", F.lit(0))).alias("usage_gain"))
    )
    compared = grown.join(gain, key, "inner")
    assert compared.count() > 0
    assert compared.filter(F.col("usage_gain") != F.col("ledger_gain")).count() == 0


def _case_state(spark, edges, old_rows, successor, located=True):
    # Made-up items: old items 1 and 3 feed successor 2; one period (100) at the
    # given location. old_rows: (item, location, usage, ledger usage or None).
    usage_rows, ledger_rows = [], []
    for n, (item, loc, value, ledger) in enumerate(old_rows):
        usage_rows.append((10 + n, item, loc, 100, 2026, 1, str(value), str(value), str(value), str(value), str(value), "N"))
        if ledger is not None:
            ledger_rows.append((item, loc, 100, 2, str(ledger), str(ledger), str(ledger), str(ledger)))
    if successor != "none":
        s = None if successor is None else str(successor)
        usage_rows.append((99, 2, 10, 100, 2026, 1, s, s, s, s, s, "N"))
    usage = select_typed(
        spark.createDataFrame(usage_rows, "inv_period_usage_uid long, inv_mast_uid long, location_id long, "
                              "demand_period_uid long, year_for_period int, period int, inv_period_usage string, "
                              "inv_period_usage_this_location string, filtered_usage string, number_of_orders string, "
                              "number_of_hits string, edited string"),
        ops.USAGE_COLUMNS,
    )
    ledger = select_typed(
        spark.createDataFrame(ledger_rows, "inv_mast_uid long, location_id long, demand_period_uid long, "
                              "sub_inv_mast_uid long, usage_copied_to_supercede string, orders_copied_to_supercede string, "
                              "hits_copied_to_supercede string, filtered_usage_copied_to_super string"),
        ops.LEDGER_COLUMNS,
    )
    located_rows = [(1, 10), (3, 10)] + ([(2, 10)] if located else [])
    locations = select_typed(spark.createDataFrame(located_rows, "inv_mast_uid long, location_id long"), ops.ITEM_LOCATION_COLUMNS)
    edge_df = spark.createDataFrame(edges, "inv_mast_uid long, sub_inv_mast_uid long, auto_discontinue string")
    return edge_df, jobs.SupersessionState(usage, ledger, locations)


WORKED = [
    # name, edges, old rows, successor before, located, ledger after {old item: usage}, successor after
    ("first_copy", [(1, 2, "C")], [(1, 10, 10, None)], 4, True, {1: 10}, 14),
    ("rerun", [(1, 2, "C")], [(1, 10, 10, 10)], 14, True, {1: 10}, 14),
    ("correction", [(1, 2, "C")], [(1, 10, 7, 10)], 14, True, {1: 7}, 11),
    ("reversal", [(1, 2, "N")], [(1, 10, 10, 10)], 14, True, {1: 0}, 4),
    ("mode_cleared", [(1, 2, None)], [(1, 10, 10, 10)], 14, True, {1: 10}, 14),
    ("insert", [(1, 2, "A")], [(1, 10, 10, None)], "none", True, {1: 10}, 10),
    ("not_set_up", [(1, 2, "A")], [(1, 10, 10, None)], "none", False, {}, "none"),
    ("null_target", [(1, 2, "C")], [(1, 10, 10, None)], None, True, {1: 10}, None),
    ("location_90", [(1, 2, "A")], [(1, 90, 10, None)], 4, True, {}, 4),
    ("two_old_items", [(1, 2, "A"), (3, 2, "S")], [(1, 10, 10, None), (3, 10, 3, None)], "none", True, {1: 10, 3: 3}, 13),
    ("reversal_meets_insert", [(1, 2, "A"), (3, 2, "N")], [(1, 10, 10, None), (3, 10, 3, 3)], "none", True, {1: 10, 3: 0}, 10),
]


@pytest.mark.parametrize("name,edges,old_rows,successor,located,ledger_after,successor_after", WORKED, ids=[w[0] for w in WORKED])
def test_worked_supersession_cases(spark, name, edges, old_rows, successor, located, ledger_after, successor_after):
    edge_df, state = _case_state(spark, edges, old_rows, successor, located)
    run = jobs.plan_run(edge_df, state, AS_OF, "tester", 90)
    ledger = {r.inv_mast_uid: float(r.usage_copied_to_supercede) for r in run.ledger.collect()}
    assert ledger == {k: float(v) for k, v in ledger_after.items()}
    rows = run.usage.filter(F.col("inv_mast_uid") == 2).collect()
    if successor_after == "none":
        assert rows == []
    else:
        assert len(rows) == 1
        got = rows[0].inv_period_usage
        assert (None if got is None else float(got)) == (None if successor_after is None else float(successor_after))
        if name == "rerun":
            assert rows[0].edited == "N" and rows[0].last_maintained_by is None


def _flag_state(spark, mode, stock, usage_locations):
    # Made-up item 1 superseded by item 2. stock: {location: (on hand, allocated)} for item 1,
    # other stock figures 0; item 2 is set up, not sellable, at the same locations.
    usage = select_typed(
        spark.createDataFrame([(10 + i, 1, loc, 100, "5") for i, loc in enumerate(usage_locations)],
                              "inv_period_usage_uid long, inv_mast_uid long, location_id long, demand_period_uid long, inv_period_usage string"),
        ops.USAGE_COLUMNS,
    )
    rows = [(1, loc, str(on), "0", str(alloc), "0", "0", "N", "Y") for loc, (on, alloc) in stock.items()]
    rows += [(2, loc, "0", "0", "0", "0", "0", "N", "N") for loc in stock]
    locations = select_typed(
        spark.createDataFrame(rows, "inv_mast_uid long, location_id long, qty_on_hand string, qty_backordered string, "
                              "qty_allocated string, qty_in_process string, qty_in_transit string, discontinued string, sellable string"),
        ops.ITEM_LOCATION_COLUMNS,
    )
    edges = spark.createDataFrame([(1, 2, mode)], "inv_mast_uid long, sub_inv_mast_uid long, auto_discontinue string")
    ledger = select_typed(spark.createDataFrame([], "inv_mast_uid long"), ops.LEDGER_COLUMNS)
    return edges, jobs.SupersessionState(usage, ledger, locations)


FLAG_CASES = [
    # name, mode, item 1 stock {loc: (on hand, allocated)}, usage locations, retired locations, released locations
    ("s_per_location", "S", {10: (0, 0), 20: (5, 0)}, [10, 20], {10}, {10}),
    ("s_allocated_blocks_retire", "S", {10: (0, 1)}, [10], set(), {10}),
    ("a_network_sum", "A", {10: (5, 0), 20: (-5, 0), 95: (7, 0)}, [10, 20], {10, 20, 95}, {10, 20, 95}),
    ("a_without_usage", "A", {10: (0, 0)}, [], set(), set()),
    ("c_never_flags", "C", {10: (0, 0)}, [10], set(), set()),
]


@pytest.mark.parametrize("name,mode,stock,usage_locations,retired,released", FLAG_CASES, ids=[c[0] for c in FLAG_CASES])
def test_worked_flag_cases(spark, name, mode, stock, usage_locations, retired, released):
    edges, state = _flag_state(spark, mode, stock, usage_locations)
    after = {(r.inv_mast_uid, r.location_id): r for r in jobs.plan_run(edges, state, AS_OF, "tester", 90).item_locations.collect()}
    assert {loc for (item, loc), r in after.items() if item == 1 and r.discontinued == "Y"} == retired
    assert {loc for (item, loc), r in after.items() if item == 2 and r.sellable == "Y"} == released
    for (item, loc), r in after.items():
        if item == 1 and loc in retired:
            assert (r.stockable, r.replenishment_method, r.drp_item_flag, float(r.inv_min), r.purchase_class) == ("N", "Min/Max", "N", 0.0, None)


def test_long_chains_take_few_rounds(spark):
    # Made-up edges: a chain of 300 items, a loop of 5 with a tail of 100 items, an item that replaces itself.
    steps = {i: i + 1 for i in range(300)} | {1000 + i: 1000 + (i + 1) % 5 for i in range(5)}
    steps |= {2000 + i: 2001 + i for i in range(99)} | {2099: 1003, 5000: 5000}
    edges = spark.createDataFrame([(a, b, "A") for a, b in steps.items()], "inv_mast_uid long, sub_inv_mast_uid long, auto_discontinue string")
    rounds = []

    def materialize(df):
        rounds.append(1)
        return df.checkpoint()

    found = {r.inv_mast_uid: tuple(r)[1:] for r in ops.successor_closure(edges, materialize).select(
        "inv_mast_uid", "final_inv_mast_uid", "hops", "in_cycle").collect()}
    want = {}
    for start in steps:
        seen, at = [start], steps[start]
        while at in steps and at not in seen:
            seen.append(at)
            at = steps[at]
        want[start] = (None, len(seen), True) if at in seen else (at, len(seen), False)
    assert found == want and len(rounds) < 50


def test_changed_demand_rows_are_computed_once(spark, sf_small):
    kept = []
    edges, state = jobs._snapshot(spark, sf_small)
    run = jobs.plan_run(edges, state, jobs.DEFAULT_AS_OF, jobs.DEFAULT_ACTOR, materialize=lambda df: kept.append(df) or df)
    assert all(any(rows is df for df in kept) for rows in (run.candidates, run.updates, run.inserts))


def test_flag_changes_are_computed_once(spark, sf_small):
    kept = []
    edges, state = jobs._snapshot(spark, sf_small)
    run = jobs.plan_run(edges, state, jobs.DEFAULT_AS_OF, jobs.DEFAULT_ACTOR, materialize=lambda df: kept.append(df) or df)
    assert any(run.changes is df for df in kept)
