"""Item supersession (auto-discontinue): move demand history to successors, retire old items.

An old item X names successors Y in ``item_master.substitutes`` with a mode:
``A`` (all locations), ``S`` (single location), ``C`` (copy demand only) or
``N`` (switched off: undo earlier copies). One run

1. finds candidate pairs (X's demand row below the location cut-off, edge
   X->Y) and the outstanding delta per measure: wanted (X's value, 0 in mode
   ``N``) minus what the copy ledger says was already copied;
2. adds the summed deltas to Y's existing demand rows, or creates them where
   Y is set up at the location (modes ``A``/``S``/``C`` only);
3. advances the ledger for every candidate whose target now exists;
4. retires X and releases Y per location (mode ``S``) or network-wide once X
   is stocked out everywhere (mode ``A``).

Every step is a function of one input snapshot, so a run is a pure function
from (usage, ledger, item locations) to their next states. Deltas make a
second run with unchanged inputs a no-op, and a later correction to an old
row flows through. The ledger is keyed by old row *and* successor, so an item
with two successors keeps two independent ledgers.

Each change set is reduced to one row per key before it is joined to the
table it changes, so an update never multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchworks.functions.common import flag_is, ntz_lit, parse_columns, select_typed

DEFAULT_LOC_LIMIT = 90
ACTIVE_MODES = ["A", "S", "C"]
# Values a retired item-location row takes.
RETIRED_VALUES = {
    "discontinued": "Y",
    "stockable": "N",
    "replenishment_method": "Min/Max",
    "drp_item_flag": "N",
    "inv_min": 0,
    "inv_max": 0,
    "purchase_class": None,
    "putaway_rank": None,
}
STOCK_FIGURES = ["qty_on_hand", "qty_backordered", "qty_allocated", "qty_in_process", "qty_in_transit"]

# (measure, usage column, ledger column, type)
MEASURES = [
    ("usage", "inv_period_usage", "usage_copied_to_supercede", "decimal(19,9)"),
    ("orders", "number_of_orders", "orders_copied_to_supercede", "decimal(19,0)"),
    ("hits", "number_of_hits", "hits_copied_to_supercede", "decimal(19,0)"),
    ("filtered", "filtered_usage", "filtered_usage_copied_to_super", "decimal(19,9)"),
]

USAGE_KEY = ["inv_mast_uid", "location_id", "demand_period_uid"]
LEDGER_KEY = [*USAGE_KEY, "sub_inv_mast_uid"]
ITEM_LOCATION_KEY = ["inv_mast_uid", "location_id"]

CANDIDATE_COLUMNS = parse_columns(
    "location_id bigint, demand_period_uid bigint, auto_discontinue string, inv_mast_uid bigint, "
    "inv_period_usage_uid bigint, sub_inv_mast_uid bigint, target_usage_uid bigint, "
    "target_exists boolean, ledger_usage decimal(19,9), ledger_orders decimal(19,0), "
    "ledger_hits decimal(19,0), ledger_filtered decimal(19,9), delta_usage decimal(19,9), "
    "delta_orders decimal(19,0), delta_hits decimal(19,0), delta_filtered decimal(19,9)"
)
REVERSAL_COLUMNS = parse_columns(
    "inv_period_usage_uid bigint, sub_inv_mast_uid bigint, inv_mast_uid bigint, location_id bigint, "
    "demand_period_uid bigint, delta_usage decimal(19,9), delta_orders decimal(19,0), "
    "delta_hits decimal(19,0), delta_filtered decimal(19,9)"
)
USAGE_COLUMNS = parse_columns(
    "inv_period_usage_uid bigint, inv_mast_uid bigint, location_id bigint, demand_period_uid bigint, "
    "year_for_period int, period int, inv_period_usage decimal(19,9), "
    "inv_period_usage_this_location decimal(19,9), filtered_usage decimal(19,9), "
    "number_of_orders decimal(19,0), number_of_hits decimal(19,0), edited string, "
    "date_created timestamp_ntz, date_last_modified timestamp_ntz, last_maintained_by string"
)
LEDGER_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, demand_period_uid bigint, sub_inv_mast_uid bigint, "
    "usage_copied_to_supercede decimal(19,9), orders_copied_to_supercede decimal(19,0), "
    "hits_copied_to_supercede decimal(19,0), filtered_usage_copied_to_super decimal(19,9), "
    "date_created timestamp_ntz, date_last_modified timestamp_ntz, created_by string, "
    "last_maintained_by string"
)
ITEM_LOCATION_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, product_group_id string, qty_on_hand decimal(19,9), "
    "qty_backordered decimal(19,9), qty_allocated decimal(19,9), qty_in_process decimal(19,9), "
    "qty_in_transit decimal(19,9), discontinued string, stockable string, sellable string, "
    "replenishment_method string, drp_item_flag string, inv_min decimal(19,9), "
    "inv_max decimal(19,9), purchase_class string, putaway_rank string, "
    "date_last_modified timestamp_ntz"
)
STOCKOUT_COLUMNS = parse_columns(
    "inv_mast_uid bigint, qty_on_hand decimal(29,9), qty_backordered decimal(29,9), "
    "qty_allocated decimal(29,9), qty_in_process decimal(29,9), qty_in_transit decimal(29,9)"
)
PREVIEW_COLUMNS = parse_columns(
    "action string, inv_mast_uid bigint, item_id string, location_id bigint, "
    "demand_period_uid bigint, year_for_period int, period int, sub_inv_mast_uid bigint, "
    "usage decimal(19,9), orders decimal(19,0), hits decimal(19,0), filtered decimal(19,9)"
)
AUDIT_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, demand_period_uid bigint, year_for_period int, period int, "
    "action string, usage_before decimal(19,9), usage_after decimal(19,9), delta_usage decimal(29,9), "
    "orders_before decimal(19,0), orders_after decimal(19,0), delta_orders decimal(29,0), "
    "source_items string, source_count bigint"
)
CLOSURE_COLUMNS = parse_columns(
    "inv_mast_uid bigint, final_inv_mast_uid bigint, hops int, in_cycle boolean"
)
ORPHAN_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, demand_period_uid bigint, sub_inv_mast_uid bigint, "
    "usage_copied_to_supercede decimal(19,9), orders_copied_to_supercede decimal(19,0), "
    "hits_copied_to_supercede decimal(19,0), filtered_usage_copied_to_super decimal(19,9), "
    "edge_state string"
)


def substitute_edges(item_master: DataFrame) -> DataFrame:
    """One row per substitute edge: ``inv_mast_uid`` (old) -> ``sub_inv_mast_uid``, with its mode."""
    return item_master.select("inv_mast_uid", F.explode("substitutes").alias("e")).select(
        "inv_mast_uid", "e.sub_inv_mast_uid", "e.auto_discontinue"
    )


def ledger_from_usage(period_usage: DataFrame) -> DataFrame:
    """The copy ledger as a flat table, from the ``copied`` entries nested in each demand row."""
    entries = period_usage.select(*USAGE_KEY, F.explode("copied").alias("c")).select(*USAGE_KEY, "c.*")
    return select_typed(entries, LEDGER_COLUMNS)


def usage_table(period_usage: DataFrame) -> DataFrame:
    """The demand rows without their nested ledger entries."""
    return select_typed(period_usage, USAGE_COLUMNS)


def _zero(typ: str) -> Column:
    return F.lit(0).cast(typ)


def supersession_candidates(
    edges: DataFrame, usage: DataFrame, ledger: DataFrame, loc_limit: int = DEFAULT_LOC_LIMIT
) -> DataFrame:
    """Eligible (old demand row, successor) pairs with ledger values and outstanding deltas.

    Keeps the old row's year and period as well, for the rows it may create.
    """
    old = usage.filter(F.col("location_id") < F.lit(loc_limit)).select(
        *USAGE_KEY, "inv_period_usage_uid", "year_for_period", "period", *[m[1] for m in MEASURES]
    )
    pairs = old.join(edges, "inv_mast_uid", "inner")
    copied = ledger.select(*LEDGER_KEY, *[F.col(m[2]).alias(f"ledger_{m[0]}") for m in MEASURES])
    with_ledger = pairs.join(copied, LEDGER_KEY, "left")
    for name, _, _, typ in MEASURES:
        with_ledger = with_ledger.withColumn(f"ledger_{name}", F.coalesce(f"ledger_{name}", _zero(typ)))
    mode = F.col("auto_discontinue")
    some_ledger = F.lit(False)
    for name, _, _, _ in MEASURES:
        some_ledger = some_ledger | (F.col(f"ledger_{name}") != 0)
    eligible = with_ledger.filter(mode.isin(*ACTIVE_MODES) | (flag_is(mode, "N") & some_ledger))
    deltas = {}
    for name, col, _, typ in MEASURES:
        wanted = F.when(mode == "N", _zero(typ)).otherwise(F.coalesce(F.col(col), _zero(typ)))
        deltas[f"delta_{name}"] = (wanted - F.col(f"ledger_{name}")).cast(typ)
    with_delta = eligible.withColumns(deltas)
    targets = usage.select(
        F.col("inv_mast_uid").alias("sub_inv_mast_uid"), "location_id", "demand_period_uid",
        F.col("inv_period_usage_uid").alias("target_usage_uid"), F.lit(True).alias("target_exists"),
    )
    out = with_delta.join(targets, ["sub_inv_mast_uid", "location_id", "demand_period_uid"], "left")
    out = out.withColumn("target_exists", F.coalesce("target_exists", F.lit(False)))
    return select_typed(out, CANDIDATE_COLUMNS + [("year_for_period", "int"), ("period", "int")])


def candidates_view(candidates: DataFrame) -> DataFrame:
    """The candidate columns a user sees, without the carried year and period."""
    return select_typed(candidates, CANDIDATE_COLUMNS)


def usage_reversals(candidates: DataFrame) -> DataFrame:
    """Mode ``N`` candidates: the negative deltas that undo earlier copies."""
    return select_typed(candidates.filter(F.col("auto_discontinue") == "N"), REVERSAL_COLUMNS)


def _summed_deltas(candidates: DataFrame) -> DataFrame:
    target = [F.col("sub_inv_mast_uid").alias("inv_mast_uid"), "location_id", "demand_period_uid"]
    return candidates.groupBy(*target).agg(
        *[F.sum(f"delta_{m[0]}").alias(f"sum_{m[0]}") for m in MEASURES],
        F.max("year_for_period").alias("year_for_period"),
        F.max("period").alias("period"),
    )


def _any_nonzero() -> Column:
    out = F.lit(False)
    for name, _, _, _ in MEASURES:
        out = out | (F.col(f"sum_{name}") != 0)
    return out


def usage_updates(usage: DataFrame, candidates: DataFrame, as_of: dt.datetime, actor: str) -> DataFrame:
    """New state of existing successor rows that receive a non-zero summed delta."""
    sums = _summed_deltas(candidates.filter(F.col("target_exists"))).filter(_any_nonzero()).drop(
        "year_for_period", "period"
    )
    rows = usage.join(sums, USAGE_KEY, "inner")
    out = rows.withColumns({
        "inv_period_usage": (F.col("inv_period_usage") + F.col("sum_usage")).cast("decimal(19,9)"),
        "inv_period_usage_this_location": (F.col("inv_period_usage_this_location") + F.col("sum_usage")).cast("decimal(19,9)"),
        "filtered_usage": (F.col("filtered_usage") + F.col("sum_filtered")).cast("decimal(19,9)"),
        "number_of_orders": (F.col("number_of_orders") + F.col("sum_orders")).cast("decimal(19,0)"),
        "number_of_hits": (F.col("number_of_hits") + F.col("sum_hits")).cast("decimal(19,0)"),
        "edited": F.lit("Y"),
        "date_last_modified": ntz_lit(as_of),
        "last_maintained_by": F.lit(actor),
    })
    return select_typed(out, USAGE_COLUMNS)


def usage_inserts(
    candidates: DataFrame, item_locations: DataFrame, as_of: dt.datetime, actor: str
) -> DataFrame:
    """New successor rows: no target yet, an active mode, a non-zero sum, successor set up there."""
    fresh = candidates.filter(~F.col("target_exists") & F.col("auto_discontinue").isin(*ACTIVE_MODES))
    sums = _summed_deltas(fresh).filter(_any_nonzero())
    set_up = item_locations.select(*ITEM_LOCATION_KEY)
    kept = sums.join(set_up, ITEM_LOCATION_KEY, "left_semi")
    now = ntz_lit(as_of)
    out = kept.select(
        F.lit(None).cast("bigint").alias("inv_period_usage_uid"),
        *USAGE_KEY, "year_for_period", "period",
        F.col("sum_usage").alias("inv_period_usage"),
        F.col("sum_usage").alias("inv_period_usage_this_location"),
        F.col("sum_filtered").alias("filtered_usage"),
        F.col("sum_orders").alias("number_of_orders"),
        F.col("sum_hits").alias("number_of_hits"),
        F.lit("Y").alias("edited"),
        now.alias("date_created"), now.alias("date_last_modified"),
        F.lit(actor).alias("last_maintained_by"),
    )
    return select_typed(out, USAGE_COLUMNS)


def usage_next_state(usage: DataFrame, updates: DataFrame, inserts: DataFrame) -> DataFrame:
    """The whole demand table after the run: updated rows replaced, new rows added."""
    changed = updates.select(*USAGE_KEY, F.struct(*[c for c, _ in USAGE_COLUMNS]).alias("_new"))
    merged = usage.join(changed, USAGE_KEY, "left")
    kept = merged.select(
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c, _ in USAGE_COLUMNS]
    )
    return select_typed(kept, USAGE_COLUMNS).unionByName(inserts)


def applied_ledger_entries(candidates: DataFrame, inserts: DataFrame) -> DataFrame:
    """New ledger values of every candidate whose target exists after the run.

    The target existed already, or the run just created it (for any old item).
    """
    created = inserts.select(
        F.col("inv_mast_uid").alias("sub_inv_mast_uid"), "location_id", "demand_period_uid",
        F.lit(True).alias("_created"),
    )
    return (
        candidates.join(created, ["sub_inv_mast_uid", "location_id", "demand_period_uid"], "left")
        .filter(F.col("target_exists") | F.col("_created").isNotNull())
        .select(
            *LEDGER_KEY,
            *[(F.col(f"ledger_{m[0]}") + F.col(f"delta_{m[0]}")).cast(m[3]).alias(f"_new_{m[0]}") for m in MEASURES],
        )
    )


def copy_ledger_upsert(
    ledger: DataFrame, candidates: DataFrame, inserts: DataFrame, as_of: dt.datetime, actor: str
) -> DataFrame:
    """The ledger after the run.

    Every candidate whose target exists afterwards (it existed, or the run
    created it) sets its entry to the wanted values; new entries get the run's
    audit stamp, existing ones keep theirs. Everything else is unchanged.
    """
    applied = applied_ledger_entries(candidates, inserts)
    merged = ledger.withColumn("_old", F.lit(True)).join(applied, LEDGER_KEY, "full_outer")
    now = ntz_lit(as_of)
    is_new = F.col("_old").isNull()
    # An applied candidate always carries all four new values, so a NULL
    # ``_new_usage`` means the entry was not touched.
    touched = F.col("_new_usage").isNotNull()
    values = {m[2]: F.when(touched, F.col(f"_new_{m[0]}")).otherwise(F.col(m[2])) for m in MEASURES}
    audit = {
        "date_created": F.when(is_new, now).otherwise(F.col("date_created")),
        "date_last_modified": F.when(is_new, now).otherwise(F.col("date_last_modified")),
        "created_by": F.when(is_new, F.lit(actor)).otherwise(F.col("created_by")),
        "last_maintained_by": F.when(is_new, F.lit(actor)).otherwise(F.col("last_maintained_by")),
    }
    return select_typed(merged.withColumns({**values, **audit}), LEDGER_COLUMNS)


def changed_ledger_count_rows(ledger: DataFrame, candidates: DataFrame, inserts: DataFrame) -> DataFrame:
    """Ledger keys the run creates or whose four values it changes (only applied entries can)."""
    applied = applied_ledger_entries(candidates, inserts)
    old = ledger.select(*LEDGER_KEY, *[F.col(m[2]).alias(f"_old_{m[0]}") for m in MEASURES], F.lit(True).alias("_had"))
    joined = applied.join(old, LEDGER_KEY, "left")
    differs = F.col("_had").isNull()
    for name, _, _, _ in MEASURES:
        differs = differs | ~F.col(f"_new_{name}").eqNullSafe(F.col(f"_old_{name}"))
    return joined.filter(differs).select(*LEDGER_KEY)


def _all_zero(cols: list[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.coalesce(F.col(c) == 0, F.lit(False))
    return out


def _retire(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.lit(v) for c, v in RETIRED_VALUES.items()})


def retire_keys_at_location(item_locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keys of (X, L) rows that mode ``S`` retires: not yet retired and all five stock figures 0."""
    sites = candidates.filter(F.col("auto_discontinue") == "S").select(*ITEM_LOCATION_KEY).distinct()
    rows = item_locations.filter(flag_is(F.col("discontinued"), "N") & _all_zero(STOCK_FIGURES))
    return rows.select(*ITEM_LOCATION_KEY).join(sites, ITEM_LOCATION_KEY, "left_semi")


def release_keys_at_location(item_locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keys of (Y, L) rows that mode ``S`` makes sellable: Y not sellable, X has nothing on hand at L."""
    pairs = candidates.filter(F.col("auto_discontinue") == "S").select(
        "inv_mast_uid", "sub_inv_mast_uid", "location_id"
    ).distinct()
    empty_old = item_locations.filter(F.coalesce(F.col("qty_on_hand") == 0, F.lit(False))).select(*ITEM_LOCATION_KEY)
    succ = pairs.join(empty_old, ITEM_LOCATION_KEY, "left_semi").select(
        F.col("sub_inv_mast_uid").alias("inv_mast_uid"), "location_id"
    ).distinct()
    blocked = item_locations.filter(flag_is(F.col("sellable"), "N")).select(*ITEM_LOCATION_KEY)
    return blocked.join(succ, ITEM_LOCATION_KEY, "left_semi")


def network_stockouts(item_locations: DataFrame, candidates: DataFrame, loc_limit: int = DEFAULT_LOC_LIMIT) -> DataFrame:
    """Old items whose five stock figures each sum to exactly 0 over stocking locations."""
    items = candidates.select("inv_mast_uid").distinct()
    stocking = item_locations.filter(F.col("location_id") < F.lit(loc_limit)).join(items, "inv_mast_uid", "left_semi")
    sums = stocking.groupBy("inv_mast_uid").agg(*[F.sum(c).alias(c) for c in STOCK_FIGURES])
    return select_typed(sums.filter(_all_zero(STOCK_FIGURES)), STOCKOUT_COLUMNS)


def retire_keys_everywhere(item_locations: DataFrame, candidates: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Keys of every not-yet-retired row of a stocked-out item with a mode ``A`` candidate."""
    items = candidates.filter(F.col("auto_discontinue") == "A").select("inv_mast_uid").distinct()
    items = items.join(stockouts.select("inv_mast_uid"), "inv_mast_uid", "left_semi")
    rows = item_locations.filter(flag_is(F.col("discontinued"), "N")).select(*ITEM_LOCATION_KEY)
    return rows.join(items, "inv_mast_uid", "left_semi")


def release_keys_everywhere(item_locations: DataFrame, candidates: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Keys of every not-sellable row of a successor of a stocked-out mode ``A`` item."""
    edges = candidates.filter(F.col("auto_discontinue") == "A").select("inv_mast_uid", "sub_inv_mast_uid").distinct()
    succ = edges.join(stockouts.select("inv_mast_uid"), "inv_mast_uid", "left_semi").select(
        F.col("sub_inv_mast_uid").alias("inv_mast_uid")
    ).distinct()
    rows = item_locations.filter(~flag_is(F.col("sellable"), "Y")).select(*ITEM_LOCATION_KEY)
    return rows.join(succ, "inv_mast_uid", "left_semi")


def _apply_keys(item_locations: DataFrame, keys: DataFrame, change) -> DataFrame:
    return select_typed(change(item_locations.join(keys, ITEM_LOCATION_KEY, "left_semi")), ITEM_LOCATION_COLUMNS)


def discontinue_at_location(item_locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Mode ``S``: retired state of each (X, L) row with a candidate there and no stock."""
    return _apply_keys(item_locations, retire_keys_at_location(item_locations, candidates), _retire)


def release_successor_at_location(item_locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Mode ``S``: (Y, L) rows made sellable where X has nothing on hand."""
    keys = release_keys_at_location(item_locations, candidates)
    return _apply_keys(item_locations, keys, lambda df: df.withColumn("sellable", F.lit("Y")))


def discontinue_everywhere(item_locations: DataFrame, candidates: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Mode ``A``: retired state of every row of a stocked-out item, non-stocking sites included."""
    return _apply_keys(item_locations, retire_keys_everywhere(item_locations, candidates, stockouts), _retire)


def release_successor_everywhere(item_locations: DataFrame, candidates: DataFrame, stockouts: DataFrame) -> DataFrame:
    """Mode ``A``: every row of the successor made sellable."""
    keys = release_keys_everywhere(item_locations, candidates, stockouts)
    return _apply_keys(item_locations, keys, lambda df: df.withColumn("sellable", F.lit("Y")))


def flag_changes(item_locations: DataFrame, candidates: DataFrame, loc_limit: int = DEFAULT_LOC_LIMIT) -> DataFrame:
    """One row per changed item-location key with ``_retire`` and ``_release`` flags.

    All four decisions read the input table, never each other's results.
    """
    stockouts = network_stockouts(item_locations, candidates, loc_limit)
    tagged = [
        retire_keys_at_location(item_locations, candidates).select(*ITEM_LOCATION_KEY, F.lit(True).alias("_retire"), F.lit(False).alias("_release")),
        retire_keys_everywhere(item_locations, candidates, stockouts).select(*ITEM_LOCATION_KEY, F.lit(True).alias("_retire"), F.lit(False).alias("_release")),
        release_keys_at_location(item_locations, candidates).select(*ITEM_LOCATION_KEY, F.lit(False).alias("_retire"), F.lit(True).alias("_release")),
        release_keys_everywhere(item_locations, candidates, stockouts).select(*ITEM_LOCATION_KEY, F.lit(False).alias("_retire"), F.lit(True).alias("_release")),
    ]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out.groupBy(*ITEM_LOCATION_KEY).agg(F.max("_retire").alias("_retire"), F.max("_release").alias("_release"))


def item_location_next_state(item_locations: DataFrame, changes: DataFrame) -> DataFrame:
    """The whole item-location table with retire and release changes applied."""
    merged = item_locations.join(changes, ITEM_LOCATION_KEY, "left")
    retire = F.coalesce(F.col("_retire"), F.lit(False))
    release = F.coalesce(F.col("_release"), F.lit(False))
    values = {c: F.when(retire, F.lit(v).cast(dict(ITEM_LOCATION_COLUMNS)[c])).otherwise(F.col(c)) for c, v in RETIRED_VALUES.items()}
    values["sellable"] = F.when(release, F.lit("Y")).otherwise(F.col("sellable"))
    return select_typed(merged.withColumns(values), ITEM_LOCATION_COLUMNS)


def changed_ledger_entries(ledger: DataFrame, next_ledger: DataFrame) -> DataFrame:
    """Ledger entries that are new or whose four values changed."""
    old = ledger.select(*LEDGER_KEY, *[F.col(m[2]).alias(f"_old_{m[0]}") for m in MEASURES], F.lit(True).alias("_had"))
    joined = next_ledger.join(old, LEDGER_KEY, "left")
    differs = F.col("_had").isNull()
    for name, _, col, _ in MEASURES:
        differs = differs | ~F.col(col).eqNullSafe(F.col(f"_old_{name}"))
    return select_typed(joined.filter(differs), LEDGER_COLUMNS)


def supersession_preview(
    item_master: DataFrame, usage: DataFrame, updates: DataFrame, inserts: DataFrame, changed_ledger: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Every pending change of a run, tagged by action and labelled with item and period.

    A ledger row has the year and period of the old item's demand row in ``usage``.
    """

    def usage_rows(df: DataFrame, action: str) -> DataFrame:
        return df.select(
            F.lit(action).alias("action"), *USAGE_KEY, "year_for_period", "period",
            F.col("inv_period_usage").alias("usage"), F.col("number_of_orders").alias("orders"),
            F.col("number_of_hits").alias("hits"), F.col("filtered_usage").alias("filtered"),
        )

    periods = usage.select(*USAGE_KEY, "year_for_period", "period")
    ledger_rows = changed_ledger.join(periods, USAGE_KEY, "left").select(
        F.lit("ledger").alias("action"), *LEDGER_KEY, "year_for_period", "period",
        *[F.col(m[2]).alias(m[0]) for m in MEASURES],
    )
    retire = changes.filter("_retire").select(F.lit("retire").alias("action"), *ITEM_LOCATION_KEY)
    release = changes.filter("_release").select(F.lit("release").alias("action"), *ITEM_LOCATION_KEY)
    parts = [usage_rows(updates, "usage_update"), usage_rows(inserts, "usage_insert"), ledger_rows, retire, release]
    layout = [c for c in PREVIEW_COLUMNS if c[0] != "item_id"]
    out = select_typed(parts[0], layout)
    for p in parts[1:]:
        out = out.unionByName(select_typed(p, layout))
    labels = item_master.select("inv_mast_uid", "item_id")
    return select_typed(out.join(labels, "inv_mast_uid", "left"), PREVIEW_COLUMNS)


def supersession_audit(usage: DataFrame, candidates: DataFrame, updates: DataFrame, inserts: DataFrame) -> DataFrame:
    """Each successor demand row a run changes: before and after, and the old items that fed it.

    ``action`` is ``update`` for an existing row and ``insert`` for a new one
    (``*_before`` NULL). Deltas and sources count the candidates that change the
    target: mode ``N`` reversals appear as negative deltas of an update, and add
    nothing to an insert.
    """
    target = [F.col("sub_inv_mast_uid").alias("inv_mast_uid"), "location_id", "demand_period_uid"]
    moves = reduce(or_, [F.col(d) != 0 for d in ("delta_usage", "delta_orders", "delta_hits", "delta_filtered")])
    feeds = moves & (F.col("target_exists") | (F.col("auto_discontinue") != "N"))
    fed = candidates.filter(feeds).groupBy(*target).agg(
        F.sum("delta_usage").alias("delta_usage"),
        F.sum("delta_orders").alias("delta_orders"),
        F.collect_set("inv_mast_uid").alias("_sources"),
    )
    before = usage.select(
        *USAGE_KEY, F.col("inv_period_usage").alias("usage_before"), F.col("number_of_orders").alias("orders_before")
    )
    changed = updates.select(*USAGE_KEY, "year_for_period", "period", "inv_period_usage", "number_of_orders",
                             F.lit("update").alias("action")).unionByName(
        inserts.select(*USAGE_KEY, "year_for_period", "period", "inv_period_usage", "number_of_orders",
                       F.lit("insert").alias("action")))
    out = (
        changed.join(fed, USAGE_KEY, "inner")
        .join(before, USAGE_KEY, "left")
        .select(
            *USAGE_KEY, "year_for_period", "period", "action",
            F.when(F.col("action") == "update", F.col("usage_before")).alias("usage_before"),
            F.col("inv_period_usage").alias("usage_after"), "delta_usage",
            F.when(F.col("action") == "update", F.col("orders_before")).alias("orders_before"),
            F.col("number_of_orders").alias("orders_after"), "delta_orders",
            F.array_join(F.transform(F.array_sort("_sources"), lambda x: x.cast("string")), ", ").alias("source_items"),
            F.size("_sources").cast("bigint").alias("source_count"),
        )
    )
    return select_typed(out, AUDIT_COLUMNS)


def orphan_copy_ledger_entries(ledger: DataFrame, edges: DataFrame) -> DataFrame:
    """Non-zero ledger entries whose edge is gone or has no recognised mode; no run will reverse them."""
    nonzero = F.lit(False)
    for _, _, col, _ in MEASURES:
        nonzero = nonzero | F.coalesce(F.col(col) != 0, F.lit(False))
    entries = ledger.filter(nonzero)
    valid = F.col("auto_discontinue").isin("A", "S", "C", "N")
    pair_state = edges.groupBy("inv_mast_uid", "sub_inv_mast_uid").agg(
        F.max(F.coalesce(valid, F.lit(False))).alias("_valid")
    )
    joined = entries.join(pair_state, ["inv_mast_uid", "sub_inv_mast_uid"], "left")
    state = F.when(F.col("_valid").isNull(), "no_edge").when(~F.col("_valid"), "mode_cleared")
    out = joined.withColumn("edge_state", state).filter(F.col("edge_state").isNotNull())
    return select_typed(out, ORPHAN_COLUMNS)


def active_next_step(edges: DataFrame) -> DataFrame:
    """Each item's next step: its active edge with the smallest successor id."""
    return edges.filter(F.col("auto_discontinue").isin(*ACTIVE_MODES)).groupBy("inv_mast_uid").agg(
        F.min("sub_inv_mast_uid").alias("_next")
    )


def _doubled(walks: DataFrame) -> DataFrame:
    """Each walk followed by the walk from where it ends; ``_open`` tells whether there was one."""
    ahead = walks.select(F.col("inv_mast_uid").alias("_end"), F.col("_end").alias("_end2"), F.col("_hops").alias("_hops2"))
    return walks.select("inv_mast_uid", "_end", "_hops").join(ahead, "_end", "left").select(
        "inv_mast_uid", F.coalesce("_end2", "_end").alias("_end"),
        (F.col("_hops") + F.coalesce("_hops2", F.lit(0))).alias("_hops"), F.col("_end2").isNotNull().alias("_open"),
    )


def _walks(steps: DataFrame, materialize) -> DataFrame:
    """From each item, where following the steps ends and after how many; ``_open`` marks endless walks.

    Every round doubles the length of all walks. If a chain is longer than they are, some item's chain ends
    just after them, so once a round ends no walk, none of those still open ever will.
    """
    walks = steps.select("inv_mast_uid", F.col("_next").alias("_end"), F.lit(1).cast("bigint").alias("_hops"))
    still_open = None
    while True:
        walks = materialize(_doubled(walks))
        count = walks.filter("_open").count()
        if count in (0, still_open):
            return walks
        still_open = count


def _cycle_items(endless: DataFrame, materialize) -> DataFrame:
    """Items that lie on a loop, with their next steps, from the steps that lead to one.

    The longer the walks, the fewer items outside a loop they can end on. When doubling them leaves as many
    ends as before, only loop items are left.
    """
    walks = endless.select("inv_mast_uid", F.col("_next").alias("_end"), F.lit(1).cast("bigint").alias("_hops"))
    size = None
    while True:
        ends = walks.select(F.col("_end").alias("inv_mast_uid")).distinct()
        if (count := ends.count()) == size:
            return endless.join(ends, "inv_mast_uid", "left_semi")
        walks, size = materialize(_doubled(walks)), count


def _cycle_lengths(cycles: DataFrame, materialize) -> DataFrame:
    """Each loop item with its loop length, loops labelled by their smallest item (pointer doubling)."""
    state = materialize(cycles.select(
        "inv_mast_uid", F.col("_next").alias("_jump"), F.least("inv_mast_uid", "_next").alias("_label")
    ))
    while True:
        ahead = state.select(
            F.col("inv_mast_uid").alias("_jump"), F.col("_jump").alias("_jump2"), F.col("_label").alias("_label2")
        )
        stepped = state.join(ahead, "_jump").select(
            "inv_mast_uid", F.col("_jump2").alias("_jump"), F.least("_label", "_label2").alias("_label"),
            (F.col("_label2") < F.col("_label")).alias("_changed"),
        )
        stepped = materialize(stepped)
        changed = not stepped.filter("_changed").isEmpty()
        state = stepped.drop("_changed")
        if not changed:
            # A label that stops changing while jumps keep doubling is the loop minimum.
            break
    lengths = state.groupBy("_label").agg(F.count(F.lit(1)).alias("_cycle_len"))
    return state.join(lengths, "_label").select("inv_mast_uid", "_cycle_len")


def successor_closure(edges: DataFrame, materialize) -> DataFrame:
    """Final successor of each item with an active edge, following chains and flagging loops.

    Walks that never end lead to a loop: their hops are the steps to the loop plus its length, which is where
    the first item repeats. All walks grow by doubling, so the rounds grow with the logarithm of the longest
    chain. ``materialize`` cuts the lineage of each round.
    """
    steps = materialize(active_next_step(edges))
    walks = _walks(steps, materialize)
    final = walks.filter("not _open").select(
        "inv_mast_uid", F.col("_end").alias("final_inv_mast_uid"), F.col("_hops").alias("hops"), F.lit(False).alias("in_cycle")
    )
    endless = materialize(steps.join(walks.filter("_open"), "inv_mast_uid", "left_semi"))
    cycles = _cycle_lengths(_cycle_items(endless, materialize), materialize)
    # Without the loops' own steps, the walks towards them end where they reach one.
    tails = _walks(endless.join(cycles, "inv_mast_uid", "left_anti"), materialize)
    entered = tails.join(cycles.withColumnRenamed("inv_mast_uid", "_end"), "_end")
    looped = cycles.select("inv_mast_uid", F.col("_cycle_len").alias("hops")).unionByName(
        entered.select("inv_mast_uid", (F.col("_hops") + F.col("_cycle_len")).alias("hops"))
    )
    looped = looped.select("*", F.lit(None).cast("bigint").alias("final_inv_mast_uid"), F.lit(True).alias("in_cycle"))
    return select_typed(final.unionByName(looped), CLOSURE_COLUMNS)
