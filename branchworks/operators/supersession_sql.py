"""Reference SQL (DuckDB dialect) for the supersession queries.

Written independently of the DataFrame code over views named after the ERP
tables, with the default run time (2026-07-01 00:00) and actor
('auto_discontinue') and the location cut-off 90; the tests compare.
"""

AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"
ACTOR = "'auto_discontinue'"

EDGES = """
SELECT inv_mast_uid, e.sub_inv_mast_uid AS sub_inv_mast_uid, e.auto_discontinue AS auto_discontinue
FROM (SELECT inv_mast_uid, unnest(substitutes) AS e FROM item_master)
"""

LEDGER = """
SELECT inv_mast_uid, location_id, demand_period_uid, c.sub_inv_mast_uid AS sub_inv_mast_uid,
       c.usage_copied_to_supercede AS usage_copied_to_supercede,
       c.orders_copied_to_supercede AS orders_copied_to_supercede,
       c.hits_copied_to_supercede AS hits_copied_to_supercede,
       c.filtered_usage_copied_to_super AS filtered_usage_copied_to_super,
       c.date_created AS date_created, c.date_last_modified AS date_last_modified,
       c.created_by AS created_by, c.last_maintained_by AS last_maintained_by
FROM (SELECT inv_mast_uid, location_id, demand_period_uid, unnest(copied) AS c FROM period_usage)
"""

_CANDIDATES_FULL = f"""
SELECT u.location_id, u.demand_period_uid, e.auto_discontinue, u.inv_mast_uid, u.inv_period_usage_uid,
       e.sub_inv_mast_uid, t.inv_period_usage_uid AS target_usage_uid,
       t.inv_mast_uid IS NOT NULL AS target_exists,
       COALESCE(l.usage_copied_to_supercede, 0)::DECIMAL(19,9) AS ledger_usage,
       COALESCE(l.orders_copied_to_supercede, 0)::DECIMAL(19,0) AS ledger_orders,
       COALESCE(l.hits_copied_to_supercede, 0)::DECIMAL(19,0) AS ledger_hits,
       COALESCE(l.filtered_usage_copied_to_super, 0)::DECIMAL(19,9) AS ledger_filtered,
       (CASE WHEN e.auto_discontinue = 'N' THEN 0 ELSE COALESCE(u.inv_period_usage, 0) END
        - COALESCE(l.usage_copied_to_supercede, 0))::DECIMAL(19,9) AS delta_usage,
       (CASE WHEN e.auto_discontinue = 'N' THEN 0 ELSE COALESCE(u.number_of_orders, 0) END
        - COALESCE(l.orders_copied_to_supercede, 0))::DECIMAL(19,0) AS delta_orders,
       (CASE WHEN e.auto_discontinue = 'N' THEN 0 ELSE COALESCE(u.number_of_hits, 0) END
        - COALESCE(l.hits_copied_to_supercede, 0))::DECIMAL(19,0) AS delta_hits,
       (CASE WHEN e.auto_discontinue = 'N' THEN 0 ELSE COALESCE(u.filtered_usage, 0) END
        - COALESCE(l.filtered_usage_copied_to_super, 0))::DECIMAL(19,9) AS delta_filtered,
       u.year_for_period, u.period
FROM period_usage u
JOIN ({EDGES}) e ON e.inv_mast_uid = u.inv_mast_uid
LEFT JOIN ({LEDGER}) l ON l.inv_mast_uid = u.inv_mast_uid AND l.location_id = u.location_id
  AND l.demand_period_uid = u.demand_period_uid AND l.sub_inv_mast_uid = e.sub_inv_mast_uid
LEFT JOIN period_usage t ON t.inv_mast_uid = e.sub_inv_mast_uid AND t.location_id = u.location_id
  AND t.demand_period_uid = u.demand_period_uid
WHERE u.location_id < 90
  AND (e.auto_discontinue IN ('A', 'S', 'C')
       OR (e.auto_discontinue = 'N' AND (COALESCE(l.usage_copied_to_supercede, 0) <> 0
            OR COALESCE(l.orders_copied_to_supercede, 0) <> 0 OR COALESCE(l.hits_copied_to_supercede, 0) <> 0
            OR COALESCE(l.filtered_usage_copied_to_super, 0) <> 0)))
"""

SUPERSESSION_CANDIDATES_SQL = f"""
SELECT location_id, demand_period_uid, auto_discontinue, inv_mast_uid, inv_period_usage_uid, sub_inv_mast_uid,
       target_usage_uid, target_exists, ledger_usage, ledger_orders, ledger_hits, ledger_filtered,
       delta_usage, delta_orders, delta_hits, delta_filtered
FROM ({_CANDIDATES_FULL})
"""

USAGE_REVERSALS_SQL = f"""
SELECT inv_period_usage_uid, sub_inv_mast_uid, inv_mast_uid, location_id, demand_period_uid,
       delta_usage, delta_orders, delta_hits, delta_filtered
FROM ({_CANDIDATES_FULL}) WHERE auto_discontinue = 'N'
"""

USAGE_UPDATES_SQL = f"""
WITH s AS (
  SELECT sub_inv_mast_uid, location_id, demand_period_uid, sum(delta_usage) AS su, sum(delta_orders) AS so,
         sum(delta_hits) AS sh, sum(delta_filtered) AS sf
  FROM ({_CANDIDATES_FULL}) WHERE target_exists
  GROUP BY sub_inv_mast_uid, location_id, demand_period_uid)
SELECT u.inv_period_usage_uid, u.inv_mast_uid, u.location_id, u.demand_period_uid, u.year_for_period, u.period,
       (u.inv_period_usage + s.su)::DECIMAL(19,9) AS inv_period_usage,
       (u.inv_period_usage_this_location + s.su)::DECIMAL(19,9) AS inv_period_usage_this_location,
       (u.filtered_usage + s.sf)::DECIMAL(19,9) AS filtered_usage,
       (u.number_of_orders + s.so)::DECIMAL(19,0) AS number_of_orders,
       (u.number_of_hits + s.sh)::DECIMAL(19,0) AS number_of_hits,
       'Y' AS edited, u.date_created, {AS_OF} AS date_last_modified, {ACTOR} AS last_maintained_by
FROM period_usage u
JOIN s ON s.sub_inv_mast_uid = u.inv_mast_uid AND s.location_id = u.location_id
      AND s.demand_period_uid = u.demand_period_uid
WHERE s.su <> 0 OR s.so <> 0 OR s.sh <> 0 OR s.sf <> 0
"""

USAGE_INSERTS_SQL = f"""
WITH s AS (
  SELECT sub_inv_mast_uid, location_id, demand_period_uid, max(year_for_period) AS y, max(period) AS p,
         sum(delta_usage) AS su, sum(delta_orders) AS so, sum(delta_hits) AS sh, sum(delta_filtered) AS sf
  FROM ({_CANDIDATES_FULL}) WHERE NOT target_exists AND auto_discontinue IN ('A', 'S', 'C')
  GROUP BY sub_inv_mast_uid, location_id, demand_period_uid)
SELECT NULL::BIGINT AS inv_period_usage_uid, s.sub_inv_mast_uid AS inv_mast_uid, s.location_id,
       s.demand_period_uid, s.y AS year_for_period, s.p AS period,
       s.su::DECIMAL(19,9) AS inv_period_usage, s.su::DECIMAL(19,9) AS inv_period_usage_this_location,
       s.sf::DECIMAL(19,9) AS filtered_usage, s.so::DECIMAL(19,0) AS number_of_orders,
       s.sh::DECIMAL(19,0) AS number_of_hits, 'Y' AS edited, {AS_OF} AS date_created,
       {AS_OF} AS date_last_modified, {ACTOR} AS last_maintained_by
FROM s
WHERE (s.su <> 0 OR s.so <> 0 OR s.sh <> 0 OR s.sf <> 0)
  AND EXISTS (SELECT 1 FROM item_locations il WHERE il.inv_mast_uid = s.sub_inv_mast_uid
              AND il.location_id = s.location_id)
"""

USAGE_NEXT_STATE_SQL = f"""
WITH up AS ({USAGE_UPDATES_SQL})
SELECT u.inv_period_usage_uid, u.inv_mast_uid, u.location_id, u.demand_period_uid, u.year_for_period, u.period,
       u.inv_period_usage, u.inv_period_usage_this_location, u.filtered_usage, u.number_of_orders,
       u.number_of_hits, u.edited, u.date_created, u.date_last_modified, u.last_maintained_by
FROM period_usage u
WHERE NOT EXISTS (SELECT 1 FROM up WHERE up.inv_mast_uid = u.inv_mast_uid AND up.location_id = u.location_id
                  AND up.demand_period_uid = u.demand_period_uid)
UNION ALL SELECT * FROM up
UNION ALL SELECT * FROM ({USAGE_INSERTS_SQL})
"""

COPY_LEDGER_UPSERT_SQL = f"""
WITH c AS ({_CANDIDATES_FULL}), ins AS ({USAGE_INSERTS_SQL}),
a AS (
  SELECT inv_mast_uid, location_id, demand_period_uid, sub_inv_mast_uid,
         (ledger_usage + delta_usage)::DECIMAL(19,9) AS nu, (ledger_orders + delta_orders)::DECIMAL(19,0) AS no_,
         (ledger_hits + delta_hits)::DECIMAL(19,0) AS nh, (ledger_filtered + delta_filtered)::DECIMAL(19,9) AS nf
  FROM c
  WHERE target_exists OR EXISTS (SELECT 1 FROM ins WHERE ins.inv_mast_uid = c.sub_inv_mast_uid
                                 AND ins.location_id = c.location_id AND ins.demand_period_uid = c.demand_period_uid)),
l AS ({LEDGER})
SELECT COALESCE(l.inv_mast_uid, a.inv_mast_uid) AS inv_mast_uid, COALESCE(l.location_id, a.location_id) AS location_id,
       COALESCE(l.demand_period_uid, a.demand_period_uid) AS demand_period_uid,
       COALESCE(l.sub_inv_mast_uid, a.sub_inv_mast_uid) AS sub_inv_mast_uid,
       CASE WHEN a.inv_mast_uid IS NOT NULL THEN a.nu ELSE l.usage_copied_to_supercede END AS usage_copied_to_supercede,
       CASE WHEN a.inv_mast_uid IS NOT NULL THEN a.no_ ELSE l.orders_copied_to_supercede END AS orders_copied_to_supercede,
       CASE WHEN a.inv_mast_uid IS NOT NULL THEN a.nh ELSE l.hits_copied_to_supercede END AS hits_copied_to_supercede,
       CASE WHEN a.inv_mast_uid IS NOT NULL THEN a.nf ELSE l.filtered_usage_copied_to_super END AS filtered_usage_copied_to_super,
       CASE WHEN l.inv_mast_uid IS NULL THEN {AS_OF} ELSE l.date_created END AS date_created,
       CASE WHEN l.inv_mast_uid IS NULL THEN {AS_OF} ELSE l.date_last_modified END AS date_last_modified,
       CASE WHEN l.inv_mast_uid IS NULL THEN {ACTOR} ELSE l.created_by END AS created_by,
       CASE WHEN l.inv_mast_uid IS NULL THEN {ACTOR} ELSE l.last_maintained_by END AS last_maintained_by
FROM l FULL OUTER JOIN a ON a.inv_mast_uid = l.inv_mast_uid AND a.location_id = l.location_id
  AND a.demand_period_uid = l.demand_period_uid AND a.sub_inv_mast_uid = l.sub_inv_mast_uid
"""

_IL_COLUMNS = """inv_mast_uid, location_id, product_group_id, qty_on_hand, qty_backordered, qty_allocated,
       qty_in_process, qty_in_transit"""
_RETIRED = """'Y' AS discontinued, 'N' AS stockable, sellable, 'Min/Max' AS replenishment_method,
       'N' AS drp_item_flag, 0::DECIMAL(19,9) AS inv_min, 0::DECIMAL(19,9) AS inv_max,
       NULL::VARCHAR AS purchase_class, NULL::VARCHAR AS putaway_rank, date_last_modified"""
_RELEASED = """discontinued, stockable, 'Y' AS sellable, replenishment_method, drp_item_flag, inv_min, inv_max,
       purchase_class, putaway_rank, date_last_modified"""

_RETIRE_AT_LOCATION_KEYS = f"""
SELECT il.inv_mast_uid, il.location_id FROM item_locations il
WHERE il.discontinued = 'N' AND il.qty_on_hand = 0 AND il.qty_backordered = 0 AND il.qty_allocated = 0
  AND il.qty_in_process = 0 AND il.qty_in_transit = 0
  AND EXISTS (SELECT 1 FROM ({_CANDIDATES_FULL}) c WHERE c.auto_discontinue = 'S'
              AND c.inv_mast_uid = il.inv_mast_uid AND c.location_id = il.location_id)
"""

_RELEASE_AT_LOCATION_KEYS = f"""
SELECT il.inv_mast_uid, il.location_id FROM item_locations il
WHERE il.sellable = 'N'
  AND EXISTS (SELECT 1 FROM ({_CANDIDATES_FULL}) c JOIN item_locations x
                ON x.inv_mast_uid = c.inv_mast_uid AND x.location_id = c.location_id AND x.qty_on_hand = 0
              WHERE c.auto_discontinue = 'S' AND c.sub_inv_mast_uid = il.inv_mast_uid
                AND c.location_id = il.location_id)
"""

NETWORK_STOCKOUTS_SQL = f"""
SELECT inv_mast_uid, sum(qty_on_hand)::DECIMAL(29,9) AS qty_on_hand,
       sum(qty_backordered)::DECIMAL(29,9) AS qty_backordered, sum(qty_allocated)::DECIMAL(29,9) AS qty_allocated,
       sum(qty_in_process)::DECIMAL(29,9) AS qty_in_process, sum(qty_in_transit)::DECIMAL(29,9) AS qty_in_transit
FROM item_locations
WHERE location_id < 90 AND inv_mast_uid IN (SELECT inv_mast_uid FROM ({_CANDIDATES_FULL}))
GROUP BY inv_mast_uid
HAVING sum(qty_on_hand) = 0 AND sum(qty_backordered) = 0 AND sum(qty_allocated) = 0
   AND sum(qty_in_process) = 0 AND sum(qty_in_transit) = 0
"""

_RETIRE_EVERYWHERE_KEYS = f"""
SELECT inv_mast_uid, location_id FROM item_locations
WHERE discontinued = 'N'
  AND inv_mast_uid IN (SELECT inv_mast_uid FROM ({_CANDIDATES_FULL}) WHERE auto_discontinue = 'A')
  AND inv_mast_uid IN (SELECT inv_mast_uid FROM ({NETWORK_STOCKOUTS_SQL}))
"""

_RELEASE_EVERYWHERE_KEYS = f"""
SELECT inv_mast_uid, location_id FROM item_locations
WHERE sellable IS DISTINCT FROM 'Y'
  AND inv_mast_uid IN (SELECT sub_inv_mast_uid FROM ({_CANDIDATES_FULL}) WHERE auto_discontinue = 'A'
                       AND inv_mast_uid IN (SELECT inv_mast_uid FROM ({NETWORK_STOCKOUTS_SQL})))
"""


def _apply(keys: str, values: str) -> str:
    return f"""
SELECT {_IL_COLUMNS}, {values} FROM item_locations
WHERE (inv_mast_uid, location_id) IN (SELECT (inv_mast_uid, location_id) FROM ({keys}))
"""


DISCONTINUE_AT_LOCATION_SQL = _apply(_RETIRE_AT_LOCATION_KEYS, _RETIRED)
RELEASE_SUCCESSOR_AT_LOCATION_SQL = _apply(_RELEASE_AT_LOCATION_KEYS, _RELEASED)
DISCONTINUE_EVERYWHERE_SQL = _apply(_RETIRE_EVERYWHERE_KEYS, _RETIRED)
RELEASE_SUCCESSOR_EVERYWHERE_SQL = _apply(_RELEASE_EVERYWHERE_KEYS, _RELEASED)

_FLAGS = f"""
SELECT il.*,
       (il.inv_mast_uid, il.location_id) IN (SELECT (inv_mast_uid, location_id) FROM ({_RETIRE_AT_LOCATION_KEYS})
                                             UNION ALL SELECT (inv_mast_uid, location_id) FROM ({_RETIRE_EVERYWHERE_KEYS})) AS r,
       (il.inv_mast_uid, il.location_id) IN (SELECT (inv_mast_uid, location_id) FROM ({_RELEASE_AT_LOCATION_KEYS})
                                             UNION ALL SELECT (inv_mast_uid, location_id) FROM ({_RELEASE_EVERYWHERE_KEYS})) AS s
FROM item_locations il
"""

ITEM_LOCATION_NEXT_STATE_SQL = f"""
SELECT {_IL_COLUMNS},
       CASE WHEN r THEN 'Y' ELSE discontinued END AS discontinued,
       CASE WHEN r THEN 'N' ELSE stockable END AS stockable,
       CASE WHEN s THEN 'Y' ELSE sellable END AS sellable,
       CASE WHEN r THEN 'Min/Max' ELSE replenishment_method END AS replenishment_method,
       CASE WHEN r THEN 'N' ELSE drp_item_flag END AS drp_item_flag,
       CASE WHEN r THEN 0::DECIMAL(19,9) ELSE inv_min END AS inv_min,
       CASE WHEN r THEN 0::DECIMAL(19,9) ELSE inv_max END AS inv_max,
       CASE WHEN r THEN NULL ELSE purchase_class END AS purchase_class,
       CASE WHEN r THEN NULL ELSE putaway_rank END AS putaway_rank,
       date_last_modified
FROM ({_FLAGS})
"""

SUPERSESSION_PREVIEW_SQL = f"""
WITH l AS ({LEDGER}), n AS ({COPY_LEDGER_UPSERT_SQL}),
changed AS (
  SELECT n.* FROM n LEFT JOIN l ON l.inv_mast_uid = n.inv_mast_uid AND l.location_id = n.location_id
    AND l.demand_period_uid = n.demand_period_uid AND l.sub_inv_mast_uid = n.sub_inv_mast_uid
  WHERE l.inv_mast_uid IS NULL
     OR n.usage_copied_to_supercede IS DISTINCT FROM l.usage_copied_to_supercede
     OR n.orders_copied_to_supercede IS DISTINCT FROM l.orders_copied_to_supercede
     OR n.hits_copied_to_supercede IS DISTINCT FROM l.hits_copied_to_supercede
     OR n.filtered_usage_copied_to_super IS DISTINCT FROM l.filtered_usage_copied_to_super),
p AS (
  SELECT 'usage_update' AS action, inv_mast_uid, location_id, demand_period_uid, year_for_period, period,
         NULL::BIGINT AS sub_inv_mast_uid, inv_period_usage AS usage, number_of_orders AS orders,
         number_of_hits AS hits, filtered_usage AS filtered
  FROM ({USAGE_UPDATES_SQL})
  UNION ALL
  SELECT 'usage_insert', inv_mast_uid, location_id, demand_period_uid, year_for_period, period, NULL,
         inv_period_usage, number_of_orders, number_of_hits, filtered_usage
  FROM ({USAGE_INSERTS_SQL})
  UNION ALL
  SELECT 'ledger', c.inv_mast_uid, c.location_id, c.demand_period_uid, u.year_for_period, u.period,
         c.sub_inv_mast_uid, c.usage_copied_to_supercede, c.orders_copied_to_supercede,
         c.hits_copied_to_supercede, c.filtered_usage_copied_to_super
  FROM changed c LEFT JOIN period_usage u ON u.inv_mast_uid = c.inv_mast_uid
   AND u.location_id = c.location_id AND u.demand_period_uid = c.demand_period_uid
  UNION ALL
  SELECT 'retire', inv_mast_uid, location_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ({_FLAGS}) WHERE r
  UNION ALL
  SELECT 'release', inv_mast_uid, location_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ({_FLAGS}) WHERE s)
SELECT p.action, p.inv_mast_uid, i.item_id, p.location_id, p.demand_period_uid, p.year_for_period, p.period,
       p.sub_inv_mast_uid, p.usage::DECIMAL(19,9) AS usage, p.orders::DECIMAL(19,0) AS orders,
       p.hits::DECIMAL(19,0) AS hits, p.filtered::DECIMAL(19,9) AS filtered
FROM p LEFT JOIN item_master i ON i.inv_mast_uid = p.inv_mast_uid
"""

ORPHAN_COPY_LEDGER_ENTRIES_SQL = f"""
SELECT l.inv_mast_uid, l.location_id, l.demand_period_uid, l.sub_inv_mast_uid, l.usage_copied_to_supercede,
       l.orders_copied_to_supercede, l.hits_copied_to_supercede, l.filtered_usage_copied_to_super,
       CASE WHEN p.valid IS NULL THEN 'no_edge' ELSE 'mode_cleared' END AS edge_state
FROM ({LEDGER}) l
LEFT JOIN (SELECT inv_mast_uid, sub_inv_mast_uid,
                  bool_or(COALESCE(auto_discontinue IN ('A', 'S', 'C', 'N'), false)) AS valid
           FROM ({EDGES}) GROUP BY inv_mast_uid, sub_inv_mast_uid) p
  ON p.inv_mast_uid = l.inv_mast_uid AND p.sub_inv_mast_uid = l.sub_inv_mast_uid
WHERE (COALESCE(l.usage_copied_to_supercede, 0) <> 0 OR COALESCE(l.orders_copied_to_supercede, 0) <> 0
       OR COALESCE(l.hits_copied_to_supercede, 0) <> 0 OR COALESCE(l.filtered_usage_copied_to_super, 0) <> 0)
  AND (p.valid IS NULL OR NOT p.valid)
"""

SUPERSESSION_SUCCESSOR_CLOSURE_SQL = f"""
WITH RECURSIVE nxt AS (
  SELECT inv_mast_uid, min(sub_inv_mast_uid) AS nx FROM ({EDGES})
  WHERE auto_discontinue IN ('A', 'S', 'C') GROUP BY inv_mast_uid),
walk(start, cur, hops, seen) AS (
  SELECT inv_mast_uid, nx, 1, [inv_mast_uid] FROM nxt
  UNION ALL
  SELECT w.start, n.nx, w.hops + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN nxt n ON n.inv_mast_uid = w.cur
  WHERE NOT list_contains(w.seen, w.cur))
SELECT start AS inv_mast_uid, CASE WHEN list_contains(seen, cur) THEN NULL ELSE cur END AS final_inv_mast_uid,
       hops::INTEGER AS hops, list_contains(seen, cur) AS in_cycle
FROM walk w
WHERE list_contains(seen, cur) OR NOT EXISTS (SELECT 1 FROM nxt WHERE nxt.inv_mast_uid = w.cur)
"""

SUPERSESSION_AUDIT_SQL = f"""
WITH fed AS (
  SELECT sub_inv_mast_uid AS inv_mast_uid, location_id, demand_period_uid, sum(delta_usage) AS delta_usage,
         sum(delta_orders) AS delta_orders,
         list_sort(list_distinct(list(inv_mast_uid))) AS srcs
  FROM ({_CANDIDATES_FULL})
  WHERE (delta_usage <> 0 OR delta_orders <> 0 OR delta_hits <> 0 OR delta_filtered <> 0)
    AND (target_exists OR auto_discontinue <> 'N')
  GROUP BY sub_inv_mast_uid, location_id, demand_period_uid),
ch AS (
  SELECT inv_mast_uid, location_id, demand_period_uid, year_for_period, period, inv_period_usage, number_of_orders,
         'update' AS action FROM ({USAGE_UPDATES_SQL})
  UNION ALL
  SELECT inv_mast_uid, location_id, demand_period_uid, year_for_period, period, inv_period_usage, number_of_orders,
         'insert' FROM ({USAGE_INSERTS_SQL}))
SELECT ch.inv_mast_uid, ch.location_id, ch.demand_period_uid, ch.year_for_period, ch.period, ch.action,
       CASE WHEN ch.action = 'update' THEN u.inv_period_usage END AS usage_before,
       ch.inv_period_usage AS usage_after, fed.delta_usage::DECIMAL(29,9) AS delta_usage,
       CASE WHEN ch.action = 'update' THEN u.number_of_orders END AS orders_before,
       ch.number_of_orders AS orders_after, fed.delta_orders::DECIMAL(29,0) AS delta_orders,
       array_to_string(list_transform(fed.srcs, lambda x: CAST(x AS VARCHAR)), ', ') AS source_items,
       len(fed.srcs)::BIGINT AS source_count
FROM ch
JOIN fed ON fed.inv_mast_uid = ch.inv_mast_uid AND fed.location_id = ch.location_id
        AND fed.demand_period_uid = ch.demand_period_uid
LEFT JOIN period_usage u ON u.inv_mast_uid = ch.inv_mast_uid AND u.location_id = ch.location_id
        AND u.demand_period_uid = ch.demand_period_uid
"""
