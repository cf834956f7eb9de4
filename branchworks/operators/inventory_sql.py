"""Reference SQL (DuckDB dialect) for the inventory queries.

Written independently of the DataFrame code over views named after the ERP
tables, at the jobs' default run time 2026-07-01 00:00.
"""

from branchworks.operators.supersession_sql import USAGE_NEXT_STATE_SQL

SUPPLIER_DETAIL_SQL = """
SELECT inv_mast_uid, s.supplier_id AS supplier_id, s.cost AS cost, s.list_price AS list_price,
       s.future_cost AS future_cost, s.future_list_price AS future_list_price,
       s.effective_date AS effective_date, s.date_last_modified AS date_last_modified
FROM (SELECT inv_mast_uid, unnest(suppliers) AS s FROM item_master)
"""

_DUE = """effective_date IS NOT NULL AND effective_date <= TIMESTAMP '2026-07-01 00:00:00'
          AND (future_cost IS NOT NULL OR future_list_price IS NOT NULL)"""

APPLY_FUTURE_COSTS_SQL = f"""
SELECT inv_mast_uid, supplier_id,
       CASE WHEN {_DUE} THEN COALESCE(future_cost, cost) ELSE cost END AS cost,
       CASE WHEN {_DUE} THEN COALESCE(future_list_price, list_price) ELSE list_price END AS list_price,
       CASE WHEN {_DUE} THEN NULL ELSE future_cost END AS future_cost,
       CASE WHEN {_DUE} THEN NULL ELSE future_list_price END AS future_list_price,
       CASE WHEN {_DUE} THEN NULL ELSE effective_date END AS effective_date,
       CASE WHEN {_DUE} THEN TIMESTAMP '2026-07-01 00:00:00' ELSE date_last_modified END AS date_last_modified
FROM ({SUPPLIER_DETAIL_SQL})
"""

FUTURE_COST_CHANGES_SQL = f"""
SELECT inv_mast_uid, supplier_id, effective_date, cost AS old_cost, COALESCE(future_cost, cost) AS new_cost,
       (COALESCE(future_cost, cost) - cost)::DECIMAL(20,9) AS cost_change,
       list_price AS old_list_price, COALESCE(future_list_price, list_price) AS new_list_price,
       (COALESCE(future_list_price, list_price) - list_price)::DECIMAL(20,9) AS list_price_change
FROM ({SUPPLIER_DETAIL_SQL}) WHERE {_DUE}
"""

FUTURE_COST_UPDATE_SQL = FUTURE_COST_CHANGES_SQL

_SIGNED = """
SELECT inv_mast_uid, location_id, upper(trim(bin)) AS bin, bin_record_id, document_type, document_no, line_no,
       in_out, date_created,
       CASE WHEN in_out = 'I' THEN (quantity * unit_size)::DECIMAL(38,9)
            WHEN in_out = 'O' THEN -((quantity * unit_size)::DECIMAL(38,9)) END AS signed_qty
FROM (SELECT DISTINCT * FROM doc_line_bins)
"""

BIN_AUDIT_SQL = f"""
SELECT *, sum(COALESCE(signed_qty, 0)) OVER (
            PARTITION BY inv_mast_uid, location_id, bin ORDER BY date_created, bin_record_id
            ROWS UNBOUNDED PRECEDING)::DECIMAL(38,9) AS running_balance
FROM ({_SIGNED})
"""

BIN_BALANCES_SQL = f"""
SELECT inv_mast_uid, location_id, bin, sum(COALESCE(signed_qty, 0))::DECIMAL(38,9) AS balance,
       COALESCE(sum(signed_qty) FILTER (WHERE signed_qty > 0), 0)::DECIMAL(38,9) AS in_qty,
       COALESCE(-sum(signed_qty) FILTER (WHERE signed_qty < 0), 0)::DECIMAL(38,9) AS out_qty,
       count(*) AS record_count, max(date_created) AS last_movement
FROM ({_SIGNED}) GROUP BY inv_mast_uid, location_id, bin
"""

SERIAL_HISTORY_SQL = """
WITH e AS (
  SELECT trim(s) AS serial, 'ORDER' AS document_type, order_no AS document_no, line_no,
         date_created AS occurred_at, source_location_id AS location_id
  FROM (SELECT *, unnest(serials) AS s FROM order_lines)
  UNION ALL
  SELECT trim(p.serial_number), 'TRANSFER', transfer_no, line_no, ship_date, from_location_id
  FROM (SELECT transfer_no, line_no, from_location_id, sh.ship_date AS ship_date, unnest(sh.pallets) AS p
        FROM (SELECT transfer_no, line_no, from_location_id, unnest(shipments) AS sh FROM transfer_lines))),
d AS (SELECT serial, document_type, document_no, line_no, occurred_at, location_id
      FROM (SELECT *, row_number() OVER (PARTITION BY serial, document_type, document_no, line_no
                                         ORDER BY occurred_at NULLS LAST, location_id NULLS FIRST) AS rn
            FROM e WHERE serial IS NOT NULL AND length(serial) > 0)
      WHERE rn = 1)
SELECT serial, CAST(row_number() OVER w AS INTEGER) AS step, document_type, document_no, line_no, occurred_at,
       location_id, lag(document_type) OVER w AS previous_document_type,
       lag(document_no) OVER w AS previous_document_no
FROM d
WINDOW w AS (PARTITION BY serial ORDER BY occurred_at NULLS LAST, document_type, document_no, line_no)
"""

LOST_BIN_MOVES_SQL = """
WITH m AS (SELECT *, COALESCE((quantity * unit_size)::DECIMAL(38,9), 0) AS q, upper(trim(bin)) AS b
           FROM (SELECT DISTINCT * FROM doc_line_bins WHERE document_type = 'BT')),
t AS (SELECT document_no, inv_mast_uid, location_id,
             COALESCE(sum(q) FILTER (in_out = 'O'), 0)::DECIMAL(38,9) AS out_qty,
             COALESCE(sum(q) FILTER (in_out = 'I'), 0)::DECIMAL(38,9) AS in_qty,
             COALESCE(list_sort(list(DISTINCT b) FILTER (in_out = 'O' AND b IS NOT NULL)), []) AS from_bins,
             COALESCE(list_sort(list(DISTINCT b) FILTER (in_out = 'I' AND b IS NOT NULL)), []) AS to_bins,
             min(date_created) AS moved_at, list_sort(list(DISTINCT created_by)) AS moved_by
      FROM m GROUP BY ALL)
SELECT document_no, inv_mast_uid, location_id, out_qty, in_qty, out_qty - in_qty AS missing_qty, from_bins, to_bins,
       moved_at, moved_by
FROM t WHERE out_qty <> in_qty
"""

ITEM_DELETE_BLOCKERS_SQL = """
WITH l AS (
  SELECT l.inv_mast_uid, o.quote_flag = 'Y' AS quote,
         o.quote_flag = 'Y' AND o.cancel_flag IS NOT DISTINCT FROM 'N' AND o.expiration_date IS NOT NULL
           AND DATE '2026-07-01' >= CAST(o.expiration_date AS DATE) + 90 AS expired
  FROM (SELECT DISTINCT order_no, line_no, inv_mast_uid FROM order_lines WHERE delete_flag IS DISTINCT FROM 'Y') l
  JOIN order_headers o ON o.order_no = l.order_no AND o.completed IS DISTINCT FROM 'Y' AND o.cancel_flag IS DISTINCT FROM 'Y'),
c AS (
  SELECT inv_mast_uid, item_id,
         (SELECT count(*) FROM l WHERE l.inv_mast_uid = i.inv_mast_uid AND NOT quote) AS open_order_lines,
         (SELECT count(*) FROM l WHERE l.inv_mast_uid = i.inv_mast_uid AND quote) AS open_quote_lines,
         (SELECT count(*) FROM l WHERE l.inv_mast_uid = i.inv_mast_uid AND expired) AS expired_quote_lines,
         (SELECT count(*) FROM transfer_lines t WHERE t.inv_mast_uid = i.inv_mast_uid
            AND t.delete_flag IS DISTINCT FROM 'Y' AND t.complete_flag IS DISTINCT FROM 'Y') AS open_transfer_lines,
         (SELECT count(*) FROM item_locations s WHERE s.inv_mast_uid = i.inv_mast_uid
            AND (s.qty_on_hand <> 0 OR s.qty_backordered <> 0 OR s.qty_allocated <> 0 OR s.qty_in_process <> 0
                 OR s.qty_in_transit <> 0)) AS stocked_locations
  FROM item_master i)
SELECT *, open_order_lines = 0 AND open_quote_lines = 0 AND open_transfer_lines = 0 AND stocked_locations = 0 AS deletable,
       open_order_lines = 0 AND open_quote_lines = expired_quote_lines AND open_transfer_lines = 0
         AND stocked_locations = 0 AS deletable_after_cleanup
FROM c
"""

MIN_MAX_REVIEW_SQL = f"""
WITH u AS (SELECT inv_mast_uid, location_id, sum(inv_period_usage) AS demand FROM ({USAGE_NEXT_STATE_SQL})
           WHERE (year_for_period = 2025 AND period >= 7) OR (year_for_period = 2026 AND period <= 6) GROUP BY ALL),
x AS (SELECT DISTINCT inv_mast_uid FROM (SELECT inv_mast_uid, unnest(substitutes) AS s FROM item_master)
      WHERE s.auto_discontinue IN ('A', 'S')),
r AS (
  SELECT l.inv_mast_uid, l.location_id, i.item_id, l.inv_min, l.inv_max, t.lead_time_days,
         (CASE WHEN x.inv_mast_uid IS NULL THEN COALESCE(u.demand, 0) ELSE 0 END)::DECIMAL(29,9) AS recent_demand
  FROM item_locations l LEFT JOIN item_master i USING (inv_mast_uid) LEFT JOIN x USING (inv_mast_uid)
  LEFT JOIN u USING (inv_mast_uid, location_id) LEFT JOIN item_lead_times t USING (inv_mast_uid, location_id)
  WHERE l.location_id < 90 AND l.discontinued IS DISTINCT FROM 'Y' AND lower(trim(l.replenishment_method)) = 'min/max'),
-- Billionths as whole numbers, so that halves round exactly.
w AS (SELECT *, (recent_demand * 1000000000)::HUGEINT AS n FROM r),
q AS (SELECT *, (sign(n) * ((2 * abs(n) + 12) // 24))::DECIMAL(28,0) * 0.000000001 AS monthly_demand,
             (sign(n) * ((2 * abs(n) * lead_time_days + 365) // 730))::DECIMAL(28,0) * 0.000000001 AS lead_time_demand FROM w)
SELECT inv_mast_uid, location_id, item_id, inv_min, inv_max, lead_time_days, recent_demand, monthly_demand, lead_time_demand,
       COALESCE(inv_min, 0) < lead_time_demand AS min_too_low,
       COALESCE(inv_max, 0) > 0 AND COALESCE(inv_max, 0) > recent_demand AS max_too_high,
       COALESCE(inv_max, 0) < COALESCE(inv_min, 0) AS max_below_min
FROM q
"""

DEAD_STOCK_REVIEW_SQL = """
WITH demand AS (
    SELECT inv_mast_uid, location_id, max(make_date(year_for_period, period, 1)) AS last_demand_month
    FROM period_usage WHERE inv_period_usage > 0 GROUP BY ALL
), costs AS (
    SELECT inv_mast_uid, min(s.cost) AS unit_cost
    FROM (SELECT inv_mast_uid, primary_supplier_id, unnest(suppliers) AS s FROM item_master)
    WHERE s.supplier_id = primary_supplier_id GROUP BY ALL
)
SELECT l.inv_mast_uid, l.location_id, i.item_id, i.primary_supplier_id AS supplier_id, l.qty_on_hand, l.qty_allocated,
       c.unit_cost, round(l.qty_on_hand::DECIMAL(19,9) * c.unit_cost::DECIMAL(19,9), 2) AS stock_value, d.last_demand_month
FROM item_locations l
LEFT JOIN item_master i USING (inv_mast_uid)
LEFT JOIN costs c USING (inv_mast_uid)
LEFT JOIN demand d ON d.inv_mast_uid = l.inv_mast_uid AND d.location_id = l.location_id
WHERE l.qty_on_hand > 0
  AND (d.last_demand_month IS NULL OR d.last_demand_month < DATE '2025-07-01')
  AND (i.date_created IS NULL OR i.date_created < TIMESTAMP '2025-07-01')
"""

BRANCH_REBALANCING_SQL = """
WITH t AS (SELECT inv_mast_uid, to_location_id AS location_id,
                  sum(greatest(COALESCE(qty_to_transfer, 0) - COALESCE(list_sum([s.sku_qty_received FOR s IN shipments]), 0), 0)) AS incoming
           FROM transfer_lines WHERE delete_flag = 'N' AND complete_flag = 'N' GROUP BY ALL),
b AS (SELECT *, COALESCE(qty_on_hand, 0) - COALESCE(qty_allocated, 0) - COALESCE(qty_backordered, 0) AS free
      FROM item_locations LEFT JOIN t USING (inv_mast_uid, location_id)
      WHERE location_id < 90 AND inv_min IS NOT NULL AND inv_max IS NOT NULL AND lower(trim(replenishment_method)) = 'min/max'),
g AS (SELECT inv_mast_uid, location_id, free - inv_max AS qty FROM b WHERE free > inv_max),
n AS (SELECT inv_mast_uid, location_id, inv_max - free - COALESCE(incoming, 0) AS qty FROM b
      WHERE free + COALESCE(incoming, 0) < inv_min AND inv_max > free + COALESCE(incoming, 0)
        AND discontinued IS DISTINCT FROM 'Y' AND stockable IS DISTINCT FROM 'N'),
gs AS (SELECT *, sum(qty) OVER (PARTITION BY inv_mast_uid ORDER BY qty DESC, location_id) AS till FROM g),
ns AS (SELECT *, sum(qty) OVER (PARTITION BY inv_mast_uid ORDER BY qty DESC, location_id) AS till FROM n)
SELECT inv_mast_uid, item_id, gs.location_id AS from_location_id, ns.location_id AS to_location_id,
       least(gs.till, ns.till) - greatest(gs.till - gs.qty, ns.till - ns.qty) AS transfer_qty
FROM gs JOIN ns USING (inv_mast_uid) LEFT JOIN item_master USING (inv_mast_uid)
WHERE least(gs.till, ns.till) > greatest(gs.till - gs.qty, ns.till - ns.qty)
"""
