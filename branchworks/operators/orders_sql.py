"""Reference SQL (DuckDB dialect) for the order desk queries.

Written independently of the DataFrame code over views named after the ERP
tables, at the jobs' default run time 2026-07-01 00:00.
"""

CANCEL_EXPIRED_QUOTES_SQL = """
SELECT order_no, customer_id, order_date, expiration_date, 'Y' AS cancel_flag,
       TIMESTAMP '2026-07-01 00:00:00' AS date_last_modified
FROM order_headers
WHERE quote_flag = 'Y' AND cancel_flag = 'N' AND expiration_date IS NOT NULL
  AND DATE '2026-07-01' >= CAST(expiration_date AS DATE) + 90
"""

_LIVE_LINES = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no, line_no) AS rn
               FROM order_lines WHERE delete_flag = 'N') WHERE rn = 1
"""

CUSTOMER_OPEN_ORDERS_SQL = f"""
WITH k AS (
  SELECT o.customer_id, a.name AS customer_name, l.order_no, l.line_no, o.order_date, o.po_no, o.job_name,
         o.will_call, l.inv_mast_uid, i.item_id, i.item_desc,
         (COALESCE(l.qty_ordered, 0) - COALESCE(l.qty_invoiced, 0) - COALESCE(l.qty_canceled, 0))::DECIMAL(21,9) AS open_qty,
         l.disposition, l.required_date
  FROM ({_LIVE_LINES}) l
  JOIN order_headers o ON o.order_no = l.order_no AND o.quote_flag = 'N' AND o.cancel_flag = 'N'
  LEFT JOIN address_book a ON a.id = o.customer_id
  LEFT JOIN item_master i ON i.inv_mast_uid = l.inv_mast_uid)
SELECT customer_id, customer_name,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_no, line_no) AS INTEGER) AS seq,
       order_no, line_no, order_date, po_no, job_name, will_call, inv_mast_uid, item_id, item_desc, open_qty,
       disposition, required_date
FROM k WHERE open_qty > 0
"""

CUSTOMER_PRICING_SQL = """
WITH r AS (
  SELECT id AS customer_id, pr.rule_id AS rule_id, pr.scope AS scope, pr.scope_key AS scope_key,
         pr.multiplier AS multiplier, pr.fixed_price AS fixed_price, pr.valid_from AS valid_from, pr.valid_to AS valid_to
  FROM (SELECT id, unnest(price_rules) AS pr FROM address_book WHERE kind = 'customer')),
v AS (SELECT * FROM r WHERE (valid_from IS NULL OR valid_from <= TIMESTAMP '2026-07-01 00:00:00')
                        AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-07-01 00:00:00')),
m AS (SELECT v.*, i.inv_mast_uid, i.item_id, i.list_price,
             CASE v.scope WHEN 'item' THEN 3 WHEN 'product_group' THEN 2 ELSE 1 END AS rk
      FROM v JOIN item_master i
        ON (v.scope = 'item' AND v.scope_key = CAST(i.inv_mast_uid AS VARCHAR))
        OR (v.scope = 'product_group' AND v.scope_key = i.product_group_id)
        OR (v.scope = 'supplier' AND v.scope_key = CAST(i.primary_supplier_id AS VARCHAR)))
SELECT customer_id, inv_mast_uid, item_id, list_price, rule_id, scope,
       CASE WHEN fixed_price IS NOT NULL THEN fixed_price ELSE (list_price * multiplier)::DECIMAL(19,9) END AS price
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, inv_mast_uid
                                   ORDER BY rk DESC, valid_from DESC NULLS LAST, rule_id DESC) AS rn FROM m)
WHERE rn = 1
"""

MANDATORY_ACCESSORIES_SQL = f"""
WITH l AS ({_LIVE_LINES}),
p AS (SELECT order_no, line_no AS parent_line_no, inv_mast_uid AS parent_item FROM l WHERE parent_line_no IS NULL),
a AS (SELECT inv_mast_uid AS parent_item, ac.accessory_uid AS accessory_uid, max(ac.qty) AS qty
      FROM (SELECT inv_mast_uid, unnest(accessories) AS ac FROM item_master)
      WHERE ac.mandatory_flag = 'Y' GROUP BY inv_mast_uid, ac.accessory_uid),
w AS (SELECT p.order_no, p.parent_line_no, a.accessory_uid AS inv_mast_uid, a.qty
      FROM p JOIN a ON a.parent_item = p.parent_item
      WHERE NOT EXISTS (SELECT 1 FROM l x WHERE x.order_no = p.order_no AND x.parent_line_no = p.parent_line_no
                        AND x.inv_mast_uid = a.accessory_uid)),
m AS (SELECT order_no, max(line_no) AS last_line FROM order_lines GROUP BY order_no)
SELECT w.order_no,
       CAST(m.last_line + row_number() OVER (PARTITION BY w.order_no ORDER BY w.parent_line_no, w.inv_mast_uid) AS INTEGER) AS line_no,
       w.parent_line_no, w.inv_mast_uid, w.qty::DECIMAL(38,9) AS qty
FROM w JOIN m ON m.order_no = w.order_no
"""

ORDER_PRICE_AUDIT_SQL = f"""
WITH l AS (
  SELECT l.*, o.customer_id, o.order_date, i.list_price, i.product_group_id, i.primary_supplier_id
  FROM ({_LIVE_LINES}) l JOIN order_headers o ON o.order_no = l.order_no AND o.quote_flag = 'N' AND o.cancel_flag = 'N'
  JOIN item_master i ON i.inv_mast_uid = l.inv_mast_uid),
r AS (SELECT id AS customer_id, unnest(price_rules) AS r FROM address_book WHERE kind = 'customer'),
m AS (
  SELECT l.*, r.r AS r, row_number() OVER (PARTITION BY l.order_no, l.line_no ORDER BY
           CASE r.r.scope WHEN 'item' THEN 1 WHEN 'product_group' THEN 2 ELSE 3 END,
           r.r.valid_from DESC NULLS LAST, r.r.rule_id DESC) AS best
  FROM l JOIN r ON r.customer_id = l.customer_id
   AND r.r.scope_key = CASE r.r.scope WHEN 'item' THEN CAST(l.inv_mast_uid AS VARCHAR) WHEN 'product_group' THEN l.product_group_id
                                      WHEN 'supplier' THEN CAST(l.primary_supplier_id AS VARCHAR) END
   AND (r.r.valid_from IS NULL OR r.r.valid_from <= l.order_date) AND (r.r.valid_to IS NULL OR r.r.valid_to > l.order_date)),
p AS (SELECT *, COALESCE(r.fixed_price, (list_price * r.multiplier)::DECIMAL(19,9)) AS agreed_price FROM m WHERE best = 1)
SELECT order_no, line_no, customer_id, inv_mast_uid, order_date, r.rule_id AS rule_id, unit_price, agreed_price,
       unit_price - agreed_price AS price_difference,
       ((unit_price - agreed_price)::DECIMAL(18,9) * (qty_ordered - COALESCE(qty_canceled, 0))::DECIMAL(18,9))::DECIMAL(38,2) AS amount_difference
FROM p
"""

OPEN_ORDER_SUPPLY_SQL = f"""
WITH d AS (
  SELECT k.order_no, k.line_no, k.customer_id, k.inv_mast_uid, l.source_location_id AS location_id, k.required_date, k.open_qty,
         (sum(k.open_qty) OVER (PARTITION BY k.inv_mast_uid, l.source_location_id
            ORDER BY k.required_date NULLS LAST, k.order_no, k.line_no))::DECIMAL(38,9) AS till
  FROM ({CUSTOMER_OPEN_ORDERS_SQL}) k JOIN ({_LIVE_LINES}) l USING (order_no, line_no)),
e AS (SELECT to_location_id AS location_id, unnest(shipments) AS s FROM transfer_lines WHERE delete_flag = 'N' AND complete_flag = 'N'),
a AS (SELECT inv_mast_uid, location_id, 0 AS rank, NULL::TIMESTAMP AS arrives, greatest(COALESCE(qty_on_hand, 0), 0) AS qty
      FROM item_locations
      UNION ALL SELECT s.inv_mast_uid, location_id, 1, s.planned_recpt_date, s.sku_qty_shipped FROM e
      WHERE s.shipment_recpt_date IS NULL AND s.sku_qty_shipped > 0),
b AS (SELECT *, (sum(qty) OVER (PARTITION BY inv_mast_uid, location_id ORDER BY rank, arrives NULLS LAST
                                ROWS UNBOUNDED PRECEDING))::DECIMAL(38,9) AS till FROM a),
-- What each line takes from each supply: the overlap of their running totals.
t AS (SELECT d.order_no, d.line_no, b.rank, b.arrives, least(d.till, b.till) - greatest(d.till - d.open_qty, b.till - b.qty) AS took
      FROM d JOIN b USING (inv_mast_uid, location_id)),
g AS (SELECT order_no, line_no, sum(took) FILTER (rank = 0) AS stock, sum(took) FILTER (rank = 1) AS transit,
             max(arrives) AS latest, bool_or(rank = 1 AND arrives IS NULL) AS undated
      FROM t WHERE took > 0 GROUP BY ALL)
SELECT order_no, line_no, customer_id, inv_mast_uid, location_id, required_date, open_qty, COALESCE(stock, 0) AS from_stock,
       COALESCE(transit, 0) AS from_transit, open_qty - COALESCE(stock, 0) - COALESCE(transit, 0) AS short_qty,
       CASE WHEN NOT undated THEN latest END AS expected_on
FROM d LEFT JOIN g USING (order_no, line_no)
"""

SHIPMENT_BILLING_GAPS_SQL = """
WITH s AS (SELECT order_no, oe_line_no AS line_no, sum(COALESCE(ship_quantity, 0)) AS shipped, max(ship_date) AS last_ship_date
           FROM pick_ticket_lines GROUP BY ALL),
l AS (SELECT DISTINCT order_no, line_no, inv_mast_uid, unit_price, qty_invoiced FROM order_lines),
d AS (SELECT *, shipped - COALESCE(qty_invoiced, 0) AS difference FROM s LEFT JOIN l USING (order_no, line_no))
SELECT order_no, line_no, customer_id, inv_mast_uid, shipped AS shipped_qty, COALESCE(qty_invoiced, 0) AS invoiced_qty,
       difference AS qty_difference, unit_price,
       round(difference::DECIMAL(19,9) * unit_price::DECIMAL(19,9), 2) AS amount_difference, last_ship_date
FROM d LEFT JOIN order_headers USING (order_no) WHERE difference <> 0
"""

ACCESSORY_SUGGESTIONS_SQL = """
WITH h AS (SELECT DISTINCT order_no, inv_mast_uid AS item FROM order_lines JOIN order_headers USING (order_no)
           WHERE delete_flag = 'N' AND quote_flag = 'N' AND cancel_flag = 'N'),
n AS (SELECT item, count(*) AS orders FROM h GROUP BY item),
p AS (SELECT a.item AS a, b.item AS b, count(*) AS together FROM h a JOIN h b USING (order_no) WHERE a.item <> b.item GROUP BY ALL),
t AS (SELECT count(DISTINCT order_no) AS total FROM h)
SELECT a AS inv_mast_uid, x.item_id, b AS accessory_uid, y.item_id AS accessory_item_id, na.orders AS item_orders,
       together AS together_orders, together / na.orders AS share, together / na.orders / (nb.orders / total) AS lift
FROM p JOIN n na ON na.item = a JOIN n nb ON nb.item = b CROSS JOIN t
LEFT JOIN item_master x ON x.inv_mast_uid = a LEFT JOIN item_master y ON y.inv_mast_uid = b
WHERE together >= 10 AND 5 * together >= na.orders AND together * total > na.orders * nb.orders
  AND NOT COALESCE(list_contains([k.accessory_uid FOR k IN x.accessories], b), false)
"""
