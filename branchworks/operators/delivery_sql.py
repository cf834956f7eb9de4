"""Reference SQL (DuckDB dialect) for the delivery manifest queries.

Each constant states, independently of the DataFrame code, what one query
returns, over views named after the ERP tables. The tests run both and
compare the results.
"""

# Newest PT bin record per ticket line; picked quantity rounded half up
# (away from zero) to 9 places with exact integer arithmetic.
LATEST_BIN_PICK_SQL = """
SELECT pick_ticket_no, line_number, bin_record_id,
       CASE WHEN quantity IS NULL OR unit_size IS NULL OR unit_size = 0 THEN NULL
            ELSE CAST(sign(n * d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0))
                 * CAST(0.000000001 AS DECIMAL(10,9))
       END::DECIMAL(19,9) AS picked_qty
FROM (
  SELECT document_no AS pick_ticket_no, line_no AS line_number, bin_record_id, quantity, unit_size,
         CAST(quantity * 1000000000 AS HUGEINT) * 1000000000 AS n,
         CAST(unit_size * 1000000000 AS HUGEINT) AS d,
         row_number() OVER (PARTITION BY document_no, line_no
                            ORDER BY date_created DESC, bin_record_id DESC) AS rn
  FROM doc_line_bins WHERE document_type = 'PT'
) WHERE rn = 1
"""

ORDER_LINE_SERIALS_SQL = """
SELECT order_no, line_no, string_agg(s, ', ' ORDER BY s) AS serial_list
FROM (SELECT DISTINCT order_no, line_no, s
      FROM (SELECT order_no, line_no, unnest(serials) AS s FROM order_lines))
WHERE s IS NOT NULL
GROUP BY order_no, line_no
"""

DELIVERY_DETAIL_SQL = f"""
SELECT p.delivery_uid, p.delivery_no, p.stop_uid, p.delivery_order, p.pick_ticket_no,
       p.location_id, p.order_no, p.inv_mast_uid,
       CASE WHEN p.ship_quantity IS NULL THEN NULL
            WHEN p.ship_quantity <> 0 THEN p.ship_quantity
            ELSE COALESCE(b.picked_qty, p.qty_to_pick, 0) END::DECIMAL(19,9) AS ship_quantity,
       p.line_number, p.oe_line_no, i.item_id, i.item_desc, i.net_weight AS weight,
       s.serial_list, o.po_no, o.job_name,
       o.contact IS NOT NULL AS has_contact,
       o.contact.first_name || ' ' || o.contact.last_name AS ship2_contact,
       o.ship2_name, o.ship2_add1, o.ship2_add2, o.ship2_city, o.ship2_state,
       o.ship2_zip AS ship2_postal_code, o.ship_to_phone AS ship2_phone,
       p.driver_id, p.driver IS NOT NULL AS has_driver,
       p.driver.first_name || ' ' || p.driver.last_name AS driver_name,
       p.route_name, p.vehicle_id
FROM pick_ticket_lines p
JOIN order_headers o ON o.order_no = p.order_no
JOIN item_master i ON i.inv_mast_uid = p.inv_mast_uid
LEFT JOIN ({LATEST_BIN_PICK_SQL}) b ON b.pick_ticket_no = p.pick_ticket_no AND b.line_number = p.line_number
LEFT JOIN ({ORDER_LINE_SERIALS_SQL}) s ON s.order_no = p.order_no AND s.line_no = p.oe_line_no
WHERE p.delivery_uid IS NOT NULL
"""

DELIVERY_LINES_SQL = f"""
SELECT delivery_uid, delivery_no, stop_uid, delivery_order, pick_ticket_no, location_id, order_no,
       inv_mast_uid, ship_quantity, line_number, oe_line_no, item_id, item_desc, weight,
       serial_list, po_no, job_name
FROM ({DELIVERY_DETAIL_SQL})
"""

DELIVERY_STOPS_SQL = f"""
SELECT DISTINCT delivery_uid, delivery_no, stop_uid, delivery_order, ship2_name, ship2_add1,
       ship2_add2, ship2_city, ship2_state, ship2_postal_code, ship2_phone
FROM ({DELIVERY_DETAIL_SQL}) WHERE has_contact
"""

DELIVERY_PICK_TICKETS_SQL = f"""
WITH d AS (SELECT * FROM ({DELIVERY_DETAIL_SQL}) WHERE has_contact),
tot AS (
  SELECT delivery_uid, pick_ticket_no, SUM(ship_quantity)::DECIMAL(29,9) AS ship_quantity,
         COUNT(*)::INTEGER AS line_number,
         SUM(COALESCE(ship_quantity * weight, 0))::DECIMAL(38,9) AS weight
  FROM d GROUP BY delivery_uid, pick_ticket_no)
SELECT d.delivery_uid, max(d.delivery_no) AS delivery_no, d.stop_uid, max(d.delivery_order) AS delivery_order,
       d.pick_ticket_no, max(d.order_no) AS order_no, max(t.ship_quantity) AS ship_quantity,
       max(t.line_number) AS line_number, max(t.weight) AS weight, max(d.po_no) AS po_no,
       max(d.job_name) AS job_name, max(d.ship2_contact) AS ship2_contact
FROM d JOIN tot t ON t.delivery_uid = d.delivery_uid AND t.pick_ticket_no = d.pick_ticket_no
GROUP BY d.delivery_uid, d.stop_uid, d.pick_ticket_no
"""

DELIVERY_ORIGIN_SQL = f"""
SELECT d.delivery_uid, d.delivery_no, d.location_id, a.name AS ship2_name,
       a.phys_address1 AS ship2_add1, a.phys_address2 AS ship2_add2, a.phys_city AS ship2_city,
       a.phys_state AS ship2_state, a.phys_postal_code AS ship2_postal_code,
       a.central_phone_number AS ship2_phone, d.driver_id, d.driver_name,
       COALESCE(d.route_name, '') AS route_name, COALESCE(d.vehicle_id, '') AS vehicle_id
FROM (SELECT delivery_uid, location_id, max(delivery_no) AS delivery_no, max(driver_id) AS driver_id,
             max(driver_name) AS driver_name, max(route_name) AS route_name, max(vehicle_id) AS vehicle_id
      FROM ({DELIVERY_DETAIL_SQL}) WHERE driver_id IS NOT NULL AND has_driver
      GROUP BY delivery_uid, location_id) d
JOIN address_book a ON a.id = d.location_id
"""

DELIVERY_TOTALS_SQL = f"""
SELECT delivery_uid, max(delivery_no) AS delivery_no, COUNT(DISTINCT stop_uid) AS stop_count,
       COUNT(DISTINCT pick_ticket_no) AS ticket_count, COUNT(*) AS line_count,
       SUM(ship_quantity)::DECIMAL(29,9) AS total_quantity,
       SUM(COALESCE(ship_quantity * weight, 0))::DECIMAL(38,9) AS total_weight
FROM ({DELIVERY_DETAIL_SQL}) GROUP BY delivery_uid
"""

DELIVERY_MANIFEST_SQL = f"""
SELECT 'W' AS record_type, 0 AS record_sequence, delivery_uid, delivery_no, NULL::BIGINT AS stop_uid,
       NULL::INTEGER AS delivery_order, NULL::BIGINT AS pick_ticket_no, location_id,
       NULL::BIGINT AS order_no, NULL::BIGINT AS inv_mast_uid, NULL::DECIMAL(29,9) AS ship_quantity,
       NULL::INTEGER AS line_number, NULL::INTEGER AS oe_line_no, NULL AS item_id, NULL AS item_desc,
       NULL::DECIMAL(38,9) AS weight, NULL AS serial_list, ship2_name, ship2_add1, ship2_add2,
       ship2_city, ship2_state, ship2_postal_code, ship2_phone, NULL AS ship2_contact,
       NULL AS po_no, NULL AS job_name, driver_id, driver_name, route_name, vehicle_id
FROM ({DELIVERY_ORIGIN_SQL})
UNION ALL
SELECT 'S', 10, delivery_uid, delivery_no, stop_uid, delivery_order, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, ship2_name, ship2_add1, ship2_add2, ship2_city,
       ship2_state, ship2_postal_code, ship2_phone, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM ({DELIVERY_STOPS_SQL})
UNION ALL
SELECT 'P', 10, delivery_uid, delivery_no, stop_uid, delivery_order, pick_ticket_no, NULL, order_no,
       NULL, ship_quantity, line_number, NULL, NULL, NULL, weight, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, ship2_contact, po_no, job_name, NULL, NULL, NULL, NULL
FROM ({DELIVERY_PICK_TICKETS_SQL})
UNION ALL
SELECT 'L', 30, delivery_uid, delivery_no, stop_uid, delivery_order, pick_ticket_no, location_id,
       order_no, inv_mast_uid, ship_quantity, line_number, oe_line_no, item_id, item_desc, weight,
       serial_list, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, po_no, job_name, NULL, NULL,
       NULL, NULL
FROM ({DELIVERY_LINES_SQL})
"""
