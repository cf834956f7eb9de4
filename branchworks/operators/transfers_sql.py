"""Reference SQL (DuckDB dialect) for the transfer manifest queries.

Written independently of the DataFrame code, over views named after the ERP
tables; the tests run both and compare.
"""

# One row per pallet entry of every shipment line, all transfers.
_PALLET_ENTRIES = """
SELECT hdr AS transfer_shipment_hdr_uid, shipment_no AS transfer_shipment_no, ts_line_no,
       p.pallet_hdr_uid AS pallet_hdr_uid, p.pallet_status AS pallet_status, p.sku_qty AS sku_qty,
       p.serial_number AS serial_number
FROM (SELECT s.transfer_shipment_hdr_uid AS hdr, s.transfer_shipment_no AS shipment_no,
             s.ts_line_no AS ts_line_no, unnest(s.pallets) AS p
      FROM (SELECT unnest(shipments) AS s FROM transfer_lines))
"""

PALLET_LINE_QUANTITIES_SQL = f"""
SELECT transfer_shipment_hdr_uid, max(transfer_shipment_no) AS transfer_shipment_no, ts_line_no,
       pallet_hdr_uid, max(pallet_status) AS pallet_status, sum(sku_qty)::DECIMAL(29,9) AS pallet_qty
FROM ({_PALLET_ENTRIES})
GROUP BY transfer_shipment_hdr_uid, ts_line_no, pallet_hdr_uid
"""

SHIPMENT_LINE_SERIALS_SQL = f"""
SELECT transfer_shipment_hdr_uid, ts_line_no, string_agg(serial_number, ', ' ORDER BY serial_number) AS serial_list
FROM (SELECT DISTINCT transfer_shipment_hdr_uid, ts_line_no, serial_number
      FROM ({_PALLET_ENTRIES}) WHERE serial_number IS NOT NULL)
GROUP BY transfer_shipment_hdr_uid, ts_line_no
"""

TRANSFER_ORDER_LINKS_SQL = """
SELECT l.transfer_no, l.line_no, l.linked_order, l.linked_order_line, l.linked_qty,
       o.customer_id AS linked_customer_id, a.name AS linked_customer_name,
       o.po_no AS linked_po_no, o.job_name AS linked_job_name
FROM (SELECT transfer_no, line_no, k.order_number AS linked_order, k.line_number AS linked_order_line,
             k.quantity_on_po AS linked_qty, k.connection_type AS ct, k.cancel_flag AS cf,
             k.delete_flag AS df, k.completed AS cp
      FROM (SELECT transfer_no, line_no, unnest(order_links) AS k FROM transfer_lines)) l
LEFT JOIN order_headers o ON o.order_no = l.linked_order
LEFT JOIN address_book a ON a.id = o.customer_id
WHERE l.ct = 'T' AND l.cf = 'N' AND l.df = 'N' AND l.cp = 'N'
"""

def _shipments_sql(line_filter: str, shipment_filter: str) -> str:
    return f"""
SELECT transfer_no, from_location_id, to_location_id, transfer_date, printed_date, transfer_line_no,
       qty_to_transfer, item_id, item_desc, weight, product_group_id,
       s.transfer_shipment_hdr_uid AS hdr, s.transfer_shipment_no AS transfer_shipment_no,
       s.ship_date AS ship_date, s.planned_recpt_date AS planned_recpt_date,
       s.shipment_recpt_date AS received_date, s.inv_mast_uid AS inv_mast_uid,
       s.ts_line_no AS ts_line_no, s.sku_qty_shipped AS qty_shipped, s.sku_qty_received AS qty_received
FROM (SELECT t.transfer_no, t.from_location_id, t.to_location_id, t.transfer_date, t.printed_date,
             t.line_no AS transfer_line_no, t.qty_to_transfer, i.item_id, i.item_desc, i.weight,
             il.product_group_id, unnest(t.shipments) AS s
      FROM transfer_lines t
      JOIN item_master i ON i.inv_mast_uid = t.inv_mast_uid
      JOIN item_locations il ON il.inv_mast_uid = t.inv_mast_uid AND il.location_id = t.to_location_id
      WHERE {line_filter})
WHERE {shipment_filter}
"""


def _lines_sql(shipments: str) -> str:
    return f"""
SELECT sh.transfer_no, sh.from_location_id, sh.to_location_id, sh.transfer_date, sh.printed_date,
       sh.transfer_shipment_no, sh.ship_date, sh.planned_recpt_date, sh.received_date, sh.inv_mast_uid,
       sh.item_id, sh.item_desc, left(sh.product_group_id, 1) AS product_family, sh.product_group_id,
       sh.transfer_line_no, sh.ts_line_no, sh.qty_to_transfer, sh.qty_shipped, sh.qty_received,
       p.pallet_hdr_uid, p.pallet_status, p.pallet_qty,
       CASE WHEN p.ts_line_no IS NOT NULL THEN sl.serial_list END AS serial_list,
       sh.weight,
       COALESCE(k.linked_order, 0) AS linked_order, COALESCE(k.linked_order_line, 0) AS linked_order_line,
       COALESCE(k.linked_qty, 0)::DECIMAL(19,9) AS linked_qty, k.linked_customer_id,
       k.linked_customer_name, k.linked_po_no, k.linked_job_name
FROM ({shipments}) sh
LEFT JOIN ({PALLET_LINE_QUANTITIES_SQL}) p
  ON p.transfer_shipment_hdr_uid = sh.hdr AND p.ts_line_no = sh.ts_line_no
LEFT JOIN ({SHIPMENT_LINE_SERIALS_SQL}) sl
  ON sl.transfer_shipment_hdr_uid = sh.hdr AND sl.ts_line_no = sh.ts_line_no
LEFT JOIN ({TRANSFER_ORDER_LINKS_SQL}) k
  ON k.transfer_no = sh.transfer_no AND k.line_no = sh.transfer_line_no
"""


# Unreceived shipment elements of open transfers whose item is set up at the destination.
IN_TRANSIT_SHIPMENTS_SQL = _shipments_sql("t.delete_flag = 'N' AND t.complete_flag = 'N'", "s.shipment_recpt_date IS NULL")
IN_TRANSIT_LINES_SQL = _lines_sql(IN_TRANSIT_SHIPMENTS_SQL)


def in_transit_lines_as_of_sql(as_of: str) -> str:
    """Lines on a truck at ``as_of`` (a timestamp literal): shipped by then, received after it or not yet."""
    lines = _lines_sql(_shipments_sql(
        "t.delete_flag = 'N'",
        f"s.ship_date <= TIMESTAMP '{as_of}' AND (s.shipment_recpt_date IS NULL OR s.shipment_recpt_date > TIMESTAMP '{as_of}')",
    ))
    return f"SELECT * REPLACE (NULL::TIMESTAMP AS received_date, NULL::DECIMAL(19,9) AS qty_received) FROM ({lines})"


IN_TRANSIT_LINES_AS_OF_SQL = in_transit_lines_as_of_sql("2026-06-01 00:00:00")

def _pallet_mix_sql(lines: str) -> str:
    return f"""
SELECT f.from_location_id, f.to_location_id, f.pallet_hdr_uid,
       string_agg(COALESCE(f.product_family, '') || ':' || CAST((200 * f.n + d.d) // (2 * d.d) AS VARCHAR) || '%',
                  '; ' ORDER BY f.product_family NULLS FIRST) AS pallet_mix
FROM (SELECT from_location_id, to_location_id, pallet_hdr_uid, product_family, count(inv_mast_uid) AS n
      FROM ({lines}) WHERE pallet_hdr_uid IS NOT NULL
      GROUP BY from_location_id, to_location_id, pallet_hdr_uid, product_family) f
JOIN (SELECT from_location_id, to_location_id, pallet_hdr_uid, count(*) AS d
      FROM ({lines}) WHERE pallet_hdr_uid IS NOT NULL
      GROUP BY from_location_id, to_location_id, pallet_hdr_uid) d
  ON d.from_location_id = f.from_location_id AND d.to_location_id = f.to_location_id
 AND d.pallet_hdr_uid = f.pallet_hdr_uid
GROUP BY f.from_location_id, f.to_location_id, f.pallet_hdr_uid
"""


def _pallet_summary_sql(lines: str) -> str:
    return f"""
SELECT n.from_location_id, n.to_location_id, n.pallet_hdr_uid, n.notes, m.pallet_mix AS pallet_status
FROM (SELECT from_location_id, to_location_id, pallet_hdr_uid,
             string_agg(CAST(transfer_no AS VARCHAR), ', ' ORDER BY transfer_no) AS notes
      FROM (SELECT DISTINCT from_location_id, to_location_id, pallet_hdr_uid, transfer_no
            FROM ({lines}) WHERE pallet_hdr_uid IS NOT NULL)
      GROUP BY from_location_id, to_location_id, pallet_hdr_uid) n
JOIN ({_pallet_mix_sql(lines)}) m
  ON m.from_location_id = n.from_location_id AND m.to_location_id = n.to_location_id
 AND m.pallet_hdr_uid = n.pallet_hdr_uid
"""

def _transfer_summary_sql(lines: str) -> str:
    return f"""
WITH l AS ({lines}),
g AS (SELECT from_location_id, to_location_id, transfer_no, planned_recpt_date, linked_order,
             linked_customer_id, linked_customer_name, linked_po_no, linked_job_name,
             max(transfer_date) AS transfer_date, max(printed_date) AS printed_date,
             max(ship_date) AS ship_date, sum(qty_shipped) AS qty_shipped, count(*) AS ts_line_no
      FROM l
      GROUP BY from_location_id, to_location_id, transfer_no, planned_recpt_date, linked_order,
               linked_customer_id, linked_customer_name, linked_po_no, linked_job_name),
o AS (SELECT transfer_no, count(*) AS transfer_line_no, sum(qty_to_transfer) AS qty_to_transfer
      FROM transfer_lines GROUP BY transfer_no),
p AS (SELECT transfer_no, string_agg(CAST(pallet_hdr_uid AS VARCHAR), ',' ORDER BY pallet_hdr_uid) AS notes
      FROM (SELECT DISTINCT transfer_no, pallet_hdr_uid FROM l WHERE pallet_hdr_uid IS NOT NULL)
      GROUP BY transfer_no)
SELECT g.from_location_id, g.to_location_id, g.transfer_no, g.transfer_date, g.printed_date, g.ship_date,
       g.planned_recpt_date, o.transfer_line_no, g.ts_line_no,
       o.qty_to_transfer::DECIMAL(29,9) AS qty_to_transfer, g.qty_shipped::DECIMAL(29,9) AS qty_shipped,
       p.notes, g.linked_order, g.linked_customer_id, g.linked_customer_name, g.linked_po_no, g.linked_job_name
FROM g LEFT JOIN o ON o.transfer_no = g.transfer_no LEFT JOIN p ON p.transfer_no = g.transfer_no
"""

def _transfer_manifest_sql(lines: str) -> str:
    return f"""
WITH bands AS (
  SELECT 0 AS band, 'TL' AS record_type, 3 AS record_group, transfer_no, from_location_id, to_location_id,
         transfer_date, printed_date, transfer_shipment_no, ship_date, planned_recpt_date, received_date,
         inv_mast_uid, item_id, item_desc, product_family, product_group_id,
         transfer_line_no::BIGINT AS transfer_line_no, ts_line_no::BIGINT AS ts_line_no,
         qty_to_transfer::DECIMAL(29,9) AS qty_to_transfer, qty_shipped::DECIMAL(29,9) AS qty_shipped,
         qty_received, pallet_hdr_uid, pallet_status, pallet_qty, serial_list, NULL AS notes, weight,
         linked_order, linked_order_line, linked_qty, linked_customer_id, linked_customer_name,
         linked_po_no, linked_job_name,
         transfer_no AS k1, transfer_line_no AS k2, transfer_shipment_no AS k3, ts_line_no AS k4,
         pallet_hdr_uid AS k5, linked_order AS k6, linked_order_line AS k7,
         NULL::BIGINT AS p1, NULL::BIGINT AS t1, NULL::TIMESTAMP AS t2, NULL::BIGINT AS t3
  FROM ({lines})
  UNION ALL
  SELECT 1, 'P', 2, NULL, from_location_id, to_location_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, pallet_hdr_uid, pallet_status, NULL, NULL,
         notes, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, pallet_hdr_uid, NULL, NULL, NULL
  FROM ({_pallet_summary_sql(lines)})
  UNION ALL
  SELECT 2, 'T', 1, transfer_no, from_location_id, to_location_id, transfer_date, printed_date, NULL,
         ship_date, planned_recpt_date, NULL, NULL, NULL, NULL, NULL, NULL, transfer_line_no, ts_line_no,
         qty_to_transfer, qty_shipped, NULL, NULL, NULL, NULL, NULL, notes, NULL, linked_order, NULL, NULL,
         linked_customer_id, linked_customer_name, linked_po_no, linked_job_name,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, transfer_no, planned_recpt_date, linked_order
  FROM ({_transfer_summary_sql(lines)}))
SELECT CAST(row_number() OVER (PARTITION BY from_location_id, to_location_id
          ORDER BY band, k1 NULLS FIRST, k2 NULLS FIRST, k3 NULLS FIRST, k4 NULLS FIRST, k5 NULLS FIRST,
                   k6 NULLS FIRST, k7 NULLS FIRST, p1 NULLS FIRST, t1 NULLS FIRST, t2 NULLS FIRST,
                   t3 NULLS FIRST, linked_qty NULLS FIRST, linked_customer_id NULLS FIRST,
                   pallet_qty NULLS FIRST, qty_shipped NULLS FIRST, serial_list NULLS FIRST) AS INTEGER) AS uid,
       record_type, record_group, transfer_no, from_location_id, to_location_id, transfer_date, printed_date,
       transfer_shipment_no, ship_date, planned_recpt_date, received_date, inv_mast_uid, item_id, item_desc,
       product_family, product_group_id, transfer_line_no, ts_line_no, qty_to_transfer, qty_shipped,
       qty_received, pallet_hdr_uid, pallet_status, pallet_qty, serial_list, notes, weight, linked_order,
       linked_order_line, linked_qty, linked_customer_id, linked_customer_name, linked_po_no, linked_job_name
FROM bands
"""

PALLET_FAMILY_MIX_SQL = _pallet_mix_sql(IN_TRANSIT_LINES_SQL)
PALLET_SUMMARY_SQL = _pallet_summary_sql(IN_TRANSIT_LINES_SQL)
TRANSFER_SUMMARY_SQL = _transfer_summary_sql(IN_TRANSIT_LINES_SQL)
TRANSFER_MANIFEST_SQL = _transfer_manifest_sql(IN_TRANSIT_LINES_SQL)


def transfer_manifest_as_of_sql(as_of: str) -> str:
    """The banded manifest built from the lines on a truck at ``as_of`` (a timestamp literal)."""
    return _transfer_manifest_sql(in_transit_lines_as_of_sql(as_of))


TRANSFER_MANIFEST_AS_OF_SQL = transfer_manifest_as_of_sql("2026-06-01 00:00:00")


IN_TRANSIT_LANE_TOTALS_SQL = f"""
SELECT from_location_id, to_location_id, count(DISTINCT transfer_no) AS transfer_count,
       count(*) AS shipment_line_count, sum(qty_shipped)::DECIMAL(29,9) AS qty_shipped,
       sum(COALESCE(qty_shipped * weight, 0))::DECIMAL(38,9) AS weight
FROM ({IN_TRANSIT_SHIPMENTS_SQL})
GROUP BY from_location_id, to_location_id
"""

OPEN_TRANSFER_STATUS_SQL = """
WITH o AS (SELECT * FROM transfer_lines WHERE delete_flag = 'N' AND complete_flag = 'N'),
f AS (SELECT transfer_no, bool_or(s.shipment_recpt_date IS NULL) AS any_open
      FROM (SELECT transfer_no, unnest(shipments) AS s FROM o) GROUP BY transfer_no),
h AS (SELECT transfer_no, max(from_location_id) AS from_location_id, max(to_location_id) AS to_location_id,
             max(transfer_date) AS transfer_date, max(printed_date) AS printed_date, count(*) AS line_count,
             count(*) FILTER (WHERE len(shipments) > 0) AS shipped_line_count
      FROM o GROUP BY transfer_no)
SELECT h.transfer_no, h.from_location_id, h.to_location_id, h.transfer_date, h.printed_date, h.line_count,
       h.shipped_line_count,
       CASE WHEN f.any_open THEN 'IN_TRANSIT' WHEN h.shipped_line_count > 0 THEN 'PARTLY_RECEIVED'
            WHEN h.printed_date IS NULL THEN 'NOT_PRINTED' ELSE 'TO_PICK' END AS status
FROM h LEFT JOIN f ON f.transfer_no = h.transfer_no
"""

IN_TRANSIT_CUSTOMER_ORDERS_SQL = f"""
WITH l AS (SELECT * FROM ({IN_TRANSIT_LINES_SQL}) WHERE linked_order <> 0),
q AS (SELECT transfer_no, transfer_line_no, linked_order, linked_order_line, sum(qty_shipped) AS in_transit_qty
      FROM (SELECT DISTINCT transfer_no, transfer_line_no, linked_order, linked_order_line,
                   transfer_shipment_no, ts_line_no, qty_shipped FROM l)
      GROUP BY transfer_no, transfer_line_no, linked_order, linked_order_line),
a AS (SELECT transfer_no, transfer_line_no, linked_order, linked_order_line,
             max(linked_customer_id) AS linked_customer_id, max(linked_customer_name) AS linked_customer_name,
             max(linked_po_no) AS linked_po_no, max(linked_qty) AS linked_qty,
             min(planned_recpt_date) AS planned_recpt_date
      FROM l GROUP BY transfer_no, transfer_line_no, linked_order, linked_order_line)
SELECT a.transfer_no, a.transfer_line_no, a.linked_order, a.linked_order_line, a.linked_customer_id,
       a.linked_customer_name, a.linked_po_no, a.linked_qty, a.planned_recpt_date,
       q.in_transit_qty::DECIMAL(29,9) AS in_transit_qty
FROM a JOIN q ON q.transfer_no = a.transfer_no AND q.transfer_line_no = a.transfer_line_no
 AND q.linked_order = a.linked_order AND q.linked_order_line = a.linked_order_line
"""
