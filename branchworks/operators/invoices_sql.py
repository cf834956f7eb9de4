"""Reference SQL (DuckDB dialect) for the invoice print attribution queries.

Written independently of the DataFrame code over views named after the ERP
tables; the lost-batch search uses the job's default user and June 2026.
"""

FIRST_PRINT_EVENTS_SQL = """
SELECT invoice_no, event_id, event_ts, actor, printed_date
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY event_ts, event_id) AS rn
      FROM invoice_changes WHERE printed_date IS NOT NULL AND actor IS NOT NULL)
WHERE rn = 1
"""

PRINTED_BY_UPSERT_SQL = f"""
WITH e AS (SELECT invoice_no, ext.printed_by AS printed_by, ext.date_created AS date_created,
                  ext.created_by AS created_by, ext.date_last_modified AS date_last_modified,
                  ext.last_maintained_by AS last_maintained_by
           FROM invoices WHERE ext IS NOT NULL),
f AS ({FIRST_PRINT_EVENTS_SQL})
SELECT COALESCE(e.invoice_no, f.invoice_no) AS invoice_no,
       CASE WHEN e.printed_by IS NOT NULL AND e.printed_by <> '' THEN e.printed_by
            ELSE COALESCE(f.actor, e.printed_by) END AS printed_by,
       CASE WHEN e.invoice_no IS NOT NULL THEN e.date_created ELSE f.event_ts END AS date_created,
       CASE WHEN e.invoice_no IS NOT NULL THEN e.created_by ELSE f.actor END AS created_by,
       CASE WHEN e.invoice_no IS NOT NULL THEN e.date_last_modified ELSE f.event_ts END AS date_last_modified,
       CASE WHEN e.invoice_no IS NOT NULL THEN e.last_maintained_by ELSE f.actor END AS last_maintained_by
FROM e FULL OUTER JOIN f ON e.invoice_no = f.invoice_no
"""

# The stream's final table is the batch upsert over the whole change feed.
PRINTED_BY_STREAM_SQL = PRINTED_BY_UPSERT_SQL

INVOICES_IN_PRINT_BATCH_SQL = f"""
WITH a AS ({PRINTED_BY_UPSERT_SQL}),
l AS (SELECT invoice_no, printed_date, customer_id
      FROM (SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY event_ts DESC, event_id DESC) AS rn
            FROM invoice_changes) WHERE rn = 1),
s AS (SELECT COALESCE(l.invoice_no, i.invoice_no) AS invoice_no,
             CASE WHEN l.invoice_no IS NOT NULL THEN l.printed_date ELSE i.printed_date END AS printed_date,
             CASE WHEN l.invoice_no IS NOT NULL THEN l.customer_id ELSE i.customer_id END AS customer_id
      FROM l FULL OUTER JOIN invoices i ON i.invoice_no = l.invoice_no)
SELECT a.invoice_no, s.customer_id, a.printed_by, s.printed_date AS old_printed_date,
       NULL::TIMESTAMP AS new_printed_date
FROM a JOIN s ON s.invoice_no = a.invoice_no
WHERE a.printed_by = 'svc_batchprint'
  AND s.printed_date >= TIMESTAMP '2026-06-01 00:00:00' AND s.printed_date < TIMESTAMP '2026-07-01 00:00:00'
"""

FIRST_PRINTS_BY_USER_SQL = f"""
SELECT actor, CAST(printed_date AS DATE) AS print_day, count(*) AS invoice_count
FROM ({FIRST_PRINT_EVENTS_SQL}) GROUP BY actor, CAST(printed_date AS DATE)
"""

PRINT_BATCH_SESSIONS_SQL = f"""
SELECT actor, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS invoice_count
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY actor ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(event_ts) OVER (PARTITION BY actor ORDER BY event_ts, event_id) AS prev
            FROM ({FIRST_PRINT_EVENTS_SQL})))
GROUP BY actor, sid
"""

INVOICE_PRINT_HISTORY_SQL = """
SELECT invoice_no, event_id, event_ts, actor,
       CASE WHEN printed_date IS NULL THEN 'reset' WHEN COALESCE(printed_before, false) THEN 'reprint'
            ELSE 'print' END AS action,
       printed_date, prev AS previous_printed_date
FROM (SELECT *, lag(printed_date) OVER w AS prev,
             bool_or(printed_date IS NOT NULL) OVER (PARTITION BY invoice_no ORDER BY event_ts, event_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS printed_before
      FROM (SELECT DISTINCT * FROM invoice_changes)
      WINDOW w AS (PARTITION BY invoice_no ORDER BY event_ts, event_id))
WHERE printed_date IS DISTINCT FROM prev
"""

INVOICES_MISSED_BY_BATCH_SQL = f"""
WITH h AS ({INVOICE_PRINT_HISTORY_SQL}),
c AS (SELECT * FROM h p WHERE action <> 'reset' AND NOT EXISTS (
        SELECT 1 FROM h r WHERE r.invoice_no = p.invoice_no AND r.action = 'reset'
        AND (r.event_ts > p.event_ts OR (r.event_ts = p.event_ts AND r.event_id > p.event_id)))),
g AS (SELECT invoice_no, first(actor ORDER BY event_ts, event_id) AS printed_by,
             first(printed_date ORDER BY event_ts, event_id) AS printed_date, count(*) AS print_count
      FROM c GROUP BY invoice_no HAVING count(*) FILTER (actor = 'svc_batchprint') = 0),
k AS (SELECT invoice_no, last(customer_id ORDER BY event_ts, event_id) AS customer_id FROM invoice_changes GROUP BY invoice_no)
SELECT g.invoice_no, k.customer_id, g.printed_by, g.printed_date, g.print_count,
       i.total_amount - COALESCE(i.amount_paid, 0) AS balance
FROM g JOIN k USING (invoice_no) LEFT JOIN invoices i USING (invoice_no)
"""
