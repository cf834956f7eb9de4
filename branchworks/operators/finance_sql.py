"""Reference SQL (DuckDB dialect) for the finance queries.

Written independently of the DataFrame code over views named after the ERP
tables. The monthly queries are functions of the run date; the constants use
the jobs' defaults (run date 2026-07-01, checks from 2026-01-01). Duplicate
and near-duplicate pairs are found by brute force over all pairs here, which
is fine at test sizes. Edit distance counts code points: each pair's
characters are mapped to distinct single bytes before DuckDB's byte-wise
``levenshtein``.
"""

import datetime as dt

CHECK_REGISTER_EXPORT_SQL = """
SELECT bank_account, check_no, check_date, amount, payee_id, payee_name, void_flag
FROM ap_checks WHERE check_date >= TIMESTAMP '2026-01-01 00:00:00'
"""

# One available-now run over one extract file exports everything in batch 0.
CHECK_REGISTER_INCREMENTAL_SQL = """
SELECT DISTINCT bank_account, check_no, check_date, amount, payee_id, payee_name, void_flag,
       0::BIGINT AS export_batch
FROM ap_checks
"""


def _window(as_of: dt.date) -> tuple[str, str]:
    first = dt.date(as_of.year, as_of.month, 1)
    prev = dt.date(first.year - (first.month == 1), 12 if first.month == 1 else first.month - 1, 1)
    return f"TIMESTAMP '{prev} 00:00:00'", f"TIMESTAMP '{first} 00:00:00'"


def new_customers_sql(as_of: dt.date) -> str:
    start, end = _window(as_of)
    return f"""
SELECT id, name, phys_city, phys_state, phys_postal_code, central_phone_number, date_created, created_by,
       delete_flag
FROM address_book WHERE kind = 'customer' AND date_created >= {start} AND date_created < {end}
"""


def _keyed(as_of: dt.date) -> str:
    start, end = _window(as_of)
    return f"""
SELECT id, name, date_created, date_created >= {start} AND date_created < {end} AS is_new,
       CASE WHEN length(d2) >= 10 THEN d2 END AS phone, nk, string_split(nk, '') AS chars,
       CASE WHEN length(trim(phys_postal_code)) > 0 THEN trim(phys_postal_code) END AS postal
FROM (SELECT *, CASE WHEN length(d1) = 11 AND left(d1, 1) = '1' THEN substring(d1, 2) ELSE d1 END AS d2
      FROM (SELECT *, regexp_replace(regexp_extract(central_phone_number, '^[^xX]*'), '[^0-9]', '', 'g') AS d1,
                   trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS nk
            FROM address_book WHERE kind = 'customer'))
"""


def duplicate_customers_sql(as_of: dt.date, max_edits: int = 2) -> str:
    return f"""
WITH c AS ({_keyed(as_of)}),
p AS (SELECT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b,
             COALESCE(a.phone = b.phone, false) AS match_phone,
             COALESCE(a.postal = b.postal, false) AS same_postal,
             a.chars AS ca, b.chars AS cb, list_distinct(list_concat(a.chars, b.chars)) AS u
      FROM c a JOIN c b ON a.id < b.id AND (a.is_new OR b.is_new)),
d AS (SELECT *, CASE WHEN same_postal THEN levenshtein(
                  array_to_string(list_transform(ca, lambda ch: chr(33 + list_position(u, ch))), ''),
                  array_to_string(list_transform(cb, lambda ch: chr(33 + list_position(u, ch))), '')) END AS dist
      FROM p)
SELECT id_a, id_b, name_a, name_b, match_phone, COALESCE(dist <= {max_edits}, false) AS match_name,
       dist::INTEGER AS name_distance
FROM d WHERE match_phone OR COALESCE(dist <= {max_edits}, false)
"""


def new_customer_report_sql(as_of: dt.date, max_edits: int = 2) -> str:
    return f"""
SELECT 'new' AS section, id, name, date_created, NULL::BIGINT AS other_id, NULL AS other_name,
       NULL::BOOLEAN AS match_phone, NULL::BOOLEAN AS match_name
FROM ({new_customers_sql(as_of)})
UNION ALL
SELECT 'duplicate', d.id_a, d.name_a, c.date_created, d.id_b, d.name_b, d.match_phone, d.match_name
FROM ({duplicate_customers_sql(as_of, max_edits)}) d
LEFT JOIN address_book c ON c.id = d.id_a AND c.kind = 'customer'
"""


def near_duplicate_customer_names_sql(as_of: dt.date, threshold: float = 0.7) -> str:
    return f"""
WITH c AS (SELECT id, is_new,
                  CASE WHEN length(nk) < 3 THEN [nk]
                       ELSE list_distinct(list_transform(range(1, length(nk) - 1), lambda i: substring(nk, i, 3))) END AS g
           FROM ({_keyed(as_of)})),
p AS (SELECT a.id AS id_a, b.id AS id_b,
             len(list_intersect(a.g, b.g)) / len(list_distinct(list_concat(a.g, b.g))) AS similarity
      FROM c a JOIN c b ON a.id < b.id AND (a.is_new OR b.is_new))
SELECT id_a, id_b, similarity::DOUBLE AS similarity FROM p WHERE similarity >= {threshold}
"""


DEFAULT_AS_OF = dt.date(2026, 7, 1)
NEW_CUSTOMERS_SQL = new_customers_sql(DEFAULT_AS_OF)
DUPLICATE_CUSTOMERS_SQL = duplicate_customers_sql(DEFAULT_AS_OF)
NEW_CUSTOMER_REPORT_SQL = new_customer_report_sql(DEFAULT_AS_OF)
NEAR_DUPLICATE_CUSTOMER_NAMES_SQL = near_duplicate_customer_names_sql(DEFAULT_AS_OF)

_ELEMENTS = """
SELECT invoice_no, customer_id, invoice_date, total_amount, p.receipt_no AS receipt_no, p.paid_at AS paid_at,
       p.payment_method AS payment_method, p.receipt_amount AS receipt_amount, p.applied_amount AS applied_amount
FROM (SELECT *, unnest(payments) AS p FROM invoices)
"""

PAYMENT_RECEIPTS_SQL = f"""
WITH e AS ({_ELEMENTS}),
ch AS (SELECT * FROM (
         SELECT invoice_no AS requested_invoice_no, receipt_no, paid_at, payment_method, receipt_amount, customer_id,
                row_number() OVER (PARTITION BY invoice_no ORDER BY paid_at DESC NULLS LAST, receipt_no DESC NULLS LAST,
                                   payment_method DESC NULLS LAST, receipt_amount DESC NULLS LAST) AS rn
         FROM e) WHERE rn = 1),
pd AS (SELECT receipt_no, invoice_no, max(invoice_date) AS invoice_date, max(total_amount) AS total_amount,
              sum(applied_amount) AS applied_amount
       FROM e GROUP BY receipt_no, invoice_no)
SELECT ch.requested_invoice_no, ch.receipt_no, ch.paid_at, ch.payment_method, ch.receipt_amount, ch.customer_id,
       pd.invoice_no, pd.invoice_date, pd.total_amount, pd.applied_amount::DECIMAL(29,2) AS applied_amount
FROM ch JOIN pd ON pd.receipt_no = ch.receipt_no
"""

UNAPPLIED_RECEIPTS_SQL = f"""
WITH e AS ({_ELEMENTS}),
f AS (SELECT * FROM (
        SELECT receipt_no, customer_id, paid_at, payment_method, receipt_amount,
               row_number() OVER (PARTITION BY receipt_no ORDER BY invoice_no NULLS FIRST, paid_at NULLS FIRST,
                                  payment_method NULLS FIRST, receipt_amount NULLS FIRST, customer_id NULLS FIRST) AS rn
        FROM e) WHERE rn = 1),
t AS (SELECT receipt_no, sum(applied_amount) AS applied_total, count(DISTINCT invoice_no) AS invoice_count
      FROM e GROUP BY receipt_no)
SELECT f.receipt_no, f.customer_id, f.paid_at, f.payment_method, f.receipt_amount,
       t.applied_total::DECIMAL(29,2) AS applied_total,
       (f.receipt_amount - t.applied_total)::DECIMAL(30,2) AS unapplied, t.invoice_count
FROM f JOIN t ON t.receipt_no = f.receipt_no
WHERE f.receipt_amount - t.applied_total > 0
"""

CUSTOMER_ACCOUNT_MERGE_SQL = r"""
WITH RECURSIVE k AS (
  SELECT id, date_created, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS nk, NULLIF(trim(phys_postal_code), '') AS postal,
         regexp_replace(split_part(replace(central_phone_number, 'X', 'x'), 'x', 1), '[^0-9]', '', 'g') AS digits
  FROM address_book WHERE kind = 'customer' AND delete_flag <> 'Y'),
c AS (SELECT *, CASE WHEN length(digits) = 11 AND digits[1] = '1' THEN digits[2:] WHEN length(digits) >= 10 THEN digits END AS phone FROM k),
e AS MATERIALIZED (
  SELECT a.id AS a, b.id AS b FROM c a JOIN c b ON a.postal = b.postal OR a.phone = b.phone
  WHERE a.id <> b.id AND levenshtein(a.nk, b.nk) <= 2),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
g AS (SELECT DISTINCT a AS customer_id, b AS other FROM r UNION SELECT a, a FROM e),
s AS (SELECT g.customer_id, first(g.other ORDER BY c.date_created, c.id) AS survivor_id, count(*) AS group_size
      FROM g JOIN c ON c.id = g.other GROUP BY g.customer_id)
SELECT customer_id, survivor_id, group_size,
       (SELECT count(*) FROM order_headers o WHERE o.customer_id = s.customer_id) AS order_count,
       (SELECT count(*) FROM invoices i WHERE i.customer_id = s.customer_id) AS invoice_count,
       COALESCE((SELECT sum(total_amount - COALESCE(amount_paid, 0)) FROM invoices i WHERE i.customer_id = s.customer_id), 0) AS balance
FROM s
"""

OPEN_INVOICE_STATEMENTS_SQL = f"""
WITH b AS (SELECT customer_id, invoice_no, invoice_date, total_amount - COALESCE(amount_paid, 0) AS balance FROM invoices),
m AS (SELECT customer_id, sum(money) AS account
      FROM (SELECT customer_id, -balance AS money FROM b WHERE balance < 0
            UNION ALL SELECT customer_id, unapplied FROM ({UNAPPLIED_RECEIPTS_SQL})) GROUP BY customer_id),
o AS (SELECT *, sum(balance) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no) - balance AS older FROM b WHERE balance > 0),
s AS (SELECT *, greatest(least(COALESCE(account, 0) - older, balance), 0) AS from_account FROM o LEFT JOIN m USING (customer_id))
SELECT customer_id, name AS customer_name, invoice_no, invoice_date, date_diff('day', invoice_date::DATE, DATE '2026-07-01') AS days_old,
       balance, from_account, balance - from_account AS due
FROM s LEFT JOIN address_book ON id = customer_id
"""
