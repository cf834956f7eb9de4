import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from branchworks.functions.common import select_typed
from branchworks.operators import finance as ops
from branchworks.operators import finance_sql as ref
from branchworks.plans import finance as jobs
from branchworks.sources.erp import ErpTables, require_append_only, schema_of
from branchworks.streaming import check_export
from branchworks.streaming.print_attribution import run_to_end

from .conftest import data_root
from .oracle import assert_matches, assert_schema

CASES = [
    ("check_register_export", jobs.check_register_export, ref.CHECK_REGISTER_EXPORT_SQL, ops.CHECK_COLUMNS),
    ("check_register_incremental", jobs.check_register_incremental, ref.CHECK_REGISTER_INCREMENTAL_SQL, ops.INCREMENTAL_CHECK_COLUMNS),
    ("new_customers", jobs.new_customers, ref.NEW_CUSTOMERS_SQL, ops.NEW_CUSTOMER_COLUMNS),
    ("duplicate_customers", jobs.duplicate_customers, ref.DUPLICATE_CUSTOMERS_SQL, ops.DUPLICATE_COLUMNS),
    ("new_customer_report", jobs.new_customer_report, ref.NEW_CUSTOMER_REPORT_SQL, ops.REPORT_COLUMNS),
    ("near_duplicate_customer_names", jobs.near_duplicate_customer_names, ref.NEAR_DUPLICATE_CUSTOMER_NAMES_SQL, ops.NEAR_DUPLICATE_COLUMNS),
    ("payment_receipts", jobs.payment_receipts, ref.PAYMENT_RECEIPTS_SQL, ops.RECEIPT_COLUMNS),
    ("unapplied_receipts", jobs.unapplied_receipts, ref.UNAPPLIED_RECEIPTS_SQL, ops.UNAPPLIED_COLUMNS),
    ("customer_account_merge", jobs.customer_account_merge, ref.CUSTOMER_ACCOUNT_MERGE_SQL, ops.MERGE_COLUMNS),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql, columns):
    df = job(spark, tables_dir)
    assert_schema(df, columns)
    assert_matches(df, tables_dir, sql)


MONTHS = [dt.date(2025, m, 1) for m in (2, 5, 8, 11)] + [dt.date(2026, m, 1) for m in (2, 4, 6, 7)]


@pytest.mark.parametrize("as_of", MONTHS, ids=str)
def test_duplicate_searches_match_all_pairs_over_many_months(spark, as_of):
    folder = os.path.join(data_root(), "sf0.1")
    book = ErpTables(spark, folder).address_book
    assert_matches(ops.duplicate_customers(book, as_of), folder, ref.duplicate_customers_sql(as_of))
    assert_matches(ops.near_duplicate_customer_names(book, as_of), folder, ref.near_duplicate_customer_names_sql(as_of))


def test_duplicate_rules_on_made_up_accounts(spark):
    # Made-up accounts: 2 is a re-entry of 1 (phone formatting, extension,
    # case and spacing); 3 is one letter off 1 at the same postal code; 4 is
    # close in name but at another postal code; 5 has a blank postal code.
    rows = [
        (1, "Acme  Heating", "12345", "+1 (555) 123-4567", "2025-01-10 00:00:00"),
        (2, "ACME HEATING ", "99999", "555.123.4567 x12", "2026-06-03 00:00:00"),
        (3, "Acme Heatinq", "12345", "555-000-0000", "2026-06-04 00:00:00"),
        (4, "Acme Heatin", "54321", None, "2026-06-05 00:00:00"),
        (5, "Acme Heating", "  ", "123", "2026-06-06 00:00:00"),
    ]
    book = select_typed(
        spark.createDataFrame(rows, "id long, name string, phys_postal_code string, central_phone_number string, d string")
        .withColumn("kind", F.lit("customer")).withColumn("date_created", F.col("d").cast("timestamp_ntz")),
        [(f.name, f.dataType.simpleString()) for f in schema_of("address_book").fields],
    )
    got = {(r.id_a, r.id_b): (r.match_phone, r.match_name, r.name_distance)
           for r in ops.duplicate_customers(book, dt.date(2026, 7, 1)).collect()}
    assert got == {(1, 2): (True, False, None), (1, 3): (False, True, 1)}


def test_check_csv_keeps_awkward_names(spark):
    # Made-up payees with commas, quotes, a line break and padding.
    names = ['Smith, Jones & Co', 'The "Best" Supply', "Two\nLines", "  padded  ", "", None]
    rows = [("ACCT-1", 100 + i, "2026-02-01 10:00:00.123456", "10.50", 7, n, "N") for i, n in enumerate(names)]
    checks = select_typed(
        spark.createDataFrame(rows, "bank_account string, check_no long, d string, amount string, payee_id long, payee_name string, void_flag string")
        .withColumn("check_date", F.col("d").cast("timestamp_ntz")),
        ops.CHECK_COLUMNS,
    )
    path = os.path.join(tempfile.mkdtemp(prefix="checks-"), "out")
    ops.write_check_register(checks, path, 3)
    back = ops.read_check_register(spark, path).orderBy("check_no").collect()
    assert [r.payee_name for r in back] == names
    assert str(back[0].check_date) == "2026-02-01 10:00:00.123456"


def test_incremental_export_sends_each_check_once_across_a_restart(spark, sf_small):
    checks = ErpTables(spark, sf_small).ap_checks
    feed = tempfile.mkdtemp(prefix="check-feed-")
    out = tempfile.mkdtemp(prefix="check-out-")
    first = checks.filter(F.col("check_no") % 2 == 0)
    first.write.parquet(os.path.join(feed, "run1"))
    run_to_end(check_export.start_check_export(spark, os.path.join(feed, "run*"), out))
    # The second check run re-sends some already exported checks.
    checks.write.parquet(os.path.join(feed, "run2"))
    run_to_end(check_export.start_check_export(spark, os.path.join(feed, "run*"), out))
    exported = check_export.exported_checks(spark, out)
    assert exported.count() == checks.count()
    assert exported.groupBy("bank_account", "check_no").count().filter("count > 1").count() == 0
    batches = {r.export_batch for r in exported.select("export_batch").distinct().collect()}
    assert batches == {0, 1}


def test_receipt_choice_and_money_on_account(spark):
    import decimal

    from branchworks.sources.erp import schema_of

    t = dt.datetime(2026, 3, 1, 10)
    d = decimal.Decimal
    # Made-up invoices of customer 9: receipts 501 and 502 are paid at the same
    # time (502 wins the tie for invoice A); 502 also pays B and keeps 5.00 on account.
    rows = [
        ("A", 1, 9, t, d("100.00"), None, None, None,
         [(501, t, "Check", d("60.00"), d("60.00")), (502, t, "Card", d("95.00"), d("40.00"))]),
        ("B", 2, 9, t, d("50.00"), None, None, None, [(502, t, "Card", d("95.00"), d("50.00"))]),
    ]
    invoices = spark.createDataFrame(rows, schema_of("invoices"))
    got = sorted((r.requested_invoice_no, r.receipt_no, r.invoice_no, float(r.applied_amount))
                 for r in ops.payment_receipts(invoices).collect())
    assert got == [("A", 502, "A", 40.0), ("A", 502, "B", 50.0), ("B", 502, "A", 40.0), ("B", 502, "B", 50.0)]
    open_money = [(r.receipt_no, float(r.applied_total), float(r.unapplied), r.invoice_count)
                  for r in ops.unapplied_receipts(invoices).collect()]
    assert open_money == [(502, 90.0, 5.0, 2)]


def test_replaced_extract_is_an_error(spark, sf_small, tmp_path):
    checks, out = str(tmp_path / "ap_checks.parquet"), str(tmp_path / "out")
    whole = spark.read.parquet(os.path.join(sf_small, "ap_checks.parquet"))
    whole.limit(5).coalesce(1).toPandas().to_parquet(checks)
    require_append_only(spark, checks, out)
    require_append_only(spark, checks, out)
    whole.limit(9).coalesce(1).toPandas().to_parquet(checks)
    with pytest.raises(ValueError, match="replaced"):
        require_append_only(spark, checks, out)


def test_merged_accounts_have_no_duplicates_left(spark, sf_odd, tmp_path):
    out = str(tmp_path / "merged")
    merged = jobs.customer_account_merge(spark, sf_odd, out_dir=out)
    assert merged.count() > 0
    before, after = ErpTables(spark, sf_odd), ErpTables(spark, out)
    assert after.order_headers.count() == before.order_headers.count()
    assert after.invoices.count() == before.invoices.count()
    gone = merged.filter("customer_id <> survivor_id")
    assert after.order_headers.join(gone, "customer_id", "left_semi").count() == 0
    assert jobs.customer_account_merge(spark, out).count() == 0


def test_money_on_account_settles_the_oldest_invoices(spark):
    # Made-up invoices: 30 paid too much on one, 25 left of a receipt; the oldest two open ones get it.
    days = [dt.datetime(2026, 5, day) for day in (1, 2, 2, 3, 4)]
    owed = [("a", -30), ("c", 10), ("b", 40), ("d", 20), ("e", 0)]
    invoices = spark.createDataFrame(
        [(7, no, day, amount, [(1, day, "card", 35, 10)] if no == "e" else []) for day, (no, amount) in zip(days, owed, strict=True)],
        "customer_id long, invoice_no string, invoice_date timestamp_ntz, total_amount int, "
        "payments array<struct<receipt_no: long, paid_at: timestamp_ntz, payment_method: string, receipt_amount: int, applied_amount: int>>",
    )
    m = "decimal(19,2)"
    invoices = invoices.withColumns({
        "total_amount": F.col("total_amount").cast(m), "amount_paid": F.lit(None).cast(m),
        "payments": F.col("payments").cast(f"array<struct<receipt_no: bigint, paid_at: timestamp_ntz, payment_method: string, receipt_amount: {m}, applied_amount: {m}>>"),
    })
    book = spark.createDataFrame([], "id long, name string")
    found = ops.open_invoice_statements(invoices, book, dt.date(2026, 5, 3)).collect()
    assert {r.invoice_no: (int(r.from_account), int(r.due), r.days_old) for r in found} == {"b": (40, 0, 1), "c": (10, 0, 1), "d": (5, 15, 0)}
