import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchworks.operators import inventory as inv
from branchworks.plans import inventory as inv_jobs
from branchworks.plans.output import write_table
from branchworks.plans.run_log import finished_runs

from .oracle import  spark_rows


AS_OF = dt.datetime(2026, 7, 1)


def test_dead_stock_by_hand(spark):
    # Made-up items: 1 sold last in June 2025, 2 in July 2025, 3 is new, 4 is unknown, 5 sells again after the run.
    items = [(i, f"i{i}", 9, dt.datetime(2025, 7 if i == 3 else 6, 1), [(9, 2.5), (9, 1.115), (8, 0.5)]) for i in (1, 2, 3, 5)]
    master = spark.createDataFrame(
        items, "inv_mast_uid long, item_id string, primary_supplier_id long, date_created timestamp_ntz, "
        "suppliers array<struct<supplier_id: long, cost: double>>"
    ).withColumn("suppliers", F.col("suppliers").cast("array<struct<supplier_id: bigint, cost: decimal(19,9)>>"))
    places = spark.createDataFrame([(i, 10, q, None) for i, q in ((1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 0))],
                                   "inv_mast_uid long, location_id long, qty_on_hand int, qty_allocated int")
    places = places.withColumn("qty_on_hand", F.col("qty_on_hand").cast("decimal(19,9)"))
    usage = spark.createDataFrame([(1, 10, 2025, 6, 1), (1, 10, 2026, 1, 0), (2, 10, 2025, 7, 1), (5, 10, 2026, 8, 1)],
                                  "inv_mast_uid long, location_id long, year_for_period int, period int, inv_period_usage int")
    found = {r.inv_mast_uid: r for r in inv.dead_stock_review(places, master, usage, AS_OF).collect()}
    assert set(found) == {1, 4} and str(found[1].stock_value) == "1.12" and found[1].last_demand_month == dt.date(2025, 6, 1)
    assert (found[4].item_id, found[4].stock_value, found[4].last_demand_month) == (None, None, None)


def test_the_largest_need_is_filled_first(spark):
    # Made-up branches of item 1: 10 and 20 have 8 and 5 too many; 30 needs 9, 40 needs 6 of which 2 are coming, 50 is closed.
    stock = [(10, 18, 10, "N"), (20, 15, 10, "N"), (30, 1, 10, "N"), (40, 4, 10, "N"), (50, 0, 10, "Y"), (95, 0, 10, "N")]
    places = spark.createDataFrame([(1, place, n, top, gone) for place, n, top, gone in stock],
                                   "inv_mast_uid long, location_id long, qty_on_hand int, inv_max int, discontinued string")
    q = "decimal(19,9)"
    places = places.select("inv_mast_uid", "location_id", "discontinued", *(F.col(c).cast(q).alias(c) for c in ("qty_on_hand", "inv_max")),
                           F.lit(8).cast(q).alias("inv_min"), F.lit(None).cast(q).alias("qty_allocated"), F.lit(0).cast(q).alias("qty_backordered"),
                           F.lit(" MIN/Max ").alias("replenishment_method"), F.lit(None).cast("string").alias("stockable"))
    moving = spark.createDataFrame([(1, 40, "N", "N", 5, [(1,), (2,), (None,)]), (1, 40, "N", "N", 1, [(3,)]), (1, 40, "Y", "N", 9, [])],
                                   "inv_mast_uid long, to_location_id long, delete_flag string, complete_flag string, qty_to_transfer int, "
                                   "shipments array<struct<sku_qty_received: int>>")
    moving = moving.withColumns({"qty_to_transfer": F.col("qty_to_transfer").cast(q),
                                 "shipments": F.col("shipments").cast(f"array<struct<sku_qty_received: {q}>>")})
    master = spark.createDataFrame([], "inv_mast_uid long, item_id string")
    found = inv.branch_rebalancing(places, master, moving).collect()
    assert sorted((r.from_location_id, r.to_location_id, int(r.transfer_qty)) for r in found) == [(10, 30, 8), (20, 30, 1), (20, 40, 4)]


def test_future_cost_update_is_repeatable(spark, sf_odd, tmp_path):
    times = [AS_OF, AS_OF + dt.timedelta(hours=2)]
    first, second = (inv_jobs.future_cost_update(spark, sf_odd, at, str(tmp_path)).count() for at in times)
    assert first > 0 and second == 0
    folders = {r.run_at: r.folder for r in finished_runs(spark, str(tmp_path), "future_cost_update").collect()}
    detail = [spark_rows(spark.read.parquet(f"{folders[at]}/supplier_detail")) for at in times]
    assert detail[0] == detail[1]


def test_single_key_parameters_equal_filtering_the_full_result(spark, sf_small):
    from branchworks.plans import finance as fin_jobs

    full = inv_jobs.serial_history(spark, sf_small)
    some = full.select("serial").first().serial
    assert spark_rows(inv_jobs.serial_history(spark, sf_small, serial=some)) == spark_rows(full.filter(F.col("serial") == some))
    receipts = fin_jobs.payment_receipts(spark, sf_small)
    inv_no = receipts.select("requested_invoice_no").first().requested_invoice_no
    one = fin_jobs.payment_receipts(spark, sf_small, invoice_no=inv_no)
    assert spark_rows(one) == spark_rows(receipts.filter(F.col("requested_invoice_no") == inv_no))
    audit = inv_jobs.bin_audit(spark, sf_small)
    item = audit.select("inv_mast_uid").first().inv_mast_uid
    assert spark_rows(inv_jobs.bin_audit(spark, sf_small, item)) == spark_rows(audit.filter(F.col("inv_mast_uid") == item))
