import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from branchworks.operators import forecast
from branchworks.plans import inventory, supersession

from .oracle import assert_schema

AS_OF = dt.datetime(2026, 7, 1)
NOW = forecast.month_number(AS_OF)


def test_beats_last_years_month_on_held_out_months(spark, sf_small):
    usage = supersession.usage_next_state(spark, sf_small, AS_OF)
    demand = forecast.monthly_demand(usage, spark.read.parquet(f"{sf_small}/item_master.parquet")).cache()
    for now in (NOW, NOW - 3):
        ours, last_year = (F.col(c).cast("double") - F.col("actual") for c in ("forecast", "last_year"))
        sums = forecast.back_test(demand, now, 6).agg(
            *(F.sum(F.abs(e)) for e in (ours, last_year)), *(F.sum(F.pow(e, 2)) for e in (ours, last_year))
        ).first()
        assert sums[0] < sums[1] and sums[2] < 0.6 * sums[3]


def test_one_row_per_item_location_and_month(spark, tables_dir):
    rows = inventory.demand_forecast(spark, tables_dir, months=3)
    assert_schema(rows, forecast.FORECAST_COLUMNS)
    stocked = spark.read.parquet(f"{tables_dir}/item_locations.parquet").where("location_id < 90 and not (discontinued <=> 'Y')")
    found = rows.collect()
    assert len(found) == len({r[:2] + (r.forecast_month,) for r in found}) == 3 * stocked.select(*forecast.PLACE).distinct().count()
    assert {r.forecast_month for r in found} == {dt.date(2026, m, 1) for m in (7, 8, 9)}
    assert all(r.forecast_qty >= 0 and r.last_year_qty >= 0 for r in found)


def test_equals_plain_arithmetic(spark):
    # Two made-up items of one group: one sells in summer only, the other started four months ago.
    sold = {(1, m): 12.0 for m in range(NOW - 24, NOW) if m % 12 in (5, 6, 7)} | {(2, m): 3.0 for m in range(NOW - 4, NOW)}
    rows = [(i, 10, m // 12, m % 12 + 1, q) for (i, m), q in sold.items()] + [(1, 10, 2026, 7, 500.0), (1, 95, 2026, 6, None)]
    usage = spark.createDataFrame(rows, "inv_mast_uid long, location_id long, year_for_period int, period int, inv_period_usage double")
    usage = usage.withColumn("inv_period_usage", F.col("inv_period_usage").cast("decimal(19,9)"))
    items = spark.createDataFrame([(1, "one", "g "), (2, "two", "G"), (3, "never sold", None)], "inv_mast_uid long, item_id string, product_group_id string")
    places = spark.createDataFrame([(1, 10, "N"), (2, 10, None), (3, 10, "N"), (1, 20, "Y"), (1, 95, "N")], "inv_mast_uid long, location_id long, discontinued string")
    found = {(r.inv_mast_uid, r.forecast_month.month): r for r in forecast.demand_forecast(usage, places, items, AS_OF, 12).collect()}
    total = defaultdict(float)
    for (_, m), q in sold.items():
        total[m % 12] += q
    mean = sum(total.values()) / 12
    season = [(total[c] / mean * 2 + forecast.PRIOR) / (2 + forecast.PRIOR) for c in range(12)]
    for item, months in ((1, 24), (2, 4)):
        past = [forecast.FADE ** (NOW - 1 - m) * q / season[m % 12] for (i, m), q in sold.items() if i == item]
        level = sum(past) / sum(forecast.FADE**k for k in range(months))
        for c in range(12):
            assert float(found[item, c + 1].forecast_qty) == pytest.approx(level * season[c], abs=0.006)
    assert found[3, 7].forecast_qty == 0 and found[1, 7].last_year_qty == 12
    assert {i for i, _ in found} == {1, 2, 3} and len(found) == 36
