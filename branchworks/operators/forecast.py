"""Monthly demand forecasts per item and stocking location.

An item's demand at one location is mostly small and uneven, so its seasons cannot be read from its own history.
They are taken from its product group: what each calendar month usually has of the group's average month. The
item adds its level, a mean of its seasonally adjusted months in which recent ones count more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchworks.functions.common import flag_is, parse_columns, select_typed

FORECAST_COLUMNS = parse_columns(
    "inv_mast_uid bigint, location_id bigint, item_id string, forecast_month date, forecast_qty decimal(19,2), "
    "last_year_qty decimal(38,9), typical_error decimal(19,2)"
)
FIRST_NON_STOCKING_LOCATION = 90
HISTORY = 24  # months; whole years, so that every calendar month counts alike
FADE = 0.8  # weight of a month relative to the one after it
PRIOR = 2.0  # months of average season that a group starts with
PLACE = ["inv_mast_uid", "location_id"]


def month_number(as_of: dt.datetime) -> int:
    """Months since year 0, so that differences count months."""
    return as_of.year * 12 + as_of.month - 1


def monthly_demand(usage: DataFrame, item_master: DataFrame) -> DataFrame:
    """Demand above 0 per item, location and ``month`` (a month number), with the item's product ``group``."""
    groups = item_master.select("inv_mast_uid", F.upper(F.trim("product_group_id")).alias("group"))
    rows = usage.filter(F.col("inv_period_usage") > 0).groupBy(
        *PLACE, (F.col("year_for_period") * 12 + F.col("period") - 1).alias("month")
    ).agg(F.sum("inv_period_usage").alias("qty"))
    return rows.join(groups, "inv_mast_uid", "left").withColumn("group", F.coalesce("group", F.lit("")))


def group_seasons(demand: DataFrame, now: int) -> DataFrame:
    """Per product group, twelve factors by calendar month: the month's demand over that of an average month."""
    recent = demand.filter((F.col("month") < now) & (F.col("month") >= now - HISTORY))
    totals = recent.groupBy("group", (F.col("month") % 12).alias("calendar")).agg(F.sum("qty").cast("double").alias("qty"))
    totals = totals.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("calendar", "qty"))).alias("by_month"), (F.sum("qty") / 12).alias("mean")
    )
    years = HISTORY / 12
    factor = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda m: (
        (F.coalesce(F.try_element_at("by_month", m), F.lit(0.0)) / F.col("mean") * years + PRIOR) / (years + PRIOR)
    ))
    return totals.select("group", factor.alias("seasons"))


def _season(month: Column) -> Column:
    """The group's factor for a month number; groups without recent demand have no seasons."""
    return F.coalesce(F.get("seasons", (month % 12).cast("int")), F.lit(1.0))


def forecast_levels(demand: DataFrame, now: int) -> DataFrame:
    """Per item and location its ``level``, the demand of an average month from month ``now`` on, and its ``seasons``.

    Months without a row had no demand. An item's history starts with its first demand there.
    """
    past = demand.filter(F.col("month") < now).join(group_seasons(demand, now), "group", "left")
    age = F.lit(now - 1) - F.col("month")
    adjusted = F.when(age < HISTORY, F.pow(F.lit(FADE), age) * F.col("qty").cast("double") / _season(F.col("month")))
    rows = past.groupBy(*PLACE).agg(
        F.coalesce(F.sum(adjusted), F.lit(0.0)).alias("sum"), F.min("month").alias("first"), F.first("seasons").alias("seasons")
    )
    months = F.least(F.lit(HISTORY), F.lit(now) - F.col("first"))
    weights = (1 - F.pow(F.lit(FADE), months)) / (1 - FADE)
    return rows.select(*PLACE, (F.col("sum") / weights).alias("level"), "seasons")


def _in_months(levels: DataFrame, first: int, months: int) -> DataFrame:
    """One row per item, location and month, with its ``forecast``."""
    rows = levels.select("*", F.explode(F.sequence(F.lit(first), F.lit(first + months - 1))).alias("month"))
    return rows.withColumn("forecast", F.col("level") * _season(F.col("month"))).drop("level", "seasons")


def back_test(demand: DataFrame, now: int, months: int) -> DataFrame:
    """The last ``months`` before ``now``, forecast from what was known before them.

    Per item, location and month: ``forecast``, ``actual`` and ``last_year``, the demand twelve months earlier.
    """
    rows = _in_months(forecast_levels(demand, now - months), now - months, months)
    known = demand.select(*PLACE, "month", F.col("qty").alias("actual"))
    before = demand.select(*PLACE, (F.col("month") + 12).alias("month"), F.col("qty").alias("last_year"))
    rows = rows.join(known, [*PLACE, "month"], "left").join(before, [*PLACE, "month"], "left")
    return rows.fillna(0, ["actual", "last_year"])


def demand_forecast(
    usage: DataFrame, item_locations: DataFrame, item_master: DataFrame, as_of: dt.datetime, months: int = 6
) -> DataFrame:
    """Expected demand of each item in use at a stocking location, for ``months`` months from that of ``as_of`` on.

    ``usage`` should be the demand table after a supersession run, which gives successors the history of the
    items they replace. ``last_year_qty`` is the demand of the same month a year earlier, and ``typical_error``
    how far the forecasts of the last ``months`` months would have been off, as a root mean square. Items that never had
    demand there have forecast 0; discontinued ones have no rows.
    """
    now = month_number(as_of)
    demand = monthly_demand(usage, item_master)
    stocked = item_locations.filter(
        (F.col("location_id") < FIRST_NON_STOCKING_LOCATION) & ~flag_is(F.col("discontinued"), "Y")
    ).select(*PLACE)
    levels = stocked.join(forecast_levels(demand, now), PLACE, "left").fillna(0.0, ["level"])
    # An expected quantity is the one with the smallest squared error.
    error = F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual").cast("double"), 2)))
    errors = back_test(demand, now, months).groupBy(*PLACE).agg(error.alias("typical_error"))
    last_year = demand.select(*PLACE, (F.col("month") + 12).alias("month"), F.col("qty").alias("last_year_qty"))
    names = item_master.select("inv_mast_uid", "item_id")
    rows = _in_months(levels.join(errors, PLACE, "left").join(names, "inv_mast_uid", "left"), now, months)
    rows = rows.join(last_year, [*PLACE, "month"], "left").fillna(0, ["last_year_qty"])
    return select_typed(rows.withColumns({
        "forecast_month": F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)),
        "forecast_qty": F.round("forecast", 2), "typical_error": F.round("typical_error", 2),
    }), FORECAST_COLUMNS)
