import datetime as dt

import pytest

from branchworks.plans import inventory, supersession
from branchworks.plans.run_log import finished_runs

START, MIDDLE, END = (dt.datetime(2026, 7, day) for day in (1, 2, 3))


def _runs(found):
    return {(r.job, r.run_at): r.row_count for r in found.collect()}


def test_a_second_supersession_run_goes_on_from_the_first(spark, sf_small, tmp_path):
    state = str(tmp_path)
    supersession.auto_discontinue(spark, sf_small, START, state_folder=state)
    second = supersession.auto_discontinue(spark, sf_small, MIDDLE, state_folder=state)
    stable = supersession.auto_discontinue_until_stable(spark, sf_small, START, max_runs=2).where("run = 2").first()
    assert {r.table_name: r.changed_rows for r in second.collect()} == {
        "period_usage": stable.usage_changed, "usage_copy_ledger": stable.ledger_changed, "item_locations": stable.locations_changed
    }
    assert inventory.future_cost_update(spark, sf_small, START).count() > 0
