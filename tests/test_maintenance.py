import datetime as dt

import pytest

from branchworks.plans import maintenance as jobs
from branchworks.sources.erp import ErpTables

from .oracle import assert_schema, spark_rows

RUN_TIMES = jobs.DEFAULT_RUN_TIMES


def _by_key(table, key):
    rows = [r.asDict() for r in table.collect()]
    return {tuple(r[k] for k in key): r for r in rows}


def test_lists_exactly_the_rows_that_differ_between_runs(spark, tables_dir, tmp_path):
    out = str(tmp_path / "runs")
    changes = jobs.scheduled_maintenance(spark, tables_dir, out_dir=out)
    assert_schema(changes, jobs.CHANGE_COLUMNS)
    want = set()
    before = jobs.first_tables(ErpTables(spark, tables_dir))
    for run in sorted(jobs.finished_runs(spark, out).collect()):
        after = {name: spark.read.parquet(f"{run.folder}/{name}") for name in jobs.KEYS}
        for name, key in jobs.KEYS.items():
            old, new = _by_key(before[name], key), _by_key(after[name], key)
            assert old.keys() <= new.keys()
            for k, row in new.items():
                differs = None if k not in old else tuple(sorted(c for c in row if row[c] != old[k][c]))
                if differs != ():
                    want.add((run.run_at, name, k, differs))
        before = after
    got = [
        (r.run_at, r.table_name, tuple(r[k] for k in jobs.KEYS[r.table_name]),
         None if r.change == "insert" else tuple(r.changed_columns))
        for r in changes.collect()
    ]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert len({name for _, name, _, _ in want}) >= 4


def test_stopping_between_runs_changes_nothing(spark, sf_small, tmp_path, monkeypatch):
    whole = jobs.scheduled_maintenance(spark, sf_small)
    out = str(tmp_path / "runs")
    jobs.scheduled_maintenance(spark, sf_small, RUN_TIMES[:1], out_dir=out)

    def broken(table, path):
        if path.endswith("order_headers"):
            raise OSError("disk full")
        return write_table(table, path)

    write_table = jobs.write_table
    monkeypatch.setattr(jobs, "write_table", broken)
    with pytest.raises(OSError, match="disk full"):
        jobs.scheduled_maintenance(spark, sf_small, RUN_TIMES, out_dir=out)
    assert jobs.finished_runs(spark, out).count() == 1
    monkeypatch.undo()
    resumed = jobs.scheduled_maintenance(spark, sf_small, RUN_TIMES, out_dir=out)
    assert spark_rows(resumed) == spark_rows(whole)
    assert jobs.finished_runs(spark, out).count() == 2


def test_a_second_run_at_the_same_state_changes_nothing_it_settled(spark, sf_small):
    times = (dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1, 0, 1))
    again = jobs.scheduled_maintenance(spark, sf_small, times).filter("run_at > timestamp_ntz'2026-07-01 00:00:00'")
    assert again.filter("table_name in ('supplier_detail', 'order_headers')").count() == 0


def test_a_later_call_goes_on_from_the_last_finished_run(spark, sf_small, tmp_path):
    june, july = RUN_TIMES
    whole = jobs.scheduled_maintenance(spark, sf_small)
    out = str(tmp_path / "runs")
    jobs.scheduled_maintenance(spark, sf_small, (june,), out_dir=out)
    alone = jobs.scheduled_maintenance(spark, sf_small, (july,), out_dir=out)
    assert spark_rows(alone) == spark_rows(whole.where("run_at = timestamp_ntz'2026-07-01 00:00:00'"))
