import os
import tempfile

import pytest
from pyspark.sql import functions as F

from branchworks.operators import invoices as ops
from branchworks.operators import invoices_sql as ref
from branchworks.plans import invoices as jobs
from branchworks.sources.erp import ErpTables
from branchworks.streaming import print_attribution as stream
from branchworks.streaming.versioned_table import current_buckets, current_version, matching_rows, upsert

from .oracle import assert_matches, assert_schema, spark_rows

CASES = [
    ("first_print_events", jobs.first_print_events, ref.FIRST_PRINT_EVENTS_SQL, ops.FIRST_PRINT_COLUMNS),
    ("printed_by_upsert", jobs.printed_by_upsert, ref.PRINTED_BY_UPSERT_SQL, ops.ATTRIBUTION_COLUMNS),
    ("printed_by_stream", jobs.printed_by_stream, ref.PRINTED_BY_STREAM_SQL, ops.ATTRIBUTION_COLUMNS),
    ("invoices_in_print_batch", jobs.invoices_in_print_batch, ref.INVOICES_IN_PRINT_BATCH_SQL, ops.PRINT_BATCH_COLUMNS),
    ("first_prints_by_user", jobs.first_prints_by_user, ref.FIRST_PRINTS_BY_USER_SQL, ops.PRINTS_BY_USER_COLUMNS),
    ("print_batch_sessions", jobs.print_batch_sessions, ref.PRINT_BATCH_SESSIONS_SQL, ops.SESSION_COLUMNS),
    ("invoice_print_history", jobs.invoice_print_history, ref.INVOICE_PRINT_HISTORY_SQL, ops.HISTORY_COLUMNS),
    ("invoices_missed_by_batch", jobs.invoices_missed_by_batch, ref.INVOICES_MISSED_BY_BATCH_SQL, ops.MISSED_COLUMNS),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, job, sql, columns):
    df = job(spark, tables_dir)
    assert_schema(df, columns)
    assert_matches(df, tables_dir, sql)


def test_upsert_is_idempotent(spark, sf_odd):
    erp = ErpTables(spark, sf_odd)
    firsts = ops.first_print_events(erp.invoice_changes)
    once = ops.printed_by_upsert(ops.extension_rows(erp.invoices), firsts)
    twice = ops.printed_by_upsert(once, firsts)
    assert spark_rows(once) == spark_rows(twice)


def test_stream_equals_batch_across_batches_and_a_restart(spark, sf_odd):
    erp = ErpTables(spark, sf_odd)
    changes = erp.invoice_changes
    feed = tempfile.mkdtemp(prefix="feed-")
    state = tempfile.mkdtemp(prefix="state-")
    # Split the feed into files in an order unrelated to event time, so later
    # files carry earlier events and redelivered copies land in other batches.
    shuffled = changes.withColumn("_part", F.abs(F.hash("event_id", F.col("event_ts").cast("string"))) % 6)
    on_file = ops.extension_rows(erp.invoices)
    for part in range(3):
        shuffled.filter(F.col("_part") == part).drop("_part").write.parquet(os.path.join(feed, f"part{part}"))
    stream.run_to_end(stream.start_attribution_stream(spark, os.path.join(feed, "part*"), state, max_files_per_trigger=1, extensions=on_file))
    halfway = ops.printed_by_upsert(on_file, ops.first_print_events(spark.read.parquet(os.path.join(feed, "part*"))))
    assert spark_rows(stream.streamed_attribution(spark, state)) == spark_rows(halfway)
    for part in range(3, 6):
        shuffled.filter(F.col("_part") == part).drop("_part").write.parquet(os.path.join(feed, f"part{part}"))
    stream.run_to_end(stream.start_attribution_stream(spark, os.path.join(feed, "part*"), state, max_files_per_trigger=2, extensions=on_file))
    streamed = stream.streamed_attribution(spark, state)
    batch = ops.printed_by_upsert(ops.extension_rows(erp.invoices), ops.first_print_events(changes))
    assert spark_rows(streamed) == spark_rows(batch)


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    path, schema = str(tmp_path), "k string, v long"
    first = spark.createDataFrame([("a", 1), ("b", 1)], schema)
    second = spark.createDataFrame([("b", 2), ("c", 2)], schema)
    for version, rows in [(0, first), (1, second), (1, second), (0, first)]:
        upsert(rows, path, version, "k", schema)
    assert sorted(map(tuple, current_version(spark, path, schema).collect())) == [("a", 1), ("b", 2), ("c", 2)]


def test_streamed_sessions_equal_batch_whatever_the_order(spark, sf_odd, tmp_path):
    changes = ErpTables(spark, sf_odd).invoice_changes
    feed, state = tmp_path / "feed", str(tmp_path / "state")
    part = F.abs(F.hash("event_id", F.col("event_ts").cast("string"))) % 4
    for i in range(4):
        changes.filter(part == i).write.parquet(str(feed / f"part{i}"))
        stream.run_to_end(stream.start_session_stream(spark, str(feed / "part*"), state))
        so_far = ops.print_sessions(ops.first_print_events(spark.read.parquet(str(feed / "part*"))))
        assert spark_rows(stream.streamed_sessions(spark, state)) == spark_rows(so_far)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    path, schema = str(tmp_path), "k string, v long"
    upsert(spark.range(2000).selectExpr("string(id) AS k", "id AS v"), path, 0, "k", schema)
    before = current_buckets(spark, path)
    upsert(spark.createDataFrame([("7", -7), ("new", 1)], schema), path, 1, "k", schema)
    after = current_buckets(spark, path)
    assert 1 <= sum(after[b] != folder for b, folder in before.items()) <= 2
    want = {str(i): i for i in range(2000)} | {"7": -7, "new": 1}
    rows = current_version(spark, path, schema).collect()
    assert len(rows) == 2001 and {r.k: r.v for r in rows} == want
    found = matching_rows(spark.createDataFrame([("7", 0), ("none", 0)], schema), path, "k", schema)
    assert list(map(tuple, found.collect())) == [("7", -7)]


def test_sessions_split_on_gap_and_cross_day_boundaries(spark):
    # Made-up first prints: u1 prints at 23:55 and 00:03 (same session across
    # midnight), then 00:20 (new session); u2 prints once.
    rows = [
        ("a", 1, "2026-01-01 23:55:00", "u1"), ("b", 2, "2026-01-02 00:03:00", "u1"),
        ("c", 3, "2026-01-02 00:20:00", "u1"), ("d", 4, "2026-01-02 00:20:00", "u1"),
        ("e", 5, "2026-01-02 00:00:00", "u2"),
    ]
    df = spark.createDataFrame(rows, "invoice_no string, event_id long, ts string, actor string").select(
        "invoice_no", "event_id", F.col("ts").cast("timestamp_ntz").alias("event_ts"), "actor",
        F.col("ts").cast("timestamp_ntz").alias("printed_date"),
    )
    got = sorted((r.actor, str(r.session_start), r.invoice_count) for r in ops.print_sessions(df).collect())
    assert got == [
        ("u1", "2026-01-01 23:55:00", 2), ("u1", "2026-01-02 00:20:00", 2), ("u2", "2026-01-02 00:00:00", 1)
    ]


def test_worked_attribution_cases(spark):
    import datetime as dt

    from branchworks.functions.common import select_typed

    t = dt.datetime(2026, 5, 1, 9)
    # Made-up users and invoices. A: no row; u1 edits, u2 prints, u3 reprints.
    # B: row with empty printed_by; u2 prints. C: u1 on file; date cleared, then u2 prints.
    # D and E: no rows; u2 prints both in one batch.
    changes = spark.createDataFrame(
        [
            (1, t, "u1", "A", None), (2, t + dt.timedelta(minutes=1), "u2", "A", t),
            (3, t + dt.timedelta(minutes=2), "u3", "A", t + dt.timedelta(minutes=2)),
            (4, t, "u2", "B", t),
            (5, t, "u3", "C", None), (6, t + dt.timedelta(minutes=1), "u2", "C", t),
            (7, t, "u2", "D", t), (8, t, "u2", "E", t),
        ],
        "event_id long, event_ts timestamp_ntz, actor string, invoice_no string, printed_date timestamp_ntz",
    )
    stamp = dt.datetime(2026, 1, 1)
    ext = select_typed(
        spark.createDataFrame([("B", None, stamp, "clerk"), ("C", "u1", stamp, "clerk")],
                              "invoice_no string, printed_by string, date_created timestamp_ntz, created_by string"),
        ops.ATTRIBUTION_COLUMNS,
    )
    got = {r.invoice_no: (r.printed_by, r.date_created, r.created_by)
           for r in ops.printed_by_upsert(ext, ops.first_print_events(changes)).collect()}
    assert got == {
        "A": ("u2", t + dt.timedelta(minutes=1), "u2"),
        "B": ("u2", stamp, "clerk"),
        "C": ("u1", stamp, "clerk"),
        "D": ("u2", t, "u2"),
        "E": ("u2", t, "u2"),
    }
