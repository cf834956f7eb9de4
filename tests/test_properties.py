"""Randomised checks of the shared building blocks against plain Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from branchworks.functions.common import latest_by
from branchworks.operators.invoices import print_sessions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 1, 1)

rows_st = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),            # key (NULL is a key of its own)
        st.integers(min_value=0, max_value=5000),     # minutes after BASE, or NULL below
        st.booleans(),                                # time missing?
        st.integers(min_value=-20, max_value=20),     # value
    ),
    min_size=1, max_size=40,
)


@SETTINGS
@given(rows_st)
def test_latest_by_equals_python(spark, rows):
    data = [(k, i % 7, None if missing else BASE + dt.timedelta(minutes=m), v) for i, (k, m, missing, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, id long, ts timestamp_ntz, v long")
    got = {r.k: (r.ts, r.id, r.v) for r in latest_by(df, ["k"], ["ts", "id", "v"], ["ts", "id", "v"]).collect()}
    want = {}
    for key in {d[0] for d in data}:
        # NULL sorts lowest, so the latest is the greatest (ts, id, v) with NULL times least.
        best = max((d for d in data if d[0] == key), key=lambda d: (d[2] is not None, d[2] or BASE, d[1], d[3]))
        want[key] = (best[2], best[1], best[3])
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(min_value=0, max_value=4000)), min_size=1, max_size=40))
def test_print_sessions_equal_python(spark, events):
    data = [(f"inv{i}", i, BASE + dt.timedelta(minutes=m), a, BASE + dt.timedelta(minutes=m)) for i, (a, m) in enumerate(events)]
    df = spark.createDataFrame(data, "invoice_no string, event_id long, event_ts timestamp_ntz, actor string, printed_date timestamp_ntz")
    got = sorted((r.actor, r.session_start, r.session_end, r.invoice_count) for r in print_sessions(df).collect())
    want = []
    for actor in {d[3] for d in data}:
        times = sorted((d[2], d[1]) for d in data if d[3] == actor)
        start = prev = times[0][0]
        n = 0
        for t, _ in times:
            if t - prev > dt.timedelta(minutes=10):
                want.append((actor, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((actor, start, prev, n))
    assert got == sorted(want)
