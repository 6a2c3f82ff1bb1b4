"""Properties over generated inputs: picks match brute force, merges ignore batch cuts,
insert-if-absent is idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import ResponseRows, payload
from stratus import schemas
from stratus.operators.merge import insert_if_absent, new_rows
from stratus.operators.select import first_per_key
from stratus.plans.staging import STAGING_COLUMNS
from stratus.streaming.incremental import stream_staging_batch, merge_stream_staging

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 5), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=25)


@SETTINGS
@given(rows=rows_strategy, last=st.booleans())
def test_first_per_key_matches_brute_force(spark, rows, last):
    data = [(k, order, seq, v) for seq, (k, order, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, o int, seq int, v int")
    got = {r["k"]: (r["o"], r["seq"], r["v"])
           for r in first_per_key(df, ["k"], ["o", "seq"], last=last).collect()}
    want = {}
    for k, o, seq, v in data:
        best = want.get(k)
        if best is None or ((o, seq) > best[:2] if last else (o, seq) < best[:2]):
            want[k] = (o, seq, v)
    assert got == want


@SETTINGS
@given(temps=st.lists(st.tuples(st.integers(1, 3), st.integers(0, 99)), min_size=1,
                      max_size=12),
       cuts=st.lists(st.integers(1, 11), max_size=3))
def test_stream_staging_ignores_batch_cuts(spark, temps, cuts):
    rows = ResponseRows()
    for i, (city, temp) in enumerate(temps):
        rows.add(city, payload(main_update={"temp": float(temp)}),
                 retrieved_at=dt.datetime(2025, 6, 1) + dt.timedelta(minutes=i))
    frame = rows.frame(spark)
    prior = spark.createDataFrame(
        [(2, "Prior", None, None, None, None, '{"dt": 1}', None, None, None)],
        schemas.STAGING + ", first_seq BIGINT, last_seq BIGINT")

    whole = merge_stream_staging(prior, stream_staging_batch(frame))
    bounds = sorted({c for c in cuts if c < len(temps)})
    state = prior
    for lo, hi in zip([0] + bounds, bounds + [len(temps)]):
        part = frame.filter((frame.ingest_seq > lo) & (frame.ingest_seq <= hi))
        state = spark.createDataFrame(
            merge_stream_staging(state, stream_staging_batch(part)).collect(), state.schema)
    key = sorted(tuple(r) for r in whole.select(*STAGING_COLUMNS).collect())
    assert sorted(tuple(r) for r in state.select(*STAGING_COLUMNS).collect()) == key


@SETTINGS
@given(target=st.lists(st.integers(0, 6), max_size=6),
       batch=st.lists(st.integers(0, 6), max_size=8))
def test_insert_if_absent_is_idempotent(spark, target, batch):
    t = spark.createDataFrame([(k,) for k in target], "k int")
    b = spark.createDataFrame([(k,) for k in sorted(set(batch))], "k int")
    once = spark.createDataFrame(insert_if_absent(t, b, ["k"]).collect(), "k int")
    twice = insert_if_absent(once, b, ["k"])
    assert sorted(r[0] for r in twice.collect()) == sorted(r[0] for r in once.collect())
    assert new_rows(once, b, ["k"]).count() == 0
