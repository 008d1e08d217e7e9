"""Random event sequences: the pairing equals a plain-Python pairing."""

import datetime as dt

from events import events_df
from hypothesis import given, settings
from hypothesis import strategies as st
from test_plays import brute_force

from listenlake.operators import plays

BASE = dt.datetime(2024, 3, 10, 22, 0, 0)
names = st.sampled_from(["play", "stop", "pause", "PLAY", "stop ", None])
users = st.sampled_from(["u1", "u2", None])
tracks = st.sampled_from(["t1", "t2", None])
offsets = st.one_of(st.none(), st.integers(min_value=0, max_value=4 * 3600 * 1_000_000))
event = st.tuples(offsets, names, users, tracks, st.integers(min_value=1, max_value=3))


@settings(max_examples=12, deadline=None)
@given(st.lists(event, min_size=1, max_size=25))
def test_pairing_matches_brute_force(spark, seq):
    rows = []
    for i, (off, name, user, track, copies) in enumerate(seq):
        ts = None if off is None else BASE + dt.timedelta(microseconds=off)
        rows.extend([(f"e{i:03d}", ts, name, user, track)] * copies)
    df = events_df(spark, rows)
    got = {(r.user_id, r.track_id, r.play_start_ts): r.play_duration_ms
           for r in plays.play_durations(df, bucket_micros=3_600_000_000).collect()}
    assert got == brute_force(rows)
    marks = plays.play_marks(df).collect()
    assert len(marks) == len(rows)
