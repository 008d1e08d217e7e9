"""Small hand-built event tables for unit tests (ids and times are made up)."""

from __future__ import annotations

import datetime as dt

from listenlake.schemas import EVENT_SCHEMA

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def at(seconds: float, base: dt.datetime = T0) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def events_df(spark, rows):
    """rows: (event_id, seconds or datetime or None, name, user, track)."""
    full = []
    for event_id, when, name, user, track in rows:
        ts = when if (when is None or isinstance(when, dt.datetime)) else at(when)
        full.append((event_id, ts, name, "10.0.0.1", user, "agent", track))
    return spark.createDataFrame(full, EVENT_SCHEMA)
