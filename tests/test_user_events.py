"""What users did before an event, and their sessions, in tables and in streams (events are made up)."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadlens.plans.user_events import purchase_last_click, user_event_history
from roadlens.session import fresh_path
from roadlens.sources.schemas import EVENTS
from roadlens.streaming.running import read_snapshot
from roadlens.streaming.sessions import SESSIONS, finished_sessions, session_table, start_session_query, user_sessions

START = datetime(2024, 3, 1)
WEEK = timedelta(days=7)


@pytest.fixture(scope="module")
def rows():
    """One user has a third of all events; times repeat, and users, times and values are sometimes missing."""
    rng = random.Random(6)
    out = []
    for i in range(900):
        at = START + timedelta(minutes=rng.randrange(0, 60 * 24 * 30, 30), microseconds=rng.choice([0, 0, 1]))
        user = 1 if rng.random() < 0.33 else rng.randrange(2, 30)
        kind = rng.choice(["click", "purchase", "view", "Click", None])
        out.append((i // 2 * 2 if rng.random() < 0.1 else i, rng.choice([at] * 20 + [None]), rng.choice([user] * 20 + [None]), kind, rng.choice([None, 1.5, 2.0]), "{}"))
    return out + out[:20]


def test_last_click_equals_looking_at_all_clicks(spark, rows):
    clicks = [r for r in rows if r[3] == "click" and r[1] and r[2] is not None]
    expected = []
    for event, at, user, kind, value, _ in rows:
        if kind == "purchase":
            before = [(c[1], -c[0]) for c in clicks if at and c[2] == user and c[1] < at]
            best = max(before, default=None)
            expected.append((event, user, at, value, -best[1] if best else None, (at - best[0]).total_seconds() if best else None))
    found = purchase_last_click(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_history_equals_looking_at_all_events(spark, rows):
    expected = []
    for event, at, user, *_ in rows:
        if at is None or user is None:
            expected.append((event, user, at, None, None, None, None))
            continue
        own = [r for r in rows if r[2] == user and r[1] and r[1] <= at]
        pauses = [(at - r[1]).total_seconds() for r in own if r[1] < at]
        values = [r[4] for r in own if r[4] is not None]
        recent = [r[4] for r in own if r[4] is not None and at - r[1] < WEEK]
        expected.append((event, user, at, min(pauses, default=None), len(own), sum(values) if values else None, sum(recent) if recent else None))
    found = user_event_history(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def sessions_of(rows) -> list[tuple]:
    by_user = defaultdict(list)
    for _, at, user, _, value, _ in rows:
        if at and user is not None:
            by_user[user].append((at, value))
    out = []
    for user, events in by_user.items():
        events.sort(key=lambda e: e[0])
        runs = [[events[0]]]
        for e in events[1:]:
            if e[0] - runs[-1][-1][0] < timedelta(hours=6):
                runs[-1].append(e)
            else:
                runs.append([e])
        for run in runs:
            values = [v for _, v in run if v is not None]
            out.append((user, run[0][0], run[-1][0], len(run), sum(values) if values else None))
    return sorted(out, key=repr)


def test_sessions_of_a_table(spark, rows):
    found = user_sessions(spark.createDataFrame(rows, EVENTS))
    assert found.schema.simpleString() == SESSIONS.simpleString()
    assert sorted(map(tuple, found.collect()), key=repr) == sessions_of(rows)


def test_streamed_sessions_take_in_late_events_and_survive_restarts(spark, rows):
    landing, checkpoint = fresh_path(spark, "landing"), fresh_path(spark, "checkpoint")
    table = session_table(spark, fresh_path(spark, "sessions"), parts=4)
    newest_first = sorted((r for r in rows if r[1]), key=lambda r: r[1], reverse=True)
    seen = []
    for part in (newest_first[:300], newest_first[300:], []):  # the last run finds nothing new
        if part:
            spark.createDataFrame(part, EVENTS).coalesce(2).write.mode("append").parquet(landing)
            seen += part
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(landing)
        start_session_query(stream, table, checkpoint).awaitTermination()
        assert sorted(map(tuple, table.read().collect()), key=repr) == sessions_of(seen)
    newest = max(r[1] for r in seen)
    finished = [s for s in sessions_of(seen) if newest - s[2] >= timedelta(hours=30)]
    assert sorted(map(tuple, finished_sessions(table).collect()), key=repr) == finished and finished


def test_nothing_published_yet_reads_as_no_rows(spark):
    assert read_snapshot(spark, fresh_path(spark, "snapshot"), EVENTS).count() == 0
    table = session_table(spark, fresh_path(spark, "sessions"))
    assert finished_sessions(table).where(F.lit(True)).count() == 0
