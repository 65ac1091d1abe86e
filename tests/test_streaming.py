"""Streaming jobs: a feed split into files, processed with a
stop and restart midway, must end equal to the batch definitions."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopflow.sources.tables import read_events
from shopflow.streaming import jobs
from shopflow.streaming.feed import without_copies
from shopflow.streaming.jobs import EVENT_INGEST_SQL as INGEST_SQL
from shopflow.streaming.jobs import HOURLY_STAGE_COUNTS_SQL as HOURLY_SQL
from shopflow.streaming.jobs import SESSION_WINDOWS_SQL as SESSIONS_SQL

from . import plain_funnel
from .conftest import assert_same_rows, compare_with_sql, data_root, duck

FEED_SCHEMA = pa.schema(
    [
        ("event_id", pa.string()), ("user_id", pa.string()), ("session_id", pa.string()),
        ("event_timestamp", pa.timestamp("us")), ("event_type", pa.string()),
        ("cart_value_inr", pa.decimal128(12, 2)), ("received_at", pa.timestamp("us")),
    ]
)


def _split_feed(src_dir: str, parts: int = 4) -> list[str]:
    """Cut the feed into ``parts`` files in file order, which need not be the order of arrival."""
    table = pq.read_table(os.path.join(src_dir, "user_events.parquet"))
    out = tempfile.mkdtemp(prefix="feed-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"user_events-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def feed(request):
    """(exports folder, feed parts)."""
    base = os.path.join(data_root(), request.param)
    return base, _split_feed(base)


@pytest.mark.parametrize(
    "job,expected",
    [
        (jobs.ingest_events, INGEST_SQL),
        (jobs.live_funnel_summary, plain_funnel.funnel_summary),
        (jobs.hourly_stage_counts, HOURLY_SQL),
        (jobs.session_windows, SESSIONS_SQL),
    ],
    ids=["ingest", "funnel", "hourly", "sessions"],
)
def test_stream_with_restart_equals_batch(spark, feed, job, expected):
    base, parts = feed
    folder = tempfile.mkdtemp(prefix="feed-")
    source = os.path.join(folder, "user_events*.parquet")
    for p in parts[:2]:
        shutil.copy(p, folder)
    job(spark, source, batch_bytes=1)  # one file in each batch
    for p in parts[2:]:
        shutil.copy(p, folder)
    result = job(spark, source, batch_bytes=1)
    rows = expected(base) if callable(expected) else duck(base).execute(expected).fetchall()
    assert_same_rows(result.collect(), rows)
    again = job(spark, source)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_stream_jobs_on_exports_folder(spark, scale):
    base = os.path.join(data_root(), scale)
    assert_same_rows(jobs.stream_funnel_summary(spark, base).collect(), plain_funnel.funnel_summary(base))
    compare_with_sql(jobs.stream_hourly_stage_counts(spark, base), HOURLY_SQL, base)


def test_copies_are_dropped_after_the_shuffle(spark):
    """Before it, nearly every row of a task's input would be held in memory."""
    once = without_copies(read_events(spark, os.path.join(data_root(), "sf0.001")))
    after, before = once._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in after and "Aggregate" not in before


def test_late_rows_correct_closed_reports(spark):
    """Made-up feed: a view, another one 50 minutes later, and between them one that comes last and joins the two."""
    folder = tempfile.mkdtemp(prefix="feed-")
    source = os.path.join(folder, "user_events*.parquet")

    def deliver(name, rows):
        pq.write_table(pa.Table.from_pylist(rows, schema=FEED_SCHEMA), os.path.join(folder, f"user_events-{name}.parquet"))

    def view(event_id, happened, received):
        return {
            "event_id": event_id, "user_id": "u", "session_id": "s", "event_type": "Product View",
            "event_timestamp": happened, "received_at": received,
        }

    noon = dt.datetime(2026, 1, 1, 12)
    minute = dt.timedelta(minutes=1)
    first, second = view("a", noon, noon), view("b", noon + 50 * minute, noon + 50 * minute)
    too_late = view("c", noon + minute, noon + 181 * minute)
    deliver("1", [first, second, too_late, first])
    closed = jobs.session_windows(spark, source, only_closed=True).orderBy("session_start").collect()
    assert [(r.session_start, r.events) for r in closed] == [(noon, 1), (noon + 50 * minute, 1)]
    assert [r.events for r in jobs.hourly_stage_counts(spark, source, only_closed=True).collect()] == [2]

    deliver("2", [view("d", noon + 25 * minute, noon + 30 * minute), second])
    closed = jobs.session_windows(spark, source, only_closed=True).collect()
    assert [(r.session_start, r.last_event_at, r.events) for r in closed] == [(noon, noon + 50 * minute, 3)]
    assert [r.events for r in jobs.hourly_stage_counts(spark, source, only_closed=True).collect()] == [3]


def test_open_hours_wait_for_their_limit(spark):
    """Made-up feed: an hour is not reported as closed while rows received now could still count."""
    folder = tempfile.mkdtemp(prefix="feed-")
    source = os.path.join(folder, "user_events*.parquet")
    noon = dt.datetime(2026, 1, 1, 12)
    row = {"event_id": "a", "user_id": "u", "session_id": "s", "event_type": "x", "event_timestamp": noon, "received_at": noon}
    pq.write_table(pa.Table.from_pylist([row], schema=FEED_SCHEMA), os.path.join(folder, "user_events-1.parquet"))
    assert jobs.hourly_stage_counts(spark, source, only_closed=True).count() == 0
    assert jobs.hourly_stage_counts(spark, source).count() == 1
