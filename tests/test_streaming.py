"""Streams give the batch result: several micro-batches, a stop and a restart, and repeated deliveries."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from facetry.operators import checkout
from facetry.sources.tables import load_tables
from facetry.streaming import logins as login_stream
from facetry.streaming import orders as order_stream

from .compare import spark_rows


def _split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files of consecutive seq ranges; returns the file paths in seq order."""
    table = pq.read_table(src).sort_by("seq")
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_stream_orders_equals_batch_across_restart(spark, sf001, tmp_path):
    tables = load_tables(spark, sf001, ("checkouts", "shoppers", "shop_orders", "order_lines"))
    staged = tmp_path / "staged"
    paths = _split_feed(os.path.join(sf001, "checkouts.parquet"), str(staged), 4)
    feed = tmp_path / "feed"
    feed.mkdir()
    out = str(tmp_path / "out")
    # First run sees two files, one per micro-batch; the restart picks up the rest from the checkpoint.
    for p in paths[:2]:
        os.rename(p, feed / os.path.basename(p))
    order_stream.stream_orders(spark, str(feed), tables, out, max_files_per_trigger=1)
    for p in paths[2:]:
        os.rename(p, feed / os.path.basename(p))
    # A repeated delivery of an already processed file must neither renumber nor duplicate.
    first = pq.read_table(feed / "part-000.parquet")
    pq.write_table(first, feed / "part-000-again.parquet")
    streamed = order_stream.stream_orders(spark, str(feed), tables, out, max_files_per_trigger=1)
    _, _, batch, _ = checkout.place_orders(tables, tables["checkouts"])
    assert spark_rows(streamed) == spark_rows(batch)
    headers = order_stream.stream_headers(spark, out)
    assert headers.count() == batch.filter("outcome = 'accepted'").count()
    expected_lines = batch.filter("outcome = 'accepted'").agg({"line_count": "sum"}).collect()[0][0]
    assert order_stream.stream_lines(spark, out).count() == expected_lines


def test_stream_logins_equals_batch_state(spark, sf001, tmp_path):
    events = load_tables(spark, sf001, ("account_events",))["account_events"]
    feed = tmp_path / "feed"
    _split_feed(os.path.join(sf001, "account_events.parquet"), str(feed), 3)
    # Deliver the middle part twice: repeats must not change counts.
    table = pq.read_table(feed / "part-001.parquet")
    pq.write_table(table.filter(pc.is_valid(table["seq"])), feed / "part-001-again.parquet")
    streamed = login_stream.stream_logins(spark, str(feed), str(tmp_path / "out"), max_files_per_trigger=1)
    assert spark_rows(streamed) == spark_rows(login_stream.login_state(events))


def test_stream_logins_reads_only_newer_updates_after_a_restart(spark, sf001, tmp_path):
    events = load_tables(spark, sf001, ("account_events",))["account_events"]
    staged, feed, out = tmp_path / "staged", tmp_path / "feed", tmp_path / "out"
    paths = _split_feed(os.path.join(sf001, "account_events.parquet"), str(staged), 4)
    feed.mkdir()
    for p in paths[:2]:
        os.rename(p, feed / os.path.basename(p))
    login_stream.stream_logins(spark, str(feed), str(out), max_files_per_trigger=1)
    merged = {p.name for p in (out / "current").iterdir()}
    # Old updates are history now: the next run must not need them, nor a table whose merge never finished.
    for old in (out / "updates").iterdir():
        os.rename(old, tmp_path / old.name)
    (out / "current" / "last_batch=99").mkdir()
    for p in paths[2:]:
        os.rename(p, feed / os.path.basename(p))
    streamed = login_stream.stream_logins(spark, str(feed), str(out), max_files_per_trigger=1)
    assert spark_rows(streamed) == spark_rows(login_stream.login_state(events))
    again = login_stream.stream_logins(spark, str(feed), str(out))
    assert spark_rows(again) == spark_rows(streamed)
    assert len({p.name for p in (out / "current").iterdir()} - merged) == 2


def test_stream_logins_without_any_event(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    state = login_stream.stream_logins(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    assert state.count() == 0 and state.columns[0] == "email"
