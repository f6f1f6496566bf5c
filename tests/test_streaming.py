"""The wire ingest stream: batch independence, restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tidings import jobs
from tidings.operators import sentiment as snt
from tidings.operators import wire
from tidings.plans import dashboard, history
from tidings.sources import tables as tb
from tidings.sources.sinks import ParquetTarget
from tidings.streaming import live_report
from tidings.streaming import wire_ingest as ing


def _split_feed(folder, out_dir, pieces):
    """Write the feed as ``pieces`` Parquet files in line_id (arrival) order."""
    table = pq.read_table(tb.table_path(folder, "wire_lines")).sort_by("line_id")
    size = max(1, -(-table.num_rows // pieces))
    names = []
    for i in range(0, table.num_rows, size):
        name = f"{out_dir}/chunk-{i // size:04d}.parquet"
        pq.write_table(table.slice(i, size), name)
        names.append(name)
    return names


def _run(spark, src, paths, folder, files=1):
    stream = ing.read_wire_stream(spark, src, "*.parquet", max_files_per_trigger=files)
    lex, mods = jobs._words(spark, folder)
    ing.run_ingest(spark, stream, paths, lex, mods, tb.stop_words(spark, folder))


def _expected(spark, folder):
    dated = wire.dated_records(tb.wire_lines(spark, folder))
    scores = snt.score_headlines(dated.select("headline"), *jobs._words(spark, folder))
    return snt.attach_scores(dated, scores).select(*ing.RECORD_COLUMNS)


def _rows(df, order="line_id"):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="feed-")
    chunks = _split_feed(odd_dir, base, 12)
    return base, chunks


def test_replayed_batch_is_idempotent(spark, odd_dir, feed):
    _, chunks = feed
    paths = ing.IngestPaths(tempfile.mkdtemp(prefix="replay-"))
    lex, mods = jobs._words(spark, odd_dir)
    step = ing.WireIngest(spark, paths, lex, mods, tb.stop_words(spark, odd_dir))
    for i, c in enumerate(chunks):
        batch = spark.read.parquet(c)
        step(batch, i)
        if i == 3:
            step(batch, i)  # a crash after the writes: the batch runs again
    assert _rows(ing.records(spark, paths)) == _rows(_expected(spark, odd_dir))


def test_stream_keeps_smallest_copy_and_drops_later_resends(spark, tiny_dir):
    import datetime as dt

    import pyarrow as pa

    # Made-up wire lines for the test: one record sent three times, with the
    # larger line_id first inside the first file, plus a bad line sent twice.
    rec = '{"id": 7, "link": "l", "headline": "Made up headline", "category": "TEST", "date": "2022-01-05"}'
    t0 = dt.datetime(2022, 1, 5, 1, 0)

    def table(rows):
        return pa.table({"line_id": pa.array([r[0] for r in rows], pa.int64()),
                         "arrived_at": pa.array([t0] * len(rows), pa.timestamp("us")),
                         "feed_file": pa.array([r[1] for r in rows]),
                         "line": pa.array([r[2] for r in rows])})

    src = tempfile.mkdtemp(prefix="src-")
    pq.write_table(table([(5, "a", rec), (3, "a", rec), (4, "a", "not json"), (6, "a", "not json")]),
                   f"{src}/part-0001.parquet")
    paths = ing.IngestPaths(tempfile.mkdtemp(prefix="ingest-"))
    _run(spark, src, paths, tiny_dir)
    pq.write_table(table([(9, "b", rec)]), f"{src}/part-0002.parquet")
    _run(spark, src, paths, tiny_dir)

    assert [r["line_id"] for r in ing.records(spark, paths).collect()] == [3]
    assert sorted(r["line_id"] for r in ing.quarantined(spark, paths).collect()) == [4, 6]
    assert [tuple(r) for r in ing.category_counts(spark, paths).collect()] == [("TEST", 1)]


def test_a_smaller_copy_that_arrives_later_replaces_the_kept_one(spark, tiny_dir):
    import datetime as dt

    # Made-up lines: each text comes late and on time, in both orders of arrival.
    first, second = (f'{{"link": "l", "headline": "Made up {i}", "category": "TEST", "date": "2022-01-0{i}"}}' for i in (5, 6))
    on_time, late = dt.datetime(2022, 1, 6, 1), dt.datetime(2022, 2, 1)
    batches = [[(5, late, "a", first), (2, on_time, "a", second)], [(1, on_time, "b", first), (7, late, "b", second)],
               [(0, late, "c", second)]]
    src = tempfile.mkdtemp(prefix="src-")
    paths = ing.IngestPaths(tempfile.mkdtemp(prefix="ingest-"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ing.WIRE_LINE).toPandas().to_parquet(
            f"{src}/part-{i}.parquet", coerce_timestamps="us")
        _run(spark, src, paths, tiny_dir)
    assert sorted(r["line_id"] for r in ing.records(spark, paths).collect()) == [0, 1]
    assert [(str(r["publish_date"]), r["count"]) for r in ing.daily_counts(spark, paths).collect()] == [("2022-01-05", 1)]
    assert [tuple(r) for r in ing.category_counts(spark, paths).collect()] == [("TEST", 2)]


def test_feed_in_part_files_that_keep_arriving(spark, odd_dir, feed):
    _, chunks = feed
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("lexicon", "modifiers", "stop_words"):
        os.symlink(tb.table_path(odd_dir, name), tb.table_path(folder, name))
    parts = tb.table_path(folder, "wire_lines")
    os.mkdir(parts)
    for upto in (5, len(chunks)):
        for chunk in chunks[:upto]:
            if not os.path.exists(f"{parts}/{os.path.basename(chunk)}"):
                os.symlink(chunk, f"{parts}/{os.path.basename(chunk)}")
        assert _rows(jobs.wire_stream_ingest(spark, folder)) == _rows(_expected(spark, folder))


def _in_late_halves(spark, folder, run):
    """Call ``run`` on both feeds of ``folder`` as streams, for each half that arrives and again for a replayed batch.

    ``run(root, feeds)`` returns rows; the last two calls must agree.
    """
    root, src = tempfile.mkdtemp(prefix="counts-"), {}
    for name in ("wire_lines", "wire_corrections"):
        src[name] = tempfile.mkdtemp(prefix=f"{name}-")
    counts = lambda: run(root, [ing.read_wire_stream(spark, d, "*.parquet", max_files_per_trigger=1) for d in src.values()])
    # The later half of each feed comes first, and resends may come before the line that they repeat.
    for part in (1, 0):
        for name, out in src.items():
            table = pq.read_table(tb.table_path(folder, name)).sort_by("line_id")
            half = table.num_rows // 2
            pq.write_table(table.slice(half * part, table.num_rows if part else half), f"{out}/part-{1 - part}.parquet")
        got = counts()
    # The last batch stops before it is committed, and runs again.
    commits = f"{root}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert counts() == got
    return got


def test_live_report_equals_a_report_over_the_last_versions(spark, odd_dir):
    words, stop = jobs._words(spark, odd_dir), tb.stop_words(spark, odd_dir)
    key = lambda df: sorted(map(tuple, df.collect()), key=repr)

    def run(root, feeds):
        live_report.run_live_report(spark, root, tb.articles(spark, odd_dir), feeds, *words, stop)
        return key(live_report.read_live_report(spark, root))

    current = history.last_versions(history.all_versions(tb.articles(spark, odd_dir), jobs._feeds(spark, odd_dir)))
    dated = current.where("publish_date is not null").select("article_id", "headline", "category", "publish_date")
    target = ParquetTarget(tempfile.mkdtemp(prefix="published-"))
    target.publish(snt.attach_scores(dated, snt.score_headlines(dated.select("headline"), *words)), "sentiment_news")
    assert _in_late_halves(spark, odd_dir, run) == key(dashboard.published_report(spark, target, stop))
