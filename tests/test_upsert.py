"""Upserting into the current-version table, and the quarantine tables."""

from __future__ import annotations

import os
import tempfile

from tidings import jobs
from tidings.operators import cleaning, wire
from tidings.plans import upsert as ups
from tidings.sources import tables as tb
from tidings.sources.sinks import ParquetTarget


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(root):
    return sorted((p, os.path.getmtime(os.path.join(d, p)))
                  for d, _, names in os.walk(root) for p in names)


def test_upsert_rerun_changes_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="upsert-")
    target = ParquetTarget(root)
    arts = tb.articles(spark, odd_dir)
    recs = wire.kept_records(tb.wire_lines(spark, odd_dir))
    first = _rows(ups.upsert_articles(spark, target, arts, recs))
    before = _files(root)
    again = _rows(ups.upsert_articles(spark, target, arts, recs))
    assert again == first
    assert _files(root) == before


def test_undated_records_are_quarantined(spark, odd_dir):
    arts = tb.articles(spark, odd_dir)
    published = jobs.undated_records(spark, odd_dir)
    assert "quarantine-" in published.inputFiles()[0]
    assert _rows(published) == _rows(cleaning.undated_records(arts))
    assert published.count() + cleaning.clean_articles(arts).count() == arts.count()


def test_bad_wire_lines_are_quarantined(spark, odd_dir):
    published = jobs.wire_quarantine(spark, odd_dir)
    assert _rows(published) == _rows(wire.quarantine(tb.wire_lines(spark, odd_dir)))
