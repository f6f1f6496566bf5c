"""Article histories against a plain list of versions; all rows are made up."""

from __future__ import annotations

import datetime as dt

from tidings.plans.history import update_history
from tidings.sources.sinks import ParquetTarget

ARTICLES = ("article_id bigint, link string, headline string, category string, short_description string, "
            "authors string, date string")
RECORDS = ("line_id bigint, arrived_at timestamp, feed_file string, article_id bigint, link string, "
           "headline string, category string, publish_date date")


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def record(line_id, hour, article_id, headline):
    return (line_id, at(hour), "f", article_id, "l", headline, "A", None)


def test_history_grows_and_keeps_its_order(spark, tmp_path):
    articles = spark.createDataFrame([(1, "l", "old", "A", None, None, "2020-01-01"), (1, "l", "new", "A", None, None, "2020-02-01"),
                                      (2, "l", None, None, None, None, "bad")], ARTICLES)
    wire = [record(5, 9, 1, "w5"), record(4, 12, 1, "w4"), record(6, 1, None, "no id"), record(7, 2, 3, "w7")]
    fixes = [record(1, 3, 1, "c1"), record(2, 4, 3, "c2")]
    target = ParquetTarget(str(tmp_path))
    table = lambda rows: spark.createDataFrame(rows, RECORDS)
    run = lambda wire, fixes: sorted(tuple(r[c] for c in ("article_id", "version", "headline", "source", "valid_from", "valid_to"))
                                     for r in update_history(spark, target, articles, [("wire", table(wire)),
                                                                                       ("correction", table(fixes))]).collect())
    assert run(wire[:1], []) == [(1, 1, "new", "archive", None, at(9)), (1, 2, "w5", "wire", at(9), None),
                                 (2, 1, None, "archive", None, None)]
    want = [(1, 1, "new", "archive", None, at(12)), (1, 2, "w4", "wire", at(12), at(9)), (1, 3, "w5", "wire", at(9), at(3)),
            (1, 4, "c1", "correction", at(3), None), (2, 1, None, "archive", None, None),
            (3, 1, "w7", "wire", at(2), at(4)), (3, 2, "c2", "correction", at(4), None)]
    assert run(wire, fixes) == want
    versions = len(list((tmp_path / "article_versions").iterdir()))
    assert run(wire, fixes) == want
    assert len(list((tmp_path / "article_versions").iterdir())) == versions
