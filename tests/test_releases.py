"""Releases of tables that change together; all rows are made up."""

from __future__ import annotations

import random

import pytest

from tidings import jobs
from tidings.sources.releases import KeptTable, Releases
from tidings.sources.sinks import ParquetTarget

TABLES = {"items": KeptTable("id bigint, name string", "id"), "log": KeptTable("name string"), "copy": KeptTable("id bigint, name string", "id")}


def _change(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, removed boolean")


def _items(releases, spark, release=None):
    return sorted(map(tuple, releases.read(spark, "items", release).collect()), key=repr)


def test_changes_merge_like_a_dictionary(spark, tmp_path):
    releases, draw = Releases(ParquetTarget(str(tmp_path)), TABLES, most_changes=3), random.Random(2)
    assert _items(releases, spark) == []
    state, states, log = {}, {}, 0
    for number in range(1, 8):
        keys = draw.sample([None, *range(12)], 5)
        rows = [(k, f"{number}-{k}", draw.random() < 0.3) for k in keys]
        for k, name, removed in rows:
            state.pop(k, None)
            if not removed:
                state[k] = name
        draft = releases.draft(spark)
        draft.change("items", _change(spark, rows))
        draft.change("log", spark.createDataFrame([(f"run {number}",)], "name string"))
        draft.share("copy", "items")
        assert _items(releases, spark) == sorted(states.get(number - 1, {}).items(), key=repr)  # not published yet
        assert draft.publish() == number
        states[number], log = dict(state), log + 1
        assert len(releases.folders(spark)[number]["items"]) <= 4
        assert releases.read(spark, "log").count() == log and releases.read(spark, "copy").count() == len(state)
    for number, then in states.items():
        assert _items(releases, spark, number) == sorted(then.items(), key=repr)

    releases.compact(spark)
    assert {len(f) for f in releases.folders(spark)[7].values()} == {1}
    assert _items(releases, spark) == sorted(state.items(), key=repr)
    assert releases.restore(spark, 3) == 8 and _items(releases, spark) == sorted(states[3].items(), key=repr)


def test_expiry_spares_readers_and_foreign_files(spark, tmp_path):
    target = ParquetTarget(str(tmp_path))
    releases = Releases(target, TABLES)
    folders = lambda: {p.name for p in (tmp_path / "items").iterdir()}
    for number in range(1, 5):
        draft = releases.draft(spark)
        draft.replace("items", spark.createDataFrame([(number, "x")], "id bigint, name string"))
        draft.publish()
    files = {number: own["items"][0] for number, own in releases.folders(spark).items()}
    with releases.held(spark, 2):
        # Another run's files are left to their owner.
        assert Releases(target, TABLES).expire(spark, keep=1) == sorted([files[1], files[3]])
        assert releases.numbers(spark) == [2, 4] and len(folders()) == 4
        assert releases.expire(spark, keep=1) == [] and len(folders()) == 2
        assert _items(releases, spark, 2) == [(2, "x")]
    releases.expire(spark, keep=1)
    assert releases.numbers(spark) == [4] and len(folders()) == 1 and _items(releases, spark) == [(4, "x")]
    with pytest.raises(KeyError):
        releases.read(spark, "items", 2)


def test_release_comparison_follows_every_article(spark, odd_dir):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.published_releases(spark, odd_dir).collect()}
    history = jobs.article_history(spark, odd_dir).collect()
    before = {}
    for release, sources in enumerate([("archive",), ("archive", "wire"), ("archive", "wire", "correction")], 1):
        last = {}
        for r in sorted(history, key=lambda r: r["version"]):
            if r["source"] in sources:
                last[r["article_id"]] = r
        now = {i: r["category"] for i, r in last.items() if r["publish_date"]}
        total = lambda at, category: sum(v[at] for k, v in found.items() if k[:2] == (release, category))
        for category in {*now.values(), *before.values()}:
            inside, earlier = {i for i in now if now[i] == category}, {i for i in before if before[i] == category}
            assert total(0, category) == len(inside)
            assert total(0, category) == len(earlier) + total(1, category) - total(2, category)
        before = now
    assert all(v[0] == v[1] and v[2] == 0 for k, v in found.items() if k[0] == 1)
    assert {k[2] for k in found} == {"Positive", "Neutral", "Negative"}
