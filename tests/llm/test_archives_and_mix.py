"""Web archives read back what was written, and the mix meets its targets; all rows are made up."""

from __future__ import annotations

import base64
import hashlib
import random

from pyspark.sql import functions as F

from tidings.llm import mixing, warc

PAGES = [(i, f"http://example.com/{i}", html) for i, html in enumerate(
    ["<p>a</p>", "<p>b</p>", "<p>a</p>", "", None, "é" * 9_000, "<p>a</p>", "\r\n\r\n"])]


def archive(spark, rows, folder, **options):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    manifest = warc.write_archives(pages, str(folder), **options)
    return manifest, warc.read_archives(spark, str(folder), manifest).collect()


def test_round_trip(spark, tmp_path):
    manifest, got = archive(spark, PAGES, tmp_path / "a", shard_bytes=10_000, file_bytes=300)
    want = {}
    for i, url, html in PAGES:
        data = (html or "").encode()
        first = min(j for j, _, h in PAGES if (h or "") == (html or ""))
        want[i] = (url, "response" if i == first else "revisit", base64.b32encode(hashlib.sha1(data).digest()).decode(),
                   len(data), None if i == first else first, data if i == first else None)
    assert {r.page_id: (r.url, r.record_type, r.payload_digest, r.payload_bytes, r.refers_to,
                        None if r.payload is None else bytes(r.payload)) for r in got} == want
    assert manifest.count() > 1
    assert sorted(p.name for p in (tmp_path / "a").glob("*.gz")) == sorted(r.name for r in manifest.collect())


def test_files_do_not_depend_on_the_run(spark, tmp_path):
    first, _ = archive(spark, PAGES, tmp_path / "a", shard_bytes=9_000)
    second, _ = archive(spark, PAGES[::-1], tmp_path / "b", shard_bytes=9_000)
    digests = lambda m: sorted((r.name, r.sha256) for r in m.collect())
    assert digests(first) == digests(second)


def test_repeated_rows_odd_urls_and_no_pages(spark, tmp_path):
    rows = [(1, None, "x"), (1, None, "x"), (2, "http://a b\r\nc", "x")]
    _, got = archive(spark, rows, tmp_path / "a")
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got if r.refers_to) == [(1, "revisit", 1), (2, "revisit", 1)]
    assert len(got) == 3 and {r.url for r in got} == {"urn:page:1", "http://abc"}
    assert archive(spark, [], tmp_path / "b")[1] == []


def plain_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, open_, target = sum(sizes.values()), set(sizes), {}
    while True:
        share = (total - sum(target.values())) / (sum(weight[s] for s in open_) or 1)
        over = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in over}
        open_ -= over


def test_mix(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "ä", "Z", None]), " ".join(["w"] * rng.randrange(60))) for i in range(800)]
    rows += [(900, "tiny", "one two"), (901, "empty", None), (902, "a", "w w " * 400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = mixing.mix_sources(docs, cells=8).collect()
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes, (5, 2, 1), 3)
    assert len(got) == len(rows)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - want[source]) < 1e-6 and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
        assert all(0 <= r.taken <= 3 * r.size for r in got)
    again = mixing.mix_sources(docs.repartition(5), cells=8).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_prefers_quality(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w w w") for i in range(2_000)], "doc_id bigint, source string, text string")
    quality = spark.createDataFrame([(i, 4.0 if i % 4 < 2 else 0.25) for i in range(2_000)], "doc_id bigint, weight double")
    got = mixing.mix_sources(docs, (1, 3), quality=quality).filter("source = 'a' and taken > 0").collect()
    assert sum(r.doc_id % 4 < 2 for r in got) > 0.8 * len(got)


def test_mix_of_null_and_repeated_ids(spark):
    # Made-up texts of 1 to 60 words under few ids; the columns' names clash with inner ones.
    rows = [([None, 1, 2][i % 3], " ".join(["w"] * (i % 60 + 1)) + f" {i // 2}", "ab"[i % 2], i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id long")
    runs = [sorted(map(tuple, mixing.mix_sources(docs.orderBy(F.rand(n)), cells=4).collect()), key=repr) for n in range(3)]
    assert runs[0] == runs[1] == runs[2]
    kept = mixing.take_mix(docs, cells=4).collect()
    assert len({r["_id"] for r in kept}) == len(kept) and kept[0].asDict().keys() == {*docs.columns, "mix_epochs", "mix_words"}
    assert all(0 < r["mix_words"] <= 3 * len(r["text"].split()) for r in kept)
    assert sum(r["mix_words"] for r in kept) == sum(r[-1] for r in runs[0])
