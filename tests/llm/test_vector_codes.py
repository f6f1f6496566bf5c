"""Vector codes against plain k-means with every distance computed."""

from __future__ import annotations

import numpy as np
import pytest

from tidings.llm import vector_codes


def _plain(points: np.ndarray, parts: int, entries: int, rounds: int):
    """``points``: scaled whole vectors by ascending id. Returns codes, errors and codebooks."""
    cut = points.reshape(len(points), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()

    def assign():
        apart = ((cut[:, :, None, :] - books[None]) ** 2).sum(-1)
        return apart.argmin(-1), apart.min(-1).sum(-1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for k in range(books.shape[1]):
                own = cut[codes[:, p] == k, p]
                if len(own):
                    books[p, k] = own.sum(0) // len(own)
    return *assign(), books


@pytest.mark.parametrize("rounds", [0, 1, 3])
def test_codes_match_plain_kmeans(spark, rounds):
    draw = np.random.default_rng(rounds)
    # Few distinct values give many equal distances; repeated vectors give equal entries.
    values = draw.integers(-6, 7, (300, 8)) / 256
    values[40:60] = values[0]
    rows = [(i, i % 3 or None, v.tolist()) for i, v in enumerate(values)]
    odd = [(7, 1, None), (8, 1, [0.1] * 7 + [None]), (9, 1, [float("nan")] * 8), (10, 1, [float("inf")] * 8),
           (11, 1, [0.5] * 4), (12, 1, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(5)
    found = vector_codes.compress_vectors(df, parts=4, entries=12, rounds=rounds)
    codes, errors, books = _plain(np.floor(values * 256).astype(np.int64), 4, 12, rounds)
    got = sorted((r["vec_id"], bytes(r["codes"]), r["error"], r["label"]) for r in found.codes.collect())
    assert [g[:3] for g in got] == [(i, bytes(c.tolist()), int(e)) for i, (c, e) in enumerate(zip(codes, errors))]
    assert [g[3] for g in got] == [r[1] for r in rows]
    assert (found.codebooks == books).all()


def test_moved_entries_agree_with_full_search():
    draw = np.random.default_rng(1)
    points, entries = draw.integers(-20, 20, (2000, 3)), draw.integers(-20, 20, (40, 3))
    last = draw.integers(0, 40, 2000)
    for mine, full in zip(vector_codes.moved_entries(points, entries, last), vector_codes.nearest_entries(points, entries)):
        assert (mine == full).all()


def test_null_ids_huge_components_and_no_rows(spark):
    schema = "vec_id long, label int, embedding array<float>"
    rows = [(None, 1, [1e30, -1e30]), (1, None, [0.0, 0.0]), (1, None, [0.0, 0.0])]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=2, entries=2)
    assert sorted((r["vec_id"] or 0, r["error"] >= 0) for r in found.codes.collect()) == [(0, True), (1, True), (1, True)]
    none = vector_codes.compress_vectors(spark.createDataFrame([(1, 1, None)], schema), parts=2)
    assert none.codes.collect() == [] and none.codes.columns == found.codes.columns
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=4)
