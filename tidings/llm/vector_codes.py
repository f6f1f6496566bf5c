"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means over all vectors. From the second pass on,
vectors know their last entry, and the search follows Ball k-means (Xia and
others, 2020): an entry and the farthest of its parts span a ball; only entries
whose distance is at most the ball's diameter are neighbours. Parts near the
centre can't have another nearest entry and are left alone; the rings
further out are compared with the neighbours that can reach them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.stored import stored


@dataclass(frozen=True)
class VectorCodes:
    """``codes``: the id, ``label``, ``codes`` (a byte a part) and ``error`` of each vector;
    ``codebooks``: the entries' components as an array of part, entry and position."""

    codes: DataFrame
    codebooks: np.ndarray


def _distance(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    return ((points - entry) ** 2).sum(axis=-1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each point, the lower of equal ones, and the squared distance."""
    codes, best = np.zeros(len(points), np.int64), _distance(points, entries[0])
    for k in range(1, len(entries)):
        found = _distance(points, entries[k])
        closer = found < best
        codes[closer], best[closer] = k, found[closer]
    return codes, best


def moved_entries(points: np.ndarray, entries: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``nearest_entries`` for points whose nearest entry was ``last`` before the entries moved.

    By the triangle inequality an entry can only be as near to a point as the
    point's own one if the two entries are at most twice that distance apart.
    """
    own = _distance(points, entries[last])
    codes, best = last.copy(), own.copy()
    for k in np.unique(last):
        ring = np.flatnonzero(last == k)
        apart = _distance(entries, entries[k])
        neighbours = np.flatnonzero(apart <= 4 * own[ring].max())
        for other in neighbours[np.argsort(apart[neighbours], kind="stable")]:
            if other == k:
                continue
            ring = ring[4 * own[ring] >= apart[other]]  # what lies further inside is settled
            found = _distance(points[ring], entries[other])
            closer = (found < best[ring]) | (found == best[ring]) & (other < codes[ring])
            codes[ring[closer]], best[ring[closer]] = other, found[closer]
    return codes, best


def _components(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """Scaled whole components, a row for each vector, within what 64-bit distances can hold."""
    most = 2 ** ((61 - size.bit_length()) // 2)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(values, -most, most).astype(np.int64).reshape(-1, size)


def _assigned(rows: DataFrame, codebooks: np.ndarray, scale: int, first: bool) -> DataFrame:
    """``rows`` with ``codes`` and ``error`` under ``codebooks``; unless ``first``, they have codes already."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _components(batch["vector"], parts * width, scale).reshape(-1, parts, width)
            if not first:
                last = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            found = [nearest_entries(points[:, p], codebooks[p]) if first else
                     moved_entries(points[:, p], codebooks[p], last[:, p]) for p in range(parts)]
            codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(np.sum([d for _, d in found], axis=0))], ["id", "label", "vector", "codes", "error"])

    kept = rows.select("id", "label", "vector")
    return rows.mapInArrow(assign, ", ".join(f"{c} {t}" for c, t in kept.dtypes) + ", codes binary, error bigint")


def _moved(rows: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """``codebooks`` with each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = _components(batch["vector"], parts * width, scale).reshape(-1, parts, width)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts):
                np.add.at(sums[p], codes[:, p], points[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        p, k = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p), pa.array(k), pa.array(counts[p, k]), pa.array(list(sums[p, k]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    # A row for each used entry and task, then one for each used entry.
    found = (rows.select("vector", "codes").mapInArrow(add, "part long, entry long, n long, sums array<long>")
             .groupBy("part", "entry")
             .agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width))))
    codebooks = codebooks.copy()
    for part, entry, n, *sums in found.collect():
        codebooks[part, entry] = [s // n for s in sums]
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> VectorCodes:
    """Fit a codebook for each of ``parts`` equal parts of the vectors and code every vector.

    Components count as ``floor(scale * x)``. A codebook starts as that part of
    the ``entries`` vectors (256 at most) with the smallest ids; in each of
    ``rounds`` all vectors are assigned and the entries moved to the means of
    their parts. A last assignment gives ``codes`` and ``error``, the squared
    distances summed over the parts.

    Vectors that are null or hold null or non-finite components are dropped, and so are those of
    another size than most (of equally frequent sizes, the larger counts). The
    size must be a multiple of ``parts``. Rows with null or equal ids are vectors of
    their own; null ids are the largest. Components too large for exact 64-bit
    distances count as the largest that is not. Without vectors there are no rows and no entries.
    """
    finite = F.forall(F.col("vector"), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite))
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        empty = rows.withColumns({"codes": F.lit(b""), "error": F.lit(0).cast("bigint")}).drop("vector")
        return VectorCodes(empty.withColumnRenamed("id", id_col), np.zeros((parts, 0, 0), np.int64))
    size = most["size"]
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    rows = rows.filter(F.size("vector") == size)
    start = rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).toArrow()
    codebooks = _components(start["vector"].combine_chunks(), size, scale).reshape(-1, parts, size // parts).swapaxes(0, 1)
    for k in range(rounds):
        rows = stored(_assigned(rows, codebooks, scale, first=k == 0), "vector-codes")
        codebooks = _moved(rows, codebooks, scale)
    rows = stored(_assigned(rows, codebooks, scale, first=rounds == 0).drop("vector"), "vector-codes")
    return VectorCodes(rows.withColumnRenamed("id", id_col), codebooks)
