"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints are compared through a pivot table: the Hamming distances of each
fingerprint to a set of reference fingerprints. Two fingerprints at distance d
differ by at most d in every column of that table.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.stored import keep_documents, stored

SEED = 42
_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str, words: int = 3, block: int = 100_000) -> int:
    """The 64-bit SimHash of ``text`` over shingles of ``words`` words.

    A-Z are lower-cased, words are runs of anything but ASCII whitespace, and
    repeated shingles count each time. A bit is set if it is set in more than
    half of the shingles' XXH64 values. A text of fewer words is one shingle,
    and one without words has fingerprint 0. Long texts are hashed in blocks.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    total = len(tokens) - width + 1
    counts = np.zeros((8, 256), np.int64)
    for start in range(0, total, block):
        part = tokens[start:start + min(block, total - start) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BYTE_BITS).ravel() * 2 > total
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = 3) -> Column:
    """``fingerprint`` of each text as a signed bigint; null counts as empty."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", words) for t in texts], dtype="uint64").astype("int64")

    return hashed(text)


def _flips(bits: int, up_to: int) -> list[int]:
    """Every mask of at most ``up_to`` of ``bits`` bits, as signed 64-bit numbers."""
    masks = [sum(1 << i for i in chosen) for n in range(up_to + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _pivots(count: int) -> list[int]:
    return [int(np.uint64(xxhash.xxh64_intdigest(bytes([i]), SEED)).astype(np.int64)) for i in range(count)]


def possible_partners(points: DataFrame, max_bits: int, pivots: int) -> DataFrame:
    """The fingerprints (column ``fp``) that the pivot table can't rule out.

    Fingerprints within ``max_bits`` share two of ``max_bits + 2`` bit blocks.
    Among those that share two blocks, one that has no other within ``max_bits``
    of it in some pivot column has no partner there. The counts run over sorted
    pivot distances, so no pair is ever listed.
    """
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [F.shiftrightunsigned("fp", lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = F.array(*(F.struct(F.lit(n).alias("pair"), x.alias("x"), y.alias("y"))
                     for n, (x, y) in enumerate(combinations(blocks, 2))))
    rows = points.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    group = Window.partitionBy("pair", "x", "y")
    rows = rows.withColumn("near", F.count(F.lit(1)).over(group)).filter("near > 1")
    for pivot in _pivots(pivots):
        rows = (rows.withColumn("far", F.bit_count(F.col("fp").bitwiseXOR(F.lit(pivot))))
                .withColumn("near", F.count(F.lit(1)).over(group.orderBy("far").rangeBetween(-max_bits, max_bits)))
                .filter("near > 1"))
    return rows.select("fp").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    max_bits: int = 2, pivots: int = 8) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns one row per document: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links. Equal fingerprints
    are one point from the start, so copies cost nothing. ``max_bits`` is even.

    Points that survive the pivot table are verified without listing pairs: two
    fingerprints are within ``max_bits`` exactly if flipping up to half that
    many bits in each can make them equal. Each such meeting point gathers a
    bounded number of fingerprints, however many copies a text has.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with a null id are given a component of the others they match.
    """
    return _members(docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text")),
                    words, max_bits, pivots).select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def _members(docs: DataFrame, words: int, max_bits: int, pivots: int = 8) -> DataFrame:
    """The columns of ``docs`` but ``_text``, with ``fp``, ``component`` (a fingerprint) and ``component_id``."""
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    prints = stored(docs.withColumn("fp", fingerprint_column(F.col("_text"), words)).drop("_text"), "fingerprints")
    points = prints.groupBy("fp").agg(F.min("_id").alias("first_id"))
    masks = F.array(*map(F.lit, _flips(64, max_bits // 2)))
    meeting = (possible_partners(points.select("fp"), max_bits, pivots)
               .select("fp", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fp")))).alias("at")))
    links = (meeting.withColumn("hub", F.min("fp").over(Window.partitionBy("at")))
             .filter("fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b")))
    linked = connected_components(links)
    # A component is named by the smallest document, not by the smallest fingerprint.
    named = (points.join(linked, F.col("fp") == F.col("node"), "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(names, "component").select("fp", "component", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Documents are told apart by id and text together, so null and repeated ids
    lose no group.
    """
    key = F.concat_ws(":", F.coalesce(F.col(id_col).cast("bigint").cast("string"), F.lit("null")),
                      F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"), key.alias("_own"))
    first = (_members(rows, words, max_bits).filter(F.col("_id").eqNullSafe(F.col("component_id")))
             .groupBy("component").agg(F.min("_own").alias("_own")))
    return keep_documents(docs, key, first.select("_own"))
