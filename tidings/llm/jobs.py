"""The corpus operators applied to the tables of a folder.

``folder`` holds ``documents.parquet`` (doc_id, text, source), ``pages.parquet``
(page_id, url, html), ``benchmark.parquet`` (item_id, text) and ``labels.parquet``
(doc_id, quality, toxic).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import (decontaminate, exact_dedup, licences, mixing, packing, passages, pii, simhash, token_counts,
                         toxicity, warc)
from tidings.llm import vector_codes as compression
from tidings.operators.lookup import bounded_broadcast
from tidings.session import fresh_work_dir

#: Quality weights of labelled documents in the mix; others count as 1.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the exact formats, all spans."""
    model = pii.fit_span_model(spark)
    rows = _table(spark, folder, "documents").select(
        "doc_id", pii.personal_spans(F.col("text"), model).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                       joined(F.col("found")).alias("spans"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licences that its lines name."""
    return licences.find_licences(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document under a unigram vocabulary.

    ``vocabulary`` is a SentencePiece file, by default ``piece_bpe_32k.model`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = token_counts.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return _table(spark, folder, "documents").select(
        "doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list their records."""
    target = fresh_work_dir(spark, "warc")
    manifest = warc.write_archives(_table(spark, folder, "pages"), target)
    return warc.read_archives(spark, target, manifest, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=2)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the equal one that stays and the size of its group."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def held_out() -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model fitted to the labels of the documents that aren't held out."""
    return toxicity.fit_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for each document."""
    model = toxicity_model(spark, folder)
    return (_table(spark, folder, "documents")
            .select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling weight of each labelled document."""
    weight = F.create_map(*(F.lit(x) for pair in QUALITY_WEIGHTS.items() for x in pair))
    return _table(spark, folder, "labels").select("doc_id", weight[F.col("quality")].alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"), quality=quality_weights(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 50-byte strings that earlier ones have too."""
    return (passages.repeated_passages(_table(spark, folder, "documents"), window=50, keep_text=False)
            .select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer, end_id=1, length=2048).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as 16 codebook numbers, with its error and that of its label."""
    found = compression.compress_vectors(_table(spark, folder, "embeddings"), parts=16, entries=64, rounds=2)
    books = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = found.codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (found.codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                    F.lit(books).alias("codebooks_sha256")))
