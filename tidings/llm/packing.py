"""Packing: the tokens of all documents in one row, cut into sequences of equal length.

Documents are turned into token ids once, partition by partition. The partitions'
token totals, summed up, say where each partition starts in the whole row of
tokens, and so where every document lies; each document is then cut where a
sequence ends.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.stored import stored
from tidings.operators.lookup import bounded_broadcast

#: Words whose ids a Python worker keeps; beyond that it starts anew. Results don't depend on it.
KEPT_WORDS = 1_000_000
_CLOSING = ".,;:!?"


class WordIds:
    """Token ids of texts, with each word tokenized once.

    If the tokenizer drops white space, a text is the row of its words, and a
    word with closing marks is the word and the marks. Other tokenizers get
    whole texts.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}
        a, b, mark, both, upper = self._encode(["it", "was", ",", "it,\n was", "IT"])
        self.by_word = both == a + mark + b
        self.any_case = upper == a

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _parts(self, word: str) -> tuple[str, ...]:
        """What ``word`` is looked up as; "<" may begin a special token, which counts as it stands."""
        body = word.rstrip(_CLOSING)
        if "<" in word or not body[-1:].isalnum():
            return (word,)
        marks = word[len(body):]
        if self.any_case and body.isascii():
            body = body.lower()
        return (body, marks) if marks else (body,)

    def look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known = self.known
        parts = {w: self._parts(w) for w in words if w not in known}
        new = list({p for each in parts.values() for p in each if p not in known})
        known.update(zip(new, self._encode(new)))
        known.update((w, b"".join(known[p] for p in each)) for w, each in parts.items())
        return [known[w] for w in words]

    def ids(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as little-endian 32-bit numbers in one binary value."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.by_word:
            return pa.array(self._encode(texts.to_pylist()), pa.large_binary())
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        found = pa.array(self.look_up(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
        # The words' ids lie one after another, so a text's ids are a slice from its first word to its last.
        _, ends, data = found.buffers()
        at = np.frombuffer(ends, np.int64)[found.offset:] if len(found) else np.zeros(1, np.int64)
        cuts = at[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cuts.tobytes()), data])


def _word_ids(model: str) -> WordIds:
    """The words known to this Python worker, which outlives its tasks."""
    kept = sys.__dict__.setdefault("_tidings_word_ids", {})
    if kept.get("model") != model:
        kept |= {"model": model, "words": WordIds(model)}
    return kept["words"]


def document_ids(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of each document and its place among those of its partition.

    ``tokenizer`` is the path of a tokenizer file. Returns the id, ``ids``
    (binary, little-endian 32-bit numbers, ``end_id`` last), ``doc_tokens``, ``part``
    and ``part_start``, the tokens before it in the partition. Null texts count as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = _word_ids(model), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), 500):  # few enough to hold their words at once
                some = batch.slice(i, 500)
                ids = words.ids(some["_text"])
                tokens = pc.add(pc.divide(pc.binary_length(ids), 4), 1).cast(pa.int64())
                ends = before + np.cumsum(tokens.to_numpy())
                starts = pa.array(ends - tokens.to_numpy())
                before = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [some["_id"], ids.cast(pa.binary()), tokens, pa.array([part] * len(some), pa.int32()), starts],
                    ["_id", "ids", "doc_tokens", "part", "part_start"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    end = F.lit(end_id.to_bytes(4, "little"))
    return (rows.mapInArrow(encode, f"_id {id_type}, ids binary, doc_tokens bigint, part int, part_start bigint")
            .select(F.col("_id").alias(id_col), F.concat("ids", end).alias("ids"), "doc_tokens", "part", "part_start"))


def _sequences(start: Column, end: Column, total: int, length: int) -> Column:
    """The sequences that the tokens from ``start`` to ``end`` lie in, as structs of id, first and last + 1."""
    full = total // length
    number = lambda x: F.lit(x).cast("bigint")
    whole = F.when(start < full * length, F.transform(
        F.sequence(F.floor(start / length), F.floor((F.least(end, number(full * length)) - 1) / length)),
        lambda k: F.struct(k.alias("id"), (k * length).alias("first"), ((k + 1) * length).alias("until"))))
    rest, at = [], full * length
    for bit in reversed(range((total - at).bit_length())):
        if (total - at) >> bit:
            rest.append(F.struct(number(full + len(rest)).alias("id"), number(at).alias("first"),
                                 number(at + 2 ** bit).alias("until")))
            at += 2 ** bit
    if not rest:
        return whole
    inside = F.filter(F.array(*rest), lambda s: (s["first"] < end) & (s["until"] > start))
    return F.concat(F.coalesce(whole, F.filter(F.array(*rest), lambda s: F.lit(False))), inside)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack the tokens of all documents into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file; ``end_id`` follows each document.
    Returns a row for each piece of a document: the id, ``start`` (the
    document's tokens before it), ``ids`` (binary, little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every token is in exactly one piece. All sequences are full; what is left at the
    end is cut into lengths that are powers of two, so nothing needs padding.

    Null and empty texts are the end id alone. Rows with null or equal ids are
    documents of their own. No documents give no pieces.
    """
    rows = stored(document_ids(docs, tokenizer, end_id, id_col, text_col)
                  .select(F.col(id_col).alias("_id"), "ids", "doc_tokens", "part", "part_start"), "tokens")
    totals = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("doc_tokens")).alias("tokens"))
    # One row for each partition of the documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(totals.select(F.col("part").alias("_part"), "tokens",
                                   F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset")), "offsets")
    total = offsets.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    placed = (rows.join(bounded_broadcast(offsets.drop("tokens"), 2_000_000), F.col("part") == F.col("_part"))
              .withColumn("from", F.col("offset") + F.col("part_start"))
              .withColumn("to", F.col("from") + F.col("doc_tokens")))

    def piece(sequence: Column) -> Column:
        first = F.greatest(sequence["first"], F.col("from"))
        start = first - F.col("from")
        size = F.least(sequence["until"], F.col("to")) - first
        return F.struct(start.alias("start"), F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
                        sequence["id"].alias("sequence_id"), (first - sequence["first"]).alias("offset"))

    pieces = F.transform(_sequences(F.col("from"), F.col("to"), total, length), piece)
    return (placed.select("_id", "doc_tokens", F.explode(pieces).alias("piece"))
            .select(F.col("_id").alias(id_col), "piece.start", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset"))
