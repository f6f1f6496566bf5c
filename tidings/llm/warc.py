"""Web archives (WARC 1.1): a sharded writer whose files don't depend on the run, and a reader."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from gzip import GzipFile
from math import ceil

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.stored import stored

MANIFEST = "name string, temporary string, shard int, records bigint, bytes bigint, sha256 string"
RECORDS = ("page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
           "refers_to bigint, payload binary")
_SPACE = uuid.UUID("5c1d3f0e-2f7b-5d0a-9a57-6c0f1f0f7e11")  # of the record ids derived from page ids


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member, with new headers and digests.

    A revisit has the HTTP headers of its page and no payload. The same page
    gives the same bytes in any run.
    """
    name = lambda n: f"<{uuid.uuid5(_SPACE, str(n)).urn}>"
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c for c in url or "" if c > " ") or f"urn:page:{page_id}"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)),
            ("WARC-Date", date), ("WARC-Target-URI", uri),
            ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"), ("WARC-Block-Digest", f"sha1:{_digest(block)}"),
            ("Page-ID", page_id)]
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", name(refers_to)), ("Refers-To-Page-ID", refers_to)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)  # a gzip member without a time stamp
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def _sharded(rows: DataFrame, keys: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Add the column ``shard``: ranges of page ids with about ``shard_bytes`` of payload.

    The bounds come from a sample chosen by a hash of the ids (about 50,000 at
    most), so they depend on the pages only, not on how Spark reads them.
    """
    pages, size = keys.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = max(1, ceil(size / shard_bytes))
    step = max(1, pages // 50_000)
    sample = keys.filter(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).select("page_id").orderBy("page_id")
    ids = np.array([r[0] for r in sample.collect()], np.int64)
    bounds = ids[[len(ids) * i // shards for i in range(1, shards)]] if len(ids) else ids

    @F.pandas_udf("int")
    def shard_of(page_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_ids.to_numpy(), "right").astype(np.int32))

    return rows.withColumn("shard", shard_of("page_id")), shards


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0, shard_bytes: int = 64 << 20,
                   file_bytes: int = 1 << 30, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the manifest.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest id is a response and the others revisit it. Records are sorted by
    page id; a shard is written by one task, which starts a new file once the
    compressed size reaches ``file_bytes``.

    Files are first written under names of the task attempt. When all are
    complete, the manifest is stored, and a second step gives the files that it
    lists their final names; what lost attempts left behind is never read.
    ``folder`` is a path that pyarrow opens on every executor.

    A null html is an empty payload, a null url a ``urn:page:`` name. Rows with a
    null id are written as page -1. Of rows repeated with the same id and
    payload, the first is a response and the others revisit it.
    """
    rows = pages.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("page_id"),
                        F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    keys = stored(rows.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("size")),
                  "page-digests")
    # Only repeated payloads need a mark; the marks travel to their pages with the range sort.
    first = (keys.filter(F.col("size") >= min_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    marks = (keys.join(first, "digest").select("page_id", "digest", "refers_to").distinct()
             .select("page_id", F.col("digest").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to"))
    rows, shards = _sharded(rows.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(marks),
                            keys, shard_bytes)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        attempt, out, done = uuid.uuid4().hex, None, []

        def close() -> None:
            out.close()
            done.append((name, temporary, shard, records, size, sha.hexdigest()))

        shard, marked, marks, answered = -1, None, {}, set()
        for batch in batches:
            for page, url, html, refers_to, to in batch[["page_id", "url", "html", "refers_to", "shard"]].itertuples(
                    index=False, name=None):
                if page != marked:
                    marked, marks, answered = page, {}, set()
                if html is None:  # a mark: its digest is in place of the url
                    marks[url] = int(refers_to)
                    continue
                if to != shard or size >= file_bytes:
                    if out:
                        close()
                    part = part + 1 if to == shard else 0
                    shard, records, size, sha = to, 0, 0, hashlib.sha256()
                    name = f"pages-{shard:06}-{part:04}.warc.gz"
                    temporary = f"attempt-{attempt}-{name}"
                    out = store.open_output_stream(f"{root}/{temporary}")
                payload = html.encode("utf-8", "surrogatepass")
                digest = hashlib.sha256(payload).hexdigest() if marks else None
                target = marks.get(digest)
                if target == page and digest not in answered:  # repeated rows revisit the first
                    target = None
                    answered.add(digest)
                data = record(page, url, payload, target, date)
                out.write(data)
                sha.update(data)
                records, size = records + 1, size + len(data)
        if out:
            close()
        yield pd.DataFrame(done, columns=["name", "temporary", "shard", "records", "bytes", "sha256"])

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    manifest = stored(rows.repartitionById(shards, F.col("shard"))
                      .sortWithinPartitions("shard", "page_id", F.col("html").isNotNull(), "html")
                      .mapInPandas(written, MANIFEST), "warc-manifest")

    def renamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch["name"], batch["temporary"]):
                if store.get_file_info(f"{root}/{temporary}").type == fs.FileType.File:
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch

    return stored(manifest.mapInPandas(renamed, MANIFEST), "warc-committed")


def _read(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one archive file, each checked against its digests."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            head[key] = value
        block = stream.read(int(head["Content-Length"]))
        if head["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
            raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
        revisit = head["WARC-Type"] == "revisit"
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and (digest != _digest(payload) or size != len(payload)):
            raise ValueError(f"payload of {head['WARC-Record-ID']} is damaged")
        yield (int(head["Page-ID"]), head["WARC-Target-URI"], head["WARC-Type"], digest, size,
               int(head["Refers-To-Page-ID"]) if revisit else None, None if revisit else payload)


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files that ``manifest`` lists, one row each.

    A file is read as a stream by one task. Damaged records raise an error.
    Without ``payloads`` the column is null.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["name"]:
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}") as raw, GzipFile(fileobj=raw) as unpacked:
                    for row in _read(io.BufferedReader(unpacked, 1 << 20)):
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(rows[-1][-1] or b"") + 200
                        if held > 8 << 20:
                            yield _frame(rows, columns)
                            rows, held = [], 0
                if rows:
                    yield _frame(rows, columns)

    files = max(1, manifest.count())
    return manifest.select("name").repartition(files, "name").mapInPandas(records, RECORDS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
