"""Repeated passages: every byte that also stands in an earlier document.

Documents are dealt to chunks by their id, and cut into fragments in a way that
depends on the text alone: each window of ``window`` bytes belongs to the
fragment of its smallest 16-byte hash. Equal windows so meet in one bucket,
wherever they stand, and a suffix array over the bucket's fragments finds them.
A phrase that is common in ever different surroundings gives very many fragments
with one hash. Their windows are dealt out one by one, each by its own content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
LONGEST = 128  # windows in a fragment; longer stretches are cut, their windows stay whole
_U = np.uint64
_LAST_ID = 2 ** 63 - 1

SENT = "bucket int, chunk int, payload binary"
SPANS = "chunk int, payload binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number."""
    out = data.astype(_U)
    for step in (1, 2, 4):
        out = out[:-step] | (out[step:] << _U(8 * step))
    return out


def cut(data: np.ndarray, ends: np.ndarray, window: int,
        block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents (joined bytes and where each ends) into fragments.

    Returns for each fragment its first byte, its number of windows, and the
    hash that its windows have in common. Windows never cross documents. The
    bytes are worked on in blocks, so a very long document needs no more memory.
    """
    parts = [_cut(data[a:a + block + window - 1], ends[np.searchsorted(ends, a, "right"):] - a, window)
             for a in range(0, max(len(data) - window + 1, 0), block)]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, _U)
    starts, windows, lows = zip(*parts)
    return np.concatenate([s + i * block for i, s in enumerate(starts)]), np.concatenate(windows), np.concatenate(lows)


def _cut(data: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data) - window + 1
    words = _words(data)
    low = _mixed((words[:len(words) - GRAM + 8] * _U(0x9E3779B97F4A7C15)) ^ _mixed(words[GRAM - 8:]))
    width, have = window - GRAM + 1, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    low = np.minimum(low[:n], low[width - have:width - have + n])
    inside = np.ones(n, bool)
    for end in ends[ends < len(data)].tolist():
        inside[max(0, end - window + 1):end] = False
    new = inside.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    at = np.flatnonzero(new)
    stop = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False)) + 1
    pieces = -(-(stop - at) // LONGEST)
    which = np.repeat(np.arange(len(at)), pieces)
    start = at[which] + (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * LONGEST
    return start, np.minimum(stop[which] - start, LONGEST), low[at[which]]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    firsts = np.cumsum(lengths) - lengths
    return np.repeat(starts - firsts, lengths) + np.arange(int(lengths.sum()))


def _text_numbers(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each range of bytes; equal ranges, and no others, share one."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(data[a:b], len(numbers))
                     for a, b in zip(starts.tolist(), (starts + lengths).tolist())], np.int64)


def _window_content(data: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit hash of the ``window`` bytes from each position on."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # overlapping, so it needs no memory
    out = np.zeros(len(at), _U)
    for step in [*range(0, window - 8, 8), window - 8]:
        out = _mixed((out ^ words[at + step]) * _U(0x9E3779B97F4A7C15) + _U(1))
    return out


def _window_numbers(data: np.ndarray, at: np.ndarray, content: np.ndarray, window: int) -> np.ndarray:
    """Numbers that only equal windows share, from their hashes ``content``.

    Windows that differ from the first one with their hash get a number each.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    _, first, number = np.unique(content, return_index=True, return_inverse=True)
    model, differ = at[first[number]], np.zeros(len(at), bool)
    for step in [*range(0, window - 8, 8), window - 8]:
        differ |= words[at + step] != words[model + step]
    number[differ] = len(first) + np.arange(int(differ.sum()))
    return number


def maximal_repeats(data: bytes, starts: np.ndarray, lengths: np.ndarray,
                    window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Repeats of at least ``window`` bytes in fragments, each with all its occurrences.

    Yields the length of a repeat and the positions in ``data`` where it starts.
    An enhanced suffix array (sorted suffixes and their common prefixes) is
    scanned with a stack that holds the open intervals of the common-prefix
    tree. An interval is a repeat that can't be extended to the right; it is put
    out if its occurrences differ to the left as well, or begin a fragment.
    """
    windows = lengths - window + 1
    at = _spread(starts, windows)
    stop = np.repeat(starts + lengths, windows)
    if len(at) < 2:
        return
    suffixes = [data[a:b] for a, b in zip(at.tolist(), stop.tolist())]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
    del suffixes
    first = np.repeat(starts, windows)[order]
    at, stop = at[order], stop[order]

    # Common prefixes of neighbours, eight bytes at a time.
    words = _words(np.frombuffer(data + bytes(16), np.uint8))
    most = np.minimum(stop[:-1] - at[:-1], stop[1:] - at[1:])
    common, open_, depth = most.copy(), np.arange(len(most)), 0
    while len(open_):
        open_ = open_[most[open_] > depth]
        differ = words[at[open_] + depth] ^ words[at[open_ + 1] + depth]
        found = differ != 0
        lowest = differ[found] & (~differ[found] + _U(1))
        same = np.log2(lowest.astype(float)).astype(np.int64) // 8
        common[open_[found]] = np.minimum(most[open_[found]], depth + same)
        open_, depth = open_[~found], depth + 8

    raw = np.frombuffer(data, np.uint8)
    left = np.where(at > first, raw[at - 1].astype(np.int64), -1 - np.arange(len(at)))  # a start differs from all
    changes = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))
    heights = np.append(common, 0)
    stack: list[tuple[int, int]] = []  # length of the common prefix, first suffix
    busy = np.flatnonzero((heights >= window) | (np.append(0, heights[:-1]) >= window))
    for i in busy.tolist():
        height, begin = int(heights[i]), i
        while stack and stack[-1][0] > height:
            length, begin = stack.pop()
            if changes[i] != changes[begin]:
                yield length, at[begin:i + 1]
        if height >= window and (not stack or stack[-1][0] < height):
            stack.append((height, begin))


def _pack(text: bytes, *numbers: np.ndarray) -> bytes:
    """Bytes and columns of integers, as differences, in one compressed value."""
    columns = [np.diff(x.astype(np.int64), prepend=0).tobytes() for x in numbers]
    body = b"".join(columns) + text
    return np.array([len(body), len(numbers[0]), len(numbers)], np.int64).tobytes() + pa.compress(
        body, codec="zstd", asbytes=True)


def _unpack(payload: bytes) -> list[np.ndarray]:
    size, rows, columns = np.frombuffer(payload, np.int64, 3).tolist()
    body = pa.decompress(payload[24:], size, codec="zstd", asbytes=True)
    numbers = [np.cumsum(np.frombuffer(body, np.int64, rows, 8 * rows * i)) for i in range(columns)]
    return [np.frombuffer(body, np.uint8, offset=8 * rows * columns), *numbers]


def _groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct value with its positions, in order."""
    order = np.argsort(values, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(part):
            yield int(values[part[0]]), part


def _smallest(text: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row, the smallest document that has its text; ``text`` numbers the texts."""
    least = np.full(int(text.max(initial=-1)) + 1, _LAST_ID)
    np.minimum.at(least, text, doc)
    return least[text]


class Chunk:
    """The documents of one chunk in the order of their ids, with their fragments."""

    def __init__(self, docs: pd.DataFrame, window: int, buckets: int) -> None:
        ids, texts = docs["id"].tolist(), docs["text"].tolist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
        self.ends = np.cumsum([len(texts[i]) for i in order], dtype=np.int64)
        self.start, windows, low = cut(self.data, self.ends, window)
        self.length = windows + window - 1
        self.doc = self.ids[np.searchsorted(self.ends, self.start, "right")]
        self.bucket = (low % _U(buckets)).astype(np.int64)
        # The rest of the hash, enough to tell the hashes of one bucket apart; the last bit is kept free.
        self.key = (_mixed(low) >> _U(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE)

    def keys(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By bucket: the fragments, and which of the bucket's distinct keys each has."""
        for bucket, part in _groups(self.bucket):
            yield bucket, part, np.unique(self.key[part], return_inverse=True)[1]


def _sent_keys(docs: pd.DataFrame, window: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """A chunk's distinct keys by bucket, then how many fragments have each (65,535 stands for more).

    The last bit of a key tells those that two of the chunk's documents have.
    """
    chunk = Chunk(docs, window, buckets)
    for bucket, part, which in chunk.keys():
        doc = chunk.doc[part]
        low, high = np.full(which.max() + 1, _LAST_ID), np.full(which.max() + 1, -_LAST_ID - 1)
        np.minimum.at(low, which, doc)
        np.maximum.at(high, which, doc)
        keys = (np.unique(chunk.key[part]) | (low < high)).astype(np.uint32)
        yield bucket, keys.tobytes() + np.minimum(np.bincount(which), 0xFFFF).astype(np.uint16).tobytes()


def _shared_keys(payloads: list[bytes], common: int) -> list[bytes]:
    """For each chunk's keys of one bucket, two rows of bits.

    The first marks keys that another document has as well, the second those
    with more than ``common`` fragments in all chunks.
    """
    sizes = [len(p) // 6 for p in payloads]
    keys = np.concatenate([np.frombuffer(p, np.uint32, n) for p, n in zip(payloads, sizes)])
    fragments = np.concatenate([np.frombuffer(p, np.uint16, n, 4 * n) for p, n in zip(payloads, sizes)])
    _, which, times = np.unique(keys & np.uint32(0xFFFFFFFE), return_inverse=True, return_counts=True)
    shared = (times[which] > 1) | (keys & np.uint32(1) > 0)
    many = np.bincount(which, fragments)[which] > common
    return [np.packbits(part).tobytes() for part in np.split(np.stack([shared, many]), np.cumsum(sizes)[:-1], axis=1)]


def _sent_fragments(docs: pd.DataFrame, shared: dict[int, bytes], window: int,
                    buckets: int) -> Iterator[tuple[int, bytes]]:
    """A chunk's fragments with shared keys by bucket, and under -1 the ranges settled here.

    Of equal fragments only those of the smallest document go out; the others
    are repeats as a whole. So a passage costs one row a chunk, however common.
    Fragments of common keys go out as windows, to buckets from ``buckets`` on.
    """
    chunk = Chunk(docs, window, buckets)
    keep, many, later = np.zeros((3, len(chunk.start)), bool)
    raw = chunk.data.tobytes()
    for bucket, part, which in chunk.keys():
        if bucket in shared:
            count = int(which.max()) + 1
            bits = np.unpackbits(np.frombuffer(shared[bucket], np.uint8), count=2 * count).astype(bool)
            keep[part], many[part] = bits[:count][which], bits[count:][which]
            own = part[keep[part]]
            later[own] = chunk.doc[own] > _smallest(_text_numbers(raw, chunk.start[own], chunk.length[own]), chunk.doc[own])
    if later.any():
        yield -1, _pack(b"", chunk.start[later], chunk.length[later])
    kept = np.flatnonzero(keep & ~later)
    yield from _sent_windows(chunk, kept[many[kept]], window, buckets)
    kept = kept[~many[kept]]
    for bucket, part in _groups(chunk.bucket[kept]):
        part = kept[part]
        text = chunk.data[_spread(chunk.start[part], chunk.length[part])].tobytes()
        yield bucket, _pack(text, chunk.start[part], chunk.length[part], chunk.doc[part], chunk.key[part])


def _sent_windows(chunk: Chunk, fragments: np.ndarray, window: int, buckets: int) -> Iterator[tuple[int, bytes]]:
    """The windows of ``fragments``, dealt by their content; equal ones are merged like fragments.

    Each distinct window is sent once, with all its places in the document that keeps it.
    """
    if not len(fragments):
        return
    windows = chunk.length[fragments] - window + 1
    at, doc = _spread(chunk.start[fragments], windows), np.repeat(chunk.doc[fragments], windows)
    content = _window_content(chunk.data, at, window)
    text = _window_numbers(chunk.data, at, content, window)
    later = doc > _smallest(text, doc)
    if later.any():
        yield -1, _pack(b"", at[later], np.full(int(later.sum()), window))
    at, doc, content, text = at[~later], doc[~later], content[~later], text[~later]
    for bucket, part in _groups((content % _U(buckets)).astype(np.int64)):
        _, first, which = np.unique(text[part], return_index=True, return_inverse=True)
        sent = chunk.data[_spread(at[part[first]], np.full(len(first), window))].tobytes()
        yield buckets + bucket, _pack(sent, at[part], doc[part], which)


def _repeated_windows(chunks: list[int], payloads: list[bytes], window: int) -> Iterator[tuple[int, bytes]]:
    """The windows of one bucket that an earlier document has too, by chunk.

    The suffix array gets each chunk's distinct windows as fragments of their own.
    """
    parts = [_unpack(p) for p in payloads]
    texts = [len(p[0]) // window for p in parts]
    chunk = np.repeat(chunks, [len(p[1]) for p in parts])
    which = np.concatenate([p[3] + before for p, before in zip(parts, np.cumsum([0, *texts]))])
    data, at, doc = (np.concatenate(x) for x in list(zip(*parts))[:3])
    owner, late = np.zeros(sum(texts), np.int64), np.zeros(sum(texts), bool)
    owner[which] = doc
    for _, places in maximal_repeats(data.tobytes(), np.arange(len(owner)) * window, np.full(len(owner), window), window):
        same = places // window
        late[same[owner[same] > owner[same].min()]] = True
    later = np.flatnonzero(late[which])
    for number, part in _groups(chunk[later]):
        yield number, _pack(b"", at[later[part]], np.full(len(part), window))


def _repeated(chunks: list[int], payloads: list[bytes], window: int) -> Iterator[tuple[int, bytes]]:
    """The repeated ranges among one bucket's fragments, by chunk."""
    parts = [_unpack(p) for p in payloads]
    chunk = np.repeat(chunks, [len(p[1]) for p in parts])
    data, start, length, doc, key = (np.concatenate(x) for x in zip(*parts))
    at = np.cumsum(length) - length
    text = _text_numbers(data.tobytes(), at, length)
    later = doc > _smallest(text, doc)
    found = [(chunk[later], start[later], length[later])]

    # One fragment of each text goes to the suffix array, if another text has its key.
    first = np.flatnonzero(~later)
    first = first[np.unique(text[first], return_index=True)[1]]
    _, which, times = np.unique(key[first], return_inverse=True, return_counts=True)
    first = first[times[which] > 1]
    begin = np.cumsum(length[first]) - length[first]
    owner = np.repeat(np.arange(len(first)), length[first])
    reach = np.zeros(len(owner), np.int64)  # how far a repeat of an earlier document goes from here
    joined = data[_spread(at[first], length[first])].tobytes()
    for size, places in maximal_repeats(joined, begin, length[first], window):
        holder = doc[first[owner[places]]]
        hit = places[holder > holder.min()]
        reach[hit] = np.maximum(reach[hit], size)
    hit = np.flatnonzero(reach)
    # What holds for a fragment holds for its equals in the same document.
    equal = np.flatnonzero(~later)
    equal = equal[np.argsort(text[equal], kind="stable")]
    low, high = (np.searchsorted(text[equal], text[first[owner[hit]]], side) for side in ("left", "right"))
    to = equal[_spread(low, high - low)]
    found.append((chunk[to], start[to] + np.repeat(hit - begin[owner[hit]], high - low), np.repeat(reach[hit], high - low)))

    chunk, start, length = (np.concatenate(x) for x in zip(*found))
    for number, part in _groups(chunk):
        yield number, _pack(b"", start[part], length[part])


def _without(docs: pd.DataFrame, ranges: list[bytes]) -> Iterator[tuple]:
    """Each document of a chunk with its repeated spans and without their bytes."""
    ids, texts = docs["id"].tolist(), docs["text"].tolist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
    data = np.frombuffer(b"".join(texts[i] for i in order), np.uint8)
    edge = np.zeros(len(data) + 1, np.int32)
    for payload in ranges:
        _, start, length = _unpack(payload)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    end = 0
    for i in order:
        begin, end = end, end + len(texts[i])
        own = gone[begin:end]
        turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
        kept = data[begin:end][~own].tobytes() if len(turns) else texts[i]
        yield ids[i], len(texts[i]), turns, kept


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                      chunk_bytes: int = 8 << 20, keep_text: bool = True, common: int = 10_000) -> DataFrame:
    """Find each byte covered by a ``window``-byte string that an earlier document has too.

    Earlier means a smaller id; overlaps count, and strings are judged on the
    texts as given. Returns one row per document: the id, ``n_bytes``,
    ``n_removed``, ``spans`` (array of start and end of each removed run, in
    bytes), ``kept_sha256`` and, with ``keep_text``, ``kept``: the bytes that
    remain, which may cut through a character.

    1. Each chunk of documents sends the keys of its fragments to their buckets
       and learns which ones other documents have.
    2. Only those fragments are sent; equal ones are merged before and after.
    3. In each bucket a suffix array over what still differs finds the repeats,
       and their ranges go back to the chunks.

    A key with more than ``common`` fragments would fill one bucket. Its windows
    are spread over further buckets instead, where equal ones meet and the same
    suffix array judges them: ``common`` decides where work is done, not how.

    Null and empty texts have no bytes. Rows with a null id come last. Rows
    repeated with the same id don't remove each other. ``window`` is 16 at least.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, ceil(size / chunk_bytes))
    # One shuffle of the texts serves all three steps that read them.
    rows = rows.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("chunk"), "id", "text")

    def keys(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(b, key[0], p) for b, p in _sent_keys(part, window, n)], columns=["bucket", "chunk", "payload"])

    def shared(part: pd.DataFrame) -> pd.DataFrame:
        return part.assign(payload=_shared_keys(part["payload"].tolist(), common))

    def fragments(key: tuple, part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        sent = _sent_fragments(part, dict(zip(known["bucket"], known["payload"])), window, n) if len(part) else ()
        return pd.DataFrame([(b if b >= 0 else -1 - key[0], key[0], p) for b, p in sent],
                            columns=["bucket", "chunk", "payload"])

    def ranges(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:  # settled in the chunk
            return part[["chunk", "payload"]]
        find = _repeated if key[0] < n else _repeated_windows
        return pd.DataFrame(list(find(part["chunk"].tolist(), part["payload"].tolist(), window)),
                            columns=["chunk", "payload"])

    def cleaned(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = [(i, size, int((turns[:, 1] - turns[:, 0]).sum()), turns.tolist(), hashlib.sha256(kept).hexdigest(),
                kept if keep_text else None) for i, size, turns, kept in _without(part, found["payload"].tolist())]
        return pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept"])

    by_chunk = rows.groupBy("chunk")
    known = by_chunk.applyInPandas(keys, SENT).groupBy("bucket").applyInPandas(shared, SENT)
    sent = by_chunk.cogroup(known.groupBy("chunk")).applyInPandas(fragments, SENT)
    found = sent.groupBy("bucket").applyInPandas(ranges, SPANS)
    out = by_chunk.cogroup(found.groupBy("chunk")).applyInPandas(
        cleaned, "id bigint, n_bytes bigint, n_removed bigint, spans array<array<bigint>>, kept_sha256 string, kept binary")
    out = out.withColumn("id", F.when(F.col("id") < _LAST_ID, F.col("id"))).withColumnRenamed("id", id_col)
    return out if keep_text else out.drop("kept")
