"""Removal of long byte strings that occur more than once in a corpus.

A suffix array finds them: suffixes in order stand next to those they share most with. A
corpus is too large for one array, so it is cut so that equal strings meet. Every window of
200 bytes is assigned its *anchor*, the 64-byte string in it with the least hash. Equal
windows have equal anchors, so only windows whose anchor occurs elsewhere can repeat. These
are dealt out by anchor with the bytes around them, and each task builds suffix arrays over
what it gets. Texts are shuffled once; anchors take a small part of the space of the text.

A passage in very many documents puts more around one anchor than a task should sort. Such an
anchor is dealt out in shares. Each share finds its own repeats, and passes on a digest of each
distinct window, so that equal windows of different shares meet as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.columns import unused_name
from roadlens.llm.hashing import finalise, running, slices

#: Strings of this many bytes that start in two places are removed from both.
LENGTH = 200
ANCHOR = 64
#: Bytes of text hashed, and bytes sorted, at a time.
TEXT_BYTES = 1 << 19
SORT_BYTES = 1 << 20
#: Memory that one place of a string takes, in bytes.
PLACE_BYTES = 100


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; true for the last."""
    rises = np.ones(len(data), bool)
    rises[:-1] = data[:-1] < data[1:]
    run_ends = np.flatnonzero(np.append(data[:-1] != data[1:], True))
    return np.repeat(rises[run_ends], np.diff(run_ends, prepend=-1))


def suffix_array(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` bytes, by two-stage sorting.

    Suffixes smaller than their successors are sorted directly. The others follow from
    them: scanning the order built so far, bucket by bucket of first bytes, the suffix one
    byte before each entry comes next in its own bucket. Buckets are scanned as arrays; a
    run of equal bytes takes one pass for each. ``data`` holds bytes from 0 to 254.
    """
    direct = smaller_than_next(data)
    chosen = np.flatnonzero(direct)
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[chosen])
    order = pc.sort_indices(pa.FixedSizeBinaryArray.from_buffers(pa.binary(depth), len(chosen), [None, pa.py_buffer(keys)])).to_numpy()
    del keys
    chosen = chosen[order]
    edges = np.searchsorted(data[chosen], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in np.flatnonzero(np.bincount(data, minlength=256)):
        bucket = []
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(data[before] == byte) & ~direct[before]]
        bucket.append(chosen[edges[byte]:edges[byte + 1]])
        scanned = np.concatenate(bucket)
        out.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[(data[before] > byte) & ~direct[before]]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            starts = np.flatnonzero(np.append(True, np.diff(data[before]) != 0))
            for part in np.split(before, starts[1:]):
                waiting[data[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Length of the prefix that each suffix shares with the next in order, up to ``depth``; one less than suffixes."""
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    words = np.zeros(len(data) + depth, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(words)]
    shared = np.zeros(len(order) - 1, np.int64)
    left = np.arange(len(order) - 1)
    for at in range(0, depth, 8):
        differ = words[order[left] + at] ^ words[order[left + 1] + at]
        same = differ == 0
        ended = left[~same]
        high = np.zeros(len(ended), np.int64)
        rest = differ[~same]
        for step in (32, 16, 8):  # leading zero bytes of the difference
            zero = rest >> np.uint64(64 - step) == 0
            high += zero * (step // 8)
            rest = np.where(zero, rest << np.uint64(step), rest)
        shared[ended] = at + high
        left = left[same]
    shared[left] = depth
    return np.minimum(shared, depth)


def repeated_starts(strings: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Per string: where ``length`` bytes start that also start elsewhere in the strings, which are distinct.

    Strings must be UTF-8 or parts of it, which never hold the byte 255.
    """
    sizes = np.array([len(s) for s in strings])
    data = np.frombuffer(b"".join(s + b"\xff" for s in strings), np.uint8) + np.uint8(1)  # ends become 0
    order = suffix_array(data, length)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    full = np.ones(len(data), bool)
    for start, size in zip(starts, sizes, strict=False):
        full[max(start, start + size - length + 1):start + size + 1] = False
    order = order[full[order]]
    again = np.zeros(len(data), bool)
    if len(order) > 1:
        twins = common_prefixes(data, order, length) >= length
        again[order[:-1][twins]] = True
        again[order[1:][twins]] = True
    return [np.flatnonzero(again[start:start + size]) for start, size in zip(starts, sizes, strict=False)]


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``text, first, count, anchor``: runs of neighbouring windows that share an anchor.

    ``first`` is the start of the run's first window in its text, ``anchor`` the hash of the
    anchor's bytes. Texts shorter than a window have none.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    grams = np.arange(len(data) - ANCHOR + 1)
    hashes = slices(running(data), grams, grams + ANCHOR)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    width, span = 1, LENGTH - ANCHOR + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.maximum(0, sizes - LENGTH + 1))
    window = np.concatenate([np.arange(s, max(s, e - LENGTH + 1)) for s, e in zip(starts, starts[1:], strict=False)])
    anchor = anchor[window]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))) if len(window) else np.empty(0, np.int64)
    return owner[new], window[new] - starts[owner[new]], np.diff(np.append(new, len(window))), hashes[anchor[new]]


def _grouped(rows: Iterator[tuple], size_of: int, limit: int) -> Iterator[list[tuple]]:
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[size_of])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, text`` to ``row, first, count, anchor``."""
    rows = ((k.as_py(), (t.as_py() or "").encode()) for batch in batches for k, t in zip(batch.column(0), batch.column(1), strict=True))
    for group in _grouped(rows, 1, TEXT_BYTES):
        text, first, count, anchor = anchored_runs([t for _, t in group])
        keys = np.array([k for k, _ in group], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys[text]), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                                          pa.array(anchor.view(np.int64))], ["row", "first", "count", "anchor"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with ``text`` and a list ``runs`` to ``anchor, share, row, first, around``: the bytes of each run's windows.

    ``share`` is 0 for an anchor that stays whole, and from 1 on for one dealt out in several.
    """
    for batch in batches:
        keys, texts, runs = (batch.column(batch.schema.get_field_index(c)) for c in ("_row", "_text", "_runs"))
        for i in range(batch.num_rows):
            text, found, key = (texts[i].as_py() or "").encode(), runs[i].values, keys[i].as_py()
            first, count, anchor, shares = (found.field(c).to_numpy(zero_copy_only=False) for c in ("first", "count", "anchor", "shares"))
            drawn = finalise(np.full(len(first), key, np.int64).view(np.uint64) + first.astype(np.uint64)) % shares.astype(np.uint64)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor), pa.array(np.where(shares > 1, drawn.astype(np.int64) + 1, 0)), pa.array(np.full(len(first), key)), pa.array(first),
                pa.array([text[a:a + n + LENGTH - 1] for a, n in zip(first.tolist(), count.tolist(), strict=True)], pa.binary())],
                ["anchor", "share", "row", "first", "around"])


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ordered by share and anchor to ``row, start, stop, window``: the bytes that repeated windows cover.

    An anchor that is whole stays together; each distinct string is sorted once however often
    it occurs. Of anchors in shares, each distinct window comes once more with its digest as
    ``window``: it is covered if the digest occurs again. Otherwise ``window`` is null.
    """
    def sorted_out(strings: dict[bytes, list[tuple[int, int]]], shared: bool) -> pa.RecordBatch:
        rows, begins, ends, windows = [], [], [], []
        met = set()
        for (around, places), starts in zip(strings.items(), repeated_starts(list(strings)), strict=True):
            if shared:
                for i in range(len(around) - LENGTH + 1):
                    window = hashlib.blake2b(around[i:i + LENGTH], digest_size=16).digest()
                    if window not in met:
                        met.add(window)
                        rows.append(places[0][0])
                        begins.append(places[0][1] + i)
                        ends.append(places[0][1] + i + LENGTH)
                        windows.append(window)
            if len(places) > 1:
                starts = np.arange(len(around) - LENGTH + 1)
            if not len(starts):
                continue
            gap = np.flatnonzero(np.diff(starts) > 1)
            begin, end = starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)] + LENGTH
            for row, first in places:
                rows += [row] * len(begin)
                begins += (begin + first).tolist()
                ends += (end + first).tolist()
                windows += [None] * len(begin)
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(begins, pa.int32()), pa.array(ends, pa.int32()),
                                           pa.array(windows, pa.binary())], ["row", "start", "stop", "window"])

    held: dict[bytes, list[tuple[int, int]]] = {}
    size, last, shared = 0, None, False
    for batch in batches:
        for anchor, share, row, first, around in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and ((share > 0) != shared or (size >= SORT_BYTES and (shared or anchor != last))):
                yield sorted_out(held, shared)
                held, size = {}, 0
            last, shared = anchor, share > 0
            places = held.get(around)
            if places is None:
                held[around] = places = []
                size += len(around)
            places.append((row, first))
            size += PLACE_BYTES
    if held:
        yield sorted_out(held, shared)


def _united(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans in order, overlapping and touching ones as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _with_spans(documents: DataFrame, text: str) -> DataFrame:
    """Rows ``_row, _others, _text, _of, _spans``: other columns and whether there is no text, text, and what to remove as ``start, stop``.

    Spans may overlap and are null if there are none. Rows are told apart by a hash of all
    columns, so equal rows are copies of each other and repeat as a whole. Both joins read
    the same shuffle of the texts; Spark sees that as long as nothing prunes their columns,
    so what follows must take all columns, as ``mapInArrow`` does.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = F.struct(*[F.col(c) for c in documents.columns if c != text], F.col(text).isNull().alias(unused_name(documents, "_no_text")))
    rows = documents.select(F.xxhash64(*documents.columns).alias("_row"), others.alias("_others"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    runs = rows.select("_row", "_text").mapInArrow(_runs, "row bigint, first int, count int, anchor bigint")
    anchors = Window.partitionBy("anchor")
    shares = F.ceil(F.sum(F.col("count") + (LENGTH - 1 + PLACE_BYTES)).over(anchors) / SORT_BYTES)
    shared = (runs.withColumns({"n": F.count("*").over(anchors), "shares": shares}).where(F.col("n") > 1)
              .groupBy(F.col("row").alias("_of")).agg(F.collect_list(F.struct("first", "count", "anchor", "shares")).alias("_runs")))
    placed = rows.repartition(parts, "_row")
    around = placed.join(shared, placed["_row"] == shared["_of"]).mapInArrow(
        _surroundings, "anchor bigint, share bigint, row bigint, first int, around binary")
    covered = (around.repartition(parts, "anchor", "share").sortWithinPartitions("share", "anchor")
               .mapInArrow(_covered, "row bigint, start int, stop int, window binary"))
    alike = Window.partitionBy("window", F.when(F.col("window").isNull(), F.col("row")))
    spans = (covered.withColumn("n", F.count("*").over(alike)).where(F.col("window").isNull() | (F.col("n") > 1))
             .groupBy(F.col("row").alias("_of")).agg(F.collect_list(F.struct("start", "stop")).alias("_spans")))
    return placed.join(spans, placed["_row"] == spans["_of"], "left")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[bytes, list[tuple[int, int]]]]]]:
    """Each batch with its texts as bytes and their united spans."""
    for batch in batches:
        texts, found = (batch.column(batch.schema.get_field_index(c)) for c in ("_text", "_spans"))
        yield batch, [(t.as_py().encode(), _united(s.as_py())) for t, s in zip(texts, found, strict=True)]


def _kept(whole: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(whole)]
    return b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def removal_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per document; a null text has no bytes."""
    kind = documents.schema[key].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _pieces(batches):
            others = batch.column(batch.schema.get_field_index("_others"))
            numbers = [[len(whole), sum(b - a for a, b in spans), len(spans)] for whole, spans in texts]
            yield pa.RecordBatch.from_arrays([
                others.field("doc_id"), *(pa.array([n[i] for n in numbers], pa.int64()) for i in range(3)),
                pa.array([hashlib.sha256(_kept(*x)).hexdigest() for x in texts], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    narrow = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return _with_spans(narrow, "text").mapInArrow(report, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with repeated strings cut out of their texts; null texts stay null.

    A character that a cut leaves incomplete is dropped.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _pieces(batches):
            others = batch.column(batch.schema.get_field_index("_others"))
            yield pa.RecordBatch.from_arrays([others, pa.array([_kept(*x).decode("utf-8", "ignore") for x in texts], pa.string())], ["_others", "_kept"])

    found = _with_spans(documents, text)
    kept = F.when(~F.col("_others")[unused_name(documents, "_no_text")], F.col("_kept")).alias(text)
    return found.mapInArrow(cut, found.select("_others").schema.add("_kept", "string")).select(
        *[kept if c == text else F.col("_others")[c].alias(c) for c in documents.columns])
