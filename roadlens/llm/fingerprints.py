"""Document fingerprints from improbable features, for finding texts that share parts.

Every 12-byte window of a text has an entropy. Windows are short so that short texts have
several, and keep some when half of the text changes. Counting entropy levels over the whole
corpus tells how rare each is; the windows whose level is rarest among their neighbours are
the text's features. They are inserted into Bloom filters of 256 bytes, a new one whenever
one has taken 160 features. Two texts are compared by the bits their filters share,
less what chance would share, so a text keeps its likeness to parts of itself.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.hashing import running, slices

WINDOW = 12
#: Entropy is graded in this many steps; the lowest are runs of few characters and never features.
LEVELS = 1000
LOWEST_LEVEL = 100
#: A feature is the rarest window within this distance on either side.
REACH = 8
FILTER_BITS = 2048
HASHES = 5
FILTER_FEATURES = 160
#: Bytes of text that are worked on together.
BATCH_BYTES = 1 << 19
_NEVER = np.int64(1) << 62
# n * log2(n) as whole numbers: sums over a window stay exact in any order.
_WEIGHT = np.array([0] + [round(n * np.log2(n) * 65536) for n in range(1, WINDOW + 1)], np.int64)
_GAIN = np.diff(_WEIGHT)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level, 0 to LEVELS, of each window of a buffer, by window start.

    Moving on by one byte changes the count of two byte values. Those counts are how often a
    byte recurs among the ``WINDOW - 1`` before or after it, found by comparing shifted buffers.
    """
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for shift in range(1, WINDOW):
        same = (data[shift:] == data[:-shift]).view(np.uint8)
        earlier[shift:] += same
        later[:-shift] += same
    sums = np.empty(len(data) - WINDOW + 1, np.int64)
    sums[0] = _WEIGHT[np.bincount(data[:WINDOW])].sum()
    sums[1:] = _GAIN[earlier[WINDOW:]] - _GAIN[later[:len(data) - WINDOW]]
    np.cumsum(sums, out=sums)
    return LEVELS - sums * LEVELS // int(_WEIGHT[WINDOW])


def _buffer(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, and where each starts; the last entry is the end."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _inside(starts: np.ndarray, size: int) -> np.ndarray:
    """Which windows of the buffer lie in one text."""
    crossing = np.zeros(size + 1, np.int32)
    for edge in starts[1:-1]:
        crossing[max(0, edge - WINDOW + 1)] += 1
        crossing[min(size, edge)] -= 1
    return np.cumsum(crossing[:-1]) == 0


@dataclass(frozen=True)
class Fingerprint:
    """A chain of Bloom filters (rows of ``bits``) with the number of features in each."""

    bits: np.ndarray
    features: np.ndarray

    def text(self) -> str:
        """Feature counts and the filters in base64; empty for a text without bytes."""
        if not len(self.bits):
            return ""
        return ",".join(map(str, self.features)) + ":" + base64.b64encode(self.bits.tobytes()).decode()


def fingerprints(texts: list[bytes], rarity: np.ndarray) -> list[Fingerprint]:
    """A fingerprint per text; equal texts have equal ones. ``rarity`` ranks entropy levels, rarest first.

    A text without any feature, such as one shorter than a window, is its own only feature.
    """
    data, starts = _buffer(texts)
    levels = entropy_levels(data)
    order = (rarity[levels] << np.int64(32)) + np.arange(len(levels))
    order[(levels < LOWEST_LEVEL) | ~_inside(starts, len(levels))] = _NEVER
    near = np.concatenate([np.full(REACH, _NEVER), order, np.full(REACH, _NEVER)])
    width = 1
    while width * 2 <= 2 * REACH + 1:
        near = np.minimum(near[:-width], near[width:])
        width *= 2
    near = np.minimum(near[:len(order)], near[2 * REACH + 1 - width:][:len(order)])
    chosen = np.flatnonzero((order == near) & (order < _NEVER))
    hashes = slices(running(data), chosen, chosen + WINDOW) if len(chosen) else np.empty(0, np.uint64)
    cuts = np.searchsorted(chosen, starts)
    out = []
    for i, text in enumerate(texts):
        own = hashes[cuts[i]:cuts[i + 1]]
        if not len(own) and text:
            own = np.frombuffer(hashlib.blake2b(text, digest_size=8).digest(), np.uint64)
        filters = -(-len(own) // FILTER_FEATURES)
        bits = np.zeros((filters, FILTER_BITS), np.uint8)
        row = np.arange(len(own)) // FILTER_FEATURES
        for k in range(HASHES):
            bits[row, (own >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
        out.append(Fingerprint(np.packbits(bits, axis=1), np.bincount(row, minlength=filters)))
    return out


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """0 to 1: how much of the smaller text's features the other has, beyond chance. Two empty texts are alike."""
    if not len(a.bits) or not len(b.bits):
        return float(len(a.bits) == len(b.bits))
    if (int(a.features.sum()), a.bits.tobytes()) > (int(b.features.sum()), b.bits.tobytes()):
        a, b = b, a
    total = 0.0
    sizes = np.bitwise_count(b.bits).sum(axis=1, dtype=np.int64)
    for bits, features in zip(a.bits, a.features, strict=True):
        shared = np.bitwise_count(bits & b.bits).sum(axis=1, dtype=np.int64)
        size = int(np.bitwise_count(bits).sum(dtype=np.int64))
        chance = size * sizes / FILTER_BITS
        total += features * max(0.0, float(((shared - chance) / (np.minimum(size, sizes) - chance)).max()))
    return min(1.0, total / float(a.features.sum()))


def level_rarity(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy level, rarest first, by its windows in all texts. Reads LEVELS rows at most to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS + 1, np.int64)
        for texts in _grouped(value.as_py() for batch in batches for value in batch.column(0)):
            data, starts = _buffer(texts)
            levels = entropy_levels(data)
            counts += np.bincount(levels[_inside(starts, len(levels))], minlength=LEVELS + 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found], pa.int64())], ["level", "n"])

    totals = np.zeros(LEVELS + 1, np.int64)
    for row in documents.select(text).mapInArrow(count, "level int, n bigint").groupBy("level").agg(F.sum("n").alias("n")).collect():
        totals[row["level"]] = row["n"]
    rank = np.empty(LEVELS + 1, np.int64)
    rank[np.lexsort((np.arange(LEVELS + 1), totals))] = np.arange(LEVELS + 1)
    return rank


def _grouped(texts: Iterator[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts in groups of about BATCH_BYTES."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if size >= BATCH_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def with_next(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``run, guest, doc_id, text`` such that each text and the next one lie in one partition, in order.

    "Next" goes by descending key; after the last comes the first. Documents are dealt into
    as many key ranges as there are shuffle partitions. The first document of each range is
    sent to the range before it as well, as a guest. Only one or two keys per range reach
    the driver. Keys must be whole numbers; null keys come last, equal keys in order of text.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    ids = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(lowest)).alias("id"))
    cuts = np.unique(np.array(ids.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or [], np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False)
            run = np.searchsorted(cuts, found, "left")
            best = {}
            for r in np.unique(run):
                best[int(r)] = int(found[run == r].max())
            yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.int32()), pa.array(list(best.values()), pa.int64())], ["run", "first"])

    firsts = {r["run"]: r["first"] for r in ids.mapInArrow(place, "run int, first bigint").groupBy("run").agg(F.max("first").alias("first")).collect()}
    used = sorted(firsts, reverse=True)
    guest_of = {firsts[run]: used[i - 1] for i, run in enumerate(used)}  # the first range's head goes to the last

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = np.array(sorted(guest_of), np.int64)
        for batch in batches:
            found = batch.column(0).fill_null(lowest).to_numpy(zero_copy_only=False)
            run = np.searchsorted(cuts, found, "left")
            guests = np.flatnonzero(np.isin(found, heads))
            rows = pa.array(np.concatenate([np.arange(len(found)), guests]))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([run, [guest_of[int(found[g])] for g in guests]]).astype(np.int32)),
                pa.array(np.arange(len(rows)) >= len(found)), batch.column(0).take(rows), batch.column(1).take(rows)], ["run", "guest", "doc_id", "text"])

    dealt = documents.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(
        deal, "run int, guest boolean, doc_id bigint, text string")
    return dealt.repartitionById(ranges, F.col("run")).sortWithinPartitions(
        F.col("run"), F.col("guest"), F.col("doc_id").desc_nulls_last(), F.xxhash64("text"), F.col("text"))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of the following text, as far as that goes."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edit_likeness(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its fingerprint, that of its edited text, and how like it the edited and the next text are.

    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. Null texts count as empty; a single document is its own next.
    """
    shared = documents.sparkSession.sparkContext.broadcast(level_rarity(documents, text))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, held, size = shared.value, [], 0

        def results(rows: list[tuple[int, bool, int, str]]) -> pa.RecordBatch:
            changed = [edited(a[3], b[3]).encode() for a, b in zip(rows, rows[1:], strict=False)]
            prints = fingerprints([*(r[3].encode() for r in rows), *changed], rarity)
            own, new = prints[:len(rows)], prints[len(rows):]
            keep = [i for i in range(len(rows) - 1) if not rows[i][1]]
            columns = zip(*((rows[i][2], len(rows[i][3]), hashlib.sha256(changed[i]).hexdigest(), own[i].text(), new[i].text(),
                             likeness(own[i], new[i]), likeness(own[i], own[i + 1])) for i in keep), strict=True)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = list(columns) or [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        for batch in batches:
            for i in range(batch.num_rows):
                held.append(tuple(batch.column(c)[i].as_py() for c in range(4)))
                size += len(held[-1][3])
                if size >= BATCH_BYTES and len(held) > 1:
                    yield results(held)
                    held, size = held[-1:], len(held[-1][3])
        if len(held) > 1:
            yield results(held)

    return with_next(documents, key, text).mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
