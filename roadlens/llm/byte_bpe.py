"""Byte-level BPE encoding and decoding with a ranks file.

Pre-tokens that are vocabulary entries as a whole are found by a minimal perfect hash: one
probe and one comparison, no merging. The rest go through merging with a heap over a
linked list of byte pieces, which takes O(n log n) steps however long the piece is. Each
Python worker remembers the results for a bounded number of distinct pre-tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into pre-tokens: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters, digits and white space in SPLIT, and what the standard library has for them.
CLASSES = ((r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d"), (r"\s", r"\s"))
#: SPLIT in those terms.
SPLIT_COMMON = r""" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
#: Distinct pieces of text whose ids a worker remembers before it drops those not used of late, about 100 MB.
REMEMBERED = 400_000
#: Documents that are encoded together.
AT_ONCE = 200
_MASK = (1 << 64) - 1


def _digest(piece: bytes) -> int:
    """64 bits that serve both hash levels; the same in every Python process."""
    return int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "little")


class Vocabulary:
    """Token bytes by id, ranks for merging, and a minimal perfect hash from token bytes to id.

    Hash and displace: keys fall into buckets; from the fullest bucket down, each gets the
    first displacement that sends all its keys to free slots. There are as many slots as
    keys. A lookup compares the stored bytes, so foreign keys are told apart.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for piece, rank in ranks.items():
            self.tokens[rank] = piece
        self.n_slots = len(ranks)
        self.n_buckets = max(1, self.n_slots // 3)
        self.displace = np.zeros(self.n_buckets, np.int64)
        self.slots = np.full(max(1, self.n_slots), -1, np.int64)
        buckets: dict[int, list[tuple[int, int]]] = {}
        for piece, rank in ranks.items():
            digest = _digest(piece)
            buckets.setdefault(digest % self.n_buckets, []).append((digest, rank))
        taken = bytearray(self.n_slots)
        for bucket, keys in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            shift = 0
            while True:
                places = {self._slot(digest, shift) for digest, _ in keys}
                if len(places) == len(keys) and not any(taken[p] for p in places):
                    break
                shift += 1
            self.displace[bucket] = shift
            for digest, rank in keys:
                taken[self._slot(digest, shift)] = 1
                self.slots[self._slot(digest, shift)] = rank

    def _slot(self, digest: int, shift: int) -> int:
        mixed = (digest ^ (shift * 0x9E3779B97F4A7C15)) & _MASK
        return ((mixed ^ (mixed >> 29)) * 0xBF58476D1CE4E5B9 & _MASK) % 0xFFFFFFFB % self.n_slots

    def find(self, piece: bytes) -> int | None:
        """The id of a whole piece; None if it is not in the vocabulary."""
        if not self.n_slots:
            return None
        digest = _digest(piece)
        rank = int(self.slots[self._slot(digest, int(self.displace[digest % self.n_buckets]))])
        return rank if self.tokens[rank] == piece else None

    @classmethod
    def from_text(cls, ranks_file: str) -> Vocabulary:
        """From the text of a ranks file: one base64 token and its rank a line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, ranks_file.splitlines()))})


def merge(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Ids of a piece that is no entry itself: the lowest-ranked neighbouring pair merges first.

    Pieces form a doubly linked list by start position. The heap orders candidate pairs by
    rank and then position; ``pair`` holds each piece's present rank with its successor,
    which tells outdated candidates apart.
    """
    n = len(piece)
    rank_of, push, pop = vocabulary.ranks.get, heapq.heappush, heapq.heappop
    after, before = list(range(1, n + 2)), list(range(-1, n))
    pair = [rank_of(piece[i:i + 2], -1) for i in range(n - 1)]
    heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
    pair.append(-1)
    heapq.heapify(heap)
    while heap:
        first = pop(heap)
        left = first & 0xFFFFFFFF
        if pair[left] != first >> 32:
            continue
        middle = after[left]
        end = after[left] = after[middle]
        pair[middle] = pair[left] = -1
        if end < n:
            before[end] = left
            rank = pair[left] = rank_of(piece[left:after[end]], -1)
            if rank >= 0:
                push(heap, rank << 32 | left)
        if left:
            previous = before[left]
            rank = pair[previous] = rank_of(piece[previous:end], -1)
            if rank >= 0:
                push(heap, rank << 32 | previous)
    ids, at = [], 0
    while at < n:
        rank = rank_of(piece[at:after[at]])
        if rank is None:
            raise ValueError(f"the vocabulary lacks the single byte {piece[at:after[at]]!r}")
        ids.append(rank)
        at = after[at]
    return ids


class Remembered(dict):
    """Results of a function by argument. When full, only entries used since the last time stay."""

    def __init__(self, compute: Callable[[str], str], limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key: str) -> str:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.pop(key, None)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class Encoder:
    """Encodes texts to decimal ids joined by commas, and back to bytes.

    The standard library's regular expressions split twice as fast but know no Unicode
    categories; they are used for texts whose characters they class as ``SPLIT`` does.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT, remembered: int = REMEMBERED):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.split_common = re.compile(SPLIT_COMMON).findall
        self.common: set[str] = set()
        self.uncommon: set[str] = set() if pattern == SPLIT else {""}
        self.pre_tokens = Remembered(self._pre_token, remembered)
        self.bytes_of = {str(i): token for i, token in enumerate(vocabulary.tokens)}

    def _pre_token(self, pre_token: str) -> str:
        piece = pre_token.encode()
        whole = self.vocabulary.find(piece)
        return str(whole) if whole is not None else ",".join(map(str, merge(piece, self.vocabulary)))

    def _is_common(self, text: str) -> bool:
        characters = set(text)
        if not characters <= self.common:
            for c in characters - self.common - self.uncommon:
                same = all(bool(regex.match(a, c)) == bool(re.match(b, c)) for a, b in CLASSES)
                (self.common if same else self.uncommon).add(c)
        return characters <= self.common

    def encode(self, text: str) -> str:
        """Empty for an empty text."""
        split = self.split_common if "" not in self.uncommon and self._is_common(text) else self.split
        return ",".join(map(self.pre_tokens.__getitem__, split(text)))

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))) if ids else b""


def read_vocabulary(ranks_path: str) -> Vocabulary:
    """Reads a ranks file, which is as large as a vocabulary, on the driver."""
    with open(ranks_path, encoding="ascii") as file:
        return Vocabulary.from_text(file.read())


def encoded(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
            pattern: str = SPLIT, with_ids: bool = False, remembered: int = REMEMBERED) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256`` (and ``ids``).

    ``ids_sha256`` digests the decimal ids joined by commas; ``decoded_sha256`` digests the
    bytes that decoding those ids gives. A null text counts as empty and has no tokens.
    Repeated rows are encoded as often as they occur. The vocabulary is broadcast: its size
    is that of the ranks file, whatever the data. Workers that hold little memory can be told
    to remember fewer pieces of text, which takes more time.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = documents.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of a reused worker left
        encoder = Encoder(shared.value, pattern, remembered)
        for batch in (b.slice(i, AT_ONCE) for b in batches for i in range(0, len(b), AT_ONCE)):
            counts, digests, decoded, all_ids = [], [], [], []
            for value in batch.column(1):
                ids = encoder.encode(value.as_py() or "")
                counts.append(ids.count(",") + 1 if ids else 0)
                digests.append(hashlib.sha256(ids.encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                if with_ids and ids:
                    all_ids.append(ids)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                flat = np.fromstring(",".join(all_ids), np.int32, sep=",") if all_ids else np.empty(0, np.int32)
                columns.append(pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode_batches, schema)
