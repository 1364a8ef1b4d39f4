"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is at least
75%. Sets that similar must share one of their rarest shingles: with all sets in one
order, rare shingles first, a quarter of each set, its *prefix*, is enough. Documents with
equal prefix and size form one group, groups that meet in a prefix shingle become
candidates, and the members of candidate groups are compared exactly.

Large families of similar documents would give a candidate pair for any two members. So
candidates are not listed as pairs: groups that are connected through prefix shingles form
a cluster, its members' sets are brought together once, and a task joins them in memory. A
cluster beyond one task's share is dealt out in blocks, each pair of blocks to a task.
Most documents share no more than a passage with any other. A count over all documents
leaves them out first: of a fixed part of all shingles, a document with a partner must
share more than it can do without.
Linked documents form components; only a tree of links per task leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.folders import shared_folder
from roadlens.llm.hashing import finalise, shingles
from roadlens.operators.graph import connected_components

WORDS = 5
#: Least similarity, in percent.
SIMILAR = 75
#: Counters for shingle frequencies. Their number is fixed: they decide on speed, not on results.
COUNTERS = 1 << 20
COUNTER_BLOCK = 1 << 14
#: Part of all shingles, chosen by hash, that is counted to find documents without a partner.
COUNTED = 0.4
#: Shingles compared by one task; larger clusters are split.
BLOCK_SHINGLES = 1_500_000


def shingle_set(text: str | None, levels: np.ndarray, words: int = WORDS) -> np.ndarray:
    """The text's shingles, rarest first: 8 bits of corpus frequency, then 56 of a hash. ASCII case is ignored."""
    found = shingles((text or "").encode().lower(), words)
    level = levels[(found >> np.uint64(8)) % np.uint64(len(levels))].astype(np.uint64)
    return np.sort(level << np.uint64(56) | found >> np.uint64(8))


def prefix_size(size: int, similar: int = SIMILAR) -> int:
    """How many of a set's rarest members must include one of any similar set's."""
    return size - -(-similar * size // 100) + 1 if size else 0


def frequency_levels(documents: DataFrame, text: str, words: int = WORDS) -> np.ndarray:
    """Frequency grade, 0 to 255, per counter, over all documents. One byte per counter reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in _small(batches):
            some = np.concatenate([shingles((t.as_py() or "").encode().lower(), words) for t in batch.column(0)])
            totals += np.bincount(((some >> np.uint64(8)) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        blocks = totals.reshape(-1, COUNTER_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array([b.astype("<u4").tobytes() for b in np.minimum(blocks, 0xFFFFFFFF)], pa.binary())], ["block", "counts"])

    def add(block: pa.Table) -> pa.Table:
        total = np.zeros(COUNTER_BLOCK)
        for part in block.column("counts"):
            total += np.frombuffer(part.as_py(), "<u4")
        grades = np.minimum(255, np.round(6 * np.log2(total + 1))).astype(np.uint8)
        return pa.table({"block": block.column("block")[:1], "grades": pa.array([grades.tobytes()], pa.binary())})

    levels = np.zeros(COUNTERS, np.uint8)
    counted = documents.select(text).mapInArrow(count, "block int, counts binary")
    for row in counted.groupBy("block").applyInArrow(add, "block int, grades binary").collect():
        levels[row["block"] * COUNTER_BLOCK:(row["block"] + 1) * COUNTER_BLOCK] = np.frombuffer(row["grades"], np.uint8)
    return levels


def _small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches: shingle sets are larger than their texts."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _digest(values: np.ndarray) -> int:
    """One signed hash of an ordered array."""
    mixed = finalise(values ^ finalise(np.arange(1, len(values) + 1, dtype=np.uint64)))
    return int(finalise(np.array([mixed.sum(dtype=np.uint64) + np.uint64(len(values))], np.uint64)).view(np.int64)[0])


def _group(found: np.ndarray) -> int:
    """Equal for sets with equal prefix and size."""
    return _digest(np.append(found[:prefix_size(len(found))], np.uint64(len(found))))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shingle, size, group`` in this order to ``src, dst``: groups that meet in a shingle.

    Each is linked to the first of its row of groups. The row ends where the next size is
    too large for any group before it. Nothing but the last row's first group is held.
    """
    last = None  # shingle, size, group, first of its row
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle, size, group = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
        if last is not None:
            shingle, size, group = np.append(last[0], shingle), np.append(last[1], size), np.append(last[2], group)
        new = np.append(True, (shingle[1:] != shingle[:-1]) | (100 * size[:-1].astype(np.int64) < SIMILAR * size[1:].astype(np.int64)))
        first = group[np.flatnonzero(new)][np.cumsum(new) - 1]
        if last is not None:
            first[:len(new) if new[1:].sum() == 0 else int(np.flatnonzero(new)[1])] = last[3]
        last = shingle[-1], size[-1], group[-1], first[-1]
        met = first != group
        pairs = np.unique(np.stack([group[met], first[met]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shingle, members`` in this order to ``members``: once for each shingle that another set has too."""
    last, last_shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle, members = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(2))
        if last is not None:
            shingle, members = np.append(last[0], shingle), np.append(last[1], members)
        new = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (members[1:] != members[:-1])))
        shingle, members = shingle[new], members[new]
        same = shingle[1:] == shingle[:-1]
        shared = np.append(False, same) | np.append(same, False)
        shared[0] |= last_shared
        last, last_shared = (shingle[-1], members[-1]), bool(shared[-1])
        yield pa.RecordBatch.from_arrays([pa.array(members[:-1][shared[:-1]])], ["members"])
    if last_shared:
        yield pa.RecordBatch.from_arrays([pa.array([last[1]], pa.int64())], ["members"])


def linked(sets: list[np.ndarray], similar: int = SIMILAR) -> np.ndarray:
    """For each set, the least index among those it is connected to by similar pairs."""
    sizes = np.array([len(s) for s in sets])
    members = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(members, kind="stable")
    members, owners = members[order], owners[order]
    starts = np.flatnonzero(np.append(True, members[1:] != members[:-1]))
    stops = np.append(starts[1:], len(members))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.repeat(np.arange(len(starts)), stops - starts)
    root = np.arange(len(sets))
    at = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(1, len(sets)):
        own = rank[at[i]:at[i + 1]]
        own = own[stops[own] - starts[own] > 1]
        if not len(own):
            continue
        lengths = stops[own] - starts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
        shared = np.bincount(owners[places], minlength=len(sets))[:i]
        near = np.flatnonzero(100 * shared >= similar * (sizes[:i] + sizes[i] - shared))
        if len(near):
            roots = np.unique(np.append(root[near], root[i]))
            root[np.isin(root, roots)] = roots[0]
    return root


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``cluster, part, whole, members, shingles`` in order of cluster and part to ``whole, src, dst``: trees of links."""

    def compare(held: dict[int, np.ndarray], whole: bool) -> pa.RecordBatch:
        names = np.array(list(held), np.int64)
        root = linked(list(held.values()))
        tied = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(tied), whole)), pa.array(names[tied]), pa.array(names[root[tied]])], ["whole", "src", "dst"])

    held, last, whole = {}, None, True
    for batch in batches:
        for cluster, part, only, members, found in zip(*(batch.column(c) for c in range(5)), strict=True):
            task = cluster.as_py(), part.as_py()
            if task != last and held:
                yield compare(held, whole)
                held = {}
            last, whole = task, only.as_py()
            held[members.as_py()] = np.frombuffer(found.as_py(), np.uint64)
    if held:
        yield compare(held, whole)


def similar_components(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, doc_id, n_shingles, component``: documents of one component are linked, directly or through others.

    ``row`` is a hash of key and text. Documents without words have a null component: they
    are linked with nothing. The result is stored in the session's checkpoint folder.
    """
    spark = documents.sparkSession
    shared_folder(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    below = np.uint64(int(COUNTED * 2**64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets = [shingles(t.as_py().encode().lower(), WORDS) for t in batch.column(2)]
            # shingles a similar set may lack are a quarter at most: the other counted ones are shared
            needed = [int(np.searchsorted(s, below)) - len(s) * (100 - SIMILAR) // 100 for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(needed, pa.int64()),
                pa.array([_digest(s) for s in sets], pa.int64())], ["row", "doc_id", "n_shingles", "needed", "members"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets = [shingles(t.as_py().encode().lower(), WORDS) for t in batch.column(0)]
            some = [s[:np.searchsorted(s, below)] for s in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(some).view(np.int64)),
                pa.array(np.repeat(np.array([_digest(s) for s in sets], np.int64), [len(s) for s in some]))], ["shingle", "members"])

    kind = documents.schema[key].dataType.simpleString()
    described = keyed.mapInArrow(describe, f"row bigint, doc_id {kind}, n_shingles bigint, needed bigint, members bigint").checkpoint()
    shared = (rows.select("text").mapInArrow(counted, "shingle bigint, members bigint")
              .repartition(parts, "shingle").sortWithinPartitions("shingle", "members").mapInArrow(_shared, "members bigint")
              .groupBy("members").agg(F.count("*").alias("shared")))
    sets = (described.where(F.col("n_shingles") > 0).groupBy("members")
            .agg(F.min("row").alias("of"), F.min("n_shingles").alias("size"), F.min("needed").alias("needed")))
    open_sets = (sets.join(shared, "members", "left").where((F.col("needed") <= 0) | (F.col("shared") >= F.col("needed")))
                 .select("members", "of", "size"))
    # one text for each distinct set that may have a partner
    texts = keyed.select("row", "text").join(open_sets, keyed["row"] == open_sets["of"]).dropDuplicates(["members"]).select("members", "size", "text").checkpoint()
    levels = spark.sparkContext.broadcast(frequency_levels(texts, "text"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets = [s for t in batch.column(0) if len(s := shingle_set(t.as_py(), levels.value))]
            if not sets:
                continue
            heads = [s[:prefix_size(len(s))] for s in sets]
            counts = [len(h) for h in heads]
            groups = [_group(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(heads).view(np.int64)), pa.array(np.repeat([len(s) for s in sets], counts).astype(np.int32)),
                pa.array(np.repeat(np.array(groups, np.int64), counts))], ["shingle", "size", "group"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets = [shingle_set(t.as_py(), levels.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_group(s) for s in sets], pa.int64())], ["members", "group"])

    groups = texts.select("members", "text").mapInArrow(group, "members bigint, group bigint")
    meetings = (texts.select("text").mapInArrow(prefixes, "shingle bigint, size int, group bigint").repartition(parts, "shingle").sortWithinPartitions("shingle", "size", "group")
                .mapInArrow(_meetings, "src bigint, dst bigint").distinct().checkpoint())
    clusters = connected_components(meetings, meetings.select(F.col("src").alias("id")).union(meetings.select("dst")))
    placed = (texts.select("members", "size").join(groups, "members").join(clusters, F.col("group") == F.col("id"), "left")
              .select("members", "size", F.coalesce("component", "group").alias("cluster")).checkpoint())
    loads = (placed.groupBy(F.col("cluster").alias("c")).agg(F.count("*").alias("n"), F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
             .where(F.col("n") > 1))
    block = F.pmod(F.xxhash64("members"), F.col("blocks"))
    dealt = placed.join(loads, placed["cluster"] == loads["c"]).select(
        F.col("members").alias("of"), "cluster", (F.col("blocks") == 1).alias("whole"),
        F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                              lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))).alias("part"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            others = [batch.column(batch.schema.get_field_index(c)) for c in ("cluster", "part", "whole", "members")]
            yield pa.RecordBatch.from_arrays([*others, pa.array([shingle_set(t.as_py(), levels.value).tobytes() for t in texts], pa.binary())],
                                             ["cluster", "part", "whole", "members", "shingles"])

    links = (texts.select("members", "text").join(dealt, texts["members"] == dealt["of"])
             .mapInArrow(load, "cluster bigint, part bigint, whole boolean, members bigint, shingles binary")
             .repartition(parts, "cluster", "part").sortWithinPartitions("cluster", "part")
             .select("cluster", "part", "whole", "members", "shingles").mapInArrow(_joined, "whole boolean, src bigint, dst bigint").checkpoint())
    roots = links.where("whole").select(F.col("src").alias("id"), F.col("dst").alias("root"))
    across = links.where(~F.col("whole")).select("src", "dst")
    if not across.isEmpty():
        roots = roots.union(connected_components(across, across.select(F.col("src").alias("id")).union(across.select("dst"))))
    return (described.join(roots, described["members"] == roots["id"], "left")
            .select("row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "members")).alias("component")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document; the id is the least key of its component."""
    found = similar_components(documents, key, text)
    least = found.where(F.col("component").isNotNull()).groupBy(F.col("component").alias("c")).agg(F.min("doc_id").alias("least"))
    return found.join(least, found["component"] == least["c"], "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row, that with the least key, of each component; rows without words all stay."""
    found = similar_components(documents, key, text)
    kept = (found.where(F.col("component").isNotNull()).groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first"))
            .select(F.col("first.row").alias("_kept")))
    rows = documents.select(F.struct("*").alias("_document"), F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit(""))).alias("_row"),
                            F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("_filled"))
    return (rows.where("_filled").join(kept, rows["_row"] == kept["_kept"]).dropDuplicates(["_row"]).select("_document.*")
            .unionByName(rows.where("NOT _filled").select("_document.*")))
