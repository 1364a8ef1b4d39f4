"""Quality rules: base rules on each text, then lines repeated across a host's documents.

Boilerplate (navigation, cookie notices, footers) appears as the same line in many
documents of one host. Lines are normalised and hashed, the distinct texts holding each
line are counted per host, lines above the limit are removed, and documents that lose most
of their words are rejected. Only column functions run: no text leaves the executors' JVM.

The per-line counts shuffle hashes, not text, and are summed on the map side first, so a
host with a third of all documents, or a line in all of them, makes no large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.columns import bind, word_count, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate from this many distinct texts of a host on, however large the host is.
MIN_LINE_DOCUMENTS = 10
#: In a small host, fewer do if they are more than this share of its distinct texts ...
MAX_LINE_SHARE = 0.1
#: ... and at least this many: two may be versions of one text.
MIN_SHARE_DOCUMENTS = 3
#: A document is depleted when less than this share of its words is left.
MIN_WORDS_LEFT = 0.5


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice in the text.

    Window hashes are sorted with their positions, so repeats become neighbours; the
    starts of repeated windows are then put back in order and their cover is summed.
    """
    windows = F.when(F.size(tokens) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.struct(F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2]).alias("h"), i.alias("i"))))

    def repeated_starts(ordered: Column) -> Column:
        def same(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))

        kept = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.sort_array(F.transform(kept, lambda x: x["i"]))

    def cover(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    covered = bind(bind(F.sort_array(windows), repeated_starts), cover)
    return F.coalesce(covered, F.lit(0)).cast("long")


def base_statistics(text: Column) -> list[Column]:
    """Word, symbol and repetition counts of one text; all 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.regexp_replace(x, r"[\x20\x09-\x0D]+", "")) > 0)
    return [
        bind(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("_w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ]


def normalised_lines(text: Column) -> Column:
    """``h, n`` per line with a word: hash of the lower-cased line with single spaces, and its word count."""
    clean = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                        lambda x: F.trim(F.regexp_replace(F.lower(x), r"[\x20\x09-\x0D]+", " ")))
    return F.transform(F.filter(clean, lambda x: x != ""),
                       lambda x: F.struct(F.xxhash64(x).alias("h"), word_count(x).alias("n")))


def frequent_lines(documents: DataFrame, host: str = "source", text: str = "text",
                   min_documents: int = MIN_LINE_DOCUMENTS, max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """``host, line``: hashes of the lines that too many distinct texts of one host hold.

    ``min_documents`` texts are too many in any host, and in a small one more than
    ``max_share`` of its texts. Exact copies of a text count once; near copies count each, so
    remove them first. A null host is a host of its own.
    """
    base = documents.select(F.col(host).alias("host"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    texts = base.groupBy("host").agg(F.count_distinct("copy").alias("texts"))
    lines = (base.select("host", "copy", F.explode(F.array_distinct(F.transform(normalised_lines(F.col("text")), lambda x: x["h"]))).alias("line"))
             .groupBy("host", "line").agg(F.count_distinct("copy").alias("holders"))
             .where(F.col("holders") >= min(min_documents, MIN_SHARE_DOCUMENTS)))
    return (lines.join(texts, lines["host"].eqNullSafe(texts["host"]))
            .where((F.col("holders") >= min_documents) | (F.col("holders") > F.col("texts") * max_share)).select(lines["host"], "line"))


def line_frequency_quality(documents: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                           min_documents: int = MIN_LINE_DOCUMENTS, max_share: float = MAX_LINE_SHARE,
                           min_words_left: float = MIN_WORDS_LEFT) -> DataFrame:
    """One row per document: its base statistics, whether they fail, and whether it is kept.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated 3-word
    windows. ``kept`` is false for those and for documents with less than
    ``min_words_left`` of their words outside frequent lines (``n_words_left``). Null and
    empty texts have no words and fail. Rows with equal keys are documents of their own
    as long as their texts differ; exact repeats of a row each get the same verdict.
    """
    source = documents.select(F.col(key).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    frequent = frequent_lines(source, "host", "text", min_documents, max_share)
    lines = (source.select("doc_id", "host", F.xxhash64("text").alias("copy"), F.explode(F.array_distinct(F.transform(
        normalised_lines(F.col("text")), lambda x: x["h"]))).alias("line")))
    hit = (lines.join(frequent, lines["host"].eqNullSafe(frequent["host"]) & (lines["line"] == frequent["line"]))
           .groupBy("doc_id", "copy", lines["host"]).agg(F.collect_set(lines["line"]).alias("removed")))
    own = source.select("doc_id", "host", F.xxhash64("text").alias("copy"), *base_statistics(F.col("text")),
                        normalised_lines(F.col("text")).alias("lines"))
    joined = own.join(hit, own["doc_id"].eqNullSafe(hit["doc_id"]) & (own["copy"] == hit["copy"])
                      & own["host"].eqNullSafe(hit["host"]), "left")
    n_words = F.col("_w.n_words")
    lost = F.coalesce(F.aggregate(F.filter("lines", lambda x: F.array_contains("removed", x["h"])),
                                  F.lit(0).cast("long"), lambda total, x: total + x["n"]), F.lit(0))
    base_failed = (n_words < MIN_WORDS) | (100 * F.col("_w.n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    return joined.select(own["doc_id"], n_words.alias("n_words"), "_w.word_chars", "n_symbols", "n_dup_lines", "_w.n_repeat_words",
                         base_failed.alias("base_failed"), (n_words - lost).alias("n_words_left")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_words_left") >= min_words_left * F.col("n_words")))
