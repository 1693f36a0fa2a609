"""Drawing documents that resemble a target collection, by hashed word features.

Every run of words falls into a bucket by the CRC-32 of its bytes.  A bucket that is more frequent in the target than in
the corpus has a positive gain, and a document weighs the mean gain of its features.  Adding Gumbel noise to the
weights and keeping the highest sums draws documents without replacement by weight, with one sort of narrow rows.

CRC-32 is linear: the checksum of a span is the XOR of what each byte contributes by its distance from the end, and of a
constant for the length.  Contributions come from a table, so NumPy adds up all features of many texts at once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm import words
from sentinela.llm.columns import with_fields
from sentinela.operators.ranking import global_row_number
from sentinela.storage import write_version

#: Longest run of bytes that the table covers; longer spans are folded in blocks of so many.
BLOCK = 256
#: Bytes of features looked up at once.
CHUNK = 1 << 21
INVERT = np.uint32(0xFFFFFFFF)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte contributes at each distance from the end, and the checksum of so many zero bytes."""
    zeros = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    byte = [[zlib.crc32(bytes([b]) + bytes(d)) for b in range(256)] for d in range(BLOCK)]
    return np.array(byte, np.uint32) ^ zeros[1:, None], zeros


def _linear(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XOR of the contributions of all bytes of each span of 1 to ``BLOCK`` bytes."""
    table, _ = _tables()
    first = np.cumsum(length) - length
    distance = np.repeat(first + length, length) - np.arange(1, int(length.sum()) + 1)
    at = np.repeat(start + length, length) - 1 - distance
    return np.bitwise_xor.reduceat(table[distance, data[at]], first)


def span_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start[i]:end[i]]`` for every ``i``; no span may be empty."""
    table, zeros = _tables()
    out = np.zeros(len(start), np.uint32)
    before = np.concatenate([[0], np.cumsum(np.minimum(end - start, BLOCK))])
    lo = 0
    while lo < len(start):
        hi = max(lo + 1, int(np.searchsorted(before, before[lo] + CHUNK, "right")) - 1)
        # The head of a span is what whole blocks leave over at its front.
        head = (end[lo:hi] - start[lo:hi] - 1) % BLOCK + 1
        out[lo:hi] = _linear(data, start[lo:hi], head) ^ zeros[head]
        lo = hi
    done = start + (end - start - 1) % BLOCK + 1
    rest = np.flatnonzero(done < end)
    while len(rest):
        # The register so far acts like bytes that precede the next block by XOR with its first four.
        register = out[rest] ^ INVERT
        carried = np.zeros(len(rest), np.uint32)
        for j in range(4):
            carried ^= table[BLOCK - 1 - j, (register >> np.uint32(8 * j)) & np.uint32(0xFF)]
        out[rest] = _linear(data, done[rest], np.full(len(rest), BLOCK)) ^ carried ^ INVERT
        done[rest] += BLOCK
        rest = rest[done[rest] < end[rest]]
    return out


def _features(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For consecutive texts: words of each, features of each, and the buckets of all features, text by text."""
    for data, at in words.slices(column):
        data = words.LOWER[data]
        found = words.split(data, at, words.ALPHANUMERIC)
        start, end, n_words = found.start, found.end, found.per_text
        if longest > 1:
            # One space stands behind each word, and nothing else between words.
            keep = words.ALPHANUMERIC[data]
            gap = end[end < len(data)]
            gap = gap[~keep[gap]]
            keep[gap], data[gap] = True, 0x20
            moved = np.cumsum(keep) - 1
            data, start, end = data[keep], moved[start], moved[end - 1] + 1
        text, last = found.text_of_word(), np.repeat(found.first[1:], n_words)
        owner, hashed = [], []
        for n in range(1, longest + 1):
            i = np.flatnonzero(np.arange(len(start)) + n <= last)
            owner.append(text[i])
            hashed.append(span_checksums(data, start[i], end[i + n - 1]) % np.uint32(buckets))
        owner, hashed = np.concatenate(owner), np.concatenate(hashed)
        if longest > 1:
            order = np.argsort(owner, kind="stable")
            owner, hashed = owner[order], hashed[order]
        yield n_words, np.bincount(owner, minlength=len(n_words)), hashed


def feature_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """Features of all texts by ``bucket``; each task sends one row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, hashed in _features(batch.column(0), longest, buckets):
                total += np.bincount(hashed, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    partial = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
    return partial.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, one added to all counts."""
    counts = np.zeros((2, buckets))
    for row, table in zip(counts, (corpus, target)):
        for bucket, n in table.collect():  # one row for each bucket at most
            row[bucket] = n
    (of_corpus, of_target), (s, t) = counts, counts.sum(1)
    ratio = (of_target + 1) * (s + buckets) / ((of_corpus + 1) * (t + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def with_weights(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean gain of the document's features rounded down.

    Features are all runs of 1 to ``longest`` words with repeats; words are runs of ASCII letters and digits and of all
    characters outside ASCII, with A-Z in lower case.  Texts without words, null ones included, weigh 0.  Repeated rows
    all count.  Either table may be empty.  Columns that have the name of a result are replaced.
    """
    gains = bucket_gains(*(feature_counts(t, text_col, longest, buckets) for t in (docs, target)), buckets)

    @arrow_udf(returnType="n_words long, n_features long, weight long")
    def weigh(text: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, np.int64)] for _ in range(3)]
        for n_words, n_features, hashed in _features(text, longest, buckets):
            total = words.sums(gains[hashed], np.concatenate([[0], np.cumsum(n_features)]))
            for column, values in zip(columns, (n_words, n_features, total // np.maximum(n_features, 1))):
                column.append(values)
        names = ["n_words", "n_features", "weight"]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], names)

    names = ["n_words", "n_features", "weight"]
    return with_fields(docs, weigh(F.col(text_col)), names, drop=() if keep_text else (text_col,))


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(weighted: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, id_col: str = "doc_id") -> DataFrame:
    """Add ``score`` (weight and noise) and ``rank``: 1, 2, 3 and so on for the documents drawn, else null.

    Of the documents with at least ``min_words`` words, ``percent`` of a hundred are drawn, rounded down: those with the
    highest scores, ties to the lesser id, a null id first.  Repeated rows have equal scores and are drawn one after the
    other.  The rows are sorted, so give it few columns: texts can be joined to what was drawn.  An empty table gives an
    empty result.  Columns that have the name of a result are replaced.
    """
    rows = weighted.drop("score", "rank").withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed))
    rows = write_version(rows, "weighted_documents")  # sorting reads its input twice
    placed = global_row_number(
        rows.select(
            F.struct("*").alias("doc"), (F.col("n_words") < min_words).alias("short"), (-F.col("score")).alias("low"), F.col(id_col).alias("id")
        ),
        ["short", "low", "id"],
    )
    n_drawn = placed.where("not short").count() * percent // 100
    rank = F.when(~F.col("short") & (F.col("position") <= n_drawn), F.col("position"))
    return placed.select(*(F.col("doc")[c].alias(c) for c in rows.columns), rank.alias("rank"))
