"""Compressing vectors to short codes: each part of a vector is replaced by the number of its codebook's nearest entry.

Codebooks are fitted by rounds of assigning parts and averaging them, in whole numbers, so that every run gives the same
result.  Vectors are packed in blocks, each a row with the state of its parts and their sums by entry; a round reads the
blocks, writes them anew, and adds up the sums.

Most parts stay with their entry, and a bound shows it without looking at the other entries.  A part keeps its distance
to the nearest other entry as of some round, and the codebooks of all rounds are kept.  No other entry can have come
nearer than that distance less the greatest way an entry lies from where it was in that round.  This net way is never
longer than the sum of the ways of all rounds between, so it settles more parts.  Parts that it does not settle are
compared with every entry again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm.columns import with_fields
from sentinela.llm.hot_keys import join_values
from sentinela.storage import remove_version, write_version

#: Whole-number steps to one unit of a component.
SCALE = 4096
#: Components beyond this many steps count as this many, which keeps all sums of squares within 64 bits.
LIMIT = 1 << 26
#: Vectors in a block.
BLOCK = 4096

#: Entries of one part position: an array of (entries, components).
Codebooks = list[np.ndarray]
STATE = np.dtype([("entry", "u1"), ("round", "u1"), ("other", "<f8")])
BLOCKS = "vectors binary, state binary, sums array<long>"


def is_usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(True))


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of so many components as an array of whole numbers, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(-1, length)


def cuts(length: int, parts: int) -> list[slice]:
    """Consecutive parts, equal if ``length`` allows it; else the first ones have one component more."""
    ends = np.cumsum([length // parts + (i < length % parts) for i in range(parts)])
    return [slice(a, b) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def distances(part: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every vector part to every entry."""
    out = np.zeros((len(part), len(book)), np.int64)
    for component in range(part.shape[1]):
        out += np.square(part[:, component, None] - book[None, :, component])
    return out


def assign(vectors: np.ndarray, state: np.ndarray, history: list[Codebooks]) -> np.ndarray:
    """Bring ``state`` to the newest codebooks and return the count and sums of each entry's parts, position by position."""
    now, sums = len(history) - 1, []
    for p, cut in enumerate(cuts(vectors.shape[1], state.shape[1])):
        part, book, known = vectors[:, cut], history[-1][p], state[:, p]
        # How far entries lie from where they were in each round, and the greatest such way of all but one entry.
        way = np.sqrt([np.square(book - old[p]).sum(1) for old in history])
        others = np.where(np.eye(len(book), dtype=bool), 0.0, way[:, None, :]).max(2)
        own = np.sqrt(np.square(part - book[known["entry"]]).sum(1))
        # The margin outweighs rounding; with an equal distance the lesser entry wins, so the bound must be strict.
        bound = (known["other"] - others[known["round"], known["entry"]]) * (1 - 1e-9) - 1e-6
        scan = np.flatnonzero(~(own < bound))
        squares = distances(part[scan], book)
        entry, row = squares.argmin(1), np.arange(len(scan))
        squares[row, entry] = np.iinfo(np.int64).max
        known["entry"][scan], known["round"][scan], known["other"][scan] = entry, now, np.sqrt(squares.min(1))
        count = np.bincount(known["entry"], minlength=len(book))
        total = np.zeros((len(book), part.shape[1]), np.int64)
        order = np.argsort(known["entry"], kind="stable")
        used = np.flatnonzero(count)
        if part.shape[1]:
            total[used] = np.add.reduceat(part[order], (np.cumsum(count) - count)[used], axis=0)
        sums.append(np.column_stack([count, total]).ravel())
    return np.concatenate(sums)


def _pack(length: int, parts: int, books: Codebooks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch.column(0), length)
            for at in range(0, len(vectors), BLOCK):
                block = vectors[at : at + BLOCK]
                # No bound is known yet, so every part is compared with every entry.
                state = np.zeros((len(block), parts), STATE)
                yield _row(block.astype("<i4"), state, assign(block, state, [books]))

    return pack


def _update(length: int, parts: int, history: list[Codebooks]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, known in zip(batch.column(0), batch.column(1)):
                block = np.frombuffer(held.as_buffer(), "<i4").reshape(-1, length)
                state = np.frombuffer(known.as_buffer(), STATE).reshape(-1, parts).copy()
                yield _row(block, state, assign(block.astype(np.int64), state, history))

    return update


def _row(vectors: np.ndarray, state: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([vectors.tobytes()], pa.binary()), pa.array([state.tobytes()], pa.binary()), pa.array([sums])]
    return pa.RecordBatch.from_arrays(columns, ["vectors", "state", "sums"])


def _averages(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Entries moved to the rounded-down mean of their parts; unused ones stay."""
    added = blocks.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    sums = np.array([n for _, n in sorted(added.collect())], np.int64)  # as many numbers as all codebooks hold
    moved, at = [], 0
    for book in books:
        size = len(book) * (book.shape[1] + 1)
        table = sums[at : at + size].reshape(len(book), -1)
        count, total = table[:, :1], table[:, 1:]
        moved.append(np.where(count > 0, total // np.maximum(count, 1), book))
        at += size
    return moved


def fit_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id", vector_col: str = "embedding"
) -> Codebooks:
    """Codebooks for each part position, fitted to all usable vectors.

    They start as the parts of the vectors with the least ids and are moved ``rounds`` times.  With fewer vectors than
    ``entries`` there are as many entries as vectors; without any, no codebooks.  Vectors whose length differs from that
    of the first are left out.
    """
    usable = vectors.where(is_usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = usable.orderBy("id", "vector").limit(entries).collect()
    if not first:
        return []
    length = len(first[0]["vector"])
    fitting = usable.where(F.size("vector") == length).select("vector")
    start = whole_numbers(pa.array([r["vector"] for r in first if len(r["vector"]) == length], pa.list_(pa.float64())), length)
    history = [[start[:, cut] for cut in cuts(length, parts)]]
    blocks = write_version(fitting.mapInArrow(_pack(length, parts, history[0]), BLOCKS), "vector_blocks")
    for _ in range(rounds - 1):
        history.append(_averages(blocks, history[-1]))
        before, moved = blocks, blocks.select("vectors", "state").mapInArrow(_update(length, parts, history), BLOCKS)
        blocks = write_version(moved, "vector_blocks")
        remove_version(before)
    books = _averages(blocks, history[-1])
    remove_version(blocks)
    return books


def encode(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", keep_vector: bool = True) -> DataFrame:
    """Keep the usable vectors and add ``code`` (two hexadecimal digits for each part) and ``error``, the squared distance
    from what the code stands for.

    Vectors with null or non-finite components, or of another length than the codebooks, are dropped; other nulls, repeated
    rows and equal vectors are harmless.  Equally near entries give the lesser number.  Without codebooks or rows the
    result is empty.  Columns that have the name of a result are replaced.
    """
    length = sum(b.shape[1] for b in books)

    @arrow_udf(returnType="code string, error long")
    def nearest(column: pa.Array) -> pa.Array:
        whole = whole_numbers(column, length)
        entry, error = np.zeros((len(whole), len(books)), np.uint8), np.zeros(len(whole), np.int64)
        for at in range(0, len(whole), BLOCK):
            rows = slice(at, at + BLOCK)
            for p, (book, cut) in enumerate(zip(books, cuts(length, len(books)))):
                squares = distances(whole[rows, cut], book)
                entry[rows, p] = squares.argmin(1)
                error[rows] += squares.min(1)
        digits = entry.tobytes().hex()
        width = 2 * len(books)
        codes = [digits[i : i + width] for i in range(0, len(digits), width)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(error)], ["code", "error"])

    vector = F.col(vector_col)
    usable = vectors.where(is_usable(vector) & (F.size(vector) == length) & F.lit(bool(books)))
    return with_fields(usable, nearest(vector), ["code", "error"], drop=() if keep_vector else (vector_col,))


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def with_group_error(encoded: DataFrame, group_col: str, out: str = "group_error") -> DataFrame:
    """Add the sum of ``error`` over all rows with the same ``group_col``, nulls together."""
    key = F.struct(F.col(group_col).alias("value"))  # never null itself
    rows = encoded.drop(out).withColumn("_group", key)
    sums = write_version(rows.groupBy("_group").agg(F.sum("error").alias(out), F.count("*").alias("_rows")), "group_errors")
    return join_values(rows, sums, "_group", "_rows", spread_by=F.struct("code", "error")).drop("_group", "_rows")
