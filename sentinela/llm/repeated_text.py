"""Removing long passages that occur more than once in a corpus, byte for byte.

A byte goes if any string of ``length`` bytes that covers it also starts somewhere else.  Finding such strings is a
suffix-sorting task, cut into pieces that tasks can sort alone.  The least hash of the short q-grams in a string is its
anchor; neighbouring strings with one anchor form a segment, and the bytes that all strings of a segment share give it
a key.  Equal strings have equal anchors at equal places, so they always meet under one key.

Most repeated text repeats in whole segments: those are told by their hashes alone.  The bytes of a segment travel only
if other text stands under its key too.  Within a task, every byte then points to the bucket of the q-gram that begins
there, and pointers of greater depth are made of those found before.  Buckets of strings are refined by sorting on the
pointers at later offsets, until each holds one string or copies of one.  Strings count as equal if their keys and
buckets agree, which is 128 bits of hashes.

A passage that very many documents hold between different text would gather all of that text under its key.  Segments
under such a key are taken apart: each of their strings travels alone, under a key of its own, as a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm import words as W
from sentinela.storage import write_version

GRAM = 32
#: Size of each of three bit maps: 32 MB, whatever the corpus holds.  A full map only lets more segments travel.
MAP_BITS = 28
#: Which map a key is in: all its segments are equal, some differ, or some differ and they are too many for one task.
EQUAL, DIFFERENT, CROWDED = range(3)
PLACE = np.uint64((1 << 30) - 1)
#: Bytes of text, and hashes of q-grams, worked on at once: few enough for the processor's cache.
SLICE_BYTES = 1 << 18
CACHED = 1 << 14
#: Bytes of segments that are sorted together.
SORTED_BYTES = 1 << 20

FOUND = {"key": pa.int64(), "whole": pa.int64(), "first": pa.int64(), "n": pa.int64(), "twice": pa.bool_(), "bytes": pa.binary()}


@dataclass
class Segments:
    """Runs of strings with one anchor: text, first start, number of starts, key, and a hash of all their bytes."""

    of: np.ndarray
    first: np.ndarray
    n: np.ndarray
    key: np.ndarray
    whole: np.ndarray


def _pairs(hashes: np.ndarray, depth: int) -> np.ndarray:
    """Hashes of twice the depth, each made of two that stand ``depth`` bytes apart."""
    out = hashes[:-depth] * W.ROLL
    out ^= hashes[depth:]
    out *= W.MULTIPLY
    out ^= out >> np.uint64(32)
    return out


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each byte."""
    lanes = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    out = np.empty(len(data) - GRAM + 1, np.uint64)
    for a in range(0, len(out), CACHED):
        grams, depth = lanes[a : min(a + CACHED, len(out)) + GRAM - 8] * W.MULTIPLY, 8
        grams ^= grams >> np.uint64(32)
        while depth < GRAM:
            grams, depth = _pairs(grams, depth), 2 * depth
        out[a : a + len(grams)] = grams
    return out


def _hash(grams: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of ``size`` bytes (a q-gram or more) from each ``start`` on, made of the hashes of q-grams."""
    out = size.astype(np.uint64)
    for k in range(0, int(size.max(initial=0)), GRAM):
        on = np.flatnonzero(size > k)
        out[on] = W._mix((out[on] ^ grams[start[on] + np.minimum(k, size[on] - GRAM)]) * W.ROLL)
    return out


def _segments(data: np.ndarray, at: np.ndarray, length: int) -> Segments:
    span = length - GRAM + 1
    if len(data) < length:
        return Segments(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    grams = _grams(data)
    # The hash above, the place below: of equal hashes the first in the string is the least.
    value = np.full(-(-len(grams) // span) * span, ~np.uint64(0))
    value[: len(grams)] = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    blocks = value.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    starts = np.arange(len(data) - length + 1)
    anchor = (np.minimum(behind[: len(starts)], ahead[span - 1 : span - 1 + len(starts)]) & PLACE).astype(np.int64)
    # Strings with the anchor in their first half share what follows it, the others what stands before it.
    half = span // 2
    late = anchor - starts >= half
    valid = np.ones(len(starts), bool)
    for end in at[1:]:
        valid[max(0, end - length + 1) : end] = False
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1]) | (late[1:] != late[:-1])
    first = np.flatnonzero(new)
    n = np.add.reduceat(valid, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    shared = _hash(grams, anchor[first] - half * late[first], np.full(len(first), half + GRAM))
    key = W._mix(shared * W.ROLL + late[first].astype(np.uint64))
    return Segments(np.searchsorted(at, first, "right") - 1, first, n, key, _hash(grams, first, n + length - 1))


def _strings(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For segments of ``n`` strings each: the segment of every string, and its number there."""
    of = np.repeat(np.arange(len(n)), n)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)


def _refine(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` occur twice or more."""
    pointer, depth = _grams(data), GRAM
    while 4 * depth <= length:
        pointer, depth = _pairs(pointer, depth), 2 * depth
    left, bucket = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - depth, depth), length - depth):
        key = W._mix((bucket * W.ROLL) ^ pointer[starts[left] + offset])
        order = np.argsort(key)
        ranked = key[order]
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = ranked[1:] == ranked[:-1]
        shared = same[1:] | same[:-1]  # a string alone in its bucket is settled
        left, bucket = left[order[shared]], ranked[shared]
    out = np.zeros(len(starts), bool)
    out[left] = True
    return out


def _string_hashes(data: memoryview, start: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each ``start`` on; starts ascend."""
    out = np.zeros(len(start), np.uint64)
    done = 0
    while done < len(start):  # a stretch of text at a time
        a = start[done]
        upto = int(np.searchsorted(start, a + SLICE_BYTES))
        grams = _grams(np.frombuffer(data[a : start[upto - 1] + length], np.uint8))
        out[done:upto] = _hash(grams, start[done:upto] - a, np.full(upto - done, length))
        done = upto
    return out


def _all_segments(text: pa.Array, length: int) -> Segments:
    """Segments of a column, with places counted from its first byte."""
    out, texts, size = [_segments(np.zeros(0, np.uint8), np.zeros(1, np.int64), length)], 0, 0
    for data, at in W.slices(text, SLICE_BYTES):
        s = _segments(data, at, length)
        out.append(Segments(s.of + texts, s.first + size, s.n, s.key, s.whole))
        texts, size = texts + len(at) - 1, size + len(data)
    return Segments(*(np.concatenate([getattr(s, f.name) for s in out]) for f in fields(Segments)))


def _lists(of: np.ndarray, n_texts: int, columns: dict[str, pa.Array]) -> pa.Array:
    """One list of structs for each text, from items in the order of their texts."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n_texts))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _key_reader(length: int):
    @arrow_udf(returnType="array<struct<key: long, whole: long>>")
    def keys(text: pa.Array) -> pa.Array:
        s = _all_segments(text, length)
        return _lists(s.of, len(text), {"key": pa.array(s.key.view(np.int64)), "whole": pa.array(s.whole.view(np.int64))})

    return keys


def _segment_reader(length: int, maps: Broadcast):
    """The segments whose key occurs twice or more, with their bytes if different segments have that key.

    Those under a crowded key are replaced by segments of one string, whose keys and hashes are made of all its bytes.
    """

    def held(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
        bit = key & np.uint64((1 << MAP_BITS) - 1)
        return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0

    @arrow_udf(returnType="array<struct<key: long, whole: long, first: long, n: long, twice: boolean, bytes: binary>>")
    def segments(text: pa.Array) -> pa.Array:
        s, (data, at) = _all_segments(text, length), W.utf8(text)
        raw = memoryview(data[at[0] :])
        crowded = held(maps.value[CROWDED], s.key)
        mixed = held(maps.value[DIFFERENT], s.key) & ~crowded
        go = np.flatnonzero(crowded | mixed | held(maps.value[EQUAL], s.key))
        if crowded.any():
            string, number = _strings(np.where(crowded[go], s.n[go], 1))
            go = go[string]
            alone = crowded[go]
            s = Segments(s.of[go], s.first[go] + number, np.where(alone, 1, s.n[go]), s.key[go], s.whole[go])
            s.whole[alone] = _string_hashes(raw, s.first[alone], length)
            s.key[alone] = W._mix(s.key[alone] + s.whole[alone] * W.ROLL)
            mixed, go = mixed[go], np.arange(len(go))
        of, first, n, key, whole, mixed = s.of[go], s.first[go], s.n[go], s.key[go], s.whole[go], mixed[go]
        # Of equal segments the first stands for all; the others are settled and go to any task.
        _, lead, which, count = np.unique(key ^ (whole * W.ROLL), return_index=True, return_inverse=True, return_counts=True)
        leads = np.zeros(len(go), bool)
        leads[lead] = True
        key = np.where(leads, key, W._mix(key + first.astype(np.uint64) * W.ROLL))
        parts = [bytes(raw[a : a + m + length - 1]) if b else None for a, m, b in zip(first.tolist(), n.tolist(), (mixed & leads).tolist())]
        columns = (key.view(np.int64), whole.view(np.int64), first + at[0] - at[of], n, count[which] > 1, parts)
        return _lists(of, len(text), {name: pa.array(c, kind) for (name, kind), c in zip(FOUND.items(), columns)})

    return segments


def _find_repeats(length: int):
    def spans(row: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """The bytes that ``n`` strings from ``first`` on cover."""
        return pa.record_batch([pa.array(c, pa.int64()) for c in (row, first, first + n - 1 + length)], ["row", "start", "end"])

    def refined(parts: list[tuple]) -> pa.RecordBatch:
        """What different segments have in common."""
        row, key, first, n, known = (np.array([x[k] for x in parts]) for k in range(5))
        begin = np.cumsum(n + length - 1) - (n + length - 1)
        of, inside = _strings(n)
        data = np.frombuffer(b"".join(x[5] for x in parts), np.uint8)
        hit = np.flatnonzero(_refine(data, begin[of] + inside, length) & ~known[of])
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (np.diff(of[hit]) > 0)
        a, b = hit[new], hit[np.roll(new, -1)]
        return spans(row[of[a]], first[of[a]] + inside[a], inside[b] - inside[a] + 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key and hash, so equal segments are neighbours; the last row waits for the next batch."""
        parts, size, held = [], 0, None
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns] + [np.ones(batch.num_rows, bool)]
                rows = [np.concatenate(c) for c in zip(held, new)] if held else [c.copy() for c in new]
                row, key, whole, first, n, twice, data, leads = rows
                same = (key[1:] == key[:-1]) & (whole[1:] == whole[:-1])
                twice[1:] |= same
                twice[:-1] |= same
                leads[1:] &= ~same
                rows, held = [c[:-1] for c in rows], [c[-1:] for c in rows]
            elif held:
                rows = held
            else:
                return
            row, key, whole, first, n, twice, data, leads = rows
            yield spans(row[twice], first[twice], n[twice])
            for part in zip(*(c[leads].tolist() for c in (row, key, first, n, twice, data))):
                if part[5] is None:
                    continue
                if size > SORTED_BYTES and part[1] != parts[-1][1]:
                    yield refined(parts)
                    parts, size = [], 0
                parts.append(part)
                size += len(part[5])
        if parts:
            yield refined(parts)

    return find


def remove_repeats(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", crowd: int = 4096
) -> DataFrame:
    """Return ``id_col``, ``kept`` (the bytes that are left), ``n_bytes``, ``n_removed`` and ``n_spans`` of each document.

    Strings are compared as they stand in the input, never across documents; all occurrences go, the first included.
    Null texts are empty, and texts under ``length`` bytes stay whole.  Repeated rows are documents of their own.
    ``crowd`` is the number of segments that one task may compare byte for byte; it does not change the result.
    """
    # Written once, as the numbers of the rows must be the same each time the texts are read.
    text = write_version(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row")),
        "numbered_texts",
    )
    bit = F.col("key").bitwiseAND((1 << MAP_BITS) - 1) + 1
    keys = (
        text.select(F.inline(_key_reader(length)("text")))
        .groupBy("key").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1")
        .withColumn("map", F.when(~F.col("mixed"), EQUAL).when(F.col("n") <= crowd, DIFFERENT).otherwise(CROWDED))
        .select("map", F.bitmap_bucket_number(bit).alias("block"), F.bitmap_bit_position(bit).alias("place"))
    )
    # Dealt by block first, so that each part of a map is made once.
    blocks = keys.repartition("map", "block").groupBy("map", "block").agg(F.bitmap_construct_agg("place").alias("bits")).toArrow()
    maps = np.zeros((3, (1 << MAP_BITS) // 8), np.uint8)
    for which, block, part in zip(*(c.to_pylist() for c in blocks.columns)):
        maps[which, (block - 1) * len(part) : block * len(part)] = np.frombuffer(part, np.uint8)

    read = _segment_reader(length, docs.sparkSession.sparkContext.broadcast(maps))
    spans = (
        text.select("row", F.inline(read("text")))
        .select("row", *FOUND)
        .repartition("key").sortWithinPartitions("key", "whole")
        .mapInArrow(_find_repeats(length), "row long, start long, end long")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )

    @arrow_udf(returnType="kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(text, spans):
            raw, kept, upto, n = (t.as_py() or "").encode(), [], 0, 0
            for span in found.as_py() or []:
                if span["start"] > upto or not n:
                    kept.append(raw[upto : span["start"]])
                    n += 1
                upto = max(upto, span["end"])
            left = b"".join([*kept, raw[upto:]])
            out.append((left, len(raw), len(raw) - len(left), n))
        left, *counts = zip(*out) if out else ([], [], [], [])
        return pa.StructArray.from_arrays([pa.array(left, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], ["kept", "n_bytes", "n_removed", "n_spans"])

    return text.join(spans, "row", "left").select(F.col("id").alias(id_col), cut("text", "spans").alias("cut")).select(id_col, "cut.*")
