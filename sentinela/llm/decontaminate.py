"""Removing passages of evaluation benchmarks from training documents.

Every run of 13 words of a benchmark item goes into a hash set that is broadcast; document words roll through the
same hash, hits are verified word for word, and the words inside them are marked.  Then either the marked spans or
the documents that hold too much of a benchmark are removed.  Documents are scanned where they lie, with no shuffle.

What is broadcast is bounded: a benchmark with more text than ``block_bytes`` is split by hash into blocks, which
are scanned for one after another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm import words as W
from sentinela.llm.columns import free_name, with_fields
from sentinela.storage import write_version

WINDOW_WORDS = 13
#: Bits of a window hash that the first, approximate look-up uses.
FILTER_BITS = 22


def _joined(data: bytes, w: W.Words, first: int, n: int) -> bytes:
    return b" ".join([data[w.start[i] : w.end[i]] for i in range(first, first + n)])


def item_windows(text: pa.Array, n: int) -> pa.Array:
    """The distinct runs of ``n`` words of each text, space-joined; a shorter text is one run."""
    out: list[list[str]] = []
    for data, at in W.slices(text):
        data = W.LOWER[data]
        w, raw = W.split(data, at, W.ALPHANUMERIC), data.tobytes()
        for a, b in zip(w.first[:-1], w.first[1:]):
            out.append(list({_joined(raw, w, i, min(n, b - a)).decode() for i in range(a, max(b - n + 1, a + (b > a)))}))
    return pa.array(out, pa.list_(pa.string()))


class WindowSet:
    """Windows of benchmark items by hash, with the items that hold each."""

    def __init__(self, windows: pa.Table):
        text = windows.column("window").combine_chunks()
        parts = [(W.hashes(d, w := W.split(d, at, W.ALPHANUMERIC)), w) for d, at in W.slices(text)]
        sizes = np.concatenate([w.per_text for _, w in parts]) if parts else np.zeros(0, int)
        rolled = np.zeros(len(text), np.uint64)
        done = 0
        for h, w in parts:
            count = w.per_text
            for n, r in W.windows(h, set(count.tolist())):
                mine = np.flatnonzero(count == n)
                rolled[done + mine] = r[w.first[mine]]
            done += len(count)
        order = np.argsort(rolled)
        self.lengths = set(sizes.tolist())
        self.hashes, self.window = rolled[order], [text[i].as_py().encode() for i in order.tolist()]
        self.items = [windows.column("items")[i].as_py() for i in order.tolist()]
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def scan(self, text: pa.Array) -> pa.StructArray:
        """Words of each text, the numbers of those inside a window, and the items that these belong to."""
        n_words: list[np.ndarray] = []
        hit: list[np.ndarray] = []
        items: list[list[str]] = []
        for data, at in W.slices(text):
            data = W.LOWER[data]
            w, raw = W.split(data, at, W.ALPHANUMERIC), data.tobytes()
            found: dict[int, set[str]] = {}
            marks = np.zeros(len(w.start) + 1, np.int64)
            for n, rolled in W.windows(W.hashes(data, w), self.lengths):
                first = np.flatnonzero(self.likely[rolled >> np.uint64(64 - FILTER_BITS)])
                doc = np.searchsorted(w.first, first, "right") - 1
                inside = first + n <= w.first[doc + 1]
                first, doc = first[inside], doc[inside]
                low, high = (np.searchsorted(self.hashes, rolled[first], side) for side in ("left", "right"))
                for i in np.flatnonzero(low < high).tolist():
                    words = _joined(raw, w, first[i], n)
                    for k in range(low[i], high[i]):
                        if self.window[k] == words:
                            marks[first[i]] += 1
                            marks[first[i] + n] -= 1
                            found.setdefault(int(doc[i]), set()).update(self.items[k])
            inside = np.cumsum(marks[:-1]) > 0
            n_words.append(w.per_text)
            hit += np.split(np.flatnonzero(inside), np.cumsum(W.sums(inside, w.first))[:-1])
            hit[len(hit) - len(w.per_text) :] = [h - a for h, a in zip(hit[len(hit) - len(w.per_text) :], w.first)]
            items += [sorted(found.get(i, ())) for i in range(len(w.per_text))]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                pa.array(hit, pa.list_(pa.int64())),
                pa.array(items, pa.list_(pa.string())),
            ],
            ["n_words", "hit_words", "item_ids"],
        )


def _scanner(windows: Broadcast):
    @arrow_udf(returnType="n_words long, hit_words array<long>, item_ids array<string>")
    def scanned(text: pa.Array) -> pa.Array:
        return windows.value.scan(text)

    return scanned


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", block_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (numbers of the words inside benchmark windows) and ``item_ids`` (sorted strings).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  Null and empty texts have no
    words, on either side.  Windows of an item without an id mark words but add no id.  Columns that have the name of
    a result are replaced; rows stay as they are, repeated ones too.
    """

    @arrow_udf(returnType="array<string>")
    def windows_of(text: pa.Array) -> pa.Array:
        return item_windows(text, WINDOW_WORDS)

    spark = docs.sparkSession
    windows = write_version(
        benchmark.select(F.col(item_col).cast("string").alias("item"), F.explode(windows_of(item_text_col)).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items")),
        "benchmark_windows",
    )
    held = windows.agg(F.sum(F.length("window") + 20 * (F.size("items") + 1))).first()[0] or 0
    blocks = held // block_bytes + 1
    fields = ["n_words", "hit_words", "item_ids"]
    for k in range(blocks):
        block = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k)
        scanned = _scanner(spark.sparkContext.broadcast(WindowSet(block.toArrow())))
        if not k:
            docs = with_fields(docs, scanned(F.col(text_col)), fields)
            continue
        docs = write_version(docs, "scanned_documents")  # so that one block at a time is in memory
        more = free_name(docs, "_more")
        docs = docs.withColumn(more, scanned(F.col(text_col))).withColumns({
            f: F.array_sort(F.array_union(f, F.col(more)[f])) for f in fields[1:]
        }).drop(more)
    return docs


def is_contaminated(least_share: float = 0.05):
    """Whether at least this share of a document's words, and one or more, lie in benchmark windows."""
    hits = F.size("hit_words")
    return (hits > 0) & (hits >= least_share * F.col("n_words"))


def cut_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove the words named by ``hit_words`` from each text, with what stands between them."""

    @arrow_udf(returnType="string")
    def cut(text: pa.Array, hit: pa.Array) -> pa.Array:
        out, done = [], 0
        for data, at in W.slices(text):
            w, raw = W.split(data, at, W.ALPHANUMERIC), data.tobytes()
            for i in range(len(at) - 1):
                numbers = np.array(hit[done + i].as_py() or [], np.int64)
                kept, upto = [], at[i]
                for run in np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1) if len(numbers) else []:
                    kept.append(raw[upto : w.start[w.first[i] + run[0]]])
                    upto = w.end[w.first[i] + run[-1]]
                out.append(b"".join([*kept, raw[upto : at[i + 1]]]).decode())
            done += len(at) - 1
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, F.when(F.size("hit_words") > 0, cut(text_col, "hit_words")).otherwise(F.col(text_col)))
