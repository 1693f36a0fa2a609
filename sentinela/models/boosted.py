"""Boosted regression trees on windows of weekly series, fitted for many trials at once.

The trees are those of MLlib's ``GBTRegressor``: squared error, up to 32 bins for a value, and every tree after the first
weighed by the learning rate.  Trees of all trials grow level by level together: one pass over the samples sums the
histograms of a level for every trial, and the splits are picked from these sums, whose size does not depend on the data.

A window is never copied: samples are kept as places in the series they are cut from, with one byte for each value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Weeks that one partition holds at most, about.
PARTITION_ROWS = 1_000_000
#: A sample: where its window starts, the rows of its series, whether it is trained on, its target and a hash of its key.
SAMPLE = np.dtype([("start", "i8"), ("rows", "i8"), ("train", "?"), ("y", "f8"), ("key", "u8")])
BLOCK = "codes binary, samples binary, fitted binary"


def bin_edges(measures: Sequence[str]) -> list:
    """Aggregates that find the upper edges of the bins of each measure."""
    return [F.percentile_approx(m, [k / BINS for k in range(1, BINS)], 10_000).alias(m) for m in measures]


class Tree:
    """A tree grown to ``depth`` levels; node i has the children 2i+1 and 2i+2, and a node that is not split sends all rows left."""

    def __init__(self, depth: int):
        self.depth, self.level = depth, 0
        self.feature = np.zeros(2**depth - 1, dtype=np.int64)
        self.cut = np.full(2**depth - 1, BINS, dtype=np.uint8)
        self.value = np.zeros(2 ** (depth + 1) - 1)
        #: Nodes whose histograms are counted; that of the other child is what remains of the parent's.
        self.counted = np.ones(2 ** (depth + 1) - 1, dtype=bool)

    def node(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The node that each window, whose values begin at ``first``, has reached on the latest level."""
        at = np.zeros(len(first), dtype=np.int64)
        for _ in range(self.level):
            at = 2 * at + 1 + (codes[first + self.feature[at]] > self.cut[at])
        return at

    def split(self, sums: np.ndarray) -> None:
        """Split every node of the latest level where that lowers the squared error most.  ``sums`` has the number of rows
        and the sum of their targets by node, feature and bin."""
        nodes = np.arange(len(sums))
        total = sums[:, :1].sum(2, keepdims=True)
        left = sums.cumsum(2)[:, :, :-1]
        right = total - left
        explained = lambda s: s[..., 1] ** 2 / np.maximum(s[..., 0], 1)
        gain = np.where((left[..., 0] > 0) & (right[..., 0] > 0), explained(left) + explained(right) - explained(total), 0)
        best = gain.reshape(len(sums), -1).argmax(1)
        feature, cut = np.divmod(best, BINS - 1)
        splits = gain[nodes, feature, cut] > 0
        mean = lambda s: s[..., 1] / np.maximum(s[..., 0], 1)
        left, right, total = left[nodes, feature, cut], right[nodes, feature, cut], total[:, 0, 0]
        at = nodes + 2**self.level - 1
        self.feature[at], self.cut[at] = feature, np.where(splits, cut, BINS)
        if self.level == 0:
            self.value[0] = mean(total)[0]
        self.value[2 * at + 1] = np.where(splits, mean(left), self.value[at])
        self.value[2 * at + 2] = np.where(splits, mean(right), self.value[at])
        fewer_left = splits & (left[:, 0] <= right[:, 0])
        self.counted[2 * at + 1], self.counted[2 * at + 2] = fewer_left, ~fewer_left
        self.level += 1


class Block:
    """Consecutive weeks of series and the samples that end in them."""

    def __init__(self, codes: bytes, samples: bytes, fitted: bytes, measures: int, lookback: int):
        self.codes, s = np.frombuffer(codes, dtype=np.uint8), np.frombuffer(samples, dtype=SAMPLE)
        self.start, self.rows, self.train, self.y, self.key = (np.ascontiguousarray(s[c]) for c in SAMPLE.names)
        self.fitted = np.frombuffer(fitted, dtype=np.float32).reshape(-1, len(s))
        self.measures, self.lookback = measures, lookback

    def first(self, trial: dict) -> np.ndarray:
        """Where the values of each window of the trial's length begin."""
        return (self.start + self.lookback - trial["lookback"]) * self.measures

    def usable(self, trial: dict) -> np.ndarray:
        return self.rows > trial["lookback"] + 16

    def drawn(self, trial: dict, tree: int, seed: int) -> np.ndarray:
        """The training samples that a tree sees: a share that depends on their keys only, not on where they are kept."""
        z = self.key + np.uint64((seed * 1_000_003 + trial["trial"] * 1009 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        share = (z ^ (z >> np.uint64(31))) >> np.uint64(11)
        return self.train & self.usable(trial) & (share < trial["row_share"] * 2**53)


def _blocks(weeks: DataFrame, keys: Sequence[str], edges: dict[str, list[float]], lookback: int, n_trials: int, n_rows: int) -> DataFrame:
    edges = {m: np.unique(np.array(e, dtype=float)) for m, e in edges.items()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((0, len(edges)), dtype=np.uint8)
        for batch in batches:
            column = lambda c: batch[c].to_numpy(zero_copy_only=False)
            codes = np.stack([np.searchsorted(e, column(m)) for m, e in edges.items()], axis=1).astype(np.uint8)
            codes = np.concatenate([before, codes])
            at = np.flatnonzero(column("position") > lookback)
            s = np.zeros(len(at), dtype=SAMPLE)
            s["start"] = at + len(before) - lookback
            s["rows"], s["train"], s["y"] = column("rows")[at], column("train")[at], column("y")[at]
            s["key"] = column("key")[at].view(np.uint64)
            before = codes[-lookback:]
            if len(at):
                yield _record(codes=codes.tobytes(), samples=s.tobytes(), fitted=bytes(4 * n_trials * len(at)))

    partitions = max(2 * weeks.sparkSession.sparkContext.defaultParallelism, n_rows // PARTITION_ROWS)
    train = F.coalesce(F.col("split") == "train", F.lit(False)).alias("train")
    rows = weeks.select(*keys, "position", "rows", train, "y", *edges, F.xxhash64(*keys, "position").alias("key"))
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys, "position").mapInArrow(cut, BLOCK)


def _record(**values) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array([v]) for name, v in values.items()})


def boosted_tree_errors(
    weeks: DataFrame, keys: Sequence[str], edges: dict[str, list[float]], lookback: int, trials: list[dict], n_trees: int,
    seed: int, n_rows: int,
) -> list[float]:
    """Mean absolute validation error of boosted trees for each trial: its last ``lookback`` weeks of all measures in, y out.

    ``weeks`` has the measures that ``edges`` names, y, the ``position`` of a week in its series from 1, the number of
    ``rows`` of the series, and the ``split`` of each week after the first ``lookback``.
    """
    width = len(edges)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], Block]]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = [c[k].as_py() for c in batch.columns]
                yield row, Block(*row, width, lookback)

    def sums(blocks: DataFrame, trees: dict[int, Tree], number: int) -> dict[int, np.ndarray]:
        """By trial, the rows and the sum of what is left to explain, by node of the latest level, feature and bin."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {k: np.zeros((2, width * trials[k]["lookback"], BINS * 2**t.level)) for k, t in trees.items()}
            for _, block in read(batches):
                for k, tree in trees.items():
                    use = np.flatnonzero(block.drawn(trials[k], number, seed))
                    first = block.first(trials[k])[use]
                    node = tree.node(block.codes, first)
                    if tree.level:
                        counted = tree.counted[node]
                        use, first, node = use[counted], first[counted], node[counted]
                    rest = block.y[use] - block.fitted[k][use]
                    node = (node - (2**tree.level - 1)) * BINS
                    rows, total = found[k]
                    for f in range(len(rows)):
                        cell = node + block.codes[f:][first]
                        rows[f] += np.bincount(cell, minlength=rows.shape[1])
                        total[f] += np.bincount(cell, rest, minlength=rows.shape[1])
            for k, v in found.items():
                yield _record(trial=k, sums=v.tobytes())

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[int, np.ndarray] = {}
            for batch in batches:
                for k, v in zip(*batch.columns):
                    v = np.frombuffer(v.as_buffer())
                    found[k.as_py()] = found[k.as_py()] + v if k.as_py() in found else v
            for k, v in found.items():
                yield _record(trial=k, sums=v.tobytes())

        kind = "trial long, sums binary"
        table = blocks.mapInArrow(count, kind).repartition(len(trees), "trial").mapInArrow(add, kind).toArrow()
        shape = lambda k: (2, width * trials[k]["lookback"], -1, BINS)
        return {k: np.frombuffer(v).reshape(shape(k)).transpose(2, 1, 3, 0).copy() for k, v in zip(*(c.to_pylist() for c in table.columns))}

    def advanced(blocks: DataFrame, trees: list[Tree], number: int) -> DataFrame:
        """Add the finished trees to what is fitted."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (codes, samples, _), block in read(batches):
                fitted = block.fitted.copy()
                for k, (trial, tree) in enumerate(zip(trials, trees)):
                    # A later tree is fitted to the gradient of the squared error, which is twice what is left.
                    rate = 2 * trial["learning_rate"] if number else 1
                    fitted[k] += rate * tree.value[tree.node(block.codes, block.first(trial))]
                yield _record(codes=codes, samples=samples, fitted=fitted.tobytes())

        return blocks.mapInArrow(add, BLOCK)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in read(batches):
            for k, trial in enumerate(trials):
                use = ~block.train & block.usable(trial)
                yield _record(trial=k, error=float(np.abs(block.y - block.fitted[k])[use].sum()), n=int(use.sum()))

    blocks = _blocks(weeks, keys, edges, lookback, len(trials), n_rows).persist(StorageLevel.MEMORY_AND_DISK)
    former = None
    for number in range(n_trees):
        trees, parents = [Tree(t["max_depth"]) for t in trials], {}
        for level in range(max(t.depth for t in trees)):
            growing = {k: t for k, t in enumerate(trees) if t.depth > level}
            found = sums(blocks, growing, number)
            if former:
                former.unpersist()
                former = None
            for k, tree in growing.items():
                if level:
                    missing = parents[k] - found[k][0::2] - found[k][1::2]
                    found[k] += np.where(tree.counted[2**level - 1 : 2 ** (level + 1) - 1, None, None, None], 0, missing.repeat(2, axis=0))
                tree.split(found[k])
            parents = found
        former, blocks = blocks, advanced(blocks, trees, number).persist(StorageLevel.MEMORY_AND_DISK)
    totals = blocks.mapInArrow(errors, "trial long, error double, n long").groupBy("trial").agg((F.sum("error") / F.sum("n")).alias("mae"))
    found = {r.trial: r.mae for r in totals.collect()}
    for df in (former, blocks):
        if df:
            df.unpersist()
    return [found[k] for k in range(len(trials))]
