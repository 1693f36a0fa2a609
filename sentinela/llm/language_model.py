"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word of a text from the words on both sides of it, as if it were masked; the sum of the
log-probabilities of the true words scores the document.  The model has two parts, so that no machine holds all of it:

* One network of fixed size knows the most frequent words, and shared classes for all others.  Every partition trains it
  on the windows of its texts, and Spark averages what the partitions learned.
* The words of a shared class are divided into blocks, whose number grows with the corpus.  Each block has output layers
  of its own, which say which of its words stands in a window.  They read the neighbours through the first network.  All
  windows of a block go to one task, which reads them one after another; nothing about blocks reaches the driver.

A class is predicted in two steps, first a group of classes and then the class in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sentinela.llm import words as W
from sentinela.llm.columns import free_name, with_fields
from sentinela.storage import write_version

#: Words with a class of their own, and classes that the others share (a power of two).  Class 0 is the edge of a text.
FREQUENT, SHARED = 4031, 64
#: Frequent words are looked up by the first bits of their hash; of two in one slot, the more frequent one has it.
SLOT_BITS = 18
#: Words that a block can tell apart, and the occurrences that it has on average in a large corpus.
BLOCK_CLASSES, BLOCK_WORDS = 4096, 2_000_000
#: Windows of one training step, of the first network and of a block, and parameters that are summed together.
STEP_WINDOWS, BLOCK_STEP, CHUNK = 16_384, 4096, 1 << 16
#: Windows that are sorted by block together before they travel.
PACKED = 1 << 20
#: Log-probabilities are summed across tasks in whole numbers of this size, as their order must not matter.
UNIT = 2.0**-20


@dataclass
class Vocabulary:
    """The class of every word, and how often each class occurs."""

    slot_hash: np.ndarray
    slot_class: np.ndarray
    class_counts: np.ndarray

    @classmethod
    def of(cls, top: np.ndarray, top_counts: np.ndarray, shared_counts: np.ndarray) -> Vocabulary:
        """From the hashes of the most frequent words, most frequent first, and the counts of all words by shared class."""
        slots = np.arange(1 << SLOT_BITS, dtype=np.uint64)
        # An empty slot holds a hash that belongs to another slot.
        out = cls((slots ^ np.uint64(1)) << np.uint64(64 - SLOT_BITS), np.zeros(len(slots), np.int64), np.zeros(1 + FREQUENT + SHARED, np.int64))
        at, back = (top >> np.uint64(64 - SLOT_BITS)).astype(np.int64), slice(None, None, -1)
        out.slot_hash[at[back]] = top[back]
        out.slot_class[at[back]] = 1 + np.arange(len(top))[back]
        own = out.classes(top) <= FREQUENT
        out.class_counts[1 : 1 + len(top)] = top_counts * own
        out.class_counts[1 + FREQUENT :] = shared_counts
        np.subtract.at(out.class_counts, 1 + FREQUENT + (top % np.uint64(SHARED)).astype(np.int64), top_counts * own)
        return out

    def classes(self, word: np.ndarray) -> np.ndarray:
        slot = word >> np.uint64(64 - SLOT_BITS)
        return np.where(self.slot_hash[slot] == word, self.slot_class[slot], 1 + FREQUENT + (word % np.uint64(SHARED)).astype(np.int64))

    @property
    def blocks_of_class(self) -> int:
        """Blocks in each shared class."""
        return max(1, int(self.class_counts[1 + FREQUENT :].sum()) // (SHARED * BLOCK_WORDS))

    def block(self, word: np.ndarray) -> np.ndarray:
        """The block of each word of a shared class; ``block % SHARED`` is its class."""
        inside = (word >> np.uint64(6)) % np.uint64(self.blocks_of_class)
        return (word % np.uint64(SHARED) + np.uint64(SHARED) * inside).astype(np.int64)


def _place(word: np.ndarray) -> np.ndarray:
    """The class of each word inside its block."""
    return (W._mix(word * W.ROLL) % np.uint64(BLOCK_CLASSES)).astype(np.int64)


def _hashes(text: pa.Array) -> Iterator[tuple[np.ndarray, W.Words]]:
    for data, at in W.slices(text):
        data = W.LOWER[data]
        w = W.split(data, at, W.NOT_SPACE)
        yield W.hashes(data, w), w


def _neighbours(own: np.ndarray, w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the classes to its left and to its right; 0 is the edge of a text."""
    left, right = np.zeros_like(own), np.zeros_like(own)
    left[1:], right[:-1] = own[:-1], own[1:]
    full = w.first[:-1] < w.first[1:]
    left[w.first[:-1][full]] = 0
    right[w.first[1:][full] - 1] = 0
    return left, right


def read_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count every word of ``texts``.  The driver receives the most frequent ones and a sum for each shared class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, _ in _hashes(batch["text"]):
                word, n = np.unique(word, return_counts=True)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = write_version(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    by_class = counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("class")).agg(F.sum("n").alias("n")).toArrow()
    shared = np.zeros(SHARED, np.int64)
    shared[by_class["class"].to_numpy()] = by_class["n"].to_numpy()
    return Vocabulary.of(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), shared)


def _order(classes: np.ndarray) -> np.ndarray:
    """A stable order of small numbers, which NumPy finds in linear time if they have 16 bits."""
    return np.argsort(classes.astype(np.uint16), kind="stable")


def _sum_rows(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    out, order = np.zeros((size, rows.shape[1]), np.float32), _order(at)
    at = at[order]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    out[at[first]] = np.add.reduceat(rows[order], first)
    return out


class WindowNetwork:
    """Predicts a word's class from its neighbours: embeddings of both, summed, through tanh to two softmax layers, one
    over groups of classes and one over the classes of the group.

    With ``embeddings`` given, those of the neighbours are taken as they are, and only the softmax layers learn.
    """

    def __init__(self, class_counts: np.ndarray, hidden: int = 32, seed: int = 42, embeddings: tuple[np.ndarray, np.ndarray] | None = None):
        rng, n = np.random.default_rng(seed), len(class_counts)
        self.width = int(np.ceil(np.sqrt(n)))
        groups = -(-n // self.width)
        shape = lambda *s: rng.normal(0, 0.1, s).astype(np.float32)
        group_bias, class_bias = self._biases(class_counts)
        self.embeddings = embeddings
        self.weights = [] if embeddings else [shape(n, hidden), shape(n, hidden)]
        self.weights += [shape(hidden, groups), group_bias, shape(groups, hidden, self.width), class_bias]
        self.moments = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        self.step = 0

    def _biases(self, class_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log of the share of each group, and of each class in its group."""
        counts = np.full(-(-len(class_counts) // self.width) * self.width, 1e-6)
        counts[: len(class_counts)] += class_counts
        counts = counts.reshape(-1, self.width)
        return np.log(counts.sum(1) / counts.sum()).astype(np.float32), np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)

    def set_counts(self, class_counts: np.ndarray) -> None:
        self.weights[-3], self.weights[-1] = self._biases(class_counts)

    def log_probabilities(self, left: np.ndarray, right: np.ndarray, own: np.ndarray, gradients: list | None = None) -> np.ndarray:
        """Of each word's class between its neighbours.  ``gradients`` receives those of the mean negative log-likelihood."""
        lefts, rights, to_group, group_bias, to_class, class_bias = *(self.embeddings or ()), *self.weights
        order = _order(own // self.width)
        left, right, own = left[order], right[order], own[order]
        group, n = own // self.width, np.arange(len(own))
        hidden = np.tanh(lefts[left] + rights[right])

        def softmax(logits: np.ndarray, bias: np.ndarray, true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Log-probability of the true column, and the error of each."""
            logits += bias
            if logits.max() > 80 or logits.min() < -80:  # else no exponential leaves the range of its type
                logits -= logits.max(1, keepdims=True)
            picked, at = logits[n[: len(true)], true], np.exp(logits, out=logits)
            total = at @ np.ones((at.shape[1], 1), at.dtype)
            if gradients is not None:
                at /= total * len(own)
                at[n[: len(true)], true] -= 1 / len(own)
            return picked - np.log(total[:, 0]), at

        log, error = softmax(hidden @ to_group, group_bias, group)
        if gradients is not None:
            of_class, of_bias = np.zeros_like(to_class), np.zeros_like(class_bias)
            of_group = [hidden.T @ error, error.sum(0)]
            inner = None if self.embeddings else error @ to_group.T
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            g = group[a]
            more, error = softmax(hidden[a:b] @ to_class[g], class_bias[g], own[a:b] % self.width)
            log[a:b] += more
            if gradients is not None:
                if inner is not None:
                    inner[a:b] += error @ to_class[g].T
                of_class[g], of_bias[g] = hidden[a:b].T @ error, error.sum(0)
        if gradients is not None:
            if inner is not None:
                inner *= 1 - hidden**2
                gradients += [_sum_rows(inner, left, len(lefts)), _sum_rows(inner, right, len(rights))]
            gradients += [*of_group, of_class, of_bias]
        out = np.empty_like(log)
        out[order] = log
        return out

    def learn(self, left: np.ndarray, right: np.ndarray, own: np.ndarray, rate: float) -> None:
        """One step of Adam."""
        gradients: list[np.ndarray] = []
        self.log_probabilities(left, right, own, gradients)
        self.step += 1
        for w, m, v, g in zip(self.weights, *self.moments, gradients):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.99**self.step)) + 1e-8)


def train(texts: DataFrame, vocabulary: Vocabulary, steps: int, rate: float = 0.03) -> WindowNetwork:
    """Train on every window of ``texts``: each partition by itself, then the mean by their number of windows.

    A corpus too small for ``steps`` steps is gone through several times.
    """
    network, n_words = WindowNetwork(vocabulary.class_counts), int(vocabulary.class_counts.sum())
    if not n_words:
        return network
    passes = min(steps, max(1, steps * STEP_WINDOWS // n_words))
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_network, seen, kept = WindowNetwork(shared.value.class_counts), 0, []

        def learn_from(windows: np.ndarray) -> None:
            mixed = windows[:, np.random.default_rng(seen).permutation(windows.shape[1])]
            for k in range(0, mixed.shape[1], STEP_WINDOWS):
                own_network.learn(*mixed[:, k : k + STEP_WINDOWS], rate)

        for batch in batches:
            for word, w in _hashes(batch["text"]):
                if len(word):
                    own = shared.value.classes(word)
                    windows = np.stack([*_neighbours(own, w), own])
                    seen += len(own)
                    if passes > 1:
                        kept.append(windows)
                    else:
                        learn_from(windows)
        if kept:
            windows = np.concatenate(kept, 1)
            for _ in range(passes):
                learn_from(windows)
        if seen:
            flat = np.concatenate([w.ravel() for w in own_network.weights]) * np.float32(seen / n_words)
            parts = [flat[k : k + CHUNK].tobytes() for k in range(0, len(flat), CHUNK)]
            yield pa.record_batch([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["part", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, weights in zip(batch["part"].to_pylist(), batch["weights"]):
                weights = np.frombuffer(weights.as_buffer(), np.float32)
                sums[part] = sums[part] + weights if part in sums else weights.copy()
        yield pa.record_batch([pa.array(sums, pa.int64()), pa.array([w.tobytes() for w in sums.values()], pa.binary())], ["part", "weights"])

    kind = "part long, weights binary"
    few = texts.coalesce(max(1, n_words // 500_000))
    summed = few.mapInArrow(learn, kind).repartition("part").mapInArrow(add, kind).toArrow().sort_by("part")
    flat, at = np.frombuffer(b"".join(summed["weights"].to_pylist()), np.float32), 0
    for w in network.weights:
        w[...] = flat[at : at + w.size].reshape(w.shape)
        at += w.size
    return network


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
    for batch in batches:
        for k, block in enumerate(batch["block"].to_pylist()):
            yield block, {name: batch[name][k] for name in batch.schema.names}


def _block_windows(texts: DataFrame, shared, row: str | None = None) -> DataFrame:
    """The windows around words of shared classes, packed by block: left and right class, and the word's place in its block.

    With ``row``, also the number of the text that each window is from.
    """

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        block, left, right, place, rows = np.concatenate(found, 1)
        order = np.argsort(block, kind="stable")
        block, rows, windows = block[order], rows[order], np.stack([left, right, place]).astype(np.int16)[:, order]
        first = np.flatnonzero(np.diff(block, prepend=-1))
        spans = [slice(a, b) for a, b in zip(first, [*first[1:], len(block)])]
        columns = {"block": pa.array(block[first]), "windows": pa.array([windows[:, at].tobytes() for at in spans], pa.binary())}
        if row:
            columns["rows"] = pa.array([rows[at].tobytes() for at in spans], pa.binary())
        return pa.record_batch(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            numbers = batch[row].to_numpy() if row else np.zeros(batch.num_rows, np.int64)
            done = 0
            for word, w in _hashes(batch["text"]):
                own, of = shared.value.classes(word), done + w.text_of_word()
                done += len(w.per_text)
                rare = np.flatnonzero(own > FREQUENT)
                left, right = _neighbours(own, w)
                found.append(np.stack([shared.value.block(word[rare]), left[rare], right[rare], _place(word[rare]), numbers[of[rare]]]))
                size += len(rare)
                if size > PACKED:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)

    return texts.mapInArrow(pack, "block long, windows binary" + ", rows binary" * bool(row))


def train_blocks(texts: DataFrame, shared, embeddings: tuple[np.ndarray, np.ndarray], rate: float = 0.03) -> DataFrame:
    """The output layers of every block, as (block, n, layers), where ``n`` counts the windows it learned from."""
    reads = texts.sparkSession.sparkContext.broadcast(embeddings)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, network, counts = None, None, np.zeros(BLOCK_CLASSES, np.int64)

        def learned() -> pa.RecordBatch:
            layers = np.concatenate([w.ravel() for w in network.weights]).tobytes()
            return pa.record_batch([pa.array([current]), pa.array([int(counts.sum())]), pa.array([layers], pa.binary())], ["block", "n", "layers"])

        for block, record in _by_block(batches):
            if block != current:
                if network:
                    yield learned()
                counts = np.zeros(BLOCK_CLASSES, np.int64)
                current, network = block, WindowNetwork(counts, embeddings=reads.value)
            windows = np.frombuffer(record["windows"].as_buffer(), np.int16).reshape(3, -1).astype(np.int64)
            windows = windows[:, np.random.default_rng(windows.shape[1]).permutation(windows.shape[1])]
            # How often each word occurs is counted, not learned.
            counts += np.bincount(windows[2], minlength=BLOCK_CLASSES)
            for k in range(0, windows.shape[1], BLOCK_STEP):
                network.set_counts(counts)
                network.learn(*windows[:, k : k + BLOCK_STEP], rate)
            network.set_counts(counts)
        if network:
            yield learned()

    dealt = _block_windows(texts, shared).repartition("block").sortWithinPartitions("block")
    return write_version(dealt.mapInArrow(learn, "block long, n long, layers binary"), "word_blocks")


def _score_blocks(numbered: DataFrame, row: str, shared, embeddings: tuple[np.ndarray, np.ndarray], blocks: DataFrame) -> DataFrame:
    """(row, units): the log-probability, within their classes, of all words of shared classes in each text."""
    reads = numbered.sparkSession.sparkContext.broadcast(embeddings)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, share = WindowNetwork(np.zeros(BLOCK_CLASSES), embeddings=reads.value), 0.0
        for block, record in _by_block(batches):
            if record["n"].is_valid:  # the layers of a block come before its windows
                flat, at = np.frombuffer(record["windows"].as_buffer(), np.float32), 0
                for k, w in enumerate(network.weights):
                    network.weights[k] = flat[at : at + w.size].reshape(w.shape)
                    at += w.size
                share = np.log(record["n"].as_py() / shared.value.class_counts[1 + FREQUENT + block % SHARED])
                continue
            windows = np.frombuffer(record["windows"].as_buffer(), np.int16).reshape(3, -1).astype(np.int64)
            rows = np.frombuffer(record["rows"].as_buffer(), np.int64)
            log = np.concatenate([network.log_probabilities(*windows[:, k : k + STEP_WINDOWS]) for k in range(0, len(rows), STEP_WINDOWS)])
            units = np.rint((log + share) / UNIT).astype(np.int64)
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            yield pa.record_batch([pa.array(rows[first]), pa.array(np.add.reduceat(units, first))], ["row", "units"])

    windows = _block_windows(numbered, shared, row).withColumn("n", F.lit(None).cast("long"))
    layers = blocks.select("block", F.col("layers").alias("windows"), F.lit(None).cast("binary").alias("rows"), "n")
    dealt = layers.unionByName(windows).repartition("block").sortWithinPartitions("block", F.col("n").desc_nulls_last())
    return dealt.mapInArrow(score, "row long, units long").groupBy("row").agg(F.sum("units").alias("units"))


def score_documents(docs: DataFrame, text_col: str = "text", steps: int = 150) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (sum over all words) and ``mean_log_likelihood``.

    The model is trained on all of ``docs``.  Null and empty texts have no words, a sum of 0 and a null mean.  Repeated
    rows are scored like any other.  Columns that have the name of a result are replaced.
    """
    row, units = free_name(docs, "_row"), free_name(docs, "_units")
    # Written once, as the numbers of the rows must be the same each time the texts are read.
    numbered = write_version(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    texts = numbered.select(F.col(text_col).alias("text"))
    vocabulary = read_vocabulary(texts)
    network = train(texts, vocabulary, steps)
    network.moments = []
    context = docs.sparkSession.sparkContext
    shared, first_network = context.broadcast(vocabulary), context.broadcast(network)
    embeddings = (network.weights[0], network.weights[1])
    blocks = train_blocks(texts, shared, embeddings)
    rest = _score_blocks(numbered.select(F.col(text_col).alias("text"), F.col(row).alias("row")), "row", shared, embeddings, blocks)

    @arrow_udf(returnType="n_words long, log_likelihood double")
    def scored(text: pa.Array) -> pa.Array:
        n, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for word, w in _hashes(text):
            own, log = shared.value.classes(word), np.zeros(len(word))
            left, right = _neighbours(own, w)
            for k in range(0, len(own), STEP_WINDOWS):
                some = slice(k, k + STEP_WINDOWS)
                log[some] = first_network.value.log_probabilities(left[some], right[some], own[some])
            before = np.concatenate([[0.0], np.cumsum(log)])
            n.append(w.per_text)
            sums.append(np.diff(before[w.first]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n)), pa.array(np.concatenate(sums))], ["n_words", "log_likelihood"])

    return (
        with_fields(numbered, scored(F.col(text_col)), ["n_words", "log_likelihood"], drop=["mean_log_likelihood"])
        .join(rest.toDF(row, units), row, "left")
        .withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce(F.col(units) * UNIT, F.lit(0.0)))
        .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
        .drop(row, units)
    )
