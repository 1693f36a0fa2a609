"""Token ids of a corpus in Arrow files that are read in place.

All documents, in order of id, form one stream of token ids.  It is cut into sequences of equal length and written in
the Arrow IPC file format: record batches of ``tokens`` and ``mask``, both fixed-size lists, so the place of any token
follows from its number and reading it copies nothing.  ``mask`` is false behind the last token of a file.

Tasks write the files where every executor can read them, under names of their own; the index, a Parquet table that
Spark commits, names only the files of tasks that succeeded.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentinela.storage import new_version_path, write_version

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_BATCH = 512
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Characters that never belong to the same token as a letter before them; they may share one with a combining mark.
PUNCTUATION = ".,*&%$#!"


def _at(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, and remembers the words it has seen."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {"": b""}

    def _is_letters(self, stem: str) -> bool:
        """Whether the tokenizer sees letters alone: it may turn one letter into another and a combining mark."""
        normalizer = self.tokenizer.normalizer
        return stem.isalpha() and (stem.isascii() or normalizer is None or normalizer.normalize_str(stem).isalpha())

    def _learn(self, words: set[str]) -> None:
        parts = {w: (stem, w[len(stem) :]) for w in words if (stem := w.rstrip(PUNCTUATION)) != w and self._is_letters(stem)}
        new = [w for w in {*(words - parts.keys()), *(p for pair in parts.values() for p in pair)} if w not in self.known]
        for k in range(0, len(new), 4096):
            some = new[k : k + 4096]
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, self.dtype)
            cuts = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(some) + 1))
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, cuts[:-1], cuts[1:]))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in parts.items())

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        if missing := {w for w in words if w not in self.known}:
            if len(self.known) > REMEMBERED_WORDS:
                self.known, missing = {"": b""}, set(words) - {""}
            self._learn(missing)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.dtype)


@lru_cache(1)
def encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


class SequenceWriter:
    """Writes a stream of ids to one file; memory holds one record batch."""

    def __init__(self, path: str, dtype: np.dtype, length: int = SEQUENCE_TOKENS, rows: int = SEQUENCES_PER_BATCH):
        self.length, self.room = length, np.zeros(length * rows, dtype)
        self.filled = self.written = 0
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        system, path = _at(path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        while len(ids):
            part = ids[: len(self.room) - self.filled]
            self.room[self.filled : self.filled + len(part)] = part
            self.filled += len(part)
            self.written += len(part)
            ids = ids[len(part) :]
            if self.filled == len(self.room):
                self._flush()

    def _flush(self) -> None:
        end = -(-self.filled // self.length) * self.length
        self.room[self.filled : end] = 0
        columns = [pa.array(self.room[:end]), pa.array(np.arange(end) < self.filled)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))
        self.filled = 0

    def close(self) -> None:
        if self.filled:
            self._flush()
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to a file of sequences; a local file is mapped into memory, not read."""

    def __init__(self, path: str):
        system, path = _at(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.file.schema.field("tokens").type.list_size
        self.rows = self.file.get_batch(0).num_rows if self.file.num_record_batches else 1

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Tokens and mask of one sequence."""
        batch, row = self.file.get_batch(number // self.rows), number % self.rows
        return batch["tokens"].slice(row, 1).flatten().to_numpy(), batch["mask"].slice(row, 1).flatten()

    def ids(self, first: int, n: int) -> np.ndarray:
        """``n`` ids from number ``first`` on; a copy is made only where they lie in several record batches."""
        size, parts = self.length * self.rows, []
        while n > 0:
            values = self.file.get_batch(first // size)["tokens"].flatten().to_numpy()
            parts.append(values[first % size : first % size + n])
            first, n = first + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents and return their index: id, ``file``, ``first`` (in the file), ``start`` (in the
    corpus) and ``n_tokens``.

    Each document ends with ``end_id``; a null or empty text is that alone.  Rows without an id come first, and rows
    with equal ids keep the order they are read in.  The tokenizer must drop white space, as words are encoded one by
    one.  An empty table gives an empty index.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    folder = new_version_path(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out = encoder(tokenizer.value), None
        part, end = TaskContext.get().partitionId(), np.array([end_id], encoder(tokenizer.value).dtype)
        for batch in batches:
            if out is None:
                path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
                out = SequenceWriter(path, encode.dtype)
            first = [out.written]
            for text in batch["text"]:
                out.add(encode.encode(text.as_py() or ""))
                out.add(end)
                first.append(out.written)
            n = len(first) - 1
            yield pa.record_batch(
                [batch["id"], pa.array([path] * n, pa.string()), pa.array([part] * n, pa.int64()), pa.array(first[:-1], pa.int64()), pa.array(np.diff(first), pa.int64())],
                ["id", "file", "part", "first", "n_tokens"],
            )
        if out is not None:
            out.close()

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("read"))
        .repartitionByRange("id", "read").sortWithinPartitions("id", "read").select("id", "text")
    )
    index = write_version(
        ordered.mapInArrow(write, f"id {kind}, file string, part long, first long, n_tokens long"), "token_index"
    )
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "part").select(
        F.col("id").alias(id_col), "file", "first", (F.col("before") + F.col("first")).alias("start"), "n_tokens"
    )


def with_checksums(index: DataFrame) -> DataFrame:
    """Read each document's ids back from its file and add ``ids_crc32``, over unsigned 32-bit little-endian ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            sums = []
            for name, first, n in zip(*(batch[c].to_pylist() for c in ("file", "first", "n_tokens"))):
                if name != path:
                    path, file = name, SequenceFile(name)
                sums.append(zlib.crc32(file.ids(first, n).astype("<u4").tobytes()))
            yield batch.append_column("ids_crc32", pa.array(sums, pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{fields}, ids_crc32 long")
