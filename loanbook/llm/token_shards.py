"""Token ids in binary shard files of patched frame-of-reference blocks.

A shard holds whole documents in ascending order of their ids. Its layout, little-endian:

    magic                   8 bytes
    blocks                  BLOCK ids each, the last one padded with its minimum:
        minimum u32, width u16, outliers u16
        BLOCK differences to the minimum, their low `width` bits packed
        outliers' positions u16, outliers' differences u32
    block starts            u64 each, one more than blocks
    document ids            i64 each
    documents' first ids    u64 each, one more than documents
    numbers of blocks, of documents and of documents without an id u64 each, magic

The block starts let a reader unpack the blocks of one document only. A block's width is the bit
length at the percentile of its differences that makes the block shortest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.chunks import VISIBLE
from loanbook.llm.shared import free_memory, read_small_file
from loanbook.llm.word_table import WordTable, picked

#: A word behind a single space; it may have other blanks inside, such as line breaks.
_ONE_WORD = rf"\A {VISIBLE}(?:[^ ]*{VISIBLE})?\z"
MAGIC = b"PFORTOK1"
BLOCK = 512
#: Widths that are tried below the bit length of a batch's largest difference.
WIDTHS = 8
#: New words that are given to the tokenizer as one text.
TOGETHER = 100
#: Blocks that are packed at once.
_BATCH = 1024


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """The low bits of each row's values, packed into bytes."""
    kind = np.dtype("<u2" if width <= 16 else "<u4")
    raw = np.unpackbits(
        values.astype(kind).view(np.uint8).reshape(len(values), BLOCK, kind.itemsize), axis=2, bitorder="little"
    )
    return np.packbits(raw[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of a whole number of blocks' ids, and the length of each in bytes."""
    rows = ids.astype(np.uint32).reshape(-1, BLOCK)
    low = rows.min(axis=1)
    above = rows - low[:, None]
    most = int(above.max(initial=0)).bit_length()
    # Widths far below the longest difference would leave most values out.
    tried = np.arange(max(0, most - WIDTHS), most + 1)
    outliers = np.stack([np.count_nonzero(above >= (1 << int(width)), axis=1) for width in tried])
    sizes = outliers * 6 + 8 + tried[:, None] * (BLOCK // 8)
    best = sizes.argmin(axis=0)
    widths, sizes = tried[best], sizes.min(axis=0)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1], np.uint8)
    head = np.zeros(len(rows), np.dtype([("low", "<u4"), ("width", "<u2"), ("outliers", "<u2")]))
    head["low"], head["width"] = low, widths
    head["outliers"] = outliers[best, np.arange(len(rows))]
    out[starts[:-1, None] + np.arange(8)] = head.view(np.uint8).reshape(-1, 8)
    for width in np.unique(widths):
        those = np.flatnonzero(widths == width)
        if width:
            out[starts[those, None] + 8 + np.arange(width * BLOCK // 8)] = _bits(above[those], width)
        for row in those[head["outliers"][those] > 0]:
            at = np.flatnonzero(above[row] >> width)
            patch = at.astype("<u2").tobytes() + above[row, at].astype("<u4").tobytes()
            out[starts[row + 1] - len(patch) : starts[row + 1]] = np.frombuffer(patch, np.uint8)
    return out.tobytes(), sizes


def unpack_blocks(content: bytes | memoryview, starts: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks; `starts` has their starts in content and the last one's end."""
    data = np.frombuffer(content, np.uint8)
    head = data[starts[:-1, None].astype(np.int64) + np.arange(8)].copy().view(
        np.dtype([("low", "<u4"), ("width", "<u2"), ("outliers", "<u2")])
    )[:, 0]
    out = np.zeros((len(head), BLOCK), "<u4")
    for width in np.unique(head["width"]):
        those = np.flatnonzero(head["width"] == width)
        for some in np.array_split(those, len(those) // _BATCH + 1) if width else []:
            packed = data[starts[some, None].astype(np.int64) + 8 + np.arange(int(width) * BLOCK // 8)]
            kind = "<u2" if width <= 16 else "<u4"
            raw = np.zeros((len(some), BLOCK, 8 * np.dtype(kind).itemsize), np.uint8)
            raw[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(some), BLOCK, width)
            out[some] = np.packbits(raw, axis=2, bitorder="little").view(kind)[:, :, 0]
    for row in np.flatnonzero(head["outliers"]):
        count, end = int(head["outliers"][row]), int(starts[row + 1])
        at = np.frombuffer(data[end - 6 * count : end - 4 * count].tobytes(), "<u2")
        out[row, at] = np.frombuffer(data[end - 4 * count : end].tobytes(), "<u4")
    return (out + head["low"][:, None]).reshape(-1)


class ShardWriter:
    """Writes documents one after another; blocks leave memory as they fill up."""

    def __init__(self, file):
        self.file, self.sizes, self.documents, self.lengths = file, [np.array([len(MAGIC)])], [], [0]
        self.waiting: list[bytes] = []
        self.held = self.nameless = 0
        file.write(MAGIC)

    def add(self, document: int | None, ids: bytes) -> None:
        """`ids` are packed unsigned 32-bit integers. Documents without an id come first."""
        self.nameless += document is None
        self.documents.append(document or 0)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids) // 4
        if self.held >= BLOCK * _BATCH:
            self._flush(self.held - self.held % BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for begin in range(0, count, BLOCK * _BATCH):
            packed, sizes = pack_blocks(ids[begin : min(count, begin + BLOCK * _BATCH)])
            self.file.write(packed)
            self.sizes.append(sizes)
        self.waiting, self.held = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> tuple[int, int]:
        """Ends the file; returns the numbers of documents and ids."""
        self._flush(self.held - self.held % BLOCK)
        if self.held:
            rest = np.frombuffer(self.waiting[0], "<u4")
            self.waiting = [np.pad(rest, (0, BLOCK - len(rest)), constant_values=rest.min()).tobytes()]
            self._flush(BLOCK)
        starts = np.cumsum(np.concatenate(self.sizes))
        for table, kind in ((starts, "<u8"), (self.documents, "<i8"), (np.cumsum(self.lengths), "<u8")):
            self.file.write(np.asarray(table).astype(kind).tobytes())
        self.file.write(np.array([len(starts) - 1, len(self.documents), self.nameless], "<u8").tobytes() + MAGIC)
        self.file.close()
        return len(self.documents), sum(self.lengths)


class ShardReader:
    """A shard's documents, all in order or one at a time."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC or content[-8:] != MAGIC:
            raise ValueError("not a whole shard of token ids")
        self.content = content
        blocks, documents, self.nameless = map(int, np.frombuffer(content[-32:-8], "<u8"))
        at = len(content) - 32 - 8 * (blocks + 1 + documents + documents + 1)
        self.block_starts = np.frombuffer(content, "<u8", blocks + 1, at)
        self.documents = np.frombuffer(content, "<i8", documents, at + 8 * (blocks + 1))
        self.starts = np.frombuffer(content, "<u8", documents + 1, at + 8 * (blocks + 1 + documents)).astype(np.int64)

    def ids(self, first: int, last: int | None = None) -> np.ndarray:
        """The ids of documents first to last (by position in the shard, last exclusive)."""
        begin, end = self.starts[first], self.starts[first + 1 if last is None else last]
        if begin == end:
            return np.zeros(0, "<u4")
        lowest, highest = begin // BLOCK, -(-end // BLOCK)
        ids = unpack_blocks(self.content, self.block_starts[lowest : highest + 1])
        return ids[begin - lowest * BLOCK : end - lowest * BLOCK]


@lru_cache(maxsize=2)
def _words(content: bytes) -> WordTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    # Whether a token starts with a space, as byte-level vocabularies write it.
    spaced = np.zeros(tokenizer.get_vocab_size() + 1, bool)
    spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def encode_each(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(word.ids for word in found), np.uint32, int(sizes.sum()))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words behind spaces are encoded many at a time, as one text, and parted at the spaces.

        They go first, so that the others, which are encoded one by one, don't stand among them.
        """
        single = pc.match_substring_regex(pa.array(words, pa.large_string()), _ONE_WORD).to_numpy(zero_copy_only=False)
        order = np.argsort(~single, kind="stable")
        joined = np.count_nonzero(single)
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for first in range(0, len(words), TOGETHER):
            some = [words[i] for i in order[first : first + TOGETHER].tolist()]
            if first + len(some) <= joined:
                ids = encode_each(["".join(some)])[1]
                begins = np.flatnonzero(spaced[ids])
                if len(begins) == len(some):
                    parts.append((np.diff(begins, append=len(ids)), ids))
                    continue
            parts.append(encode_each(some))
        sizes, ids = map(np.concatenate, zip(*parts))
        ids, sizes = picked(ids, sizes, np.argsort(order))
        return sizes, ids

    if encode_each(["a b"])[1].tolist() != encode_each(["a", " b"])[1].tolist():
        raise ValueError("tokens of this tokenizer cross the spaces between words")
    return WordTable(encode)


def write_token_shards(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
    shard_tokens: int = 64_000_000,
) -> None:
    """Tokenize whole texts and write them to `folder` in ascending order of the ids.

    `end_id` follows every document. Null texts are empty; null document ids come first.
    Rows with equal ids are all written, ordered by text. The folder gets the shards and, in
    `manifest`, their names and sizes. A task that is run again replaces its own shards with
    equal ones.
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(read_small_file(spark, tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        task, words = TaskContext.get(), _words(content.value)
        writer, done = None, []

        def finish() -> None:
            store.move(f"{path}/{hidden}", f"{path}/{name}")
            done.append((name, *totals))

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), words.ids(batch.column(1), end_id)):
                if writer is None:
                    name = f"shard-{task.partitionId():06d}-{len(done):04d}.tokens"
                    hidden = f"_{name}-{task.taskAttemptId()}"
                    writer, written = ShardWriter(store.open_output_stream(f"{path}/{hidden}")), 0
                writer.add(key, ids.tobytes())
                written += len(ids)
                if written >= shard_tokens:
                    totals, writer = writer.close(), None
                    finish()
        if writer is not None:
            totals = writer.close()
            finish()
        free_memory()
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*done) if done else ([], [], []), (pa.string(), pa.int64(), pa.int64())
            )],
            ["shard", "documents", "tokens"],
        )

    (
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write, "shard string, documents long, tokens long")
        .write.parquet(f"{folder}/manifest")
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of written shards: doc_id, start (ids of all documents before it) and ids.

    The ids are one binary of little-endian unsigned 32-bit integers. An empty table gives none.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = manifest.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, offset in zip(batch.column(0), batch.column(1).to_pylist()):
                shard = ShardReader(content.as_buffer().to_pybytes())
                for first in range(0, len(shard.documents), 1000):
                    last = min(first + 1000, len(shard.documents))
                    starts = shard.starts[first : last + 1]
                    ids = pa.py_buffer(shard.ids(first, last).tobytes())
                    lengths = pa.py_buffer(((starts - starts[0]) * 4).astype("<i8").tobytes())
                    keys = shard.documents[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys, pa.int64(), mask=np.arange(first, last) < shard.nameless),
                            pa.array(starts[:-1] + offset, pa.int64()),
                            pa.Array.from_buffers(pa.large_binary(), last - first, [None, lengths, ids]).cast(pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    return (
        files.withColumn("shard", F.element_at(F.split("path", "/"), -1))
        .join(offsets, "shard")
        .select("content", "offset")
        .mapInArrow(read, "doc_id long, start long, ids binary")
    )
