"""Compact files of token ids, written and read in parallel.

Documents are ordered by key, dealt to tasks by ranges of it, and encoded there.
Each task gathers the ids of whole documents into files of some million ids,
compressed by :mod:`ledgerlens.llm.range_coder`. Files are rows of a Parquet
table, so they go to any storage that Spark writes to, and a task that is run
again leaves no second copy. Every file can be read by itself.

A file holds the mark ``IDS1``, the number of its blocks, the size of each
block (both as little-endian unsigned 32-bit numbers), and the blocks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.range_coder import decode, encode
from ledgerlens.session import fresh_folder

MARK = b"IDS1"
END_ID = 2
#: A file is closed when it has so many ids. It holds whole documents, so one long document may exceed this.
FILE_IDS = 6_000_000
#: Words a worker keeps ids of; a full store is emptied and starts anew.
MAX_WORDS = 800_000

#: Blanks that go to no word: all but the last of a run, or a whole run at the end of a text.
_LOOSE = re.compile(r"(\s+(?!\S))")
#: Characters that Python counts as blanks and the tokenizer doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class SpacedWords(dict):
    """Ids of texts by a byte-level tokenizer whose tokens take at most the one blank before them.

    The keys are words that follow a blank; those of the first words of lines
    start with the line end. Ids are little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = {b: b for b in own} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}
        self.blank = chr(self.letters[32])
        self.marks = {mark: self.ask(mark) for mark in ",.\n"}

    def ask(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        start, core, end = (" ", word, "") if word[:1] != "\n" else ("\n", word[1:], "")
        if core[-1:] in (".", ","):
            core, end = core[:-1], core[-1]
        if core.isalpha() and (core.isascii() or max(core) < "ɐ"):  # one run of letters is one piece for the tokenizer's model
            if end:
                ids = self[start.strip(" ") + core] + self.marks[end]
            else:
                letters = core if core.isascii() else core.encode().decode("latin-1").translate(self.letters)
                found = [t.id for t in self.model.tokenize(self.blank + letters if start == " " else letters)]
                ids = self.marks["\n"] * (start == "\n") + pack(f"<{len(found)}I", *found)
        else:
            ids = self.ask(word if start == "\n" else " " + word)
        if len(word) < 50:
            self[word] = ids
        return ids

    def _even(self, text: str) -> bytes:
        """Ids of a text without two blanks in a row."""
        first, *others = text.replace("\n", " \n").split(" ")
        return (self.ask(first) if first else b"") + b"".join(map(self.__getitem__, others))

    def ids(self, text: str) -> bytes:
        if len(self) > MAX_WORDS:
            self.clear()
        if " ".join(text.split()) == text.replace("\n", " "):
            return self._even(text)
        if _SEPARATORS.search(text) or any(token in text for token in self.added):
            return self.ask(text)
        parts = _LOOSE.split(text)
        return b"".join(self.ask(part) if i % 2 else self._even(part) for i, part in enumerate(parts))


_open: dict[str, SpacedWords] = {}


def spaced_words(path: str) -> SpacedWords:
    """The worker's own tokenizer for a file, opened once."""
    if path not in _open:
        _open[path] = SpacedWords(path)
    return _open[path]


def pack_file(ids: np.ndarray) -> bytes:
    blocks = encode(ids)
    return MARK + np.array([len(blocks), *map(len, blocks)], "<u4").tobytes() + b"".join(blocks)


def unpack_file(content: bytes) -> np.ndarray:
    """The ids of a file; raises ValueError if it is damaged."""
    if content[:4] != MARK:
        raise ValueError("not a file of token ids")
    n = int.from_bytes(content[4:8], "little")
    ends = 8 + 4 * n + np.frombuffer(content, "<u4", n, 8).astype(np.int64).cumsum()
    if len(content) != (ends[-1] if n else 8):
        raise ValueError("a file of token ids is cut off")
    return np.concatenate([np.zeros(0, "<u4"), *decode([content[a:b] for a, b in zip([8 + 4 * n, *ends], ends)])])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Write the token ids of every document, each followed by ``end_id``, in ascending order of keys.

    ``tokenizer`` is a file of a byte-level vocabulary with at most 65,536 ids
    that every executor can open. A NULL text counts as empty; a NULL key comes
    first. Repeated keys stay apart, in an order that their texts decide.
    ``path`` must not exist yet.
    """
    end = end_id.to_bytes(4, "little")
    kind = docs.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = spaced_words(tokenizer), TaskContext.get().partitionId()
        keys, ids, size, start = [], [], 0, 0

        def file() -> pa.RecordBatch:
            whole = np.frombuffer(b"".join(ids), "<u4")
            listed = pa.concat_arrays(keys)
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()), "n_ids": pa.array([len(whole)], pa.int64()),
                "keys": pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed),
                "lengths": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())), "file": pa.array([pack_file(whole)], pa.binary())})

        for b in batches:
            first = 0
            for i, t in enumerate(b["text"]):
                ids.append(words.ids(t.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= FILE_IDS:
                    keys.append(b["key"].slice(first, i + 1 - first))
                    yield file()
                    keys, ids, size, start, first = [], [], 0, start + size, i + 1
            keys.append(b["key"].slice(first))
        if ids:
            yield file()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]
    schema = f"part int, start long, n_ids long, keys array<{kind}>, lengths array<long>, file binary"
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Key, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` of every document in the files.

    ``token_ids`` are little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(path)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
             .select("part", F.coalesce(before, F.lit(0)).alias("before")))
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                ids, lengths = unpack_file(b["file"][i].as_py()), b["lengths"][i].values.to_numpy()
                ends = np.concatenate([[0], lengths.cumsum()])
                if ends[-1] != len(ids):
                    raise ValueError("a file of token ids doesn't fit its documents")
                content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
                yield pa.record_batch({"key": b["keys"][i].values, "start": pa.array(ends[:-1] + b["start"][i].as_py()),
                                       "n_tokens": pa.array(lengths), "token_ids": content.cast(pa.binary())})

    placed = files.join(F.broadcast(parts), "part").select((F.col("start") + F.col("before")).alias("start"), "keys", "lengths", "file")
    return placed.mapInArrow(read, f"key {kind}, start long, n_tokens long, token_ids binary").withColumnRenamed("key", key)


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place, length and checksum, as read from the files written for all of them."""
    path = fresh_folder(spark, "token-files")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
