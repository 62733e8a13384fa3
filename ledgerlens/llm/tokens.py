"""Token ids and token counts of documents.

Blanks always end a token of the word vocabulary, so a text's ids are those of
its words in a row. Each Python worker keeps the ids of words it has met and
asks the tokenizer only about new ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import fresh_folder

#: Words a worker keeps ids of; a full store is emptied and starts anew.
MAX_WORDS = 800_000
#: Letters below this code point are lowered alike by Python and the tokenizer.
_PLAIN = "ɐ"


class WordTokenizer(dict):
    """Ids of a text as little-endian 32-bit numbers, by a tokenizer whose tokens never span ASCII blanks.

    The keys are words as UTF-8, the values their ids. Special tokens that
    stand in a text are found as the tokenizer does by default; none are added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.marks = {mark: self._ask(mark) for mark in ",."}
        # Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.letters = {b: b for b in own} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}

    def _ask(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @staticmethod
    def _packed(ids: Iterable[int]) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def __missing__(self, word: bytes) -> bytes:
        text, mark = word.decode(), ""
        if len(text) > 1 and text[-1] in self.marks and text[-2].isascii() and text[-2].isalpha():
            text, mark = text[:-1], text[-1]
        lowered = text.lower()
        if lowered.isalpha() and max(lowered) < _PLAIN:
            core = lowered.encode()
            ids = self.get(core)
            if ids is None:  # one run of letters is one piece for the tokenizer's model
                ids = self[core] = self._packed(t.id for t in self.model.tokenize(core.decode("latin-1").translate(self.letters)))
        else:
            ids = self._ask(text)
        if mark:
            ids += self.marks[mark]
        self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        if len(self) > MAX_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


_open: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer for a file, opened once."""
    if path not in _open:
        _open[path] = WordTokenizer(path)
    return _open[path]


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file; counts are stored under it."""
    import hashlib

    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, from a lasting cache of counts.

    Texts that differ only in the length and kind of their ASCII blanks share
    a count. The count of a text is looked up by its digest and the digest of
    the tokenizer file in the Parquet table ``cache``, which is made if it
    doesn't exist. Only texts that it lacks are encoded, each once, and their
    counts appended. ``tokenizer`` is a path that every executor can open. A
    NULL text counts as empty. A column ``n_tokens`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    schema = "digest binary, version string, n_tokens long"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(cache)
    content = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))
    digest = F.unhex(F.sha2(content, 256))

    def stored() -> DataFrame:
        # Runs side by side may each have added a text, hence the aggregate.
        return (spark.read.schema(schema).parquet(cache).where(F.col("version") == version)
                .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for b in batches:
            counts = [len(words.ids(t.as_py())) // 4 for t in b["content"]]
            yield pa.record_batch({"digest": b["digest"], "version": pa.array([version] * len(counts), pa.string()),
                                   "n_tokens": pa.array(counts, pa.int64())})

    texts = docs.select(digest.alias("digest"), content.alias("content"))
    misses = texts.join(stored(), "digest", "left_anti").groupBy("digest", "content").agg(F.lit(0)).select("digest", "content")
    misses.mapInArrow(encode, schema).write.mode("append").parquet(cache)
    rows = docs.drop("n_tokens").select(F.struct("*").alias("row"), digest.alias("digest"))
    return rows.join(stored(), "digest").select("row.*", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context.

    Starts from an empty cache; :func:`count_tokens` takes a lasting one.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # With the bytes counted first, no text goes along to the join with its count.
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    path = tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    counted = count_tokens(rows, path, fresh_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
