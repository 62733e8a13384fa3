"""Choice of documents that resemble a target collection, by hashed word runs.

Every run of words is a feature and falls into one of a fixed number of
buckets. A bucket's gain is the log ratio of its share in the target to its
share among the documents. A document's weight is the sum of its features'
gains; documents are drawn without replacement, with odds that grow with the
weight, by adding noise that depends on the document's key alone and taking
the highest sums.

Words are letters of any script and digits. They are found in UTF-8: one table
of 256 bytes lower-cases A to Z and blanks out every other ASCII character.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import rows_before

BUCKETS = 10_000
#: Longest run of words that is a feature.
MAX_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

_TABLE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()


def run_hashes(found: list[bytes], longest: int) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``longest`` words joined by blanks; a run's hash goes on from that of its start."""
    hashes = list(map(crc32, found))
    yield from hashes
    for n in range(1, longest):
        hashes = [crc32(b" " + word, before) for word, before in zip(found[n:], hashes)]
        yield from hashes


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = MAX_RUN) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for b in batches:
            for t in b["text"]:
                found = words(t.as_py())
                if longest == 1:  # each distinct word of a text is hashed once
                    for word, n in Counter(found).items():
                        total[crc32(word) % buckets] += n
                else:
                    total.update(h % buckets for h in run_hashes(found, longest))
        yield pa.record_batch({"bucket": pa.array(list(total), pa.int32()), "n": pa.array(list(total.values()), pa.int64())})

    parts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket int, n long")
    counts = [0] * buckets
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most ``buckets`` rows
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(docs: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, each count raised by one."""
    a, b = sum(docs) + len(docs), sum(target) + len(target)
    return [math.floor(1000 * math.log((t + 1) * a / ((s + 1) * b))) for s, t in zip(docs, target)]


def noise(key: str, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the key and seed alone."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
               buckets: int = BUCKETS, longest: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """Per document: key, ``n_words``, ``n_features``, ``weight`` and ``score``.

    A NULL or empty text has no features and weight 0. Rows that repeat a key
    and text get equal values. Without any documents there are no rows; with an
    empty target, every gain compares with an even spread over the buckets.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, target_text, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words, n_features, weight, score = [], [], [], []
            for k, t in zip(b["name"], b["text"]):
                found = words(t.as_py())
                if longest == 1:
                    w = sum(gains[crc32(word) % buckets] * n for word, n in Counter(found).items())
                else:
                    w = sum(gains[h % buckets] for h in run_hashes(found, longest))
                n_words.append(len(found))
                n_features.append(sum(max(len(found) - i, 0) for i in range(longest)))
                weight.append(w)
                score.append(w + noise(k.as_py(), seed))
            numbers = {"n_words": n_words, "n_features": n_features, "weight": weight, "score": score}
            yield pa.record_batch({"key": b["key"], **{c: pa.array(v, pa.int64()) for c, v in numbers.items()}})

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"),
                       F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return (rows.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long, score long")
            .withColumnRenamed("key", key))


def draw(scored: DataFrame, key: str = "doc_id", percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the drawn rows, by falling score, NULL for the others.

    Drawn are so many percent, rounded down, of the rows with at least
    ``min_words`` words. Ties go to the smaller key, a NULL key first; rows
    equal in score and key share their order among them.
    """
    long_enough = F.col("n_words") >= min_words
    order = [(~long_enough).cast("int"), -F.col("score"), F.col(key).isNotNull().cast("int"),
             F.coalesce(F.col(key), F.lit(0).cast(scored.schema[key].dataType))]
    placed = rows_before(scored, order, out="rank")
    drawn = placed.agg(F.floor(F.count_if(long_enough) * percent / 100)).scalar()
    return placed.withColumn("rank", F.when(long_enough & (F.col("rank") < drawn), F.col("rank") + 1))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
             min_words: int = MIN_WORDS, **options) -> DataFrame:
    """The documents drawn towards ``target``, whole rows with their columns as they were."""
    ranked = draw(importance(docs, target, key, text, **options), key, percent, min_words)
    chosen = ranked.where(F.col("rank").isNotNull()).select(F.col(key).alias("_chosen")).distinct()
    return docs.join(chosen, F.col(key).eqNullSafe(F.col("_chosen")), "left_semi")


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """How close every document is to the benchmark's texts, and its place among the tenth drawn towards them."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw(importance(docs.select("doc_id", "text"), target)).select("doc_id", "n_features", "weight", "score", "rank")
