"""Packing of tokenised documents into sequences of a fixed length.

Which documents share a sequence depends on their lengths alone, so the plan
is made from the histogram of lengths, which has no more rows than a sequence
has tokens, however many documents there are. Around the largest length left,
a branch-and-bound search finds the filling that wastes least; it is used as
often as its lengths last. Documents then take the places of their length in
order, in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import word_tokenizer
from ledgerlens.session import written

CAPACITY = 4096
END_ID = 1
#: Fillings that one search may look at before it settles for its best so far.
SEARCH_STEPS = 3000
#: Documents of one length that one task puts in order.
ROWS_PER_GROUP = 100_000


def best_filling(space: int, counts: np.ndarray, steps: int = SEARCH_STEPS) -> list[int]:
    """Lengths, largest first, that fill ``space`` with the least waste; ``counts[n]`` are left of length n.

    Fillings are enumerated from the largest length down, so the first one is
    the best-fit-decreasing solution. A branch ends when even a full use of
    its space, by lengths no larger than its last, can't beat the best known
    waste. A filling with one length replaced by several smaller ones of the
    same sum is dominated and not looked for once the sum is reached.
    """
    lengths = np.flatnonzero(counts[:space + 1])[::-1]
    if not len(lengths):
        return []
    smallest, best, waste = int(lengths[-1]), [], space
    left = steps
    stack = [(space, 0, [])]
    while stack and waste and left > 0:
        room, at, chosen = stack.pop()
        left -= 1
        if room < waste:
            best, waste = chosen, room
        if room < smallest:
            continue
        # The largest length that still fits, among those from ``at`` on.
        at = max(at, int(np.searchsorted(-lengths, -room)))
        while at < len(lengths) and chosen.count(int(lengths[at])) >= counts[lengths[at]]:
            at += 1
        if at == len(lengths):
            continue
        n = int(lengths[at])
        most = sum(chosen) + min(room, int(counts[lengths[at:]] @ lengths[at:])) if len(lengths) - at < 8 else space
        if space - most >= waste:
            continue
        stack.append((room, at + 1, chosen))  # without this length
        stack.append((room - n, at, [*chosen, n]))  # with it, looked at first
    return best


def plan_fillings(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """How to fill sequences: lists of lengths, and how many sequences get each; ``counts[n]`` have length n."""
    counts, plan = counts.astype(np.int64).copy(), []
    largest = capacity
    while True:
        while largest and not counts[largest]:
            largest -= 1
        if not largest:
            return plan
        counts[largest] -= 1
        filling = [largest, *best_filling(capacity - largest, counts)]
        counts[largest] += 1
        lengths, uses = np.unique(filling, return_counts=True)
        times = int((counts[lengths] // uses).min())
        counts[lengths] -= times * uses
        plan.append((filling, times))


def _places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """The plan as runs of places for documents of one length: the nth document of a length goes to the run that holds n."""
    runs, sequence, used = [], 0, {}
    for filling, times in plan:
        offset = 0
        for n in sorted(set(filling), reverse=True):
            copies = filling.count(n)
            first = used.get(n, 0)
            runs.append((n, first, copies, sequence, offset))
            used[n] = first + copies * times
            offset += copies * n
        sequence += times
    runs.sort()
    names = ("length", "first", "copies", "sequence", "offset")
    return {k: np.array([r[i] for r in runs], np.int64) for i, k in enumerate(names)}


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each one's sequence and place there.

    ``pieces`` has a column ``length`` between 1 and ``capacity``, and any
    others. They are read twice, so give a stored table. Pieces of one length
    that agree in ``order`` may swap places if a task runs again before the
    result is written, which changes nothing but their sequence.
    """
    per_length = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for r in per_length:
        counts[r["length"]] = r["count"]
    runs = _places(plan_fillings(counts, capacity))
    groups = int(counts.max(initial=0)) // ROWS_PER_GROUP * 2 + 64

    # The number of a piece among those of its length: documents of one length are dealt to many groups.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
              .select("length", "_group", F.coalesce(before, F.lit(0)).alias("_before")))
    numbered = dealt.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n, k = length.to_numpy(), number.to_numpy()
        # Numbers of one length are below 2^44, lengths below 2^19.
        at = np.searchsorted((runs["length"] << 44) + runs["first"], (n.astype(np.int64) << 44) + k, side="right") - 1
        k = k - runs["first"][at]
        copies = runs["copies"][at]
        return pd.DataFrame({"sequence_id": runs["sequence"][at] + k // copies, "offset": runs["offset"][at] + k % copies * n})

    placed = numbered.join(starts, ["length", "_group"]).withColumn("_place", place("length", (F.col("_row") + F.col("_before")).cast("long")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' token ids, each followed by the end id, in pieces of at most ``capacity``.

    Columns: key, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``token_ids`` (little-endian unsigned 32-bit numbers).
    Only documents longer than ``capacity`` are cut. A NULL text is empty.
    """
    end = END_ID.to_bytes(4, "little")
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for b in batches:
            row, piece, ids = [], [], []
            for i, t in enumerate(b["text"]):
                whole = words.ids(t.as_py()) + end
                for p, at in enumerate(range(0, len(whole), 4 * capacity)):
                    row.append(i)
                    piece.append(p)
                    ids.append(whole[at:at + 4 * capacity])
            part = np.array(piece, np.int32)
            yield pa.record_batch({key: b[key].take(pa.array(row, pa.int64())), "piece": pa.array(part),
                                   "start": pa.array(part.astype(np.int64) * capacity),
                                   "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                                   "token_ids": pa.array(ids, pa.binary())})

    schema = f"`{key}` {kind}, piece int, start long, length long, token_ids binary"
    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(encode, schema)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its ids, sequence and place; see :func:`token_pieces` and :func:`pack`."""
    return pack(written(token_pieces(docs, tokenizer, capacity, key, text), "pieces"), capacity, (key, "piece"))


def document_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    listed = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(written(listed, "pieces"))
