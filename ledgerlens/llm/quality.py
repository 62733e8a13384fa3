"""Quality rules for documents: how much of a text repeats itself.

Rolling hashes of several n-gram lengths find the word runs that occur more
than once in a text; what counts is the share of the text's characters that
lie inside them, and inside repeated lines. Everything is counted in numpy
over whole texts, a slice of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, later, mix, repeated, scan

#: Largest share of word characters that may lie inside repeated n-grams, by n-gram length.
NGRAM_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: Largest share of word characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30
#: Largest number of symbols per word.
SYMBOL_LIMIT = 0.3
#: Fewest words, and largest percentage of words inside repeated five-word windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
          *(f"dup_{n}gram_chars" for n in NGRAM_LIMITS)]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The repetition counts of every text, by name; a NULL text counts as one without words."""
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    for w in scan(texts):
        at = slice(w.first, w.first + w.n_docs)
        for name, values in _measure_slice(w).items():
            out[name][at] = values
    return out


def _measure_slice(w: Words) -> dict[str, np.ndarray]:
    per_doc = lambda doc, weight=None: np.bincount(doc, weight, minlength=w.n_docs).astype(np.int64)
    characters = np.zeros(len(w.data) + 1, np.int64)
    np.cumsum((w.data & 0xC0) != 0x80, out=characters[1:])
    chars = characters[w.ends] - characters[w.starts]
    out = {"n_words": w.counts, "word_chars": per_doc(w.doc, chars)}

    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    symbols = np.flatnonzero(symbol[w.data])
    out["n_symbols"] = per_doc(np.searchsorted(w.doc_starts[1:], symbols, side="right"))

    # Lines end at "\n" or with their text; only those with a word count.
    breaks = np.flatnonzero(w.data == 10)
    starts = np.union1d(w.doc_starts[:-1], breaks + 1)
    line = np.searchsorted(starts, w.starts, side="right") - 1
    used, first = np.unique(line, return_index=True)
    if len(used):
        ends = np.append(starts[1:], len(w.data))[used]
        ends = np.where(w.data[ends - 1] == 10, ends - 1, ends)
        doc = w.doc[first]
        again = later(w.spans(starts[used], ends) ^ mix(doc.astype(np.uint64)))
        line_chars = np.add.reduceat(chars, first)
        out["n_dup_lines"] = per_doc(doc[again])
        out["dup_line_chars"] = per_doc(doc[again], line_chars[again])

    salt = mix(np.arange(1, w.n_docs + 1, dtype=np.uint64))
    for n in NGRAM_LIMITS:
        at, h = w.grams(n)
        at = at[repeated(h ^ salt[w.doc[at]])]
        if not len(at):
            continue
        change = np.zeros(len(w.doc) + n + 1, np.int32)
        change[at] += 1
        change[at + n] -= 1
        inside = np.cumsum(change)[:len(w.doc)] > 0
        out[f"dup_{n}gram_chars"] = per_doc(w.doc[inside], chars[inside])
        if n == 5:
            out["n_repeat_words"] = per_doc(w.doc[inside])
    return out


def repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``repetition`` of counts and the verdict.

    ``base_failed``: too few words, or too many inside repeated five-word
    windows. ``kept``: not that, no n-gram length or repeated line covers more
    of the text than its limit, and it isn't littered with symbols. A column of ``docs`` that is already
    named ``repetition`` is replaced.
    """
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(measure(pa.Array.from_pandas(texts, type=pa.large_string())))

    with_counts = docs.withColumn("repetition", counted(F.col(text)))
    c = {name: F.col(f"repetition.{name}") for name in COUNTS}
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
    covered = c["n_symbols"] > SYMBOL_LIMIT * c["n_words"]
    covered |= c["dup_line_chars"] > LINE_LIMIT * c["word_chars"]
    for n, limit in NGRAM_LIMITS.items():
        covered |= c[f"dup_{n}gram_chars"] > limit * c["word_chars"]
    return with_counts.withColumn("repetition", F.struct(*(c[name].alias(name) for name in COUNTS),
                                                         failed.alias("base_failed"), (~failed & ~covered).alias("kept")))


def passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their columns as they were."""
    return repetition(docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))).where("repetition.kept").select("row.*")


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    r = repetition(docs.select("doc_id", "text"))
    return r.select("doc_id", *(f"repetition.{c}" for c in [*COUNTS, "base_failed", "kept"]))
