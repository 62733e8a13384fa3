"""Log-probabilities of documents under a hashed maximum-entropy model.

A word's probability is that of its class, given the words before it, times
that of the word within its class. Classes lie in groups, and both the group
and the class within it come from a softmax over hashed features: the last
word, the last two, and the words two and three back. The most frequent words
are classes of their own, all others are classed by their last letters. Words
within a class are weighed by their counts in the corpus.

The weights are trained by gradient steps in parallel over all training
documents: in each round every task starts from the same weights and works
through its documents, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import Words, mix, scan
from ledgerlens.session import written

#: Classes: 40 by word ending, 23 frequent words, and the end of the text.
ENDINGS, CLASSES = 40, 64
#: Classes of a group, and the softmaxes of a feature: one over the groups, one over the classes of each.
GROUP = 8
CHOICES = 1 + CLASSES // GROUP
#: Rows of the hashed feature table, frequent words told apart in features, rounds of training.
ROWS, TOLD_APART, ROUNDS = 4096, 4096, 3
#: A word is looked up in every task if it makes up one token in so many, or more: at most that many words.
FREQUENT = 2_000_000
STEP, RATE = 8192, 0.3
#: Tokens whose counts one task looks up.
TOKENS_PER_GROUP = 2_000_000

_U = np.uint64
END = _U(0x51ED270B27B4F3CF) & ~_U(63) | _U(63)


def token_stream(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and value of every token, an end after each text's words. The value's low six bits are the word's class by ending."""
    n, texts = len(w.doc), np.arange(w.n_docs)
    doc, value = np.empty(n + w.n_docs, np.int64), np.empty(n + w.n_docs, _U)
    word, end = np.arange(n) + w.doc, np.cumsum(w.counts) + texts
    last = w.data[w.ends - 1].astype(np.int64) | 32
    before = w.data[np.maximum(w.ends - 2, w.starts)].astype(np.int64) | 32
    doc[word], value[word] = w.doc, w.hashes & ~_U(63) | ((last * 31 + before * 17) % ENDINGS).astype(_U)
    doc[end], value[end] = texts, END
    return doc, value


class Lexicon:
    """What every task knows of the training tokens: the frequent words' counts, and the totals of classes."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, class_tokens: np.ndarray, class_words: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        apart = order[words[order] != END]
        own = apart[:CLASSES - ENDINGS - 1]
        classes = (words & _U(63)).astype(np.int64)
        # A frequent word with a class of its own leaves that of its ending.
        np.subtract.at(class_tokens, classes[own], counts[own])
        np.subtract.at(class_words, classes[own], 1)
        classes[own] = ENDINGS + np.arange(len(own))
        told = np.zeros(len(words), bool)
        told[apart[:TOLD_APART]] = True
        by = np.argsort(words)
        self.words, self.counts, self.classes, self.told = words[by], counts[by], classes[by], told[by]
        self.class_size = np.log10(class_tokens + class_words + 1.0)

    def find(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every token among the frequent words, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(value), np.int64), np.zeros(len(value), bool)
        at = np.minimum(np.searchsorted(self.words, value), len(self.words) - 1)
        return at, self.words[at] == value

    def encode(self, doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of every token, and the row of each of its features; the last feature is always on."""
        at, known = self.find(value)
        classes = (value & _U(63)).astype(np.int64)
        shown = value & _U(63)  # other words are features by their ending only
        if len(self.words):
            classes = np.where(known, self.classes[at], classes)
            shown = np.where(known & self.told[at], value, shown)
        back = []
        for k in (1, 2, 3):
            b = np.full(len(value), 77, _U)
            b[k:] = np.where(doc[k:] == doc[:-k], shown[:-k], _U(77))
            back.append(b)
        parts = (back[0] ^ _U(1 << 20), back[0] * _U(3) + mix(back[1]), back[1] ^ _U(1 << 21), back[2] ^ _U(1 << 22))
        rows = np.stack([(mix(p) % _U(ROWS)).astype(np.int32) for p in parts] + [np.full(len(value), ROWS, np.int32)])
        return classes, rows


def no_weights() -> np.ndarray:
    """Weights before any training: a row for each choice of each feature."""
    return np.zeros(((ROWS + 1) * CHOICES, GROUP), np.float32)


def _choices(weights: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's choice of a group, then every token's of a class in it: what was chosen, the weights' rows, all chances."""
    group, first = classes // GROUP, rows * CHOICES
    at = np.concatenate([first, first + 1 + group], axis=1).astype(np.uint16)  # sorts fastest
    # Rows are short: take() and work by column are several times faster than indexing and sums along rows.
    chances = weights.take(at[0], axis=0)
    for more in at[1:]:
        chances += weights.take(more, axis=0)
    chances -= np.maximum.reduce(list(chances.T))[:, None]
    np.exp(chances, out=chances)
    chances /= (chances @ np.ones(GROUP, np.float32))[:, None]
    return np.concatenate([group, classes % GROUP]), at, chances


def class_chances(weights: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probability of every token's class."""
    chosen, _, chances = _choices(weights, classes, rows)
    return chances[np.arange(len(chosen)), chosen].reshape(2, -1).prod(axis=0)


def gradient_step(weights: np.ndarray, squares: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> None:
    """One step on some tokens, in place; rows that have moved much move less."""
    chosen, at, slope = _choices(weights, classes, rows)
    slope[np.arange(len(chosen)), chosen] -= 1
    order = np.argsort(at.ravel(), kind="stable")
    row = at.ravel()[order]
    start = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    change = np.add.reduceat(slope.take(order % len(chosen), axis=0), start)
    used = row[start]
    squares[used] += change ** 2
    weights[used] -= RATE * change / np.sqrt(squares[used] + 1)


def train(docs: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Class weights after all rounds; each training document is used in one of them."""
    known = docs.sparkSession.sparkContext.broadcast(lexicon)
    weights, width = no_weights(), CHOICES * GROUP
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, n = shared.value.copy(), no_weights(), 0
            for b in batches:
                for w in scan(b["text"], lower=True):
                    classes, rows = known.value.encode(*token_stream(w))
                    for i in range(0, len(classes), STEP):
                        gradient_step(own, squares, classes[i:i + STEP], rows[:, i:i + STEP])
                    n += len(classes)
            if n:
                yield pa.record_batch({"row": pa.array(np.arange(ROWS + 1)), "tokens": pa.array(np.full(ROWS + 1, float(n))),
                                       "weights": pa.FixedSizeListArray.from_arrays(pa.array(own.astype(np.float64).ravel()), width).cast(pa.list_(pa.float64()))})

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        moved = part.mapInArrow(learn, "row long, tokens double, weights array<double>")
        mean = moved.groupBy("row").agg(Summarizer.mean(array_to_vector("weights"), F.col("tokens")).alias("mean"))
        for r in mean.select("row", vector_to_array("mean", "float32").alias("mean")).collect():  # as many rows as the table has
            weights.reshape(-1, width)[r["row"]] = r["mean"]
    return weights


def add_up(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of each column of ``values`` over every one of them."""
    rows, which = np.unique(row, return_inverse=True)
    return rows, np.stack([np.bincount(which, column, minlength=len(rows)) for column in values.T], axis=1)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often the corpus has each token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [token_stream(w)[1] for w in scan(b["text"], lower=True)]
            if values:
                word, n = np.unique(np.concatenate(values), return_counts=True)
                yield pa.record_batch({"word": pa.array(word.view(np.int64)), "n": pa.array(n)})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and log10 probabilities of every whole text, learnt from the rows where ``training`` holds.

    ``score`` is the model's, ``base_score`` that of independent words with
    one added to every count; ``n_tokens``, ``n_known`` and ``train_tokens``
    count tokens, an end for each text included. A NULL text is empty. Words
    are told apart by 58 bits of a hash and their ending.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), training.alias("training"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))
    vocabulary = written(count_words(rows.where("training")), "vocabulary")
    totals = vocabulary.groupBy(F.col("word").bitwiseAND(F.lit(63)).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, words = int(totals["n"].sum()), int(totals["words"].sum())
    class_tokens, class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    class_tokens[totals["class"]], class_words[totals["class"]] = totals["n"], totals["words"]
    often = vocabulary.where(F.col("n") * FREQUENT >= tokens).toPandas()  # bounded, see FREQUENT
    lexicon = Lexicon(often["word"].to_numpy(np.int64).view(_U), often["n"].to_numpy(np.int64), class_tokens, class_words)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((lexicon, train(rows.where("training"), lexicon)))
    groups = tokens // TOKENS_PER_GROUP + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = shared.value
        for b in batches:
            out = {name: np.zeros(b.num_rows) for name in ("tokens", "known", "base", "model")}
            for w in scan(b["text"], lower=True):
                doc, value = token_stream(w)
                classes, rows = lexicon.encode(doc, value)
                chance = np.empty(len(doc))
                for i in range(0, len(doc), STEP):
                    part = slice(i, i + STEP)
                    chance[part] = class_chances(weights, classes[part], rows[:, part])
                at, known = lexicon.find(value)
                n = np.log10(lexicon.counts[at[known]] + 1.0)
                inside = np.where(classes[known] < ENDINGS, n - lexicon.class_size[classes[known]], 0)
                model = np.log10(np.maximum(chance, 1e-30))
                model[known] += inside
                span = slice(w.first, w.first + w.n_docs)
                add = lambda which, weight=None: np.bincount(which, weight, minlength=w.n_docs)
                out["tokens"][span], out["known"][span] = add(doc), add(doc[known])
                out["base"][span], out["model"][span] = add(doc[known], n), add(doc, model)
            yield pa.record_batch({"key": b["key"], "row": b["row"], **{k: pa.array(v) for k, v in out.items()}})

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tokens that are no frequent words, packed by group, each text's once with their number."""
        for b in batches:
            row, found = b["row"].to_numpy(), []
            for w in scan(b["text"], lower=True):
                doc, value = token_stream(w)
                open_ = ~shared.value[0].find(value)[1]
                found.append((value[open_], row[w.first + doc[open_]]))
            if found:
                value, doc = (np.concatenate(x) for x in zip(*found))
                group = ((value >> _U(40)) % _U(groups)).astype(np.int64)
                by = np.lexsort((doc, value, group))
                value, doc, group = value[by], doc[by], group[by]
                used, start = np.unique(group, return_index=True)
                ends = np.append(start, len(group))
                cut = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())
                yield pa.record_batch({"group": pa.array(used), "word": cut(value), "row": cut(doc)})

    def look_up(tokens: pa.Table, vocabulary: pa.Table) -> pa.Table:
        value, row = (np.frombuffer(b"".join(tokens[c].to_pylist()), kind) for c, kind in (("word", _U), ("row", np.int64)))
        word, n = vocabulary["word"].to_numpy().view(_U), vocabulary["n"].to_numpy()
        order = np.argsort(word)
        word, n = np.append(word[order], _U(0)), np.append(n[order], 0)
        at = np.searchsorted(word[:-1], value)
        count = np.where(word[at] == value, n[at], 0)
        base = np.log10(count + 1.0)
        model = base - shared.value[0].class_size[(value & _U(63)).astype(np.int64)]
        rows, sums = add_up(row, np.stack([count > 0, base, model], axis=1))
        # One row for each part of the texts, not for each text: most texts have words in every group.
        part = (rows.view(_U) % _U(groups)).astype(np.int64)
        by = np.argsort(part, kind="stable")
        used, start = np.unique(part[by], return_index=True)
        cut = [by[i:j] for i, j in zip(start, np.append(start[1:], len(by)))]
        return pa.table({"part": pa.array(used, pa.int64()), "row": pa.array([rows[c].tobytes() for c in cut], pa.binary()),
                         "sums": pa.array([sums[c].tobytes() for c in cut], pa.binary())})

    def merge(parts: pa.Table) -> pa.Table:
        """What all groups found for one part of the texts, a row for each text."""
        row, sums = (np.frombuffer(b"".join(parts[c].to_pylist()), kind) for c, kind in (("row", np.int64), ("sums", np.float64)))
        rows, sums = add_up(row, sums.reshape(-1, 3))
        return pa.table({"row": rows, **{f"rare_{name}": sums[:, i] for i, name in enumerate(("known", "base", "model"))}})

    looked = (rows.select("row", "text").mapInArrow(rare, "group long, word binary, row binary").groupBy("group")
              .cogroup(vocabulary.withColumn("group", F.shiftrightunsigned("word", 40) % groups).groupBy("group"))
              .applyInArrow(look_up, "part long, row binary, sums binary").groupBy("part")
              .applyInArrow(merge, "row long, rare_known double, rare_base double, rare_model double"))
    scored = rows.select("key", "row", "text").mapInArrow(score, f"key {docs.schema[key].dataType.simpleString()}, row long, tokens double, known double, base double, model double")
    # Rows that repeat both key and text have gathered each other's rare words.
    copies = rows.groupBy("row").agg(F.count("*").alias("copies"))
    looked = looked.join(copies, "row")
    both = lambda c: F.col(c) + F.coalesce(F.col(f"rare_{c}") / F.col("copies"), F.lit(0.0))
    return scored.join(looked, "row", "left").select(
        F.col("key").alias(key), F.col("tokens").cast("long").alias("n_tokens"), F.round(both("known")).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (both("base") - F.col("tokens") * F.lit(float(np.log10(tokens + words + 1)))).alias("base_score"),
        both("model").alias("score"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
