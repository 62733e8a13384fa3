"""Toxicity scores from boosted trees over a dozen dense features.

The features are densities of insults and profanity, how often "you" stands
near one, shares of capitals and punctuation, and signs of disguised words. A
second lexicon of word stems is learnt from labelled documents, which covers
languages and insults that the written one lacks.
Isotonic regression turns the trees' output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import LOWER, Words, scan
from ledgerlens.session import written

#: Words that insult a person, in English, German, French and Spanish.
INSULTS = """idiot idiots moron morons stupid dumb loser losers clown clowns scum trash garbage worthless pathetic
disgusting vermin filth filthy freak creep coward liar pig rat imbecile fool cretin retard useless ugly dumbass
dummkopf trottel vollidiot depp abschaum dumm blöd widerlich wertlos versager arschloch
idiote imbécile crétin abruti débile connard salaud ordure minable dégoûtant
idiota imbécil estúpido estúpida tonto basura inútil asqueroso patético cabrón""".split()
#: Profanity and threats.
PROFANITY = """damn hell crap shit bullshit fuck fucking fucked bitch bastard ass asshole piss kill die hate
scheiße scheiss verdammt fick hasse merde putain bordel tuer mierda joder puta matar odio""".split()
#: Words that speak to the reader.
SECOND_PERSON = "you your yours yourself you're u ur du dich dir dein deine euch tu te toi ton vous votre tú ti usted vosotros".split()
#: Digits and signs that stand for letters in disguised words.
DISGUISES = dict(zip("0134578@$!", "oieastbasi"))
#: Words between an insult and the reader that still count as near.
NEAR = 5
#: Lengths in bytes of the stems in the learnt lexicon; shorter words stand for themselves.
STEMS = (7, 9)
#: A stem belongs to it if it is in so many toxic documents, and so many times likelier there than elsewhere.
STEM_DOCUMENTS, STEM_LIFT = 4, 6
#: Labelled documents to learn from, at most: two fifths for the lexicon, two for the trees, one for the calibration.
TRAINING_ROWS = 100_000

FEATURES = ["insults", "insult_rate", "profanity_rate", "near_you", "near_you_rate", "you_rate", "capitals", "shouted",
            "punctuation", "exclamations", "disguised", "broken_words", "log_words", *(f"stem{n}_rate" for n in STEMS)]

_PLAIN = LOWER.copy()
for _sign, _letter in DISGUISES.items():
    _PLAIN[ord(_sign)] = ord(_letter)


def _cores(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's span without punctuation at its ends."""
    d = w.data
    letter = ((d | 32) >= 97) & ((d | 32) <= 122) | (d >= 128) | (d >= 48) & (d <= 57) | (d == 36) | (d == 64)
    place = np.arange(len(d) + 1)
    before = np.maximum.accumulate(np.append(-1, np.where(letter, place[:-1], -1)))
    after = np.minimum.accumulate(np.append(np.where(letter, place[:-1], len(d)), len(d))[::-1])[::-1]
    starts = after[w.starts]
    ends = before[w.ends] + 1
    return np.minimum(starts, w.ends), np.where(ends > starts, ends, np.minimum(starts, w.ends))


def _known(words: list[str]) -> np.ndarray:
    w = next(scan(pa.array([" ".join(words)]), lower=True))
    return np.unique(w.hashes)


def _stems(w: Words, spans: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    return [w.spans(spans[0], np.minimum(spans[1], spans[0] + n)) ^ np.uint64(n) for n in STEMS]


def learnt_stems(known: DataFrame) -> np.ndarray:
    """Hashes of the stems that tell toxic documents from others; ``known`` has text and label.

    Their number is bounded by the words of the toxic documents among ``TRAINING_ROWS``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            label, found = b["label"].to_numpy(), []
            for w in scan(b["text"], lower=True):
                for stem in _stems(w, _cores(w)):
                    pairs = np.unique(np.stack([stem, w.doc.astype(np.uint64)]), axis=1)
                    found.append((pairs[0], label[w.first + pairs[1].astype(np.int64)]))
            if found:
                stem, toxic = (np.concatenate(x) for x in zip(*found))
                value, at = np.unique(stem, return_inverse=True)
                yield pa.record_batch({"stem": pa.array(value.view(np.int64)), "toxic": pa.array(np.bincount(at, toxic)), "clean": pa.array(np.bincount(at, 1 - toxic))})

    total, toxic = known.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == total:
        return np.empty(0, np.uint64)
    counts = known.select("text", "label").mapInArrow(count, "stem long, toxic double, clean double").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = counts.where((F.col("toxic") >= STEM_DOCUMENTS) & (F.col("toxic") / toxic > STEM_LIFT * (F.col("clean") + 0.5) / (total - toxic)))
    return np.sort(found.select("stem").toPandas()["stem"].to_numpy(np.int64).view(np.uint64))


def measure(texts: pa.Array, stems: np.ndarray = np.empty(0, np.uint64)) -> pd.DataFrame:
    """The features of every text; all are 0 for one without words, or NULL. ``stems`` is the learnt lexicon."""
    insults, profanity, you = map(_known, (INSULTS, PROFANITY, SECOND_PERSON))
    out = []
    for w, plain in zip(scan(texts, lower=True), scan(texts, table=_PLAIN)):
        per_doc = lambda mark: np.bincount(w.doc[mark], minlength=w.n_docs).astype(float)
        spans = _cores(w)
        core, decoded = w.spans(*spans), plain.spans(*spans)
        bad, rude, reader = np.isin(core, insults), np.isin(core, profanity), np.isin(core, you)
        hidden = np.isin(decoded, np.union1d(insults, profanity)) & ~bad & ~rude
        near = np.zeros(len(core), bool)
        seen = np.append(0, np.cumsum(reader))
        at = np.flatnonzero(bad | rude | hidden)
        first = w.firsts[w.doc[at]]
        near[at] = seen[np.minimum(at + NEAR + 1, first + w.counts[w.doc[at]])] > seen[np.maximum(at - NEAR, first)]

        def signs(mark: np.ndarray) -> np.ndarray:
            upto = np.append(0, np.cumsum(mark))
            return (upto[w.doc_starts[1:]] - upto[w.doc_starts[:-1]]).astype(float)

        capital = (w.data >= 65) & (w.data <= 90)
        upto = np.append(0, np.cumsum(capital))
        shouted = (upto[w.ends] - upto[w.starts] >= 3) & (upto[w.ends] - upto[w.starts] >= spans[1] - spans[0])
        alnum = capital | (w.data >= 97) & (w.data <= 122) | (w.data >= 128)
        inner = np.append(0, np.cumsum(~alnum))
        broken = (spans[1] > spans[0]) & (inner[spans[1]] > inner[spans[0]])
        n, size = np.maximum(w.counts, 1), np.maximum(np.diff(w.doc_starts), 1)
        punctuation = ~alnum & (w.data > 32) & ~((w.data >= 48) & (w.data <= 57))
        out.append(np.stack([
            per_doc(bad), per_doc(bad) / n, per_doc(rude) / n, per_doc(near), per_doc(near) / n, per_doc(reader) / n,
            signs(capital) / size, per_doc(shouted) / n, signs(punctuation) / size, signs(w.data == 33) / size,
            per_doc(hidden) / n, per_doc(broken) / n, np.log1p(w.counts),
            *(per_doc(np.isin(stem, stems)) / n for stem in _stems(w, spans))], axis=1))
    return pd.DataFrame(np.concatenate(out) if out else np.empty((0, len(FEATURES))), columns=FEATURES)


def toxicity_features(docs: DataFrame, stems: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``toxicity`` of the features."""
    @F.pandas_udf(", ".join(f"{name} double" for name in FEATURES))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield measure(pa.Array.from_pandas(texts, type=pa.large_string()), stems)

    return docs.withColumn("toxicity", measured(F.col(text)))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``score``, the probability that a document is toxic.

    ``labels`` (key, toxic) holds the documents to learn from; those without a
    label count for nothing. Where fewer than two classes are labelled, every
    score is the share of toxic labels, or 0 without any; likewise where no
    label belongs to a document. A NULL text scores as an empty one, and rows
    that repeat a text get equal scores.
    """
    labels = labels.select(F.col(key).alias("_key"), F.col("toxic").cast("double").alias("label")).dropna()
    total, toxic = labels.agg(F.count("*"), F.sum("label")).first()
    if not total or toxic in (0, total):
        return docs.select(key, F.lit(float((toxic or 0) / max(total, 1))).alias("score"))
    # A document's place decides whether it is among those learnt from, and its fold what for.
    place = F.pmod(F.xxhash64(F.lit("toxicity"), "_key"), F.lit(1_000_000)) / 1_000_000
    labels = labels.where(place * total < TRAINING_ROWS).withColumn("fold", F.pmod(F.xxhash64("_key"), F.lit(5)))
    labels = F.broadcast(labels)  # about ``TRAINING_ROWS`` at most, so no text has to move
    known = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(labels, "_key")
    stems = learnt_stems(known.where("fold < 2").select("text", "label"))

    rows = written(toxicity_features(docs.select(key, text), stems, text).select(key, "toxicity.*"), "toxicity-features")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    known = written(rows.join(labels, F.col(key) == F.col("_key")).select("features", "label", "fold"), "toxicity-labels")
    if known.isEmpty():  # none of the labels belongs to a document
        return rows.select(key, F.lit(float(toxic / total)).alias("score"))
    fit, later = known.where("fold in (2, 3)"), known.where("fold = 4")
    if fit.agg(F.countDistinct("label")).first()[0] < 2:  # a handful of labels
        fit = known
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, seed=7).fit(fit)
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    scale = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score")
    held = raw(later)
    scale = scale.fit(held if not held.isEmpty() else raw(known))
    # A trace of the trees' own output orders documents that the calibration puts on one step.
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.999 * F.col("score") + 0.001 * F.col("raw")))
    return scale.transform(raw(rows)).select(key, score.alias("score"))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
