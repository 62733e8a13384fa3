"""The corpus operators against brute force over small made-up documents."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (exact_copies, language_model, licenses, mixing, near_copies, packing, quality, tokens,
                            toxicity)

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_exact_copies(odd_docs, no_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    for r in exact_copies.label_copies(odd_docs).collect():
        same = next(g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r["text_sha256"])
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
    left = exact_copies.without_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(map(max, groups.values()))
    assert exact_copies.label_copies(no_docs).count() == exact_copies.without_copies(no_docs).count() == 0


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("meeting_size", [2000, 3])
def test_near_copies(odd_docs, meeting_size):
    sets = {i: shingles(t) for i, t in texts_of(odd_docs).items()}
    least = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(odd_docs, meeting_size=meeting_size).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}
    assert len(set(least.values())) < len(least) - 6


def test_near_copies_of_nothing(no_docs):
    assert near_copies.without_near_copies(no_docs).count() == 0


def test_mix(odd_docs, no_docs):
    rows = mixing.mixed(odd_docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in texts_of(odd_docs).items()}
    assert all(r["size"] == sizes[r["doc_id"]] and r["times"] <= 3 for r in rows) and len(rows) == odd_docs.count()
    assert math.isclose(sum({r["source_size"]: r["target"] for r in rows}.values()), sum(r["size"] for r in rows), rel_tol=1e-9)
    assert mixing.mixture(odd_docs).columns == odd_docs.columns
    assert mixing.mixture(no_docs).count() == 0


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7).cast("int")).alias("text"),
                                    F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 4, "middle").alias("source"))
    for r in mixing.mixed(docs).groupBy("target").agg(F.sum(F.col("size") * F.col("times")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 6


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 50, 2)], "source string, source_size long, weight int")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, 160).collect()}
    assert got["a"] == 30 and math.isclose(got["b"], 130 / 3) and math.isclose(got["c"], 260 / 3)


@pytest.fixture(scope="module")
def ids(odd_docs):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(TOKENIZER)
    return {i: t.encode(x or "", add_special_tokens=False).ids for i, x in texts_of(odd_docs).items()}


def test_token_counts_and_their_cache(odd_docs, ids, tmp_path):
    cache = str(tmp_path / "counts")
    for _ in range(2):
        got = tokens.count_tokens(odd_docs, TOKENIZER, cache)
        assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == {i: len(x) for i, x in ids.items()}
        stored = odd_docs.sparkSession.read.parquet(cache).count()
        assert stored == len({" ".join(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts_of(odd_docs).values()})


def test_packing(odd_docs, no_docs, ids):
    rows = packing.packed_sequences(odd_docs.dropDuplicates(["doc_id"]), TOKENIZER, capacity=256).collect()
    found, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r["doc_id"]][r["start"]] = np.frombuffer(r["token_ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: [t for s in sorted(p) for t in p[s]] for i, p in found.items()} == {i: [*x, 1] for i, x in ids.items()}
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(place)] == [0, *ends[:-1]]
    assert len(places) <= math.ceil(sum(r["length"] for r in rows) / 256) + 1
    assert packing.packed_sequences(no_docs, TOKENIZER).count() == 0


def test_fillings_use_every_document_once():
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = np.append(0, rng.integers(0, 4, 50))
        left = counts.copy()
        for filling, times in packing.plan_fillings(counts, 50):
            assert sum(filling) <= 50
            for n in filling:
                left[n] -= times
        assert not left.any()


def test_repetition(odd_docs, no_docs):
    for r in quality.repetition(odd_docs).collect():
        words, c = WORD.findall(r["text"] or ""), r["repetition"]
        windows = defaultdict(list)
        for k in range(len(words) - 4):
            windows[tuple(words[k:k + 5])].append(k)
        again = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(5)}
        lines = Counter(x for x in (r["text"] or "").split("\n") if WORD.search(x))
        assert (c["n_words"], c["word_chars"], c["n_repeat_words"], c["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(again), sum(lines.values()) - len(lines))
        assert c["base_failed"] == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (c["kept"] and c["base_failed"])
    assert quality.passing(odd_docs).columns == odd_docs.columns and quality.passing(no_docs).count() == 0


def test_language_model_counts(odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"]).cache()
    words = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for i, t in texts_of(docs).items()}
    n = Counter(w for i, x in words.items() if i % 3 for w in x)
    total, distinct = sum(n.values()), len(n)
    for r in language_model.score_documents(docs, F.col("doc_id") % 3 != 0).collect():
        x = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(x), sum(w in n for w in x), total)
        assert math.isclose(r["base_score"], sum(math.log10((n[w] + 1) / (total + distinct + 1)) for w in x), rel_tol=1e-9)
        assert r["score"] < 0


def test_token_counts_are_joined_without_texts(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    counted = tokens.document_token_counts(spark, str(tmp_path), TOKENIZER)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert "octet_length" in plan[plan.index("Join"):] and not re.search(r"\btext#\d+ AS", plan)
    assert {(r["doc_id"], r["n_bytes"]) for r in counted.collect()} == {(i, len((t or "").encode())) for i, t in texts_of(odd_docs).items()}


def test_toxicity(spark, no_docs):
    # Made-up insults for the test; every fifth text has one.
    rows = [(i, "this is a plain text about the weather %d" % i + " and you are a stupid idiot" * (i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, None), (401, "", None)], "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, docs.where("doc_id < 300").select("doc_id", "toxic")).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(300, 400, 5)) > 0.5 > max(scores[i] for i in range(301, 400, 5))
    assert toxicity.score_toxicity(docs, no_docs.select("doc_id", F.lit(1).alias("toxic"))).agg(F.max("score")).first()[0] == 0


def test_licenses(spark):
    plain = "\n".join(f"an ordinary sentence number {i} about the weather and the sea" for i in range(60))
    docs = spark.createDataFrame([(1, f"{plain}\nReleased under the MIT License."), (2, f"{plain}\nThe license of the driver expired"), (3, None)], "doc_id long, text string")
    got = [(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.find_licenses(docs).where("confirmed").collect()]
    assert got == [(1, 60, "mit")]


def test_licenses_in_few_words(spark):
    plain = "\n".join(f"an ordinary sentence number {i} about the weather and the sea" for i in range(60))
    notices = {"All rights reserved.": "all-rights-reserved", "GPLv3 or later": "gpl", "CC BY-SA 4.0": "creative-commons", "CC0": "public-domain", "Apache-2.0": "apache"}
    docs = spark.createDataFrame([(i, f"{plain}\n{notice}") for i, notice in enumerate(notices)], "doc_id long, text string")
    got = {r["content"]: r["family"] for r in licenses.find_licenses(docs).collect()}
    assert got == notices


def test_capitals_that_lower_to_two_letters_keep_their_tokens():
    from ledgerlens.llm.tokens import WordTokenizer

    words = WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    for text in ["ANKARA'DAKİ.", "İ,", "Kİ.", "ki\u0307. ß, É. K.", "<|endoftext|>. İ", "a.İ."]:
        assert words.ids(text) == words._ask(text), text


def test_toxicity_without_documents_or_with_foreign_columns(spark, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(no_docs, labels).count() == 0
    # Made-up texts with columns named like those the training adds.
    docs = spark.createDataFrame([(i, "you are a fine reader" if i % 2 else None, 1, 2, 3) for i in range(20)], "doc_id long, text string, label int, fold int, _key int")
    assert toxicity.score_toxicity(docs, labels).count() == 20
    assert {r["score"] for r in toxicity.score_toxicity(docs.withColumn("doc_id", F.col("doc_id") + 100), labels).collect()} == {0.5}
