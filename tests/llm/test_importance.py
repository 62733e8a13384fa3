"""Documents drawn towards a target collection, against a plain count of word runs."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ledgerlens.llm import importance as I

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, buckets, longest, percent, least):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    count = lambda texts: Counter(bucket(run) for t in texts for run in runs(t, longest)[1])
    s, t = count(r["text"] for r in rows), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    scored = []
    for r in rows:
        n, found = runs(r["text"], longest)
        h = int(hashlib.sha256(f"2024:{r['doc_id']}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(run)) for run in found)
        scored.append([r["doc_id"], n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))])
    scored.sort(key=lambda r: (r[1] < least, -r[4], r[0]))
    drawn = sum(r[1] >= least for r in scored) * percent // 100
    return [(*r, i + 1 if i < drawn else None) for i, r in enumerate(scored)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_ranks_equal_a_plain_count(spark, odd_docs, longest):
    target = ["Ta ri mo, ta-ri 7 MO", "sel ük ük", None, ""]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    got = I.draw(I.importance(odd_docs, texts, buckets=50, longest=longest), percent=30, min_words=20)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected(odd_docs.collect(), target, 50, longest, 30, 20), key=repr)


def test_drawn_documents_resemble_the_target_and_keep_their_columns(spark):
    # Made-up texts: every third one speaks of ships.
    rows = [(i, " ".join(["ship sail port"[:14] if i % 3 == 0 else "tree leaf root"] * 10), f"c{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    drawn = I.resample(docs, spark.createDataFrame([("a ship in port sets sail",)] * 9, "text string")).collect()
    assert len(drawn) == 30 and all(r["doc_id"] % 3 == 0 and r["score"] == f"c{r['doc_id']}" for r in drawn)


def test_empty_tables(spark, no_docs, odd_docs):
    nothing = spark.createDataFrame([], "text string")
    assert I.draw(I.importance(no_docs, odd_docs)).count() == 0
    assert I.draw(I.importance(odd_docs, nothing)).count() == odd_docs.count()
