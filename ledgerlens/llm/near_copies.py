"""Groups of documents whose sets of five-word shingles are similar.

The join is exact: every pair with a Jaccard similarity of 0.75 or more ends in
one component. Candidates come from PartEnum signatures. For sets of about one
size, the domain of shingles is split into parts; similar sets differ in so few
shingles that one part at least is the same in both, and the hash of a part's
shingles is a signature. Each document needs only its first signatures in a
fixed order, those of the fullest parts, one more than parts can differ.

Shingles that many documents share say little, so they are left out of the
parts. A document that consists mostly of them falls back to parts of one
shingle each, rare ones first, which is a prefix filter.

Documents with a common signature meet at the least of them. Each meeting
compares its members exactly, all at once, and returns links that span its
groups of similar documents, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.llm.words import Words, later, mix, scan
from ledgerlens.session import written

SHINGLE = 5
#: A shingle is frequent if more than one in so many documents has it. There are at most
#: that many times the mean number of shingles of a document, which bounds the table sent to every task.
FREQUENT = 10_000
#: Sets below this size use single shingles; larger ones fall in bands, each twice as wide as the one before.
SMALL, WIDTH = 64, 2
#: Parts of a band, as a multiple of its least size.
PARTS = 0.8
#: Signatures that one task compares, and documents of one meeting that it does.
SIGNATURES_PER_GROUP = 1_000_000
MEETING = 2000

_U = np.uint64


def shingle_sets(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct shingle; a text of fewer than five words has one, all of them."""
    at, h = w.grams(SHINGLE)
    doc = w.doc[at]
    first = ~later(h ^ mix(doc.astype(_U) + _U(1)))
    doc, h = doc[first], h[first]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(w.counts == n)
        whole = np.full(len(short), n, _U)
        for k in range(n):
            whole = mix(whole ^ w.hashes[w.firsts[short] + k])
        doc, h = np.append(doc, short), np.append(h, whole)
    order = np.argsort(doc, kind="stable")
    return doc[order], h[order]


def _set_ids(doc: np.ndarray, h: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for the set of each document, equal for equal sets, and its size; 0 for an empty one."""
    size, ids = np.bincount(doc, minlength=n_docs), np.zeros(n_docs, _U)
    if len(doc):
        full = size > 0
        ids[full] = mix(np.add.reduceat(mix(h), np.cumsum(size)[full] - size[full]) ^ size[full].astype(_U))
    return ids.view(np.int64), size


def _first_of_each(doc: np.ndarray, order: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of each document's first entries by ``order``, at most ``most[doc]``, and how many entries it has."""
    by = np.lexsort((order, doc))
    count = np.bincount(doc, minlength=len(most))
    rank = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    return by[rank < most[doc[by]]], count


def signatures(doc: np.ndarray, h: np.ndarray, size: np.ndarray, frequent: np.ndarray, times: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document and value of every signature, then document and place in ``frequent`` of those that are frequent shingles.

    ``frequent`` is sorted; ``times`` has how many documents hold each.
    """
    place = np.searchsorted(frequent, h)
    common = np.zeros(len(h), bool)
    if len(frequent):
        place = np.minimum(place, len(frequent) - 1)
        common = frequent[place] == h
    single, docs, values = (size > 0) & (size < SMALL), [], []
    low, band = SMALL, 0
    while len(size) and low * 3 <= size.max() * 4:
        # A set meets larger ones of its own band, and of the next if it comes within 3/4 of that.
        of = (size < WIDTH * low) & (size * 4 >= low * 3) & (size >= SMALL * 3 // 4)
        # One more than the shingles in which it can differ from them: a seventh of both sizes.
        differ = (size + np.minimum(size * 4 // 3, WIDTH * low - 1)) // 7 + 1
        at = np.flatnonzero(of[doc] & ~common)
        d, g, parts = doc[at], h[at], int(PARTS * low) + 1
        key = d * parts + ((g >> _U(32)) * _U(parts) >> _U(32)).astype(np.int64)
        order = np.argsort(key, kind="stable")
        key, g = key[order], g[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
        if len(start):
            value = mix(np.add.reduceat(mix(g), start) ^ mix(np.full(1, band + 1, _U)))
            held = np.minimum(np.diff(np.append(start, len(g))), 15).astype(_U)
            d = key[start] // parts
            chosen, count = _first_of_each(d, (_U(15) - held) << _U(60) | value >> _U(4), differ)
            docs.append(d[chosen])
            values.append(value[chosen])
        else:
            count = np.zeros(len(size), np.int64)
        single |= of & (count < differ)
        low, band = low * WIDTH, band + 1

    at = np.flatnonzero(single[doc])
    d, g, c, p = doc[at], h[at], common[at], place[at]
    order = g >> _U(1)
    if c.any():
        order = np.where(c, _U(1 << 63) | np.minimum(times[np.where(c, p, 0)], (1 << 31) - 1).astype(_U) << _U(32) | g >> _U(32), order)
    chosen, _ = _first_of_each(d, order, size - (3 * size + 3) // 4 + 1)
    d, g, c, p = d[chosen], g[chosen], c[chosen], p[chosen]
    docs.append(d[~c])
    values.append(mix(g[~c] ^ mix(np.zeros(1, _U) + _U(99))))
    return np.concatenate(docs), np.concatenate(values), d[c], p[c]


def similar_groups(doc: np.ndarray, h: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each set the first one of its component under a similarity of 3/4 or more, by exact intersections."""
    m = len(size)
    _, f, held = np.unique(h, return_inverse=True, return_counts=True)
    shared = held[f] > 1
    doc, f = doc[shared], np.unique(f[shared], return_inverse=True)[1]
    both = np.zeros((m, m), np.float32)
    order = np.argsort(f, kind="stable")
    doc, f = doc[order], f[order]
    step = max(64, 8_000_000 // m)
    for low in range(0, int(f[-1]) + 1 if len(f) else 0, step):
        part = slice(*np.searchsorted(f, [low, low + step]))
        has = np.zeros((m, min(step, int(f[-1]) + 1 - low)), np.float32)
        has[doc[part], f[part] - low] = 1
        both += has @ has.T
    linked = both * 7 >= 3 * (size[:, None] + size[None, :])  # intersection / union >= 3/4
    linked |= np.eye(m, dtype=bool)
    group = np.arange(m)
    while True:
        least = np.where(linked, group[None, :], m).min(axis=1)
        if (least == group).all():
            return group
        group = least


def _packed(values: np.ndarray) -> np.ndarray:
    """The low five bytes of every number."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :5]


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.int64).ravel()


def _described(docs: DataFrame, kind: str) -> DataFrame:
    """Key, set number and size of every document, and on a batch's first row its frequent shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, sizes, shingles = [], [], []
            for w in scan(b["text"], lower=True):
                doc, h = shingle_sets(w)
                i, s = _set_ids(doc, h, w.n_docs)
                ids.append(i)
                sizes.append(s)
                shingles.append((h, i[doc]))
            if not ids:
                continue
            h, owner = (np.concatenate(x) for x in zip(*shingles))
            value, start, held = np.unique(h, return_index=True, return_counts=True)
            often = held >= max(3, b.num_rows // FREQUENT)
            value, held = value[often], held[often]
            least = np.full(len(value), np.iinfo(np.int64).max)
            if len(value):
                at = np.minimum(np.searchsorted(value, h), len(value) - 1)
                hit = value[at] == h
                np.minimum.at(least, at[hit], owner[hit])
            found = [{"shingle": s, "documents": n, "node": o} for s, n, o in zip(value.view(np.int64).tolist(), held.tolist(), least.tolist())]
            yield pa.record_batch({"key": b["key"], "node": pa.array(np.concatenate(ids)), "n_shingles": pa.array(np.concatenate(sizes).astype(np.int64)),
                                   "frequent": pa.array([found] + [None] * (b.num_rows - 1), pa.list_(pa.struct([("shingle", pa.int64()), ("documents", pa.int64()), ("node", pa.int64())])))})

    return docs.mapInArrow(describe, f"key {kind}, node long, n_shingles long, frequent array<struct<shingle: long, documents: long, node: long>>")


def _meetings(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``meeting`` and ``node``: sets that share a signature, under the least of them; each pair once."""
    totals = described.agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).first()
    groups = int((totals["shingles"] or 0) * 0.45 / SIGNATURES_PER_GROUP) + 1
    often = (described.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.documents").alias("times"), F.min("f.node").alias("node"))
             .where(F.col("times") > max(8, totals["n"] / FREQUENT)))
    table = often.toPandas()  # bounded, see FREQUENT
    shingle = table["shingle"].to_numpy(np.int64).view(_U)
    order = np.argsort(shingle)
    known = docs.sparkSession.sparkContext.broadcast((shingle[order], table["times"].to_numpy(np.int64)[order], table["node"].to_numpy(np.int64)[order]))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, times, least = known.value
        for b in batches:
            sides = ([], []), ([], [])
            for w in scan(b["text"], lower=True):
                keep = w.counts >= SHINGLE
                doc, h = shingle_sets(w)
                ids, size = _set_ids(doc, h, w.n_docs)
                long = keep[doc]
                d, value, e, place = signatures(doc[long], h[long], np.where(keep, size, 0), frequent, times)
                for side, left, right in zip(sides, (value.view(np.int64), least[place]), (ids[d], ids[e])):
                    side[0].append(left)
                    side[1].append(right)
            for met, side in enumerate(sides):
                if not side[0]:
                    continue
                left, right = (np.concatenate(x) for x in side)
                spread = mix(left.view(_U))
                group = (spread >> _U(32)) * _U(groups) >> _U(32)
                if not met:  # 40 bits are enough within a group: a chance match only adds a comparison
                    left = (spread & _U((1 << 40) - 1)).view(np.int64)
                by = np.lexsort((right, left, group))
                left, right, group = left[by], right[by], group[by]
                new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])) if len(left) else np.empty(0, bool)
                left, right, group = left[new], right[new], group[new]
                used, start = np.unique(group, return_index=True)
                ends = np.append(start, len(group))
                cut = lambda x: pa.array([x[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())
                yield pa.record_batch({"part": pa.array(used.astype(np.int64)), "met": pa.array([bool(met)] * len(used), pa.bool_()),
                                       "a": cut(left if met else _packed(left)), "node": cut(right)})

    def meet(table: pa.Table) -> pa.Table:
        joined = lambda t, c: np.frombuffer(b"".join(t[c].to_pylist()), np.int64)
        met, open_ = table.filter(table["met"]), table.filter(pc.invert(table["met"]))
        value, node = _unpacked(b"".join(open_["a"].to_pylist())), joined(open_, "node")
        by = np.lexsort((node, value))
        value, node = value[by], node[by]
        start = np.append(True, value[1:] != value[:-1]) if len(value) else np.empty(0, bool)
        at = np.flatnonzero(start)
        least = np.repeat(node[at], np.diff(np.append(at, len(value))))
        a, b = np.append(least, joined(met, "a")), np.append(node, joined(met, "node"))
        pairs = np.unique(np.stack([a[a != b], b[a != b]]), axis=1)
        return pa.table({"meeting": pairs[0], "node": pairs[1]})

    signed = docs.mapInArrow(sign, "part long, met boolean, a binary, node binary")
    return signed.groupBy("part").applyInArrow(meet, "meeting long, node long").distinct()


def _compare(rows: DataFrame) -> DataFrame:
    """Links within groups of ``rows`` (group, meeting, node, text): ``a`` and ``b``, and whether ``b`` is apart from the group's meeting."""
    def compare(table: pa.Table) -> pa.Table:
        node, seen, docs, shingles, sizes, kept, n = table["node"].to_numpy(), set(), [], [], [], [], 0
        for w in scan(table["text"].combine_chunks(), lower=True):
            doc, h = shingle_sets(w)
            ids, size = _set_ids(doc, h, w.n_docs)
            # Rows of another text with the same key, and repeated ones, don't count.
            use = np.zeros(w.n_docs, bool)
            for i in np.flatnonzero(ids == node[w.first:w.first + w.n_docs]):
                use[i] = ids[i] not in seen
                seen.add(ids[i])
            new = np.cumsum(use) - 1 + n
            docs.append(new[doc[use[doc]]])
            shingles.append(h[use[doc]])
            sizes.append(size[use])
            kept.append(ids[use])
            n += int(use.sum())
        ids = np.concatenate(kept)
        group = similar_groups(np.concatenate(docs), np.concatenate(shingles), np.concatenate(sizes)) if n else np.empty(0, np.int64)
        centre = np.flatnonzero(ids == table["meeting"][0].as_py())
        apart = group != group[centre[0]] if len(centre) else np.ones(n, bool)
        out = (group != np.arange(n)) | apart
        return pa.table({"meeting": pa.array([table["meeting"][0].as_py()] * int(out.sum()), pa.int64()), "a": ids[group[out]], "b": ids[out], "apart": apart[out]})

    return rows.groupBy("group").applyInArrow(compare, "meeting long, a long, b long, apart boolean")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", meeting_size: int = MEETING) -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``, the least key that links lead to.

    Words are compared with A-Z lowered. Documents without words, or NULL,
    are linked with nothing. Rows that repeat a key each get their own set.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = written(_described(rows, kind), "shingle-sets")
    meetings = written(_meetings(rows.select("text"), described), "meetings")
    members = written(meetings.union(meetings.select("meeting", F.col("meeting").alias("node")).distinct()), "members")

    # One document stands for each set; its text moves only to where it is compared.
    first = described.groupBy("node").agg(F.min("key").alias("first"))

    def compared(places: DataFrame) -> DataFrame:
        placed = written(places.join(first, "node"), "places")
        return written(_compare(rows.join(placed, F.col("key").eqNullSafe(F.col("first"))).select("group", "meeting", "node", "text")), "links")

    # Large meetings are split; then what is apart from the centre of its part is compared with all other parts.
    parts = members.groupBy("meeting").agg(F.ceil(F.count("*") / meeting_size).alias("parts"))
    split = members.join(parts, "meeting").withColumn("part", F.pmod(F.hash("node"), F.col("parts")))
    centres = parts.where("parts > 1").select("meeting", F.col("meeting").alias("node"), "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    split = written(split.unionByName(centres).distinct(), "split-meetings")
    found = compared(split.select(F.struct("meeting", "part").alias("group"), "meeting", "node"))
    links = found.select("a", "b")
    large = split.where("parts > 1")
    loose = found.where("apart").select("meeting", F.col("b").alias("node")).distinct().join(large.select("meeting", "parts").distinct(), "meeting")
    if not loose.isEmpty():
        chunks = loose.groupBy("meeting").agg(F.ceil(F.count("*") / meeting_size).alias("chunks"))
        loose = (loose.join(chunks, "meeting").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
        others = large.join(chunks, "meeting").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        columns = ["meeting", "part", "chunk", "node"]
        again = loose.select(columns).union(others.select(columns)).distinct()
        links = links.union(compared(again.select(F.struct("meeting", "part", "chunk").alias("group"), "meeting", "node")).select("a", "b"))

    root = connected_components(links)
    sets = described.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("first")).join(root, "node", "left")
    sets = sets.withColumn("root", F.coalesce("root", "node"))
    least = sets.groupBy("root").agg(F.min("first").alias("component_id"))
    named = sets.join(least, "root").select("node", "component_id")
    return (described.select("key", "node", "n_shingles").join(named, "node", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the least key of their component, columns as they were.

    Give keys that don't repeat; of rows that share the least key all stay.
    """
    keep = near_copy_groups(docs, key, text).where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_key")).distinct()
    return docs.select(F.struct("*").alias("row")).join(keep, F.col(f"row.{key}").eqNullSafe(F.col("_key")), "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near copies."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
