"""Mixing document sources to target shares of the words.

Every document has a fixed place between 0 and 1, a hash of its key. A source
gives the mix its documents below a threshold, after whole repeats where its
target exceeds its size. Thresholds come from histograms: words by source and
hash bucket, then again within the one bucket that the target falls into. No
document is sorted, and a larger target takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import WORD_PATTERN
from ledgerlens.operators.ordering import rows_before
from ledgerlens.session import written

#: Hash bits that one histogram resolves, and the number of histograms.
BITS = 12
LEVELS = 3
#: The mix repeats no source more often than this.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, total: float, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size, weight) with each source's ``target`` words.

    Sources share ``total`` by weight. None gets more than ``max_repeats``
    times its size; what it leaves goes to the others by weight, until no
    target is above that. Only one row of sums per step reaches the driver.
    """
    most = F.col("source_size") * F.lit(max_repeats)
    share = None
    while True:
        full = F.lit(False) if share is None else (F.col("weight") * F.lit(share) > most)
        s = sizes.agg(F.sum(F.when(full, most)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not s["weight"]:
            break
        next_share = (total - (s["given"] or 0)) / s["weight"]
        if share is not None and next_share <= share:
            break
        share = next_share
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(float(share or 0)), most).cast("double"))


def mix_documents(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``docs`` (source, size, place and any others) with ``source_size``, ``target`` and ``times``.

    ``times`` is how often the mix takes the document. ``targets`` has source,
    source_size and target. A source takes whole repeats of all its documents,
    then once more those whose place is below its threshold. Joins are on
    source and hash bucket, so that a source of any size is dealt over many
    tasks. Sources without words take their documents no times.
    """
    bucket = lambda level: F.shiftrightunsigned("place", 64 - BITS * (level + 1)).bitwiseAND(F.lit((1 << BITS) - 1))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    sized = F.col("source_size") > 0
    repeats = F.when(sized, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    aims = targets.select("source", "source_size", "target", repeats.alias("repeats"), (F.col("target") - repeats * F.col("source_size")).alias("rest"))

    left = aims.select("source", "rest", F.lit(0).cast("long").alias("threshold"))
    rows = docs.select("source", "size", "place")
    for level in range(LEVELS):
        words = rows.groupBy("source", bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        if level == 0:
            words = held = written(words, "mix-words")
        buckets = _on_source(words, left).withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("words"))
        # The bucket in which the running sum reaches the target; a target of 0 has none.
        edge = buckets.where((F.col("before") < F.col("rest")) & (F.col("upto") >= F.col("rest")))
        if level == LEVELS - 1:  # the last bucket is taken whole if that comes nearer to the target
            nearer = (F.col("upto") - F.col("rest") < F.col("rest") - F.col("before")).cast("long")
            edge = edge.withColumn("bucket", F.col("bucket") + nearer)
        edge = written(edge.select("source", "bucket", (F.col("rest") - F.col("before")).alias("rest"),
                                   (F.col("threshold") * (1 << BITS) + F.col("bucket")).alias("threshold")), "mix-edges")
        if level < LEVELS - 1:
            rows = written(_on_source(rows.withColumn("bucket", bucket(level)), edge.select("source", "bucket"), "bucket").drop("bucket"), "mix-boundary")
            left = edge.drop("bucket")

    # Every bucket of the first histogram gets its source's figures, so that the rows meet them by bucket.
    taken_whole = F.when(F.col("rest") > 0, F.lit(1 << (BITS * LEVELS))).otherwise(0)
    aims = _on_source(aims, edge.select("source", "threshold"), how="left").withColumn("threshold", F.coalesce("threshold", taken_whole))
    by_bucket = _on_source(held.select("source", "bucket"), aims.drop("rest"))
    below = F.shiftrightunsigned("place", 64 - BITS * LEVELS) < F.col("threshold")
    return (_on_source(docs.withColumn("bucket", bucket(0)), by_bucket, "bucket")
            .withColumn("times", (F.col("repeats") + below.cast("int")).cast("int"))
            .drop("bucket", "repeats", "threshold"))


def _on_source(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join by source, where NULL is a source like any other, and further keys."""
    r = right.withColumnsRenamed({k: f"_{k}" for k in ("source", *keys)})
    same = F.col("source").eqNullSafe(F.col("_source"))
    for k in keys:
        same &= F.col(k) == F.col(f"_{k}")
    return left.join(r, same, how).drop("_source", *(f"_{k}" for k in keys))


def weigh_sources(sizes: DataFrame, weights: int = 3) -> DataFrame:
    """``sizes`` with weights 1, 2, 3 ... repeating, by source in code point order, NULL last."""
    order = [F.col("source").isNull(), F.coalesce("source", F.lit(""))]
    return rows_before(sizes, order, out="n").withColumn("weight", F.col("n") % weights + 1).drop("n")


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Key, ``size``, ``source_size``, ``target`` and ``times`` of every document, for a mix as large as all of them.

    The size is the number of words; a NULL text has none. Rows that repeat a
    key are taken or left together.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = written(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), size.alias("size"),
                               F.xxhash64(F.lit("mix"), F.col(key)).alias("place")), "mix-sizes")
    sizes = written(weigh_sources(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-sources")
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    return mix_documents(rows, source_targets(sizes, total)).drop("place", "source").withColumnRenamed("key", key)


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of the mix, each document as often as the mix takes it; columns as they were."""
    times = mixed(docs, key, text, source).groupBy(F.col(key).alias("_key")).agg(F.max("times").alias("times"))
    rows = docs.select(F.struct("*").alias("row")).join(times.where("times > 0"), F.col(f"row.{key}").eqNullSafe(F.col("_key")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    m = mixed(spark.read.parquet(f"{folder}/documents.parquet"))
    return m.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
