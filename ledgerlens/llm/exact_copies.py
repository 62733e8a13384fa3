"""Removal of exact copies among documents, safe for very large groups of copies.

Copies meet in three steps: within each task (Spark's partial aggregate), then
within each digest and salt, then the winners of all salts. No task ever gets
more of one text than one row for each task or salt before it. The text itself
is part of every grouping key beside its digest, so only equal texts merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts that the copies of one text are dealt to before they meet.
SALTS = 16


def _salted(docs: DataFrame, text: str) -> DataFrame:
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.struct("*").alias("row"), content.alias("content"), F.sha2(content, 256).alias("digest"),
                       (F.spark_partition_id() % SALTS).alias("salt"))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``digest``, the largest key as ``keep_id``, ``group_size``.

    A NULL text counts as empty. NULL keys lose against any other.
    """
    by_salt = (_salted(docs.select(key, text), text)
               .groupBy("digest", "content", "salt").agg(F.max(f"row.{key}").alias("keep_id"), F.count("*").alias("n")))
    return (by_salt.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .drop("content"))


def label_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows that repeat both the key and the text of the one that stays are all
    marked as kept; :func:`without_copies` leaves one of them.
    """
    rows = docs.select(F.col(key), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    groups = copy_groups(docs, key, text).withColumnRenamed("digest", "text_sha256")
    return (rows.join(groups, "text_sha256")
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One whole row per distinct text, that with the largest key; columns as they were.

    Among rows with equal key and text, the largest by their other columns
    stays. A NULL text counts, and comes back, as empty.
    """
    others = [c for c in docs.columns if c not in (key, text)]
    order: list[Column] = [F.col("row")[c].alias(f"c{i}") for i, c in enumerate([key, *others])]
    rows = _salted(docs, text).select("digest", "content", "salt", F.struct(*order).alias("best"))
    best = rows.groupBy("digest", "content", "salt").agg(F.max("best").alias("best")).groupBy("digest", "content").agg(F.max("best").alias("best"))
    back = {key: F.col("best.c0"), text: F.col("content"), **{c: F.col(f"best.c{i}") for i, c in enumerate(others, 1)}}
    return best.select(*(back[c].alias(c) for c in docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return label_copies(spark.read.parquet(f"{folder}/documents.parquet"))
