"""What a sync asks of a node: its tip and prune height, block hashes, and blocks.

:class:`LiveNode` asks a running node, in parallel; :class:`RecordedNode`
answers from a table of calls made earlier. Anything with the same three
methods will do.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import NODE_POLLS
from ledgerlens.sources.node import rpc_response_decode, text_result
from ledgerlens.sources.node_range import NodeRangeSource

POLLS = ("getblockcount", "getblockchaininfo")
ANSWERS = ["height", "method", "fetched_at", "http_status", "response", "asked_hash"]


class RecordedNode:
    """A node that gives the recorded answers of ``calls`` (call_id, called_at, method, params, http_status, response).

    A call made more than once has the answer that serves best: a result,
    else the report that a block is pruned, else any other; the latest of these.
    """

    def __init__(self, calls: DataFrame):
        self.calls = calls

    def _answers(self, method: str, parameter: Column) -> DataFrame:
        calls = self.calls.where(F.col("method") == method).withColumn("parameter", parameter)
        known = rpc_response_decode(calls.select(F.col("call_id").alias("height"), F.col("called_at").alias("fetched_at"), "response"))
        rank = (F.when((F.col("status") == "ok") | text_result("response").isNotNull(), 3).when(F.col("status") == "pruned", 2)
                .when(F.col("response").isNotNull(), 1).otherwise(0))
        ranked = calls.join(known.select(F.col("height").alias("call_id"), "status"), "call_id")
        best = ranked.groupBy("parameter").agg(F.max_by("call_id", F.struct(rank, "called_at", "call_id")).alias("call_id"))
        return calls.join(best.select("call_id"), "call_id", "left_semi")

    def polls(self) -> DataFrame:
        return (self.calls.where(F.col("method").isin(*POLLS) & F.col("response").isNotNull())
                .select(F.col("call_id").alias("poll_id"), F.col("called_at").alias("polled_at"), "method", "response"))

    def _hash_answers(self, start: int, end: int) -> DataFrame:
        height = F.get(F.from_json("params", "array<bigint>"), F.lit(0))
        return (self._answers("getblockhash", height).where(F.col("parameter").between(start, end))
                .select(F.col("parameter").alias("height"), text_result("response").alias("asked_hash"),
                        F.struct("method", F.col("called_at").alias("fetched_at"), "http_status", "response").alias("hash_answer")))

    def hashes(self, start: int, end: int) -> DataFrame:
        """``height`` and ``hash`` of the blocks on the node's chain; heights without an answer are left out."""
        return self._hash_answers(start, end).where("asked_hash is not null").select("height", F.col("asked_hash").alias("hash"))

    def blocks(self, start: int, end: int) -> DataFrame:
        """One row for each height asked for, with the answer for its block, or for its hash where there is none."""
        of_hash = F.get(F.from_json("params", "array<string>"), F.lit(0))
        bodies = (self._answers("getblock", of_hash)
                  .select(F.col("parameter").alias("asked_hash"), F.struct("method", F.col("called_at").alias("fetched_at"), "http_status", "response").alias("answer")))
        both = self._hash_answers(start, end).join(bodies, "asked_hash", "left")
        nothing = F.struct(F.lit("getblock").alias("method"), F.col("hash_answer.fetched_at").alias("fetched_at"),
                           F.lit(None).cast("long").alias("http_status"), F.lit(None).cast("string").alias("response"))
        answer = F.when(F.col("asked_hash").isNull(), F.col("hash_answer")).otherwise(F.coalesce("answer", nothing))
        return both.withColumn("answer", answer).select("height", "answer.*", "asked_hash").select(*ANSWERS)


class LiveNode:
    """A running node, read by a :class:`~ledgerlens.sources.node_range.NodeRangeSource` with the given options."""

    def __init__(self, spark: SparkSession, source: type[NodeRangeSource] = NodeRangeSource, **options: str):
        self.spark, self.source, self.options = spark, source, options
        spark.dataSource.register(source)

    def polls(self) -> DataFrame:
        call = self.source(self.options).transport(self.options)
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(i, now, method, call(method, [])[1]) for i, method in enumerate(POLLS)]
        return self.spark.createDataFrame(rows, NODE_POLLS)

    def _read(self, start: int, end: int, **more: str) -> DataFrame:
        return self.spark.read.format(self.source.name()).options(**self.options, **more, start=start, end=end).load()

    def hashes(self, start: int, end: int) -> DataFrame:
        return self._read(start, end, only="hashes").where("asked_hash is not null").select("height", F.col("asked_hash").alias("hash"))

    def blocks(self, start: int, end: int) -> DataFrame:
        return self._read(start, end).select(*ANSWERS)
