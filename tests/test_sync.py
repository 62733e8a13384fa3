"""Batch and streaming sync: failure cut, pruned skips, replays, crashes and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerlens.schema import NODE_RESPONSES
from ledgerlens.streaming import reports as R
from ledgerlens.streaming import sync as S
from chainmaker import answer, block, polls, responses


def _store(tmp_path, name="store"):
    return str(tmp_path / name)


def _status(run):
    return {r["height"]: r["status"] for r in run.report.collect()}


def _land_one(spark, folder, i, rows):
    path = os.path.join(folder, f"arrival={i:03d}")
    responses(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)


def _stream(spark, landing):
    return spark.readStream.schema(NODE_RESPONSES).option("maxFilesPerTrigger", 1).parquet(landing)


def _loaded(store):
    chain = store.chain()
    txs = chain.txs.join(chain.blocks.select(F.col("id").alias("block_id"), "height"), "block_id")
    return sorted(map(tuple, txs.select("height", "txid").collect())), chain.tx_outputs.count(), chain.tx_inputs.count()


def _report(rows):
    return sorted(map(tuple, rows.select(*S.REPORT_COLUMNS).collect()))


def test_a_block_without_hash_or_height_fails(spark):
    from pyspark.sql import functions as F

    from ledgerlens.sources import node as N

    # Made-up answers whose blocks lack a field.
    rows = [(7, '{"result": {"height": 7, "tx": []}, "error": null}'), (8, '{"result": {"hash": "ab", "tx": []}, "error": null}')]
    answers = spark.createDataFrame([(h, "getblock", 200, body) for h, body in rows], "height long, method string, http_status long, response string")
    answers = answers.withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))
    status = {r["height"]: r for r in S.height_status(N.read_answers(answers)).collect()}
    assert [status[h]["status"] for h in (7, 8)] == ["failed", "failed"]
    assert "hash" in status[7]["reason"] and "height" in status[8]["reason"]


def test_every_unusable_answer_is_quarantined(spark):
    no_hash, no_height, unreadable = block(2), block(3), block(4) | {"size": "big"}
    del no_hash["hash"], no_height["height"]
    rows = responses(spark, [
        answer(1, block(1)), answer(2, no_hash), answer(2, no_hash), answer(3, no_height), answer(4, unreadable),
        answer(5, body="cut off {"), answer(6, error={"code": -1, "message": "Block not available (pruned data)"}),
        answer(7, block(7)), answer(7, block(7, hash_suffix="x"))])
    got = R.quarantine_batch(rows, spark.createDataFrame([], "height bigint, hash string")).collect()
    assert sorted((r["height"], r["problem"]) for r in got) == [
        (2, "invalid"), (2, "invalid"), (3, "invalid"), (4, "invalid"), (5, "error"), (7, "conflict"), (7, "conflict")]
    assert all(r["detail"] for r in got)
