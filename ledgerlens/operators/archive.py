"""Loading exported blocks into a store, to fill what a sync could not fetch.

A node that prunes its history no longer answers for old blocks, and earlier
loads may have lost transactions, outputs or fees. Blocks exported from a node
with full history close both kinds of gaps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import ingest as I
from ledgerlens.operators.ordering import rows_before
from ledgerlens.schema import CHAIN_TABLES
from ledgerlens.session import written
from ledgerlens.sources.node import exported_blocks
from ledgerlens.sources.store import ChainStore
from ledgerlens.streaming.sync import stored_rows

ARCHIVE_COLUMNS = ["archive_id", "status", "txs_added", "inputs_added", "outputs_added", "fees_filled"]


def archive_status(blocks: DataFrame, stored_blocks: DataFrame) -> DataFrame:
    """Status and reason of every exported block (archive_id, block).

    'rejected' if it is unreadable or lacks a required field; 'conflicting' if
    another block is stored, or was exported, at its height or under its hash;
    'repeated' if the same block comes earlier; else 'imported'. A block that is
    stored itself conflicts with nothing.
    """
    checked = blocks.select("archive_id", F.col("block.height").alias("height"), F.col("block.hash").alias("hash"),
                            F.when(F.col("block").isNull(), "the document is missing or unreadable").otherwise(I.first_missing(F.col("block"))).alias("reason"))
    good = checked.where("reason is null")
    labels = I.dedup_blocks(good.select(F.struct("height", "hash").alias("block")), stored_blocks)
    first = good.groupBy("height", "hash").agg(F.min("archive_id").alias("_first"))
    clash = F.col("label") == "conflicting"
    judged = good.join(labels, ["height", "hash"]).join(first, ["height", "hash"]).select(
        "archive_id", F.when(clash, "conflicting").when(F.col("archive_id") > F.col("_first"), "repeated").otherwise("imported").alias("status"),
        F.when(clash, "another block has its height or its hash").alias("reason"))
    return judged.unionByName(checked.where("reason is not null").select("archive_id", F.lit("rejected").alias("status"), "reason"))


def import_archive(store: ChainStore, archive: DataFrame) -> DataFrame:
    """Import exported blocks (archive_id, document) in one commit; returns a row for each with what it added.

    A new block is stored with every transaction whose txid is stored nowhere.
    A stored one gains such transactions too, the outputs of its transactions
    that have none, and fees where they are NULL or 0. A txid that is new in
    several blocks goes to the lowest height. Nothing else changes, and a second
    run adds nothing. Rejected and conflicting documents are kept with the
    reason under ``_archive`` in the store's folder.
    """
    state = store.state()
    chain = store.chain(state)
    run_id, next_ids = state["last_run"] + 1, store.next_ids(state)
    blocks = written(exported_blocks(archive), "exported-blocks")  # each document is parsed once
    status = written(archive_status(blocks, chain.blocks), "archive-status")

    # Places in chain order number the blocks; two stored blocks may share a height.
    imported = blocks.join(status.where("status = 'imported'").select("archive_id"), "archive_id", "left_semi")
    placed = rows_before(imported.select("archive_id", F.col("block.height").alias("block_height"), F.col("block.hash").alias("hash")),
                         [F.col("block_height"), F.col("hash")], out="height")
    stored = chain.blocks.groupBy(F.col("height").alias("block_height"), "hash").agg(F.min("id").alias("stored_id"))
    placed = written(placed.join(stored, ["block_height", "hash"], "left")
                     .withColumn("block_id", F.coalesce("stored_id", F.lit(next_ids[0]) + F.col("height"))), "block-places")
    docs = imported.join(placed.select("archive_id", "hash", "height"), "archive_id")

    # What the stored transactions of these blocks lack.
    first = I.flatten_transactions(docs).groupBy("height", "block_hash", "txid").agg(F.min(F.struct("tx_index", "fee")).alias("_first"))
    known = (chain.txs.select("id", "block_id", "txid", F.col("fee").alias("stored_fee"))
             .join(placed.where("stored_id is not null").select("block_id", "height"), "block_id")
             .join(first, ["height", "txid"]).select("id", "height", "block_hash", "_first.*", "stored_fee"))
    known = written(known, "stored-transactions")
    fees = known.where("fee > 0 and coalesce(stored_fee, 0) = 0").select("id", "height", F.col("fee").alias("_fee"))
    bare = known.join(chain.tx_outputs.select(F.col("transaction_id").alias("id")), "id", "left_anti")
    bare = bare.select("block_hash", "tx_index", F.col("id").alias("transaction_id"))

    kept = written(I.dedup_transactions(docs, chain.txs).where("kept").select("block_hash", "tx_index"), "new-transactions")
    new = stored_rows(docs, kept, next_ids)
    lost = stored_rows(docs, bare, next_ids)["tx_outputs"].drop("transaction_id").join(bare, ["block_hash", "tx_index"])
    new["blocks"] = (new["blocks"].drop("id", "height").join(placed.where("stored_id is null").select("hash", "block_height", F.col("block_id").alias("id")), "hash")
                     .withColumnRenamed("block_height", "height"))
    new["txs"] = new["txs"].drop("block_id").join(placed.select("height", "block_id"), "height")
    new["tx_outputs"] = new["tx_outputs"].unionByName(lost)
    new = {name: rows.persist(StorageLevel.MEMORY_AND_DISK) for name, rows in new.items()}
    try:
        report = status.join(placed.select("archive_id", "height"), "archive_id", "left")
        for name, rows in [*((f"{t.removeprefix('tx_')}_added", new[t]) for t in ("txs", "tx_inputs", "tx_outputs")), ("fees_filled", fees)]:
            report = report.join(rows.groupBy("height").agg(F.count("*").alias(name)), "height", "left")
        refused = archive.join(status.where("status in ('rejected', 'conflicting')").select("archive_id"), "archive_id", "left_semi")
        report = report.fillna(0, ARCHIVE_COLUMNS[2:]).join(refused.select("archive_id", "document"), "archive_id", "left")
        report = store.write_report(run_id, report.select(*ARCHIVE_COLUMNS, "reason", "document"), "_archive")
        max_ids = [rows.agg(F.coalesce(F.max("id"), F.lit(-1))).first()[0] for rows in new.values()]
        if max(max_ids) >= 0 or fees.limit(1).count():
            columns = CHAIN_TABLES["txs"].fieldNames()
            filled = chain.txs.join(fees.drop("height"), "id").withColumn("fee", F.col("_fee"))
            added = new | {"txs": new["txs"].select(*columns).unionByName(filled.select(*columns))}
            store.write_change(run_id, added, {"txs": fees.select("id")}, max_ids)
        else:
            store.write_cursor(run_id, None)  # takes the run's number, so that the next run leaves its report alone
    finally:
        for rows in new.values():
            rows.unpersist()
    return report.select(*ARCHIVE_COLUMNS)
