"""Loading node answers into a :class:`ChainStore`, once or as a stream.

One run takes the answers for heights above the store's cursor (or the node's
prune height, if higher) up to the node's tip, classifies each height, loads
the usable ones below the first failed height as one atomic load, and moves
the cursor past loaded and pruned heights. Re-running on the same answers adds
nothing. The stream variant runs the same step in ``foreachBatch`` and carries
answers it could not use yet (heights waiting behind a failure, or behind a
height without an answer) to the next micro-batch, so that the order in which
answers arrive does not matter.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.chain import Chain
from ledgerlens.operators import ingest as I
from ledgerlens.schema import NODE_RESPONSES
from ledgerlens.session import written
from ledgerlens.sources import node as N
from ledgerlens.sources.store import ChainStore

REPORT_SCHEMA = ("height bigint, status string, hash string, txs_added bigint, inputs_added bigint, "
                 "outputs_added bigint, reason string")
REPORT_COLUMNS = ["height", "status", "hash", "txs_added", "inputs_added", "outputs_added"]


def sync_pending_heights(chain: Chain, polls: DataFrame, compat: bool = False) -> DataFrame:
    """Heights a run must request: max(cursor + 1, prune height) through the node's tip.

    ``compat`` gives the bounds of loaders that count an empty table as
    cursor 0 and request nothing when the tip is at most one above it.
    """
    empty_cursor = 0 if compat else -1
    cursor = chain.blocks.agg(F.coalesce(F.max("height"), F.lit(empty_cursor)).alias("c"))
    bounds = N.node_tip_and_prune(polls).select("*", cursor.scalar().alias("c"))
    start = F.greatest(F.col("c") + 1, F.col("prune_height"))
    keep = F.col("tip").isNotNull() & (start <= F.col("tip"))
    if compat:
        keep = keep & ((F.col("tip") - F.col("c")) > 1)
    return (bounds.where(keep)
            .select(F.explode(F.sequence(start, F.col("tip"))).alias("height")))


@dataclass
class SyncRun:
    report: DataFrame        # one row per pending height (with a reason column)
    cursor: int
    run_id: int
    load_id: int | None = None


def height_status(answers: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """Per requested height of :func:`~ledgerlens.sources.node.read_answers` rows: 'usable', 'pruned' or 'failed', its hash, and a reason.

    ``asked`` (height, asked_hash) names the block that was asked for; an
    answer with another one fails the height.
    """
    b, ok = F.col("block"), F.col("status") == "ok"
    per = answers.select("height", "status", "error_message", b["hash"].alias("hash"), b["height"].alias("block_height"),
                         F.when(ok, F.when(b.isNull(), F.lit("a field of the block is unreadable")).otherwise(I.first_missing(b))).alias("reason"))
    per = per.groupBy("height").agg(
        F.max(ok).alias("has_ok"), F.max(F.col("status") == "pruned").alias("has_pruned"), F.max("error_message").alias("message"),
        F.count_distinct("hash").alias("hashes"), F.min("hash").alias("hash"), F.min("reason").alias("reason"),
        F.max(ok & (F.col("block_height") != F.col("height"))).alias("elsewhere"))
    per = per.join(asked, "height", "left") if asked is not None else per.withColumn("asked_hash", F.lit(None).cast("string"))
    reason = (F.when(~F.col("has_ok"), F.concat(F.lit("no usable answer: "), F.coalesce("message", F.lit("unreadable body"))))
              .when(F.col("hashes") > 1, F.lit("answers name two different blocks"))
              .when(F.col("elsewhere"), F.lit("answer is a block of another height"))
              .when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("hash") != F.col("asked_hash"), F.lit("answer is another block than the one asked for")))
    pruned = ~F.col("has_ok") & F.col("has_pruned")
    return per.select("height", F.when(pruned, "pruned").when(reason.isNotNull(), "failed").otherwise("usable").alias("status"),
                      F.when(F.col("has_ok"), F.col("hash")).alias("hash"), F.when(~pruned, reason).alias("reason"))


def stored_rows(blocks: DataFrame, kept: DataFrame, next_ids: list[int], loaded_at: _dt.datetime | None = None,
                legacy_address: bool = False) -> dict[str, DataFrame]:
    """Rows of the four tables for parsed blocks of different heights, with ids in chain order from ``next_ids`` on.

    ``kept`` (block_hash, tx_index) names the transactions to store. Each table
    also has the block's ``height``.
    """
    first = blocks.agg(F.min("height")).scalar()
    off = F.col("height") - first
    block_id = F.lit(next_ids[0]) + off
    tx_id = F.lit(next_ids[1]) + F.shiftleft(off, 20) + F.col("tx_index")
    child_base = F.shiftleft(off, 40) + F.shiftleft(F.col("tx_index"), 20)
    stamp = F.lit(loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)).cast("timestamp")
    of_kept = lambda rows: rows.join(kept, ["block_hash", "tx_index"], "left_semi")
    tables = {
        "blocks": I.flatten_blocks(blocks).withColumn("id", block_id),
        "txs": of_kept(I.flatten_transactions(blocks)).withColumn("id", tx_id).withColumn("block_id", block_id),
        "tx_inputs": (of_kept(I.flatten_inputs(blocks)).withColumn("transaction_id", tx_id)
                      .withColumn("id", F.lit(next_ids[2]) + child_base + F.col("vin_index"))),
        "tx_outputs": (of_kept(I.flatten_outputs(blocks, legacy_address)).withColumn("transaction_id", tx_id)
                       .withColumn("id", F.lit(next_ids[3]) + child_base + F.col("position"))),
    }
    return {name: rows.withColumn("created_at", stamp) for name, rows in tables.items()}


def counts_and_ids(tables: dict[str, DataFrame], next_ids: list[int]) -> tuple[dict[int, tuple[int, ...]], list[int]]:
    """Rows added per height to transactions, inputs and outputs, and the highest id of each table."""
    found, max_ids = [], []
    for rows, start in zip(tables.values(), next_ids):
        per = rows.groupBy("height").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).collect()  # a row a block
        found.append({r["height"]: r["n"] for r in per})
        max_ids.append(max([r["last"] for r in per], default=start - 1))
    return {h: tuple(n.get(h, 0) for n in found[1:]) for h in found[0]}, max_ids


def sync_once(store: ChainStore, responses: DataFrame, polls: DataFrame, run_id: int | None = None,
              loaded_at: _dt.datetime | None = None, max_heights: int | None = None,
              legacy_address: bool = False, gaps_wait: bool = False, pruned_wait: bool = False,
              batch: str | None = None, asked: DataFrame | None = None) -> SyncRun:
    """One sync run over a table of node answers; see the module docstring.

    ``max_heights`` leaves heights beyond the lowest so many to the next run.
    Where more answers are to come, ``gaps_wait`` holds heights back behind
    one without any answer, and ``pruned_wait`` behind a pruned one, which may
    still get a good answer. ``batch`` names the run: if a run of that name
    was committed before, it is returned and nothing changes. ``asked`` is as
    for :func:`height_status`.
    """
    spark = store.spark
    state = store.state()
    if batch in state["batches"]:
        done = state["batches"][batch]
        return SyncRun(store.report(done["run_id"]), done["cursor"], done["run_id"], done["load_id"])
    run_id = state["last_run"] + 1 if run_id is None else run_id
    cursor = store.cursor(state)
    bounds = N.node_tip_and_prune(polls).first()
    tip, prune = bounds["tip"], bounds["prune_height"]
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    if tip is None or max(cursor + 1, prune) > tip:
        return SyncRun(empty, cursor, run_id)
    start = max(cursor + 1, prune)
    disk, held_rows = StorageLevel.MEMORY_AND_DISK, []

    def keep(rows: DataFrame) -> DataFrame:
        held_rows.append(rows.persist(disk))
        return rows

    try:
        answers = keep(N.read_answers(responses.where(F.col("height").between(start, tip))))
        ordered = height_status(answers, asked).orderBy("height")
        status_rows = (ordered if max_heights is None else ordered.limit(max_heights)).collect()
        if not status_rows:
            return SyncRun(empty, cursor, run_id)

        first_failed = next((r["height"] for r in status_rows if r["status"] == "failed"), None)
        held = next((r["height"] for i, r in enumerate(status_rows)
                     if gaps_wait and r["height"] != start + i or pruned_wait and r["status"] == "pruned"), None)
        final = []
        for r in status_rows:
            s = r["status"]
            if first_failed is not None and r["height"] > first_failed or held is not None and r["height"] >= held:
                s = "waiting"
            elif s == "usable":
                s = "loaded"
            final.append((r["height"], s, r["hash"] if s == "loaded" else None, r["reason"] if s == "failed" else None))
        loaded = [h for h, s, _, _ in final if s == "loaded"]
        new_cursor = max([cursor] + [h for h, s, _, _ in final if s in ("loaded", "pruned")])

        def write_report(counts: dict[int, tuple[int, ...]]) -> DataFrame:
            rows = [(h, s, hs, *counts.get(h, (0, 0, 0)), why) for h, s, hs, why in final]
            return store.write_report(run_id, spark.createDataFrame(rows, REPORT_SCHEMA))

        # The report is written before the commit, so that no committed load lacks one.
        if loaded:
            # Status already required every copy to validate and to name this height.
            usable = answers.where(F.col("block").isNotNull()).withColumnRenamed("height", "requested_height")
            chosen = keep(I.one_copy_per_block(usable).join(spark.createDataFrame([(h,) for h in loaded], "height bigint"), "height", "left_semi"))
            kept = keep(I.dedup_transactions(chosen, store.table("txs", state)).where("kept").select("block_hash", "tx_index"))
            next_ids = store.next_ids(state)
            tables = {name: keep(rows) for name, rows in stored_rows(chosen, kept, next_ids, loaded_at, legacy_address).items()}
            counts, max_ids = counts_and_ids(tables, next_ids)
            report = write_report(counts)
            store.write_load(loaded[0], run_id, tables, new_cursor, max_ids, batch)
        else:
            report = write_report({})
            if new_cursor > cursor:
                store.write_cursor(run_id, new_cursor, batch)
    finally:
        for rows in held_rows:
            rows.unpersist()
    return SyncRun(report, new_cursor, run_id, loaded[0] if loaded else None)


def sync_from_node(store: ChainStore, node) -> SyncRun:
    """One cycle with a node: ask for its tip, fetch every missing block, and load them up to the first failure.

    ``node`` is a :class:`~ledgerlens.sources.node_session.LiveNode`, or
    anything with its methods. The next cycle goes on above the last height
    that was loaded or passed over as pruned; run it as often as blocks come.
    """
    polls = node.polls()
    bounds = N.node_tip_and_prune(polls).first()
    start = max(store.cursor() + 1, bounds["prune_height"])
    if bounds["tip"] is None or start > bounds["tip"]:
        return sync_once(store, store.spark.createDataFrame([], NODE_RESPONSES), polls)
    # The node is asked once: what follows reads the stored answers.
    answers = written(node.blocks(start, bounds["tip"]), "node-answers")
    asked = answers.where("asked_hash is not null").select("height", "asked_hash")
    return sync_once(store, answers, polls, asked=asked)


STALE_COLUMNS = ["height", "new_hash", "status", "blocks_removed", "txs_removed", "inputs_removed", "outputs_removed",
                 "txs_added", "inputs_added", "outputs_added"]


def replace_stale_blocks(store: ChainStore, node) -> DataFrame:
    """Replace stored blocks that the node's chain no longer holds; one row for each height that has such blocks.

    A height is 'replaced' if the node's block for it is stored beside the
    stale one, or can be fetched and is valid; otherwise it is 'kept' as it is.
    All removals and new blocks become visible in one commit. A transaction
    that the new block repeats from a removed one is stored anew; one that
    remains stored elsewhere is left out with its inputs and outputs.
    """
    state = store.state()
    chain = store.chain(state)
    reach = chain.blocks.agg(F.min("height"), F.max("height")).first()
    kinds = ", ".join(f"{c} {'string' if c in ('new_hash', 'status') else 'bigint'}" for c in STALE_COLUMNS)
    nothing = store.spark.createDataFrame([], kinds)
    if reach[0] is None:
        return nothing
    ours = chain.blocks.select(F.col("id").alias("block_id"), "height", "hash")
    compared = written(ours.join(node.hashes(*reach).withColumnRenamed("hash", "new_hash"), "height"), "compared-blocks")
    stale = compared.where(F.col("hash") != F.col("new_hash"))
    reach = stale.agg(F.min("height"), F.max("height")).first()
    if reach[0] is None:
        return nothing
    wanted = stale.select("height", "new_hash").distinct()
    present = compared.where(F.col("hash") == F.col("new_hash")).select("height").distinct()
    missing = wanted.join(present, "height", "left_anti")
    fetched = written(node.blocks(*reach).join(missing.select("height"), "height", "left_semi"), "node-answers")
    asked = missing.withColumnRenamed("new_hash", "asked_hash")
    answers = N.read_answers(fetched)
    usable = height_status(answers, asked).where(F.col("status") == "usable").select("height")
    replaced = written(present.join(wanted, "height", "left_semi").unionByName(usable), "replaced-heights")

    gone = stale.join(replaced, "height", "left_semi").select(F.col("block_id").alias("id"), "height")
    gone_txs = written(chain.txs.select("id", F.col("block_id")).join(gone.withColumnRenamed("id", "block_id"), "block_id").select("id", "height"), "removed-txs")
    of_gone = lambda rows: rows.select("id", "transaction_id").join(gone_txs.withColumnRenamed("id", "transaction_id"), "transaction_id").select("id", "height")
    removed = {"blocks": gone, "txs": gone_txs, "tx_inputs": of_gone(chain.tx_inputs), "tx_outputs": of_gone(chain.tx_outputs)}

    new = I.one_copy_per_block(answers.where(F.col("block").isNotNull()).join(usable, "height", "left_semi").withColumnRenamed("height", "requested_height"))
    remaining = chain.txs.select("id", "txid").join(gone_txs, "id", "left_anti")
    kept = I.dedup_transactions(new, remaining).where("kept").select("block_hash", "tx_index")
    next_ids = store.next_ids(state)
    added = {name: rows.persist(StorageLevel.MEMORY_AND_DISK) for name, rows in stored_rows(new, kept, next_ids).items()}
    try:
        _, max_ids = counts_and_ids(added, next_ids)
        report = wanted.join(replaced.withColumn("status", F.lit("replaced")), "height", "left").fillna("kept", ["status"])
        counts = [(removed[t], f"{t.removeprefix('tx_')}_removed") for t in removed] + [(added[t], f"{t.removeprefix('tx_')}_added") for t in removed if t != "blocks"]
        for rows, name in counts:
            report = report.join(rows.groupBy("height").agg(F.count("*").alias(name)), "height", "left")
        run_id = state["last_run"] + 1
        report = store.write_report(run_id, report.fillna(0).select(*STALE_COLUMNS), "_replaced")
        if replaced.limit(1).count():
            store.write_change(run_id, added, removed, max_ids)
    finally:
        for rows in added.values():
            rows.unpersist()
    return report.select(*STALE_COLUMNS)


def final_report(store: ChainStore) -> DataFrame:
    """The latest reported status of every height over all runs of a store."""
    reports = store.reports()
    if reports is None:
        return store.spark.createDataFrame([], REPORT_SCHEMA).select(*REPORT_COLUMNS)
    latest = reports.groupBy("height").agg(F.max("run_id").alias("run_id"))
    return reports.join(latest, ["height", "run_id"], "left_semi").select(*REPORT_COLUMNS)


def stream_name(store: ChainStore, checkpoint: str) -> str:
    """A name kept in the stream's checkpoint folder, so that a new checkpoint is a new stream."""
    path = f"{checkpoint}/sync-name"
    if not store._fs_exists(f"{path}/_SUCCESS"):
        name = store.spark.createDataFrame([(uuid.uuid4().hex,)], "name string")
        name.coalesce(1).write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path).first()["name"]


def sync_stream(store: ChainStore, stream: DataFrame, polls: DataFrame, checkpoint: str,
                trigger: dict | None = None, on_load=None, pruned_wait: bool = False):
    """Start a streaming sync: each micro-batch of answers runs :func:`sync_once`.

    Answers for heights above the new cursor are written to the checkpoint
    folder as the batch's carry and join the next batch, so a height that
    failed or had no answer loads once a good one arrives. A replayed batch
    finds its own committed run and only repeats what follows it. ``trigger``
    defaults to every five minutes. ``on_load(store, run)`` is called after
    each run, for reports derived from it.

    A pruned height is passed over once all lower ones have answers; with
    ``pruned_wait`` it waits for a good answer, or for :func:`sync_available`
    to settle it.
    """
    spark = store.spark
    name = stream_name(store, checkpoint)

    def carry_path(batch_id: int) -> str:
        return f"{checkpoint}/sync-carry/batch={batch_id}"

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in NODE_RESPONSES.fields])
        previous = carry_path(batch_id - 1)
        if batch_id > 0 and store._fs_exists(previous):
            rows = rows.unionByName(spark.read.schema(NODE_RESPONSES).parquet(previous))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            run = sync_once(store, rows, polls, gaps_wait=True, pruned_wait=pruned_wait, batch=f"{name}/{batch_id}")
            rows.where(F.col("height") > run.cursor).write.mode("overwrite").parquet(carry_path(batch_id))
            if on_load is not None:
                on_load(store, run)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "5 minutes"}))
    return writer.start()


def sync_available(store: ChainStore, stream: DataFrame, polls: DataFrame, checkpoint: str, on_load=None) -> None:
    """Sync every answer that the stream has now, then settle what still waits.

    The closing run passes over heights without an answer and pruned ones, as
    :func:`sync_once` does on a whole table. However the answers are split
    into micro-batches, the same rows are loaded; only a second, different
    or invalid block for a height that has already loaded comes too late to fail it.
    """
    sync_stream(store, stream, polls, checkpoint, {"availableNow": True}, on_load, pruned_wait=True).awaitTermination()
    carries = f"{checkpoint}/sync-carry"
    if not store._fs_exists(carries):
        return
    schema = T.StructType(NODE_RESPONSES.fields + [T.StructField("batch", T.LongType())])
    carried = store.spark.read.schema(schema).parquet(carries)
    last = carried.agg(F.max("batch")).first()[0]
    if last is not None:
        rows = carried.where(F.col("batch") == last).drop("batch")
        run = sync_once(store, rows, polls, batch=f"{stream_name(store, checkpoint)}/{last}/closing")
        if on_load is not None:
            on_load(store, run)
