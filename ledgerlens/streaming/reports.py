"""Reports produced as blocks stream in, one set of rows per load.

Each report is computed from the rows a load wrote, right after it commits,
and written under the run's own folder, so a replayed micro-batch rewrites the
same rows and a restart never repeats or changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ingest as I
from ledgerlens.schema import NODE_RESPONSES
from ledgerlens.sources import node as N
from ledgerlens.sources.store import ChainStore
from ledgerlens.streaming.sync import stream_name

DEC = "decimal(38,0)"
FEE_STATS = "_stream_fee_stats"
HIGH_VALUE = "_stream_high_value"
ADDRESS_REUSE = "_stream_address_reuse"
QUARANTINE = "_quarantine"


def load_fee_stats(store: ChainStore, load_id: int) -> DataFrame:
    """Per loaded block: kept transactions, total and mean fee, output volume."""
    blocks = store.load_table("blocks", load_id).select(F.col("id").alias("block_id"), "height", "hash")
    txs = store.load_table("txs", load_id)
    vol = (store.load_table("tx_outputs", load_id).groupBy(F.col("transaction_id").alias("id"))
           .agg(F.sum(F.col("value").cast(DEC)).alias("v")))
    per = (txs.join(vol, "id", "left").groupBy("block_id")
           .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("fee").alias("fee_total"),
                F.sum("v").cast(DEC).alias("volume")))
    return (blocks.join(per, "block_id", "left")
            .select("height", "hash", F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
                    F.coalesce("fee_total", F.lit(0)).cast("long").alias("fee_total"),
                    F.when(F.col("tx_count") > 0, F.col("fee_total") / F.col("tx_count")).alias("avg_fee"),
                    F.coalesce("volume", F.lit(0).cast(DEC)).alias("volume")))


def load_high_value(store: ChainStore, load_id: int, min_inputs: int = 3, min_outputs: int = 3,
                    min_total: int = 10 ** 10) -> DataFrame:
    """Loaded transactions with enough inputs and outputs and a plain output total above the bar."""
    blocks = store.load_table("blocks", load_id).select(F.col("id").alias("block_id"), "height")
    ins = store.load_table("tx_inputs", load_id).groupBy(F.col("transaction_id").alias("id")).agg(
        F.count(F.lit(1)).alias("input_count"))
    outs = store.load_table("tx_outputs", load_id).groupBy(F.col("transaction_id").alias("id")).agg(
        F.count(F.lit(1)).alias("output_count"), F.sum(F.col("value").cast(DEC)).cast(DEC).alias("output_total"))
    return (store.load_table("txs", load_id).select("id", "txid", "block_id").join(blocks, "block_id")
            .join(ins, "id").join(outs, "id")
            .where((F.col("input_count") >= min_inputs) & (F.col("output_count") >= min_outputs)
                   & (F.col("output_total") > F.lit(min_total).cast(DEC)))
            .select("height", "txid", "input_count", "output_count", "output_total"))


def _load_addresses(store: ChainStore, load_id: int) -> DataFrame:
    return store.load_table("tx_outputs", load_id).where(F.col("address").isNotNull()).select("address").distinct()


def remembered_addresses(store: ChainStore, run_id: int) -> DataFrame:
    """Addresses paid in the chain before a run: the stream's lasting state.

    Each run's addresses are kept in a folder of their own. The first call also
    takes in the tables stored before; later ones only what was loaded since
    the newest run remembered, so they read no stored outputs.
    """
    state = store.state()
    root = f"{store.root}/_addresses/epoch={state['epoch']}"
    done = lambda run: store._fs_exists(f"{root}/run_id={run}/_SUCCESS")
    runs = sorted(((r["run_id"], r["load_id"]) for r in state["load_runs"] if r["run_id"] < run_id), reverse=True)
    for run, load in runs:
        if done(run):
            break
        _load_addresses(store, load).write.mode("overwrite").parquet(f"{root}/run_id={run}")
    if not done(-1):
        before = store.base_table("tx_outputs", state).where(F.col("address").isNotNull()).select("address").distinct()
        before.write.mode("overwrite").parquet(f"{root}/run_id=-1")
    return store.spark.read.schema("address string, run_id long").parquet(root).where(F.col("run_id") < run_id).select("address")


def load_address_reuse(store: ChainStore, load_id: int, run_id: int) -> DataFrame:
    """Per loaded block: distinct paid addresses and how many were never seen before.

    Seen means paid in the chain before this run, or at a lower height of it.
    """
    blocks = store.load_table("blocks", load_id).select(F.col("id").alias("block_id"), "height")
    tx = store.load_table("txs", load_id).select(F.col("id").alias("transaction_id"), "block_id")
    here = (store.load_table("tx_outputs", load_id).where(F.col("address").isNotNull())
            .join(tx, "transaction_id").join(blocks, "block_id")
            .select("height", "address").distinct())
    first_here = here.groupBy("address").agg(F.min("height").alias("_first"))
    seen = (remembered_addresses(store, run_id).join(first_here, "address", "left_semi").distinct()
            .withColumn("_seen", F.lit(True)))
    flagged = here.join(seen, "address", "left").join(first_here, "address")
    is_new = F.col("_seen").isNull() & (F.col("_first") == F.col("height"))
    return flagged.groupBy("height").agg(
        F.count(F.lit(1)).alias("addresses"), F.count(F.when(is_new, 1)).alias("new_addresses"),
        F.count(F.when(~is_new, 1)).alias("reused"))


def write_load_reports(store: ChainStore, run) -> None:
    """Write the three per-load reports of one sync run."""
    if run.load_id is None:
        return
    store.write_report(run.run_id, load_fee_stats(store, run.load_id), FEE_STATS)
    store.write_report(run.run_id, load_high_value(store, run.load_id), HIGH_VALUE)
    store.write_report(run.run_id, load_address_reuse(store, run.load_id, run.run_id), ADDRESS_REUSE)


def collected(store: ChainStore, name: str, schema: str) -> DataFrame:
    """All rows a streamed report has written so far."""
    rows = store.reports(name)
    if rows is None:
        return store.spark.createDataFrame([], schema)
    return rows.drop("run_id", "stream")


def quarantine_batch(batch: DataFrame, stored_blocks: DataFrame, competing: DataFrame | None = None) -> DataFrame:
    """Answers of one micro-batch that cannot be loaded, with the problem and detail.

    'error' for an unusable body, 'invalid' for a block with a required field
    missing or any field of the wrong type, 'conflict' for a block clashing with a stored or competing block;
    the first that applies. Pruned answers pass. ``competing`` (height, hash)
    holds the blocks to compare with, by default those of the batch.
    """
    decoded = N.rpc_response_decode(batch).select("height", "fetched_at", "status", "error_message")
    parsed = N.block_json_parse(batch)
    validity = I.validate_blocks(parsed).withColumnsRenamed({"height": "v_height", "hash": "v_hash"})
    others = parsed if competing is None else parsed.select(F.struct("block.height", "block.hash").alias("block")).unionByName(
        competing.select(F.struct("height", "hash").alias("block")))
    labels = I.dedup_blocks(others, stored_blocks)
    per_answer = (parsed.select("requested_height", "fetched_at", "answer_key",
                                F.col("block.height").alias("bh"), F.col("block.hash").alias("hash"))
                  .join(validity, F.col("bh").eqNullSafe(F.col("v_height")) & F.col("hash").eqNullSafe(F.col("v_hash")))
                  .join(labels.withColumnRenamed("height", "bh"), ["bh", "hash"], "left"))
    errors = decoded.where(F.col("status") == "error").select(
        "height", "fetched_at", F.lit("error").alias("problem"),
        F.coalesce("error_message", F.lit("unreadable answer")).alias("detail"))
    invalid = per_answer.where(~F.col("valid")).select(
        F.col("requested_height").alias("height"), "fetched_at", F.lit("invalid").alias("problem"),
        F.col("reason").alias("detail"))
    unreadable = N.unreadable_blocks(batch).select(
        "height", "fetched_at", F.lit("invalid").alias("problem"), F.lit("a field of the block is unreadable").alias("detail"))
    conflict = per_answer.where(F.col("valid") & (F.col("label") == "conflicting")).select(
        F.col("requested_height").alias("height"), "fetched_at", F.lit("conflict").alias("problem"),
        F.concat(F.lit("block "), F.col("hash"), F.lit(" clashes at height "), F.col("bh").cast("string"))
        .alias("detail"))
    return errors.unionByName(invalid).unionByName(unreadable).unionByName(conflict)


def late_conflicts(earlier: DataFrame, batch: DataFrame, stored_blocks: DataFrame) -> DataFrame:
    """Earlier answers that passed, and that a block of this batch now competes with.

    ``earlier`` holds (requested_height, fetched_at, height, hash, valid) of
    every block answered before, ``batch`` the same of this one.
    """
    as_parsed = lambda rows: rows.select(F.struct("height", "hash").alias("block"))
    conflicting = lambda rows: I.dedup_blocks(as_parsed(rows), stored_blocks).where(F.col("label") == "conflicting").select("height", "hash")
    now = conflicting(earlier.unionByName(batch)).join(conflicting(earlier), ["height", "hash"], "left_anti")
    return earlier.where("valid").join(now, ["height", "hash"], "left_semi").select(
        F.col("requested_height").alias("height"), "fetched_at", F.lit("conflict").alias("problem"),
        F.concat(F.lit("block "), F.col("hash"), F.lit(" clashes with a later answer")).alias("detail"))


def quarantine_stream(store: ChainStore, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Start a stream that writes each micro-batch's unusable answers to the quarantine table.

    A stream, known by its checkpoint, has its own part of the table. It
    remembers height and hash of every block answered, so that two competing
    blocks are both quarantined whenever they arrive.
    """
    name = stream_name(store, checkpoint)
    answered = f"{store.root}/_answered/{name}"
    columns = "requested_height long, fetched_at timestamp, height long, hash string, valid boolean"

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in NODE_RESPONSES.fields])
        stored, block = store.chain().blocks, F.col("block")
        blocks = N.block_json_parse(rows).select("requested_height", "fetched_at", block["height"].alias("height"),
                                                 block["hash"].alias("hash"), I.first_missing(block).isNull().alias("valid"))
        blocks.write.mode("overwrite").parquet(f"{answered}/batch={batch_id}")
        seen = store.spark.read.schema(f"{columns}, batch long").parquet(answered)
        earlier, here = seen.where(F.col("batch") < batch_id).drop("batch"), seen.where(F.col("batch") == batch_id).drop("batch")
        competing = here.unionByName(earlier.join(here.select("height"), "height", "left_semi")).unionByName(
            earlier.join(here.select("hash"), "hash", "left_semi").select(*here.columns))
        found = quarantine_batch(rows, stored, competing).unionByName(late_conflicts(earlier, here, stored))
        store.write_report(batch_id, found, f"{QUARANTINE}/stream={name}")

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 minutes"})).start()


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    reader = spark.readStream.schema(NODE_RESPONSES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(p):
        return reader.parquet(path)
    # A single file: a one-character glob makes the file source list it by itself.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
