"""Jobs over the node's recorded answers: decoding, validation, flattening, syncing.

Jobs that load data write to a fresh store under the session's checkpoint
folder, on top of the folder's stored tables, which they only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.chain import read_chain, read_table
from ledgerlens.operators import ingest as I
from ledgerlens.operators.archive import import_archive
from ledgerlens.operators.repair import repair
from ledgerlens.session import fresh_folder, use_utc
from ledgerlens.sources import node as N
from ledgerlens.sources.node_session import RecordedNode
from ledgerlens.sources.store import ChainStore
from ledgerlens.streaming import reports as R
from ledgerlens.streaming import sync as S


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "node_responses")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return I.valid_blocks(N.block_json_parse(_responses(spark, folder)))


def decode_answers(spark: SparkSession, folder: str) -> DataFrame:
    return N.rpc_response_decode(_responses(spark, folder))


def decode_polls(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return N.node_poll_decode(read_table(spark, folder, "node_polls"))


def block_validity(spark: SparkSession, folder: str) -> DataFrame:
    return I.validate_blocks(N.block_json_parse(_responses(spark, folder)))


def block_labels(spark: SparkSession, folder: str) -> DataFrame:
    parsed = N.block_json_parse(_responses(spark, folder))
    return I.dedup_blocks(parsed, read_table(spark, folder, "blocks"))


def transaction_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    parsed = N.block_json_parse(_responses(spark, folder))
    new = I.dedup_blocks(parsed, read_table(spark, folder, "blocks")).where(F.col("label") == "new")
    blocks = I.valid_blocks(parsed).join(new.select("height", "hash"), ["height", "hash"], "left_semi")
    return I.dedup_transactions(blocks, read_table(spark, folder, "txs"))


def block_headers(spark: SparkSession, folder: str) -> DataFrame:
    return I.flatten_blocks(_valid(spark, folder))


def block_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return I.flatten_transactions(_valid(spark, folder))


def block_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return I.flatten_inputs(_valid(spark, folder))


def block_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return I.flatten_outputs(_valid(spark, folder))


def pending_heights(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return S.sync_pending_heights(read_chain(spark, folder), read_table(spark, folder, "node_polls"))


def _store(spark: SparkSession, folder: str, purpose: str) -> ChainStore:
    return ChainStore(spark, fresh_folder(spark, purpose), base=folder)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the chain tables if missing (here they exist, so nothing changes)."""
    use_utc(spark)
    return _store(spark, folder, "chain-store").reset(overwrite=False)


def sync_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One sync run over every recorded answer; returns its per-height report."""
    use_utc(spark)
    store = _store(spark, folder, "chain-store")
    run = S.sync_once(store, _responses(spark, folder), read_table(spark, folder, "node_polls"))
    return run.report.select(*S.REPORT_COLUMNS)


def _recorded_node(spark: SparkSession, folder: str) -> RecordedNode:
    use_utc(spark)
    return RecordedNode(read_table(spark, folder, "node_calls"))


def fetched_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The node's answer for every height from the lowest stored block to its tip, as a sync would fetch them."""
    node = _recorded_node(spark, folder)
    first = read_table(spark, folder, "blocks").agg(F.coalesce(F.min("height"), F.lit(0))).first()[0]
    tip = N.node_tip_and_prune(node.polls()).first()["tip"]
    return node.blocks(first, -1 if tip is None else tip)


def sync_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One sync cycle with the recorded node on top of the stored tables; returns its per-height report."""
    run = S.sync_from_node(_store(spark, folder, "chain-store"), _recorded_node(spark, folder))
    return run.report.select(*S.REPORT_COLUMNS)


def replaced_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored blocks that the recorded node's chain has left; returns what changed at each height."""
    return S.replace_stale_blocks(_store(spark, folder, "chain-store"), _recorded_node(spark, folder))


def repaired_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Fill addresses and links that the stored tables lack; returns the cells filled."""
    use_utc(spark)
    return repair(_store(spark, folder, "chain-store"))


def imported_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Import the exported blocks on top of the stored tables; returns what each document added."""
    use_utc(spark)
    return import_archive(_store(spark, folder, "chain-store"), read_table(spark, folder, "block_archive"))


def loaded_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids a sync run gave the loaded rows, with each child's parent id."""
    use_utc(spark)
    store = _store(spark, folder, "chain-store")
    before = store.next_ids()
    S.sync_once(store, _responses(spark, folder), read_table(spark, folder, "node_polls"))
    chain = store.chain()
    parts = [
        chain.blocks.where(F.col("id") >= before[0]).select(
            F.lit("blocks").alias("table_name"), "id", F.lit(None).cast("long").alias("parent_id")),
        chain.txs.where(F.col("id") >= before[1]).select(
            F.lit("txs").alias("table_name"), "id", F.col("block_id").alias("parent_id")),
        chain.tx_inputs.where(F.col("id") >= before[2]).select(
            F.lit("tx_inputs").alias("table_name"), "id", F.col("transaction_id").alias("parent_id")),
        chain.tx_outputs.where(F.col("id") >= before[3]).select(
            F.lit("tx_outputs").alias("table_name"), "id", F.col("transaction_id").alias("parent_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _streamed_store(spark: SparkSession, folder: str) -> ChainStore:
    """Run the streaming sync over the recorded answers until they are all read."""
    use_utc(spark)
    store = _store(spark, folder, "chain-store")
    stream = R.stream_table(spark, folder, "node_responses")
    S.sync_available(store, stream, read_table(spark, folder, "node_polls"),
                     checkpoint=fresh_folder(spark, "sync-checkpoint"), on_load=R.write_load_reports)
    return store


def sync_streamed(spark: SparkSession, folder: str) -> DataFrame:
    return S.final_report(_streamed_store(spark, folder))


def streamed_fee_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.collected(_streamed_store(spark, folder), R.FEE_STATS,
                       "height bigint, hash string, tx_count bigint, fee_total bigint, avg_fee double, "
                       "volume decimal(38,0)")


def streamed_high_value(spark: SparkSession, folder: str) -> DataFrame:
    return R.collected(_streamed_store(spark, folder), R.HIGH_VALUE,
                       "height bigint, txid string, input_count bigint, output_count bigint, "
                       "output_total decimal(38,0)")


def streamed_address_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return R.collected(_streamed_store(spark, folder), R.ADDRESS_REUSE,
                       "height bigint, addresses bigint, new_addresses bigint, reused bigint")


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    store = _store(spark, folder, "chain-store")
    query = R.quarantine_stream(store, R.stream_table(spark, folder, "node_responses"),
                                checkpoint=fresh_folder(spark, "quarantine-checkpoint"),
                                trigger={"availableNow": True})
    query.awaitTermination()
    return R.collected(store, R.QUARANTINE, "height bigint, fetched_at timestamp, problem string, detail string")
