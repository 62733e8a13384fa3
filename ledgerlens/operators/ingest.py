"""From parsed block documents to rows of the four stored tables.

Validation, de-duplication and flattening are plain DataFrame operations:
higher-order ``exists`` for missing fields at any depth, ``posexplode`` for
positions, ``coalesce`` for defaults and exact decimal arithmetic for coins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import coins_to_satoshis, first_address

BLOCK_REQUIRED = ["hash", "height", "version", "time", "size", "weight", "merkleroot", "nonce", "bits",
                  "difficulty"]
TX_REQUIRED = ["txid", "version", "size", "weight"]
OUTPUT_REQUIRED = ["n", "value", "scriptPubKey"]


def _lacks(name: str):
    return lambda x: x[name].isNull()


def _output_lacks(name: str):
    return lambda t: F.exists(F.coalesce(t["vout"], F.array()), _lacks(name))


def first_missing(block: Column) -> Column:
    """Text naming the first required field that is missing, NULL when none is."""
    txs = F.coalesce(block["tx"], F.array())
    reason = F.lit(None).cast("string")
    for name in reversed(OUTPUT_REQUIRED):
        reason = F.when(F.exists(txs, _output_lacks(name)), F.lit(f"an output lacks {name}")).otherwise(reason)
    for name in reversed(TX_REQUIRED):
        reason = F.when(F.exists(txs, _lacks(name)), F.lit(f"a transaction lacks {name}")).otherwise(reason)
    for name in reversed(BLOCK_REQUIRED):
        reason = F.when(block[name].isNull(), F.lit(f"the block lacks {name}")).otherwise(reason)
    return reason


def validate_blocks(parsed: DataFrame) -> DataFrame:
    """One row per distinct (height, hash) of parsed blocks: valid, or why not.

    A block is valid only when every copy of it has every required field.
    """
    checked = parsed.select(F.col("block.height").alias("height"), F.col("block.hash").alias("hash"),
                            first_missing(F.col("block")).alias("_reason"))
    return (checked.groupBy("height", "hash")
            .agg(F.min("_reason").alias("reason"))
            .select("height", "hash", F.col("reason").isNull().alias("valid"), "reason"))


def one_copy_per_block(parsed: DataFrame) -> DataFrame:
    """One answer per (height, hash): the earliest fetched, ties by answer key."""
    keyed = parsed.withColumn("height", F.col("block.height")).withColumn("hash", F.col("block.hash"))
    first = (keyed.groupBy("height", "hash")
             .agg(F.min(F.struct("fetched_at", "answer_key")).alias("_first"))
             .select("height", "hash", F.col("_first.fetched_at").alias("fetched_at"),
                     F.col("_first.answer_key").alias("answer_key")))
    return (keyed.join(first, ["height", "hash", "fetched_at", "answer_key"], "left_semi")
            .dropDuplicates(["height", "hash"]))


def valid_blocks(parsed: DataFrame) -> DataFrame:
    """One copy of each block that validates."""
    ok = validate_blocks(parsed).where("valid").select("height", "hash")
    return one_copy_per_block(parsed).join(ok, ["height", "hash"], "left_semi")


def dedup_blocks(parsed: DataFrame, stored_blocks: DataFrame) -> DataFrame:
    """Label each incoming (height, hash) 'new', 'replayed' or 'conflicting'."""
    pairs = parsed.select(F.col("block.height").alias("height"), F.col("block.hash").alias("hash")).distinct()
    stored = stored_blocks.select(F.col("height").alias("s_height"), F.col("hash").alias("s_hash")).distinct()
    replayed = pairs.join(stored, (F.col("height") == F.col("s_height")) & (F.col("hash") == F.col("s_hash")),
                          "left_semi").withColumn("_replayed", F.lit(True))
    other_hash = pairs.join(stored, (F.col("height") == F.col("s_height")) & (F.col("hash") != F.col("s_hash")),
                            "left_semi")
    other_height = pairs.join(stored, (F.col("hash") == F.col("s_hash")) & (F.col("height") != F.col("s_height")),
                              "left_semi")
    per_height = pairs.groupBy("height").agg(F.count_distinct("hash").alias("_hashes"))
    per_hash = pairs.groupBy("hash").agg(F.count_distinct("height").alias("_heights"))
    clash = (other_hash.unionByName(other_height).distinct().withColumn("_stored_clash", F.lit(True)))
    labelled = (pairs.join(replayed, ["height", "hash"], "left")
                .join(clash, ["height", "hash"], "left")
                .join(per_height, "height", "left").join(per_hash, "hash", "left"))
    conflicting = (F.coalesce(F.col("_stored_clash"), F.lit(False))
                   | (F.coalesce(F.col("_hashes"), F.lit(1)) > 1) | (F.coalesce(F.col("_heights"), F.lit(1)) > 1))
    label = (F.when(F.coalesce(F.col("_replayed"), F.lit(False)), "replayed")
             .when(conflicting, "conflicting").otherwise("new"))
    return labelled.select("height", "hash", label.alias("label"))


def _transactions(blocks: DataFrame) -> DataFrame:
    return blocks.select(F.col("hash").alias("block_hash"), "height",
                         F.posexplode(F.coalesce(F.col("block.tx"), F.array())).alias("tx_index", "tx"))


def dedup_transactions(blocks: DataFrame, stored_txs: DataFrame) -> DataFrame:
    """Mark each incoming transaction kept unless its txid was stored or seen earlier.

    Earlier means a lower (height, block hash, tx_index). The first
    occurrence is found by a grouped minimum, so a txid repeated many times
    costs one partial row per task.
    """
    txs = _transactions(blocks).select("height", "block_hash", F.col("tx_index").cast("long"),
                                       F.col("tx.txid").alias("txid"))
    first = (txs.groupBy("txid").agg(F.min(F.struct("height", "block_hash", "tx_index")).alias("_first")))
    clashes = stored_txs.select("txid").join(txs.select("txid").distinct(), "txid", "left_semi") \
        .distinct().withColumn("_stored", F.lit(True))
    earliest = F.struct("height", "block_hash", "tx_index") == F.col("_first")
    return (txs.join(first, "txid").join(clashes, "txid", "left")
            .select("height", "block_hash", "tx_index", "txid",
                    (earliest & F.col("_stored").isNull()).alias("kept")))


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """Block headers in the stored layout."""
    b = F.col("block")
    return blocks.select(
        b["hash"].alias("hash"), b["height"].alias("height"), b["version"].alias("version"),
        b["time"].alias("timestamp"), b["size"].alias("size"), b["weight"].alias("weight"),
        b["merkleroot"].alias("merkle_root"), b["nonce"].alias("nonce"), b["bits"].alias("bits"),
        b["difficulty"].alias("difficulty"), b["previousblockhash"].alias("previous_hash"),
        b["nextblockhash"].alias("next_hash"))


def flatten_transactions(blocks: DataFrame) -> DataFrame:
    """One row per transaction; fee in satoshis, 0 when absent."""
    t = F.col("tx")
    return _transactions(blocks).select(
        "block_hash", "height", F.col("tx_index").cast("long").alias("tx_index"), t["txid"].alias("txid"),
        t["version"].alias("version"), t["size"].alias("size"), t["weight"].alias("weight"),
        F.coalesce(coins_to_satoshis(t["fee"]), F.lit(0).cast("long")).alias("fee"))


def flatten_inputs(blocks: DataFrame) -> DataFrame:
    """One row per input, with the coinbase sentinels for missing fields."""
    per_tx = _transactions(blocks).select(
        "block_hash", "height", "tx_index", F.col("tx.txid").alias("txid"),
        F.posexplode(F.coalesce(F.col("tx.vin"), F.array())).alias("vin_index", "vin"))
    v = F.col("vin")
    return per_tx.select(
        "block_hash", "height", F.col("tx_index").cast("long").alias("tx_index"),
        F.col("vin_index").cast("long").alias("vin_index"), "txid",
        F.coalesce(v["txid"], F.lit("")).alias("previous_txid"),
        F.coalesce(v["vout"], F.lit(0).cast("long")).alias("previous_vout"),
        F.coalesce(v["sequence"], F.lit(0).cast("long")).alias("sequence"),
        F.coalesce(v["scriptSig"], F.lit("{}")).alias("script_sig"))


def flatten_outputs(blocks: DataFrame, legacy_address: bool = False) -> DataFrame:
    """One row per output: value in satoshis, vout from the field n, paid address."""
    per_tx = _transactions(blocks).select(
        "block_hash", "height", "tx_index", F.col("tx.txid").alias("txid"),
        F.posexplode(F.coalesce(F.col("tx.vout"), F.array())).alias("position", "out"))
    o = F.col("out")
    return per_tx.select(
        "block_hash", "height", F.col("tx_index").cast("long").alias("tx_index"),
        F.col("position").cast("long").alias("position"), "txid", o["n"].alias("vout"),
        coins_to_satoshis(o["value"]).alias("value"), o["scriptPubKey"].alias("script_pubkey"),
        first_address(o["scriptPubKey"], legacy=legacy_address).alias("address"))
