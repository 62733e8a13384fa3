"""Point and range lookups, the columnar stand-in for the row store's indexes.

Keys come either as Python lists, which become ``IN`` filters that reach the
Parquet scan, or as DataFrames of keys, which become semi-joins so a key set of
any size works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.chain import Chain

Keys = "list | DataFrame | None"


def _semi(df: DataFrame, column: str, keys) -> DataFrame | None:
    """Rows of ``df`` whose ``column`` is in ``keys`` (list or one-column DataFrame)."""
    if keys is None:
        return None
    if isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias(column)).where(F.col(column).isNotNull())
        return df.join(key_df.distinct(), column, "left_semi").select(*df.columns)
    values = [k for k in keys if k is not None]
    if not values:
        return None
    return df.where(F.col(column).isin(values))


def block_lookup(chain: Chain, hashes=None, heights=None, lo: int | None = None,
                 hi: int | None = None) -> DataFrame:
    """Blocks by hash, by height, or in an inclusive height range, each once."""
    blocks = chain.blocks
    parts = [_semi(blocks, "hash", hashes), _semi(blocks, "height", heights)]
    if lo is not None or hi is not None:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("height") >= lo)
        if hi is not None:
            cond = cond & (F.col("height") <= hi)
        parts.append(blocks.where(cond))
    parts = [p for p in parts if p is not None]
    if not parts:
        return blocks.limit(0)
    if len(parts) == 1:
        return parts[0]
    tagged = [p.withColumn("_part", F.lit(i)) for i, p in enumerate(parts)]
    union = tagged[0]
    for p in tagged[1:]:
        union = union.unionByName(p)
    # A row found by several keys is returned once: keep its first finding.
    return union.dropDuplicates(blocks.columns).drop("_part")


def transaction_lookup(chain: Chain, txids=None, heights=None) -> DataFrame:
    """The inputs and outputs of transactions chosen by txid or by block height."""
    txs = chain.txs.select("id", "txid", "block_id")
    chosen = []
    by_txid = _semi(txs, "txid", txids)
    if by_txid is not None:
        chosen.append(by_txid)
    if heights is not None:
        blocks = _semi(chain.blocks.select("id", "height"), "height", heights)
        if blocks is not None:
            chosen.append(txs.join(blocks.select(F.col("id").alias("block_id")), "block_id", "left_semi"))
    if not chosen:
        selected = txs.limit(0)
    else:
        selected = chosen[0]
        for c in chosen[1:]:
            selected = selected.unionByName(c)
        selected = selected.dropDuplicates(["id"])
    selected = selected.select(F.col("id").alias("transaction_id"), "txid")
    inputs = chain.tx_inputs.join(selected, "transaction_id").select(
        "txid", "transaction_id", F.lit("input").alias("side"), F.col("id").alias("child_id"),
        "previous_txid", "previous_vout", "sequence",
        F.lit(None).cast("long").alias("vout"), F.lit(None).cast("long").alias("value"),
        F.lit(None).cast("string").alias("address"))
    outputs = chain.tx_outputs.join(selected, "transaction_id").select(
        "txid", "transaction_id", F.lit("output").alias("side"), F.col("id").alias("child_id"),
        F.lit(None).cast("string").alias("previous_txid"), F.lit(None).cast("long").alias("previous_vout"),
        F.lit(None).cast("long").alias("sequence"), "vout", "value", "address")
    return inputs.unionByName(outputs)


def address_lookup(chain: Chain, addresses) -> DataFrame:
    """Every output paid to the given addresses, with its txid and block height.

    A hot address can hold a large share of all outputs; the address set is
    semi-joined, so its outputs stay spread over the scan's tasks.
    """
    outputs = _semi(chain.tx_outputs, "address", addresses)
    if outputs is None:
        outputs = chain.tx_outputs.limit(0)
    tx = chain.txs.select(F.col("id").alias("transaction_id"), "txid", "block_id")
    blocks = chain.blocks.select(F.col("id").alias("block_id"), "height")
    return (outputs.select(F.col("id").alias("output_id"), "transaction_id", "address", "vout", "value")
            .join(tx, "transaction_id", "left").join(blocks, "block_id", "left")
            .select("output_id", "address", "vout", "value", "txid", "height"))
