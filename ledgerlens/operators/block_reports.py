"""Per-block and per-day reports: fees, fee rates, fullness, coinbase payouts.

Transactions are aggregated per block id before they meet the blocks table,
so each join sees one row per block on the right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.chain import Chain
from ledgerlens.functions import fee_rate, vsize

DEC = "decimal(38,0)"
MAX_BLOCK_WEIGHT = 4_000_000  # consensus limit on block weight units

_UTC_TEXT = "strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S')"


def block_fee_summary(chain: Chain) -> DataFrame:
    """Per stored block: transactions, fee total and mean, mean fee rate, NULL fees."""
    per_block = (chain.txs.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("fee").alias("fee_total"),
        F.count("fee").alias("fee_n"),
        F.avg(fee_rate("fee", "weight")).alias("avg_fee_rate"),
        F.sum(F.when(F.col("fee").isNull(), 1).otherwise(0)).alias("null_fees")))
    return (chain.blocks.select(F.col("id").alias("block_id"), "height")
            .join(per_block, "block_id", "left")
            .select("block_id", "height",
                    F.coalesce("tx_count", F.lit(0)).alias("tx_count"),
                    F.col("fee_total").cast("long").alias("fee_total"),
                    F.when(F.col("fee_n") > 0, F.col("fee_total").cast("double") / F.col("fee_n"))
                    .alias("avg_fee"),
                    "avg_fee_rate",
                    F.coalesce("null_fees", F.lit(0)).cast("long").alias("null_fees")))


BLOCK_FEE_SUMMARY_SQL = """
SELECT b.id AS block_id, b.height, count(t.id) AS tx_count, sum(t.fee)::BIGINT AS fee_total,
       CASE WHEN count(t.fee) > 0 THEN sum(t.fee)::DOUBLE / count(t.fee) END AS avg_fee,
       avg(CASE WHEN t.fee > 0 AND t.weight > 0 THEN t.fee / ceil(t.weight / 4) END) AS avg_fee_rate,
       count(t.id) - count(t.fee) AS null_fees
FROM blocks b LEFT JOIN txs t ON t.block_id = b.id
GROUP BY b.id, b.height
"""


def block_size_stats(chain: Chain) -> DataFrame:
    """Per stored block: weight against the limit and its transactions' sizes."""
    per_block = chain.txs.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("size").alias("tx_size"),
        F.sum("weight").alias("tx_weight"), F.avg(vsize("weight")).alias("avg_vsize"))
    return (chain.blocks.select(F.col("id").alias("block_id"), "height", "weight")
            .join(per_block, "block_id", "left")
            .select("block_id", "height",
                    (F.col("weight") / F.lit(MAX_BLOCK_WEIGHT)).alias("fullness"),
                    F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
                    F.coalesce("tx_size", F.lit(0)).cast("long").alias("tx_size"),
                    F.coalesce("tx_weight", F.lit(0)).cast("long").alias("tx_weight"),
                    "avg_vsize"))


BLOCK_SIZE_STATS_SQL = """
SELECT b.id AS block_id, b.height, b.weight / 4000000 AS fullness, count(t.id) AS tx_count,
       coalesce(sum(t.size), 0)::BIGINT AS tx_size, coalesce(sum(t.weight), 0)::BIGINT AS tx_weight,
       avg(ceil(t.weight / 4)) AS avg_vsize
FROM blocks b LEFT JOIN txs t ON t.block_id = b.id
GROUP BY b.id, b.height, b.weight
"""


def block_fee_rate_median(chain: Chain) -> DataFrame:
    """Per block: median, lowest and highest fee rate of its fee-paying transactions.

    The median is the middle rate, or the mean of the two middle rates. Ranks
    come from a window partitioned by block, whose size the block weight
    limit bounds.
    """
    rates = (chain.txs.where((F.col("fee") > 0) & (F.col("weight") > 0))
             .select("block_id", fee_rate("fee", "weight").alias("rate"))
             .join(chain.blocks.select(F.col("id").alias("block_id"), "height"), "block_id"))
    w = Window.partitionBy("block_id").orderBy("rate")
    n = F.count(F.lit(1)).over(Window.partitionBy("block_id"))
    ranked = rates.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    middle = ((F.col("_rn") == F.floor((F.col("_n") + 1) / 2))
              | (F.col("_rn") == F.floor(F.col("_n") / 2) + 1))
    return (ranked.groupBy("block_id", "height").agg(
        F.count(F.lit(1)).alias("payers"),
        F.avg(F.when(middle, F.col("rate"))).alias("median_rate"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate")))


BLOCK_FEE_RATE_MEDIAN_SQL = """
WITH r AS (
  SELECT t.block_id, b.height, t.fee / ceil(t.weight / 4) AS rate
  FROM txs t JOIN blocks b ON t.block_id = b.id WHERE t.fee > 0 AND t.weight > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY block_id ORDER BY rate) AS rn,
             count(*) OVER (PARTITION BY block_id) AS n FROM r)
SELECT block_id, height, count(*) AS payers,
       avg(CASE WHEN rn = (n + 1) // 2 OR rn = n // 2 + 1 THEN rate END) AS median_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM k GROUP BY block_id, height
"""


def daily_chain_summary(chain: Chain) -> DataFrame:
    """Per UTC day of block time: blocks, transactions, fees, outputs, volume, addresses."""
    days = chain.blocks.select(F.col("id").alias("block_id"),
                               F.to_date(F.timestamp_seconds("timestamp")).alias("day"))
    blocks = days.groupBy("day").agg(F.count(F.lit(1)).alias("blocks"))
    tx_per_block = chain.txs.groupBy("block_id").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("fee").alias("f"))
    txs = (tx_per_block.join(days, "block_id").groupBy("day")
           .agg(F.sum("n").alias("txs"), F.sum("f").alias("fees")))
    out_tx = chain.txs.select(F.col("id").alias("transaction_id"), "block_id").join(days, "block_id")
    placed = chain.tx_outputs.select("transaction_id", "value", "address").join(out_tx, "transaction_id")
    by_address = (placed.groupBy("day", "address")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast(DEC)).alias("v")))
    outs = by_address.groupBy("day").agg(
        F.sum("n").alias("outputs"), F.sum("v").cast(DEC).alias("volume"),
        F.count("address").alias("addresses"))
    return (blocks.join(txs, "day", "left").join(outs, "day", "left")
            .select("day", "blocks", F.coalesce("txs", F.lit(0)).cast("long").alias("txs"),
                    F.col("fees").cast("long").alias("fees"),
                    F.coalesce("outputs", F.lit(0)).cast("long").alias("outputs"),
                    "volume", F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses")))


DAILY_CHAIN_SUMMARY_SQL = """
WITH d AS (SELECT id, make_timestamp(timestamp * 1000000)::DATE AS day FROM blocks),
bl AS (SELECT day, count(*) AS blocks FROM d GROUP BY day),
tx AS (SELECT d.day, count(*) AS txs, sum(t.fee) AS fees FROM txs t JOIN d ON t.block_id = d.id GROUP BY d.day),
ou AS (SELECT d.day, count(*) AS outputs, sum(o.value)::DECIMAL(38,0) AS volume,
              count(DISTINCT o.address) AS addresses
       FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id JOIN d ON t.block_id = d.id GROUP BY d.day)
SELECT bl.day, bl.blocks, coalesce(tx.txs, 0) AS txs, tx.fees::BIGINT AS fees,
       coalesce(ou.outputs, 0) AS outputs, ou.volume, coalesce(ou.addresses, 0) AS addresses
FROM bl LEFT JOIN tx ON bl.day = tx.day LEFT JOIN ou ON bl.day = ou.day
"""


def coinbase_rewards(chain: Chain) -> DataFrame:
    """Per stored block: the coinbase payout, the other transactions' fees, the new issue.

    A coinbase is a transaction with an input whose previous_txid is ''. That
    sentinel is a hot key, so it is only filtered on, never joined on.
    """
    coinbase_ids = (chain.tx_inputs.where(F.col("previous_txid") == "")
                    .select(F.col("transaction_id").alias("id")).distinct())
    coinbase = (chain.txs.select("id", "block_id").join(coinbase_ids, "id")
                .groupBy("block_id").agg(F.min("id").alias("cb_id")))
    rewards = (chain.tx_outputs.groupBy(F.col("transaction_id").alias("cb_id"))
               .agg(F.sum("value").alias("reward")))
    chosen = (coinbase.join(chain.txs.select(F.col("id").alias("cb_id"), F.col("txid").alias("coinbase_txid")),
                            "cb_id")
              .join(rewards, "cb_id", "left"))
    fees = (chain.txs.select("id", "block_id", "fee").join(coinbase, "block_id", "left")
            .groupBy("block_id").agg(F.sum(F.when(F.col("cb_id").isNull() | (F.col("id") != F.col("cb_id")),
                                                  F.col("fee"))).alias("fees")))
    return (chain.blocks.select(F.col("id").alias("block_id"), "height")
            .join(chosen, "block_id", "left").join(fees, "block_id", "left")
            .select("block_id", "height", "coinbase_txid",
                    F.when(F.col("cb_id").isNotNull(), F.col("reward")).cast("long").alias("reward"),
                    F.coalesce("fees", F.lit(0)).cast("long").alias("fees"),
                    F.when(F.col("cb_id").isNotNull(),
                           F.col("reward") - F.coalesce("fees", F.lit(0))).cast("long").alias("issued")))


COINBASE_REWARDS_SQL = """
WITH cbi AS (SELECT DISTINCT transaction_id AS id FROM tx_inputs WHERE previous_txid = ''),
cb AS (SELECT t.block_id, min(t.id) AS cb_id FROM txs t JOIN cbi ON cbi.id = t.id GROUP BY t.block_id),
rw AS (SELECT transaction_id, sum(value) AS reward FROM tx_outputs GROUP BY transaction_id),
fe AS (SELECT t.block_id, sum(CASE WHEN cb.cb_id IS NULL OR t.id <> cb.cb_id THEN t.fee END) AS fees
       FROM txs t LEFT JOIN cb ON cb.block_id = t.block_id GROUP BY t.block_id)
SELECT b.id AS block_id, b.height, ct.txid AS coinbase_txid,
       CASE WHEN cb.cb_id IS NOT NULL THEN rw.reward END::BIGINT AS reward,
       coalesce(fe.fees, 0)::BIGINT AS fees,
       CASE WHEN cb.cb_id IS NOT NULL THEN rw.reward - coalesce(fe.fees, 0) END::BIGINT AS issued
FROM blocks b LEFT JOIN cb ON cb.block_id = b.id LEFT JOIN txs ct ON ct.id = cb.cb_id
LEFT JOIN rw ON rw.transaction_id = cb.cb_id LEFT JOIN fe ON fe.block_id = b.id
"""
