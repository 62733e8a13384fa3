"""Per-address analytics: first and last appearance, reuse, balances, top receivers.

One exchange address can receive a large share of all outputs. Every
aggregate here is a hash aggregate with a partial step in each task, so a hot
address reaches the shuffle as one row per task, not one row per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.chain import Chain
from ledgerlens.operators.analytics import placed_outputs
from ledgerlens.operators.spends import unspent_outputs

DEC = "decimal(38,0)"


def _addressed_per_height(chain: Chain) -> DataFrame:
    return (placed_outputs(chain).where(F.col("address").isNotNull())
            .groupBy("address", "height").agg(F.count(F.lit(1)).alias("n")))


def address_first_seen(chain: Chain) -> DataFrame:
    """Per paid address: lowest and highest height, distinct heights, outputs."""
    return (_addressed_per_height(chain).groupBy("address")
            .agg(F.min("height").alias("first_height"), F.max("height").alias("last_height"),
                 F.count(F.lit(1)).alias("heights"), F.sum("n").alias("outputs")))


ADDRESS_FIRST_SEEN_SQL = """
SELECT o.address, min(b.height) AS first_height, max(b.height) AS last_height,
       count(DISTINCT b.height) AS heights, count(*) AS outputs
FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id JOIN blocks b ON t.block_id = b.id
WHERE o.address IS NOT NULL GROUP BY o.address
"""


def address_reuse_by_block(chain: Chain) -> DataFrame:
    """Per height: paid addresses, how many are new to the chain, how many were paid before."""
    per = _addressed_per_height(chain)
    per = per.join(per.groupBy("address").agg(F.min("height").alias("first_height")), "address")
    is_new = F.col("first_height") == F.col("height")
    return (per.groupBy("height").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count(F.when(is_new, 1)).alias("new_addresses"),
        F.count(F.when(~is_new, 1)).alias("reused_addresses"),
        F.coalesce(F.sum(F.when(~is_new, F.col("n"))), F.lit(0)).cast("long").alias("reused_outputs")))


ADDRESS_REUSE_BY_BLOCK_SQL = """
WITH c AS (
  SELECT o.address, b.height, count(*) AS n
  FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id JOIN blocks b ON t.block_id = b.id
  WHERE o.address IS NOT NULL GROUP BY o.address, b.height),
f AS (SELECT *, min(height) OVER (PARTITION BY address) AS first_height FROM c)
SELECT height, count(*) AS addresses,
       count(*) FILTER (WHERE first_height = height) AS new_addresses,
       count(*) FILTER (WHERE first_height < height) AS reused_addresses,
       coalesce(sum(n) FILTER (WHERE first_height < height), 0)::BIGINT AS reused_outputs
FROM f GROUP BY height
"""


def top_receiving_addresses(chain: Chain, k: int = 10) -> DataFrame:
    """The k addresses with the largest received value, rank 1 first."""
    totals = (chain.tx_outputs.where(F.col("address").isNotNull()).groupBy("address")
              .agg(F.sum(F.col("value").cast(DEC)).cast(DEC).alias("received"),
                   F.count(F.lit(1)).alias("outputs")))
    top = totals.orderBy(F.desc("received"), F.asc("address")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("received"), F.asc("address"))).cast("long").alias("rank"),
        "address", "received", "outputs")


TOP_RECEIVING_ADDRESSES_SQL = """
SELECT row_number() OVER (ORDER BY received DESC, address) AS rank, address, received, outputs FROM (
  SELECT address, sum(value)::DECIMAL(38,0) AS received, count(*) AS outputs
  FROM tx_outputs WHERE address IS NOT NULL GROUP BY address
  ORDER BY received DESC, address LIMIT 10)
"""


def address_balances(chain: Chain) -> DataFrame:
    """Per paid address: value received over all outputs, and what is still unspent."""
    received = (chain.tx_outputs.where(F.col("address").isNotNull()).groupBy("address")
                .agg(F.sum(F.col("value").cast(DEC)).cast(DEC).alias("received"),
                     F.count(F.lit(1)).alias("outputs")))
    unspent = (unspent_outputs(chain).where(F.col("address").isNotNull()).groupBy("address")
               .agg(F.sum(F.col("value").cast(DEC)).cast(DEC).alias("unspent_value"),
                    F.count(F.lit(1)).alias("unspent_outputs")))
    return (received.join(unspent, "address", "left")
            .select("address", "received", "outputs",
                    F.coalesce("unspent_value", F.lit(0).cast(DEC)).alias("unspent_value"),
                    F.coalesce("unspent_outputs", F.lit(0)).cast("long").alias("unspent_outputs")))
