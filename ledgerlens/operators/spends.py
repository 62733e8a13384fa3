"""Links between inputs and the outputs they spend.

An output is named by its transaction's txid and its vout. Coinbase inputs
carry previous_txid '' -- one hot key with one input per block -- so they are
set aside before any join on previous_txid and rejoin the result unmatched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.chain import Chain
from ledgerlens.session import checkpoint_root, written

COINBASE_TXID = ""
DEC = "decimal(38,0)"


def output_index(chain: Chain) -> DataFrame:
    """One row per (txid, vout) of stored outputs, keeping the smallest output id."""
    tx = chain.txs.select(F.col("id").alias("transaction_id"), "txid", "block_id")
    best = F.min(F.struct(F.col("id"), F.col("value"), F.col("address"), F.col("block_id"), F.col("transaction_id")))
    return (chain.tx_outputs.select("id", "transaction_id", "vout", "value", "address")
            .join(tx, "transaction_id")
            .groupBy("txid", "vout").agg(best.alias("o"))
            .select(F.col("txid").alias("previous_txid"), F.col("vout").alias("previous_vout"),
                    F.col("o.id").alias("spent_output_id"), F.col("o.value").alias("spent_value"),
                    F.col("o.address").alias("spent_address"), F.col("o.block_id").alias("funding_block_id"),
                    F.col("o.transaction_id").alias("funding_transaction_id")))


def _resolved_inputs(chain: Chain) -> DataFrame:
    inputs = chain.tx_inputs.select(F.col("id").alias("input_id"), "transaction_id",
                                    "previous_txid", "previous_vout")
    regular = (inputs.where(F.col("previous_txid") != COINBASE_TXID)
               .join(output_index(chain), ["previous_txid", "previous_vout"], "left"))
    coinbase = (inputs.where(F.col("previous_txid") == COINBASE_TXID)
                .select("*", F.lit(None).cast("long").alias("spent_output_id"),
                        F.lit(None).cast("long").alias("spent_value"),
                        F.lit(None).cast("string").alias("spent_address"),
                        F.lit(None).cast("long").alias("funding_block_id"),
                        F.lit(None).cast("long").alias("funding_transaction_id")))
    return regular.unionByName(coinbase)


def resolve_spends(chain: Chain) -> DataFrame:
    """Every input with the stored output it spends, NULL when none is stored."""
    return _resolved_inputs(chain).select("input_id", "transaction_id", "spent_output_id",
                                          "spent_value", "spent_address")


RESOLVE_SPENDS_SQL = """
WITH ox AS (
  SELECT t.txid, o.vout, min(o.id) AS oid FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id
  GROUP BY t.txid, o.vout)
SELECT i.id AS input_id, i.transaction_id, ox.oid AS spent_output_id, so.value AS spent_value,
       so.address AS spent_address
FROM tx_inputs i LEFT JOIN ox ON ox.txid = i.previous_txid AND ox.vout = i.previous_vout
LEFT JOIN tx_outputs so ON so.id = ox.oid
"""


def unspent_outputs(chain: Chain) -> DataFrame:
    """Stored outputs of stored transactions that no stored input spends, data carriers excluded."""
    # Each transaction brings its spent positions along, so that outputs, the largest table, move only once.
    spent = (chain.tx_inputs.where(F.col("previous_txid") != COINBASE_TXID)
             .groupBy(F.col("previous_txid").alias("txid")).agg(F.collect_set("previous_vout").alias("spent")))
    carrier = F.coalesce(F.get_json_object("script_pubkey", "$.type") == "nulldata", F.lit(False))
    tx = chain.txs.select(F.col("id").alias("transaction_id"), "txid", "block_id").join(spent, "txid", "left")
    return (chain.tx_outputs.where(~carrier)
            .select(F.col("id").alias("output_id"), "transaction_id", "vout", "value", "address")
            .join(tx, "transaction_id")
            .where(~F.coalesce(F.array_contains("spent", F.col("vout")), F.lit(False))).drop("spent"))


def utxo_set(chain: Chain) -> DataFrame:
    """The unspent outputs with their txid and block height (NULL for an unstored block)."""
    blocks = chain.blocks.select(F.col("id").alias("block_id"), "height")
    return (unspent_outputs(chain).join(blocks, "block_id", "left")
            .select("output_id", "txid", "vout", "value", "address", "height"))


UTXO_SET_SQL = """
SELECT o.id AS output_id, t.txid, o.vout, o.value, o.address, b.height
FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id LEFT JOIN blocks b ON b.id = t.block_id
WHERE coalesce(json_extract_string(o.script_pubkey, '$.type') = 'nulldata', false) = false
  AND NOT EXISTS (SELECT 1 FROM tx_inputs i WHERE i.previous_txid = t.txid AND i.previous_vout = o.vout)
"""

ADDRESS_BALANCES_SQL = """
WITH u AS (""" + UTXO_SET_SQL + """),
r AS (SELECT address, sum(value)::DECIMAL(38,0) AS received, count(*) AS outputs
      FROM tx_outputs WHERE address IS NOT NULL GROUP BY address),
s AS (SELECT address, sum(value)::DECIMAL(38,0) AS unspent_value, count(*) AS unspent_outputs
      FROM u WHERE address IS NOT NULL GROUP BY address)
SELECT r.address, r.received, r.outputs, coalesce(s.unspent_value, 0)::DECIMAL(38,0) AS unspent_value,
       coalesce(s.unspent_outputs, 0) AS unspent_outputs
FROM r LEFT JOIN s ON r.address = s.address
"""


def spend_age_by_block(chain: Chain) -> DataFrame:
    """Per spending height: resolved inputs and how many blocks old the spent outputs were."""
    blocks = chain.blocks.select(F.col("id").alias("block_id"), "height")
    spending = chain.txs.select(F.col("id").alias("transaction_id"), "block_id").join(blocks, "block_id")
    funding = blocks.select(F.col("block_id").alias("funding_block_id"), F.col("height").alias("funded_at"))
    resolved = (_resolved_inputs(chain).where(F.col("spent_output_id").isNotNull())
                .join(spending.select("transaction_id", "height"), "transaction_id")
                .join(funding, "funding_block_id"))
    age = F.col("height") - F.col("funded_at")
    return resolved.groupBy("height").agg(
        F.count(F.lit(1)).alias("resolved"), F.avg(age).alias("avg_age"),
        F.max(age).alias("max_age"), F.sum(F.col("spent_value").cast(DEC)).cast(DEC).alias("spent_value"))


SPEND_AGE_BY_BLOCK_SQL = """
WITH ox AS (
  SELECT t.txid, o.vout, min(o.id) AS oid FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id
  GROUP BY t.txid, o.vout),
r AS (
  SELECT sb.height, fb.height AS funded_at, so.value
  FROM tx_inputs i JOIN ox ON ox.txid = i.previous_txid AND ox.vout = i.previous_vout
  JOIN tx_outputs so ON so.id = ox.oid JOIN txs ft ON ft.id = so.transaction_id
  JOIN blocks fb ON fb.id = ft.block_id
  JOIN txs st ON st.id = i.transaction_id JOIN blocks sb ON sb.id = st.block_id)
SELECT height, count(*) AS resolved, avg(height - funded_at) AS avg_age, max(height - funded_at) AS max_age,
       sum(value)::DECIMAL(38,0) AS spent_value
FROM r GROUP BY height
"""


#: Heights over which one task sums the balance of an address.
HEIGHTS_PER_RANGE = 2016


def address_balance_history(chain: Chain, heights_per_range: int = HEIGHTS_PER_RANGE) -> DataFrame:
    """Per address and height at which it received or spent: both sums, and the balance afterwards.

    Outputs and inputs of unstored transactions or blocks are left out. An
    output that several inputs spend is spent at the lowest of their heights.
    An address's heights are dealt to ranges; balances run within a range, on
    top of the sums of the ranges before it, so a busy address is no single task.
    """
    blocks = chain.blocks.select(F.col("id").alias("block_id"), "height")
    placed = chain.txs.select(F.col("id").alias("transaction_id"), "block_id").join(blocks, "block_id").select("transaction_id", "height")
    none = F.lit(0).cast(DEC)
    received = (chain.tx_outputs.where(F.col("address").isNotNull()).select("transaction_id", "address", "value").join(placed, "transaction_id")
                .select("address", "height", F.col("value").cast(DEC).alias("received"), none.alias("spent")))
    spent = (_resolved_inputs(chain).where(F.col("spent_address").isNotNull()).join(placed, "transaction_id")
             .groupBy("spent_output_id", "spent_address", "spent_value", "funding_block_id").agg(F.min("height").alias("height"))
             .join(blocks.select(F.col("block_id").alias("funding_block_id")), "funding_block_id", "left_semi")
             .select(F.col("spent_address").alias("address"), "height", none.alias("received"), F.col("spent_value").cast(DEC).alias("spent")))
    per = (received.unionByName(spent).groupBy("address", "height")
           .agg(F.sum("received").cast(DEC).alias("received"), F.sum("spent").cast(DEC).alias("spent"))
           .withColumn("_range", F.floor(F.col("height") / heights_per_range)))
    per = written(per, "address-heights")
    change = F.sum(F.col("received") - F.col("spent"))
    earlier = Window.partitionBy("address").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (per.groupBy("address", "_range").agg(change.alias("_change"))
              .select("address", "_range", F.coalesce(F.sum("_change").over(earlier), none).alias("_before")))
    within = Window.partitionBy("address", "_range").orderBy("height")
    return (per.withColumn("_within", change.over(within)).join(before, ["address", "_range"])
            .select("address", "height", "received", "spent", (F.col("_before") + F.col("_within")).cast(DEC).alias("balance")))


ADDRESS_BALANCE_HISTORY_SQL = """
WITH p AS (SELECT t.id, t.txid, b.height FROM txs t JOIN blocks b ON b.id = t.block_id),
ox AS (
  SELECT t.txid, o.vout, min(o.id) AS oid FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id
  GROUP BY t.txid, o.vout),
s AS (
  SELECT ox.oid, min(p.height) AS height FROM tx_inputs i JOIN p ON p.id = i.transaction_id
  JOIN ox ON ox.txid = i.previous_txid AND ox.vout = i.previous_vout GROUP BY ox.oid),
e AS (
  SELECT o.address, p.height, o.value AS received, 0 AS spent FROM tx_outputs o JOIN p ON p.id = o.transaction_id
  UNION ALL
  SELECT o.address, s.height, 0, o.value FROM tx_outputs o JOIN p ON p.id = o.transaction_id JOIN s ON s.oid = o.id),
g AS (SELECT address, height, sum(received) AS received, sum(spent) AS spent FROM e
      WHERE address IS NOT NULL GROUP BY address, height)
SELECT address, height, received::DECIMAL(38,0) AS received, spent::DECIMAL(38,0) AS spent,
       (sum(received - spent) OVER (PARTITION BY address ORDER BY height))::DECIMAL(38,0) AS balance
FROM g
"""


def funding_edges(chain: Chain) -> DataFrame:
    """(child, parent) txid pairs: an input of child spends an output of stored parent."""
    child = chain.txs.select(F.col("id").alias("transaction_id"), F.col("txid").alias("child"))
    parents = chain.txs.select(F.col("txid").alias("parent"))
    return (chain.tx_inputs.where(F.col("previous_txid") != COINBASE_TXID)
            .select("transaction_id", F.col("previous_txid").alias("parent"))
            .join(child, "transaction_id").join(parents, "parent", "left_semi")
            .select("child", "parent").distinct())


def spend_ancestry(chain: Chain, roots, depth: int = 3, checkpoint_every: int = 4) -> DataFrame:
    """Every stored transaction that funds a root within ``depth`` hops, with the fewest hops.

    A breadth-first walk: each hop is one join of the frontier with the
    funding edges, minus pairs already reached. Lineage is cut with
    ``checkpoint()`` every few hops so deep walks keep short plans.
    """
    spark = chain.txs.sparkSession
    if isinstance(roots, DataFrame):
        root_df = roots.select(F.col(roots.columns[0]).alias("root_txid"))
    else:
        root_df = spark.createDataFrame([(r,) for r in roots if r is not None], "root_txid string")
    root_df = root_df.distinct().join(chain.txs.select(F.col("txid").alias("root_txid")), "root_txid", "left_semi")
    edges = funding_edges(chain)
    frontier = root_df.select("root_txid", F.col("root_txid").alias("child"))
    reached = None
    for hop in range(1, depth + 1):
        step = (frontier.join(edges, "child")
                .select("root_txid", F.col("parent").alias("ancestor_txid"))
                .where(F.col("ancestor_txid") != F.col("root_txid")).distinct())
        if reached is not None:
            step = step.join(reached.select("root_txid", "ancestor_txid"), ["root_txid", "ancestor_txid"],
                             "left_anti")
        step = step.withColumn("hops", F.lit(hop).cast("long"))
        reached = step if reached is None else reached.unionByName(step)
        if checkpoint_every and hop % checkpoint_every == 0 and hop < depth:
            checkpoint_root(spark)
            reached = reached.checkpoint()
        frontier = reached.where(F.col("hops") == hop).select(
            "root_txid", F.col("ancestor_txid").alias("child"))
    if reached is None:
        return root_df.select("root_txid", F.lit(None).cast("string").alias("ancestor_txid"),
                              F.lit(None).cast("long").alias("hops")).limit(0)
    return reached
