"""One job per report. Each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.chain import read_chain, read_table
from ledgerlens.operators import addresses as AD
from ledgerlens.operators import approx as AP
from ledgerlens.operators import block_reports as BR
from ledgerlens.operators import lookup as LK
from ledgerlens.operators import owners as OW
from ledgerlens.operators import quality as QA
from ledgerlens.operators import spends as SP
from ledgerlens.operators import analytics as A
from ledgerlens.operators import tracing as TR
from ledgerlens.plans import questions as QS
from ledgerlens.session import use_utc


def _chain(spark: SparkSession, folder: str):
    use_utc(spark)
    return read_chain(spark, folder)


def latest_high_fee_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_fee_blocks(_chain(spark, folder))


def all_high_fee_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_fee_blocks_all(_chain(spark, folder))


def largest_high_value_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_value_transactions(_chain(spark, folder), fanout=True)


def largest_high_value_transactions_exact(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_value_transactions(_chain(spark, folder), fanout=False)


def all_high_value_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_value_transactions_all(_chain(spark, folder))


def latest_busy_block_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.block_address_activity(_chain(spark, folder))


def all_block_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.address_activity_all_blocks(_chain(spark, folder))


def busy_block_fee_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.block_fee_stats(_chain(spark, folder))


def mean_fee(spark: SparkSession, folder: str) -> DataFrame:
    return A.global_avg_fee(_chain(spark, folder))


def transaction_io(spark: SparkSession, folder: str) -> DataFrame:
    return A.transaction_io_counts(_chain(spark, folder))


def high_value(spark: SparkSession, folder: str) -> DataFrame:
    return A.high_value_filter(_chain(spark, folder))


def high_value_rank(spark: SparkSession, folder: str) -> DataFrame:
    return A.value_percent_rank(_chain(spark, folder))


def busy_block_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return A.block_volumes(_chain(spark, folder))


def address_counts_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return A.block_address_counts(_chain(spark, folder))


def address_stats_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return A.block_address_stats(_chain(spark, folder))


def fee_summary_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return BR.block_fee_summary(_chain(spark, folder))


def size_stats_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return BR.block_size_stats(_chain(spark, folder))


def fee_rate_median_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return BR.block_fee_rate_median(_chain(spark, folder))


def summary_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return BR.daily_chain_summary(_chain(spark, folder))


def coinbase_payouts(spark: SparkSession, folder: str) -> DataFrame:
    return BR.coinbase_rewards(_chain(spark, folder))


def orphans(spark: SparkSession, folder: str) -> DataFrame:
    return QA.orphan_check(_chain(spark, folder))


def neighbour_links(spark: SparkSession, folder: str) -> DataFrame:
    return QA.chain_link_check(_chain(spark, folder))


def time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return QA.block_time_anomalies(_chain(spark, folder))


def storage_latency(spark: SparkSession, folder: str) -> DataFrame:
    return QA.sync_latency(_chain(spark, folder))


def status(spark: SparkSession, folder: str) -> DataFrame:
    return QA.dataset_status(_chain(spark, folder))


def profile(spark: SparkSession, folder: str) -> DataFrame:
    return QA.table_profile(_chain(spark, folder))


def scan_blocks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "blocks")


def cursor(spark: SparkSession, folder: str) -> DataFrame:
    return QA.last_synced_height(_chain(spark, folder))


def parent_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks named as the parent of a stored block, looked up by hash."""
    chain = _chain(spark, folder)
    return LK.block_lookup(chain, hashes=chain.blocks.select("previous_hash"))


def tip_and_first_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs and outputs of the top block's transactions and of each block's first transaction."""
    chain = _chain(spark, folder)
    firsts = (chain.txs.groupBy("block_id").agg(F.min("id").alias("id"))
              .join(chain.txs.select("id", "txid"), "id").select("txid"))
    tip = chain.blocks.agg(F.max("height").alias("height"))
    return LK.transaction_lookup(chain, txids=firsts, heights=tip)


def busiest_address_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every output of the three addresses paid by the most outputs."""
    chain = _chain(spark, folder)
    busiest = (chain.tx_outputs.where(F.col("address").isNotNull()).groupBy("address").count()
               .orderBy(F.desc("count"), F.asc("address")).limit(3).select("address"))
    return LK.address_lookup(chain, busiest)


def first_seen_per_address(spark: SparkSession, folder: str) -> DataFrame:
    return AD.address_first_seen(_chain(spark, folder))


def reuse_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return AD.address_reuse_by_block(_chain(spark, folder))


def top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    return AD.top_receiving_addresses(_chain(spark, folder))


def balances(spark: SparkSession, folder: str) -> DataFrame:
    return AD.address_balances(_chain(spark, folder))


def unspent(spark: SparkSession, folder: str) -> DataFrame:
    return SP.utxo_set(_chain(spark, folder))


def spends(spark: SparkSession, folder: str) -> DataFrame:
    return SP.resolve_spends(_chain(spark, folder))


def spend_age(spark: SparkSession, folder: str) -> DataFrame:
    return SP.spend_age_by_block(_chain(spark, folder))


def tip_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Funding ancestry, three hops deep, of every transaction in the top stored block."""
    chain = _chain(spark, folder)
    top = chain.blocks.agg(F.max("height").alias("height"))
    top_ids = chain.blocks.join(top, "height", "left_semi").select(F.col("id").alias("block_id"))
    roots = chain.txs.join(top_ids, "block_id", "left_semi").select("txid")
    return SP.spend_ancestry(chain, roots, depth=3)


def address_count_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_address_count(_chain(spark, folder))


def address_estimate_per_block(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_unique_addresses_per_block(_chain(spark, folder))


def fee_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_fee_rate_quantiles(_chain(spark, folder))


def top_decile_bar(spark: SparkSession, folder: str) -> DataFrame:
    return AP.approx_top_decile_threshold(_chain(spark, folder))


# Plain SQL stating the results of the jobs above that derive their parameters from the data.

PARENT_BLOCKS_SQL = """
SELECT * FROM blocks WHERE hash IN (SELECT previous_hash FROM blocks WHERE previous_hash IS NOT NULL)
"""

TIP_AND_FIRST_TRANSACTIONS_SQL = """
WITH sel AS (
  SELECT id, txid FROM txs
  WHERE id IN (SELECT min(id) FROM txs GROUP BY block_id)
     OR block_id IN (SELECT id FROM blocks WHERE height = (SELECT max(height) FROM blocks)))
SELECT sel.txid, i.transaction_id, 'input' AS side, i.id AS child_id, i.previous_txid, i.previous_vout,
       i.sequence, NULL::BIGINT AS vout, NULL::BIGINT AS value, NULL::VARCHAR AS address
FROM tx_inputs i JOIN sel ON sel.id = i.transaction_id
UNION ALL
SELECT sel.txid, o.transaction_id, 'output', o.id, NULL, NULL, NULL, o.vout, o.value, o.address
FROM tx_outputs o JOIN sel ON sel.id = o.transaction_id
"""

BUSIEST_ADDRESS_OUTPUTS_SQL = """
WITH a AS (SELECT address FROM tx_outputs WHERE address IS NOT NULL GROUP BY address
           ORDER BY count(*) DESC, address LIMIT 3)
SELECT o.id AS output_id, o.address, o.vout, o.value, t.txid, b.height
FROM tx_outputs o LEFT JOIN txs t ON t.id = o.transaction_id LEFT JOIN blocks b ON b.id = t.block_id
WHERE o.address IN (SELECT address FROM a)
"""

TIP_ANCESTRY_SQL = """
WITH RECURSIVE
e AS (SELECT DISTINCT c.txid AS child, i.previous_txid AS parent
      FROM tx_inputs i JOIN txs c ON c.id = i.transaction_id
      WHERE i.previous_txid <> '' AND i.previous_txid IN (SELECT txid FROM txs)),
r AS (SELECT DISTINCT txid AS root FROM txs
      WHERE block_id IN (SELECT id FROM blocks WHERE height = (SELECT max(height) FROM blocks))),
w(root, anc, hops) AS (
  SELECT r.root, e.parent, 1 FROM r JOIN e ON e.child = r.root
  UNION
  SELECT w.root, e.parent, w.hops + 1 FROM w JOIN e ON e.child = w.anc WHERE w.hops < 3)
SELECT root AS root_txid, anc AS ancestor_txid, min(hops)::BIGINT AS hops FROM w WHERE anc <> root
GROUP BY root, anc
"""


# ---------------------------------------------------------------- SQL and questions

BLOCK_TRANSACTION_COUNTS = """
SELECT b.height, count(*) AS tx_count, sum(t.fee) AS fees
FROM blocks b JOIN transactions t ON t.block_id = b.id
GROUP BY b.height;
"""

BLOCK_TRANSACTION_COUNTS_SQL = """
SELECT b.height, count(*) AS tx_count, sum(t.fee)::BIGINT AS fees
FROM blocks b JOIN txs t ON t.block_id = b.id GROUP BY b.height
"""


def transactions_per_height(spark: SparkSession, folder: str) -> DataFrame:
    """An ad-hoc statement: transactions and fees per stored height."""
    return QS.adhoc_sql(_chain(spark, folder), BLOCK_TRANSACTION_COUNTS)


def _questions(spark: SparkSession, folder: str):
    use_utc(spark)
    return read_table(spark, folder, "questions"), read_table(spark, folder, "model_replies")


def question_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return QS.build_prompts(_questions(spark, folder)[0])


def question_completions(spark: SparkSession, folder: str) -> DataFrame:
    questions, replies = _questions(spark, folder)
    return QS.recorded_completions(questions, replies)


def cleaned_statements(spark: SparkSession, folder: str) -> DataFrame:
    return QS.clean_replies(_questions(spark, folder)[1])


def answers(spark: SparkSession, folder: str) -> DataFrame:
    questions, replies = _questions(spark, folder)
    return QS.answer_questions(_chain(spark, folder), questions, QS.recorded_completions(questions, replies))


def question_results(spark: SparkSession, folder: str) -> DataFrame:
    questions, replies = _questions(spark, folder)
    return QS.question_report(_chain(spark, folder), questions, QS.recorded_completions(questions, replies))


def clusters(spark: SparkSession, folder: str) -> DataFrame:
    return OW.address_clusters(_chain(spark, folder))


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return OW.owner_payments(_chain(spark, folder))


def balance_history(spark: SparkSession, folder: str) -> DataFrame:
    return SP.address_balance_history(_chain(spark, folder))


def traced_funds(spark: SparkSession, folder: str) -> DataFrame:
    """The part of every unspent output that has passed through the busiest address."""
    return TR.trace_funds(_chain(spark, folder))
