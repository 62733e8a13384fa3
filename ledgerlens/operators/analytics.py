"""Fee, value and address-activity analytics over the chain tables.

Each public function takes a :class:`~ledgerlens.chain.Chain` and returns a
lazy DataFrame. Amounts are integer satoshis; sums are ``decimal(38,0)`` so
they never overflow. Ratios reported in coins or percent are rounded half up
in exact integer arithmetic (``half_up_ratio``), never through a double.

The ``*_SQL`` constants state the same results in plain SQL over tables named
``blocks``, ``txs``, ``tx_inputs`` and ``tx_outputs``; the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.chain import Chain
from ledgerlens.functions import block_time, half_up_ratio, satoshis_to_coins
from ledgerlens.operators.ordering import percent_rank, rows_before

# Thresholds of the three fixed reports.
MIN_TX = 1000                 # transactions a high-fee block must exceed
MIN_INPUTS = 3                # inputs a high-value transaction needs
MIN_OUTPUTS = 3               # outputs a high-value transaction needs
MIN_TOTAL = 10 ** 10          # satoshis (100 coins) a high-value total must exceed
PERCENTILE = 0.9              # percent rank of the top decile
MIN_VOLUME = 10 ** 11         # satoshis (1,000 coins) a busy block must move
TOP_K = 3                     # rows of each fixed report

DEC = "decimal(38,0)"


def _dsum(col: str):
    return F.sum(F.col(col).cast(DEC))


def _mean(sum_col, count_col):
    """sum / count as a double, NULL for no rows."""
    return F.when(count_col > 0, sum_col.cast("double") / count_col)


def block_keys(chain: Chain) -> DataFrame:
    return chain.blocks.select(F.col("id").alias("block_id"), "height", "timestamp")


def placed_transactions(chain: Chain) -> DataFrame:
    """Transactions with their block's height and time (inner join)."""
    return chain.txs.join(block_keys(chain), "block_id")


def placed_outputs(chain: Chain) -> DataFrame:
    """Outputs with their transaction's block height and time (inner joins)."""
    tx = chain.txs.select(F.col("id").alias("transaction_id"), "block_id")
    return chain.tx_outputs.join(tx, "transaction_id").join(block_keys(chain), "block_id")


# ---------------------------------------------------------------- fees

def _fee_groups(chain: Chain) -> DataFrame:
    return (placed_transactions(chain).groupBy("height", "timestamp")
            .agg(F.count(F.lit(1)).alias("tx_count"), _dsum("fee").alias("fee_sum"),
                 F.count("fee").alias("fee_n")))


def global_avg_fee(chain: Chain) -> DataFrame:
    """Mean of non-NULL fee over every transaction, stored block or not."""
    return chain.txs.agg(_mean(_dsum("fee"), F.count("fee")).alias("avg_fee"))


GLOBAL_AVG_FEE_SQL = """
SELECT CASE WHEN count(fee) > 0 THEN sum(fee)::DOUBLE / count(fee) END AS avg_fee FROM txs
"""


def block_fee_stats(chain: Chain, min_tx: int = MIN_TX) -> DataFrame:
    """Per (height, timestamp): transaction count and mean fee, for busy blocks."""
    return (_fee_groups(chain).where(F.col("tx_count") > min_tx)
            .select("height", "timestamp", "tx_count",
                    _mean(F.col("fee_sum"), F.col("fee_n")).alias("avg_fee")))


BLOCK_FEE_STATS_SQL = """
SELECT b.height, b.timestamp, count(*) AS tx_count,
       CASE WHEN count(t.fee) > 0 THEN sum(t.fee)::DOUBLE / count(t.fee) END AS avg_fee
FROM txs t JOIN blocks b ON t.block_id = b.id
GROUP BY b.height, b.timestamp
HAVING count(*) > 1000
"""


def _high_fee(chain: Chain, min_tx: int) -> DataFrame:
    bar = global_avg_fee(chain).scalar()
    return (_fee_groups(chain).where(F.col("tx_count") > min_tx)
            .withColumn("avg_fee", _mean(F.col("fee_sum"), F.col("fee_n")))
            .where(F.col("avg_fee") > bar)
            .withColumn("excess_fee", F.col("avg_fee") - bar))


def _fee_report_columns():
    return [F.col("height"), block_time("timestamp").alias("block_time"), F.col("tx_count"),
            (half_up_ratio("fee_sum", "fee_n") / F.lit(1e8)).alias("avg_fee_per_block")]


def high_fee_blocks(chain: Chain, min_tx: int = MIN_TX, k: int = TOP_K) -> DataFrame:
    """The k most recent busy blocks whose mean fee beats the global mean fee."""
    return (_high_fee(chain, min_tx).orderBy(F.desc("height"), F.asc("timestamp")).limit(k)
            .select(*_fee_report_columns()))


def high_fee_blocks_all(chain: Chain, min_tx: int = MIN_TX) -> DataFrame:
    """Every busy block whose mean fee beats the global mean, with the excess."""
    return _high_fee(chain, min_tx).select(*_fee_report_columns(), "excess_fee")


_HIGH_FEE_CTE = """
WITH g AS (SELECT sum(fee)::DOUBLE / count(fee) AS bar FROM txs),
s AS (
  SELECT b.height, b.timestamp, count(*) AS tx_count, sum(t.fee) AS fee_sum, count(t.fee) AS fee_n,
         CASE WHEN count(t.fee) > 0 THEN sum(t.fee)::DOUBLE / count(t.fee) END AS avg_fee
  FROM txs t JOIN blocks b ON t.block_id = b.id GROUP BY b.height, b.timestamp HAVING count(*) > 1000)
"""

HIGH_FEE_BLOCKS_SQL = _HIGH_FEE_CTE + """
SELECT height, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS block_time,
       tx_count, ((2 * fee_sum + fee_n) // (2 * fee_n))::DOUBLE / 1e8 AS avg_fee_per_block
FROM s, g WHERE avg_fee > bar ORDER BY height DESC, timestamp LIMIT 3
"""

HIGH_FEE_BLOCKS_ALL_SQL = _HIGH_FEE_CTE + """
SELECT height, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS block_time,
       tx_count, ((2 * fee_sum + fee_n) // (2 * fee_n))::DOUBLE / 1e8 AS avg_fee_per_block,
       avg_fee - bar AS excess_fee
FROM s, g WHERE avg_fee > bar
"""


# ---------------------------------------------------------------- value

def _io_counts(chain: Chain) -> DataFrame:
    ins = (chain.tx_inputs.groupBy(F.col("transaction_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("input_count")))
    outs = (chain.tx_outputs.groupBy(F.col("transaction_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("output_count"), _dsum("value").alias("output_sum")))
    return (placed_transactions(chain).select("id", "txid", "height", "timestamp")
            .join(ins, "id").join(outs, "id")
            .withColumn("fanout_total",
                        (F.col("output_sum") * F.col("input_count").cast(DEC)).cast(DEC)))


def transaction_io_counts(chain: Chain) -> DataFrame:
    """Per placed transaction with inputs and outputs: counts, true and fanned-out totals.

    The fanned-out total is what joining inputs with outputs before summing
    gives: each output counted once per input. Each side is counted on its own
    and joined by transaction, so the work is linear in inputs plus outputs.
    """
    return _io_counts(chain).select("txid", "height", "timestamp", "input_count", "output_count",
                                    "output_sum", "fanout_total")


_IO_CTE = """
WITH i AS (SELECT transaction_id, count(*) AS input_count FROM tx_inputs GROUP BY 1),
o AS (SELECT transaction_id, count(*) AS output_count, sum(value)::DECIMAL(38,0) AS output_sum
      FROM tx_outputs GROUP BY 1),
io AS (
  SELECT t.txid, b.height, b.timestamp, i.input_count, o.output_count, o.output_sum,
         (o.output_sum * i.input_count)::DECIMAL(38,0) AS fanout_total
  FROM txs t JOIN blocks b ON t.block_id = b.id
  JOIN i ON i.transaction_id = t.id JOIN o ON o.transaction_id = t.id)
"""

TRANSACTION_IO_COUNTS_SQL = _IO_CTE + "SELECT * FROM io"


def _high_value(chain: Chain, min_inputs: int, min_outputs: int, min_total: int,
                fanout: bool) -> DataFrame:
    total = F.col("fanout_total") if fanout else F.col("output_sum")
    return (_io_counts(chain).withColumn("total", total.cast(DEC))
            .where((F.col("input_count") >= min_inputs) & (F.col("output_count") >= min_outputs)
                   & (F.col("total") > F.lit(min_total).cast(DEC))))


def high_value_filter(chain: Chain, min_inputs: int = MIN_INPUTS, min_outputs: int = MIN_OUTPUTS,
                      min_total: int = MIN_TOTAL, fanout: bool = True) -> DataFrame:
    """Transactions with enough inputs and outputs and a total above the bar."""
    return _high_value(chain, min_inputs, min_outputs, min_total, fanout).select(
        "txid", "height", "input_count", "output_count", "total")


_HV_CTE = _IO_CTE + """,
hv AS (SELECT *, {total} AS total FROM io
       WHERE input_count >= 3 AND output_count >= 3 AND {total} > 10000000000)
"""

HIGH_VALUE_FILTER_SQL = _HV_CTE.format(total="fanout_total") + """
SELECT txid, height, input_count, output_count, total FROM hv
"""


def value_percent_rank(chain: Chain, fanout: bool = True) -> DataFrame:
    """Percent rank of each high-value total among all high-value totals."""
    hv = _high_value(chain, MIN_INPUTS, MIN_OUTPUTS, MIN_TOTAL, fanout).select("txid", "total")
    return percent_rank(hv, "total").select("txid", "total", "percent_rank")


_RANKED_CTE = """,
ranked AS (
  SELECT hv.*, CASE WHEN (SELECT count(*) FROM hv) > 1
      THEN (SELECT count(*) FROM hv h2 WHERE h2.total < hv.total)::DOUBLE / ((SELECT count(*) FROM hv) - 1)
      ELSE 0.0 END AS percent_rank
  FROM hv)
"""

VALUE_PERCENT_RANK_SQL = _HV_CTE.format(total="fanout_total") + _RANKED_CTE + """
SELECT txid, total, percent_rank FROM ranked
"""


def _top_decile(chain: Chain, min_inputs, min_outputs, min_total, percentile, fanout) -> DataFrame:
    hv = _high_value(chain, min_inputs, min_outputs, min_total, fanout)
    return percent_rank(hv, "total").where(F.col("percent_rank") >= percentile)


def high_value_transactions(chain: Chain, min_inputs: int = MIN_INPUTS,
                            min_outputs: int = MIN_OUTPUTS, min_total: int = MIN_TOTAL,
                            percentile: float = PERCENTILE, k: int = TOP_K,
                            fanout: bool = True) -> DataFrame:
    """The k largest totals in the top decile of high-value transactions.

    ``fanout=True`` ranks the fanned-out total (output sum times input
    count); ``fanout=False`` ranks the true output sum.

    Percent rank grows with the total, so the k largest of the top decile are
    the k largest overall that reach the percentile. The k candidates come
    from a per-task top-k; their ranks from one aggregate with a conditional
    count per candidate. No sort or window over all survivors is needed.
    """
    hv = _high_value(chain, min_inputs, min_outputs, min_total, fanout).select(
        "txid", "total", "height", "timestamp")
    top = hv.orderBy(F.desc("total"), F.asc("txid")).limit(k).collect()
    out_schema = "txid string, total decimal(38,0), height bigint, timestamp bigint"
    kept = []
    if top:
        bars = sorted({r["total"] for r in top})
        counts = hv.agg(F.count(F.lit(1)).alias("n"),
                        *[F.count(F.when(F.col("total") < F.lit(b).cast(DEC), 1)).alias(f"s{i}")
                          for i, b in enumerate(bars)]).first()
        n = counts["n"]
        rank = {b: (counts[f"s{i}"] / (n - 1) if n > 1 else 0.0) for i, b in enumerate(bars)}
        kept = [(r["txid"], r["total"], r["height"], r["timestamp"]) for r in top if rank[r["total"]] >= percentile]
    spark = chain.txs.sparkSession
    return (spark.createDataFrame(kept, out_schema).orderBy(F.desc("total"), F.asc("txid"))
            .select("txid", satoshis_to_coins("total").alias("total_output_btc"), "height",
                    block_time("timestamp").alias("block_time")))


def high_value_transactions_all(chain: Chain, fanout: bool = True) -> DataFrame:
    """Every top-decile high-value transaction with its position by total."""
    kept = _top_decile(chain, MIN_INPUTS, MIN_OUTPUTS, MIN_TOTAL, PERCENTILE, fanout)
    positioned = rows_before(kept, [-F.col("total"), F.col("txid")], out="_ahead")
    return positioned.select(
        "txid", satoshis_to_coins("total").alias("total_output_btc"), "percent_rank", "height",
        block_time("timestamp").alias("block_time"), (F.col("_ahead") + 1).alias("position"))


_Q2_TAIL = """
SELECT txid, total::DOUBLE / 1e8 AS total_output_btc, height,
       strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS block_time
FROM ranked WHERE percent_rank >= 0.9 ORDER BY total DESC, txid LIMIT 3
"""

HIGH_VALUE_TRANSACTIONS_SQL = _HV_CTE.format(total="fanout_total") + _RANKED_CTE + _Q2_TAIL
HIGH_VALUE_TRANSACTIONS_EXACT_SQL = _HV_CTE.format(total="output_sum") + _RANKED_CTE + _Q2_TAIL

HIGH_VALUE_TRANSACTIONS_ALL_SQL = _HV_CTE.format(total="fanout_total") + _RANKED_CTE + """
SELECT txid, total::DOUBLE / 1e8 AS total_output_btc, percent_rank, height,
       strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS block_time,
       row_number() OVER (ORDER BY total DESC, txid) AS position
FROM ranked WHERE percent_rank >= 0.9
"""


# ---------------------------------------------------------------- volume and addresses

def _block_volume_groups(chain: Chain) -> DataFrame:
    """Per (height, timestamp): output volume and addressed outputs.

    Outputs are summed per transaction before the join, so the join sees one
    row per transaction instead of one per output.
    """
    per_tx = (chain.tx_outputs.groupBy(F.col("transaction_id").alias("id"))
              .agg(_dsum("value").alias("v"), F.count("address").alias("na")))
    return (chain.txs.select("id", "block_id").join(per_tx, "id").join(block_keys(chain), "block_id")
            .groupBy("height", "timestamp")
            .agg(F.sum("v").cast(DEC).alias("volume"), F.sum("na").alias("addressed")))


def block_volumes(chain: Chain, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Per (height, timestamp): sum of all output values, for busy blocks."""
    return (_block_volume_groups(chain).where(F.col("volume") > F.lit(min_volume).cast(DEC))
            .select("height", "timestamp", "volume"))


BLOCK_VOLUMES_SQL = """
SELECT b.height, b.timestamp, sum(o.value)::DECIMAL(38,0) AS volume
FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id JOIN blocks b ON t.block_id = b.id
GROUP BY b.height, b.timestamp HAVING sum(o.value) > 100000000000
"""


def block_address_counts(chain: Chain, heights: DataFrame | None = None) -> DataFrame:
    """Outputs and value per (height, address); NULL addresses form one group per height."""
    blocks = block_keys(chain)
    if heights is not None:
        blocks = blocks.join(heights, "height", "left_semi")
    tx = chain.txs.select(F.col("id").alias("transaction_id"), "block_id")
    return (chain.tx_outputs.select("transaction_id", "address", "value")
            .join(tx.join(blocks.select("block_id", "height"), "block_id"), "transaction_id")
            .groupBy("height", "address")
            .agg(F.count(F.lit(1)).alias("outputs"), _dsum("value").alias("value")))


BLOCK_ADDRESS_COUNTS_SQL = """
SELECT b.height, o.address, count(*) AS outputs, sum(o.value)::DECIMAL(38,0) AS value
FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id JOIN blocks b ON t.block_id = b.id
GROUP BY b.height, o.address
"""


def _address_groups(chain: Chain, heights: DataFrame | None = None) -> DataFrame:
    """Per height, over non-NULL addresses: distinct addresses, addressed outputs and
    value, and outputs whose address repeats at that height."""
    return (block_address_counts(chain, heights).where(F.col("address").isNotNull())
            .groupBy("height")
            .agg(F.count(F.lit(1)).alias("unique_addresses"),
                 F.sum("outputs").alias("addr_outputs"),
                 F.sum("value").cast(DEC).alias("addr_value"),
                 F.sum(F.when(F.col("outputs") > 1, F.col("outputs")).otherwise(0)).alias("repeated")))


def block_address_stats(chain: Chain) -> DataFrame:
    """Per height: distinct paid addresses, mean addressed value, share of repeats."""
    return _address_groups(chain).select(
        "height", "unique_addresses",
        _mean(F.col("addr_value"), F.col("addr_outputs")).alias("avg_value"),
        (F.lit(100.0) * F.col("repeated") / F.col("addr_outputs")).alias("percent_repeated"))


_ADDR_CTE = """
WITH c AS (
  SELECT b.height, o.address, count(*) AS n, sum(o.value) AS v
  FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id JOIN blocks b ON t.block_id = b.id
  WHERE o.address IS NOT NULL GROUP BY b.height, o.address),
a AS (
  SELECT height, count(*) AS unique_addresses, sum(n) AS addr_outputs, sum(v) AS addr_value,
         sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS repeated
  FROM c GROUP BY height)
"""

BLOCK_ADDRESS_STATS_SQL = _ADDR_CTE + """
SELECT height, unique_addresses, addr_value::DOUBLE / addr_outputs AS avg_value,
       100.0::DOUBLE * repeated / addr_outputs AS percent_repeated
FROM a
"""


def _activity_columns():
    return [
        F.col("height"), block_time("timestamp").alias("block_time"),
        satoshis_to_coins("volume").alias("total_volume_btc"), F.col("unique_addresses"),
        (half_up_ratio("addr_value", "addr_outputs") / F.lit(1e8)).alias("avg_output_per_address_btc"),
        (half_up_ratio("repeated", "addr_outputs", 10000) / F.lit(100.0)).alias("percent_repeated_addresses"),
    ]


def block_address_activity(chain: Chain, min_volume: int = MIN_VOLUME, k: int = TOP_K) -> DataFrame:
    """The k most recent blocks moving more than ``min_volume``, with address statistics.

    Volumes come from per-transaction sums. Only the k chosen heights are then
    grouped by address, so the (height, address) aggregate never runs over the
    whole chain.
    """
    groups = _block_volume_groups(chain)
    addressed = groups.groupBy("height").agg(F.sum("addressed").alias("height_addressed"))
    chosen = (groups.where(F.col("volume") > F.lit(min_volume).cast(DEC))
              .join(addressed.where(F.col("height_addressed") > 0), "height", "left_semi")
              .orderBy(F.desc("height"), F.asc("timestamp")).limit(k))
    stats = _address_groups(chain, chosen.select("height").distinct())
    return (chosen.join(stats, "height").orderBy(F.desc("height"), F.asc("timestamp"))
            .select(*_activity_columns()))


def address_activity_all_blocks(chain: Chain) -> DataFrame:
    """Volume and address statistics for every block with an addressed output."""
    groups = _block_volume_groups(chain)
    return groups.join(_address_groups(chain), "height").select(*_activity_columns())


_ACTIVITY_SQL = _ADDR_CTE + """,
vol AS (
  SELECT b.height, b.timestamp, sum(o.value) AS volume
  FROM tx_outputs o JOIN txs t ON o.transaction_id = t.id JOIN blocks b ON t.block_id = b.id
  GROUP BY b.height, b.timestamp)
SELECT vol.height, strftime(make_timestamp(vol.timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS block_time,
       vol.volume::DOUBLE / 1e8 AS total_volume_btc, a.unique_addresses,
       ((2 * a.addr_value + a.addr_outputs) // (2 * a.addr_outputs))::DOUBLE / 1e8 AS avg_output_per_address_btc,
       ((20000 * a.repeated + a.addr_outputs) // (2 * a.addr_outputs))::DOUBLE / 100.0 AS percent_repeated_addresses
FROM vol JOIN a ON vol.height = a.height
"""

ADDRESS_ACTIVITY_ALL_BLOCKS_SQL = _ACTIVITY_SQL

BLOCK_ADDRESS_ACTIVITY_SQL = _ACTIVITY_SQL + """
WHERE vol.volume > 100000000000 ORDER BY vol.height DESC, vol.timestamp LIMIT 3
"""
