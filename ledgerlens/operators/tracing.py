"""Where money went: the part of every unspent coin that passed through given addresses.

A transaction mixes what it spends, so each of its outputs carries the same
share: the average over the spent outputs, weighted by value. Written as one
equation for each transaction, ``share = constant + sum of weight * share of an
earlier transaction``, the equations are solved by putting earlier ones into
later ones. Transactions funded by at most one other are put in first: that
halves a long line of payments in every pass and never adds a term.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.chain import Chain
from ledgerlens.operators.spends import COINBASE_TXID, output_index, unspent_outputs
from ledgerlens.session import fresh_folder, written

#: Once spends form a circle, passes go on until no share gains more than this.
PRECISION = 1e-15


def busiest_address(chain: Chain) -> list[str]:
    """The address that most outputs pay, the smallest on a tie; empty where no output has an address."""
    counts = chain.tx_outputs.where(F.col("address").isNotNull()).groupBy("address").count()
    return [r["address"] for r in counts.orderBy(F.desc("count"), "address").limit(1).collect()]


def _with_short_ids(chain: Chain) -> Chain:
    """The same chain with each txid as its MD5 digest in 24 letters, so that joins on txids move fewer bytes."""
    short = lambda txid: F.when(F.col(txid) == COINBASE_TXID, COINBASE_TXID).otherwise(F.base64(F.unhex(F.md5(txid))))
    return replace(chain, txs=chain.txs.withColumn("txid", short("txid")), tx_inputs=chain.tx_inputs.withColumn("previous_txid", short("previous_txid")))


def _equations(chain: Chain, sources: list[str]) -> DataFrame:
    """(tx, parent, weight): one row for each funding transaction, and one with a NULL parent for what sources paid."""
    inputs = (chain.tx_inputs.where(F.col("previous_txid") != COINBASE_TXID)
              .select(F.col("transaction_id").alias("tx"), "previous_txid", "previous_vout"))
    # Of the addresses, only those of sources matter here.
    chain = replace(chain, tx_outputs=chain.tx_outputs.withColumn("address", F.when(F.col("address").isin(sources), F.col("address"))))
    parent = F.when(~F.coalesce(F.col("spent_address").isin(sources), F.lit(False)), F.col("funding_transaction_id"))
    value = F.sum(F.col("spent_value").cast("decimal(38,0)"))
    spent = written(inputs.join(output_index(chain), ["previous_txid", "previous_vout"])
                    .groupBy("tx", parent.alias("parent")).agg(value.alias("value")), "spent-values")
    total = spent.groupBy("tx").agg(F.sum("value").cast("double").alias("total")).where("total > 0")
    return spent.where("value > 0").join(total, "tx").select("tx", "parent", (F.col("value").cast("double") / F.col("total")).alias("weight"))


def _by_transaction(terms: DataFrame) -> DataFrame:
    """One row for each ``tx``: the ``fixed`` part of its share, and its ``links`` (parent, weight) to others."""
    link = F.when(F.col("parent").isNotNull(), F.struct("parent", "weight"))
    return (terms.repartition("tx").groupBy("tx", "parent").agg(F.sum("weight").alias("weight"))
            .groupBy("tx").agg(F.coalesce(F.sum(F.when(F.col("parent").isNull(), F.col("weight"))), F.lit(0.0)).alias("fixed"), F.collect_list(link).alias("links")))


def _put_in(open_: DataFrame, solved: DataFrame, everywhere: bool) -> DataFrame:
    """Replace parents by their own terms: those with at most one parent, or all.

    A parent without terms has share 0, so the terms that name it go.
    """
    known = F.lit(True) if everywhere else F.size("links") <= 1
    theirs = open_.unionByName(solved).select(F.col("tx").alias("parent"), F.col("fixed").alias("_fixed"), F.when(known, F.col("links")).alias("_links"))
    weight = F.col("weight")
    constant = F.struct(F.lit(None).cast("long").alias("parent"), (weight * F.col("_fixed")).alias("weight"))
    moved = F.transform("_links", lambda link: F.struct(link["parent"].alias("parent"), (weight * link["weight"]).alias("weight")))
    terms = F.when(F.col("_links").isNull(), F.array(F.struct("parent", "weight"))).otherwise(F.concat(moved, F.array(constant)))
    put = open_.select("tx", F.inline("links")).join(theirs, "parent").select("tx", F.inline(terms))
    return _by_transaction(put.unionByName(open_.select("tx", F.lit(None).cast("long").alias("parent"), F.col("fixed").alias("weight"))))


def transaction_shares(chain: Chain, sources: list[str]) -> DataFrame:
    """``transaction_id`` and the share of its funds that passed through ``sources``; transactions with none may be left out.

    A solved transaction, one without links, is written once; later passes only look it up.
    """
    rows = written(_by_transaction(_equations(chain, sources)), "shares")
    measure = (F.coalesce(F.sum(F.size("links")), F.lit(0)).alias("open"), F.coalesce(F.sum("fixed"), F.lit(0.0)).alias("known"),
               F.coalesce(F.sum(F.when(F.size("links") == 0, F.col("fixed"))), F.lit(0.0)).alias("solved"))
    folder, before, circular = fresh_folder(rows.sparkSession, "solved-shares"), rows.agg(*measure).first(), False

    def solved() -> DataFrame:
        return rows.sparkSession.read.schema(rows.schema).parquet(folder)

    rows.where(F.size("links") == 0).write.parquet(folder)
    known, settled = before["known"], before["solved"]
    while before["open"]:
        rows = written(_put_in(rows.where(F.size("links") > 0), solved(), circular), "shares")
        now = rows.agg(*measure).first()
        rows.where(F.size("links") == 0).write.mode("append").parquet(folder)
        gain = settled + now["known"] - known
        known, settled = known + gain, settled + now["solved"]
        if circular and gain <= PRECISION * max(known, 1.0):
            break
        # Without a circle, some parent has no parents itself, and its terms went.
        circular = circular or now["open"] >= before["open"]
        before = now
    shares = solved().unionByName(rows.where(F.size("links") > 0))
    return shares.select(F.col("tx").alias("transaction_id"), F.least("fixed", F.lit(1.0)).alias("share"))


def trace_funds(chain: Chain, sources: list[str] | None = None) -> DataFrame:
    """Every unspent output with the share of it, from 0 to 1, that has passed through ``sources``.

    Outputs paid to a source have share 1. Inputs that spend unstored outputs
    are left out; a transaction without others, or whose spent values sum to 0,
    has share 0. Any number of payments may lie in between. ``sources``
    defaults to the address that most outputs pay.
    """
    sources = busiest_address(chain) if sources is None else sources
    chain = _with_short_ids(chain)
    share = F.when(F.coalesce(F.col("address").isin(sources), F.lit(False)), 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return (unspent_outputs(chain).join(transaction_shares(chain, sources), "transaction_id", "left")
            .select("output_id", "address", "value", share.alias("share")))
