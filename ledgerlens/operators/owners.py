"""Who probably owns which address, and what moved between owners.

Coins spent together in one transaction were signed for together, so their
addresses probably belong to one owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.chain import Chain
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.spends import resolve_spends
from ledgerlens.session import written

DEC = "decimal(38,0)"


def spending_addresses(chain: Chain) -> DataFrame:
    """(transaction_id, address) of every address that a transaction spends from, once each."""
    return (resolve_spends(chain).where(F.col("spent_address").isNotNull())
            .select("transaction_id", F.col("spent_address").alias("address")).distinct())


def _owners(chain: Chain, spending: DataFrame) -> DataFrame:
    # Each address is linked to the least one of its transaction: a link for each input at most, never one for each pair.
    least = spending.groupBy("transaction_id").agg(F.min("address").alias("b"), F.max("address").alias("_last")).where("b != _last")
    linked = connected_components(spending.join(least, "transaction_id").select(F.col("address").alias("a"), "b"))
    paid = chain.tx_outputs.where(F.col("address").isNotNull()).select("address").distinct()
    # Roots are linked to nothing smaller, so they are no nodes of the result: like unlinked addresses, they name themselves.
    return (paid.join(linked.withColumnRenamed("node", "address"), "address", "left")
            .select("address", F.coalesce("root", "address").alias("cluster")))


def address_clusters(chain: Chain) -> DataFrame:
    """Every paid address with its cluster, named by the smallest address in it, and the cluster's size."""
    owners = written(_owners(chain, written(spending_addresses(chain), "spending-addresses")), "owners")
    sizes = owners.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return owners.join(sizes, "cluster").select("address", "cluster", "cluster_size")


def owner_payments(chain: Chain) -> DataFrame:
    """Payments between owners, summed over the stored chain.

    The sender of a transaction is the owner of the addresses it spends from,
    NULL where none is known; a receiver is the owner of a paid address. What an
    owner gets back, such as change, is the row where both are equal.
    """
    spending = written(spending_addresses(chain), "spending-addresses")
    owners = written(_owners(chain, spending), "owners")
    one_address = spending.groupBy("transaction_id").agg(F.min("address").alias("address"))  # all of them have one owner
    senders = one_address.join(owners, "address").select("transaction_id", F.col("cluster").alias("sender"))
    paid = (chain.tx_outputs.where(F.col("address").isNotNull())
            .join(chain.txs.select(F.col("id").alias("transaction_id")), "transaction_id", "left_semi")
            .groupBy("transaction_id", "address").agg(F.count("*").alias("n"), F.sum(F.col("value").cast(DEC)).alias("v")))
    # One row for each transaction and receiver before the sums over transactions, so that these need no distinct count.
    per_transaction = (paid.join(owners.withColumnRenamed("cluster", "receiver"), "address")
                       .groupBy("transaction_id", "receiver").agg(F.sum("n").alias("n"), F.sum("v").alias("v")))
    return (per_transaction.join(senders, "transaction_id", "left").groupBy("sender", "receiver")
            .agg(F.count("*").alias("transactions"), F.sum("n").alias("outputs"), F.sum("v").cast(DEC).alias("value")))
