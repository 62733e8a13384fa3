"""ledgerlens: UTXO-chain analytics on Spark.

Loads node answers into four chain tables (blocks, txs, tx_inputs,
tx_outputs), checks and de-duplicates them, and runs fee, value, address
and spend analytics over them with DataFrames and Spark SQL.
"""

from ledgerlens.chain import Chain, read_chain

__all__ = ["Chain", "read_chain"]
