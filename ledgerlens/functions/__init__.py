"""Column helpers shared by the jobs."""

from ledgerlens.functions.scalar import (
    SATOSHIS_PER_COIN,
    block_time,
    coins_to_satoshis,
    first_address,
    half_up_ratio,
    register_sql_functions,
    satoshis_to_coins,
    vsize,
    fee_rate,
)

__all__ = [
    "SATOSHIS_PER_COIN", "block_time", "coins_to_satoshis", "first_address", "half_up_ratio",
    "register_sql_functions", "satoshis_to_coins", "vsize", "fee_rate",
]
