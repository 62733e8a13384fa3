"""The analytics jobs agree with plain SQL run in DuckDB over the same tables."""

import pytest

from ledgerlens.operators import analytics as A
from ledgerlens.plans import jobs as J
from tabledata import data_dir, duck, normalise

PAIRS = [
    (J.latest_high_fee_blocks, A.HIGH_FEE_BLOCKS_SQL),
    (J.all_high_fee_blocks, A.HIGH_FEE_BLOCKS_ALL_SQL),
    (J.largest_high_value_transactions, A.HIGH_VALUE_TRANSACTIONS_SQL),
    (J.largest_high_value_transactions_exact, A.HIGH_VALUE_TRANSACTIONS_EXACT_SQL),
    (J.all_high_value_transactions, A.HIGH_VALUE_TRANSACTIONS_ALL_SQL),
    (J.latest_busy_block_activity, A.BLOCK_ADDRESS_ACTIVITY_SQL),
    (J.all_block_activity, A.ADDRESS_ACTIVITY_ALL_BLOCKS_SQL),
    (J.busy_block_fee_stats, A.BLOCK_FEE_STATS_SQL),
    (J.mean_fee, A.GLOBAL_AVG_FEE_SQL),
    (J.transaction_io, A.TRANSACTION_IO_COUNTS_SQL),
    (J.high_value, A.HIGH_VALUE_FILTER_SQL),
    (J.high_value_rank, A.VALUE_PERCENT_RANK_SQL),
    (J.busy_block_volumes, A.BLOCK_VOLUMES_SQL),
    (J.address_counts_per_block, A.BLOCK_ADDRESS_COUNTS_SQL),
    (J.address_stats_per_block, A.BLOCK_ADDRESS_STATS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    got = job(spark, folder).collect()
    want = duck(folder).sql(sql).fetchall()
    assert normalise(got) == normalise(want)
