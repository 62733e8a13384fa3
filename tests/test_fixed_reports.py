"""Boundary cases of the fixed reports on small made-up chains."""

import pytest

from ledgerlens.chain import Chain
from ledgerlens.operators import analytics as A
from ledgerlens.schema import BLOCKS, TX_INPUTS, TX_OUTPUTS, TXS


def _chain(spark, sums, fees=None):
    """One block; transaction i has three inputs and three outputs summing to sums[i]."""
    blocks = [(1, "h1", 7, 1, 1700000000, 100, 400, "m", 1, "b", 1.0, None, None, None)]
    txs, ins, outs = [], [], []
    for i, total in enumerate(sums):
        tid = i + 1
        txs.append((tid, f"tx{tid:04d}", 1, 1, 200, 800, (fees or {}).get(i, 10), None))
        for j in range(3):
            ins.append((len(ins) + 1, tid, f"p{tid}", j, 0, "{}", None))
            outs.append((len(outs) + 1, tid, j, total // 3 if j < 2 else total - 2 * (total // 3), "{}",
                         f"a{j}", None))
    return Chain(spark.createDataFrame(blocks, BLOCKS), spark.createDataFrame(txs, TXS),
                 spark.createDataFrame(ins, TX_INPUTS), spark.createDataFrame(outs, TX_OUTPUTS))


@pytest.mark.parametrize("survivors,expected", [(1, 0), (10, 1), (11, 2), (21, 3)])
def test_top_decile_row_counts(spark, survivors, expected):
    # distinct output sums above the 100-coin bar
    chain = _chain(spark, [2 * 10 ** 10 + i for i in range(survivors)])
    assert A.high_value_transactions(chain, fanout=False).count() == expected
    full = A.high_value_transactions_all(chain, fanout=False).collect()
    assert len([r for r in full if r["position"] <= 3]) == expected


def test_tied_top_two_of_ten_give_no_rows(spark):
    sums = [2 * 10 ** 10 + i for i in range(9)]
    sums.append(sums[-1])
    assert A.high_value_transactions(_chain(spark, sums), fanout=False).count() == 0
    # with fan-out every total is three times the sum, the ranks are the same
    assert A.high_value_transactions(_chain(spark, sums), fanout=True).count() == 0


def test_total_of_exactly_the_bar_is_excluded(spark):
    chain = _chain(spark, [10 ** 10, 10 ** 10 + 1])
    got = A.high_value_filter(chain, fanout=False).collect()
    assert [int(r["total"]) for r in got] == [10 ** 10 + 1]
