"""Scalar helpers: exact coin conversion, address choice, half-up rounding, block time."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import (block_time, coins_to_satoshis, fee_rate, first_address, half_up_ratio,
                                  register_sql_functions)


def test_coins_to_satoshis_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.29"),), (Decimal("1E-8"),), (Decimal("20999999.99999999"),)],
                               "c decimal(16,8)")
    assert [r[0] for r in df.select(coins_to_satoshis("c")).collect()] == [29000000, 1, 2099999999999999]


def test_first_address(spark):
    scripts = ['{"addresses":["A","B"]}', '{"address":"C","desc":"addr(C)"}', '{"addresses":[]}',
               '{"type":"nulldata"}', '{"addresses":["a"],"address":"Z"}']
    df = spark.createDataFrame([(s,) for s in scripts], "s string")
    assert [r[0] for r in df.select(first_address("s")).collect()] == ["A", "C", None, None, "a"]
    assert [r[0] for r in df.select(first_address("s", legacy=True)).collect()] == ["A", None, None, None, "a"]


def test_half_up_ratio(spark):
    df = spark.createDataFrame([(1, 2), (5, 2), (2, 3), (0, 7), (3, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio("a", "b")).collect()]
    assert got == [1, 3, 1, 0, None, 1]
    # 100 * 2 / 3 = 66.666... -> 66.67 at two decimals
    assert df.select(half_up_ratio("a", "b", 10000)).collect()[2][0] == 6667


def test_fee_rate_needs_positive_fee_and_weight(spark):
    df = spark.createDataFrame([(400, 401), (0, 400), (10, 0), (None, 10)], "fee long, weight long")
    assert [r[0] for r in df.select(fee_rate("fee", "weight")).collect()] == [400 / 101, None, None, None]


def test_block_time_and_sql_datetime(spark):
    df = spark.createDataFrame([(1707000799,)], "t long")
    assert df.select(block_time("t")).first()[0] == "2024-02-03 22:53:19"
    register_sql_functions(spark)
    assert spark.sql("SELECT datetime(1707000799, 'unixepoch')").first()[0] == "2024-02-03 22:53:19"
    assert df.select(F.lit(1)).count() == 1
