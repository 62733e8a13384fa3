"""Bucketed global order statistics equal a brute-force count, across many buckets."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import percent_rank, rows_before


def _brute_rank(values):
    n = len(values)
    return [0.0 if n == 1 else sum(1 for w in values if w < v) / (n - 1) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=120))
def test_percent_rank_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(values)], "k long, v decimal(38,0)")
    got = {r["k"]: r["percent_rank"] for r in percent_rank(df, "v", ranges=7).collect()}
    want = dict(enumerate(_brute_rank(values)))
    assert got == want


def test_rows_before_descending_with_ties_broken(spark):
    # made-up totals: many equal values force ties that only the txid breaks
    rows = [(f"t{i:03d}", Decimal(i % 5)) for i in range(60)]
    df = spark.createDataFrame(rows, "txid string, total decimal(38,0)")
    got = {r["txid"]: r["ahead"] for r in
           rows_before(df, [-F.col("total"), F.col("txid")], out="ahead", ranges=9).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {txid: i for i, (txid, _) in enumerate(ordered)}


def test_single_row_ranks_zero(spark):
    df = spark.createDataFrame([(1, Decimal(5))], "k long, v decimal(38,0)")
    assert percent_rank(df, "v").first()["percent_rank"] == 0.0
