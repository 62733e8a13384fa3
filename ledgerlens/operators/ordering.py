"""Global order statistics without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
Here Spark deals the rows to tasks by ranges of the order; a window runs
inside each range, and each range's offset comes from the totals of the ranges
before it, a table with one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import written


def rows_before(df: DataFrame, order: list[Column], weight: Column | None = None,
                out: str = "rows_before", ranges: int | None = None) -> DataFrame:
    """Add ``out`` = total weight (default: 1 per row) of rows strictly earlier in ``order``.

    ``order`` holds ascending, non-NULL expressions; negate a number for a
    descending key. Give a unique order, or group equal keys first and pass
    their count as ``weight``. ``ranges`` sets the number of ranges, by
    default Spark's shuffle partitions. The rows are written once to the
    shared checkpoint folder, so that both reads see the same ranges.
    """
    w = weight if weight is not None else F.lit(1)
    staged = df.withColumn("_w", w.cast("long")).withColumn("_k", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]))
    dealt = staged.repartitionByRange(ranges, "_k") if ranges else staged.repartitionByRange("_k")
    staged = written(dealt.withColumn("_range", F.spark_partition_id()), "ranges")
    offsets = (staged.groupBy("_range").agg(F.sum("_w").alias("_rw"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_rw").over(Window.orderBy("_range")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_range", "_offset"))
    inner = Window.partitionBy("_range").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    return (staged.withColumn("_inner", F.coalesce(F.sum("_w").over(inner), F.lit(0)))
            .join(F.broadcast(offsets), "_range")
            .withColumn(out, (F.col("_offset") + F.col("_inner")).cast("long"))
            .drop("_w", "_k", "_range", "_offset", "_inner"))


def percent_rank(df: DataFrame, value: str, out: str = "percent_rank", ranges: int | None = None) -> DataFrame:
    """SQL ``percent_rank() over (order by value)`` over the whole DataFrame.

    (rows with a strictly smaller value) / (rows - 1), 0 for a single row;
    equal values share a rank. Equal values collapse into one row of a
    distinct-value table first, so a value held by many rows costs one row.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = rows_before(counts, [F.col(value)], weight=F.col("_cnt"), out="_smaller", ranges=ranges)
    n = ranked.agg(F.sum("_cnt")).scalar()
    ranked = ranked.select(
        value, F.when(n > 1, F.col("_smaller") / (n - 1)).otherwise(F.lit(0.0)).alias(out))
    return df.join(ranked, value)
