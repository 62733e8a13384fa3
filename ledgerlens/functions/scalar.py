"""Scalar column expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SATOSHIS_PER_COIN = 100_000_000
BLOCK_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def block_time(unix_seconds) -> Column:
    """Unix seconds as 'YYYY-MM-DD HH:MM:SS' text (UTC sessions, see ``use_utc``)."""
    return F.from_unixtime(F.col(unix_seconds) if isinstance(unix_seconds, str) else unix_seconds,
                           BLOCK_TIME_FORMAT)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def satoshis_to_coins(sats) -> Column:
    """An integer amount in satoshis as coins (a double)."""
    return _c(sats).cast("double") / F.lit(float(SATOSHIS_PER_COIN))


def coins_to_satoshis(coins) -> Column:
    """A decimal coin amount as exact integer satoshis (no double on the way)."""
    return (_c(coins).cast("decimal(24,8)") * F.lit(SATOSHIS_PER_COIN)).cast("long")


def half_up_ratio(numerator, denominator, scale: int = 1) -> Column:
    """round(scale * numerator / denominator) half up, for non-negative integers.

    Exact integer arithmetic, floor((2 * scale * a + b) / (2 * b)), so the result
    does not depend on how an engine rounds doubles. NULL when the denominator
    is 0 or NULL.
    """
    a = _c(numerator).cast("decimal(38,0)")
    b = _c(denominator).cast("decimal(38,0)")
    num = a * F.lit(2 * scale).cast("decimal(38,0)") + b
    den = b * F.lit(2).cast("decimal(38,0)")
    return F.when(b > 0, ((num - F.pmod(num, den)) / den).cast("long"))


def first_address(script_pubkey_json, legacy: bool = False) -> Column:
    """The paid address of an output script given as JSON text.

    The first element of ``addresses`` when that list is non-empty, else
    ``address`` (unless ``legacy``), else NULL.
    """
    listed = F.get_json_object(_c(script_pubkey_json), "$.addresses[0]")
    if legacy:
        return listed
    return F.coalesce(listed, F.get_json_object(_c(script_pubkey_json), "$.address"))


def vsize(weight) -> Column:
    """Virtual size in vbytes: ceil(weight / 4)."""
    return F.ceil(_c(weight) / F.lit(4))


def fee_rate(fee, weight) -> Column:
    """Fee per virtual byte, for a positive fee and weight; NULL otherwise."""
    return F.when((_c(fee) > 0) & (_c(weight) > 0), _c(fee) / vsize(weight))


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``datetime(x, 'unixepoch')`` available to SQL statements."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION datetime(x BIGINT, modifier STRING) "
        f"RETURNS STRING RETURN from_unixtime(x, '{BLOCK_TIME_FORMAT}')"
    )
