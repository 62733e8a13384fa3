"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Render block times as UTC text; every job calls this first."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables, which every executor can reach.

    It is ``spark.checkpoint.dir``, or a folder below ``spark.sql.warehouse.dir``
    where that is unset.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """The same rows, read back from a Parquet table in a fresh shared folder.

    ``options`` are those of Spark's Parquet writer.
    Cuts the lineage, so later reads neither compute the rows again nor
    depend on any one executor.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
