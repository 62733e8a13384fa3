"""The four chain tables as one value, and how to read them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import CHAIN_TABLES, SOURCE_TABLES


@dataclass(frozen=True)
class Chain:
    """Stored blocks, transactions, inputs and outputs."""

    blocks: DataFrame
    txs: DataFrame
    tx_inputs: DataFrame
    tx_outputs: DataFrame

    def table(self, name: str) -> DataFrame:
        if name not in CHAIN_TABLES:
            raise ValueError(f"unknown chain table {name!r}; expected one of {sorted(CHAIN_TABLES)}")
        return getattr(self, name)

    def items(self):
        return [(name, self.table(name)) for name in CHAIN_TABLES]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_chain(spark: SparkSession, folder: str) -> Chain:
    """Read the four chain tables from a folder of Parquet tables."""
    return Chain(*(read_table(spark, folder, name) for name in CHAIN_TABLES))


def empty_chain(spark: SparkSession) -> Chain:
    """Four empty tables with the declared schemas."""
    return Chain(*(spark.createDataFrame([], schema) for schema in CHAIN_TABLES.values()))
