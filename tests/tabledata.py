"""The test tables: where they lie, DuckDB views of them, and rows in comparable form."""

import datetime
import os

import duckdb

CHAIN = ["blocks", "txs", "tx_inputs", "tx_outputs"]
SOURCES = CHAIN + ["node_responses", "node_polls", "node_calls", "block_archive", "questions", "model_replies"]


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in SOURCES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(rows):
    """Rows as sorted tuples, numbers compared by value."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                vals.append(round(v, 9))
            elif isinstance(v, datetime.datetime) and v.tzinfo is not None:
                vals.append(v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
            elif hasattr(v, "as_tuple"):
                vals.append(int(v) if v == int(v) else float(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
