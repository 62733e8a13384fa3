"""Declared schemas of the stored chain tables and of the node's answers.

Amounts are integer satoshis, block times Unix seconds, ids 64-bit.
"""

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


BLOCKS = _struct([
    ("id", L, False), ("hash", S, False), ("height", L, False), ("version", L, False),
    ("timestamp", L, False), ("size", L, False), ("weight", L, False),
    ("merkle_root", S, False), ("nonce", L, False), ("bits", S, False),
    ("difficulty", D, False), ("previous_hash", S, True), ("next_hash", S, True),
    ("created_at", TS, True),
])

TXS = _struct([
    ("id", L, False), ("txid", S, False), ("block_id", L, False), ("version", L, False),
    ("size", L, False), ("weight", L, False), ("fee", L, True), ("created_at", TS, True),
])

TX_INPUTS = _struct([
    ("id", L, False), ("transaction_id", L, False), ("previous_txid", S, False),
    ("previous_vout", L, False), ("sequence", L, False), ("script_sig", S, False),
    ("created_at", TS, True),
])

TX_OUTPUTS = _struct([
    ("id", L, False), ("transaction_id", L, False), ("vout", L, False), ("value", L, False),
    ("script_pubkey", S, False), ("address", S, True), ("created_at", TS, True),
])

# The four chain tables, in load order (parents before children).
CHAIN_TABLES = {
    "blocks": BLOCKS,
    "txs": TXS,
    "tx_inputs": TX_INPUTS,
    "tx_outputs": TX_OUTPUTS,
}

# Names under which SQL statements and generated questions see the chain tables.
SQL_VIEW_NAMES = {
    "blocks": "blocks",
    "txs": "transactions",
    "tx_inputs": "inputs",
    "tx_outputs": "outputs",
}

NODE_RESPONSES = _struct([
    ("height", L, True), ("method", S, True), ("fetched_at", TS, True),
    ("http_status", L, True), ("response", S, True),
])

NODE_POLLS = _struct([
    ("poll_id", L, True), ("polled_at", TS, True), ("method", S, True), ("response", S, True),
])

NODE_CALLS = _struct([
    ("call_id", L, True), ("called_at", TS, True), ("method", S, True), ("params", S, True),
    ("http_status", L, True), ("response", S, True),
])

QUESTIONS = _struct([
    ("question_id", L, True), ("asked_at", TS, True), ("question", S, True),
])

MODEL_REPLIES = _struct([
    ("question_id", L, True), ("replied_at", TS, True), ("completion", S, True),
])

# Blocks exported from a node with full history, each as a getblock result.
BLOCK_ARCHIVE = _struct([
    ("archive_id", L, True), ("document", S, True),
])

SOURCE_TABLES = {
    **CHAIN_TABLES,
    "node_responses": NODE_RESPONSES,
    "node_polls": NODE_POLLS,
    "node_calls": NODE_CALLS,
    "block_archive": BLOCK_ARCHIVE,
    "questions": QUESTIONS,
    "model_replies": MODEL_REPLIES,
}

# A getblock answer body. Amounts parse as decimals so satoshi conversion
# is exact; script objects stay JSON text so every key survives.
_DEC = T.DecimalType(16, 8)
BLOCK_DOCUMENT = _struct([
    ("hash", S, True), ("height", L, True), ("version", L, True), ("time", L, True),
    ("size", L, True), ("weight", L, True), ("merkleroot", S, True), ("nonce", L, True),
    ("bits", S, True), ("difficulty", D, True), ("previousblockhash", S, True),
    ("nextblockhash", S, True),
    ("tx", T.ArrayType(_struct([
        ("txid", S, True), ("version", L, True), ("size", L, True), ("weight", L, True),
        ("fee", _DEC, True),
        ("vin", T.ArrayType(_struct([
            ("txid", S, True), ("vout", L, True), ("sequence", L, True),
            ("scriptSig", S, True), ("coinbase", S, True),
        ])), True),
        ("vout", T.ArrayType(_struct([
            ("n", L, True), ("value", _DEC, True), ("scriptPubKey", S, True),
        ])), True),
    ])), True),
])

# The outer JSON-RPC envelope; result stays text until it is known to be a block.
RPC_ENVELOPE = _struct([
    ("result", S, True),
    ("error", _struct([("code", L, True), ("message", S, True)]), True),
])

SCRIPT_PUBKEY = _struct([
    ("addresses", T.ArrayType(S), True), ("address", S, True), ("type", S, True),
])
