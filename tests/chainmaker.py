"""Builds made-up node answers for tests: small blocks with chosen defects."""

import datetime
import json

from ledgerlens.schema import NODE_POLLS, NODE_RESPONSES

T0 = datetime.datetime(2024, 1, 1)


def block(height, txs=2, prev=None, drop_value_at=None, txid_prefix="tx", fee=True, hash_suffix=""):
    """A block document with ``txs`` transactions (the first a coinbase)."""
    txlist = []
    for i in range(txs):
        vin = ([{"coinbase": "00", "sequence": 4294967295}] if i == 0 else
               [{"txid": f"{txid_prefix}{height - 1}-{j}", "vout": j, "scriptSig": {"asm": "", "hex": "00"},
                 "sequence": 4294967293} for j in range(3)])
        vout = [{"value": 60.5, "n": k, "scriptPubKey": {"address": f"addr{(height + k) % 3}", "type": "x"}}
                for k in range(3)]
        if drop_value_at == i:
            del vout[1]["value"]
        tx = {"txid": f"{txid_prefix}{height}-{i}", "version": 2, "size": 200, "weight": 800,
              "vin": vin, "vout": vout}
        if fee and i > 0:
            tx["fee"] = 0.00001
        txlist.append(tx)
    return {"hash": f"h{height}{hash_suffix}", "height": height, "version": 1, "time": 1700000000 + 600 * height,
            "size": 1000, "weight": 4000, "merkleroot": f"m{height}", "nonce": 4294967295, "bits": "1d00ffff",
            "difficulty": 1.0, "previousblockhash": prev if prev else f"h{height - 1}", "tx": txlist}


def answer(height, result=None, error=None, minutes=0, status=200, body=None):
    text = body if body is not None else json.dumps({"result": result, "error": error, "id": "t"})
    return (height, "getblock", T0 + datetime.timedelta(minutes=minutes), status, text)


def responses(spark, rows):
    return spark.createDataFrame(rows, NODE_RESPONSES)


def polls(spark, tip, prune=None):
    info = {"pruned": prune is not None, "pruneheight": prune} if prune is not None else {"pruned": False}
    return spark.createDataFrame([
        (1, T0, "getblockcount", json.dumps({"result": tip, "error": None})),
        (2, T0, "getblockchaininfo", json.dumps({"result": info, "error": None})),
    ], NODE_POLLS)
