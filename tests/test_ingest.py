"""Decoding, validation, de-duplication and flattening on made-up node answers."""

import json

from pyspark.sql import functions as F

from ledgerlens.operators import ingest as I
from ledgerlens.sources import node as N
from chainmaker import answer, block, polls, responses


def test_decode_classifies_without_trusting_http_status(spark):
    rows = [
        answer(1, block(1), status=500),
        answer(2, error={"code": -1, "message": "Block not available (pruned data)"}, status=200),
        answer(3, error={"code": -28, "message": "Loading block index..."}),
        answer(4, body="Internal Server Error"),
        answer(5, body='{"result":{"hash":"h5","tx":[{"txid'),  # cut off mid-transfer
        answer(6, body=""),
        answer(7, result=None),
    ]
    got = {r["height"]: (r["status"], r["error_message"]) for r in
           N.rpc_response_decode(responses(spark, rows)).collect()}
    assert got[1] == ("ok", None)
    assert got[2] == ("pruned", "Block not available (pruned data)")
    assert got[3] == ("error", "Loading block index...")
    assert all(got[h][0] == "error" for h in (4, 5, 6, 7))


def test_polls_give_latest_tip_and_prune(spark):
    got = N.node_tip_and_prune(polls(spark, 10, prune=7)).first()
    assert (got["tip"], got["prune_height"]) == (10, 7)
    got = N.node_tip_and_prune(polls(spark, 10)).first()
    assert (got["tip"], got["prune_height"]) == (10, 0)


def test_validate_names_the_missing_field(spark):
    rows = [answer(1, block(1)), answer(2, block(2, drop_value_at=1)), answer(2, block(2, drop_value_at=1))]
    got = {r["height"]: (r["valid"], r["reason"]) for r in
           I.validate_blocks(N.block_json_parse(responses(spark, rows))).collect()}
    assert got[1] == (True, None)
    assert got[2][0] is False and "value" in got[2][1]


def test_flatten_defaults_and_exact_values(spark):
    doc = block(1)
    doc["tx"][1].pop("fee")            # an old node sent no fee
    doc["tx"][0]["vout"][0]["value"] = 0.29
    doc["tx"][0]["vout"][1]["scriptPubKey"] = {"addresses": ["A", "B"], "reqSigs": 1, "extra": [1]}
    parsed = N.block_json_parse(responses(spark, [answer(1, doc)]))
    blocks = I.valid_blocks(parsed)
    txs = {r["tx_index"]: r["fee"] for r in I.flatten_transactions(blocks).collect()}
    assert txs == {0: 0, 1: 0}
    ins = I.flatten_inputs(blocks).where("tx_index = 0").first()
    assert (ins["previous_txid"], ins["previous_vout"], ins["sequence"], ins["script_sig"]) == \
        ("", 0, 4294967295, "{}")
    outs = {r["position"]: r for r in I.flatten_outputs(blocks).where("tx_index = 0").collect()}
    assert outs[0]["value"] == 29000000
    assert outs[1]["address"] == "A"
    assert json.loads(outs[1]["script_pubkey"]) == {"addresses": ["A", "B"], "reqSigs": 1, "extra": [1]}
    head = I.flatten_blocks(blocks).first()
    assert head["nonce"] == 4294967295 and head["next_hash"] is None


def test_dedup_blocks_labels(spark):
    stored = spark.createDataFrame([(5, "h5"), (6, "h6")], "height long, hash string")
    rows = [answer(5, block(5)), answer(6, block(6, hash_suffix="x")), answer(7, block(7)),
            answer(8, block(8)), answer(8, block(8, hash_suffix="y"))]
    got = {(r["height"], r["hash"]): r["label"] for r in
           I.dedup_blocks(N.block_json_parse(responses(spark, rows)), stored).collect()}
    assert got == {(5, "h5"): "replayed", (6, "h6x"): "conflicting", (7, "h7"): "new",
                   (8, "h8"): "conflicting", (8, "h8y"): "conflicting"}


def test_dedup_transactions_keeps_first_occurrence(spark):
    b5, b9 = block(5), block(9)
    b9["tx"][1]["txid"] = b5["tx"][1]["txid"]     # the same txid again at a later height
    parsed = N.block_json_parse(responses(spark, [answer(9, b9), answer(5, b5)]))
    stored = spark.createDataFrame([("tx9-0",)], "txid string")
    got = {(r["height"], r["tx_index"]): r["kept"] for r in
           I.dedup_transactions(I.valid_blocks(parsed), stored).collect()}
    assert got == {(5, 0): True, (5, 1): True, (9, 0): False, (9, 1): False}
    assert F  # module used
