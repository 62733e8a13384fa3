"""Owners, payments and balances on random small chains, against plain loops."""

import json
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.chain import Chain, read_chain
from ledgerlens.operators import owners as O
from ledgerlens.operators.spends import address_balance_history, unspent_outputs, utxo_set
from ledgerlens.operators.tracing import trace_funds


def made_up_chain(seed):
    """(height, transaction, spent output numbers, [(address, value)]) of an invented chain."""
    r, txs, outputs = random.Random(seed), [], 0
    for t in range(120):
        spends = sorted({r.randrange(outputs) for _ in range(r.choice([0, 1, 1, 2, 3]))}) if outputs else []
        paid = [(r.choice([None, "hot", "hot", *(f"a{i}" for i in range(150))]), r.randrange(1000)) for _ in range(r.randint(1, 4))]
        txs.append((t // 4, t, spends, paid))
        outputs += len(paid)
    txs.append((30, 120, list(range(0, outputs, 3)), [("A", 5)]))  # one transaction with many inputs
    outputs += 1
    first = outputs
    for i in range(41):  # a long path: each transaction joins two neighbours
        txs.append((31 + i, 121 + i, [first + 2 * i - 1, first + 2 * i - 2] if i else [], [(f"p{(7 * i) % 41}", 1), (f"p{(7 * i + 7) % 41}", 1)]))
    return txs


def stored_chain(spark, txs):
    flat = [(t, n, a, v) for _, t, _, paid in txs for n, (a, v) in enumerate(paid)]
    tables = [
        spark.createDataFrame([(h, h) for h in {t[0] for t in txs} - {3}], "id long, height long"),  # block 3 is not stored
        spark.createDataFrame([(t, f"t{t}", h) for h, t, _, _ in txs], "id long, txid string, block_id long"),
        spark.createDataFrame([(i, t, f"t{flat[o][0]}", flat[o][1]) for i, (t, o) in enumerate(
            [(t, o) for _, t, spends, _ in txs for o in spends])] + [(-1, 0, "", 0)], "id long, transaction_id long, previous_txid string, previous_vout long"),
        spark.createDataFrame([(i, *x) for i, x in enumerate(flat)], "id long, transaction_id long, vout long, address string, value long")
        .withColumn("script_pubkey", F.lit("{}"))]
    return txs, flat, Chain(*tables)


@pytest.fixture(params=[1, 2])
def chain(spark, request):
    return stored_chain(spark, made_up_chain(request.param))


def clusters(txs, flat):
    owner = {a: a for _, _, a, _ in flat if a is not None}

    def find(a):
        while owner[a] != a:
            a = owner[a]
        return a

    for _, _, spends, _ in txs:
        known = [flat[o][2] for o in spends if flat[o][2] is not None]
        for a in known[1:]:
            low, high = sorted((find(known[0]), find(a)))
            owner[high] = low
    return {a: find(a) for a in owner}


def test_clusters_and_payments(chain):
    txs, flat, stored = chain
    owner = clusters(txs, flat)
    size = Counter(owner.values())
    assert sorted(map(tuple, O.address_clusters(stored).collect())) == sorted((a, c, size[c]) for a, c in owner.items())
    sums = defaultdict(lambda: [set(), 0, 0])
    for _, t, spends, paid in txs:
        sender = next((owner[flat[o][2]] for o in spends if flat[o][2] is not None), None)
        for a, v in paid:
            if a is not None:
                row = sums[sender, owner[a]]
                row[0].add(t)
                row[1] += 1
                row[2] += v
    assert {(r[0], r[1]): (r[2], r[3], int(r[4])) for r in O.owner_payments(stored).collect()} == {k: (len(t), n, v) for k, (t, n, v) in sums.items()}


def test_balances_run_across_ranges_of_heights(chain):
    txs, flat, stored = chain
    height = {t: h for h, t, _, _ in txs if h != 3}
    change, spent_at = defaultdict(lambda: [0, 0]), {}
    for _, t, spends, _ in txs:
        for o in spends:
            if t in height:
                spent_at[o] = min(spent_at.get(o, 10 ** 9), height[t])
    for o, (t, _, a, v) in enumerate(flat):
        if a is not None and t in height:
            change[a, height[t]][0] += v
            if o in spent_at:
                change[a, spent_at[o]][1] += v
    balance, expected = Counter(), []
    for (a, h), (got, gone) in sorted(change.items()):
        balance[a] += got - gone
        expected.append((a, h, got, gone, balance[a]))
    got = sorted((r[0], r[1], *map(int, r[2:])) for r in address_balance_history(stored, heights_per_range=7).collect())
    assert got == expected


def traced(txs, flat, sources, rounds):
    """Shares of all outputs, by applying the rule to every transaction again and again."""
    share = [float(a in sources) for _, _, a, _ in flat]
    for _ in range(rounds):
        of = {}
        for _, t, spends, _ in txs:
            total = sum(flat[o][3] for o in spends)
            of[t] = sum(share[o] * flat[o][3] for o in spends) / total if total else 0.0
        share = [1.0 if a in sources else of[t] for t, _, a, _ in flat]
    return share


@pytest.mark.parametrize("sources", [None, ["a3", "p0", "A"], []])
def test_shares_of_unspent_coins(chain, sources):
    txs, flat, stored = chain
    unspent = {r["output_id"] for r in utxo_set(stored).collect()}
    paid = Counter(a for _, _, a, _ in flat if a is not None)
    busiest = min(paid, key=lambda a: (-paid[a], a))
    expected = traced(txs, flat, [busiest] if sources is None else sources, len(txs))
    rows = trace_funds(stored, sources).collect()
    assert sorted(r["output_id"] for r in rows) == sorted(unspent)
    for r in rows:
        assert r["share"] == pytest.approx(expected[r["output_id"]], abs=1e-12)
        assert (r["address"], r["value"]) == flat[r["output_id"]][2:]


def test_shares_where_spends_form_circles(spark):
    # Made up: no real chain has circles. Outputs are numbered through: 0, 1 | 2, 3, 4 | 5, 6 | 7, 8 | 9, 10 | 11.
    txs = [(0, 0, [], [("S", 30), ("b", 10)]),
           (1, 1, [0, 5, 7], [("c", 20), ("d", 20), ("e", 1)]),   # with 2 and 3: each funds the others
           (1, 2, [2, 8, 1], [("f", 25), ("g", 25)]),
           (1, 3, [3, 6], [("h", 7), ("i", 9)]),
           (2, 4, [9], [("j", 5), ("k", 5)]),                     # funds itself alone
           (3, 5, [4], [("l", 1)])]
    txs, flat, stored = stored_chain(spark, txs)
    expected = traced(txs, flat, ["S"], 3000)
    rows = {r["output_id"]: r["share"] for r in trace_funds(stored, ["S"]).collect()}
    assert rows == pytest.approx({o: expected[o] for o in (10, 11)}, abs=1e-12) and 0 < rows[11] < 1


def test_unspent_outputs_move_once(spark, sf001):
    chain = read_chain(spark, sf001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        unspent = unspent_outputs(chain)
        plan = unspent._jdf.queryExecution().executedPlan().toString()
        rows = {r["output_id"] for r in unspent.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" in plan and not re.search(r"Exchange hashpartitioning\([^)]*vout", plan)
    spent = {(r["previous_txid"], r["previous_vout"]) for r in chain.tx_inputs.collect()}
    txids = {r["id"]: r["txid"] for r in chain.txs.collect()}
    assert rows == {r["id"] for r in chain.tx_outputs.collect() if r["transaction_id"] in txids and (txids[r["transaction_id"]], r["vout"]) not in spent
                    and json.loads(r["script_pubkey"]).get("type") != "nulldata"}
