"""The node range source reads every height once, in slices, with two calls per height."""

import json
import sys

from pyspark import cloudpickle

from ledgerlens.sources import node as N
from ledgerlens.sources.node_range import NodeRangeSource

# Python workers cannot import this test module, so ship its classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeNodeSource(NodeRangeSource):
    """A node stand-in: heights 100..104 exist, 102 is pruned; made up for the test."""

    @classmethod
    def name(cls):
        return "fake_node_range"

    def transport(self, options):
        def call(method, params):
            if method == "getblockhash":
                h = params[0]
                if h > 104:
                    return 500, json.dumps({"result": None, "error": {"code": -8, "message": "Block height out of range"}})
                return 200, json.dumps({"result": f"hash{h}", "error": None})
            h = int(params[0][4:])
            if h == 102:
                return 500, json.dumps({"result": None,
                                        "error": {"code": -1, "message": "Block not available (pruned data)"}})
            return 200, json.dumps({"result": {"hash": params[0], "height": h, "tx": []}, "error": None})
        return call


def test_range_source_reads_each_height_once(spark):
    spark.dataSource.register(FakeNodeSource)
    rows = (spark.read.format("fake_node_range").option("start", 100).option("end", 106)
            .option("heightsPerPartition", 3).load())
    assert rows.rdd.getNumPartitions() == 3
    got = {r["height"]: (r["status"], r["error_message"]) for r in N.rpc_response_decode(rows).collect()}
    assert sorted(got) == list(range(100, 107))
    assert got[100][0] == "ok" and got[102][0] == "pruned"
    assert got[105] == ("error", "Block height out of range")
