"""A parallel batch source reading a height range from a node's JSON-RPC interface.

Each input partition covers a slice of heights; its task asks the node for
``getblockhash(h)`` and then ``getblock(hash, 2)`` per height and yields one row
per height in the layout of recorded answers (``height, method, fetched_at,
http_status, response``) with the hash asked for, so the result feeds the sync
directly. With the option ``only`` set to ``hashes``, blocks are not fetched. Failures are
rows, not exceptions: a failed hash lookup yields its own error body.

Usage::

    spark.dataSource.register(NodeRangeSource)
    answers = (spark.read.format("node_range").option("url", "http://node:8332")
               .option("start", 830000).option("end", 830100).load())

Subclass and override :meth:`NodeRangeSource.transport` to use another client.
"""

from __future__ import annotations

import base64
import datetime as _dt
import json
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "height bigint, method string, fetched_at timestamp, http_status bigint, response string, asked_hash string"


class HeightSlice(InputPartition):
    def __init__(self, start: int, end: int):
        super().__init__((start, end))
        self.start, self.end = start, end


def http_transport(url: str, user: str | None = None, password: str | None = None, timeout: float = 60.0):
    """A JSON-RPC 1.0 call over HTTP POST, returning (status, body text)."""

    def call(method: str, params: list):
        payload = json.dumps({"jsonrpc": "1.0", "id": "ledgerlens", "method": method, "params": params}).encode()
        request = urllib.request.Request(url, data=payload, headers={"Content-Type": "application/json"})
        if user is not None:
            token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            request.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except OSError as err:
            return 0, f"transport error: {err}"

    return call


class NodeRangeReader(DataSourceReader):
    def __init__(self, options: dict, transport_factory):
        self.start = int(options["start"])
        self.end = int(options["end"])
        self.slice = max(1, int(options.get("heightsPerPartition", 8)))
        self.options = dict(options)
        self.transport_factory = transport_factory

    def partitions(self):
        return [HeightSlice(h, min(h + self.slice, self.end + 1))
                for h in range(self.start, self.end + 1, self.slice)]

    def read(self, partition: HeightSlice):
        call = self.transport_factory(self.options)
        for height in range(partition.start, partition.end):
            status, body = call("getblockhash", [height])
            method = "getblockhash"
            try:
                envelope = json.loads(body)
                block_hash = envelope.get("result") if isinstance(envelope, dict) else None
            except ValueError:
                block_hash = None
            block_hash = block_hash if isinstance(block_hash, str) else None
            if block_hash and self.options.get("only") != "hashes":
                status, body = call("getblock", [block_hash, 2])
                method = "getblock"
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            yield (height, method, now, status, body, block_hash)


class NodeRangeSource(DataSource):
    """Blocks for the inclusive range ``start``..``end``, a slice of heights per task."""

    @classmethod
    def name(cls) -> str:
        return "node_range"

    def schema(self) -> str:
        return SCHEMA

    def transport(self, options: dict):
        return http_transport(options["url"], options.get("user"), options.get("password"),
                              float(options.get("timeout", 60)))

    def reader(self, schema) -> DataSourceReader:
        return NodeRangeReader(self.options, self.transport)
