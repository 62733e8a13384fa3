"""Decoding the node's answers: block requests and tip/pruning polls.

Bodies are JSON-RPC envelopes ``{"result": ..., "error": {code, message}, "id"}``.
They are parsed with fixed schemas by ``from_json``; a body that is not a
JSON object (plain text, cut off mid-transfer, empty) lands in a
corrupt-record column instead of failing the job. The HTTP status is never
trusted: nodes answer errors with 200 and blocks with 500.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import BLOCK_DOCUMENT

PRUNED_MESSAGE = "Block not available (pruned data)"

_ENVELOPE = "result string, error struct<code:bigint,message:string>, _corrupt string"
_BLOCK_ENVELOPE = f"result {BLOCK_DOCUMENT.simpleString()}, error struct<code:bigint,message:string>, _corrupt string"
_BLOCK_FIELDS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BLOCK_DOCUMENT)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


def _envelope(body: Column) -> Column:
    return F.from_json(body, _ENVELOPE, _JSON_OPTIONS)


def _is_object(env: Column) -> Column:
    return env.isNotNull() & env["_corrupt"].isNull()


def _ok(env: Column) -> Column:
    return (_is_object(env) & env["error"].isNull() & env["result"].isNotNull()
            & env["result"].startswith("{"))


def rpc_response_decode(responses: DataFrame) -> DataFrame:
    """Classify each answer as 'ok', 'pruned' or 'error' and extract result or message."""
    env = _envelope(F.col("response"))
    decoded = responses.select("height", "fetched_at", env.alias("_env"))
    e = F.col("_env")
    message = F.when(_is_object(e), e["error"]["message"])
    status = (F.when(_ok(e), "ok")
              .when(_is_object(e) & F.coalesce(message.contains(PRUNED_MESSAGE), F.lit(False)), "pruned")
              .otherwise("error"))
    return decoded.select("height", "fetched_at", status.alias("status"),
                          F.when(_ok(e), e["result"]).alias("result"),
                          message.alias("error_message"))


def text_result(body: str | Column) -> Column:
    """The result of an answer that is plain text, such as a block hash; NULL for failures, numbers and objects."""
    e = F.from_json(body, "result string, error string, _corrupt string", _JSON_OPTIONS)
    text = _is_object(e) & e["error"].isNull() & ~F.coalesce(e["result"].startswith("{"), F.lit(True))
    return F.when(text, e["result"])


def read_answers(responses: DataFrame) -> DataFrame:
    """Status, error message and parsed ``block`` of every answer, each body read once.

    ``status`` is that of :func:`rpc_response_decode`. An 'ok' answer without a
    block has a field of the wrong type. Only answers without a readable
    block are looked at a second time, for their kind of failure.
    """
    parsed = F.from_json(F.col("response"), _BLOCK_ENVELOPE, _JSON_OPTIONS)
    staged = responses.select("height", "fetched_at", F.xxhash64("response").alias("answer_key"), "response", parsed.alias("_env"))
    e = F.col("_env")
    readable = _is_object(e) & e["error"].isNull() & e["result"].isNotNull()
    staged = staged.select("height", "fetched_at", "answer_key", F.when(readable, e["result"]).alias("block"),
                           F.when(~F.coalesce(readable, F.lit(False)), _envelope(F.col("response"))).alias("_text"))
    t = F.col("_text")
    message = F.when(_is_object(t), t["error"]["message"])
    status = (F.when(F.col("block").isNotNull() | _ok(t), "ok")
              .when(F.coalesce(message.contains(PRUNED_MESSAGE), F.lit(False)), "pruned").otherwise("error"))
    return staged.select("height", "fetched_at", "answer_key", status.alias("status"), message.alias("error_message"), "block")


def block_json_parse(responses: DataFrame) -> DataFrame:
    """Typed block documents of the usable answers.

    One row per answer whose status is 'ok': the requested height, fetch
    time, a key identifying the answer, and ``block``, the parsed result.
    The body is parsed once, straight into the nested block schema.
    """
    env = F.from_json(F.col("response"), _BLOCK_ENVELOPE, _JSON_OPTIONS)
    e = F.col("_env")
    return (responses.select(F.col("height").alias("requested_height"), "fetched_at",
                             F.xxhash64("response").alias("answer_key"), env.alias("_env"))
            .where(_is_object(e) & e["error"].isNull() & e["result"].isNotNull())
            .select("requested_height", "fetched_at", "answer_key", e["result"].alias("block")))


def exported_blocks(archive: DataFrame) -> DataFrame:
    """``archive_id`` and parsed ``block`` of exported block documents; NULL for one that is missing or unreadable."""
    document = F.from_json(F.col("document"), f"{_BLOCK_FIELDS}, _corrupt string", _JSON_OPTIONS)
    return archive.select("archive_id", document.alias("_doc")).select(
        "archive_id", F.when(_is_object(F.col("_doc")), F.struct(*(F.col("_doc")[f].alias(f) for f in BLOCK_DOCUMENT.fieldNames()))).alias("block"))


def unreadable_blocks(responses: DataFrame) -> DataFrame:
    """Answers with status 'ok' whose block has a field of the wrong type, which :func:`block_json_parse` leaves out."""
    block = F.from_json(F.col("response"), _BLOCK_ENVELOPE, _JSON_OPTIONS)
    return (responses.select("height", "fetched_at", _envelope(F.col("response")).alias("_env"), block.alias("_block"))
            .where(_ok(F.col("_env")) & ~(_is_object(F.col("_block")) & F.col("_block")["result"].isNotNull()))
            .select("height", "fetched_at"))


def node_poll_decode(polls: DataFrame) -> DataFrame:
    """Tip heights and prune heights from the node's polls; failed polls stay visible."""
    env = _envelope(F.col("response"))
    staged = polls.select("poll_id", "polled_at", "method", env.alias("_env"))
    e = F.col("_env")
    ok = _is_object(e) & e["error"].isNull() & e["result"].isNotNull()
    pruned = F.get_json_object(e["result"], "$.pruned")
    tip = F.when(ok & (F.col("method") == "getblockcount"), F.expr("try_cast(_env.result AS BIGINT)"))
    prune = F.when(ok & (F.col("method") == "getblockchaininfo"),
                   F.when(pruned == "true",
                          F.get_json_object(e["result"], "$.pruneheight").cast("long")).otherwise(F.lit(0)))
    return staged.select("poll_id", "polled_at", "method", ok.alias("ok"), tip.cast("long").alias("tip"),
                         prune.cast("long").alias("prune_height"),
                         F.when(_is_object(e), e["error"]["message"]).alias("error_message"))


def node_tip_and_prune(polls: DataFrame) -> DataFrame:
    """One row: the latest successful tip and prune height (0 when never pruned-polled).

    'Latest' is the largest polled_at, then poll_id. ``tip`` is NULL when no
    tip poll succeeded.
    """
    decoded = node_poll_decode(polls)
    order = F.struct("polled_at", "poll_id")
    return decoded.agg(
        F.max_by(F.col("tip"), F.when(F.col("ok") & (F.col("method") == "getblockcount"), order)).alias("tip"),
        F.coalesce(F.max_by(F.col("prune_height"),
                            F.when(F.col("ok") & (F.col("method") == "getblockchaininfo"), order)),
                   F.lit(0)).cast("long").alias("prune_height"))
