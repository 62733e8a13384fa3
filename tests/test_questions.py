"""Read-only SQL, fence stripping and the question batch."""

import json

import pytest

from ledgerlens.chain import empty_chain, read_chain
from ledgerlens.plans import questions as QS
from tabledata import data_dir


@pytest.mark.parametrize("reply", [
    "SELECT 1 AS x",
    "```sql\nSELECT 1 AS x\n```",
    "```SQL\nSELECT 1 AS x\n```",
    "```sqlite\nSELECT 1 AS x\n```",
    "```SqLite\r\nSELECT 1 AS x\r\n```\r\n",
    "  \t\nSELECT 1 AS x \n",
])
def test_fences_and_blanks_are_stripped(spark, reply):
    df = spark.createDataFrame([(1, reply)], "question_id long, completion string")
    assert QS.clean_replies(df).first()["sql_query"] == "SELECT 1 AS x"


def test_inner_text_is_kept(spark):
    df = spark.createDataFrame([(1, "Here is the query:\n```sql\nSELECT 1;\n```")], "question_id long, completion string")
    assert QS.clean_replies(df).first()["sql_query"] == "Here is the query:\n\nSELECT 1;"


@pytest.mark.parametrize("statement", [
    "DROP TABLE outputs", "DELETE FROM blocks WHERE size < 100", "INSERT INTO blocks SELECT * FROM blocks",
    "SELECT 1; SELECT 2", "CREATE TABLE t AS SELECT 1", "SELEC 1", "",
])
def test_non_queries_are_refused(spark, sf001, statement):
    chain = read_chain(spark, sf001)
    with pytest.raises(Exception):
        QS.adhoc_sql(chain, statement).collect()
    assert chain.blocks.count() > 0


def test_queries_with_ctes_and_datetime_run(spark, sf001):
    chain = read_chain(spark, sf001)
    rows = QS.adhoc_sql(chain, "WITH h AS (SELECT max(height) AS m FROM blocks) "
                               "SELECT datetime(b.timestamp, 'unixepoch') AS t FROM blocks b, h WHERE b.height = h.m;"
                        ).collect()
    assert len(rows) == 1 and len(rows[0]["t"]) == 19


def _batch(spark, chain, replies):
    # made-up questions and model replies for the test
    questions = spark.createDataFrame([(i, f"question {i}") for i in range(len(replies))],
                                      "question_id long, question string")
    recorded = spark.createDataFrame([(i, r) for i, r in enumerate(replies) if r is not None],
                                     "question_id long, completion string")
    return QS.answer_questions(chain, questions, QS.recorded_completions(questions, recorded))


def test_one_bad_question_does_not_fail_the_batch(spark, sf001):
    chain = read_chain(spark, sf001)
    replies = ["```sql\nSELECT count(*) AS n FROM blocks\n```", "DROP TABLE blocks", None,
               "SELECT * FROM blocks WHERE height < 0", "SELECT * FROM nowhere", "SELECT 1/0 AS boom",
               "SELECT height FROM blocks ORDER BY height LIMIT 2"]
    rows = _batch(spark, chain, replies).collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r["question_id"], []).append(r)
    assert set(by_q) == set(range(len(replies)))
    assert json.loads(by_q[0][0]["row_json"]) == {"n": chain.blocks.count()} and by_q[0][0]["error"] is None
    for q in (1, 2, 4, 5):
        assert len(by_q[q]) == 1 and by_q[q][0]["row_json"] is None and by_q[q][0]["error"]
    assert len(by_q[3]) == 1 and by_q[3][0]["row_json"] is None and by_q[3][0]["error"] is None
    assert len(by_q[6]) == 2
    assert chain.blocks.count() > 0


def test_empty_tables_answer_every_question_with_an_error(spark):
    rows = _batch(spark, empty_chain(spark), ["SELECT 1", None]).collect()
    assert len(rows) == 2 and all(r["error"] for r in rows)


def test_generate_sql_with_a_callable_model(spark):
    questions = spark.createDataFrame([(1, "a"), (2, "a"), (3, "boom")], "question_id long, question string")

    def model(system, user):
        if "boom" in user:
            raise RuntimeError("the model is down")
        return "SELECT 1"

    got = {r["question_id"]: (r["completion"], r["error"]) for r in
           QS.generate_sql(QS.build_prompts(questions), model).collect()}
    assert got[1] == ("SELECT 1", None) and got[2] == ("SELECT 1", None)
    assert got[3][0] is None and "the model is down" in got[3][1]


def test_prompts_keep_the_question_verbatim(spark):
    text = "  ¿Cuál es la altura máxima?  "
    questions = spark.createDataFrame([(1, text), (2, None)], "question_id long, question string")
    rows = {r["question_id"]: r for r in QS.build_prompts(questions).collect()}
    assert text in rows[1]["user_prompt"] and "CREATE TABLE outputs" in rows[1]["user_prompt"]
    assert rows[1]["system_prompt"] == rows[2]["system_prompt"]


def test_data_dir_is_used(sf001):
    assert sf001.endswith("sf0.01") and data_dir("odd")


def test_repeated_column_names_are_numbered():
    from ledgerlens.plans.questions import _distinct_names

    assert _distinct_names(["id", "fee", "ID", "id", "id_2"]) == ["id", "fee", "ID_2_", "id_3", "id_2"]


def test_equal_contents_are_equal_texts():
    same = [('{"a": 1, "b": [2.50, null]}', '{"b": [2.5, null], "a": 1.0}'), ('{"a": 100}', '{"a": 1e2}'), ('{"a": -0.0}', '{"a": 0}'),
            ('{"a": 12345678901234567890.10}', '{"a": 12345678901234567890.1}')]
    other = [('{"a": 1}', '{"a": "1"}'), ('{"a": [1, 2]}', '{"a": [2, 1]}'), ('{"a": 10}', '{"a": 1}'), ('{"a": null}', '{}'),
             ('{"a": 12345678901234567890}', '{"a": 12345678901234567891}'), ('{"a": -1}', '{"a": 1}')]
    assert all(QS.canonical_json(a) == QS.canonical_json(b) for a, b in same)
    assert all(QS.canonical_json(a) != QS.canonical_json(b) for a, b in other)


def test_report_groups_askings_and_compares_their_answers(spark, sf001):
    two = "SELECT * FROM VALUES (1, 'x'), (2, 'y') AS t(a, b)"
    asked = [  # made-up askings and replies
        ("How many?", two), ("  how\n MANY?\t", "SELECT b, a FROM VALUES (2.0, 'y'), (1.0, 'x') AS t(a, b)"), ("how many?", None),
        ("Which?", two), ("which?", f"{two} UNION ALL SELECT 1, 'x'"),
        ("Any?", "SELECT 1 AS a WHERE false"), ("any?", "SELECT 2 AS b WHERE false"), (None, "SELEC 1"), ("", "SELECT 1 AS a"),
        ("Empty?", "SELECT 1 AS a WHERE false"), ("empty?", "SELECT 1 AS a")]
    questions = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(asked)], "question_id long, question string")
    replies = spark.createDataFrame([(i, r) for i, (_, r) in enumerate(asked) if r], "question_id long, completion string")
    got = QS.question_report(read_chain(spark, sf001), questions, QS.recorded_completions(questions, replies))
    assert sorted(map(tuple, got.collect())) == [
        ("", 2, 1, 0, 1, None), ("any?", 2, 0, 2, 0, True), ("empty?", 2, 1, 1, 0, False), ("how many?", 3, 2, 0, 1, True),
        ("which?", 2, 2, 0, 0, False)]


def test_statements_filter_large_tables_before_a_join(spark, sf001, monkeypatch):
    chain, plans, plan = read_chain(spark, sf001), [], QS.read_only_sql
    txid = chain.txs.first()["txid"]
    total = f"SELECT sum(o.value) AS total FROM outputs o JOIN transactions t ON t.id = o.transaction_id WHERE t.txid = '{txid}'"

    def planned(session, statement):
        rows = plan(session, statement)
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    monkeypatch.setattr(QS, "read_only_sql", planned)
    settings = {key: spark.conf.get(key) for key in [*QS._FILTER_JOINS, "spark.sql.autoBroadcastJoinThreshold"]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send to every task
    try:
        rows = _batch(spark, chain, [total]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", settings["spark.sql.autoBroadcastJoinThreshold"])
    assert "might_contain" in plans[0]
    expected = chain.tx_outputs.join(chain.txs.where(chain.txs.txid == txid).select("id"), chain.txs.id == chain.tx_outputs.transaction_id).agg({"value": "sum"}).first()[0]
    assert [json.loads(r["row_json"]) for r in rows] == [{"total": expected}]
    assert {key: spark.conf.get(key) for key in settings} == settings


def test_statements_that_differ_in_a_closing_semicolon_run_once(spark, sf001, monkeypatch):
    chain, run, plan = read_chain(spark, sf001), [], QS.read_only_sql
    monkeypatch.setattr(QS, "read_only_sql", lambda session, statement: run.append(statement) or plan(session, statement))
    replies = ["SELECT 1 AS a", "SELECT 1 AS a;", "SELECT 1 AS a ; ;", "SELECT ';' AS a", "SELEC 1", "SELEC 1;", ";"]
    rows = {r["question_id"]: r for r in _batch(spark, chain, replies).collect()}
    assert len(run) == 4 and len(rows) == len(replies)
    assert [rows[i]["sql_query"] for i in range(len(replies))] == replies
    assert [rows[i]["row_json"] for i in range(4)] == ['{"a":1}'] * 3 + ['{"a":";"}'] and all(rows[i]["error"] for i in (4, 5, 6))
