"""Ad-hoc SQL and natural-language questions over the chain tables.

Statements run in Spark SQL over read-only views named ``blocks``,
``transactions``, ``inputs`` and ``outputs``. A statement is wrapped as
``SELECT * FROM (<statement>)`` so Spark's own parser refuses anything that
is not a single query (DDL, writes, several statements). Each distinct
statement runs as its own distributed query, and its rows are written to a
table, so one failing question never affects another. Only the statement
texts pass through Spark's driver.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from threading import Lock

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.chain import Chain
from ledgerlens.functions import register_sql_functions
from ledgerlens.operators.quality import dataset_status
from ledgerlens.schema import CHAIN_TABLES, SQL_VIEW_NAMES
from ledgerlens.session import fresh_folder

SYSTEM_PROMPT = (
    "You write Spark SQL for a Bitcoin-style blockchain stored in four tables: blocks, transactions, "
    "inputs and outputs. transactions.block_id references blocks.id; inputs.transaction_id and "
    "outputs.transaction_id reference transactions.id. Amounts (fee, value) are integer satoshis, "
    "100,000,000 per coin. Block time is Unix seconds; datetime(timestamp, 'unixepoch') renders it as UTC "
    "text. Answer with a single read-only Spark SQL SELECT statement."
)

INSTRUCTION = "Reply with only one Spark SQL SELECT statement, without explanation."

ANSWER_SCHEMA = "question_id bigint, question string, sql_query string, row_json string, error string"


def schema_text() -> str:
    """CREATE TABLE text of the four views, the schema a model sees."""
    parts = []
    for table, view in SQL_VIEW_NAMES.items():
        cols = ",\n".join(f"  {f.name} {f.dataType.simpleString().upper()}"
                          + ("" if f.nullable else " NOT NULL") for f in CHAIN_TABLES[table].fields)
        parts.append(f"CREATE TABLE {view} (\n{cols}\n);")
    return "\n\n".join(parts)


def register_views(chain: Chain) -> None:
    """Expose the chain tables under the names statements use, plus ``datetime``."""
    for table, view in SQL_VIEW_NAMES.items():
        chain.table(table).createOrReplaceTempView(view)
    register_sql_functions(chain.blocks.sparkSession)


_PLANNING = Lock()
_TRAILING = re.compile(r"[\s;]+$")


def read_only_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Plan one caller-supplied query; raise if it is not a single read-only query.

    Direct file reads (``parquet.`path```) are turned off while the statement
    is analysed. Not a sandbox: built-in functions still run.
    """
    body = _TRAILING.sub("", statement or "")
    if not body.strip():
        raise ValueError("empty statement")
    with _PLANNING:  # the switch is the session's, and statements may be planned side by side
        previous = spark.conf.get("spark.sql.runSQLOnFiles", "true")
        spark.conf.set("spark.sql.runSQLOnFiles", "false")
        try:
            return spark.sql(f"SELECT * FROM (\n{body}\n)")
        finally:
            spark.conf.set("spark.sql.runSQLOnFiles", previous)


def adhoc_sql(chain: Chain, statement: str) -> DataFrame:
    """Run one read-only statement over the chain views and return its rows."""
    register_views(chain)
    return read_only_sql(chain.blocks.sparkSession, statement)


def build_prompts(questions: DataFrame) -> DataFrame:
    """Pair each question with the system prompt and the schema-bearing user prompt."""
    user = F.concat(F.lit(schema_text() + "\n\nQuestion: "), F.coalesce(F.col("question"), F.lit("")),
                    F.lit("\n\n" + INSTRUCTION))
    return questions.select("question_id", F.lit(SYSTEM_PROMPT).alias("system_prompt"), user.alias("user_prompt"))


def generate_sql(prompts: DataFrame, complete: Callable[[str, str], str]) -> DataFrame:
    """Ask ``complete(system, user)`` once per distinct prompt, on the executors.

    A failed call becomes an error text in its row; no retry, no history.
    Equal prompts share one call and each question keeps its own row.
    """
    distinct = prompts.select("system_prompt", "user_prompt").distinct()

    def call(batches):
        for pdf in batches:
            completions, errors = [], []
            for system, user in zip(pdf["system_prompt"], pdf["user_prompt"]):
                try:
                    completions.append(complete(system, user))
                    errors.append(None)
                except Exception as exc:  # the model's failure is reported in the row
                    completions.append(None)
                    errors.append(f"model call failed: {type(exc).__name__}: {exc}")
            yield pd.DataFrame({"system_prompt": pdf["system_prompt"], "user_prompt": pdf["user_prompt"],
                                "completion": completions, "error": errors})

    answered = distinct.mapInPandas(
        call, "system_prompt string, user_prompt string, completion string, error string")
    return prompts.join(answered, ["system_prompt", "user_prompt"], "left").select(
        "question_id", "completion",
        F.when(F.col("completion").isNull(), F.coalesce("error", F.lit("no completion"))).alias("error"))


def recorded_completions(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Completions from a table of recorded model replies, one per question."""
    return questions.select("question_id").join(replies.select("question_id", "completion"), "question_id",
                                                "left").select(
        "question_id", "completion",
        F.when(F.col("completion").isNull(), F.lit("the model gave no reply")).alias("error"))


def clean_sql(completion) -> "F.Column":
    """Remove code fences (with a 'sqlite' or 'sql' tag in any case) and outer blanks."""
    col = F.col(completion) if isinstance(completion, str) else completion
    no_fences = F.regexp_replace(col, "```(?i:sqlite|sql)?", "")
    return F.regexp_replace(no_fences, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def clean_replies(replies: DataFrame) -> DataFrame:
    return replies.select("question_id", clean_sql("completion").alias("sql_query"))


NL_CLEAN_SQL_SQL = r"""
SELECT question_id,
       regexp_replace(regexp_replace(completion, '```(?i:sqlite|sql)?', '', 'g'),
                      '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS sql_query
FROM model_replies
"""


def _distinct_names(names: list[str]) -> list[str]:
    """The names, where the second and later columns of one name get ``_2``, ``_3`` and so on."""
    taken, out = {n.lower() for n in names}, []
    for i, name in enumerate(names):
        number = 1 + sum(n.lower() == name.lower() for n in names[:i])
        new = name if number == 1 else f"{name}_{number}"
        while number > 1 and new.lower() in taken:
            new += "_"
        taken.add(new.lower())
        out.append(new)
    return out


#: A join with few rows on one side, such as one transaction, first drops the other side's rows that can't match.
#: By default Spark does so only for tables of over 10 GB, and sends all rows of smaller ones to the join.
_FILTER_JOINS = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
                 "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                 "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1000g"}


@contextmanager
def _filtered_joins(spark: SparkSession):
    previous = {key: spark.conf.get(key, None) for key in _FILTER_JOINS}
    for key, value in _FILTER_JOINS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_statements(spark: SparkSession, statements: list[str], at_once: int = 4) -> tuple[DataFrame, DataFrame]:
    """Run each statement over the registered views.

    Returns the outcomes (statement, sql_query, failure) and the rows of all
    statements (statement, row_json). Each statement is a query of its own,
    ``at_once`` of them at a time, and writes its rows to its own folder.
    Statements that differ only in blanks and semicolons at the end are one.
    """
    root = fresh_folder(spark, "answers")
    bodies = list(dict.fromkeys(_TRAILING.sub("", text) for text in statements))

    def run(numbered: tuple[int, str]) -> tuple[int, str | None]:
        i, text = numbered
        try:
            rows = read_only_sql(spark, text)
            rows = rows.toDF(*_distinct_names(rows.columns))
            whole = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in rows.columns])
            rows.select(F.to_json(whole, {"ignoreNullFields": "false"}).alias("row_json")).write.parquet(f"{root}/statement={i}")
            return i, None
        except Exception as exc:  # a bad statement is that question's answer, not the batch's failure
            return i, str(exc).strip() or type(exc).__name__

    with _filtered_joins(spark), ThreadPoolExecutor(at_once) as pool:
        results = dict(zip(bodies, pool.map(run, enumerate(bodies))))
    outcomes = [(i, text, failure) for text in statements for i, failure in [results[_TRAILING.sub("", text)]]]
    outcome = spark.createDataFrame(outcomes, "statement bigint, sql_query string, failure string")
    rows = spark.createDataFrame([], "row_json string, statement bigint")
    good = [f"{root}/statement={i}" for i, failure in results.values() if failure is None]
    if good:
        rows = spark.read.schema(rows.schema).option("basePath", root).parquet(*good)
    return outcome, rows.select("statement", "row_json")


def _staged(chain: Chain, questions: DataFrame, completions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Questions with their statement's number, text and error, and the rows of every statement."""
    spark = chain.blocks.sparkSession
    staged = (questions.select("question_id", "question")
              .join(completions, "question_id", "left")
              .withColumn("sql_query", F.when(F.col("completion").isNotNull(), clean_sql("completion"))))
    if not dataset_status(chain).first()["has_data"]:
        nothing = spark.createDataFrame([], "statement bigint, row_json string")
        return staged.select("question_id", "question", "sql_query", F.lit(None).cast("bigint").alias("statement"),
                             F.lit("the chain tables hold no data").alias("error")), nothing
    register_views(chain)
    statements = [r["sql_query"] for r in staged.where(F.col("sql_query").isNotNull()).select("sql_query").distinct().collect()]
    outcome, rows = run_statements(spark, statements)
    answered = staged.join(outcome, "sql_query", "left")
    return answered.select("question_id", "question", "sql_query", "statement", F.coalesce("error", "failure").alias("error")), rows


def answer_questions(chain: Chain, questions: DataFrame, completions: DataFrame) -> DataFrame:
    """Question, statement, and its rows as JSON objects or an error, per question.

    ``completions`` holds ``question_id, completion, error`` (from
    :func:`generate_sql` or :func:`recorded_completions`).
    """
    answered, rows = _staged(chain, questions, completions)
    return answered.join(rows, "statement", "left").select(
        "question_id", "question", "sql_query", F.when(F.col("error").isNull(), F.col("row_json")).alias("row_json"), "error")


def _number(text: str) -> str:
    """A number by its value alone: 1, 1.0 and 10e-1 give the same text."""
    sign, digits, exponent = Decimal(text).as_tuple()
    significant = "".join(map(str, digits)).strip("0")
    if not significant:
        return "0"
    zeros = len(digits) - len("".join(map(str, digits)).rstrip("0"))
    return f"{'-' * sign}{significant}e{exponent + zeros}"


def canonical_json(text: str | None) -> str | None:
    """JSON text with sorted keys and numbers by value, so that equal contents are equal texts."""
    if text is None:
        return None
    value = json.loads(text, parse_int=lambda n: {"\0": _number(n)}, parse_float=lambda n: {"\0": _number(n)})
    return json.dumps(value, sort_keys=True)


def question_report(chain: Chain, questions: DataFrame, completions: DataFrame) -> DataFrame:
    """How often each distinct question was answered, gave no rows or failed, and whether its answers agree.

    Questions are the same if they differ only in case and blanks; NULL counts
    as empty. Answers agree if they have the same rows, each as often, in any
    order. Every statement's rows are read once, however many questions it
    answers, and are compared by their number and sums of two hashes.
    """

    @F.pandas_udf("string")
    def canonical(rows: pd.Series) -> pd.Series:
        return rows.map(canonical_json)

    answered, rows = _staged(chain, questions, completions)
    text = F.regexp_replace(F.lower(F.coalesce("question", F.lit(""))), r"[ \t\r\n]+", " ")
    content = rows.select("statement", canonical("row_json").alias("row"))
    total = lambda *of: F.sum(F.xxhash64(*of).cast("decimal(38,0)"))
    results = content.groupBy("statement").agg(F.count("*").alias("n"), total("row").alias("h1"), total("row", F.lit("again")).alias("h2"))
    per = (answered.withColumn("question", F.trim(text)).join(results, "statement", "left")
           .select("question", F.col("error").isNotNull().alias("bad"), F.coalesce("n", F.lit(0)).alias("n"),
                   F.concat_ws("/", F.coalesce("n", F.lit(0)), "h1", "h2").alias("result")))
    good = ~F.col("bad")
    return per.groupBy("question").agg(
        F.count("*").alias("asked"), F.count_if(good & (F.col("n") > 0)).alias("answered"), F.count_if(good & (F.col("n") == 0)).alias("empty"),
        F.count_if("bad").alias("failed"),
        F.when(F.count_if(good) > 1, F.min(F.when(good, F.col("result"))) == F.max(F.when(good, F.col("result")))).alias("agree"))
