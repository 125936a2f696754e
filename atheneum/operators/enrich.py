"""Batch enrichment with a caller-supplied language model.

The model is any picklable ``list[str] -> list[str]`` function.  Prompts
are built with column expressions, de-duplicated, checked against a
response cache, and only the missing ones are sent, from a bounded number
of tasks (``mapInPandas`` over a repartitioned frame).  Responses are saved
before anything else uses them, because a model call is a side effect that
a retried stage would otherwise repeat.  A failure affects only its row.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.functions.markup import strip_markup
from atheneum.functions.text import is_json, utrim
from atheneum.session import setting
from atheneum.sources.tables import path_exists

Model = Callable[[list[str]], list[str]]

# Model calls whose prompts a task's Python holds at a time; prompts can be whole pages.
CALLS_HELD = 16
RESPONSE_SCHEMA = "key string, response string, error string, attempts int"


def _caller(model: Model, batch_size: int, retries: int, backoff: float, per_task_rate: float | None,
            preamble: str = ""):
    def call(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = 0.0

        def ask(prompts: list[str]) -> list[str]:
            nonlocal last
            if per_task_rate:
                wait = len(prompts) / per_task_rate - (time.monotonic() - last)
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
            out = model([preamble + p for p in prompts])
            if len(out) != len(prompts):
                raise ValueError("model returned a different number of answers")
            return out

        for frame in frames:
            for start in range(0, len(frame), batch_size):
                part = frame.iloc[start:start + batch_size]
                chunk = part["prompt"].tolist()
                responses: list[str | None] = [None] * len(chunk)
                errors: list[str | None] = [None] * len(chunk)
                attempts = [0] * len(chunk)
                pending = list(range(len(chunk)))
                for attempt in range(retries + 1):
                    if not pending:
                        break
                    try:
                        for i, r in zip(pending, ask([chunk[i] for i in pending])):
                            responses[i], errors[i] = r, None
                            attempts[i] = attempt + 1
                        pending = []
                    except Exception as exc:  # the row keeps its error; others go on
                        for i in pending:
                            errors[i] = f"{type(exc).__name__}: {exc}"
                            attempts[i] = attempt + 1
                        if len(pending) > 1:
                            # Retry one by one so a single bad prompt cannot sink the batch.
                            single_ok = []
                            for i in pending:
                                try:
                                    responses[i] = ask([chunk[i]])[0]
                                    errors[i] = None
                                    single_ok.append(i)
                                except Exception as one:
                                    errors[i] = f"{type(one).__name__}: {one}"
                            pending = [i for i in pending if i not in single_ok]
                        if pending and attempt < retries:
                            time.sleep(backoff * (2 ** attempt))
                yield pd.DataFrame({"key": part["key"].tolist(), "response": responses, "error": errors,
                                    "attempts": attempts})

    return call


def batch_infer(
    df: DataFrame,
    prompt: Column | str,
    model: Model,
    cache_path: str | None = None,
    tasks: int = 8,
    batch_size: int = 16,
    retries: int = 3,
    backoff: float = 0.5,
    rate_per_sec: float | None = None,
    response_col: str = "response",
    preamble: str = "",
) -> DataFrame:
    """Add ``response`` (and ``model_error``) for the prompt of every row.

    Identical prompts are sent once.  ``preamble`` is put before every prompt
    at the call itself, so text that all prompts share is not stored with each
    row.  ``tasks`` bounds the number of concurrent callers; ``rate_per_sec``
    is the limit for all of them together, retries included, so each task gets
    an equal share.  With ``cache_path`` the answers are appended there and a
    rerun only sends new prompts.  Prompts are compared and joined by their
    hash; their text only travels to the call, for a few calls at a time.
    """
    spark = df.sparkSession
    p = F.col(prompt) if isinstance(prompt, str) else prompt
    shared = hashlib.sha256(preamble.encode()).hexdigest() if preamble else ""
    rows = df.withColumn("__key", F.sha2(F.concat(F.lit(shared), p), 256))
    prompts = rows.select(F.col("__key").alias("key"), p.alias("prompt")).where("key is not null")
    todo = prompts.dropDuplicates(["key"])
    if cache_path is not None and path_exists(spark, cache_path):
        cached = spark.read.schema(RESPONSE_SCHEMA).parquet(cache_path)
        todo = todo.join(cached.where("error is null").select("key"), "key", "left_anti")
    per_task = rate_per_sec / tasks if rate_per_sec else None
    answered = todo.repartition(tasks).mapInPandas(
        _caller(model, batch_size, retries, backoff, per_task, preamble), RESPONSE_SCHEMA
    )
    held = setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(CALLS_HELD * batch_size))
    if cache_path is not None:
        with held:
            answered.write.mode("append").parquet(cache_path)
        every = spark.read.schema(RESPONSE_SCHEMA).parquet(cache_path)
        answers = every.groupBy("key").agg(
            F.max_by(F.struct("response", "error"), F.col("error").isNull()).alias("a")
        ).select("key", "a.response", "a.error")
    else:
        with held:
            answers = _saved(answered)
    answers = answers.toDF("__key", response_col, "model_error")
    return rows.join(answers, "__key", "left").drop("__key")


def _saved(answered: DataFrame) -> DataFrame:
    """Materialise model answers once in the reliable checkpoint folder, so
    later use of the result never calls the model again."""
    from atheneum.session import checkpoint_dir

    checkpoint_dir(answered.sparkSession)
    return answered.select("key", "response", "error").checkpoint(eager=True)


# -- answer parsing -------------------------------------------------------------

def exact_verdict(c: Column | str, yes: Sequence[str] = ("yes", "true", "是"),
                  no: Sequence[str] = ("no", "false", "否", "不是")) -> Column:
    """True / False for a reply that is exactly one verdict word (case and
    surrounding punctuation ignored); anything else, errors included, NULL."""
    t = F.lower(F.regexp_replace(utrim(c), r"^[\s\"'`*.。]+|[\s\"'`*.。!！]+$", ""))
    return F.when(t.isin(*yes), F.lit(True)).when(t.isin(*no), F.lit(False))


def first_json_object(c: Column | str) -> Column:
    """The first {...} object of a reply: the span up to the first closing
    brace when that is valid JSON, else the span up to the last closing
    brace (an object with nested objects)."""
    col = c if isinstance(c, Column) else F.col(c)
    short = F.regexp_extract(col, r"(?s)(\{.*?\})", 1)
    long = F.regexp_extract(col, r"(?s)(\{.*\})", 1)
    return F.when(is_json(short), short).otherwise(long)


def tagged(c: Column | str, tag: str = "t") -> Column:
    """Text between <tag> and </tag> in a reply; NULL when absent."""
    col = c if isinstance(c, Column) else F.col(c)
    got = F.regexp_extract(col, rf"(?s)<{tag}>(.*?)</{tag}>", 1)
    return F.when(col.rlike(rf"(?s)<{tag}>.*?</{tag}>"), got)


# -- jobs over tables -------------------------------------------------------------

def classify_filter(df: DataFrame, prompt: Column, model: Model, **kw) -> DataFrame:
    """Rows the model answers 'yes' for; errors and unclear answers count as no."""
    out = batch_infer(df, prompt, model, **kw)
    return out.where(F.coalesce(exact_verdict("response"), F.lit(False))).drop("response", "model_error")


def tag_with_labels(df: DataFrame, prompt: Column, labels: Sequence[str], model: Model, **kw) -> DataFrame:
    """Add ``relevant`` (boolean) and ``labels`` (listed labels only) from a
    JSON reply {"relevant": ..., "labels": [...]}; failure gives false, []."""
    out = batch_infer(df, prompt, model, **kw)
    parsed = F.from_json(first_json_object("response"), "relevant boolean, labels array<string>")
    allowed = F.array(*[F.lit(x) for x in labels])
    return out.withColumns({
        "relevant": F.coalesce(parsed["relevant"], F.lit(False)),
        "labels": F.coalesce(F.array_intersect(F.coalesce(parsed["labels"], F.array().cast("array<string>")),
                                               allowed), F.array().cast("array<string>")),
    }).drop("response", "model_error")


def translate_values(df: DataFrame, cols: Sequence[str], model: Model, prompt_template: str, **kw) -> DataFrame:
    """Add ``<col>_translated`` for each column: NULL stays NULL, blank gives
    '', a failed or untagged reply keeps the source text.  Each distinct
    value is translated once, whichever column it comes from."""
    values = None
    for c in cols:
        v = df.select(F.col(c).alias("value")).where(F.coalesce(utrim(c), F.lit("")) != "")
        values = v if values is None else values.unionByName(v)
    if values is None:
        return df
    values = values.distinct()
    answered = batch_infer(values, F.format_string(prompt_template, F.col("value")), model, **kw)
    table = answered.select("value", tagged("response").alias("translated"))
    out = df
    for c in cols:
        t = table.withColumnRenamed("value", c).withColumnRenamed("translated", f"{c}_translated")
        out = out.join(t, c, "left").withColumn(
            f"{c}_translated",
            F.when(F.col(c).isNull(), F.lit(None).cast("string"))
            .when(utrim(c) == "", F.lit(""))
            .otherwise(F.coalesce(F.col(f"{c}_translated"), F.col(c))),
        )
    return out


def page_text_for_model(html: Column) -> tuple[Column, Column]:
    """(worth_sending, text): the whole readable text of a page, worth sending
    when it has more than 100 characters besides spaces and newlines."""
    text = strip_markup(html)
    dense = F.length(F.regexp_replace(text, r"[ \n]", ""))
    return dense > 100, text
