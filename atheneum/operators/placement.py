"""Place rows in a taxonomy of any size with a language model, one level at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.functions.text import utrim
from atheneum.operators.enrich import Model, batch_infer
from atheneum.session import checkpoint_dir

# So many choices fit one prompt.
CHOICES = 40
NONE = "none"


def _same(a: Column, b: Column) -> Column:
    return F.lower(utrim(a)) == F.lower(utrim(b))


def _chosen(asked: DataFrame, task: str, choices: int, model: Model, **kw) -> DataFrame:
    """Let the model pick one of ``options`` for every ``subject``: ``choice``; no row where none fits.

    Longer lists are dealt out over several prompts, whose winners meet again.
    """
    settled = []
    while not settled or not asked.isEmpty():
        dealt = F.sequence(F.lit(1), F.size("options"), F.lit(choices))
        parts = asked.select("subject", "parent", F.explode(F.transform(dealt, lambda k: F.slice("options", k, choices))).alias("part"))
        names = F.array_join(F.transform("part", lambda o: o["name"]), "; ")
        prompt = F.concat(F.lit(f"Task: {task}\n"), F.col("subject"), F.lit("\nChoices: "), names)
        answered = batch_infer(parts, prompt, model, **kw)
        picked = F.get(F.filter("part", lambda o: _same(o["name"], F.col("response"))), F.lit(0))
        won = answered.groupBy("subject", "parent").agg(F.array_sort(F.collect_list(picked)).alias("options")).checkpoint()
        settled.append(won.where(F.size("options") == 1).select("subject", F.get("options", F.lit(0)).alias("choice")))
        asked = won.where(F.size("options") > 1)
    return reduce(DataFrame.unionAll, settled)


def place(df: DataFrame, subject: Column, tree: DataFrame, task: str, model: Model, choices: int = CHOICES, **kw) -> DataFrame:
    """Add ``path``: ids of the nodes of ``tree`` that lead to where ``subject`` belongs, from the root on.

    ``tree`` has ``id``, ``name`` and ``parent`` (NULL: a root); nodes that no root leads to
    are never offered.  At each level the model sees only the children of the
    node chosen before, ``choices`` at a time, so a taxonomy may have any number of nodes.
    The walk ends where the node has no children or none fits.  Rows with equal text are
    asked about once; a NULL ``subject`` and a failed answer add nothing to the path.
    """
    checkpoint_dir(df.sparkSession)
    node = F.struct("name", "id")
    known = tree.where(F.col("parent").isNull() | (F.col("parent") != ""))
    children = known.select(F.coalesce("parent", F.lit("")).alias("parent"), node.alias("node")).groupBy("parent").agg(F.array_sort(F.collect_set("node")).alias("options")).checkpoint()
    rows = df.withColumn("__subject", subject)
    at = rows.where(F.col("__subject").isNotNull()).select(F.col("__subject").alias("subject"), F.lit("").alias("parent")).distinct()
    levels = []
    while not (asked := at.join(children, "parent").select("subject", "parent", "options")).isEmpty():
        found = _chosen(asked, task, choices, model, **kw)
        levels.append(found.select("subject", F.lit(len(levels)).alias("level"), F.col("choice.id").alias("id")))
        at = found.select("subject", F.col("choice.id").alias("parent"))
    if not levels:
        return rows.drop("__subject").withColumn("path", F.array().cast("array<string>"))
    steps = reduce(DataFrame.unionAll, levels).groupBy("subject").agg(F.array_sort(F.collect_list(F.struct("level", "id"))).alias("steps"))
    joined = rows.join(steps.withColumnRenamed("subject", "__subject"), "__subject", "left")
    path = F.coalesce(F.transform("steps", lambda s: s["id"]), F.array().cast("array<string>"))
    return joined.withColumn("path", path).drop("__subject", "steps")
