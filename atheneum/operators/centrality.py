"""How central each node of a weighted network is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.session import checkpoint_dir

DAMPING = 0.85
# Scores may still change by this share of themselves when the rounds end.
TOLERANCE = 1e-6
ROUNDS_PER_TEST = 5


def centrality(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Score every node of ``links`` (a, b, weight): ``node``, ``score`` and ``link_count``.

    ``links`` has each pair of different nodes once, with a weight above 0.  A node
    passes the share ``damping`` of its score on to its neighbours by weight, and all
    get the rest in equal parts; scores add up to 1.  The network is symmetric, so a
    Chebyshev recurrence over the last two rounds settles in about a third of the rounds
    that passing scores on alone would take.  Hot nodes cost partial sums, never a list
    of neighbours.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("a", "b", "weight").union(links.select("b", "a", "weight"))
    nodes = both.groupBy("a").agg(F.sum("weight").alias("total"), F.count("*").alias("link_count")).withColumnRenamed("a", "node").checkpoint()
    shares = both.join(nodes.select(F.col("node").alias("a"), "total"), "a").select(
        "a", F.col("b").alias("node"), (F.col("weight") / F.col("total")).alias("share")
    ).checkpoint()
    found = nodes.agg(F.count("*").alias("n"), F.sum("total").alias("total")).first()
    equal = (1 - damping) / max(found.n, 1)
    # strong nodes start high, close to where they end
    scores = nodes.select("node", (F.col("total") / F.lit(found["total"] or 1.0)).alias("score"), F.lit(0.0).alias("before"))
    step, settled = 1.0, found.n == 0
    while not settled:
        for _ in range(ROUNDS_PER_TEST):
            passed = shares.join(scores.select(F.col("node").alias("a"), "score"), "a").groupBy("node").agg(F.sum(F.col("share") * F.col("score")).alias("got"))
            target = F.lit(equal) + damping * F.col("got")
            scores = scores.join(passed, "node").select("node", (F.col("before") + step * (target - F.col("before"))).alias("score"), F.col("score").alias("before"))
            step = 2 / (2 - damping**2) if step == 1.0 else 1 / (1 - damping**2 * step / 4)
        scores = scores.checkpoint()
        settled = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.abs("score"))).first()[0] <= tolerance
    return scores.join(nodes, "node").select("node", "score", "link_count")
