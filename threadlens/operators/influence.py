"""Influence of authors in the network of replies.

An author passes their influence on to those they answer, in proportion to the number of answers. The values
solve r = (1 - damping) / n + damping * (what comes in by replies + an equal share of what those hold who answer nobody).

What is shared equally is the same for everybody, so r is in proportion to the solution of the simpler
x = 1 + damping * (what comes in by replies), which needs no sum over all authors. Each round applies its right-hand side once,
with one join and one aggregation by author. Once no x moves by more than e in a round, all
later changes together are, author by author, at most e times the exact x.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.activity import DELETED_AUTHOR
from threadlens.sources.staging import WorkDir

#: Rounds between two written tables, which cut the lineage.
ROUNDS_PER_WRITE = 4


def reply_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How often each author (`giver`) answered each other one (`taker`): `replies`.

    A comment answers the author of the post or comment that its parent_id names (the smallest id if several). Replies to
    oneself and those from or to missing or deleted authors don't count.
    """
    said = posts.select("name", "id", "author").unionByName(comments.select("name", "id", "author"))
    authors = said.groupBy("name").agg(F.min_by("author", "id").alias("taker"))
    known = lambda c: F.col(c).isNotNull() & (F.col(c) != DELETED_AUTHOR)
    answers = comments.select(F.col("author").alias("giver"), F.col("parent_id").alias("name")).where(known("giver"))
    return answers.join(authors.where(known("taker")), "name").where("giver <> taker").groupBy("giver", "taker").agg(
        F.count("*").alias("replies"))


def author_influence(replies: DataFrame, work: WorkDir, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Per author who gave or got a reply: `influence` (sums to 1), `replies_received` and `repliers`.

    Every value is within `tolerance` of the exact one, as a share of it.
    """
    replies = work.write(replies, "replies")
    given = replies.groupBy("giver").agg(F.sum("replies").alias("given"))
    shares = work.write(replies.join(given, "giver").select("giver", "taker", (F.col("replies") / F.col("given")).alias("share")), "shares")
    weight = lambda passed: 1 + damping * F.coalesce(passed, F.lit(0.0))
    passed, moved, turn = None, 1.0, 0
    while moved > tolerance / 3:
        for _ in range(ROUNDS_PER_WRITE):
            before = passed if passed is not None else shares.select(F.col("taker").alias("author"), F.lit(0.0).alias("passed")).distinct()
            passed = shares.join(before.withColumnRenamed("author", "giver"), "giver", "left").groupBy(
                F.col("taker").alias("author")).agg(F.sum(F.col("share") * weight("passed")).alias("passed"))
        steps = passed.join(before.withColumnRenamed("passed", "before"), "author")
        passed, turn = work.write(steps.withColumn("moved", damping * F.abs(F.col("passed") - F.col("before"))), f"round_{turn}"), turn + 1
        moved = passed.agg(F.max("moved")).first()[0] or 0.0
        passed = passed.select("author", "passed")
    got = replies.groupBy(F.col("taker").alias("author")).agg(
        F.sum("replies").alias("replies_received"), F.count("*").alias("repliers"))
    weighed = work.write(given.select(F.col("giver").alias("author")).join(got, "author", "full").join(passed, "author", "left").select(
        "author", weight("passed").alias("weight"), F.coalesce("replies_received", F.lit(0)).cast("long").alias("replies_received"),
        F.coalesce("repliers", F.lit(0)).cast("long").alias("repliers")), "weights")
    return weighed.crossJoin(F.broadcast(weighed.agg(F.sum("weight").alias("total")))).select(
        "author", (F.col("weight") / F.col("total")).alias("influence"), "replies_received", "repliers")
