"""Reply trees: depth, top-level ancestor and root of every comment.

Chains can be hundreds of replies deep, so a join per level would take
hundreds of rounds. Pointer jumping halves the remaining distance every
round: each unresolved comment jumps to its pointer's pointer, adding the
pointer's step count, and is resolved as soon as it lands on a resolved
comment. Any chain of length L resolves in about log2(L) rounds of one
shuffle join each. A comment whose chain reaches a missing comment is
detached; a comment still unresolved after log2(n) + 2 rounds lies on or
behind a cycle and is detached too.

Each round's state is written to the work folder, which cuts the lineage
that would otherwise grow with every round.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.staging import WorkDir

_STATE = ["id", "ptr", "steps", "depth", "top", "root", "done"]


def _initial(comments: DataFrame) -> DataFrame:
    top_level = F.col("parent_id").startswith("t3_")
    return comments.select(
        F.col("name").alias("id"),
        F.when(top_level, F.lit(None)).otherwise(F.col("parent_id")).alias("ptr"),
        F.lit(1).cast("long").alias("steps"),
        F.when(top_level, F.lit(1).cast("long")).alias("depth"),
        F.when(top_level, F.col("name")).alias("top"),
        F.when(top_level, F.col("parent_id")).alias("root"),
        top_level.alias("done"),
    )


def _jump(state: DataFrame) -> DataFrame:
    """One round: every unresolved comment follows its pointer once."""
    target = state.select(
        F.col("id").alias("ptr"),
        F.col("ptr").alias("t_ptr"),
        F.col("steps").alias("t_steps"),
        F.col("depth").alias("t_depth"),
        F.col("top").alias("t_top"),
        F.col("root").alias("t_root"),
        F.col("done").alias("t_done"),
    )
    todo = state.where(~F.col("done") & F.col("ptr").isNotNull())
    moved = todo.join(target, "ptr", "left")
    missing = F.col("t_done").isNull() | (~F.col("t_done") & F.col("t_ptr").isNull())
    landed = F.coalesce(F.col("t_done"), F.lit(False))
    stepped = moved.select(
        "id",
        F.when(missing | landed, F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
        F.when(landed | missing, F.col("steps"))
        .otherwise(F.col("steps") + F.col("t_steps")).alias("steps"),
        F.when(landed & ~missing, F.col("steps") + F.col("t_depth")).alias("depth"),
        F.when(landed & ~missing, F.col("t_top")).alias("top"),
        F.when(landed & ~missing, F.col("t_root")).alias("root"),
        (landed | missing).alias("done"),
    )
    settled = state.where(F.col("done") | F.col("ptr").isNull())
    return settled.unionByName(stepped)


def ancestry(comments: DataFrame, work: WorkDir | None = None) -> DataFrame:
    """(id, depth, top_comment, root) for every current comment.

    `comments` needs name and parent_id, one row per comment. Detached
    comments (missing ancestor or cycle) get NULL depth, top_comment and root.
    """
    spark = comments.sparkSession
    work = work or WorkDir(spark, "ancestry")
    state = work.write(_initial(comments), "ancestry_round_0")
    unsettled = state.where(~F.col("done") & F.col("ptr").isNotNull())
    before, left, i = None, unsettled.count(), 0
    while left and left != before:  # a round that settles no comment leaves only cycles
        i += 1
        state = work.write(_jump(state), f"ancestry_round_{i}")
        before, left = left, state.where(~F.col("done") & F.col("ptr").isNotNull()).count()
    return state.select(
        "id",
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("top")).alias("top_comment"),
        F.when(F.col("done"), F.col("root")).alias("root"),
    )


def depth_stats(anc: DataFrame) -> DataFrame:
    """Per root: comments, max_depth, top_level, branches, deepest_comment."""
    rooted = anc.where(F.col("root").isNotNull())
    return rooted.groupBy("root").agg(
        F.count(F.lit(1)).alias("comments"),
        F.max("depth").cast("int").alias("max_depth"),
        F.sum(F.when(F.col("depth") == 1, 1).otherwise(0)).cast("long").alias("top_level"),
        F.count_distinct("top_comment").alias("branches"),
        F.min_by(F.col("id"), F.struct(-F.col("depth"), F.col("id"))).alias("deepest_comment"),
    )
