"""Reading order of reply trees: each comment, then everything below it, then its next sibling.

A walk through a thread that enters every comment and leaves it again is a linked list: each
step is known from a comment's first reply, next sibling and parent alone. Pointer jumping
ranks such a list: every step repeatedly adds up the step it points to and points to where that one
pointed, so a thread of n comments takes about log2(n) joins, however deep it is and without ever
being in one task. Each step has one predecessor, so no join key is hot. Steps that
never reach the end lie on or below a cycle of parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.sources.staging import WorkDir

#: Siblings are put in order hour by hour, so a thread with very many of them is no single sort.
SECONDS_PER_CHUNK = 3600


def _with_neighbours(comments: DataFrame, work: WorkDir) -> DataFrame:
    """Each comment's `parent` (an id, or NULL), `next` sibling and `first` reply."""
    names = comments.groupBy("link_id", F.col("name").alias("parent_id")).agg(F.min("id").alias("parent"))
    placed = work.write(
        comments.select("link_id", "id", "parent_id", "created_utc").join(names, ["link_id", "parent_id"], "left").select(
            "link_id", "id", "parent", "created_utc",
            F.concat(F.lit("<"), F.coalesce("parent", F.lit(""))).alias("below"),
            F.coalesce(F.floor(F.col("created_utc") / SECONDS_PER_CHUNK), F.lit(-(2**62))).alias("chunk")), "placed")
    chunks = placed.groupBy("link_id", "below", "chunk").agg(
        F.min(F.struct("created_utc", "id"))["id"].alias("first"))
    in_turn = Window.partitionBy("link_id", "below").orderBy("chunk")
    chunks = work.write(chunks.withColumn("next_first", F.lead("first").over(in_turn)).withColumn(
        "turn", F.row_number().over(in_turn)), "chunks")
    within = Window.partitionBy("link_id", "below", "chunk").orderBy("created_utc", "id")
    siblings = placed.withColumn("following", F.lead("id").over(within)).join(
        chunks.drop("first", "turn"), ["link_id", "below", "chunk"]).select(
        "link_id", "id", "parent", "created_utc", F.coalesce("following", "next_first").alias("next"))
    first_replies = chunks.where("turn = 1 and below <> '<'").select(F.substring("below", 2, 2**31 - 1).alias("id"), "first")
    return siblings.join(first_replies, "id", "left")


def _steps(comments: DataFrame) -> DataFrame:
    """The walk as a list: `step`, the step it points `to`, comments `met` and levels `opened` up to there."""
    enter, leave = (lambda c: F.concat(F.lit("<"), c)), (lambda c: F.concat(F.lit(">"), c))
    onward = F.coalesce(enter(F.col("next")), leave(F.col("parent")))
    step = lambda step, to, met, opened: F.struct(
        step.alias("step"), to.alias("to"), F.lit(met).cast("long").alias("met"), F.lit(opened).cast("long").alias("opened"))
    me = F.col("id")
    walked = F.when(F.col("first").isNull(), F.array(step(enter(me), onward, 1, 0))).otherwise(
        F.array(step(enter(me), enter(F.col("first")), 1, 1), step(leave(me), onward, 0, -1)))
    return comments.select(F.explode(walked).alias("s")).select("s.*")


def _rank(steps: DataFrame, work: WorkDir) -> DataFrame:
    """Steps whose list ends (`to` is NULL), with `met` and `opened` summed up to the end; the others keep a `to`."""
    state = work.write(steps, "walk_0")
    before, left, turn = None, state.where("to is not null").count(), 0
    while left and left != before:  # a round in which no step reaches the end leaves only cycles
        turn += 1
        target = state.select(F.col("step").alias("to"), F.col("to").alias("_to"), F.col("met").alias("_met"), F.col("opened").alias("_opened"))
        moved = state.where("to is not null").join(target, "to").select(
            "step", F.col("_to").alias("to"), (F.col("met") + F.col("_met")).alias("met"), (F.col("opened") + F.col("_opened")).alias("opened"))
        state = work.write(state.where("to is null").unionByName(moved), f"walk_{turn}")
        before, left = left, state.where("to is not null").count()
    return state


def transcripts(comments: DataFrame, work: WorkDir | None = None) -> DataFrame:
    """(link_id, position, id, depth, author, body): the comments of every thread in reading order.

    `comments` holds one row per id, with name, link_id and parent_id. A comment whose parent is not in its
    thread counts as a first-level one. Siblings go by time, then id. Comments on or below a cycle of
    parents come last, by time, with NULL depth.
    """
    work = work or WorkDir(comments.sparkSession, "transcripts")
    placed = work.write(_with_neighbours(comments, work), "neighbours")
    ranked = _rank(_steps(placed), work).where(F.col("step").startswith("<")).select(
        F.substring("step", 2, 2**31 - 1).alias("id"), F.col("to").isNull().alias("reached"), "met", "opened")
    found = work.write(placed.select("link_id", "id", "created_utc").join(ranked, "id"), "ranked")
    sizes = found.groupBy("link_id").agg(F.count_if("reached").alias("in_order"))
    in_order = found.where("reached").join(sizes, "link_id").select(
        "id", (F.col("in_order") - F.col("met") + 1).alias("position"), (1 - F.col("opened")).cast("int").alias("depth"))
    last = Window.partitionBy("link_id").orderBy("created_utc", "id")
    cyclic = found.where("not reached").withColumn("turn", F.row_number().over(last)).join(sizes, "link_id").select(
        "id", (F.col("in_order") + F.col("turn")).alias("position"), F.lit(None).cast("int").alias("depth"))
    return comments.select("link_id", "id", "author", "body").join(in_order.unionByName(cyclic), "id").select(
        "link_id", "position", "id", "depth", "author", "body")
