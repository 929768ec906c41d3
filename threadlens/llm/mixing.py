"""Mix sources to target weights by capped water-filling, in DataFrame operations only.

Each source gets a share of the budget in proportion to its weight. A source can
be repeated only so many times, so shares above that are clamped and the
excess goes to the other sources by weight, until no share is above its limit.
The level at which this settles follows from one running sum over the sources
ordered by limit per weight.

A source then takes all its documents as often as the target holds it whole, and
for the remaining fraction those documents that come first in a seeded random
order, until their words fill it. No source is sorted: words are first summed in
fine slices of the hash range, which shows the slice where the fraction ends, and
only that slice is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.sources.staging import WorkDir

#: Slices of the hash range per source: the bits of the hash that name one.
SLICE_BITS = 16


def word_count(text: Column) -> Column:
    """Words: runs of characters other than space and the controls tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: float) -> DataFrame:
    """Target words of each source.

    `sizes` has one row per source (`source`, `source_size`). Sources in code
    point order, NULL last, take the weights in turn. The sources together get
    `budget` times all words, none above `max_epochs` times its own.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
        (F.col("source_size") * max_epochs).cast("double").alias("limit"),
    )
    # Filled sources come first by limit per weight; the level is what is left over the weight that is left.
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = weighted.withColumn(
        "left", F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ).withColumn(
        "weight_left", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
    level = F.col("left") / F.col("weight_left")
    fits = level * F.col("weight") <= F.col("limit")
    return levels.withColumn("level", F.max(F.when(fits, level)).over(everything)).select(
        "source", "source_size",
        F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"),
    )


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, max_epochs: float = 2.0,
             seed: int = 20240) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and, per source, how to take them.

    The first table has `id`, `source`, `size` (words) and `place`, the document's
    seeded position in its source. The second has `of_source`, `source_size`,
    `target`, `whole` (times every document is taken) and `last_slice` and
    `last_place`, where the documents end that are taken once more.
    """
    work = WorkDir(docs.sparkSession, "mixing")
    sized = work.write(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                    seeded_place(F.col(id_col), F.col(text_col), seed).alias("place")), "sizes")
    slices = work.write(
        sized.groupBy("source", F.shiftright("place", 64 - SLICE_BITS).alias("slice"))
        .agg(F.sum("size").alias("words")), "slices")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, budget, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    upto = Window.partitionBy("in_source").orderBy("in_slice").rowsBetween(Window.unboundedPreceding, -1)
    last_slice = (
        slices.toDF("in_source", "in_slice", "words")
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .join(targets, F.col("in_source").eqNullSafe(F.col("source")))
        .filter((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("in_source", "in_slice", "before", "rest")
    )
    # In the one slice where the fraction ends, take documents while at least half of the next one still fits.
    in_slice = sized.join(
        last_slice, F.col("source").eqNullSafe(F.col("in_source"))
        & (F.shiftright(F.col("place"), 64 - SLICE_BITS) == F.col("in_slice")))
    ahead = Window.partitionBy("in_source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("in_source", "place")
    ends = (
        in_slice.withColumn("half", F.sum("size").over(ahead) - F.sum("size").over(same) / 2)
        .groupBy("in_source", "in_slice")
        .agg(F.max(F.when(F.col("before") + F.col("half") <= F.col("rest"), F.col("place"))).alias("last_in_slice"))
    )
    plan = targets.join(ends, F.col("source").eqNullSafe(F.col("in_source")), "left").select(
        F.col("source").alias("of_source"), "source_size", "target", F.col("whole").cast("long").alias("whole"),
        F.col("in_slice").alias("last_slice"), F.col("last_in_slice").alias("last_place"))
    return sized, work.write(plan, "plan")


def seeded_place(id_col: Column, text: Column, seed: int) -> Column:
    """A document's place in the random order of its source; rows repeated in full share it."""
    return F.xxhash64(F.lit(seed), id_col, text)


def times_taken(place: Column) -> Column:
    """How often the plan takes a document, given its place."""
    once_more = (F.shiftright(place, 64 - SLICE_BITS) < F.col("last_slice")) | (
        F.coalesce(place <= F.col("last_place"), F.lit(False)))
    return F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long")


def mix_shares(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """What the mix takes of every document.

    Returns the id, `size`, `source_size`, `target` and `taken` (both of words)
    and `times`. NULL texts have size 0; a NULL source is a source of its own.
    Repeated runs over the same rows agree. Other columns of `docs` are ignored.
    """
    sized, plan = plan_mix(docs, id_col, **options)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * times_taken(F.col("place"))).alias("taken"), times_taken(F.col("place")).alias("times"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  seed: int = 20240, **options) -> DataFrame:
    """The mixed documents: each row of `docs` as often as the mix takes it, all columns unchanged."""
    _, plan = plan_mix(docs, id_col, text_col, source_col, seed=seed, **options)
    names = [f"__c{i}" for i in range(len(docs.columns))]
    inner = docs.toDF(*names)
    of = dict(zip(docs.columns, names))
    place = seeded_place(F.col(of[id_col]), F.col(of[text_col]), seed)
    times = (
        inner.join(plan, F.col(of[source_col]).eqNullSafe(F.col("of_source")))
        .withColumn("__times", times_taken(place).cast("int")).filter("__times > 0")
    )
    return times.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(
        *(F.col(n).alias(c) for c, n in of.items()))
