"""Nearest-rank quantiles, exact and sketched.

The nearest-rank q-quantile of v1 <= ... <= vn is v at position ceil(q * n).
`percentile_disc` does not always pick that position (it ranks by
(n - 1) * q), and a double product can round 0.9 * 30 up past 27, so the exact
version counts values and finds the rank with decimal arithmetic.

Plan shape: one partial-then-final aggregation to (group, value, count) rows,
whose number is bounded by the distinct values per group (vote counts, not
rows), then a running sum over each group's values. Without group columns the
running sum sees all distinct values of the column in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_position(n: Column, q: float) -> Column:
    """ceil(q * n) computed exactly in decimal."""
    return F.ceil(n.cast("decimal(20,0)") * F.lit(Decimal(str(q)))).cast("long")


def nearest_rank(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    distinct: bool = False,
    extremes: bool = False,
) -> DataFrame:
    """Exact nearest-rank quantiles of `value`, ignoring NULLs.

    With `extremes`, the same pass also returns `min`, `max` and `n` (the
    number of non-NULL values).

    Returns one row per group (one row overall when `group_by` is empty) with
    one column per entry of `quantiles`, typed like `value`. With `distinct`,
    each value counts once. Groups with no values are absent, except that the
    ungrouped form always returns its one row (NULL quantiles when empty).
    """
    group_by = list(group_by)
    vals = df.select(*group_by, value).where(F.col(value).isNotNull())
    if distinct:
        counts = vals.distinct().withColumn("_c", F.lit(1).cast("long"))
    else:
        counts = vals.groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group_by).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*group_by)
    ranked = counts.select(
        *group_by,
        value,
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    aggs = [
        F.min(F.when(F.col("_cum") >= rank_position(F.col("_n"), q), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    if extremes:
        aggs += [F.min(value).alias("min"), F.max(value).alias("max"),
                 F.max("_n").alias("n")]
    if group_by:
        return ranked.groupBy(*group_by).agg(*aggs)
    return ranked.agg(*aggs)


def sketched_rank(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    distinct: bool = False,
    accuracy: int = 10000,
    extremes: bool = False,
) -> DataFrame:
    """Quantiles from Spark's Greenwald-Khanna sketch (`percentile_approx`).

    Each answer is an actual value whose rank is within n / accuracy of the
    exact one; with the default that is 0.01% of n. Memory per group is bounded
    by the sketch, whatever the row count.
    """
    group_by = list(group_by)
    vals = df.select(*group_by, value).where(F.col(value).isNotNull())
    if distinct:
        vals = vals.distinct()
    dtype = dict(df.dtypes)[value]
    aggs = [
        F.percentile_approx(value, q, accuracy).cast(dtype).alias(name)
        for name, q in quantiles.items()
    ]
    if extremes:
        aggs += [F.min(value).alias("min"), F.max(value).alias("max"),
                 F.count(F.lit(1)).alias("n")]
    if group_by:
        return vals.groupBy(*group_by).agg(*aggs)
    return vals.agg(*aggs)
