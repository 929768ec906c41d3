"""Data tests: uniqueness, not-null and referential integrity.

Each test returns its failing rows; an empty result passes. All are
aggregations or anti-joins, so they run at any scale with one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_ids(df: DataFrame, relation: str, key: str = "id") -> DataFrame:
    """(relation, id, n) for every non-NULL key held by two or more rows."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(relation).alias("relation"), F.col(key).alias("id"), "n")
    )


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """(relation, column_name, null_rows) for each column, in one pass."""
    counts = df.agg(*[
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in columns
    ])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.lit(0)).cast("long").alias("null_rows"))
        for c in columns
    ])).alias("r")).select("r.*")


def orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Children (id, submission_id) whose non-NULL submission_id matches no parent id."""
    return (
        children.where(F.col("submission_id").isNotNull())
        .join(parents.select(F.col("id").alias("submission_id")).distinct(), "submission_id", "left_anti")
        .select("id", "submission_id")
    )


def data_tests(base_posts: DataFrame, base_comments: DataFrame) -> DataFrame:
    """The five model tests as (test, id, detail) failure rows."""
    def unique(df: DataFrame, name: str) -> DataFrame:
        return repeated_ids(df, name).select(
            F.lit(name).alias("test"), "id", F.col("n").cast("string").alias("detail"))

    def not_null(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("id").isNull()).select(
            F.lit(name).alias("test"), F.lit(None).cast("string").alias("id"),
            F.lit(None).cast("string").alias("detail"))

    rel = orphans(base_comments.select("id", "submission_id"), base_posts.select("id")).select(
        F.lit("comment_post_relationship").alias("test"), "id",
        F.col("submission_id").alias("detail"))
    return (
        unique(base_posts, "unique_submission_id")
        .unionByName(not_null(base_posts, "not_null_submission_id"))
        .unionByName(unique(base_comments, "unique_comment_id"))
        .unionByName(not_null(base_comments, "not_null_comment_id"))
        .unionByName(rel)
    )
