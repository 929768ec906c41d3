"""Explicit schemas of every table the engine reads or writes.

Nothing is inferred: raw fetch tables, archive records and model outputs all
have one `StructType` here, resolved by column name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 raw post columns, in stored order.
RAW_POST = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_fullname", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("is_self", T.BooleanType()),
        T.StructField("link_flair_text", T.StringType()),
        T.StructField("link_flair_type", T.StringType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("num_crossposts", T.IntegerType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("ups", T.IntegerType()),
        T.StructField("upvote_ratio", T.DecimalType(3, 2)),
        T.StructField("selftext", T.StringType()),
        T.StructField("subreddit_subscribers", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# The 16 raw comment columns, in stored order.
RAW_COMMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_fullname", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created", T.LongType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("is_submitter", T.BooleanType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("ups", T.IntegerType()),
    ]
)

# Fetch metadata kept next to the raw columns in the fetch history tables.
FETCH_FIELDS = [
    T.StructField("subreddit", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
]

FETCHED_POST = T.StructType(RAW_POST.fields + FETCH_FIELDS)
FETCHED_COMMENT = T.StructType(RAW_COMMENT.fields + FETCH_FIELDS)

# One archived thread per line, as JSON text.
ARCHIVE_LINE = T.StructType([T.StructField("record", T.StringType())])

# A seed list: one bare base-36 post id per line, no header.
SEED_IDS = T.StructType([T.StructField("post_id", T.StringType())])

# Columns a row must carry before it may enter a store.
REQUIRED_POST = ("id", "name")
REQUIRED_COMMENT = ("id", "name", "link_id", "parent_id")


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
