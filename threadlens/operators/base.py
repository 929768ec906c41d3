"""Base relations: the current stores renamed and typed for modelling.

The base `id` is the typed fullname (t3_/t1_), so comments join posts on
`submission_id = id`. Dates come from integer arithmetic on epoch seconds and
never from the session time zone. Columns are defined as SQL expressions, so that
DataFrames and stored views share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import DEFAULT_ORIGIN

_AUTHOR = {"author_id": "author_fullname", "author_name": "author", "author_flair_text": "author_flair_text"}
_CREATED = {"created_at_utc": "timestamp_seconds(created_utc)",
            "creation_date": "date_from_unix_date(cast(floor(created_utc / 86400) AS int))"}


def link(origin: str) -> str:
    """SQL for the absolute link of a row on the site at `origin`."""
    quoted = origin.replace("\\", "\\\\").replace("'", "\\'")
    return f"concat('{quoted}', permalink)"


def post_columns(origin: str = DEFAULT_ORIGIN) -> dict[str, str]:
    """The 20 columns of the base post relation, as expressions over the post store."""
    same = lambda *names: {n: n for n in names}
    return {
        "id": "name", **same("archived"), **_AUTHOR, **_CREATED,
        **same("domain", "is_self", "link_flair_text", "link_flair_type"),
        "num_comments": "cast(num_comments AS int)", "num_crossposts": "cast(num_crossposts AS int)",
        "submission_url": link(origin), "upvotes": "cast(ups AS int)",
        "upvote_ratio": "cast(upvote_ratio AS decimal(3,2))", **same("selftext"),
        "subreddit_subscribers": "cast(subreddit_subscribers AS int)", **same("title", "url"),
    }


def comment_columns(origin: str = DEFAULT_ORIGIN) -> dict[str, str]:
    """The 14 columns of the base comment relation, as expressions over the comment store."""
    return {
        "id": "name", "archived": "archived", **_AUTHOR, "body": "body", **_CREATED,
        "distinguished": "distinguished", "is_submitter": "is_submitter", "submission_id": "link_id",
        "parent_id": "parent_id", "url": link(origin), "upvotes": "cast(ups AS int)",
    }


def _select(store: DataFrame, columns: dict[str, str], keep: tuple[str, ...]) -> DataFrame:
    return store.select(*(F.expr(e).alias(c) for c, e in columns.items()), *(F.col(c).alias(f"_{c}") for c in keep))


def base_submissions(posts: DataFrame, origin: str = DEFAULT_ORIGIN,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """20-column base post relation from current post rows.

    `keep` carries extra store columns (such as `subreddit` or `created_utc`)
    through for callers that group by them.
    """
    return _select(posts, post_columns(origin), keep)


def base_comments(comments: DataFrame, origin: str = DEFAULT_ORIGIN,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """14-column base comment relation from current comment rows; orphans kept."""
    return _select(comments, comment_columns(origin), keep)
